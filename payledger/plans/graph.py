"""Graph queries over the name hierarchy, provider relationships and the transfer network."""

from pyspark.sql import DataFrame, SparkSession

from payledger.graph import components, flows, name_tree, rank
from payledger.plans.deployment import WATCHED_WALLET, Deployment


def resolve_entry_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry's path from the root, flagging orphans and incorrect stored names."""
    return name_tree.resolve_paths(Deployment(spark, data_dir).entries)


def namespace_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up spending through the name hierarchy to get a subtree total for each name."""
    deployment = Deployment(spark, data_dir)
    return name_tree.spend_rollup(deployment.ledger, deployment.entries)


def provider_operator_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group providers that share wallets or IDs into operators and sum revenue per operator."""
    deployment = Deployment(spark, data_dir)
    return components.operator_groups(deployment.registry, deployment.ledger)


def payment_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the payment network."""
    return components.payment_communities(Deployment(spark, data_dir).ledger)


def address_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score addresses by PageRank in the transfer network to complement the revenue ranking."""
    return rank.flow_rank(Deployment(spark, data_dir).tracked)


def payout_trace(
    spark: SparkSession, data_dir: str, source: str = WATCHED_WALLET
) -> DataFrame:
    """Trace where one wallet's funds could have gone, following transfers forward in time."""
    return flows.payout_trace(Deployment(spark, data_dir).tracked, source)


def self_funded_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect leaderboard gaming: payments from senders the provider funded via intermediaries."""
    deployment = Deployment(spark, data_dir)
    return flows.self_funded_revenue(deployment.tracked, deployment.registry)
