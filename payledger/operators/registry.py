"""Provider and authorized sender lookups derived from the name registry."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    length,
    lit,
    lower,
    pmod,
    struct,
    xxhash64,
)

from payledger.errors import NamespaceNotFound
from payledger.operators.joins import expand_range, lookup_join, prefilter_by_keys
from payledger.operators.ordering import first_per_group
from payledger.session import get_shuffle_partitions
from payledger.settings import Settings
from payledger.sources.scratch import HEX_CODEC, WriteResult, materialize, write_scratch

ROOT_HASH = "0x" + "0" * 64
WALLET_NOTE = "~wallet"
PROVIDER_ID_NOTE = "~provider-id"
ADDRESS_LENGTH = 42
# Approximate number of an entry's wallets that one task joins to the entry's IDs.
WALLETS_PER_PART = 16

ENTRY_KEY = "provider_entry_namehash"
_PART_KEYS = [ENTRY_KEY, "part"]


def resolve_namespace(entries: DataFrame, path: str) -> str:
    """Resolve a dotted path to its namehash, one label at a time from the root.

    Stored full names are not trusted. If siblings share a label, the smallest hash is used.
    """
    labels = path.split(".")
    namehash = ROOT_HASH
    for level in reversed(range(len(labels))):
        is_match = (col("parent_hash") == namehash) & (col("label") == labels[level])
        entry = entries.filter(is_match).select("namehash").orderBy("namehash").first()
        if entry is None:
            raise NamespaceNotFound(
                f"the registry has no entry '{'.'.join(labels[level:])}'"
            )
        namehash = entry.namehash
    return namehash


def _bound_accounts(entries: DataFrame) -> DataFrame:
    return entries.filter(col("tba").isNotNull()).withColumn("address", lower("tba"))


def sender_directory(entries: DataFrame, prefix: str) -> DataFrame:
    """Return the maximum name per account, among entries whose name starts with `prefix`."""
    return (
        _bound_accounts(entries.filter(col("full_name").startswith(prefix)))
        .groupBy("address")
        .agg(F.max("full_name").alias("from_name"))
    )


def build_account_lookup(entries: DataFrame) -> DataFrame:
    """Return each token-bound account's entry count and its entry with the maximum name."""
    return (
        _bound_accounts(entries)
        .groupBy("address")
        .agg(
            F.max(struct("full_name", "namehash")).alias("entry"),
            count("*").alias("entry_count"),
        )
        .select("address", "entry.full_name", "entry.namehash", "entry_count")
    )


def _has_valid_wallet_length() -> Column:
    return length("wallet_address") <= ADDRESS_LENGTH


@dataclass(frozen=True)
class Registry:
    """Registry views for a single run.

    Create a new instance per run: it caches scratch tables that only last for that run.
    """

    entries: DataFrame
    notes: DataFrame
    settings: Settings = Settings()

    @cached_property
    def members(self) -> DataFrame:
        """The direct children of the namespace, regardless of their notes."""
        namespace_hash = resolve_namespace(self.entries, self.settings.namespace)
        return self.entries.filter(col("parent_hash") == namespace_hash).select(
            col("namehash").alias(ENTRY_KEY),
            col("full_name").alias("provider_entry_name"),
        )

    def note_values(self, label: str, output_col: str) -> DataFrame:
        """Return each entry's non-null note values for `label`, aliased to `output_col`."""
        value = col("interpreted_data")
        return self.notes.filter((col("label") == label) & value.isNotNull()).select(
            col("entry_hash").alias(ENTRY_KEY), value.alias(output_col)
        )

    @property
    def provider_ids(self) -> DataFrame:
        """The distinct provider IDs of each entry."""
        return self.note_values(PROVIDER_ID_NOTE, "provider_id").distinct()

    @property
    def _member_wallets(self) -> DataFrame:
        wallets = self.note_values(WALLET_NOTE, "wallet_address")
        wallets = wallets.withColumn(
            "wallet_address", lower("wallet_address")
        ).distinct()
        return lookup_join(wallets, self.members, ENTRY_KEY)

    @property
    def providers(self) -> DataFrame:
        """The Cartesian product of each member's wallets and provider IDs.

        A few notes can fan out into many rows, which the join's input statistics do not reveal.
        To spread the work, each entry's wallets are salted and its IDs are replicated per salt.
        """
        wallets = self.provider_wallets.drop("provider_id")
        salt_counts = wallets.groupBy(ENTRY_KEY).agg(
            ceil(count("*") / WALLETS_PER_PART).alias("parts")
        )
        salt = pmod(xxhash64("wallet_address"), "parts")
        salted_wallets = lookup_join(wallets, salt_counts, ENTRY_KEY).withColumn(
            "part", salt
        )
        ids = lookup_join(self.provider_ids, salt_counts, ENTRY_KEY)
        return (
            salted_wallets.repartition(
                get_shuffle_partitions(wallets.sparkSession), *_PART_KEYS
            )
            .join(
                expand_range(ids, lit(0), col("parts") - 1, "part").hint("merge"),
                _PART_KEYS,
            )
            .select(ENTRY_KEY, "provider_entry_name", "wallet_address", "provider_id")
        )

    @cached_property
    def _declared_wallets(self) -> WriteResult:
        """Declared wallets, materialized for reuse and because join strategies depend on size."""
        min_ids = (
            self.note_values(PROVIDER_ID_NOTE, "provider_id")
            .groupBy(ENTRY_KEY)
            .agg(F.min("provider_id").alias("provider_id"))
        )
        return write_scratch(
            lookup_join(self._member_wallets, min_ids, ENTRY_KEY), HEX_CODEC
        )

    @property
    def provider_wallets(self) -> DataFrame:
        """One row per provider and wallet, with the provider's minimum ID.

        Jobs always select a provider's minimum ID, so they use this instead of `providers` to
        avoid the Cartesian product of wallets and IDs.
        """
        return self._declared_wallets.rows.filter(_has_valid_wallet_length())

    @property
    def overlong_wallets(self) -> DataFrame:
        """The wallets excluded for exceeding the address length."""
        return self._declared_wallets.rows.filter(~_has_valid_wallet_length())

    @property
    def identities(self) -> DataFrame:
        """One row per provider, with its minimum wallet address and minimum ID."""
        return first_per_group(self.provider_wallets, ENTRY_KEY, ["wallet_address"])

    @cached_property
    def payees(self) -> DataFrame:
        """One row per wallet, with the provider that its payments are attributed to."""
        payee_lookup = first_per_group(
            self.provider_wallets, "wallet_address", [ENTRY_KEY]
        ).select(
            col("wallet_address").alias("to_address"),
            col("provider_id").alias("to_provider_id"),
            "provider_entry_name",
            ENTRY_KEY,
        )
        return materialize(payee_lookup, HEX_CODEC)

    def wallets(self, output_col: str = "wallet_address") -> DataFrame:
        """Return the distinct provider wallets, aliased to `output_col`."""
        return self.provider_wallets.select(
            col("wallet_address").alias(output_col)
        ).distinct()

    def bound_for_providers(self, transfers: DataFrame) -> DataFrame:
        """Keep transfers to provider wallets without a shuffle, allowing false positives."""
        wallets = self.provider_wallets.select(
            col("wallet_address").alias("to_address")
        )
        return prefilter_by_keys(transfers, wallets, self._declared_wallets.count)

    @property
    def senders(self) -> DataFrame:
        """The accounts authorized to pay providers, keyed by `from_address`."""
        sender_lookup = sender_directory(self.entries, self.settings.sender_prefix)
        return sender_lookup.withColumnRenamed("address", "from_address")

    @cached_property
    def written_senders(self) -> WriteResult:
        """The `senders` lookup, materialized once per run for payment verification."""
        return write_scratch(self.senders, HEX_CODEC)

    def sent_by_senders(self, transfers: DataFrame) -> DataFrame:
        """Keep transfers from registered senders without a shuffle, allowing false positives."""
        senders = self.written_senders
        return prefilter_by_keys(
            transfers, senders.rows.select("from_address"), senders.count
        )
