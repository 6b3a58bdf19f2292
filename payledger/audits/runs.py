"""Detect outages and overlapping runs in the run log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, least, lit, struct, when

from payledger.operators.joins import expand_range, lookup_join, union_by_name
from payledger.operators.ordering import preceding_sum, with_running_aggregates
from payledger.operators.reports import run_failed, run_succeeded
from payledger.sources.scratch import materialize


def outages(run_log: DataFrame) -> DataFrame:
    """Return one row per streak of unsuccessful runs, with the next successful run's finish time."""
    # Counting only preceding successes groups each successful run with the streak it ends.
    with_streak_id = with_running_aggregates(
        run_log,
        [],
        ["started_at", "run_id"],
        streak=preceding_sum(run_succeeded().cast("int")),
    )
    run = struct("started_at", "run_id", "error_message")
    return (
        with_streak_id.groupBy("streak")
        .agg(
            F.min(run).alias("first"),
            count_if(run_failed()).alias("failed_runs"),
            count_if(isnull("finished_at")).alias("killed_runs"),
            F.min(when(run_failed(), run))["error_message"].alias("first_error"),
            F.max(when(run_succeeded(), col("finished_at"))).alias("recovered_at"),
        )
        .filter(col("failed_runs") + col("killed_runs") > 0)
        .select(
            col("first.run_id").alias("first_run_id"),
            "first.started_at",
            "failed_runs",
            "killed_runs",
            "first_error",
            "recovered_at",
        )
    )


def overlapping_runs(run_log: DataFrame) -> DataFrame:
    """Return pairs of finished runs whose time intervals overlap.

    When ordered by start time, the runs that start during a given run have consecutive indexes.
    Counting the starts before each start and finish event gives that index range, so the join cost
    is proportional to the number of overlapping pairs.
    """
    runs = run_log.filter(col("finished_at") > col("started_at")).drop("error_message")
    events = union_by_name(
        runs.withColumns({"at": col("started_at"), "opens": lit(1)}),
        runs.withColumns({"at": col("finished_at"), "opens": lit(0)}),
    )
    start_counts = with_running_aggregates(
        events, [], ["at", "opens", "run_id"], starts=preceding_sum(col("opens"))
    )
    indexed_runs = materialize(
        start_counts.groupBy(*runs.columns).agg(
            F.min("starts").alias("number"), (F.max("starts") - 1).alias("last_partner")
        )
    )
    run = struct(*runs.columns)
    earlier_runs = expand_range(
        indexed_runs, col("number") + 1, col("last_partner"), "partner"
    )
    later_runs = indexed_runs.select(col("number").alias("partner"), run.alias("later"))
    return lookup_join(earlier_runs, later_runs, "partner", "left").select(
        col("run_id").alias("earlier_run_id"),
        col("later.run_id").alias("later_run_id"),
        col("later.started_at").alias("overlap_from"),
        least("finished_at", "later.finished_at").alias("overlap_to"),
    )
