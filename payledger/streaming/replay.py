"""Replay stored tables through a streaming job, to backfill it or compare it with a batch job."""

from collections.abc import Callable, Iterator, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from payledger.functions.numbers import or_zero
from payledger.session import ROCKSDB_STATE_SETTINGS, configured, estimate_partitions
from payledger.sources.files import HadoopFiles
from payledger.sources.schemas import Table
from payledger.sources.scratch import HEX_CODEC, new_scratch_folder, scratch_scope
from payledger.streaming.batches import read_file_stream

QUANTILE_ACCURACY = 100

# A query captures the shared session config at startup, so only one may start at a time.
_start_lock = Lock()


class Feed(NamedTuple):
    """Rows to replay and the numeric expression that orders their delivery, nulls first.

    `ends` holds the inclusive upper bound of `order` for every delivery but the last. It defaults
    to approximate quantiles.
    """

    table: Table
    rows: DataFrame
    order: Column
    ends: Sequence[int] | None = None


def _split_into_deliveries(feed: Feed, num_deliveries: int, folder: str) -> int:
    """Write the rows partitioned by delivery and return the row count.

    By default, each delivery covers about the same number of distinct `order` values.
    """
    percentiles = [i / num_deliveries for i in range(1, num_deliveries + 1)]
    row_count, quantiles = (
        feed.rows.groupBy(feed.order.alias("value"))
        .count()
        .agg(
            or_zero(F.sum("count")),
            percentile_approx("value", percentiles, QUANTILE_ACCURACY),
        )
        .first()
    )
    upper_bounds = (quantiles or [])[:-1] if feed.ends is None else feed.ends
    above_bound_flags = [
        or_zero((feed.order > bound).cast("int")) for bound in upper_bounds
    ]
    with_delivery = feed.rows.withColumn("delivery", sum(above_bound_flags, lit(0)))
    with_delivery.write.partitionBy("delivery").parquet(folder, compression=HEX_CODEC)
    return row_count


def _state_settings(spark: SparkSession, row_count: int) -> dict[str, str]:
    """Return state store settings (RocksDB by default) with shuffle partitions sized to the input."""
    settings = {
        name: spark.conf.get(name, default)
        for name, default in ROCKSDB_STATE_SETTINGS.items()
    }
    return {
        **settings,
        "spark.sql.shuffle.partitions": str(estimate_partitions(spark, row_count)),
    }


class Deliveries:
    """Exposes feeds as initially empty file `streams`. Each iteration step adds one delivery."""

    def __init__(self, feeds: Sequence[Feed], num_deliveries: int) -> None:
        spark = feeds[0].rows.sparkSession
        self._files = HadoopFiles(spark)
        self._deliveries = num_deliveries
        self._folders = [new_scratch_folder(spark, "deliveries") for _ in feeds]
        self.streams, self.row_count = [], 0
        for feed, folder in zip(feeds, self._folders, strict=True):
            self.row_count += _split_into_deliveries(
                feed, num_deliveries, f"{folder}/waiting"
            )
            self._files.make_folder(f"{folder}/inbox")
            self.streams.append(read_file_stream(spark, feed.table, f"{folder}/inbox"))

    def __iter__(self) -> Iterator[int]:
        for index in range(self._deliveries):
            for folder in self._folders:
                partition_path = f"{folder}/waiting/delivery={index}"
                if self._files.exists(partition_path):
                    self._files.move(partition_path, f"{folder}/inbox/{index}")
            yield index + 1


def replay(
    start_query: Callable[..., StreamingQuery], *feeds: Feed, num_deliveries: int = 3
) -> None:
    """Replay the feeds through a streaming job in several deliveries, one micro-batch each.

    `start_query` takes one stream per feed and starts a query that stops when it has caught up. The
    query restarts for every delivery, so all but the first batch run on checkpointed state.
    """
    spark = feeds[0].rows.sparkSession
    with scratch_scope(spark):
        deliveries = Deliveries(feeds, num_deliveries)
        for _ in deliveries:
            with _start_lock, configured(
                spark, _state_settings(spark, deliveries.row_count)
            ):
                query = start_query(*deliveries.streams)
            query.awaitTermination()
