"""Helpers to read a folder as a stream and commit each micro-batch to a store exactly once."""

from collections.abc import Callable, Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from payledger.operators.joins import Keys, normalize_keys
from payledger.sources.schemas import Table
from payledger.sources.store import Draft, Store

Step = Callable[[Draft, DataFrame], object]

# By default, Spark skips files modified more than a week before the newest file.
UNLIMITED_FILE_AGE = "3650000d"


def read_file_stream(
    spark: SparkSession, table: Table, folder: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Stream Parquet files from a folder recursively, regardless of file age.

    `max_batch_bytes` may split a delivery across batches, so leave it unset if input order matters.
    """
    reader = spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE
    )
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.schema(table.ddl).parquet(folder)


def deduplicate_stream(stream_df: DataFrame, keys: Keys) -> DataFrame:
    """Deduplicate a stream across all batches, assuming rows with the same key are identical.

    Spark's streaming deduplication shuffles every row, which would send all duplicates of a row to
    one task. To limit this skew, each Arrow batch is deduplicated first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            arrow_table = pa.Table.from_batches([batch])
            distinct = arrow_table.group_by(
                arrow_table.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.cast(batch.schema).to_batches()

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        normalize_keys(keys)
    )


def make_idempotent_writer(
    store: Store, job_name: str, step: Step
) -> Callable[[DataFrame, int], None]:
    """Build a `foreachBatch` function that atomically commits `step`'s changes and the batch ID.

    Spark replays a batch if the query stopped before checkpointing it as complete. The stored ID
    identifies batches that are already committed.
    """
    last_batch_key = f"{job_name}_batch"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.transaction() as draft:
            if draft.properties.get(last_batch_key, -1) < batch_id:
                step(draft, batch_df)
                draft.properties[last_batch_key] = batch_id
            else:
                # Force evaluation: streaming state advances only when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

    return write_batch


def start_foreach_batch(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    on_batch: Callable[[DataFrame, int], None],
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Start a `foreachBatch` query with its checkpoint in the target store.

    Runs immediately and then every `trigger_interval`. If None, processes available data and stops.
    """
    trigger_options = {"availableNow": True}
    if trigger_interval is not None:
        trigger_options = {
            "processingTime": f"{trigger_interval.total_seconds()} seconds"
        }
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(on_batch)
        .trigger(**trigger_options)
    )
    return writer.start(checkpointLocation=f"{store.root}/_streams/{job_name}")


def start_job(
    stream_df: DataFrame,
    store: Store,
    job_name: str,
    step: Step,
    trigger_interval: timedelta | None,
) -> StreamingQuery:
    """Start a streaming query that applies `step` to each micro-batch in a single transaction."""
    return start_foreach_batch(
        stream_df,
        store,
        job_name,
        make_idempotent_writer(store, job_name, step),
        trigger_interval,
    )
