"""Verified ledger backups, partitioned by block range."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, xxhash64

from payledger.errors import BackupMismatch
from payledger.functions.numbers import TOTAL_TYPE, floor_divide, sum_amounts
from payledger.sources.schemas import LEDGER, Table
from payledger.sources.store import Draft

BLOCKS_PER_BUCKET = 100_000

LEDGER_BACKUP = Table("ledger_backup", {**LEDGER.columns, "block_bucket": "bigint"})

BACKUP_MANIFEST = Table(
    "backup_manifest",
    {
        "block_bucket": "bigint",
        "row_count": "bigint",
        "total_usdc": TOTAL_TYPE,
        "first_block": "bigint",
        "last_block": "bigint",
        "null_gas_rows": "bigint",
        "checksum": "decimal(30,0)",
    },
)


def build_backup_manifest(bucketed: DataFrame) -> DataFrame:
    """Compute per-bucket statistics and an order-independent checksum of all values."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = xxhash64(*LEDGER.columns, *(isnull(name) for name in LEDGER.columns))
    return bucketed.groupBy("block_bucket").agg(
        count("*").alias("row_count"),
        sum_amounts("value_usdc").alias("total_usdc"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        count_if(isnull("gas_used")).alias("null_gas_rows"),
        F.sum(row_hash.cast("decimal(20,0)")).alias("checksum"),
    )


def with_block_bucket(ledger: DataFrame) -> DataFrame:
    """Add the `block_bucket` partition column."""
    return ledger.withColumn(
        "block_bucket", floor_divide(col("block_number"), BLOCKS_PER_BUCKET)
    )


def verify_backup(manifest: DataFrame, ledger: DataFrame) -> None:
    """Raise `BackupMismatch` if the backup manifest does not match the ledger."""
    combined = manifest.unionByName(build_backup_manifest(with_block_bucket(ledger)))
    mismatch = (
        combined.groupBy(*manifest.columns).count().filter(col("count") != 2).first()
    )
    if mismatch:
        raise BackupMismatch(f"bucket {mismatch.block_bucket} differs from the ledger")


def back_up_ledger(backup_draft: Draft, ledger: DataFrame) -> DataFrame:
    """Stage a backup of the ledger and return its manifest.

    The backup is written to a new folder. The previous backup in the same store remains current
    until the new one is verified and committed.
    """
    path = backup_draft.new_path(LEDGER_BACKUP)
    # Rebalance to write one file per small bucket and split skewed buckets across tasks.
    bucketed = with_block_bucket(ledger).hint("rebalance", "block_bucket")
    bucketed.write.partitionBy("block_bucket").parquet(path)
    backup_draft.adopt(LEDGER_BACKUP, path)
    manifest = backup_draft.replace(
        BACKUP_MANIFEST, build_backup_manifest(backup_draft.read(LEDGER_BACKUP))
    ).rows
    verify_backup(manifest, ledger)
    return manifest
