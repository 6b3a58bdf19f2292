"""A deployment's input tables, each stored as `NAME.parquet` in a single folder."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from payledger.sources import schemas
from payledger.sources.schemas import Table


@dataclass(frozen=True)
class InputTables:
    """Lazy readers for the input tables, each with its declared schema."""

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's path, which may be a single file or a folder."""
        return f"{str(self.folder).rstrip('/')}/{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        """Read a table using a fresh file listing."""
        return table.read(self.spark, self.path(table))

    @property
    def entries(self) -> DataFrame:
        """The registry's name hierarchy."""
        return self.read(schemas.ENTRIES)

    @property
    def notes(self) -> DataFrame:
        """Labelled values attached to registry entries."""
        return self.read(schemas.NOTES)

    @property
    def transfers(self) -> DataFrame:
        """The landed transfer log, as raw strings."""
        return self.read(schemas.TRANSFERS)

    @property
    def transfer_responses(self) -> DataFrame:
        """Raw explorer responses to requests for a wallet's transfers."""
        return self.read(schemas.TRANSFER_RESPONSES)

    @property
    def head_responses(self) -> DataFrame:
        """Raw explorer responses to chain height polls."""
        return self.read(schemas.HEAD_RESPONSES)

    @property
    def ledger(self) -> DataFrame:
        """The payments stored so far."""
        return self.read(schemas.LEDGER)

    @property
    def leaderboard(self) -> DataFrame:
        """The stored provider rows."""
        return self.read(schemas.EXPORTED_LEADERBOARD)

    @property
    def global_state(self) -> DataFrame:
        """The stored cursor."""
        return self.read(schemas.GLOBAL_STATE)

    @property
    def run_log(self) -> DataFrame:
        """One row per scheduled run."""
        return self.read(schemas.RUN_LOG)
