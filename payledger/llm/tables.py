"""Readers for the corpus tables, each stored as `NAME.parquet` in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace

_HIDDEN_HTML_PATTERN = (
    r"(?is)<(script|style|head|nav)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)"
)
_LINE_BREAK_PATTERN = r"(?i)</?(?:p|div|br|li|tr|h[1-6])\b[^<>]*>"
_TAG_PATTERN = "<[^<>]*>"


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the corpus documents: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return _read_table(spark, data_dir, "documents")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in training data: `item_id` and `text`."""
    return _read_table(spark, data_dir, "benchmark")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages: `page_id`, `url` and `html`."""
    return _read_table(spark, data_dir, "pages")


def visible_text() -> Column:
    """Extract visible text from `html`. The result is approximate but enough for quality checks."""
    markup = regexp_replace("html", _HIDDEN_HTML_PATTERN, "")
    return regexp_replace(
        regexp_replace(markup, _LINE_BREAK_PATTERN, "\n"), _TAG_PATTERN, ""
    )
