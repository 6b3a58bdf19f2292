"""Remove boilerplate lines shared by many documents: menus, footers, notices and copied passages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    isnull,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
)

from payledger.llm.frames import (
    ascii_lower,
    document_key,
    extend,
    extend_from_lookup,
    fingerprint,
    text_or_empty,
    temp_column_name,
    materialise,
)
from payledger.operators.joins import lookup_join
from payledger.sources.scratch import materialize

WHITE_SPACE = " \t\n\v\f\r"


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return the document `key`, `position` and `line_hash` of every non-blank line."""
    lines_df = docs.select(document_key().alias("key"), "text").select(
        "key", posexplode(_split_lines()).alias("position", "line")
    )
    normalized_line = btrim(ascii_lower(col("line")), lit(WHITE_SPACE))
    return lines_df.filter(col("line").rlike(r"[^\x20\x09-\x0D]")).select(
        "key", "position", fingerprint(normalized_line).alias("line_hash")
    )


def _positions_to_drop(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return the `positions` of common lines for each document `key` that has any."""
    lines_df = materialize(_hash_lines(docs))
    # Spark first partitions by line and document, so very frequent lines do not cause skew.
    doc_counts_df = lines_df.groupBy("line_hash").agg(
        count_distinct("key").alias("documents")
    )
    common_hashes_df = materialize(
        doc_counts_df.filter(col("documents") >= min_documents).select("line_hash")
    )
    common_lines_df = lookup_join(lines_df, common_hashes_df, "line_hash", "semi")
    return common_lines_df.groupBy("key").agg(
        collect_set("position").alias("positions")
    )


def drop_common_lines(
    docs: DataFrame, min_documents: int = 10, with_counts: bool = True
) -> DataFrame:
    """Remove lines that appear in at least `min_documents` documents.

    Texts are split on `\\n`. Lines are compared after trimming whitespace and lowercasing A to Z.
    Remaining lines keep their original content and order. Every row is returned with its updated
    `text` and, if `with_counts` is set, `n_lines` (before removal) and `n_dropped`. Only built-in
    Spark functions are used.

    - Blank lines are always kept. A null or empty text is one blank line and is returned unchanged.
    - A document whose lines are all removed is kept with an empty text.
    - A document is a distinct (`doc_id`, text) pair, either of which may be null. Duplicate rows
      count once and are all returned. A line repeated within a document also counts once.
    - Texts are never truncated, and empty input produces empty output.
    - Other columns pass through unless they share a name with an output column.
    """
    if min_documents < 1:
        raise ValueError("min_documents must be at least 1")
    positions_df = materialise(
        docs.sparkSession, lambda: _positions_to_drop(docs, min_documents)
    ).rows
    dropped_col = temp_column_name()

    def build_outputs(lines: Column) -> dict[str, Column]:
        kept_positions = array_except(sequence(lit(0), size(lines) - 1), dropped_col)
        filtered_text = array_join(
            transform(kept_positions, lambda position: lines[position]), "\n"
        )
        text = when(isnull(dropped_col), col("text")).otherwise(filtered_text)
        counts = {
            "n_lines": size(lines).cast("bigint"),
            "n_dropped": coalesce(array_size(dropped_col), lit(0)).cast("bigint"),
        }
        return {"text": text} | (counts if with_counts else {})

    joined_df = extend_from_lookup(
        docs,
        document_key(),
        positions_df,
        lambda match: {dropped_col: match["positions"]},
    )
    return extend(joined_df, _split_lines(), build_outputs).drop(dropped_col)
