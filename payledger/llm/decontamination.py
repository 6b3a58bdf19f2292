"""Detect benchmark contamination in training text and remove the matching spans or documents.

Words are sequences of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. An
n-gram is `ngram_size` consecutive words of a benchmark item, or all the words of a shorter item. A
word in a document is a hit if it falls within any occurrence of a benchmark n-gram.

The n-gram hashes are broadcast, so only matches are shuffled, not the corpus. Every match is
verified word by word. Only built-in Spark functions are used.

For all three operators:

- Null or empty text has no words, so a null or empty benchmark item has no n-grams.
- An item with a null `item_id` still produces hits but is not listed. Rows that share an ID are
  treated as one item.
- Results depend only on the text, so duplicate rows and null or reused IDs need no special handling.
- Texts are scanned in full, regardless of length. An empty corpus produces an empty result, and an
  empty benchmark produces no hits.
- Other columns pass through unless their names collide with an output column.
"""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from payledger.llm.frames import (
    ascii_lower,
    extend,
    extend_from_lookup,
    fingerprint,
    text_or_empty,
    temp_column_name,
    anti_join,
    materialise,
)
from payledger.operators.joins import union_by_name
from payledger.sources.scratch import materialize, write_scratch

SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
WORD_PATTERN = f"[^{SEPARATORS}]+"
WORD_START_PATTERN = f"(?<![^{SEPARATORS}])(?=[^{SEPARATORS}])"

NGRAM_SIZE = 13
CONTAMINATION_THRESHOLD = Fraction(1, 20)
# Prefix length in words for the hash prefilter, which eliminates nearly all candidate positions.
ANCHOR_WORDS = 4
# Benchmark n-grams exceeding this total size are broadcast in chunks, with one scan per chunk.
MAX_BROADCAST_BYTES = 128 << 20
_BYTES_PER_ENTRY = 96


def _text_key() -> Column:
    return fingerprint(text_or_empty())


def _words() -> Column:
    return regexp_extract_all(ascii_lower(text_or_empty()), lit(WORD_PATTERN), 0)


def _anchor_hash(start: Column, length: int) -> Column:
    return xxhash64(*(get("words", start + offset) for offset in range(length)))


def _benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return the distinct n-grams of each `item_id` as `words` arrays."""
    items = benchmark.select("item_id", _words().alias("words")).filter(
        size("words") > 0
    )
    starts = sequence(lit(1), greatest(size("words") - ngram_size + 1, lit(1)))
    return (
        items.withColumn("start", explode(starts))
        .select("item_id", F.slice("words", col("start"), ngram_size).alias("words"))
        .distinct()
    )


def _match_broadcast_ngrams(
    docs: DataFrame, ngrams: DataFrame, anchor_words: int
) -> DataFrame:
    """Find all occurrences of `ngrams`, which must be small enough to broadcast."""
    anchors = ngrams.select(
        _anchor_hash(lit(0), anchor_words).alias("anchor"),
        size("words").alias("length"),
    ).distinct()
    ngram_lookup = ngrams.groupBy(
        xxhash64("words").alias("window_hash"),
        array_join("words", " ").alias("wording"),
    ).agg(sort_array(collect_set("item_id")).alias("item_ids"))

    starts = sequence(lit(0), greatest(size("words") - anchor_words, lit(0)))
    candidate_ngram = F.slice("words", col("start") + 1, col("length"))
    return (
        docs.select(_text_key().alias("key"), _words().alias("words"))
        .withColumn("start", explode(starts))
        .withColumn("anchor", _anchor_hash(col("start"), anchor_words))
        .join(broadcast(anchors), "anchor")
        .filter(col("start") + col("length") <= size("words"))
        .withColumn("window_hash", xxhash64(candidate_ngram))
        .join(broadcast(ngram_lookup), "window_hash")
        .filter(array_join(candidate_ngram, " ") == col("wording"))
        .select("key", size("words").alias("n_words"), "start", "length", "item_ids")
    )


def _find_ngram_matches(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Find all occurrences of benchmark n-grams, broadcasting large benchmarks in chunks."""
    entry_bytes = octet_length(array_join("words", " ")) + _BYTES_PER_ENTRY
    ngrams = write_scratch(
        _benchmark_ngrams(benchmark, ngram_size),
        size=F.sum(entry_bytes),
        shortest=F.min(size("words")),
    )
    anchor_words = min(ANCHOR_WORDS, ngrams.measures["shortest"] or ngram_size)
    n_chunks = ceil((ngrams.measures["size"] or 1) / MAX_BROADCAST_BYTES)
    chunk_id = pmod(xxhash64("item_id", "words"), lit(n_chunks))
    scans = (
        _match_broadcast_ngrams(docs, ngrams.rows.filter(chunk_id == i), anchor_words)
        for i in range(n_chunks)
    )
    return union_by_name(*map(materialize, scans))


def _aggregate_hits_by_text(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int
) -> DataFrame:
    """Return `n_words`, hit `positions` and `item_ids` for each text `key` with hits."""
    if ngram_size < 1:
        raise ValueError("width must be at least 1")

    def span_to_positions(span: Column) -> Column:
        return sequence(span["start"], span["start"] + span["length"] - 1)

    def union_arrays(arrays: Column) -> Column:
        return sort_array(array_distinct(flatten(arrays)))

    aggregates = [
        union_arrays(
            transform(collect_set(struct("start", "length")), span_to_positions)
        ).alias("positions"),
        union_arrays(collect_set("item_ids")).alias("item_ids"),
    ]
    return materialise(
        docs.sparkSession,
        lambda: _find_ngram_matches(docs, benchmark, ngram_size)
        .groupBy("key", "n_words")
        .agg(*aggregates),
    ).rows


def _is_contaminated(positions: Column, n_words: Column, threshold: Fraction) -> Column:
    n_hit = array_size(positions).cast("bigint")
    return n_hit * threshold.denominator >= n_words.cast("bigint") * threshold.numerator


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Add `n_words`, `n_hit`, the sorted matching `item_ids` and `contaminated` to every row.

    A document is contaminated if it has hits and its ratio of hits to words is at least `threshold`.
    """
    hits = _aggregate_hits_by_text(docs, benchmark, ngram_size)

    def build_metric_columns(hit: Column) -> dict[str, Column]:
        contaminated = _is_contaminated(hit["positions"], hit["n_words"], threshold)
        return {
            "n_hit": coalesce(array_size(hit["positions"]), lit(0)).cast("bigint"),
            "item_ids": coalesce(hit["item_ids"], array()),
            "contaminated": coalesce(contaminated, lit(False)),
        }

    n_words = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    return extend_from_lookup(
        docs.withColumn("n_words", n_words), _text_key(), hits, build_metric_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = NGRAM_SIZE,
    threshold: Fraction = CONTAMINATION_THRESHOLD,
) -> DataFrame:
    """Drop the rows that `measure_contamination` flags as contaminated, leaving the rest unchanged."""
    contaminated = _is_contaminated(col("positions"), col("n_words"), threshold)
    return anti_join(
        docs,
        _text_key(),
        _aggregate_hits_by_text(docs, benchmark, ngram_size).filter(contaminated),
    )


def remove_benchmark_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = NGRAM_SIZE
) -> DataFrame:
    """Remove matched words and their trailing separators from `text`, keeping every row."""
    hits = _aggregate_hits_by_text(docs, benchmark, ngram_size)
    positions_col = temp_column_name()

    def remove_hits(segments: Column) -> dict[str, Column]:
        # Segment 0 holds the separator prepended below, plus any text before the first word.
        clean_positions = array_except(
            sequence(lit(-1), size(segments) - 2), positions_col
        )
        joined = array_join(
            transform(clean_positions, lambda position: segments[position + 1]), ""
        )
        return {
            "text": when(isnull(positions_col), col("text")).otherwise(
                substr(joined, lit(2))
            )
        }

    annotated = extend_from_lookup(
        docs, _text_key(), hits, lambda match: {positions_col: match["positions"]}
    )
    segments = split(concat(lit(" "), text_or_empty()), WORD_START_PATTERN)
    return extend(
        annotated, when(isnotnull(positions_col), segments), remove_hits
    ).drop(positions_col)
