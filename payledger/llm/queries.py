"""Queries that run each operator with production parameters on the full tables in a directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    when,
)

from payledger.llm import jaccard_join
from payledger.llm import text_measures as m
from payledger.llm.decontamination import measure_contamination
from payledger.llm.frames import text_or_empty
from payledger.llm.language_id import identify_language, train_language_model
from payledger.llm.line_dedup import drop_common_lines
from payledger.llm.packing import pack_sequences
from payledger.llm.quality_classifier import score_quality, train_quality_model
from payledger.llm.quality_rules import (
    apply_quality_rules,
    n_base_failures,
    plan_cascade,
)
from payledger.llm.sharding import assign_shards, equal_text_links, text_size
from payledger.llm.tables import (
    read_benchmark,
    read_documents,
    read_pages,
    visible_text,
)
from payledger.llm.token_counts import count_tokens
from payledger.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from payledger.sources.scratch import materialize

URL_RULES = (
    UrlRule(ALLOW, "com", "/"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
FOLDS, HELD_OUT_FOLD = 4, 2
TOKEN_LIMIT = 512


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide whether to crawl each URL, labelling pages that fail the quality rules as bad."""
    texts = read_pages(spark, data_dir).select(
        "page_id", "url", visible_text().alias("text")
    )
    is_bad = when(isnotnull("text"), ~col("kept")).alias("is_bad")
    quality_results = apply_quality_rules(texts, plan_cascade(texts))
    labelled_pages = materialize(quality_results.select("page_id", "url", is_bad))
    return classify_urls(labelled_pages, col("is_bad"), URL_RULES).select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return the positions of their tokens."""
    return pack_sequences(count_tokens(read_documents(spark, data_dir)))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap, with a count and digest of the matching items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return measure_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates."""
    return jaccard_join.near_duplicate_groups(read_documents(spark, data_dir))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards of similar byte size, co-locating exact duplicates."""
    docs = read_documents(spark, data_dir)
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    manifest = docs.select("doc_id", text_size().alias("size"), checksum)
    return assign_shards(manifest, equal_text_links(docs)).select(
        *manifest.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality with a classifier trained on weak labels from the same corpus."""
    docs = read_documents(spark, data_dir)
    return score_quality(docs, train_quality_model(docs)).select(
        "doc_id", "score", "kept"
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of four folds out of training."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % FOLDS
    docs = read_documents(spark, data_dir).withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = train_language_model(docs.filter(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document."""
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    doc_counts = count_tokens(
        read_documents(spark, data_dir).withColumn("n_bytes", n_bytes)
    )
    over_limit = (col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return doc_counts.select("doc_id", "n_bytes", "n_tokens", over_limit)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures and whether it passes the quality rules."""
    docs = read_documents(spark, data_dir)
    base_measures = (
        m.n_words,
        m.word_chars,
        m.n_symbols,
        m.n_dup_lines,
        m.n_repeat_words,
    )
    return apply_quality_rules(
        docs, plan_cascade(docs), (*base_measures, n_base_failures)
    ).select(
        "doc_id",
        *(measure.__name__ for measure in base_measures),
        (col("n_base_failures") > 0).alias("base_failed"),
        "kept",
    )


def common_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line deduplication counts and a digest of the remaining text."""
    cleaned_docs = drop_common_lines(read_documents(spark, data_dir))
    digest = sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned_docs.select("doc_id", "n_lines", "n_dropped", digest)
