"""Compute exact token counts without tokenizing the full corpus.

A text's token count is the sum of its pre-tokens' subword counts, and a corpus has far fewer
distinct pre-tokens than occurrences. Each distinct pre-token is therefore encoded once, and its
subword count is weighted by its frequency in each text. Per-text token ids are never materialized.

The join of frequencies to subword counts is skewed: hot keys account for nearly all rows. They are
identified by sampling, broadcast, and joined map-side. All other pre-tokens go through a shuffle,
so any vocabulary size is supported, and sampling affects performance but never the counts.
"""

import json
import os
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    floor,
    inline,
    lit,
    log2,
    monotonically_increasing_id,
    octet_length,
)
from tokenizers import Tokenizer

from payledger.llm.batches import (
    to_list_array,
    lengths_to_segment_ids,
    segment_sums,
    chunk_text_batches,
)
from payledger.llm.frames import (
    extend_from_lookup,
    fingerprint,
    sample_rows,
    text_or_empty,
    materialise,
)
from payledger.llm.pre_tokens import PreTokenizer
from payledger.operators.joins import lookup_join
from payledger.sources.files import HadoopFiles
from payledger.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
HOT_KEY_SAMPLE = 20_000
# Together these limit the broadcast size to about 40 MB.
MAX_COMMON = 1_000_000
MAX_COMMON_BYTES = 32

_FREQUENCIES_SCHEMA = (
    "key binary, n_common bigint, rare array<string>, frequencies array<bigint>"
)


def default_tokenizer_path() -> str:
    """Return the URI of the 50k byte-level BPE tokenizer in `TOKENIZER_DIR`."""
    return "file://" + os.path.abspath(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )


def _get_special_tokens(tokenizer_json: str) -> list[str]:
    """Validate that the tokenizer splits text like `PreTokenizer` and return its special tokens."""
    config = json.loads(tokenizer_json)
    pre_tokenizer_config = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer_config.get("type") != "ByteLevel"
        or pre_tokenizer_config["add_prefix_space"]
        or not pre_tokenizer_config.get("use_regex", True)
        or any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
    ):
        raise ValueError(
            "only byte-level tokenizers that leave the text as it is are supported"
        )
    return [token["content"] for token in added_tokens]


def _with_subword_counts(
    distinct_pre_tokens: DataFrame, tokenizer_json: str
) -> DataFrame:
    """Return each `pre_token` with its subword count in `pieces`."""

    @arrow_udf("bigint")
    def count_subwords(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        encode = partial(tokenizer.encode, add_special_tokens=False)
        for pre_tokens in batches:
            yield pa.array(
                [len(encode(pre_token)) for pre_token in pre_tokens.to_pylist()],
                pa.int64(),
            )

    return distinct_pre_tokens.select(
        "pre_token", count_subwords("pre_token").alias("pieces")
    )


def _count_pre_tokens(special: list[str], batches: Batches) -> Batches:
    """Yield pre-token frequencies for each chunk of texts."""
    pre_tokenizer = PreTokenizer(special)
    for chunk in chunk_text_batches(batches):
        pre_tokens = pre_tokenizer.split(chunk["text"])
        yield pa.record_batch(
            {
                "pre_token": pre_tokens.vocabulary,
                "frequency": np.bincount(pre_tokens.ids),
            }
        )


def _common_subword_counts(texts: DataFrame, tokenizer_json: str) -> dict[str, int]:
    """Return subword counts for up to `MAX_COMMON` of a sample's most frequent short pre-tokens."""
    count_frequencies = partial(_count_pre_tokens, _get_special_tokens(tokenizer_json))
    sampled = materialize(
        sample_rows(texts.select("text"), HOT_KEY_SAMPLE)
        .mapInArrow(count_frequencies, "pre_token string, frequency bigint")
        .filter(octet_length("pre_token") <= MAX_COMMON_BYTES)
        .groupBy("pre_token")
        .agg(floor(log2(F.sum("frequency"))).alias("level"))
    )
    min_level, cumulative_count = None, 0
    for level, level_count in sorted(
        sampled.groupBy("level").count().collect(), reverse=True
    ):
        cumulative_count += level_count
        if cumulative_count <= MAX_COMMON:
            min_level = level
    common = sampled.filter(col("level") >= lit(min_level))
    pre_tokens, subword_counts = (
        _with_subword_counts(common, tokenizer_json).toArrow().columns
    )
    return dict(zip(pre_tokens.to_numpy(), subword_counts.to_numpy().tolist()))


def _count_common_tokens(
    special: list[str], common: Broadcast, batches: Batches
) -> Batches:
    """Yield each text's token count from common pre-tokens and its rare pre-token frequencies."""
    pre_tokenizer = PreTokenizer(special)
    get_subword_count = common.value.get
    for chunk in chunk_text_batches(batches):
        pre_tokens = pre_tokenizer.split(chunk["text"])
        vocabulary = pre_tokens.vocabulary.to_numpy(zero_copy_only=False)
        subword_counts = np.fromiter(
            map(get_subword_count, vocabulary, repeat(0)), np.int64
        )[pre_tokens.ids]
        is_rare = subword_counts == 0
        stride = max(1, len(vocabulary))
        pair_ids, frequencies = np.unique(
            lengths_to_segment_ids(pre_tokens.counts)[is_rare] * stride
            + pre_tokens.ids[is_rare],
            return_counts=True,
        )
        lengths = np.bincount(pair_ids // stride, minlength=chunk.num_rows)
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "n_common": segment_sums(subword_counts, pre_tokens.counts),
                "rare": to_list_array(
                    pre_tokens.vocabulary.take(pair_ids % stride), lengths
                ),
                "frequencies": to_list_array(frequencies, lengths),
            }
        )


def _count_tokens_by_text(texts: DataFrame, tokenizer_json: str) -> DataFrame:
    """Compute `n_tokens` for each distinct `key`."""
    common = texts.sparkSession.sparkContext.broadcast(
        _common_subword_counts(texts, tokenizer_json)
    )
    count_common = partial(
        _count_common_tokens, _get_special_tokens(tokenizer_json), common
    )
    row_id = monotonically_increasing_id()
    partial_counts = materialize(
        texts.mapInArrow(count_common, _FREQUENCIES_SCHEMA).withColumn("row", row_id)
    )
    common.destroy()

    rare_pre_tokens = partial_counts.select(
        "row", inline(arrays_zip("rare", "frequencies")).alias("pre_token", "frequency")
    )
    subword_counts = _with_subword_counts(
        rare_pre_tokens.select("pre_token").distinct(), tokenizer_json
    )
    rare_counts = (
        lookup_join(rare_pre_tokens, subword_counts, "pre_token")
        .groupBy("row")
        .agg(F.sum(col("frequency") * col("pieces")).alias("n_rare"))
    )
    joined = partial_counts.join(rare_counts, "row", "left")
    return joined.selectExpr(
        "key", "n_common + coalesce(n_rare, 0) AS n_tokens"
    ).distinct()


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add `n_tokens`, each text's token count under a byte-level BPE `tokenizers` file.

    No BOS or EOS token is added, and a special token within a text counts as one token. Texts are
    shuffled only if they are used downstream.

    - Null or empty texts have zero tokens. Long texts are never truncated.
    - Counts depend only on the text, regardless of row ids or duplicates.
    - Empty input produces empty output.
    - Other columns are preserved. An existing `n_tokens` column is overwritten.
    """
    spark = docs.sparkSession
    key = fingerprint(text_or_empty())
    tokenizer_json = HadoopFiles(spark).read_text(
        tokenizer_path or default_tokenizer_path()
    )
    texts = docs.select(key.alias("key"), text_or_empty().alias("text"))
    counts = materialise(
        spark, lambda: _count_tokens_by_text(texts, tokenizer_json)
    ).rows
    return extend_from_lookup(
        docs, key, counts, lambda match: {"n_tokens": match["n_tokens"]}
    )
