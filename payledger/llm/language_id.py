"""Language identification with a byte-level convolutional network over the full text.

Each text is split into fixed-length windows that overlap just enough to cover every filter
position. The prediction is the language with the highest mean probability, with each window
weighted by its letter count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    create_map,
    explode,
    isnotnull,
    length,
    lit,
    pmod,
    sequence,
    substr,
    when,
    xxhash64,
)

from payledger.llm.batches import (
    flatten_strings,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    chunk_text_batches,
)
from payledger.llm.byte_network import MAX_FILTER_WIDTH, ByteNetwork, train_network
from payledger.llm.frames import extend, text_or_empty
from payledger.operators.ordering import top_n_per_group

UNDETERMINED = "und"
WINDOW_BYTES = 128
STRIDE = WINDOW_BYTES - MAX_FILTER_WIDTH + 1
MAX_TRAINING_WINDOWS = 40_000
MAX_LANGUAGES = 1_000


class LanguageModel(NamedTuple):
    """A trained language classifier and its language labels, in class index order."""

    languages: list[str]
    network: ByteNetwork | None


def _has_letter() -> Column:
    return text_or_empty().rlike(r"\p{L}")


def byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return zero-padded, ASCII-lowercased byte windows covering each text, and the count per text."""
    encoded, offsets = flatten_strings(texts)
    window_counts = np.maximum(1, -(-np.diff(offsets) // STRIDE))
    text_indices = lengths_to_segment_ids(window_counts)
    starts = offsets[text_indices] + STRIDE * concat_ranges(
        np.zeros_like(window_counts), window_counts
    )
    padded = np.frombuffer(encoded.tobytes().lower() + bytes(WINDOW_BYTES), np.uint8)
    in_bounds = np.arange(WINDOW_BYTES) < (offsets[text_indices + 1] - starts)[:, None]
    return sliding_window_view(padded, WINDOW_BYTES)[starts] * in_bounds, window_counts


def _sample_training_windows(labelled_df: DataFrame, max_windows: int) -> pa.Table:
    """Sample distinct windows by hash across all texts, with an equal quota per language."""
    texts_df = labelled_df.filter(isnotnull("lang") & _has_letter()).select(
        col("lang").cast("string").alias("lang"),
        text_or_empty().cast("binary").alias("text"),
    )
    windows_per_text = ceil(length("text") / STRIDE)
    window_counts = (
        texts_df.groupBy("lang")
        .agg(F.sum(windows_per_text))
        .limit(MAX_LANGUAGES + 1)
        .collect()
    )
    if len(window_counts) > min(MAX_LANGUAGES, max_windows):
        raise ValueError(
            f"at most {min(MAX_LANGUAGES, max_windows)} languages can be learnt"
        )
    if not window_counts:
        return texts_df.toArrow()
    quota = max_windows // len(window_counts)
    # Downsample to twice the quota first, so the shuffle stays small regardless of corpus size.
    sample_rates = create_map(
        *(lit(x) for lang, count in window_counts for x in (lang, 2 * quota / count))
    )
    hash_fraction = pmod(xxhash64("text"), lit(1 << 52)) / (1 << 52)
    starts = explode(sequence(lit(1), length("text"), lit(STRIDE)))
    sampled_df = (
        texts_df.withColumn("start", starts)
        .select("lang", substr("text", "start", lit(STRIDE)).alias("text"))
        .filter(hash_fraction < sample_rates[col("lang")])
        .distinct()
    )
    return top_n_per_group(sampled_df, "lang", [hash_fraction, "text"], quota).toArrow()


def train_language_model(
    labelled_df: DataFrame, max_training_windows: int = MAX_TRAINING_WINDOWS
) -> LanguageModel:
    """Train a classifier from `text` and `lang` on at most `max_training_windows` sampled windows.

    Rows with a null language or no letters are ignored. The model does not depend on row order or
    on any other column.
    """
    sample = _sample_training_windows(labelled_df, max_training_windows)
    if not sample.num_rows:
        return LanguageModel([], None)
    sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
    labels = pc.dictionary_encode(sample["lang"].combine_chunks())
    windows, _ = byte_windows(sample["text"].combine_chunks())
    network = train_network(windows, labels.indices.to_numpy())
    return LanguageModel(labels.dictionary.to_pylist(), network)


def _mean_probabilities(network: ByteNetwork, texts: pa.Array) -> np.ndarray:
    windows, window_counts = byte_windows(texts)
    is_letter = ((windows >= ord("a")) & (windows <= ord("z"))) | (windows >= 0x80)
    weighted_probs = network.probabilities(windows) * (
        is_letter.sum(axis=1, keepdims=True) + 1e-6
    )
    totals = np.add.reduceat(weighted_probs, lengths_to_offsets(window_counts)[:-1])
    return totals / totals.sum(axis=1, keepdims=True)


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its probability `score`, without a shuffle.

    - A text that is null or has no letters gets `und` with score 0, as does every text if the model
      has no languages.
    - Texts are never truncated. Ties go to the language whose name sorts first.
    - Predictions depend only on the text, not on other columns or duplicate rows. Empty input
      produces empty output.
    - Existing `lang_pred` and `score` columns are overwritten. Other columns pass through.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), "score": lit(0.0)})

    @arrow_udf("lang string, score double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = chunk_text_batches([pa.record_batch({"text": texts})])
            mean_probs = np.concatenate(
                [_mean_probabilities(model.network, c["text"]) for c in chunks]
            )
            predicted_langs = pa.array(model.languages).take(mean_probs.argmax(axis=1))
            yield pa.StructArray.from_arrays(
                [predicted_langs, mean_probs.max(axis=1)], ["lang", "score"]
            )

    def build_outputs(prediction: Column) -> dict[str, Column]:
        return {
            "lang_pred": coalesce(prediction["lang"], lit(UNDETERMINED)),
            "score": coalesce(F.round(prediction["score"], 4), lit(0.0)),
        }

    return extend(docs, when(_has_letter(), predict(text_or_empty())), build_outputs)
