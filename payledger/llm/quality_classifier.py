"""Weakly supervised document quality classifier (based on Ratner et al., 2016).

Heuristic labelling functions vote on every document, and a label model is fitted to the votes. Its
posteriors are used as soft labels to train a logistic regression on hashed features. The classifier
uses words and word shapes rather than votes, so it generalises beyond the heuristics.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, when

from payledger.llm.adam import adam_minimise
from payledger.llm.batches import (
    flatten_strings,
    hash_strings,
    lengths_to_segment_ids,
    split_words,
    chunk_text_batches,
)
from payledger.llm.frames import extend, sample_texts, text_or_empty
from payledger.llm.label_model import (
    LABELLERS,
    Labeller,
    LabelModel,
    fit_label_model,
    sigmoid,
)
from payledger.llm.text_measures import iter_texts

FEATURE_BITS = 18
MAX_TRAINING_TEXTS = 4_000
MAX_TRAINING_BYTES = 16 << 20
# Each labeller has three possible votes, so at most 3^12 (about 500,000) patterns are collected.
MAX_LABELLERS = 12

_STEPS, _RATE, _RIDGE = 120, 0.15, 2e-5
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WORD, _SHAPE, _LENGTH, _VARIETY = range(4)


class Features(NamedTuple):
    """Sparse matrix in COO format, with one row per text and one column per hashed feature."""

    height: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Multiply the matrix by a weight vector."""
        return np.bincount(self.rows, self.values * weights[self.slots], self.height)


def _word_shapes(words: pa.Array) -> np.ndarray:
    """Encode each word's length bucket and the character classes of its first and last bytes."""
    char_classes = np.minimum(np.arange(256), 128)
    for first, last in ("az", "AZ", "09"):
        char_classes[ord(first) : ord(last) + 1] = ord(first)
    encoded, offsets = flatten_strings(words)
    encoded = np.append(encoded, np.uint8(0))
    first = char_classes[encoded[offsets[:-1]]]
    last = char_classes[encoded[offsets[1:] - 1]]
    return np.minimum(np.diff(offsets) // 2, 8) << 16 | first << 8 | last


def hashed_features(texts: pa.Array) -> Features:
    """Build L2-normalised bags of words and shapes, plus length and lexical diversity buckets."""

    def hash_indices(namespace: int, values: np.ndarray) -> np.ndarray:
        hashes = (values.astype(np.uint64) * 4 + namespace + 1) * _HASH_MULTIPLIER
        return (hashes >> (64 - FEATURE_BITS)).astype(np.int64)

    def bag_of_words(
        vocab_indices: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = (
            lengths_to_segment_ids(words.counts) << FEATURE_BITS
            | vocab_indices[words.ids]
        )
        keys, counts = np.unique(keys, return_counts=True)
        rows = keys >> FEATURE_BITS
        return (
            rows,
            keys & ((1 << FEATURE_BITS) - 1),
            np.sqrt(counts / words.counts[rows]),
        )

    def one_hot(
        namespace: int, buckets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (
            np.arange(len(texts)),
            hash_indices(namespace, buckets),
            np.full(len(texts), 0.5),
        )

    words = split_words(texts)
    word_bag = bag_of_words(
        hash_indices(_WORD, hash_strings(pc.ascii_lower(words.vocabulary)))
    )
    diversity = np.bincount(word_bag[0], minlength=len(texts)) / np.maximum(
        words.counts, 1
    )
    feature_groups = (
        word_bag,
        bag_of_words(hash_indices(_SHAPE, _word_shapes(words.vocabulary))),
        one_hot(_LENGTH, np.log2(words.counts + 1).clip(max=8)),
        one_hot(_VARIETY, diversity * 8),
    )
    return Features(len(texts), *map(np.concatenate, zip(*feature_groups)))


class QualityModel(NamedTuple):
    """A label model and the logistic regression trained on its posteriors."""

    labels: LabelModel
    weights: np.ndarray
    bias: np.ndarray

    def probabilities(self, features: Features) -> np.ndarray:
        """Predict the probability that each text is high quality."""
        return sigmoid(features.times(self.weights) + self.bias)


def _votes(labellers: Sequence[Labeller]) -> Column:
    @arrow_udf("array<tinyint>")
    def apply_labellers(texts: pa.Array) -> pa.Array:
        votes = [
            [labeller.vote(text) for labeller in labellers]
            for text in iter_texts(texts)
        ]
        return pa.array(votes, pa.list_(pa.int8()))

    return apply_labellers(text_or_empty().cast("binary")).alias("votes")


def train_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    max_training_texts: int = MAX_TRAINING_TEXTS,
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> QualityModel:
    """Fit the label model on all rows, then train the classifier on a bounded sample.

    The sample has at most `max_training_texts` distinct texts and `max_training_bytes` bytes.
    Training is independent of row order. Empty input yields a model that always predicts 0.5.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"there must be between 1 and {MAX_LABELLERS} labellers")

    def to_vote_matrix(table: pa.Table) -> np.ndarray:
        return pc.list_flatten(table["votes"]).to_numpy().reshape(-1, len(labellers))

    patterns = (
        docs.select(_votes(labellers))
        .groupBy("votes")
        .count()
        .orderBy("votes")
        .toArrow()
    )
    label_model = fit_label_model(
        to_vote_matrix(patterns), patterns["count"].to_numpy()
    )
    model = QualityModel(label_model, np.zeros(1 << FEATURE_BITS), np.zeros(1))

    sampled_docs = sample_texts(docs, max_training_texts, max_training_bytes)
    sample = sampled_docs.select("*", _votes(labellers)).toArrow().sort_by("ticket")
    if not sample.num_rows:
        return model
    features = hashed_features(sample["text"].combine_chunks())
    targets = label_model.posterior(to_vote_matrix(sample))

    def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
        errors = (model.probabilities(features) - targets) / len(targets)
        gradient_terms = features.values * errors[features.rows]
        weight_gradient = np.bincount(
            features.slots, gradient_terms, len(model.weights)
        )
        return weight_gradient + _RIDGE * model.weights, errors.sum(keepdims=True)

    adam_minimise((model.weights, model.bias), compute_gradients, _STEPS, _RATE)
    return model


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add a quality `score` in [0, 1] and a `kept` flag for scores at or above `threshold`.

    - Null, empty and whitespace-only texts score 0. Long texts are not truncated.
    - Scores depend only on the text, not on the row id or the number of duplicates.
    - Empty input returns an empty DataFrame.
    - Existing `score` and `kept` columns are overwritten. Other columns are preserved.
    """

    @arrow_udf("double")
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            chunks = chunk_text_batches([pa.record_batch({"text": texts})])
            scores = [
                model.probabilities(hashed_features(chunk["text"])) for chunk in chunks
            ]
            yield pa.array(np.concatenate(scores))

    has_words = text_or_empty().rlike(r"[^\x20\x09-\x0D]")
    score_col = when(has_words, F.round(score_batches(text_or_empty()), 6)).otherwise(
        0.0
    )
    return extend(
        docs, score_col, lambda score: {"score": score, "kept": score >= threshold}
    )
