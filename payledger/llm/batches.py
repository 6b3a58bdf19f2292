"""Vectorised helpers for processing Arrow record batches within a task."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 2 << 20


def chunk_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about `CHUNK_BYTES` of `text` to bound memory usage."""
    for batch in batches:
        chunk_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // CHUNK_BYTES
        _, starts, lengths = np.unique(chunk_ids, return_index=True, return_counts=True)
        for start, length in zip(starts, lengths):
            yield batch.slice(start, length)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + length)`."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment. Empty segments sum to zero."""
    return np.diff(lengths_to_offsets(values)[lengths_to_offsets(lengths)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and list lengths of a numeric Arrow list array."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the strings and their boundary offsets."""
    _, offset_buffer, data = (binary := strings.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string that is deterministic across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, encoded), np.uint64, len(encoded))


class Words(NamedTuple):
    """Tokenised texts, stored as ordered `ids` into a `vocabulary` and word `counts` per text."""

    vocabulary: pa.Array
    ids: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    tokens = pc.ascii_split_whitespace(texts)
    encoded = pc.dictionary_encode(tokens.flatten())
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    counts = segment_sums(is_word, pc.list_value_length(tokens).to_numpy())
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], counts)
