"""Vectorized pre-tokenization of text batches for a byte-level BPE tokenizer.

BPE merges apply only within a pre-token: a run of letters, digits or other symbols with an optional
leading space, a run of whitespace, or an English contraction. Boundaries depend only on adjacent
characters, so array operations find them many times faster than a regex.
"""

import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from payledger.llm.batches import Words, lengths_to_offsets

UNSEEN, LETTER, DIGIT, SIGN, WHITE_SPACE = range(5)
CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")
_CODE_POINTS = 0x110000


class PreTokenizer:
    """Splits texts as the tokenizer does, keeping each special token as a single pre-token."""

    def __init__(self, special_tokens: Sequence[str]) -> None:
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self._special = re.compile("|".join(map(re.escape, longest_first)) or "(?!)")
        self._kinds = np.full(_CODE_POINTS, UNSEEN, np.uint8)

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify each code point by probing `tokenizers`, since Unicode versions can differ."""
        splitter = ByteLevel(add_prefix_space=False)
        for code_point in np.unique(
            code_points[self._kinds.take(code_points) == UNSEEN]
        ):
            matching_classes = (
                char_class
                for char_class, sample in ((LETTER, "a"), (DIGIT, "1"), (SIGN, "!"))
                if len(splitter.pre_tokenize_str(sample + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, WHITE_SPACE)
        return self._kinds.take(code_points)

    def _starts(self, joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
        """Return the pre-token start offsets in the concatenated texts, plus the final end offset."""
        code_points = np.frombuffer(joined_text.encode("utf-32-le"), np.uint32)
        special_spans = [
            match.span()
            for start, end in zip(text_offsets, text_offsets[1:])
            for match in self._special.finditer(joined_text, start, end)
        ]
        # Splitting rules never cross the boundary of a text or special token.
        is_boundary = np.zeros(len(code_points) + 1, bool)
        is_boundary[text_offsets] = True
        is_boundary[np.array(special_spans, np.int64)] = True

        char_classes = self._kinds_of(code_points)
        is_start = is_boundary.copy()
        class_changes = (char_classes[1:] != char_classes[:-1]) & ~is_boundary[1:-1]
        is_start[1:-1] |= class_changes & (code_points[:-1] != ord(" "))
        is_start[:-2] |= class_changes & (char_classes[:-1] == WHITE_SPACE)
        for start in np.flatnonzero(is_start[:-1] & (code_points == ord("'"))):
            match = CONTRACTION.match(joined_text, start)
            if match and not is_boundary[start + 1 : match.end()].any():
                is_start[start + 1], is_start[match.end()] = False, True
        for start, end in special_spans:
            is_start[start + 1 : end] = False
        return np.flatnonzero(is_start)

    def split(self, texts: pa.Array) -> Words:
        """Split texts into pre-tokens. `texts` must not contain nulls."""
        joined_text = "".join(texts.to_pylist())
        text_offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
        starts = self._starts(joined_text, text_offsets)
        encoded = joined_text.encode() + b" "
        byte_offsets = np.flatnonzero(np.frombuffer(encoded, np.uint8) & 0xC0 != 0x80)[
            starts
        ]
        pre_tokens = pc.dictionary_encode(
            pa.LargeStringArray.from_buffers(
                len(starts) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(encoded)
            )
        )
        counts = np.diff(np.searchsorted(starts, text_offsets))
        return Words(
            pre_tokens.dictionary.cast(texts.type),
            pre_tokens.indices.to_numpy(),
            counts,
        )
