"""Per-document text statistics, computed lazily when a rule first needs them."""

import operator
import string
from collections import Counter
from collections.abc import Callable, Iterator
from itertools import islice

import pyarrow as pa

REPEAT_WINDOW = 8

SYMBOLS = b"#*$%&|<>"
SENTENCE_ENDS = (b".", b"!", b"?", b'"', b"'", b")")
# Blocklist of English insults.
INSULTS = frozenset(
    b"""asshole bastard bitch clown cretin dimwit disgusting dumbass idiot imbecile jerk loser
    moron pathetic scum scumbag slut stupid trash vermin whore worthless""".split()
)

_WHITE_SPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_LETTERS = string.ascii_letters.encode() + bytes(range(0xC0, 0x100))
_PUNCTUATION_AS_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


class Text:
    """A UTF-8 text and its words. `text[measure]` computes a measure on first use and caches it."""

    def __init__(self, encoded: bytes) -> None:
        self.encoded = encoded
        self.words = encoded.split()
        self._known: dict[Measure, int] = {}

    def __getitem__(self, measure: "Measure") -> int:
        if measure not in self._known:
            self._known[measure] = measure(self)
        return self._known[measure]

    def occurrences(self, byte_values: bytes) -> int:
        """Count the bytes in the text that match any of `byte_values`."""
        return len(self.encoded) - len(self.encoded.translate(None, byte_values))

    def lines(self) -> list[bytes]:
        """Return the non-blank lines."""
        return [line for line in self.encoded.split(b"\n") if line.strip()]


Measure = Callable[[Text], int]


def iter_texts(encoded: pa.Array) -> Iterator[Text]:
    """Iterate over a binary Arrow array as `Text` objects."""
    return (Text(value.as_py()) for value in encoded)


def n_words(text: Text) -> int:
    """Count words, delimited by ASCII whitespace."""
    return len(text.words)


def word_chars(text: Text) -> int:
    """Count code points, excluding ASCII whitespace."""
    return len(text.encoded) - text.occurrences(_WHITE_SPACE + _CONTINUATION_BYTES)


def n_symbols(text: Text) -> int:
    """Count symbols that are more common in markup, menus and spam than in prose."""
    return text.occurrences(SYMBOLS)


def n_letters(text: Text) -> int:
    """Count ASCII letters and all non-ASCII characters."""
    return text.occurrences(_LETTERS)


def n_capitals(text: Text) -> int:
    """Count uppercase ASCII letters."""
    return text.occurrences(string.ascii_uppercase.encode())


def n_lines(text: Text) -> int:
    """Count non-blank lines."""
    return len(text.lines())


def n_dup_lines(text: Text) -> int:
    """Count non-blank lines that duplicate an earlier line."""
    return text[n_lines] - len(set(text.lines()))


def n_sentence_lines(text: Text) -> int:
    """Count lines that end with terminal punctuation."""
    return sum(line.rstrip().endswith(SENTENCE_ENDS) for line in text.lines())


def n_function_words(text: Text) -> int:
    """Count words of up to three ASCII letters, as a proxy for articles and prepositions."""
    return sum(word.isalpha() for word in text.words if len(word) <= 3)


def top_word_count(text: Text) -> int:
    """Count occurrences of the most frequent word."""
    return max(Counter(text.words).values(), default=0)


def n_insults(text: Text) -> int:
    """Count words in `INSULTS`, ignoring case and surrounding punctuation."""
    words = text.encoded.lower().translate(_PUNCTUATION_AS_SPACE).split()
    return sum(map(INSULTS.__contains__, words))


def n_echoes(text: Text) -> int:
    """Count words that repeat the previous word."""
    return sum(map(operator.eq, text.words, text.words[1:]))


def n_repeat_words(text: Text) -> int:
    """Count words covered by any repeated 8-gram, including its first occurrence."""

    def iter_ngrams() -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(islice(text.words, offset, None) for offset in range(REPEAT_WINDOW))
        )

    # Fast path: most texts have no repeats, which hashes can confirm without storing the n-grams.
    if len(set(map(hash, iter_ngrams()))) > len(text.words) - REPEAT_WINDOW:
        return 0
    counts = Counter(iter_ngrams())
    starts = [start for start, ngram in enumerate(iter_ngrams()) if counts[ngram] > 1]
    ends = [*starts[1:], len(text.words)]
    return sum(min(end - start, REPEAT_WINDOW) for start, end in zip(starts, ends))


def n_distinct_words(text: Text) -> int:
    """Count distinct words."""
    return len(set(text.words))
