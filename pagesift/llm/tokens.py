"""Vectorised word tokenization of text batches into flat arrays, with hashing of arbitrary spans."""

import unicodedata

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagesift.llm.batches import sizes_to_offsets

_GAP, _LETTER, _SYMBOL, _IDEOGRAPH = range(4)
# The golden-ratio multiplier, and the two multipliers of the SplitMix64 finaliser.
_BASE = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


class Tokens:
    """Case-insensitive tokens for a batch of texts: runs of letters, marks and digits in any script.

    Each ideograph is a separate token. If ``symbols`` is set, runs of punctuation and symbols are also tokens.
    The tokens of text ``i`` have indices ``[bounds[i], bounds[i + 1])``.
    """

    def __init__(self, texts: pa.Array, *, symbols: bool = False):
        joined = "\n".join(texts.to_pylist()) + "\n"
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(
            np.intp
        )
        alphabet = np.flatnonzero(np.bincount(code_points))
        class_table = np.zeros(alphabet[-1] + 1, np.int8)
        casefold_table = np.zeros(alphabet[-1] + 1, np.uint64)
        class_table[alphabet] = [
            _classify_character(chr(code), symbols) for code in alphabet
        ]
        casefold_table[alphabet] = [
            ord(chr(code).lower().replace("ς", "σ")[0]) for code in alphabet
        ]

        char_classes = class_table[code_points]
        boundaries = np.flatnonzero(
            (np.diff(char_classes, prepend=np.int8(_GAP)) != 0)
            | (char_classes == _IDEOGRAPH)
        )
        start_indices = np.flatnonzero(char_classes[boundaries] != _GAP)
        self.starts = boundaries[start_indices]
        self.ends = boundaries[start_indices + 1]
        self._text_starts = sizes_to_offsets(pc.utf8_length(texts).to_numpy() + 1)
        self.bounds = np.searchsorted(self.starts, self._text_starts)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.bounds))

        # Prefix sums of a polynomial rolling hash give the hash of any span in constant time.
        powers = np.cumprod(np.broadcast_to(np.uint64(_BASE), len(code_points)))
        self._sums = np.zeros(len(code_points) + 1, np.uint64)
        np.cumsum(casefold_table[code_points] * powers, out=self._sums[1:])
        self._falling_powers = powers[::-1]
        self._inverse = np.uint64(pow(_BASE, -len(code_points), 2**64))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        return self.span_hashes(self.starts, self.ends)

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix_hashes(
            (self._sums[ends] - self._sums[starts])
            * self._falling_powers[starts]
            * self._inverse
        )

    def offsets(
        self, first: np.ndarray, last: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the zero-based character offsets ``[start, end)`` of each token range within its text."""
        text_start = self._text_starts[self.text[first]]
        return self.starts[first] - text_start, self.ends[last] - text_start

    def touched_by(
        self, text_indices: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return a boolean mask of the tokens that overlap any character span ``[start, end)``."""
        text_start = self._text_starts[text_indices]
        text_size = np.diff(self._text_starts)[text_indices]
        first = np.searchsorted(
            self.ends, text_start + np.clip(start, 0, text_size), "right"
        )
        stop = np.searchsorted(self.starts, text_start + np.clip(end, 0, text_size))
        n_starts, n_ends = (
            np.bincount(boundary[start < end], minlength=len(self) + 1)
            for boundary in (first, stop)
        )
        return np.cumsum(n_starts - n_ends)[:-1] > 0


def ngrams(
    hashes: np.ndarray, text_indices: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and hash of every token n-gram that does not cross a text boundary."""
    count = max(len(hashes) - n + 1, 0)
    ngram_hashes = hashes[:count]
    for shift in range(1, n):
        ngram_hashes = ngram_hashes * np.uint64(_BASE) + hashes[shift : shift + count]
    valid_starts = np.flatnonzero(text_indices[:count] == text_indices[n - 1 :])
    return valid_starts, ngram_hashes[valid_starts]


def mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in _MIX_MULTIPLIERS:
        values = (values ^ (values >> np.uint64(31))) * np.uint64(multiplier)
    return values


def buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).view(np.int64)


def _classify_character(character: str, symbols: bool) -> int:
    category = unicodedata.category(character)[0]
    if category in "LMN":
        return (
            _IDEOGRAPH if unicodedata.name(character, "").startswith("CJK") else _LETTER
        )
    return _SYMBOL if symbols and category in "PS" else _GAP
