"""Cached word-level encoding for tokenizers whose tokens never span whitespace.

Tokenizer libraries spend microseconds per word, and words repeat throughout a corpus. Each slice's words are
therefore deduplicated and looked up in a fixed-size cache. Only misses go to the library, many words per string.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pagesift.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    split_on_whitespace,
    text_buffer,
)
from pagesift.llm.tokens import buckets, mix_hashes

ID = np.dtype("<u4")
# ASCII punctuation, excluding the apostrophe and underscore because they can be part of a word.
PUNCTUATION = r"""!"#$%&()*+,-./:;<=>?@[\]^`{|}~"""

# Latin letters that have one-to-one case mappings and never combine with adjacent letters.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_SLOT_BITS = 20
_KEY_BYTES, _IDS_PER_SLOT = 24, 9
_WORDS_PER_STRING, _STRINGS_PER_CALL = 64, 64
_DIVIDER = " ^ "

Encode = Callable[[list[str]], list[list[int]]]


class WordCache:
    """A direct-mapped cache from words to token ids. Uses 44 MiB, or 64 MiB once any id requires 32 bits.

    Each slot stores the word's bytes as its key, so hash collisions cannot cause false hits.

    Set ``normalize`` if the tokenizer is case-insensitive and splits letters from punctuation. ``Word,`` is then
    looked up as ``word`` and ``,``, which nearly halves the number of distinct words in prose.
    """

    def __init__(self, encode: Encode, normalize: bool):
        self._encode, self._folds = encode, normalize
        self._keys = np.zeros((2**_SLOT_BITS, _KEY_BYTES // 8), np.uint64)
        self._values = np.zeros((2**_SLOT_BITS, 1 + _IDS_PER_SLOT), np.uint16)
        (self._divider,) = self._packed([_DIVIDER])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets."""
        distinct_words, word_indices, text_offsets = split_on_whitespace(texts)
        if self._folds:
            word_parts = _split_punctuation(distinct_words).dictionary_encode()
            ids, word_offsets = _gather_ids(
                *self._look_up(word_parts.dictionary), word_parts.indices.to_numpy()
            )
            word_offsets = word_offsets[::2]
        else:
            ids, word_offsets = self._look_up(distinct_words)
        ids, word_offsets = _gather_ids(ids, word_offsets, word_indices)
        return ids, word_offsets[text_offsets]

    def _look_up(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        keys, fits_key = _build_cache_keys(words)
        slots = buckets(
            mix_hashes(mix_hashes(mix_hashes(keys[:, 0]) + keys[:, 1]) + keys[:, 2]),
            _SLOT_BITS,
        )
        is_hit = fits_key & (self._keys.take(slots, axis=0) == keys).all(axis=1)
        values = self._values.take(slots[is_hit], axis=0)
        misses = np.flatnonzero(~is_hit)
        packed = list(self._encode_words(words.take(misses).to_pylist()))
        new_ids = np.frombuffer(b"".join(packed), ID)
        if new_ids.max(initial=0) > np.iinfo(self._values.dtype).max:
            self._values = self._values.astype(ID)

        sizes = np.empty(len(words), np.int64)
        sizes[is_hit], sizes[misses] = (
            values[:, 0],
            np.fromiter(map(len, packed), np.int64) // ID.itemsize,
        )
        ids = np.empty(sizes.sum(), ID)
        from_cache = np.repeat(is_hit, sizes)
        ids[from_cache], ids[~from_cache] = (
            values[:, 1:][np.arange(_IDS_PER_SLOT) < values[:, :1]],
            new_ids,
        )

        offsets = sizes_to_offsets(sizes)
        cacheable = misses[fits_key[misses] & (sizes[misses] <= _IDS_PER_SLOT)]
        to_insert = cacheable[np.unique(slots[cacheable], return_index=True)[1]]
        slots, sizes = slots[to_insert], sizes[to_insert]
        self._keys[slots], self._values[slots, 0] = keys[to_insert], sizes
        self._values[np.repeat(slots, sizes), concat_ranges(1, sizes)] = ids[
            concat_ranges(offsets[to_insert], sizes)
        ]
        return ids, offsets

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode words in delimited groups, or one by one if the delimiter's bytes also occur elsewhere in the ids."""
        for groups in batched(batched(words, _WORDS_PER_STRING), _STRINGS_PER_CALL):
            for group, packed in zip(groups, self._packed(map(_DIVIDER.join, groups))):
                encoded_words = packed.split(self._divider) if self._divider else []
                is_unambiguous = len(encoded_words) == len(
                    group
                ) and encoded_words == packed.rsplit(self._divider)
                yield from encoded_words if is_unambiguous else self._packed(group)

    def _packed(self, texts: Iterable[str]) -> list[bytes]:
        return [np.array(ids, ID).tobytes() for ids in self._encode(list(texts))]


def _split_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two strings: its lowercased letters and its trailing punctuation.

    Words that do not match this pattern are returned unchanged, followed by an empty string.
    """
    splittable = pc.match_substring_regex(
        words, f"^[{_LETTERS}]+[{re.escape(PUNCTUATION)}]*$"
    )
    words = pc.if_else(splittable, pc.utf8_lower(words), words)
    (data, word_offsets), trimmed = text_buffer(words), pc.if_else(
        splittable, pc.ascii_rtrim(words, PUNCTUATION), words
    )
    offsets = np.repeat(word_offsets, 2)[:-1]
    offsets[1::2] += pc.binary_length(trimmed).to_numpy()
    return pa.Array.from_buffers(
        pa.large_string(),
        2 * len(words),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _build_cache_keys(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return fixed-width prefix keys and a mask of the words that fit. Space padding is safe as words contain none."""
    padded = pc.binary_slice(
        pc.ascii_rpad(words, _KEY_BYTES).cast(pa.binary()), 0, _KEY_BYTES
    )
    keys = np.frombuffer(padded.buffers()[2], np.uint64, len(words) * _KEY_BYTES // 8)
    sizes = pc.binary_length(words).to_numpy()
    return keys.reshape(len(words), -1), sizes < _KEY_BYTES


def _gather_ids(
    ids: np.ndarray, offsets: np.ndarray, indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    sizes = np.diff(offsets).take(indices)
    return ids.take(concat_ranges(offsets.take(indices), sizes)), sizes_to_offsets(
        sizes
    )
