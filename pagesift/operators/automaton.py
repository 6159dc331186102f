"""Executor-side keyword matching on Arrow batches."""

import sys
from collections.abc import Iterator
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_BYTES_PER_PASS = 2**20
_BYTES_AT_A_TIME = 2**17


class KeywordAutomaton:
    """Matches keywords in one Aho-Corasick pass per scope, so keywords in other scopes add no search cost.

    Matching runs on UTF-8 bytes decoded as Latin-1, which is equivalent to matching whole characters.
    Only the automaton for the scope with the most keywords stays cached. The others are built on demand, one at a time.
    """

    def __init__(self, keywords: pa.Table):
        patterns = keywords["keyword"].unique()
        scopes = keywords["scope"].unique()
        self._keywords = keywords
        self._scopes = pd.Index(scopes.to_pylist(), dtype=object)
        self._sizes = pc.binary_length(patterns).to_numpy()
        self._longest = int(self._sizes.max(initial=0))
        search_keys = self._search_of(
            _lookup_indices(keywords["scope"], scopes),
            _lookup_indices(keywords["keyword"], patterns),
        )
        self._rows = np.argsort(search_keys, kind="stable")
        self._searches = search_keys[self._rows]
        self._patterns = keywords["keyword"].take(self._rows)
        self._scope_starts = np.searchsorted(
            self._searches, self._search_of(np.arange(len(scopes) + 1), 0)
        )
        self._fullest = np.diff(self._scope_starts).argmax() if len(scopes) else None
        self._automata: dict[int, ahocorasick.Automaton] = {}

    def match(self, lines: pa.ListArray, scopes: pa.ListArray) -> pa.ListArray:
        """Return the matching keyword rows within each text's scopes, along with their ``hits`` counts.

        Each text is searched once for each of its scopes that has keywords, in small chunks ordered by scope.
        """
        scope_idx = self._scopes.get_indexer(
            scopes.flatten().to_numpy(zero_copy_only=False)
        )
        text_idx, scope_idx = (
            scopes.value_parent_indices().to_numpy()[scope_idx >= 0],
            scope_idx[scope_idx >= 0],
        )
        scope_order = np.argsort(scope_idx, kind="stable")
        chunk_ids = (
            np.cumsum(_text_bytes(lines)[text_idx[scope_order]]) // _BYTES_AT_A_TIME
        )
        chunks = np.split(scope_order, np.flatnonzero(np.diff(chunk_ids)) + 1)
        matches = pa.concat_arrays(
            [
                self._match_few(lines.take(text_idx[chunk]), scope_idx[chunk])
                for chunk in chunks
            ]
        )
        matches = matches.take(np.argsort(scope_order))
        offsets = matches.offsets.take(
            np.searchsorted(text_idx, np.arange(len(lines) + 1))
        )
        return pa.ListArray.from_arrays(offsets, matches.values)

    def _match_few(self, lines: pa.ListArray, scope_idx: np.ndarray) -> pa.ListArray:
        """Like ``match``, but for a chunk of texts that each have a single scope, given by index."""
        line_to_text = lines.value_parent_indices().to_numpy()
        n_patterns = len(self._sizes)
        occurrences = np.concatenate(
            [*self._occurrences(lines.flatten(), scope_idx[line_to_text])]
        )
        line_idx, pattern_idx = divmod(pd.unique(occurrences), n_patterns)
        match_keys, hits = np.unique(
            line_to_text[line_idx] * n_patterns + pattern_idx, return_counts=True
        )
        text_idx, pattern_idx = divmod(match_keys, n_patterns)
        search_keys = self._search_of(scope_idx[text_idx], pattern_idx)
        starts, ends = (
            np.searchsorted(self._searches, search_keys, side)
            for side in ("left", "right")
        )
        match_idx = np.repeat(np.arange(len(match_keys)), ends - starts)
        positions = np.repeat(
            ends - np.cumsum(ends - starts), ends - starts
        ) + np.arange(len(match_idx))
        rows = self._keywords.take(self._rows[positions]).append_column(
            "hits", pa.array(hits[match_idx], pa.int64())
        )
        structs = pa.StructArray.from_arrays(
            [column.combine_chunks() for column in rows.columns], rows.column_names
        )
        offsets = np.searchsorted(
            text_idx[match_idx], np.arange(len(lines) + 1)
        ).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, structs)

    def _search_of(
        self, scope_idx: np.ndarray, pattern_idx: np.ndarray | int
    ) -> np.ndarray:
        return scope_idx.astype(np.int64) * len(self._sizes) + pattern_idx

    def _occurrences(
        self, lines: pa.Array, scope_idx: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield arrays of matches encoded as ``line * number of patterns + pattern``.

        Consecutive lines with the same scope are concatenated and searched together.
        """
        bounds = np.append(
            0, np.cumsum(pc.binary_length(lines).to_numpy(), dtype=np.int64)
        )
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(lines)], lines), pa.scalar("", lines.type)
        )
        data = memoryview(joined[0].as_buffer())
        for start_line, end_line in pairwise(
            [*np.flatnonzero(np.diff(scope_idx, prepend=-1)), len(lines)]
        ):
            automaton = self._automaton_of(scope_idx[start_line])
            stop = bounds[end_line]
            for offset in range(
                bounds[start_line], stop if len(automaton) else 0, _BYTES_PER_PASS
            ):
                text = str(
                    data[offset : min(offset + _BYTES_PER_PASS + self._longest, stop)],
                    "latin-1",
                )
                last_byte, pattern = (
                    np.fromiter(chain.from_iterable(automaton.iter(text)), np.int64)
                    .reshape(-1, 2)
                    .T
                )
                if len(last_byte):
                    end = offset + last_byte + 1
                    line = np.searchsorted(bounds, end) - 1
                    yield pd.unique(
                        (line * len(self._sizes) + pattern)[
                            end - self._sizes[pattern] >= bounds[line]
                        ]
                    )
        yield np.add.outer(
            np.arange(len(lines)) * len(self._sizes), np.flatnonzero(self._sizes == 0)
        ).ravel()

    def _automaton_of(self, scope_idx: int) -> ahocorasick.Automaton:
        if scope_idx not in self._automata:
            self._automata = {
                idx: cached
                for idx, cached in self._automata.items()
                if idx == self._fullest
            }
            scope_rows = slice(*self._scope_starts[scope_idx : scope_idx + 2])
            automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
            for keyword, search_key in zip(
                self._patterns[scope_rows].to_pylist(),
                self._searches[scope_rows].tolist(),
            ):
                automaton.add_word(
                    keyword.encode().decode("latin-1"), search_key % len(self._sizes)
                )
            automaton.make_automaton()
            self._automata[scope_idx] = automaton
        return self._automata[scope_idx]


def match_tiles(
    batches: Iterator[tuple[pa.Array, pa.Array, pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Match keywords in ``(tile, keyword, lines, scopes)`` rows. Each tile's keywords must precede its texts."""
    current_tile = None
    keyword_chunks = []
    automaton = None
    for tiles, keywords, lines, scopes in batches:
        run_keys = tiles.to_numpy() * 2 + keywords.is_null().to_numpy(
            zero_copy_only=False
        )
        for start, end in pairwise(
            [0, *(np.flatnonzero(np.diff(run_keys)) + 1), len(run_keys)]
        ):
            if tiles[start] != current_tile:
                current_tile = tiles[start]
                keyword_chunks = [keywords[:0]]
                automaton = None
            if keywords[start].is_valid:
                keyword_chunks.append(keywords[start:end])
                yield pa.nulls(
                    end - start,
                    pa.list_(pa.struct([*keywords.type, ("hits", pa.int64())])),
                )
            else:
                automaton = automaton or KeywordAutomaton(
                    pa.Table.from_struct_array(pa.concat_arrays(keyword_chunks))
                )
                yield automaton.match(lines[start:end], scopes[start:end])


def _text_bytes(lines: pa.ListArray) -> np.ndarray:
    """Return the size of each text in bytes, including one byte per line terminator."""
    line_ends = np.append(
        0, np.cumsum(pc.binary_length(lines.flatten()).to_numpy() + 1)
    )
    return np.diff(
        line_ends[np.cumsum(lines.value_lengths().fill_null(0).to_numpy())], prepend=0
    )


def _lookup_indices(
    values: pa.Array | pa.ChunkedArray, value_set: pa.Array
) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
