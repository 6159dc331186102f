"""Batched piece tables (Crowley, 1998): each text is a list of descriptors over immutable buffers.

Edits only change the descriptors. No text bytes are copied until the result is materialized.
"""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from pagesift.llm.batches import sizes_to_offsets, text_buffer

BUFFER, START, LENGTH = range(3)


@dataclass(frozen=True)
class PieceTables:
    """Piece tables for a batch of texts, each with the same number of pieces.

    ``descriptors[text, piece]`` is ``(buffer, start, length)``, with start and length in bytes.
    """

    buffers: tuple[memoryview, ...]
    descriptors: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Create a single-piece table for each text, backed by the array's existing buffer."""
        data, offsets = text_buffer(texts)
        return cls(
            (data,),
            np.stack(
                [np.zeros_like(offsets[1:]), offsets[:-1], np.diff(offsets)], axis=1
            )[:, None],
        )

    def cut(self, piece_index: int, offsets: np.ndarray) -> Self:
        """Split one piece of each text at its row of ascending ``offsets``, relative to the start of the piece."""
        original = self.descriptors[:, piece_index]
        boundaries = np.column_stack(
            [np.zeros_like(original[:, LENGTH]), offsets, original[:, LENGTH]]
        )
        parts = np.repeat(original[:, None], boundaries.shape[1] - 1, axis=1)
        parts[..., START] += boundaries[:, :-1]
        parts[..., LENGTH] = np.diff(boundaries)
        return self._with(
            np.hstack(
                [
                    self.descriptors[:, :piece_index],
                    parts,
                    self.descriptors[:, piece_index + 1 :],
                ]
            )
        )

    def append(self, additions: Sequence[bytes], mask: np.ndarray) -> Self:
        """Append each addition to every text as a piece of a new buffer. Pieces are empty where ``mask`` is false."""
        sizes = np.array([len(addition) for addition in additions])
        new_pieces = np.empty((len(mask), len(sizes), 3), np.int64)
        new_pieces[..., BUFFER], new_pieces[..., START] = (
            len(self.buffers),
            sizes_to_offsets(sizes)[:-1],
        )
        new_pieces[..., LENGTH] = np.outer(mask, sizes)
        return type(self)(
            (*self.buffers, memoryview(b"".join(additions))),
            np.hstack([self.descriptors, new_pieces]),
        )

    def arrange(self, piece_indices: np.ndarray) -> Self:
        """Select and reorder each text's pieces according to its row of ``piece_indices``."""
        return self._with(
            np.take_along_axis(self.descriptors, piece_indices[..., None], axis=1)
        )

    def texts(self) -> pa.Array:
        """Materialize the texts as an Arrow string array. All splits must be on character boundaries."""
        data = b"".join(view for views in self._views() for view in views)
        offsets = sizes_to_offsets(self.descriptors[..., LENGTH].sum(axis=1)).astype(
            np.int32
        )
        return pa.Array.from_buffers(
            pa.string(),
            len(offsets) - 1,
            [None, pa.py_buffer(offsets), pa.py_buffer(data)],
        )

    def sha256(self) -> pa.Array:
        """Return each text's SHA-256 hex digest, computed incrementally from the buffers without copying."""
        digests = [hashlib.sha256() for _ in self.descriptors]
        for digest, views in zip(digests, self._views()):
            for view in views:
                digest.update(view)
        return pa.array([digest.hexdigest() for digest in digests], pa.string())

    def _views(self) -> Iterator[list[memoryview]]:
        for pieces in self.descriptors.tolist():
            yield [
                self.buffers[buffer][start : start + length]
                for buffer, start, length in pieces
            ]

    def _with(self, descriptors: np.ndarray) -> Self:
        return type(self)(self.buffers, descriptors)
