"""The fill-in-the-middle transformation (Bavarian et al., 2022) and its inverse, implemented with piece tables.

Each text starts as one piece descriptor and is split into three. The sentinels add three more, and each form is a
permutation of the six. Restoring splits an output at its sentinels and applies the inverse permutation.
Both directions are narrow transformations and need no shuffle.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from itertools import permutations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    isnotnull,
    lit,
    when,
)

from pagesift.llm.batches import (
    release_memory,
    slice_by_bytes,
    to_struct_array,
    text_buffer,
    sanitized_text,
)
from pagesift.llm.piece_table import PieceTables
from pagesift.operators.joins import unique_column_name

PREFIX, MIDDLE, SUFFIX, PREFIX_MARK, MIDDLE_MARK, SUFFIX_MARK = range(6)
# The order of the pieces in each form. Sentinels are empty in the plain form.
FORMS = {
    "plain": (PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE, SUFFIX_MARK, SUFFIX),
    "psm": (PREFIX_MARK, PREFIX, SUFFIX_MARK, SUFFIX, MIDDLE_MARK, MIDDLE),
    "spm": (SUFFIX_MARK, SUFFIX, PREFIX_MARK, PREFIX, MIDDLE_MARK, MIDDLE),
}
_PLAIN, _PSM, _SPM = range(len(FORMS))
_ORDERS = np.array(list(FORMS.values()))
_INVERSE_ORDERS = np.argsort(_ORDERS)


@dataclass(frozen=True)
class InfillRule:
    """Infilling settings: ``percent`` of the texts are transformed, and ``spm_percent`` of those put the suffix first.

    A token is a word with its leading ASCII whitespace, or a text's trailing whitespace. Texts are split at token
    boundaries. The split points and form are derived from the SHA-256 of ``<seed>:<doc_id>``, so they are
    deterministic across runs.
    """

    percent: int = 50
    spm_percent: int = 50
    seed: int = 0
    prefix_mark: str = "<P>"
    middle_mark: str = "<M>"
    suffix_mark: str = "<S>"

    def __post_init__(self):
        if not (0 <= self.percent <= 100 and 0 <= self.spm_percent <= 100):
            raise ValueError("a percentage must lie between 0 and 100")
        # Reject overlapping sentinels: a piece and its adjacent sentinel could form another, making restore impossible.
        has_prefix_conflict = any(
            mark.startswith(other) for mark, other in permutations(self.marks, 2)
        )
        if has_prefix_conflict or any(
            mark[0] in other[1:] for mark in self.marks for other in self.marks
        ):
            raise ValueError(
                "no sentinel may begin with another, or hold the first character of any further on"
            )

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.prefix_mark, self.middle_mark, self.suffix_mark

    def transform(self, texts: pa.Array, doc_ids: pa.Array) -> pa.StructArray:
        hashes, (data, bounds) = self._draws(doc_ids), text_buffer(texts)
        is_ineligible = (np.diff(bounds) == 0) | (self._find_marks(texts) >= 0).any(
            axis=1
        )
        is_plain = is_ineligible | (hashes[:, 2] % 100 >= self.percent)
        form = np.select(
            [is_plain, hashes[:, 3] % 100 < self.spm_percent], [_PLAIN, _SPM], _PSM
        )
        n_tokens, byte_splits, char_splits = _compute_split_points(
            np.frombuffer(data, np.uint8), bounds, hashes[:, :2]
        )
        pieces = (
            PieceTables.of(texts)
            .cut(0, byte_splits)
            .append([mark.encode() for mark in self.marks], ~is_plain)
        )
        output = pieces.arrange(_ORDERS[form])
        return to_struct_array(
            n_tokens=n_tokens,
            form=pa.array(list(FORMS)).take(form),
            prefix_chars=pa.array(char_splits[:, 0], mask=is_plain),
            middle_chars=pa.array(char_splits[:, 1] - char_splits[:, 0], mask=is_plain),
            output=output.texts(),
            output_sha256=output.sha256(),
        )

    def restore(self, outputs: pa.Array, forms: pa.Array) -> pa.StructArray:
        form = pc.index_in(forms, pa.array(list(FORMS))).fill_null(-1).to_numpy()
        mark_order = _ORDERS[form][:, ::2] - PREFIX_MARK
        has_marks = (form != _PLAIN)[:, None]
        starts = (
            np.take_along_axis(self._find_marks(outputs), mark_order, axis=1)
            * has_marks
        )
        ends = (
            starts
            + np.array([len(mark.encode()) for mark in self.marks])[mark_order]
            * has_marks
        )
        boundaries = np.stack([starts, ends], axis=2).reshape(len(form), -1)
        is_valid = (
            (form >= 0)
            & (boundaries[:, 0] == 0)
            & (np.diff(boundaries) >= 0).all(axis=1)
        )
        pieces = PieceTables.of(outputs).cut(0, boundaries[:, 1:] * is_valid[:, None])
        original = pieces.arrange(_INVERSE_ORDERS[form][:, [PREFIX, MIDDLE, SUFFIX]])
        restored, digests = (
            pc.if_else(is_valid, column, None)
            for column in (original.texts(), original.sha256())
        )
        return to_struct_array(restored=restored, restored_sha256=digests)

    def _draws(self, doc_ids: pa.Array) -> np.ndarray:
        digests = (
            hashlib.sha256(f"{self.seed}:{doc_id}".encode()).digest()
            for doc_id in doc_ids.to_pylist()
        )
        return (
            np.frombuffer(b"".join(digests), ">u4")
            .reshape(len(doc_ids), -1)
            .astype(np.int64)
        )

    def _find_marks(self, texts: pa.Array) -> np.ndarray:
        """Return a ``[text, mark]`` array of each sentinel's first byte offset, or -1 if it is absent."""
        return np.column_stack(
            [pc.find_substring(texts, mark).to_numpy() for mark in self.marks]
        )


def fill_in_middle(documents: DataFrame, rule: InfillRule = InfillRule()) -> DataFrame:
    """Apply infilling, adding or replacing ``n_tokens, form, prefix_chars, middle_chars, output, output_sha256``.

    A text that is null, empty or already contains a sentinel stays ``plain``, and null is output as an empty string.
    The two lengths are in code points and are null for a plain text. Equal split points give an empty middle. Texts
    are never truncated or chunked. A null id is hashed as an empty string, and rows with the same id share the same
    random values.
    """
    schema = "n_tokens long, form string, prefix_chars long, middle_chars long, output string, output_sha256 string"
    return _apply_kernel(
        documents, rule.transform, schema, sanitized_text(), concat_ws("", "doc_id")
    )


def restore_texts(transformed: DataFrame, rule: InfillRule = InfillRule()) -> DataFrame:
    """Rebuild the original text from ``output`` and ``form`` alone, adding ``restored`` and ``restored_sha256``.

    Both are null if the output or form is null, the form is unknown, or the sentinel layout does not match the form.
    """
    form = when(isnotnull("output"), col("form"))
    schema = "restored string, restored_sha256 string"
    return _apply_kernel(
        transformed, rule.restore, schema, coalesce("output", lit("")), form
    )


def _apply_kernel(
    df: DataFrame,
    kernel: Callable[[pa.Array, pa.Array], pa.Array],
    schema: str,
    text: Column,
    label: Column,
) -> DataFrame:
    @arrow_udf(schema)
    def run_kernel(texts: pa.Array, labels: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [kernel(texts[batch], labels[batch]) for batch in slice_by_bytes(texts)]
        )
        release_memory()
        return results

    result_col = unique_column_name(df, "result")
    fields = {name: col(result_col)[name] for name in run_kernel.returnType.names}
    return (
        df.withColumn(result_col, run_kernel(text, label))
        .withColumns(fields)
        .drop(result_col)
    )


def _compute_split_points(
    data: np.ndarray, bounds: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's token count and its two sorted split points, as byte offsets and as code point offsets."""
    starts = bounds[:-1, None]
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~is_space[:-1] & is_space[1:]
    is_boundary[bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    first_boundary = np.searchsorted(boundaries, bounds)
    n_tokens = np.diff(first_boundary)
    splits = boundaries[
        first_boundary[:-1, None] + np.sort(hashes % (n_tokens[:, None] + 1))
    ]
    continuations = np.flatnonzero(data >> 6 == 0b10)
    n_continuations = np.searchsorted(continuations, splits) - np.searchsorted(
        continuations, starts
    )
    return n_tokens, splits - starts, splits - starts - n_continuations
