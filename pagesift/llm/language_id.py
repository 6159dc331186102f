"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's reference text. The phrase count times
the logarithm of the reference length estimates the cross-entropy. The language with the lowest estimate is predicted.
"""

from collections.abc import Collection
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    octet_length,
    regexp_extract_all,
    when,
    xxhash64,
)

from pagesift.llm.batches import (
    LARGE_SLICE_BYTES,
    sizes_to_offsets,
    iter_lockstep_windows,
    apply_text_udf,
    slice_by_bytes,
    to_struct_array,
    sanitized_text,
)
from pagesift.llm.rows import sample_by_text
from pagesift.workspace import materialize

UNDETERMINED = "und"
_PASSAGE_PATTERN = r"(?s).{1,64}(?:\s|\z)|.{64}"
_STRETCHES_PER_SAMPLE = 16
_MOST_BYTES_PER_CHARACTER = 4
_LANGUAGES_PER_PASS = 2
_BYTES_PER_WINDOW = 2**16


@dataclass(frozen=True)
class ReferenceAutomaton:
    """The suffix automaton of a language's ``size``-byte reference text.

    ``edges`` holds ``(state, byte, next state)`` rows. The initial state is 0.
    """

    lang: str
    size: int
    edges: np.ndarray


@dataclass(frozen=True)
class LanguageModel:
    references: list[ReferenceAutomaton]

    def identify(self, texts: pa.Array) -> pa.StructArray:
        if not self.references:
            return to_struct_array(
                lang_pred=pa.repeat(UNDETERMINED, len(texts)),
                score=np.zeros(len(texts)),
            )
        data, bounds = _normalize_texts(texts)
        batches = batched(self.references, _LANGUAGES_PER_PASS)
        phrase_counts = np.concatenate(
            [count_phrases(batch, data, bounds) for batch in batches]
        )
        bits = np.log2([reference.size + 1 for reference in self.references])
        normalized_counts = phrase_counts * (bits / bits.mean())[:, None]
        best = normalized_counts.argmin(axis=0)
        confidence = 1 / np.exp(normalized_counts.min(axis=0) - normalized_counts).sum(
            axis=0
        )
        match_ratio = 1 - phrase_counts[best, np.arange(len(texts))] / np.diff(bounds)
        labels = pa.array([reference.lang for reference in self.references]).take(best)
        has_letters = pc.match_substring_regex(texts, r"\pL")
        score = pc.if_else(has_letters, confidence * match_ratio, 0)
        return to_struct_array(
            lang_pred=pc.if_else(has_letters, labels, UNDETERMINED), score=score
        )


def train_language_id_model(
    documents: DataFrame,
    *,
    sample_texts: int = 1000,
    sample_bytes: int = 2**23,
    reference_bytes: int = 2**15,
    max_languages: int = 500,
) -> LanguageModel:
    """Build an automaton for each ``lang`` on the executors. Rows with a null language or no letters are ignored.

    Each language's sample has up to ``sample_texts`` texts and ``sample_bytes`` in total. Texts over a sixteenth of
    that budget are chunked first, so long texts cannot prevent a language from being learned. The reference is up to
    ``reference_bytes`` of distinct short passages, selected by hash from the whole sample, and its automaton takes
    about 30 times that in memory. Raises ``ValueError`` if there are more than ``max_languages`` languages, since
    every task must hold the whole model.
    """
    max_chunk_bytes = sample_bytes // _STRETCHES_PER_SAMPLE
    chunks = regexp_extract_all(
        "text",
        lit(f"(?s).{{1,{max(max_chunk_bytes // _MOST_BYTES_PER_CHARACTER, 1)}}}"),
        0,
    )
    chunk = explode(
        when(octet_length("text") > max_chunk_bytes, chunks).otherwise(array("text"))
    ).alias("text")
    labelled = documents.filter(col("lang").isNotNull()).select(
        col("lang").cast("string"), sanitized_text()
    )
    texts = sample_by_text(
        labelled.select("lang", chunk), "lang", sample_texts, sample_bytes
    )
    passages = texts.select(
        "lang",
        explode(regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)).alias("text"),
    )
    passages = passages.filter(col("text").rlike(r"\p{L}")).withColumn(
        "turn", xxhash64("text")
    )

    def build_automaton(rows: pa.Table) -> pa.Table:
        unique_passages = rows.sort_by("turn")["text"].unique()
        reference = (
            _normalize_texts(unique_passages[:reference_bytes])[0]
            .tobytes()
            .replace(b"  ", b" ")[:reference_bytes]
        )
        edges = suffix_automaton(reference).tobytes()
        return pa.table(
            {"lang": rows["lang"][:1], "size": [len(reference)], "edges": [edges]}
        )

    automata = materialize(
        passages.groupBy("lang").applyInArrow(
            build_automaton, "lang string, size long, edges binary"
        ),
        "automata",
    )
    if (n_languages := automata.count()) > max_languages:
        raise ValueError(
            f"the labels name {n_languages} languages, but max_languages is {max_languages}"
        )
    collected = sorted(automata.collect())
    return LanguageModel(
        [
            ReferenceAutomaton(
                *row[:2], np.frombuffer(row.edges, np.int32).reshape(-1, 3)
            )
            for row in collected
        ]
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, using its full text. Ties go to the label that sorts first.

    ``score``, from 0 to 1, is the predicted language's softmax probability over the negated normalized phrase counts,
    times the fraction of bytes that continue a phrase. It is near 0 for a script not seen in training. The result is
    ``und`` with score 0 if the text is null or has no letters, or if the model has no languages.
    """
    return documents.select(
        "doc_id", _predict_language(documents, model).alias("guess")
    ).select("doc_id", "guess.*")


def filter_by_language(
    documents: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    *,
    min_score: float = 0.1,
) -> DataFrame:
    """Keep the rows predicted to be in one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all of the model's languages. If it is omitted and the model is empty, every text that
    contains a letter is kept, since there is no basis for rejecting it.
    """
    if not model.references and languages is None:
        return documents.filter(col("text").rlike(r"\p{L}"))
    allowed_languages = (
        [reference.lang for reference in model.references]
        if languages is None
        else list(languages)
    )
    prediction = _predict_language(documents, model)
    return documents.filter(
        prediction["lang_pred"].isin(allowed_languages)
        & (prediction["score"] >= min_score)
    )


def suffix_automaton(reference: bytes) -> np.ndarray:
    """Build the suffix automaton of ``reference`` and return its edges (Blumer et al., 1985).

    The paths from state 0 spell exactly the substrings of ``reference``.
    """
    transitions = [{}]
    link = [-1]
    length = [0]
    last = 0

    def add_state(outgoing: dict[int, int], suffix_link: int, max_length: int) -> int:
        transitions.append(outgoing)
        link.append(suffix_link)
        length.append(max_length)
        return len(transitions) - 1

    for byte in reference:
        state, last = last, add_state({}, 0, length[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte], state = last, link[state]
        if state >= 0:
            link[last] = target = transitions[state][byte]
            if length[target] > length[state] + 1:
                link[last] = link[target] = add_state(
                    dict(transitions[target]), link[target], length[state] + 1
                )
                while state >= 0 and transitions[state][byte] == target:
                    transitions[state][byte], state = link[last], link[state]
    edges = [
        (state, *transition)
        for state, outgoing in enumerate(transitions)
        for transition in outgoing.items()
    ]
    return np.array(edges, np.int32).reshape(-1, 3)


def count_phrases(
    references: Collection[ReferenceAutomaton], data: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Return greedy-parse phrase counts as ``[language, text]``. A byte absent from the reference is its own phrase."""
    alphabet = np.unique(
        np.concatenate([reference.edges[:, 1] for reference in references])
    )
    width = len(alphabet) + 1
    byte_to_column = np.zeros(256, np.int32)
    byte_to_column[alphabet] = np.arange(1, width)
    offsets = sizes_to_offsets(
        [(reference.edges[:, 2].max() + 1 + width) * width for reference in references]
    )
    table = np.empty(offsets[-1], np.int32)
    for reference, offset, end in zip(references, offsets, offsets[1:]):
        _fill_transitions(
            table[offset:end].reshape(-1, width),
            reference.edges,
            byte_to_column,
            offset,
        )

    offsets = offsets[:-1, None].astype(np.int32)
    state = np.repeat(offsets, len(bounds) - 1, axis=1)
    counts = np.zeros((len(references), len(bounds) - 1), np.int64)
    for active, positions, mask in iter_lockstep_windows(
        bounds[:-1], bounds[1:], _BYTES_PER_WINDOW
    ):
        state = state[:, : len(active)]
        visited = np.empty((len(positions), *state.shape), np.int32)
        for symbols, next_state in zip(byte_to_column[data[positions]], visited):
            state = table.take(state + symbols, out=next_state, mode="clip")
        counts[:, active] += ((visited < offsets + width * width) & mask[:, None]).sum(
            axis=0, dtype=np.int32
        )
    return counts


def _fill_transitions(
    table: np.ndarray, edges: np.ndarray, byte_to_column: np.ndarray, offset: int
) -> None:
    """Fill each cell with the offset of the next state's row. The first rows, one per byte, mark a new phrase."""
    width = table.shape[1]
    state, byte, target = edges.T
    table[:] = offset + np.arange(width) * width
    table[width + state, byte_to_column[byte]] = offset + (width + target) * width
    table[byte_to_column[byte[state == 0]]] = table[width + target[state == 0]]


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, delimit each run of letters with single spaces, and return the UTF-8 bytes and offsets."""
    data, sizes = [], []
    for batch in slice_by_bytes(texts):
        padded = pc.binary_join_element_wise(
            " ", pc.utf8_lower(texts[batch]).cast(pa.string()), " ", ""
        )
        normalized = pc.replace_substring_regex(
            padded, r"[^\pL\pM]{2,}|[^\pL\pM ]", " "
        )
        sizes.append(pc.binary_length(normalized).to_numpy())
        data.append(np.frombuffer(normalized.buffers()[2], np.uint8, sizes[-1].sum()))
    return np.concatenate(data), sizes_to_offsets(np.concatenate(sizes))


def _predict_language(documents: DataFrame, model: LanguageModel) -> Column:
    return apply_text_udf(
        documents.sparkSession,
        model.identify,
        "lang_pred string, score double",
        LARGE_SLICE_BYTES,
    )
