"""Toxic span detection and document scoring with a conditional random field (CRF).

The CRF is trained on a sample of at most ``sample_texts`` distinct texts and ``sample_bytes`` bytes per
class. The model has a fixed size and is broadcast, so texts are scored in full without a shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, xxhash64

from pagesift.llm.batches import (
    to_list_array,
    map_and_release,
    apply_text_udf,
    slice_by_bytes,
    to_struct_array,
    sanitized_text,
)
from pagesift.llm.crf import FEATURE_BITS, Chains, SpanField
from pagesift.llm.rows import sample_by_text, with_label
from pagesift.llm.tokens import Tokens, mix_hashes

Sample = list[pa.RecordBatch]
# The token sequences of a sample's full texts, and the tagged sequences used for training.
TaggedSample = tuple[list[Chains], list[tuple[Chains, np.ndarray]]]

THRESHOLD = 0.7
_SAMPLE_TEXTS, _SAMPLE_BYTES = 4000, 12 * 2**20
_PREDICTION_SCHEMA = "score double, spans array<struct<start: long, end: long>>"
_MODEL_SCHEMA = "weights binary, bias double, cohesion double, curve array<double>"
_MIN_LIFT = 5
_FAINT, _MOST_REPEATS = 0.2, 5
_RIDGE, _NEWTON_STEPS = 0.1, 40
# Calibration constraints enforced regardless of the training data: a text with no evidence of toxicity scores at
# most 0.5, and the same evidence never scores higher in a longer text.
_COEFFICIENT_UPPER_BOUNDS = (0, np.inf, np.inf, np.inf, np.inf, 0)


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF and the logistic calibration coefficients that map a text's marginals to a toxicity probability."""

    field: SpanField
    curve: np.ndarray

    def assess(self, texts: pa.Array) -> pa.StructArray:
        tokens = Tokens(texts)
        chains = Chains(tokens)
        marginals, _ = self.field.marginals(chains)
        is_toxic = marginals >= 0.5
        continues_span = is_toxic[:-1] & is_toxic[1:] & chains.follows
        first_tokens = np.flatnonzero(is_toxic & ~np.append(False, continues_span))
        start, end = tokens.offsets(
            first_tokens, np.flatnonzero(is_toxic & ~np.append(continues_span, False))
        )
        spans = to_list_array(
            to_struct_array(start=start, end=end),
            np.searchsorted(first_tokens, tokens.bounds),
        )
        return to_struct_array(
            score=_sigmoid(_calibration_features(chains, marginals) @ self.curve),
            spans=spans,
        )


def train_on_spans(
    examples: DataFrame,
    *,
    sample_texts: int = _SAMPLE_TEXTS,
    sample_bytes: int = _SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on ``text`` annotated with toxic character ``spans`` ``[start, end)``. Null spans mean a clean text."""
    labelled = examples.select(
        sanitized_text(),
        "spans",
        expr("coalesce(array_size(spans) > 0, false) AS label"),
    )
    return _train(labelled, _tags_from_spans, sample_texts, sample_bytes)


def train_on_labels(
    documents: DataFrame,
    labels: DataFrame,
    *,
    sample_texts: int = _SAMPLE_TEXTS,
    sample_bytes: int = _SAMPLE_BYTES,
) -> ToxicityModel:
    """Train on document-level ``labels (doc_id, toxic)``, without span annotations.

    Token labels are inferred first: a token in a toxic text is tagged if its spelling, prefix or suffix is
    significantly more common in toxic texts. Each word is counted once per pair of neighbours, so duplicated
    passages do not inflate the counts. With no toxic examples, scores never exceed 0.5; with no examples at all,
    every score is exactly 0.5.
    """
    labelled = with_label(documents, labels, "toxic").select(sanitized_text(), "label")
    return _train(labelled, _tags_from_labels, sample_texts, sample_bytes)


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score, spans)`` with the toxicity probability and toxic character spans of every row.

    Each span ``[start, end)`` is zero-based and covers consecutive tokens whose toxicity probabilities are at
    least 0.5. Null, empty or wordless texts have no spans and get the baseline score of a text with no evidence.
    """
    return documents.select(
        "doc_id", _predict_toxicity(documents, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows whose toxicity score is below ``threshold``."""
    return documents.where(_predict_toxicity(documents, model)["score"] < threshold)


def _predict_toxicity(documents: DataFrame, model: ToxicityModel) -> Column:
    return apply_text_udf(documents.sparkSession, model.assess, _PREDICTION_SCHEMA)


def _train(
    labelled: DataFrame,
    tag_fn: Callable[[Sample], TaggedSample],
    n_texts: int,
    n_bytes: int,
) -> ToxicityModel:
    """Fit the model in a single task on a bounded sample with classes interleaved, collecting only the weights.

    Scores are calibrated to the proportion of toxic rows in the full labelled dataset rather than in the sample.
    """
    prior = labelled.agg(avg(col("label").cast("int"))).first()[0]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if sample := [
            batch[row_slice]
            for batch in batches
            for row_slice in slice_by_bytes(batch["text"])
        ]:
            (texts, examples), is_toxic = tag_fn(sample), np.concatenate(
                [rows["label"] for rows in sample]
            )
            crf = SpanField.fit(examples)
            features = np.concatenate(
                [
                    _calibration_features(chains, crf.marginals(chains)[0])
                    for chains in texts
                ]
            )
            weights = np.where(
                is_toxic,
                prior / max(is_toxic.sum(), 1),
                (1 - prior) / max((~is_toxic).sum(), 1),
            )
            coefs = _fit_logistic(
                features,
                is_toxic,
                weights * len(is_toxic),
                np.array(_COEFFICIENT_UPPER_BOUNDS),
            )
            params = dict(
                weights=crf.weights.tobytes(),
                bias=crf.bias,
                cohesion=crf.cohesion,
                curve=coefs,
            )
            yield pa.RecordBatch.from_pylist([params])

    sampled = sample_by_text(labelled, "label", n_texts, n_bytes).repartition(1)
    fitted = map_and_release(
        sampled.sortWithinPartitions(xxhash64("label", "text")), fit, _MODEL_SCHEMA
    ).collect()
    if not fitted:
        return ToxicityModel(
            SpanField.fit([]), np.zeros(len(_COEFFICIENT_UPPER_BOUNDS))
        )
    ((weights, bias, cohesion, coefs),) = fitted
    return ToxicityModel(
        SpanField(np.frombuffer(weights, np.float32), bias, cohesion), np.array(coefs)
    )


def _tags_from_spans(sample: Sample) -> TaggedSample:
    examples = []
    for batch in sample:
        tokens, spans = Tokens(batch["text"]), batch["spans"]
        start, end = (
            spans.flatten().field(name).fill_null(0).to_numpy()
            for name in ("start", "end")
        )
        examples.append(
            (
                Chains(tokens),
                tokens.touched_by(spans.value_parent_indices().to_numpy(), start, end),
            )
        )
    return [chains for chains, _ in examples], examples


def _tags_from_labels(sample: Sample) -> TaggedSample:
    texts = []
    deduplicated = []
    seen_contexts = np.zeros(1, np.uint64)
    counts = np.zeros((2, 2**FEATURE_BITS), np.int32)
    for batch in sample:
        tokens = Tokens(batch["text"])
        word_hashes, labels = tokens.hashes(), np.asarray(batch["label"])[tokens.text]
        contexts = mix_hashes(
            mix_hashes(np.roll(word_hashes, 1) + labels) + word_hashes
        ) + np.roll(word_hashes, -1)
        contexts, first_indices = np.unique(contexts, return_index=True)
        positions = np.searchsorted(seen_contexts, contexts)
        keep_mask = np.zeros(len(word_hashes), bool)
        keep_mask[first_indices] = is_unseen = (
            seen_contexts.take(positions, mode="clip") != contexts
        )
        seen_contexts = np.insert(
            seen_contexts, positions[is_unseen], contexts[is_unseen]
        )
        texts.append(Chains(tokens))
        chains, labels = texts[-1].only(keep_mask), labels[keep_mask]
        deduplicated.append((chains, labels))
        np.add.at(
            counts.ravel(),
            (chains.features[:, chains.word] + (labels << FEATURE_BITS)).ravel(),
            np.int32(1),
        )
    selected = _select_toxic_features(*counts)
    return texts, [
        (chains, labels & selected[chains.features].any(axis=0)[chains.word])
        for chains, labels in deduplicated
    ]


def _select_toxic_features(
    clean_counts: np.ndarray, toxic_counts: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the features that are significantly more common in toxic texts.

    Significance is tested with a Chernoff bound, corrected for multiple comparisons by multiplying it by the
    number of features that occur at least as often.
    """
    total_counts = clean_counts + toxic_counts
    prior = (toxic_counts.sum() + 1) / (total_counts.sum() + 2)
    selected = toxic_counts * (1 - prior) > _MIN_LIFT * prior * clean_counts
    toxic = toxic_counts[selected]
    clean = clean_counts[selected]
    total = total_counts[selected]
    log_ratio = toxic * np.log(toxic / (total * prior)) + clean * np.log(
        np.maximum(clean, 1) / (total * (1 - prior))
    )
    n_comparisons = np.cumsum(np.bincount(total_counts)[::-1])[::-1]
    selected[selected] = log_ratio > np.log(n_comparisons[total])
    return selected


def _calibration_features(chains: Chains, marginals: np.ndarray) -> np.ndarray:
    """Build per-text features: intercept, expected toxic token and word counts, word confidence and max marginal.

    Low marginals are ignored because they would accumulate into a false positive in any long text. Repeated
    words have diminishing weight. The last column lets the model discount an isolated word in a long text.
    """
    sizes = np.diff(chains.bounds)
    candidates = np.flatnonzero(marginals > _FAINT)
    text_indices = np.searchsorted(chains.bounds, candidates, "right") - 1
    word_stats = (
        pd.Series(marginals[candidates])
        .groupby([text_indices, chains.word[candidates]])
        .agg(["max", "sum"])
    )
    text_indices, max_marginal = word_stats.index.get_level_values(
        0
    ).to_numpy(), np.zeros(len(sizes))
    np.maximum.at(max_marginal, text_indices, word_stats["max"].to_numpy())
    scores = (
        np.log1p(word_stats["sum"].clip(upper=_MOST_REPEATS)),
        word_stats["max"],
        -np.log(1.01 - word_stats["max"]),
    )
    totals = [
        np.log1p(np.bincount(text_indices, score, len(sizes))) for score in scores
    ]
    return np.column_stack(
        [np.ones(len(sizes)), *totals, max_marginal, max_marginal * np.log1p(sizes)]
    )


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    upper_bounds: np.ndarray,
) -> np.ndarray:
    """Fit L2-regularised logistic regression with damped Newton steps on the coefficients with no active bound."""
    coefs = np.minimum(upper_bounds, 0)
    ridge = _RIDGE * np.eye(len(upper_bounds))
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (labels - predicted)) - ridge @ coefs
        hessian = (
            features.T * weights * predicted * (1 - predicted)
        ) @ features + ridge
        is_free = (coefs < upper_bounds) | (gradient < 0)
        step = np.linalg.solve(hessian[np.ix_(is_free, is_free)], gradient[is_free])
        coefs[is_free] = np.minimum(
            coefs[is_free] + step / max(np.abs(step).max() / 2, 1),
            upper_bounds[is_free],
        )
    return coefs


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
