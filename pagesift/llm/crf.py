"""A linear-chain conditional random field (CRF) with two tags: inside and outside a span."""

from collections.abc import Sequence
from copy import copy
from itertools import cycle, islice

import numpy as np
import pandas as pd

from pagesift.llm.tokens import Tokens, buckets, mix_hashes

FEATURE_BITS = 20
_PREFIX_LENGTHS = (3, 4, 5, 6, 7)
_SUFFIX_LENGTH = 4
_MAX_SCORE = 25.0
_EPOCHS = 3
_LEAST_STEPS = 200
_LEARNING_RATE = 0.5


class Chains:
    """CRF features for a batch of token sequences: hashes of each word, its prefixes and its suffix."""

    def __init__(self, tokens: Tokens):
        word_ids, word_hashes = pd.factorize(tokens.hashes())
        word_to_token = np.empty(len(word_hashes), np.int64)
        word_to_token[word_ids] = np.arange(len(word_ids))
        starts = tokens.starts[word_to_token]
        ends = tokens.ends[word_to_token]
        feature_hashes = [
            word_hashes,
            tokens.span_hashes(np.maximum(ends - _SUFFIX_LENGTH, starts), ends),
        ]
        feature_hashes += [
            tokens.span_hashes(starts, np.minimum(starts + length, ends))
            for length in _PREFIX_LENGTHS
        ]
        feature_types = np.arange(len(feature_hashes), dtype=np.uint64)[:, None]
        self.features = buckets(
            mix_hashes(np.stack(feature_hashes) + feature_types), FEATURE_BITS
        ).astype(np.int32)
        self.word = word_ids.astype(np.int32)
        self.bounds = tokens.bounds
        self.follows = np.diff(tokens.text) == 0

    def only(self, mask: np.ndarray) -> "Chains":
        """Return the tokens selected by ``mask``. The chain is split wherever a token is dropped."""
        subset, indices = copy(self), np.flatnonzero(mask)
        subset.word, subset.bounds = self.word[indices], np.searchsorted(
            indices, self.bounds
        )
        subset.follows = self.follows[indices[:-1]] & (np.diff(indices) == 1)
        return subset


class SpanField:
    """CRF that scores a tagging as the tagged tokens' feature weights plus ``cohesion`` per adjacent tagged pair."""

    def __init__(self, weights: np.ndarray, bias: float, cohesion: float):
        self.weights = weights
        self.bias = bias
        self.cohesion = cohesion

    @classmethod
    def fit(cls, examples: Sequence[tuple[Chains, np.ndarray]]) -> "SpanField":
        """Maximise the likelihood of the tags with AdaGrad. The gradient is observed minus expected counts."""
        n_tagged = sum(tags.sum() for _, tags in examples)
        n_tokens = sum(len(tags) for _, tags in examples)
        model = cls(
            np.zeros(2**FEATURE_BITS, np.float32),
            np.log((n_tagged + 0.01) / (n_tokens - n_tagged + 1)),
            0.0,
        )
        grad_sq_sum = np.full_like(model.weights, 0.1)
        shared_grad_sq_sum = np.ones(2)
        for chains, tags in islice(
            cycle(examples), max(_EPOCHS * len(examples), _LEAST_STEPS)
        ):
            token_probs, pair_probs = model.marginals(chains)
            residuals = np.bincount(
                chains.word, tags - token_probs, chains.features.shape[1]
            )
            feature_codes, feature_ids = pd.factorize(chains.features.ravel())
            grad = np.bincount(
                feature_codes,
                np.tile(residuals, len(chains.features)),
                len(feature_ids),
            )
            grad_sq_sum[feature_ids] += grad**2
            model.weights[feature_ids] += (
                _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[feature_ids])
            )
            shared_grad = np.array(
                [
                    residuals.sum(),
                    np.sum((tags[:-1] & tags[1:]) - pair_probs, where=chains.follows),
                ]
            )
            shared_grad_sq_sum += shared_grad**2
            model.bias, model.cohesion = (
                model.bias,
                model.cohesion,
            ) + _LEARNING_RATE * shared_grad / shared_grad_sq_sum**0.5
        return model

    def scores(self, chains: Chains) -> np.ndarray:
        word_scores = self.bias + self.weights[chains.features].sum(
            axis=0, dtype=np.float64
        )
        return word_scores.clip(-_MAX_SCORE, _MAX_SCORE)[chains.word]

    def marginals(self, chains: Chains) -> tuple[np.ndarray, np.ndarray]:
        """Compute the probability that each token, and each adjacent pair, is tagged using forward-backward.

        All texts are processed as one chain, with no coupling across text boundaries.
        """
        odds = np.exp(self.scores(chains))
        coupling = np.where(chains.follows, np.exp(self.cohesion), 1.0)
        forward = _forward_odds(odds, coupling)
        backward = _forward_odds(odds[::-1], coupling[::-1])[::-1]
        token_odds = forward * backward / odds
        pair_weights = forward[:-1] * coupling * backward[1:]
        return token_odds / (1 + token_odds), pair_weights / (
            1 + forward[:-1] + backward[1:] + pair_weights
        )


def _forward_odds(odds: np.ndarray, coupling: np.ndarray) -> np.ndarray:
    """Return each token's odds of being tagged, given the chain up to that token."""
    return _solve_recurrence(odds, odds * np.append(1.0, coupling), np.ones_like(odds))


def _solve_recurrence(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Solve ``x[t] = (a[t] + b[t] * x[t - 1]) / (1 + c[t] * x[t - 1])`` with an initial value of 0.

    Two steps compose into one of the same form, so a chain of length n takes O(log n) passes.
    """
    if len(a) < 2:
        return a
    (a0, b0, c0), (a1, b1, c1) = (
        [coeffs[s] for coeffs in (a, b, c)] for s in (np.s_[:-1:2], np.s_[1::2])
    )
    scale, x = 1 / (1 + c1 * a0), np.empty_like(a)
    x[1::2] = _solve_recurrence(
        (a1 + b1 * a0) * scale, (a1 * c0 + b1 * b0) * scale, (c0 + c1 * b0) * scale
    )
    x_prev = np.append(0.0, x[1:-1:2])
    x[::2] = (a[::2] + b[::2] * x_prev) / (1 + c[::2] * x_prev)
    return x
