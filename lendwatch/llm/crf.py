"""A linear-chain conditional random field that tags words as inside or outside a span.

Every sequence starts and ends in the outside state. With two tags, three of the four transition
weights are then absorbed into the bias, leaving a single weight for two consecutive tagged words.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendwatch.llm.arrays import sizes_to_offsets

# Each template is (word offset, slice start, slice stop), where offset 0 is the current word.
FEATURE_TEMPLATES = (
    *((offset, 0, None) for offset in (0, -1, 1)),
    *((0, 0, length) for length in (3, 5, 7)),
    (0, -3, None),
)

_MAX_LOG_ODDS = 40.0
_MAX_STEP_SIZE = 10.0


@dataclass(frozen=True)
class Tagger:
    """A binary CRF tagger.

    `values` holds the vocabulary of each feature template. `weights` holds the feature weights,
    followed by the bias and the transition weight.
    """

    values: tuple[pa.Array, ...]
    weights: np.ndarray

    @classmethod
    def fit(
        cls, words: pa.Array, tags: pa.Array, penalty: float, iterations: int
    ) -> "Tagger":
        """Fit to tagged word sequences by maximum likelihood with an L2 `penalty`."""
        bounds = sizes_to_offsets(pc.list_value_length(words).to_numpy())
        words = pc.list_flatten(words).cast(pa.large_string())
        tags = pc.list_flatten(tags).to_numpy(zero_copy_only=False).astype(bool)
        # Only features observed on a tagged word get a weight.
        vocabularies = tuple(
            _slice_words(
                words.filter(_shift_within_sequence(tags, bounds, -offset, False)),
                start,
                stop,
            ).unique()
            for offset, start, stop in FEATURE_TEMPLATES
        )
        n_features = sum(map(len, vocabularies))
        features = _feature_indices(vocabularies, words, bounds)
        tagged_pairs = np.sum(tags & _shift_within_sequence(tags, bounds, 1, False))

        def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
            scores = _emission_scores(weights, features)
            marginals, expected_pairs, log_partition = forward_backward(
                scores, weights[-1], bounds
            )
            errors = marginals - tags
            gradient = sum(
                np.bincount(indices, errors, n_features + 1) for indices in features
            )[:n_features]
            gradient = np.concatenate(
                (gradient, [errors.sum(), expected_pairs - tagged_pairs])
            )
            nll = log_partition - scores[tags].sum() - weights[-1] * tagged_pairs
            return nll + penalty * weights @ weights / 2, gradient + penalty * weights

        counts = sum(
            np.bincount(indices[tags], minlength=n_features + 1) for indices in features
        )[:n_features]
        curvature = np.concatenate((counts, [tags.sum(), tagged_pairs])) + 1.0
        initial_weights = np.zeros(n_features + 2)
        initial_weights[-2] = np.log((tags.sum() + 1e-6) / (np.sum(~tags) + 1))
        return cls(
            vocabularies,
            (
                minimise_lbfgs(
                    loss_and_gradient, initial_weights, curvature, iterations
                )
                if tags.any()
                else initial_weights
            ),
        )

    def marginals(self, words: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """Return each word's probability of being tagged, with sequences delimited by `bounds`."""
        scores = _emission_scores(
            self.weights, _feature_indices(self.values, words, bounds)
        )
        return forward_backward(scores, self.weights[-1], bounds)[0]


def forward_backward(
    scores: np.ndarray, transition_weight: float, bounds: np.ndarray
) -> tuple[np.ndarray, float, float]:
    """Return the marginals, expected count of adjacent tagged pairs and log partition function.

    All sequences are processed as one, joined by separator tokens that cannot be tagged.
    """
    odds = np.insert(np.exp(scores), bounds, 0.0)
    transition_factor = np.exp(transition_weight)
    ones = np.ones_like(odds)
    forward = odds * _propagate_messages(transition_factor * odds, ones, odds)
    backward = _propagate_messages(transition_factor * odds[::-1], ones, odds[::-1])[
        ::-1
    ]
    marginals = 1 - 1 / (1 + forward * backward)
    expected_pairs = marginals[1:] @ (1 - 1 / (1 + transition_factor * forward[:-1]))
    return (
        np.delete(marginals, bounds + np.arange(len(bounds))),
        expected_pairs,
        np.log1p(forward).sum(),
    )


def _propagate_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return each word's incoming message under m -> (a m + b) / (c m + 1), starting from m = 1.

    Two steps compose into one of the same form, so recursively halving the sequence gives exact
    messages in linear time without a Python loop over the words.
    """
    messages = np.ones(len(a))
    if len(a) > 1:
        (a1, b1, c1), (a2, b2, c2) = (
            (a[idx], b[idx], c[idx]) for idx in (np.s_[:-1:2], np.s_[1::2])
        )
        d = c2 * b1 + 1
        even = _propagate_messages(
            (a2 * a1 + b2 * c1) / d, (a2 * b1 + b2) / d, (c2 * a1 + c1) / d
        )
        messages[:-1:2], messages[1::2] = even, (a1 * even + b1) / (c1 * even + 1)
        messages[-1] = (a[-2] * messages[-2] + b[-2]) / (c[-2] * messages[-2] + 1)
    return messages


def minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    weights: np.ndarray,
    curvature: np.ndarray,
    iterations: int,
) -> np.ndarray:
    """Minimise a convex objective with L-BFGS. `curvature` approximates the Hessian diagonal."""
    loss, gradient = objective(weights)
    history: list[tuple[np.ndarray, np.ndarray]] = []
    for _ in range(iterations):
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction / curvature
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (grad_diff / curvature))
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        direction /= max(1.0, np.abs(direction).max() / _MAX_STEP_SIZE)
        while (trial := objective(weights + direction))[
            0
        ] > loss + 1e-4 * gradient @ direction:
            direction /= 2
        if loss - trial[0] <= 1e-6 * abs(loss):
            break
        history = [*history[-9:], (direction, trial[1] - gradient)]
        weights, (loss, gradient) = weights + direction, trial
    return weights


def _feature_indices(
    vocabularies: tuple[pa.Array, ...], words: pa.Array, bounds: np.ndarray
) -> list:
    """Return each word's feature index per template. Unknown values map to one past the last."""
    encoded = words.dictionary_encode()
    vocab_starts = sizes_to_offsets([len(vocab) for vocab in vocabularies])
    word_ids = encoded.indices.to_numpy().astype(np.intp)
    features = []
    for (offset, start, stop), vocab, vocab_start in zip(
        FEATURE_TEMPLATES, vocabularies, vocab_starts
    ):
        positions = (
            pc.index_in(_slice_words(encoded.dictionary, start, stop), vocab)
            .fill_null(-1)
            .to_numpy()
        )
        feature_ids = np.where(
            positions >= 0, positions + vocab_start, vocab_starts[-1]
        )
        features.append(
            _shift_within_sequence(
                feature_ids[word_ids], bounds, offset, vocab_starts[-1]
            )
        )
    return features


def _emission_scores(weights: np.ndarray, features: list[np.ndarray]) -> np.ndarray:
    padded = np.append(weights[:-2], 0.0)
    return np.minimum(
        weights[-2] + sum(padded[indices] for indices in features), _MAX_LOG_ODDS
    )


def _slice_words(words: pa.Array, start: int, stop: int | None) -> pa.Array:
    return pc.utf8_slice_codeunits(words, start, stop) if start or stop else words


def _shift_within_sequence(
    values: np.ndarray, bounds: np.ndarray, offset: int, fill_value: object
) -> np.ndarray:
    """Return the previous (-1), current (0) or next (1) value, padding at sequence boundaries."""
    if not offset:
        return values
    shifted = np.roll(values, -offset)
    non_empty = np.diff(bounds) > 0
    shifted[bounds[:-1][non_empty] if offset < 0 else bounds[1:][non_empty] - 1] = (
        fill_value
    )
    return shifted
