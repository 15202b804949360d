"""A linear-chain conditional random field (CRF) that tags each word as inside or outside a span.

With binary tags, the score of a tag sequence is the sum of the tagged words' feature weights, plus
a transition score (`cohesion`) for each pair of consecutive tagged words. Multiple texts are
concatenated into one chain, with a transition score of zero across text boundaries.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np

from linemill.llm import arrays
from linemill.llm.words import BYTE_MASKS, Words

_SLOT_BITS = 22
_PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = 4
_MAX_LOGIT = 100
_STEPS_PER_LANE = 64
_WORDS_PER_BATCH = 1 << 17
_LBFGS_HISTORY_SIZE = 8

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]


@dataclass(frozen=True)
class Tagger:
    """A CRF tagger over hashed features: the word, its prefixes, its suffix and its two neighbours.

    The weight table has a fixed size of 16 MiB, regardless of the training data.
    """

    weights: np.ndarray
    bias: float
    cohesion: float

    def marginals(self, words: Words) -> np.ndarray:
        """Return the marginal probability that each word is tagged, given its whole text."""
        logits = self.bias + sum(self.weights[slots] for slots in _feature_slots(words))
        return forward_backward(
            logits.astype(float), self.cohesion * _has_previous_word(words)
        )[0]

    @classmethod
    def fit(
        cls, words: Words, tags: np.ndarray, *, ridge: float = 1, steps: int = 40
    ) -> "Tagger":
        """Maximise the conditional log-likelihood of `tags`, with L2 penalty weight `ridge` / 2."""
        active_slots, slot_counts, type_ids, type_features, token_features = (
            _build_training_features(words, tags)
        )
        has_previous = _has_previous_word(words)
        n_observed_pairs = np.sum(tags & np.roll(tags, 1) & has_previous)

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            bias = params[0]
            transition_score = params[1]
            weights = np.append(params[2:], 0)
            logits = sum((weights[ids] for ids in type_features), bias)[type_ids]
            logits += sum(weights[ids] for ids in token_features)
            loss = -logits @ tags - transition_score * n_observed_pairs
            errors, n_expected_pairs = np.empty(len(words)), 0
            for text_slice in arrays.slice_by_budget(words.counts, _WORDS_PER_BATCH):
                batch = slice(
                    words.offsets[text_slice.start], words.offsets[text_slice.stop]
                )
                word_probs, pair_probs, log_partition = forward_backward(
                    logits[batch], transition_score * has_previous[batch]
                )
                errors[batch] = word_probs - tags[batch]
                loss = loss + log_partition
                n_expected_pairs = n_expected_pairs + pair_probs @ has_previous[batch]

            grad = ridge * weights
            for features, residuals in (
                (token_features, errors),
                (type_features, np.bincount(type_ids, errors)),
            ):
                grad += sum(
                    np.bincount(ids, residuals, len(weights)) for ids in features
                )
            shared_grad = (
                np.array([errors.sum(), n_expected_pairs - n_observed_pairs])
                + ridge * params[:2]
            )
            return loss + ridge * (params @ params) / 2, np.append(
                shared_grad, grad[:-1]
            )

        # The loss has higher curvature along frequent features, so their initial steps are smaller.
        counts = np.append([len(words), tags.sum()], slot_counts)
        params = minimize(
            objective, ridge + counts * tags.sum() / (1 + len(words)), steps
        )
        weights = np.zeros(1 << _SLOT_BITS, np.float32)
        weights[active_slots] = params[2:]
        return cls(weights, float(params[0]), float(params[1]))


def forward_backward(
    logits: np.ndarray, transition_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return P(word t is tagged), P(words t - 1 and t are tagged) and the log partition function.

    `transition_scores[t]` is the score for tagging both word t and the previous word.
    """
    odds = np.exp(np.clip(logits, -_MAX_LOGIT, _MAX_LOGIT))
    transitions = np.exp(transition_scores)
    forward = _compute_forward_odds(odds, transitions)
    backward = _compute_forward_odds(odds[::-1], np.roll(transitions, -1)[::-1])[::-1]
    word_odds = forward * backward / odds
    prev_forward = np.roll(forward, 1)
    prev_forward[:1] = 0
    pair_weights = prev_forward * transitions * backward
    # A word whose logit exceeds the cap is tagged with probability 1, so add the excess back.
    log_partition = np.log1p(forward).sum() + np.sum(
        logits[logits > _MAX_LOGIT] - _MAX_LOGIT
    )
    return (
        word_odds / (1 + word_odds),
        pair_weights / (1 + prev_forward + backward + pair_weights),
        log_partition,
    )


def minimize(objective: Objective, hessian_diag: np.ndarray, steps: int) -> np.ndarray:
    """Run L-BFGS from the origin on a convex objective, given its approximate Hessian diagonal."""
    params = np.zeros(len(hessian_diag))
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, grad = objective(params)
    for _ in range(steps):
        direction, alphas = -grad, []
        for step, grad_diff in reversed(history):
            alphas.append(step @ direction / (step @ grad_diff))
            direction = direction - alphas[-1] * grad_diff
        direction = direction / hessian_diag
        if history:
            step, grad_diff = history[-1]
            direction *= step @ grad_diff / (grad_diff @ (grad_diff / hessian_diag))
        for step, grad_diff in history:
            direction += (
                alphas.pop() - grad_diff @ direction / (step @ grad_diff)
            ) * step
        if -grad @ direction <= 1e-7 * (1 + loss):
            break

        step = direction / max(1, np.abs(direction).max() / 4)
        while (trial := objective(params + step))[0] > loss + 1e-4 * (grad @ step):
            step /= 2
        if step @ (trial[1] - grad) > 0:
            history.append((step, trial[1] - grad))
        params, (loss, grad) = params + step, trial
    return params


def _compute_forward_odds(odds: np.ndarray, transitions: np.ndarray) -> np.ndarray:
    """Compute the forward odds r[t] = odds[t] * (1 + transitions[t] * r[t - 1]) / (1 + r[t - 1]).

    The chain is split into lanes to vectorize the recurrence. A first pass computes each lane's
    2x2 transfer matrix, and chaining these gives the exact initial odds of every lane.
    """
    n_words = len(odds)
    odds, transitions = (
        np.pad(values, (0, -n_words % _STEPS_PER_LANE))
        .reshape(-1, _STEPS_PER_LANE)
        .T.copy()
        for values in (odds, transitions)
    )
    untagged, tagged = np.repeat(np.eye(2)[:, :, None], odds.shape[1], axis=2)
    for step_odds, transition in zip(odds, transitions):
        untagged, tagged = untagged + tagged, step_odds * (
            untagged + transition * tagged
        )
        untagged, tagged = untagged / untagged[0], tagged / untagged[0]

    initial_odds = [0.0]
    for a, b, c, d in zip(*tagged.tolist(), *untagged.tolist()):
        initial_odds.append((a + b * initial_odds[-1]) / (c + d * initial_odds[-1]))

    prev_odds = np.array(initial_odds[:-1])
    for step_odds, transition in zip(odds, transitions):
        step_odds *= (1 + transition * prev_odds) / (1 + prev_odds)
        prev_odds = step_odds
    return odds.T.ravel()[:n_words]


def _has_previous_word(words: Words) -> np.ndarray:
    """Return a mask of the words that have a preceding word in the same text."""
    has_previous = np.ones(len(words) + 1, bool)
    has_previous[words.offsets] = False
    return has_previous[:-1]


def spelling_features(
    words: Words, indices: np.ndarray | slice
) -> Iterator[np.ndarray]:
    """Yield the hashes of the selected words, then their prefix hashes for each prefix length."""
    yield words.hashes(indices)
    prefixes = words.heads(indices)
    yield from (
        arrays.mix64(prefixes & BYTE_MASKS[n]) + np.uint64(n) for n in _PREFIX_BYTES
    )


def _feature_slots(
    words: Words, indices: np.ndarray | slice = slice(None)
) -> Iterator[np.ndarray]:
    """Yield hash slots for all words' two neighbours, then the selected words' lexical features."""
    hashes = words.hashes()
    has_previous = _has_previous_word(words)
    neighbours = np.roll(hashes, 1) * has_previous, np.roll(hashes * has_previous, -1)
    lexical = chain(
        spelling_features(words, indices), [words.tails(_SUFFIX_BYTES)[indices]]
    )
    for kind, values in enumerate(chain(neighbours, lexical)):
        yield (
            (values + np.uint64(kind)) * arrays.GOLDEN_GAMMA >> (64 - _SLOT_BITS)
        ).view(np.int64)


def _build_training_features(words: Words, tags: np.ndarray) -> tuple:
    """Return active slots, their weighted counts, word type ids, and type and token feature ids.

    A feature seen only once, on an untagged word, is pruned because its weight would stay near
    zero. All pruned features share the id that follows the last active feature.
    """
    _, first_indices, type_ids = np.unique(
        words.hashes(), return_index=True, return_inverse=True
    )
    feature_slots = [
        slots.astype(np.int32) for slots in _feature_slots(words, first_indices)
    ]
    token_counts = 1 + tags.astype(np.int32)
    type_counts = np.bincount(type_ids, token_counts).astype(np.int32)
    table = np.zeros(1 << _SLOT_BITS, np.int32)
    for slots, counts in zip(
        feature_slots, chain([token_counts, token_counts], repeat(type_counts))
    ):
        np.add.at(table, slots, counts)

    active_slots = np.flatnonzero(table > 1)
    slot_counts = table[active_slots]
    table.fill(len(active_slots))
    table[active_slots] = np.arange(len(active_slots))
    features = [table[slots] for slots in feature_slots]
    return active_slots, slot_counts, type_ids, features[2:], features[:2]
