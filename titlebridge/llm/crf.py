"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) for BIO tagging.

Each token is represented by its feature indices. Computation is vectorised across sequences.
"""

from dataclasses import dataclass

import numpy as np

from titlebridge.llm.arrays import find_true_runs

OUTSIDE, BEGIN, INSIDE = range(3)

NUM_FEATURES = 2**18

_FORBIDDEN_SCORE = -1e4


def _compute_marginals(
    emissions: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token tag marginals and expected transition counts with the forward-backward algorithm."""
    potentials = np.exp(emissions - emissions.max(axis=2, keepdims=True))
    transition_potentials = np.exp(transitions)
    forward = potentials.copy()
    backward = np.ones_like(potentials)
    for position in range(1, potentials.shape[1]):
        alpha = (forward[:, position - 1] @ transition_potentials) * potentials[
            :, position
        ]
        forward[:, position] = alpha / alpha.sum(axis=1, keepdims=True)
        beta = (
            backward[:, -position] * potentials[:, -position]
        ) @ transition_potentials.T
        backward[:, -position - 1] = beta / beta.sum(axis=1, keepdims=True)
    unary = forward * backward
    pairwise = (
        forward[:, :-1, :, None]
        * transition_potentials
        * (potentials * backward)[:, 1:, None, :]
    )
    return unary / unary.sum(axis=2, keepdims=True), (
        pairwise / pairwise.sum(axis=(2, 3), keepdims=True)
    ).sum(axis=(0, 1))


@dataclass(frozen=True)
class Crf:
    """A CRF with ``weights[feature, tag]`` and ``transitions[tag, next tag]``. INSIDE can only follow BEGIN or INSIDE."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        tags: np.ndarray,
        steps: int = 300,
        l2_penalty: float = 0.01,
    ) -> "Crf":
        """Maximise the conditional likelihood of ``tags[sequence, token]`` with mini-batch AdaGrad.

        ``features[sequence, token]`` lists a token's features. With no training data, the model tags every token OUTSIDE.
        """
        crf = cls(np.zeros((NUM_FEATURES, 3), np.float32), np.zeros((3, 3)))
        crf.transitions[OUTSIDE, INSIDE] = _FORBIDDEN_SCORE
        weight_sq_grads = np.ones((NUM_FEATURES, 3))
        transition_sq_grads = np.ones((3, 3))
        rng = np.random.default_rng(0)
        for _ in range(steps if len(tags) else 0):
            batch = rng.integers(len(tags), size=128)
            batch_features, batch_tags = features[batch], tags[batch]
            expected_tags, expected_transitions = _compute_marginals(
                crf.weights[batch_features].sum(axis=2, dtype=float), crf.transitions
            )
            errors = (expected_tags - np.eye(3)[batch_tags]).reshape(-1, 3)
            active_features, inverse = np.unique(
                batch_features.ravel(), return_inverse=True
            )
            gradient = np.stack(
                [
                    np.bincount(inverse, np.repeat(error, batch_features.shape[2]))
                    for error in errors.T
                ],
                axis=1,
            )
            gradient += l2_penalty * crf.weights[active_features]
            weight_sq_grads[active_features] += gradient**2
            crf.weights[active_features] -= (
                0.5 * gradient / np.sqrt(weight_sq_grads[active_features])
            )
            observed_transitions = np.bincount(
                (3 * batch_tags[:, :-1] + batch_tags[:, 1:]).ravel(), minlength=9
            ).reshape(3, 3)
            gradient = expected_transitions - observed_transitions
            transition_sq_grads += gradient**2
            crf.transitions[:] -= 0.5 * gradient / np.sqrt(transition_sq_grads)
        return crf

    def _surely_outside(self, emissions: np.ndarray) -> np.ndarray:
        """Return a mask of the tokens that the best path tags OUTSIDE regardless of their neighbours' tags.

        Retagging a token as OUTSIDE, and a following INSIDE as BEGIN, has a bounded cost in transition scores and the
        next token's emission score. If the token's own emission gain exceeds that bound, every best path tags it OUTSIDE.
        """
        transitions = self.transitions
        next_emission_cost = np.append(emissions[1:, INSIDE] - emissions[1:, BEGIN], 0)
        is_outside = np.ones(len(emissions), bool)
        for tag in (BEGIN, INSIDE):
            entry_cost = (transitions[:, tag] - transitions[:, OUTSIDE]).max()
            exit_cost = (transitions[tag] - transitions[OUTSIDE])[:INSIDE].max()
            split_cost = (
                transitions[tag, INSIDE]
                - transitions[OUTSIDE, BEGIN]
                + next_emission_cost
            )
            is_outside &= emissions[:, OUTSIDE] - emissions[
                :, tag
            ] >= entry_cost + np.maximum(exit_cost, split_cost)
        return is_outside

    def decode(self, emissions: np.ndarray, breaks: np.ndarray) -> np.ndarray:
        """Return the most likely tags using Viterbi decoding. Tokens at ``breaks`` and beyond the sequence are OUTSIDE.

        Tokens guaranteed to be OUTSIDE split the sequence into independent segments, so only those are decoded.
        """
        is_outside = self._surely_outside(emissions)
        is_outside[breaks] = True
        starts, stops = find_true_runs(~is_outside)
        longest_first = np.argsort(starts - stops)
        starts, lengths = starts[longest_first], (stops - starts)[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        best_scores = np.tile([0, -np.inf, -np.inf], (len(starts), 1))
        backpointers = []
        for step, count in enumerate(active_counts):
            path_scores = best_scores[:count, :, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=1).astype(np.int8))
            best_scores[:count] = (
                path_scores.max(axis=1) + emissions[starts[:count] + step]
            )
        tags = np.full(len(emissions), OUTSIDE, np.int8)
        current_tags = (best_scores + self.transitions[:, OUTSIDE]).argmax(axis=1)
        for step, count in reversed(list(enumerate(active_counts))):
            tags[starts[:count] + step] = current_tags[:count]
            current_tags[:count] = backpointers[step][
                np.arange(count), current_tags[:count]
            ]
        return tags
