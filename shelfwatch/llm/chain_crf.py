"""A linear-chain conditional random field with two labels (Lafferty, McCallum and Pereira, 2001)."""

from dataclasses import dataclass

import numpy as np

# Sentinel training labels: OPEN marks an unlabelled position, and ABSENT marks padding past the end of a sequence.
OPEN, ABSENT = -1, -2

_FORBIDDEN_SCORE = -1e4


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with emission scores ``features @ weights`` for label 1 and ``transitions[a, b]`` from a to b."""

    weights: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, sequence_ids: np.ndarray) -> np.ndarray:
        """Run Viterbi decoding and return a mask of the rows with label 1. ``sequence_ids`` gives each row's sequence.

        With two labels it is enough to track the score margin of the best path ending in 1 over the best ending in 0.
        Ties go to label 1.
        """
        (stay_0, enter_1), (leave_1, stay_1) = self.transitions.tolist()
        is_first = (np.diff(sequence_ids, prepend=-1) != 0).tolist()
        margins = (features @ self.weights).tolist()
        for row in range(len(margins)):
            if not is_first[row]:
                margins[row] += max(margins[row - 1] + stay_1, enter_1) - max(
                    margins[row - 1] + leave_1, stay_0
                )
        labels, threshold = [], 0.0
        for margin, starts_sequence in zip(
            reversed(margins), reversed(is_first), strict=True
        ):
            labels.append(margin >= threshold)
            threshold = (
                0.0
                if starts_sequence
                else enter_1 - stay_1 if labels[-1] else stay_0 - leave_1
            )
        return np.array(labels[::-1], bool)

    def fit(
        self,
        features: np.ndarray,
        labels: np.ndarray,
        variance: float = 4.0,
        n_steps: int = 60,
    ) -> "ChainCrf":
        """Maximize the likelihood of partially labelled sequences under a Gaussian prior centred on this model.

        ``labels`` has one row per sequence, and ``features`` has one vector per position. Unlabelled positions are
        marginalized out, so the gradient is the difference of two forward-backward passes. Updates use Rprop.
        """
        prior = np.concatenate([self.weights, self.transitions.ravel()])
        penalties = np.stack([labels == 1, labels == 0], axis=-1) * _FORBIDDEN_SCORE
        mask = labels != ABSENT
        model = self
        parameters = prior
        step_sizes = np.full(len(prior), 0.1)
        prev_direction = 0
        for _ in range(n_steps):
            observed = model.expected_counts(features, mask, penalties)
            expected = model.expected_counts(features, mask)
            direction = np.sign(observed - expected - (parameters - prior) / variance)
            step_sizes = step_sizes * np.where(direction * prev_direction < 0, 0.5, 1.2)
            parameters = parameters + step_sizes * direction
            prev_direction = direction
            model = ChainCrf(parameters[:-4], parameters[-4:].reshape(2, 2))
        return model

    def expected_counts(
        self, features: np.ndarray, mask: np.ndarray, bias: np.ndarray | int = 0
    ) -> np.ndarray:
        """Return expected feature and transition counts, adding ``bias`` to the score of each position and label."""
        scores = (
            np.stack([np.zeros(mask.shape), features @ self.weights], axis=-1) + bias
        )
        emissions = np.exp(scores - np.maximum(scores[..., :1], scores[..., 1:]))
        transitions = np.exp(self.transitions)
        alpha = _normalize_pairs(emissions)
        beta = np.ones_like(emissions)
        for t in range(1, mask.shape[1]):
            alpha[:, t] = _normalize_pairs(
                alpha[:, t - 1] @ transitions * emissions[:, t]
            )
        pair_counts = np.zeros((2, 2))
        for t in range(mask.shape[1] - 1, 0, -1):
            weighted_beta = emissions[:, t] * beta[:, t]
            mask_t = mask[:, t, None]
            prev_beta = weighted_beta @ transitions.T
            pair_counts += (
                (mask_t * alpha[:, t - 1] / _sum_pairs(alpha[:, t - 1] * prev_beta)).T
                @ weighted_beta
                * transitions
            )
            beta[:, t - 1] = np.where(mask_t, _normalize_pairs(prev_beta), 1)
        marginals = _normalize_pairs(alpha * beta)[..., 1] * mask
        return np.concatenate(
            [np.tensordot(marginals, features, 2), pair_counts.ravel()]
        )


def _sum_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs[..., :1] + pairs[..., 1:]


def _normalize_pairs(pairs: np.ndarray) -> np.ndarray:
    return pairs / _sum_pairs(pairs)
