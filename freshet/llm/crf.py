"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001) over hashed features.

Sequences are concatenated in flat arrays. Label 0 means "outside" and also serves as the start and end state of
every sequence.
"""

from dataclasses import dataclass

import numpy as np

from freshet.llm.arrays import run_offsets

OUTSIDE = 0
FEATURE_BITS = 18
# Clipping transition scores lets a strong emission outweigh neighboring labels, which ``best_labels`` uses for pruning.
MAX_TRANSITION = 1.5


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF parameterized by ``weights[feature, label]`` and ``transitions[label, next label]``.

    Few hashed features occur in training, so ``numbers`` maps them to weight rows. Unseen features share one row.
    """

    weights: np.ndarray
    transitions: np.ndarray
    numbers: np.ndarray | None = None

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return the emission scores for each row of ``features``, with one column per label."""
        feature_ids = features if self.numbers is None else self.numbers.take(features)
        return sum(self.weights.take(column, axis=0) for column in feature_ids.T)

    def best_labels(
        self, features: np.ndarray, token_rows: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Decode the most likely label sequences. ``token_rows`` maps each token to its row in ``features``.

        If a token's "outside" score leads by more than any transitions can offset, it is outside on the best path.
        Pruning these tokens splits texts of any length into short segments for Viterbi without changing the result.
        """
        emissions = self.emissions(features)
        trans = self.transitions
        max_gain = (trans - trans[:, [OUTSIDE]]).max(axis=0) + (
            trans - trans[OUTSIDE]
        ).max(axis=1)
        is_candidate = (emissions + max_gain).max(axis=1) > emissions[:, OUTSIDE]
        tokens = np.flatnonzero(is_candidate.take(token_rows))
        segment_starts = np.flatnonzero(
            (np.diff(tokens, prepend=-2) > 1) | np.isin(tokens, run_offsets(lengths))
        )
        labels = np.full(len(token_rows), OUTSIDE)
        labels[tokens] = viterbi(
            emissions[token_rows[tokens]],
            trans,
            np.diff(segment_starts, append=len(tokens)),
        )
        return labels


def viterbi(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the labels on the highest-scoring path through each sequence."""
    steps = _indices_by_timestep(lengths)
    scores = emissions.copy()
    for step, tokens in enumerate(steps):
        if step:
            scores[tokens] += (
                scores[tokens - 1].T[:, :, None] + transitions[:, None, :]
            ).max(axis=0)
        else:
            scores[tokens] += transitions[OUTSIDE]
    labels = np.empty(len(emissions), np.int64)
    next_labels = np.full(len(lengths), OUTSIDE)
    for tokens in reversed(steps):
        best_labels = (
            scores[tokens] + transitions.T[next_labels[: len(tokens)]]
        ).argmax(axis=1)
        labels[tokens] = next_labels[: len(tokens)] = best_labels
    return labels


def forward_backward(
    emissions: np.ndarray, transitions: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's marginal label probabilities and the expected count of each transition."""
    steps = _indices_by_timestep(lengths)
    exp_trans = np.exp(transitions)
    exp_emit = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    alpha = np.empty_like(exp_emit)
    beta = np.tile(exp_trans[:, OUTSIDE], (len(exp_emit), 1))
    for step, tokens in enumerate(steps):
        alpha[tokens] = _normalise_rows(
            exp_emit[tokens]
            * (alpha[tokens - 1] @ exp_trans if step else exp_trans[OUTSIDE])
        )
    counts = np.zeros_like(exp_trans)
    for tokens in reversed(steps[1:]):
        prev_alpha = alpha[tokens - 1]
        weighted_beta = exp_emit[tokens] * beta[tokens]
        prev_beta = weighted_beta @ exp_trans.T
        counts += exp_trans * (
            (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
        )
        beta[tokens - 1] = _normalise_rows(prev_beta)
    marginals = _normalise_rows(alpha * beta)
    offsets = run_offsets(lengths[lengths > 0])
    counts[OUTSIDE] += marginals[offsets[:-1]].sum(axis=0)
    counts[:, OUTSIDE] += marginals[offsets[1:] - 1].sum(axis=0)
    return marginals, counts


def fit_crf(
    features: np.ndarray,
    token_rows: np.ndarray,
    labels: np.ndarray,
    lengths: np.ndarray,
    label_count: int,
    epochs: int = 60,
    learning_rate: float = 0.1,
    l2_penalty: float = 0.01,
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional likelihood of ``labels``, using RMSProp with momentum."""
    vocab, feature_ids = np.unique(features, return_inverse=True)
    feature_ids = feature_ids.reshape(features.shape)
    padded_labels = np.insert(labels, np.unique(run_offsets(lengths)), OUTSIDE)
    observed_counts = np.zeros((label_count, label_count))
    np.add.at(observed_counts, (padded_labels[:-1], padded_labels[1:]), 1)

    parameters = np.zeros((len(vocab) + label_count, label_count), np.float32)
    model = LinearChainCRF(parameters[: len(vocab)], parameters[len(vocab) :])
    squared_gradients = np.ones_like(parameters)
    velocity = np.zeros_like(parameters)
    for step_size in np.linspace(learning_rate, learning_rate / 4, epochs):
        errors, expected_counts = forward_backward(
            model.emissions(feature_ids)[token_rows], model.transitions, lengths
        )
        errors[np.arange(len(labels)), labels] -= 1
        gradient = l2_penalty * parameters
        gradient[len(vocab) :] += expected_counts - observed_counts
        for label, token_errors in enumerate(errors.T):
            row_errors = np.bincount(token_rows, token_errors, len(feature_ids))
            gradient[: len(vocab), label] += np.bincount(
                feature_ids.ravel(), row_errors.repeat(feature_ids.shape[1]), len(vocab)
            )
        squared_gradients = 0.8 * squared_gradients + gradient**2
        velocity = 0.8 * velocity + gradient / np.sqrt(squared_gradients + 1e-3)
        parameters -= step_size * velocity
        np.clip(
            model.transitions, -MAX_TRANSITION, MAX_TRANSITION, out=model.transitions
        )

    hash_to_row = np.zeros(1 << FEATURE_BITS, np.int32)
    hash_to_row[vocab] = np.arange(len(vocab)) + 1
    return LinearChainCRF(
        np.insert(model.weights, 0, 0, axis=0), model.transitions.copy(), hash_to_row
    )


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Return the token indices at each timestep, ordered by descending sequence length."""
    order = np.argsort(-lengths, kind="stable")
    starts = run_offsets(lengths)[order]
    batch_sizes = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(batch_sizes.tolist())]


def _normalise_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
