"""Batched forward-backward algorithm for a linear-chain conditional random field (CRF)."""

from __future__ import annotations

from itertools import pairwise

import numpy as np

from plumbline.llm.batches import counts_to_bounds, enumerate_groups


def forward_backward(
    emissions: np.ndarray,
    lengths: np.ndarray,
    transitions: np.ndarray,
    start_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal label probabilities per position and the expected transition counts.

    ``emissions`` has one row of label scores per position of the concatenated sequences, whose
    sizes are ``lengths``. A label sequence's score is the sum of its emissions, its ``transitions``
    and the ``start_scores`` entry of its first label. Sequences are never split or truncated.
    """
    seq_ids, timesteps = enumerate_groups(lengths)
    length_rank = np.argsort(np.argsort(-lengths, kind="stable"))
    # Pack rows by timestep, then by descending sequence length, so that the sequences that
    # continue to the next timestep always form a prefix.
    bounds = counts_to_bounds(np.bincount(timesteps, minlength=1))
    packed_idx = bounds[timesteps] + length_rank[seq_ids]
    potentials = np.empty(emissions.shape)
    potentials[packed_idx] = np.exp(emissions - emissions.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(start_scores), 1))
    step_slices = [
        (slice(prev_start, prev_start + end - start), slice(start, end))
        for (prev_start, _), (start, end) in pairwise(pairwise(bounds.tolist()))
    ]

    forward = potentials * np.exp(start_scores)
    forward[: bounds[1]] /= forward[: bounds[1]] @ ones
    for previous, current in step_slices:
        incoming = forward[previous] @ exp_transitions
        step_potentials = potentials[current]
        step_potentials /= (incoming * step_potentials) @ ones
        np.multiply(incoming, step_potentials, out=forward[current])

    backward = np.ones(emissions.shape)
    for previous, current in reversed(step_slices):
        message = potentials[current]
        message *= backward[current]
        np.matmul(message, exp_transitions.T, out=backward[previous])

    dst_idx = np.flatnonzero(timesteps)
    expected_counts = exp_transitions * (
        forward[packed_idx[dst_idx - 1]].T @ potentials[packed_idx[dst_idx]]
    )
    return (forward * backward)[packed_idx], expected_counts
