"""The forward-backward algorithm for hidden Markov models (HMMs), vectorized across sequences.

See Rabiner, "A Tutorial on Hidden Markov Models" (Proceedings of the IEEE, 1989). Forward variables
are normalized to sum to 1 at each time step. The logs of the scaling factors sum to the exact
log-likelihood, which avoids underflow at any sequence length.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from fieldtally.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)


class Chain(NamedTuple):
    """HMM probabilities or counts: `start[state]`, `transitions[state, next]` and `emissions[state, symbol]`."""

    start: np.ndarray
    transitions: np.ndarray
    emissions: np.ndarray

    def flat(self) -> np.ndarray:
        return np.concatenate([param.ravel() for param in self])

    def estimated_from(self, counts: np.ndarray) -> "Chain":
        """Normalize `counts`, laid out as in `flat()`, into a chain of probabilities with the same shape."""
        chunks = np.split(counts, np.cumsum([param.size for param in self])[:-1])
        params = [values.reshape(param.shape) for values, param in zip(chunks, self)]
        return Chain(*[param / param.sum(axis=-1, keepdims=True) for param in params])


def log10_likelihoods(
    chain: Chain, symbols: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the log10 likelihood of each sequence, marginalized over all hidden state paths."""
    packed_symbols, sequence_ids, step_offsets = _pack_by_time_step(symbols, offsets)
    scales = np.empty(len(packed_symbols))
    for start, (_, scale) in zip(
        map(int, step_offsets), _forward(chain, packed_symbols, step_offsets)
    ):
        scales[start : start + len(scale)] = scale
    return np.bincount(sequence_ids, np.log10(scales), len(offsets) - 1)


def expected_counts(chain: Chain, symbols: np.ndarray, offsets: np.ndarray) -> Chain:
    """Compute the expected start, transition and emission counts (the Baum-Welch E-step)."""
    chain = Chain(*[param.astype(np.float32) for param in chain])
    packed_symbols, _, step_offsets = _pack_by_time_step(symbols, offsets)
    alphas, scales = zip(*_forward(chain, packed_symbols, step_offsets))
    emissions_by_symbol = np.ascontiguousarray(chain.emissions.T)
    posteriors = np.empty((len(chain.start), len(packed_symbols)), np.float32)
    transition_weights = np.zeros(chain.transitions.shape)
    # A sequence's row is untouched until the backward pass reaches its last step, so its beta starts at 1.
    beta = np.ones_like(alphas[0])
    for step in reversed(range(len(alphas))):
        step_slice = slice(step_offsets[step], step_offsets[step + 1])
        num_active = len(alphas[step])
        posteriors[:, step_slice] = (alphas[step] * beta[:num_active]).T
        if step:
            weighted_beta = (
                emissions_by_symbol.take(packed_symbols[step_slice], axis=0)
                * beta[:num_active]
                / scales[step][:, None]
            )
            transition_weights += alphas[step - 1][:num_active].T @ weighted_beta
            beta[:num_active] = weighted_beta @ chain.transitions.T
    emission_counts = np.stack(
        [
            np.bincount(packed_symbols, posterior, len(emissions_by_symbol))
            for posterior in posteriors
        ]
    )
    return Chain(
        posteriors[:, : step_offsets[1]].sum(axis=1, dtype=float),
        transition_weights * chain.transitions,
        emission_counts,
    )


def _pack_by_time_step(
    symbols: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the symbols in time-major order, each symbol's sequence index, and the offset of each time step.

    Sequences are sorted by descending length, so those active at a step are a prefix of the previous step's.
    """
    lengths = np.diff(offsets)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    step_offsets = lengths_to_offsets(active_counts)
    sequence_ids = np.argsort(-lengths, kind="stable")[
        concat_ranges(np.zeros_like(active_counts), active_counts)
    ]
    return (
        symbols[offsets[sequence_ids] + offsets_to_row_indices(step_offsets)].astype(
            np.intp
        ),
        sequence_ids,
        step_offsets,
    )


def _forward(
    chain: Chain, packed_symbols: np.ndarray, step_offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the scaled forward variables and their scaling factors for each time step."""
    emissions_by_symbol = np.ascontiguousarray(chain.emissions.T)
    ones = np.ones_like(chain.start)
    state_priors = np.tile(chain.start, (step_offsets[1], 1))
    for start, stop in pairwise(map(int, step_offsets)):
        alpha = emissions_by_symbol.take(packed_symbols[start:stop], axis=0)
        alpha *= state_priors[: stop - start]
        scale = alpha.dot(ones)
        alpha /= scale[:, None]
        state_priors = alpha.dot(chain.transitions)
        yield alpha, scale
