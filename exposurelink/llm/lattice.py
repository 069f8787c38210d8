"""Subword segmentation lattices with the forward-backward algorithm in log space (Kudo, ACL 2018)."""

import math
from collections.abc import Iterable

import numpy as np
import pyarrow as pa

from exposurelink.llm.batches import flatten_bytes, is_run_start, wrap_texts

# Edges starting before this byte offset are vectorized across words. Later edges are rare and run sequentially.
_LOCKSTEP_BYTES = 64


def build_trie(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted trie transitions (``256 * node + byte``) and the ID of the piece each completes, or -1.

    The root is node 0, and transition ``i`` leads to node ``i + 1``.
    """
    prefixes = {piece[:end] for piece in pieces for end in range(1, len(piece) + 1)}
    prefixes = sorted(prefixes, key=lambda prefix: (len(prefix), prefix))
    nodes = {prefix: node for node, prefix in enumerate([b"", *prefixes])}
    piece_ids = {piece: piece_id for piece_id, piece in enumerate(pieces)}
    transitions = np.array(
        [256 * nodes[prefix[:-1]] + prefix[-1] for prefix in prefixes]
    )
    return transitions, np.array(
        [piece_ids.get(prefix, -1) for prefix in prefixes], np.int32
    )


class Lattice:
    """Segmentation lattice over space-prefixed words, with a node per byte boundary and an edge per piece match."""

    def __init__(
        self,
        words: pa.Array,
        trie: tuple[np.ndarray, np.ndarray],
        log_probabilities: np.ndarray,
    ):
        data, bounds = flatten_bytes(wrap_texts(words, before=b" ", after=b" "))
        self._firsts = bounds[:-1]
        self._lasts = bounds[1:] - 1
        self._owner = np.repeat(np.arange(len(words), dtype=np.int32), np.diff(bounds))
        starts, lengths, piece_ids = _find_pieces(data, self._lasts[self._owner], *trie)

        # Edges with the same offset and length belong to different words, so they can share one vectorized update.
        offsets = (
            (np.arange(len(data)) - self._firsts[self._owner])
            .clip(max=_LOCKSTEP_BYTES)
            .astype(np.uint16)[starts]
        )
        step_keys = offsets << 8 | lengths
        order = np.argsort(step_keys, kind="stable")
        self._lockstep = int(np.count_nonzero(offsets < _LOCKSTEP_BYTES))
        sequential_edges = order[self._lockstep :]
        sequential_edges[:] = sequential_edges[
            np.argsort(starts[sequential_edges], kind="stable")
        ]
        boundaries = [
            *np.flatnonzero(is_run_start(step_keys[order[: self._lockstep]])).tolist(),
            self._lockstep,
        ]
        self._steps = list(map(slice, boundaries, boundaries[1:]))
        self._starts = starts[order]
        self._ends = (starts + lengths)[order]
        self._pieces = piece_ids[order]
        self._log_probabilities = log_probabilities

    def log_marginals(self) -> np.ndarray:
        """Return the natural log of each word's probability, summed over all its segmentations."""
        return self._forward()[self._lasts]

    def expected_counts(self, frequencies: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, given the word frequencies."""
        forward = self._forward()
        backward = np.full(len(self._owner), -np.inf)
        backward[self._lasts] = np.log(frequencies) - forward[self._lasts]
        self._follow_singly(
            backward, self._ends, self._starts, slice(None, self._lockstep - 1, -1)
        )
        self._follow_together(backward, self._ends, self._starts, reversed(self._steps))
        edge_counts = np.exp(
            forward[self._starts]
            + self._log_probabilities[self._pieces]
            + backward[self._ends]
        )
        return np.bincount(self._pieces, edge_counts, len(self._log_probabilities))

    def _forward(self) -> np.ndarray:
        forward = np.full(len(self._owner), -np.inf)
        forward[self._firsts] = 0.0
        self._follow_together(forward, self._starts, self._ends, self._steps)
        self._follow_singly(
            forward, self._starts, self._ends, slice(self._lockstep, None)
        )
        return forward

    def _follow_together(
        self,
        log_sums: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        steps: Iterable,
    ) -> None:
        for step in steps:
            incoming = (
                log_sums[sources[step]] + self._log_probabilities[self._pieces[step]]
            )
            log_sums[targets[step]] = np.logaddexp(log_sums[targets[step]], incoming)

    def _follow_singly(
        self,
        log_sums: np.ndarray,
        sources: np.ndarray,
        targets: np.ndarray,
        edges: slice,
    ) -> None:
        log_sums = log_sums.data
        weights = self._log_probabilities.data
        for source, target, piece_id in zip(
            sources[edges].data, targets[edges].data, self._pieces[edges].data
        ):
            current = log_sums[target]
            incoming = log_sums[source] + weights[piece_id]
            log_sums[target] = max(current, incoming) + math.log1p(
                math.exp(-abs(current - incoming))
            )


def _find_pieces(
    data: np.ndarray,
    word_ends: np.ndarray,
    transitions: np.ndarray,
    terminal_piece_ids: np.ndarray,
) -> list[np.ndarray]:
    """Return the start, length and ID of every piece match by traversing the trie from all byte offsets at once."""
    matches = []
    starts = np.arange(len(data), dtype=np.int32)
    nodes = np.zeros(len(data), np.int64)
    length = 0
    while len(starts):
        keys = 256 * nodes + data[starts + length]
        length += 1
        transition_indices = np.searchsorted(transitions, keys).clip(
            max=len(transitions) - 1
        )
        is_prefix = (transitions[transition_indices] == keys) & (
            starts + length <= word_ends[starts]
        )
        starts = starts[is_prefix]
        transition_indices = transition_indices[is_prefix]
        nodes = transition_indices + 1
        piece_ids = terminal_piece_ids[transition_indices]
        is_piece = piece_ids >= 0
        matches.append(
            (
                starts[is_piece],
                np.full(np.count_nonzero(is_piece), length, np.uint8),
                piece_ids[is_piece],
            )
        )
    return [np.concatenate(column) for column in zip(*matches)]
