"""Vectorized forward-backward algorithm over all subword segmentations of a batch of words."""

from collections.abc import Sequence

import numpy as np
import pandas as pd

from snaptrail.llm.blocks import concat_ranges, run_starts

# Words are split into segments of at most this size to bound the number of steps. Pieces never span segments.
MAX_SEGMENT_BYTES = 255


class PieceTrie:
    """A trie over a byte-level vocabulary, in which edge n leads to node n + 1."""

    def __init__(self, pieces: Sequence[bytes]):
        if not {bytes([value]) for value in range(256)} <= set(pieces):
            raise ValueError("The vocabulary must hold every single byte")
        edges: dict[int, int] = {}
        terminal_nodes = []
        for piece in pieces:
            node = 0
            for value in piece:
                node = edges.setdefault(node << 8 | value, len(edges) + 1)
            terminal_nodes.append(node)
        self.size = len(pieces)
        self.edges = pd.Index(list(edges), np.int64)
        self.piece_at = np.full(len(edges) + 1, -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(pieces))


class Lattice:
    """A segmentation lattice for a batch of words, with byte boundaries as nodes and piece matches as arcs."""

    def __init__(self, trie: PieceTrie, words: Sequence[bytes]):
        data = np.frombuffer(b"".join(words), np.uint8)
        sizes = np.fromiter(map(len, words), np.int64)
        offsets = concat_ranges(np.zeros_like(sizes), sizes) % MAX_SEGMENT_BYTES
        is_segment_start = np.append(offsets == 0, True)
        # Index of the boundary before each byte. Each segment has one extra boundary at its end.
        boundaries = np.arange(len(is_segment_start)) + np.cumsum(is_segment_start) - 1
        self._first = boundaries[is_segment_start][:-1]
        self._last = boundaries[is_segment_start][1:] - 1
        self._stretches = -(-sizes // MAX_SEGMENT_BYTES)

        arcs = []
        starts = np.arange(len(data))
        nodes = np.zeros(len(data), np.int64)
        while len(starts):
            length = len(arcs) + 1
            nodes = trie.edges.get_indexer(nodes << 8 | data[starts + length - 1]) + 1
            pieces = np.where(nodes > 0, trie.piece_at[nodes], -1)
            match_starts = starts[pieces >= 0]
            steps = ((offsets[match_starts] + length) << 8 | length).astype(np.uint16)
            arcs.append((boundaries[match_starts], pieces[pieces >= 0], steps))
            active = np.flatnonzero((nodes > 0) & ~is_segment_start[starts + length])
            starts, nodes = starts[active], nodes[active]

        # Each step groups arcs with the same length and end offset, so no two of them share a boundary.
        sources, pieces, steps = map(np.concatenate, zip(*arcs))
        order = np.argsort(steps, kind="stable")
        self._steps = [
            (sources[step], sources[step] + int(steps[step[0]] & 0xFF), pieces[step])
            for step in np.split(order, np.flatnonzero(run_starts(steps[order]))[1:])
        ]

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood under each column of ``log_probs``, marginalized over segmentations."""
        segment_scores = self._forward(log_probs)[self._last]
        return np.add.reduceat(
            segment_scores, np.cumsum(self._stretches) - self._stretches
        )

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece under one model, using ``weights`` as word frequencies."""
        forward = self._forward(log_probs)
        backward = np.full_like(forward, -np.inf)
        counts = np.zeros(len(log_probs))
        backward[self._last] = (
            np.log(np.repeat(weights, self._stretches)) - forward[self._last]
        )
        for sources, targets, pieces in reversed(self._steps):
            outgoing = backward[targets] + log_probs[pieces]
            backward[sources] = np.logaddexp(backward[sources], outgoing)
            np.add.at(counts, pieces, np.exp(forward[sources] + outgoing))
        return counts

    def _forward(self, log_probs: np.ndarray) -> np.ndarray:
        forward = np.full((self._last[-1] + 1, *log_probs.shape[1:]), -np.inf)
        forward[self._first] = 0
        for sources, targets, pieces in self._steps:
            incoming = forward.take(sources, axis=0) + log_probs.take(pieces, axis=0)
            forward[targets] = np.logaddexp(forward.take(targets, axis=0), incoming)
        return forward
