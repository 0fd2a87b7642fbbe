"""Re-Pair (Larsson and Moffat, 2000) on one shard's token ids, with random-access decoding."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from shopwire.llm import arrays


@dataclass(frozen=True)
class Grammar:
    """A grammar-compressed token sequence.

    Symbol ``terminals + i`` expands to ``left[i]`` followed by ``right[i]``, and decodes to
    ``lengths[i]`` token ids.
    """

    terminals: int
    left: np.ndarray
    right: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, n_terminals: int, min_count: int = 4) -> Grammar:
        """Replace pairs with new symbols until none can be replaced ``min_count`` times in a pass.

        Each pass replaces many pairs at once. When two overlap, the more frequent takes priority,
        as in sequential Re-Pair. An infrequent pair can never become frequent, so each pass only
        considers pairs that are new or were frequent in the previous pass.
        """
        sequence = ids.astype(np.int32)
        lengths = np.ones(n_terminals, np.int64)
        lefts = [np.empty(0, np.int64)]
        rights = [np.empty(0, np.int64)]
        positions = np.arange(max(len(ids) - 1, 0))
        while len(positions):
            pairs = (
                sequence[positions].astype(np.int64) * len(lengths)
                + sequence[1:][positions]
            )
            pairs, order = arrays.sort_with_indices(pairs)
            pairs, counts, order = _find_frequent_pairs(pairs, order, min_count)
            frequent_positions = positions[order]
            selected = _select_non_overlapping(
                sequence, frequent_positions, pairs, counts
            )
            pairs, counts, replaced_positions = _find_frequent_pairs(
                np.repeat(pairs, counts)[selected],
                frequent_positions[selected],
                min_count,
            )
            if not len(pairs):
                break
            left, right = np.divmod(pairs, len(lengths))
            sequence[replaced_positions] = np.repeat(
                len(lengths) + np.arange(len(pairs)), counts
            )
            lengths = np.append(lengths, lengths[left] + lengths[right])
            lefts.append(left)
            rights.append(right)
            sequence, positions = _compact_sequence(
                sequence, frequent_positions, replaced_positions
            )
        rules = (np.concatenate(lefts), np.concatenate(rights), lengths[n_terminals:])
        return cls(n_terminals, *rules, sequence)

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the token ids in ``[start, end)``, expanding only rules that overlap the range."""
        start, end = max(start, 0), min(end, len(self))
        if start >= end:
            return np.empty(0, np.uint32)
        first, last = arrays.find_segment_indices(self._bounds, [start, end - 1])
        symbols = self.sequence[first : last + 1]
        pos = self._bounds[first : last + 1] - start
        ids = np.empty(end - start, np.uint32)
        is_partial = end - start < len(self)
        while len(symbols):
            # A nonterminal is a placeholder at its first position until a child overwrites it.
            ids[np.maximum(pos, 0)] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.terminals)
            rules = symbols[nonterminal_indices] - self.terminals
            pos = pos[nonterminal_indices]
            left = self.left[rules]
            symbols = np.append(left, self.right[rules])
            pos = np.append(pos, pos + self._sizes[left])
            if is_partial:
                in_range = (pos < len(ids)) & (pos + self._sizes[symbols] > 0)
                symbols, pos = symbols[in_range], pos[in_range]
        return ids

    @cached_property
    def _sizes(self) -> np.ndarray:
        return np.append(np.ones(self.terminals, np.int64), self.lengths)

    @cached_property
    def _bounds(self) -> np.ndarray:
        return arrays.sizes_to_offsets(self._sizes[self.sequence])


def _find_frequent_pairs(
    sorted_pairs: np.ndarray, positions: np.ndarray, min_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the pairs that meet ``min_count``, their counts, and positions grouped by pair."""
    offsets = arrays.find_run_offsets(sorted_pairs)
    counts = np.diff(offsets)
    frequent_runs = np.flatnonzero(counts >= min_count)
    run_starts = offsets[frequent_runs]
    counts = counts[frequent_runs]
    return (
        sorted_pairs[run_starts],
        counts,
        positions[arrays.concat_ranges(run_starts, counts)],
    )


def _select_non_overlapping(
    sequence: np.ndarray, positions: np.ndarray, pairs: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Return the indices of pair occurrences that outrank both overlapping neighbours."""
    # Break ties by hash so that one pass replaces pairs throughout a long repeated sequence.
    tiebreakers = (arrays.mix64(pairs.view(np.uint64)) >> 40).view(np.int64)
    ranks = np.empty(len(pairs), np.int32)
    ranks[np.argsort(counts << 24 | tiebreakers)] = np.arange(2, 2 * len(pairs) + 2, 2)
    ranks = np.repeat(ranks, counts)
    # A pair overlaps itself in a run of identical symbols, so demote every other occurrence.
    overlapping = np.flatnonzero((np.diff(positions) == 1) & (np.diff(ranks) == 0)) + 1
    run_lengths = np.diff(
        arrays.find_run_offsets(overlapping - np.arange(len(overlapping)))
    )
    ranks[
        overlapping[
            arrays.concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
        ]
    ] -= 1
    rank_by_pos = np.zeros(len(sequence) + 1, np.int32)
    rank_by_pos[1:][positions] = ranks
    is_local_max = (rank_by_pos[1:-1] > rank_by_pos[:-2]) & (
        rank_by_pos[1:-1] > rank_by_pos[2:]
    )
    return np.flatnonzero(is_local_max[positions])


def _compact_sequence(
    sequence: np.ndarray, frequent_positions: np.ndarray, replaced_positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop each replaced pair's second symbol and find candidate positions for the next pass."""
    keep_mask = np.ones(len(sequence), bool)
    is_candidate = np.zeros(len(sequence), bool)
    keep_mask[1:][replaced_positions] = False
    is_candidate[frequent_positions] = True
    is_candidate[:-2] |= ~keep_mask[2:]
    keep_indices = np.flatnonzero(keep_mask)
    return sequence[keep_indices], np.flatnonzero(is_candidate[keep_indices[:-1]])
