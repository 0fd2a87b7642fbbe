"""Build suffix, LCP and longest-previous-factor arrays for the suffixes within a single task."""

from __future__ import annotations

import numpy as np

from shopwire.llm.arrays import read_uint64_windows

_BYTE_STEPS = np.array([1 << 8 * n_bytes for n_bytes in range(8)], np.uint64)


def longest_previous_factors(
    data: np.ndarray,
    starts: np.ndarray,
    positions: np.ndarray,
    min_length: int,
    max_length: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and source index of each suffix's longest match at a smaller position.

    The best match is the nearest suffix with a smaller position on either side in suffix order
    (Crochemore and Ilie, 2008). Lengths are capped at ``max_length``, and at least that many bytes
    must follow each start. A match shorter than ``min_length`` is reported with length 0 and the
    suffix's own index.
    """
    order, lcp = sort_suffixes(data, starts, max_length)
    positions_by_rank = positions[order]
    left_idx, left_lcp = _find_previous_smaller(positions_by_rank, lcp, min_length)
    right_idx, right_lcp = _find_previous_smaller(
        positions_by_rank[::-1], np.roll(lcp, -1)[::-1], min_length
    )
    right_idx = len(order) - 1 - right_idx[::-1]
    right_lcp = right_lcp[::-1]
    best_sources = order.take(
        np.where(left_lcp >= right_lcp, left_idx, right_idx), mode="clip"
    )
    lengths = np.empty_like(lcp)
    sources = np.empty_like(order)
    lengths[order] = best_lengths = np.maximum(left_lcp, right_lcp)
    sources[order] = np.where(best_lengths > 0, best_sources, order)
    return lengths, sources


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort suffixes by their first ``depth`` bytes and return the sort order and LCP array.

    Each pass sorts the groups that are still tied by the next few bytes. Complete ties remain in
    random order, which keeps the search for a smaller position short.
    """
    order = np.random.default_rng(0).permutation(len(starts))
    suffix_starts = starts[order]
    windows = read_uint64_windows(data)
    lcp = np.full(len(starts), depth, np.int32)
    lcp[:1] = 0
    group_ids = np.zeros(len(starts), np.int64)
    step = (64 - max(8, len(starts).bit_length())) // 8
    for offset in range(0, depth, step):
        key_bytes = min(step, depth - offset)
        keys = windows[offset:][suffix_starts].byteswap(inplace=True)
        keys >>= 64 - 8 * key_bytes
        keys |= group_ids.view(np.uint64) << 8 * key_bytes
        needs_sort = np.zeros(len(starts) + 1, bool)
        needs_sort[group_ids[1:][keys[1:] < keys[:-1]]] = True
        dst = np.flatnonzero(needs_sort[group_ids])
        src = dst[np.argsort(keys[dst])]
        order[dst], suffix_starts[dst], keys[dst] = (
            order[src],
            suffix_starts[src],
            keys[src],
        )
        splits = np.flatnonzero((keys[1:] != keys[:-1]) & (lcp[1:] == depth)) + 1
        unmatched_bytes = np.searchsorted(
            _BYTE_STEPS, keys[splits] ^ keys[splits - 1], side="right"
        )
        lcp[splits] = offset + key_bytes - unmatched_bytes
        group_ids = np.cumsum(lcp < depth)
    return order, lcp


def _find_previous_smaller(
    positions: np.ndarray, lcp: np.ndarray, min_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find each entry's previous smaller position and range-minimum LCP using pointer jumping."""
    nearest = np.arange(len(positions)) - 1
    min_lcp = lcp.copy()
    active = np.flatnonzero(min_lcp >= min_length)
    while len(active := active[positions[nearest[active]] >= positions[active]]):
        skipped = nearest[active]
        min_lcp[active] = np.minimum(min_lcp[active], min_lcp[skipped])
        nearest[active] = nearest[skipped]
        active = active[min_lcp[active] >= min_length]
    return nearest, np.where(min_lcp >= min_length, min_lcp, 0)
