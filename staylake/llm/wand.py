"""Threshold retrieval from an inverted index using block-max WAND (Ding and Suel, 2011)."""

import numpy as np

from staylake.llm.arrays import expand_indices, is_run_start

_ROUNDING_TOLERANCE = 1e-9


class InvertedIndex:
    """Posting lists built from parallel arrays of `term_ids`, `entry_ids` and `impacts`.

    Term ids must be contiguous from 0. Each list is split into blocks of `block_size` postings, and
    the maximum impact is stored per list and per block.
    """

    def __init__(
        self,
        term_ids: np.ndarray,
        entry_ids: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ):
        # Every list ends with a sentinel posting for the nonexistent entry `_end`.
        self._end = entry_ids.max(initial=-1) + 1
        self._stride = self._end + 1
        sentinel_keys = (
            np.arange(term_ids.max(initial=-1) + 1) * self._stride + self._end
        )
        keys = np.concatenate([term_ids * self._stride + entry_ids, sentinel_keys])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._impact = np.concatenate([impacts, np.zeros(len(sentinel_keys))])[order]
        posting_terms, self._entry = np.divmod(self._keys, self._stride)

        self._first = np.flatnonzero(is_run_start(posting_terms))
        self._list_max = np.maximum.reduceat(self._impact, self._first)[posting_terms]
        is_block_start = expand_indices(np.bincount(posting_terms))[1] % block_size == 0
        block_idx = np.cumsum(is_block_start) - 1
        starts = np.flatnonzero(is_block_start)
        self._block_max = np.maximum.reduceat(self._impact, starts)[block_idx]
        self._block_last = np.maximum.reduceat(self._entry, starts)[block_idx]

    def _seek(self, cursors: np.ndarray, entry_ids: np.ndarray) -> np.ndarray:
        """Return the cursors advanced to the first posting at or after `entry_ids` in each list."""
        base_keys = self._keys[cursors] - self._entry[cursors]
        return np.searchsorted(self._keys, base_keys + np.minimum(entry_ids, self._end))

    def search(
        self, query_ids: np.ndarray, term_ids: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, entry, score) arrays for matches whose summed impacts reach `threshold`.

        `threshold` must be positive. `query_ids` and `term_ids` are parallel arrays listing each
        query's distinct terms. Every step is vectorised across queries, with one cursor per term.
        """
        min_score = threshold - _ROUNDING_TOLERANCE
        cursors = self._first[term_ids]
        hits = [(query_ids[:0], self._entry[:0], self._impact[:0])]
        while len(cursors):
            order = np.argsort(query_ids * self._stride + self._entry[cursors])
            query_ids = query_ids[order]
            cursors = cursors[order]
            is_query_start = is_run_start(query_ids)
            entry_ids = self._entry[cursors]
            starts = np.flatnonzero(is_query_start)
            group = np.cumsum(is_query_start) - 1

            # The pivot is the first entry where the cumulative list maxima reach the threshold.
            bounds = self._list_max[cursors]
            cum_bounds = np.cumsum(bounds)
            cum_bounds -= (cum_bounds - bounds)[starts][group]
            pivot = np.minimum.reduceat(
                np.where(cum_bounds >= min_score, entry_ids, self._end), starts
            )
            is_active = (pivot < self._end)[group]
            prefix_idx = np.flatnonzero(is_active & (entry_ids <= pivot[group]))
            prefix_group = group[prefix_idx]

            # Score the pivot only if the sum of its block maxima also reaches the threshold.
            advanced = self._seek(cursors[prefix_idx], pivot[prefix_group])
            is_candidate = (
                np.bincount(prefix_group, self._block_max[advanced], len(starts))
                >= min_score
            )
            at_pivot = is_candidate[prefix_group] & (
                self._entry[advanced] == pivot[prefix_group]
            )
            score = np.bincount(
                prefix_group[at_pivot], self._impact[advanced[at_pivot]], len(starts)
            )
            is_hit = is_candidate & (score >= min_score)
            hits.append((query_ids[starts[is_hit]], pivot[is_hit], score[is_hit]))

            # Otherwise skip ahead: no entry can qualify until one of those blocks ends or another
            # posting list contributes.
            entry_ids[prefix_idx] = self._block_last[advanced] + 1
            next_entry = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(entry_ids, starts)
            )
            cursors[prefix_idx] = self._seek(advanced, next_entry[prefix_group])
            is_active &= self._entry[cursors] < self._end
            query_ids = query_ids[is_active]
            cursors = cursors[is_active]
        return tuple(map(np.concatenate, zip(*hits)))
