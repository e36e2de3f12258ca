"""Exact set similarity join within a single task, exploiting relations between the sets.

Based on Wang, Qin, Lin, Zhang and Chang (2017). *Index-level skipping* partitions each inverted
list into blocks by set size and sorts each block by position, so a probe reads only the entries
that can still meet the threshold. *Answer-level skipping* reuses the overlaps computed for one set
for a highly similar set, adjusting them for the few elements in which the two differ.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from phraselight.llm.batches import concat_ranges


class SetIndex:
    """Inverted index over sets whose elements follow one global ordering.

    Set i has `sizes[i]` elements, and its suffix is `elements[offsets[i] : offsets[i + 1]]`.
    The omitted leading elements are unique to that set.

    A position is encoded as its *reach*: the maximum size of a set that can meet the similarity
    threshold if the first common element is at that position. Reach decreases with position.
    """

    def __init__(
        self, sizes: np.ndarray, offsets: np.ndarray, elements: np.ndarray, percent: int
    ):
        self.sizes, self.percent = sizes, percent
        self._offsets = offsets
        self._lengths = np.diff(offsets)
        set_ids = np.repeat(np.arange(len(sizes), dtype=np.int32), self._lengths)

        element_order = np.argsort(elements)
        self._holders = set_ids[element_order]
        self._list_starts, self._list_lengths = _find_runs(elements[element_order])
        self._tokens = np.empty(len(elements), np.int64)
        self._tokens[element_order] = np.repeat(
            np.arange(len(self._list_starts)), self._list_lengths
        )
        self._marks = np.zeros(len(self._list_starts), bool)

        remaining = offsets[1:][set_ids] - np.arange(len(elements))
        self._reach = remaining * (100 + percent) // percent - sizes[set_ids]
        self._stride = int(max(self._reach.max(), sizes.max())) + 1

        # A probing set is never smaller than its candidates, so only index entries whose reach is
        # at least the size of their own set.
        entries = np.flatnonzero(self._reach >= sizes[set_ids])
        keys = self._tokens[entries] * self._stride + sizes[set_ids[entries]]
        order = np.lexsort((-self._reach[entries], keys))
        entries, keys = entries[order], keys[order]
        self._block_starts, block_lengths = _find_runs(keys)
        self._block_keys = keys[self._block_starts]
        blocks = np.repeat(np.arange(len(block_lengths)), block_lengths)
        self._entry_keys = blocks * self._stride - self._reach[entries]
        self._entry_owners = set_ids[entries]

    def tokens(self, set_id: int) -> np.ndarray:
        """Return a set's elements as dense, zero-based token ids."""
        return self._tokens[self._offsets[set_id] : self._offsets[set_id + 1]]

    def candidates(self, set_id: int) -> np.ndarray:
        """Return the ids of sets no larger than this one that pass the size and position filters.

        The result may contain duplicates.
        """
        size = self.sizes[set_id]
        min_size = -(-self.percent * size // 100)
        prefix = slice(self._offsets[set_id], self._offsets[set_id + 1] - min_size + 1)
        list_keys = self._tokens[prefix] * self._stride
        first = self._block_keys.searchsorted(list_keys + min_size)
        stop = self._block_keys.searchsorted(
            list_keys + np.minimum(self._reach[prefix], size), "right"
        )
        blocks = concat_ranges(first, stop - first)
        starts = self._block_starts[blocks]
        ends = self._entry_keys.searchsorted(blocks * self._stride - size, "right")
        return self._entry_owners[concat_ranges(starts, ends - starts)]

    def contains(self, tokens: np.ndarray, query_tokens: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the `query_tokens` that occur in `tokens`."""
        self._marks[tokens] = True
        mask = self._marks[query_tokens]
        self._marks[tokens] = False
        return mask

    def count_by_sets(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count each given set's overlap with `tokens` by scanning the sets."""
        lengths = self._lengths[set_ids]
        mask = self.contains(
            tokens, self._tokens[concat_ranges(self._offsets[set_ids], lengths)]
        )
        return np.add.reduceat(mask, np.cumsum(lengths) - lengths, dtype=np.int64)

    def count_by_lists(self, tokens: np.ndarray, set_ids: np.ndarray) -> np.ndarray:
        """Count each given set's overlap with `tokens` by scanning the tokens' inverted lists."""
        postings = self._holders[
            concat_ranges(self._list_starts[tokens], self._list_lengths[tokens])
        ]
        return np.bincount(postings, minlength=len(self.sizes))[set_ids]

    def lists_are_shorter(self, tokens: np.ndarray, set_ids: np.ndarray) -> bool:
        return self._list_lengths[tokens].sum() < self._lengths[set_ids].sum()


class OverlapCache:
    """Cache of a base set's overlap counts, used to derive the overlaps of similar sets."""

    def __init__(self, index: SetIndex, base: int):
        self._index = index
        self._base = index.tokens(base)
        self._known = np.full(len(index.sizes), -1)

    def overlaps(self, set_id: int, candidates: np.ndarray) -> np.ndarray:
        """Return a set's exact overlap with each candidate, using the cache when it is cheaper."""
        index = self._index
        tokens = self._index.tokens(set_id)
        added = tokens[~index.contains(self._base, tokens)]
        removed = self._base[~index.contains(tokens, self._base)]
        if not index.lists_are_shorter(np.concatenate([added, removed]), candidates):
            return index.count_by_sets(tokens, candidates)
        uncached = candidates[self._known[candidates] < 0]
        self._known[uncached] = index.count_by_sets(self._base, uncached)
        delta = index.count_by_lists(added, candidates) - index.count_by_lists(
            removed, candidates
        )
        return self._known[candidates] + delta


def spanning_links(
    index: SetIndex, components: np.ndarray
) -> Iterator[tuple[int, int, int]]:
    """Yield a pair of similar sets and their overlap for each merge of two connected components.

    `components` holds each set's initial component label. Pairs within a component are never
    verified, so n duplicates take about n verifications and produce n - 1 edges.
    """
    components, sizes = components.copy(), index.sizes
    is_pending = np.ones(len(sizes), bool)

    def merge_similar(
        set_id: int, candidates: np.ndarray, cache: OverlapCache
    ) -> Iterator[tuple[int, int, int]]:
        candidates = np.unique(candidates[components[candidates] != components[set_id]])
        if len(candidates):
            overlaps = cache.overlaps(set_id, candidates)
            union_sizes = sizes[set_id] + sizes[candidates] - overlaps
            similar = np.flatnonzero(100 * overlaps >= index.percent * union_sizes)
            matched_labels, first = np.unique(
                components[candidates[similar]], return_index=True
            )
            components[np.isin(components, matched_labels)] = components[set_id]
            yield from ((set_id, candidates[i], overlaps[i]) for i in similar[first])

    for base in np.argsort(-sizes, kind="stable"):
        if is_pending[base]:
            is_pending[base] = False
            cache, candidates = OverlapCache(index, base), index.candidates(base)
            yield from merge_similar(base, candidates, cache)
            connected_ids = np.unique(
                candidates[
                    is_pending[candidates]
                    & (components[candidates] == components[base])
                ]
            )
            is_pending[connected_ids] = False
            for connected_id in connected_ids:
                yield from merge_similar(
                    connected_id, index.candidates(connected_id), cache
                )


def _find_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    is_start[1:] = sorted_values[1:] != sorted_values[:-1]
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))
