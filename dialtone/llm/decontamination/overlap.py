"""Exact search for windows whose weighted shingle overlap with an item meets a threshold."""

from collections import Counter, defaultdict
from collections.abc import Hashable, Iterator

import numpy as np

from dialtone.llm.workers import positions_within_runs

_LOW_BITS_MASK = (1 << 22) - 1
# Floating-point error must not exclude a window that is exactly at the threshold.
_TOLERANCE = 1e-6


class OverlapIndex:
    """Finds every item-sized window containing at least ``min_overlap`` of that item's weight.

    Each item is indexed under just enough of its highest-weight shingles that the rest cannot reach
    the threshold (prefix filtering; Chaudhuri et al., 2006). Every match must contain an indexed
    shingle, so only the windows around those hits are scored.
    """

    def __init__(self, min_overlap: float):
        self._least = min_overlap - _TOLERANCE
        self._items, self._owners = {}, defaultdict(list)
        self._maybe_listed = np.zeros(_LOW_BITS_MASK + 1, bool)

    def add(self, key: Hashable, shingles: Counter, weights: dict[int, float]) -> None:
        """Index an item, given its shingle counts and each shingle's weight per occurrence."""
        item_shingles, counts = np.array(sorted(shingles.items()), np.int64).T
        norm_weights = np.array(
            [weights[shingle] for shingle in item_shingles.tolist()]
        )
        norm_weights /= (norm_weights * counts).sum()
        self._items[key] = item_shingles, counts, norm_weights
        order = np.argsort(norm_weights, kind="stable")
        prefix = item_shingles[order][
            np.cumsum((norm_weights * counts)[order]) >= self._least
        ]
        self._maybe_listed[prefix & _LOW_BITS_MASK] = True
        for shingle in prefix.tolist():
            self._owners[shingle].append(key)

    def search(self, shingles: np.ndarray) -> Iterator[tuple[Hashable, int]]:
        """Yield ``(item key, window start)``, ascending per item. Windows may run past the end."""
        positions_by_shingle = defaultdict(list)
        hits_by_item = defaultdict(list)
        candidates = np.flatnonzero(self._maybe_listed[shingles & _LOW_BITS_MASK])
        for position, shingle in zip(
            candidates.tolist(), shingles[candidates].tolist()
        ):
            positions_by_shingle[shingle].append(position)
        for shingle, positions in positions_by_shingle.items():
            for key in self._owners.get(shingle, ()):
                hits_by_item[key].append(positions)
        for key, hits in hits_by_item.items():
            item_shingles, counts, weights = self._items[key]
            starts = _positions_near_hits(
                np.sort(np.concatenate(hits)), counts.sum(), len(shingles)
            )
            is_match = (
                _score_windows(shingles[starts], item_shingles, counts, weights)
                >= self._least
            )
            yield from ((key, start) for start in starts[is_match].tolist())


def _positions_near_hits(hits: np.ndarray, span: int, end: int) -> np.ndarray:
    """Return positions before ``end`` less than ``span`` from a hit. ``hits`` must be sorted."""
    ends = np.minimum(hits + span, end)
    starts = np.maximum(hits - span + 1, np.append(0, ends[:-1]))
    return starts.repeat(ends - starts) + positions_within_runs(ends - starts)


def _score_windows(
    shingles: np.ndarray,
    item_shingles: np.ndarray,
    counts: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Sum the ``weights`` of the ``item_shingles`` in the window starting at each position."""
    shingle_ids = item_shingles.searchsorted(shingles)
    hits = np.flatnonzero(item_shingles.take(shingle_ids, mode="clip") == shingles)
    hits = hits[np.argsort(shingle_ids[hits], kind="stable")]
    shingle_ids = shingle_ids[hits]
    # If the item has a shingle n times, a hit counts only once its n-th predecessor exits the window.
    prev_idx = np.arange(len(hits)) - counts[shingle_ids]
    prev_hits = np.where(
        prev_idx >= shingle_ids.searchsorted(shingle_ids), hits[prev_idx.clip(0)], -1
    )
    starts = np.maximum(hits - counts.sum(), prev_hits) + 1
    weight_added = np.bincount(starts, weights[shingle_ids], len(shingles) + 1)
    weight_removed = np.bincount(hits + 1, weights[shingle_ids], len(shingles) + 1)
    return np.cumsum(weight_added - weight_removed)[:-1]
