"""Multi-index search in Hamming space (Norouzi et al., 2012)."""

from functools import cache

import numpy as np

from dialtone.llm.workers import positions_within_runs

_BLOCKS = 4
_BLOCK_VALUES = 1 << 16


@cache
def _bit_flip_masks(most_bits: int) -> np.ndarray:
    masks = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return masks[np.bitwise_count(masks) <= most_bits]


def _split_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _BLOCKS).T


def _keys(fingerprints: np.ndarray) -> np.ndarray:
    """Return each fingerprint's lookup keys: block values with the block index in the high bits."""
    return (
        _split_blocks(fingerprints).T
        + np.arange(_BLOCKS, dtype=np.uint32) * _BLOCK_VALUES
    )


def _distances_to_nearest(block: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from every 16-bit value to the nearest value in ``block``."""
    distances = np.full(_BLOCK_VALUES, 16, np.uint8)
    distances[block] = 0
    for _ in range(2):
        for bit in range(8, 16):
            halves = distances.reshape(-1, 2, 1 << bit)
            np.minimum(halves, halves[:, ::-1] + 1, out=halves)
        # Swap the two bytes so the low bits are also processed in long contiguous slices.
        distances = distances.reshape(256, 256).T.ravel()
    return distances


class HammingIndex:
    """Finds every stored 64-bit fingerprint within Hamming distance ``radius`` of a query.

    In any match, at least one of the four 16-bit blocks differs in at most ``radius // 4`` bits.
    Each stored block is indexed under all values within that distance, so a query needs only four
    exact lookups. A per-block table also holds the distance from any value to the nearest stored
    one. These distances sum to a lower bound, which prunes queries before the index lookup.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self._fingerprints = fingerprints
        self._radius = radius
        self._nearest = [
            _distances_to_nearest(block) for block in _split_blocks(fingerprints)
        ]
        masks = _bit_flip_masks(radius // _BLOCKS)
        keys = (_keys(fingerprints)[:, :, None] ^ masks).ravel()
        order = np.argsort(keys, kind="stable")
        self._keys = keys[order]
        self._owners = (order // (_BLOCKS * len(masks))).astype(np.int32)

    def search(self, queries: np.ndarray) -> list[tuple[int, int, int]]:
        """Return sorted ``(query index, stored index, distance)`` matches within the radius."""
        candidates = self._within_bound(queries)
        if not len(candidates):
            return []
        keys = _keys(queries[candidates]).ravel()
        starts = self._keys.searchsorted(keys)
        counts = self._keys.searchsorted(keys, side="right") - starts
        query_idx = candidates.repeat(_BLOCKS).repeat(counts)
        stored_idx = self._owners[starts.repeat(counts) + positions_within_runs(counts)]
        distances = np.bitwise_count(
            queries[query_idx] ^ self._fingerprints[stored_idx]
        )
        is_match = distances <= self._radius
        return sorted(
            set(
                zip(
                    *[
                        col[is_match].tolist()
                        for col in (query_idx, stored_idx, distances)
                    ]
                )
            )
        )

    def _within_bound(self, queries: np.ndarray) -> np.ndarray:
        *leading, last = _split_blocks(queries)
        bound = np.zeros(len(queries), np.uint8)
        for min_distances, block in zip(self._nearest, leading):
            bound += min_distances.take(block, mode="wrap")
        candidates = np.flatnonzero(bound <= self._radius)
        return candidates[
            bound[candidates] + self._nearest[-1].take(last[candidates]) <= self._radius
        ]
