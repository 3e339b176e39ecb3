"""Word hashing, shingle hashing and sliding-window SimHash fingerprints."""

import sys
import unicodedata
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import regex

from dialtone.llm.workers import split_text

_CHUNK_CHARACTERS = 1 << 17
_MULTIPLIER = 0x9E3779B97F4A7C15
_SEPARATOR, _IN_WORD, _OWN_WORD = range(3)

# Bigram features distinguish unrelated windows, and a one-word edit changes only two of them.
_FEATURE_WORDS = 2


@cache
def _character_classes() -> np.ndarray:
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    all_characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _SEPARATOR, np.uint8)
    for match in regex.finditer(r"[\p{L}\p{M}\p{N}]+", all_characters):
        classes[match.start() : match.end()] = _IN_WORD
    for match in regex.finditer(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]+", all_characters
    ):
        classes[match.start() : match.end()] = _OWN_WORD
    return classes


@cache
def _powers(base: int, bits: int) -> np.ndarray:
    return np.cumprod(np.full(1 << bits, base, np.uint64))


def hash_words(text: str) -> np.ndarray:
    """Return a 64-bit hash per word, ignoring case, Unicode normalization form and punctuation.

    Words are runs of letters and digits. In scripts without spaces every character is a word.
    """
    return np.concatenate(
        [_hash_chunk_words(chunk) for chunk in split_text(text, _CHUNK_CHARACTERS)]
    )


def _hash_chunk_words(
    text: str, inverse: int = pow(_MULTIPLIER, -1, 1 << 64)
) -> np.ndarray:
    normalized = f" {unicodedata.normalize('NFKC', text).casefold()} "
    code_points = np.frombuffer(normalized.encode("utf-32-le"), "<u4")
    classes = _character_classes().take(code_points)
    boundaries = np.flatnonzero(
        (classes[:-1] != classes[1:]) | (classes[1:] == _OWN_WORD)
    )
    start_indices = np.flatnonzero(classes[boundaries + 1] != _SEPARATOR)
    before_word = boundaries[start_indices]
    word_end = boundaries[start_indices + 1]
    # Compute polynomial prefix hashes for the whole chunk, then derive each word's hash from them.
    bits = len(code_points).bit_length()
    prefix_hashes = np.cumsum(
        code_points * _powers(_MULTIPLIER, bits)[: len(code_points)]
    )
    return (prefix_hashes[word_end] - prefix_hashes[before_word]) * _powers(
        inverse, bits
    )[before_word]


def hash_shingles(words: np.ndarray, length: int) -> np.ndarray:
    """Return a well-mixed hash for each shingle of ``length`` consecutive words."""
    hashes = np.zeros(max(0, len(words) - length + 1), np.uint64)
    for offset in range(length):
        hashes += words[offset : offset + len(hashes)]
        for _ in range(2):
            hashes ^= hashes >> 32
            hashes *= np.uint64(_MULTIPLIER)
    return hashes ^ (hashes >> 32)


def window_fingerprints(
    words: np.ndarray, sizes: Iterable[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window size that fits in ``words``, ascending, with the SimHash of every window.

    Votes are counted in bit planes: plane ``p`` holds bit ``p`` of a window's 64 counters, so one
    operation updates them all. Counts are built incrementally from those of the previous size.
    """
    features = hash_shingles(words, _FEATURE_WORDS)
    votes, num_counted = [], 0
    for size in sorted(size for size in set(sizes) if size <= len(words)):
        num_features = size - _FEATURE_WORDS + 1
        new_votes = _count_bit_votes(features[num_counted:], num_features - num_counted)
        votes = _add_bit_planes(votes, new_votes, num_features)
        num_counted = num_features
        yield size, _exceeds(votes, num_features // 2)


def _count_bit_votes(features: np.ndarray, width: int) -> list[np.ndarray]:
    """Count how often each bit is set in every window of ``width`` features, as bit planes."""
    if width == 1:
        return [features]
    half_votes = _count_bit_votes(features, width // 2)
    votes = _add_bit_planes(
        half_votes, [plane[width // 2 :] for plane in half_votes], width
    )
    return (
        _add_bit_planes(votes, [features[width - 1 :]], width) if width % 2 else votes
    )


def _add_bit_planes(
    left: list[np.ndarray], right: list[np.ndarray], max_sum: int
) -> list[np.ndarray]:
    """Add bit-plane counters for the windows in ``right``. Sums must not exceed ``max_sum``."""
    num_windows, total, carry = len(right[0]), [], []
    for bit in range(max_sum.bit_length()):
        digits = [
            planes[bit][:num_windows] for planes in (left, right) if bit < len(planes)
        ]
        digit, *addends = digits + carry
        carry = []
        for addend in addends:
            overflow = digit & addend
            digit = digit ^ addend
            carry = [carry[0] | overflow if carry else overflow]
        total.append(digit)
    return total


def _exceeds(planes: list[np.ndarray], threshold: int) -> np.ndarray:
    """Return a bitmask of the counters above ``threshold``, comparing from the lowest plane up."""
    min_count = threshold + 1
    lowest_set_bit = (min_count & -min_count).bit_length() - 1
    mask = planes[lowest_set_bit]
    for bit in range(lowest_set_bit + 1, len(planes)):
        mask = mask & planes[bit] if min_count >> bit & 1 else mask | planes[bit]
    return mask
