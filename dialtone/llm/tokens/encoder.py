"""Encode text as token ids using the ``tokenizers`` library, with optional per-word caching."""

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from dialtone.llm.workers import batch_by_size

# Limit the text per call, since the library uses on the order of 100 bytes per token.
_CHARACTERS_PER_CALL = 1 << 16

# Cache limits, at most 72 MB in total. Frequent words appear early, so entries are never evicted.
_MAX_REMEMBERED_WORDS = 1_500_000
_MAX_REMEMBERED_BYTES = 16 << 20
_MAX_REMEMBERED_IDS = 5 << 20
_SLOTS = 1 << 22

_ID_LIST_TYPE = pa.large_list(pa.uint32())


class TextEncoder:
    """Encoder that passes each text to the tokenizer in full."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        """Return the token ids of each text, without adding special tokens."""
        ids = [
            encoding.ids
            for batch in batch_by_size(texts, len, _CHARACTERS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        return pa.array(ids, _ID_LIST_TYPE)


class _WordCache:
    """Cache of words and their token ids in fixed-size, append-only buffers that are never copied.

    Each word hashes to a slot, which stores the entry index of the first word inserted there.
    Empty slots hold 0, the index of the empty string.
    """

    def __init__(self):
        self._numbers = np.zeros(_SLOTS, np.int32)
        self._bytes = np.empty(_MAX_REMEMBERED_BYTES, np.uint8)
        self._byte_offsets = np.zeros(_MAX_REMEMBERED_WORDS + 1, np.int32)
        self._ids = np.empty(_MAX_REMEMBERED_IDS, np.uint32)
        self._id_offsets = np.zeros(_MAX_REMEMBERED_WORDS + 1, np.int64)
        self._count = 1

    def at(self, slots: np.ndarray) -> tuple[pa.StringArray, pa.LargeListArray]:
        """Return the cached word and token ids for each slot."""
        offsets = pa.py_buffer(self._byte_offsets)
        content = pa.py_buffer(self._bytes)
        words = pa.StringArray.from_buffers(self._count, offsets, content)
        ids = pa.LargeListArray.from_arrays(
            self._id_offsets[: self._count + 1], self._ids
        )
        indices = self._numbers[slots]
        return words.take(indices), ids.take(indices)

    def add(
        self, slots: np.ndarray, words: pa.StringArray, ids: pa.LargeListArray
    ) -> None:
        """Cache the words whose slots are empty, up to the remaining capacity."""
        start = self._count
        selected = np.flatnonzero(self._numbers[slots] == 0)[
            : _MAX_REMEMBERED_WORDS - start
        ]
        byte_ends = (
            self._byte_offsets[start]
            + pc.binary_length(words).to_numpy()[selected].cumsum()
        )
        id_ends = (
            self._id_offsets[start] + ids.value_lengths().to_numpy()[selected].cumsum()
        )
        fits = (byte_ends <= len(self._bytes)) & (id_ends <= len(self._ids))
        if not fits.any():
            return
        selected = selected[fits]
        self._count = end = start + len(selected)
        self._byte_offsets[start + 1 : end + 1] = byte_ends[fits]
        self._id_offsets[start + 1 : end + 1] = id_ends[fits]
        dest = self._bytes[self._byte_offsets[start] : self._byte_offsets[end]]
        dest[:] = np.frombuffer(words.take(selected).buffers()[2], np.uint8, len(dest))
        self._ids[self._id_offsets[start] : self._id_offsets[end]] = ids.take(
            selected
        ).flatten()
        self._numbers[slots[selected]] = np.arange(start, end)


class CachedWordEncoder(TextEncoder):
    """Encoder that caches token ids per word and tokenizes only cache misses.

    Output matches :class:`TextEncoder` if the tokenizer drops whitespace and no token spans it.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self._memory = _WordCache()

    def encode(self, texts: list[str]) -> pa.LargeListArray:
        words = pc.ascii_split_whitespace(pa.array(texts, pa.string()))
        dict_encoded = words.flatten().dictionary_encode()
        word_tokens = self._encode_words(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        return pa.LargeListArray.from_arrays(
            word_tokens.offsets.take(words.offsets), word_tokens.values
        )

    def _encode_words(self, words: pa.StringArray) -> pa.LargeListArray:
        word_strings = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, word_strings), np.int64, len(words)) % _SLOTS
        cached_words, cached_ids = self._memory.at(slots)
        misses = np.flatnonzero(pc.not_equal(words, cached_words))
        new_ids = super().encode(word_strings[misses].tolist())
        self._memory.add(slots[misses], words.take(misses), new_ids)
        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, new_ids]).take(indices)


@lru_cache(maxsize=1)
def shared_encoder(definition: str, by_word: bool) -> TextEncoder:
    """Return a cached encoder that is reused across tasks in the same Python worker."""
    # Each task has one core, but the library defaults to one thread per core, each with its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return CachedWordEncoder(definition) if by_word else TextEncoder(definition)


def flatten_with_end_ids(
    ids: pa.LargeListArray, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to each list, and return the flattened ids and the new list lengths."""
    lengths = ids.value_lengths().to_numpy()
    return np.insert(ids.flatten().to_numpy(), lengths.cumsum(), end_id), lengths + 1
