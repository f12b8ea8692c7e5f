"""A fixed-size hash table mapping short words to token ids, with vectorized lookups."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from bidhouse.llm.arrays import sizes_to_bounds, concat_ranges

# A word of up to 15 bytes and its length are packed into two uint64s, forming a unique key.
KEY_BYTES = 16
LOW_MASKS = np.array(
    [256 ** min(size, 8) - 1 for size in range(KEY_BYTES + 1)], np.uint64
)
HIGH_MASKS = LOW_MASKS[np.clip(np.arange(KEY_BYTES + 1) - 8, 0, 7)]
# 2**64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
FIBONACCI_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

WordEncoder = Callable[[list[bytes]], list[list[int]]]

SLOT_BITS, FURTHER_SLOTS = 21, 3
SLOT_DTYPE = np.dtype([("low", "u8"), ("high", "u8"), ("start", "i4"), ("count", "i4")])


class WordTokenCache:
    """Caches the token ids that a `WordEncoder` returns for each word.

    Words that are too long, or have no free slot within the linear probing limit, are re-encoded
    on every call. The cache is cleared once its load factor exceeds 0.5.
    """

    def __init__(self) -> None:
        self.clear()

    def ids(
        self,
        text: bytes,
        starts: np.ndarray,
        ends: np.ndarray,
        encode_words: WordEncoder,
    ) -> tuple:
        """Return the token ids and per-word token counts for the words at the given offsets."""
        if 2 * self._taken > len(self._slots):
            self.clear()
        low, high = _pack_keys(text, starts, ends)
        slot_indices = (
            ((low * FIBONACCI_HASH_MULTIPLIER >> 32) + low + high)
            * FIBONACCI_HASH_MULTIPLIER
            >> 64 - SLOT_BITS
        ).view(np.int64)
        entries = self._slots.take(slot_indices)
        misses = np.flatnonzero((entries["low"] != low) | (entries["high"] != high))
        for _ in range(FURTHER_SLOTS):
            collisions = misses[entries["high"][misses] != 0]
            slot_indices[collisions] = (slot_indices[collisions] + 1) % len(self._slots)
            entries[collisions] = self._slots.take(slot_indices[collisions])
            probed = entries[misses]
            misses = misses[
                (probed["low"] != low[misses]) | (probed["high"] != high[misses])
            ]

        words = [
            text[start:end]
            for start, end in zip(starts[misses].tolist(), ends[misses].tolist())
        ]
        is_cacheable = (entries["high"][misses] == 0) & (high[misses] >> 56 < KEY_BYTES)
        # Store cacheable words first, so the ids of uncached words can be overwritten later.
        cacheable_words = dict.fromkeys(
            words[i] for i in np.flatnonzero(is_cacheable).tolist()
        )
        word_to_index = {
            word: i for i, word in enumerate(cacheable_words | dict.fromkeys(words))
        }
        bounds = self._store(encode_words(list(word_to_index)))
        self._used, self._taken = bounds[len(cacheable_words)], self._taken + len(
            cacheable_words
        )

        word_indices = np.fromiter(map(word_to_index.get, words), np.int64, len(words))
        fields = (
            low[misses],
            high[misses],
            bounds[word_indices],
            np.diff(bounds)[word_indices],
        )
        entries[misses] = np.rec.fromarrays(fields, SLOT_DTYPE)
        self._slots[slot_indices[misses[is_cacheable]]] = entries[misses[is_cacheable]]
        counts = entries["count"].astype(np.int64)
        return self._pool.take(concat_ranges(entries["start"], counts)), counts

    def _store(self, ids_per_word: list[list[int]]) -> np.ndarray:
        bounds = self._used + sizes_to_bounds(list(map(len, ids_per_word)))
        if bounds[-1] > len(self._pool):
            self._pool = np.resize(self._pool, bounds[-1] * 3 // 2)
        self._pool[bounds[0] : bounds[-1]] = list(chain.from_iterable(ids_per_word))
        return bounds

    def clear(self) -> None:
        self._slots, self._pool = np.zeros(1 << SLOT_BITS, SLOT_DTYPE), np.zeros(
            0, "<u4"
        )
        self._taken = self._used = 0


def _pack_keys(
    text: bytes, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    uint64_windows = np.ndarray(
        len(text) + 8, "<u8", text + bytes(KEY_BYTES), strides=1
    )
    sizes = np.minimum(ends - starts, KEY_BYTES)
    high = (
        uint64_windows[starts + 8] & HIGH_MASKS.take(sizes)
        | sizes.view(np.uint64) << 56
    )
    return uint64_windows[starts] & LOW_MASKS.take(sizes), high
