"""Minimal perfect hashing by cascaded bit arrays (Limasset, Rizk, Chikhi and Peterlongo, 2017)."""

from typing import NamedTuple

import numpy as np

from payweir.llm.arrays import mix_hash

_BITS_PER_KEY = 3


class PerfectHash(NamedTuple):
    """Maps n distinct 64-bit keys one to one onto the slots 0 to n - 1.

    At each level, collision-free keys set their bit and colliding keys move on to the next level.
    A key's slot is the number of set bits before its own. ``levels`` holds the word offset of each
    level, and ``ranks`` holds the number of set bits before each entry of ``words``.
    """

    levels: np.ndarray
    words: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> "PerfectHash":
        keys, levels = np.unique(keys), []
        while len(keys):
            n_bits = 64 * (len(keys) * _BITS_PER_KEY // 64 + 1)
            positions = _hash_positions(keys, len(levels), n_bits)
            has_single_key = np.bincount(positions, minlength=n_bits) == 1
            levels.append(np.packbits(has_single_key, bitorder="little").view(np.int64))
            keys = keys[~has_single_key[positions]]
        words = np.concatenate([np.zeros(0, np.int64), *levels])
        popcounts = _popcount(words)
        return cls(
            np.cumsum([0, *map(len, levels)]), words, np.cumsum(popcounts) - popcounts
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Return each key's slot. Unknown keys get -1 or another key's slot, so verify matches."""
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level, (start, stop) in enumerate(zip(self.levels, self.levels[1:])):
            positions = _hash_positions(keys[unresolved], level, 64 * (stop - start))
            word_indices = start + (positions >> 6)
            # Shift the key's bit into the sign bit, so the word is negative if that bit is set.
            shifted_words = self.words[word_indices] << (63 - (positions & 63))
            is_set = shifted_words < 0
            slots[unresolved[is_set]] = (
                self.ranks[word_indices[is_set]] + _popcount(shifted_words[is_set]) - 1
            )
            unresolved = unresolved[~is_set]
        return slots


def _hash_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    hashes = mix_hash(mix_hash(mix_hash(keys.astype(np.uint64)) + np.uint64(level)))
    return (hashes % np.uint64(n_bits)).astype(np.int64)


def _popcount(words: np.ndarray) -> np.ndarray:
    return np.bitwise_count(words.view(np.uint64)).astype(np.int64)
