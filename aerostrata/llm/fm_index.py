"""A full-text index in little space over one shard of numbered words.

The words are stored as their Burrows-Wheeler transform in a wavelet matrix. A
phrase is searched backwards, its last word first: each word narrows the range of
suffixes that start with what has been read. Where the occurrences lie follows from
every eighth suffix position, walking back to the next stored one. All phrases
are searched at once.
"""

from __future__ import annotations

import numpy as np

SAMPLED = 8  # every so many positions of the text are stored


class Bits:
    """A row of bits that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self.words = np.zeros(len(bits) // 64 + 1, np.uint64)
        self.words.view(np.uint8)[:len(packed)] = packed
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.words), dtype=np.int64)])
        self.zeros = len(bits) - int(self.before[-1])

    def ones(self, place: np.ndarray) -> np.ndarray:
        """Ones before each place."""
        low = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[place >> 6] + np.bitwise_count(self.words[place >> 6] & low)

    def at(self, place: np.ndarray) -> np.ndarray:
        return (self.words[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) != 0


def suffix_order(text: np.ndarray) -> np.ndarray:
    """The start positions of all suffixes, in the order of the suffixes.

    The last number must occur nowhere else. Suffixes are sorted by their first
    number, then by twice as many numbers each time, and only those still tied.
    """
    order = np.argsort(text)
    tied, known = np.arange(len(text)), 1
    rank = np.empty(len(text), np.int64)
    key = text[order]
    while True:
        fresh = np.concatenate([[True], key[1:] != key[:-1]])
        rank[order[tied]] = np.maximum.accumulate(np.where(fresh, tied, 0))
        tied = tied[~(fresh & np.append(fresh[1:], True))]
        if not tied.size:
            return order
        start = order[tied]
        key = rank[start] * len(text) + rank[start + known]
        by_key = np.argsort(key)
        order[tied], key = start[by_key], key[by_key]
        known *= 2


class FmIndex:
    """An index of ``text``, numbers from 0; the last must occur nowhere else."""

    def __init__(self, text: np.ndarray):
        self.size = len(text)
        order = suffix_order(text)
        self.sampled = Bits(order % SAMPLED == 0)
        self.positions = order[order % SAMPLED == 0]
        rest = text[order - 1]  # the number before each suffix; the last before the first
        self.levels = []
        for level in reversed(range(int(text.max()).bit_length())):
            bit = (rest >> level & 1).astype(bool)
            self.levels.append((level, Bits(bit)))
            rest = np.concatenate([rest[~bit], rest[bit]])
        # From a number's place in the last level to the suffixes that start with it.
        counts = np.bincount(text)
        self.shift = np.cumsum(counts) - counts
        first = np.flatnonzero(np.concatenate([[True], rest[1:] != rest[:-1]]))
        self.shift[rest[first]] -= first

    def _narrowed(self, number: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Where, among all suffixes, those before ``place`` end once ``number`` is
        put in front of them."""
        for level, bits in self.levels:
            ones = bits.ones(place)
            place = np.where(number >> level & 1, bits.zeros + ones, place - ones)
        return place + self.shift[number]

    def _before(self, place: np.ndarray) -> np.ndarray:
        """The suffix that starts one position before each suffix."""
        number = np.zeros(len(place), np.int64)
        for _, bits in self.levels:
            bit, ones = bits.at(place), bits.ones(place)
            place = np.where(bit, bits.zeros + ones, place - ones)
            number = number << 1 | bit
        return place + self.shift[number]

    def find(self, numbers: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All occurrences of the phrases ``numbers[start:start + length]``: which
        phrase, and where in the text."""
        phrase = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for done in range(int(lengths.max(initial=0))):
            open_ = lengths[phrase] > done
            number = numbers[(starts + lengths - 1 - done)[phrase[open_]]]
            low[open_] = self._narrowed(number, low[open_])
            high[open_] = self._narrowed(number, high[open_])
            found = low < high
            phrase, low, high = phrase[found], low[found], high[found]
        count = high - low
        place = np.repeat(low - (np.cumsum(count) - count), count) + np.arange(count.sum())
        position, left = np.empty(len(place), np.int64), np.arange(len(place))
        for walked in range(SAMPLED):
            known = self.sampled.at(place)
            position[left[known]] = self.positions[self.sampled.ones(place[known])] + walked
            left, place = left[~known], self._before(place[~known])
        return np.repeat(phrase, count), position
