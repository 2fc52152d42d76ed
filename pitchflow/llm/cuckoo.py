"""Cuckoo filters over arrays of 64-bit hashes: sets of short fingerprints that can forget."""

from __future__ import annotations

import numpy as np

from pitchflow.llm.texts import mixed

#: Fingerprints that a bucket holds.
SLOTS = 4
#: A filter is full at this share of its slots; moving fingerprints takes long beyond it.
FULL = 0.85
#: Rounds of moving fingerprints before the rest goes to the next filter.
ROUNDS = 200


class CuckooFilters:
    """A set of hashes that may claim to hold one that it doesn't, but never misses one that it does.

    Each hash has a 16-bit fingerprint and two buckets, the second found from the first and the
    fingerprint alone. ``tables`` are filters of equal size; another one is added when the last one
    is full. ``buckets`` is a power of 2.
    """

    def __init__(self, buckets: int):
        self.buckets, self.tables = buckets, []
        self._random = np.random.default_rng(0)

    def load(self, tables: list[bytes]) -> None:
        """Add filters made by :meth:`to_bytes` of a set with as many buckets."""
        self.tables += [np.frombuffer(t, np.uint16).reshape(-1, SLOTS).copy() for t in tables]

    def to_bytes(self) -> list[bytes]:
        return [t.tobytes() for t in self.tables]

    def _places(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first bucket and the fingerprint of each hash; 0 marks a free slot, so it is none."""
        return (hashes & np.uint64(self.buckets - 1)).astype(np.int64), (hashes >> np.uint64(48)).astype(np.uint16) | np.uint16(1)

    def _other(self, at: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return at ^ (mixed(marks.astype(np.uint64)) & np.uint64(self.buckets - 1)).astype(np.int64)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash may be in the set."""
        at, marks = self._places(hashes)
        found = np.zeros(len(hashes), bool)
        for cells in self.tables:
            for bucket in (at, self._other(at, marks)):
                found |= (cells[bucket] == marks[:, None]).any(axis=1)
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Put in each hash; one that is given again takes another slot."""
        at, marks = self._places(hashes)
        room = 0
        while len(at):
            if self.tables:
                room = int(FULL * self.tables[-1].size) - np.count_nonzero(self.tables[-1])
            if room <= 0:
                self.tables.append(np.zeros((self.buckets, SLOTS), np.uint16))
                continue
            left_at, left_marks = self._fill(self.tables[-1], at[:room], marks[:room])
            if len(left_at):
                self.tables.append(np.zeros((self.buckets, SLOTS), np.uint16))
            at, marks = np.concatenate([left_at, at[room:]]), np.concatenate([left_marks, marks[room:]])

    def _fill(self, cells: np.ndarray, at: np.ndarray, marks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place fingerprints, one for each bucket at a time; one that finds its bucket full takes the
        slot of another, which moves to its own other bucket. Returns those left without a place."""
        for _ in range(ROUNDS):
            if not len(at):
                break
            turn = np.zeros(len(at), bool)
            turn[np.unique(at, return_index=True)[1]] = True
            bucket, new = at[turn], marks[turn]
            free = cells[bucket] == 0
            full = ~free.any(axis=1)
            slot = np.where(full, self._random.integers(0, SLOTS, len(bucket)), free.argmax(axis=1))
            old = cells[bucket, slot][full]
            cells[bucket, slot] = new
            at = np.concatenate([at[~turn], self._other(bucket[full], old)])
            marks = np.concatenate([marks[~turn], old])
        return at, marks

    def remove(self, hashes: np.ndarray) -> None:
        """Take out one fingerprint of each hash. All must have been put in."""
        at, marks = self._places(hashes)
        for cells in self.tables:
            for second in (False, True):
                bucket = self._other(at, marks) if second else at
                same = cells[bucket] == marks[:, None]
                found = same.any(axis=1)
                cells[bucket[found], same.argmax(axis=1)[found]] = 0
                at, marks = at[~found], marks[~found]
