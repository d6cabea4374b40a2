"""Cuckoo filters over 64-bit hashes, filled, asked and emptied with numpy.

A filter is a power of two of buckets with four 16-bit marks each.  A hash has
two possible buckets, and either can be found from the other and the mark, so
marks can move and be taken out again.  Hashes that share a mark and a bucket
share both buckets, so it does not matter whose mark is taken out.  That holds
within one table only; a full filter is therefore built anew from its hashes,
never extended by a second table.
"""

from __future__ import annotations

import numpy as np

SLOTS = 4
LOAD = 0.85


def _marks(hashes: np.ndarray) -> np.ndarray:
    return np.maximum(hashes >> np.uint64(48), np.uint64(1)).astype(np.uint16)


def _other(at: np.ndarray, marks: np.ndarray, buckets: int) -> np.ndarray:
    spread = marks.astype(np.uint64) * np.uint64(0xC6A4A7935BD1E995) >> np.uint64(20)
    return at ^ (spread & np.uint64(buckets - 1)).astype(np.int64)


def _fill(table: np.ndarray, hashes: np.ndarray, rng: np.random.Generator) -> None:
    """Puts all hashes in, or raises OverflowError with the table half done."""
    marks, at = _marks(hashes), (hashes & np.uint64(len(table) - 1)).astype(np.int64)
    flat = table.reshape(-1)
    for _ in range(2_000):
        if not len(marks):
            return
        free = table[at] == 0
        slot = np.where(free.any(1), free.argmax(1), rng.integers(0, SLOTS, len(at)))
        # Of those that want the same place one gets it and drives out who was there.
        places, winners = np.unique(at * SLOTS + slot, return_index=True)
        driven, owners = flat[places], at[winners]
        flat[places] = marks[winners]
        waiting = np.ones(len(marks), bool)
        waiting[winners] = False
        out = driven != 0
        at = np.concatenate([_other(at[waiting], marks[waiting], len(table)),
                             _other(owners[out], driven[out], len(table))])
        marks = np.concatenate([marks[waiting], driven[out]])
    raise OverflowError("no place found for some marks")


def build(hashes: np.ndarray) -> np.ndarray:
    """A filter that holds ``hashes``, each as often as it is given."""
    size = 4
    while size * SLOTS * LOAD < len(hashes):
        size *= 2
    while True:
        table = np.zeros((size, SLOTS), np.uint16)
        try:
            _fill(table, hashes, np.random.default_rng(3))
            return table
        except OverflowError:
            size *= 2


def add(table: np.ndarray, hashes: np.ndarray) -> np.ndarray | None:
    """The filter with ``hashes`` in it too, or None if it is too full for them."""
    if np.count_nonzero(table) + len(hashes) > LOAD * table.size:
        return None
    table = table.copy()
    try:
        _fill(table, hashes, np.random.default_rng(3))
    except OverflowError:
        return None
    return table


def _held(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The flat place of each hash's mark in the table, or -1."""
    marks, at = _marks(hashes), (hashes & np.uint64(len(table) - 1)).astype(np.int64)
    found = np.full(len(hashes), -1, np.int64)
    for where in (_other(at, marks, len(table)), at):
        hit = table[where] == marks[:, None]
        found = np.where(hit.any(1), where * SLOTS + hit.argmax(1), found)
    return found


def contains(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be held; one that was added is never missed."""
    return _held(table, hashes) >= 0


def remove(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The filter without one mark for each given hash; only hashes that it holds may be removed."""
    table = table.copy()
    while len(hashes):
        places, winners = np.unique(_held(table, hashes), return_index=True)
        places, winners = places[places >= 0], winners[places >= 0]
        if not len(winners):
            break
        table.reshape(-1)[places] = 0
        hashes = np.delete(hashes, winners)
    return table
