"""Minimal perfect hash table from 64-bit keys to records, built with hash-and-displace.

Keys are hashed into buckets of about two keys each. Every bucket has a pilot value that maps its
keys to slots without collisions, and there are exactly as many slots as keys. Each slot stores its
key's fingerprint so that missing keys can be detected. A lookup reads one pilot and one slot.

The serialised layout is the key count (int64), the pilots (int32) and the slots, all
little-endian.
"""

from collections.abc import Callable
from itertools import count

import numpy as np

from chatterloom.llm.arrays import counts_to_offsets, splitmix64

# Reads one value of the given dtype at each byte offset.
ReadFn = Callable[[np.ndarray, np.dtype], np.ndarray]

_COUNT, _PILOT = np.dtype("<i8"), np.dtype("<i4")


def build_table(keys: np.ndarray, records: np.ndarray) -> bytes:
    """Build a serialised table from distinct keys and one structured record per key."""
    n_keys, fingerprints = len(keys), splitmix64(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("The keys of a perfect hash table must be distinct.")
    buckets = _bucket_indices(fingerprints, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=_bucket_count(n_keys))
    grouped = fingerprints[np.argsort(buckets)]
    offsets = counts_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), _PILOT)
    occupied = np.zeros(n_keys, bool)
    for size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == size)
        pilots[pending] = _find_pilots(
            grouped[offsets[pending, None] + np.arange(size)], occupied
        )
    # Single-key buckets need no search: a negative pilot encodes a free slot directly.
    pilots[bucket_sizes == 1] = ~np.flatnonzero(~occupied)

    slots = np.zeros(n_keys, _slot_type(records.dtype))
    slot_ids = _slot_indices(fingerprints, pilots[buckets], n_keys)
    slots["fingerprint"][slot_ids], slots["record"][slot_ids] = fingerprints, records
    return np.array(n_keys, _COUNT).tobytes() + pilots.tobytes() + slots.tobytes()


def look_up(
    read: ReadFn, keys: np.ndarray, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the keys found in the table, and their records of type `dtype`."""
    n_keys = int(read(np.zeros(1, np.int64), _COUNT)[0])
    if not n_keys:
        return np.zeros(len(keys), bool), np.zeros(0, dtype)
    fingerprints = splitmix64(keys)
    slot_dtype = _slot_type(dtype)
    pilots = read(
        _COUNT.itemsize + _PILOT.itemsize * _bucket_indices(fingerprints, n_keys),
        _PILOT,
    )
    slots_offset = _COUNT.itemsize + _PILOT.itemsize * _bucket_count(n_keys)
    slots = read(
        slots_offset
        + slot_dtype.itemsize * _slot_indices(fingerprints, pilots, n_keys),
        slot_dtype,
    )
    found = slots["fingerprint"] == fingerprints
    return found, slots["record"][found]


def _find_pilots(buckets: np.ndarray, occupied: np.ndarray) -> np.ndarray:
    """Find a collision-free pilot for each row of fingerprints, updating `occupied` in place.

    Each candidate pilot is tested against all pending rows at once.
    """
    pilots = np.zeros(len(buckets), _PILOT)
    pending = np.arange(len(buckets))
    for pilot in count():
        if not len(pending):
            break
        slot_ids = _slot_indices(buckets[pending], np.array([pilot]), len(occupied))
        is_first = np.zeros(slot_ids.size, bool)
        is_first[np.unique(slot_ids, return_index=True)[1]] = True
        collision_free = (is_first.reshape(slot_ids.shape) & ~occupied[slot_ids]).all(
            axis=1
        )
        occupied[slot_ids[collision_free]], pilots[pending[collision_free]] = (
            True,
            pilot,
        )
        pending = pending[~collision_free]
    return pilots


def _bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def _bucket_indices(fingerprints: np.ndarray, n_keys: int) -> np.ndarray:
    return (fingerprints % np.uint64(_bucket_count(n_keys))).astype(np.int64)


def _slot_indices(
    fingerprints: np.ndarray, pilots: np.ndarray, n_keys: int
) -> np.ndarray:
    hashed = splitmix64(fingerprints ^ splitmix64(pilots)) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def _slot_type(record_dtype: np.dtype) -> np.dtype:
    return np.dtype([("fingerprint", "<u8"), ("record", record_dtype)])
