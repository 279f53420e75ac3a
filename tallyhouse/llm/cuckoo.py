"""A cuckoo filter for digests that supports deletion and uses about 2.2 bytes per key.

See Fan, Andersen, Kaminsky and Mitzenmacher, "Cuckoo Filter: Practically Better Than Bloom" (2014).
"""

from __future__ import annotations

from array import array
from collections.abc import Collection

SLOTS_PER_BUCKET = 4
EMPTY_SLOT = 0
MAX_EVICTIONS = 500
MIN_BUCKETS = 16
# An odd multiplier that distributes fingerprints across buckets.
HASH_MULTIPLIER = 0x5BD1E995


class FilterFullError(Exception):
    """An insertion found no free slot. The filter has lost a key and must be rebuilt from the stored keys."""


class CuckooFilter:
    """Stores each 16-bit fingerprint in one of two buckets. The false positive rate is about 1 in 8,000."""

    def __init__(self, slots: bytes = bytes(2 * SLOTS_PER_BUCKET * MIN_BUCKETS)):
        self._slots = array("H", slots)
        self.n_nests = len(self._slots) // SLOTS_PER_BUCKET

    @classmethod
    def holding(
        cls, digests: Collection[bytes], n_buckets: int = MIN_BUCKETS
    ) -> CuckooFilter:
        """Build a filter from distinct digests, doubling `n_buckets` (a power of two) until they fit."""
        while True:
            cuckoo_filter = cls(bytes(2 * SLOTS_PER_BUCKET * n_buckets))
            try:
                for digest in digests:
                    cuckoo_filter.add(digest)
                return cuckoo_filter
            except FilterFullError:
                n_buckets *= 2

    def __bytes__(self) -> bytes:
        return self._slots.tobytes()

    def __contains__(self, digest: bytes) -> bool:
        fingerprint, buckets = self._locate(digest)
        return self._find(fingerprint, buckets) is not None

    def add(self, digest: bytes) -> None:
        """Insert a digest not yet in the filter, evicting fingerprints to their alternate buckets if needed."""
        fingerprint, buckets = self._locate(digest)
        for eviction in range(MAX_EVICTIONS):
            if (slot := self._find(EMPTY_SLOT, buckets)) is not None:
                self._slots[slot] = fingerprint
                return
            slot = (
                buckets[0] * SLOTS_PER_BUCKET
                + (fingerprint + eviction) % SLOTS_PER_BUCKET
            )
            fingerprint, self._slots[slot] = self._slots[slot], fingerprint
            buckets = (self._other_nest(buckets[0], fingerprint),)
        raise FilterFullError

    def remove(self, digest: bytes) -> None:
        """Remove a previously added digest. Removing any other could delete a colliding key's fingerprint."""
        if (slot := self._find(*self._locate(digest))) is None:
            raise KeyError(digest.hex())
        self._slots[slot] = EMPTY_SLOT

    def _locate(self, digest: bytes) -> tuple[int, tuple[int, ...]]:
        fingerprint = int.from_bytes(digest[:2]) or 1
        bucket = int.from_bytes(digest[2:8]) % self.n_nests
        return fingerprint, (bucket, self._other_nest(bucket, fingerprint))

    def _other_nest(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * HASH_MULTIPLIER >> 16)) % self.n_nests

    def _find(self, value: int, buckets: tuple[int, ...]) -> int | None:
        for bucket in buckets:
            bucket_slots = self._slots[
                bucket * SLOTS_PER_BUCKET : (bucket + 1) * SLOTS_PER_BUCKET
            ]
            if value in bucket_slots:
                return bucket * SLOTS_PER_BUCKET + bucket_slots.index(value)
        return None
