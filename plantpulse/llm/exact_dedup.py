"""Exact deduplication with a cuckoo filter over text digests.

The index keeps a short fingerprint of every live digest in one of two buckets. A lookup that finds
no fingerprint needs nothing else. A hit is checked against the digest that the bucket refers to.
Digests can be removed again, and a full filter is rebuilt at twice the size from the stored ones.
Every scan task first combines its own rows in such an index, so a text that makes up a third of
the corpus reaches the shuffle once per task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plantpulse.config import work_root

SLOTS = 4
MAX_KICKS = 200


class CuckooIndex:
    """Live 32-byte digests, each as a row of four 64-bit numbers, with a position of its own."""

    def __init__(self, buckets: int = 1 << 10):
        self.keys = np.empty((0, 4), np.uint64)
        self.live = np.empty(0, bool)
        self.random = np.random.default_rng(11)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self.buckets = buckets
        self.prints = np.zeros((buckets, SLOTS), np.uint16)
        self.places = np.zeros((buckets, SLOTS), np.int64)

    def _hashes(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        prints = (keys[:, 1] % np.uint64(65535)).astype(np.uint16) + np.uint16(1)
        return prints, (keys[:, 0] & np.uint64(self.buckets - 1)).astype(np.int64)

    def _other(self, bucket, prints):
        """The second bucket of a fingerprint, from either of its buckets."""
        return bucket ^ (np.asarray(prints, np.int64) * 0x5BD1E995 & self.buckets - 1)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each digest, or -1. Fingerprint hits are verified."""
        found = np.full(len(keys), -1)
        prints, bucket = self._hashes(keys)
        for side in (bucket, self._other(bucket, prints)):
            for slot in range(SLOTS):
                hit = np.flatnonzero(self.prints[side, slot] == prints)
                place = self.places[side[hit], slot]
                same = (self.keys[place] == keys[hit]).all(axis=1)
                found[hit[same]] = place[same]
        return found

    def add(self, keys: np.ndarray) -> np.ndarray:
        """Insert distinct digests that are not in the index; returns their positions."""
        places = np.arange(len(self.keys), len(self.keys) + len(keys))
        self.keys = np.concatenate([self.keys, keys])
        self.live = np.concatenate([self.live, np.ones(len(keys), bool)])
        if self.live.sum() > 0.9 * SLOTS * self.buckets or not self._place(places):
            self._grow()
        return places

    def remove(self, keys: np.ndarray) -> None:
        """Delete digests; those that are not in the index are ignored."""
        place = self.find(keys)
        prints, bucket = self._hashes(keys)
        for side in (bucket, self._other(bucket, prints)):
            for slot in range(SLOTS):
                hit = (place >= 0) & (self.prints[side, slot] == prints) & (
                    self.places[side, slot] == place)
                self.prints[side[hit], slot] = 0
        self.live[place[place >= 0]] = False

    def _grow(self) -> None:
        buckets = self.buckets
        while True:
            buckets *= 2
            self._clear(buckets)
            live = np.flatnonzero(self.live)
            if len(live) <= 0.8 * SLOTS * buckets and self._place(live):
                return

    def _place(self, places: np.ndarray) -> bool:
        """Put digests into free slots, all at once where no two want the same one."""
        prints, bucket = self._hashes(self.keys[places])
        for second in (False, True):
            side = self._other(bucket, prints) if second else bucket
            for slot in range(SLOTS):
                free = np.flatnonzero(self.prints[side, slot] == 0)
                free = free[np.unique(side[free], return_index=True)[1]]
                self.prints[side[free], slot] = prints[free]
                self.places[side[free], slot] = places[free]
                left = np.ones(len(places), bool)
                left[free] = False
                places, prints, bucket, side = places[left], prints[left], bucket[left], side[left]
        return all(self._kick(*x) for x in zip(places.tolist(), prints.tolist(), bucket.tolist()))

    def _kick(self, place: int, mark: int, bucket: int) -> bool:
        """Move others to their second bucket until a slot is free; False if that takes too long."""
        for _ in range(MAX_KICKS):
            free = np.flatnonzero(self.prints[bucket] == 0)
            slot = int(free[0]) if len(free) else int(self.random.integers(SLOTS))
            old = int(self.prints[bucket, slot]), int(self.places[bucket, slot])
            self.prints[bucket, slot], self.places[bucket, slot] = mark, place
            if len(free):
                return True
            mark, place = old
            bucket = int(self._other(bucket, mark))
        return False


def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per digest of this task: the smallest ``keep_id`` and the sum of ``group_size``.

    Rows with a negative ``group_size`` take copies away. A digest without copies leaves the index.
    """
    index = CuckooIndex()
    smallest, sizes = np.empty(0, np.int64), np.empty(0, np.int64)
    last = np.iinfo(np.int64).max  # stands for a null id
    for rows in batches:
        digests = np.frombuffer(b"".join(rows.column("digest").to_pylist()), np.uint64)
        digests = digests.reshape(-1, 4)
        ids = rows.column("keep_id").fill_null(last).to_numpy()
        counts = rows.column("group_size").to_numpy()
        first, group = distinct(digests)
        keys = digests[first]
        place = index.find(keys)
        new = np.flatnonzero(place < 0)
        place[new] = index.add(keys[new])
        smallest = np.concatenate([smallest, np.full(len(new), last)])
        sizes = np.concatenate([sizes, np.zeros(len(new), np.int64)])
        np.minimum.at(smallest, place[group], ids)
        np.add.at(sizes, place[group], counts)
        gone = place[sizes[place] == 0]
        index.remove(index.keys[gone])
        smallest[gone] = last
    live = np.flatnonzero(index.live)
    for part in np.array_split(live, len(live) // 10_000 + 1):
        yield pa.RecordBatch.from_pydict({
            "digest": pa.array([k.tobytes() for k in index.keys[part]], pa.binary()),
            "keep_id": pa.array(smallest[part], mask=smallest[part] == last),
            "group_size": sizes[part]})


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The first row of each distinct digest, and for every row which of those it equals."""
    order = np.lexsort(keys.T)
    same = (keys[order[1:]] == keys[order[:-1]]).all(axis=1)
    group = np.empty(len(keys), np.int64)
    group[order] = np.cumsum(np.r_[False, ~same][:len(keys)])
    return order[np.r_[True, ~same][:len(keys)]], group


def normalised_digest(text: Column) -> Column:
    """SHA-256 of the text after each run of ASCII white space has become one space."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def index_digests(rows: DataFrame) -> DataFrame:
    """Groups of equal ``digest``: the smallest ``keep_id`` and the total ``group_size``."""
    schema = "digest binary, keep_id long, group_size long"
    local = rows.select("digest", "keep_id", "group_size").mapInArrow(combine, schema)
    return local.repartition("digest").mapInArrow(combine, schema)


def find_copies(docs: DataFrame) -> DataFrame:
    """Which document stays for each group of equal texts in ``docs`` (``doc_id``, ``text``).

    Texts are equal when they are identical after every run of ASCII white space has become one
    space; a null text is an empty one. Returns one row per input row: ``doc_id``, ``keep_id`` (the
    smallest ``doc_id`` of its group, null if the group has no other), ``group_size``, ``kept`` and
    ``text_sha256``. Rows that repeat the kept ``doc_id`` are all marked as kept.
    """
    work_root(docs.sparkSession)
    rows = docs.select("doc_id", normalised_digest(F.col("text")).alias("digest")).checkpoint()
    groups = index_digests(
        rows.select("digest", F.col("doc_id").alias("keep_id"),
                    F.lit(1).cast("long").alias("group_size")))
    return rows.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
