"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

1. Every distinct shingle set gets a MinHash signature. Two sets above the similarity threshold
   agree in at least ``matches`` of its coordinates, but for about one pair in a million.
2. Documents are posted under their coordinate values, the rarest ones only: two documents with
   that many matches still meet in at least one list. Values that many documents share, for example
   through a common passage, come last and are mostly skipped.
3. In each list the most central document is the hub, and all others are compared with it on their
   full sets. A group of many near copies so costs one comparison for each copy.
4. Documents that are not linked with the hub of their list may still be linked with another member.
   They are compared with all members in blocks, using only their differences from the hub, and
   blocks return no more links than connect what they join.
5. Linked documents form connected components.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from math import floor, sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.config import work_root
from plantpulse.llm.batches import map_texts, text_slices
from plantpulse.llm.components import connected_components
from plantpulse.llm.shingles import shingle_sets

COORDINATES = 48
BLOCK_ROWS = 512
SET_BYTES = 2 << 20


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate, the smallest value that its hash function gives to a shingle."""
    random = np.random.default_rng(3)
    factors = random.integers(0, 1 << 31, (COORDINATES, 1), dtype=np.uint32) * 2 + 1
    least = np.full(COORDINATES, np.iinfo(np.uint32).max, np.uint32)
    for part in np.array_split((shingles >> np.uint64(32)).astype(np.uint32),
                               len(shingles) // 10_000 + 1):
        if len(part):
            least = np.minimum(least, (part * factors).min(axis=1))
    return least.view(np.int32)


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, a digest of the shingle set (null if empty) and its
    signature."""
    def per_slice():
        def run(rows: pa.RecordBatch) -> pa.RecordBatch:
            texts = [t.encode() for t in rows.column("text").to_pylist()]
            sets = shingle_sets(texts, words)
            signatures = np.concatenate([np.empty(0, np.int32), *(signature(s) for s in sets)])
            return pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"), "text_key": rows.column("text_key"),
                "n_shingles": pa.array(map(len, sets), pa.int64()),
                "set_key": pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s)
                                     else None for s in sets], pa.binary()),
                "signature": pa.ListArray.from_arrays(
                    np.arange(len(sets) + 1, dtype=np.int32) * COORDINATES, signatures)})
        return run

    return map_texts(docs, per_slice, "doc_id long, text_key long, n_shingles long, set_key binary, "
                     "signature array<int>", "doc_id", "text_key")


def rare_postings(sets: DataFrame, threshold: float) -> DataFrame:
    """Lists of sets that agree in a coordinate: ``place``, ``value``, ``id`` and ``common``, the
    total length of all lists that the set is in."""
    matches = floor(COORDINATES * threshold
                    - 5 * sqrt(COORDINATES * threshold * (1 - threshold)))
    prefix = COORDINATES - max(matches, 1) + 1
    postings = sets.select("id", F.posexplode("signature").alias("place", "value"))
    shared = postings.groupBy("place", "value").agg(F.count("*").alias("n")).where("n > 1")
    posting = F.struct("n", "place", "value")
    by_set = (postings.join(shared, ["place", "value"]).groupBy("id")
              .agg(F.sort_array(F.collect_list(posting)).alias("lists"), F.sum("n").alias("common")))
    # Values that no other set has are the rarest, so they fill the prefix first.
    room = prefix - (COORDINATES - F.size("lists"))
    return (by_set.where(room > 0)
            .select("id", "common", F.explode(F.slice("lists", F.lit(1), room)).alias("list"))
            .select("id", "common", "list.place", "list.value"))


def compare_with_hubs(stars: DataFrame, sets: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the full sets of rows (``hub``, ``id``, ``members``). ``sets`` tells which text of an
    ``id`` is meant.

    Returns them with ``size``, ``linked`` and, where the hub has several members, the shingles that
    only one of the two sets has (``apart``).
    """
    ids = stars.select("id").union(stars.select("hub")).distinct().join(sets.select("id", "text_key"), "id")
    texts = (docs.select(F.col("doc_id").alias("id"), "text_key", F.coalesce("text", F.lit("")).alias("text"))
             .join(ids, ["id", "text_key"]).drop("text_key").checkpoint())
    pairs = (stars.join(texts, "id").join(
        texts.select(F.col("id").alias("hub"), F.col("text").alias("hub_text")), "hub"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, max_bytes=SET_BYTES):
            hubs = [t.encode() for t in rows.column("hub_text").to_pylist()]
            places = {text: i for i, text in enumerate(dict.fromkeys(hubs))}
            hub_sets = shingle_sets(list(places), words)
            sets = shingle_sets([t.encode() for t in rows.column("text").to_pylist()], words)
            linked, apart = [], []
            for hub, own, many in zip(hubs, sets, rows.column("members").to_pylist()):
                other = hub_sets[places[hub]]
                differences = np.setxor1d(own, other, assume_unique=True)
                total = len(own) + len(other)
                linked.append(similar(total, len(differences), percent))
                apart.append(differences.view(np.int64) if many > 1 else None)
            yield pa.RecordBatch.from_pydict({
                "hub": rows.column("hub"), "id": rows.column("id"),
                "members": rows.column("members"), "size": pa.array(map(len, sets), pa.int64()),
                "linked": pa.array(linked, pa.bool_()),
                "apart": pa.array(apart, pa.list_(pa.int64()))})

    return pairs.select("hub", "id", "members", "text", "hub_text").mapInArrow(
        run, "hub long, id long, members long, size long, linked boolean, apart array<long>")


def similar(total, apart, percent: int):
    """Is the intersection at least ``percent`` % of the union, given the sum of both set sizes and
    the number of elements that only one has?"""
    return 100 * (total - apart) >= percent * (total + apart)


def compare_members(stars: DataFrame, percent: int) -> DataFrame:
    """Links between a hub's members of which at least one isn't linked with the hub.

    Members and unlinked members are cut into blocks of about 512 rows, and pairs of blocks are dealt
    out on their own, so that a large group is spread over all tasks.
    """
    groups = (stars.where("members > 1").groupBy("hub")
              .agg(F.sum(F.when(F.col("linked"), 0).otherwise(1)).alias("open"))
              .where("open > 0"))
    rows = stars.join(groups, "hub")
    blocks = {c: F.ceil(F.col(c) / BLOCK_ROWS) for c in ("members", "open")}
    own = {c: F.pmod(F.xxhash64("id"), n) for c, n in blocks.items()}
    every = {c: F.explode(F.sequence(F.lit(0).cast("long"), n - 1)) for c, n in blocks.items()}
    columns = ["hub", "id", "size", "linked", "apart"]
    members = rows.select(*columns, F.lit(False).alias("asks"), own["members"].alias("i"),
                          every["open"].alias("j"))
    asking = rows.where("not linked").select(*columns, F.lit(True).alias("asks"),
                                             every["members"].alias("i"), own["open"].alias("j"))

    def run(block: pd.DataFrame) -> pd.DataFrame:
        return links_in_block(block[~block["asks"]], block[block["asks"]], percent)

    return (members.unionByName(asking).repartition("hub", "i", "j").groupBy("hub", "i", "j")
            .applyInPandas(run, "a long, b long"))


def links_in_block(members: pd.DataFrame, asking: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Enough links to connect all that are linked, one for members that the hub connects."""
    ids, sizes = members["id"].to_numpy(), members["size"].to_numpy()
    by_hub = members["linked"].to_numpy(bool)
    lengths = members["apart"].map(len).to_numpy(np.int64)
    elements = np.concatenate([np.empty(0, np.int64), *members["apart"]])
    owners = np.repeat(np.arange(len(ids)), lengths)
    order = np.argsort(elements)
    elements, owners = elements[order], owners[order]
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    found = []
    for one, size, apart in zip(asking["id"], asking["size"], asking["apart"]):
        first, last = (np.searchsorted(elements, apart, side) for side in ("left", "right"))
        hit = [owners[i:j] for i, j in zip(first.tolist(), last.tolist()) if i < j]
        common = np.bincount(np.concatenate(hit), minlength=len(ids)) if hit else 0
        differ = lengths + len(apart) - 2 * common
        linked = similar(sizes + size, differ, percent) & (ids != one)
        near_hub = ids[linked & by_hub][:1].tolist()
        for other in near_hub + ids[linked & ~by_hub].tolist():
            a, b = root(int(one)), root(int(other))
            if a != b:
                parent[a] = b
                found.append((int(one), int(other)))
    return pd.DataFrame(found, columns=["a", "b"], dtype="int64")


def group_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates in ``docs`` (``doc_id``, ``text``).

    A document's set holds its distinct shingles of ``words`` words, with A-Z in lower case and
    ASCII white space between words. A shorter text is one shingle. Documents are linked if their
    sets' intersection is at least ``percent`` % of the union. Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` that links lead to) and
    ``kept`` (it is that one). A null text, an empty one or one without words is linked with
    nothing, and a row without a ``doc_id`` stays alone. If rows with different texts repeat a ``doc_id``,
    one of these texts is linked for it, and the others only with documents that have the same set.
    ``text_key``, a hash of the text, tells such rows apart.
    """
    work_root(docs.sparkSession)
    docs = docs.select("doc_id", "text", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key"))
    sketches = sketch(docs, words).checkpoint()
    one = F.min(F.struct("set_key", "text_key", "signature"))
    sets = (sketches.where("set_key is not null and doc_id is not null")
            .groupBy("doc_id").agg(one.alias("one")).select("doc_id", "one.*").groupBy("set_key")
            .agg(F.min(F.struct("doc_id", "text_key")).alias("first"), F.first("signature").alias("signature"))
            .select("set_key", F.col("first.doc_id").alias("id"), "first.text_key", "signature")).checkpoint()
    lists = rare_postings(sets, percent / 100).checkpoint()
    hubs = lists.groupBy("place", "value").agg(
        F.max(F.struct("common", -F.col("id"))).alias("hub"))
    stars = (lists.join(hubs, ["place", "value"])
             .select((-F.col("hub.col2")).alias("hub"), "id").where("hub != id").distinct())
    stars = stars.join(stars.groupBy("hub").agg(F.count("*").alias("members")), "hub").checkpoint()
    compared = compare_with_hubs(stars, sets, docs, words, percent).checkpoint()
    links = compared.where("linked").select(F.col("hub").alias("a"), F.col("id").alias("b"))
    components = connected_components(links.union(compare_members(compared, percent)))
    groups = sets.join(components, sets["id"] == components["node"], "left").select(
        "set_key", F.coalesce("component", "id").alias("component"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return (sketches.drop("signature").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"),
                    F.col("doc_id").eqNullSafe(component).alias("kept"), "text_key"))
