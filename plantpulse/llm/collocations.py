"""Phrases whose words go together more often than by chance, found shard by shard.

A phrase with some number of occurrences overall has at least its share of them in some shard of the
texts. So each shard is mined for all phrases that reach this lowered support in it, and the phrases
found in any shard are then counted over all of them. Pairs of words come first. Longer phrases are
sought only where all neighbouring words are frequent pairs.

What is sought in all shards is passed on as a filter of fixed size, which lets a few other phrases
through but holds none back. Their counts are whole, so the support decides on them like on all others.
With a growing corpus and the same support, less is ruled out by a shard alone and the filter fills up;
the counts of pairs that go through the shuffle then approach those of a plain count.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.config import work_root
from plantpulse.llm.batches import text_slices
from plantpulse.llm.shingles import MIX, mix

SHARD_BYTES = 16 << 20
FILTER_BITS = 1 << 27
LANGUAGES = 1000  # whose sizes are collected
CHUNK_BITS = 1 << 20  # of the filter, put together by one task
COUNTS = "lang string, phrase string, words int, hash long, n long"

# What a byte does: part a word from the next, or a piece, which phrases don't cross.
PARTS = np.zeros(256, np.uint8)
PARTS[[0x09, 0x20]] = 1
PARTS[[*b".,;:!?\n\x0b\x0c\r"]] = 2
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray]]:
    """The texts of each language in runs of about ``SHARD_BYTES``, as bytes that end with a line
    break. Longer texts are cut between pieces, where no phrase is lost."""
    waiting: dict[str, list[np.ndarray]] = {}
    sizes: dict[str, int] = {}

    def cut(lang: str) -> Iterator[tuple[str, np.ndarray]]:
        data = np.concatenate(waiting.pop(lang))
        sizes.pop(lang)
        while len(data):
            end = len(data)
            if end > 2 * SHARD_BYTES:
                ends = np.flatnonzero(PARTS[data[SHARD_BYTES:]] == 2)
                end = SHARD_BYTES + int(ends[0]) + 1
            yield lang, data[:end]
            data = data[end:]

    for batch in text_slices(batches, max_bytes=SHARD_BYTES):
        for lang in pc.unique(batch.column("lang")).to_pylist():
            texts = batch.column("text").filter(pc.equal(batch.column("lang"), lang))
            waiting.setdefault(lang, []).append(np.frombuffer(
                b"".join(text.encode() + b"\n" for text in texts.to_pylist()), np.uint8))
            sizes[lang] = sizes.get(lang, 0) + len(waiting[lang][-1])
            if sizes[lang] >= SHARD_BYTES:
                yield from cut(lang)
        # Many languages with few texts each are mined early rather than kept together.
        while sum(sizes.values()) > 2 * SHARD_BYTES:
            yield from cut(max(sizes, key=sizes.get))
    for lang in list(waiting):
        yield from cut(lang)


class Shard:
    """The words of a shard as numbers, and the phrases that are made of them."""

    def __init__(self, lang: str, data: np.ndarray):
        kinds = PARTS[data]
        apart = kinds > 0
        edges = np.flatnonzero(np.diff(apart, prepend=True))
        starts, ends = edges[::2], edges[1::2]
        offsets = np.concatenate([[0], np.cumsum(ends - starts)])
        words = pa.LargeStringArray.from_buffers(
            len(starts), pa.py_buffer(offsets), pa.py_buffer(LOWER[data[~apart]])).dictionary_encode()
        self.lang = lang
        self.names = words.dictionary
        self.words = words.indices.to_numpy().astype(np.int64)
        self.pieces = np.cumsum(kinds == 2, dtype=np.int32)[starts]
        self.word_hashes = np.fromiter(map(xxhash.xxh64_intdigest, self.names.to_pylist()), np.uint64,
                                       len(self.names))
        self.start_hash = np.uint64(xxhash.xxh64_intdigest(lang))

    def hashes(self, phrases: np.ndarray) -> np.ndarray:
        """The hash of each phrase, a row of word numbers, together with the language."""
        found = np.full(len(phrases), self.start_hash)
        for column in phrases.T:
            found = mix(found * MIX + self.word_hashes[column])
        return found

    def phrases(self, lengths: range, allowed: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
                ) -> Iterator[pa.RecordBatch]:
        """Phrases of each length with their counts, if ``keep`` takes them and all shorter phrases in
        them by hash and count. The filter ``allowed`` holds the words that pairs may consist of, or
        the pairs that longer phrases may consist of."""
        words, width = self.words, np.int64(len(self.names))
        shorter, taken = words, np.ones(len(words), bool)  # phrases one word shorter, by where they start
        if lengths[0] == 2:
            taken = contains(allowed, self.hashes(np.arange(width)[:, None]))[words]
        for length in range(2, lengths[-1] + 1):
            start = np.flatnonzero(taken[:-1] & taken[1:])
            start = start[start + length <= len(words)]
            start = start[self.pieces[start] == self.pieces[start + length - 1]]
            _, first, number, n = np.unique(shorter[start] * width + words[start + length - 1],
                                            return_index=True, return_inverse=True, return_counts=True)
            found = words[start[first][:, None] + np.arange(length)]
            hashes = self.hashes(found)
            good = keep(hashes, n) if length in lengths else contains(allowed, hashes)
            if length in lengths:
                yield self.rows(found[good], hashes[good], n[good])
            shorter, taken = np.zeros(len(words), np.int64), np.zeros(len(words), bool)
            shorter[start], taken[start] = number, good[number]

    def rows(self, phrases: np.ndarray, hashes: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        texts = [self.names.take(pa.array(column)) for column in phrases.T]
        return pa.RecordBatch.from_pydict({
            "lang": pa.array([self.lang] * len(n), pa.string()),
            "phrase": pc.binary_join_element_wise(*texts, pa.scalar(" ", pa.large_string())).cast(pa.string()),
            "words": pa.array(np.full(len(n), phrases.shape[1], np.int32)),
            "hash": pa.array(hashes.view(np.int64)), "n": pa.array(n.astype(np.int64))})


def contains(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    places = hashes & np.uint64(FILTER_BITS - 1)
    return (bits[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def hash_filter(rows: DataFrame) -> np.ndarray:
    """A bit for each ``hash`` in ``rows``. It takes 16 MB, however many there are."""
    place = F.col("hash").bitwiseAND(F.lit(FILTER_BITS - 1))

    def put_together(part: pd.DataFrame) -> pd.DataFrame:
        bits = np.zeros(CHUNK_BITS, np.uint8)
        bits[part["place"].to_numpy() % CHUNK_BITS] = 1
        return pd.DataFrame({"chunk": part["chunk"].iloc[:1], "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    chunks = (rows.select(place.alias("place")).distinct()
              .withColumn("chunk", F.floor(F.col("place") / CHUNK_BITS))
              .groupBy("chunk").applyInPandas(put_together, "chunk long, bits binary"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in chunks.toLocalIterator():
        start = row.chunk * CHUNK_BITS // 8
        found[start:start + CHUNK_BITS // 8] = np.frombuffer(row.bits, np.uint8)
    return found


def map_shards(docs: DataFrame, per_shard: Callable[[Shard, int], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Counts that ``per_shard`` takes of each shard, given with its size in bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, data in shards(batches):
            yield from per_shard(Shard(lang, data), len(data))

    return docs.mapInArrow(run, COUNTS)


def count_words(docs: DataFrame) -> DataFrame:
    """How often each word of each language occurs."""
    def words(shard: Shard, size: int) -> Iterator[pa.RecordBatch]:
        every = np.arange(len(shard.names))[:, None]
        yield shard.rows(every, shard.hashes(every), np.bincount(shard.words, minlength=len(every)))

    return total(map_shards(docs, words))


def total(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "phrase").agg(
        F.first("words").alias("words"), F.first("hash").alias("hash"), F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, lengths: range, parts: DataFrame, support: int,
                  sizes: dict[str, int], size: int) -> DataFrame:
    """The phrases of ``lengths`` words that occur ``support`` times in ``docs``, with their counts.

    ``parts`` holds what they may consist of: frequent words for pairs, frequent pairs for longer ones.
    ``size`` is that of all texts, with one byte more for each, and ``sizes`` those of the largest
    languages. For others the size of all texts only makes the support in a shard lower than it need be.
    """
    context = docs.sparkSession.sparkContext
    allowed = context.broadcast(hash_filter(parts))

    def locally_frequent(shard: Shard, own_size: int) -> Iterator[pa.RecordBatch]:
        least = support * own_size / sizes.get(shard.lang, size)
        return shard.phrases(lengths, allowed.value, lambda hashes, n: n >= least)

    sought = context.broadcast(hash_filter(map_shards(docs, locally_frequent)))

    def candidates(shard: Shard, own_size: int) -> Iterator[pa.RecordBatch]:
        return shard.phrases(lengths, allowed.value, lambda hashes, n: contains(sought.value, hashes))

    return total(map_shards(docs, candidates)).where(F.col("n") >= support)


def part_of(phrase: str, first: str, n: str) -> str:
    """SQL for ``n`` words of a phrase from the word with number ``first`` on."""
    return f"array_join(slice(split({phrase}, ' '), {first}, {n}), ' ')"


def score_phrases(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """``counts`` of two words and more with ``score`` and the parts ``l`` and ``r`` of their weakest cut.

    The score is ``floor(1000 * a * n / (l * r))``: how much more often the parts meet than if words
    were drawn at random, times 1000. Products are exact decimals, as they may pass 64 bits.
    """
    cuts = (counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"),
                                             F.explode(F.expr("sequence(1, words - 1)")).alias("k"))
            .withColumn("left", F.expr(part_of("phrase", "1", "k")))
            .withColumn("right", F.expr(part_of("phrase", "k + 1", "words - k"))))
    for side, name in (("left", "l"), ("right", "r")):
        known = counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name))
        cuts = cuts.join(known, ["lang", side])
    score = F.expr("(cast(1000 * a as decimal(19,0)) * cast(n as decimal(19,0))) div "
                   "(cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    weakest = F.min(F.struct("score", "k", "l", "r", "n"))
    return (cuts.join(totals, "lang").withColumn("score", score)
            .groupBy("lang", "phrase", "words", "a").agg(weakest.alias("cut"))
            .select("lang", "phrase", "words", "a", "cut.l", "cut.r", "cut.n", "cut.score"))


def drop_contained(phrases: DataFrame, percent: int) -> DataFrame:
    """Leave out phrases that mostly occur as part of a longer one. If any longer phrase is that
    frequent, so is the part of it with one word more, so only these are looked at."""
    inside = F.array(F.expr(part_of("phrase", "1", "words - 1")), F.expr(part_of("phrase", "2", "words - 1")))
    longer = (phrases.where("words > 2").select("lang", F.explode(inside).alias("phrase"), F.col("a").alias("longer"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    mostly = F.coalesce(100 * F.col("longer") >= percent * F.col("a"), F.lit(False))
    return phrases.join(longer, ["lang", "phrase"], "left").where(~mostly).drop("longer")


def mine_collocations(docs: DataFrame, support: int = 100, longest: int = 5, percent: int = 100,
                      top: int = 2000) -> DataFrame:
    """The strongest phrases of two to ``longest`` words in ``docs`` (``text``, ``lang``).

    A-Z count as a-z. Phrases lie within a piece of text between any of ``.,;:!?`` and line breaks, and
    words between spaces and tabs. All counts are taken for each language; a null one is ``und``. A
    null or empty text has no words. Phrases occur at least ``support`` times, overlaps and repeated
    rows included. Of phrases inside a longer one with at least ``percent`` % of their count, only the
    longer one is a result.

    Returns the first ``top`` of each language by ``score``, count and phrase: ``lang``, ``rank``,
    ``phrase``, its count ``a``, those of the parts of its weakest cut, ``l`` and ``r``, the number
    ``n`` of all words of the language, and ``score``.
    """
    work_root(docs.sparkSession)
    docs = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.coalesce("lang", F.lit("und")).alias("lang"))
    by_lang = docs.groupBy("lang").agg(F.sum(F.octet_length("text") + 1).alias("size"))
    sizes = {row.lang: row.size for row in by_lang.orderBy(F.desc("size")).limit(LANGUAGES).collect()}
    size = by_lang.agg(F.sum("size")).first()[0]
    words = count_words(docs).checkpoint()
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = words.where(F.col("n") >= support)
    pairs = count_phrases(docs, range(2, 3), frequent, support, sizes, size).checkpoint()
    counts = frequent.union(pairs)
    if longest > 2:
        counts = counts.union(count_phrases(docs, range(3, longest + 1), pairs, support, sizes, size).checkpoint())
    scored = drop_contained(score_phrases(counts, totals), percent)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
