"""Document fingerprints whose Hamming distance follows the edit distance of the texts.

A pointer walks over the characters of a text. At each step a shared random bit, fixed by the step
and the character under the pointer, says whether it moves on. Walks over two similar texts soon
fall into step again after an edit, so the characters seen at equal steps differ in about as many
places as the texts were edited. The fingerprint samples one bit at each of 512 of these steps.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantpulse.config import work_root
from plantpulse.llm.batches import text_slices

BITS = 512
SLICE_BYTES = 4 << 20  # more texts at once make the walk faster
CLASSES = 64           # characters share random bits by class
PERIOD = 1 << 14       # steps after which the random bits repeat
GRAM = 5               # characters that decide a sampled bit
BANDS, BAND_BITS = 32, 16
FEW = 24               # so few texts are faster one by one


@lru_cache(maxsize=1)
def waits() -> np.ndarray:
    """How many steps the pointer stays, for each class of character and step modulo the period."""
    moves = np.random.default_rng(17).random((CLASSES, 2 * PERIOD)) < 0.5
    moves[:, PERIOD - 1::PERIOD] = True
    following = np.full((CLASSES, 2 * PERIOD), 2 * PERIOD)
    places = np.where(moves, np.arange(2 * PERIOD), 2 * PERIOD)
    following = np.minimum.accumulate(places[:, ::-1], axis=1)[:, ::-1]
    return (following[:, :PERIOD] - np.arange(PERIOD) + 1).astype(np.int32)


@lru_cache(maxsize=1)
def sample_steps() -> tuple[np.ndarray, np.ndarray]:
    """For every bit the steps that were the sample while the walk was not longer than the next one.

    Each bit ranks all steps at random and samples the first in rank among those of the walk. Walks
    of similar length so share nearly all samples. The step that leads changes rarely: after ``n``
    steps the next leader follows at ``n / u`` with ``u`` uniform between 0 and 1.
    """
    random = np.random.default_rng(19)
    leaders = np.zeros((BITS, 64), np.int64)
    for i in range(1, 64):
        following = (leaders[:, i - 1] + 1) / random.random(BITS)
        leaders[:, i] = np.minimum(np.floor(following), 1 << 60).astype(np.int64)
    return leaders, np.arange(BITS)


def walk(texts: list[np.ndarray]) -> Iterator[np.ndarray]:
    """The step at which the pointer reaches each character, for texts as code points.

    All texts advance together, longest first, so each move is one operation on an array. The few
    longest ones finish one by one.
    """
    order = np.argsort([-len(t) for t in texts], kind="stable").tolist()
    lengths = np.array([len(texts[i]) for i in order], np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)])
    symbols = np.concatenate([np.empty(0, np.uint32), *(texts[i] for i in order)])
    rows = (symbols * np.uint32(40503) >> np.uint32(4)) % np.uint32(CLASSES) * np.uint32(PERIOD)
    rows = rows.astype(np.int32)
    steps = np.empty(len(rows), np.int32)
    table, now, at = waits().ravel(), np.zeros(len(texts), np.int32), starts[:-1].copy()
    together = int(lengths[FEW]) if len(texts) > FEW else 0
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(together), "right")
    for n in active.tolist():
        here, place = now[:n], at[:n]
        steps[place] = here
        here += table[rows[place] + (here & PERIOD - 1)]
        place += 1
    waiting = memoryview(table)
    for k in range(min(FEW, len(texts))):
        step, reached = int(now[k]), []
        for row in rows[at[k]:starts[k + 1]].tolist():
            reached.append(step)
            step += waiting[row + (step & PERIOD - 1)]
        steps[at[k]:starts[k + 1]] = reached
    found = dict(zip(order, zip(starts.tolist(), starts[1:].tolist())))
    for i in range(len(texts)):
        yield steps[slice(*found[i])]


def fingerprints(texts: list[str]) -> list[str]:
    """A fingerprint of 128 hexadecimal digits for each text. Equal texts have equal ones."""
    points = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), np.uint32) for t in texts]
    leaders, rows = sample_steps()
    found = []
    for text, steps in zip(points, walk(points)):
        if not len(text):
            found.append("0" * (BITS // 4))
            continue
        last = steps[-1]
        sampled = leaders[rows, (leaders <= last).sum(axis=1) - 1]
        places = np.searchsorted(steps, sampled, "right") - 1
        grams = np.zeros(BITS, np.uint64)
        for i in range(GRAM):
            inside = np.minimum(places + i, len(text) - 1)
            grams = (grams + text[inside]) * np.uint64(0x9E3779B97F4A7C15)
            grams ^= grams >> np.uint64(31)
        bits = (grams >> np.uint64(40) & np.uint64(1)).astype(bool)
        found.append(np.packbits(bits).tobytes().hex())
    return found


def add_fingerprints(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Fingerprints of text columns: ``columns`` maps each text column to the name of the new one.

    Returns all rows of ``docs`` with the other columns as they are and the texts replaced. A null
    text counts as an empty one, whose fingerprint is all zeros.
    """
    others = [c for c in docs.columns if c not in columns]
    schema = docs.select(*others).schema
    texts = [F.coalesce(c, F.lit("")).alias(c) for c in columns]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, next(iter(columns)), SLICE_BYTES):
            out = {c: part.column(c) for c in others}
            for text, name in columns.items():
                out[name] = fingerprints(part.column(text).to_pylist())
            yield pa.RecordBatch.from_pydict(out)

    for name in columns.values():
        schema = schema.add(name, "string")
    return docs.select(*others, *texts).mapInArrow(run, schema)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: 1 for equal ones, about 0 for those of unrelated texts."""
    words = [F.bit_count(part(a, i).bitwiseXOR(part(b, i))) for i in range(BITS // 32)]
    return F.greatest(F.lit(0.0), 1 - 2 * sum(words[1:], words[0]) / BITS)


def part(fingerprint: Column, i: int) -> Column:
    """The i-th 32 bits of a fingerprint as a number."""
    return F.conv(F.substring(fingerprint, 8 * i + 1, 8), 16, 10).cast("long")


def band_keys(fingerprint: Column) -> Column:
    """One key for each band of sampled bits; similar fingerprints share at least one."""
    digits = np.random.default_rng(23).permutation(BITS // 4)[:BANDS * BAND_BITS // 4] + 1
    keys = [F.concat(F.lit(f"{i}:"), *(F.substring(fingerprint, int(d), 1) for d in band))
            for i, band in enumerate(digits.reshape(BANDS, -1))]
    return F.array(*keys)


def find_similar(queries: DataFrame, prints: DataFrame, least: float = 0.75) -> DataFrame:
    """For each query the documents with a similar fingerprint.

    Both tables have ``doc_id`` and ``fingerprint``. Equal fingerprints are searched once, pairs
    that share a band are verified on all bits. Returns ``query_fingerprint``, ``fingerprint`` and
    ``likeness`` of at least ``least``; joining ``doc_id`` on gives the documents.
    """
    asked = queries.select(F.col("fingerprint").alias("query_fingerprint")).distinct()
    known = prints.select("fingerprint").distinct()
    pairs = (asked.withColumn("band", F.explode(band_keys(F.col("query_fingerprint"))))
             .join(known.withColumn("band", F.explode(band_keys(F.col("fingerprint")))), "band"))
    like = likeness(F.col("query_fingerprint"), F.col("fingerprint"))
    return (pairs.withColumn("likeness", like).where(F.col("likeness") >= least)
            .drop("band").distinct())


def compare_in_order(docs: DataFrame, edit: Callable[[str, str], str]) -> DataFrame:
    """Fingerprints of each text, of the next one and of a text made from both, to see what edits and
    neighbours do to them.

    ``docs`` (``doc_id``, ``text``) are taken by descending id, equal ids by their text; the first
    document follows the last. ``edit`` gets a text and the next one. A null text is an empty one. Returns
    one row per input row: ``doc_id``, ``n_chars``, ``edited_sha256``, ``fingerprint``,
    ``edited_fingerprint`` and ``next_fingerprint``.

    Texts go through one range shuffle, after which the next document is the next row. Only the first
    and last row of each range are looked at again.
    """
    work_root(docs.sparkSession)
    found = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    ordered = (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
               .repartitionByRange(F.desc("doc_id")).sortWithinPartitions(F.desc("doc_id"), "text"))

    def row(doc_id: int | None, text: str, own: str, edited: str | None, changed: str | None, following: str | None) -> tuple:
        digest = None if edited is None else sha256(edited.encode()).hexdigest()
        return doc_id, len(text), digest, own, changed, following

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, first = TaskContext.get().partitionId(), None, True
        for rows in text_slices(batches, max_bytes=SLICE_BYTES):
            ids, texts = rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()
            if last:
                ids, texts = [last[0], *ids], [last[1], *texts]
            edited = [edit(a, b) for a, b in zip(texts, texts[1:])]
            own = ([last[2]] if last else []) + fingerprints(texts[1:] if last else texts)
            changed = fingerprints(edited)
            out = [(*row(*values), part, None) for values in zip(ids, texts, own, edited, changed, own[1:])]
            if first:
                yield as_batch([(*row(ids[0], texts[0], own[0], None, None, None), part, "first:" + texts[0])])
            last, first = (ids[-1], texts[-1], own[-1]), False
            yield as_batch(out)
        if last:
            yield as_batch([(*row(*last, None, None, None), part, "last:" + last[1])])

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(kinds)
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))

    kinds = {name: pa.int64() if kind == "long" else pa.string() for name, kind in (
        c.split() for c in (found + ", part long, edge string").split(", "))}
    compared = ordered.mapInArrow(run, found + ", part long, edge string").checkpoint()

    # Two rows for each range, so they can be put in order by one task.
    edges = compared.where("edge is not null").withColumns({
        "is_last": F.col("edge").startswith("last:"), "text": F.expr("substring(edge, instr(edge, ':') + 1)")})
    order = Window.orderBy("part", "is_last")
    start = Window.orderBy("part", "is_last").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pairs = edges.withColumns({
        f"next_{c}": F.coalesce(F.lead(c).over(order), F.first(c).over(start)) for c in ("text", "fingerprint")
    }).where("is_last").select("doc_id", "text", "fingerprint", "next_text", F.col("next_fingerprint").alias("next_print"))

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches):
            ids, texts, own, following, prints = (column.to_pylist() for column in rows.columns)
            edited = [edit(a, b) for a, b in zip(texts, following)]
            yield as_batch([(*row(*values), 0, None) for values in zip(
                ids, texts, own, edited, fingerprints(edited), prints)])

    closed = pairs.mapInArrow(close, found + ", part long, edge string")
    return compared.where("edge is null").union(closed).drop("part", "edge")
