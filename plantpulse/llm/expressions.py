"""Union-free regular expressions for what the pages of a host have in common.

A page is a stream of text blocks, each with the path of the elements around it. The streams of a host
are aligned one after the other. Where two don't match, the expression gets more general: a block that
one of them lacks becomes optional, and blocks that come again become a repeated group. Text is either
part of the template, a constant, or differs from page to page and fills a slot.

Between two constants each path stands in one part only. So an expression grows with the template and
not with the number or length of the pages.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from difflib import SequenceMatcher
from functools import reduce
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Part(NamedTuple):
    """A constant, a slot, or a group of slots of which each may be missing."""
    paths: tuple[str, ...]
    mark: int = -1  # of a constant's text
    pages: int = 0  # that have the constant here
    optional: bool = False
    many: bool = False


PART = "struct<paths: array<string>, mark: long, pages: long, optional: boolean, many: boolean>"
ARROW = pa.schema({"host": pa.string(), "parts": pa.list_(pa.struct({
    "paths": pa.list_(pa.string()), "mark": pa.int64(), "pages": pa.int64(), "optional": pa.bool_(),
    "many": pa.bool_()}))})


def matches(one: Sequence[Hashable], other: Sequence[Hashable]) -> list[tuple[int, int]]:
    """Places at which two sequences have the same, in order."""
    found = SequenceMatcher(None, one, other, autojunk=False).get_matching_blocks()
    return [(i + n, k + n) for i, k, size in found for n in range(size)]


def group_repeats(parts: Iterable[Part]) -> list[Part]:
    """Turn everything from a slot to where its path comes again into a repeated group, but never
    across a constant."""
    found: list[Part] = []
    start = 0  # after the last constant
    for part in parts:
        if part.mark >= 0:
            found.append(part)
            start = len(found)
            continue
        at = next((i for i in range(start, len(found))
                   if any(path in found[i].paths for path in part.paths)), len(found))
        group = [*found[at:], part]
        if len(group) > 1:
            part = Part(tuple(sorted({path for p in group for path in p.paths})), many=True,
                        optional=all(p.optional for p in group))
        found[at:] = [part]
    return found


def join(one: Part, other: Part) -> Part:
    return one._replace(pages=one.pages + other.pages, optional=one.optional or other.optional,
                        many=one.many or other.many)


def align_slots(known: list[Part], found: list[Part]) -> Iterator[Part]:
    """What two streams have between two constants that both of them have."""
    i = k = 0
    for a, b in [*matches([p[:2] for p in known], [p[:2] for p in found]), (len(known), len(found))]:
        yield from (p._replace(optional=True) for p in known[i:a] + found[k:b])
        yield from map(join, known[a:a + 1], found[b:b + 1])
        i, k = a + 1, b + 1


def align(known: list[Part], found: list[Part]) -> list[Part]:
    """An expression for all pages that ``known`` or ``found`` describes."""
    if [p[:2] for p in known] == [p[:2] for p in found]:
        return list(map(join, known, found))
    places = [[i for i, p in enumerate(parts) if p.mark >= 0] for parts in (known, found)]
    merged: list[Part] = []
    i = k = 0
    for x, y in matches([known[a].mark for a in places[0]], [found[b].mark for b in places[1]]):
        a, b = places[0][x], places[1][y]
        merged += [*align_slots(known[i:a], found[k:b]), join(known[a], found[b])]
        i, k = a + 1, b + 1
    return group_repeats([*merged, *align_slots(known[i:], found[k:])])


def read_pages(batch: pa.RecordBatch) -> Iterator[tuple[str, list[Part]]]:
    for host, marks, texts, same in zip(*map(batch.column, ("host", "marks", "texts", "same"))):
        paths = {text["mark"]: (text["path"],) for text in texts.as_py()}
        constants = set(same.as_py() or ())
        yield host.as_py(), group_repeats(
            Part(paths[m], m, 1) if m in constants else Part(paths[m]) for m in marks.as_py())


def read_expressions(batch: pa.RecordBatch) -> Iterator[tuple[str, list[Part]]]:
    for host, parts in zip(batch.column("host"), batch.column("parts")):
        yield host.as_py(), [Part(**{**p, "paths": tuple(p["paths"])}) for p in parts.as_py()]


def align_sorted(rows: DataFrame, read: Callable[[pa.RecordBatch], Iterator[tuple[str, list[Part]]]]
                 ) -> DataFrame:
    """One expression for each host and partition of ``rows``, which are sorted by host in each. A
    task keeps only the expression that it is working on."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (stream for batch in batches for stream in read(batch))
        merged = ({"host": host, "parts": [p._asdict() for p in reduce(align, map(itemgetter(1), same))]}
                  for host, same in groupby(streams, itemgetter(0)))
        for some in batched(merged, 1000):
            yield pa.RecordBatch.from_pylist(list(some), ARROW)

    return rows.mapInArrow(run, f"host string, parts array<{PART}>")


def infer_expressions(streams: DataFrame) -> DataFrame:
    """``host`` and ``parts``, the expression for all its ``streams``.

    These have a ``host``, the ``marks`` of a page's blocks in order, a ``key`` that sorts them,
    ``texts`` with the ``path`` of each ``mark``, and ``same``, the marks of constants. Pages are aligned
    where they lie. Only the expressions of each task are shuffled, and then aligned in turn.
    """
    pages = streams.where(F.size("marks") > 0).sortWithinPartitions("host", "key")
    partial = align_sorted(pages.select("host", "marks", "texts", "same"), read_pages)
    return align_sorted(partial.repartition("host").sortWithinPartitions("host", "parts"), read_expressions)


def written(parts: Column) -> Column:
    """An expression as text: paths with ``?`` if optional, ``+`` if repeated and ``*`` for both. A
    constant has its mark after ``=``, and a group stands in brackets."""
    def one(part: Column) -> Column:
        paths = F.when(F.size(part["paths"]) > 1, F.concat(F.lit("("), F.array_join(part["paths"], "? "), F.lit("?)")))
        constant = F.when(part["mark"] >= 0, F.concat(F.lit("="), F.hex(part["mark"]))).otherwise("")
        sign = (F.when(part["optional"] & part["many"], "*").when(part["optional"], "?")
                .when(part["many"], "+").otherwise(""))
        return F.concat(paths.otherwise(part["paths"][0]), constant, sign)

    return F.array_join(F.transform(parts, one), " ")
