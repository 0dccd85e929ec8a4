"""Expressions for the pages of a host. Block paths here are single letters; numbers are constants."""

import random
import re
from functools import reduce

from plantpulse.llm.expressions import Part, align, group_repeats, infer_expressions, written


def stream(text: str) -> list[Part]:
    return group_repeats(Part((c,), int(c), 1) if c.isdigit() else Part((c,)) for c in text)


def pattern(parts: list[Part]) -> str:
    """The same expression for Python's own matcher."""
    return "".join(
        "(?:" + (p.paths[0] if len(p.paths) == 1 else "[" + "".join(p.paths) + "]") + ")"
        + {(False, False): "", (True, False): "?", (False, True): "+", (True, True): "*"}[p.optional, p.many]
        for p in parts)


def test_mismatches_become_optional_or_repeated():
    assert pattern(stream("hppp")) == "(?:h)(?:p)+"
    assert pattern(align(stream("hp"), stream("hpp"))) == "(?:h)(?:p)+"
    assert pattern(align(stream("hp"), stream("hup"))) == "(?:h)(?:u)?(?:p)"
    assert pattern(align(stream("p1p"), stream("p1pq2"))) == "(?:p)(?:1)(?:p)(?:q)?(?:2)?"
    assert pattern(align(stream("hpup"), stream("hp"))) == "(?:h)(?:[pu])*"


def test_expressions_fit_every_page_and_stay_small():
    draw = random.Random(5)
    for _ in range(300):
        pages = ["".join(draw.choices("abcd", k=draw.randrange(1, 9))) + "1"
                 + "".join(draw.choices("abcd2", k=draw.randrange(9))) for _ in range(8)]
        merged = reduce(align, map(stream, pages))
        assert all(re.fullmatch(pattern(merged), page) for page in pages), (pages, pattern(merged))
        halves = align(reduce(align, map(stream, pages[:4])), reduce(align, map(stream, pages[4:])))
        assert all(re.fullmatch(pattern(halves), page) for page in pages), (pages, pattern(halves))
        assert next(p.pages for p in merged if p.mark == 1) == 8
        start = 0
        for end in [i for i, p in enumerate(merged) if p.mark >= 0] + [len(merged)]:
            paths = [path for p in merged[start:end] for path in p.paths]
            assert len(paths) == len(set(paths))
            start = end + 1


def test_expressions_of_hosts(spark):
    rows = [(f"h{i % 3}", i, [10, *[11] * (i % 4), 12], [(10, "a"), (11, "p"), (12, "z")], [12] if i % 3 else None)
            for i in range(40)] + [("empty", 0, [], [], None)]
    streams = spark.createDataFrame(rows, "host string, key long, marks array<long>, "
                                          "texts array<struct<mark: long, path: string>>, same array<long>")
    found = infer_expressions(streams.repartition(5))
    assert {r.host: r.text for r in found.select("host", written(found.parts).alias("text")).collect()} == {
        "h0": "a p* z", "h1": "a p* z=C", "h2": "a p* z=C"}
