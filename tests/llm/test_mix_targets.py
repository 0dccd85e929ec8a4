"""Targets of sources against a plain fill that hands out the excess again and again."""

import random

import pytest

from plantpulse.llm.mixing import source_targets


def fill(sizes, weights, cap):
    """``sizes`` of the sources in their order; exact sharing by weight among those below their limit."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    full: set[int] = set()
    while True:
        left = sum(sizes) - sum(cap * sizes[i] for i in full)
        free = sum(w for i, w in enumerate(weight) if i not in full)
        target = [cap * size if i in full else left * weight[i] / free for i, size in enumerate(sizes)]
        over = {i for i, size in enumerate(sizes) if i not in full and target[i] > cap * size}
        if not over:
            return target
        full |= over


@pytest.mark.parametrize("case", range(8))
def test_targets_equal_a_plain_fill(spark, case):
    draw = random.Random(case)
    names = [*sorted(f"s{i}é" if i % 2 else f"S{i}" for i in range(draw.randrange(7))), None]
    sizes = [draw.choice([0, 1, 10, 500, 10_000]) for _ in names]
    sizes[draw.randrange(len(sizes))] = 777
    sources = spark.createDataFrame(draw.sample(list(zip(names, sizes)), len(names)), "source string, source_size long")
    found = {r.source: r.target for r in source_targets(sources, (5, 2, 1), 3.0).collect()}
    assert found == pytest.approx(dict(zip(names, fill(sizes, (5, 2, 1), 3.0))))
