"""Toxicity categories by a chain of linear classifiers.

Each category has a logistic model over the words that go with it. The chain feeds the
probabilities of earlier categories to the models of later ones. In training these come from models
that haven't seen the document, as they will when the chain is used.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import and_, eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.batches import map_texts
from plantpulse.llm.shingles import Words

FEATURES = 1 << 18
STARTS = (None, 5, 7)   # whole words, and their first bytes for words with many endings
CHOSEN = 3000
RARE = 3                # words of fewer training texts say little
FOLDS = 5
STEPS = 150
SHRINK = 0.3

PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


@dataclass(frozen=True)
class Category:
    """Weights of words, of the earlier categories' log-odds, and the constant."""

    name: str
    words: np.ndarray
    earlier: np.ndarray
    constant: float


def word_features(texts: list[str]) -> list[np.ndarray]:
    """The distinct hashed words and word starts of each text."""
    words = Words([t.encode() for t in texts], PUNCTUATION)
    hashed = [((words.hashes(n) + np.uint64(77777 * i)) % np.uint64(FEATURES)).astype(np.int32)
              for i, n in enumerate(STARTS)]
    ends = words.text_ends.tolist()
    return [np.unique(np.concatenate([h[a:b] for h in hashed])) for a, b in zip([0, *ends], ends)]


class Examples:
    """Features of the training texts in flat arrays."""

    def __init__(self, features: list[np.ndarray]):
        self.rows = len(features)
        self.flat = np.concatenate([np.empty(0, np.int32), *features])
        self.owner = np.repeat(np.arange(self.rows, dtype=np.int32), [len(f) for f in features])

    def drop_rare(self, least: int) -> None:
        """Forget words that fewer than ``least`` texts have."""
        common = np.bincount(self.flat, minlength=FEATURES)[self.flat] >= least
        self.flat, self.owner = self.flat[common], self.owner[common]


def log_odds(flat: np.ndarray, owner: np.ndarray, rows: int, earlier: np.ndarray,
             model: Category) -> np.ndarray:
    return (np.bincount(owner, model.words[flat], rows) + earlier @ model.earlier + model.constant)


def fit(name: str, examples: Examples, earlier: np.ndarray, truth: np.ndarray,
        used: np.ndarray) -> Category:
    """Logistic regression on the rows where ``used``, over the words most typical of the category."""
    mine = used[examples.owner]
    flat, owner = examples.flat[mine], examples.owner[mine]
    rate = float(np.clip(truth[used].mean(), 1e-3, 1 - 1e-3)) if used.any() else 0.5
    seen = np.bincount(flat, minlength=FEATURES)
    with_it = np.bincount(flat[truth[owner] > 0], minlength=FEATURES)
    typical = (with_it - seen * rate) / np.sqrt(seen * rate * (1 - rate) + 1)
    chosen = np.zeros(FEATURES, bool)
    chosen[np.argsort(-typical, kind="stable")[:CHOSEN]] = True
    flat, owner = flat[chosen[flat]], owner[chosen[flat]]

    weights = np.zeros(FEATURES + earlier.shape[1] + 1)
    weights[-1] = np.log(rate / (1 - rate))
    squares = np.full(len(weights), 1e-8)
    for _ in range(STEPS):
        model = Category(name, weights[:FEATURES], weights[FEATURES:-1], float(weights[-1]))
        odds = np.clip(log_odds(flat, owner, examples.rows, earlier, model), -30, 30)
        error = np.where(used, 1 / (1 + np.exp(-odds)) - truth, 0.0)
        slope = np.r_[np.bincount(flat, error[owner], FEATURES), error @ earlier, error.sum()]
        slope[:-1] += SHRINK * weights[:-1]
        squares += slope ** 2
        weights = weights - 0.5 * slope / np.sqrt(squares)
    return Category(name, weights[:FEATURES].astype(np.float32), weights[FEATURES:-1],
                    float(weights[-1]))


def shares(sizes: dict[tuple[float, ...], int], examples: int) -> dict[tuple[float, ...], float]:
    """The share to take of each group so that all give equally many examples. What small groups
    can't give comes from the others."""
    taken, left = {}, examples
    for i, (group, size) in enumerate(sorted(sizes.items(), key=lambda item: (item[1], item[0]))):
        taken[group] = min(1.0, left / (len(sizes) - i) / size)
        left -= taken[group] * size
    return taken


def correction(sizes: dict[tuple[float, ...], int], taken: dict[tuple[float, ...], float],
               place: int) -> float:
    """What to add to the log-odds of the category at ``place`` for the way examples were taken."""
    odds = []
    for value in (0, 1):
        groups = [g for g in sizes if (g[place] > 0) == value]
        if not groups:
            return 0.0
        odds.append(sum(taken[g] * sizes[g] for g in groups) / sum(sizes[g] for g in groups))
    return float(np.log(odds[0] / odds[1]))


def learn_toxicity(labelled: DataFrame, categories: Sequence[str],
                   examples: int = 4000) -> list[Category]:
    """A chain for the 0/1 columns ``categories`` of ``labelled`` (``doc_id``, ``text``), in order.

    About ``examples`` whole texts are learned from on the driver. Each combination of categories
    gives equally many, as far as it has them, so that rare ones are learned too; the constants make
    up for that. Which texts they are is chosen by a hash of ``doc_id``.
    Rows without a text or with a null category are left out. Without any, all
    probabilities are near 0.
    """
    # One condition over all columns would take every text through a join before it is dropped.
    labelled = (labelled.select("doc_id", "text", *categories).dropna(subset=list(categories))
                .where("doc_id is not null").where("text is not null"))
    values = [F.col(c).cast("double") for c in categories]
    sizes = {tuple(row[:-1]): row[-1]
             for row in labelled.groupBy(*values).agg(F.count("*")).collect()}
    if not sizes:
        return [Category(name, np.zeros(FEATURES, np.float32), np.zeros(i), -10.0)
                for i, name in enumerate(categories)]
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    taken = shares(sizes, examples)
    share = F.coalesce(*(F.when(reduce(and_, map(eq, values, group)), F.lit(part))
                         for group, part in taken.items()))
    columns = [v.alias(f"is_{i}") for i, v in enumerate(values)]
    names = [f"is_{i}" for i in range(len(categories))]

    def per_slice():
        def run(rows: pa.RecordBatch) -> pa.RecordBatch:
            features = word_features(rows.column("text").to_pylist())
            return pa.RecordBatch.from_pydict(
                {c: rows.column(c) for c in ("doc_id", *names)}
                | {"features": pa.array(features, pa.list_(pa.int32()))})
        return run

    schema = "doc_id long, " + "".join(f"{c} double, " for c in names) + "features array<int>"
    # A plain condition on ids keeps all other texts out of the joins that ``labelled`` may hold.
    ids = [row[0] for row in labelled.where(draw < share).select("doc_id").collect()]
    chosen = labelled.where(F.col("doc_id").isin(ids)).select("doc_id", "text", *columns)
    sample = map_texts(chosen, per_slice, schema, "doc_id", *names).toPandas()
    sample = sample.sort_values("doc_id", ignore_index=True)
    data, fold = Examples(sample.pop("features").tolist()), np.arange(len(sample)) % FOLDS
    data.drop_rare(RARE)
    chain, earlier = [], np.empty((len(sample), 0))
    for i, (name, column) in enumerate(zip(categories, names)):
        truth, shift = sample[column].to_numpy(), correction(sizes, taken, i)
        model = fit(name, data, earlier, truth, np.ones(len(sample), bool))
        chain.append(replace(model, constant=model.constant + shift))
        unseen = np.zeros(len(sample))
        for k in range(FOLDS):
            if name != categories[-1]:
                other = fit(name, data, earlier, truth, fold != k)
                odds = log_odds(data.flat, data.owner, data.rows, earlier, other) + shift
                unseen[fold == k] = odds[fold == k]
        earlier = np.column_stack([earlier, np.clip(unseen, -10, 10)])
    return chain


def classify_toxicity(docs: DataFrame, chain: list[Category]) -> DataFrame:
    """Probabilities of the chain's categories for every whole text of ``docs``.

    Returns one row per input row: ``doc_id`` and a column ``p_<category>`` for each category. A
    null or empty text has no words, so only the constants count.
    """
    # Only the few words with a weight are sent to the tasks.
    models = [(np.flatnonzero(m.words).astype(np.int32), m.words[m.words != 0], m.earlier,
               m.constant) for m in chain]
    names = [f"p_{m.name}" for m in chain]

    def per_slice():
        dense = []
        for places, weights, earlier, constant in models:
            words = np.zeros(FEATURES, np.float32)
            words[places] = weights
            dense.append(Category("", words, earlier, constant))

        def run(rows: pa.RecordBatch) -> pa.RecordBatch:
            data = Examples(word_features(rows.column("text").to_pylist()))
            earlier = np.empty((data.rows, 0))
            for model in dense:
                odds = log_odds(data.flat, data.owner, data.rows, earlier, model)
                earlier = np.column_stack([earlier, np.clip(odds, -10, 10)])
            chances = 1 / (1 + np.exp(-earlier))
            return pa.RecordBatch.from_pydict(
                {"doc_id": rows.column("doc_id")} | {c: chances[:, i] for i, c in enumerate(names)})
        return run

    schema = "doc_id long" + "".join(f", `{c}` double" for c in names)
    return map_texts(docs, per_slice, schema, "doc_id")
