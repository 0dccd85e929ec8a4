"""Token counts of whole texts, without keeping the tokens."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from plantpulse.llm.batches import map_texts

KEPT_PARTS = 300_000


class TokenCounter:
    """Counts tokens part by part, where a part is a run of text without ASCII white space.

    The vocabulary must drop white space and never join text across it, so the counts of the parts
    add up to that of the text however long it is. Parts recur a lot: each is encoded once and only
    its length is kept.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the cores belong to Spark's tasks
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        if self.lengths(["a b", " a  b\n"]) != 2 * [sum(self.lengths(["a", "b"]))]:
            raise ValueError(f"{path}: the vocabulary keeps white space")
        self.known: dict[bytes, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e) for e in
                self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def count(self, texts: list[str]) -> np.ndarray:
        pieces = [text.encode().split() for text in texts]
        needed = set(chain.from_iterable(pieces))
        if len(self.known) > KEPT_PARTS:  # the parts of these texts are the ones to keep
            self.known = {p: self.known[p] for p in needed & self.known.keys()}
        new = list(needed.difference(self.known))
        self.known.update(zip(new, self.lengths([p.decode() for p in new])))
        return np.array([sum(map(self.known.__getitem__, p)) for p in pieces], np.int64)


@lru_cache(maxsize=2)
def counter(path: str) -> TokenCounter:
    """One copy per Python worker."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, path: str, limit: int = 2048) -> DataFrame:
    """Size of every whole text of ``docs`` (``doc_id``, ``text``; other columns are left out).

    Returns one row per input row: ``doc_id``, ``n_bytes`` in UTF-8, ``n_tokens`` without added
    special tokens, and ``over_limit`` if there are more than ``limit``. Strings of special tokens
    inside a text count as those tokens. A null or empty text has no bytes and no tokens.
    ``path`` names a vocabulary file of the ``tokenizers`` library that every executor has.
    """
    def per_slice():
        tokens = counter(path)

        def count(rows: pa.RecordBatch) -> pa.RecordBatch:
            texts = rows.column("text")
            return pa.RecordBatch.from_pydict({
                "doc_id": rows.column("doc_id"),
                "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                "n_tokens": tokens.count(texts.to_pylist())})
        return count

    counts = map_texts(docs, per_slice, "doc_id long, n_bytes long, n_tokens long", "doc_id")
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
