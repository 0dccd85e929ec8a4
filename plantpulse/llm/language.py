"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. The vector of a letter trigram binds its
letters by multiplication, each permuted by its place. A language's prototype bundles (adds) the
trigrams of its examples, and a document belongs to the language whose prototype has the greatest
cosine with the document's own bundle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantpulse.llm.batches import map_texts, text_slices

SYMBOLS = 64        # 0: no letter; 1-26: a-z; others share the rest
DIMENSIONS = 1024
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageProfiles:
    """The learned languages and their prototypes, one row each."""

    languages: tuple[str, ...]
    prototypes: bytes  # float32 [language, dimension], rows of length 1


@lru_cache(maxsize=1)
def letter_symbols() -> np.ndarray:
    """The symbol of every code point, upper case as lower case."""
    symbols = np.zeros(0x110000, np.uint8)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            low = ord(letter.lower()[0])
            symbols[point] = low - 96 if 97 <= low <= 122 else 27 + low * 31 % (SYMBOLS - 27)
    return symbols


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Permuted letter vectors [place, symbol, dimension]; the permutation is a rotation."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.float32), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, 2, axis=1), np.roll(base, 1, axis=1), base])


def trigrams(text: str) -> np.ndarray:
    """Trigram codes of a text between two spaces, without those that hold no letter."""
    points = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    s = letter_symbols()[points].astype(np.int32)
    codes = (s[:-2] * SYMBOLS + s[1:-1]) * SYMBOLS + s[2:]
    return codes[codes > 0]


def bundle(counts: np.ndarray) -> np.ndarray:
    """The sum of all trigram vectors, each as often as it was counted."""
    total = np.zeros(DIMENSIONS)
    first, second, third = letter_vectors()
    seen = np.flatnonzero(counts)
    for part in np.array_split(seen, len(seen) // 4096 + 1):
        bound = (first[part // SYMBOLS ** 2] * second[part // SYMBOLS % SYMBOLS]
                 * third[part % SYMBOLS])
        total += counts[part] @ bound
    return total


@lru_cache(maxsize=2)
def trigram_scores(profiles: LanguageProfiles) -> np.ndarray:
    """The dot product of every trigram's vector with every prototype [trigram, language]."""
    prototypes = np.frombuffer(profiles.prototypes, np.float32).reshape(-1, DIMENSIONS)
    first, second, third = letter_vectors()
    scores = np.empty((SYMBOLS, SYMBOLS, SYMBOLS, len(prototypes)), np.float32)
    for a in range(SYMBOLS):
        for i, prototype in enumerate(prototypes):
            scores[a, :, :, i] = (second * first[a] * prototype) @ third.T
    return scores.reshape(SYMBOLS ** 3, len(prototypes))


def learn_languages(examples: DataFrame, per_language: int = 5000) -> LanguageProfiles:
    """Profiles from rows with ``doc_id``, ``text`` and ``lang``; rows without a language or text
    are left out. At most about ``per_language`` whole texts of each language are read, chosen by a
    hash of ``doc_id``. Without any example, no language is known.
    """
    examples = examples.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    sizes = {r["lang"]: r["count"] for r in examples.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageProfiles((), b"")
    share = F.create_map(*(F.lit(x) for lang, n in sizes.items()
                           for x in (lang, min(1.0, per_language / n))))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for rows in text_slices(batches):
            for lang, text in zip(rows.column("lang").to_pylist(), rows.column("text").to_pylist()):
                total = counts.setdefault(lang, np.zeros(SYMBOLS ** 3, np.int64))
                np.add.at(total, trigrams(text), 1)
        for lang, total in counts.items():
            yield pa.RecordBatch.from_pydict(
                {"lang": pa.array([lang] * DIMENSIONS), "place": np.arange(DIMENSIONS, dtype="i4"),
                 "value": bundle(total)})

    sums = (examples.where(draw < share[F.col("lang")])
            .mapInArrow(add_up, "lang string, place int, value double")
            .groupBy("lang", "place").agg(F.sum("value").alias("value")))
    languages = sorted(sizes)
    prototypes = np.zeros((len(languages), DIMENSIONS), np.float32)
    for row in sums.collect():  # one number for each language and dimension
        prototypes[languages.index(row["lang"]), row["place"]] = row["value"]
    prototypes /= np.maximum(np.linalg.norm(prototypes, axis=1, keepdims=True), 1e-9)
    return LanguageProfiles(tuple(languages), prototypes.tobytes())


def identify_languages(docs: DataFrame, profiles: LanguageProfiles, *keep: str) -> DataFrame:
    """The language of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns one row per input row: ``doc_id``, the columns named in ``keep``, ``lang_pred`` and
    ``score``, the cosine with that language's prototype (0 where it is negative). A text without
    any letter, an empty or a null one is ``und`` with score 0, as are all without profiles. A column of
    ``docs`` named like a new one can't be kept. Equal cosines go to the language
    that comes first in order. A kept ``text`` is empty where it was null.
    """
    kept = docs.select(*dict.fromkeys(["doc_id", *keep])).schema

    def per_slice():
        scores = trigram_scores(profiles)

        def identify(rows: pa.RecordBatch) -> pa.RecordBatch:
            names, cosines = [], []
            for text in rows.column("text").to_pylist():
                seen, counts = np.unique(trigrams(text), return_counts=True)
                if not (len(seen) and profiles.languages):
                    names.append(UNKNOWN)
                    cosines.append(0.0)
                    continue
                likeness = counts @ scores[seen]
                best = int(np.argmax(likeness))
                # Trigram vectors are nearly orthogonal, which gives the bundle's length.
                length = np.sqrt(DIMENSIONS * float(counts @ counts))
                names.append(profiles.languages[best])
                cosines.append(min(1.0, max(0.0, float(likeness[best]) / length)))
            out = {c: rows.column(c) for c in kept.names}
            return pa.RecordBatch.from_pydict(out | {"lang_pred": names, "score": cosines})
        return identify

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept)
    return map_texts(docs, per_slice, f"{schema}, lang_pred string, score double",
                     *(c for c in kept.names if c != "text"))
