"""Prepares a corpus of documents for training: five stages, each written before the next reads it.

Every stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import fresh_dir
from plantpulse.llm.bpe import encode_documents
from plantpulse.llm.exact_dedup import find_copies, normalised_digest
from plantpulse.llm.language import UNKNOWN, identify_languages, learn_languages
from plantpulse.llm.mixing import mix_sources
from plantpulse.llm.near_dedup import group_near_duplicates
from plantpulse.llm.queries import tokenizer_path
from plantpulse.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def set_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language of the text, and drop documents that have none because they
    hold no letter. Without any labelled document to learn from, all stay as they are."""
    docs = docs.select(COLUMNS)
    if docs.dropna(subset=["text", "lang"]).isEmpty():
        return docs
    found = identify_languages(docs, learn_languages(docs), *COLUMNS)
    return found.where(F.col("lang_pred") != UNKNOWN).withColumn("lang", F.col("lang_pred")).select(
        COLUMNS)


def without(docs: DataFrame, marked: DataFrame, key: Column) -> DataFrame:
    """``docs`` but for those that ``marked`` doesn't keep; rows without a ``doc_id`` stay. As rows with
    different texts may repeat a ``doc_id``, they are told apart by ``key``, which both tables have."""
    dropped = marked.where("not kept").select("doc_id", "key").distinct()
    return docs.select(*COLUMNS, key.alias("key")).join(dropped, ["doc_id", "key"], "left_anti")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, and one row of those that repeat it."""
    copies = find_copies(docs).withColumn("key", F.unhex("text_sha256"))
    return without(docs, copies, normalised_digest(F.col("text"))).dropDuplicates(["doc_id", "key"]).select(COLUMNS)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    groups = group_near_duplicates(docs).withColumnRenamed("text_key", "key")
    return without(docs, groups, F.xxhash64(F.coalesce("text", F.lit("")))).select(COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source gives its target share of words. A document
    taken twice becomes two equal rows; a row without a ``doc_id`` is taken once."""
    copies = mix_sources(docs).where("doc_id is not null").groupBy("doc_id").agg(
        F.max("copies").alias("copies"))
    times = F.coalesce("copies", F.lit(1).cast("long"))
    return (docs.select(COLUMNS).join(copies, "doc_id", "left").where(times > 0)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), times))).select(COLUMNS))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, and the text they decode to."""
    return encode_documents(docs, tokenizer_path("byte_bpe_50k.json"), decoded=True)


STAGES = [
    ("language identification", set_language),
    ("exact deduplication", drop_copies),
    ("near deduplication", drop_near_duplicates),
    ("source mixing", mix),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each result is a Parquet table in the shared
    work folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = fresh_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{root}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
