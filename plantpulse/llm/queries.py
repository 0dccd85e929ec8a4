"""Named jobs over a folder of Parquet tables; each returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plantpulse.config import fresh_dir
from plantpulse.llm.bpe import encode_documents
from plantpulse.llm.centroids import cluster_vectors
from plantpulse.llm.collocations import mine_collocations
from plantpulse.llm.exact_dedup import find_copies
from plantpulse.llm.html_text import extract_main_text
from plantpulse.llm.language import identify_languages, learn_languages
from plantpulse.llm.mixing import mix_sources
from plantpulse.llm.near_dedup import group_near_duplicates
from plantpulse.llm.packing import write_packed
from plantpulse.llm.token_counts import count_tokens
from plantpulse.llm.toxicity import classify_toxicity, learn_toxicity
from plantpulse.llm.url_rules import judge_urls
from plantpulse.sources.tables import read_table

# Which pages to take, by the longest host and path that fits their URL.
PAGE_RULES = [
    ("org/", "allow"),
    ("example.org/es/", "block"),
    ("example.org/en/1", "block"),
    ("com/fr/", "allow"),
    ("com/de/", "block"),
]


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of each document's token ids and of the text decoded from them, to compare the
    encoding of a corpus between runs or machines without keeping the tokens."""
    rows = encode_documents(read_table(spark, sf_dir, "documents"),
                            tokenizer_path("byte_bpe_50k.json"), decoded=True)
    return rows.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Documents whose sets of three-word shingles overlap by 85 % or more, in groups."""
    return group_near_duplicates(read_table(spark, sf_dir, "documents"), words=3, percent=85)


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many tokens each document has, and whether it exceeds a context of 2,048."""
    return count_tokens(read_table(spark, sf_dir, "documents"),
                        tokenizer_path("word_bpe_49k.json"))


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which document stays for each group of documents that differ in white space at most."""
    return find_copies(read_table(spark, sf_dir, "documents"))


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix takes in which sources weigh 5, 2, 1 in turn."""
    return mix_sources(read_table(spark, sf_dir, "documents")).drop("copies")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learned from four fifths of the labelled ones.

    Documents whose ``held_out`` is true weren't learned from, so they show the accuracy.
    """
    docs = read_table(spark, sf_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    docs = docs.withColumn("held_out", fold == 0)
    return identify_languages(docs, learn_languages(docs.where("not held_out")), "held_out")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of each web page."""
    return extract_main_text(read_table(spark, sf_dir, "pages"))


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document is of low quality and toxic, learned from the labelled ones."""
    docs, labels = (read_table(spark, sf_dir, t) for t in ("documents", "labels"))
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("low_quality"), "toxic")
    chain = learn_toxicity(docs.select("doc_id", "text").join(labels, "doc_id"),
                           ["low_quality", "toxic"])
    return classify_toxicity(docs, chain).withColumn("toxic", F.col("p_toxic") >= 0.5)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents as packed sequences of 2,048 tokens, written to the shared work folder."""
    output = fresh_dir(spark, "packed")
    write_packed(read_table(spark, sf_dir, "documents"), tokenizer_path("byte_bpe_50k.tiktoken"), output,
                 padding=50256)
    return spark.read.parquet(output)


def embedding_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The embeddings in 40 clusters, to sample or deduplicate a corpus by topic."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language that occur 100 times or more."""
    return mine_collocations(read_table(spark, sf_dir, "documents"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which web pages ``PAGE_RULES`` allow or block."""
    rules = spark.createDataFrame(PAGE_RULES, "rule string, verdict string")
    return judge_urls(read_table(spark, sf_dir, "pages"), rules)
