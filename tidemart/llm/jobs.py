"""One-shot corpus jobs over a folder of source tables: ``job(spark, folder) -> DataFrame``.

Each job applies one operator with its production parameters to a whole table.
The folder of public tokenizer files is named by the environment variable
``TOKENIZER_DIR``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.common import read_table
from tidemart.llm.encoding import round_trip
from tidemart.llm.labelled import third
from tidemart.llm.mixing import mix_sources
from tidemart.llm.neardup import near_duplicates
from tidemart.llm.packing import pack_documents
from tidemart.llm.phrases import collocations
from tidemart.llm.quality import fit_quality, quality_score
from tidemart.llm.secrets import KINDS, listed, with_secrets
from tidemart.llm.sharding import shard_documents
from tidemart.llm.toxicity import fit_toxicity, toxicity
from tidemart.llm.vectors import top_inner_products

TOKENIZER = "word_bpe_49k.json"


def _judged(docs: DataFrame, score: Column, least: float, *more: str | Column) -> DataFrame:
    """Scores next to whether a document's label was kept out of training."""
    return docs.select("doc_id", (third(F.col("doc_id")) == 1).alias("held_out"), score.alias("judged")).select(
        "doc_id", "held_out", "judged.score", (F.col("judged.score") >= least).cast("int").alias("predicted"), *more
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of all documents, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_quality(docs, labels.where(third(F.col("doc_id")) != 1))
    return _judged(docs, F.struct(quality_score(model, F.col("text")).alias("score")), 0.5)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents with the offending spans, learned from two thirds of the labels."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    model = fit_toxicity(docs, labels.where(third(F.col("doc_id")) != 1))
    return _judged(docs, toxicity(model, F.col("text")), 0.7, "judged.spans")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the secrets in all documents."""
    found = with_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        number = KINDS.index(kind)
        return F.size(F.filter("base_spans", lambda s: s["kind"] == number)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(listed(F.col("base_spans")), 256).alias("base_sha256"),
        listed(F.col("secret_spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Documents linked by 85 % common shingles of three words."""
    return near_duplicates(read_table(spark, folder, "documents"), words=3, percent=85)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Slots of all documents in a mix that lifts small sources, repeating them as needed."""
    sizes = read_table(spark, folder, "documents").select("doc_id", "source", F.octet_length("text").alias("bytes"))
    return mix_sources(sizes, flatten=0.7, repeat=True)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(read_table(spark, folder, "documents"), tokenizer)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards of near-equal bytes, equal texts together."""
    placed = shard_documents(read_table(spark, folder, "documents"), shards=8)
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        F.col("shard").cast("int"),
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best inner products of every fiftieth vector with all others."""
    return top_inner_products(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids of all documents, and of the texts that the ids decode to."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    found = read_table(spark, folder, "documents").select("doc_id", round_trip(F.col("text"), tokenizer).alias("found"))
    return found.select(
        "doc_id",
        F.floor(F.octet_length("found.ids") / 4).alias("n_tokens"),
        F.sha2("found.ids", 256).alias("ids_sha256"),
        F.sha2("found.text", 256).alias("decoded_sha256"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words attract each other most."""
    return collocations(read_table(spark, folder, "documents"))
