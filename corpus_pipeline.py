"""Turn a folder of raw documents into packed training sequences.

Each stage reads what the one before it kept, as Parquet: documents of poor
quality go, one document of each group of near-duplicates stays, secrets are
blacked out, small sources are lifted and all are interleaved, and the tokens
are packed in the order of that mix.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm.common import read_table, small
from tidemart.llm.jobs import TOKENIZER
from tidemart.llm.labelled import third
from tidemart.llm.mixing import mix_sources
from tidemart.llm.neardup import near_duplicates
from tidemart.llm.packing import pack_documents
from tidemart.llm.quality import fit_quality, quality_score
from tidemart.llm.secrets import redacted, with_secrets
from tidemart.sources.warehouse import checkpoint_root


#: Parts of the mix that are packed one after the other, at most, and the slots
#: of half a MiB that each has at least, so that its sequences can be filled.
STRETCHES, STRETCH_SLOTS = 32, 64


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are more likely good than not, judged by two thirds of the labels."""
    labels = read_table(spark, sf_dir, "labels").where(third(F.col("doc_id")) != 1)
    return docs.where(quality_score(fit_quality(docs, labels), F.col("text")) >= 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 % of its shingles of five words, and one row of each document."""
    copies = near_duplicates(docs, words=5, percent=80).where("NOT kept").select("doc_id")
    return docs.join(small(copies, docs.count()), "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def black_out_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their text replaced and ``n_chars`` brought up to date."""
    found = with_secrets(docs.select("text", F.struct(*docs.columns).alias("row")))
    clean = found.select("row", redacted(F.col("text"), F.col("secret_spans")).alias("text"))
    changed = {"text": F.col("text"), "n_chars": F.char_length("text").cast("long")}
    return clean.select(*[changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def interleave_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their ``slot`` in a mix that lifts small sources, repeating them as needed."""
    size = F.coalesce(F.octet_length("text"), F.lit(0)).alias("bytes")
    row = F.struct(*[c for c in docs.columns if c != "slot"]).alias("row")
    mixed = mix_sources(docs.select("doc_id", "source", size, row), flatten=0.7, repeat=True)
    return mixed.orderBy("slot", "place").select("row.*", "slot")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 2048 tokens, which follow the mix."""
    slots = (docs.agg(F.max("slot")).first()[0] or 0) + 1
    stretches = min(STRETCHES, slots // STRETCH_SLOTS + 1)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return pack_documents(docs, tokenizer, stretch=F.floor(F.col("slot") * stretches / slots))


STAGES = [
    ("quality classifier", drop_poor_quality),
    ("near-duplicates", drop_near_duplicates),
    ("secret scans", black_out_secrets),
    ("source mixing", interleave_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``sf_dir`` and return the packed sequences."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
