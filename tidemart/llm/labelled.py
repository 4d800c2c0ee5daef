"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_STEPS = 1_000_000


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``text`` and ``label`` (0 or 1) of about ``rows`` labelled documents, or of all if fewer.

    The choice depends on a hash of ``doc_id`` only. Documents without a label,
    or with a NULL one, are left out.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    chosen = F.pmod(F.xxhash64(F.lit(label), "doc_id"), F.lit(_STEPS)) * known.count() < F.lit(rows * _STEPS)
    ids = known.where(chosen).select("doc_id", F.col(label).cast("int").alias("label"))
    # About as many ids as asked for, however many labels there are.
    return docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").select("text", "label")


def third(doc_id: Column) -> Column:
    """0, 1 or 2 by the CRC-32 of the id as text: a split that every run repeats."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3
