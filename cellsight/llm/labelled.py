"""Labelled documents to fit models on, and which documents are held out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def remainder(doc_id: Column, parts: int) -> Column:
    """Which of `parts` equal parts a document is in, by the CRC-32 of its id as text; a null id counts as empty."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % parts


def sample_per_label(labelled: DataFrame, per_label: int) -> DataFrame:
    """For each label in `labelled` (doc_id, label), up to `per_label` documents, the same ones in every run.

    Nulls are left out. An id with several labels counts with the largest.
    """
    rows = labelled.where("doc_id IS NOT NULL AND label IS NOT NULL").groupBy("doc_id").agg(F.max("label").alias("label"))
    labels = [r["label"] for r in rows.select("label").distinct().orderBy("label").collect()]
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    parts = [rows.where(F.col("label") == label).orderBy(*order).limit(per_label) for label in labels]
    sample = rows.limit(0)
    for part in parts:
        sample = sample.unionByName(part)
    return sample


def labelled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Distinct texts of the sampled documents with their labels.

    The sample holds a bounded number of ids, so it is sent to every executor and no text is shuffled.
    """
    texts = documents.select("doc_id", "text").where("text IS NOT NULL")
    return texts.join(F.broadcast(sample), "doc_id").groupBy("text").agg(F.max("label").alias("label"))
