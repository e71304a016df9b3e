"""Exact copies of texts, found by radix partitioning from the first byte on.

All texts start in one group. Each round splits the groups by the next bytes of their texts; a group is done when it
has a single text or when its texts have ended, for then they are equal byte by byte. A group is named by the bytes
that its texts share. Each round reads 16 times as far as the one before, so texts of any length take a few rounds,
and only texts that still share a group move on. Groups are counted before the shuffle, so a text with many copies
sends one row from each task, and adaptive execution splits the join of a group with many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.tables import grouped_for_join, saved

FIRST_DIGIT = 64
GROWTH = 16


def normalized_text(text: Column) -> Column:
    """The text with each run of ASCII white space as one blank; a null becomes an empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Split groups by their texts' first `width` bytes. `text` is null for documents whose group is done."""
    digits = rows.withColumns({"shared": F.expr(f"substring(text, 1, {width})"), "ended": F.octet_length("text") <= width})
    groups = grouped_for_join(digits, "shared", "ended").agg(F.count(F.lit(1)).alias("size"), F.min("doc_id").alias("first"))
    found = digits.join(groups.where("size > 1").drop("spread").hint("shuffle_hash"), ["shared", "ended"], "left")
    done = F.col("size").isNull() | F.col("ended")
    return found.select(
        "doc_id",
        F.when(F.col("size").isNull(), F.col("doc_id")).otherwise(F.col("first")).alias("keep_id"),
        F.coalesce("size", F.lit(1)).cast("long").alias("group_size"),
        F.when(done, F.sha2("text", 256)).alias("text_sha256"),
        F.when(~done, F.col("text")).alias("text"),
    )


def exact_copies(documents: DataFrame) -> DataFrame:
    """For every row of `documents` (doc_id, text), the document that stands for its text.

    Returns doc_id, keep_id (the smallest doc_id of the same text), group_size, kept and the text's SHA-256. Texts are
    the same if they are equal with each run of white space as one blank; null is the same as empty. A null doc_id
    stands for a text only if no other row has it. Rows that repeat a doc_id with its text count as that one
    document and stay together. Other columns are ignored.
    """
    rows = documents.select("doc_id", normalized_text(F.col("text")).cast("binary").alias("text"))
    width, done = FIRST_DIGIT, None
    while True:
        split = saved(_split(rows, width), "radix-groups")
        part = split.where(F.col("text").isNull()).drop("text")
        done = part if done is None else done.unionByName(part)
        rows = split.where(F.col("text").isNotNull()).select("doc_id", "text")
        if rows.isEmpty():
            return done.select(
                "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
            )
        width *= GROWTH


def exact_document_copies(spark: SparkSession, tables: str) -> DataFrame:
    """The exact copies among all documents."""
    return exact_copies(spark.read.parquet(f"{tables}/documents.parquet"))
