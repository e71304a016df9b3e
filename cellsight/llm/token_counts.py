"""Token counts of whole texts.

Words are merged as ragged arrays: in every round each word applies its lowest-ranked pair, all words at the same
time, and the symbols that survive are counted. See `bpe.BytePairEncoder.merge`.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.bpe import encoder
from cellsight.llm.text_arrays import texts_of
from cellsight.llm.vocabularies import vocabulary_file

TOKEN_LIMIT = 1024


def token_count(text: Column, vocabulary: str) -> Column:
    """The number of tokens of each text by this vocabulary file; 0 for null and empty texts."""

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series(encoder(vocabulary).count(texts_of(texts)))

    return count(text)


def document_token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has over 1024 tokens. Repeated rows are counted each."""
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    counted = documents.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), vocabulary_file("byte_bpe_50k.json")).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
