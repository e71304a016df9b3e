"""Encode every document and decode it again, with digests of both sides."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.bpe import encoder
from cellsight.llm.text_arrays import texts_of
from cellsight.llm.vocabularies import vocabulary_file


def round_trip(text: Column, vocabulary: str) -> Column:
    """A struct of each text's token ids (as `bpe.encode` stores them) and the text that they decode to."""

    @F.pandas_udf("ids binary, decoded string")
    def both(texts: pd.Series) -> pd.DataFrame:
        codec = encoder(vocabulary)
        ids = codec.encode(texts_of(texts))
        return pd.DataFrame({"ids": [x.astype("<u4").tobytes() for x in ids], "decoded": [codec.decode(x) for x in ids]})

    return both(text)


def document_encodings(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens of every document, and SHA-256 digests of its ids and of the text that they decode to.

    A null text counts as an empty one; repeated rows give repeated results.
    """
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    encoded = documents.select("doc_id", round_trip(F.col("text"), vocabulary_file("byte_bpe_50k.json")).alias("of"))
    return encoded.select(
        "doc_id",
        (F.octet_length("of.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("of.ids", 256).alias("ids_sha256"),
        F.sha2(F.col("of.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
