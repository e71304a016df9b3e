"""Release the record store to people who may not learn any phone number.

Each phone is replaced by a keyed hash (HMAC-SHA-256). Whoever lacks the key can't find a phone by hashing all numbers;
whoever holds it can link one release with the next.
"""

from __future__ import annotations

import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.session import fresh_dir
from cellsight.sources.tables import read_table

#: Shorter keys could be found by trying them all.
LEAST_KEY_BYTES = 16


def pseudonym(phone: Column, key: bytes) -> Column:
    """A name for the phone that only the key's holder can compute; null for null.

    The key travels inside the function, so that it shows in no query plan or event log.
    """
    if len(key) < LEAST_KEY_BYTES:
        raise ValueError(f"the key needs {LEAST_KEY_BYTES} bytes at least")

    @F.pandas_udf("string")
    def named(phones: pd.Series) -> pd.Series:
        which, distinct = pd.factorize(phones)
        names = [hmac.digest(key, phone.encode(), "sha256").hex() for phone in distinct]
        return pd.Series([names[i] if i >= 0 else None for i in which], dtype=object)

    return named(phone)


def write_release(records: DataFrame, path: str, key: bytes) -> None:
    """Write records as a dataset of its own, partitioned by cell, with ``person`` in place of the phone.

    Rows are sorted by pseudonym: their order tells nothing about the phones or the files they came from.
    """
    released = records.select("cgi", "lastTime", pseudonym(F.col("phone"), key).alias("person"))
    ordered = released.hint("rebalance", "cgi").sortWithinPartitions("cgi", "person", "lastTime")
    ordered.write.partitionBy("cgi").parquet(path)


def read_release(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("cgi string, lastTime long, person string").parquet(path).select("cgi", "lastTime", "person")


def pseudonymised_store(spark: SparkSession, tables_dir: str, key: bytes | None = None) -> DataFrame:
    """Release the record table. Without a key, a new one is drawn and forgotten: no other release can be linked to it."""
    path = fresh_dir(spark, "release")
    write_release(read_table(spark, tables_dir, "sightings"), path, key or secrets.token_bytes(32))
    return read_release(spark, path)
