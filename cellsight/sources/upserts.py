"""Tables of one row per key that a stream keeps current.

A batch adds its changed rows in a folder of their own, so it takes time for
what it changes, not for what the table holds. Folders that have grown alike
are merged on the way: there are few of them however many batches came, and a
row is written again only as often as the table doubles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from cellsight.sources import commits, fs, leases

#: Aggregates that give a key's latest row from all its rows, in any order and also from rows merged before.
Latest = Callable[[], list[Column]]


def _to_merge(sizes: list[int]) -> int:
    """How many of the newest folders the next batch is merged with: those not larger than all newer ones together."""
    newer, merged = 0, 0
    for i, size in enumerate(reversed(sizes)):
        if i and size > newer:
            break
        newer, merged = newer + size, i + 1
    return merged if merged > 1 else 0


def _rows(spark: SparkSession, root: str, loads: list[str], schema: T.StructType) -> DataFrame:
    if not loads:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*(f"{root}/{commits.LOADS}/{x}" for x in loads))


def upsert_stream_batch(
    spark: SparkSession, root: str, rows: DataFrame, keys: Sequence[str], latest: Latest, stream: str, batch_id: int
) -> None:
    """Put a stream's changed rows, one per key, into a table; a batch that is replayed changes nothing."""
    base = commits.current(spark, root)
    if base.streams.get(stream, -1) >= batch_id:
        return
    kept = len(base.loads) - _to_merge([fs.total_bytes(spark, f"{root}/{commits.LOADS}/{x}") for x in base.loads])
    if old := base.loads[kept:]:
        rows = _rows(spark, root, old, rows.schema).unionByName(rows).groupBy(*keys).agg(*latest())
    load = commits.new_load(commits.SHARED)
    path = f"{root}/{commits.LOADS}/{load}"
    with leases.held(spark, root, load) as lease:
        fs.mark_own(path)
        rows.write.parquet(path)
        lease.check()
        streams = base.streams | {stream: batch_id}
        commits.publish(spark, root, base, own=False, loads=[*base.loads[:kept], load], streams=streams)


def read_upserted(spark: SparkSession, root: str, schema: T.StructType, keys: Sequence[str], latest: Latest) -> DataFrame:
    """The latest row of each key."""
    rows = _rows(spark, root, commits.current(spark, root).loads, schema)
    return rows.groupBy(*keys).agg(*latest()).select(*schema.names)
