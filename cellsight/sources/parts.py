"""Datasets kept in parts, such as days or buckets of keys, whose parts are replaced whole.

Each part is a folder. New parts are written first and then take the place of
the old ones in one commit, so readers see either all of them or none, and
writing the same parts again changes nothing. A read opens one folder for
each part, however often parts have been replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cellsight.sources import commits, fs, leases


def _part_of(load: str) -> str:
    return load.rsplit("/", 1)[-1]


def replace_parts(spark: SparkSession, root: str, rows: DataFrame, part: str, base: commits.Version | None = None, **noted) -> None:
    """Replace the parts that occur in ``rows``, by its column ``part``; all others stay.

    Give ``base`` if the rows depend on what that version holds: then a commit
    made since raises :class:`CommitConflict`. ``noted`` are further changes
    of the version, such as the batches of streams.
    """
    load = commits.new_load()
    path = f"{root}/{commits.LOADS}/{load}"
    with leases.held(spark, root, load) as lease:
        fs.mark_own(path)
        rows.repartition(part).write.partitionBy(part).parquet(path)
        added = [f"{load}/{folder}" for folder in fs.list_dirs(spark, path) if folder.startswith(f"{part}=")]
        replaced = {_part_of(x) for x in added}
        while added or noted:
            start = base or commits.current(spark, root)
            lease.check()
            try:
                loads = [*(x for x in start.loads if _part_of(x) not in replaced), *added]
                commits.publish(spark, root, start, own=False, loads=loads, **noted)
                return
            except commits.CommitConflict:
                if base:
                    raise


def read_parts(spark: SparkSession, root: str, schema: T.StructType, parts: set[str] | None = None) -> DataFrame:
    """The latest rows of all parts, or of the folders named in ``parts``, with the columns of ``schema``."""
    loads = [x for x in commits.current(spark, root).loads if parts is None or _part_of(x) in parts]
    if not loads:
        return spark.createDataFrame([], schema)
    base = f"{root}/{commits.LOADS}"
    return spark.read.schema(schema).option("basePath", base).parquet(*(f"{base}/{x}" for x in loads)).select(*schema.names)
