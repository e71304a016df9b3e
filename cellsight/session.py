"""Session helpers: building a session and finding shared work folders."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def build_session(master: str | None = None, app_name: str = "cellsight", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution stays on: it coalesces small shuffle partitions, splits
    skewed ones (a toll-plaza cell or a test handset can hold a large share of
    all rows) and turns sort-merge joins into broadcast joins only when the
    measured side is small.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def _few_for_each_core(spark: SparkSession, key: str) -> Iterator[None]:
    """A setting that counts tasks is at most four times the number of cores meanwhile."""
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def few_listing_tasks(spark: SparkSession) -> AbstractContextManager[None]:
    """Many files or folders are listed in a few tasks for each core meanwhile.

    Spark otherwise starts a task for each of them, up to 10,000, which takes
    far longer than the listing itself.
    """
    return _few_for_each_core(spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism")


def few_shuffle_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Shuffles have a few partitions for each core meanwhile.

    This is for streams: each partition of their state saves files of its own
    with every batch, however little has changed.
    """
    return _few_for_each_core(spark, "spark.sql.shuffle.partitions")


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write intermediate tables or streaming checkpoints put them
    here, so that they survive the loss of an executor. The setting is read
    from the session; callers on a cluster set it once for the application.
    """
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder on a shared file system"
        )
    return found.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the shared folder."""
    return f"{shared_dir(spark)}/cellsight/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write below the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))
