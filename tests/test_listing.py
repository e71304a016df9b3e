"""Listing a store that has a folder for each cell."""

import tempfile

from cellsight.sources.store import read_store, write_store


def test_cell_folders_are_listed_in_few_tasks(spark):
    """A store of 40 cells is listed in four tasks for each core at most, not in one for each cell."""
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/store"
    write_store(spark.range(40).selectExpr("concat(id, '-1') AS cgi", "id AS lastTime", "'10000000000' AS phone"), path)
    key = "spark.sql.sources.parallelPartitionDiscovery.threshold"
    before, tracker = spark.conf.get(key), spark.sparkContext.statusTracker()
    spark.conf.set(key, "1")
    spark.sparkContext.setJobGroup("listing", "list the store")
    try:
        records = read_store(spark, path)
    finally:
        spark.conf.set(key, before)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [s for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    tasks = [tracker.getStageInfo(s).numTasks for s in stages]
    assert tasks and max(tasks) <= 4 * spark.sparkContext.defaultParallelism
    assert records.count() == 40
