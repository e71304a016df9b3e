"""What a record store keeps: its history, clean-up of replaced versions, and erasure of phones.

A version that was replaced keeps its files until they are cleaned up. Only
folders that this process wrote itself are ever deleted. Those of other
processes are reported instead, for whoever owns the storage to delete.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.plans import versioned
from cellsight.sources import commits, fs, leases
from cellsight.sources.store import read_store

#: One small file for each version whose files were given up, with the number of its records.
RETIRED = "_retired"


@dataclass
class Removal:
    """Folders that were deleted, and those that should be but were written by other processes."""

    deleted: list[str] = field(default_factory=list)
    left: list[str] = field(default_factory=list)


def _remove(spark: SparkSession, paths: Sequence[str]) -> Removal:
    removal = Removal()
    for path in paths:
        (removal.deleted if fs.delete_if_own(spark, path) else removal.left).append(path)
    return removal


def _retire(spark: SparkSession, root: str, version: commits.Version) -> None:
    """Note how many records a version had, before it can't be read any more."""
    records = read_store(spark, root, version).count()
    fs.write_small_text(spark, f"{root}/{RETIRED}/{version.number:06d}", str(records))


def history(spark: SparkSession, root: str) -> DataFrame:
    """Each committed version: its number, how many records it had, and whether it can still be read."""
    retired = set(fs.list_files(spark, f"{root}/{RETIRED}"))
    rows = []
    for number in commits.numbers(spark, root):
        name = f"{number:06d}"
        if name in retired:
            rows.append((number, int(fs.read_small_text(spark, f"{root}/{RETIRED}/{name}")), False))
        else:
            rows.append((number, read_store(spark, root, commits.numbered(spark, root, number)).count(), True))
    return spark.createDataFrame(rows, "version int, records long, readable boolean")


def clean_up(spark: SparkSession, root: str, keep: int = 2) -> Removal:
    """Delete what neither the newest ``keep`` versions nor a write under way need.

    That is the files of older versions, which can't be read afterwards, and
    those of writes that failed or died. Folders are listed before leases and
    leases before versions: a write that ends in between is then seen as
    under way or as committed.
    """
    if keep < 1:
        raise ValueError("the latest version can't be cleaned up")
    written = [f"{kind}/{name}" for kind in (commits.LOADS, commits.LEDGERS) for name in fs.list_dirs(spark, f"{root}/{kind}")]
    under_way = leases.being_written(spark, root)
    numbers = commits.numbers(spark, root)
    retired = set(fs.list_files(spark, f"{root}/{RETIRED}"))
    needed: set[str] = set()
    for number in numbers[-keep:]:
        version = commits.numbered(spark, root, number)
        needed.update(f"{commits.LOADS}/{x}" for x in version.loads)
        needed.update(f"{commits.LEDGERS}/{x}" for x in version.ledgers)
    for number in numbers[:-keep]:
        version = commits.numbered(spark, root, number)
        if f"{number:06d}" not in retired and not needed.issuperset(f"{commits.LOADS}/{x}" for x in version.loads):
            _retire(spark, root, version)
    return _remove(spark, [f"{root}/{x}" for x in written if x not in needed and x.rsplit("/", 1)[-1] not in under_way])


def _trimmed_phone() -> Column:
    return F.regexp_replace("phone", r"^[ \t]+|[ \t]+$", "")


def erase_phones(spark: SparkSession, root: str, phones: Sequence[str]) -> Removal:
    """Erase all records of these phones from the store, in every version of it.

    Phones are compared without blanks and tabs at either end. The folders
    that hold such records are found first. Those of the latest version are
    written anew without them, in one commit, while all others stay as they
    are. Then the old folders are deleted, so earlier versions that had them
    can't be read any more. Nothing happens if the store holds no such record.

    ``left`` of the result has the folders in which erased records remain:
    those that other processes wrote, and those of writes under way.
    """
    if not phones:
        return Removal()
    erased = F.coalesce(_trimmed_phone().isin([p.strip(" \t") for p in phones]), F.lit(False))

    def holds(version: commits.Version) -> bool:
        return not read_store(spark, root, version).where(erased).isEmpty()

    base = commits.current(spark, root)
    loads = fs.list_dirs(spark, f"{root}/{commits.LOADS}")
    elsewhere = commits.Version(own=base.own, adopted=base.adopted)
    hit = [load for load in loads if holds(commits.Version(own=False, loads=[load]))]
    hit_elsewhere = holds(elsewhere)
    rewritten = [load for load in base.loads if load in hit]
    if rewritten or hit_elsewhere:
        old = commits.Version(own=base.own and hit_elsewhere, adopted=base.adopted if hit_elsewhere else [], loads=rewritten)
        versioned.commit_exchange(spark, root, base, old, read_store(spark, root, old).where(~erased))
    kept_by = {n: commits.numbered(spark, root, n) for n in commits.numbers(spark, root)}
    retired = set(fs.list_files(spark, f"{root}/{RETIRED}"))
    under_way = leases.being_written(spark, root)
    for number, version in kept_by.items():
        if f"{number:06d}" not in retired and set(hit) & set(version.loads):
            _retire(spark, root, version)
    removal = _remove(spark, [f"{root}/{commits.LOADS}/{load}" for load in hit if load not in under_way])
    removal.left += [f"{root}/{commits.LOADS}/{load}" for load in hit if load in under_way]
    if hit_elsewhere:
        removal.left += [*[root] * base.own, *base.adopted]
    return removal
