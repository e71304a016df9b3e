"""Versions of a record store: which folders hold its records.

Each version is a small file below ``_commits``, written whole under another
name and then renamed to the version's number, which fails if that number is
taken. So a version is complete or absent, and of two writers that start from
the same version only one succeeds. Folders that no version lists, such as
those of a writer that died, are never read.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import SparkSession

from cellsight.sources import fs

COMMITS = "_commits"
LOADS = "_loads"
LEDGERS = "_ledgers"
#: How the names of loads begin: those with a folder for each cell, those whose files hold many cells, and those of the
#: latter kind that a stream has added and not yet put into folders by cell.
BY_CELL, SHARED, STREAMED = "load=", "shared-", "streamed-"


class CommitConflict(RuntimeError):
    """Another writer has committed in the meantime."""


@dataclass(frozen=True)
class Version:
    """One version of a store.

    ``own`` tells whether records that lie in the store's folder itself count,
    ``loads`` are names of folders below ``_loads``, ``adopted`` are paths of
    record folders elsewhere, ``ledgers`` name the loads that list the raw
    files they hold, and ``streams`` has the last batch of each stream.
    """

    number: int = 0
    own: bool = True
    loads: list[str] = field(default_factory=list)
    adopted: list[str] = field(default_factory=list)
    ledgers: list[str] = field(default_factory=list)
    streams: dict[str, int] = field(default_factory=dict)


def numbers(spark: SparkSession, root: str) -> list[int]:
    """The numbers of all committed versions, oldest first."""
    return sorted(int(n) for n in fs.list_files(spark, f"{root}/{COMMITS}") if n.isdigit())


def numbered(spark: SparkSession, root: str, number: int) -> Version:
    return Version(**json.loads(fs.read_small_text(spark, f"{root}/{COMMITS}/{number:06d}")))


def current(spark: SparkSession, root: str) -> Version:
    """The latest version; number 0 before the first commit."""
    committed = numbers(spark, root)
    return numbered(spark, root, committed[-1]) if committed else Version()


def publish(spark: SparkSession, root: str, base: Version, **changes) -> Version:
    """Commit the version after ``base`` with these changes; :class:`CommitConflict` if there is one already."""
    version = replace(base, number=base.number + 1, **changes)
    written = f"{root}/{COMMITS}/.{uuid.uuid4().hex}"
    fs.write_small_text(spark, written, json.dumps(asdict(version)))
    if not fs.rename_new(spark, written, f"{root}/{COMMITS}/{version.number:06d}"):
        fs.delete_own(spark, written)
        raise CommitConflict(f"another writer committed version {version.number} of {root} first")
    return version


def new_load(kind: str = BY_CELL) -> str:
    return f"{kind}{uuid.uuid4().hex}"
