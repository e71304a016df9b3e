"""Small Hadoop file-system helpers (work on any Hadoop-supported store)."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import batched

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


#: Folders that this process has begun to write.
_OWN: set[str] = set()


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a data file or holds a visible (non-underscore) file or folder.

    Only the top level is listed, so the check stays cheap for a store with
    many cell folders (a written partition folder always holds a file).
    """
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return False
    status = fs.getFileStatus(jpath)
    if status.isFile():
        return True
    for child in fs.listStatus(jpath):
        name = child.getPath().getName()
        if not name.startswith("_") and not name.startswith("."):
            return True
    return False


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the plain files directly in ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_and_path(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile())


def total_bytes(spark: SparkSession, path: str) -> int:
    """Size of all files below ``path``."""
    fs, jpath = _fs_and_path(spark, path)
    return fs.getContentSummary(jpath).getLength()


def rename_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename a file unless the new name is taken (False then). Other errors are raised."""
    jvm = spark.sparkContext._jvm
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        jvm.java.net.URI(_fs_and_path(spark, dst)[0].getUri().toString()), spark.sparkContext._jsc.hadoopConfiguration()
    )
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        context.rename(jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst), options)
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def write_small_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_lines(spark: SparkSession, path: str, lines: Iterable[str]) -> None:
    """Write lines to a new file as they come, without holding them all."""
    fs, jpath = _fs_and_path(spark, path)
    out = fs.create(jpath, False)
    try:
        for block in batched(lines, 10_000):
            out.write(bytearray("".join(f"{line}\n" for line in block).encode("utf-8")))
    finally:
        out.close()


def read_small_text(spark: SparkSession, path: str) -> str:
    fs, jpath = _fs_and_path(spark, path)
    stream = fs.open(jpath)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself in the same run."""
    fs, jpath = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def mark_own(path: str) -> None:
    """Remember that this process makes the folder ``path``, which must be new."""
    _OWN.add(path)


def delete_if_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process made it; False if it didn't, so that the folder stays."""
    if path not in _OWN:
        return False
    delete_own(spark, path)
    _OWN.discard(path)
    return True
