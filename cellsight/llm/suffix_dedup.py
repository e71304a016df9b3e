"""Byte strings that occur more than once, found by ranking positions by ever longer strings.

Positions are ranked by a short string first. One whose string is unique leaves: nothing longer there can repeat. The
others are ranked again by pairs of their rank and the string around them at a greater length, until they are unique
or past the threshold of 200 bytes.

Not every byte is ranked on its own. Each string of 200 bytes is represented by its anchor, the place of the least hash
in it, which is the same wherever the string occurs. Successive strings with the same anchor form a stretch. A
stretch has two strings: the core, which all its members share, and the hull, which holds them all. If the core is unique, no
member repeats; if the hull repeats, all do. Otherwise the stretch is cut into shorter ones with longer cores, at last into
single strings of 200 bytes, where both are the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellsight.llm.tables import bucketed, grouped_for_join, saved
from cellsight.llm.text_arrays import ragged, range_hashes

REPEAT_BYTES = 200
#: Offsets of a 200-byte string from its anchor that a stretch spans, round by round; cores grow from 41 to 185 to 200 bytes.
STRETCHES = (160, 16, 1)
ANCHOR_BYTES = REPEAT_BYTES - STRETCHES[0] + 1
#: Bytes of text worked on at once; a longer text is taken whole.
BLOCK_BYTES = 1 << 20

_STRETCH = "row long, anchor long, low long, high long, core long, hull long"
_FIELDS = ["anchor", "low", "high"]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Runs of rows with the bytes of their texts and where each text starts; the last start is the end."""
    sizes = pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False).astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_BYTES)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(batch)], strict=True):
        if last > first:
            part = batch.slice(first, last - first)
            data = np.frombuffer(b"".join(part["text"].cast(pa.binary()).to_pylist()), np.uint8)
            yield part, data, np.append(0, np.cumsum(sizes[first:last]))


def _least_ahead(values: np.ndarray, width: int) -> np.ndarray:
    """The least of the `width` values from each place on."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def _anchored(data: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors of all 200-byte strings, and the least and greatest distance that the strings of each start before it."""
    starts = ragged(begins[:-1], np.maximum(np.diff(begins) - REPEAT_BYTES + 1, 0))
    if not len(starts):
        return starts, starts, starts
    grams = np.arange(len(data) - ANCHOR_BYTES + 1)
    hashes = range_hashes(data, grams, grams + ANCHOR_BYTES) >> np.uint64(32) << np.uint64(32)
    anchors = (_least_ahead(hashes | grams.astype(np.uint64), STRETCHES[0])[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchors, prepend=-1))
    last = np.append(first[1:], len(anchors)) - 1
    return anchors[first], anchors[first] - starts[last], anchors[first] - starts[first]


def _stretches(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Stretches of up to `width` offsets, with hashes of cores and hulls, in (row, text) or within the given `parts` of it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, begins in _blocks(batch):
                if "parts" in part.schema.names:
                    parts = part["parts"].flatten()
                    shift = np.repeat(begins[:-1], pc.list_value_length(part["parts"]).to_numpy())
                    anchor, low, high = (parts.field(f).to_numpy() for f in _FIELDS)
                    anchor = anchor + shift
                else:
                    anchor, low, high = _anchored(data, begins)
                pieces = high // width - low // width + 1
                least = ragged(low // width, pieces) * width
                anchor, low, high = (np.repeat(x, pieces) for x in (anchor, low, high))
                low, high = np.maximum(low, least), np.minimum(high, least + width - 1)
                core = range_hashes(data, anchor - least, anchor - least - width + 1 + REPEAT_BYTES)
                hull = core if width == 1 else range_hashes(data, anchor - high, anchor - low + REPEAT_BYTES)
                text = np.searchsorted(begins, anchor, side="right") - 1
                columns = [part["row"].take(pa.array(text)), *(pa.array(x) for x in (anchor - begins[text], low, high, core.view(np.int64), hull.view(np.int64)))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", *_FIELDS, "core", "hull"])

    return find


def _ranked(stretches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Of stretches whose core isn't unique: those that repeat as a whole, and one of each kind that has to be cut."""
    cores = grouped_for_join(stretches, "core").agg(F.count(F.lit(1)).alias("n"), F.min("hull").alias("least"), F.max("hull").alias("most"))
    shared = cores.where("n > 1").select("core", (F.col("least") != F.col("most")).alias("mixed"))
    alive = saved(stretches.join(shared, "core"), "repeated-cores")
    mixed = alive.where("mixed")
    kinds = saved(grouped_for_join(mixed, "core", "hull").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("row", *_FIELDS)).alias("one")), "kinds")
    repeated = mixed.join(kinds.where("n > 1").select("core", "hull"), ["core", "hull"], "left_semi")
    whole = alive.where("NOT mixed").select("row", *_FIELDS).unionByName(repeated.select("row", *_FIELDS))
    return whole, kinds.select("one.*")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the bytes from `begin` to `end` of each of their `repeats`."""
    for batch in batches:
        rows = []
        for text, repeats in zip(batch["text"].cast(pa.binary()), batch["repeats"], strict=True):
            data = np.frombuffer(text.as_py(), np.uint8)
            edges = np.zeros(len(data) + 1, np.int64)
            if repeats.is_valid:
                np.add.at(edges, repeats.values.field("begin").to_numpy(), 1)
                np.add.at(edges, repeats.values.field("end").to_numpy(), -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept = data[~gone].tobytes()
            rows.append((len(data), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), kept, hashlib.sha256(kept).hexdigest()))
        columns = list(zip(*rows, strict=True)) or [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()]
        arrays = [batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
        yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeated_strings(documents: DataFrame) -> DataFrame:
    """The texts of `documents` (doc_id, text) without any string of 200 bytes that occurs more than once.

    Texts are taken as UTF-8 bytes. Each byte goes that lies in a 200-byte string which also starts anywhere else, in the
    same text or another; no copy stays. Strings are judged on the input and don't reach from one text into the next.

    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes), kept (the bytes that stay, which may end inside
    a character) and kept_sha256. A null text is empty. Each row is a document of its own, whether or not its doc_id is
    null or repeats. Other columns are ignored. An empty table gives no rows.
    """
    numbered = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    texts = bucketed(numbered, "row", "numbered-texts")
    parts = texts.select("row", "text").where(F.octet_length("text") >= REPEAT_BYTES)
    repeats = []
    for width in STRETCHES:
        whole, kinds = _ranked(saved(parts.mapInArrow(_stretches(width), _STRETCH), "stretches"))
        repeats.append(whole)
        if width > 1:
            open_parts = kinds.groupBy("row").agg(F.collect_list(F.struct(*_FIELDS)).alias("parts"))
            parts = texts.select("row", "text").join(open_parts.hint("shuffle_hash"), "row")
    ranges = reduce(DataFrame.unionByName, repeats).select(
        "row", F.struct((F.col("anchor") - F.col("high")).alias("begin"), (F.col("anchor") - F.col("low") + REPEAT_BYTES).alias("end")).alias("range")
    )
    found = texts.join(ranges.groupBy("row").agg(F.collect_list("range").alias("repeats")).hint("shuffle_hash"), "row", "left")
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    return found.select("doc_id", "text", "repeats").mapInArrow(_cut, schema)


def documents_without_repeated_strings(spark: SparkSession, tables: str) -> DataFrame:
    """For every document, how many bytes lie in repeated strings, and a digest of those that stay."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return without_repeated_strings(documents).drop("kept")
