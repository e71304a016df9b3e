"""Pack documents into training sequences together with lexically similar ones.

Documents are first dealt into shards of similar ones, so that related documents meet wherever they were stored. Each
shard gets an inverted index with BM25 weights. A seed document starts a sequence; the index returns its best
neighbours that are still unused, and they fill the sequence one after another. The last one is cut where the sequence
ends and its rest starts the next. Document frequencies of words and the mean length come from all documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellsight.llm.bpe import encoder
from cellsight.llm.shards import in_shards
from cellsight.llm.text_arrays import give_back_memory, ragged, texts_of, word_hashes
from cellsight.llm.vocabularies import vocabulary_file

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 1
#: The text of a shard, about 4 million tokens or more.
SHARD_BYTES = 16_000_000
#: What a task holds at once. Only a shard with a row that is repeated very often, or with hardly any known words, has more.
HELD_TOKENS = 16_000_000
#: Words that at least one in so many documents of a shard has are kept as a full matrix.
_COMMON = 8
#: The index is made smaller when a lesser part of its documents is unused.
_STILL_UNUSED = 0.8
#: Texts whose words are held one by one at a time.
_TEXTS_AT_ONCE = 256
#: Stands for all words together among the document frequencies.
_ALL_WORDS = 0
_K1, _B = 1.2, 0.75
_PIECES = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"
_PIECE_SCHEMA = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in _PIECES.split(", ")])


def _document_words(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all distinct words; for each text and word in it: text, place of the word, occurrences; words a text."""
    owners, words, times = ([np.zeros(0, kind)] for kind in (np.int32, np.int64, np.float32))
    counts = [np.zeros(0, np.int64)]
    for start in range(0, len(texts), _TEXTS_AT_ONCE):
        hashes, n_words = word_hashes(texts[start : start + _TEXTS_AT_ONCE], fold_case=True)
        which, distinct = pd.factorize(hashes.view(np.int64))
        pair, pairs = pd.factorize(np.repeat(np.arange(len(n_words)), n_words) * max(1, len(distinct)) + which)
        owners.append((pairs // max(1, len(distinct)) + start).astype(np.int32))
        words.append(distinct[pairs % max(1, len(distinct))])
        times.append(np.bincount(pair, minlength=len(pairs)).astype(np.float32))
        counts.append(n_words)
    word, distinct = pd.factorize(np.concatenate(words))
    return distinct, np.concatenate(owners), word.astype(np.int32), np.concatenate(times), np.concatenate(counts)


def _word_frequencies(dealt: DataFrame) -> DataFrame:
    """For the words of each shard, the number of all documents that have them; words of a single document are left out."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shards, texts = batch.column("shard").to_numpy(), np.array(texts_of(batch.column("text")), object)
            for shard in np.unique(shards):
                distinct, _, word, _, words = _document_words(texts[shards == shard].tolist())
                found = np.append(distinct, _ALL_WORDS), np.append(np.bincount(word, minlength=len(distinct)), words.sum())
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found[0]), shard, np.int32)), *map(pa.array, found)], ["shard", "word", "n"])

    counted = dealt.mapInArrow(count, "shard int, word long, n long")
    return counted.select("shard", "word", F.sum("n").over(Window.partitionBy("word")).alias("n")).where("n > 1")


class _Shard:
    """An inverted index of some documents that returns unused neighbours."""

    def __init__(self, texts: list[str], frequencies: dict[str, np.ndarray], documents: int) -> None:
        distinct, owner, word, times, words = _document_words(texts)
        known, first = np.unique(frequencies["word"], return_index=True)
        having = np.ones(len(distinct))
        at = np.minimum(np.searchsorted(known, distinct), max(0, len(known) - 1))
        if len(known):
            having = np.where(known[at] == distinct, frequencies["n"][first][at], 1)
        total = frequencies["n"][frequencies["word"] == _ALL_WORDS]
        size = (_K1 * (1 - _B + _B * words / max(1, total[0] / documents if len(total) else 1))).astype(np.float32)
        rarity = np.log1p((documents - having + 0.5) / (having + 0.5)).astype(np.float32)
        weight = rarity[word] * times * np.float32(_K1 + 1) / (times + size[owner])
        here = np.bincount(word, minlength=len(distinct))
        common = here * _COMMON > len(texts)
        self._row = np.where(common, np.cumsum(common) - 1, -1)
        full = common[word]
        self._full = np.zeros((int(common.sum()), len(texts)), np.float32)
        self._full[self._row[word[full]], owner[full]] = weight[full]
        shared = here[word] > 1
        self._words, self._first = word[shared], np.searchsorted(owner[shared], np.arange(len(texts) + 1))
        rare = shared & ~full
        owner, word, weight = owner[rare], word[rare], weight[rare]
        order = np.argsort(word, kind="stable")
        self._posted, self._weights = owner[order], weight[order]
        self._bounds = np.searchsorted(word[order], np.arange(len(distinct) + 1))
        self.unused = np.ones(len(texts), bool)
        self._indexed = np.arange(len(texts))

    def _drop_used(self) -> None:
        """Take used documents out of the index, whose places count the remaining ones from then on."""
        left = self.unused[self._indexed]
        posted = left[self._posted]
        self._bounds = np.append(0, np.cumsum(posted))[self._bounds]
        self._posted, self._weights = (np.cumsum(left) - 1)[self._posted[posted]], self._weights[posted]
        self._full, self._indexed = self._full[:, left], self._indexed[left]

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share words with the seed, the best first."""
        if np.count_nonzero(self.unused) < _STILL_UNUSED * len(self._indexed):
            self._drop_used()
        if not len(self._indexed):
            return
        words = self._words[self._first[seed] : self._first[seed + 1]]
        rows = self._row[words]
        words = words[rows < 0]
        found = ragged(self._bounds[words], self._bounds[words + 1] - self._bounds[words])
        scores = np.bincount(self._posted[found], self._weights[found], len(self._indexed))
        scores = (scores + self._full[rows[rows >= 0]].sum(axis=0)) * self.unused[self._indexed]
        indexed = self._indexed
        while scores[best := int(scores.argmax())] > 0:
            scores[best] = 0
            yield int(indexed[best])


@dataclass
class _Sequences:
    """Fills one sequence after another and notes the pieces that lie in them."""

    next_id: int
    pieces: list[tuple[int, int, int, int, int]] = field(default_factory=list)
    filled: int = 0

    def add(self, document: int, tokens: int) -> None:
        """Lay down a document: pieces of (document, start, length, sequence, offset)."""
        start = 0
        while start < tokens:
            length = min(tokens - start, SEQUENCE_TOKENS - self.filled)
            self.pieces.append((document, start, length, self.next_id, self.filled))
            start += length
            self.filled += length
            if self.filled == SEQUENCE_TOKENS:
                self.next_id, self.filled = self.next_id + 1, 0

    def close(self) -> None:
        """Cut an unfinished sequence into ones whose lengths are powers of two, which need no padding."""
        last = [p for p in self.pieces if self.filled and p[3] == self.next_id]
        del self.pieces[len(self.pieces) - len(last) :]
        left, room, offset = self.filled, 0, 0
        for document, start, length, _, _ in last:
            while length:
                if not room:
                    room, offset = 1 << (left.bit_length() - 1), 0
                part = min(length, room)
                self.pieces.append((document, start, part, self.next_id, offset))
                start, length, left, room, offset = start + part, length - part, left - part, room - part, offset + part
                self.next_id += not room
        self.filled = 0


def _pack(texts: list[str], ids: list[np.ndarray], shard: _Shard, sequences: _Sequences) -> None:
    """Lay down all documents of a shard, each next to unused neighbours of the one that begins its sequence."""

    def fill(seed: int) -> int | None:
        """Add neighbours until the sequence is full; returns the one that was cut there."""
        for near in shard.neighbours(seed):
            room = SEQUENCE_TOKENS - sequences.filled
            shard.unused[near] = False
            sequences.add(near, len(ids[near]))
            if len(ids[near]) >= room:
                return near
        return None

    for first in range(len(texts)):
        if shard.unused[first]:
            shard.unused[first] = False
            sequences.add(first, len(ids[first]))
            seed: int | None = first
            while seed is not None and sequences.filled:
                seed = fill(seed)


def packed(documents: DataFrame, vocabulary: str, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Pack the tokens of all documents (doc_id, text), each followed by an end token, into sequences of 2048.

    Returns a row for each piece: doc_id, start (tokens of the document before it), length, doc_tokens, sequence_id,
    offset (its place in the sequence) and ids (little-endian unsigned 32-bit). Null and empty texts are a single end
    token; rows with a null or repeated doc_id are packed each. Sequences are full but for the last ones of a shard,
    whose lengths are powers of two. Other columns are ignored.
    """
    total = documents.count()
    dealt = in_shards(documents, shard_bytes)

    def pack(key: tuple[pa.Scalar, ...], rows: pa.Table, frequencies: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        known = {c: frequencies[c].to_numpy() for c in ("word", "n")}
        codec, sequences = encoder(vocabulary), _Sequences(key[0].as_py() << 32)
        done = [_PIECE_SCHEMA.empty_table()]
        names: list[int | None] = []
        texts: list[str] = []
        ids: list[np.ndarray] = []
        waiting = 0

        def pieces_of() -> pa.Table:
            _pack(texts, ids, _Shard(texts, known, total), sequences)
            sequences.close()
            pieces = sequences.pieces
            columns = [[names[p[0]] for p in pieces], [p[1] for p in pieces], [p[2] for p in pieces], [len(ids[p[0]]) for p in pieces]]
            columns += [[p[3] for p in pieces], [p[4] for p in pieces]]
            cut = [ids[p[0]][p[1] : p[1] + p[2]].astype("<u4").tobytes() for p in pieces]
            return pa.Table.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(cut, pa.binary())], schema=_PIECE_SCHEMA)

        for batch in rows.to_batches(max_chunksize=1000):
            own = texts_of(batch.column("text"))
            for name, text, tokens in zip(batch.column("doc_id").to_pylist(), own, codec.encode(own), strict=True):
                names.append(name)
                texts.append(text)
                ids.append(np.append(tokens, END_OF_TEXT).astype(np.int32))
                waiting += len(ids[-1])
                if waiting >= HELD_TOKENS:
                    done.append(pieces_of())
                    names, texts, ids, waiting = [], [], [], 0
                    sequences.pieces = []
        if texts:
            done.append(pieces_of())
        del names, texts, ids
        give_back_memory()
        return pa.concat_tables(done)

    return dealt.groupBy("shard").cogroup(_word_frequencies(dealt).groupBy("shard")).applyInArrow(pack, _PIECES)


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in packed sequences, with a CRC-32 of each piece's ids."""
    pieces = packed(spark.read.parquet(f"{tables}/documents.parquet"), vocabulary_file("word_bpe_49k.json"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
