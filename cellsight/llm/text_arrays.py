"""Texts as numpy arrays: words, their hashes, and hashes of runs of them, without a Python step per word."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa

#: Characters handled at once; work arrays take about 60 bytes a character.
BLOCK_CHARS = 1 << 20

_BLANK = re.compile("[ \t-\r]")
_BASE = 0x9E3779B97F4A7C15
#: Added for each item of a run; no small multiple of a power of the base.
_PER_ITEM = 0xD1B54A32D192ED03
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit (the splitmix64 finaliser)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    both = []
    for base in (_BASE, _INVERSE):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run values[start:end]; equal runs have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    powers, inverses = _powers(1 << max(BLOCK_CHARS.bit_length(), len(values).bit_length()))
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64, copy=False) * powers[: len(values)], out=sums[1:])
    # The factor keeps a run that ends in zeros apart from shorter ones.
    return mix((sums[ends] - sums[starts]) * inverses[starts] + (ends - starts).astype(np.uint64) * np.uint64(_PER_ITEM))


def blocks(texts: Sequence[str], cut: Callable[[str, int], int], size: int = BLOCK_CHARS) -> Iterator[tuple[list[int], list[str]]]:
    """Deal texts into blocks of about `size` characters: the index of each piece's text, and the pieces.

    A text longer than a block is cut where `cut(text, at)` says, the first fit place from `at` on.
    """
    owners: list[int] = []
    pieces: list[str] = []
    held = 0
    for i, text in enumerate(texts):
        start = 0
        while start < len(text) or not start:
            end = len(text) if len(text) - start <= size else cut(text, start + size)
            owners.append(i)
            pieces.append(text[start:end])
            held += end - start
            start = max(end, 1)
            if held >= size:
                yield owners, pieces
                owners, pieces, held = [], [], 0
    if pieces:
        yield owners, pieces


def cut_at_blank(text: str, at: int) -> int:
    """The first white space from `at` on; the text's end if there is none."""
    found = _BLANK.search(text, at)
    return found.start() if found else len(text)


def codes_of(pieces: Sequence[str], separator: str = "\n") -> np.ndarray:
    """Code points of all pieces, each followed by the separator."""
    return np.frombuffer((separator.join(pieces) + separator).encode("utf-32-le", "surrogatepass"), np.uint32)


def word_blocks(texts: Sequence[str], fold_case: bool = False) -> Iterator[tuple[np.ndarray, ...]]:
    """The words (runs without ASCII white space) of all texts, block by block.

    Yields the code points of a block, where its words start and end, and the number of its words in each text.
    `fold_case` takes A-Z as a-z.
    """
    for owners, pieces in blocks(texts, cut_at_blank):
        codes = codes_of(pieces)
        if fold_case:
            codes = np.where((codes >= 65) & (codes <= 90), codes + np.uint32(32), codes)
        blank = (codes == 32) | ((codes >= 9) & (codes <= 13))
        edges = np.flatnonzero(np.diff(blank, prepend=True))
        starts = edges[::2]
        up_to = np.searchsorted(starts, np.cumsum([len(p) + 1 for p in pieces]))
        counts = np.zeros(len(texts), np.int64)
        np.add.at(counts, owners, np.diff(up_to, prepend=0))
        yield codes, starts, edges[1::2], counts


def word_hashes(texts: Sequence[str], fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and the number of words of each text."""
    hashes, counts = [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
    for codes, starts, ends, block_counts in word_blocks(texts, fold_case):
        hashes.append(range_hashes(codes, starts, ends))
        counts += block_counts
    return np.concatenate(hashes), counts


class WordValues:
    """A row of numbers for each word, worked out once for words that a Python process meets again and again."""

    def __init__(self, compute: Callable[[list[str]], np.ndarray], width: int, slots: int = 1 << 19) -> None:
        self._compute = compute
        self._hashes = np.zeros(slots, np.uint64)
        self._values = np.zeros((slots, width), np.float32)

    def blocks(self, texts: Sequence[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each block of the texts' words in lower case: their values, and the number of words in each text."""
        for codes, starts, ends, counts in word_blocks(texts, fold_case=True):
            hashes = range_hashes(codes, starts, ends)
            slots = (hashes >> np.uint64(40)).astype(np.int64) & (len(self._hashes) - 1)
            values = self._values[slots]
            new = np.flatnonzero(self._hashes[slots] != hashes)
            if len(new):
                _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
                one = new[one]
                text = codes.tobytes().decode("utf-32-le", "surrogatepass")
                found = self._compute([text[a:b] for a, b in zip(starts[one].tolist(), ends[one].tolist(), strict=True)])
                values[new] = found[which]
                self._hashes[slots[one]], self._values[slots[one]] = hashes[one], found
            yield values, counts


def texts_of(column: pa.Array | pa.ChunkedArray | pd.Series) -> list[str]:
    """The column's texts, nulls as empty ones."""
    values = column.tolist() if isinstance(column, pd.Series) else column.to_pylist()
    return [x if isinstance(x, str) else "" for x in values]


def few_rows(batches: Iterable[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The batches in smaller ones, for work whose arrays are many times as large as the texts."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def give_back_memory() -> None:
    """Return freed memory to the system. Python workers live on after a task, and several of them share an executor."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all runs start, start + 1, ..., start + length - 1, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))
