"""Byte-pair encoding and decoding with a given vocabulary file, in merge rounds over numpy arrays.

The symbols of many different words lie in one flat array. Each round finds the lowest-ranked pair of every
word, by binary search over the sorted pair keys of the vocabulary, and merges it in all words at once. Words
that a task has met before come from a cache, so its work follows the number of new words.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import Split

from cellsight.llm.text_arrays import blocks, codes_of, ragged, range_hashes, texts_of

_OTHER, _LETTER, _NUMBER, _SPACE, _END, _UNKNOWN = range(6)
_SPACES = [9, 10, 11, 12, 13, 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
_NONE = np.iinfo(np.int32).max
#: Below this code point, composing and lower-casing work on single characters.
_SIMPLE = 0x300
_CACHE_SLOTS = 1 << 20
_CACHE_IDS = 1 << 23


@lru_cache(maxsize=1)
def _known_kinds() -> np.ndarray:
    """The kind of every code point that this process has met."""
    kinds = np.full(0x110000, _UNKNOWN, np.uint8)
    kinds[0xD800:0xE000] = _OTHER
    kinds[_SPACES] = _SPACE
    return kinds


def _kinds_of(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter, a number, white space or other, as the tokenizers library has it."""
    known = _known_kinds()
    kinds = known[codes]
    if (kinds == _UNKNOWN).any():
        new = np.unique(codes[kinds == _UNKNOWN])
        known[new] = _OTHER
        for kind, pattern in ((_LETTER, r"\p{L}"), (_NUMBER, r"\p{N}")):
            found = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str("".join(map(chr, new.tolist())))
            known[[ord(char) for char, _ in found]] = kind
        kinds = known[codes]
    return kinds


def _byte_chars() -> list[str]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(others)) for b in range(256)]


def _split_words(codes: np.ndarray, kinds: np.ndarray, join_space: bool) -> np.ndarray:
    """Starts of words: runs of letters, of numbers or of other signs, and the English endings after an apostrophe.

    With `join_space`, a blank goes with the word after it, and further white space is a word of its own. Else
    white space stands alone and so does each number.
    """
    before, after = np.append(_END, kinds[:-1]).astype(np.uint8), np.append(kinds[1:], _END).astype(np.uint8)
    space = kinds == _SPACE
    starts = kinds != before
    if join_space:
        blank_before = np.append(False, (codes[:-1] == 32) & space[:-1])
        starts &= space | ~blank_before
        starts |= space & (after != _SPACE) & (after != _END)
    else:
        starts |= kinds == _NUMBER
    starts |= kinds == _END
    quotes = np.flatnonzero((codes == 39) & starts & (kinds == _OTHER))
    if len(quotes):
        padded = np.append(codes, [0, 0])
        one, two = padded[quotes + 1], padded[quotes + 2]
        ending = np.where(np.isin(one, [ord(c) for c in "stmd"]), 2, 0)
        for pair in ("re", "ve", "ll"):
            ending[(one == ord(pair[0])) & (two == ord(pair[1]))] = 3
        quotes, ending = quotes[ending > 0], ending[ending > 0]
        starts[quotes + 1] = False
        starts[quotes + ending] = True
    return np.flatnonzero(starts)


def _cut(text: str, at: int) -> int:
    """The first place from `at` on where every text splits: a single blank between two words."""
    found = re.compile(r"(?<=\S) (?=\S)").search(text, at)
    return found.start() if found else len(text)


class BytePairEncoder:
    """Encodes and decodes as the vocabulary file (tokenizers JSON, byte-level BPE) says.

    Special tokens that stand in a text get their own id, as in the tokenizers library by default.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, chars = spec["model"], _byte_chars()
        self.vocab: dict[str, int] = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._join_space = not suffix
        self._normalizer = Tokenizer.from_file(path).normalizer
        self._first = np.array([self.vocab[c] for c in chars], np.int32)
        self._last = np.array([self.vocab[c + suffix] for c in chars], np.int32)
        self.size = max([*self.vocab.values(), *(t["id"] for t in spec["added_tokens"])]) + 1
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([self.vocab[a] * self.size + self.vocab[b] for a, b in merges], np.int64)
        self._merged = np.array([self.vocab[a + b] for a, b in merges], np.int32)
        self._rank_of_key = np.argsort(keys, kind="stable").astype(np.int32)
        self._keys = keys[self._rank_of_key]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(map(re.escape, self._special)) + ")") if self._special else None
        byte_of = {c: b for b, c in enumerate(chars)}
        pieces = [b""] * self.size
        for token, i in self.vocab.items():
            if token not in self._special:
                ends = bool(suffix) and token.endswith(suffix)
                pieces[i] = bytes(byte_of[c] for c in (token[: -len(suffix)] if ends else token)) + b" " * ends
        for token, i in self._special.items():
            pieces[i] = token.encode()
        self._piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self._piece_lengths = np.array([len(p) for p in pieces], np.int64)
        self._piece_starts = np.cumsum(self._piece_lengths) - self._piece_lengths
        self._cached = np.zeros(_CACHE_SLOTS, np.uint64)
        self._cached_start = np.zeros(_CACHE_SLOTS, np.int64)
        self._cached_length = np.zeros(_CACHE_SLOTS, np.int64)
        self._pool = np.zeros(_CACHE_IDS, np.int32)
        self._used = 0

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        found = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[found] == keys, self._rank_of_key[found], _NONE)

    def merge(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of words to the end: the surviving symbols, word after word, and their numbers.

        In every round each word merges its lowest-ranked pair wherever it occurs; words without any leave.
        """
        word = np.repeat(np.arange(len(lengths)), lengths)
        ranks = np.full(len(symbols), _NONE, np.int32)
        inside = np.flatnonzero(word[1:] == word[:-1])
        ranks[inside] = self._ranks(symbols[inside], symbols[inside + 1])
        left: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(word)))
            going = lowest != _NONE
            if not going.all():
                left.append((word[~going], symbols[~going]))
                symbols, ranks, word, lowest = symbols[going], ranks[going], word[going], lowest[going]
            at = np.flatnonzero(ranks == lowest)
            if not len(at):
                break
            first = np.diff(at, prepend=-2) != 1
            if not first.all():  # pairs overlap in a run of one symbol: every second one of them merges
                order = np.arange(len(at))
                at = at[(order - np.maximum.accumulate(np.where(first, order, 0))) % 2 == 0]
            symbols[at] = self._merged[ranks[at]]
            stays = np.ones(len(symbols), bool)
            stays[at + 1] = False
            symbols, ranks, word = symbols[stays], ranks[stays], word[stays]
            at = at - np.arange(len(at))
            changed = np.concatenate([at, at[at > 0] - 1])
            ranks[changed] = _NONE
            changed = changed[changed + 1 < len(symbols)]
            changed = changed[word[changed] == word[changed + 1]]
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        if not left:
            return symbols, np.zeros(len(lengths), np.int64)
        word, symbols = (np.concatenate(x) for x in zip(*left, strict=True))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(lengths))

    def _normalized(self, pieces: list[str]) -> list[str]:
        if self._normalizer is None:
            return pieces
        return [p.lower() if p.isascii() or max(p) < chr(_SIMPLE) else self._normalizer.normalize_str(p) for p in pieces]

    def _words(self, pieces: list[str], specials: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The words of all pieces: where their ids start in the pool, how many they are, and how many words a piece has.

        After a piece stands the special token of that id, if it isn't negative.
        """
        pieces = self._normalized(pieces)
        codes = codes_of(pieces)
        piece_ends = np.cumsum([len(p) + 1 for p in pieces]) - 1
        kinds = _kinds_of(codes)
        kinds[piece_ends] = _END
        starts = _split_words(codes, kinds, self._join_space)
        ends = np.append(starts[1:], len(codes))
        if self._used + len(codes) * 4 + self.size > len(self._pool):
            self._cached[:], self._used = 0, 0
            self._pool = np.zeros(max(_CACHE_IDS, len(codes) * 8 + 2 * self.size), np.int32)
        if not self._used:
            self._pool[: self.size], self._used = np.arange(self.size), self.size
        hashes = range_hashes(codes, starts, ends)
        slots = (hashes >> np.uint64(40)).astype(np.int64) & (_CACHE_SLOTS - 1)
        at, length = self._cached_start[slots], self._cached_length[slots]
        new = np.flatnonzero(self._cached[slots] != hashes)
        if len(new):
            _, one, which = np.unique(hashes[new], return_index=True, return_inverse=True)
            one = new[one]
            widths = 1 + (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
            byte_at = np.append(0, np.cumsum(widths))
            raw = np.frombuffer(("\n".join(pieces) + "\n").encode("utf-8", "surrogatepass"), np.uint8)
            lengths = byte_at[ends[one]] - byte_at[starts[one]]
            symbols = raw[ragged(byte_at[starts[one]], lengths)]
            firsts = self._first[symbols]
            last = np.cumsum(lengths) - 1
            firsts[last] = self._last[symbols[last]]
            ids, counts = self.merge(firsts, lengths)
            begins = self._used + np.cumsum(counts) - counts
            self._pool[self._used : self._used + len(ids)] = ids
            self._used += len(ids)
            self._cached[slots[one]], self._cached_start[slots[one]], self._cached_length[slots[one]] = hashes[one], begins, counts
            at[new], length[new] = begins[which], counts[which]
        if not self._join_space:
            length[kinds[starts] == _SPACE] = 0
        marks = kinds[starts] == _END
        at[marks], length[marks] = np.maximum(specials, 0), specials >= 0
        return at, length, np.diff(np.flatnonzero(marks), prepend=-1)

    def _blocks(self, texts: Sequence[str]):
        for owners, pieces in blocks(texts, _cut):
            specials = np.full(len(pieces), -1)
            if self._special_pattern and any("<|" in p or self._special_pattern.search(p) for p in pieces):
                parts = [self._special_pattern.split(p) for p in pieces]
                owners = [o for o, p in zip(owners, parts, strict=True) for _ in p[::2]]
                specials = np.array([self._special.get(x, -1) for p in parts for x in [*p[1::2], None]])
                pieces = [x for p in parts for x in p[::2]]
            yield np.array(owners), *self._words(pieces, specials)

    def count(self, texts: Sequence[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        for owners, _, lengths, words in self._blocks(texts):
            sums = np.append(0, np.cumsum(lengths))[np.append(0, np.cumsum(words))]
            np.add.at(counts, owners, np.diff(sums))
        return counts

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The token ids of each text."""
        parts: list[list[np.ndarray]] = [[] for _ in texts]
        for owners, at, lengths, words in self._blocks(texts):
            ids = self._pool[ragged(at, lengths)]
            sums = np.append(0, np.cumsum(lengths))[np.cumsum(words)]
            for owner, part in zip(owners, np.split(ids, sums[:-1]), strict=True):
                parts[owner].append(part)
        return [p[0] if len(p) == 1 else np.concatenate(p) for p in parts]

    def decode(self, ids: np.ndarray) -> str:
        """The text of these ids; bytes that are no UTF-8 become U+FFFD."""
        raw = self._piece_bytes[ragged(self._piece_starts[ids], self._piece_lengths[ids])]
        return raw.tobytes().decode("utf-8", "replace")


@lru_cache(maxsize=4)
def encoder(path: str) -> BytePairEncoder:
    """The encoder of a vocabulary file, read once in each Python process."""
    return BytePairEncoder(path)


def encode(text: Column, vocabulary: str) -> Column:
    """Token ids of each text as little-endian unsigned 32-bit integers in a binary; a null counts as an empty text."""

    @F.pandas_udf("binary")
    def ids(texts: pd.Series) -> pd.Series:
        return pd.Series([x.astype("<u4").tobytes() for x in encoder(vocabulary).encode(texts_of(texts))], dtype=object)

    return ids(text)


def decode(ids: Column, vocabulary: str) -> Column:
    """The text of token ids that are stored as by `encode`; a null gives a null."""

    @F.pandas_udf("string")
    def text(column: pd.Series) -> pd.Series:
        return column.map(lambda x: None if x is None else encoder(vocabulary).decode(np.frombuffer(x, "<u4")))

    return text(ids)
