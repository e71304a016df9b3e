"""Exact, near and substring dedup against brute force over small texts made up here."""

import hashlib
import random
import re
from itertools import combinations

import pytest

from cellsight.llm.components import components
from cellsight.llm.exact_dedup import exact_copies
from cellsight.llm.near_dedup import near_copies
from cellsight.llm.substring_dedup import without_repeats

SCHEMA = "doc_id long, text string, kept string, n_words string"


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, and odd texts."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    base = [[rng.choice(words) for _ in range(rng.choice([3, 40, 60, 150, 400]))] for _ in range(25)]
    passage = [rng.choice(words) for _ in range(70)]
    texts = [" ".join(b) for b in base]
    for b in base:
        edited = list(b)
        for _ in range(rng.randint(0, 6)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts.append("\n".join(edited) if rng.random() < 0.5 else " ".join(edited).upper())
        texts.append(" ".join(b[:30] + passage + b[30:]))
    texts += ["same same " * 200, "same  same\t" * 200, "", " ", "\n\n", "a b", "a\x0bb", "é ü 日本", "x" * 5000, "a b"]
    rows: list[tuple[int | None, str | None]] = [(i * 3 + 1, t) for i, t in enumerate(rng.sample(texts, len(texts)))]
    return [*rows, (1000, None), (1001, None), rows[0], (None, rows[1][1]), (None, "only here")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in made_up_texts()], SCHEMA).repartition(3)


def key(row: tuple) -> tuple:
    return tuple((x is None, x) for x in row)


def test_exact_copies_match_brute_force(documents):
    groups: dict[str, list[int | None]] = {}
    for i, text in made_up_texts():
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    expected = []
    for text, ids in groups.items():
        first = min((i for i in ids if i is not None), default=None)
        expected += [(i, first, len(ids), i == first, hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    assert sorted(map(tuple, exact_copies(documents).collect()), key=key) == sorted(expected, key=key)


def shingles(text: str | None) -> frozenset:
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", folded)
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def test_near_copies_match_brute_force(documents):
    rows = [(i, shingles(t)) for i, t in made_up_texts()]
    group = list(range(len(rows)))
    for a, b in combinations(range(len(rows)), 2):
        one, two = rows[a][1], rows[b][1]
        if one and 100 * len(one & two) >= 75 * len(one | two):
            group = [group[a] if g == group[b] else g for g in group]
    least = {g: min((i for (i, _), h in zip(rows, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = [(i, len(s), least[g], i == least[g]) for (i, s), g in zip(rows, group, strict=True)]
    assert sorted(map(tuple, near_copies(documents).collect()), key=key) == sorted(expected, key=key)


def test_repeated_passages_match_brute_force(documents):
    rows = [(i, (t or "").encode().split()) for i, t in made_up_texts()]
    first: dict[tuple, int] = {}
    for i, words in rows:
        for at in range(len(words) - 49):
            window = tuple(words[at : at + 50])
            if i is not None:
                first[window] = min(first.get(window, i), i)
    expected = []
    for i, words in rows:
        gone: set[int] = set()
        for at in range(len(words) - 49):
            if i is not None and first[tuple(words[at : at + 50])] < i:
                gone.update(range(at, at + 50))
        text = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        expected.append((i, text, "x", len(words), len(gone)))
    found = without_repeats(documents)
    assert found.columns == ["doc_id", "text", "kept", "n_words", "n_removed"]
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_empty_tables_give_no_rows(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    for operator in (exact_copies, near_copies, without_repeats):
        assert operator(nothing).count() == 0


def test_components_of_a_long_chain(spark):
    """A chain whose nodes are in random order, a star and a pair."""
    order = random.Random(1).sample(range(200), 200)
    edges = [*zip(order, order[1:], strict=False), *((500, 500 + i) for i in range(1, 30)), (901, 900)]
    found = dict(map(tuple, components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert {found.get(i, i) for i in range(200)} == {0}
    assert {found.get(i, i) for i in range(500, 530)} == {500}
    assert found[901] == 900
