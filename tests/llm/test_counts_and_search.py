"""Collocations, ranked search and repeated strings against brute force, over small texts made up here."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from cellsight.llm import ranked_search
from cellsight.llm.collocations import collocations
from cellsight.llm.ranked_search import best_documents
from cellsight.llm.suffix_dedup import without_repeated_strings

#: The last three columns have names that the operators use themselves.
SCHEMA = "doc_id long, text string, lang string, row string, n string, score string"


def made_up_texts() -> list[tuple[int | None, str | None, str | None]]:
    """Texts with common phrases, shared passages, copies and odd characters."""
    rng = random.Random(11)
    words = [f"w{i}" for i in range(60)] + ["Über", "日本", "a\x00b", "x\x01", "it's"]
    phrases = ["New  York City", "of the", "New York", "a\x00b\tof the"]
    rows: list[tuple[int | None, str | None, str | None]] = []
    for i in range(160):
        parts = [rng.choice(phrases if rng.random() < 0.4 else words) for _ in range(rng.choice([0, 3, 40, 90]))]
        rows.append((i * 2, rng.choice([" ", " ", ", ", "\n"]).join(parts), rng.choice(["en", "en", "de\x00", None])))
    passage = "".join(rng.choice("abcdé ") for _ in range(260))
    for i, cut in enumerate([0, 1, 30, 59, 60, 61, 100]):
        rows.append((1001 + i, f"{i}{passage[cut:]}{i}" + passage[:150] * (i % 2), "en"))
    odd = [None, "", " ", "z" * 900, "ab" * 199, "é" * 100, "é" * 101, "short", "short"]
    rows += [(2001 + i, t, "en") for i, t in enumerate(odd)]
    return [*rows, rows[4], (None, rows[5][1], "en"), (None, None, None)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, lang, "r", "n", "s") for i, t, lang in made_up_texts()], SCHEMA).repartition(5)


def key(row: tuple) -> tuple:
    return tuple((x is None, x) for x in row)


def folded(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def expected_collocations() -> list[tuple]:
    found: dict[str, Counter] = defaultdict(Counter)
    words_of = Counter()
    for _, text, lang in made_up_texts():
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded(text)):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    rows = []
    for lang, counts in found.items():
        candidates = {p: a for p, a in counts.items() if len(p) > 1 and a >= 30}
        covered = {
            q[i : i + k] for q, b in candidates.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
            if 100 * b >= 80 * counts[q[i : i + k]]
        }
        scored = []
        for p, a in candidates.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(scored), 1):
            rows.append((lang, rank, p.decode(), -a, left, right, words_of[lang], -score))
    return rows


def test_collocations_match_brute_force(documents):
    expected = sorted(expected_collocations())
    assert len(expected) > 10 and any("\x00" in r[2] for r in expected)
    assert sorted(map(tuple, collocations(documents).collect())) == expected
    assert {r["rank"] for r in collocations(documents, per_language=2).collect()} == {1, 2}


def expected_matches(items: list[tuple]) -> list[tuple]:
    def terms(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded(text))

    docs = [(i, Counter(terms(t))) for i, t, _ in made_up_texts()]
    n, total = sum(1 for _, c in docs if c), sum(sum(c.values()) for _, c in docs)
    holders = Counter(t for _, c in docs for t in c)
    wanted: dict[int, set] = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    rows = []
    for item, query in wanted.items():
        scores = []
        for i, counts in docs:
            m = 100 - 90 + (90 * sum(counts.values()) * n) // total
            weight = {t: math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) for t in query}
            scores.append((-sum(weight[t] * (1_000_000_000 * counts[t] // (1000 * counts[t] + 8 * m)) for t in query if counts[t]), i is None, i or 0))
        best = sorted(s for s in scores if s[0] < 0)[:10]
        rows += [(item, rank, None if no_id else i, -score) for rank, (score, no_id, i) in enumerate(best, 1)]
    return rows


@pytest.mark.parametrize("per_pass", [2, 2_000])
def test_ranked_search_matches_brute_force(spark, documents, monkeypatch, per_pass):
    """Also with shards and blocks so small that many are skipped, and with several passes."""
    monkeypatch.setattr(ranked_search, "ITEMS_PER_PASS", per_pass)
    items = [(i, t) for i, (_, t, _) in enumerate(random.Random(2).sample(made_up_texts(), 25))]
    items += [(100, "NEW york w7"), (100, "w8"), (101, None), (102, "?!"), (103, "unknown"), (104, "the")]
    frame = spark.createDataFrame([(i, t, "x") for i, t in items], "item_id long, text string, doc_id string")
    assert sorted(map(tuple, best_documents(documents, frame).collect()), key=key) == sorted(expected_matches(items), key=key)


def test_repeated_strings_match_brute_force(documents):
    texts = [(i, (t or "").encode()) for i, t, _ in made_up_texts()]
    seen = Counter(t[s : s + 200] for _, t in texts for s in range(len(t) - 199))
    expected = []
    for i, text in texts:
        gone = {k for s in range(len(text) - 199) if seen[text[s : s + 200]] > 1 for k in range(s, s + 200)}
        kept = bytes(b for k, b in enumerate(text) if k not in gone)
        expected.append((i, len(text), len(gone), sum(k - 1 not in gone for k in gone), kept, hashlib.sha256(kept).hexdigest()))
    assert sum(r[2] > 0 for r in expected) > 8
    found = [(*r[:4], bytes(r[4]), r[5]) for r in without_repeated_strings(documents).collect()]
    assert sorted(found, key=key) == sorted(expected, key=key)


def test_empty_tables_give_no_rows(spark, documents):
    nothing = spark.createDataFrame([], SCHEMA)
    items = spark.createDataFrame([(1, "w1 w2")], "item_id long, text string")
    assert collocations(nothing).count() == 0
    assert without_repeated_strings(nothing).count() == 0
    assert best_documents(nothing, items).count() == 0
    assert best_documents(documents, items.limit(0)).count() == 0
