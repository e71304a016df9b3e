"""The released store: same records, pseudonyms for phones, nothing that gives a phone away."""

import hashlib
import hmac
from collections import Counter

import pytest

from cellsight.plans.release import read_release, write_release
from cellsight.session import fresh_dir

KEY = b"a key made up for this test"
RECORDS = [("1-1", 5, "13800000001"), ("1-1", 5, "13800000001"), ("", 7, " 13800000001"), (None, None, None), ("2-1", 9, ""), ("2-1", 8, "13800000002")]


def release(spark, key, rows=RECORDS):
    path = fresh_dir(spark, "release-test")
    write_release(spark.createDataFrame(rows, "cgi string, lastTime long, phone string"), path, key)
    return [tuple(r) for r in read_release(spark, path).collect()]


def test_phones_become_keyed_hashes(spark):
    names = {p: p if p is None else hmac.new(KEY, p.encode(), hashlib.sha256).hexdigest() for _, _, p in RECORDS}
    assert len(set(names.values())) == 5
    assert Counter(release(spark, KEY)) == Counter((cell or None, at, names[phone]) for cell, at, phone in RECORDS)


def test_another_key_gives_other_names(spark):
    first, second = ({r[2] for r in release(spark, key)} for key in (KEY, KEY[::-1]))
    assert first & second == {None}


def test_empty_store_and_short_key(spark):
    assert release(spark, KEY, []) == []
    with pytest.raises(ValueError):
        release(spark, b"short")
