"""Exact copies of texts against a brute-force version.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from cardlens.llm import exact_dedup

#: The extra columns bear names that the operator uses itself.
SCHEMA = "doc_id long, text string, digest string, row int, document string"


def normal(text):
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def table(spark, rows):
    return spark.createDataFrame([(i, t, "d", 1, "x") for i, t in rows], SCHEMA).repartition(4)


@pytest.fixture(scope="module")
def rows():
    """A text held by a third of the rows, smaller groups, blanks, nulls, look-alikes and a long text."""
    draw = random.Random(1)
    out = [(i, draw.choice(["very  common text", "very common\ttext", "very\n common text"])) for i in range(0, 300, 3)]
    out += [(i, f"text {draw.randrange(60)}") for i in range(1, 300, 3)]
    out += [(i, f"single {i}") for i in range(2, 260, 3)]
    odd = [None, "", " ", "\x0b\r", " ", "Text 1", "text 1 ", "é", "é", "a\x00", "long " * 50_000, "long\n" * 50_000]
    return out + [(1000 + i, t) for i, t in enumerate(odd)]


@pytest.mark.parametrize("counters", [3, 20, 10_000])
def test_copies_match_brute_force(spark, rows, counters):
    groups = defaultdict(list)
    for i, text in rows:
        groups[normal(text)].append(i)
    found = exact_dedup.copy_groups(table(spark, rows), counters).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found) == sorted(
        (i, min(groups[normal(t)]), len(groups[normal(t)]), i == min(groups[normal(t)]), hashlib.sha256(normal(t).encode()).hexdigest())
        for i, t in rows
    )


def test_frequent_texts_are_found_with_few_counters(spark, rows):
    digests = table(spark, rows * 3).select(exact_dedup.text_digest(exact_dedup.F.col("text")).alias("digest"))
    for counters in (2, 5, 50):
        counts = Counter(hashlib.sha256(normal(t).encode()).digest() for _, t in rows * 3)
        frequent = {key for key, n in counts.items() if n > 2 * counts.total() / (counters + 1) + 1}
        found = {bytes(r.digest) for r in exact_dedup.frequent_digests(digests, counters).collect()}
        assert frequent <= found and len(found) <= counters + 1


def test_one_row_of_each_text_stays(spark):
    rows = [(5, "a b"), (3, "a  b"), (3, "a  b"), (None, "a b"), (None, "c"), (None, "c"), (7, None), (8, "")]
    found = exact_dedup.copy_groups(table(spark, rows)).where("kept").collect()
    assert sorted(((r.doc_id, r.group_size) for r in found), key=str) == [(3, 4), (7, 2), (None, 2)]
    kept = exact_dedup.drop_copies(table(spark, rows))
    assert kept.columns == ["doc_id", "text", "digest", "row", "document"]
    assert sorted(((r.doc_id, r.text) for r in kept.collect()), key=str) == [(3, "a  b"), (7, None), (None, "c")]


def test_an_empty_table_has_no_copies(spark):
    assert exact_dedup.copy_groups(table(spark, [(1, "a")]).limit(0)).collect() == []
    assert exact_dedup.drop_copies(table(spark, [(1, "a")]).limit(0)).collect() == []
