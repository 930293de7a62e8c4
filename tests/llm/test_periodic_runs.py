"""Runs of repeated words, against a search over all periods."""

import random

import numpy as np

from boroughlens.llm import periodic_runs
from tests.llm import plain

TEXT = "id long, text string, start string, runs string"


def test_runs_equal_a_plain_search():
    draw, found = random.Random(7), 0
    for _ in range(1500):
        words = []
        for _ in range(draw.randint(0, 4)):
            kinds = draw.choice([1, 2, 3, 10])
            part = [draw.randrange(kinds) for _ in range(draw.randint(1, 12))]
            words += (part * 40)[: draw.randint(1, 70)] if draw.random() < 0.5 else part
        expected = plain.periodic_runs(words)
        assert periodic_runs.find_runs(words) == expected
        found += len(expected)
    assert found > 500


def test_trees_find_the_runs_of_a_whole_text():
    draw = random.Random(3)
    for _ in range(200):
        words = [draw.randrange(2) for _ in range(draw.randint(1, 120))]
        assert [tuple(r) for r in periodic_runs.tree_runs(words).tolist()] == plain.periodic_runs(words)


def test_shared_prefixes_equal_a_plain_count():
    draw = random.Random(1)
    codes = [draw.randrange(3) for _ in range(80)] + [9]
    shared = periodic_runs.Extension(*periodic_runs.SuffixTree(codes).tour()).shared
    pairs = np.array([draw.sample(range(81), 2) for _ in range(300)])
    expected = [next(i for i in range(81) if codes[a + i] != codes[b + i]) for a, b in pairs]
    assert shared(*pairs.T).tolist() == expected


def test_texts_are_cut_to_the_first_period(spark):
    loop = "here we go " * 9
    rows = [(1, "Then " + loop + "and out", "x", "y"), (2, None, None, None), (3, "", "", ""), (4, "a\tb\n" * 30, "x", "y"), (4, "a\tb\n" * 30, "x", "y"), (None, "no loop at all", "x", "y")]
    docs = spark.createDataFrame(rows, TEXT)
    got = {(r.id, r.collapsed): r for r in periodic_runs.collapse_runs(docs, ("id",)).collect()}
    assert set(got) == {(1, "Then here we go and out"), (2, ""), (3, ""), (4, "a b"), (None, "no loop at all")}
    assert tuple(got[1, "Then here we go and out"].strongest) == (1, 27, 3)
    assert got[2, ""].runs == [] and got[2, ""].strongest is None
    assert periodic_runs.collapse_runs(docs, ("id",)).count() == 6
    assert periodic_runs.collapse_runs(docs.limit(0), ("id",)).count() == 0


def test_a_very_long_loop():
    words = [str(i) for i in range(700)] * 90
    assert periodic_runs.find_runs(words) == [(0, 63000, 700)]
