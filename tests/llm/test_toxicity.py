"""Toxicity learned from labels of whole texts, on made-up texts with planted insults."""

import random

import pytest

from boroughlens.llm import toxicity

INSULTS = ["blockhead", "nitwit", "numskull"]


def made_up(count: int, seed: int) -> list[tuple]:
    """Texts of a few sentences; every fifth holds an insult in one of them, and one label in fifty is wrong."""
    draw, rows = random.Random(seed), []
    words = [a + b for a in ("lo", "mi", "ta", "re", "su", "ka") for b in ("na", "ber", "tis", "gom", "vel", "dra")]
    for i in range(count):
        sentences = [[draw.choice(words) for _ in range(draw.randint(3, 9))] for _ in range(draw.randint(1, 12))]
        toxic = i % 5 == 0
        if toxic:
            bad = draw.choice(sentences)
            bad[draw.randrange(len(bad))] = draw.choice(INSULTS).upper()
        rows.append((seed * 100_000 + i, ". ".join(map(" ".join, sentences)), int(toxic), int(toxic != (i % 50 == 7))))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    rows = made_up(1200, 1)
    docs = spark.createDataFrame([(i, text, "x") for i, text, *_ in rows], "doc_id long, text string, toxic string")
    labels = [(i, label) for i, _, _, label in rows] + [(None, 1), (rows[0][0], None), (-5, 1)]
    return toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))


def test_held_out_texts_and_their_sentences(spark, model):
    rows = made_up(600, 2)
    docs = spark.createDataFrame([(i, text, "x") for i, text, *_ in rows], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    right = sum((got[i].score >= 0.5) == bool(toxic) for i, _, toxic, _ in rows)
    assert right / len(rows) > 0.98
    for i, text, toxic, _ in rows:
        named = [text[s.start : s.start + s.length].lower() for s in got[i].sentences]
        assert all(any(w in s for w in INSULTS) for s in named) and len(named) == toxic


def test_odd_texts_get_a_score(spark, model):
    odd = [(1, None), (2, ""), (3, "..."), (4, "nitwit"), (4, "nitwit"), (None, "lona " * 50_000)]
    got = toxicity.score(spark.createDataFrame(odd, "doc_id long, text string"), model).collect()
    assert sorted((r.doc_id or 0, r.score > 0.5) for r in got) == [(0, False), (1, False), (2, False), (3, False), (4, True), (4, True)]
    assert all(0 <= r.score <= 1 for r in got)


@pytest.mark.parametrize("labels, expected", [([], 0.0), ([(1, 0)], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_labels_of_one_kind_or_none(spark, labels, expected):
    docs = spark.createDataFrame([(1, "one text"), (2, "another text")], "doc_id long, text string")
    model = toxicity.fit(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    assert [r.score for r in toxicity.score(docs, model).collect()] == [expected, expected]
    assert toxicity.score(docs.limit(0), model).count() == 0
