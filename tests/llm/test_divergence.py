"""The audit of sources, against a plain count of every term."""

import random

import numpy as np
import pytest

from boroughlens.llm import divergence
from tests.llm import plain


@pytest.fixture(scope="module")
def docs():
    """Made-up documents: one source holds a third of them, some names and texts are null."""
    draw = random.Random(11)
    words = [a + b for a in ("Ab", "é", "ñu", "to", "ZZ") for b in ("a", "er", "ß", "on", "中")]
    rows = []
    for i in range(240):
        lang = draw.choice(["de", "en", "en", None])
        source = "hot" if i % 3 == 0 else draw.choice([None, "s1", "s2", "s3", "s4", "S4"])
        text = None if i % 50 == 0 else " 7,".join(draw.choice(words[: 25 if source == "hot" else 15]) for _ in range(draw.randint(0, 12)))
        rows.append((text, lang, source))
    return [*rows, ("", "fr", "lone"), ("only once", "it", "a"), ("and again", "it", "b"), *rows[:20]]


@pytest.mark.parametrize("tile, cells", [(512, 1 << 18), (2, 32)])
def test_audit_equals_a_plain_count(spark, docs, monkeypatch, tile, cells):
    monkeypatch.setattr(divergence, "TILE", tile)
    monkeypatch.setattr(divergence, "CELLS", cells)
    table = spark.createDataFrame([(*d, "x", "y") for d in docs], "text string, lang string, source string, term string, share string")
    got = sorted(tuple(r) for r in divergence.audit(table, min_docs=5, top=4).collect())
    assert got == plain.divergence(docs, 5, 4)


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.audit(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


@pytest.mark.parametrize("low, high, width", [(1, 1, 1), (3, 40, 100), (33, 17, 9), (20, 20, 300)])
def test_distances_over_the_tree_equal_those_cell_by_cell(low, high, width):
    draw = np.random.default_rng(low)
    sides = []
    for rows in (low, high):
        blank = draw.integers(1, 50, rows)
        cells = np.where(draw.random((rows, width)) < 0.02, draw.integers(60, 900, (rows, width)), blank[:, None])
        cells[:, : width // 5] += 7
        sides.append((cells, blank))
    (a, blank_a), (b, blank_b) = sides
    assert (divergence.distances(a, b, blank_a, blank_b) == np.abs(a[:, None] - b[None]).sum(axis=2)).all()
