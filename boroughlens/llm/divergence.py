"""How far the sources of a language stray from each other in the words they use.

The counts of terms by source form a matrix, one for each language, and most of
it is zero.  It is cut into blocks of columns, and each block into a quadtree
whose nodes say which quadrants hold any count.  Two sources are compared by
walking their rows of the tree together: where both quadrants are empty, every
column costs the same, so the quadrant is priced at once; only leaves that hold
a count are compared cell by cell.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts
from boroughlens.llm.storage import land

#: Shares are whole numbers out of this.
SCALE = 1_000_000_000
#: Added to every count, so that no term has the share zero.
PRIOR = 5
#: Sources that are compared with as many others in one task, at most, and cells of the matrix that a task holds.
TILE = 512
CELLS = 1 << 18
#: Side of the quadtree's smallest quadrants.
LEAF = 8
#: Bytes of a UTF-8 text as they count in terms: ASCII letters in lower case, others as they are, the rest as spaces.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _count(texts: list, languages: list, sources: list) -> tuple:
    """Uses and documents of each term by language and source.  A row without a term stands for the group itself."""
    found: dict = {}
    for text, *group in zip(texts, languages, sources):
        words = text.encode().translate(TERM_BYTES).split()
        uses, docs = found.setdefault(tuple(group), (Counter(), Counter()))
        uses.update(words)
        docs.update(set(words))
    columns: list[list] = [[], [], [], [], []]
    for (language, source), (uses, docs) in found.items():
        size = len(uses) + 1
        for column, values in zip(columns, ([language] * size, [source] * size, [None, *uses], [0, *uses.values()], [0, *map(docs.get, uses)])):
            column.extend(values)
    return np.zeros(len(columns[0]), np.int64), columns


def _share(uses: str, total: str) -> Column:
    """The share of a term among all kept ones, from 1 up; exact for counts of any size."""
    return F.expr(f"cast(1 + ({SCALE} * cast({uses} + {PRIOR} AS decimal(28, 0))) div nullif({total} + {PRIOR} * n_terms, 0) AS bigint)")


def distances(low: np.ndarray, high: np.ndarray, blank_low: np.ndarray, blank_high: np.ndarray) -> np.ndarray:
    """Sums of absolute differences between each row of `low` and each of `high`, over the same columns.

    A cell that equals its row's blank value counts as empty.
    """
    width = low.shape[1]
    side = LEAF
    while side < min(max(len(low), len(high)), width):
        side *= 2

    def padded(rows: np.ndarray, blank: np.ndarray) -> tuple:
        cells = np.zeros([-(-max(n, 1) // side) * side for n in rows.shape], np.int64)
        cells[: len(rows), :width] = rows
        filled = np.zeros(cells.shape, bool)
        filled[: len(rows), :width] = rows != blank[:, None]
        blanks = np.zeros(len(cells), np.int64)
        blanks[: len(blank)] = blank
        tree, size = {}, LEAF
        leaves = filled.reshape(len(cells) // LEAF, LEAF, -1, LEAF).any(axis=(1, 3))
        while size <= side:
            tree[size] = leaves
            size *= 2
            if size <= side:
                leaves = leaves.reshape(leaves.shape[0] // 2, 2, -1, 2).any(axis=(1, 3))
        return cells, blanks, tree

    (a, blank_a, tree_a), (b, blank_b, tree_b) = padded(low, blank_low), padded(high, blank_high)
    sums = np.zeros((len(a) // LEAF, len(b) // LEAF, LEAF, LEAF), np.int64)
    empty = np.zeros((len(a), len(b)), np.int64)  # columns in which both rows lie in empty quadrants
    i, j, c = (x.ravel() for x in np.indices((len(a) // side, len(b) // side, a.shape[1] // side)))
    while True:
        full = tree_a[side][i, c] | tree_b[side][j, c]
        columns = np.zeros((len(a) // side, len(b) // side), np.int64)
        np.add.at(columns, (i[~full], j[~full]), np.clip(width - c[~full] * side, 0, side))
        empty += columns.repeat(side, 0).repeat(side, 1)
        i, j, c = i[full], j[full], c[full]
        if side == LEAF:
            break
        side //= 2
        di, dj, dc = (x.ravel() for x in np.indices((2, 2, 2)))
        i, j, c = ((2 * x[:, None] + d).ravel() for x, d in ((i, di), (j, dj), (c, dc)))
    leaves_a = a.reshape(len(a) // LEAF, LEAF, -1, LEAF).transpose(0, 2, 1, 3)
    leaves_b = b.reshape(len(b) // LEAF, LEAF, -1, LEAF).transpose(0, 2, 1, 3)
    for start in range(0, len(i), 4096):
        at = slice(start, start + 4096)
        cells = np.abs(leaves_a[i[at], c[at]][:, :, None] - leaves_b[j[at], c[at]][:, None]).sum(axis=3)
        np.add.at(sums, (i[at], j[at]), cells)
    total = sums.transpose(0, 2, 1, 3).reshape(len(a), len(b)) + empty * np.abs(blank_a[:, None] - blank_b[None])
    return total[: len(low), : len(high)]


def _compare(rows: pd.DataFrame) -> pd.DataFrame:
    """Partial distances between the sources of two tiles over one block of terms."""
    heads = rows[rows["term"].isna()].drop_duplicates(["tile", "source"])
    cells = rows[rows["term"].notna()]
    codes, terms = cells["term"].factorize()
    sides = []
    for tile in (rows["low"].iat[0], rows["high"].iat[0]):
        own = heads[heads["tile"] == tile]
        place = {s: i for i, s in enumerate(own["source"])}
        blank = own["share"].fillna(0).to_numpy(np.int64)
        dense = np.repeat(blank[:, None], len(terms), axis=1)
        here = (cells["tile"] == tile).to_numpy()
        dense[cells["source"][here].map(place).to_numpy(np.int64), codes[here]] = cells["share"][here]
        sides.append((list(place), dense, blank))
    (names, low, blank_low), (others, high, blank_high) = sides
    # Terms of the language that neither tile uses are in no block: the first block prices all terms as empty, and each takes back its own.
    unseen = (heads["n_terms"].iat[0] if rows["block"].iat[0] == 0 else 0) - len(terms)
    sums = distances(low, high, blank_low, blank_high) + unseen * np.abs(blank_low[:, None] - blank_high[None])
    found = pd.DataFrame(sums, names, others).rename_axis("a").melt(var_name="b", ignore_index=False).reset_index()
    if rows["low"].iat[0] != rows["high"].iat[0]:
        found = pd.concat([found, found.rename(columns={"a": "b", "b": "a"})])
    found.insert(0, "lang", rows["lang"].iat[0])
    return found[found["a"] != found["b"]]


def audit(docs: DataFrame, text: str = "text", source: str = "source", language: str = "lang", min_docs: int = 30, top: int = 50) -> DataFrame:
    """Compare the sources of each language by the terms of their texts.

    Terms are runs of ASCII letters, in lower case, and other non-ASCII
    characters.  A language keeps those in at least `min_docs` of its documents.
    The share of a term in a source is ``1 + SCALE * (uses + PRIOR) div (all uses
    + PRIOR * terms)``, in exact whole numbers.  Rows: lang, source, part, item,
    value, rank, from the largest value down (ties by item):

    * part ``pair``: every other source of the language, and the sum of the
      differences of all shares;
    * part ``term``: the `top` terms that the source uses more than its language
      does, and by how much.

    Null counts as an empty text or name.  A source without kept terms still has
    its pairs; a lone source has none; an empty table gives no rows.  Repeated
    rows count as often as they stand.  Other columns are not read.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (language, source)]
    outputs = "lang string, source string, term binary, uses long, docs long"
    rows = map_texts(docs, text, [], outputs, lambda: _count, beside=named)
    counts = rows.groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs"))
    same = Window.partitionBy("lang", "term")
    matrix = land(
        counts.select(
            "lang", "source", F.col("term").cast("string").alias("term"), "uses", F.sum("docs").over(same).alias("docs"),
            F.sum("uses").over(same).alias("all_uses"), (F.min("source").over(same) == F.col("source")).alias("first"),
        ).where((F.col("docs") >= min_docs) | F.col("term").isNull()),
        "terms_by_source",
    )
    whole = Window.partitionBy("lang")
    groups = land(
        matrix.groupBy("lang", "source").agg(F.sum("uses").alias("total"), F.count_if(F.col("first") & F.col("term").isNotNull()).alias("own"))
        .select(
            "lang", "source", "total", F.sum("total").over(whole).alias("all_total"), F.sum("own").over(whole).alias("n_terms"),
            F.count(F.lit(1)).over(whole).alias("n_sources"),
        ),
        "sources",
    )
    shares = matrix.join(groups, ["lang", "source"]).withColumn("share", _share("uses", "total"))

    usual = shares.where("term IS NOT NULL").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - _share("all_uses", "all_total")).alias("value"))
    tiles = F.ceil(F.col("n_sources") / TILE)
    blocks = F.greatest(F.lit(1), F.ceil(F.col("n_terms") * F.least(F.col("n_sources"), F.lit(2 * TILE)) / CELLS))
    column = F.pmod(F.xxhash64("term"), blocks)
    tasks = (
        shares.withColumn("tile", F.pmod(F.xxhash64("source"), tiles))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), tiles - 1)))
        .withColumn("block", F.explode(F.when(F.col("term").isNull(), F.sequence(F.lit(0).cast("bigint"), blocks - 1)).otherwise(F.array(column))))
        .select("lang", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"), "block", "tile", "source", "term", "share", "n_terms")
    )
    sums = tasks.groupBy("lang", "low", "high", "block").applyInPandas(_compare, "lang string, a string, b string, value long")
    pairs = sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value")).select("lang", F.col("a").alias("source"), F.lit("pair").alias("part"), F.col("b").alias("item"), "value")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    usual = usual.where("value > 0").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return usual.union(pairs.withColumn("rank", F.row_number().over(order)))
