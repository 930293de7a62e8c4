"""Removal of passages of lines that repeat across documents.

Lines are grouped into chunks whose ends depend on the lines themselves: a
rolling hash over the hashes of the last lines decides.  Lines inserted further
up do not shift the chunks below, so long equal passages form equal chunks.  Of
each repeated chunk the first place stays; the others go if their text is equal.

A passage may be shorter than a chunk or begin and end inside of one.  So, of
the lines that no repeated chunk covers, each is then taken together with the
next one, and if such a pair stands earlier, both of its lines go.  This extends
the removed chunks line by line to both sides and finds the short passages.
"""

from __future__ import annotations

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts, others, text_key
from boroughlens.llm.storage import land

#: Lines that the rolling hash covers, the least lines of a chunk, and how many more it has on average.
ROLLING = 2
LEAST_LINES = 2
SPREAD = 3
BASE, MIX, MASK = 3, 0x9E3779B97F4A7C15, (1 << 64) - 1


def chunk_spans(lines: list[str]) -> list[tuple[int, int]]:
    """First line and number of lines of each content-defined chunk; the last chunk may be a single line."""
    spans, start, rolled = [], 0, 0
    hashes = [xxhash.xxh3_64_intdigest(line) for line in lines]
    for i, new in enumerate(hashes):
        left = hashes[i - ROLLING] * BASE**ROLLING if i >= ROLLING else 0
        rolled = rolled * BASE + new - left & MASK
        if i + 1 - start >= LEAST_LINES and (rolled * MIX & MASK) * SPREAD >> 64 == 0:
            spans.append((start, i + 1 - start))
            start = i + 1
    return [*spans, (start, len(lines) - start)] if start < len(lines) else spans


def _filled_pairs(lines, start, size):
    """The lines of a span that have a next one in it, where one of the two holds more than white space."""
    return [i for i in range(start, start + size - 1) if lines[i].strip() or lines[i + 1].strip()]


def _joined(lines, start, size):
    return "\n".join(lines[start:start + size])


def _digest(text):
    return xxhash.xxh3_128_digest(text.encode())


def _chunks(texts):
    rows, out = [], []
    for row, text in enumerate(texts):
        lines = text.split("\n")
        for start, size in chunk_spans(lines):
            if _filled_pairs(lines, start, size):
                rows.append(row)
                out.append((start, size, _digest(_joined(lines, start, size))))
    return rows, list(zip(*out)) or [[], [], []]


def _contents(texts, wanted):
    rows, out = [], []
    for row, (text, spans) in enumerate(zip(texts, wanted)):
        lines = text.split("\n")
        for span in spans:
            rows.append(row)
            out.append((span["digest"], _joined(lines, span["line"], span["size"])))
    return rows, list(zip(*out)) or [[], []]


def _compared(texts, repeats):
    """Chunks whose text equals that of their first place, without digest, and each pair of lines outside of them."""
    rows, out = [], []
    for row, (text, own) in enumerate(zip(texts, repeats)):
        lines = text.split("\n")
        equal = [(r["line"], r["size"]) for r in own or () if _joined(lines, r["line"], r["size"]) == r["content"]]
        inside = {i for start, size in equal for i in range(start, start + size - 1)}
        pairs = [(i, 2, _digest(_joined(lines, i, 2))) for i in _filled_pairs(lines, 0, len(lines)) if i not in inside]
        found = [(*span, None) for span in equal] + pairs
        rows += [row] * len(found)
        out += found
    return rows, list(zip(*out)) or [[], [], []]


def _without(texts, gone):
    out = []
    for text, spans in zip(texts, gone):
        lines = text.split("\n") if text else []
        dropped = {i + k for s in spans or () for i in _filled_pairs(lines, s["line"], s["size"]) for k in (0, 1)}
        out.append(("\n".join([x for i, x in enumerate(lines) if i not in dropped]) if dropped else text, len(lines), len(dropped)))
    return None, list(zip(*out))


def _later_places(places: DataFrame) -> DataFrame:
    """Places of a repeated digest but the first, and those that share a line with it, as in a run of equal lines."""
    firsts = places.groupBy("digest").agg(F.count("*").alias("places"), F.min(F.struct("doc", "line")).alias("first")).where("places > 1")
    return places.join(firsts.drop("places"), "digest").where("doc.key <> first.doc.key OR line >= first.line + size")


def drop_repeated_chunks(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` without the later places of repeated passages.

    One row for each row of `docs`: row (struct of its other columns), text,
    n_lines and n_removed (lines).  A passage has two lines at least, and no two
    lines of only white space follow each other in it.  Places are ordered by
    `id` and line.  Every line that goes has an equal one at an earlier place,
    and the earliest stays.  Chunks are compared by their whole text, pairs of
    lines by a 128-bit hash.  Rows that repeat both id and text count as one
    document.  A null or empty text has no lines and becomes an empty one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    key = text_key(F.col(id), content)
    keyed = docs.select(F.col(id).alias("id"), key.alias("key"), content.alias("text"))
    doc, span = F.struct("id", "key").alias("doc"), "line int, size int, digest binary"

    chunks = land(map_texts(keyed, "text", [doc], span, lambda: _chunks), "line_chunks")
    later = land(_later_places(chunks), "repeated_chunks")
    wanted = (
        later.select("digest", "size", "first").distinct()
        .groupBy(F.col("first.doc.key").alias("key")).agg(F.collect_list(F.struct("first.line", "size", "digest")).alias("wanted"))
    )
    contents = map_texts(keyed.join(wanted, "key"), "text", [], "digest binary, content string", lambda: _contents, [F.col("wanted")]).distinct()
    repeats = later.join(contents, "digest").groupBy(F.col("doc.key").alias("key")).agg(F.collect_set(F.struct("line", "size", "content")).alias("repeats"))
    found = land(map_texts(keyed.join(repeats, "key", "left"), "text", [doc], span, lambda: _compared, [F.col("repeats")]), "line_pairs")

    gone = (
        found.where("digest IS NULL").select("doc", "line", "size")
        .unionByName(_later_places(found.where("digest IS NOT NULL")).select("doc", "line", "size"))
        .groupBy(F.col("doc.key").alias("key")).agg(F.collect_set(F.struct("line", "size")).alias("gone"))
    )
    rows = docs.select(others(docs, text).alias("row"), content.alias("text"), key.alias("key")).join(gone, "key", "left")
    return map_texts(rows, "text", [F.col("row")], "text string, n_lines long, n_removed long", lambda: _without, [F.col("gone")])
