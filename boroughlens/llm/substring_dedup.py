"""Removal of long word spans that also stand elsewhere.

A span of `window` words is removed wherever it repeats.  To find such spans
without shuffling every window, texts become a sparse de Bruijn graph.  Its
nodes are short word runs (anchors), picked so that equal windows pick equal
anchors; its edges are the texts from one anchor to the next.  A node that has
the same edges at each of its places does not branch.  Paths of such nodes are
compacted: all that they span is known to repeat.  Only windows at branches and
path ends are compared one by one, with their source coordinates.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts, others, text_key
from boroughlens.llm.storage import land, lent

WINDOW = 35
WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Odd multipliers of two independent rolling hashes.
BASES = (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93)
MASK = (1 << 64) - 1


@lru_cache(maxsize=8)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers of `base` and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full(size - 1, b, np.uint64))) for b in (base, pow(base, -1, 1 << 64)))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


class Spans:
    """Hashes of any run of words of one text, from running sums."""

    def __init__(self, words: np.ndarray, base: int):
        forward, self.back = _powers(base, 1 << max(12, int(len(words)).bit_length()))
        self.sums = np.append(np.uint64(0), np.cumsum(words * forward[: len(words)]))

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[start]) * self.back[start] + (end - start).astype(np.uint64))


class Anchors:
    """The anchors of one text and the windows that each one stands for."""

    def __init__(self, words: list[bytes], window: int):
        self.hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        self.window, self.size = window, max(1, window // 3)
        self.spans = Spans(self.hashes, BASES[0])
        at = np.arange(len(words) - self.size + 1)
        nodes = self.spans.hash(at, at + self.size)
        least, reach, need = at, 1, window - self.size + 1
        while reach < need:  # position of the least hash among the next `reach`, the first of equals
            step = min(reach, need - reach)
            left, right = least[:-step], least[step:]
            least, reach = np.where(nodes[right] < nodes[left], right, left), reach + step
        self.of_window = least  # for each window, where its anchor starts
        fresh = np.zeros(len(nodes), bool)
        fresh[least] = True
        self.starts = np.flatnonzero(fresh)
        self.nodes = nodes[self.starts]

    def contexts(self) -> np.ndarray:
        """A hash of the edges into and out of each anchor but the first and last."""
        edges = self.spans.hash(self.starts[:-1], self.starts[1:] + self.size)
        return _mix(edges[:-1] * np.uint64(3) + edges[1:])

    def compare(self, repeated: np.ndarray, through: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Windows known to repeat, and windows that have to be compared.

        `repeated` and `through` tell for each anchor whether it stands
        elsewhere, and whether it does not branch.
        """
        order = np.arange(len(self.starts))
        first = np.maximum.accumulate(np.where(through, -1, order))  # the last branching anchor before
        last = np.minimum.accumulate(np.where(through, len(order), order)[::-1])[::-1]
        begin, end = self.starts[np.maximum(first, 0)], self.starts[np.minimum(last, len(order) - 1)] + self.size
        own = np.searchsorted(self.starts, self.of_window)
        at = np.arange(len(own))
        known = through[own] & (at >= begin[own]) & (at + self.window <= end[own])
        return np.flatnonzero(known), np.flatnonzero(repeated[own] & ~known)


def _signed(x: np.ndarray) -> np.ndarray:
    return x.view(np.int64)


def _graph(window: int):
    """Every anchor of the texts: start, node and context (null at a text's ends)."""

    def compute(texts):
        rows, starts, nodes, contexts = [], [], [], []
        for row, text in enumerate(texts):
            words = text.encode().split()
            if len(words) >= window:
                anchors = Anchors(words, window)
                n = len(anchors.starts)
                rows.append(np.full(n, row))
                starts.append(anchors.starts)
                nodes.append(_signed(anchors.nodes))
                contexts += [None, *(_signed(anchors.contexts()).tolist() if n > 2 else []), None][:n]
        if not rows:
            return [], [[], [], []]
        return np.concatenate(rows), [np.concatenate(starts).astype(np.int32), np.concatenate(nodes), contexts]

    return compute


def _runs(at: np.ndarray) -> np.ndarray:
    """Ascending numbers as pairs: the first of each unbroken run, and the number after its last."""
    if not len(at):
        return np.empty(0, np.int32)
    cut = np.flatnonzero(np.diff(at) > 1)
    return np.column_stack((np.append(at[0], at[cut + 1]), np.append(at[cut], at[-1]) + 1)).ravel().astype(np.int32)


def _windows(window: int):
    """For texts with repeated anchors: runs of windows known to repeat, and hashes of those to compare."""

    def compute(texts, flags):
        known, starts, hashes = [], [], []
        for text, own in zip(texts, flags):
            anchors = Anchors(text.encode().split(), window)
            own = np.sort(np.array(own, np.int64))
            repeated, through = np.isin(anchors.starts, own >> 1), np.isin(anchors.starts, own[own & 1 == 1] >> 1)
            sure, open_ = anchors.compare(repeated, through)
            other = Spans(_mix(anchors.hashes ^ np.uint64(BASES[1])), BASES[1])
            known.append(_runs(sure))
            starts.append(open_.astype(np.int32))
            hashes.append(np.column_stack([_signed(s.hash(open_, open_ + window)) for s in (anchors.spans, other)]).ravel())
        return None, [known, starts, hashes]

    return compute


def _cut(window: int):
    """Remove the words that the given windows cover, each with the white space after it."""

    def compute(texts, runs):
        out = []
        for text, own in zip(texts, runs):
            data = text.encode()
            if not own:
                out.append((text, len(data.split()), 0))
                continue
            at = [m.start() for m in WORD.finditer(data)]
            edges = np.zeros(len(at) + 1, np.int32)
            own = np.array(own).reshape(-1, 2)
            np.add.at(edges, own[:, 0], 1)
            np.add.at(edges, own[:, 1] - 1 + window, -1)
            stay = _runs(np.flatnonzero(np.cumsum(edges[:-1]) == 0)).reshape(-1, 2).tolist()
            at.append(len(data))
            kept = b"".join(data[at[i] : at[j]] for i, j in stay)
            out.append((kept.decode(), len(at) - 1, len(at) - 1 - sum(j - i for i, j in stay)))
        return None, list(zip(*out))

    return compute


def repeated_windows(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Rows (key, runs) for each distinct text with a window that also starts elsewhere.

    `key` is the text's `text_key`; runs lists the first window of each run of
    repeated windows and the number after its last.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(text_key(content).alias("key"), content.alias("text"))
    graph = map_texts(keyed, "text", [F.col("key")], "start int, node long, context long", lambda: _graph(window))
    with lent(graph, "anchors") as anchors:  # one for every dozen words or so
        nodes = (
            anchors.groupBy("node")
            .agg(F.count("*").alias("places"), F.count("context").alias("inner"), F.min("context").alias("least"), F.max("context").alias("most"))
            .where("places > 1")
            .select("node", F.expr("cast(places = inner AND least = most AS int)").alias("through"))
        )
        flags = anchors.join(nodes, "node").groupBy("key").agg(F.collect_set(F.expr("2L * start + through")).alias("flags"))
        judged = land(
            map_texts(keyed.join(flags, "key"), "text", [F.col("key")], "known array<int>, starts array<int>, hashes array<long>", lambda: _windows(window), [F.col("flags")]),
            "windows",
        )
    open_ = judged.select("key", F.posexplode("starts").alias("i", "start"), "hashes").select("key", "start", F.expr("hashes[2 * i]").alias("a"), F.expr("hashes[2 * i + 1]").alias("b"))
    twice = open_.groupBy("a", "b").count().where("count > 1").select("a", "b")
    found = open_.join(twice, ["a", "b"], "left_semi").select("key", F.array("start", F.col("start") + 1).alias("runs"))
    known = judged.where("size(known) > 0").select("key", F.col("known").alias("runs"))
    return found.union(known).groupBy("key").agg(F.flatten(F.collect_set("runs")).alias("runs"))


def remove_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """Cut every word that lies in a repeated window of `window` words out of the texts.

    One row for each row of `docs`: row (struct of its other columns), text
    (what is left, with its white space), n_words and n_removed.  All places of
    a repeated span are cut, so copies of a text lose all their words.  A null
    text becomes an empty one; texts shorter than the window stay as they are.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(others(docs, text).alias("row"), content.alias("text"), text_key(content).alias("key"))
    joined = keyed.join(repeated_windows(docs, text, window), "key", "left")
    return map_texts(joined, "text", [F.col("row")], "text string, n_words long, n_removed long", lambda: _cut(window), [F.col("runs")])


def cut_repeats(docs: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """`docs` with the texts that `remove_repeats` leaves; all rows and columns stay."""
    cut = remove_repeats(docs, text, window)
    return cut.select(*(F.col("text").alias(c) if c == text else F.col("row").getField(c).alias(c) for c in docs.columns))
