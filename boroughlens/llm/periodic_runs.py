"""Runs of words that repeat with a period, such as looping model output.

A run starts from its root, a Lyndon word: the longest one at its position,
under the order of the words or its reverse.  Every position gives one root for
each order, and each root is extended to both sides as far as the words agree
with those one period away.  How far that is follows in constant time from
suffix trees of the text and of its reversal: the depth of the lowest common
ancestor of two leaves, found by way of the trees' Euler tours.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts

#: Shortest run, in words, and how often its period must fit into it.
MIN_LENGTH = 24
MIN_REPEATS = 3


class SuffixTree:
    """The suffix tree of a list of numbers, whose last one must stand nowhere else, by Ukkonen's algorithm."""

    def __init__(self, symbols: list[int]):
        self.symbols = symbols
        total = len(symbols)
        # Of each node: where the label of its edge starts and ends, and its children by their first symbols.
        self.start, self.end, self.children = start, end, children = [0], [0], [{}]
        link = [0]

        def add(begin: int, stop: int) -> int:
            start.append(begin)
            end.append(stop)
            children.append({})
            link.append(0)
            return len(start) - 1

        node = edge = length = pending = 0
        for position, symbol in enumerate(symbols):
            pending += 1
            last = 0  # the node that is still to be linked to the one met next
            while pending:
                if not length:
                    edge = position
                child = children[node].get(symbols[edge])
                met = node
                if child is None:
                    children[node][symbols[edge]] = add(position, total)
                else:
                    begin = start[child]
                    size = min(end[child], position + 1) - begin
                    if length >= size:
                        node, edge, length = child, edge + size, length - size
                        continue
                    if symbols[begin + length] == symbol:
                        link[last] = node if last else 0
                        length += 1
                        break
                    met = add(begin, begin + length)
                    children[node][symbols[edge]] = met
                    start[child] = begin + length
                    children[met] = {symbols[begin + length]: child, symbol: add(position, total)}
                link[last] = met if last else 0
                last = met
                pending -= 1
                if node:
                    node = link[node]
                elif length:
                    length -= 1
                    edge = position - pending + 1

    def tour(self, end_first: bool = True) -> tuple[np.ndarray, np.ndarray]:
        """Suffixes in the order of an Euler tour, and the depth of the node where the tour turns towards each.

        Children are visited in the order of their symbols, the end of the text
        before or after all others.
        """
        total, final = len(self.symbols), self.symbols[-1]
        rank = {final: -1 if end_first else total}
        suffixes, turns = np.zeros(total, np.int64), np.zeros(total, np.int64)
        stack, turn, count = [(0, 0, 0)], 0, 0
        while stack:
            node, depth, above = stack.pop()
            turn = turn if above is None else above
            depth += self.end[node] - self.start[node]
            below = self.children[node]
            if not below:
                suffixes[count], turns[count] = total - depth, turn
                count += 1
                continue
            first, *others = sorted(below, key=lambda s: rank.get(s, s))
            stack += [(below[s], depth, depth) for s in reversed(others)]
            stack.append((below[first], depth, None))
        return suffixes, turns


class Extension:
    """How many symbols two suffixes share, in constant time: the least turn between their places in the tour."""

    def __init__(self, suffixes: np.ndarray, turns: np.ndarray):
        self.place = np.empty(len(suffixes), np.int64)
        self.place[suffixes] = np.arange(len(suffixes))
        self.least = [turns.astype(np.int32)]
        step = 1
        while 2 * step <= len(turns):
            self.least.append(np.minimum(self.least[-1][:-step], self.least[-1][step:]))
            step *= 2

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """For suffixes `a` and `b`, which differ pairwise."""
        low, high = np.minimum(self.place[a], self.place[b]) + 1, np.maximum(self.place[a], self.place[b]) + 1
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(a), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.least[k][low[at]], self.least[k][high[at] - (1 << k)])
        return found


def _roots(suffixes: np.ndarray) -> np.ndarray:
    """Length of the longest Lyndon word at each position: the way to the next smaller suffix."""
    place = np.empty(len(suffixes), np.int64)
    place[suffixes] = np.arange(len(suffixes))
    place = place.tolist()
    lengths, waiting = np.zeros(len(place), np.int64), []
    for position, own in enumerate(place):
        while waiting and place[waiting[-1]] > own:
            earlier = waiting.pop()
            lengths[earlier] = position - earlier
        waiting.append(position)
    return lengths[:-1]


def tree_runs(codes: list[int]) -> np.ndarray:
    """Rows (start, length, period) of all runs in a list of whole numbers from 0 up."""
    size, end = len(codes), max(codes) + 1
    tree = SuffixTree([*codes, end])
    suffixes, turns = tree.tour()
    right = Extension(suffixes, turns)
    left = Extension(*SuffixTree([*reversed(codes), end]).tour())
    found = []
    # The second order is the first one reversed, with the end of the text again before all others.
    for period in (_roots(suffixes), _roots(tree.tour(end_first=False)[0][::-1])):
        at = np.flatnonzero((period > 0) & (period * MIN_REPEATS <= size))
        period = period[at]
        before = left.shared(size - at, size - at - period)
        length = before + period + right.shared(at, at + period)
        runs = np.stack([at - before, length, period], axis=1)
        found.append(runs[(length >= MIN_LENGTH) & (length >= MIN_REPEATS * period)])
    return np.unique(np.concatenate(found), axis=0)


def _stretches(codes: np.ndarray) -> list[tuple[int, int]]:
    """Parts of a text that hold all of its runs.

    Every group of MIN_LENGTH / MIN_REPEATS words in a run stands in it again, one
    period away.  So runs lie where groups that repeat follow each other, and a
    run that could go on beyond such a part would have made it longer.
    """
    group = MIN_LENGTH // MIN_REPEATS
    if len(codes) < MIN_LENGTH:
        return []
    mixed = (codes.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(32)
    places = len(codes) - group + 1
    hashes = np.zeros(places, np.uint64)
    for i in range(group):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + mixed[i : i + places]
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order[1:]] == hashes[order[:-1]])
    if not len(same):
        return []
    again = np.zeros(places + 2, np.int8)
    again[order[same] + 1] = again[order[same + 1] + 1] = 1
    edges = np.flatnonzero(np.diff(again))
    return [(a, b + group - 1) for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()) if b + group - 1 - a >= MIN_LENGTH]


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a list of words, by start, then period."""
    known: dict = {}
    codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    return sorted((a + start, length, period) for a, b in _stretches(codes) for start, length, period in tree_runs(codes[a:b].tolist()).tolist())


def _collapse(text: str) -> tuple:
    words = text.encode().split()
    runs = find_runs(words)
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept)]
    strongest = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2])) if runs else None
    named = [dict(zip(("start", "length", "period"), r)) if r else None for r in (strongest, *runs)]
    return named[1:], named[0], b" ".join(words).decode()


def collapse_runs(docs: DataFrame, carry: tuple = ("doc_id",), text: str = "text") -> DataFrame:
    """Find the runs of each text and cut each down to its first period.

    A run is a stretch of words in which words one period apart are equal, which
    no neighbour continues, of at least MIN_LENGTH words and MIN_REPEATS periods.
    Words are separated by ASCII white space.  One row per document: the columns
    `carry`; `runs`, an array of (start, length, period) in words, by start;
    `strongest`, the run with the most periods (ties: the first, then the
    shortest period), or null; `collapsed`, the words that stay, joined by single
    spaces.  A word goes if it lies in any run behind that run's first period.  A
    null or empty text has no runs and stays empty.
    """
    run = "struct<start: long, length: long, period: long>"

    def make():
        return lambda texts: (None, list(zip(*map(_collapse, texts))))

    return map_texts(docs, text, [F.col(c) for c in carry], f"runs array<{run}>, strongest {run}, collapsed string", make)
