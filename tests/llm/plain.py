"""Plain Python versions of the corpus operators, for comparison on small inputs."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fingerprint(text: str | None, size: int = 3) -> int:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lowered)
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def near_classes(texts: dict) -> dict:
    """The smallest id that each id reaches over fingerprints at 2 or fewer bits."""
    prints = {i: fingerprint(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                a, b = find(i), find(j)
                root[max(a, b)] = min(a, b)
    return {i: (prints[i], find(i)) for i in ids}


def repeated_spans(texts: list, window: int = 35) -> list[list[str]]:
    """The words that stay in each text."""
    words = [WORD.findall(t or "") for t in texts]
    places = Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    out = []
    for w in words:
        gone = {j for i in range(len(w) - window + 1) if places[tuple(w[i : i + window])] > 1 for j in range(i, i + window)}
        out.append([x for i, x in enumerate(w) if i not in gone])
    return out


def text_counts(text: str | None) -> tuple:
    """Words, characters in words, symbols, repeated lines and words in repeated 5-word windows."""
    text = text or ""
    words, seen, dup = WORD.findall(text), set(), 0
    for line in text.split("\n"):
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    at = defaultdict(list)
    for i in range(len(words) - 4):
        at[tuple(words[i : i + 5])].append(i)
    repeated = {j for places in at.values() if len(places) > 1 for i in places for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def periodic_runs(words: list, least: int = 24, times: int = 3) -> list[tuple[int, int, int]]:
    """Start, length and period of each run, by trying every period at every place."""
    found = []
    for period in range(1, len(words) // times + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            shorter = (p for p in range(1, period) if words[start : start + length - p] == words[start + p : start + length])
            if length >= max(least, times * period) and end > start and not any(shorter):
                found.append((start, length, period))
            start = end + 1
    return sorted(found)


def divergence(docs: list[tuple], min_docs: int, top: int) -> list[tuple]:
    """Rows of the source audit for documents given as text, language and source."""
    term = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    uses, spread, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in ([x or "" for x in d] for d in docs):
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in term.findall(text)]
        groups.add((lang, source))
        uses[lang, source].update(words)
        uses[lang].update(words)
        spread[lang].update(set(words))

    def shares(counts, kept):
        total = sum(counts[t] for t in kept)
        return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

    rows = []
    for lang, source in groups:
        kept = [t for t, n in spread[lang].items() if n >= min_docs]
        own, whole = shares(uses[lang, source], kept), shares(uses[lang], kept)
        pairs = []
        for _, other in (g for g in groups if g[0] == lang and g[1] != source):
            theirs = shares(uses[lang, other], kept)
            pairs.append((other, sum(abs(own[t] - theirs[t]) for t in kept)))
        typical = [(t, own[t] - whole[t]) for t in kept if uses[lang, source][t] and own[t] > whole[t]]
        for part, found, limit in (("pair", pairs, None), ("term", typical, top)):
            found.sort(key=lambda r: (-r[1], r[0].encode()))
            rows += [(lang, source, part, item, value, rank) for rank, (item, value) in enumerate(found[:limit], 1)]
    return sorted(rows)


def without_repeated_lines(texts):
    """Texts, in order, without the lines of each pair of neighbouring lines that stands earlier without sharing a line."""
    first, out = {}, []
    for n, text in enumerate(texts):
        lines = text.split("\n")
        gone = set()
        for i, pair in enumerate(zip(lines, lines[1:])):
            if any(map(str.strip, pair)):
                at = first.setdefault(pair, (n, i))
                if at[0] < n or i > at[1] + 1:
                    gone |= {i, i + 1}
        out.append("\n".join(x for i, x in enumerate(lines) if i not in gone))
    return out
