"""Toxic texts and the sentences that make them so, learned from labels of whole texts.

A label says that some sentence of a text is toxic, not which.  Every sentence
gets a probability from its words, and a text is toxic unless all of its
sentences are clean (a noisy-or).  The word weights are fitted so that these
combined probabilities meet the labels; the sentences' own probabilities then
point to the offending ones.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts, text_key
from boroughlens.llm.storage import land

#: Distinct texts of each label that are learned from, at most, and characters of the longest.
SAMPLE = 2000
LONGEST = 10_000
#: Log-odds that a sentence is toxic before its words count.
BIAS = -3.0
#: A word gets a weight if chance explains its share of toxic texts with a probability below exp(-SURE), over all words together.
SURE = 3.0
STEPS = 300
#: What a telling word weighs before the fit, and how strongly its weight is pulled there.
PRIOR = 4.0
RIDGE = 1e-4
SENTENCE = regex.compile(r"[^.!?。！？\n]+")
WORD = regex.compile(r"[\p{L}\p{M}\p{N}]+")


class Model(NamedTuple):
    weights: dict[str, float]  # of each word that counts
    leak: float  # probability of the toxic label for a text without any toxic sentence

    def sentences(self, text: str) -> list[dict]:
        """Start, length and probability of each sentence that holds a weighted word."""
        found = []
        for match in SENTENCE.finditer(text):
            total = sum(self.weights[w] for w in self.weights.keys() & WORD.findall(match[0].lower()))
            if total:
                found.append({"start": match.start(), "length": match.end() - match.start(), "score": 1 / (1 + math.exp(-BIAS - total))})
        return found

    def judge(self, text: str) -> tuple[float, list]:
        """Probability that the text is toxic, and its sentences that are likelier toxic than not."""
        scored = self.sentences(text)
        clean = (1 - self.leak) * math.prod(1 - s["score"] for s in scored)
        return 1 - clean, [s for s in scored if s["score"] >= 0.5]


def _telling(split: list[list[set]], labels: np.ndarray, share: float) -> list[str]:
    """Words that toxic texts hold more often than chance explains.  A sentence that several texts share counts once."""
    seen: set = set()
    held = []
    for sentences in split:
        new = {frozenset(s) for s in sentences} - seen
        seen |= new
        held.append(set().union(*new))
    texts = Counter(w for words in held for w in words)
    toxic = Counter(w for words, label in zip(held, labels) if label for w in words)
    found = []
    for word, k in toxic.items():
        n = texts[word]
        odds = k * np.log(k / (n * share)) + ((n - k) * np.log((n - k) / (n * (1 - share))) if n > k else 0)
        if k > n * share and odds > np.log(len(texts)) + SURE:
            found.append(word)
    return sorted(found)


def train(texts: list[str], toxic: list[bool], weights: list[float] | None = None) -> Model:
    """Fit the noisy-or of the sentences to the labels of the texts, by gradient steps on their likelihood.

    `weights` says how many texts each one stands for.  Texts of one kind only
    give a model that expects that kind everywhere.
    """
    labels = np.array(toxic, bool)
    mass = np.ones(len(labels)) if weights is None else np.array(weights, float)
    if not labels.any() or labels.all():
        return Model({}, float(labels.any()))
    mass /= mass.sum()
    split = [[set(WORD.findall(s.lower())) for s in SENTENCE.findall(t)] for t in texts]
    words = _telling(split, labels, labels.mean())
    place = {w: i for i, w in enumerate(words)}
    owner, at, word = [], [], []
    for text, sentences in enumerate(split):
        for known in filter(None, (place.keys() & s for s in sentences)):
            at += [len(owner)] * len(known)
            word += map(place.get, known)
            owner.append(text)
    owner, at, word = (np.array(x, np.int64) for x in (owner, at, word))
    # One weight for each word, then the log-odds of the leak.
    fit = np.concatenate([np.full(len(words), PRIOR), [np.log(labels @ mass / (1 - labels @ mass))]])
    mean, square = np.zeros(len(fit)), np.zeros(len(fit))
    for step in range(1, STEPS + 1):
        logit = BIAS + np.bincount(at, fit[word], len(owner))
        clean = -np.logaddexp(0, fit[-1]) - np.bincount(owner, np.logaddexp(0, logit), len(labels))
        # How a text's loss changes as the log-probability that it is clean falls.
        pull = mass * np.where(labels, -np.exp(clean) / np.maximum(-np.expm1(clean), 1e-12), 1.0)
        own = pull[owner] / (1 + np.exp(-logit))
        slope = np.concatenate([np.bincount(word, own[at], len(words)) + RIDGE * (fit[:-1] - PRIOR), [pull.sum() / (1 + np.exp(-fit[-1]))]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        fit = fit - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
    return Model(dict(zip(words, fit.tolist())), float(1 / (1 + np.exp(-fit[-1]))))


def fit(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE, longest: int = LONGEST) -> Model:
    """Learn from the documents that have a label other than null; above 0 means toxic.

    Of each kind, `sample` distinct texts of up to `longest` characters are
    used, those with the lowest hashes, each weighed by how many it stands for.
    So the driver receives at most 2 * `sample` * `longest` characters.  An id
    with several labels is toxic if one of them says so.  Without labelled texts
    every text is expected to be clean.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy(F.col(id).alias("id")).agg((F.max(label) > 0).alias("toxic"))
    rows = docs.where(F.length(text) <= longest).select(F.col(id).alias("id"), F.col(text).alias("text"), text_key(F.col(text)).alias("key"))
    distinct = rows.select("id", "key").join(known, "id").groupBy("key").agg(F.max("toxic").alias("toxic"))
    distinct = land(distinct, "labelled")
    stands = {r["toxic"]: r["count"] for r in distinct.groupBy("toxic").count().collect()}
    lowest = [distinct.where(F.col("toxic") == kind).orderBy("key").limit(sample) for kind in (True, False)]
    chosen = rows.join(F.broadcast(lowest[0].union(lowest[1])), "key").groupBy("key", "toxic").agg(F.first("text").alias("text"))
    found = chosen.orderBy("key").collect()
    return train([r["text"] for r in found], [r["toxic"] for r in found], [max(stands[r["toxic"]] / sample, 1.0) for r in found])


def score(docs: DataFrame, model: Model, carry: tuple = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: the columns `carry`, score (0 to 1) and the offending sentences.

    `sentences` holds the start, length (in characters) and probability of each
    sentence that is likelier toxic than not.  A null or empty text has none,
    and the score of a text in which nothing tells.
    """

    def make():
        return lambda texts: (None, list(zip(*map(model.judge, texts))))

    return map_texts(docs, text, [F.col(c) for c in carry], "score double, sentences array<struct<start: int, length: int, score: double>>", make)
