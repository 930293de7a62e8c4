"""Language identification by nearest centroid.

A text is a normalised TF-IDF vector of its hashed letter trigrams.  Each
language has several centroids, found by clustering, so that kinds of text may
differ.  The language of the nearest centroid by cosine is predicted, and texts
too far from it are marked as rejected.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts, text_key

#: Slots that trigrams are hashed into.
SLOTS = 4096
#: Distinct labelled texts of a language that its centroids are clustered from, at most.
SAMPLE = 250
CLUSTERS = 3
#: Share of a centroid's own training texts that its distance limit leaves out.
REJECTED = 0.005
BLOCK = 1 << 20
OTHER = regex.compile(r"[^\p{L}\p{M}]+")


def trigrams(text: str) -> np.ndarray:
    """Counts of the text's letter trigrams (over UTF-8 bytes, with word edges) by slot."""
    counts = np.zeros(SLOTS, np.int64)
    for start in range(0, len(text), BLOCK):
        data = np.frombuffer(f" {OTHER.sub(' ', text[start : start + BLOCK].lower())} ".encode(), np.uint8).astype(np.uint32)
        codes = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(2654435761)
        counts += np.bincount(codes >> np.uint32(20), minlength=SLOTS)
    return counts


def has_letter(text: str) -> bool:
    return regex.search(r"\p{L}", text) is not None


class Model(NamedTuple):
    weights: np.ndarray  # of each slot: how rare it is
    centroids: np.ndarray
    languages: list[str]  # of each centroid
    limits: np.ndarray  # of each centroid: the lowest cosine that is accepted

    def vector(self, counts: np.ndarray) -> np.ndarray:
        vector = np.log1p(counts) * self.weights
        return vector / max(float(np.linalg.norm(vector)), 1e-12)

    def predict(self, text: str) -> tuple[str, float, bool]:
        """Language, cosine to its nearest centroid, and whether that is too low."""
        if not self.languages or not has_letter(text):
            return "und", 0.0, True
        cosines = self.centroids @ self.vector(trigrams(text))
        best = int(cosines.argmax())
        return self.languages[best], float(min(max(cosines[best], 0), 1)), bool(cosines[best] < self.limits[best])


def _cluster(vectors: np.ndarray, clusters: int) -> np.ndarray:
    """Spherical k-means from starting points that lie far apart."""
    centres = [vectors.mean(axis=0)]
    while len(centres) < min(clusters, len(vectors)):
        centres.append(vectors[np.argmin(np.max(vectors @ np.array(centres).T, axis=1))])
    centres = np.array(centres)
    for _ in range(20):
        nearest = np.argmax(vectors @ centres.T, axis=1)
        centres = np.array([vectors[nearest == k].mean(axis=0) for k in range(len(centres)) if (nearest == k).any()])
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-12)
    return centres


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", sample: int = SAMPLE, clusters: int = CLUSTERS) -> Model:
    """Learn a model from rows with a text and a language; others are ignored.

    How rare each trigram is comes from all rows.  The centroids come from
    `sample` distinct texts of each language, those with the lowest hashes, or
    from all if there are fewer.  So every language has centroids, however often
    its texts repeat, and the driver receives at most `sample` vectors of `SLOTS`
    numbers for each.  Without any labelled text no language is known.
    """
    rows = labelled.where(F.col(language).isNotNull() & F.col(text).rlike(r"\p{L}")).select(F.col(text).alias("text"), F.col(language).alias("lang"))

    def seen():
        def compute(texts):
            found = sum((trigrams(t) > 0).astype(np.int64) for t in texts)
            return np.zeros(SLOTS, np.int64), [np.arange(SLOTS), found]

        return compute

    total = rows.count()
    if not total:
        return Model(np.ones(SLOTS), np.empty((0, SLOTS)), [], np.empty(0))
    found = np.zeros(SLOTS)
    for r in map_texts(rows, "text", [], "slot int, texts long", seen).groupBy("slot").sum("texts").collect():
        found[r[0]] = r[1]
    weights = np.log((1 + total) / (1 + found)) + 1

    keyed = rows.withColumn("key", text_key("text"))
    lowest = Window.partitionBy("lang").orderBy("key")
    lowest = keyed.select("lang", "key").distinct().withColumn("nth", F.row_number().over(lowest)).where(F.col("nth") <= sample).drop("nth")
    chosen = keyed.join(F.broadcast(lowest), ["lang", "key"]).dropDuplicates(["lang", "key"])
    counts = map_texts(chosen, "text", [F.col("lang")], "counts binary", lambda: lambda texts: (None, [[trigrams(t).astype("<f4").tobytes() for t in texts]]))
    model, vectors = Model(weights, np.empty(0), [], np.empty(0)), {}
    for r in counts.orderBy("lang", F.xxhash64("counts")).collect():
        vectors.setdefault(r["lang"], []).append(model.vector(np.frombuffer(r["counts"], "<f4")))
    centroids, languages, limits = [], [], []
    for name, own in vectors.items():
        own = np.array(own)
        centres = _cluster(own, clusters)
        cosines = own @ centres.T
        for k in range(len(centres)):
            near = cosines[cosines.argmax(axis=1) == k, k]
            limits.append(float(np.quantile(near, REJECTED)) if len(near) else 0.0)
        centroids.extend(centres)
        languages += [name] * len(centres)
    return Model(weights, np.array(centroids), languages, np.array(limits))


def identify(docs: DataFrame, model: Model, carry: tuple = ("doc_id",), text: str = "text") -> DataFrame:
    """One row per document: the columns `carry`, lang_pred, score (cosine, 0 to 1) and rejected.

    Texts that are null or have no letter get ``und``, score 0, and are rejected;
    so do all texts if the model knows no language.  Every other text gets the
    language of its nearest centroid, however far that is.
    """

    def make():
        return lambda texts: (None, list(zip(*map(model.predict, texts))))

    return map_texts(docs, text, [F.col(c) for c in carry], "lang_pred string, score double, rejected boolean", make)
