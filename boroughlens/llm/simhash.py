"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's
word shingles.  Documents whose fingerprints differ in few bits are linked.
Candidates meet in buckets of equal bit blocks.  There, the fingerprints are
stored as bit planes, so that one bitwise operation advances the distances of
many pairs at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts, text_key
from boroughlens.llm.components import components
from boroughlens.llm.storage import land

BITS = 64
SEED = 42
#: Shingles whose hashes are counted at once.
BLOCK = 1 << 15
#: Fingerprints of a bucket that are compared as one group; larger buckets are split.
TILE = 4096
#: Fingerprints that a task holds while it compares.
HELD = 1 << 16


def fingerprint(text: str, shingle: int = 3) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words."""
    words = text.encode().lower().split()  # bytes: only A-Z and ASCII white space count
    if not words:
        return 0
    if len(words) < shingle:
        words, shingle = [b" ".join(words)], 1
    total, votes = len(words) - shingle + 1, np.zeros(BITS, np.int64)
    for start in range(0, total, BLOCK):
        part = words[start : start + min(BLOCK, total - start) + shingle - 1]
        hashes = b"".join([xxhash.xxh64_digest(b" ".join(s), SEED) for s in zip(*(part[i:] for i in range(shingle)))])
        votes += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """Rows (`id`, fingerprint long), one for each row of `docs`."""
    return map_texts(docs, text, [F.col(id)], "fingerprint long", lambda: lambda texts: (None, [[fingerprint(t, shingle) for t in texts]]))


def near(values: np.ndarray, run: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions of one run whose values differ in at most `radius` bits.

    `values`: unsigned 64-bit integers; `run`: the run of each, with longer runs
    first.  Each step compares all positions with those `step` further on.
    """
    sizes = np.bincount(run)
    bits = np.unpackbits(values.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).T
    planes = [np.packbits(bits[:, k:], axis=1) for k in range(8)]  # shifted by 0 to 7 positions
    levels = max(1, radius.bit_length())
    start = (1 << levels) - 1 - radius  # so that a counter overflows just beyond the radius
    for step in range(1, int(sizes.max(initial=0))):
        count = int(sizes[sizes > step].sum())
        if not count:
            break
        width, skip = (count + 7) // 8, step // 8
        apart = np.ones(width * 8, np.uint8)
        other = run[step : step + count]
        apart[: len(other)] = run[: len(other)] != other
        over = np.packbits(apart)
        ones = np.full(width, 255, np.uint8)
        counter = [ones if start >> k & 1 else np.zeros(width, np.uint8) for k in range(levels)]
        here, there = planes[0][:, :width], planes[step % 8][:, skip : skip + width]
        size = there.shape[1]
        for bit in range(BITS):
            carry = here[bit].copy()
            carry[:size] ^= there[bit]
            for k in range(levels):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            over = over | carry
            if bit % 8 == 7 and (over == 255).all():
                break  # every pair of this step is too far apart
        else:
            found = np.flatnonzero(np.unpackbits(~over))
            yield found, found + step


def _linked(values: np.ndarray, run: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join each value to the first of its group within its run."""
    order = np.lexsort((run, -np.bincount(run)[run]))
    values = values[order]
    _, first, run = np.unique(run[order], return_index=True, return_inverse=True)
    rank = np.empty(len(first), np.int64)
    rank[np.argsort(first)] = np.arange(len(first))
    run = rank[run]
    begin = np.sort(first)
    end = np.append(begin[1:], len(run))
    label = np.arange(len(run))
    for left, right in near(values, run, radius):
        apart = label[left] != label[right]
        for i, j in zip(left[apart].tolist(), right[apart].tolist()):
            a, b = label[i], label[j]
            if a != b:
                own = label[begin[run[i]] : end[run[i]]]
                own[own == max(a, b)] = min(a, b)
    joined = label != np.arange(len(run))
    return values[joined], values[label[joined]]


def _compare(radius: int):
    """Compare the fingerprints of each bucket; buckets arrive as runs of equal `bucket`."""

    def links(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        bucket, values = (np.concatenate(x) for x in zip(*held))
        edge = np.append(True, bucket[1:] != bucket[:-1])
        run = np.cumsum(edge) - 1
        shared = np.bincount(run)[run] > 1
        a, b = np.empty(0, np.uint64), np.empty(0, np.uint64)
        if shared.any():
            a, b = _linked(values[shared], np.unique(run[shared], return_inverse=True)[1], radius)
        return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            bucket, values = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
            held.append((bucket, values))
            size += len(bucket)
            if size >= HELD and len(bucket):
                bucket, values = (np.concatenate(x) for x in zip(*held))
                cut = int(np.flatnonzero(bucket != bucket[-1])[-1]) + 1 if (bucket != bucket[-1]).any() else 0
                if cut:
                    yield links([(bucket[:cut], values[:cut])])
                held, size = [(bucket[cut:], values[cut:])], len(bucket) - cut
        if size:
            yield links(held)

    return run


def near_links(values: DataFrame, radius: int) -> DataFrame:
    """Links (a, b) between distinct fingerprints at `radius` or fewer bits, enough to connect each group.

    The 64 bits are cut into `radius` + 2 blocks.  Two fingerprints within the
    radius agree on two whole blocks at least, so each goes into one bucket for
    every pair of blocks.  A bucket above `TILE` fingerprints is dealt into
    tiles, and every two tiles meet in a group of their own.
    """
    edges = [BITS * i // (radius + 2) for i in range(radius + 3)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in pair) for pair in combinations(range(radius + 2), 2)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    rows = values.select("fingerprint", F.explode(keys).alias("bucket"))
    large = rows.groupBy("bucket").count().where(F.col("count") > TILE).select("bucket", F.ceil(F.col("count") / TILE).alias("tiles"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("tiles"))
    dealt = (
        rows.join(large, "bucket", "left")
        .withColumn("own", own)
        .withColumn("other", F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0).cast("long"))).otherwise(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))))
        .select(
            F.when(F.col("tiles").isNull(), F.col("bucket")).otherwise(F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))).alias("bucket"),
            "fingerprint",
        )
    )
    return dealt.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(_compare(radius), "a long, b long")


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """Rows (`id`, fingerprint long, component_id), one for each row of `docs`.

    Documents are linked if their fingerprints differ in `radius` or fewer bits;
    component_id is the smallest `id` that a document reaches over such links.
    Texts without words, null ones included, have fingerprint 0 and are linked
    like any other.  Equal fingerprints are compared once, so large groups of
    copies cost no more than one text.
    """
    rows = land(fingerprints(docs, id, text, shingle), "fingerprints")
    distinct = rows.groupBy("fingerprint").agg(F.min(id).alias("least_"))
    joined = components(near_links(distinct.select("fingerprint"), radius)).toDF("fingerprint", "root")
    classes = distinct.join(joined, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = classes.groupBy("root").agg(F.min("least_").alias("component_id"))
    classes = classes.join(least, "root").select("fingerprint", "component_id")
    return rows.join(classes, "fingerprint").select(id, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, radius: int = 2) -> DataFrame:
    """`docs` with one row for each group of near-duplicates, that with the smallest `id`.

    Ids may be null or repeat: rows are told apart by id and text together.  A
    row without an id stays only if no row of its group has one.
    """
    key = text_key(F.col(id), F.coalesce(F.col(text), F.lit("")))
    own = F.struct(F.col(id).isNull().alias("unnamed"), F.col(id).alias("id"), key.alias("key"))
    found = near_duplicates(docs.select(own.alias("own"), F.col(text).alias("text")), "own", "text", shingle, radius)
    stay = found.where("own.key = component_id.key").select(F.col("own.key").alias("key_")).distinct()
    kept = docs.withColumn("key_", key).join(stay, "key_", "left_semi")
    one = Window.partitionBy("key_").orderBy(F.lit(1))
    return kept.withColumn("copy_", F.row_number().over(one)).where("copy_ = 1").select(*docs.columns)
