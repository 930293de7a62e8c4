"""Best-fit packing of tokenized documents into sequences of fixed length.

Only the counts of piece lengths are needed to decide how sequences are filled,
and there are at most `capacity` of those.  So the plan is made from that
histogram: first Martello and Toth's dominance rules fix sets that some best
solution contains, then best fit places the rest.  Spark numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boroughlens.llm.batches import map_texts
from boroughlens.llm.bpe import encoder
from boroughlens.llm.storage import land

CAPACITY = 2048


def plan(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, int, int, int, int, int]]:
    """Place `counts[length]` pieces of each length; no sequence exceeds `capacity`.

    Rows (length, first, last, times, sequence, offset): the pieces of that
    length numbered first to last lie `times` to a sequence, from number
    `sequence` on, side by side from `offset`.
    """
    left = {n: c for n, c in counts.items() if c}
    rows, given, sequences = [], defaultdict(int), 0

    def place(length: int, times: int, bins: int, sequence: int, offset: int) -> None:
        rows.append((length, given[length], given[length] + times * bins - 1, times, sequence, offset))
        given[length] += times * bins
        left[length] -= times * bins

    def smallest(skip: int) -> list[int]:
        """The three shortest pieces left, without one of length `skip`."""
        found: list[int] = []
        for n in sorted(left):
            found += [n] * min(3, left[n] - (n == skip))
            if len(found) >= 3:
                break
        return found[:3]

    def partner(length: int, room: int) -> int:
        """The longest other piece that fits into `room`, or 0."""
        return max((n for n in range(room, 0, -1) if left.get(n, 0) > (n == length)), default=0) if room > 0 else 0

    for length in sorted(left, reverse=True):
        while left[length]:
            room, mate = capacity - length, partner(length, capacity - length)
            if not mate:  # nothing fits beside it
                place(length, 1, bins := left[length], sequences, 0)
                sequences += bins
                continue
            few = smallest(length)
            only_one = len(few) < 2 or few[0] + few[1] > room
            only_two = len(few) < 3 or sum(few) > room
            if not (mate == room or only_one or only_two and mate >= _best_pair(left, length, room)):
                break
            if mate == length:
                place(length, 2, bins := left[length] // 2 if mate == room or only_one else 1, sequences, 0)
            else:
                bins = min(left[length], left[mate]) if mate == room or only_one else 1
                place(length, 1, bins, sequences, 0)
                place(mate, 1, bins, sequences, length)
            sequences += bins

    open_: dict[int, list[tuple[int, int]]] = defaultdict(list)  # by room: first sequence, number of sequences
    rooms: list[int] = []

    def keep(room: int, sequence: int, bins: int) -> None:
        if room and bins:
            if not open_[room]:
                insort(rooms, room)
            open_[room].append((sequence, bins))

    for length in sorted(left, reverse=True):
        while left[length]:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                sequence, bins = open_[room].pop()
                if not open_[room]:
                    rooms.pop(at)
            else:
                room, sequence, bins = capacity, sequences, -(-left[length] // (capacity // length))
                sequences += bins
            times = room // length
            full = min(bins, left[length] // times)
            if full:
                place(length, times, full, sequence, capacity - room)
                keep(room - times * length, sequence, full)
            rest = left[length]
            if full < bins and rest:
                place(length, rest, 1, sequence + full, capacity - room)
                keep(room - rest * length, sequence + full, 1)
                full += 1
            keep(room, sequence + full, bins - full)
    return rows


def _best_pair(left: dict[int, int], length: int, room: int) -> int:
    """The largest sum up to `room` of two pieces besides one of `length`."""
    lengths, best = sorted(n for n, c in left.items() if c > (n == length) and n < room), 0
    low, high = 0, len(lengths) - 1
    while low <= high:
        total = lengths[low] + lengths[high]
        if total > room:
            high -= 1
            continue
        if low < high or left[lengths[low]] - (lengths[low] == length) > 1:
            best = max(best, total)
        low += 1
    return best


def pieces(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """The token ids of every document and `end_id` after them, cut only if longer than `capacity`.

    Rows (`id`, piece from 0, start, length, ids_crc32) and, with `with_ids`,
    token_ids (little-endian unsigned 32-bit integers).  A null or empty text
    gives the end id alone.
    """
    end = end_id.to_bytes(4, "little")

    def make():
        encode = encoder(tokenizer).encode

        def compute(texts):
            rows, out = [], []
            for row, text in enumerate(texts):
                ids = encode(text) + end
                for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append(row)
                    out.append((k, at // 4, len(part) // 4, zlib.crc32(part), *([part] if with_ids else [])))
            return rows, list(zip(*out))

        return compute

    outputs = "piece int, start long, length long, ids_crc32 long" + ", token_ids binary" * with_ids
    return map_texts(docs, text, [F.col(id)], outputs, make)


def pack(parts: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add (sequence_id, offset) to a stored table of pieces with a column `length`.

    Sequences are gapless from offset 0.  Pieces of one length are
    interchangeable.  Counting them by hash buckets first lets each bucket
    number its own, so no task sees all pieces of a frequent length.
    """
    spark = parts.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in parts.columns if c != "token_ids"]
    dealt = parts.withColumn("bucket_", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    counts = dealt.groupBy("length", "bucket_").count()
    before = Window.partitionBy("length").orderBy("bucket_").rowsBetween(Window.unboundedPreceding, -1)
    base = counts.select("length", "bucket_", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base_"))
    totals = {r["length"]: r["count"] for r in parts.groupBy("length").count().collect()}  # at most `capacity` rows
    places = spark.createDataFrame(plan(totals, capacity), "length long, first_ long, last_ long, times_ long, sequence_ long, offset_ long")
    own = Window.partitionBy("length", "bucket_").orderBy(*order)
    ranked = dealt.withColumn("rank_", F.row_number().over(own) - 1).join(base, ["length", "bucket_"]).withColumn("rank_", F.col("rank_") + F.col("base_"))
    nth = F.col("rank_") - F.col("first_")
    return (
        ranked.join(F.broadcast(places), (ranked["length"] == places["length"]) & F.col("rank_").between(F.col("first_"), F.col("last_")))
        .select(
            *(parts_column for parts_column in (ranked[c] for c in parts.columns)),
            (F.col("sequence_") + F.floor(nth / F.col("times_"))).alias("sequence_id"),
            (F.col("offset_") + nth % F.col("times_") * ranked["length"]).alias("offset"),
        )
    )


def pack_documents(docs: DataFrame, tokenizer: str, id: str = "doc_id", text: str = "text", capacity: int = CAPACITY, end_id: int = 0, with_ids: bool = False) -> DataFrame:
    """Tokenize `docs` and pack them into as few sequences as the method finds.

    One row per piece: the columns of `pieces`, sequence_id and offset.
    Repeated rows are packed once each; an empty table gives an empty result.
    """
    return pack(land(pieces(docs, tokenizer, id, text, capacity, end_id, with_ids), "pieces"), capacity)
