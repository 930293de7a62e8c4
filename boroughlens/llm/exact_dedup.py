"""Identical documents, found by progressive refinement.

Texts are first grouped by length, then by a hash of their beginning, and only
those that still share a group are hashed in full.
Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Characters of a text that the second step reads.
PREFIX_CHARS = 256
#: Slots of the table that tells which texts the third step reads.
SLOTS = 1 << 20


def _slot(length: Column, prefix: Column) -> Column:
    return F.pmod(F.xxhash64(length, prefix), F.lit(SLOTS))


def _suspect_slots(keyed: DataFrame) -> Column:
    """A bit for each slot: set if texts of equal length and beginning fall into it.

    The table has a fixed size.  Two different groups may share a slot, which
    only makes the last step read a text in vain.
    """
    lengths = keyed.groupBy("length_").count().where("count > 1").select("length_")
    slots = (
        keyed.join(lengths, "length_", "left_semi")
        .groupBy("length_", "prefix_").count().where("count > 1")
        .select(_slot(F.col("length_"), F.col("prefix_")).alias("slot"))
    )
    words = slots.groupBy(F.expr("slot div 64").alias("id")).agg(F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    every = keyed.sparkSession.range(SLOTS // 64).join(words, "id", "left")
    return every.agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("bits", F.lit(0)).alias("bits")))).getField("bits")).scalar()


def mark_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text", columns: tuple[str, ...] = ("*",)) -> DataFrame:
    """`docs` as a column ``row`` with its class of equal texts beside it.

    Columns: row (struct of the chosen `columns` of `docs`, whatever their
    names; without the text, no text is shuffled),
    class_key (equal for equal texts only), keep_id (the largest `id` among
    them), group_size, kept (whether this row has that id).  A null text equals
    an empty one.  Rows that repeat an id with the same text count as copies and
    are kept or dropped together; `drop_duplicates` keeps one of them.  A row
    without an id stays only if no copy has one.
    """
    content = F.coalesce(F.col(text), F.lit(""))
    keyed = docs.select(
        F.struct(*columns).alias("row"),
        F.col(id).alias("id_"),
        F.octet_length(content).alias("length_"),
        F.xxhash64(F.left(content, F.lit(PREFIX_CHARS))).alias("prefix_"),
        content.alias("content_"),
    )
    slot = _slot(F.col("length_"), F.col("prefix_"))
    word = F.get(_suspect_slots(keyed.select("length_", "prefix_")), F.expr(f"cast(pmod(xxhash64(length_, prefix_), {SLOTS}) div 64 as int)"))
    suspect = F.getbit(word, (slot % 64).cast("int")) == 1
    keyed = keyed.select(
        "row", "id_",
        F.when(suspect, F.sha2("content_", 256)).otherwise(F.concat_ws(":", "length_", "prefix_")).alias("class_key"),
    )
    groups = keyed.groupBy("class_key").agg(F.max("id_").alias("keep_id"), F.count("*").alias("group_size")).where("group_size > 1")
    return keyed.join(groups, "class_key", "left").select(
        "row", "class_key",
        F.coalesce("keep_id", "id_").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.col("id_").eqNullSafe(F.coalesce("keep_id", "id_")).alias("kept"),
    )


def drop_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of `docs` for each distinct text, that with the largest `id`."""
    one = Window.partitionBy("class_key").orderBy("keep_id")
    return (
        mark_duplicates(docs, id, text).where("kept")
        .withColumn("copy", F.row_number().over(one)).where("copy = 1")
        .select("row.*")
    )
