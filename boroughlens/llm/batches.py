"""Arrow-batched Python over document texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from boroughlens import session

#: Bytes of text handled at once; a longer text forms a slice of its own.
SLICE_BYTES = 4 << 20


def slices(batch: pa.RecordBatch, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch, whose last column is the text, into runs of about `size` bytes."""
    ends = np.cumsum(pc.binary_length(batch.column(batch.num_columns - 1)).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def map_texts(
    docs: DataFrame,
    text: str | Column,
    carry: Sequence[Column],
    outputs: str,
    make: Callable[[], Callable[..., tuple]],
    beside: Sequence[Column] = (),
) -> DataFrame:
    """Run Python over the texts of `docs`, in slices of bounded size.

    `make` is called once in each task and returns a function of a list of
    texts (null comes as an empty text).  That function returns a pair: the
    position in the list that each result row belongs to, or None if there is
    one row for each text in order; and a list with the values of each column
    of `outputs` (a DDL string).  Result rows begin with the `carry` columns.
    The columns `beside` go to the function as further lists.
    """
    session.prepare(docs.sparkSession)
    text = F.col(text) if isinstance(text, str) else text
    source = docs.select(*carry, *(c.alias(f"beside_{i}") for i, c in enumerate(beside)), F.coalesce(text, F.lit("")).alias("text_"))
    carried = len(source.columns) - len(beside) - 1
    schema = StructType(source.schema.fields[:carried] + StructType.fromDDL(outputs).fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = make()
        types = to_arrow_schema(schema)
        for batch in batches:
            for part in slices(batch):
                *more, texts = (c.to_pylist() for c in part.columns[carried:])
                rows, columns = compute(texts, *more)
                kept = part.columns[:carried]
                if rows is not None:
                    take = pa.array(rows, pa.int64())
                    kept = [c.take(take) for c in kept]
                made = [c if isinstance(c, pa.Array) else pa.array(c, types.field(len(kept) + i).type) for i, c in enumerate(columns)]
                yield pa.RecordBatch.from_arrays([*kept, *made], names=types.names)

    return source.mapInArrow(run, schema)


def text_key(*columns: Column) -> Column:
    """A 128-bit hash of some columns: rows with equal texts share results through it, whatever their ids."""
    return F.struct(F.xxhash64(*columns).alias("a"), F.xxhash64(F.lit(1), *columns).alias("b"))


def others(docs: DataFrame, text: str) -> Column:
    """All columns but the text as one, whatever their names."""
    return F.struct(*([F.col(c) for c in docs.columns if c != text] or [F.lit(None).alias("none")]))
