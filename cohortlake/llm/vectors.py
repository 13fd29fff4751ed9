"""Tables of embeddings as blocks of integer vectors that NumPy reads without copying.

A vector takes part if it and all its entries are known and finite and it has
the most common length (the longer one of two equally common). Entries become
``floor(scale * entry)``, so sums and products of vectors are exact and do not
depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vector_column: str, *others: str) -> tuple[DataFrame, int]:
    """``(_vector, *others)`` of the vectors that take part, and their length (0: there are none)."""
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    named = table.select(vector.alias("_vector"), *[F.col(f"`{name}`") for name in others])
    finite = F.forall("_vector", lambda c: c.isNotNull() & (F.abs(c) < F.lit(float("inf"))))
    whole = named.where(F.col("_vector").isNotNull() & finite & (F.size("_vector") > 0))
    lengths = whole.groupBy(F.size("_vector").alias("n")).count()
    common = lengths.orderBy(F.col("count").desc(), F.col("n").desc()).first()
    length = common["n"] if common else 0
    return whole.where(F.size("_vector") == length), length


def integers(batch: pa.RecordBatch, scale: float, length: int) -> np.ndarray:
    """The vectors of an Arrow batch as a matrix of ``floor(scale * entry)``."""
    column = batch.column(batch.schema.get_field_index("_vector"))
    return np.floor(column.flatten().to_numpy(zero_copy_only=False) * scale).astype(np.int64).reshape(-1, length)


def packed(usable: DataFrame, length: int, scale: float, block_rows: int) -> DataFrame:
    """One row for each block of about ``block_rows`` vectors: ``x`` (the integer matrix as bytes) and a list for each other column."""
    others = [field for field in usable.schema if field.name != "_vector"]

    def block(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        whole = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(whole)], pa.int32()), whole.column(field.name)) for field in others]
        return pa.RecordBatch.from_arrays([pa.array([integers(whole, scale, length).tobytes()], pa.binary()), *lists], ["x", *[field.name for field in others]])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held, rows = [*held, batch], rows + batch.num_rows
            if rows >= block_rows:
                yield block(held)
                held, rows = [], 0
        if rows:
            yield block(held)

    return usable.mapInArrow(task, ", ".join(["x binary", *[f"`{field.name}` array<{field.dataType.simpleString()}>" for field in others]]))


def spread_out(blocks: DataFrame) -> DataFrame:
    """Blocks dealt out to all tasks, for work that takes far longer than reading them."""
    return blocks.repartition(int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def matrix(value: pa.Scalar, length: int, dtype=np.int64) -> np.ndarray:
    """A matrix that was stored as bytes."""
    return np.frombuffer(value.as_buffer(), dtype).reshape(-1, length)


def summed(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None], kind: str = "double") -> np.ndarray | None:
    """Sum of one array per task, added up on the executors; None without any.

    Only the sum reaches the driver, so the arrays' length must not depend on
    the number of rows.
    """

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = partial(batches)
        if found is not None:
            yield pa.RecordBatch.from_pydict({"place": np.arange(found.size, dtype=np.int32), "value": found.ravel()})

    total = rows.mapInArrow(task, f"place int, value {kind}").groupBy("place").agg(F.sum("value").alias("value"))
    found = total.toPandas().sort_values("place")["value"].to_numpy()
    return found if len(found) else None
