"""Short codes for embeddings: each part of a vector is replaced by the number of its nearest codebook entry.

Codebooks come from Lloyd's algorithm. Every block of vectors gets one cover
tree for each part (:mod:`cohortlake.llm.covertree`), built once and stored.
A round then assigns whole subtrees to an entry and adds up their running
sums; only the sums of the entries leave the tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.covertree import CoverTree
from cohortlake.llm.shared import stored
from cohortlake.llm.vectors import integers, matrix, packed, spread_out, summed, usable_vectors

#: Vectors that share a set of trees. A task holds one such block at a time.
BLOCK_ROWS = 16384


def _padded(x: np.ndarray, parts: int) -> np.ndarray:
    """Vectors with zeros appended until all parts are equally long."""
    return np.pad(x, ((0, 0), (0, -x.shape[1] % parts)))


def _cut(x: np.ndarray, parts: int) -> list[np.ndarray]:
    return [np.ascontiguousarray(part) for part in np.hsplit(x, parts)]


def _bytes(arrays: list[np.ndarray]) -> pa.Array:
    """One row that holds a list of arrays as bytes."""
    return pa.array([[array.tobytes() for array in arrays]], pa.list_(pa.binary()))


def _trees(row: dict[str, pa.Scalar], parts: list[np.ndarray]) -> Iterator[tuple[np.ndarray, CoverTree]]:
    stored_arrays = zip(row["orders"].values, row["nodes"].values, row["radii"].values)
    for points, (order, nodes, radius) in zip(parts, stored_arrays):
        yield points, CoverTree(matrix(order, 1)[:, 0], matrix(nodes, 4), matrix(radius, 1, float)[:, 0])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: column[i] for name, column in zip(batch.schema.names, batch.columns)}


def _first_entries(usable: DataFrame, id_column: str, entries: int, parts: int, length: int, scale: float) -> list[np.ndarray]:
    """The parts of the vectors with the smallest ids, as codebooks."""
    first = usable.orderBy(F.col(id_column).asc_nulls_last(), "_vector").limit(entries).select("_vector").toArrow()
    rows = np.concatenate([integers(batch, scale, length) for batch in first.combine_chunks().to_batches()])
    return _cut(_padded(rows, parts), parts)


def encode(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", group_column: str = "label", parts: int = 16,
           entries: int = 64, rounds: int = 2, scale: float = 256) -> DataFrame:
    """The code of every vector, with its error and the codebooks' checksum.

    Columns: the id, ``code`` (numbers of the nearest entries from 0, two
    hexadecimal digits for each part), ``error`` (squared distance between the
    integer vector and its entries), ``label_error`` (sum of ``error`` over all
    vectors with the same ``group_column``, NULLs together) and
    ``codebooks_sha256`` (of all entries' components, joined by commas).

    Codebooks start with the vectors of the smallest ids; with fewer vectors
    than ``entries`` they are smaller. Equally near entries: the first. An entry
    that no vector uses stays as it is. Vectors that are NULL, hold NULL or
    non-finite entries or differ in length from most others have no row. Equal
    vectors get equal codes. Where ``parts`` does not divide the length, vectors
    are padded with zeros. ``entries`` may be at most 256.
    """
    spark = table.sparkSession
    kinds = {name: table.schema[name].dataType.simpleString() for name in (id_column, group_column)}
    usable, length = usable_vectors(table, vector_column, id_column, group_column)
    usable = usable.toDF("_vector", "_id", "_group")
    if not length:
        return spark.createDataFrame([], f"`{id_column}` {kinds[id_column]}, code string, error long, label_error long, codebooks_sha256 string")
    codebooks = _first_entries(usable, "_id", entries, parts, length, scale)

    def cut(x: pa.Scalar) -> list[np.ndarray]:
        return _cut(_padded(matrix(x, length), parts), parts)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                trees = [CoverTree.build(points) for points in cut(batch.column(0)[i])]
                yield pa.RecordBatch.from_arrays([*batch.slice(i, 1).columns, *map(_bytes, ([t.order for t in trees], [t.nodes for t in trees], [t.radius for t in trees]))],
                                                 ["x", "_id", "_group", "orders", "nodes", "radii"])

    blocks = spread_out(packed(usable, length, scale, BLOCK_ROWS))
    columns = f"x binary, _id array<{kinds[id_column]}>, _group array<{kinds[group_column]}>, orders array<binary>, nodes array<binary>, radii array<binary>"
    forest = stored(blocks.mapInArrow(plant, columns), "vector-trees")

    for _ in range(rounds):
        def move(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray] = codebooks) -> np.ndarray | None:
            total = None
            for row in _rows(batches):
                found = [tree.assign(points, book)[1:] for (points, tree), book in zip(_trees(row, cut(row["x"])), codebooks)]
                sums = np.stack([np.column_stack([counts, totals]) for counts, totals in found])
                total = sums if total is None else total + sums
            return total

        sums = summed(forest, move, "long").reshape(parts, len(codebooks[0]), -1)
        counts = sums[:, :, :1]
        codebooks = list(np.where(counts > 0, sums[:, :, 1:] // np.maximum(counts, 1), np.stack(codebooks)))

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _rows(batches):
            numbers, errors = [], 0
            for (points, tree), book in zip(_trees(row, cut(row["x"])), codebooks):
                labels = tree.assign(points, book)[0]
                numbers.append(labels.astype(np.uint8))
                errors = errors + ((points - book[labels]) ** 2).sum(1)
            digits = np.column_stack(numbers).tobytes().hex()
            codes = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([row["_id"].values, row["_group"].values, pa.array(codes), pa.array(errors)], ["_id", "_group", "_code", "_error"])

    coded = stored(forest.mapInArrow(code, f"_id {kinds[id_column]}, _group {kinds[group_column]}, _code string, _error long"), "vector-codes")
    groups = coded.groupBy(F.col("_group").alias("_of")).agg(F.sum("_error").alias("_sum"))
    digest = hashlib.sha256(",".join(map(str, np.stack(codebooks).ravel().tolist())).encode()).hexdigest()
    return coded.join(groups, F.col("_group").eqNullSafe(F.col("_of"))).select(
        F.col("_id").alias(id_column), F.col("_code").alias("code"), F.col("_error").alias("error"), F.col("_sum").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))
