"""The vectors with the highest inner products for many queries, exactly.

Vectors are packed into M-trees (:mod:`cohortlake.llm.mtree`), one for each
block of rows, and stored. Queries go to all tasks in chunks of bounded size,
and a task keeps only the best answers of each query over all its trees.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.mtree import Best, MTree
from cohortlake.llm.shared import stored
from cohortlake.llm.vectors import integers, matrix, packed, spread_out, usable_vectors

#: Vectors in one tree.
BLOCK_ROWS = 16384
#: Queries that are sent to the tasks at once, in bytes, and those that search a tree together.
QUERY_BYTES, QUERY_ROWS = 32 << 20, 2048
RESULT = "query_id long, rank int, vec_id long, score long"
_ARRAYS = {"vectors": np.int64, "origin": np.int64, "nodes": np.int64, "radius": float, "from_parent": float, "from_page": float}


def _distinct(x: np.ndarray, ids: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct vectors, and the ``most`` lowest ids of each with the borders between them: higher ids never get into an answer."""
    order = np.argsort(ids, kind="stable")
    x, ids = np.ascontiguousarray(x[order]), ids[order]
    _, first, which = np.unique(x.view(np.dtype((np.void, x.shape[1] * 8))).ravel(), return_index=True, return_inverse=True)
    by_vector = np.argsort(which, kind="stable")
    sizes = np.bincount(which)
    rank = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return x[first], ids[by_vector[rank < most]], np.append(0, np.cumsum(np.minimum(sizes, most)))


def top_products(table: DataFrame, queries: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", count: int = 10, scale: float = 1024) -> DataFrame:
    """The ``count`` rows of ``table`` with the highest inner products for each row of ``queries``.

    Columns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner
    product of the integer vectors). Of equal scores the lower ids come first.
    A query never finds rows with its own id, and gets fewer answers where the
    table has no more rows. Ids are whole numbers; rows without one take no part,
    nor do vectors that are NULL, hold NULL or non-finite entries or differ in
    length from most others. Equal rows of ``queries`` count once.
    """
    spark = table.sparkSession
    usable, length = usable_vectors(table.where(F.col(f"`{id_column}`").isNotNull()), vector_column, id_column)
    asked, asked_length = usable_vectors(queries.where(F.col(f"`{id_column}`").isNotNull()), vector_column, id_column)
    if not length or asked_length != length:
        return spark.createDataFrame([], RESULT)

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for x, ids in zip(*batch.columns):
                vectors, names, starts = _distinct(matrix(x, length), ids.values.to_numpy(), count + 1)
                tree = MTree.build(vectors)
                arrays = {name: getattr(tree, name).astype(kind) for name, kind in _ARRAYS.items()} | {"names": names, "starts": starts}
                yield pa.RecordBatch.from_pydict({name: pa.array([array.tobytes()], pa.binary()) for name, array in arrays.items()} | {"longest": [tree.longest]})

    columns = ", ".join([f"{name} binary" for name in (*_ARRAYS, "names", "starts")])
    blocks = packed(usable.select("_vector", F.col(f"`{id_column}`").cast("long").alias("_id")), length, scale, BLOCK_ROWS)
    forest = stored(spread_out(blocks).mapInArrow(plant, f"{columns}, longest double"), "metric-trees")

    asked = stored(asked.select("_vector", F.col(f"`{id_column}`").cast("long").alias("_id")).distinct(), "vector-queries")
    chunks = -(-asked.count() * length * 8 // QUERY_BYTES)
    found = [_search(forest, asked.where(F.pmod(F.xxhash64("_id"), F.lit(chunks)) == chunk), length, count, scale) for chunk in range(chunks)]
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _search(forest: DataFrame, asked: DataFrame, length: int, count: int, scale: float) -> DataFrame:
    """The best answers of each task for one chunk of queries, as a stored table."""
    rows = asked.toArrow().combine_chunks().to_batches()
    if not rows:
        return forest.sparkSession.createDataFrame([], "query_id long, vec_id long, score long")
    shared = forest.sparkSession.sparkContext.broadcast((integers(rows[0], scale, length), rows[0].column(1).to_numpy()))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        x, ids = shared.value
        parts = [(x[i : i + QUERY_ROWS], Best(ids[i : i + QUERY_ROWS], count)) for i in range(0, len(ids), QUERY_ROWS)]
        for batch in batches:
            for values in batch.to_pylist():
                arrays = {name: np.frombuffer(values[name], kind) for name, kind in _ARRAYS.items()}
                arrays |= {"vectors": arrays["vectors"].reshape(-1, length), "nodes": arrays["nodes"].reshape(-1, 4)}
                tree = MTree(**arrays, longest=values["longest"])
                names, starts = (np.frombuffer(values[name], np.int64) for name in ("names", "starts"))
                for queries, best in parts:
                    best.look_in(names, starts)
                    tree.search(queries, best)
        for i, (_, best) in enumerate(parts):
            row, place = np.nonzero(best.scores != Best.NONE)
            yield pa.RecordBatch.from_pydict({"query_id": ids[i * QUERY_ROWS + row], "vec_id": best.ids[row, place], "score": best.scores[row, place]})

    return stored(forest.mapInArrow(task, "query_id long, vec_id long, score long"), "vector-answers")
