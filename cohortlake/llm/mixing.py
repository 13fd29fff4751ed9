"""Mixing of sources to target weights that change in the course of training.

Each source has a weight and a trend. Its share of the training words at time
``t`` (0 at the start, 1 at the end) is proportional to ``1 + trend * (2t - 1)``:
a source with trend 1 starts at nothing and ends at twice its mean share, one
with trend -1 does the reverse. The integral of this schedule up to ``t`` is
the number of the source's words that training has used by then. Documents of
a source stand in a fixed random order, and a document's training position is
the time at which the cumulative demand reaches it. Sorting by position gives
the curriculum.

A source's target is its weight's part of all words, but at most ``MOST_PASSES``
times its own size; what it cannot take goes to the others by weight. A source
below its target is passed through again. The last document that a source
needs is cut where the target is reached, so the sources meet their targets to
the word.

Words are runs of anything but ASCII white space. The running sums are taken
within 1,024 parts of each source, so a source that holds most of the corpus
is spread over many tasks. Writing the mix moves texts twice, to their part and
to their position. Texts of parts that a source's target never reaches are left
out of both.

Odd rows: NULL and empty texts have size 0 and are never taken. NULL is a
source of its own and comes last. Rows that repeat a document are separate
documents. Columns named ``_mix`` are reserved; others may have any names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.shared import stored

MOST_PASSES = 3
PARTS = 1024
LOOKED_UP = 10_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """Weight, trend and target of each source (``source, source_size``), all sources together taking as many words as they hold.

    Sources by code point weigh 1, 2, 3, repeating; the light ones fade out and
    the heavy ones grow.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    weighed = sizes.withColumn("weight", (F.row_number().over(order) - 1) % 3 + 1).withColumn("trend", (F.col("weight") - 2) * 0.5)
    # In the order in which rising shares reach their limits: what is left for each source and those after it.
    reach = Window.orderBy(MOST_PASSES * F.col("source_size") / F.col("weight"), "source")
    rest = reach.rowsBetween(0, Window.unboundedFollowing)
    before = F.coalesce(F.sum(MOST_PASSES * F.col("source_size")).over(reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    everything = Window.partitionBy()
    shared = weighed.withColumn("unit", (F.sum("source_size").over(everything) - before) / F.sum("weight").over(rest))
    shared = shared.withColumn("full", MOST_PASSES * F.col("source_size") <= F.col("unit") * F.col("weight"))
    unit = F.max(F.when(~F.col("full"), F.col("unit"))).over(everything)  # the unit falls after the first source that is not full
    target = F.when(F.col("full"), (MOST_PASSES * F.col("source_size")).cast("double")).otherwise(unit * F.col("weight"))
    return shared.select("source", "source_size", "weight", "trend", target.alias("target"))


def time_of(part: Column, trend: Column) -> Column:
    """When a source has used the given part of its target: the inverse of the integrated schedule."""
    start = 1 - trend
    return F.when(trend == 0, part).otherwise((F.sqrt(start * start + 4 * trend * part) - start) / (2 * F.when(trend != 0, trend)))


def first_unused_parts(parts: DataFrame) -> DataFrame:
    """``source, unused_from``: the part of a source from which on no document is taken.

    Only the ``LOOKED_UP`` sources with the most unused words are listed, so that every task can hold the table.
    """
    unused = parts.where(F.col("part_start") >= F.round("target"))
    most = unused.groupBy("source").agg(F.min("part").alias("unused_from"), F.sum("part_size").alias("words")).orderBy(F.desc("words")).limit(LOOKED_UP)
    return most.select("source", "unused_from")


def mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source", every_text: bool = True) -> DataFrame:
    """All columns of the documents and a struct ``_mix`` with their place in the mix.

    Its fields: ``start`` (words of the source before it), ``size``,
    ``source_size``, ``target`` (of the source), ``taken``
    (words the mix takes, repeats counted), ``passes`` (words taken in each
    pass) and ``positions`` (the training position of each pass).
    Without ``every_text``, documents that are never taken may come without their text.
    """
    # The document travels in one column, so that its own columns may have any names.
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    sized = docs.select(row.alias("_row"), F.col(f"`{id_col}`").alias("_id"), F.col(f"`{source_col}`").alias("_of"), word_count(F.col(f"`{text_col}`")).alias("_size"))
    sized = sized.withColumn("_order", F.xxhash64(F.lit(7), "_id")).withColumn("_part", F.pmod(F.col("_order"), F.lit(PARTS)))
    # One column for source and part: NULL sources are equal in it, and the join below finds the documents where the window left them.
    sized = sized.withColumn("_place", F.struct(F.col("_of").alias("source"), F.col("_part").alias("part")))
    parts = sized.groupBy(F.col("_of").alias("source"), F.col("_part").alias("part")).agg(F.sum("_size").alias("part_size"))
    parts = parts.withColumn("part_start", F.sum("part_size").over(Window.partitionBy("source").orderBy("part")) - F.col("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))).withColumnRenamed("source", "_source")
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    if not every_text:
        unused = first_unused_parts(parts).withColumnRenamed("source", "_source")
        sized = sized.join(F.broadcast(unused), F.col("_of").eqNullSafe(F.col("_source")), "left")
        text = F.when(F.col("unused_from").isNull() | (F.col("_part") < F.col("unused_from")), F.col(f"_row.`{text_col}`"))
        sized = sized.withColumn("_row", F.struct(*[(text if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])).drop("_source", "unused_from")

    within = Window.partitionBy("_place").orderBy("_order", "_id", "_size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("_end", F.sum("_size").over(within))
    placed = placed.join(parts.select(F.struct("source", "part").alias("_place"), F.struct("*").alias("_s")), "_place")
    start = F.col("_s.part_start") + F.col("_end") - F.col("_size")
    size, target, whole = F.col("_s.source_size"), F.col("_s.target"), F.round("_s.target").cast("long")
    starts = [start + k * size for k in range(MOST_PASSES)]
    passes = [F.greatest(F.least(whole - s, F.col("_size")), F.lit(0)).cast("long") for s in starts]
    positions = [F.when(p > 0, time_of(F.least(s / target, F.lit(1.0)), F.col("_s.trend"))) for s, p in zip(starts, passes, strict=True)]
    place = F.struct(start.alias("start"), F.col("_size").alias("size"), size.alias("source_size"), target.alias("target"), sum(passes[1:], passes[0]).alias("taken"), F.array(*passes).alias("passes"), F.array(*positions).alias("positions"))
    return placed.select(*(F.col(f"_row.`{c}`") for c in docs.columns), place.alias("_mix"))


def _readings(docs: DataFrame, id_col: str, text_col: str, source_col: str) -> DataFrame:
    """``_row, _mix, _position``, sorted by position: one row for each pass that takes a document, cut where the target is reached.

    A document that no pass takes comes once, without text and position.
    """
    turns = F.filter(F.arrays_zip(F.col("_mix.passes").alias("words"), F.col("_mix.positions").alias("position")), lambda turn: turn["words"] > 0)
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    each = mix(docs, id_col, text_col, source_col, every_text=False).select(row.alias("_row"), "_mix", F.explode_outer(turns).alias("_pass"))
    text = F.col(f"_row.`{text_col}`")
    words = F.regexp_extract_all(text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    cut = F.when(F.col("_pass.words") < F.col("_mix.size"), F.array_join(F.slice(words, F.lit(1), F.col("_pass.words").cast("int")), "")).when(F.col("_pass").isNotNull(), text)
    row = F.struct(*[(cut if c == text_col else F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])
    ordered = each.select(row.alias("_row"), F.col("_mix").dropFields("taken", "passes", "positions").alias("_mix"), F.col("_pass.position").alias("_position"), F.col(f"_row.`{id_col}`").alias("_id"))
    return ordered.repartitionByRange("_position", "_id").sortWithinPartitions("_position", "_id").drop("_id")


def curriculum(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The training documents, sorted by position over all partitions, with the columns of ``docs``.

    A document comes once for each pass that takes it, and is cut where its source's target is reached.
    """
    taken = _readings(docs, id_col, text_col, source_col).where("_position IS NOT NULL")
    return taken.select(*(F.col(f"_row.`{c}`") for c in docs.columns))


def mix_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Write the mixed training texts in their order, and report what they hold of each document.

    Returns the id, ``size``, ``source_size``, ``target``, ``taken`` (words of
    the document in the written texts) and ``first_position``.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys((id_col, text_col, source_col))))
    written = stored(_readings(docs, id_col, text_col, source_col), "mix")
    columns = [id_col, "size", "source_size", "target", "taken", "first_position"]
    rows = written.select(F.col(f"_row.`{id_col}`").alias("id"), F.col(f"_row.`{source_col}`").alias("source"), "_mix.start", "_mix.size", "_mix.source_size", "_mix.target",
                          word_count(F.col(f"_row.`{text_col}`")).alias("words"), F.col("_position").alias("position"))
    # Where it starts in its source tells a document from others with its id, as long as it has words.
    found = rows.where("position IS NOT NULL").groupBy("source", "start", "id", "size", "source_size", "target").agg(F.sum("words").alias("taken"), F.min("position").alias("first_position"))
    found = found.select("id", *columns[1:]).union(rows.where("position IS NULL").select("id", "size", "source_size", "target", "words", "position"))
    return found.withColumnRenamed("id", id_col)
