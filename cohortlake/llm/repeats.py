"""Removal of long byte strings that occur more than once in a corpus.

Texts are read as UTF-8 bytes. Every byte covered by a string of ``threshold``
bytes that also starts anywhere else, in the same or another text, is removed.

The work is a radix sort of all suffixes that stops at the threshold, most
significant digit first. As suffixes that start close together share most of
their digits, they are sorted in bunches:

1. Among the first ``REACH`` positions of each window of ``threshold`` bytes,
   the one with the smallest hash is the window's anchor. Equal windows have
   their anchor at the same place, and neighbouring windows mostly share it.
   The first digit is the string that all windows of an anchor contain.
   Bunches that are alone in their digit repeat nothing and drop out.
2. The second digit is the whole string that the bunch's windows cover. Where
   it repeats, all of its windows repeat.
3. Only bunches that share the first digit and not the second, those at the
   edges of repeated passages, are opened: their windows are compared one by one.

Groups are counted with partial sums in each task, so a passage that a large
part of all texts share does not gather in one place. Digits are compared by
64-bit hashes; a false match needs two of them to collide at once.

Odd rows: a NULL text is empty. Texts below the threshold are kept whole.
Rows that repeat a text repeat all of its strings. Texts are told apart by
their content, so ids may be NULL or repeat. Only the id and text columns are
read, so other columns may have any names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.keyfilter import maybe_in
from cohortlake.llm.shared import stored
from cohortlake.llm.textarrays import RangeHashes, text_blocks

REACH = 256
GRAM = 32
_CHUNK = 1 << 21
_PLACE_BITS = np.uint64(23)


def _pieces(data: np.ndarray, offsets: np.ndarray, threshold: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """``(text index, start in it, bytes, offsets)``; a very long text comes in pieces that share no window."""
    if len(data) <= 2 * _CHUNK:
        yield 0, 0, data, offsets
        return
    for i in range(len(offsets) - 1):
        for start in range(offsets[i], offsets[i + 1], _CHUNK):
            piece = data[start : min(start + _CHUNK + threshold - 1, offsets[i + 1])]
            yield i, start - int(offsets[i]), piece, np.array([0, len(piece)])


def bunches(data: np.ndarray, offsets: np.ndarray, threshold: int) -> tuple[np.ndarray, ...]:
    """``(text index, first window, last window, first digit, second digit)`` of all bunches; windows are named by their start."""
    hashes = RangeHashes(data)
    positions = np.arange(len(data))
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    windows = np.flatnonzero(positions + threshold <= offsets[text + 1])
    if not len(windows):
        return (windows,) * 5
    grams = np.arange(len(data) - GRAM + 1)
    least = hashes(grams, grams + GRAM) >> _PLACE_BITS << _PLACE_BITS | grams.astype(np.uint64)
    step = 1
    while step < REACH:  # least[i] is the smallest of grams i to i + 2 * step
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    anchor = (least[windows] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    new = np.ones(len(windows), bool)
    new[1:] = (np.diff(anchor) != 0) | (np.diff(windows) != 1)
    begins = np.flatnonzero(new)
    first, last, anchor = windows[begins], windows[np.append(begins[1:], len(windows)) - 1], anchor[begins]
    digits = hashes(anchor, anchor + threshold - REACH + 1), hashes(first, last + threshold)
    return text[first], first - offsets[text[first]], last - offsets[text[first]], *digits


def _content(text_col: str):
    """Sixteen bytes that stand for a text."""
    return F.unhex(F.substring(F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256), 1, 32))


def _all_bunches(texts: DataFrame, threshold: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, _, block, bounds in text_blocks(batch, "text"):
                for i, start, data, offsets in _pieces(block, bounds, threshold):
                    text, first, last, one, two = bunches(data, offsets, threshold)
                    content = batch.column(0).take(pa.array(row + i + text))
                    yield pa.RecordBatch.from_pydict({"content": content, "first": first + start, "last": last + start, "one": one.view(np.int64), "two": two.view(np.int64)})

    return texts.select("content", "text").mapInArrow(run, "content binary, first long, last long, one long, two long")


def _opened(texts: DataFrame, candidates: DataFrame, threshold: int) -> DataFrame:
    """Every window of the candidate bunches: its hash, place and bunch."""
    lists = candidates.groupBy(F.col("content").alias("of")).agg(F.collect_list(F.struct("one", "first", "last")).alias("bunches"))
    needed = maybe_in(texts, F.col("content"), candidates.select("content")).join(lists, F.col("content") == F.col("of")).select("content", "text", "bunches")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            for row, end, data, offsets in text_blocks(batch, "text"):
                hashes = RangeHashes(data)
                for i in range(row, end):
                    found = lists[i].values
                    one, first, last = (found.field(k).to_numpy() for k in range(3))
                    for k in range(0, len(first), 4096):
                        counts = last[k : k + 4096] - first[k : k + 4096] + 1
                        places = np.arange(counts.sum()) + np.repeat(first[k : k + 4096] - (np.cumsum(counts) - counts), counts)
                        starts = places + offsets[i - row]
                        yield pa.RecordBatch.from_pydict({"one": np.repeat(one[k : k + 4096], counts), "window": hashes(starts, starts + threshold).view(np.int64), "content": batch.column(0).take(pa.array(np.full(len(places), i))), "place": places})

    return needed.mapInArrow(run, "one long, window long, content binary, place long")


def repeated_windows(texts: DataFrame, threshold: int) -> DataFrame:
    """``content, first, last``: runs of windows that occur more than once, by the text's content."""
    every = stored(_all_bunches(texts, threshold), "repeats-bunches")
    shared = stored(every.groupBy("one").agg(F.count("*").alias("n"), (F.min("two") != F.max("two")).alias("varied")).where("n > 1").select(F.col("one").alias("digit"), "varied"), "repeats-digits")
    grouped = stored(maybe_in(every, F.col("one"), shared.select("digit")).join(shared, F.col("one") == F.col("digit")).drop("digit"), "repeats-groups")

    varied = grouped.where("varied")
    kinds = stored(varied.groupBy("one", "two").agg(F.count("*").alias("n"), F.min(F.struct("content", "first", "last")).alias("example")), "repeats-kinds")
    whole = varied.join(kinds.where("n > 1").select(F.col("one").alias("x"), F.col("two").alias("y")), (F.col("one") == F.col("x")) & (F.col("two") == F.col("y")))
    # Each kind of bunch is opened in one text, so a window found once occurs nowhere else.
    opened = stored(_opened(texts, kinds.select("one", "example.*"), threshold), "repeats-windows")
    again = stored(opened.groupBy("one", "window").agg(F.count("*").alias("n")).where("n > 1").select(F.col("one").alias("x"), F.col("window").alias("y")), "repeats-again")
    windows = maybe_in(opened, F.col("window"), again.select("y")).join(again, (F.col("one") == F.col("x")) & (F.col("window") == F.col("y")))
    single = windows.select("content", F.col("place").alias("first"), F.col("place").alias("last"))
    columns = ["content", "first", "last"]
    return grouped.where("NOT varied").select(columns).union(whole.select(columns)).union(single)


def without(text: bytes, first: np.ndarray, last: np.ndarray, threshold: int) -> tuple[bytes, int, int]:
    """What is left of a text without the given windows, the bytes removed and the runs they form."""
    edge = np.zeros(len(text) + 1, np.int64)
    np.add.at(edge, first, 1)
    np.add.at(edge, last + threshold, -1)
    removed = np.cumsum(edge[:-1]) > 0
    spans = int(removed[0]) + int(np.count_nonzero(removed[1:] & ~removed[:-1])) if len(removed) else 0
    return np.frombuffer(text, np.uint8)[~removed].tobytes(), int(removed.sum()), spans


def remove_repeats(docs: DataFrame, threshold: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document without its repeated strings.

    Returns the id, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed
    runs), ``kept_sha256`` and ``kept``, the remaining bytes, which may end
    within a character.
    """
    if threshold < REACH + GRAM:
        raise ValueError(f"threshold must be at least {REACH + GRAM} bytes")
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text")).withColumn("content", _content("text"))
    found = repeated_windows(texts, threshold)
    # Copies of a text bring the same runs, which count once. Both ends fit into one number, as texts stay below 2 GB.
    runs = found.groupBy(F.col("content").alias("of")).agg(F.collect_set(F.shiftleft("first", 32) + F.col("last")).alias("runs"))
    first, last = F.transform("runs", lambda run: F.shiftright(run, 32)), F.transform("runs", lambda run: run.bitwiseAND(F.lit((1 << 32) - 1)))
    lists = stored(runs.select("of", first.alias("first"), last.alias("last")), "repeats-lists")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                text = batch.column(1)[i].as_py().encode()
                kept, removed, spans = without(text, batch.column(2)[i].values.to_numpy(), batch.column(3)[i].values.to_numpy(), threshold)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), *(pa.array([x]) for x in (len(text), removed, spans, hashlib.sha256(kept).hexdigest(), kept))], names=columns)

    columns = ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    kind = texts.schema["id"].dataType.simpleString()
    hit = maybe_in(texts, F.col("content"), lists.select("of")).join(lists, F.col("content") == F.col("of")).select("id", "text", "first", "last")
    cut = hit.mapInArrow(run, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
    zero = F.lit(0).cast("long")
    whole = texts.select("id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.sha2("text", 256).alias("kept_sha256"), F.col("text").cast("binary").alias("kept"), "content")
    clean = whole.join(lists.select("of"), F.col("content") == F.col("of"), "left_anti").drop("content")
    return cut.union(clean).withColumnRenamed("id", id_col)
