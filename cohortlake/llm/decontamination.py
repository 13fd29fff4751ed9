"""Benchmark decontamination with suffix arrays over the training texts.

Each task turns its documents, a few megabytes at a time, into a suffix array
of word positions sorted to the depth of one window. Every suffix of every
benchmark item is then binary-searched in it, which gives all verbatim
matches and their places. The benchmark is searched in blocks of bounded size,
so it may be of any length; documents are never shuffled.

Words are runs of letters and digits after lower-casing A-Z; all characters
outside ASCII count as letters. A window is ``window`` consecutive words of an
item, or the whole item if it has fewer. A document word inside any occurrence
of a window is hit.

Odd rows: a NULL text has no words. An item without words matches nothing. An
item without an id marks words but is not listed among the items found. Rows
that repeat an item id count as one item. Rows that repeat a document are each
reported. An empty benchmark leaves all documents clean. Only the id and text
columns are read, so other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from cohortlake.llm.textarrays import LETTER_OR_DIGIT, LOWER, RangeHashes, mixed, text_blocks, word_spans

BENCHMARK_BLOCK_CHARS = 16_000_000


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for each word, and the index of its text."""
    lowered = LOWER[data]
    starts, ends, text = word_spans(lowered, offsets, LETTER_OR_DIGIT)
    return RangeHashes(lowered)(starts, ends) | np.uint64(1), text


def _suffix_columns(codes: np.ndarray, text: np.ndarray, positions: np.ndarray, depth: int) -> np.ndarray:
    """``columns[j]``: the word ``j`` places after each position, 0 beyond the end of its text."""
    columns = np.zeros((depth, len(positions)), np.uint64)
    for j in range(depth):
        at = np.minimum(positions + j, len(codes) - 1)
        same = (positions + j < len(codes)) & (text[at] == text[positions])
        columns[j] = np.where(same, codes[at], 0)
    return columns


def _pairs(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """A code for each word together with the next word of its text."""
    following = np.zeros_like(codes)
    following[:-1] = np.where(text[1:] == text[:-1], codes[1:], 0)
    return mixed(codes * np.uint64(3) + following)


@dataclass
class BenchmarkBlock:
    """The distinct windows of some benchmark items, and where they occur."""

    windows: np.ndarray  # depth x windows
    lengths: np.ndarray
    first_occurrence: np.ndarray  # windows + 1: bounds in items and places
    items: np.ndarray
    places: np.ndarray
    ids: list[str | None]
    openings: np.ndarray  # codes of the first word pair of each window, or of the only word

    @classmethod
    def of(cls, rows: list[tuple[str | None, str]], depth: int) -> BenchmarkBlock:
        encoded = [text.encode() for _, text in rows]
        offsets = np.cumsum([0, *map(len, encoded)])
        codes, item = word_codes(np.frombuffer(b"".join(encoded), np.uint8), offsets)
        counts = np.bincount(item, minlength=len(rows)) if len(codes) else np.zeros(len(rows), np.int64)
        starts = np.cumsum(counts) - counts
        place = np.arange(len(codes)) - starts[item]
        kept = np.flatnonzero((place == 0) | (place + depth <= counts[item]))
        columns = _suffix_columns(codes, item, kept, depth)
        order = np.lexsort(columns[::-1])
        columns = columns[:, order]
        new = np.ones(len(kept), bool)
        new[1:] = (columns[:, 1:] != columns[:, :-1]).any(axis=0)
        firsts = np.flatnonzero(new)
        windows = columns[:, firsts]
        pairs = mixed(windows[0] * np.uint64(3) + (windows[1] if depth > 1 else np.uint64(0)))
        openings = np.where((windows != 0).sum(axis=0) > 1, pairs, windows[0])
        ids = [item_id for item_id, _ in rows]
        return cls(windows, (windows != 0).sum(axis=0), np.append(firsts, len(kept)), item[kept][order], place[kept][order], ids, np.unique(openings))


def _search(suffixes: np.ndarray, block: BenchmarkBlock, after: bool) -> np.ndarray:
    """Where each window begins (or ends, ``after``) among the sorted suffixes."""
    low = np.zeros(len(block.lengths), np.int64)
    high = np.full(len(block.lengths), suffixes.shape[1])
    depth = np.arange(len(suffixes))[:, None]
    each = np.arange(len(low))
    while (open_ := low < high).any():
        middle = np.minimum((low + high) // 2, suffixes.shape[1] - 1)
        found = suffixes[:, middle]
        differs = (found != block.windows) & (depth < block.lengths)
        first = differs.argmax(axis=0)
        equal = ~differs[first, each]
        goes_right = np.where(equal, after, found[first, each] < block.windows[first, each])
        low = np.where(open_ & goes_right, middle + 1, low)
        high = np.where(open_ & ~goes_right, middle, high)
    return low


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All integers of the ranges ``starts[i] .. starts[i] + counts[i]``, joined."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def matches(codes: np.ndarray, text: np.ndarray, block: BenchmarkBlock) -> tuple[np.ndarray, np.ndarray]:
    """``(word position, window index)`` of every occurrence of a window in the texts."""
    none = np.zeros(0, np.int64)
    if not len(codes) or not len(block.lengths):
        return none, none
    known = np.zeros(1 << 16, bool)
    known[block.openings & np.uint64(0xFFFF)] = True
    candidate = np.zeros(len(codes), bool)
    for opening in (_pairs(codes, text), codes):
        likely = np.flatnonzero(known[opening & np.uint64(0xFFFF)])
        candidate[likely[np.isin(opening[likely], block.openings)]] = True
    positions = np.flatnonzero(candidate)
    if not len(positions):
        return none, none
    columns = _suffix_columns(codes, text, positions, len(block.windows))
    order = np.lexsort(columns[::-1])
    suffixes = columns[:, order]
    begin, end = _search(suffixes, block, after=False), _search(suffixes, block, after=True)
    return positions[order[_ranges(begin, end - begin)]], np.repeat(np.arange(len(begin)), end - begin)


def _blocks(benchmark: DataFrame, id_col: str, text_col: str, depth: int) -> Iterator[Broadcast]:
    """The benchmark's windows in broadcast blocks of bounded size."""
    context = benchmark.sparkSession.sparkContext
    rows: list[tuple[str | None, str]] = []
    size = 0
    for item_id, text in benchmark.selectExpr(f"CAST(`{id_col}` AS STRING)", f"`{text_col}`").toLocalIterator():
        if text:
            rows.append((item_id, text))
            size += len(text)
        if size >= BENCHMARK_BLOCK_CHARS:
            yield context.broadcast(BenchmarkBlock.of(rows, depth))
            rows, size = [], 0
    if rows:
        yield context.broadcast(BenchmarkBlock.of(rows, depth))


def _merge(old: bytes, new: np.ndarray) -> bytes:
    """Sorted distinct word positions, as bytes."""
    return np.union1d(np.frombuffer(old, np.int64), new).tobytes()


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Verbatim benchmark matches of each document.

    Returns the id, ``n_words``, ``n_hit`` (words inside matches), ``item_ids``
    (sorted ids of the items found) and ``longest_match`` (words of the longest
    verbatim match with one item, 0 without a match).
    """
    state = docs.selectExpr(f"`{id_col}` AS id", f"`{text_col}` AS text", "0L AS n_words", "CAST('' AS BINARY) AS hit", "CAST(array() AS ARRAY<STRING>) AS item_ids", "0L AS longest_match")

    def step(block: Broadcast | None):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                hit, longest, n_words = batch.column(3).to_pylist(), batch.column(5).to_pylist(), []
                items = [set(x) for x in batch.column(4).to_pylist()]
                for first, end, data, offsets in text_blocks(batch, "text"):
                    codes, text = word_codes(data, offsets)
                    counts = np.bincount(text, minlength=end - first) if len(codes) else np.zeros(end - first, np.int64)
                    n_words.extend(counts.tolist())
                    if block is not None:
                        _add_matches(codes, text, np.cumsum(counts) - counts, block.value, first, hit, items, longest)
                names = [sorted(x) for x in items]
                columns = [batch.column(0), batch.column(1), pa.array(n_words, pa.int64()), pa.array(hit, pa.binary()), pa.array(names, pa.list_(pa.string())), pa.array(longest, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=batch.schema.names)

        return search

    blocks: list[Broadcast | None] = list(_blocks(benchmark, item_col, item_text_col, window))
    for block in blocks or [None]:
        state = state.mapInArrow(step(block), state.schema)
    return state.selectExpr(f"id AS `{id_col}`", "n_words", "CAST(length(hit) / 8 AS LONG) AS n_hit", "item_ids", "longest_match")


def _add_matches(codes: np.ndarray, text: np.ndarray, text_starts: np.ndarray, block: BenchmarkBlock, first: int, hit: list[bytes], items: list[set[str]], longest: list[int]) -> None:
    """Add the block's matches in some texts to the lists of their batch."""
    positions, windows = matches(codes, text, block)
    if not len(positions):
        return
    lengths = block.lengths[windows]
    covered = np.zeros(len(codes) + 1, np.int64)
    np.add.at(covered, positions, 1)
    np.add.at(covered, positions + lengths, -1)
    words = np.flatnonzero(np.cumsum(covered[:-1]))
    for i in np.unique(text[words]):
        hit[first + i] = _merge(hit[first + i], words[text[words] == i] - text_starts[i])

    # A match of several windows in a row keeps the distance between its places in text and item.
    counts = np.diff(block.first_occurrence)[windows]
    occurrence = _ranges(block.first_occurrence[windows], counts)
    at, length, item = np.repeat(positions, counts), np.repeat(lengths, counts), block.items[occurrence]
    distance = at - block.places[occurrence]
    order = np.lexsort((at, distance, item, text[at]))
    at, length, item, distance = at[order], length[order], item[order], distance[order]
    breaks = np.ones(len(at), bool)
    breaks[1:] = (np.diff(at) != 1) | (np.diff(item) != 0) | (np.diff(distance) != 0) | (np.diff(text[at]) != 0)
    begins = np.flatnonzero(breaks)
    runs = np.diff(np.append(begins, len(at))) + length[begins] - 1
    for i, run in zip(text[at[begins]].tolist(), runs.tolist(), strict=True):
        longest[first + i] = max(longest[first + i], run)
    pairs = np.unique(np.stack([text[at], item]), axis=1)
    for i, k in pairs.T.tolist():
        if block.ids[k] is not None:
            items[first + i].add(block.ids[k])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The documents, all columns as they are, without any occurrence of a benchmark window."""

    def step(block: Broadcast):
        def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                for first, _, data, offsets in text_blocks(batch, text_col):
                    codes, text = word_codes(data, offsets)
                    keep[first + text[matches(codes, text, block.value)[0]]] = False
                yield batch.filter(pa.array(keep))

        return clean

    for block in _blocks(benchmark, item_col, item_text_col, window):
        docs = docs.mapInArrow(step(block), docs.schema)
    return docs
