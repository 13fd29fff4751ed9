"""Near-duplicate documents by SimHash, with Golay-code keys to find close fingerprints.

Each document gets a 64-bit fingerprint: a bit is 1 if it is set in over half
of the XXH64 hashes of its word shingles. Fingerprints that differ in at most
four bits are linked, and linked fingerprints form a component.

To find the links without comparing all pairs, a fingerprint is cut into two
segments of 23 bits and one of 18. A 23-bit segment is decoded with the
perfect binary Golay code: its *near codewords* are those within four bits,
1 or 6 of them, and any two words at most two bits apart share one. With at
most four errors in all, two fingerprints agree on at least one of these keys:

* one long segment has no error: that segment as it is;
* one long segment has three errors and the other one: the short segment and
  a near codeword of the other long one;
* both long segments have one or two errors, which leaves two at most for the
  short one: a near codeword of each, and one third of the short segment.

Groups of near copies share many keys. They are joined in two steps, neither
of which lists all pairs of a group: neighbours in the order of (key,
fingerprint) are linked first, and then only fingerprints under one key that
are still in different components are compared.

Odd rows: a NULL text, and one without words, has fingerprint zero and is
linked like any other. A text of fewer words than a shingle is one shingle.
Rows that repeat a document share its component. Rows with a NULL id are
reported, but name no component unless all of its ids are NULL. Only the id
and text columns are read, so other columns may have any names.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.components import connected_components
from cohortlake.llm.shared import stored
from cohortlake.llm.textarrays import LOWER, NON_SPACE, text_blocks, word_spans

MAX_DISTANCE = 4
_GOLAY_POLYNOMIAL = 0b101011100011


def fingerprint_block(data: np.ndarray, offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """Fingerprints of some texts, as unsigned 64-bit integers."""
    texts = len(offsets) - 1
    _, ends, text = word_spans(data, offsets, NON_SPACE)
    inside = NON_SPACE[data]
    # Words joined by single spaces: every word keeps one byte after it.
    counts = np.bincount(text, minlength=texts)
    if not len(ends):
        return np.zeros(texts, np.uint64)
    widths = np.diff(np.append(0, np.cumsum(inside)[ends - 1]))
    word_ends = np.cumsum(widths + 1) - 1
    word_starts = word_ends - widths
    joined = np.full(word_ends[-1] + 1, 0x20, np.uint8)
    places = np.ones(len(joined), bool)
    places[word_ends] = False
    joined[places] = LOWER[data[inside]]

    shingles = np.where(counts == 0, 0, np.maximum(counts - shingle_words + 1, 1))
    first_word = np.cumsum(counts) - counts
    first_shingle = np.cumsum(shingles) - shingles
    start = np.arange(shingles.sum()) + np.repeat(first_word - first_shingle, shingles)
    last = np.minimum(start + shingle_words, np.repeat(first_word + counts, shingles)) - 1
    view, hash_ = joined.tobytes(), xxhash.xxh64_intdigest
    hashes = np.array([hash_(view[a:b], 42) for a, b in zip(word_starts[start].tolist(), word_ends[last].tolist(), strict=True)], np.uint64)

    out = np.zeros(texts, np.uint64)
    used = np.flatnonzero(shingles)
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    ones = np.add.reduceat(bits, first_shingle[used], axis=0, dtype=np.int32)
    out[used] = np.packbits(2 * ones > shingles[used, None], axis=1, bitorder="little").view(np.uint64).ravel()
    return out


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, fingerprint`` (a signed 64-bit integer) of each document."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch, "text", 1 << 20):
                found = fingerprint_block(data, offsets, shingle_words).view(np.int64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, end - first), pa.array(found)], names=["id", "fingerprint"])

    return texts.mapInArrow(run, f"id {texts.schema['id'].dataType.simpleString()}, fingerprint long")


def _golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """The syndrome of each single-bit error, and for each syndrome the errors of at most four bits that cause it.

    There is one such error, or one of three bits and five of four. Places that stay free repeat the first.
    """
    single = 1 << np.arange(23)
    for bit in range(22, 10, -1):
        single = np.where(single >> bit & 1, single ^ (_GOLAY_POLYNOMIAL << (bit - 11)), single)
    patterns: list[list[int]] = [[] for _ in range(1 << 11)]
    for weight in range(5):
        for bits in itertools.combinations(range(23), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= int(single[bit])
            patterns[syndrome].append(sum(1 << bit for bit in bits))
    return single, np.array([(p * 6)[:6] if len(p) == 1 else p for p in patterns])


_SINGLE, _PATTERNS = _golay_tables()


def near_codewords(words: np.ndarray) -> np.ndarray:
    """Six codewords within four bits of each 23-bit word; repeated where there are fewer."""
    syndrome = np.zeros(len(words), np.int64)
    for bit in range(23):
        syndrome ^= np.where(words >> bit & 1, _SINGLE[bit], 0)
    return words[:, None] ^ _PATTERNS[syndrome]


def search_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(index of the fingerprint, key)``: two fingerprints at most four bits apart share a key."""
    bits = prints.view(np.uint64)
    a, b, c = ((bits >> np.uint64(shift) & np.uint64((1 << width) - 1)).astype(np.int64) for shift, width in ((0, 23), (23, 23), (46, 18)))
    near_a, near_b = near_codewords(a) >> 11, near_codewords(b) >> 11  # the upper 12 bits name a codeword
    near_both = (near_a[:, :, None] << 12 | near_b[:, None, :]).reshape(len(bits), -1)
    kinds = [
        *((near_both << 6 | (c >> 6 * third & 63)[:, None]) for third in range(3)),
        c[:, None] << 12 | near_b,
        c[:, None] << 12 | near_a,
        b[:, None],
        a[:, None],
    ]
    keys = np.sort(np.concatenate([x | kind << 32 for kind, x in enumerate(kinds)], axis=1), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return np.nonzero(new)[0], keys[new]


def _keyed(prints: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy()
            for k in range(0, len(values), 20_000):
                part = values[k : k + 20_000]
                row, key = search_keys(part)
                yield pa.RecordBatch.from_pydict({"key": key, "fingerprint": part[row]})

    return prints.select("fingerprint").mapInArrow(run, "key long, fingerprint long")


def _shared_keys(keyed: DataFrame) -> DataFrame:
    """The rows whose key another row has too; at the edge of a batch, where the next row is unseen, rows stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch.column(0).to_numpy()
            same = np.ones(len(key) + 1, bool)
            same[1:-1] = key[1:] == key[:-1]
            yield batch.filter(pa.array(same[1:] | same[:-1]))

    return keyed.repartitionByRange("key", "fingerprint").sortWithinPartitions("key", "fingerprint").mapInArrow(run, keyed.schema)


def _neighbour_links(keyed: DataFrame) -> DataFrame:
    """Links between neighbours in the order of (key, fingerprint), drawn to the first of each chain."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, value = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            breaks = np.ones(len(key), bool)
            breaks[1:] = (key[1:] != key[:-1]) | (np.bitwise_count((value[1:] ^ value[:-1]).view(np.uint64)) > MAX_DISTANCE)
            first = value[np.flatnonzero(breaks)][np.cumsum(breaks) - 1] if len(key) else value
            pairs = np.unique(np.stack([first, value])[:, first != value], axis=1)
            yield pa.RecordBatch.from_pydict({"a": pairs[0], "b": pairs[1]})

    return keyed.repartitionByRange("key", "fingerprint").sortWithinPartitions("key", "fingerprint").mapInArrow(run, "a long, b long").distinct()


def _links_between_components(keyed: DataFrame, component: DataFrame) -> DataFrame:
    """Links that the first step missed.

    Under each key, the fingerprints outside the component of the smallest
    fingerprint are compared with those of all other components.
    """
    labelled = keyed.join(component, keyed["fingerprint"] == component["node"], "left").select("key", "fingerprint", F.coalesce("component", "fingerprint").alias("part"))
    mixed = labelled.groupBy("key").agg(F.min("part").alias("main"), F.max("part").alias("other")).where("main < other").select(F.col("key").alias("k"), "main")
    labelled = stored(labelled.join(mixed, F.col("key") == F.col("k")).select("key", "fingerprint", "part", "main"), "simhash-keys")
    x, y = labelled.where("part > main").alias("x"), labelled.alias("y")
    close = F.bit_count(F.col("x.fingerprint").bitwiseXOR(F.col("y.fingerprint"))) <= MAX_DISTANCE
    return x.join(y, (F.col("x.key") == F.col("y.key")) & (F.col("y.part") < F.col("x.part")) & close).select(F.col("x.fingerprint").alias("a"), F.col("y.fingerprint").alias("b")).distinct()


def fingerprint_components(prints: DataFrame) -> DataFrame:
    """``node, component`` of every fingerprint that is linked to another."""
    every = stored(_keyed(prints.select("fingerprint").distinct()), "simhash-keys")
    keyed = stored(_shared_keys(every), "simhash-shared-keys")
    first = stored(_neighbour_links(keyed), "simhash-links")
    rest = stored(_links_between_components(keyed, connected_components(first)), "simhash-links")
    return connected_components(first.union(rest))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's fingerprint (16 hexadecimal digits) and the smallest id of its component."""
    prints = stored(fingerprints(docs, shingle_words, id_col, text_col), "simhash-prints")
    parts = fingerprint_components(prints)
    labels = prints.groupBy("fingerprint").agg(F.min("id").alias("least")).join(parts, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("component", "fingerprint").alias("part"))
    least = labels.groupBy("part").agg(F.min("least").alias("component_id"))
    named = labels.select(F.col("fingerprint").alias("own"), "part").join(least, "part").select("own", "component_id")
    return prints.join(named, F.col("fingerprint") == F.col("own")).select(F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each component, with all its columns.

    It is the one with the smallest id, and of different texts with this id
    the one with the smallest hash. Rows without an id come last. Of rows with
    the same id and text, any one stays.
    """
    document, text = F.col(f"`{id_col}`"), F.col(f"`{text_col}`")
    row = F.struct(document.isNull().alias("unnamed"), document.alias("id"), F.xxhash64(text).alias("hash"))
    groups = near_duplicate_groups(docs.select(row.alias("row"), text.alias("text")), shingle_words, "row", "text")
    first = groups.where(F.col("row") == F.col("component_id")).groupBy("row.id", "row.hash").agg(F.count("*").alias("n"))
    first = stored(first.select(F.col("id").alias("_id"), F.col("hash").alias("_hash"), F.col("n").alias("_n")), "simhash-kept")
    # The document travels in one column, so that its own columns may have any names.
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"), document.alias("_of"), F.xxhash64(text).alias("_text"))
    kept = rows.join(first, F.col("_of").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_hash")))
    # Only repeated rows are brought together, so that no other text is moved for it.
    once = kept.where("_n = 1").unionByName(kept.where("_n > 1").dropDuplicates(["_id", "_hash"]))
    return once.select(*[F.col(f"_row.`{c}`") for c in docs.columns])
