"""Token ids in flat binary files that trainers can map into memory.

A folder holds one file for each range of documents, named in their order: that
of the ids, or another that the caller gives, such as a curriculum's.
A file is laid out as follows, all numbers little-endian:

* the token ids of its documents, unsigned, 16 bits if the vocabulary allows
  and else 32, each document closed by the end id;
* for each document its id and then, for each, its start in the file (in
  ids), both in 64 bits;
* the number of ids and of documents, in 64 bits, and one more end id.

``np.memmap`` reads any of these parts in place. A file's first id follows on
the last of the file before; :func:`shard_starts` gives the running sums.

Odd rows: a NULL or empty text is the end id alone. In the order of ids, rows
that repeat an id follow each other. A NULL id sorts first and is stored as the lowest 64-bit
number. An empty table gives a folder without shards. Only the id and text
columns are read, so other columns may have any names.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

NO_ID = -(1 << 63)
_CACHED_PIECES = 600_000
_RUN = re.compile(r"\s\s")
_BEFORE_WORD = re.compile(r" (?=\S)")


class PieceEncoder:
    """Encodes texts piece by piece, each distinct piece once.

    A byte-level tokenizer starts a new token at every space that stands before
    a word, so a text may be cut there without changing its ids. The same holds
    for a single line break between words, which stays with the piece behind it.
    New pieces are encoded together, as one text, whose ids are cut at the tokens
    that begin with a space or are a line break.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        vocabulary = self._tokenizer.get_vocab()
        self._type = np.dtype("<u2" if len(vocabulary) <= 1 << 16 else "<u4")
        self.code = "H" if self._type.itemsize == 2 else "I"
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)
        self._opens[[number for token, number in vocabulary.items() if token.startswith("\u0120") or token == "\u010a"]] = True
        self._known: dict[str, bytes] = {}
        self._again: set[str] = set()

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self._type) for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, pieces: set[str]) -> None:
        """Encode new pieces, which follow a space unless they begin with a line break."""
        lines = [piece for piece in pieces if piece[:1] == "\n"]
        words = list(pieces.difference(lines))
        plain, texts, spaced = [], [], []
        for found, space in ((words, " "), (lines, "")):
            for i in range(0, len(found), 64):
                part = found[i : i + 64]
                text = space + space.join(part)
                if text.split() != (part if space else [piece[1:] for piece in part]):
                    # White space inside a piece can open a token too, so such pieces are encoded one by one.
                    odd = [piece for piece in part if (space + piece)[1:].split() != [(space + piece)[1:]]]
                    spaced += [(piece, space + piece) for piece in odd]
                    part = [piece for piece in part if piece not in odd]
                    text = space + space.join(part) if part else ""
                plain += part
                texts.append(text)
        self._known.update((piece, ids.tobytes()) for (piece, _), ids in zip(spaced, self._encode([text for _, text in spaced]), strict=True))
        if plain:
            ids = np.concatenate(self._encode(texts))
            borders = (np.append(np.flatnonzero(self._opens[ids]), len(ids)) * self._type.itemsize).tolist()
            data = ids.tobytes()
            self._known.update(zip(plain, [data[i:j] for i, j in zip(borders, borders[1:])], strict=True))

    def __call__(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as bytes."""
        # In a run of white space not every space or line break can be cut at.
        cut = [_BEFORE_WORD.split(text) if _RUN.search(text) else text.replace("\n", " \n").split(" ") for text in texts]
        firsts = self._encode([pieces.pop(0) for pieces in cut])
        used = set().union(*cut)
        new = used.difference(self._known)
        self._again |= used - new
        if len(self._known) > _CACHED_PIECES:
            # Pieces that came up again are the frequent ones; most others never return.
            kept = self._again if len(self._again) < _CACHED_PIECES // 2 else used - new
            self._known, self._again = {piece: self._known[piece] for piece in kept | (used - new)}, set()
        self._learn(new)
        return [first.tobytes() + b"".join(map(self._known.__getitem__, pieces)) for first, pieces in zip(firsts, cut, strict=True)]


@lru_cache(maxsize=2)
def encoder(path: str) -> PieceEncoder:
    """The encoder of a tokenizer file, one for each Python process."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return PieceEncoder(path)


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text", order: Sequence[Column] = ()) -> None:
    """Write the documents' token ids to ``folder``, sorted by the columns in ``order`` or else by document id.

    ``tokenizer`` is a tokenizer file that all executors can open. Spark
    writes the files as rows of bytes; the separator that it puts after each
    row is the end id.
    """
    width = 2 if encoder(tokenizer).code == "H" else 4
    document = F.coalesce(F.col(f"`{id_col}`").cast("long"), F.lit(NO_ID))
    texts = docs.select(document.alias("id"), F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("text"), *(x.alias(f"place{k}") for k, x in enumerate(order)))
    place = texts.columns[2:] or ["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, ids, lengths = encoder(tokenizer), array("q"), array("q")
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                part = batch.slice(k, 256)
                encoded = encode(part.column(1).to_pylist())
                ids.extend(part.column(0).to_pylist())
                lengths.extend(len(x) // width + 1 for x in encoded)
                yield pa.RecordBatch.from_pydict({"value": pa.array(encoded, pa.binary())})
        if ids:
            ends = np.cumsum(np.frombuffer(lengths, np.int64))
            index = np.concatenate([np.frombuffer(ids, np.int64), ends - np.frombuffer(lengths, np.int64), [ends[-1], len(ids)]])
            yield pa.RecordBatch.from_pydict({"value": [index.astype("<i8").tobytes()]})

    rows = texts.repartitionByRange(*place).sortWithinPartitions(*place).select("id", "text").mapInArrow(run, "value binary")
    end = end_id.to_bytes(width, "little").decode("latin-1")
    rows.select(F.col("value").cast("string")).write.option("encoding", "ISO-8859-1").option("lineSep", end).text(folder)


def open_shard(file: str | bytes, width: int = 2) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(token ids, document ids, starts)`` of one file, mapped into memory, or of its content."""
    data = np.memmap(file, np.uint8, "r") if isinstance(file, str) else np.frombuffer(file, np.uint8)
    data = data[: len(data) - width]
    tokens, documents = (int(x) for x in np.frombuffer(data[-16:].tobytes(), "<i8"))
    index = data[tokens * width : -16].view("<i8")
    return data[: tokens * width].view(f"<u{width}"), index[:documents], index[documents:]


def _shards(spark: SparkSession, folder: str) -> DataFrame:
    """``shard, path, content``; the content only where the files cannot be opened by path."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(folder).where("length > 0")
    mounted = folder.startswith(("/", "file:"))
    content = F.lit(None).cast("binary") if mounted else F.col("content")
    return files.select(F.regexp_extract("path", r"part-(\d+)", 1).cast("long").alias("shard"), F.regexp_replace("path", "^file:/*", "/").alias("path"), content.alias("content"))


def shard_starts(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """``shard, start``: the number of ids in all files before each file."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, path, content in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                yield pa.RecordBatch.from_pydict({"of": [shard], "ids": [len(open_shard(content or path, width)[0])]})

    counts = _shards(spark, folder).mapInArrow(run, "of long, ids long")
    return counts.select("of", (F.sum("ids").over(Window.orderBy("of")) - F.col("ids")).alias("start"))


def read_tokens(spark: SparkSession, folder: str, width: int = 2) -> DataFrame:
    """Each document in the files: ``doc_id``, ``start`` (ids before it in all files), ``n_tokens`` and ``ids_crc32``.

    The checksum is that of the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content, start in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                ids, documents, starts = open_shard(content or path, width)
                ends = np.append(starts[1:], len(ids))
                for k in range(0, len(documents), 10_000):
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(starts[k : k + 10_000].tolist(), ends[k : k + 10_000].tolist(), strict=True)]
                    part = slice(k, k + 10_000)
                    yield pa.RecordBatch.from_pydict({"doc_id": documents[part], "start": starts[part] + start, "n_tokens": ends[part] - starts[part], "ids_crc32": sums})

    placed = _shards(spark, folder).join(shard_starts(spark, folder, width), F.col("shard") == F.col("of")).select("path", "content", "start")
    rows = placed.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(NO_ID)))
