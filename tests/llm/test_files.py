"""Archives and token files: exact round trips, damage and odd rows. All pages are made up."""

import hashlib
import os
import zlib

import corpus_pipeline
import numpy as np
from tokenizers import Tokenizer

from cohortlake.llm.mixing import curriculum
from cohortlake.llm.shared import stored
from cohortlake.llm.tokens import PieceEncoder, open_shard, read_tokens, write_tokens
from cohortlake.llm.warc import read_archives, salvage, write_archives
from tests.llm.rows import corpus, table

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_archives_round_trip(spark, scratch):
    long, other = "<p>é same</p>" * 20, "WARC/1.1\r\n\r\n" * 30
    pages = [(3, "http://a/1", long), (2, "http://a/ 2", long), (9, None, long), (4, "u", "short"), (5, "u", "short"), (6, "u", None), (7, "u", other), (None, "u", long)]
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archives")
    rows = read_archives(spark, f"{scratch}/archives").collect()
    found = {row.page_id: (row.record_type, row.refers_to, row.payload_bytes) for row in rows}
    size = len(long.encode())
    assert found == {2: ("response", None, size), 3: ("revisit", 2, size), 9: ("revisit", 2, size), None: ("revisit", 2, size), 4: ("response", None, 5), 5: ("response", None, 5), 6: ("response", None, 0), 7: ("response", None, len(other))}
    assert {row.page_id: row.payload for row in rows}[7] == other.encode()


def _record(number: int) -> bytes:
    return f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:page:{number}>\r\nContent-Length: 6\r\n\r\nbody {number}\r\n\r\n".encode()


def test_salvage_reports_gaps_and_goes_on():
    def packed(data: bytes) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(data) + packer.flush()

    broken = bytearray(packed(_record(2)))
    broken[len(broken) // 2] ^= 0xFF  # deliberately corrupted
    data = packed(_record(1)) + bytes(broken) + packed(_record(3)) + _record(4) + b"garbage" + _record(5)[:-8] + _record(6) + packed(_record(7))[:-5]
    found = list(salvage(data))
    assert [headers["warc-record-id"][10:-1] for _, _, headers, _ in found if headers] == ["1", "3", "4", "6"]
    assert sum(end - start for start, end, _, _ in found) == len(data)
    assert [headers is None for _, _, headers, _ in found] == [False, True, False, False, True, False, True]


def test_salvage_goes_on_inside_a_member():
    def packed(records: list[bytes]) -> bytes:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)
        return packer.compress(b"".join(records)) + packer.flush()

    def response(number: int) -> bytes:
        block = np.random.default_rng(number).bytes(20_000).hex().encode()
        return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{number}>\r\nWARC-Payload-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"

    def numbers(data: bytes) -> list[int]:
        found = list(salvage(data))
        assert any(headers is None for _, _, headers, _ in found)
        return [int(headers["warc-record-id"][10:-1]) for _, _, headers, _ in found if headers]

    records = [response(k) for k in range(6)]
    bad = records[2].replace(b"Content-Length: 4", b"Content-Length: 5")  # deliberately corrupted
    assert numbers(packed([*records[:2], bad, *records[3:]])) == [0, 1, 3, 4, 5]
    assert numbers(packed([bad, *records[3:]])) == [3, 4, 5]
    broken = bytearray(packed([records[0], _record(9), *records[1:]]))
    at = len(broken) * 7 // 12
    broken[at : at + 40] = b"\xff" * 40  # deliberately corrupted
    data = bytes(broken) + packed([_record(7)])
    assert numbers(data) == [0, 9, 1, 2, 7]
    places = [(start, end) for start, end, _, _ in salvage(data)]
    assert [start for start, _ in places] == [0, *(end for _, end in places[:-1])]
    assert places[-1][1] == len(data)


def test_token_files_round_trip(spark, scratch):
    odd = ["a   b", " a \n  b ", "  ", "x\n \ny    z", "a<|endoftext|> b", "\x1c \x1d q", "it's 'tis don't. end'", "x² ½ ok… 12,5"]
    rows = corpus() + [(1000 + i, text, None, None, "", 0) for i, text in enumerate(odd)]
    write_tokens(table(spark, rows), f"{scratch}/tokens", TOKENIZER)
    found = read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect()
    tokenizer, expected = Tokenizer.from_file(TOKENIZER), []
    for row in sorted(rows, key=lambda row: row[0]):
        ids = np.array(tokenizer.encode(row[1] or "", add_special_tokens=False).ids + [2], "<u4")
        expected.append((row[0], len(ids), zlib.crc32(ids.tobytes())))
    assert [(row.doc_id, row.n_tokens, row.ids_crc32) for row in found] == expected
    assert [row.start for row in found] == np.cumsum([0, *(x[1] for x in expected[:-1])]).tolist()
    shards = sorted(name for name in os.listdir(f"{scratch}/tokens") if name.startswith("part-"))
    assert sum(len(open_shard(f"{scratch}/tokens/{name}")[0]) for name in shards if os.path.getsize(f"{scratch}/tokens/{name}")) == sum(x[1] for x in expected)


def test_words_around_line_breaks_are_encoded_once():
    words = ["one", "two,", "three.", "four", "l'été", "66"]
    texts = [f"{a} {b}\n{c} {a}" for a in words for b in words for c in words] + ["a \n b\n\nc", "\n", " x\n", "a\tb c\td\ne\tf", ""]
    encode, tokenizer = PieceEncoder(TOKENIZER), Tokenizer.from_file(TOKENIZER)
    assert encode(texts) == [np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u2").tobytes() for text in texts]
    assert len(encode._known) < 3 * len(words)


def test_token_files_keep_the_training_order(spark, monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", os.path.dirname(TOKENIZER))
    mixed = curriculum(table(spark))
    expected = [row.doc_id for row in mixed.collect()]
    assert expected != sorted(expected)
    found = corpus_pipeline.tokenisation(spark, stored(mixed, "mix"), "").orderBy("start").collect()
    assert [row.doc_id for row in found] == expected
