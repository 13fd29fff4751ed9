"""Document operators against brute-force versions, odd rows and empty tables included."""

import collections
import glob
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cohortlake.llm import mixing
from cohortlake.llm.components import connected_components
from cohortlake.llm.decontamination import benchmark_matches, remove_contaminated
from cohortlake.llm.mixing import curriculum, mix, mix_report
from cohortlake.llm.quality_rules import keep_good, quality_report
from cohortlake.llm.repeats import remove_repeats
from cohortlake.llm.shared import stored
from cohortlake.llm.simhash import drop_near_duplicates, near_duplicate_groups, search_keys
from tests.llm.rows import corpus, sentence, table

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_strings_match_brute_force(spark):
    texts = [(row[0], (row[1] or "").encode()) for row in corpus()]
    seen = collections.Counter(text[k : k + 400] for _, text in texts for k in range(len(text) - 399))
    expected = []
    for doc_id, text in texts:
        removed = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                removed[k : k + 400] = b"\1" * 400
        kept = bytes(b for b, x in zip(text, removed, strict=True) if not x)
        expected.append((doc_id, len(text), sum(removed), len(re.findall(b"\1+", removed)), hashlib.sha256(kept).hexdigest()))
    found = remove_repeats(table(spark), 400).drop("kept").collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert sum(row[2] for row in expected) > 3000


def test_benchmark_matches_match_brute_force(spark):
    rows = corpus()
    items = [("b1", " ".join(rows[5][1].split()[7:30])), ("b2", rows[6][1].upper()), ("b3", "ONE"), ("b4", None), (None, rows[7][1]), ("b1", "one"), ("b5", "...")]
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for item, text in items:
        words = word.findall(lower(text))
        for k in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[k : k + 10])].add(item)
    expected = []
    for row in rows:
        words, hit, found = word.findall(lower(row[1])), set(), set()
        for length in {len(w) for w in windows}:
            for k in range(len(words) - length + 1):
                if names := windows.get(tuple(words[k : k + length])):
                    hit.update(range(k, k + length))
                    found |= names
        expected.append((row[0], len(words), len(hit), sorted(found - {None})))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    result = benchmark_matches(table(spark), benchmark).collect()
    assert sorted(tuple(row)[:4] for row in result) == sorted(expected)
    assert {row.doc_id: row.longest_match for row in result}[5] == 23
    clean = remove_contaminated(table(spark), benchmark)
    assert sorted(row.doc_id for row in clean.collect()) == sorted(row[0] for row in expected if not row[2])
    assert benchmark_matches(table(spark), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_near_duplicates_match_brute_force(spark):
    rows, prints = corpus(), []
    for row in rows:
        words = WORD.findall(lower(row[1]))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]).encode(), 42) for k in range(max(len(words) - 3, 1))] if words else []
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    group = list(range(len(rows)))
    for _ in rows:  # labels spread along all links until nothing changes
        group = [min(group[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4) for i in range(len(rows))]
    expected = sorted((row[0], f"{p:016x}", rows[g][0]) for row, p, g in zip(rows, prints, group, strict=True))
    assert sorted(map(tuple, near_duplicate_groups(table(spark)).collect())) == expected
    kept = {row.doc_id for row in drop_near_duplicates(table(spark)).collect()}
    assert kept == {row[2] for row in expected}


def test_near_duplicates_are_dropped_by_row(spark):
    rng = random.Random(12)
    a, b, c, d = (sentence(rng, 100) for _ in range(4))
    rows = [(1, a), (5, a), (5, b), (7, c), (7, c), (8, c), (None, c), (None, d), (None, d)]
    docs = table(spark, [(i, text, "en", "s", "", 0) for i, text in rows])
    found = collections.Counter((row.doc_id, row.text) for row in drop_near_duplicates(docs).collect())
    assert found == collections.Counter([(1, a), (5, b), (7, c), (None, d)])


def test_close_fingerprints_share_a_key():
    rng = np.random.default_rng(2)
    first = rng.integers(0, 1 << 63, 3000, dtype=np.uint64)
    second = first.copy()
    for i in range(len(second)):
        for bit in rng.choice(64, i % 5, replace=False):
            second[i] ^= np.uint64(1 << int(bit))
    keys = [set(zip(*(x.tolist() for x in search_keys(p.view(np.int64))), strict=True)) for p in (first, second)]
    assert {i for i, _ in keys[0] & keys[1]} == set(range(len(first)))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {row.node: row.component for row in connected_components(links).collect()}
    assert found == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_quality_measures_match_brute_force(spark):
    expected = []
    for row in corpus():
        text = row[1] or ""
        words = WORD.findall(text)
        windows = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        expected.append((row[0], len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed))
    report = quality_report(table(spark))
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(map(tuple, report.select(columns).collect())) == sorted(expected)
    assert keep_good(table(spark)).count() == report.where("kept").count()


def test_perplexity_rejects_what_does_not_read_like_the_language(spark):
    rng = random.Random(8)
    good = [(i, sentence(rng, 200), "en", "s", "", i) for i in range(150)]
    bad = [(1000 + i, " ".join("xqz" + "".join(rng.choice("XQZ#%") for _ in range(6)) for _ in range(200)), "en", "s", "", i) for i in range(3)]
    report = {row.doc_id: row.kept for row in quality_report(table(spark, good + bad)).collect()}
    assert all(report[i] for i in range(150))
    assert not any(report[1000 + i] for i in range(3))


def test_language_without_words_has_no_model(spark):
    rows = [*corpus(), (900, None, "xx", None, None, None), (901, " ", "yy", None, None, None), (902, None, None, None, None, None)]
    rows = [row for row in rows if row[2] is not None or row[0] == 902]
    docs = table(spark, rows).coalesce(1)
    kept = {row.doc_id: row.kept for row in quality_report(docs).collect()}
    assert len(kept) == len({row[0] for row in rows})
    assert not kept[900] and not kept[901] and not kept[902]
    assert not {900, 901, 902} & {row.doc_id for row in keep_good(docs).collect()}


def test_copies_of_one_text_do_not_narrow_the_limits(spark):
    rng = random.Random(9)
    texts = [sentence(rng, 200) for _ in range(100)]
    copies = [(1000 + i, texts[0], "en", "s", "", i) for i in range(900)]
    report = quality_report(table(spark, [(i, text, "en", "s", "", i) for i, text in enumerate(texts)] + copies)).collect()
    assert sum(row.kept for row in report if row.doc_id < 1000) >= 98


def test_mix_meets_targets(spark):
    rows = mix(table(spark)).select("doc_id", "source", "_mix.*").collect()
    assert len(rows) == len(corpus())
    sources = collections.defaultdict(list)
    for row in rows:
        assert 0 <= row.taken <= 3 * row["size"]
        sources[row.source].append(row)
    total = sum(row["size"] for row in rows)
    assert sum(x[0].target for x in sources.values()) == pytest.approx(total)
    weights = {name: k % 3 + 1 for k, name in enumerate(sorted(sources, key=lambda s: (s is None, s)))}
    units = set()
    for name, found in sources.items():
        assert found[0].source_size == sum(row["size"] for row in found)
        assert abs(sum(row.taken for row in found) - found[0].target) <= 1
        if found[0].target < 3 * found[0].source_size:
            units.add(round(found[0].target / weights[name], 3))
    assert len(units) == 1
    taken = sum(row.taken for row in rows)
    assert sum(len(WORD.findall(row.text)) for row in curriculum(table(spark)).collect()) == taken


def test_mix_report_counts_the_written_texts(spark, monkeypatch):
    written = []
    monkeypatch.setattr(mixing, "stored", lambda df, purpose: written.append(stored(df, purpose)) or written[-1])
    report = mix_report(table(spark)).collect()
    words = collections.Counter()
    for row in written[0].collect():
        words[row["_row"]["doc_id"]] += len(WORD.findall(row["_row"]["text"] or ""))
    taken = collections.Counter()
    for row in report:
        taken[row.doc_id] += row.taken
    assert len(report) == len(corpus()) and taken == words
    expected = mix(table(spark)).select("doc_id", "_mix.size", "_mix.source_size", "_mix.target", "_mix.taken", F.array_min("_mix.positions"))
    assert collections.Counter(map(tuple, report)) == collections.Counter(map(tuple, expected.collect()))


def test_mix_leaves_out_texts_that_no_pass_takes(spark, monkeypatch):
    docs = table(spark, [(i, f"word {i}", "en", source, "", i) for i, source in enumerate(["a", "b", None, None] * 100)])
    whole = {row.doc_id: row for row in mix(docs).collect()}
    moved = {row.doc_id: row for row in mix(docs, every_text=False).collect()}
    unused = {i for i, row in whole.items() if row["_mix"].taken == 0}
    assert len(unused) > 30 and all(row["_mix"] == moved[i]["_mix"] for i, row in whole.items())
    assert all(moved[i].text == row.text for i, row in whole.items() if i not in unused)
    assert sum(moved[i].text is not None for i in unused) <= 3
    # A source beyond those looked up keeps its texts up to the end, with the same mix.
    monkeypatch.setattr(mixing, "LOOKED_UP", 0)
    assert {row.doc_id: row for row in mix(docs, every_text=False).collect()} == whole


@pytest.mark.parametrize("operator", [remove_repeats, near_duplicate_groups, quality_report, keep_good, mix, curriculum, mix_report])
def test_empty_table(spark, operator):
    assert operator(table(spark, [])).collect() == []


@pytest.mark.parametrize("operator", [keep_good, curriculum, drop_near_duplicates])
def test_own_columns_may_have_any_names(spark, operator):
    names = ["_size", "_part", "_end", "_order", "_of", "_row", "_id", "_n", "_hash", "_text", "middle", "_model", "part", "size", "model", "lang2", "c0", "c1"]
    docs = table(spark).where("doc_id IS NOT NULL")
    plain = operator(docs.drop("size", "_x"))
    clashing = operator(docs.drop("size", "_x").selectExpr("*", *[f"concat('{name}', doc_id) AS `{name}`" for name in names]))
    assert clashing.columns == [*plain.columns, *names]
    rows = clashing.collect()
    assert collections.Counter((row.doc_id, row.text) for row in rows) == collections.Counter((row.doc_id, row.text) for row in plain.collect())
    assert all(row[name] == f"{name}{row.doc_id}" for row in rows for name in names)


def test_copies_add_nothing_to_the_list_of_repeats(spark):
    rng = random.Random(11)
    shared = sentence(rng, 150)
    text = shared + sentence(rng, 300) + shared
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    folder = root.removeprefix("file:")

    def widest(copies):
        docs = table(spark, [(i, text, "en", "s", "", i) for i in range(copies)] + [(999, shared, "en", "s", "", 0)])
        before = {*glob.glob(f"{folder}/repeats-lists-*")}
        remove_repeats(docs, 400).collect()
        (new,) = {*glob.glob(f"{folder}/repeats-lists-*")} - before
        return spark.read.parquet(new).selectExpr("max(size(first))").first()[0]

    assert widest(3) == widest(60)
