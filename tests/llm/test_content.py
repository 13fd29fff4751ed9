"""Page texts, pseudonyms and the weak-label classifier. Names, numbers and secrets are made up."""

import random

from pyspark.sql import functions as F

from cohortlake.llm.extraction import extract_text, unshared
from cohortlake.llm.pseudonyms import luhn_sum, permuted_digits, pseudonymise
from cohortlake.llm.weak_labels import classify
from tests.llm.rows import sentence, table


def test_main_text(spark):
    article = "<html><head><title>t</title><script>var a='<p>no</p>'</script></head><body><nav>menu</nav><div class='ad'>buy</div><article><h1>Head &amp; <b>li</b>ne</h1><p>One \n two<br>three<p>four<form>x</form><aside>s</aside><div id='comments'>c</div></article><footer>f</footer>"
    frame = "<div>Welcome</div><p>{}</p><div>All rights</div>"
    pages = [(1, "http://h/a", article), (2, "http://x/a/1", frame.format("first text")), (3, "http://x/a/2", frame.format("second text")), (4, None, "plain"), (5, "http://y/", None), (6, "http://z/", "<p>alone</p>")]
    found = {row.page_id: (row.text, row.n_chars) for row in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)).collect()}
    assert found[1] == ("Head & line One two three four", 30)
    assert {found[k][0] for k in (2, 3)} == {"first text", "second text"}
    assert [found[k][0] for k in (4, 5, 6)] == ["plain", "", "alone"]


def test_frame_of_pages_that_differ_in_the_query_string(spark):
    frame = "<div>Welcome</div><p>text {}</p><div>All rights</div>"
    pages = [(i, f"http://h/index.php?id={i}", frame.format(i)) for i in range(40)]
    pages += [(100, "http://h/index.php?id=7", frame.format(7)), (101, "http://h/index.php?id=7#top", frame.format("7, new")), (102, "http://h/index.php?id=8&copy", frame.format(8)), (103, None, frame.format(1))]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string")
    expected = {i: f"text {i}" for i in range(40)} | {100: "text 7", 101: "text 7, new", 102: "text 8", 103: "Welcome text 1 All rights"}
    before = {name: spark.conf.get(name) for name in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        for partitions in (1, 60):  # all pages in one range, and each alone
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            assert {row.page_id: row.text for row in extract_text(docs).collect()} == expected
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_articles_lose_what_every_page_repeats_outside_their_text(spark):
    article = "<body><div>Top</div><article><div>Filed under: news</div><h1>Title</h1><p>Own text {}</p><p>Both say this.</p><div>Own caption {}</div><div>Tell a friend</div></article></body>"
    pages = [(i, f"http://h/{i}", article.format(i, i)) for i in range(5)] + [(9, "http://h/2a", "<div>Top</div><p>No article</p>"), (10, "http://other/", article.format(1, 1))]
    found = {row.page_id: row.text for row in extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title Own text {i} Both say this. Own caption {i}" for i in range(5)} | {9: "Top No article", 10: "Filed under: news Title Own text 1 Both say this. Own caption 1 Tell a friend"}


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(5)
    for _ in range(400):
        a, b = ([rng.choice("abcde") for _ in range(rng.randrange(12))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        shared = [x for x, own in zip(a, unshared(a, b), strict=True) if not own]
        rest = iter(b)
        assert len(shared) == best[-1][-1] and all(x in rest for x in shared)


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["card 4111 1111 1111 1111.", "again 4111-1111-1111-1111", "wrong 4111 1111 1111 1112", "on 2001-02-28 and 31.02.2001", "mail jo.doe@example.com, ip 10.0.0.1", "password=abc123def", "call +1 (555) 123-4567", None, "", "plain 12 words"]
    frame = spark.createDataFrame([(i, text) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row for row in pseudonymise(frame, "key").collect()}
    assert [found[i].n_replaced for i in range(10)] == [1, 1, 0, 1, 2, 1, 1, 0, 0, 0]
    assert [found[i].text for i in (2, 7, 8, 9)] == [texts[i] for i in (2, 7, 8, 9)]
    card = found[0].text[5:-1]
    assert card.replace(" ", "") == found[1].text[6:].replace("-", "") != "4111111111111111"
    assert [len(x) for x in card.split(" ")] == [4, 4, 4, 4]
    assert spark.range(1).select(luhn_sum(F.lit(card.replace(" ", "")))).first()[0] % 10 == 0
    assert "jo.doe" not in found[4].text and "abc123def" not in found[5].text and "31.02.2001" in found[3].text


def test_digits_are_permuted(spark):
    digits = spark.range(10_000).select(F.lpad(F.col("id").cast("string"), 4, "0").alias("d"))
    assert digits.select(permuted_digits(F.col("d"), "key", "t").alias("p")).distinct().count() == 10_000


def test_classifier_on_held_out_kinds(spark):
    rng = random.Random(3)
    rows, labels, poor, abusive = [], [], set(), set()
    for i in range(600):
        text = sentence(rng, rng.randrange(60, 200))
        if i % 10 == 0:
            text, poor = " ".join(word + "***" for word in text.split()), poor | {i}
        elif i % 10 == 1:
            text, poor = " ".join([text.split()[0]] * 150), poor | {i}
        elif i % 10 == 2:
            words = text.split()
            for k in range(0, len(words), 12):
                words[k] = rng.choice(["gribbit", "snorfle", "blaggard", "twazzok", "klumpf", "drossik"])
            text, abusive = " ".join(words), abusive | {i}
        rows.append((i, text, "en", "s", "", i))
        if i % 2 == 0 or i % 10 == 1:
            labels.append((i, int(i in abusive)))
    found = {row.doc_id: row.kept for row in classify(table(spark, [*rows, (900, None, None, None, None, None)]), spark.createDataFrame(labels, "doc_id long, toxic int")).collect()}
    wrong = sum(found[i] == (i in poor | abusive) for i in range(600))
    assert wrong <= 12 and not found[900]
    assert classify(table(spark, [])).collect() == []
