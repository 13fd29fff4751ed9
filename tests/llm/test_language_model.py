"""The character model against a brute-force version, and texts that only real characters tell apart."""

import collections
import random

import numpy as np
import pytest

from cohortlake.llm.language_model import characters, probabilities
from cohortlake.llm.quality_rules import keep_good, quality_report
from tests.llm.rows import corpus, sentence, table


def kneser_ney(counts, gram):
    """Probability of the last character of a gram, from counts of the longest grams; contexts are looked through one by one."""
    level = collections.Counter(counts)
    for _ in range(4 - len(gram)):
        level = collections.Counter(g[1:] for g in level)
    sizes = collections.Counter(level.values())
    y = sizes[1] / (sizes[1] + 2 * sizes[2]) if sizes[1] else 0.5

    def discount(n):
        k = min(n, 3)
        if not k:
            return 0
        return min(max(k - (k + 1) * y * sizes[k + 1] / sizes[k], 0.1), k - 0.1) if sizes[k] else 0.5

    shorter = kneser_ney(counts, gram[1:]) if len(gram) > 1 else 1 / 65536
    same = [n for g, n in level.items() if g[:-1] == gram[:-1]]
    if not same:
        return shorter
    return (level[gram] - discount(level[gram]) + sum(map(discount, same)) * shorter) / sum(same)


def test_probabilities_match_brute_force(spark):
    rng = random.Random(3)
    text = [rng.choice([0, 97, 98, 98, 99, 1078, 40000]) for _ in range(400)]
    counts = collections.Counter(tuple(text[k : k + 4]) for k in range(397))
    asked = {tuple(rng.choice([0, 97, 98, 1078, 7]) for _ in range(4)) for _ in range(60)} - counts.keys()

    def code(gram):
        return int(np.array([sum(c << 16 * (3 - i) for i, c in enumerate(gram))], np.uint64).view(np.int64)[0])

    rows = [(5, code(g), n) for g, n in counts.items()] + [(5, code(g), 0) for g in asked] + [(6, code((1, 2, 3, 4)), 1)]
    found = {row.code: row.p for row in probabilities(spark.createDataFrame(rows, "model long, code long, n long")).where("model = 5").collect()}
    assert found == {code(g): pytest.approx(kneser_ney(counts, g), rel=1e-9) for g in [*counts, *asked]}


def test_characters_of_all_widths():
    text = "aÄж中😀 7"
    data = np.frombuffer(text.encode(), np.uint8)
    codes = characters(data)[(data & 0xC0) != 0x80]
    assert codes.tolist() == [97, 0xC4, 0x436, 0x4E2D, 0xD800 | 0x1F600 & 0x7FF, 0, 0x30]


def test_rare_ngrams_are_looked_up_in_the_table(spark):
    """Verdicts and figures do not depend on how many n-grams the tasks hold."""
    docs = table(spark)
    every, few = (sorted(map(tuple, quality_report(docs, most_sent=most).collect()), key=repr) for most in (1 << 21, 300))
    assert every == few
    kept = [sorted(row.doc_id for row in keep_good(docs, most_sent=most).collect()) for most in (1 << 21, 300)]
    assert kept[0] == kept[1] == sorted(row[0] for row in every if row[-1])
    assert 0 < len(kept[0]) < len(corpus())


def test_garbled_text_in_another_script_is_rejected(spark):
    rng = random.Random(5)
    cyrillic = str.maketrans("aeioulnrst", "аеиоулнрст")
    good = [sentence(rng, 200).translate(cyrillic) for _ in range(120)]
    # Made up for the test: the same word lengths with letters that the language never puts together.
    garbled = ["".join(c if c == " " else chr(0x400 + rng.randrange(16, 96)) for c in text) for text in good[:3]]
    barred = [text.replace(" ", " | ") for text in good[3:6]]
    report = quality_report(table(spark, [(i, text, "ru", "s", "", i) for i, text in enumerate(good + garbled + barred)])).collect()
    assert {row.doc_id for row in report if not row.kept} == set(range(120, 126))
