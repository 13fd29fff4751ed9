"""Small corpora that the tests build; all texts are made up."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, size string, _x long"


def sentence(rng: random.Random, words: int, vocabulary: int = 900) -> str:
    """Random words of a small vocabulary."""
    return " ".join("".join(rng.choice("aeioulnrst") for _ in range(2 + rng.randrange(vocabulary) % 7)) for _ in range(words))


def corpus() -> list[tuple]:
    """Plain documents, copies, near copies, shared passages and odd rows."""
    rng = random.Random(4)
    texts = [sentence(rng, rng.randrange(40, 300)) for _ in range(30)]
    passage = sentence(rng, 120)
    texts += [texts[0], texts[0], texts[1] + " end", texts[2].replace(" ", "  ", 3)]
    texts += [sentence(rng, 30) + "\n" + passage + "\n" + sentence(rng, 30) for _ in range(4)]
    texts += [None, "", " \t\n ", "one", "Ä é ü", "a" * 3000, "line\nline\nline\n\n", "A B c d e f g h i j k", sentence(rng, 20000)]
    rows = [(i, text, ("en", "de", None)[i % 3], (None if i % 5 == 0 else f"s{i % 4}"), "clash", i) for i, text in enumerate(texts)]
    return [*rows, rows[3], rows[3]]


def table(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The corpus, or other rows of its shape, as a DataFrame."""
    return spark.createDataFrame(corpus() if rows is None else rows, SCHEMA).repartition(3)
