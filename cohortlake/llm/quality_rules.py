"""Rules that reject poor documents, with n-gram perplexity as the last of them.

The language models are those of ``language_model``: they count real characters
of all documents and read each text by models that have not seen it.

Perplexity is taken per word: the negative log-probability of all characters,
divided by the number of words with a letter or digit. So signs that stand
alone add to it. One word counts for at most ``MOST_NATS``, so that a single
long key or number does not condemn a text. A word is read by the model of the text's language and by one of all languages,
and the better counts: a passage in another language is no fault.
Each half of a language has a lower and an upper limit, ``below`` and ``above``
interquartile ranges from the median of its distinct texts, so that copies of
one text do not narrow them. Short texts vary more by chance, so their
limits widen with the square root of their length.

Odd rows: a NULL or empty text has no words and fails the base rules. NULL is
a language of its own. Rows that repeat a document are each reported. In an
empty table there is nothing to count and nothing to report. Only the id, text
and language columns are read, so other columns may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cohortlake.llm.language_model import MOST_SENT, PER_NAT, SentCosts, model_of, ngram_codes, ngram_costs, split_costs
from cohortlake.llm.shared import stored
from cohortlake.llm.textarrays import NON_SPACE, RangeHashes, count_per_text, mixed, text_blocks, text_of, word_spans

MOST_NATS = 25
#: Words from which on chance no longer widens the limits.
LONG_TEXT = 400
#: ASCII letters and digits, and 128 for all other characters.
_IS_SPOKEN = np.array([chr(c).isalnum() for c in range(128)] + [True])
_OPEN = pa.list_(pa.struct([(name, pa.int64()) for name in ("word", "code", "own", "common")]))
_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))


def _read(docs: DataFrame, id_col: str, text_col: str, lang_col: str) -> DataFrame:
    text = F.col(f"`{text_col}`")
    return docs.select(F.col(f"`{id_col}`").alias("id"), text.alias("text"), model_of(F.col(f"`{lang_col}`").cast("string"), text).alias("model"))


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur twice or more."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    same = ranked[1:] == ranked[:-1]
    out = np.zeros(len(keys), bool)
    out[order[1:][same]] = True
    out[order[:-1][same]] = True
    return out


def word_costs(grams: np.ndarray, gram_text: np.ndarray, model_of_text: np.ndarray, costs: SentCosts) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Each text's words with a letter or digit, the cost of all its words, and what is still open: the n-grams that ``costs`` lacks.

    A word with such an n-gram is left out of the sum. Each of its open n-grams
    comes with the number of the word and the cost of its other n-grams.
    """
    texts = len(model_of_text)
    first = np.flatnonzero(((grams & np.uint64(0xFFFF)) != 0) & ((grams & np.uint64(0xFFFF0000)) == 0))
    if not len(first):
        return np.zeros(texts, np.int64), np.zeros(texts, np.int64), pa.array([[]] * texts, _OPEN)
    text = gram_text[first]
    spoken = np.logical_or.reduceat(_IS_SPOKEN[np.minimum(grams & np.uint64(0xFFFF), np.uint64(0x80))], first)
    *found, unknown = costs.find(SentCosts.hashes(model_of_text, grams, gram_text))
    own, common = (np.add.reduceat(x, first, dtype=np.int64) for x in found)
    cost = np.minimum(np.minimum(own, common), MOST_NATS * PER_NAT)
    word = np.searchsorted(first, unknown, "right") - 1
    cost[word] = 0
    values = pa.StructArray.from_arrays([pa.array(x) for x in (word, grams[unknown].view(np.int64), own[word], common[word])], fields=list(_OPEN.value_type))
    ends = pa.array(np.searchsorted(gram_text[unknown], np.arange(texts + 1)).astype(np.int32))
    return np.bincount(text[spoken], minlength=texts), np.bincount(text, cost, minlength=texts).astype(np.int64), pa.ListArray.from_arrays(ends, values, type=_OPEN)


def measures(data: np.ndarray, offsets: np.ndarray, model_of_text: np.ndarray, costs: SentCosts) -> dict[str, np.ndarray | pa.Array]:
    """The figures that the rules look at, one for each text."""
    texts = len(offsets) - 1
    starts, ends, text = words = word_spans(data, offsets, NON_SPACE)
    hashes = RangeHashes(data)
    salt = mixed(np.arange(texts, dtype=np.uint64) + np.uint64(1))
    n_words = np.bincount(text, minlength=texts).astype(np.int64)

    codes = hashes(starts, ends)
    repeat = np.zeros(len(codes), bool)
    if len(codes) > 2:
        whole = np.flatnonzero(text[2:] == text[:-2])
        windows = mixed(mixed(codes[whole] * np.uint64(3) + codes[whole + 1]) * np.uint64(5) + codes[whole + 2]) ^ salt[text[whole]]
        again = whole[_repeated(windows)]
        for k in range(3):
            repeat[again + k] = True

    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_starts)], offsets[text_of(line_starts, offsets) + 1]) if len(line_starts) else line_starts
    with_word = np.searchsorted(starts, line_ends) > np.searchsorted(ends, line_starts, "right")
    line_starts, line_ends = line_starts[with_word], line_ends[with_word]
    line_text = text_of(line_starts, offsets)
    _, first_lines = np.unique(hashes(line_starts, line_ends) ^ salt[line_text], return_index=True)

    n_spoken, cost, still_open = word_costs(*ngram_codes(data, offsets, words), model_of_text, costs)
    return {
        "n_words": n_words,
        "word_chars": count_per_text(NON_SPACE[data] & ((data & 0xC0) != 0x80), offsets),
        "n_symbols": count_per_text(_IS_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(line_text, minlength=texts) - np.bincount(line_text[first_lines], minlength=texts),
        "n_repeat_words": np.bincount(text[repeat], minlength=texts),
        "text_hash": hashes(offsets[:-1], offsets[1:]).view(np.int64),
        "n_spoken": n_spoken,
        "cost": cost,
        "open": still_open,
    }


_MEASURES = "id {id}, model long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, text_hash long, n_spoken long, cost long, open array<struct<word: long, code: long, own: long, common: long>>"


def base_failed() -> Column:
    """Under 50 words, or more than half the words in repeated three-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _measured(texts: DataFrame, costs: Broadcast) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = batch.column(2).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch, "text"):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_pydict({"id": part.column(0), "model": part.column(2), **measures(data, offsets, model[first:end], costs.value)})

    return texts.mapInArrow(run, _MEASURES.format(id=texts.schema["id"].dataType.simpleString()))


def _open_costs(measured: DataFrame, rare: DataFrame) -> DataFrame:
    """What the words with rare n-grams add to the cost of each distinct text: ``of_hash, of_model, more``."""
    texts = measured.where(F.size("open") > 0).groupBy("text_hash", "model").agg(F.any_value("open").alias("open"))
    grams = texts.select("text_hash", "model", F.inline("open"))
    costs = rare.select(F.col("model").alias("of"), F.col("code").alias("rare_code"), F.col("own").alias("rare_own"), F.col("common").alias("rare_common"))
    words = grams.join(costs, (F.col("model") == F.col("of")) & (F.col("code") == F.col("rare_code"))).groupBy("text_hash", "model", "word")
    own, common = (F.any_value(x) + F.sum(f"rare_{x}") for x in ("own", "common"))
    cost = words.agg(F.least(own, common, F.lit(MOST_NATS * PER_NAT)).alias("cost"))
    return cost.groupBy(F.col("text_hash").alias("of_hash"), F.col("model").alias("of_model")).agg(F.sum("cost").alias("more"))


def score(texts: DataFrame, costs: Broadcast, rare: DataFrame) -> DataFrame:
    """All measures of each text, and ``base_failed``; ``whole`` tells whether its cost needed no rare n-grams."""
    measured = stored(_measured(texts, costs), "quality-measures")
    more = stored(_open_costs(measured, rare), "quality-rare")
    together = measured.join(more, (F.col("text_hash") == F.col("of_hash")) & (F.col("model") == F.col("of_model")), "left")
    nats = (F.col("cost") + F.coalesce("more", F.lit(0))) / PER_NAT / F.greatest("n_spoken", F.lit(1))
    return together.select(*measured.columns[:-3], nats.alias("log_perplexity"), (F.size("open") == 0).alias("whole"), base_failed().alias("base_failed"))


def _certainty() -> Column:
    return F.sqrt(F.least(F.col("n_words"), F.lit(LONG_TEXT)) / LONG_TEXT)


def perplexity_bands(scored: DataFrame, below: float, above: float) -> DataFrame:
    """The median log-perplexity of each half of a language and how far under and over it a long text may lie, from all distinct texts that pass the base rules."""
    good = scored.where("NOT base_failed").groupBy("model", "text_hash").agg(F.min("n_words").alias("n_words"), F.min("log_perplexity").alias("log_perplexity"))
    middle = good.groupBy(F.col("model").alias("middle_of")).agg(F.percentile_approx("log_perplexity", 0.5, 10000).alias("middle"))
    distance = (F.col("log_perplexity") - F.col("middle")) * _certainty()
    bands = good.join(middle, F.col("model") == F.col("middle_of")).groupBy(F.col("model").alias("band_of"), "middle").agg(F.percentile_approx(distance, [0.25, 0.75], 10000).alias("q"))
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(0.02))
    return bands.select("band_of", "middle", (-below * width).alias("lowest"), (above * width).alias("highest"))


def _judged(texts: DataFrame, below: float, above: float, most_sent: int) -> tuple[DataFrame, DataFrame, Broadcast]:
    """Every text's measures and verdict (``kept``), the limits, and the costs that were sent to the tasks."""
    sent, rare = split_costs(ngram_costs(texts), most_sent)
    costs = texts.sparkSession.sparkContext.broadcast(sent)
    scored = score(texts, costs, rare)
    # Read from a table, so that the planner knows how small the limits are and moves them to the texts.
    bands = stored(perplexity_bands(scored, below, above), "quality-limits")
    within = F.coalesce(((F.col("log_perplexity") - F.col("middle")) * _certainty()).between(F.col("lowest"), F.col("highest")), F.lit(False))
    return scored.join(bands, F.col("model") == F.col("band_of"), "left").withColumn("kept", ~F.col("base_failed") & within), bands, costs


def quality_report(
    docs: DataFrame, below: float = 3.0, above: float = 5.5, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", most_sent: int = MOST_SENT
) -> DataFrame:
    """The measures and the verdict (``kept``) of each document."""
    judged, _, _ = _judged(_read(docs, id_col, text_col, lang_col), below, above, most_sent)
    return judged.drop("band_of", "text_hash", "model", "whole").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, below: float = 3.0, above: float = 5.5, text_col: str = "text", lang_col: str = "lang", most_sent: int = MOST_SENT) -> DataFrame:
    """The documents that pass all rules, with all their columns.

    The texts are scored twice, first for the limits of each language and then
    to filter them where they are. Only texts with rare n-grams are moved, to
    meet their verdicts.
    """
    texts = _read(docs.select(F.lit(0).alias("_none"), F.col(f"`{text_col}`"), F.col(f"`{lang_col}`")), "_none", text_col, lang_col)
    judged, bands, costs = _judged(texts, below, above, most_sent)
    # Columns go by number meanwhile, so that the documents' own may have any names.
    numbered = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    names, text = numbered.columns, f"c{docs.columns.index(text_col)}"
    model = model_of(F.col(f"c{docs.columns.index(lang_col)}").cast("string"), F.col(text))
    limited = numbered.withColumn("model", model).join(bands, F.col("model") == F.col("band_of"), "left").select(*names, "model", "middle", "lowest", "highest")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model, middle, lowest, highest = (x.to_numpy(zero_copy_only=False) for x in batch.columns[-4:])
            for first, end, data, offsets in text_blocks(batch, text):
                found = measures(data, offsets, model[first:end], costs.value)
                n_words = found["n_words"]
                good = (n_words >= 50) & (100 * found["n_repeat_words"] <= 50 * n_words)
                distance = (found["cost"] / PER_NAT / np.maximum(found["n_spoken"], 1) - middle[first:end]) * np.sqrt(np.minimum(n_words, LONG_TEXT) / LONG_TEXT)
                whole = np.diff(found["open"].offsets.to_numpy()) == 0
                good &= ~whole | ((distance >= lowest[first:end]) & (distance <= highest[first:end]))
                part = batch.slice(first, end - first)
                columns = [*part.columns[:-3], pa.array(found["text_hash"]), pa.array(whole)]
                yield pa.RecordBatch.from_arrays(columns, names=[*names, "model", "text_hash", "whole"]).filter(pa.array(good))

    columns = StructType([*numbered.schema, *StructType.fromDDL("model long, text_hash long, whole boolean")])
    passed = limited.mapInArrow(run, columns)
    settled = passed.where("whole").select(*names)
    if judged.where("NOT whole").isEmpty():
        return settled.toDF(*docs.columns)
    good = judged.where("kept AND NOT whole").select(F.col("text_hash").alias("good_hash"), F.col("model").alias("good_of")).distinct()
    rest = passed.where("NOT whole").join(good, (F.col("text_hash") == F.col("good_hash")) & (F.col("model") == F.col("good_of")), "left_semi")
    return settled.union(rest.select(*names)).toDF(*docs.columns)
