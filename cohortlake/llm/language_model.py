"""Character n-gram models with modified Kneser-Ney smoothing, counted and smoothed by Spark.

An n-gram is four characters in 64 bits, 16 for each: white space is 0, any
digit counts as ``0``, and characters beyond the basic plane share 2,048
places. All n-grams of all texts are counted, so a model grows with its texts.

Each language has two models, one from either half of its texts, and there are
two of all languages together. Texts are dealt to the halves by their hash and
are read by the models of the other half. So no text, and no exact copy of it,
makes itself look likely.

``ngram_costs`` works out what each n-gram of the texts costs under those
models. The commonest go to every task as sorted hash arrays, ``MOST_SENT`` at
the most. The others stay in a table, and texts that hold them are joined to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlake.llm.shared import stored
from cohortlake.llm.textarrays import NON_SPACE, count_per_text, mixed, text_blocks, word_spans

ORDER = 4
#: N-grams that every task holds, at 16 bytes each.
MOST_SENT = 1 << 21
#: Costs are whole numbers of this part of a nat, so that sums do not depend on their order.
PER_NAT = 1024
_BITS = 16
_SHARES = 8


def _folded() -> np.ndarray:
    codes = np.arange(256, dtype=np.uint64)
    codes[0] = 1
    codes[~NON_SPACE] = 0
    codes[0x30:0x3A] = 0x30
    return codes


FOLDED = _folded()


def characters(data: np.ndarray) -> np.ndarray:
    """The 16-bit code of the character that begins at each byte."""
    codes = FOLDED[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.uint64)
        first, *rest = (padded[lead + k] for k in range(4))
        second, third, fourth = (x & np.uint64(0x3F) for x in rest)
        six, twelve = np.uint64(6), np.uint64(12)
        two = (first & np.uint64(0x1F)) << six | second
        three = (first & np.uint64(0x0F)) << twelve | second << six | third
        four = np.uint64(0xD800) | (third & np.uint64(0x1F)) << six | fourth
        codes[lead] = np.where(first < 0xE0, two, np.where(first < 0xF0, three, four))
    return codes


def ngram_codes(data: np.ndarray, offsets: np.ndarray, words: tuple[np.ndarray, np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each character of a word and at the one space after it; the index of its text."""
    _, ends, word_text = words
    used = NON_SPACE[data] & ((data & 0xC0) != 0x80)
    used[ends[ends < offsets[word_text + 1]]] = True
    counts = count_per_text(used, offsets)
    chars = characters(data)[used]
    place = np.arange(len(chars)) - np.repeat(np.cumsum(counts) - counts, counts)
    codes = chars.copy()
    for back in range(1, ORDER):
        codes[back:] |= np.where(place[back:] >= back, chars[:-back], np.uint64(0)) << np.uint64(_BITS * back)
    return codes, np.repeat(np.arange(len(counts)), counts)


def model_of(language: Column, text: Column) -> Column:
    """The half of a language that a text belongs to, as a number whose last bit is the half."""
    return F.xxhash64(language).bitwiseAND(F.lit(-2)).bitwiseOR(F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(2)))


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Counts of all n-grams of the texts (``text, model``) in each model: ``model, code, n``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            model = batch.column(1).to_numpy(zero_copy_only=False)
            for first, end, data, offsets in text_blocks(batch, "text"):
                codes, text = ngram_codes(data, offsets, word_spans(data, offsets, NON_SPACE))
                of = model[first:end][text]
                for m in np.unique(of):
                    found, n = np.unique(codes[of == m], return_counts=True)
                    yield pa.RecordBatch.from_pydict({"model": np.full(len(found), m), "code": found.view(np.int64), "n": n.astype(np.int64)})

    return texts.select("text", "model").mapInArrow(count, "model long, code long, n long").groupBy("model", "code").agg(F.sum("n").alias("n"))


def _discount(k: int) -> Column:
    """What modified Kneser-Ney smoothing takes from n-grams seen ``k`` times, from how many there are of each count."""
    once, twice, same, more = (F.col(f"t{i}") for i in (1, 2, k, k + 1))
    y = F.when(once > 0, once / (once + 2 * twice)).otherwise(0.5)
    return F.when(same > 0, F.least(F.greatest(k - (k + 1) * y * more / same, F.lit(0.1)), F.lit(k - 0.1))).otherwise(0.5)


def probabilities(grams: DataFrame) -> DataFrame:
    """The probability of the last character of each n-gram: ``model, code, p``.

    ``grams`` holds ``model, code, n``. Rows with a count of zero ask for an
    n-gram without adding to the model; n-grams may have several rows.
    """
    levels = [stored(grams.groupBy("model", "code").agg(F.sum("n").alias("n")), "ngrams-4")]
    for length in range(ORDER - 1, 0, -1):  # below the top an n-gram counts once for each character seen before it
        shorter = F.col("code").bitwiseAND(F.lit((1 << _BITS * length) - 1))
        levels.append(stored(levels[-1].groupBy("model", shorter.alias("code")).agg(F.count_if(F.col("n") > 0).alias("n")), f"ngrams-{length}"))
    levels.reverse()
    every = reduce(DataFrame.union, [level.select(F.lit(i).alias("level"), "model", "n") for i, level in enumerate(levels)])
    tallies = every.groupBy("level", "model").agg(*[F.count_if(F.col("n") == k).cast("double").alias(f"t{k}") for k in range(1, 5)])
    # Read from a table, so that the planner knows how few models there are.
    discounts = stored(tallies.select("level", F.col("model").alias("of"), *[_discount(k).alias(f"d{k}") for k in (1, 2, 3)]), "ngram-discounts")

    lower = None
    for i, level in enumerate(levels):
        context = Window.partitionBy("model", F.shiftrightunsigned("code", _BITS))
        taken = F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        rows = level.join(discounts.where(F.col("level") == i), F.col("model") == F.col("of")).select("model", "code", "n", taken.alias("taken"))
        rows = rows.select("*", F.sum("n").over(context).alias("total"), F.sum("taken").over(context).alias("left"))
        if lower is None:
            rows = rows.withColumn("shorter_p", F.lit(1 / (1 << _BITS)))
        else:
            shorter = lower.select(F.col("model").alias("of"), F.col("code").alias("ending"), F.col("p").alias("shorter_p"))
            rows = rows.join(shorter, (F.col("model") == F.col("of")) & (F.col("code").bitwiseAND(F.lit((1 << _BITS * i) - 1)) == F.col("ending")))
        p = F.when(F.col("total") > 0, (F.col("n") - F.col("taken") + F.col("left") * F.col("shorter_p")) / F.col("total")).otherwise(F.col("shorter_p"))
        lower = rows.select("model", "code", p.alias("p"))
    return lower


def ngram_costs(texts: DataFrame) -> DataFrame:
    """What each n-gram of the texts costs: ``model, code, share, own, common``.

    ``own`` is its cost under the other half of the language, ``common`` under
    the other half of all languages. ``share`` grows with how often it occurs.
    """
    counts = stored(count_ngrams(texts), "ngram-counts")
    other, half = F.col("model").bitwiseXOR(F.lit(1)), F.col("model").bitwiseAND(F.lit(1))
    roles = [(F.col("model"), F.col("n")), (other, F.lit(0)), (half, F.col("n")), (1 - half, F.lit(0))]
    role = F.explode(F.array(*[F.struct(m.cast("long").alias("model"), n.cast("long").alias("n")) for m, n in roles])).alias("role")
    p = stored(probabilities(counts.select("code", role).select("role.model", "code", "role.n")), "ngram-probabilities")
    cost = F.round(-F.log("p") * PER_NAT).cast("int")
    own = p.select(F.col("model").alias("own_of"), F.col("code").alias("own_code"), cost.alias("own"))
    common = p.where("model IN (0, 1)").select(F.col("model").alias("common_of"), F.col("code").alias("common_code"), cost.alias("common"))
    found = counts.join(own, (F.col("code") == F.col("own_code")) & (other == F.col("own_of")))
    found = found.join(common, (F.col("code") == F.col("common_code")) & (1 - half == F.col("common_of")))
    return stored(found.select("model", "code", F.floor(F.log2("n") * _SHARES).cast("int").alias("share"), "own", "common"), "ngram-costs")


class SentCosts:
    """Costs of the commonest n-grams, as arrays in the order of their hashes."""

    def __init__(self, model: np.ndarray, code: np.ndarray, own: np.ndarray, common: np.ndarray):
        hashes = self.hashes(model, code.view(np.uint64))
        order = np.argsort(hashes)
        self.keys = np.append(hashes[order], np.uint64((1 << 64) - 1))
        self.own, self.common = (np.append(x[order], 0).astype(np.int32) for x in (own, common))
        self.shift = np.uint64(63 - len(hashes).bit_length())
        self.starts = np.searchsorted(self.keys, np.arange(1 << 64 - int(self.shift), dtype=np.uint64) << self.shift).astype(np.int32)

    @staticmethod
    def hashes(model: np.ndarray, code: np.ndarray, row: np.ndarray | slice = slice(None)) -> np.ndarray:
        """A hash of each n-gram and its model, ``model[row]``."""
        return mixed(code + mixed(model.view(np.uint64))[row])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Both costs of each n-gram, zero for those that are not here; and the places of these."""
        at = self.starts[hashes >> self.shift]
        behind = np.flatnonzero(self.keys[at] < hashes)
        while len(behind):
            at[behind] += 1
            behind = behind[self.keys[at[behind]] < hashes[behind]]
        unknown = np.flatnonzero(self.keys[at] != hashes)
        at[unknown] = len(self.keys) - 1
        return self.own[at], self.common[at], unknown


def split_costs(costs: DataFrame, most: int = MOST_SENT) -> tuple[SentCosts, DataFrame]:
    """The commonest n-grams, ``most`` at the most, for every task; and the table of all others."""
    shares = sorted(costs.groupBy("share").count().collect(), reverse=True)  # at most 512 rows
    sent = np.cumsum([row["count"] for row in shares])
    kept = int(np.searchsorted(sent, most, "right"))
    least = shares[kept - 1].share if kept else 1 << 30
    table = costs.where(F.col("share") >= least).select("model", "code", "own", "common").toArrow()
    return SentCosts(*[column.to_numpy() for column in table.columns]), costs.where(F.col("share") < least)
