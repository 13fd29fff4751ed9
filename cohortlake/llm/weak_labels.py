"""A quality classifier that learns from heuristics instead of labelled documents.

Several simple labellers vote on each document, or abstain. None is reliable,
but where they overlap, their agreement shows how far each can be trusted:
expectation-maximisation over the counts of all vote patterns estimates the
accuracy of every labeller and the probability that a document with a given
pattern is bad. These probabilities train a linear scorer on hashed word
features, which then judges every document, also those on which all labellers
abstain.

This is done twice: for poor text (symbols, repetition, shouting, lists of
fragments) and for abusive text. The abuse labellers look for terms that a
bounded sample of labelled documents shows to be typical of abuse; the terms
are dealt to three labellers, so that each sees different evidence.

Votes are counted over all documents. The scorer is fitted on a sample of at
most about ``sample`` documents, drawn by a hash of the id, and the terms come
from at most about three times as many labelled ones.

Odd rows: a NULL or empty text is poor. Without labels for abuse the
abuse score is 0. Rows that repeat a document are each scored alike. An empty
table gives an empty result. Only the id and text columns are read, so other
columns may have any names.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortlake.llm.textarrays import LETTER_OR_DIGIT, LOWER, NON_SPACE, RangeHashes, mixed, text_blocks, word_spans

FEATURES = 1 << 18
#: Most good documents that a labeller of bad ones may accuse: each is written to be rarely wrong about them.
MOST_FALSE = 0.005
ABSTAIN, GOOD, BAD = -1, 0, 1
POOR_LABELLERS = 7
_MARKS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>!=~^_{}[]\\@+", np.uint8))
_CAPITAL = (np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A)
_LETTER = _CAPITAL | ((np.arange(256) >= 0x61) & (np.arange(256) <= 0x7A)) | (np.arange(256) >= 0x80)


@dataclass
class Words:
    """The words of some texts: codes, text index and number for each text."""

    data: np.ndarray
    offsets: np.ndarray

    def __post_init__(self):
        self.starts, self.ends, self.text = word_spans(self.data, self.offsets, NON_SPACE)
        self.codes = RangeHashes(self.data)(self.starts, self.ends)
        self.counts = np.bincount(self.text, minlength=len(self.offsets) - 1)

    def share(self, flags: np.ndarray) -> np.ndarray:
        """Part of each text's words that are flagged."""
        return np.bincount(self.text[flags], minlength=len(self.counts)) / np.maximum(self.counts, 1)

    def repeats_last(self) -> np.ndarray:
        """Which words equal the word before them."""
        again = np.zeros(len(self.codes), bool)
        again[1:] = (self.codes[1:] == self.codes[:-1]) & (self.text[1:] == self.text[:-1])
        return again

    def has(self, kind: np.ndarray) -> np.ndarray:
        """How many bytes of a kind each word has."""
        sums = np.append(0, np.cumsum(kind[self.data]))
        return sums[self.ends] - sums[self.starts]


def _distinct(codes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once for each text that has it."""
    _, first = np.unique(codes ^ mixed(text.astype(np.uint64) + np.uint64(1)), return_index=True)
    return codes[first], text[first]


def _vote(bad: np.ndarray, good: np.ndarray) -> np.ndarray:
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def poor_text_votes(words: Words) -> np.ndarray:
    """One column for each labeller of poor text."""
    marks = words.share(words.has(_MARKS) > 0)
    no_letters = words.share(words.has(_LETTER) == 0)
    last = words.data[np.maximum(words.ends - 1, 0)]
    before_last = words.data[np.maximum(words.ends - 2, 0)]
    doubled = words.share((last == before_last) & ~_LETTER[last] & (words.ends - words.starts > 1))
    shouting = words.share(words.has(_CAPITAL) > 1)
    again = words.share(words.repeats_last())
    distinct = np.bincount(_distinct(words.codes, words.text)[1], minlength=len(words.counts)) / np.maximum(words.counts, 1)
    enough = words.counts >= 50
    votes = [
        _vote(marks > 0.1, marks < 0.02),
        _vote(no_letters > 0.15, no_letters < 0.05),
        _vote(doubled > 0.05, doubled < 0.01),
        _vote(shouting > 0.3, shouting < 0.1),
        _vote(again > 0.1, again < 0.03),
        _vote(enough & (distinct < 0.15), ~enough | (distinct > 0.25)),
        _vote(words.counts == 0, words.counts >= 20),
    ]
    return np.stack(votes, axis=1)


def term_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the lower-case words without punctuation, and the index of their text."""
    lowered = LOWER[data]
    starts, ends, text = word_spans(lowered, offsets, LETTER_OR_DIGIT)
    return RangeHashes(lowered)(starts, ends), text


def term_votes(data: np.ndarray, offsets: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """One column for each of three labellers that know a third of the terms each."""
    codes, text = term_codes(data, offsets)
    hits = np.isin(codes, terms)
    votes = [np.bincount(text[hits & (codes % np.uint64(3) == k)], minlength=len(offsets) - 1) > 0 for k in range(3)]
    return np.stack(votes, axis=1).astype(np.int64)


@dataclass
class LabelModel:
    """Accuracy of each labeller and the share of bad documents, from the counts of vote patterns."""

    share: float
    bad: np.ndarray  # labeller's chance of voting bad on a bad document, if it votes
    good: np.ndarray  # and of voting good on a good one

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray, rounds: int = 200) -> LabelModel:
        model = cls(0.1, np.full(votes.shape[1], 0.5), np.full(votes.shape[1], 1 - MOST_FALSE))
        for _ in range(rounds):
            p = model.posterior(votes)
            bad, good = counts * p, counts * (1 - p)
            voted = votes != ABSTAIN
            # Half a vote of each kind keeps the estimates off 0 and 1.
            right = lambda weight, vote: (weight @ (votes == vote) + 0.5) / (weight @ voted + 1)
            model = cls(float((bad.sum() + 0.5) / (counts.sum() + 1)), right(bad, BAD), np.maximum(right(good, GOOD), 1 - MOST_FALSE))
        return model

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Probability that a document with these votes is bad."""
        odds = np.log(self.share / (1 - self.share))
        odds = odds + (votes == BAD) @ np.log(self.bad / (1 - self.good)) + (votes == GOOD) @ np.log((1 - self.bad) / self.good)
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def word_features(words: Words, terms: np.ndarray) -> np.ndarray:
    """Four hashed features of each word.

    They stand for the word in lower case and without punctuation, the kinds
    of its last characters, whether it repeats the word before it and whether
    it is one of ``terms``.
    """
    lowered = LOWER[words.data]
    starts, ends, _ = word_spans(lowered, words.offsets, LETTER_OR_DIGIT)
    bare = RangeHashes(lowered)(starts, ends)
    at = np.searchsorted(starts, words.starts)
    inside = at < np.searchsorted(starts, words.ends)
    codes = words.codes.copy()
    codes[inside] = bare[at[inside]]
    last = words.data[np.maximum(words.ends - 1, 0)].astype(np.uint64)
    before = words.data[np.maximum(words.ends - 2, 0)].astype(np.uint64)
    shape = np.where(_LETTER[last], np.uint64(0), last << np.uint64(8) | np.where(_LETTER[before], np.uint64(0), before))
    shape = shape << np.uint64(1) | (words.has(_CAPITAL) > 1).astype(np.uint64)
    flags = [mixed(x.astype(np.uint64) + np.uint64(k)) for k, x in ((3, words.repeats_last()), (5, np.isin(codes, terms)))]
    return (np.stack([codes, mixed(shape + np.uint64(11)), *flags], axis=1) % np.uint64(FEATURES)).astype(np.int32)


@dataclass
class LinearScorer:
    """A text's log-odds: the mean of its words' weights, times a scale, plus a constant."""

    weights: np.ndarray
    constant: float

    @classmethod
    def fit(cls, features: np.ndarray, counts: np.ndarray, labels: np.ndarray, passes: int = 12, batch: int = 128) -> LinearScorer:
        """Logistic regression on soft labels, by gradient steps over batches with a step size for each weight.

        ``features`` holds the words of all texts one after another, ``counts`` of each text.
        """
        bounds = np.append(0, np.cumsum(counts))
        weights, constant, squares, square = np.zeros(FEATURES), 0.0, np.full(FEATURES, 1e-6), 1e-6
        bad = max(labels.mean(), 1e-3)
        balance = labels * 0.5 / bad + (1 - labels) * 0.5 / max(1 - bad, 1e-3)
        random = np.random.default_rng(5)
        for _ in range(passes):
            for chosen in np.array_split(random.permutation(len(labels)), max(len(labels) // batch, 1)):
                rows = np.concatenate([features[bounds[i] : bounds[i + 1]] for i in chosen])
                text = np.repeat(np.arange(len(chosen)), counts[chosen])
                share = 1 / np.sqrt(np.maximum(counts[chosen], 1))
                odds = np.bincount(text, weights[rows].sum(axis=1), minlength=len(chosen)) * share + constant
                error = (1 / (1 + np.exp(-np.clip(odds, -50, 50))) - labels[chosen]) * balance[chosen] / len(chosen)
                step = np.bincount(rows.ravel(), np.repeat((error * share)[text], rows.shape[1]), minlength=FEATURES)
                squares += step**2
                weights -= 0.2 * step / np.sqrt(squares)
                square += error.sum() ** 2
                constant -= 0.2 * error.sum() / np.sqrt(square)
        return cls(weights.astype(np.float32), float(constant))

    def score(self, words: Words, features: np.ndarray) -> np.ndarray:
        """Probability that each text is bad."""
        odds = np.bincount(words.text, self.weights[features].sum(axis=1), minlength=len(words.counts)) / np.sqrt(np.maximum(words.counts, 1)) + self.constant
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def _sampled(rows: DataFrame, column: str, size: int) -> DataFrame:
    """At most about ``size`` rows, chosen by a hash of the column."""
    share = min(1.0, size / max(rows.count(), 1))
    return rows.where(F.pmod(F.xxhash64(F.lit(3), F.col(column)), F.lit(1 << 30)) < int(share * (1 << 30)))


def abusive_terms(docs: DataFrame, labels: DataFrame, sample: int) -> np.ndarray:
    """Codes of terms that occur in abusive documents and hardly in others."""
    labelled = _sampled(labels.where("toxic IS NOT NULL").select(F.col("doc_id").alias("of"), F.col("toxic").cast("int").alias("toxic")), "of", sample)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy()
            for first, _, data, offsets in text_blocks(batch, "text"):
                codes, text = term_codes(data, offsets)
                codes, text = _distinct(codes, text)
                terms, at = np.unique(codes.view(np.int64), return_inverse=True)
                bad = np.bincount(at, toxic[first + text], minlength=len(terms)).astype(np.int64)
                yield pa.RecordBatch.from_pydict({"term": terms, "bad": bad, "n": np.bincount(at, minlength=len(terms))})

    # Copies of one text are no evidence for its words.
    texts = docs.join(labelled, F.col("id") == F.col("of")).select("text", "toxic").dropDuplicates(["text"])
    abusive = texts.where("toxic = 1").count()
    counts = texts.mapInArrow(run, "term long, bad long, n long").groupBy("term").agg(F.sum("bad").alias("bad"), F.sum("n").alias("n"))
    # A term needs one abusive document in a hundred, so the sample's size bounds the list.
    return counts.where((F.col("bad") >= max(3, abusive // 100)) & F.expr("bad >= 0.9 * n")).select("term").toPandas()["term"].to_numpy(np.int64).view(np.uint64)


def classify(docs: DataFrame, labels: DataFrame | None = None, sample: int = 8_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Probabilities ``poor`` and ``abusive`` of each document, and ``kept`` where both are under one half."""
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    context = docs.sparkSession.sparkContext
    terms = abusive_terms(texts, labels, 3 * sample) if labels is not None else np.zeros(0, np.uint64)

    def votes(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
        words = Words(data, offsets)
        return words, np.concatenate([poor_text_votes(words), term_votes(data, offsets, terms)], axis=1)

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch, "text"):
                found, n = np.unique(votes(data, offsets)[1], axis=0, return_counts=True)
                yield pa.RecordBatch.from_pydict({"votes": found.tolist(), "n": n})

    # At most three to the power of the number of labellers, however many documents there are.
    counts = texts.select("text").mapInArrow(patterns, "votes array<long>, n long").groupBy("votes").agg(F.sum("n").alias("n")).toPandas()
    parts = {"poor": slice(0, -3), "abusive": slice(-3, None)}
    table = np.array(counts["votes"].tolist(), np.int64).reshape(-1, POOR_LABELLERS + 3)
    models = {name: LabelModel.fit(table[:, part], counts["n"].to_numpy(np.float64)) for name, part in parts.items() if len(table) and (name == "poor" or len(terms))}

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch, "text"):
                words, found = votes(data, offsets)
                bounds = np.append(0, np.cumsum(words.counts))
                features = word_features(words, terms)
                labels = [models[name].posterior(found[:, part]) if name in models else np.zeros(len(found)) for name, part in parts.items()]
                yield pa.RecordBatch.from_pydict({"poor": labels[0], "abusive": labels[1], "features": [features[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]})

    chosen = _sampled(texts, "id", sample).select("text").mapInArrow(examples, "poor double, abusive double, features binary").toPandas()
    features = np.frombuffer(b"".join(chosen["features"]), np.int32).reshape(-1, 4)
    lengths = np.array([len(x) // 16 for x in chosen["features"]], np.int64)
    scorers = context.broadcast([LinearScorer.fit(features, lengths, chosen[name].to_numpy()) if name in models and len(features) else None for name in parts])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_blocks(batch, "text"):
                words = Words(data, offsets)
                features = word_features(words, terms)
                poor, abusive = (x.score(words, features) if x else np.zeros(end - first) for x in scorers.value)
                poor = np.where(words.counts == 0, 1.0, poor)
                yield pa.RecordBatch.from_pydict({"id": batch.column(0).slice(first, end - first), "poor": poor.astype(np.float64), "abusive": abusive.astype(np.float64)})

    scored = texts.mapInArrow(score, f"id {texts.schema['id'].dataType.simpleString()}, poor double, abusive double")
    return scored.select(F.col("id").alias(id_col), "poor", "abusive", ((F.col("poor") < 0.5) & (F.col("abusive") < 0.5)).alias("kept"))
