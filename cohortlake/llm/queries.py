"""The text corpus operators applied to a folder of tables, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``documents.parquet`` (doc_id, text, lang, source),
``pages.parquet`` (page_id, url, html), ``benchmark.parquet`` (item_id, text),
``labels.parquet`` (doc_id, toxic) and ``embeddings.parquet`` (vec_id,
embedding, label).
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.decontamination import benchmark_matches
from cohortlake.llm.extraction import extract_text
from cohortlake.llm.mixing import mix_report
from cohortlake.llm.pseudonyms import pseudonymise
from cohortlake.llm.quality_rules import quality_report
from cohortlake.llm.repeats import remove_repeats
from cohortlake.llm.shared import shared_folder
from cohortlake.llm.simhash import near_duplicate_groups
from cohortlake.llm.tokens import read_tokens, write_tokens
from cohortlake.llm.top_products import top_products
from cohortlake.llm.vector_codes import encode
from cohortlake.llm.warc import read_archives, write_archives
from cohortlake.llm.weak_labels import classify
from cohortlake.llm.whitening import whiten


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives that store each payload once, and list the records read back."""
    folder = shared_folder(spark, "archives")
    write_archives(_table(spark, data_dir, "pages"), folder)
    records = read_archives(spark, folder).where("record_type <> 'damaged'")
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove every string of 400 bytes that occurs more than once in the documents."""
    return remove_repeats(_table(spark, data_dir, "documents"), 400).drop("kept")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all pages."""
    return extract_text(_table(spark, data_dir, "pages"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents mixed by changing source weights, and count each one's words in the mix."""
    return mix_report(_table(spark, data_dir, "documents"))


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is poor or abusive, learnt from heuristics, and whether to keep it."""
    return classify(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with pseudonyms for personal data.

    The session's ``cohortlake.pseudonym.key`` is the secret: whoever knows it can
    turn the pseudonyms back. Raises ``ValueError`` without one.
    """
    key = spark.conf.get("cohortlake.pseudonym.key", "")
    if not key:
        raise ValueError("set cohortlake.pseudonym.key to a secret")
    return pseudonymise(_table(spark, data_dir, "documents").select("doc_id", "text"), key)


def tokenise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token ids to flat binary files, and list the documents read back."""
    return token_files(spark, _table(spark, data_dir, "documents"))


def token_files(spark: SparkSession, docs: DataFrame, order: Sequence[Column] = ()) -> DataFrame:
    """Token files of some documents, with the tokenizer in ``TOKENIZER_DIR``, as read back; sorted by ``order`` or else by id."""
    folder = shared_folder(spark, "tokens")
    write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2, order=order)
    return read_tokens(spark, folder)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies that it belongs to."""
    return near_duplicate_groups(_table(spark, data_dir, "documents"), shingle_words=4)


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Figures and verdict of the quality rules for each document."""
    report = quality_report(_table(spark, data_dir, "documents"))
    return report.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_perplexity")


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that occur in the benchmark in windows of ten."""
    found = benchmark_matches(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), window=10)
    items = F.sha2(F.array_join("item_ids", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"), "longest_match")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading principal components of all embeddings, scaled to variance one."""
    whitened = whiten(_table(spark, data_dir, "embeddings"), components=4, scale=256)
    return whitened.withColumn("deviation", F.col("deviation").cast("long"))


def encode_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for each embedding, and what it loses."""
    return encode(_table(spark, data_dir, "embeddings"), parts=16, entries=64, rounds=2, scale=256)


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten embeddings with the highest inner products for every hundredth id."""
    embeddings = _table(spark, data_dir, "embeddings")
    return top_products(embeddings, embeddings.where(F.col("vec_id") % 100 == 0), count=10, scale=1024)
