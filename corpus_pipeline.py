"""From raw documents to training tokens: filter, deduplicate, decontaminate, mix and tokenise.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with their columns. The last stage returns one row for each document in
the token files. ``run`` writes the result of every stage to the shared folder
and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlake.llm.decontamination import remove_contaminated
from cohortlake.llm.mixing import curriculum
from cohortlake.llm.quality_rules import keep_good
from cohortlake.llm.queries import token_files
from cohortlake.llm.shared import stored, written_order
from cohortlake.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop short, repetitive and unlikely documents."""
    return keep_good(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs, shingle_words=4)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return remove_contaminated(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"), window=10)


def source_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat, cut and order documents by the sources' changing weights."""
    return curriculum(docs)


def tokenisation(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files in the order of the stored mix."""
    return token_files(spark, docs, written_order())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", tokenisation),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
