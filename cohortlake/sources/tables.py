"""Where tables live: Bronze inputs and the four output layers.

Tables are Parquet directories addressed by path, so every job runs the same
on a local folder, HDFS or an object store. A :class:`Lakehouse` names the
root and the four layers (raw, omop, curated, models); writing a table creates
its layer when missing and replaces earlier contents.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cohortlake.schemas import BRONZE_TABLES
from cohortlake.sources.buckets import BucketStore
from cohortlake.sources.files import filesystem


@dataclass(frozen=True)
class BronzeTables:
    """Bronze resource tables stored as ``{location}/{table}{suffix}`` (e.g. ``fhir_patient.parquet``)."""

    location: str
    suffix: str = ".parquet"

    def path(self, table: str) -> str:
        return f"{self.location.rstrip('/')}/{table}{self.suffix}"

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.parquet(self.path(table))

    def resource(self, spark: SparkSession, resource_type: str) -> DataFrame:
        return self.read(spark, BRONZE_TABLES[resource_type])

    def patient(self, spark):
        return self.resource(spark, "Patient")

    def observation(self, spark):
        return self.resource(spark, "Observation")

    def encounter(self, spark):
        return self.resource(spark, "Encounter")

    def condition(self, spark):
        return self.resource(spark, "Condition")

    def medication_request(self, spark):
        return self.resource(spark, "MedicationRequest")

    def is_directory(self, spark: SparkSession, table: str) -> bool:
        """Whether a table is a folder of part files rather than one Parquet file."""
        fs, p = filesystem(spark, self.path(table))
        return fs.exists(p) and fs.getFileStatus(p).isDirectory()

    def ndjson_lines(self, spark: SparkSession) -> DataFrame:
        """Raw import lines: ``(source_file, line_number, line)``."""
        return self.read(spark, "fhir_ndjson")


@dataclass(frozen=True)
class Lakehouse:
    """Output root and layer names; every table is ``{root}/{layer}/{name}``."""

    root: str
    raw: str = "raw"
    omop: str = "omop"
    curated: str = "curated"
    models: str = "models"

    def path(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def write(self, df: DataFrame, layer: str, name: str, partition_by: list[str] | None = None) -> str:
        """Replace table ``layer.name`` with ``df`` (the layer folder is created if missing)."""
        path = self.path(layer, name)
        w = df.write.mode("overwrite").option("compression", "zstd")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(path)
        return path

    def read(self, spark: SparkSession, layer: str, name: str, schema=None) -> DataFrame:
        """Read a table; pass ``schema`` for partitioned tables so folder values are never type-inferred."""
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self.path(layer, name))

    def exists(self, spark: SparkSession, layer: str, name: str) -> bool:
        """Whether table ``layer.name`` has been written."""
        fs, p = filesystem(spark, self.path(layer, name))
        return fs.exists(p)

    def register(self, spark: SparkSession, database_prefix: str = "") -> list[str]:
        """Expose every written table to SQL as ``<layer>.<name>`` and return the names.

        Creates one database per layer (``CREATE DATABASE IF NOT EXISTS``) and
        an external Parquet table per table folder, then refreshes its file
        listing so a replaced table is read afresh. Tables that take changes
        bucket by bucket become views of their current files: register again
        after a change. Model folders are skipped.
        """
        jvm = spark.sparkContext._jvm
        names = []
        for layer in (self.raw, self.omop, self.curated, self.models):
            fs, root = filesystem(spark, self.path(layer, ""))
            if not fs.exists(root):
                continue
            db = f"{database_prefix}{layer}"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
            for status in fs.listStatus(root):
                if not status.isDirectory():
                    continue
                table_dir = status.getPath()
                name = table_dir.getName()
                if not fs.exists(jvm.org.apache.hadoop.fs.Path(table_dir, "_SUCCESS")):
                    continue
                location = table_dir.toString()
                qualified = f"`{db}`.`{name}`"
                spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified} USING parquet LOCATION '{location}'")
                spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
                spark.catalog.refreshTable(f"{db}.{name}")
                if any(column.isPartition for column in spark.catalog.listColumns(f"{db}.{name}")):
                    spark.catalog.recoverPartitions(f"{db}.{name}")
                names.append(f"{db}.{name}")
        bucketed = self.store.change(spark)
        for layer, name in (name.split("/") for name in bucketed.names):
            db = f"{database_prefix}{layer}"
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`")
            spark.sql(f"CREATE OR REPLACE VIEW `{db}`.`{name}` AS {bucketed.sql(f'{layer}/{name}')}")
            names.append(f"{db}.{name}")
        return names

    @property
    def store(self) -> BucketStore:
        """The tables that take changes bucket by bucket, named ``<layer>/<name>``."""
        return BucketStore(f"{self.root.rstrip('/')}/tables")

    def merged_name(self, table: str) -> str:
        """The name in :attr:`store` of a Bronze table with all batches merged into it."""
        return f"{self.raw}/{table}_merged"

    def raw_tables(self) -> BronzeTables:
        """The raw layer seen as a Bronze source (tables without a file suffix)."""
        return BronzeTables(self.path(self.raw, "").rstrip("/"), suffix="")


@dataclass(frozen=True)
class MergedTables(BronzeTables):
    """Bronze tables with every batch merged into ``lake`` so far.

    A table never merged into is read as it is, and so is one that was
    replaced since its first merge (by a new full ingest, for example).
    """

    lake: Lakehouse | None = None

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        name, merged = self.lake.merged_name(table), self.lake.store.change(spark)
        return merged.read(name) if merged.current(name, self.path(table)) else super().read(spark, table)


def shared_root(spark: SparkSession) -> str:
    """The shared folder for job outputs.

    ``cohortlake.root`` if the session sets it, else a ``cohortlake`` folder in
    the cluster's checkpoint directory, else in the SQL warehouse directory.
    """
    explicit = spark.conf.get("cohortlake.root", None)
    if explicit:
        return explicit
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or _context_checkpoint_dir(spark)
    if ckpt:
        return ckpt.rstrip("/") + "/cohortlake"
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/cohortlake"


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint directory set on the SparkContext, when the session exposes one."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def lakehouse_for(spark: SparkSession, data_dir: str) -> Lakehouse:
    """A lakehouse under the shared root, one per input folder so inputs never mix."""
    tag = os.path.basename(data_dir.rstrip("/")) or "data"
    fs, path = filesystem(spark, data_dir)
    digest = hashlib.sha1(fs.makeQualified(path).toString().encode()).hexdigest()[:8]
    return Lakehouse(f"{shared_root(spark)}/{tag}-{digest}")
