"""NDJSON ingest as a restartable Structured Streaming job.

The stream itself is stateless. Each micro-batch is reduced to the latest
version of every resource it holds; these and the rejected lines are written
under the number of the micro-batch, so a repeated micro-batch replaces its own
output. They are then merged into the current versions and the typed Bronze
tables, which readers can use while the stream runs
(:func:`cohortlake.plans.jobs.merged_tables`).

The newest ``lastUpdated`` wins wherever it arrives, so the result does not
depend on how lines are grouped into micro-batches, on their order or on
restarts. Resources of types that the study does not model stay raw JSON in
the current versions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cohortlake.plans.jobs import ingest_summary
from cohortlake.schemas import BRONZE_SCHEMAS, BRONZE_TABLES
from cohortlake.sources import ndjson
from cohortlake.sources.buckets import FEWEST, Change
from cohortlake.sources.tables import Lakehouse
from cohortlake.spec import MODELLED_TYPES

LINES_SCHEMA = "source_file string, line_number long, line string"
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"
QUARANTINE_SCHEMA = "source_file string, line_number long, raw string, reason string, batch_id long"
UPDATES_SCHEMA = "resource_type string, id string, last_updated timestamp, raw string, batch_id long"
CURRENT_SCHEMA = "resource_type string, id string, last_updated timestamp, raw string"
KEY = ["resource_type", "id"]
# The mark under which the last merged micro-batch is kept.
MARK = "stream_batch"


def _rank() -> Column:
    """Orders the versions of a resource: newest instant first, equal instants by text."""
    return F.struct(F.coalesce(F.unix_micros("last_updated"), F.lit(ndjson.MIN_MICROS)).alias("k"), F.col("raw"))


def _write_micro_batch(rows: DataFrame, batch_id: int, lake: Lakehouse, name: str) -> None:
    """Write rows under their micro-batch, in place of what an interrupted attempt left there."""
    rows.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(lake.path(lake.raw, name))


def _current(change: Change, lake: Lakehouse, buckets: int = FEWEST) -> str:
    """The name of the table of current versions, which is made if it is missing."""
    name = f"{lake.raw}/stream_current"
    if name not in change:
        change.start(name, lake.path(lake.raw, "stream_current"), StructType.fromDDL(CURRENT_SCHEMA), KEY, buckets)
    return name


def current_versions(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """The latest version of every resource published so far."""
    change = lake.store.change(spark)
    return change.read(_current(change, lake))


def publish_bronze(spark: SparkSession, lake: Lakehouse, buckets: int = FEWEST) -> None:
    """Merge the micro-batches since the last call into the current versions and the typed Bronze tables.

    Only buckets with changed resources are written. All tables and the number
    of the last merged micro-batch become visible together, so a failed
    publication is simply done again by the next one. ``buckets`` holds for
    tables that do not exist yet.
    """
    if not lake.exists(spark, lake.raw, "stream_versions"):
        return
    change = lake.store.change(spark)
    name = _current(change, lake, buckets)
    updates = lake.read(spark, lake.raw, "stream_versions", UPDATES_SCHEMA).where(
        F.col("batch_id") > F.lit(change.marks.get(MARK, -1)))
    last = updates.agg(F.max("batch_id")).first()[0]
    if last is None:
        return
    offered = updates.groupBy(*KEY).agg(F.max_by(F.struct("last_updated", "raw"), _rank()).alias("b")).select(*KEY, "b.*")
    held = change.read(name, change.touched(name, updates))
    beaten = held.select(*KEY, _rank().alias("__held")).join(
        offered.select(*KEY, _rank().alias("__offered")), KEY).where(F.col("__held") >= F.col("__offered")).select(*KEY)
    lake.write(offered.join(beaten, KEY, "left_anti"), lake.raw, "stream_changes")
    changes = lake.read(spark, lake.raw, "stream_changes")
    for rt in MODELLED_TYPES:
        table, base = lake.merged_name(BRONZE_TABLES[rt]), lake.path(lake.raw, BRONZE_TABLES[rt])
        if not change.current(table, base):
            change.start(table, base, StructType.fromDDL(BRONZE_SCHEMAS[rt]), ["id"], buckets)
        lake.write(ndjson.to_bronze(changes, rt), lake.raw, f"{BRONZE_TABLES[rt]}_changes")
        typed = lake.read(spark, lake.raw, f"{BRONZE_TABLES[rt]}_changes")
        change.merge(table, typed, typed)
    change.merge(name, changes.select(*held.columns), changes)
    change.marks[MARK] = last
    change.commit()


def start_stream_ingest(spark: SparkSession, lines_dir: str, lake: Lakehouse, checkpoint_dir: str,
                        max_files_per_trigger: int | None = None, available_now: bool = True,
                        file_glob: str | None = None, publish_every: int = 1, buckets: int = FEWEST,
                        resource_files: bool = False, on_publish: Callable[[], None] | None = None) -> StreamingQuery:
    """Start the ingest of files arriving in ``lines_dir``: Parquet tables of lines, or NDJSON ``resource_files``.

    ``file_glob`` restricts the source to matching file names in that folder.
    Bronze is current after every ``publish_every`` micro-batches, and
    ``on_publish`` is called then. A publication writes all buckets in which
    something changed, so a higher number saves work on large tables. The tables
    begin empty with ``buckets`` buckets: give a stream that will bring terabytes
    a few thousand.
    """
    reader = spark.readStream.schema(FILE_SCHEMA if resource_files else LINES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if resource_files:
            # The stream only finds the files. They are read like those of a batch, which numbers their lines.
            paths = [row["path"] for row in batch.collect()]
            if not paths:
                return
            batch = ndjson.envelope(ndjson.read_ndjson_files(session, paths))
        batch.persist()
        try:
            rejected = batch.where(~F.col("is_valid")).select("source_file", "line_number", "raw", "reason")
            _write_micro_batch(rejected, batch_id, lake, "quarantine")
            latest = ndjson.latest_resource_versions(batch).drop("versions")
            _write_micro_batch(latest, batch_id, lake, "stream_versions")
        finally:
            batch.unpersist()
        if (batch_id + 1) % publish_every == 0:
            publish_bronze(session, lake, buckets)
            if on_publish:
                on_publish()

    trigger = {"availableNow": True} if available_now else {"processingTime": "10 seconds"}
    arriving = reader.format("binaryFile").load(lines_dir).select("path") if resource_files else ndjson.envelope(reader.parquet(lines_dir))
    return arriving.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(ingest).trigger(**trigger).start()


def stream_summary(spark: SparkSession, lake: Lakehouse) -> DataFrame:
    """Resources kept per type and the rejected count, as the batch ingest reports them."""
    if lake.exists(spark, lake.raw, "quarantine"):
        quarantine = lake.read(spark, lake.raw, "quarantine", QUARANTINE_SCHEMA)
    else:
        quarantine = spark.createDataFrame([], QUARANTINE_SCHEMA)
    return ingest_summary(current_versions(spark, lake), quarantine)


def run_stream_ingest(spark: SparkSession, lines_dir: str, lake: Lakehouse,
                      checkpoint_dir: str | None = None, max_files_per_trigger: int | None = None,
                      file_glob: str | None = None, publish_every: int = 1, resource_files: bool = False) -> DataFrame:
    """Process every available line (resuming from the checkpoint), publish Bronze, summarise."""
    ckpt = checkpoint_dir or lake.path(lake.raw, "_stream_checkpoint")
    query = start_stream_ingest(spark, lines_dir, lake, ckpt, max_files_per_trigger, file_glob=file_glob,
                                publish_every=publish_every, resource_files=resource_files)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream ingest failed: {query.exception()}")
    if publish_every > 1:
        publish_bronze(spark, lake)
    return stream_summary(spark, lake)
