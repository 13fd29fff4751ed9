"""FHIR NDJSON import lines: envelope parsing, quarantine, versions and Bronze projection.

A line is valid when, stripped of surrounding whitespace, it is a JSON object
whose ``resourceType`` and ``id`` are non-empty JSON strings. Text after the
object, a second object and an object that repeats a field name make a line
invalid. Validation parses
each line once into a VARIANT (strict JSON; truncated lines and HTML give
NULL); the typed Bronze projection then reads only the kept version of each
resource with ``from_json`` and an explicit wire schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StringType, StructField, StructType, VariantType

from cohortlake import schemas
from cohortlake.functions import fhir_instant, finite_or_null, first_coding, patient_id_from_reference, strip_line
from cohortlake.spec import MODELLED_TYPES

# Stands for a missing instant: older than any other.
MIN_MICROS = -(1 << 62)

# Stored shapes of the current-versions and raw other-type tables.
VERSIONS_SCHEMA = "id string, last_updated timestamp, raw string, versions long, resource_type string"
OTHER_SCHEMA = "id string, last_updated timestamp, raw string, resource_type string"


def _string_field(v: Column, path: str) -> tuple[Column, Column]:
    """(value, is_string) of a JSON field read from a VARIANT."""
    node = F.try_variant_get(v, path, "variant")
    is_str = F.coalesce(F.schema_of_variant(node) == F.lit("STRING"), F.lit(False))
    return F.try_variant_get(v, path, "string"), is_str


def read_ndjson_files(spark: SparkSession, glob: str | list[str]) -> DataFrame:
    """Read NDJSON resource files (a glob or a list of paths) as lines ``(source_file, line_number, line)``.

    Line-delimited text is splittable, so a large file spreads over many
    tasks, and lines are numbered without shuffling them. Each split knows its
    start offset in the file (``_metadata.file_block_start``) and its lines
    sit contiguously, in order, inside one input partition. A table with one
    row per split (its first position and line count) gives, through a
    running total per file, the number of the split's first line. That table
    grows with the number of splits (about input size / split size), not with
    the number of lines; the planner broadcasts it if it is small.
    """
    rows = spark.read.text(glob).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("__start"),
        F.spark_partition_id().alias("__p"),
        (F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("long"), 33)).alias("__i"),
        F.col("value").alias("line"),
    )
    splits = rows.groupBy("__p", "source_file", "__start").agg(
        F.min("__i").alias("__first"), F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy("source_file").orderBy("__start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = splits.select("__p", "source_file", "__start", "__first",
                            (F.sum("__n").over(before) - F.col("__n")).alias("__off"))
    return rows.join(offsets, ["__p", "source_file", "__start"]).select(
        "source_file",
        (F.col("__off") + F.col("__i") - F.col("__first") + F.lit(1)).cast("long").alias("line_number"),
        "line",
    )


def envelope(lines: DataFrame) -> DataFrame:
    """Lines with ``raw``, ``resource_type``, ``id``, ``is_valid``, ``reason`` and ``last_updated``.

    ``reason`` is the first rejection cause that applies (NULL for valid
    lines); ``last_updated`` is ``meta.lastUpdated`` as an instant when it is
    ISO-8601 text with a zone.
    """
    raw = strip_line(F.col("line"))
    # The parser stops after one value. A mark of the line behind it shows that the whole line was that value.
    mark = F.xxhash64("raw").cast("string")
    staged = lines.select("source_file", "line_number", raw.alias("raw")).withColumn(
        "__v", F.try_parse_json(F.concat(F.lit("["), F.col("raw"), F.lit(',"'), mark, F.lit('"]')))
    )
    v = F.col("__v")
    rt, rt_is_str = _string_field(v, "$[0].resourceType")
    rid, id_is_str = _string_field(v, "$[0].id")
    updated = F.try_variant_get(v, "$[0].meta.lastUpdated", "string")
    whole = F.coalesce(F.try_variant_get(v, "$[1]", "string") == mark, F.lit(False))
    is_object = whole & F.try_variant_get(v, "$[2]", "variant").isNull() & F.col("raw").startswith("{")
    rt_ok = rt_is_str & (rt != F.lit(""))
    id_ok = id_is_str & (rid != F.lit(""))
    reason = (
        F.when(F.col("raw") == F.lit(""), F.lit("blank"))
        .when(~is_object, F.lit("not_json_object"))
        .when(~rt_ok, F.lit("no_resource_type"))
        .when(~id_ok, F.lit("no_id"))
    )
    valid = is_object & rt_ok & id_ok
    return staged.select(
        "source_file",
        "line_number",
        F.when(valid, rt).alias("resource_type"),
        F.when(valid, rid).alias("id"),
        "raw",
        valid.alias("is_valid"),
        reason.alias("reason"),
        F.when(valid, fhir_instant(updated, require_zone=True)).alias("last_updated"),
    )


def parse_resource_lines(lines: DataFrame) -> DataFrame:
    """One row per line: the envelope of type, id, stripped raw text and a validity flag."""
    return envelope(lines).select("source_file", "line_number", "resource_type", "id", "raw", "is_valid")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """The lines that cannot be imported, each with its first rejection reason."""
    return envelope(lines).where(~F.col("is_valid")).select("source_file", "line_number", "raw", "reason")


def _version_key(ts: Column) -> Column:
    """Ordering key for versions: the instant in microseconds, missing counting as oldest."""
    return F.coalesce(F.unix_micros(ts), F.lit(MIN_MICROS))


def latest_resource_versions(env: DataFrame) -> DataFrame:
    """One current version per (resource_type, id) among valid lines.

    The latest ``meta.lastUpdated`` wins (missing is oldest); ties go to the
    greatest raw text so reruns agree. ``versions`` counts every valid line of
    the resource. A ``max`` over a struct is a partial aggregate, so repeated
    ids collapse before the shuffle.
    """
    best = F.max(F.struct(_version_key(F.col("last_updated")).alias("k"), F.col("raw"), F.col("last_updated")))
    return (
        env.where(F.col("is_valid"))
        .groupBy("resource_type", "id")
        .agg(best.alias("b"), F.count(F.lit(1)).alias("versions"))
        .select("resource_type", "id", F.col("b.last_updated").alias("last_updated"),
                F.col("b.raw").alias("raw"), "versions")
    )


def other_type_resources(latest: DataFrame) -> DataFrame:
    """Current versions of resource types the study does not model, kept as raw JSON."""
    return latest.where(~F.col("resource_type").isin(*MODELLED_TYPES)).select(
        "resource_type", "id", "last_updated", "raw"
    )


def _meta(j: Column, last_updated: Column) -> Column:
    return F.struct(j.getField("meta").getField("versionId").alias("versionId"),
                    last_updated.alias("lastUpdated"))


def _subject(j: Column) -> Column:
    ref = j.getField("subject").getField("reference")
    return F.when(
        j.getField("subject").isNotNull(),
        F.struct(ref.alias("reference"), patient_id_from_reference(ref).alias("patientId")),
    )


def _quantity(q: Column) -> Column:
    return F.when(q.isNotNull(), F.struct(finite_or_null(q.getField("value")).alias("value"), q.getField("unit").alias("unit")))


def _typed_json(raw: Column, wire: StructType) -> Column:
    """``from_json`` that reads text fields from JSON strings only.

    ``from_json`` turns numbers and objects into text where text is declared,
    so text fields are read as they are and kept if they are strings.
    """
    return _strings_only(F.from_json(raw, _untyped_text(wire)), wire)


def _untyped_text(kind: DataType) -> DataType:
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _untyped_text(f.dataType)) for f in kind.fields])
    if isinstance(kind, ArrayType):
        return ArrayType(_untyped_text(kind.elementType))
    return VariantType() if isinstance(kind, StringType) else kind


def _strings_only(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        fields = [_strings_only(value.getField(f.name), f.dataType).alias(f.name) for f in kind.fields]
        return F.when(value.isNotNull(), F.struct(*fields))
    if isinstance(kind, ArrayType):
        return F.transform(value, lambda item: _strings_only(item, kind.elementType))
    if isinstance(kind, StringType):
        return F.when(F.schema_of_variant(value) == F.lit("STRING"), F.try_variant_get(value, "$", "string"))
    return value


def to_bronze(latest: DataFrame, resource_type: str) -> DataFrame:
    """Project kept versions of one modelled type from wire JSON into its Bronze shape."""
    j = _typed_json(F.col("raw"), StructType.fromDDL(getattr(schemas, _WIRE[resource_type])))
    rows = latest.where(F.col("resource_type") == resource_type).select(
        "id", "last_updated", j.alias("j")
    )
    jc = F.col("j")
    meta = _meta(jc, F.col("last_updated")).alias("meta")
    if resource_type == "Patient":
        out = rows.select("id", meta, jc.active.alias("active"), jc.gender.alias("gender"),
                          jc.birthDate.alias("birthDate"))
    elif resource_type == "Encounter":
        klass = jc.getField("class")
        out = rows.select("id", meta, jc.status.alias("status"),
                          F.struct(klass.system.alias("system"), klass.code.alias("code")).alias("class"),
                          _subject(jc).alias("subject"),
                          F.struct(jc.period.start.alias("start"), jc.period.end.alias("end")).alias("period"))
    elif resource_type == "Condition":
        out = rows.select(
            "id", meta, first_coding(jc.clinicalStatus).getField("code").alias("clinicalStatus"),
            _subject(jc).alias("subject"),
            F.struct(jc.onsetDateTime.alias("dateTime")).alias("onset"),
            jc.recordedDate.alias("recordedDate"), jc.code.alias("code"))
    elif resource_type == "Observation":
        quantity = _quantity(jc.valueQuantity)
        value = F.when(quantity.isNotNull() | jc.valueString.isNotNull(),
                       F.struct(quantity.alias("quantity"), jc.valueString.alias("string")))
        component = F.transform(
            jc.component,
            lambda c: F.struct(c.code.alias("code"),
                               F.struct(_quantity(c.valueQuantity).alias("quantity")).alias("value")),
        )
        out = rows.select("id", meta, jc.status.alias("status"), jc.code.alias("code"),
                          _subject(jc).alias("subject"),
                          F.struct(jc.effectiveDateTime.alias("dateTime")).alias("effective"),
                          value.alias("value"), component.alias("component"))
    elif resource_type == "MedicationRequest":
        out = rows.select(
            "id", meta, jc.status.alias("status"), jc.intent.alias("intent"),
            _subject(jc).alias("subject"), jc.authoredOn.alias("authoredOn"),
            F.struct(jc.medicationCodeableConcept.alias("codeableConcept"),
                     jc.medicationReference.alias("reference")).alias("medication"))
    else:
        raise ValueError(f"not a modelled resource type: {resource_type}")
    # Cast to the declared Bronze schema so every writer produces identical types.
    return out.selectExpr(*[f"cast(`{c}` as {t}) as `{c}`" for c, t in _bronze_fields(resource_type)])


_WIRE = {
    "Patient": "PATIENT_WIRE",
    "Encounter": "ENCOUNTER_WIRE",
    "Condition": "CONDITION_WIRE",
    "Observation": "OBSERVATION_WIRE",
    "MedicationRequest": "MEDICATION_REQUEST_WIRE",
}


def _bronze_fields(resource_type: str) -> list[tuple[str, str]]:
    st = StructType.fromDDL(schemas.BRONZE_SCHEMAS[resource_type])
    return [(f.name, f.dataType.simpleString()) for f in st.fields]


def import_counts(env: DataFrame) -> DataFrame:
    """Accepted lines, distinct resources and exact repeats per type, plus one row of rejected lines.

    One pass: rejected lines have no type or id, so they form a single group
    (type NULL) beside the valid ones. Equal raw texts carry equal ids, so
    distinct texts per type are the sum of distinct texts per id. Texts are
    only compared within one (type, id), which holds a handful of them, so a
    64-bit hash stands in for long lines (collision odds about k^2 / 2^65).
    """
    per_id = env.groupBy("resource_type", "id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(F.when(F.col("is_valid"), F.xxhash64("raw"))).alias("texts"),
    )
    rejected = F.col("resource_type").isNull()
    return per_id.groupBy("resource_type").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.count_if(F.col("id").isNotNull()).alias("resources"),
        F.when(rejected, F.lit(0).cast("long"))
        .otherwise((F.sum("lines") - F.sum("texts")).cast("long")).alias("repeated_lines"),
    )


def ingest_file_summary(env: DataFrame) -> DataFrame:
    """Per source file: lines, valid and rejected lines and the sorted resource types it held."""
    return env.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("is_valid")).alias("valid_lines"),
        F.count_if(~F.col("is_valid")).alias("rejected_lines"),
        F.array_sort(F.collect_set(F.col("resource_type"))).alias("resource_types"),
    )


def resource_version_report(env: DataFrame) -> DataFrame:
    """Per type: ids, ids seen in several versions, stale resends and exact repeats.

    Copies collapse to one row per (type, id, text) before anything is joined,
    so a resource resent very many times never lands whole on one task.
    """
    texts = env.where(F.col("is_valid")).groupBy(
        "resource_type", "id", F.xxhash64("raw").alias("h"), "last_updated"
    ).agg(F.count(F.lit(1)).alias("c"))
    # The kept instant per resource comes from a window over the collapsed
    # rows, so the lines are parsed once and the per-id aggregate below reuses
    # the window's partitioning.
    key = _version_key(F.col("last_updated"))
    kept = F.max(key).over(Window.partitionBy("resource_type", "id"))
    per_id = (
        texts.withColumn("__kept", kept)
        .groupBy("resource_type", "id")
        .agg(
            F.sum("c").alias("lines"),
            F.count(F.lit(1)).alias("texts"),
            F.sum(F.when(F.col("last_updated").isNotNull() & (key < F.col("__kept")), F.col("c"))
                  .otherwise(0)).alias("stale"),
        )
    )
    return per_id.groupBy("resource_type").agg(
        F.count(F.lit(1)).alias("ids"),
        F.count_if(F.col("texts") >= 2).alias("multi_version_ids"),
        F.sum("stale").cast("long").alias("stale_lines"),
        (F.sum("lines") - F.sum("texts")).cast("long").alias("repeated_lines"),
    )
