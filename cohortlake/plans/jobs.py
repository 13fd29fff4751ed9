"""End-to-end jobs that read Bronze inputs and replace tables in a :class:`Lakehouse`.

Each job writes its outputs and reads them back before the next step, which
cuts lineage (a lost executor recomputes from the last written table, not from
the raw input) and lets later steps reuse a table without recomputing it.
A failing step raises and stops the job; tables already replaced stay replaced.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortlake.llm.keyfilter import may_be_in, maybe_in
from cohortlake.operators import cohort, concepts, omop, outcomes, quality, reports
from cohortlake.operators.ids import with_row_ids
from cohortlake.plans import models as M
from cohortlake.schemas import BRONZE_TABLES
from cohortlake.sources import ndjson
from cohortlake.sources.buckets import Change, buckets_for
from cohortlake.sources.files import size_of
from cohortlake.sources.tables import BronzeTables, Lakehouse, MergedTables
from cohortlake.spec import DEFAULT_SPEC, MODELLED_TYPES, StudySpec


# ---------------------------------------------------------------- Silver


#: Tables with concepts: the prefix of their columns, and their rows with the resources' ``codings``.
CODED = {
    "condition_occurrence": ("condition", lambda spark, bronze: omop.condition_rows(
        bronze.condition(spark), F.col("code.coding").alias("codings"))),
    "measurement": ("measurement", lambda spark, bronze: omop.measurement_rows(
        bronze.observation(spark), F.col("code.coding").alias("codings"))),
    "drug_exposure": ("drug", lambda spark, bronze: omop.drug_rows(
        bronze.medication_request(spark), F.col("medication.codeableConcept.coding").alias("codings"))),
}


def silver_table(spark: SparkSession, bronze: BronzeTables, lake: Lakehouse, name: str) -> DataFrame:
    """One OMOP table from the Bronze tables, with concept ids if the lakehouse has a vocabulary."""
    if name in CODED and lake.exists(spark, lake.omop, "vocabulary"):
        prefix, rows = CODED[name][0], CODED[name][1](spark, bronze)
        lake.write(concepts.coding_concepts(rows, lake.read(spark, lake.omop, "vocabulary")), lake.omop, f"{name}_codings")
        return concepts.fill_concepts(with_row_ids(rows, f"{name}_id").drop("id"), lake.read(spark, lake.omop, f"{name}_codings"),
                                      f"{prefix}_concept_id")
    builders = {
        "person": lambda: omop.omop_person(bronze.patient(spark)),
        "visit_occurrence": lambda: omop.omop_visit_occurrence(bronze.encounter(spark)),
        "observation_period": lambda: omop.omop_observation_period(lake.read(spark, lake.omop, "visit_occurrence")),
        "condition_occurrence": lambda: omop.omop_condition_occurrence(bronze.condition(spark)),
        "measurement": lambda: omop.omop_measurement(bronze.observation(spark)),
        "drug_exposure": lambda: omop.omop_drug_exposure(bronze.medication_request(spark)),
    }
    return builders[name]()


def build_omop_tables(spark: SparkSession, bronze: BronzeTables, lake: Lakehouse,
                      tables=omop.OMOP_TABLES) -> DataFrame:
    """Replace the OMOP tables (all six by default) and return ``(t, n)`` per table."""
    for name in tables:
        lake.write(silver_table(spark, bronze, lake, name), lake.omop, name)
    return quality.table_counts({name: lake.read(spark, lake.omop, name) for name in tables})


def map_concepts(spark: SparkSession, bronze: BronzeTables, vocabulary: DataFrame, lake: Lakehouse) -> DataFrame:
    """Replace the coded OMOP tables with concept ids from ``vocabulary``, and report what each source code maps to.

    ``vocabulary`` has one row per concept: ``concept_id, system, code``. It is
    stored beside the tables, and every later build of them uses it. Resources
    without a coding in it keep concept 0.
    """
    lake.write(vocabulary, lake.omop, "vocabulary")
    vocabulary = lake.read(spark, lake.omop, "vocabulary")
    reports = []
    for table, (prefix, _) in CODED.items():
        lake.write(silver_table(spark, bronze, lake, table), lake.omop, table)
        reports.append(concepts.mapping_report(lake.read(spark, lake.omop, table), vocabulary, table, prefix))
    return reduce(DataFrame.unionByName, reports)


def build_eras(spark: SparkSession, conditions: DataFrame, drugs: DataFrame, lake: Lakehouse, gap_days: int = 30) -> DataFrame:
    """Replace the condition and drug era tables from OMOP rows, and return both with their ``domain``."""
    occurrences = {
        "condition": conditions.select("person_id", F.col("condition_source_value").alias("code"), F.col("condition_start_date").alias("date")),
        "drug": drugs.select("person_id", F.col("drug_source_value").alias("code"), F.col("drug_exposure_start_date").alias("date")),
    }
    for domain, rows in occurrences.items():
        lake.write(outcomes.eras(rows.withColumn("domain", F.lit(domain)), gap_days), lake.omop, f"{domain}_era")
    return reduce(DataFrame.unionByName, [lake.read(spark, lake.omop, f"{domain}_era") for domain in occurrences])


# ------------------------------------------------------------------ Gold


def build_gold(spark: SparkSession, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC, by_concept: bool = False) -> DataFrame:
    """Write the measurement pivot once, then the cohort and features that reuse it.

    ``by_concept`` picks measurements by the LOINC code of their concept and not
    by their source code, and pools both body-weight codes.
    """
    person, measurement = lake.read(spark, lake.omop, "person"), lake.read(spark, lake.omop, "measurement")
    if by_concept:
        measurement = concepts.by_loinc_concept(measurement, lake.read(spark, lake.omop, "vocabulary"))
    lake.write(cohort.measurement_pivot(measurement, spec, extra_weight=by_concept), lake.curated, "measurement_pivot")
    pivot = lake.read(spark, lake.curated, "measurement_pivot")
    lake.write(cohort.study_cohort(person, pivot, spec), lake.curated, "cohort")
    lake.write(cohort.study_features(person, pivot, spec), lake.curated, "features")
    return quality.class_balance(lake.read(spark, lake.curated, "features"))


def build_direct(spark: SparkSession, bronze: BronzeTables, lake: Lakehouse,
                 spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Write direct-path features in the models' shape (count column ``n_measurements``)."""
    direct = cohort.direct_features(bronze.patient(spark), bronze.observation(spark), spec)
    lake.write(cohort.as_model_features(direct), lake.curated, "direct_features")
    return quality.class_balance(lake.read(spark, lake.curated, "direct_features"), size_name="n")


# ---------------------------------------------------------------- Models


def write_model_frame(spark: SparkSession, lake: Lakehouse, features: DataFrame,
                      spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Write the shared training frame with its held-out flag and read it back."""
    lake.write(M.model_frame(features, spec), lake.curated, "model_frame")
    return lake.read(spark, lake.curated, "model_frame")


def train_models(spark: SparkSession, lake: Lakehouse, frame: DataFrame, spec: StudySpec = DEFAULT_SPEC,
                 which=M.MODELS) -> dict[str, M.FittedModel]:
    """Fit, save (replacing earlier ones) and return the requested models."""
    fitted = {}
    for m in which:
        fm = M.fit_model(frame, m, spec)
        M.save_model(spark, fm, lake.path(lake.models, m.saved_name))
        fitted[m.name] = fm
    return fitted


def load_models(spark: SparkSession, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC,
                which=M.MODELS) -> dict[str, M.FittedModel]:
    return {m.name: M.load_model(spark, lake.path(lake.models, m.saved_name), m, spec) for m in which}


def train_and_evaluate(spark: SparkSession, lake: Lakehouse, features: DataFrame,
                       spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Fit and save all three models on one split; store their attributions and held-out metrics.

    Returns the metrics.
    """
    frame = write_model_frame(spark, lake, features, spec)
    fitted = train_models(spark, lake, frame, spec)
    metrics = None
    drivers = None
    for m in M.MODELS:
        one = M.evaluate(spark, fitted[m.name], frame)
        metrics = one if metrics is None else metrics.unionByName(one)
        if not m.multiclass:
            shares = M.global_explain(fitted[m.name], frame).select(F.lit(m.name).alias("model"), "*")
            drivers = shares if drivers is None else drivers.unionByName(shares)
    lake.write(metrics.coalesce(1), lake.models, "metrics")
    lake.write(drivers.coalesce(1), lake.models, "attributions")
    return lake.read(spark, lake.models, "metrics")


def forecast_onset(spark: SparkSession, lake: Lakehouse, onsets: DataFrame,
                   spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Fit one model per outcome on :func:`~cohortlake.operators.outcomes.onset_features` and score all its rows.

    The feature table, the models and their held-out metrics are stored. An
    outcome whose training rows hold a single class has NULL risks and no metrics.
    """
    spec = replace(spec, predictors=(*spec.predictors, "prior_max"))
    lake.write(onsets.withColumn("held_out", M.holdout_flag(F.col("person_id"), spec)), lake.curated, "onset_features")
    frame = lake.read(spark, lake.curated, "onset_features")
    risks, metrics = [], []
    for outcome in ("obesity", "diabetes"):
        m = M.ModelDef(f"{outcome}_onset", "onset", False)
        rows = frame.where(F.col("outcome") == outcome)
        try:
            fitted = M.fit_model(rows, m, spec)
        except M.SingleClassError:
            risk, scored = F.lit(None).cast("double"), rows
            metrics.append(spark.createDataFrame([(m.name, *[None] * 6)], M.METRIC_SCHEMA))
        else:
            M.save_model(spark, fitted, lake.path(lake.models, m.saved_name))
            risk, scored = M.class_probability(F.col("predicted_onset_probs"), 1), M.score(fitted, rows)
            metrics.append(M.evaluate(spark, fitted, rows))
        risks.append(scored.select("person_id", "outcome", "onset", "held_out", risk.alias("risk")))
    lake.write(metrics[0].unionByName(metrics[1]).select("model", "roc_auc", "log_loss").coalesce(1), lake.models, "onset_metrics")
    return risks[0].unionByName(risks[1])


def score_risks(features: DataFrame, fitted: dict[str, M.FittedModel]) -> DataFrame:
    """Both binary models applied in one pass over the features: labels and risks per person."""
    scored = M.score(fitted["diabetes"], M.score(fitted["obesity"], features))
    return scored.select(
        "person_id",
        "predicted_label_obese",
        M.class_probability(F.col("predicted_label_obese_probs"), 1).alias("obesity_risk"),
        "predicted_label_diabetes",
        M.class_probability(F.col("predicted_label_diabetes_probs"), 1).alias("diabetes_risk"),
    )


def write_predictions(spark: SparkSession, lake: Lakehouse, features: DataFrame,
                      fitted: dict[str, M.FittedModel]) -> DataFrame:
    """Replace the stored risks of every feature row."""
    lake.write(score_risks(features, fitted), lake.models, "predictions")
    return lake.read(spark, lake.models, "predictions")


def run_study(spark: SparkSession, bronze: BronzeTables, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC,
              path: str = "omop") -> DataFrame:
    """Bronze to stored risk predictions: Silver, Gold (or direct features), models, predictions.

    Path 'concept' needs a vocabulary from :func:`map_concepts` and picks
    measurements by concept.
    """
    if path not in ("omop", "concept", "direct"):
        raise ValueError("path must be 'omop', 'concept' or 'direct'")
    build_omop_tables(spark, bronze, lake).collect()
    if path != "direct":
        build_gold(spark, lake, spec, by_concept=path == "concept").collect()
        features = lake.read(spark, lake.curated, "features")
    else:
        build_direct(spark, bronze, lake, spec).collect()
        features = lake.read(spark, lake.curated, "direct_features")
        # Reports read the features of the last study, whichever path made them.
        lake.write(features, lake.curated, "features")
    train_and_evaluate(spark, lake, features, spec).collect()
    fitted = load_models(spark, lake, spec, which=(M.OBESITY, M.DIABETES))
    return write_predictions(spark, lake, features, fitted)


def report_study(spark: SparkSession, lake: Lakehouse, spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """One row per figure of a finished study, from its saved results alone; nothing is fitted or scored.

    Columns ``report, item, measure, value, flag``. Raises ``FileNotFoundError``
    when the study has not saved its results.
    """
    needed = {"predictions": lake.models, "metrics": lake.models, "attributions": lake.models,
              "features": lake.curated}
    missing = [f"{layer}/{name}" for name, layer in needed.items() if not lake.exists(spark, layer, name)]
    if missing:
        raise FileNotFoundError(f"no finished study in {lake.root}: missing {', '.join(missing)}")
    saved = {name: lake.read(spark, layer, name) for name, layer in needed.items()}
    return reports.saved_study(saved["predictions"], saved["metrics"], saved["attributions"], saved["features"],
                               spec.high_risk)


# ---------------------------------------------------------------- Ingest


def ingest_lines(spark: SparkSession, lines: DataFrame, lake: Lakehouse) -> DataFrame:
    """NDJSON lines to Bronze: validate, quarantine, keep the latest version, write typed tables.

    Parsed envelopes are written once and reused by every later step. Modelled
    types get typed Bronze tables; other types stay raw JSON, one folder per type.
    Returns ``(resource_type, resources, rejected)``.
    """
    lake.write(ndjson.envelope(lines), lake.raw, "import_lines")
    env = lake.read(spark, lake.raw, "import_lines")
    lake.write(env.where(~F.col("is_valid")).select("source_file", "line_number", "raw", "reason"),
               lake.raw, "quarantine")
    lake.write(ndjson.latest_resource_versions(env), lake.raw, "current_versions", partition_by=["resource_type"])
    latest = lake.read(spark, lake.raw, "current_versions", ndjson.VERSIONS_SCHEMA)
    for rt in MODELLED_TYPES:
        lake.write(ndjson.to_bronze(latest, rt), lake.raw, BRONZE_TABLES[rt])
    lake.write(ndjson.other_type_resources(latest), lake.raw, "other_resources", partition_by=["resource_type"])
    return ingest_summary(latest, lake.read(spark, lake.raw, "quarantine"))


def ingest_files(spark: SparkSession, glob: str, lake: Lakehouse) -> DataFrame:
    """Bulk import of NDJSON resource files (one resource per line) into the raw layer."""
    return ingest_lines(spark, ndjson.read_ndjson_files(spark, glob), lake)


def ingest_summary(latest: DataFrame, quarantine: DataFrame) -> DataFrame:
    kept = latest.groupBy("resource_type").agg(F.count(F.lit(1)).alias("resources")).withColumn(
        "rejected", F.lit(0).cast("long"))
    bad = quarantine.agg(F.count(F.lit(1)).alias("rejected")).where(F.col("rejected") > 0).select(
        F.lit(None).cast("string").alias("resource_type"), F.lit(0).cast("long").alias("resources"), "rejected")
    return kept.unionByName(bad)


def table_inventory(latest: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest Bronze tables (one per resource type) by row count."""
    return (
        latest.groupBy(F.col("resource_type").alias("table_id"))
        .agg(F.count(F.lit(1)).alias("row_count"))
        .orderBy(F.col("row_count").desc(), F.col("table_id"))
        .limit(k)
    )


# ---------------------------------------------------------------- Upsert


def _instant(stamp: str) -> Column:
    """A ``lastUpdated`` as comparable microseconds; missing ones are oldest."""
    return F.coalesce(F.unix_micros(F.col(stamp)), F.lit(ndjson.MIN_MICROS))


def merge_winners(stored: DataFrame, latest_batch: DataFrame, resource_type: str) -> DataFrame:
    """Batch resources of one type, in the stored shape, that are new or newer than their stored row.

    A stored row wins ties and wins against batch lines without a parseable
    ``lastUpdated``. Only ids and instants of the stored side take part, and
    few but those of resources in the batch are shuffled.
    """
    batch = latest_batch.where(F.col("resource_type") == resource_type)
    offered = batch.select("id", _instant("last_updated").alias("__offered"))
    held = maybe_in(stored.select("id", _instant("meta.lastUpdated").alias("__held")), F.col("id"), offered.select("id"))
    beaten = held.join(offered, "id").where(F.col("__held") >= F.col("__offered")).select("id")
    return ndjson.to_bronze(batch.join(beaten, "id", "left_anti"), resource_type).select(*stored.columns)


def merge_provenance(merged: DataFrame, winners: DataFrame, resource_type: str) -> DataFrame:
    """``(resource_type, id, last_updated, source)`` of each resource in a merged table.

    Only rows that may come from the batch are joined with it; the others stay unshuffled.
    """
    rows = may_be_in(merged.select("id", F.col("meta.lastUpdated").alias("last_updated")), F.col("id"), winners.select("id"), "__maybe")
    from_batch = winners.select("id", F.lit("batch").alias("__from"))
    stored = rows.where(~F.col("__maybe")).withColumn("__from", F.lit("stored"))
    return rows.where("__maybe").join(from_batch, "id", "left").unionByName(stored).select(
        F.lit(resource_type).alias("resource_type"), "id", "last_updated",
        F.coalesce("__from", F.lit("stored")).alias("source"))


def upsert_batch(spark: SparkSession, bronze: BronzeTables, lines: DataFrame, lake: Lakehouse,
                 types=MODELLED_TYPES) -> DataFrame:
    """Merge a batch of NDJSON lines into the stored Bronze tables and write the merged tables.

    With :func:`merged_tables` of the same lakehouse as ``bronze``, batches build
    on one another; otherwise each starts from ``bronze`` again. Only buckets that hold a changed resource are written
    (:mod:`cohortlake.sources.buckets`), all types become visible together, and
    a failed merge changes nothing. Rejected lines are quarantined. Returns
    ``(resource_type, id, last_updated, source)`` for every surviving resource
    of the merged types.
    """
    change = lake.store.change(spark)
    winners = stage_batch(spark, change, bronze, lines, lake, types)
    change.commit()
    parts = [merge_provenance(change.read(lake.merged_name(BRONZE_TABLES[rt])), winners[rt], rt) for rt in types]
    return reduce(DataFrame.unionByName, parts)


def stage_batch(spark: SparkSession, change: Change, bronze: BronzeTables, lines: DataFrame, lake: Lakehouse,
                types=MODELLED_TYPES) -> dict[str, DataFrame]:
    """Merge a batch within ``change``, and return the resources of each type that it adds or replaces."""
    lake.write(ndjson.envelope(lines), lake.raw, "batch_lines")
    env = lake.read(spark, lake.raw, "batch_lines")
    lake.write(env.where(~F.col("is_valid")).select("source_file", "line_number", "raw", "reason"),
               lake.raw, "batch_quarantine")
    lake.write(ndjson.latest_resource_versions(env.where(F.col("resource_type").isin(*types))),
               lake.raw, "batch_versions", partition_by=["resource_type"])
    latest = lake.read(spark, lake.raw, "batch_versions", ndjson.VERSIONS_SCHEMA)
    winners = {}
    for rt in types:
        table = BRONZE_TABLES[rt]
        name = lake.merged_name(table)
        base, merged = bronze.path(table), isinstance(bronze, MergedTables)
        if merged and bronze.lake != lake:
            change.create(name, bronze.resource(spark, rt), ["id"], buckets_for(size_of(spark, base)), base=base)
        elif not (merged and change.current(name, base)):
            change.start(name, base, bronze.resource(spark, rt).schema, ["id"])
        offered = change.touched(name, latest.where(F.col("resource_type") == rt))
        lake.write(merge_winners(change.read(name, offered), latest, rt), lake.raw, table + "_batch")
        winners[rt] = lake.read(spark, lake.raw, table + "_batch")
        change.merge(name, winners[rt], winners[rt])
    return winners


def merged_tables(lake: Lakehouse, bronze: BronzeTables) -> BronzeTables:
    """The Bronze tables after every merge so far; types never merged come from ``bronze``."""
    return MergedTables(bronze.location, bronze.suffix, lake)


def refresh_measurement(spark: SparkSession, bronze: BronzeTables, lines: DataFrame, lake: Lakehouse) -> DataFrame:
    """Merge a batch into the stored observations, then replace OMOP measurement from them."""
    upsert_batch(spark, bronze, lines, lake, types=("Observation",)).count()
    merged = merged_tables(lake, bronze)
    build_omop_tables(spark, merged, lake, tables=("measurement",))
    return lake.read(spark, lake.omop, "measurement")


def refresh_risk(spark: SparkSession, bronze: BronzeTables, lines: DataFrame, lake: Lakehouse,
                 spec: StudySpec = DEFAULT_SPEC) -> DataFrame:
    """Apply a batch, rebuild person, measurement and Gold, and rescore with the saved models.

    The obesity and diabetes models (with their imputation means) are loaded
    from the lakehouse, not refitted, so unchanged patients keep their risks.
    """
    upsert_batch(spark, bronze, lines, lake, types=("Patient", "Observation")).count()
    merged = merged_tables(lake, bronze)
    build_omop_tables(spark, merged, lake, tables=("person", "measurement"))
    build_gold(spark, lake, spec).collect()
    features = lake.read(spark, lake.curated, "features")
    fitted = load_models(spark, lake, spec, which=(M.OBESITY, M.DIABETES))
    return write_predictions(spark, lake, features, fitted)
