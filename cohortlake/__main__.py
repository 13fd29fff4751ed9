"""Command line: ``python -m cohortlake <job> ...`` (for example through ``spark-submit``).

Jobs:
  ingest      NDJSON files (glob) -> raw layer
  run-study   Bronze tables -> Silver, Gold, models, metrics and predictions
  refresh     merge an NDJSON batch into all earlier ones and rescore with the saved models
  build       Silver and Gold tables that can follow further batches
  update      merge a whole NDJSON batch, let these tables follow, and list whose features changed
  report      figures of the finished study from its saved results
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cohortlake.plans import jobs, updates
from cohortlake.sources import ndjson
from cohortlake.sources.tables import BronzeTables, Lakehouse
from cohortlake.spec import StudySpec


def _lake(args) -> Lakehouse:
    return Lakehouse(args.lake, raw=args.raw_layer, omop=args.omop_layer, curated=args.curated_layer,
                     models=args.models_layer)


def _spec(args) -> StudySpec:
    return StudySpec(reference_year=args.reference_year, min_age=args.min_age, max_age=args.max_age,
                     holdout_seed=args.seed, high_risk=args.high_risk)


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="cohortlake")
    p.add_argument("job", choices=["ingest", "run-study", "refresh", "build", "update", "report"])
    p.add_argument("--lake", required=True, help="output root of the raw/omop/curated/models layers")
    p.add_argument("--bronze", help="folder of Bronze tables (fhir_patient.parquet, ...); by default the lake's own, as ingest writes them")
    p.add_argument("--files", help="glob of NDJSON files for ingest, refresh or update")
    p.add_argument("--path", choices=["omop", "concept", "direct"], default="omop")
    p.add_argument("--raw-layer", default="raw")
    p.add_argument("--omop-layer", default="omop")
    p.add_argument("--curated-layer", default="curated")
    p.add_argument("--models-layer", default="models")
    p.add_argument("--reference-year", type=int, default=2026)
    p.add_argument("--min-age", type=int, default=8)
    p.add_argument("--max-age", type=int, default=18)
    p.add_argument("--seed", type=int, default=42)
    p.add_argument("--high-risk", type=float, default=0.5, help="risk from which reports call a patient high")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName(f"cohortlake-{args.job}").getOrCreate()
    lake = _lake(args)
    bronze = BronzeTables(args.bronze) if args.bronze else lake.raw_tables()
    if args.job == "ingest":
        out = jobs.ingest_files(spark, args.files, lake)
    elif args.job == "run-study":
        out = jobs.run_study(spark, jobs.merged_tables(lake, bronze), lake, _spec(args), path=args.path)
    elif args.job == "report":
        out = jobs.report_study(spark, lake, _spec(args))
    elif args.job == "build":
        out = updates.build_study_tables(spark, jobs.merged_tables(lake, bronze), lake, _spec(args))
    elif args.job == "update":
        out = updates.update_study(spark, bronze, ndjson.read_ndjson_files(spark, args.files), lake, _spec(args))
    else:
        lines = ndjson.read_ndjson_files(spark, args.files)
        out = jobs.refresh_risk(spark, jobs.merged_tables(lake, bronze), lines, lake, _spec(args))
    out.show(20, truncate=False)


if __name__ == "__main__":
    main()
