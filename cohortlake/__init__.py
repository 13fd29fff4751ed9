"""cohortlake: clinical cohort analytics on Spark.

Reads FHIR R4 resources (NDJSON lines or exported Bronze tables), reshapes them
into OMOP-style Silver tables, derives a study cohort with features and labels
(Gold), and trains, evaluates, explains and applies class-weighted logistic
regression models with Spark MLlib. Every step is a DataFrame transformation;
only sinks and model fits trigger work on the cluster.
"""

from cohortlake.spec import StudySpec, DEFAULT_SPEC

__all__ = ["StudySpec", "DEFAULT_SPEC"]
