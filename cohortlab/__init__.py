"""Cohort preparation, feature selection and outcome modelling on Spark.

The package turns a treatment-response study into Spark jobs: outcome labels,
cleaning and joining of per-sample inputs, reproducible stratified splits,
feature selectors, boosted-tree and logistic models under nested
cross-validation, evaluation metrics, covariate-adjusted group comparisons and
model diagnostics, each returned as a DataFrame.

Layout:

* ``sources``   -- reading the study tables with declared schemas, results and models.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame -> DataFrame building blocks (labels, cleaning,
  splits, metrics, statistics, selectors, models).
* ``plans``     -- the named jobs a study runs, each a function of
  ``(spark, data_dir)`` returning a DataFrame.
* ``streaming`` -- Structured Streaming jobs over the deployed-model score log.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming", "session"]
