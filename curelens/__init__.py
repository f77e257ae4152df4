"""curelens: batch scoring, evaluation and monitoring of loan auto-cure models on Spark.

The library reads a wide, daily loan-feature table and its companion tables
(scores written by earlier runs, repayments, scheduler runs, the model's feature
list and catalogue), cleans model inputs, scores loan-days with a stored Spark ML
classifier, picks the decision threshold that flags a target share of rows, and
reports and monitors model quality.

Layout:

* ``sources``   -- declared table schemas and readers (windowed scans, manifests).
* ``functions`` -- column expressions (number parsing, grid bucketing, dates).
* ``operators`` -- DataFrame -> DataFrame building blocks (dedup, cleaning,
  thresholds, ranking metrics, drift, loan history features, profiles).
* ``sinks``     -- publishing results: upper-case conform, atomic replace,
  day-partitioned backfills, versioned upserts.
* ``plans``     -- whole jobs over a table folder, one function per job.
* ``streaming`` -- Structured Streaming versions of the ingest and monitor jobs.
"""

__all__ = ["session"]
