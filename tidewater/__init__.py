"""tidewater: PySpark jobs that take raw tables to decision-ready results.

The package covers data profiling and quality audits, reproducible cleaning,
baseline metrics and segment comparisons, distribution analysis, feature
scaling and clustering, and seasonal forecasting with holdout scoring across
many series.  Every operator is a plain function from Spark DataFrames to a
Spark DataFrame; planning and execution are left to Spark.

Layout:

* ``sources``    -- table readers, CSV ingest and export, file freshness.
* ``functions``  -- column expressions (text normalisation, rounding, formats).
* ``operators``  -- schema-generic DataFrame operators.
* ``plans``      -- the named jobs that bind operators to the passenger
  manifest, the dashboard selections and the measurement readings.
* ``streaming``  -- Structured Streaming maintenance of the current readings.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
