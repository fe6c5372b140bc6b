"""crashlens: road-crash record analytics as lazy Spark DataFrame jobs.

The package turns raw crash-report exports (crashes, units, persons, charges,
property damages, licence endorsements and restrictions) into safety reports,
data-quality audits, time-series summaries, streaming tables and learned
scores. Every function builds a lazy Spark plan from built-in expressions, so
the same code runs on a laptop and on a cluster.

Layout:

* ``sources``   -- typed table loading, CSV scans, report and extract writers.
* ``functions`` -- column expressions shared by the jobs (placeholders,
  severity order, calendar helpers, VIN checks).
* ``operators`` -- generic building blocks: filters, joins, aggregates,
  dense rankings, version merges, sketches, graph iterations.
* ``plans``     -- the crash-domain reports and audits built from them.
* ``streaming`` -- Structured Streaming versions of the ingest and counters.
* ``jobs``      -- one function per named job, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
