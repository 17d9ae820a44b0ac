"""ledgerlake: Spark jobs that clean, consolidate and analyse quarterly expense filings of health-plan operators.

The package is organised by role:

* ``functions`` -- ``Column -> Column`` helpers (tax ids, amounts, dates, periods, report text).
* ``sources``   -- readers and writers: landed tables, ZIP archives, CSV text, listing pages, exports.
* ``operators`` -- ``DataFrame -> DataFrame`` steps: cleaning, consolidation, the model, analytics, serving.
* ``plans``     -- end-to-end batch jobs that chain the operators and store their results.
* ``streaming`` -- Structured Streaming versions of the ingest and request-log jobs.
"""

__version__ = "0.1.0"
