"""tablewright: Spark-native preparation and analysis jobs for tabular data.

The package is organised by role:

* ``functions`` - column expressions (text parsing, date arithmetic, safe ratios).
* ``operators`` - reusable DataFrame operators (deduplication, latest revision,
  imputation, frequency ranks, running totals, list explosion, hierarchy walks).
* ``sources``   - table readers with fixed schemas and versioned table sinks.
* ``plans``     - the ready-made jobs per domain: cash-machine feeds, epidemic
  series, sales orders, directory lookups and review profiling.
* ``streaming`` - Structured Streaming versions of the incremental jobs.

Every job is built from built-in Spark expressions so that Catalyst plans and
distributes the work; no row passes through Python.
"""

__version__ = "0.1.0"
