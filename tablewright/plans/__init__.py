"""Ready-made jobs, one module per domain.

Each job comes in two layers: a function over DataFrames that holds the logic,
and a function of ``(spark, base_dir)`` that reads the tables under
``base_dir`` and runs it. Where a result can be stated in plain SQL, the SQL
sits beside the job as a constant named for what it computes; the tests run it
on DuckDB over the same tables and compare.
"""
