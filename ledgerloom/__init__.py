"""ledgerloom: change capture and warehouse modelling for a savings product, on Spark.

The package keeps an analytics warehouse in step with changing operational data:

* ``sources``   - reading source tables, document exports and warehouse tables; writing tables.
* ``functions`` - column expressions (text cleaning, title case, surrogate keys, content hashes,
                  calendar helpers, naira amounts).
* ``operators`` - DataFrame operators (latest image per key, keyed merges, change capture,
                  data tests, history ordering).
* ``plans``     - the jobs and models built from them: document and timestamp syncs, staging
                  models, the star schema, incremental refreshes, audits and reports.
* ``streaming`` - Structured Streaming forms of the merges and monitors.
"""

__version__ = "0.1.0"
