"""fieldhouse: curated ingestion, team efficiency and cost analytics on Spark.

Subpackages:

* ``sources``   -- landing scans, the billing ledger, curated sinks and tables
* ``functions`` -- column helpers (exact rounding, missing-value tokens)
* ``operators`` -- DataFrame operators: quality rules, reports, cost analysis
* ``plans``     -- jobs over a folder of tables, one per report or check
* ``streaming`` -- the ledger and ingestion jobs as Structured Streaming queries
"""

__version__ = "0.1.0"
