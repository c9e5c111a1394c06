"""crease: ball-by-ball cricket analytics on Apache Spark.

The library loads the league's five source tables (deliveries, match rosters,
matches, players and teams), converts landed CSV files under declared schemas,
and builds batting and bowling leaderboards plus scorecard, team and player
analytics as plain Spark DataFrame plans.

Layout:

* ``crease.sources``   -- declared schemas, table loading, CSV parsing and ingest.
* ``crease.functions`` -- column expressions (exact ratios, overs notation, ranking).
* ``crease.operators`` -- DataFrame -> DataFrame report builders.
* ``crease.plans``     -- jobs of ``(spark, data_dir)`` that read the tables and
  return one report, plus the publishing refresh jobs.
* ``crease.streaming`` -- Structured Streaming versions of the live reports.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Python workers (Pandas UDFs and
# grouped-map functions) are shipped with the task by value, so executors need
# no separate installation of the package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
