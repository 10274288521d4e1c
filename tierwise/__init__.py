"""tierwise: profile, tier and score developers from activity tables on Spark.

The package is a set of DataFrame -> DataFrame operators plus a few
``pyspark.ml`` training plans:

* ``tierwise.sources``   -- readers, schema mapping and the feature store
* ``tierwise.functions`` -- column expressions (rounding, clipping, language lists)
* ``tierwise.operators`` -- cleaning, features, profiling, ranking, sampling,
  scoring, evaluation and commit-activity aggregation
* ``tierwise.plans``     -- classifier training, tuning and explanation
* ``tierwise.streaming`` -- incremental commit-activity counts

Every operator is lazy: it declares a plan and leaves execution to Spark.
"""

__version__ = "0.1.0"
