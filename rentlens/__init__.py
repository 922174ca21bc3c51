"""rentlens: Spark-native analytics for short-term rental listings.

The package covers the whole life of a listings dataset on Spark:

* ``sources``   - reading the listing tables, validating and landing delivered
  CSV feeds, the dated raw/staging/business layers and their sinks;
* ``functions`` - column expressions (zipcodes, prices, amenity text, dates);
* ``operators`` - DataFrame operators for profiling, statistical cleaning,
  feature encoding and listing history;
* ``models``    - the feature recipe, price regressors, the linear SVR and the
  price classifier, all trained as distributed Spark jobs;
* ``streaming`` - Structured Streaming versions of the landing and
  deduplication jobs;
* ``plans``     - ready-made jobs, one per report or pipeline step, each a
  function of ``(spark, data_dir)`` that returns a DataFrame.
"""

__version__ = "0.1.0"
