"""assayer: Spark DataFrame operators for preparing, segmenting and modelling property tables.

The package turns a tax roll of parcel records and a table of recorded sales into clean,
feature-ready rows, profiles and cleans them, splits them reproducibly, clusters them with
k-means and fits cluster-augmented linear value models, all as lazy Spark plans.

Sub-packages:

* ``sources``   - declared schemas, table readers, CSV and JDBC connectors, the saved extract.
* ``functions`` - column expressions: missing values, dates, code text, derived features.
* ``operators`` - schema-generic DataFrame operators (profiling, quantiles, missing values,
  outliers, encoding, splitting, scaling, clustering, regression, evaluation, chart data).
* ``plans``     - the housing recipes and the named jobs built from the operators.
* ``streaming`` - Structured Streaming ingestion and continuously maintained tables.
"""

__version__ = "0.1.0"
