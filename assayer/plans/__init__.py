"""The housing recipes and the named jobs built from the operators.

Every job is a function ``job(spark, base)`` where ``base`` is the folder holding the tables
(``properties_2017.parquet``, ``predictions_2017.parquet`` and the seven lookups); it returns
a DataFrame. The recipes underneath take and return DataFrames, so they also run on tables
read from elsewhere.
"""
