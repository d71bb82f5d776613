"""panelprep: profiling, validation, exploration and preparation of daily entity panels on Spark.

A daily panel is a long table with one row per entity (a store) and day. The library checks such
tables for missing values, duplicates, date gaps and mismatched keys, measures distributions,
correlations, trends and weekday, promotion and holiday effects, reduces re-sent history to its
latest version, parses raw CSV deliveries, fills gaps and joins entity attributes on, producing
tables ready for forecasting.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark SQL expressions,
so the same code runs in a unit test and on a cluster.
"""

__version__ = "0.1.0"
