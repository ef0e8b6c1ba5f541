"""tagloom: customer tagging and audience selection on Spark.

Turns shop orders, order lines, behaviour logs, reviews and an imported tag feed
into per-user tags, weighs user interest in items, trains the models behind some
tags, gathers tags into profiles and selects, combines and exports audiences.

Every operator is a function from DataFrames to a DataFrame (or a fitted
``pyspark.ml`` model); the ``plans`` package composes them into the batch and
streaming jobs a data team runs.
"""

__version__ = "0.1.0"
