"""faultlens: failure forecasting from infrastructure telemetry on Apache Spark.

The library turns meter samples and drive-health frames into labelled feature
tables, trains classifiers on them with ``pyspark.ml``, and evaluates the
scored rows (confusion counts, rates, curves, ROC areas, timing error bars) as
DataFrame jobs that scale with the data.
"""

__version__ = "0.1.0"
