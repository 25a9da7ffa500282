"""farpoint: k-means anomaly detection for network-connection records on Spark.

The library encodes and scales connection features, fits k-means models,
learns a distance threshold per cluster, flags rows that fall outside it and
reports on models, runs and landing files, all as DataFrame jobs.
"""

__version__ = "0.1.0"
