"""sparkmeans: k-means-style clustering of delimited text lines and typed tables on Spark.

The library reads raw comma-separated lines (or typed vector columns), drops rows whose
features are not finite decimal numbers, seeds centroids with the first k distinct points in
input order, refines them with one distributed aggregation per round and labels every row with
its nearest centroid.  All row-level work is built from Spark SQL expressions so that it runs
inside whole-stage code generation; only the k centroids of each round reach the Python driver.
"""

__version__ = "0.1.0"
