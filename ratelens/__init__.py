"""ratelens: ratings, catalogue, basket and tree-inventory analytics on Spark.

Every operator takes and returns DataFrames; query jobs in ``ratelens.plans`` bind
operators to a folder of Parquet tables and return lazy results.
"""

__version__ = "0.1.0"
