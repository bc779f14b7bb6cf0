"""Runnable queries: each function takes ``(spark, root)``, reads the raw sources below
``root`` and returns the query's DataFrame. Jobs that store tables write below the
session's shared checkpoint folder (``spark.checkpoint.dir``)."""
