"""Whole jobs over a folder of tables; each query is a function of ``(spark, folder)``."""
