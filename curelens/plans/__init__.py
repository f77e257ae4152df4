"""Whole jobs over a folder of collections tables.

Every job takes ``(spark, base_dir, **parameters)`` and returns a DataFrame;
parameters default to the production settings.
"""
