"""Whole jobs: each reads a folder of stored tables and returns a DataFrame.

Every job takes ``(spark, tables_dir)`` plus keyword parameters whose
defaults are the standard report settings in :mod:`pasarlytics.plans.defaults`.
"""
