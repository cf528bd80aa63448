"""Runnable jobs and reports over a table folder.

Each public function of the plan modules takes ``(spark, root)``, where
``root`` is a folder holding one ``<table>.parquet`` per table, and returns
the result as a DataFrame.
"""
