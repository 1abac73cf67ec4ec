"""Analyses and jobs, organized by subject area.

Functions taking ``(spark, data_dir)`` run a single analysis on a directory of ``<dataset>.parquet`` tables.
Functions named ``run_*`` are jobs: they read their sources and write results to an output directory.
Each ``.sql`` file implements the analysis of the same name in DuckDB SQL, and the tests compare the two.
"""
