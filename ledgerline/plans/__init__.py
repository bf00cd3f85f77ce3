"""Runnable jobs: each takes a session and a source folder and returns a DataFrame.

A source folder holds the delivered tables (``order_lines``, ``landing_csv``,
``workbook_files``) as ``<name>.parquet``. Jobs that read the warehouse build
it once per session and source folder (see :mod:`ledgerline.plans.context`)
and then run their report against the stored tables.
"""
