"""Application jobs: each function reads named tables from a folder and returns a result.

The functions take ``(spark, tables_dir)`` so they can be scheduled as-is;
the work lives in :mod:`tidepool.operators` and :mod:`tidepool.functions`.
"""
