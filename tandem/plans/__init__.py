"""Whole jobs over stored tables: condition co-occurrence rules and news near-duplicates.

Every job takes ``(spark, data_dir, ...)``, where ``data_dir`` is a folder of
Parquet tables (``conditions.parquet``, ``patients.parquet``,
``condition_codes.parquet``, ``news_posts.parquet``, ``news_outlets.parquet``),
and returns a lazy DataFrame. Parameters default to the values the jobs are
normally run with.
"""
