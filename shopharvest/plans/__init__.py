"""Whole jobs over a folder of tables: one function per published query, taking (spark, root).

``root`` is a folder holding one Parquet table per name (``<root>/<table>.parquet``).
"""
