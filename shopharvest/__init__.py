"""shopharvest: captured back-office pages and exports of many shops, turned into per-shop tables.

Layers:

* ``sources``   -- table readers, text-file scans and report writers.
* ``functions`` -- Column-level helpers (cleaning, amounts, dates, records).
* ``operators`` -- DataFrame -> DataFrame steps (markup extraction, members, catalogs, bills).
* ``plans``     -- whole jobs over a folder of tables, one function per published query.
* ``streaming`` -- Structured Streaming jobs over run notices and the member change feed.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
