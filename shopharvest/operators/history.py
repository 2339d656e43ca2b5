"""How catalog items changed over a tenant's runs.

Reports keep only a tenant's newest run. Here each run's items are kept, and equal versions of an item in
runs that follow each other make one stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RUN = ["tenant", "run_id"]
ITEM = ["tenant", "kind", "item"]


def item_versions(records: DataFrame) -> DataFrame:
    """Per run and item, the values of its last record; an item is named by a record's first value.

    ``records`` are numbered report rows with their ``kind``. Records without any value name no item, but
    their run still counts as one that has records, so they stay with a null item.
    """
    item = F.get("vals", F.lit(0))
    last = F.max_by("vals", "row_no")
    return records.groupBy("tenant", "kind", "run_id", item.alias("item")).agg(last.alias("vals"))


def catalog_history(versions: DataFrame) -> DataFrame:
    """One row for each longest stretch of runs that all list an item with equal values.

    Only runs that list anything of the kind are counted. An item that was absent from one of them begins
    a new stretch, also with the values it had before.
    """
    # One row for each run of a tenant, numbered in order; few even for a large tenant.
    runs = versions.select("tenant", "kind", "run_id").distinct()
    order = Window.partitionBy("tenant", "kind").orderBy("run_id")
    runs = runs.select("*", F.row_number().over(order).alias("_n"), F.lead("run_id").over(order).isNull().alias("_newest"))
    rows = versions.where(F.col("item").isNotNull()).join(runs, ["tenant", "kind", "run_id"])

    by_run = Window.partitionBy(*ITEM).orderBy("run_id")
    follows = (F.lag("_n").over(by_run) == F.col("_n") - 1) & (F.lag("vals").over(by_run) == F.col("vals"))
    begins = F.when(F.coalesce(follows, F.lit(False)), 0).otherwise(1)
    stretched = rows.withColumn("_begins", begins).withColumn("_stretch", F.sum("_begins").over(by_run))
    return stretched.groupBy(*ITEM, "_stretch").agg(
        F.min("run_id").alias("first_run_id"), F.max("run_id").alias("last_run_id"), F.count("*").alias("runs"),
        F.max("_newest").alias("current"), F.first("vals").alias("vals"),
    ).drop("_stretch")
