"""Captured pages kept as files: one folder for each run, with an index and a file for each page.

Layout under the archive's root::

    shop=<tenant>/run=<run_id>/content=index/*.parquet   every column of the pages but html
    shop=<tenant>/run=<run_id>/content=pages/            a file for each page, named ``<page_id>.html``
                                                         or alone in a folder ``page_id=<page_id>``

A page file is UTF-8 text and ends with a line feed that is not part of the page. A page without a file
was not captured; its html is null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopharvest.session import scratch_path
from shopharvest.sources.reports import path_exists
from shopharvest.sources.tables import CAPTURED_PAGES

# Run folders whose page files one read takes, as Spark's driver keeps the name of every file of a read.
FOLDERS_AT_ONCE = 100

_PAGE_FILE = r"/(?:page_id=)?([0-9]+)(?:\.html|/[^/]*)$"


def run_folder(spark: SparkSession, root: str, tenant: str, run_id: int) -> str:
    """Folder of one run; special characters of a tenant's name are escaped as Spark does for partitions."""
    name = spark._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.getPartitionPathString
    return "/".join([root.rstrip("/"), name("shop", tenant), name("run", str(run_id))])


def page_texts(spark: SparkSession, folders: list[str]) -> DataFrame:
    """``page_id`` and ``html`` of all page files in ``folders``, copied to one table a few folders at a time."""
    path = scratch_path(spark, "page-texts")
    for first in range(0, len(folders), FOLDERS_AT_ONCE):
        files = spark.read.load(folders[first:first + FOLDERS_AT_ONCE], format="binaryFile", recursiveFileLookup=True)
        pages = files.select(
            F.regexp_extract("path", _PAGE_FILE, 1).cast("long").alias("page_id"),
            F.regexp_replace(F.col("content").cast("string"), r"\n\z", "").alias("html"),
        )
        # Spark plans a task for every few files, however small they are.
        pages.coalesce(spark.sparkContext.defaultParallelism).write.mode("append").parquet(path)
    return spark.read.schema("page_id long, html string").parquet(path)


def load_capture_folders(spark: SparkSession, root: str, runs: DataFrame) -> DataFrame:
    """The captured pages of ``runs`` (``tenant`` and ``run_id``), read from their folders only.

    Runs that are named repeatedly count once, runs without a folder give no rows. The driver sees one
    name a run, as Spark takes paths from it.
    """
    named = runs.select("tenant", "run_id").where("tenant is not null and run_id is not null").distinct()
    folders = [run_folder(spark, root, *run) for run in named.toLocalIterator()]
    folders = [folder for folder in folders if path_exists(spark, folder)]
    if not folders:
        return spark.createDataFrame([], CAPTURED_PAGES)
    index = spark.read.schema(CAPTURED_PAGES).parquet(*[f"{folder}/content=index" for folder in folders]).drop("html")
    filled = [f"{folder}/content=pages" for folder in folders if path_exists(spark, f"{folder}/content=pages")]
    if not filled:
        return index.withColumn("html", F.lit(None).cast("string"))
    return index.join(page_texts(spark, filled), "page_id", "left").select(*CAPTURED_PAGES.names)
