"""Values and pages that are larger than usual keep their meaning."""

import time

from pyspark.sql import functions as F

from shopharvest.operators import markup
from shopharvest.session import checkpoint_dir, remove_scratch, scratch_path, write_once


def test_deeply_nested_page_is_parsed():
    depth = 20_000
    html = "<table><tr><td>x</td></tr></table>" + "<b>" * depth + "y"
    tables, elements = markup.flatten(markup.parse_tree(html))
    assert len(tables) == 1 and len(elements) >= depth


def test_scratch_tables_lie_in_the_checkpoint_folder_and_can_be_removed(spark):
    path = scratch_path(spark, "test")
    assert path.startswith(checkpoint_dir(spark).rstrip("/"))
    spark.range(3).write.parquet(path)
    remove_scratch(spark, path)
    assert write_once(spark.range(4), "test").count() == 4
