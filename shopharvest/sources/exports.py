"""Member exports and manifests delivered as files.

Exports arrive as comma-separated text, several files a run, whose first line names the columns. Columns,
their order, quoting and line ends differ between files, so no common schema fits them: each
file is split by its own header, inside Spark's tasks, into a ``label → text`` map a line, as in the
``member_export`` table.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopharvest.sources.tables import CAPTURE_MANIFEST

RUN = ["tenant", "run_id"]

# A quoted cell may hold commas, line breaks and doubled quotes; what follows its closing quote belongs to it.
# A quote that is never closed runs to the end of the file. The quantifiers never back up, so long cells are safe.
_QUOTED = r'"([^"]*+(?:""[^"]*+)*+)(?:"([^,\n]*+)|\z)'
_CELL = r'(?:"[^"]*+(?:""[^"]*+)*+(?:"[^,\n]*+|\z)|[^,\n]*+)'
_LINE = rf"{_CELL}(?:,{_CELL})*+(?:\n|\z)"


def _cells(line: Column) -> Column:
    """The cells of one line, as they were before quoting."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_CELL})"), F.lit(1))

    def plain(cell: Column) -> Column:
        inside = F.replace(F.regexp_extract(cell, rf"\A{_QUOTED}", 1), F.lit('""'), F.lit('"'))
        return F.when(F.startswith(cell, F.lit('"')), F.concat(inside, F.regexp_extract(cell, rf"\A{_QUOTED}", 2))).otherwise(cell)

    return F.transform(raw, plain)


def export_records(files: DataFrame) -> DataFrame:
    """One row per line below the header of every file, numbered from 1, with a value for each label.

    ``files`` has a ``content`` column; all others are kept. Lines end in LF or CRLF; lines without any
    character are skipped. Cells that are missing at a line's end are empty, cells beyond the header are
    ignored, and a label named twice keeps its last cell. Null or empty contents give no rows.
    """
    keys = [c for c in files.columns if c != "content"]
    text = F.regexp_replace("content", "\\A\ufeff", "")
    lines = F.transform(F.regexp_extract_all(text, F.lit(_LINE), F.lit(0)), lambda x: F.regexp_replace(x, r"\r?\n\z|\r\z", ""))
    split = files.select(*keys, F.filter(lines, lambda x: x != "").alias("_lines"))
    named = split.select(*keys, _cells(F.get("_lines", F.lit(0))).alias("_header"), F.slice("_lines", F.lit(2), F.greatest(F.size("_lines"), F.lit(1))).alias("_lines"))
    labels = F.array_distinct("_header")
    last = F.transform(labels, lambda x: F.size("_header") - F.array_position(F.reverse("_header"), x))
    rows = named.select(*keys, labels.alias("_labels"), last.alias("_last"), F.posexplode("_lines").alias("_pos", "_line"))
    rows = rows.select(*keys, "_labels", "_last", (F.col("_pos") + 1).cast("long").alias("row_no"), _cells(F.col("_line")).alias("_cells"))
    values = F.transform("_last", lambda k: F.coalesce(F.get("_cells", k), F.lit("")))
    return rows.select(*keys, "row_no", F.map_from_arrays("_labels", values).alias("record"))


def read_export_files(spark: SparkSession, root: str) -> DataFrame:
    """Delivered files under ``root`` (``<tenant>/<run_id>/<file>.csv``) with their whole content."""
    files = spark.read.text(root, wholetext=True, recursiveFileLookup=True, pathGlobFilter="*.csv")
    parts = F.split(F.col("_metadata.file_path"), "/")
    return files.select(
        F.url_decode(F.element_at(parts, -3)).alias("tenant"),
        F.element_at(parts, -2).cast("bigint").alias("run_id"),
        F.url_decode(F.element_at(parts, -1)).alias("file_name"),
        F.col("value").alias("content"),
    )


def archive_delivered_files(files: DataFrame, out: str) -> None:
    """Keep delivered files unchanged, by tenant and run; writing a run again replaces its files only."""
    writer = files.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*RUN)
    writer.parquet(os.path.join(out, "member_export_files"))


def read_manifest_text(spark: SparkSession, path: str) -> DataFrame:
    """A manifest text file as (line_no, line), numbered from 1 in the file's order.

    The file is a list of captures, small beside them, and read as one value so that its lines can be counted.
    """
    whole = spark.read.text(path, wholetext=True).select(F.regexp_replace("value", r"\r?\n\z", "").alias("value"))
    lines = whole.select(F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    numbered = lines.select((F.col("pos") + 1).alias("line_no"), "line")
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in CAPTURE_MANIFEST.fields])
