"""Header-keyed catalog tables: employees, services, card types and treatments.

Each body row becomes a record of (name, value) fields. Names are the direct text nodes of
the table's ``thead`` ``th`` cells, used unstripped and indexed by the cell's original
position, so an empty ``th`` or one split by a line break shifts later names. Pairing stops
at the shorter list; a repeated name keeps its first position and its last value.

Reports are positional: each run's report is written under its first record's names and
values are never realigned by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.functions import text as tx
from shopharvest.operators import dom
from shopharvest.operators.pages import keep_current, parsed_kind
from shopharvest.operators.sequence import number_rows
from shopharvest.session import write_once

RUN = ["tenant", "run_id"]
ROW_KEY = ["tenant", "run_id", "page_no", "row_no"]
FIELD = T.StructType([T.StructField("name", T.StringType()), T.StructField("value", T.StringType())])


def _strings(c: Column) -> Column:
    return F.coalesce(c, F.array().cast(T.ArrayType(T.StringType())))


def header_texts(tables: Column) -> Column:
    """Direct text nodes of every thead th of the given tables, in order, unstripped."""
    return F.flatten(
        F.transform(
            dom.rows_in(tables, "thead"),
            lambda r: F.flatten(F.transform(dom.th_cells(r), lambda c: _strings(dom.texts(c)))),
        )
    )


def zip_record(pairs: Column) -> Column:
    """Fields from (name, value) pairs: first position of a name, last value given to it."""

    def fields(pairs: Column) -> Column:
        names = F.array_distinct(F.transform(pairs, lambda p: p["name"]))
        return F.transform(
            names,
            lambda k: F.struct(k.alias("name"), dom.last(F.filter(pairs, lambda p: p["name"] == k))["value"].alias("value")),
        )

    return dom.bind(pairs, fields)


def _cells_with_index(row: Column) -> Column:
    return F.transform(dom.td_cells(row), lambda c, i: F.struct(i.alias("i"), c.alias("c")))


def _body_rows(parsed: DataFrame, tables: Column, extra: list[Column] = ()) -> DataFrame:
    """One row per tbody row of the tables, with the page's header names."""
    return parsed.select(
        "page_id", *RUN, "page_no",
        header_texts(tables).alias("headers"),
        *extra,
        F.posexplode(dom.rows_in(tables, "tbody")).alias("pos", "row"),
    ).withColumn("row_no", (F.col("pos") + 1).cast("int"))


def _pairs(cells: Column, keep, value) -> Column:
    """(name, value) for kept cells whose original index has a header name."""
    headers = F.col("headers")
    kept = F.filter(cells, lambda x: keep(x["i"]) & (x["i"] < F.size(headers)))
    return F.transform(kept, lambda x: F.struct(F.get(headers, x["i"]).alias("name"), value(x).alias("value")))


def _joined_descendants(cell: Column, literals, sep: str = tx.SEP) -> Column:
    return F.array_join(tx.clean_tokens(_strings(dom.all_texts(cell)), literals), sep)


def employees(pages: DataFrame) -> DataFrame:
    """Staff records of the table inside ``form#employeeInfo``; first and last cells dropped."""
    parsed = parsed_kind(pages, "employees", elements=False)
    tables = dom.tables_within(F.col("tables"), "form", id_="employeeInfo")
    rows = _body_rows(parsed, tables)
    cells = _cells_with_index(F.col("row"))
    n = F.size(cells)
    pairs = _pairs(cells, lambda i: (i > 0) & (i < n - 1), lambda x: _joined_descendants(x["c"], tx.WS))
    out = rows.select("page_id", *ROW_KEY, zip_record(pairs).alias("fields"))
    return keep_current(out, pages, "employees")


def services(pages: DataFrame) -> DataFrame:
    """Service records of ``table#itemset`` with price lists and per-card discounts.

    Cell 1 is the service number; cell 8 is the direct text of the element with id
    ``pricespan<no>`` anywhere on the page (also kept as the ``prices`` list); cell 9 joins,
    for each ``div`` whose id starts with ``icddiv``, its direct text tokens, and the blocks
    with ``' ||| '``. Dropped first/last cells win over these rules.
    """
    parsed = parsed_kind(pages, "services")
    spans = F.transform(
        F.filter(F.col("elements"), lambda e: F.coalesce(F.startswith(e["attrs"]["id"], F.lit("pricespan")), F.lit(False))),
        lambda e: F.struct(e["attrs"]["id"].alias("id"), e["texts"].alias("texts")),
    )
    tables = dom.tables_by_id(F.col("tables"), "itemset")
    rows = _body_rows(parsed, tables, [spans.alias("spans")])
    cells = _cells_with_index(F.col("row"))
    n = F.size(cells)
    no = F.array_join(tx.clean_tokens(_strings(dom.all_texts(F.get(dom.td_cells(F.col("row")), 1))), tx.WS), tx.SEP)
    rows = rows.withColumn("service_no", no)
    price_texts = F.flatten(
        F.transform(
            F.filter(F.col("spans"), lambda s: s["id"] == F.concat(F.lit("pricespan"), F.col("service_no"))),
            lambda s: s["texts"],
        )
    )
    prices = tx.clean_tokens(_strings(price_texts), tx.WS)
    rows = rows.withColumn("price_list", prices)

    def discount_blocks(cell: Column) -> Column:
        divs = F.filter(
            cell["entries"],
            lambda e: e["attrs"].isNotNull()
            & e["path"].rlike(r"(^|/)div\[[0-9]+\]$")
            & F.coalesce(F.startswith(e["attrs"]["id"], F.lit("icddiv")), F.lit(False)),
        )
        blocks = F.transform(
            divs,
            lambda d: F.array_join(
                tx.clean_tokens(
                    F.transform(F.filter(cell["entries"], lambda e: e["text"].isNotNull() & (e["path"] == d["path"])), lambda e: e["text"]),
                    tx.WS,
                ),
                tx.SEP,
            ),
        )
        return F.array_join(blocks, tx.SEP3)

    def value(x: Column) -> Column:
        return (
            F.when(x["i"] == 8, F.array_join(F.col("price_list"), tx.SEP))
            .when(x["i"] == 9, discount_blocks(x["c"]))
            .otherwise(_joined_descendants(x["c"], tx.WS))
        )

    has_price_cell = (n - 1) > 8
    pairs = _pairs(cells, lambda i: (i > 0) & (i < n - 1), value)
    out = rows.select(
        "page_id", *ROW_KEY, zip_record(pairs).alias("fields"),
        F.when(has_price_cell, F.col("price_list")).otherwise(F.array().cast(T.ArrayType(T.StringType()))).alias("prices"),
        "service_no",
        F.exists(
            F.col("row")["cells"],
            lambda c: F.exists(
                c["entries"],
                lambda e: F.coalesce(e["attrs"]["id"] == F.concat(F.lit("pricespan"), F.col("service_no")), F.lit(False)),
            ),
        ).alias("in_row"),
        dom.first(F.col("price_list")).alias("price"),
        (F.size(price_texts) > 0).alias("has_span"),
    )
    return keep_current(out, pages, "services")


def card_types(pages: DataFrame) -> DataFrame:
    """Card type records of the table inside ``form#cardTypeForm``.

    The first and second-to-last cells are dropped; the last cell keeps its direct text
    only; cell 3 joins its tokens with nothing; other cells join with ``' | '``.
    """
    parsed = parsed_kind(pages, "card_types", elements=False)
    tables = dom.tables_within(F.col("tables"), "form", id_="cardTypeForm")
    rows = _body_rows(parsed, tables)
    cells = _cells_with_index(F.col("row"))
    n = F.size(cells)

    def value(x: Column) -> Column:
        direct = F.array_join(tx.clean_tokens(_strings(dom.texts(x["c"])), tx.WS_ENT), tx.SEP)
        return (
            F.when(x["i"] == n - 1, direct)
            .when(x["i"] == 3, _joined_descendants(x["c"], tx.WS_ENT, ""))
            .otherwise(_joined_descendants(x["c"], tx.WS_ENT))
        )

    pairs = _pairs(cells, lambda i: (i > 0) & (i != n - 2), value)
    out = rows.select("page_id", *ROW_KEY, zip_record(pairs).alias("fields"))
    return keep_current(out, pages, "card_types")


def treatments(pages: DataFrame) -> DataFrame:
    """Every body row of each treatment page's first listing table, headers and values by position."""
    parsed = parsed_kind(pages, "treatments", elements=False)
    first_table = F.slice(
        dom.tables_within(
            dom.tables_within(F.col("tables"), "div", cls="page_main"), "div", cls="table-responsive", parent_only=True
        ),
        1,
        1,
    )
    headers = tx.clean_tokens(header_texts(first_table), tx.WS_ENT)
    rows = parsed.select(
        "page_id", *RUN, "page_no", headers.alias("headers"),
        F.posexplode(dom.rows_in(first_table, "tbody")).alias("pos", "row"),
    )
    vals = F.transform(dom.td_cells(F.col("row")), lambda c: F.array_join(tx.clean_tokens(_strings(dom.all_texts(c)), tx.WS_ENT), ""))
    out = rows.select("page_id", *RUN, "page_no", (F.col("pos") + 1).cast("int").alias("row_no"), "headers", vals.alias("vals"))
    return keep_current(out, pages, "treatments")


# ---- reports ---------------------------------------------------------------------------


def numbered_records(records: DataFrame, names: Column, values: Column) -> DataFrame:
    """Records as report rows, numbered 1..n per run by (page_no, row_no), with their names and values.

    The records are written once first, as the numbering, the header and the rows all read them and
    would otherwise each parse the pages again.
    """
    recs = records.select(*RUN, "page_no", "page_id", "row_no", names.alias("names"), values.alias("vals"))
    numbered = number_rows(write_once(recs, "report-records"), RUN, out="report_row")
    return numbered.select(*RUN, F.col("report_row").alias("row_no"), "names", "vals")


def positional_report(records: DataFrame, names: Column, values: Column) -> DataFrame:
    """Cells of each run's report: (row_no, position) with the run's header name and the value.

    The header is the names of the run's first record. Positions count from 1. A position past the
    header's end has a null header name.
    """
    numbered = numbered_records(records, names, values)
    # Rows are numbered densely, so the first record is the one with number 1.
    first_names = numbered.where(F.col("row_no") == 1).select(*RUN, F.col("names").alias("header"))
    cells = numbered.select(*RUN, "row_no", F.posexplode("vals").alias("pos", "value"))
    return cells.join(first_names, RUN).select(
        *RUN,
        "row_no",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.get(F.col("header"), F.col("pos")).alias("header"),
        "value",
    )


def report_lines(records: DataFrame, names: Column, values: Column) -> DataFrame:
    """Each run's report as a table: line 0 is the header, lines 1..n are the records by position.

    All lines of a report are as long as its longest; cells that are missing at the end are empty.
    """
    numbered = numbered_records(records, names, values)
    lines = F.when(F.col("row_no") == 1, F.array(F.struct(F.lit(0).alias("row_no"), F.col("names").alias("vals"))))
    lines = F.concat(F.coalesce(lines, F.array()), F.array(F.struct("row_no", "vals")))
    lines = numbered.select(*RUN, F.inline(lines))
    widths = lines.groupBy(*RUN).agg(F.max(F.size("vals")).alias("width"))
    padding = F.array_repeat(F.lit(""), F.col("width") - F.size("vals"))
    return lines.join(widths, RUN).select(*RUN, "row_no", F.concat("vals", padding).alias("vals"))


def field_names() -> Column:
    return F.transform("fields", lambda f: f["name"])


def field_values() -> Column:
    return F.transform("fields", lambda f: f["value"])


def field_report(records: DataFrame) -> DataFrame:
    """Positional report of header-keyed records (employees, services, card types)."""
    return positional_report(records, field_names(), field_values())


def report_positions(cells: DataFrame) -> DataFrame:
    """Per run and position of a positional report: its header name, how many records reach it and fill it."""
    return cells.groupBy(*RUN, "position").agg(
        F.max("header").alias("header"), F.count("*").alias("records"), F.count_if(F.col("value") != "").alias("filled")
    )


def report_header(records: DataFrame, names: Column, kind: str) -> DataFrame:
    """Per run: the first record's names, the record count, and whether all layouts agree."""
    recs = records.select(*RUN, "page_no", "page_id", "row_no", names.alias("_names"))
    layout = F.to_json("_names")
    first_names = recs.groupBy(*RUN).agg(
        F.min_by("_names", F.struct("page_no", "page_id", "row_no")).alias("header"),
        F.count(F.lit(1)).alias("records"),
        F.min(layout).alias("_lo"),
        F.max(layout).alias("_hi"),
    )
    return first_names.select(
        *RUN, F.lit(kind).alias("kind"), "header", "records", (F.col("_lo") == F.col("_hi")).alias("same_layout")
    )
