"""Page-level operators: the copy rule, inventory, duplicate captures and validation.

A page may be captured more than once in a run (same tenant, run, kind and url). The copy
that counts is the one with html, then the latest ``captured_at``, then the highest
``page_id``. The rule is computed from a narrow projection (no html) and applied to the
compact rows extracted from pages, so the large html column never crosses a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopharvest.operators import dom
from shopharvest.operators.markup import parse_pages

COPY_KEY = ["tenant", "run_id", "kind", "url"]
RUN_KEY = ["tenant", "run_id"]


def _copy_rank():
    return F.struct(F.col("html").isNotNull(), F.col("captured_at"), F.col("page_id"))


def current_page_ids(pages: DataFrame) -> DataFrame:
    """``page_id`` of the copy that counts, one per (tenant, run_id, kind, url).

    ``max_by`` is a combinable aggregate, so a url captured very often (or a tenant holding
    a large share of all pages) is reduced map-side before the shuffle.
    """
    return pages.groupBy(*COPY_KEY).agg(F.max_by("page_id", _copy_rank()).alias("page_id")).select("page_id")


def keep_current(rows: DataFrame, pages: DataFrame, kind: str | None = None) -> DataFrame:
    """Rows (with a ``page_id``) that come from the current copy of their page.

    ``kind`` restricts the copy rule to that kind's pages; it is exact, since the kind is
    part of the copy key, and it keeps the rule's scan to those pages.
    """
    if kind is not None:
        pages = pages.filter(F.col("kind") == kind)
    return rows.join(current_page_ids(pages), "page_id", "left_semi")


def parsed_kind(pages: DataFrame, kind: str, extra: tuple[str, ...] = (), tables: bool = True,
                elements: bool = True) -> DataFrame:
    """Parse the pages of one kind that hold html, building only the requested outputs.

    The kind filter and the column selection happen before the Python stage, so they reach
    the Parquet scan.
    """
    cols = ["page_id", "tenant", "run_id", "kind", "page_no", "url", "captured_at", *extra, "html"]
    subset = pages.filter((F.col("kind") == kind) & F.col("html").isNotNull()).select(*cols)
    return parse_pages(subset, tables=tables, elements=elements)


def page_inventory(pages: DataFrame) -> DataFrame:
    """Per (tenant, run_id, kind): pages, distinct urls, failed captures, first and last capture."""
    return pages.groupBy("tenant", "run_id", "kind").agg(
        F.count(F.lit(1)).alias("pages"),
        F.count_distinct("url").alias("distinct_urls"),
        F.count_if(F.col("html").isNull()).alias("failed"),
        F.min("captured_at").alias("first_at"),
        F.max("captured_at").alias("last_at"),
    )


def duplicate_captures(pages: DataFrame) -> DataFrame:
    """Urls captured more than once in a run, the copy that counts, and whether copies differ.

    Copies are compared by a SHA-256 digest and length of their html, so only fixed-size
    values are shuffled, whatever the page size.
    """
    digest = F.when(F.col("html").isNotNull(), F.concat(F.sha2(F.col("html"), 256), F.lit(":"), F.length("html").cast("string")))
    grouped = pages.groupBy(*COPY_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        F.max_by("page_id", _copy_rank()).alias("best"),
        F.max(F.col("html").isNotNull()).alias("any_html"),
        F.min(digest).alias("dmin"),
        F.max(digest).alias("dmax"),
    )
    return grouped.filter(F.col("copies") > 1).select(
        *COPY_KEY,
        "copies",
        F.when(F.col("any_html"), F.col("best")).cast("bigint").alias("kept_page_id"),
        F.coalesce(F.col("dmin") == F.col("dmax"), F.lit(True)).alias("same_html"),
    )


# Where each kind keeps its table, and which checks apply to it.
def _kind_table_checks(tables, elements):
    """(table present, header present, body rows present) per kind, as Columns."""
    del_form = dom.tables_within(tables, "form", id_="delForm")
    debt = dom.tables_within(tables, "div", cls="table-responsive", parent_only=True)
    emp = dom.tables_within(tables, "form", id_="employeeInfo")
    svc = dom.tables_by_id(tables, "itemset")
    card = dom.tables_within(tables, "form", id_="cardTypeForm")
    treat_all = dom.tables_within(
        dom.tables_within(tables, "div", cls="page_main"), "div", cls="table-responsive", parent_only=True
    )
    treat = F.slice(treat_all, 1, 1)
    bill_rows = dom.rows_with_section_id(tables, "tbody", "billBody")
    bill_present = F.exists(
        tables, lambda t: F.exists(t["rows"], lambda r: F.coalesce(r["section_id"] == F.lit("billBody"), F.lit(False)) & (r["section"] == F.lit("tbody")))
    ) | F.exists(elements, lambda e: (e["tag"] == F.lit("tbody")) & F.coalesce(e["attrs"]["id"] == F.lit("billBody"), F.lit(False)))

    def header(ts):
        return F.exists(dom.rows_in(ts, "thead"), lambda r: F.exists(dom.th_cells(r), lambda c: F.size(dom.texts(c)) > 0))

    def body(ts):
        return F.size(dom.rows_in(ts, "tbody")) > 0

    return {
        "member_list": (F.size(del_form) > 0, None, body(del_form)),
        "debt_list": (F.size(debt) > 0, None, body(debt)),
        "employees": (F.size(emp) > 0, header(emp), body(emp)),
        "services": (F.size(svc) > 0, header(svc), body(svc)),
        "card_types": (F.size(card) > 0, header(card), body(card)),
        "treatments": (F.size(treat) > 0, header(treat), body(treat)),
        "bills": (bill_present, None, F.size(bill_rows) > 0),
    }


def page_validation(pages: DataFrame) -> DataFrame:
    """One status per captured page: no_html, no_table, no_header, no_rows, superseded or ok.

    Pages are parsed in one narrow pass (a null html parses to null tables), so the only
    shuffle is the semi-compact join with the copy rule's ids.
    """
    parsed = parse_pages(pages.select("page_id", "tenant", "run_id", "kind", "html"))
    checks = _kind_table_checks(F.col("tables"), F.col("elements"))
    table_status = F.coalesce(*[
        F.when(F.col("kind") == kind, _first_failure(present, header, body))
        for kind, (present, header, body) in checks.items()
    ])
    checked = parsed.select(
        "page_id", "tenant", "run_id", "kind",
        F.col("tables").isNull().alias("failed"),
        table_status.alias("table_status"),
    )
    current = current_page_ids(pages).withColumn("is_current", F.lit(True))
    joined = checked.join(current, "page_id", "left")
    return joined.select(
        "page_id",
        "tenant",
        "run_id",
        "kind",
        F.when(F.col("failed"), "no_html")
        .when(F.col("table_status").isNotNull(), F.col("table_status"))
        .when(F.col("is_current").isNull(), "superseded")
        .otherwise("ok")
        .alias("status"),
    )


def _first_failure(present, header, body):
    """The first failed check of a kind's table, or null when all pass."""
    expr = F.when(~present, F.lit("no_table"))
    if header is not None:
        expr = expr.when(~header, F.lit("no_header"))
    return expr.when(~body, F.lit("no_rows"))
