"""Member job: listings, debt ledgers and the bulk export, merged into the member report.

Plan, per (tenant, run_id)::

    export ── latest_export_rows ─────────────────────────────┐
    member_list pages ── member_listings ──┐                  join ── expand ── complete ── report
    member_detail pages ── debt_links ──── member_overdraft ── resolved_listings
    debt_list pages ── debt ledgers ── net_overdraft ──┘

Every step is keyed by the full (tenant, run_id, ...) key, never by tenant alone, so a
tenant holding a large share of the data spreads over many tasks. Choices among repeats
(latest export row, resolved listing, current ledger) use ``min_by``/``max_by``, which are
combined map-side, so a hot key (an empty card number, say) never collects into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopharvest.functions import text as tx
from shopharvest.operators import dom
from shopharvest.operators.pages import keep_current, parsed_kind
from shopharvest.session import write_once

RUN = ["tenant", "run_id"]
CARD = ["tenant", "run_id", "card_no"]
LEDGER = ["tenant", "run_id", "debt_id", "debt_shop_id"]

# The member report's columns and the export labels they are written under, in report order.
REPORT_LABELS = [
    ("phone", "手机号"),
    ("name", "姓名"),
    ("gender", "性别"),
    ("category", "会员分类"),
    ("registered_on", "注册日期"),
    ("card_no", "卡号"),
    ("card_name", "卡名称"),
    ("card_type", "卡类型"),
    ("discount", "折扣"),
    ("total_stored", "储值总额"),
    ("total_spent", "消费总额"),
    ("balance", "卡内总余额"),
    ("gift_balance", "赠送总余额"),
    ("expires_on", "失效日期"),
    ("visit_count", "消费次数"),
    ("points", "当前积分"),
    ("last_visit_on", "最后消费日"),
    ("overdraft", "欠款"),
]
LABEL = dict(REPORT_LABELS)
CARD_LABEL = LABEL["card_no"]
# Fields a matched listing supplies, replacing the export's values even when empty.
LISTING_FIELDS = ["phone", "name", "card_name", "card_type", "discount", "expires_on"]
REPORT_COLUMNS = ["tenant", "run_id", "card_no", "balance_no"] + [c for c, _ in REPORT_LABELS if c != "card_no"]

# Ledger status words: settled amounts subtract, unpaid amounts add, anything else is ignored.
SETTLED = "已还清"
UNPAID = "未还清"


# Paths inside the member row's card cell (cell 6): a listing takes the first row of its inner
# table for the card's fields, and the balances of all rows.
_CARD_LINK = dom.child_path(dom.step("table", 1), dom.step("tr", 1), dom.step("td", 1), dom.step("a"))
_CARD_NAME = dom.child_path(dom.step("table", 1), dom.step("tr", 1), dom.step("td", 2))
_CARD_TYPE = dom.subtree_path(dom.step("table", 1), dom.step("tr", 1), dom.step("td", 3))
_DISCOUNT = dom.child_path(dom.step("table", 1), dom.step("tr", 1), dom.step("td", 4))
_BALANCES = dom.subtree_path(dom.step("table"), dom.step("tr"), dom.step("td", 7))
_EXPIRES = dom.child_path(dom.step("table", 1), dom.step("tr", 1), dom.step("td", 9))


def _nonnull(arr: Column) -> Column:
    return F.coalesce(arr, F.array().cast(T.ArrayType(T.StringType())))


def latest_by(df: DataFrame, keys: list[str], order: Column, name: str = "_best") -> DataFrame:
    """One row per key: the row with the greatest ``order``, whole (combinable aggregate)."""
    payload = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias(name))
    return best.select(*keys, f"{name}.*")


# ---- listings --------------------------------------------------------------------------


def listing_cells(pages: DataFrame) -> DataFrame:
    """Every body row of the member list table of all member_list pages, with its texts as found."""
    parsed = parsed_kind(pages, "member_list", elements=False)
    rows = dom.rows_in(dom.tables_within(F.col("tables"), "form", id_="delForm"), "tbody")
    exploded = parsed.select("page_id", *RUN, "page_no", F.posexplode(rows).alias("pos", "row"))
    tds = dom.td_cells(F.col("row"))
    c1, c2, c6 = F.get(tds, 1), F.get(tds, 2), F.get(tds, 6)
    return exploded.select(
        "page_id",
        *RUN,
        "page_no",
        (F.col("pos") + 1).cast("int").alias("row_no"),
        dom.first(dom.texts(c1, dom.child_path(dom.step("a")))).alias("phone_raw"),
        dom.first(dom.texts(c2, dom.child_path(dom.step("span")))).alias("name_raw"),
        dom.first(dom.texts(c6, _CARD_LINK)).alias("card_raw"),
        dom.first(dom.attr_values(c6, _CARD_LINK, "onclick")).alias("onclick"),
        dom.first(dom.texts(c6, _CARD_NAME)).alias("card_name_raw"),
        dom.first(dom.texts(c6, _CARD_TYPE)).alias("card_type_raw"),
        dom.first(dom.texts(c6, _DISCOUNT)).alias("discount_raw"),
        dom.first(dom.texts(c6, _EXPIRES)).alias("expires_raw"),
        tx.clean_tokens(_nonnull(dom.texts(c6, _BALANCES)), tx.ENT_WS).alias("balances"),
        c6.alias("card_cell"),
    )


def listing_rows(pages: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """The listing rows of current member_list pages, with cleaned fields.

    Output has the link query too, and ``missing_field`` telling whether a required node is
    absent (such rows are rejected, never reported). ``cells`` may hold what ``listing_cells`` found.
    """
    raw = listing_cells(pages) if cells is None else cells
    required = ["phone_raw", "name_raw", "card_raw", "onclick", "card_name_raw", "card_type_raw", "discount_raw", "expires_raw"]
    missing = F.lit(False)
    for c in required:
        missing = missing | F.col(c).isNull()
    return keep_current(raw, pages, "member_list").select(
        "page_id",
        *RUN,
        "page_no",
        "row_no",
        tx.clean_field("phone_raw").alias("phone"),
        tx.clean_field("name_raw").alias("name"),
        tx.clean_field("card_raw").alias("card_no"),
        tx.clean_field("card_name_raw").alias("card_name"),
        tx.clean_field("card_type_raw", drop_spaces=True).alias("card_type"),
        tx.clean_field("discount_raw", drop_spaces=True).alias("discount"),
        tx.clean_field("expires_raw", drop_spaces=True).alias("expires_on"),
        "balances",
        tx.link_query("onclick").alias("link_query"),
        missing.alias("missing_field"),
        "card_cell",
    )


LISTING_COLUMNS = [
    "tenant", "run_id", "page_no", "row_no", "phone", "name", "card_no", "card_name",
    "card_type", "discount", "expires_on", "balances", "link_query",
]


def member_listings(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("missing_field")).select(*LISTING_COLUMNS)


# ---- detail pages and ledgers ----------------------------------------------------------


def detail_tabs(pages: DataFrame) -> DataFrame:
    """Per member_detail page with html: its key, whether it has the debt tab, and the ledger key."""
    parsed = parsed_kind(pages, "member_detail", extra=("params",), tables=False)
    els = F.col("elements")
    tabs = F.filter(
        els,
        lambda e: (e["tag"] == F.lit("a"))
        & F.coalesce(e["attrs"]["href"] == F.lit("#tab7"), F.lit(False))
        & dom.has_ancestor(els, e, "ul", **{"class": "tab-nav"}),
    )
    onclick = dom.first(
        F.transform(F.filter(tabs, lambda t: F.map_contains_key(t["attrs"], F.lit("onclick"))), lambda t: t["attrs"]["onclick"])
    )
    runs = tx.digit_runs(onclick)
    enough = F.coalesce(F.size(runs) >= 2, F.lit(False))
    return parsed.select(
        "page_id",
        *RUN,
        F.col("params")["id"].alias("member_id"),
        F.col("params")["shopid"].alias("shop_id"),
        (F.size(tabs) > 0).alias("has_tab"),
        F.when(enough, F.get(runs, 0)).alias("debt_id"),
        F.when(enough, F.get(runs, 1)).alias("debt_shop_id"),
        "captured_at",
    )


def debt_links(pages: DataFrame, tabs: DataFrame | None = None) -> DataFrame:
    """Per member: what its newest current detail page says; ``tabs`` may hold what ``detail_tabs`` found."""
    current = keep_current(detail_tabs(pages) if tabs is None else tabs, pages, "member_detail")
    return latest_by(current, ["tenant", "run_id", "member_id", "shop_id"], F.struct("captured_at", "page_id")).select(
        *RUN, "member_id", "shop_id", "has_tab", "debt_id", "debt_shop_id"
    )


def ledger_cells(pages: DataFrame) -> DataFrame:
    """Per debt_list page with html: ledger key, cleaned amount and status lists, in page order.

    Amounts are the text of each body row's third cell and statuses the text of the fifth
    cell's ``font``; the two lists are cleaned separately and only then paired by position.
    """
    parsed = parsed_kind(pages, "debt_list", extra=("params",), elements=False)
    rows = dom.rows_in(dom.tables_within(F.col("tables"), "div", cls="table-responsive", parent_only=True), "tbody")
    amounts = F.flatten(F.transform(rows, lambda r: _nonnull(dom.texts(F.get(dom.td_cells(r), 2)))))
    statuses = F.flatten(
        F.transform(rows, lambda r: _nonnull(dom.texts(F.get(dom.td_cells(r), 4), dom.child_path(dom.step("font")))))
    )
    return parsed.select(
        "page_id",
        *RUN,
        F.col("params")["id"].alias("debt_id"),
        F.col("params")["shopid"].alias("debt_shop_id"),
        tx.clean_tokens(amounts, tx.ENT_WS).alias("amounts"),
        tx.clean_tokens(statuses, tx.ENT_WS).alias("statuses"),
        "captured_at",
    )


def debt_ledgers(pages: DataFrame, cells: DataFrame | None = None) -> DataFrame:
    """Each ledger as its newest current page shows it; ``cells`` may hold what ``ledger_cells`` found."""
    current = keep_current(ledger_cells(pages) if cells is None else cells, pages, "debt_list")
    return latest_by(current, LEDGER, F.struct("captured_at", "page_id")).select(*LEDGER, "amounts", "statuses")


def debt_entries(ledgers: DataFrame) -> DataFrame:
    """One row per (ledger, position): i-th amount with the i-th status; empty ledgers keep one row."""
    exploded = ledgers.select(*LEDGER, "statuses", F.posexplode_outer("amounts").alias("pos", "amount"))
    return exploded.select(
        *LEDGER,
        (F.col("pos") + 1).cast("int").alias("entry_no"),
        "amount",
        F.get(F.col("statuses"), F.col("pos")).alias("status"),
    )


def net_overdraft(ledgers: DataFrame) -> DataFrame:
    """Net each ledger in entry order: settled subtracts, unpaid adds; floor at zero once.

    The fold runs over the page's own ordered lists (no shuffle, no reordering of float
    additions). A ledger with an amount that is not a plain decimal, or with more amounts
    than statuses, is invalid and has no overdraft.
    """
    amounts, statuses = F.col("amounts"), F.col("statuses")
    valid = F.forall(amounts, lambda a: a.rlike(tx.PLAIN_DECIMAL)) & (F.size(statuses) >= F.size(amounts))
    pairs = F.arrays_zip(amounts.alias("a"), statuses.alias("s"))
    pairs = F.slice(pairs, 1, F.greatest(F.size(amounts), F.lit(0)))

    def fold(acc, p):
        x = p["a"].try_cast("double")
        return F.when(F.coalesce(F.contains(p["s"], F.lit(SETTLED)), F.lit(False)), acc - x).when(
            F.coalesce(F.contains(p["s"], F.lit(UNPAID)), F.lit(False)), acc + x
        ).otherwise(acc)

    total = F.aggregate(pairs, F.lit(0.0).cast("double"), fold)
    overdraft = F.when(F.size(amounts) == 0, F.lit("0.0")).otherwise(
        tx.format_one_decimal(F.greatest(total, F.lit(0.0)))
    )
    return ledgers.select(
        *LEDGER,
        F.when(valid, overdraft).alias("overdraft"),
        valid.alias("valid"),
        (F.size(amounts) == 0).alias("empty"),
    )


LISTING_FIELDS_ALL = ["phone", "name", "card_name", "card_type", "discount", "expires_on", "balances"]


def member_overdraft(rows: DataFrame, links: DataFrame, ledger_totals: DataFrame) -> DataFrame:
    """Every listing row with its overdraft, followed through link query → detail page → ledger.

    One flow of two left joins, so the extracted rows are read once. Rows that cannot match
    (no usable link query, no debt tab, rows missing a field) get a join key of their own
    that matches nothing, instead of a null key, so they spread over all partitions rather
    than piling into one. ``known`` is false and the overdraft null when a field is missing,
    a linked page is missing or the ledger is invalid; ``reason`` says which.
    """
    q = tx.query_params(F.col("link_query"))
    keyed = rows.withColumn("q_id", q["id"]).withColumn("q_shopid", q["shopid"])
    own_key = F.concat(F.lit("\u0001"), F.col("page_id").cast("string"), F.lit("/"), F.col("row_no").cast("string"))
    no_link = F.col("missing_field") | (F.col("link_query") == "") | F.col("q_id").isNull() | F.col("q_shopid").isNull()
    keyed = keyed.withColumn("_no_link", no_link).select(
        "*",
        F.when(F.col("_no_link"), own_key).otherwise(F.col("q_id")).alias("j_id"),
        F.when(F.col("_no_link"), F.lit("")).otherwise(F.col("q_shopid")).alias("j_shop"),
    )
    d = links.select(
        "tenant", "run_id", F.col("member_id").alias("j_id"), F.col("shop_id").alias("j_shop"),
        "has_tab", "debt_id", "debt_shop_id", F.lit(True).alias("_detail"),
    )
    with_detail = keyed.join(d, ["tenant", "run_id", "j_id", "j_shop"], "left")
    needs_ledger = F.coalesce(F.col("has_tab"), F.lit(False)) & F.col("debt_id").isNotNull()
    with_detail = with_detail.select(
        "*",
        F.when(needs_ledger, F.col("debt_id")).otherwise(own_key).alias("l_id"),
        F.when(needs_ledger, F.col("debt_shop_id")).otherwise(F.lit("")).alias("l_shop"),
    )
    lt = ledger_totals.select(
        "tenant", "run_id", F.col("debt_id").alias("l_id"), F.col("debt_shop_id").alias("l_shop"),
        F.col("overdraft").alias("_od"), "valid", F.lit(True).alias("_ledger"),
    )
    joined = with_detail.join(lt, ["tenant", "run_id", "l_id", "l_shop"], "left")
    missing, linked = F.col("missing_field"), ~F.col("_no_link")
    reason = (
        F.when(missing, "missing_field")
        .when(~linked, F.lit(None))
        .when(F.col("_detail").isNull(), "detail_missing")
        .when(~F.col("has_tab"), F.lit(None))
        .when(F.col("debt_id").isNull(), "ledger_invalid")
        .when(F.col("_ledger").isNull(), "ledger_missing")
        .when(~F.col("valid"), "ledger_invalid")
    )
    overdraft = (
        F.when(missing, F.lit(None))
        .when(~linked, F.lit("0.0"))
        .when(F.col("_detail").isNull(), F.lit(None))
        .when(~F.col("has_tab"), F.lit("0.0"))
        .when(F.col("_ledger").isNotNull() & F.col("valid"), F.col("_od"))
    )
    return joined.select(
        *RUN, "page_no", "row_no", "card_no", *LISTING_FIELDS_ALL,
        overdraft.alias("overdraft"), reason.isNull().alias("known"), reason.alias("reason"),
    )


def listing_rejects(overdraft: DataFrame) -> DataFrame:
    """Every listing row that cannot be reported, with the first applicable reason."""
    return overdraft.filter(~F.col("known")).select(*RUN, "page_no", "row_no", "reason")


def resolved_listings(overdraft: DataFrame) -> DataFrame:
    """Per card, the first listing with balances by (page_no, row_no), else the last listing.

    Only listings whose overdraft is known take part. Both picks are combinable aggregates.
    """
    listings = overdraft.filter(F.col("known"))
    fields = ["page_no", "row_no", "phone", "name", "card_name", "card_type", "discount", "expires_on", "balances", "overdraft"]
    payload = F.struct(*fields)
    pos = F.struct("page_no", "row_no")
    best = listings.groupBy(*CARD).agg(
        F.min_by(payload, F.when(F.size("balances") > 0, pos)).alias("with_bal"),
        F.max_by(payload, pos).alias("last"),
    )
    return best.select(*CARD, F.coalesce("with_bal", "last").alias("_r")).select(*CARD, *[F.col(f"_r.{f}").alias(f) for f in fields])


# ---- export ----------------------------------------------------------------------------


def latest_export_rows(export: DataFrame) -> DataFrame:
    """Per (tenant, run_id, card_no): the export row with the highest row_no, whole.

    The card number is the record's 卡号 text exactly as written; rows without that label
    are skipped, and an empty card number is a key like any other.
    """
    keyed = export.filter(F.map_contains_key("record", F.lit(CARD_LABEL))).select(
        *RUN, F.col("record")[CARD_LABEL].alias("card_no"), "row_no", "record"
    )
    return latest_by(keyed, CARD, F.col("row_no"))


# ---- merge -----------------------------------------------------------------------------


def report_candidates(latest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Export rows left-joined to resolved listings and expanded to one row per balance.

    Each label gets a value and a presence flag: listing fields when matched, otherwise the
    export record's value when it has the label. ``missing`` lists absent labels, sorted.
    """
    lst = resolved.withColumn("matched", F.lit(True))
    joined = latest.join(lst, CARD, "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
    with_bal = F.when(F.col("matched") & (F.size("balances") > 0), F.col("balances"))
    expanded = joined.select("*", F.posexplode_outer(with_bal).alias("bpos", "bvalue")).withColumn(
        "balance_no", F.coalesce(F.col("bpos") + 1, F.lit(0)).cast("int")
    )
    rec = F.col("record")
    values, present = {}, {}
    for col, label in REPORT_LABELS:
        has = F.map_contains_key(rec, F.lit(label))
        from_export = rec[label]
        if col == "card_no":
            values[col], present[col] = F.col("card_no"), F.lit(True)
        elif col in LISTING_FIELDS:
            values[col] = F.when(F.col("matched"), F.col(col)).otherwise(from_export)
            present[col] = F.col("matched") | has
        elif col == "overdraft":
            values[col] = F.when(F.col("matched"), F.col("overdraft")).otherwise(from_export)
            present[col] = F.col("matched") | has
        elif col == "balance":
            values[col] = F.when(F.col("balance_no") > 0, F.col("bvalue")).otherwise(from_export)
            present[col] = (F.col("balance_no") > 0) | has
        else:
            values[col], present[col] = from_export, has
    missing = F.array_sort(F.filter(F.array(*[F.when(~present[c], F.lit(l)) for c, l in REPORT_LABELS]), lambda x: x.isNotNull()))
    return expanded.select(
        *RUN, "card_no", "balance_no", "matched",
        *[values[c].alias(c) for c, _ in REPORT_LABELS if c != "card_no"],
        missing.alias("missing"),
    )


def member_report(candidates: DataFrame) -> DataFrame:
    """Candidates having a value for all 18 labels (present-but-empty counts), in report columns."""
    return candidates.filter(F.size("missing") == 0).select(*REPORT_COLUMNS)


def incomplete_member_rows(candidates: DataFrame) -> DataFrame:
    return candidates.filter(F.size("missing") > 0).select(*CARD, "balance_no", "matched", "missing")


def orphan_listings(resolved: DataFrame, latest: DataFrame) -> DataFrame:
    """Resolved listings whose card has no export row (exact text), dropped from the report."""
    return resolved.join(latest.select(*CARD), CARD, "left_anti").select(*CARD, "page_no", "row_no")


@dataclass
class PageContents:
    """What all member pages hold, whichever copies count; each part is written once.

    Several member jobs over parts of the same pages can share it, so that no page is parsed twice.
    """

    listings: DataFrame | None = None
    details: DataFrame | None = None
    ledgers: DataFrame | None = None

    @classmethod
    def of(cls, pages: DataFrame) -> PageContents:
        parts = {"listings": listing_cells, "details": detail_tabs, "ledgers": ledger_cells}
        return cls(**{name: write_once(extract(pages), f"page-{name}") for name, extract in parts.items()})


class MemberJob:
    """The member job over one set of pages and exports; each step is built once, lazily.

    With ``materialize``, the followed listings (the only step that parses pages) are written
    once to the shared checkpoint folder when first needed and read back from there. Queries
    that read several outputs of the job use it, so their branches share one parse instead of
    each re-reading and re-parsing the pages.
    """

    def __init__(self, pages: DataFrame, export: DataFrame, materialize: bool = False, contents: PageContents | None = None):
        self.pages = pages
        self.export = export
        self.contents = contents or PageContents()
        self.materialize = materialize

    @cached_property
    def rows(self) -> DataFrame:
        return listing_rows(self.pages, self.contents.listings)

    @cached_property
    def listings(self) -> DataFrame:
        return member_listings(self.rows)

    @cached_property
    def links(self) -> DataFrame:
        return debt_links(self.pages, self.contents.details)

    @cached_property
    def ledgers(self) -> DataFrame:
        return debt_ledgers(self.pages, self.contents.ledgers)

    @cached_property
    def ledger_totals(self) -> DataFrame:
        return net_overdraft(self.ledgers)

    @cached_property
    def overdraft(self) -> DataFrame:
        followed = member_overdraft(self.rows, self.links, self.ledger_totals)
        if self.materialize:
            followed = write_once(followed, "followed-listings")
        return followed

    @cached_property
    def rejects(self) -> DataFrame:
        return listing_rejects(self.overdraft)

    @cached_property
    def resolved(self) -> DataFrame:
        return resolved_listings(self.overdraft)

    @cached_property
    def latest(self) -> DataFrame:
        return latest_export_rows(self.export)

    @cached_property
    def candidates(self) -> DataFrame:
        return report_candidates(self.latest, self.resolved)

    @cached_property
    def report(self) -> DataFrame:
        return member_report(self.candidates)

    @cached_property
    def orphans(self) -> DataFrame:
        return orphan_listings(self.resolved, self.latest)


def run_counts(pages: DataFrame, job: MemberJob) -> DataFrame:
    """Per run having pages or export rows: export rows, listings, rejects, orphans, candidates, report rows.

    Each source is counted per run on its own (combinable counts), then the small per-run
    counts are stacked and summed, so no join touches the large inputs. Listings and rejects
    come from one pass over the followed listings, candidates and report rows from one pass
    over the candidates.
    """
    od = job.overdraft
    listing = F.col("reason").isNull() | (F.col("reason") != "missing_field")
    cand = job.candidates
    parts = [
        pages.groupBy(*RUN).agg(F.count(F.lit(1)).alias("pages")),
        job.export.groupBy(*RUN).agg(F.count(F.lit(1)).alias("export_rows")),
        od.groupBy(*RUN).agg(F.count_if(listing).alias("listings"), F.count_if(~F.col("known")).alias("rejects")),
        job.orphans.groupBy(*RUN).agg(F.count(F.lit(1)).alias("orphans")),
        cand.groupBy(*RUN).agg(F.count(F.lit(1)).alias("expanded_rows"), F.count_if(F.size("missing") == 0).alias("report_rows")),
    ]
    names = ["pages", "export_rows", "listings", "rejects", "orphans", "expanded_rows", "report_rows"]
    stacked = None
    for part in parts:
        cols = [F.col(n).cast("bigint").alias(n) if n in part.columns else F.lit(0).cast("bigint").alias(n) for n in names]
        aligned = part.select(*RUN, *cols)
        stacked = aligned if stacked is None else stacked.unionByName(aligned)
    totals = stacked.groupBy(*RUN).agg(*[F.sum(n).cast("bigint").alias(n) for n in names])
    present = (F.col("pages") > 0) | (F.col("export_rows") > 0)
    return totals.filter(present).select(*RUN, "export_rows", "listings", "rejects", "orphans", "expanded_rows", "report_rows")


def labeled_member_report(report: DataFrame) -> DataFrame:
    """The member report with the export's labels as column names, in report order (for CSV)."""
    return report.select("tenant", "run_id", *[F.col(col).alias(label) for col, label in REPORT_LABELS])
