"""Summaries and checks over the extracted tables and the member report.

All of these are grouped aggregates on the full (tenant, run_id, ...) key or small joins of
per-run / per-card aggregates; none collects a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopharvest.functions import dates
from shopharvest.functions import text as tx
from shopharvest.operators.members import CARD, REPORT_LABELS

RUN = ["tenant", "run_id"]
EXPIRY_WINDOW_DAYS = 30
DORMANT_AFTER_DAYS = 180


def card_balance_summary(report: DataFrame) -> DataFrame:
    """Per card: report rows, the sum of plain-decimal balances, and the card's overdraft."""
    return report.groupBy(*CARD).agg(
        F.count(F.lit(1)).alias("balances"),
        F.sum(tx.plain_double("balance")).alias("total_balance"),
        F.max("overdraft").alias("overdraft"),
    )


def tenant_debt_summary(report: DataFrame) -> DataFrame:
    """Per run: reported cards, cards owing money, and the total owed, each card counted once."""
    per_card = report.groupBy(*CARD).agg(F.max("overdraft").alias("overdraft"))
    owed = tx.plain_double("overdraft")
    return per_card.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("cards"),
        F.count_if(F.coalesce(owed > 0, F.lit(False))).alias("owing"),
        F.coalesce(F.sum(owed), F.lit(0.0)).alias("total_owed"),
    )


def rerun_card_diff(summary: DataFrame) -> DataFrame:
    """Cards added, removed or changed between each tenant's consecutive reported runs."""
    runs = summary.select(*RUN).distinct()
    order = Window.partitionBy("tenant").orderBy("run_id")
    pairs = runs.withColumn("prev_run_id", F.lag("run_id").over(order)).filter(F.col("prev_run_id").isNotNull())
    cur = summary.join(pairs, RUN).select(
        "tenant", "prev_run_id", "run_id", "card_no", F.col("total_balance").alias("b1"), F.col("overdraft").alias("o1"),
        F.lit(True).alias("in_cur"),
    )
    prev = summary.withColumnRenamed("run_id", "prev_run_id").join(pairs, ["tenant", "prev_run_id"]).select(
        "tenant", "prev_run_id", "run_id", "card_no", F.col("total_balance").alias("b0"), F.col("overdraft").alias("o0"),
        F.lit(True).alias("in_prev"),
    )
    both = cur.join(prev, ["tenant", "prev_run_id", "run_id", "card_no"], "full_outer")
    change = (
        F.when(F.col("in_prev").isNull(), "added")
        .when(F.col("in_cur").isNull(), "removed")
        .when(~F.col("b0").eqNullSafe(F.col("b1")) | ~F.col("o0").eqNullSafe(F.col("o1")), "changed")
    )
    return both.select("tenant", "prev_run_id", "run_id", "card_no", change.alias("change")).filter(F.col("change").isNotNull())


def export_listing_reconciliation(export: DataFrame, latest: DataFrame, listings: DataFrame, resolved: DataFrame) -> DataFrame:
    """Per run: export and listed cards, matched and one-sided counts, and duplicate rows."""
    keyed_export = export.filter(F.map_contains_key("record", F.lit("卡号")))
    export_rows = keyed_export.groupBy(*RUN).agg(F.count(F.lit(1)).alias("_export_rows"))
    export_cards = latest.groupBy(*RUN).agg(F.count(F.lit(1)).alias("export_cards"))
    listed = resolved.groupBy(*RUN).agg(F.count(F.lit(1)).alias("listed_cards"))
    listing_rows = listings.groupBy(*RUN).agg(
        F.count(F.lit(1)).alias("_listing_rows"), F.count_distinct("card_no").alias("_listing_cards")
    )
    matched = latest.select(*CARD).join(resolved.select(*CARD), CARD).groupBy(*RUN).agg(F.count(F.lit(1)).alias("matched"))
    out = export.select(*RUN).distinct()
    for part in (export_cards, export_rows, listed, listing_rows, matched):
        out = out.join(part, RUN, "full_outer")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint")

    return out.select(
        *RUN,
        z("export_cards").alias("export_cards"),
        z("listed_cards").alias("listed_cards"),
        z("matched").alias("matched"),
        (z("export_cards") - z("matched")).alias("export_only"),
        (z("listed_cards") - z("matched")).alias("listing_only"),
        (z("_export_rows") - z("export_cards")).alias("duplicate_export_rows"),
        (z("_listing_rows") - z("_listing_cards")).alias("duplicate_listings"),
    )


def card_number_form(c: Column | str) -> Column:
    """A card number without a trailing '.0' and without leading zeros ('000' becomes '0')."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(F.regexp_replace(col, r"\.0$", ""), r"^0+(?=.)", "")


def card_number_mismatches(orphans: DataFrame, latest: DataFrame, resolved: DataFrame) -> DataFrame:
    """Listing-only and export-only cards of a run whose numbers agree once formatting is ignored."""
    export_only = latest.select(*CARD).join(resolved.select(*CARD), CARD, "left_anti")
    left = orphans.select(*RUN, F.col("card_no").alias("listing_card_no"), card_number_form("card_no").alias("_n"))
    right = export_only.select(*RUN, F.col("card_no").alias("export_card_no"), card_number_form("card_no").alias("_n"))
    return left.join(right, [*RUN, "_n"]).select(*RUN, "listing_card_no", "export_card_no")


def expiring_cards(report: DataFrame) -> DataFrame:
    """Reported cards whose expiry date is within the 30 days after the run date."""
    per_card = report.groupBy(*CARD).agg(F.max("expires_on").alias("_e"))
    run_date = dates.epoch_date("run_id")
    exp = dates.parse_iso_date("_e")
    days = F.datediff(exp, run_date)
    return per_card.select(*CARD, exp.alias("expires_on"), days.alias("days_left")).filter(
        (F.col("days_left") >= 0) & (F.col("days_left") <= EXPIRY_WINDOW_DAYS)
    )


def dormant_members(report: DataFrame) -> DataFrame:
    """Reported members whose last visit was more than 180 days before the run date."""
    per_card = report.groupBy(*CARD).agg(F.max("last_visit_on").alias("_v"))
    last = dates.parse_iso_date_prefix("_v")
    days = F.datediff(dates.epoch_date("run_id"), last)
    return per_card.select(*CARD, last.alias("last_visit"), days.alias("days_since")).filter(F.col("days_since") > DORMANT_AFTER_DAYS)


def debt_status_breakdown(entries: DataFrame) -> DataFrame:
    """Per run and status text: ledger entries, their plain-decimal total and unparsable amounts."""
    real = entries.filter(F.col("entry_no").isNotNull())
    return real.groupBy(*RUN, "status").agg(
        F.count(F.lit(1)).alias("entries"),
        F.sum(tx.plain_double("amount")).alias("amount"),
        F.count_if(~tx.is_plain_decimal("amount")).alias("bad_amounts"),
    )


CARD_HEADER, PACKAGE_HEADER, REMAINING_HEADER = "卡号", "疗程名称", "剩余次数"
SESSIONS_HEADER, PRICE_HEADER = "总次数", "金额"


def by_name(name: str) -> Column:
    """A treatment row's value under the first column of that name in its own headers, null if there is none."""
    pos = F.array_position("headers", name)
    return F.when(pos > 0, F.get(F.col("vals"), (pos - 1).cast("int")))


def prepaid_sessions(treatments: DataFrame) -> DataFrame:
    """Treatment rows with their card, sessions left and what these are worth.

    The worth is null where the row lacks one of the values, or has one that is not a number as it should be.
    """
    total, left = (F.when(x.rlike(r"^[0-9]+$"), x.try_cast("long")) for x in (by_name(SESSIONS_HEADER), by_name(REMAINING_HEADER)))
    price = by_name(PRICE_HEADER)
    price = F.when(price.rlike(tx.PLAIN_DECIMAL), price.try_cast("double"))
    worth = F.when(by_name(CARD_HEADER).isNotNull() & (total > 0), price * left / total)
    return treatments.select("*", by_name(CARD_HEADER).alias("card_no"), left.alias("sessions"), worth.alias("worth"))


def prepaid_obligations(summary: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per card: its stored balance, its unused sessions, and what the shop owes for both."""
    unused = sessions.where(F.col("worth").isNotNull()).groupBy(*CARD).agg(
        F.sum("sessions").alias("sessions"), F.sum("worth").alias("sessions_value")
    )
    cards = summary.select(*CARD, F.lit(True).alias("in_report"), F.col("total_balance").alias("balance"))
    value = F.coalesce("sessions_value", F.lit(0.0))
    return cards.join(unused, CARD, "full").select(
        *CARD, F.coalesce("in_report", F.lit(False)).alias("in_report"), "balance", F.coalesce("sessions", F.lit(0)).alias("sessions"),
        value.alias("sessions_value"), (F.coalesce("balance", F.lit(0.0)) + value).alias("owed"),
    )


def open_treatments(treatments: DataFrame) -> DataFrame:
    """Treatment rows with sessions left, located by each row's own header names."""
    has_all = (F.array_position("headers", CARD_HEADER) > 0) & (F.array_position("headers", PACKAGE_HEADER) > 0) & (
        F.array_position("headers", REMAINING_HEADER) > 0
    )
    remaining_text = by_name(REMAINING_HEADER)
    remaining = F.when(remaining_text.rlike(r"^[+-]?[0-9]+$"), remaining_text.try_cast("int"))
    rows = treatments.filter(has_all).select(
        *RUN, "page_no", "row_no", by_name(CARD_HEADER).alias("card_no"), by_name(PACKAGE_HEADER).alias("package"),
        remaining.alias("remaining"),
    )
    return rows.filter(F.col("remaining") > 0)


def stepwise_month_shift(latest: DataFrame, n: int = 1) -> DataFrame:
    """Registration dates moved by ``n`` months, clamping the day at each one-month step."""
    reg = dates.parse_iso_date(F.col("record")["注册日期"])
    dated = latest.select(*CARD, reg.alias("registered_on")).filter(F.col("registered_on").isNotNull())
    return dated.withColumn("shifted_on", dates.shift_months_stepwise("registered_on", n))


def members_by_category(report: DataFrame) -> DataFrame:
    return report.groupBy(*RUN, "category").agg(F.count_distinct("card_no").alias("cards"), F.count(F.lit(1)).alias("rows"))


def change_feed_drift(state: DataFrame, summary: DataFrame) -> DataFrame:
    """Cards whose latest change-feed balance differs from the reported total balance."""
    joined = state.select(*CARD, F.col("balance").alias("feed_balance")).join(summary.select(*CARD, "total_balance"), CARD)
    feed = tx.plain_double("feed_balance")
    return joined.filter(~feed.eqNullSafe(F.col("total_balance"))).select(
        *CARD, "feed_balance", F.col("total_balance").alias("report_balance")
    )


def blank_export_rows(export: DataFrame) -> DataFrame:
    """Export rows with at least one label whose values are all empty strings."""
    values = F.map_values("record")
    blank = (F.size(values) > 0) & F.forall(values, lambda v: v == F.lit(""))
    return export.filter(blank).select(*RUN, "row_no", F.size("record").cast("int").alias("labels"))


def unlinked_ledgers(ledger_totals: DataFrame, links: DataFrame) -> DataFrame:
    """Captured ledgers that no detail page of the same run links to."""
    keys = ["tenant", "run_id", "debt_id", "debt_shop_id"]
    linked = links.filter(F.col("debt_id").isNotNull()).select(*keys)
    return ledger_totals.join(linked, keys, "left_anti").select(*keys, "overdraft")


REPORT_LABEL_LIST = [label for _, label in REPORT_LABELS]


def export_header_layouts(export: DataFrame) -> DataFrame:
    layout = F.array_sort(F.map_keys("record"))
    grouped = export.groupBy(*RUN, layout.alias("layout")).agg(F.count(F.lit(1)).alias("rows"))
    has_all = F.forall(F.array(*[F.lit(x) for x in REPORT_LABEL_LIST]), lambda lbl: F.array_contains("layout", lbl))
    return grouped.withColumn("has_all_report_labels", has_all)


def member_export_json(latest: DataFrame) -> DataFrame:
    """Latest export records as JSON text (non-ASCII kept as characters) and a round-trip check."""
    text = F.to_json("record")
    back = F.from_json(text, "map<string,string>")
    same = F.array_sort(F.map_entries(back)) == F.array_sort(F.map_entries("record"))
    return latest.select(*CARD, text.alias("record_json"), F.coalesce(same, F.lit(False)).alias("roundtrip_ok"))


def multi_card_cells(rows: DataFrame) -> DataFrame:
    """Valid listing rows whose card cell lists several cards; the extras go to the first card."""
    link_path = r"^(table\[[0-9]+\]/tr\[[0-9]+\])/td\[1\]/a\[[0-9]+\]$"
    entries = F.col("card_cell")["entries"]
    link_rows = F.array_distinct(
        F.transform(
            F.filter(entries, lambda e: e["attrs"].isNotNull() & e["path"].rlike(link_path)),
            lambda e: F.regexp_extract(e["path"], link_path, 1),
        )
    )
    others = F.slice(link_rows, 2, F.greatest(F.size(link_rows) - 1, F.lit(1)))

    def first_link_text(prefix: Column) -> Column:
        texts = F.filter(
            entries,
            lambda e: e["text"].isNotNull() & F.startswith(e["path"], F.concat(prefix, F.lit("/td[1]/a["))),
        )
        return tx.clean_field(F.get(texts, 0)["text"])

    def balance_tokens(prefix: Column) -> Column:
        cell = F.concat(prefix, F.lit("/td[7]"))
        texts = F.transform(
            F.filter(entries, lambda e: e["text"].isNotNull() & ((e["path"] == cell) | F.startswith(e["path"], F.concat(cell, F.lit("/"))))),
            lambda e: e["text"],
        )
        return F.size(tx.strip_tokens(texts))

    valid = rows.filter(~F.col("missing_field") & (F.size(link_rows) > 1))
    return valid.select(
        *RUN, "page_no", "row_no", "card_no",
        F.transform(others, first_link_text).alias("other_cards"),
        F.aggregate(F.transform(others, balance_tokens), F.lit(0), lambda a, x: a + x).cast("int").alias("balances_from_others"),
    )
