"""Summaries and page checks on small tables worked out by hand (all rows are made up)."""

import datetime

import pytest

from shopharvest.operators import insights
from tests import fixtures as fx

DAY = 86_400
CARD = "tenant string, run_id long, card_no string"


def rows(df, *columns):
    found = df.select(*columns) if columns else df
    return sorted((tuple(r) for r in found.collect()), key=repr)


@pytest.fixture(scope="module")
def report(spark):
    # Run dates: 2026-03-02 and ten days later.
    first, second = 1_772_409_600, 1_772_409_600 + 10 * DAY
    data = [
        ("t", first, "A", "1.5", "3.0", "2026-04-01", "2025-01-01 10:00", "gold"), ("t", first, "A", "2", "3.0", "2026-04-01", "2025-01-01 10:00", "gold"),
        ("t", first, "B", "x", "0.0", "2026-04-02", "2026-03-01", "gold"), ("t", first, "C", "7", "0.0", "", "", "new"),
        ("t", second, "A", "3.5", "3.0", "2026-03-11", "2025-09-13", "gold"), ("t", second, "C", "8", "0.0", "2026-03-12", "2025-09-12", "new"),
        ("t", second, "D", "1", "0.5", "bad", "bad", "new"), ("u", first, "A", "1", "0.0", "", "", "new"),
    ]
    columns = f"{CARD}, balance string, overdraft string, expires_on string, last_visit_on string, category string"
    return first, second, spark.createDataFrame(data, columns)


def test_balances_debts_and_changes_between_runs(report):
    first, second, frame = report
    summary = insights.card_balance_summary(frame)
    assert rows(summary.where(f"run_id = {first} and tenant = 't'"), "card_no", "balances", "total_balance", "overdraft") == [
        ("A", 2, 3.5, "3.0"), ("B", 1, None, "0.0"), ("C", 1, 7.0, "0.0")
    ]
    assert rows(insights.tenant_debt_summary(frame)) == [("t", first, 3, 1, 3.0), ("t", second, 3, 2, 3.5), ("u", first, 1, 0, 0.0)]
    assert rows(insights.rerun_card_diff(summary)) == [("t", first, second, "B", "removed"), ("t", first, second, "C", "changed"), ("t", first, second, "D", "added")]


def test_expiring_dormant_and_grouped_members(report):
    first, second, frame = report
    day = datetime.date
    assert rows(insights.expiring_cards(frame), "run_id", "card_no", "expires_on", "days_left") == [
        (first, "A", day(2026, 4, 1), 30), (second, "C", day(2026, 3, 12), 0)
    ]
    assert rows(insights.dormant_members(frame), "run_id", "card_no", "days_since") == [(first, "A", 425), (second, "C", 181)]
    assert rows(insights.members_by_category(frame)) == [("t", first, "gold", 2, 3), ("t", first, "new", 1, 1), ("t", second, "gold", 1, 1), ("t", second, "new", 2, 2), ("u", first, "new", 1, 1)]


def test_feed_and_ledger_checks(spark, report):
    first, _, frame = report
    state = spark.createDataFrame([("t", first, "A", "3.50"), ("t", first, "B", None), ("t", first, "C", "9"), ("t", first, "Z", "1")], f"{CARD}, balance string")
    drift = insights.change_feed_drift(state, insights.card_balance_summary(frame))
    assert rows(drift, "card_no", "feed_balance", "report_balance") == [("C", "9", 7.0)]
    entries = [("t", 1, 1, "10", "x"), ("t", 1, 2, "--", "x"), ("t", 1, 1, "2.5", None), ("t", 1, None, None, None)]
    frame = spark.createDataFrame(entries, "tenant string, run_id long, entry_no int, amount string, status string")
    assert rows(insights.debt_status_breakdown(frame)) == [("t", 1, "x", 2, 10.0, 1), ("t", 1, None, 1, 2.5, 0)]
    ledgers = spark.createDataFrame([("t", 1, "5", "9", "1.0"), ("t", 1, "6", "9", None)], "tenant string, run_id long, debt_id string, debt_shop_id string, overdraft string")
    links = spark.createDataFrame([("t", 1, "5", "9"), ("t", 1, None, None), ("t", 2, "6", "9")], "tenant string, run_id long, debt_id string, debt_shop_id string")
    assert rows(insights.unlinked_ledgers(ledgers, links)) == [("t", 1, "6", "9", None)]


def test_export_and_listing_cards_are_reconciled(spark):
    export = fx.export_df(spark, [("t", 1, k, {"卡号": c}) for k, c in enumerate(["7", "7", "123.0", "B"])] + [("t", 1, 9, {"姓名": "x"}), ("t", 2, 1, {})])
    latest = spark.createDataFrame([("t", 1, c) for c in ("7", "123.0", "B")], CARD)
    listings = spark.createDataFrame([("t", 1, c) for c in ("007", "123", "B", "B")], CARD)
    resolved, orphans = listings.distinct(), listings.where("card_no <> 'B'")
    assert rows(insights.export_listing_reconciliation(export, latest, listings, resolved)) == [("t", 1, 3, 3, 1, 2, 2, 1, 1), ("t", 2, 0, 0, 0, 0, 0, 0, 0)]
    assert rows(insights.card_number_mismatches(orphans, latest, resolved)) == [("t", 1, "007", "7"), ("t", 1, "123", "123.0")]


def test_export_records_survive_json(spark):
    latest = spark.createDataFrame([("t", 1, "A", {"卡号": "A", "备注": '"x"\n门店'})], f"{CARD}, record map<string,string>")
    (row,) = insights.member_export_json(latest).collect()
    assert row["roundtrip_ok"] and "门店" in row["record_json"] and "\\u" not in row["record_json"]
