"""Column positions, item history and prepaid sessions on small made-up records."""

from shopharvest.operators import catalogs, history, insights


def test_positions_show_header_and_filled_records(spark):
    rows = [("t", 1, k, list(vals)) for k, vals in enumerate([["a", ""], ["", "x", "over"], ["b"], ["b"]], 1)]
    records = spark.createDataFrame([(*r[:2], 1, 1, *r[2:], ["h", "i"]) for r in rows], "tenant string, run_id long, page_no int, page_id long, row_no int, vals array<string>, names array<string>")
    cells = catalogs.positional_report(records, catalogs.F.col("names"), catalogs.F.col("vals"))
    got = sorted(tuple(r)[2:] for r in catalogs.report_positions(cells).collect())
    assert got == [(1, "h", 4, 3), (2, "i", 2, 1), (3, None, 1, 1)]


def test_unused_sessions_are_owed_with_the_stored_balance(spark):
    heads = ["卡号", "总次数", "剩余次数", "金额"]
    rows = [
        (heads, ["A", "10", "4", "100"]), (heads, ["A", "10", "4", "100"]), (heads[::-1], ["50.5", "2", "2", "A"]), (heads, ["N", "4", "0", "9"]),
        # None of these can be counted.
        (heads, ["A", "0", "0", "1"]), (heads, ["A", "3", "-1", "1"]), (heads, ["A", "3", "1", "1,000"]), (heads, ["A", "3", "1"]), (heads[1:], ["3", "1", "1"]),
    ]
    treatments = spark.createDataFrame([("t", 1, *row) for row in rows], "tenant string, run_id long, headers array<string>, vals array<string>")
    summary = spark.createDataFrame([("t", 1, "A", 7.5), ("t", 1, "B", None)], "tenant string, run_id long, card_no string, total_balance double")
    sessions = insights.prepaid_sessions(treatments)
    assert sessions.where("worth is null").count() == 5
    got = sorted(tuple(r)[2:] for r in insights.prepaid_obligations(summary, sessions).collect())
    assert got == [("A", True, 7.5, 10, 130.5, 138.0), ("B", True, None, 0, 0.0, 0.0), ("N", False, None, 0, 0.0, 0.0)]
