"""The member job on hand-built pages: listings, ledgers, resolution, merge and completeness."""

from shopharvest.operators import members as m
from tests import fixtures as fx


def _job(spark, pages, export):
    return m.MemberJob(fx.pages_df(spark, pages), fx.export_df(spark, export))


def _detail(member_id, shop_id, onclick, **kw):
    return {"kind": "member_detail", "params": {"id": str(member_id), "shopid": str(shop_id)}, "html": fx.detail_html(onclick), **kw}


def _debt(member_id, shop_id, entries, **kw):
    return {"kind": "debt_list", "params": {"id": str(member_id), "shopid": str(shop_id)}, "html": fx.debt_html(entries), **kw}


def test_worked_example(spark):
    cell = fx.card_cell("C1", fx.link(11, 22), balances=("100.00", " 20.00 "))
    pages = [
        {"kind": "member_list", "page_no": 1, "html": fx.member_list_html([fx.member_row("555-0100", "&nbsp;Test Member", cell)])},
        _detail(11, 22, "debts(11,22)"),
        _debt(11, 22, [("80", "未还清"), ("30", "已还清")]),
    ]
    job = _job(spark, pages, [("shop_a", 1, 1, fx.export_record("C1"))])
    rows = sorted(job.report.collect(), key=lambda r: r.balance_no)
    assert [r.balance for r in rows] == ["100.00", "20.00"]
    assert {(r.name, r.card_name, r.card_type, r.discount, r.overdraft) for r in rows} == {
        ("Test Member", "Gold Card", "storedvalue", "8.5折", "50.0")
    }


def test_ledger_rules(spark):
    entries = {
        1: [("50", "已还清"), ("80", "未还清")],  # settled first: 30.0, floor only at the end
        2: [("10", "未还清"), ("50", "已还清"), ("99", "其他")],  # floored to 0.0
        3: [("", "已还清"), ("40", "未还清")],  # blank amount shifts: 40 pairs with settled
        4: [("1,200", "未还清")],  # not a plain decimal: invalid
        5: [],  # empty ledger
        6: [("0.25", "未还清")],
        7: [("0.35", "未还清")],
    }
    pages = [_debt(k, 9, v) for k, v in entries.items()]
    job = _job(spark, pages, [])
    got = {r.debt_id: (r.overdraft, r.valid) for r in job.ledger_totals.collect()}
    assert got == {
        "1": ("30.0", True), "2": ("0.0", True), "3": ("0.0", True), "4": (None, False),
        "5": ("0.0", True), "6": ("0.2", True), "7": ("0.3", True),
    }
    empty = [r for r in m.debt_entries(job.ledgers).collect() if r.debt_id == "5"]
    assert len(empty) == 1 and empty[0].entry_no is None


def test_more_amounts_than_statuses_is_invalid(spark):
    html = ('<div class="table-responsive"><table><tbody><tr><td></td><td></td><td>1</td><td></td><td><font>未还清</font></td></tr>'
            '<tr><td></td><td></td><td>2</td><td></td><td></td></tr></tbody></table></div>')
    job = _job(spark, [{"kind": "debt_list", "params": {"id": "1", "shopid": "2"}, "html": html}], [])
    (row,) = job.ledger_totals.collect()
    assert row.valid is False and row.overdraft is None


def test_overdraft_follows_links_and_rejects_unknown(spark):
    rows = [
        fx.member_row("p1", "a", fx.card_cell("C1", "show('/m')")),  # no query: 0.0
        fx.member_row("p2", "b", fx.card_cell("C2", fx.link(2, 9))),  # detail without tab: 0.0
        fx.member_row("p3", "c", fx.card_cell("C3", fx.link(3, 9))),  # ledger page missing
        fx.member_row("p4", "d", fx.card_cell("C4", fx.link(4, 9))),  # detail page missing
        fx.member_row("p5", "e", fx.card_cell("C5", fx.link(5, 9))),  # ledger 12.5
        fx.member_row("p6", "f", fx.card_cell("C6", fx.link(6, 9)), phone_link=False),  # no phone link
        fx.member_row("p7", "g", fx.card_cell("C7", fx.link(7, 9))),  # tab with one digit run
    ]
    pages = [
        {"kind": "member_list", "page_no": 1, "html": fx.member_list_html(rows)},
        _detail(2, 9, None),
        _detail(3, 9, "showDebt(3,9)"),
        _detail(5, 9, "showDebt(5,9)"),
        _debt(5, 9, [("12.5", "未还清")]),
        _detail(7, 9, "showDebt(x)"),
        _detail(6, 9, "showDebt(6,9)"),
    ]
    export = [("shop_a", 1, i, fx.export_record(f"C{i}")) for i in range(1, 8)]
    job = _job(spark, pages, export)
    od = {r.card_no: (r.overdraft, r.known) for r in job.overdraft.collect()}
    assert od["C1"] == ("0.0", True)
    assert od["C2"] == ("0.0", True)
    assert od["C3"] == (None, False)
    assert od["C4"] == (None, False)
    assert od["C5"] == ("12.5", True)
    assert od["C7"] == (None, False)
    assert od["C6"] == (None, False)  # missing a field: rejected before any lookup
    reasons = {r.row_no: r.reason for r in job.rejects.collect()}
    assert reasons == {3: "ledger_missing", 4: "detail_missing", 6: "missing_field", 7: "ledger_invalid"}
    # A rejected listing contributes nothing: its card is reported from the export alone.
    reported = {r.card_no: r for r in job.report.collect()}
    for card in ("C3", "C4", "C6", "C7"):
        assert reported[card].overdraft == "x-欠款" and reported[card].phone == "x-手机号"
    assert reported["C5"].overdraft == "12.5"


def test_resolution_merge_and_completeness(spark):
    rows_p1 = [
        fx.member_row("1", "n1", fx.card_cell("A", "x()", balances=())),
        fx.member_row("2", "n2", fx.card_cell("A", "x()", balances=("1",))),
        fx.member_row("3", "n3", fx.card_cell("A", "x()", balances=("2",))),
        fx.member_row("4", "first", fx.card_cell("B", "x()", balances=())),
        fx.member_row("5", " ", fx.card_cell("B", "x()", balances=())),  # a blank name node
        fx.member_row("6", "n6", fx.card_cell("D", "x()", balances=("5", "5"))),
        fx.member_row("7", "orphan", fx.card_cell("Z", "x()")),
    ]
    pages = [{"kind": "member_list", "page_no": 1, "html": fx.member_list_html(rows_p1)}]
    export = [
        ("shop_a", 1, 1, fx.export_record("A")),
        ("shop_a", 1, 2, fx.export_record("B", 姓名="export name")),
        ("shop_a", 1, 3, fx.export_record("D", 卡内总余额="old")),
        ("shop_a", 1, 4, fx.export_record("E", drop=("欠款",))),  # 17 labels, no listing: dropped
        ("shop_a", 1, 5, fx.export_record("F", 性别="")),  # 18 labels, one empty: kept
        ("shop_a", 1, 6, fx.export_record("D", 卡内总余额="newer")),  # later row wins whole
    ]
    job = _job(spark, pages, export)
    resolved = {r.card_no: r for r in job.resolved.collect()}
    assert resolved["A"].row_no == 2 and resolved["A"].balances == ["1"]
    assert resolved["B"].row_no == 5
    report = job.report.collect()
    by_card = {}
    for r in report:
        by_card.setdefault(r.card_no, []).append(r)
    assert by_card["B"][0].name == ""  # the listing's empty name replaces the export's
    assert sorted((r.balance_no, r.balance) for r in by_card["D"]) == [(1, "5"), (2, "5")]
    assert "E" not in by_card
    assert [(r.balance_no, r.balance, r.gender) for r in by_card["F"]] == [(0, "x-卡内总余额", "")]
    assert [r.card_no for r in job.orphans.collect()] == ["Z"]
    incomplete = {r.card_no: r.missing for r in m.incomplete_member_rows(job.candidates).collect()}
    assert incomplete == {"E": ["欠款"]}
    latest = {r.card_no: r.row_no for r in job.latest.collect()}
    assert latest["D"] == 6


def test_multi_card_cell_attributes_extra_cards_to_first(spark):
    extra = '<tr><td><a onclick="y()">C2</a></td><td>Other</td><td>t</td><td>d</td><td></td><td></td><td>7.00</td><td></td><td>e</td></tr>'
    cell = fx.card_cell("C1", "x()", balances=("3.00",), extra_rows=extra)
    pages = [{"kind": "member_list", "page_no": 1, "html": fx.member_list_html([fx.member_row("1", "n", cell)])}]
    job = _job(spark, pages, [])
    (listing,) = job.listings.collect()
    assert listing.card_no == "C1" and listing.balances == ["3.00", "7.00"]
    from shopharvest.operators import insights

    (multi,) = insights.multi_card_cells(job.rows).collect()
    assert multi.other_cards == ["C2"] and multi.balances_from_others == 1


def test_duplicate_capture_uses_latest_copy(spark):
    old = fx.member_list_html([fx.member_row("1", "old", fx.card_cell("A", "x()"))])
    new = fx.member_list_html([fx.member_row("1", "new", fx.card_cell("A", "x()"))])
    url = "https://desk.example.invalid/member/list?page=1"
    pages = [
        {"kind": "member_list", "page_no": 1, "url": url, "html": old},
        {"kind": "member_list", "page_no": 1, "url": url, "html": new},
        {"kind": "member_list", "page_no": 1, "url": url, "html": None},
    ]
    job = _job(spark, pages, [])
    assert [r.name for r in job.listings.collect()] == ["new"]


def test_tenants_never_mix(spark):
    cell = fx.card_cell("A", "x()")
    pages = [
        {"kind": "member_list", "tenant": "t1", "page_no": 1, "html": fx.member_list_html([fx.member_row("1", "one", cell)])},
        {"kind": "member_list", "tenant": "t2", "page_no": 1, "html": fx.member_list_html([fx.member_row("2", "two", cell)])},
    ]
    export = [("t1", 1, 1, fx.export_record("A")), ("t2", 1, 1, fx.export_record("A"))]
    job = _job(spark, pages, export)
    assert {(r.tenant, r.name) for r in job.report.collect()} == {("t1", "one"), ("t2", "two")}


def test_materialized_job_gives_the_same_outputs(spark):
    rows = [
        fx.member_row("1", "n1", fx.card_cell("A", "x()", balances=("1",))),
        fx.member_row("2", "n2", fx.card_cell("A", "x()", balances=("2", "2"))),
        fx.member_row("3", "n3", fx.card_cell("B", "x()", balances=())),
        fx.member_row("4", "orphan", fx.card_cell("Z", "x()")),
    ]
    pages = [{"kind": "member_list", "page_no": 1, "html": fx.member_list_html(rows)}]
    export = [
        ("shop_a", 1, 1, fx.export_record("A")),
        ("shop_a", 1, 2, fx.export_record("B")),
        ("shop_a", 1, 3, fx.export_record("C", drop=("欠款",))),
    ]
    lazy = _job(spark, pages, export)
    kept = m.MemberJob(fx.pages_df(spark, pages), fx.export_df(spark, export), materialize=True)
    for name in ("report", "rejects", "resolved", "orphans"):
        assert sorted(map(tuple, getattr(kept, name).collect())) == sorted(map(tuple, getattr(lazy, name).collect()))
    counts = m.run_counts(kept.pages, kept).collect()
    assert counts == m.run_counts(lazy.pages, lazy).collect()
    # A resolves to its first listing with balances (one balance), B keeps the export balance.
    assert [(c.listings, c.orphans, c.report_rows) for c in counts] == [(4, 1, 2)]
