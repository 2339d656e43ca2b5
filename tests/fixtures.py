"""Small page and export tables built by the tests (all values are made up for the tests)."""

from __future__ import annotations

import datetime

from shopharvest.sources.tables import CAPTURED_PAGES, MEMBER_EXPORT

T0 = datetime.datetime(2026, 3, 2, 10, 0, 0)


def pages_df(spark, pages):
    """pages: dicts with kind, html and optional tenant, run_id, page_no, url, params, captured_at."""
    rows = []
    for i, p in enumerate(pages, start=1):
        rows.append(
            (
                p.get("page_id", i),
                p.get("tenant", "shop_a"),
                p.get("run_id", 1),
                p["kind"],
                p.get("page_no"),
                p.get("url", f"https://desk.example.invalid/{p['kind']}/{i}"),
                p.get("params", {}),
                p.get("captured_at", T0 + datetime.timedelta(seconds=i)),
                p.get("html"),
            )
        )
    return spark.createDataFrame(rows, CAPTURED_PAGES)


def export_df(spark, rows):
    """rows: (tenant, run_id, row_no, record dict)."""
    return spark.createDataFrame(rows, MEMBER_EXPORT)


FULL_LABELS = [
    "手机号", "姓名", "性别", "会员分类", "注册日期", "卡号", "卡名称", "卡类型", "折扣",
    "储值总额", "消费总额", "卡内总余额", "赠送总余额", "失效日期", "消费次数", "当前积分", "最后消费日", "欠款",
]


def export_record(card_no: str, drop=(), **values):
    rec = {label: f"x-{label}" for label in FULL_LABELS}
    rec["卡号"] = card_no
    rec.update(values)
    for label in drop:
        rec.pop(label, None)
    return rec


def card_cell(card_no, onclick, balances=("100.00",), card_name="Gold Card", card_type="<b>stored value</b>",
              discount="8.5 折", expires="2030-01-01", extra_rows=""):
    bal = "<br>".join(balances)
    return (
        f'<td><table><tr><td><a onclick="{onclick}">{card_no}</a></td><td>{card_name}</td><td>{card_type}</td>'
        f"<td>{discount}</td><td></td><td></td><td>{bal}</td><td></td><td>{expires}</td></tr>{extra_rows}</table></td>"
    )


def member_row(phone, name, cell, phone_link=True):
    phone_td = f"<td><a>{phone}</a></td>" if phone_link else f"<td>{phone}</td>"
    return f"<tr><td></td>{phone_td}<td><span>{name}</span></td><td></td><td></td><td></td>{cell}<td></td></tr>"


def member_list_html(rows, pager=""):
    return f'<html><body><form id="delForm"><table><tbody>{"".join(rows)}</tbody></table></form>{pager}</body></html>'


def detail_html(onclick):
    if onclick is None:
        return '<html><body><ul class="tab-nav"><li><a href="#tab1">info</a></li></ul></body></html>'
    return f'<html><body><ul class="tab-nav"><li><a href="#tab7" onclick="{onclick}">debts</a></li></ul></body></html>'


def debt_html(entries):
    rows = "".join(f"<tr><td></td><td></td><td>{a}</td><td></td><td><font>{s}</font></td></tr>" for a, s in entries)
    return f'<html><body><div class="table-responsive"><table><tbody>{rows}</tbody></table></div></body></html>'


def link(member_id, shop_id):
    return f"show('/member?id={member_id}&amp;shopid={shop_id}&amp;ts='+now())"
