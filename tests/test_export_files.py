"""Member exports delivered as CSV files, compared with a character-wise reader (all contents are made up)."""

import os

import numpy as np

from shopharvest.sources import exports, tables


def plain_records(content):
    """Records by the rules of the format, one character after another."""
    text = (content or "").removeprefix("\ufeff")
    lines, line, cell, k, begun = [], [], "", 0, False
    while k < len(text):
        if text[k] == '"' and not begun:
            k += 1
            while k < len(text) and (text[k] != '"' or text[k + 1 : k + 2] == '"'):
                cell += text[k]
                k += 2 if text[k] == '"' else 1
            begun = True
        elif text[k] == "\n" or text[k : k + 2] == "\r\n":
            k += text[k] == "\r"
            if line or begun:
                lines.append([*line, cell])
            line, cell, begun = [], "", False
        elif text[k] == ",":
            line, cell, begun = [*line, cell], "", False
            # An empty last cell counts too.
            begun = False
        else:
            cell, begun = cell + text[k], True
        k += 1
    if line or begun:
        lines.append([*line, cell])
    return [{h: (row[i] if i < len(row) else "") for i, h in enumerate(lines[0])} for row in lines[1:]]


ODD = [
    None, "", "卡号", "卡号\n", "卡号,姓名\r\n007,张三\r\n\r\n008\r\n,\r\n", '\ufeff"a",b\n"x, ""y""\nz",1\n', "a,b,a\n1,2,3,4\n", 'a\n""\n', "a,b\n1\\,2\\\n",
    'a,b\n"never closed, 1\n2', "a,b\r\n1,2", 'a,b\n1"2,3"4\n', "\n\na\n1\n", "a\n" + '"' + "x\n" * 50_000 + '"\n',
]


def test_records_follow_each_files_own_header(spark):
    rng = np.random.default_rng(3)
    parts = ["1", "卡", " ", ",", ",", "\n", "\r\n", '"x"', '"a,""b\n"', '""', "\\", "\t"]
    contents = ODD + ["a,b,c\n" + "".join(cell + [",", "\n", "\r\n"][int(rng.integers(3))] for cell in rng.choice(parts[:3] + parts[7:], 12)) for _ in range(300)]
    files = spark.createDataFrame(list(enumerate(contents)), "file_id long, content string")
    got = {}
    for r in exports.export_records(files).orderBy("file_id", "row_no").collect():
        got.setdefault(r["file_id"], []).append((r["row_no"], r["record"]))
    for k, content in enumerate(contents):
        expected = plain_records(content) if content else []
        assert got.get(k, []) == list(enumerate(expected, 1)), repr(content)[:200]


def test_folders_are_read_and_archived_by_run(spark, tmp_path):
    texts = {("007", 10, "a.csv"): "卡号,姓名\n007,张三\n", ("t 1", 11, "b c.csv"): "姓名,卡号\r\n李四,1\r\n"}
    for (tenant, run_id, name), text in texts.items():
        folder = tmp_path / "in" / tenant / str(run_id)
        os.makedirs(folder)
        (folder / name).write_bytes(text.encode())
    files = exports.read_export_files(spark, str(tmp_path / "in"))
    assert {(r["tenant"], r["run_id"], r["file_name"]): r["content"] for r in files.collect()} == texts
    records = {(r["tenant"], r["row_no"]): r["record"] for r in exports.export_records(files).collect()}
    assert records == {("007", 1): {"卡号": "007", "姓名": "张三"}, ("t 1", 1): {"姓名": "李四", "卡号": "1"}}
    exports.archive_delivered_files(files, str(tmp_path / "out"))
    schema = "tenant string, run_id long, file_name string, content string"
    kept = spark.read.schema(schema).parquet(str(tmp_path / "out" / "member_export_files")).collect()
    assert {(r["tenant"], r["run_id"], r["file_name"]): r["content"] for r in kept} == texts


def test_manifest_lines_are_numbered_in_file_order(spark, tmp_path):
    (tmp_path / "list.txt").write_text("a\t/c/a/1\nb\t/c/b/2\n\nc\n", encoding="utf-8")
    rows = exports.read_manifest_text(spark, str(tmp_path / "list.txt")).collect()
    assert [tuple(r) for r in rows] == [(1, "a\t/c/a/1"), (2, "b\t/c/b/2"), (3, ""), (4, "c")]
    assert [f.name for f in tables.CAPTURE_MANIFEST] == ["line_no", "line"]
