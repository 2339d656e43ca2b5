"""Admission from notice files, compared with a queue worked off one notice at a time (made-up notices)."""

import numpy as np
import pytest

from shopharvest.streaming.admission import admission_stream

ODD = ["a\t1\tstart", "a\t1\tstart", "a\t9\tfinish ", "a\t2\tstart", "a\t3\tstart", "b\tx\tstart", "b\t7", "", "7\t1\tfinish", "007\t4\tstart", "7\t5\tstart", "a\t2\tfinish", "a\t2\tfinish"]


def made_up_notices():
    rng = np.random.default_rng(5)
    return ODD + [f"{'abcd'[int(rng.integers(4))]}\t{int(rng.integers(10, 99))}\t{['start', 'start', 'finish'][int(rng.integers(3))]}" for _ in range(120)]


def one_by_one(lines):
    busy, found = {}, {}
    for seq, line in enumerate(lines):
        parts = line.split("\t")
        if len(parts) < 3 or not parts[1].isdigit():
            continue
        tenant, run, event = parts[0], int(parts[1]), parts[2].strip()
        if event == "finish":
            busy.pop(tenant, None)
        else:
            found[seq] = (tenant, run, tenant not in busy, busy.get(tenant))
            busy.setdefault(tenant, run)
    return found


@pytest.mark.parametrize("files", [1, 7])
def test_runs_are_admitted_as_from_a_queue(spark, tmp_path, files):
    source, lines = tmp_path / "notices", made_up_notices()
    source.mkdir()
    cuts = np.linspace(0, len(lines), files + 1).astype(int)
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        (source / f"{k}.txt").write_text("".join(f"{seq}\t{lines[seq]}\n" for seq in range(a, b)))
        if k % 3 == 0 or k == files - 1:
            # Started anew from its checkpoint, with one or several files waiting.
            decided = admission_stream(spark, str(source), str(tmp_path / "out"), str(tmp_path / "checkpoint"), max_files=1 + k % 2)
    assert {r["seq"]: tuple(r)[1:] for r in decided.collect()} == one_by_one(lines)
    assert decided.count() == len(one_by_one(lines))
    rejected = spark.read.parquet(str(tmp_path / "out" / "rejected")).collect()
    assert sorted((r["seq"], r["reject_reason"]) for r in rejected) == [(5, "bad_field"), (6, "short_line"), (7, "short_line")]
