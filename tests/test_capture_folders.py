"""Pages loaded from an archive of page files (made up here)."""

import pytest

from shopharvest.sources import captures
from tests import fixtures as fx


@pytest.mark.parametrize("at_once", [1, 100])
def test_pages_come_from_the_folders_of_named_runs(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(captures, "FOLDERS_AT_ONCE", at_once)
    root = str(tmp_path)
    texts = {1: "<p>a\r\n\n 门店 　", 2: "", 3: None, 4: "x\n", 5: "other", 6: None}
    runs = {1: ("a/b", 1), 2: ("a/b", 1), 3: ("a/b", 1), 4: ("007", 2), 5: ("007", 3), 6: ("7", 2)}
    pages = fx.pages_df(spark, [{"kind": "bills", "html": texts[k], "tenant": t, "run_id": r, "params": {"date": "x"}} for k, (t, r) in runs.items()])
    for tenant, run_id in set(runs.values()):
        folder = captures.run_folder(spark, root, tenant, run_id)
        pages.where((pages.tenant == tenant) & (pages.run_id == run_id)).drop("html").write.parquet(f"{folder}/content=index")
        for k, text in texts.items():
            if runs[k] == (tenant, run_id) and text is not None:
                path = tmp_path / folder.removeprefix(f"{root}/") / "content=pages" / (f"{k}.html" if k % 2 else f"page_id={k}/part-0.txt")
                path.parent.mkdir(parents=True, exist_ok=True)
                path.write_bytes(f"{text}\n".encode())
    # A run that is not named must not be opened; its index is broken on purpose.
    broken = tmp_path / captures.run_folder(spark, root, "007", 3).removeprefix(f"{root}/") / "content=index" / "part-broken.parquet"
    broken.write_bytes(b"no parquet")

    def load(*named):
        return sorted(map(repr, captures.load_capture_folders(spark, root, spark.createDataFrame(named, "tenant string, run_id long")).collect()))

    expected = pages.where("page_id in (1, 2, 3, 4, 6)").collect()
    assert load(("a/b", 1), ("a/b", 1), ("007", 2), ("7", 2), ("7", 9), ("a", None), (None, 1)) == sorted(map(repr, expected))
    assert load(("7", 2)) == sorted(map(repr, pages.where("page_id = 6").collect()))
    assert load(("7", 9)) == []
