"""Admission of runs from notice files: a shop takes on a new run only while none is in flight.

Notice files are text. Each notice is one record: its place in the queue, a tab, and the notice itself
(``tenant TAB run_id TAB start|finish``). Files must arrive in queue order; a file may hold any number of notices.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shopharvest.operators import runs
from shopharvest.streaming import drain

ADMISSION = "seq long, tenant string, run_id long, admitted boolean, busy_with long"


def admit(key: tuple[str], notices: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Decide on all starts of one tenant in a batch; the state is the run that keeps it busy, if any.

    Any finish frees the tenant. The first start after one is admitted, and all others until the next finish
    are refused.
    """
    busy = state.get[0] if state.exists else None
    rows = pd.concat(notices).sort_values("seq", ignore_index=True)
    starts = rows[rows["event"] == "start"]
    stretch = (rows["event"] == "finish").cumsum()[starts.index]
    first = starts.groupby(stretch)["run_id"].transform("first")
    admitted = ~stretch.duplicated()
    if busy is not None:
        first, admitted = first.mask(stretch == 0, busy), admitted & (stretch != 0)
    if len(starts) and stretch.iloc[-1] == (rows["event"] == "finish").sum():
        busy = int(first.iloc[-1])
    elif (rows["event"] == "finish").any():
        busy = None
    if busy is None:
        state.remove()
    else:
        state.update((busy,))
    yield pd.DataFrame({
        "seq": starts["seq"], "tenant": key[0], "run_id": starts["run_id"], "admitted": admitted,
        "busy_with": first.astype("Int64").mask(admitted),
    })


def _notices(spark: SparkSession, source: str, record_end: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.option("lineSep", record_end)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    place = F.instr("value", "\t")
    lines = reader.text(source).select(
        F.left("value", place - 1).try_cast("long").alias("seq"), F.current_timestamp().alias("arrived_at"), F.substring("value", place + 1, F.length("value")).alias("line")
    )
    return runs.notice_lines(lines)


def admission_stream(spark: SparkSession, source: str, out: str, checkpoint: str, record_end: str = "\n", max_files: int | None = None) -> DataFrame:
    """Work off the notice files that arrived since the last call; returns all decisions so far.

    Decisions are kept under ``out/admissions`` and invalid notices, with a reason, under ``out/rejected``. Both
    streams go on from their checkpoints, so a stop neither loses nor repeats a notice.
    """
    notices = _notices(spark, source, record_end, max_files)
    decided = runs.valid_notices(notices).groupBy("tenant").applyInPandasWithState(
        admit, ADMISSION, "busy_with long", "append", GroupStateTimeout.NoTimeout
    )
    rejected = _notices(spark, source, record_end, max_files).where(F.col("reject_reason").isNotNull()).select("seq", "reject_reason")
    for name, rows in (("admissions", decided), ("rejected", rejected)):
        writer = rows.writeStream.format("parquet").option("path", os.path.join(out, name)).outputMode("append")
        drain(writer.option("checkpointLocation", os.path.join(checkpoint, name)).trigger(availableNow=True).start())
    return spark.read.schema(ADMISSION).parquet(os.path.join(out, "admissions"))
