"""A bounded sample of labelled documents to fit a classifier on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopharvest.session import write_once

_PARTS = 1 << 30


def training_documents(
    docs: DataFrame, labels: DataFrame, label: str, learn: Column, most: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Texts with their label, for at most about ``most`` labelled keys that ``learn`` selects.

    Which keys are taken depends on a hash of the key alone. The sample of labels is bounded, so
    it is sent to every task and no text is moved. The result is written once, as fitting reads it
    more than once. Labels that are null are left out; a key labelled twice counts twice.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(key).isNotNull() & learn).select(key, label)
    count = known.count()
    share = min(_PARTS, _PARTS * most // max(1, count))
    known = known.where(F.pmod(F.xxhash64(key), F.lit(_PARTS)) < share)
    known = known.select(F.col(key).alias("_key"), F.col(label).cast("double").alias("label"))
    found = docs.select(F.col(key).alias("_key"), F.col(text).alias("text"))
    return write_once(found.join(F.broadcast(known), "_key").select("text", "label"), "training")
