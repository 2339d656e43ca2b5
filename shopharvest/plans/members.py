"""Member job queries over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopharvest.operators import changes as ch
from shopharvest.operators import members as m
from shopharvest.operators import recapture, runs
from shopharvest.plans import jobs
from shopharvest.session import scratch_path
from shopharvest.sources import exports, tables


def member_job(spark: SparkSession, root: str, materialize: bool = False) -> m.MemberJob:
    """The member job over a folder of tables; ``materialize`` for queries reading several outputs."""
    return m.MemberJob(tables.captured_pages(spark, root), tables.member_export(spark, root), materialize)


def member_report(spark: SparkSession, root: str) -> DataFrame:
    """The 18-column member report, one row per remaining card balance, per tenant and run."""
    return member_job(spark, root).report


def member_listings(spark: SparkSession, root: str) -> DataFrame:
    return member_job(spark, root).listings


def listing_rejects(spark: SparkSession, root: str) -> DataFrame:
    return member_job(spark, root).rejects


def debt_links(spark: SparkSession, root: str) -> DataFrame:
    return member_job(spark, root).links


def debt_entries(spark: SparkSession, root: str) -> DataFrame:
    return m.debt_entries(member_job(spark, root).ledgers)


def net_overdraft(spark: SparkSession, root: str) -> DataFrame:
    return member_job(spark, root).ledger_totals.drop("empty")


def member_overdraft(spark: SparkSession, root: str) -> DataFrame:
    """Overdraft of every valid listing row; unknown debts stay null, never '0.0'."""
    od = member_job(spark, root).overdraft
    return od.filter(od["reason"].isNull() | (od["reason"] != "missing_field")).select(
        "tenant", "run_id", "page_no", "row_no", "card_no", "overdraft", "known"
    )


def latest_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return member_job(spark, root).latest


def resolved_listings(spark: SparkSession, root: str) -> DataFrame:
    return member_job(spark, root).resolved


def orphan_listings(spark: SparkSession, root: str) -> DataFrame:
    return member_job(spark, root).orphans


def incomplete_member_rows(spark: SparkSession, root: str) -> DataFrame:
    return m.incomplete_member_rows(member_job(spark, root).candidates)


def run_counts(spark: SparkSession, root: str) -> DataFrame:
    job = member_job(spark, root, materialize=True)
    return m.run_counts(job.pages, job)


def write_member_reports(spark: SparkSession, root: str) -> DataFrame:
    """Write the member job's files to a fresh folder and return their lines."""
    out = scratch_path(spark, "member-reports")
    jobs.write_member_job(spark, tables.captured_pages(spark, root), tables.member_export(spark, root), out)
    return jobs.written_member_lines(spark, out)


def updated_member_report(spark: SparkSession, root: str) -> DataFrame:
    """The member report brought up to date with the change feed; what could not be applied is written beside it."""
    changes = tables.member_changes(spark, root)
    out = scratch_path(spark, "updated-report")
    jobs.write_updated_report(member_report(spark, root), changes, out)
    return spark.read.parquet(f"{out}/report")


def late_report_changes(spark: SparkSession, root: str) -> DataFrame:
    """Cards whose report rows change because pages arrived after their run's finish notice."""
    finished = runs.finished_runs(runs.valid_notices(runs.notice_lines(tables.run_notices(spark, root))))
    return ch.late_report_changes(tables.captured_pages(spark, root), tables.member_export(spark, root), finished)


def recapture_requests(spark: SparkSession, root: str) -> DataFrame:
    """Pages to fetch again so that every run's reports become complete."""
    job = member_job(spark, root)
    return recapture.recapture_requests(job.pages, job.listings, job.links)


def export_csv_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Records of all member exports delivered as CSV files, which are archived unchanged beside them."""
    files = tables.member_export_files(spark, root)
    exports.archive_delivered_files(files, scratch_path(spark, "delivered-files"))
    records = exports.export_records(files.select("file_id", "tenant", "run_id", "content"))
    return records.select("file_id", "row_no", "tenant", "run_id", "record")


# Reference SQL (DuckDB dialect) for the export key: the last row of each card, whole.
LATEST_EXPORT_ROWS_SQL = """
SELECT tenant, run_id, card_no, row_no, record
FROM (
    SELECT tenant, run_id, record['卡号'] AS card_no, row_no, record,
           row_number() OVER (PARTITION BY tenant, run_id, record['卡号'] ORDER BY row_no DESC) AS rn
    FROM member_export
    WHERE map_contains(record, '卡号')
)
WHERE rn = 1
"""
