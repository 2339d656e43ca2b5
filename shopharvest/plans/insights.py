"""Summary and reconciliation queries over the member report and the extracted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopharvest.operators import catalogs as c
from shopharvest.operators import insights as ins
from shopharvest.operators import members as m
from shopharvest.plans.members import member_job
from shopharvest.session import scratch_path, write_once
from shopharvest.sources import tables
from shopharvest.streaming.jobs import member_state


def card_balance_summary(spark: SparkSession, root: str) -> DataFrame:
    return ins.card_balance_summary(member_job(spark, root).report)


def tenant_debt_summary(spark: SparkSession, root: str) -> DataFrame:
    return ins.tenant_debt_summary(member_job(spark, root).report)


def rerun_card_diff(spark: SparkSession, root: str) -> DataFrame:
    return ins.rerun_card_diff(ins.card_balance_summary(member_job(spark, root, materialize=True).report))


def export_listing_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    job = member_job(spark, root, materialize=True)
    # Every valid listing is followed, so the followed ones stand for the listings without another parse.
    listings = job.overdraft.where("reason is null or reason <> 'missing_field'")
    return ins.export_listing_reconciliation(job.export, job.latest, listings, job.resolved)


def card_number_mismatches(spark: SparkSession, root: str) -> DataFrame:
    job = member_job(spark, root, materialize=True)
    return ins.card_number_mismatches(job.orphans, job.latest, job.resolved)


def expiring_cards(spark: SparkSession, root: str) -> DataFrame:
    return ins.expiring_cards(member_job(spark, root).report)


def dormant_members(spark: SparkSession, root: str) -> DataFrame:
    return ins.dormant_members(member_job(spark, root).report)


def debt_status_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return ins.debt_status_breakdown(m.debt_entries(member_job(spark, root).ledgers))


def open_treatments(spark: SparkSession, root: str) -> DataFrame:
    return ins.open_treatments(c.treatments(tables.captured_pages(spark, root)))


def prepaid_obligations(spark: SparkSession, root: str) -> DataFrame:
    """What shops owe their members; treatment rows that cannot be counted are written aside."""
    sessions = write_once(ins.prepaid_sessions(c.treatments(tables.captured_pages(spark, root))), "prepaid-sessions")
    sessions.where("worth is null").write.parquet(scratch_path(spark, "uncounted-treatments"))
    return ins.prepaid_obligations(card_balance_summary(spark, root), sessions)


def stepwise_month_shift(spark: SparkSession, root: str, n: int = 1) -> DataFrame:
    return ins.stepwise_month_shift(m.latest_export_rows(tables.member_export(spark, root)), n)


def members_by_category(spark: SparkSession, root: str) -> DataFrame:
    return ins.members_by_category(member_job(spark, root).report)


def change_feed_drift(spark: SparkSession, root: str) -> DataFrame:
    state = member_state(tables.member_changes(spark, root))
    return ins.change_feed_drift(state, card_balance_summary(spark, root))


def blank_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return ins.blank_export_rows(tables.member_export(spark, root))


def unlinked_ledgers(spark: SparkSession, root: str) -> DataFrame:
    job = member_job(spark, root)
    return ins.unlinked_ledgers(job.ledger_totals, job.links)


def export_header_layouts(spark: SparkSession, root: str) -> DataFrame:
    return ins.export_header_layouts(tables.member_export(spark, root))


def member_export_json(spark: SparkSession, root: str) -> DataFrame:
    return ins.member_export_json(member_job(spark, root).latest)


def multi_card_cells(spark: SparkSession, root: str) -> DataFrame:
    return ins.multi_card_cells(member_job(spark, root).rows)


def archive_member_export(spark: SparkSession, root: str) -> DataFrame:
    """The member export exactly as delivered, keyed by tenant, run and row."""
    return tables.member_export(spark, root).select("tenant", "run_id", "row_no", "record")


# Reference SQL (DuckDB dialect): export rows whose every value is empty.
BLANK_EXPORT_ROWS_SQL = """
SELECT tenant, run_id, row_no, CAST(cardinality(record) AS INTEGER) AS labels
FROM member_export
WHERE cardinality(record) > 0
  AND len(list_filter(map_values(record), lambda v: v <> '')) = 0
"""

# Reference SQL (DuckDB dialect): the label layouts each run's export delivered.
EXPORT_HEADER_LAYOUTS_SQL = """
SELECT tenant, run_id, list_sort(map_keys(record)) AS layout, count(*) AS rows,
       list_has_all(list_sort(map_keys(record)),
                    ['手机号', '姓名', '性别', '会员分类', '注册日期', '卡号', '卡名称', '卡类型', '折扣',
                     '储值总额', '消费总额', '卡内总余额', '赠送总余额', '失效日期', '消费次数', '当前积分',
                     '最后消费日', '欠款']) AS has_all_report_labels
FROM member_export
GROUP BY tenant, run_id, list_sort(map_keys(record))
"""

# Reference SQL (DuckDB dialect): registration dates one month on (a single clamped step).
STEPWISE_MONTH_SHIFT_SQL = """
WITH latest AS (
    SELECT tenant, run_id, record['卡号'] AS card_no, record['注册日期'] AS reg,
           row_number() OVER (PARTITION BY tenant, run_id, record['卡号'] ORDER BY row_no DESC) AS rn
    FROM member_export
    WHERE map_contains(record, '卡号')
)
SELECT tenant, run_id, card_no, CAST(reg AS DATE) AS registered_on,
       CAST(CAST(reg AS DATE) + INTERVAL 1 MONTH AS DATE) AS shifted_on
FROM latest
WHERE rn = 1 AND regexp_full_match(reg, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(reg AS DATE) IS NOT NULL
"""

# Reference SQL (DuckDB dialect): the export archive is the export itself.
ARCHIVE_MEMBER_EXPORT_SQL = """
SELECT tenant, run_id, row_no, record FROM member_export
"""
