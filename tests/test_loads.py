"""Load scenarios compared with SQL stating their final table contents."""

import pytest

from tallyspark.jobs import loads as jobs
from tallyspark.operators.contracts import ContractViolation
from tests.oracle import assert_same

# Loads of the landed feed: the odd tables hold ids whose latest deliveries
# disagree, so every one of these must refuse to load there.
FEED_LOADS = {"copy_full_refresh", "landed_quarantine", "append_run_log", "target_watermark", "load_summary", "rows_per_day",
              "append_incremental", "rerun_check", "append_overlap", "upsert_by_id",
              "append_with_control", "reconcile_loaded_sales", "late_data_strategy_comparison"}

CASES = [
    (jobs.copy_full_refresh, jobs.COPY_FULL_REFRESH_SQL),
    (jobs.landed_quarantine, jobs.LANDED_QUARANTINE_SQL),
    (jobs.append_run_log, jobs.APPEND_RUN_LOG_SQL),
    (jobs.target_watermark, jobs.TARGET_WATERMARK_SQL),
    (jobs.load_summary, jobs.LOAD_SUMMARY_SQL),
    (jobs.rows_per_day, jobs.ROWS_PER_DAY_SQL),
    (jobs.append_incremental, jobs.APPEND_INCREMENTAL_SQL),
    (jobs.rerun_check, jobs.RERUN_CHECK_SQL),
    (jobs.append_overlap, jobs.APPEND_OVERLAP_SQL),
    (jobs.upsert_by_id, jobs.UPSERT_BY_ID_SQL),
    (jobs.append_with_control, jobs.APPEND_WITH_CONTROL_SQL),
    (jobs.reconcile_loaded_sales, jobs.RECONCILE_LOADED_SALES_SQL),
    (jobs.late_data_strategy_comparison, jobs.LATE_DATA_STRATEGY_COMPARISON_SQL),
    (jobs.merge_new_customers, jobs.MERGE_NEW_CUSTOMERS_SQL),
    (jobs.assign_sale_ids, jobs.ASSIGN_SALE_IDS_SQL),
    (jobs.ensure_tables, jobs.ENSURE_TABLES_SQL),
    (jobs.write_watermark, jobs.WRITE_WATERMARK_SQL),
    (jobs.daily_full_refresh, jobs.DAILY_FULL_REFRESH_SQL),
    (jobs.daily_full_refresh_quarantine, jobs.DAILY_FULL_REFRESH_QUARANTINE_SQL),
    (jobs.daily_incremental, jobs.DAILY_INCREMENTAL_SQL),
    (jobs.daily_reprocess_range, jobs.DAILY_REPROCESS_RANGE_SQL),
    (jobs.load_daily, jobs.LOAD_DAILY_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_loads_match_sql(spark, medium_dir, job, sql):
    assert_same(job(spark, medium_dir), medium_dir, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_loads_on_odd_rows(spark, data_root, job, sql):
    odd = f"{data_root}/odd"
    if job.__name__ in FEED_LOADS:
        with pytest.raises(ContractViolation):
            job(spark, odd).collect()
    else:
        assert_same(job(spark, odd), odd, sql)
