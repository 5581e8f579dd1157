"""Checks and reports against the SQL statement of their result at sf0.01 and on the odd tables."""

import pytest

from ledgerlake import jobs
from ledgerlake.plans import quality, reports
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = {
    "dq_orphan_payments": quality.DQ_ORPHAN_PAYMENTS_SQL,
    "dq_delivered_without_items": quality.DQ_DELIVERED_WITHOUT_ITEMS_SQL,
    "dq_non_positive_payments": quality.DQ_NON_POSITIVE_PAYMENTS_SQL,
    "dq_missing_fx_orders": quality.DQ_MISSING_FX_ORDERS_SQL,
    "dq_relationships": quality.DQ_RELATIONSHIPS_SQL,
    "dq_revenue_anomalies": quality.DQ_REVENUE_ANOMALIES_SQL,
    "dq_not_null": quality.DQ_NOT_NULL_SQL,
    "dq_accepted_values": quality.DQ_ACCEPTED_VALUES_SQL,
    "dq_unique_keys": quality.DQ_UNIQUE_KEYS_SQL,
    "source_freshness": quality.SOURCE_FRESHNESS_SQL,
    "report_sla_by_payment_type": reports.REPORT_SLA_BY_PAYMENT_TYPE_SQL,
    "report_clv_by_risk_tier": reports.REPORT_CLV_BY_RISK_TIER_SQL,
    "report_tpv_concentration": reports.REPORT_TPV_CONCENTRATION_SQL,
    "report_repeat_payer_rate": reports.REPORT_REPEAT_PAYER_RATE_SQL,
    "state_delivery_performance": reports.STATE_DELIVERY_PERFORMANCE_SQL,
    "customer_segment_summary": reports.CUSTOMER_SEGMENT_SUMMARY_SQL,
    "payment_mix_monthly": reports.PAYMENT_MIX_MONTHLY_SQL,
    "installment_distribution": reports.INSTALLMENT_DISTRIBUTION_SQL,
    "order_status_monthly": reports.ORDER_STATUS_MONTHLY_SQL,
    "payment_reconciliation": reports.PAYMENT_RECONCILIATION_SQL,
    "report_payment_kpis": reports.REPORT_PAYMENT_KPIS_SQL,
    "report_translate_categories": reports.REPORT_TRANSLATE_CATEGORIES_SQL,
    "category_revenue_monthly": reports.CATEGORY_REVENUE_MONTHLY_SQL,
    "report_cohort_retention": reports.REPORT_COHORT_RETENTION_SQL,
    "report_rolling_revenue_anomalies": reports.REPORT_ROLLING_REVENUE_ANOMALIES_SQL,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, duck_factory, folder, name):
    path = sf_dir(folder)
    assert_same_rows(getattr(jobs, name)(spark, path), duck_factory(path), CASES[name])


def test_payment_kpis_for_another_slice(spark, duck_factory):
    from ledgerlake.plans.finance import MART_CTES
    from ledgerlake.plans.sqltext import pct, ratio
    path = sf_dir("sf0.01")
    got = jobs.report_payment_kpis(spark, path, by=("customer_state",))
    sql = f"""WITH {MART_CTES}
    SELECT customer_state, count(*) AS orders,
           CAST(sum(transaction_value_usd) AS DECIMAL(18,2)) AS tpv_usd,
           {pct('count_if(is_installment_payment)', 'count(*)')} AS installment_rate_pct,
           {ratio('sum(max_installments)', 'count(max_installments)')} AS avg_installments,
           {pct('count_if(is_delivered)', 'count(*)')} AS success_rate_pct,
           {pct('count_if(is_late_delivery)', 'count(*)')} AS late_rate_pct
    FROM fct_payment_operations GROUP BY customer_state"""
    assert_same_rows(got, duck_factory(path), sql)
