"""Each model's Spark plan against the SQL statement of its result at sf0.01 and on the odd tables."""

import pytest

from ledgerlake.plans import core, enrich, finance, staging
from ledgerlake.plans.models import Models
from ledgerlake.sources.raw import load_tables
from tests.compare import assert_same_rows
from tests.conftest import sf_dir

CASES = {
    "stg_orders": staging.STG_ORDERS_SQL,
    "stg_customers": staging.STG_CUSTOMERS_SQL,
    "stg_payments": staging.STG_PAYMENTS_SQL,
    "stg_order_items": staging.STG_ORDER_ITEMS_SQL,
    "stg_products": staging.STG_PRODUCTS_SQL,
    "stg_brl_usd_exchange_rate": staging.STG_BRL_USD_EXCHANGE_RATE_SQL,
    "fx_fill_calendar": staging.FX_FILL_CALENDAR_SQL,
    "int_orders_enriched": enrich.INT_ORDERS_ENRICHED_SQL,
    "int_customer_payment_history": enrich.INT_CUSTOMER_PAYMENT_HISTORY_SQL,
    "fct_orders": core.FCT_ORDERS_SQL,
    "fct_daily_revenue": core.FCT_DAILY_REVENUE_SQL,
    "dim_customers": core.DIM_CUSTOMERS_SQL,
    "dim_products": core.DIM_PRODUCTS_SQL,
    "fct_payment_operations": finance.FCT_PAYMENT_OPERATIONS_SQL,
    "clv_percentile_cuts": finance.CLV_PERCENTILE_CUTS_SQL,
    "fct_customer_kpis": finance.FCT_CUSTOMER_KPIS_SQL,
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def built(request, spark, duck_factory):
    folder = sf_dir(request.param)
    return Models(load_tables(spark, folder)), duck_factory(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_model_matches_sql(built, name):
    models, con = built
    assert_same_rows(models.mart(name), con, CASES[name])
