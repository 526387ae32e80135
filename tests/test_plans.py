"""Plan shapes: no cartesian products or row-at-a-time Python, filters reach the scan."""
import pytest
from conftest import data_root

from tarn.operators.reconcile import reconcile
from tarn.plans import cdc, models, sales
from tarn.sources.tables import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_literal_filters_reach_the_scan(spark):
    root = data_root("sf0.001")
    hwm = _plan(models.high_water_mark_load(spark, root))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThan(created_at," in hwm
    routed = _plan(cdc.route_cdc_topics(spark, root))
    assert "PushedFilters: [In(topic," in routed
    year = _plan(sales.sales_count_by_region(spark, root))
    assert "GreaterThanOrEqual(o_orderdate," in year and "LessThan(o_orderdate," in year


def test_reconciliation_reads_only_compared_columns(spark):
    root = data_root("sf0.001")
    old, new = load(spark, root, "legacy_orders"), load(spark, root, "migrated_orders")
    plan = _plan(reconcile(old, new, ["order_id"], ["region"]))
    assert "ReadSchema: struct<order_id:bigint,region:string>" in plan
    assert "ReadSchema: struct<ORDER_ID:bigint,REGION:string>" in plan
    assert "ReadSchema: struct<>" in _plan(old.groupBy().count())
