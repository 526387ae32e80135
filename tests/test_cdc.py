import pytest
from conftest import assert_same, data_root, duck

from tarn.plans import cdc

CASES = [
    (cdc.route_cdc_topics, cdc.ROUTE_CDC_TOPICS_SQL),
    (cdc.decode_cdc_envelope, cdc.DECODE_CDC_ENVELOPE_SQL),
    (cdc.cdc_current_state, cdc.CDC_CURRENT_STATE_SQL),
    (cdc.current_state_batch, cdc.CDC_CURRENT_STATE_SQL),
    (cdc.cdc_land_by_record_time, cdc.CDC_LAND_BY_RECORD_TIME_SQL),
    (cdc.cdc_orders_open_by_status, cdc.CDC_ORDERS_OPEN_BY_STATUS_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), duck(root, sql))
