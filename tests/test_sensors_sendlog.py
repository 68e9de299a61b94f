import pytest

from caisse.jobs import reference_sql, sendlog as sendlog_jobs
from tests.helpers import assert_same

SENSORS = ["parse_sensor_messages", "quarantine_sensor_messages", "latest_stock_levels",
           "footfall_hourly_by_store", "footfall_sliding_windows", "footfall_sessions", "footfall_anomalies",
           "offset_gap_report", "silent_devices", "conversion_by_store_hour", "store_daily_kpis",
           "late_event_report", "referential_integrity_report"]
SENDLOG = ["progress_checkpoints", "send_failure_rates"]


@pytest.mark.parametrize("name", SENDLOG)
@pytest.mark.parametrize("scale", ["sf001", "odd"])
def test_sendlog_jobs_match_reference_sql(spark, request, name, scale):
    base = request.getfixturevalue(scale)
    assert_same(getattr(sendlog_jobs, name)(spark, base), reference_sql(name), base)
