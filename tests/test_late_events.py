"""The late event report against DuckDB and on hand-worked rows."""

from __future__ import annotations

import datetime

from compare import assert_same_rows, duck
from reelhouse.plans.late_events import (
    LATE_EVENT_REPORT_SQL, late_event_report, run_late_event_report,
)

NOON = datetime.datetime(2024, 1, 1, 12)
EPOCH = int(NOON.replace(tzinfo=datetime.timezone.utc).timestamp())


def test_report_equals_duckdb(spark, sf001, odd):
    for tables in (sf001, odd):
        assert_same_rows(run_late_event_report(spark, tables), duck(tables), LATE_EVENT_REPORT_SQL)


def test_lags_look_back_over_earlier_days(spark):
    rows = [(NOON, EPOCH), (NOON, EPOCH - 9000),  # same second: not late
            (NOON + datetime.timedelta(days=3), EPOCH - 3601),
            (NOON + datetime.timedelta(days=3), EPOCH - 3600),
            (NOON + datetime.timedelta(days=4), None), (NOON + datetime.timedelta(days=4), 0),
            (NOON + datetime.timedelta(days=4), EPOCH + 9 * 86400)]
    arrivals = spark.createDataFrame(rows, "arrived timestamp_ntz, timestamp long")
    assert sorted(map(tuple, late_event_report(arrivals).collect())) == [
        (datetime.date(2024, 1, 1), 2, 0, 0, 0), (datetime.date(2024, 1, 4), 2, 0, 1, 3601),
        (datetime.date(2024, 1, 5), 3, 3, 0, None)]
