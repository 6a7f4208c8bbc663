"""An outage and a rush in otherwise regular made-up traffic."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from shopflow.plans.monitoring import hourly_traffic_anomalies
from tests.conftest import events_frame

START = datetime(2026, 10, 5, tzinfo=UTC)


def test_outage_and_rush_are_found(spark):
    counts = {hour: 20 + hour % 24 for hour in range(21 * 24)}
    counts |= {200: 0, 300: 90}
    rows = [(START + timedelta(hours=hour, seconds=i), "view", i, 1, None, None, 1.0, 1, "s", START)
            for hour, n in counts.items() for i in range(n)]
    events = events_frame(spark, rows + rows[:500])
    found = sorted((r.hour_start, r.event_type, r.event_count, r.expected_count)
                   for r in hourly_traffic_anomalies(events).collect())
    assert found == [((START + timedelta(hours=hour)).replace(tzinfo=None), "view", counts[hour], 20 + hour % 24)
                     for hour in (200, 300)]
    assert hourly_traffic_anomalies(events_frame(spark, [])).count() == 0
