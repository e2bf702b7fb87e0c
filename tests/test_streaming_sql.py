"""Final results of the live feed jobs against reference SQL over the whole feed table."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from touchline.streaming import jobs as J
from touchline.streaming import reference_sql as R

CASES = [
    (J.stream_feed_source, R.FEED_SOURCE_PERIOD_1_SQL),
    (J.stream_decode_rejects, R.STREAMED_REJECTS_SQL),
    (J.live_feed_ingest, R.INGESTED_READINGS_SQL),
    (J.stream_event_time, R.EVENT_TIME_SQL),
    (J.stream_order_audit, R.STREAM_ORDER_AUDIT_SQL),
    (J.stream_rate_profile, R.STREAM_RATE_PROFILE_SQL),
    (J.stream_interruption_state, R.INTERRUPTION_STATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, odd_dir, job, sql):
    assert assert_same_rows(job(spark, odd_dir), odd_dir, sql) > 0


DETECTOR_CASES = [
    (J.stream_align, R.LIVE_PAIRS_SQL),
    (J.stream_possession, R.LIVE_POSSESSION_SQL),
    (J.stream_shots, R.LIVE_SHOTS_SQL),
    (J.live_match_analysis, R.LIVE_ANALYSIS_SQL),
    (J.stream_possession_totals, R.LIVE_POSSESSION_TOTALS_SQL),
    (J.stream_throughput, R.LIVE_THROUGHPUT_SQL),
]


@pytest.mark.parametrize("job,sql", DETECTOR_CASES, ids=[c[0].__name__ for c in DETECTOR_CASES])
def test_live_detector_against_reference_sql(spark, mid_dir, job, sql):
    n = assert_same_rows(job(spark, mid_dir), mid_dir, sql)
    assert n > 0 or job is J.stream_shots
