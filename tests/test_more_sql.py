"""Frames, the shot projection, the leader board and the annotation scan against reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from touchline.plans import detection as D
from touchline.plans import reference_sql as R
from touchline.plans import validation as V

CASES = [
    (D.frames, R.FRAMES_SQL),
    (D.on_target_projection, R.ON_TARGET_PROJECTION_SQL),
    (D.possession_leaders, R.POSSESSION_LEADERS_SQL),
    (V.annotation_scan_job, R.ANNOTATION_SCAN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, small_dir, odd_dir, job, sql):
    total = sum(assert_same_rows(job(spark, d), d, sql) for d in (small_dir, odd_dir))
    assert total > 0
