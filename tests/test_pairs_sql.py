"""Pair-level reports, attacking directions, goal areas and the annotation catalogue
against reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from touchline.plans import detection as D
from touchline.plans import reference_sql as R
from touchline.plans import validation as V

CASES = [
    (D.ball_hits, R.BALL_HITS_SQL),
    (D.player_ball_distance, R.PLAYER_BALL_DISTANCE_SQL),
    (D.possession_totals, R.POSSESSION_TOTALS_SQL),
    (D.touches_per_player, R.TOUCHES_PER_PLAYER_SQL),
    (D.attack_direction, R.ATTACK_DIRECTION_SQL),
    (D.goal_area_membership, R.GOAL_AREA_MEMBERSHIP_SQL),
    (V.annotation_catalog_job, R.ANNOTATION_CATALOG_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, small_dir, odd_dir, job, sql):
    total = sum(assert_same_rows(job(spark, d), d, sql) for d in (small_dir, odd_dir))
    assert total > 0 or job is D.goal_area_membership
