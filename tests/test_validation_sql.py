"""Annotation reading and possession scoring against reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from touchline.plans import reference_sql as R
from touchline.plans import validation as V

CASES = [
    (V.player_alias, R.PLAYER_ALIAS_SQL),
    (V.annotation_intervals, R.ANNOTATION_INTERVALS_SQL),
    (V.annotated_possession, R.ANNOTATED_POSSESSION_SQL),
    (V.possession_validation, R.POSSESSION_VALIDATION_SQL),
    (V.possession_error_total, R.POSSESSION_ERROR_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_against_reference_sql(spark, small_dir, odd_dir, job, sql):
    for d in (small_dir, odd_dir):
        assert assert_same_rows(job(spark, d), d, sql) > 0
