"""Curated readings, annotation clocks and interruption reports against reference SQL."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from touchline.plans import reference_sql as R
from touchline.plans import validation as V


def test_marker_audit_against_reference_sql(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        assert assert_same_rows(V.annotation_marker_audit(spark, d), d, R.ANNOTATION_MARKER_AUDIT_SQL) > 0
