"""Pitch and goal geometry as exact column predicates.

Positions are whole millimetres.  Products of them are taken in double precision, which is exact
for whole numbers below 2^53: distances up to 95 km and any speed on a pitch.  A faulty reading
far beyond that gets a rounded distance, and no overflow ends the job.  A projected position
``p + vel_um * v * k / 1e9`` is compared by scaling both sides by 1e9, so that it stays whole.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.constants import (
    FIELD_X_MAX_MM,
    FIELD_X_MIN_MM,
    FIELD_Y_MAX_MM,
    FIELD_Y_MIN_MM,
    HIT_ACC_UM,
    HIT_DIST_SQ_MM,
    PROJECTION_DIVISOR,
    PROJECTION_STEPS,
)


def in_field(x_mm: Column, y_mm: Column) -> Column:
    """Strictly inside the pitch."""
    return (
        (x_mm > FIELD_X_MIN_MM)
        & (x_mm < FIELD_X_MAX_MM)
        & (y_mm > FIELD_Y_MIN_MM)
        & (y_mm < FIELD_Y_MAX_MM)
    )


def ground(z_mm: Column) -> Column:
    """Height with readings below the ground raised to 0."""
    return F.greatest(z_mm, F.lit(0))


def distance_sq_mm(px, py, pz, bx, by, bz) -> Column:
    """Squared 3-D distance in mm^2 between a leg and the ball, heights raised to 0."""
    px, py, pz, bx, by, bz = (c.cast("double") for c in (px, py, ground(pz), bx, by, ground(bz)))
    dx, dy, dz = px - bx, py - by, pz - bz
    return dx * dx + dy * dy + dz * dz


def is_hit(acc_um: Column, dist_sq: Column, acc_min_um=HIT_ACC_UM, dist_sq_max=HIT_DIST_SQ_MM) -> Column:
    """Strong ball acceleration with the leg close to the ball (both strict)."""
    return (acc_um > F.lit(acc_min_um)) & (dist_sq < F.lit(dist_sq_max))


@dataclass(frozen=True)
class GoalBox:
    goal: int
    x_min: float
    x_max: float
    y_min: float
    y_max: float
    z_max: float


def load_goal_boxes(goals: DataFrame, max_goals: int = 16) -> list[GoalBox]:
    """Read the goal box table, a fixed handful of rows, into plain values."""
    rows = goals.orderBy("goal").limit(max_goals + 1).collect()
    if len(rows) > max_goals:
        raise ValueError("goal table is larger than expected")
    return [
        GoalBox(int(r["goal"]), r["x_min"], r["x_max"], r["y_min"], r["y_max"], r["z_max"])
        for r in rows
    ]


def in_box_now(box: GoalBox, x_mm: Column, y_mm: Column, z_mm: Column) -> Column:
    """Current position inside the box: x and y inclusive, height strictly below the top."""
    return (
        (x_mm >= F.lit(box.x_min))
        & (x_mm <= F.lit(box.x_max))
        & (y_mm >= F.lit(box.y_min))
        & (y_mm <= F.lit(box.y_max))
        & (ground(z_mm) < F.lit(box.z_max))
    )


def _scaled(bound: float) -> Column:
    return F.lit(float(bound) * PROJECTION_DIVISOR)


def on_target(box: GoalBox, x, y, z, vel_um, vx, vy, vz) -> Column:
    """Whether the straight-line path over the next 1.6 s enters ``box``.

    Samples k = 0..160 at 0.01 s; sample k lies at ``p + vel_um * v * k / 1e9`` mm on each
    axis, with the height starting from the ground-clamped value.  A cheap test that the
    path's y range meets the box runs first and skips the sampling for most balls.
    """
    s = float(PROJECTION_DIVISOR)
    x, y, z, vel_um, vx, vy, vz = (c.cast("double") for c in (x, y, ground(z), vel_um, vx, vy, vz))
    x0, y0, z0 = x * F.lit(s), y * F.lit(s), z * F.lit(s)
    dx, dy, dz = vel_um * vx, vel_um * vy, vel_um * vz
    y_end = y0 + dy * F.lit(PROJECTION_STEPS)
    reaches_y = (F.greatest(y0, y_end) >= _scaled(box.y_min)) & (
        F.least(y0, y_end) <= _scaled(box.y_max)
    )

    def sample_inside(k):
        px, py, pz = x0 + dx * k, y0 + dy * k, z0 + dz * k
        return (
            (px >= _scaled(box.x_min))
            & (px <= _scaled(box.x_max))
            & (py >= _scaled(box.y_min))
            & (py <= _scaled(box.y_max))
            & (pz < _scaled(box.z_max))
        )

    samples = F.sequence(F.lit(0), F.lit(PROJECTION_STEPS))
    return F.when(reaches_y, F.exists(samples, sample_inside)).otherwise(F.lit(False))
