"""Clock conversions between the sensor clock, the match clock and text labels.

The sensor clock counts picoseconds; the match clock of a period is
``ts_ps - start_ps + delay_ps``.  Everything stays in 64-bit integers: picosecond
timestamps exceed 2^53 and would lose precision in a double.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.functions.arith import floor_div, floor_mod
from touchline.functions.constants import PS_PER_MS, PS_PER_SECOND

# H:M:S with an optional fraction of any length, or a bare 0.
_CLOCK_PATTERN = r"\A([0-9]+):([0-9]+):([0-9]+)(\.([0-9]+))?\z"


def parse_annotation_clock(text: Column) -> Column:
    """Parse an annotation time ``HH:MM:SS.fraction`` (or a bare ``0``) to picoseconds.

    The fraction is right-padded with zeros to 12 digits, so ``.5`` is half a second.
    Returns null for text of any other form.
    """
    ok = text.rlike(_CLOCK_PATTERN)
    hours = F.regexp_extract(text, _CLOCK_PATTERN, 1).try_cast("bigint")
    minutes = F.regexp_extract(text, _CLOCK_PATTERN, 2).try_cast("bigint")
    seconds = F.regexp_extract(text, _CLOCK_PATTERN, 3).try_cast("bigint")
    fraction = F.regexp_extract(text, _CLOCK_PATTERN, 5)
    fraction_ps = F.when(fraction == "", F.lit(0).cast("bigint")).otherwise(
        F.rpad(fraction, 12, "0").try_cast("bigint")
    )
    whole = ((hours * 60 + minutes) * 60 + seconds) * F.lit(PS_PER_SECOND)
    return (
        F.when(text == "0", F.lit(0).cast("bigint"))
        .when(ok, whole + fraction_ps)
        .otherwise(F.lit(None).cast("bigint"))
    )


def match_clock_ps(ts_ps: Column, start_ps: Column, delay_ps: Column) -> Column:
    """Sensor time to match-clock picoseconds."""
    return ts_ps - start_ps + delay_ps


def clock_label(clock_ps: Column) -> Column:
    """Format match-clock picoseconds as ``HH:MM:SS:ms``.

    Milliseconds are rounded half up from the sub-second part, written without padding
    and never carried into the seconds, so 4.9996 s reads ``00:00:04:1000``.
    """
    secs = floor_div(clock_ps, PS_PER_SECOND)
    ms = floor_div(floor_mod(clock_ps, PS_PER_SECOND) + F.lit(PS_PER_MS // 2), PS_PER_MS)
    return F.format_string(
        "%02d:%02d:%02d:%d",
        floor_div(secs, 3600),
        floor_div(floor_mod(secs, 3600), 60),
        floor_mod(secs, 60),
        ms,
    )


def seconds(ps: Column) -> Column:
    """Picoseconds as seconds (double)."""
    return ps.cast("double") / F.lit(float(PS_PER_SECOND))
