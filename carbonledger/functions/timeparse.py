"""Office wall times: strict parsing, DST validity and conversion to a reporting zone.

A delivered time is valid when it is exactly ``yyyy-MM-dd HH:mm:ss``, names a
real calendar time and that wall time occurs exactly once in the office's zone.
All values stay ``timestamp_ntz`` so the session time zone never matters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REPORTING_ZONE = "Europe/Paris"

_EXACT_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

MALFORMED = "malformed_time"
NONEXISTENT = "nonexistent_time"
AMBIGUOUS = "ambiguous_time"


def parse_wall_time(text: Column) -> Column:
    """The wall time named by ``text``, or NULL unless exact and a real calendar time.

    The cast to ``timestamp_ntz`` is zone-free and rejects impossible dates
    (Feb 30, 24:10); the pattern rejects every other layout the cast accepts.
    """
    return F.when(text.rlike(_EXACT_FORMAT), text.try_cast("timestamp_ntz"))


def utc_instant(local: Column, zone: Column) -> Column:
    """The UTC wall time of the instant Spark assigns to ``local`` in ``zone``.

    For a wall time that occurs twice, that is the earlier instant; for one
    skipped by a DST change, the instant after the gap.
    """
    return F.convert_timezone(zone, F.lit("UTC"), local)


def wall_time_status(local: Column, zone: Column, instant: Column | None = None) -> Column:
    """Classify a parsed wall time in ``zone``: NULL when it occurs exactly once.

    With ``u`` the instant Spark assigns to the wall time: the time was skipped
    (nonexistent) if ``u`` does not read back as the same wall time, and it
    occurs twice (ambiguous) if the instant half an hour or an hour later also reads
    back as that wall time.  Spark assigns the earlier of two instants, and
    clocks are put back by one of these two amounts.
    """
    instant = utc_instant(local, zone) if instant is None else instant
    back = F.convert_timezone(F.lit("UTC"), zone, instant)
    repeats = [F.convert_timezone(F.lit("UTC"), zone, instant + F.expr(f"INTERVAL {m} MINUTE")) == local for m in (30, 60)]
    return (
        F.when(local.isNull(), F.lit(MALFORMED))
        .when(back != local, F.lit(NONEXISTENT))
        .when(repeats[0] | repeats[1], F.lit(AMBIGUOUS))
    )


def to_reporting_zone(instant: Column, target: str = REPORTING_ZONE) -> Column:
    """A UTC wall time (see ``utc_instant``) read as wall time in ``target``."""
    return F.convert_timezone(F.lit("UTC"), F.lit(target), instant)
