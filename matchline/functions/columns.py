"""Column expressions shared by every job.

All of these are plain ``pyspark.sql.functions`` compositions, so they stay
inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Clip bound for probabilities in log loss: the double machine epsilon.
LOG_LOSS_EPS = 2.220446049250313e-16

# Mean Earth radius in kilometres used by the great-circle distance.
EARTH_RADIUS_KM = 6371.0

# Accepted textual date layouts: ISO first, then month-first US dates.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
US_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"


def lenient_double(c: Column) -> Column:
    """Cast to double; non-numeric text and NaN become NULL.

    Spark orders NaN above every number and ``coalesce`` keeps it, so a NaN
    score would silently win a game.  Mapping it to NULL up front keeps the
    missing-value rules in one place.
    """
    d = c.try_cast("double")
    return F.when(F.isnan(d), F.lit(None).cast("double")).otherwise(d)


def text_date_to_ntz(c: Column) -> Column:
    """Parse ``YYYY-MM-DD`` or ``MM/DD/YYYY`` text to a midnight timestamp_ntz.

    Any other text (``TBD``, free text, impossible dates) gives NULL.
    """
    iso = F.when(c.rlike(ISO_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))
    us = F.when(c.rlike(US_DATE_PATTERN), F.try_to_date(c, "MM/dd/yyyy"))
    return F.coalesce(iso, us).cast("timestamp_ntz")


def to_event_time(c: Column, data_type: T.DataType) -> Column:
    """Event time of a game from its date column, whatever type it arrived as."""
    if isinstance(data_type, T.StringType):
        return text_date_to_ntz(c)
    if isinstance(data_type, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return c.cast("timestamp_ntz")
    return text_date_to_ntz(c.cast("string"))


def synthetic_game_time(season: Column, week: Column) -> Column:
    """1 January of ``season`` plus 7 days per ``week`` (NULL week = 0), at 00:00."""
    start = F.make_date(season, F.lit(1), F.lit(1))
    return F.date_add(start, F.coalesce(week, F.lit(0)) * 7).cast("timestamp_ntz")


def micros_since_epoch(ts: Column) -> Column:
    """Microseconds since 1970-01-01 for a timestamp_ntz, as a sortable long."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def whole_days_between(start: Column, end: Column) -> Column:
    """Elapsed whole 24-hour periods from ``start`` to ``end`` (may be negative)."""
    return F.timestamp_diff("DAY", start, end)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in km; 0.0 when any coordinate is missing.

    The haversine term is capped at 1 so rounding on antipodal points cannot
    push ``asin`` out of its domain.  ``when`` is used instead of ``least``
    because ``least(1, NULL)`` is 1, which would turn a missing coordinate into
    half the Earth's circumference.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2.0), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2.0), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.coalesce(2.0 * EARTH_RADIUS_KM * F.asin(F.sqrt(a)), F.lit(0.0))


def sigmoid(z: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-z))


def round_half_even_1dp(x: Column) -> Column:
    """Round to one decimal, halves to even (52.25 -> 52.2), like NumPy's round."""
    return F.rint(x * 10.0) / 10.0


def pick_percentage(p_home: Column, threshold: float = 0.5) -> Column:
    """Probability of the picked side as a percentage with one decimal."""
    picked = F.when(p_home >= threshold, p_home).otherwise(1.0 - p_home)
    return round_half_even_1dp(picked * 100.0)


def pick_winner(p_home: Column, home: Column, away: Column, threshold: float = 0.5) -> Column:
    """Home team at ``p_home >= threshold`` (even odds pick home), else away."""
    return F.when(p_home >= threshold, home).otherwise(away)


def clipped(p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    return F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))


def log_loss_term(y: Column, p: Column, eps: float = LOG_LOSS_EPS) -> Column:
    """-ln of the (clipped) probability given to the true label."""
    pc = clipped(p, eps)
    return -F.log(F.when(y == 1, pc).otherwise(1.0 - pc))


def hit(y: Column, p: Column, threshold: float = 0.5) -> Column:
    """1.0 when the thresholded probability equals the label, else 0.0."""
    return F.when((p >= threshold).cast("int") == y, 1.0).otherwise(0.0)


def implied_probability(american_odds: Column) -> Column:
    """Win probability implied by American odds (NULL for 0 or NULL odds)."""
    m = american_odds.cast("double")
    return (
        F.when(m < 0, -m / (-m + 100.0))
        .when(m > 0, 100.0 / (m + 100.0))
    )


def pick_summary(away: Column, home: Column, winner: Column, win_prob: Column) -> Column:
    """``AWAY @ HOME  ->  PICK (72.5%)``, the weekly report line."""
    return F.format_string("%s @ %s  ->  %s (%.1f%%)", away, home, winner, win_prob)
