"""Civil time in Europe/Paris, independent of the session time zone.

Instants are stored as UTC timestamps; days, months and labels are civil
(Paris) values.  Spark's own date functions follow the session zone, so every
conversion goes through a zone-free TIMESTAMP_NTZ holding the Paris wall time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PARIS = "Europe/Paris"

def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def civil_wall(ts) -> Column:
    """Paris wall-clock time (TIMESTAMP_NTZ) of an instant.

    `from_utc_timestamp` shifts the instant's microseconds by the Paris offset
    in force at that instant (a pure function of the value, not of the session
    zone); adding those microseconds to the NTZ epoch reads them as wall time.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    shifted = F.from_utc_timestamp(_col(ts), PARIS)
    return F.timestamp_add("MICROSECOND", F.unix_micros(shifted), epoch)


def civil_date(ts) -> Column:
    """Paris civil day of an instant."""
    return F.to_date(civil_wall(ts))


def civil_midnight(day) -> Column:
    """Instant of Paris midnight starting a civil day (DATE column)."""
    d = _col(day)
    return F.make_timestamp(
        F.year(d), F.month(d), F.dayofmonth(d), F.lit(0), F.lit(0), F.lit(0), F.lit(PARIS)
    )


def civil_instant(wall) -> Column:
    """Instant of a Paris wall-clock time (TIMESTAMP_NTZ column)."""
    w = _col(wall)
    return F.make_timestamp(
        F.year(w), F.month(w), F.dayofmonth(w), F.hour(w), F.minute(w), F.second(w), F.lit(PARIS)
    )


def day_text(day) -> Column:
    """yyyy-MM-dd text of a DATE column."""
    return _col(day).cast("string")


def civil_day_text(ts) -> Column:
    """yyyy-MM-dd of the civil day of an instant."""
    return day_text(civil_date(ts))


def civil_datetime_text(ts) -> Column:
    """yyyy-MM-dd HH:mm:ss of the Paris wall time of an instant (seconds truncated)."""
    return F.substring(civil_wall(ts).cast("string"), 1, 19)


def month_label(ts) -> Column:
    """Civil yyyy-MM of an instant."""
    return F.substring(civil_wall(ts).cast("string"), 1, 7)


def quarter_label(ts) -> Column:
    """Civil yyyy-Tn of an instant."""
    w = civil_wall(ts)
    return F.format_string("%04d-T%d", F.year(w), F.quarter(w))


def quarter_of_month(month_text) -> Column:
    """yyyy-Tn of a yyyy-MM label."""
    m = _col(month_text)
    return F.format_string(
        "%s-T%d", F.substring(m, 1, 4), ((F.substring(m, 6, 2).cast("int") - 1) / 3 + 1).cast("int")
    )


def civil_days_between(start_ts, end_ts) -> Column:
    """Difference in civil dates between two instants, in days."""
    return F.datediff(civil_date(end_ts), civil_date(start_ts))


FRENCH_MONTHS = [
    # French month names, January to December, for readable period bounds.
    "janvier", "février", "mars", "avril", "mai", "juin",
    "juillet", "août", "septembre", "octobre", "novembre", "décembre",
]


def readable_day(ts) -> Column:
    """French civil label such as '01 mars 2025'; 'en cours' when open."""
    d = civil_date(ts)
    names = F.array(*[F.lit(m) for m in FRENCH_MONTHS])
    return F.when(_col(ts).isNull(), F.lit("en cours")).otherwise(
        F.format_string("%02d %s %d", F.dayofmonth(d), F.element_at(names, F.month(d)), F.year(d))
    )


def month_start_instant(month_text) -> Column:
    """Instant of Paris midnight on the 1st of a yyyy-MM label."""
    return civil_midnight(F.to_date(F.concat(_col(month_text), F.lit("-01"))))


def parse_civil_date(text: str) -> Column:
    """DATE literal from yyyy-MM-dd text."""
    return F.to_date(F.lit(text))


def civil_midnight_literal(text: str) -> Column:
    """Instant literal of Paris midnight on a yyyy-MM-dd day."""
    return civil_midnight(parse_civil_date(text))
