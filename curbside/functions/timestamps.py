"""Day-first timestamp parsing and the time features derived from it.

Request and drop times arrive as text in two day-first forms,
``d/M/yyyy H:mm`` (seconds dropped) and ``dd-MM-yyyy HH:mm:ss``. Parsing is
strict: the text, trimmed of white space, must be day, separator, month,
separator, four-digit year, one space, hour:minute and optionally :second,
with '/' or '-' as separators; impossible dates and times give NULL. All
results are ``timestamp_ntz``, so the session time zone never shifts them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The eight three-hour slots of the day, in clock order from midnight.
SLOT_LABELS = (
    "12 AM - 03 AM",
    "03 AM - 06 AM",
    "06 AM - 09 AM",
    "09 AM - 12 PM",
    "12 PM - 03 PM",
    "03 PM - 06 PM",
    "06 PM - 09 PM",
    "09 PM - 12 AM",
)

# English weekday names in the order of Spark's dayofweek (1 = Sunday).
_WEEKDAYS = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

DAY_FIRST_PATTERN = r"^(\d{1,2})[/-](\d{1,2})[/-](\d{4}) (\d{1,2}:\d{2}(:\d{2})?)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_space(text: Column) -> Column:
    """``text`` without white space at its ends: spaces, tabs, line ends and the like."""
    return F.btrim(text, F.lit(" \t\n\x0b\x0c\r"))


def parse_day_first(text: Column | str) -> Column:
    """Parse day-first text into ``timestamp_ntz``; NULL when it is not valid.

    The date is turned round and Spark parses the result. Jobs filter on parsed times, and Spark then repeats this
    expression in every condition, so it has to stay short.
    """
    trimmed = trim_space(_col(text))
    year_first = F.regexp_replace(trimmed, DAY_FIRST_PATTERN, "$3-$2-$1 $4")
    return F.when(trimmed.rlike(DAY_FIRST_PATTERN), year_first.try_cast("timestamp_ntz"))


def time_slot(ts: Column | str) -> Column:
    """The three-hour slot label of a timestamp's time of day; NULL for NULL."""
    t = _col(ts)
    labels = F.array(*[F.lit(s) for s in SLOT_LABELS])
    # element_at over a literal array does not pass a NULL index through, so
    # NULL times are handled explicitly.
    return F.when(t.isNotNull(), F.element_at(labels, (F.hour(t) / 3).cast("int") + 1))


def _two_digits(c: Column) -> Column:
    return F.lpad(c.cast("string"), 2, "0")


def time_features(ts: Column | str) -> dict[str, Column]:
    """Text features of a request time: day of month, clock time, hour, weekday, slot.

    Hours are pooled over dates: ``req_hour`` '18' covers 18:00-18:59 of every day.
    """
    t = _col(ts)
    hh, mm, ss = _two_digits(F.hour(t)), _two_digits(F.minute(t)), _two_digits(F.second(t))
    weekdays = F.array(*[F.lit(d) for d in _WEEKDAYS])
    return {
        "req_day_of_month": _two_digits(F.dayofmonth(t)),
        "req_time": F.concat(hh, F.lit(":"), mm, F.lit(":"), ss),
        "req_hour": hh,
        "req_weekday": F.when(t.isNotNull(), F.element_at(weekdays, F.dayofweek(t))),
        "req_slot": time_slot(t),
    }


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end`` (negative when end is earlier).

    One microsecond difference of the two ``timestamp_ntz`` values, so no
    time zone or daylight-saving shift enters it and each input is
    evaluated once.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)).cast("double") / F.lit(60_000_000.0)


def hour_start(ts: Column | str) -> Column:
    """The ``timestamp_ntz`` at the start of a timestamp's clock hour."""
    t = _col(ts)
    return F.make_timestamp_ntz(F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.lit(0), F.lit(0))


def week_start(ts: Column | str) -> Column:
    """The Monday on or before a timestamp's date."""
    d = F.to_date(_col(ts))
    # dayofweek: 1 = Sunday ... 7 = Saturday; days since Monday = (dayofweek + 5) % 7.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)
