"""Built-in column expressions used across the jobs.

Everything here is a plain ``pyspark.sql.functions`` composition, so it stays inside whole-stage
code generation. Time arithmetic goes through epoch microseconds so results never depend on the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored measure type: 18 digits, 13 after the point.
DEC = "decimal(18,13)"

# The seven fermentation phases in process order.
PHASES = ["lag", "active_ferment", "high_krausen", "slowing_ferment", "fg_stable", "diacetyl_rest",
          "cold_crash"]
PHASE_ORDINAL = {name: i for i, name in enumerate(PHASES)}

# Offset of the brewers' local time (UTC+7) in seconds.
LOCAL_OFFSET_SECONDS = 7 * 3600

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def col_or(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def dec13(c) -> Column:
    """Double or text to decimal(18,13), rounded half up at 13 places; NULL stays NULL."""
    return col_or(c).cast(DEC)


def round_half(c, places: int) -> Column:
    """Round half up in decimal arithmetic, returning decimal(18, places)."""
    return F.round(col_or(c).cast("decimal(38,18)"), places).cast(f"decimal(18,{places})")


def micros(c) -> Column:
    return F.unix_micros(col_or(c))


def hours_between(later, earlier) -> Column:
    """Fractional hours from ``earlier`` to ``later``."""
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def minutes_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(60_000_000.0)


def days_between(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_DAY))


def add_hours(c, hours: float) -> Column:
    """Timestamp shifted by a fixed number of hours."""
    return F.timestamp_micros(micros(c) + F.lit(int(hours * MICROS_PER_HOUR)))


def add_micros(c, delta) -> Column:
    d = delta if isinstance(delta, Column) else F.lit(int(delta))
    return F.timestamp_micros(micros(c) + d.cast("long"))


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(MICROS_PER_DAY)).cast("int"))


def local_day_label(c) -> Column:
    """``dd/MM/yyyy`` of the timestamp's date at UTC+7, independent of the session zone."""
    day = F.floor((micros(c) + F.lit(LOCAL_OFFSET_SECONDS * 1_000_000)) / F.lit(MICROS_PER_DAY))
    return F.date_format(F.date_from_unix_date(day.cast("int")), "dd/MM/yyyy")


def bucket_of(c, bucket_micros: int) -> Column:
    """Index of the fixed-width time bucket holding the timestamp."""
    return F.floor(micros(c) / F.lit(bucket_micros))


def normalize_phase(c) -> Column:
    """Trim, lower-case and turn spaces into underscores; NULL unless one of the seven phases."""
    norm = F.regexp_replace(F.lower(F.trim(col_or(c))), " ", "_")
    return F.when(norm.isin(*PHASES), norm)


def phase_ordinal(c) -> Column:
    """Position of a phase in process order (0 for lag), NULL for anything else."""
    expr = F.lit(None).cast("int")
    for name, i in PHASE_ORDINAL.items():
        expr = F.when(col_or(c) == name, F.lit(i)).otherwise(expr)
    return expr


def phase_at(ordinal) -> Column:
    """Inverse of :func:`phase_ordinal`."""
    return F.get(F.array(*[F.lit(p) for p in PHASES]), col_or(ordinal))


# Local command dates: D/M/YYYY H:mm with 1-2 digit day, month and hour and a 2-digit minute.
LOCAL_DATE_PATTERN = r"^(\d{1,2})/(\d{1,2})/(\d{4})\s+(\d{1,2}):(\d{2})$"


def parse_local_datetime(text) -> Column:
    """Parse ``D/M/YYYY H:mm`` at UTC+7 into a UTC timestamp.

    NULL unless the text matches and names a real calendar time (31 February does not).
    """
    t = col_or(text)
    matched = t.rlike(LOCAL_DATE_PATTERN)
    d, mo, y, h, mi = [F.regexp_extract(t, LOCAL_DATE_PATTERN, i).try_cast("int") for i in range(1, 6)]
    month_ok = mo.between(1, 12)
    last_day = F.dayofmonth(F.last_day(F.make_date(y, F.when(month_ok, mo).otherwise(F.lit(1)), F.lit(1))))
    real = month_ok & (d >= 1) & (d <= last_day) & (h <= 23) & (mi <= 59)
    safe_day = F.when(real, d).otherwise(F.lit(1))
    safe_month = F.when(real, mo).otherwise(F.lit(1))
    local_seconds = (F.unix_date(F.make_date(y, safe_month, safe_day)).cast("long") * 86_400
                     + h.cast("long") * 3600 + mi.cast("long") * 60)
    return F.when(matched & real, F.timestamp_seconds(local_seconds - LOCAL_OFFSET_SECONDS))


def text_double(c) -> Column:
    """Text to double after trimming spaces; NULL when it does not parse."""
    return F.trim(col_or(c)).try_cast("double")


def json_text(json_col, path: str) -> Column:
    """A JSON field as text (numbers as written); NULL when absent or JSON null."""
    return F.get_json_object(col_or(json_col), path)


def json_decimal(json_col, path: str) -> Column:
    """A JSON field given as number or numeric text, as decimal(18,13); NULL when unparsable."""
    return F.trim(json_text(json_col, path)).try_cast(DEC)


def json_double(json_col, path: str) -> Column:
    return F.trim(json_text(json_col, path)).try_cast("double")
