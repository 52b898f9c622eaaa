"""Joint repair of ambiguous date texts.

A date text such as ``05/06/2024 10:00`` has two readings. Instead of fixing each column on
its own, every (departure, arrival, booking) combination of readings is scored against the
row's duration, delay and booking lead, and the best-scoring one is kept.

Each text has at most two readings, so there are at most eight combinations. They are
written out as plain column expressions (no lambda functions), the best one is the
``array_min`` of the surviving combinations' score structs, and the whole repair is one
narrow, row-local projection inside whole-stage code generation, with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import parse_int
from quarry.functions.text import ColumnOrName, strip

_SLASH = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}$"
_DASH = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}\s+[0-9]{1,2}:[0-9]{1,2}\s+[AaPp][Mm]$"


@dataclass(frozen=True)
class TimelineBounds:
    """Accepted residual (minutes) and booking lead (days), both inclusive."""

    min_residual: float = -10.0
    max_residual: float = 25.0
    min_lead_days: float = 1.0
    max_lead_days: float = 121.0


def days_in_month(y: Column, m: Column) -> Column:
    """Days of month ``m`` of year ``y`` (Gregorian), by arithmetic."""
    leap = ((F.pmod(y, F.lit(4)) == 0) & (F.pmod(y, F.lit(100)) != 0)) | (F.pmod(y, F.lit(400)) == 0)
    return (F.when(m == 2, F.when(leap, 29).otherwise(28))
            .when(m.isin(4, 6, 9, 11), 30).otherwise(31))


def wall_clock(y: Column, m: Column, d: Column, hh: Column, mi: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of the wall-clock parts, or NULL when they name no real
    minute. The parts are range-checked by arithmetic, so no invalid date reaches a
    constructor (a failing ``try_`` call would cost an exception per row), and the result is
    plain integer arithmetic with no time-zone conversion."""
    valid = (y.between(1, 9999) & m.between(1, 12) & (d >= 1) & (d <= days_in_month(y, m))
             & hh.between(0, 23) & mi.between(0, 59))
    minutes = F.unix_date(F.make_date(y, m, d)).cast("bigint") * 1440 + hh * 60 + mi
    return F.when(valid, minutes)


def minutes_to_timestamp(minutes: Column) -> Column:
    """``timestamp_ntz`` of a minute number from ``wall_clock``."""
    day = F.floor(minutes / 1440)
    date = F.date_from_unix_date(day.cast("int"))
    rest = minutes - day * 1440
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), F.floor(rest / 60).cast("int"),
                                F.pmod(rest, F.lit(60)).cast("int"), F.lit(0))


def add_readings(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """For each ``prefix -> stripped text column``, add ``{prefix}0`` (preferred reading) and
    ``{prefix}1`` (alternative) as minute numbers.

    With ``/``: day-first ``dd/MM/yyyy HH:mm`` is preferred, month-first is the alternative
    unless it reads the same minute. Otherwise with ``-``: month-first 12-hour
    ``MM-dd-yyyy hh:mm AM`` is the only reading. Junk and impossible dates give none.
    All texts share three narrow projections, so each expression reads computed columns.
    """
    split_cols = {}
    for prefix, col in texts.items():
        text = F.col(col)
        split_cols[f"{prefix}kind"] = (F.when(text.contains("/"), F.when(text.rlike(_SLASH), 1).otherwise(0))
                                       .when(text.contains("-") & text.rlike(_DASH), 2).otherwise(0))
        split_cols[f"{prefix}parts"] = F.split(text, r"[-/:\s]+")
    parts = df.withColumns(split_cols)
    int_cols = {}
    for prefix in texts:
        p, k = F.col(f"{prefix}parts"), F.col(f"{prefix}kind")
        for i in range(5):
            int_cols[f"{prefix}p{i}"] = F.when(k > 0, F.get(p, i).cast("int"))
        int_cols[f"{prefix}pm"] = F.upper(F.get(p, 5)) == "PM"
    ints = parts.withColumns(int_cols)
    reading_cols = {}
    for prefix in texts:
        k = F.col(f"{prefix}kind")
        p0, p1, y, hh, mi = (F.col(f"{prefix}p{i}") for i in range(5))
        hour12 = F.when(hh.between(1, 12), F.pmod(hh, F.lit(12)) + F.when(F.col(f"{prefix}pm"), 12).otherwise(0))
        reading_cols[f"{prefix}0"] = F.when(k == 1, wall_clock(y, p1, p0, hh, mi)).when(
            k == 2, wall_clock(y, p0, p1, hour12, mi))
        reading_cols[f"{prefix}alt"] = F.when(k == 1, wall_clock(y, p0, p1, hh, mi))
    read = ints.withColumns(reading_cols)
    final = {f"{prefix}1": F.when(~F.col(f"{prefix}alt").eqNullSafe(F.col(f"{prefix}0")), F.col(f"{prefix}alt"))
             for prefix in texts}
    helper = [f"{prefix}{x}" for prefix in texts for x in ("kind", "parts", "pm", "alt", "p0", "p1", "p2", "p3", "p4")]
    return read.withColumns(final).drop(*helper)


def with_candidates(df: DataFrame, cols: dict[str, str]) -> DataFrame:
    """For each ``date text column -> name``, add ``name`` = its readings as
    ``array<struct<value: timestamp_ntz, pref: int>>``."""
    texts = {f"__rd_{name}_": f"__rd_{name}_t" for name in cols.values()}
    staged = df.withColumns({f"__rd_{name}_t": strip(col) for col, name in cols.items()})
    staged = add_readings(staged, texts)
    out = {}
    for name in cols.values():
        tmp = f"__rd_{name}_"
        first, second = minutes_to_timestamp(F.col(tmp + "0")), minutes_to_timestamp(F.col(tmp + "1"))
        out[name] = F.array_compact(F.array(
            F.when(first.isNotNull(), F.struct(first.alias("value"), F.lit(0).alias("pref"))),
            F.when(second.isNotNull(), F.struct(second.alias("value"), F.lit(1).alias("pref")))))
    drop = [f"__rd_{name}_{x}" for name in cols.values() for x in ("t", "0", "1")]
    return staged.withColumns(out).drop(*drop)


def resolve_timeline(df: DataFrame, departure: str, arrival: str, booking: str, duration: str,
                     delay: str, cancelled: Column, bounds: TimelineBounds = TimelineBounds(),
                     prefix: str = "") -> DataFrame:
    """Add ``{prefix}departure``, ``arrival``, ``booking`` (timestamp_ntz) and ``candidate_count``.

    Non-cancelled rows keep combinations with arrival >= departure, residual =
    minutes(arrival - departure) - (duration + delay) within the residual bounds and lead =
    days(departure - booking) within the lead bounds, and take the smallest
    (|residual|, preference sum, departure, booking, arrival preferences, departure, booking,
    arrival). Cancelled rows have no arrival; only the lead bound applies and the smallest
    (preference sum, departure, booking preferences, departure, booking) wins. With no
    surviving combination the times are NULL and the count is 0.
    """
    tmp = "__tl_"
    staged = df.select("*", strip(departure).alias(tmp + "tdep"), strip(arrival).alias(tmp + "tarr"),
                       strip(booking).alias(tmp + "tbook"))
    staged = add_readings(staged, {f"{tmp}{role}": tmp + "t" + role for role in ("dep", "arr", "book")})
    roles = [f"{tmp}{r}{i}" for r in ("dep", "arr", "book") for i in (0, 1)]
    staged = staged.select(
        *[F.col(c) for c in df.columns], *roles,
        parse_int(duration, "int").alias(tmp + "duration"),
        parse_int(delay, "int").alias(tmp + "delay"),
        F.coalesce(cancelled, F.lit(False)).alias(tmp + "cancelled"),
    )
    planned = F.col(tmp + "duration") + F.col(tmp + "delay")
    is_cancelled = F.col(tmp + "cancelled")

    def slot(role: str, i: int) -> Column:
        return F.col(f"{tmp}{role}{i}")

    combos = []
    for i, j, k in product((0, 1), (0, 1), (0, 1)):
        d, a, b = slot("dep", i), slot("arr", j), slot("book", k)
        lead_ok = ((d - b) / 1440.0).between(bounds.min_lead_days, bounds.max_lead_days)
        residual = (a - d - planned).cast("double")
        flown_ok = (~is_cancelled & (a >= d) & residual.between(bounds.min_residual, bounds.max_residual)
                    & lead_ok)
        score = F.struct(
            F.abs(residual).alias("abs_residual"), F.lit(i + j + k).alias("pref_sum"), F.lit(i).alias("dep_pref"),
            F.lit(k).alias("book_pref"), F.lit(j).alias("arr_pref"), d.alias("departure"), b.alias("booking"),
            a.alias("arrival"))
        combos.append((F.coalesce(flown_ok, F.lit(False)), score))
    for i, k in product((0, 1), (0, 1)):
        d, b = slot("dep", i), slot("book", k)
        lead_ok = ((d - b) / 1440.0).between(bounds.min_lead_days, bounds.max_lead_days)
        score = F.struct(
            F.lit(0.0).alias("abs_residual"), F.lit(i + k).alias("pref_sum"), F.lit(i).alias("dep_pref"),
            F.lit(k).alias("book_pref"), F.lit(0).alias("arr_pref"), d.alias("departure"), b.alias("booking"),
            F.lit(None).cast("bigint").alias("arrival"))
        combos.append((F.coalesce(is_cancelled & lead_ok, F.lit(False)), score))

    count = sum((keep.cast("int") for keep, _ in combos[1:]), combos[0][0].cast("int"))
    best = F.array_min(F.array(*[F.when(keep, score) for keep, score in combos]))
    resolved = staged.select("*", best.alias(tmp + "best"), count.alias(tmp + "count"))
    b = F.col(tmp + "best")
    return resolved.select(
        *[F.col(c) for c in df.columns],
        minutes_to_timestamp(b["departure"]).alias(prefix + "departure"),
        minutes_to_timestamp(b["arrival"]).alias(prefix + "arrival"),
        minutes_to_timestamp(b["booking"]).alias(prefix + "booking"),
        F.col(tmp + "count").cast("int").alias(prefix + "candidate_count"),
    )
