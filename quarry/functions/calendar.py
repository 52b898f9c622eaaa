"""Calendar attributes as expressions over a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import ColumnOrName, _col

# Spanish month names, January to December, lower case.
MONTH_NAMES_ES = ["enero", "febrero", "marzo", "abril", "mayo", "junio", "julio", "agosto",
                  "septiembre", "octubre", "noviembre", "diciembre"]
# Spanish weekday names, Monday to Sunday, lower case and without accents.
WEEKDAY_NAMES_ES = ["lunes", "martes", "miercoles", "jueves", "viernes", "sabado", "domingo"]


def date_key(d: ColumnOrName) -> Column:
    """``yyyyMMdd`` as an integer."""
    col = _col(d)
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def iso_weekday(d: ColumnOrName) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return (F.weekday(_col(d)) + 1).cast("int")


def month_name_es(d: ColumnOrName) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_ES]), F.month(_col(d)))


def month_name_es_of(month: ColumnOrName) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES_ES]), _col(month))


def weekday_name_es(d: ColumnOrName) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES_ES]), iso_weekday(d))


def is_weekend(d: ColumnOrName) -> Column:
    return iso_weekday(d) >= 6


def utc_date(ts: ColumnOrName) -> Column:
    """UTC calendar date of an instant, whatever the session time zone is."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def utc_hour(ts: ColumnOrName) -> Column:
    return F.pmod(F.floor(F.unix_seconds(_col(ts)) / F.lit(3600)), F.lit(24)).cast("int")


def utc_month(ts: ColumnOrName) -> Column:
    return F.month(utc_date(ts)).cast("int")

