"""Windows over daily series: moving averages, pooled rolling rates, rolling-origin
forecasts and their errors.

The inputs are already aggregated to one row per day, so a series holds as many rows as
there are days; the windows are ordered by day, optionally partitioned by ``by`` columns
when several series are computed together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(day: str, by: Sequence[str]) -> Window:
    return Window.partitionBy(*by).orderBy(day) if by else Window.orderBy(day)


def moving_average(daily: DataFrame, cols: dict[str, str], day: str = "day", n: int = 7,
                   by: Sequence[str] = ()) -> DataFrame:
    """Unweighted mean over this row and the ``n - 1`` preceding rows (partial at the start)."""
    w = _window(day, by).rowsBetween(-(n - 1), 0)
    return daily.select(*by, day, *[F.avg(src).over(w).alias(dst) for dst, src in cols.items()])


def pooled_rate(flags: str, trips: str, w: Window) -> Column:
    """Ratio of sums over the window: flagged rows / all rows."""
    return F.sum(flags).over(w) / F.nullif(F.sum(trips).over(w), F.lit(0)).cast("double")


def rolling_rates(daily: DataFrame, methods: Sequence[str], day: str = "day", trips: str = "trips", n: int = 7,
                  by: Sequence[str] = (), digits: int = 4) -> DataFrame:
    """Daily rate and the ``n``-row pooled rate for each ``{method}_flags`` count column."""
    w = _window(day, by).rowsBetween(-(n - 1), 0)
    out = [F.round(F.col(f"{m}_flags") / F.nullif(F.col(trips), F.lit(0)).cast("double"), digits).alias(f"rate_{m}")
           for m in methods]
    out += [F.round(pooled_rate(f"{m}_flags", trips, w), digits).alias(f"roll_{m}") for m in methods]
    return daily.select(*by, day, trips, *out)


def rolling_origin_forecast(daily: DataFrame, methods: dict[str, str], actual: str, day: str = "day",
                            trips: str = "trips", n: int = 7, by: Sequence[str] = ()) -> DataFrame:
    """Forecast day ``t`` by the pooled rate of days ``t - n`` to ``t - 1``.

    ``methods`` maps a forecast name to its flag-count column. The frame is a calendar range
    on the day number, so the target day never enters its own forecast, and a day is kept only
    when all ``n`` previous calendar days are present.
    """
    num = F.unix_date(F.col(day))
    w = (Window.partitionBy(*by) if by else Window).orderBy(num).rangeBetween(-n, -1)
    prior = daily.select(
        *by, day, F.col(actual).alias("__act"), F.col(trips).alias("__trips"),
        F.count(F.lit(1)).over(w).alias("__days"),
        *[pooled_rate(col, trips, w).alias(name) for name, col in methods.items()],
    )
    return prior.where(F.col("__days") == n).select(
        *by, day, (F.col("__act") / F.col("__trips").cast("double")).alias("actual_rate"), *methods.keys())


def forecast_errors(forecast: DataFrame, methods: dict[str, str], actual: str = "actual_rate", day: str = "day",
                    scale: float = 100.0, digits: int = 4) -> DataFrame:
    """Per method: days, first and last day, MAE, RMSE and bias (forecast - actual), scaled."""
    pairs = ", ".join(f"'{name}', `{col}`" for name, col in methods.items())
    long = forecast.selectExpr(day, actual, f"stack({len(methods)}, {pairs}) as (method, fc)")
    err = F.col("fc") - F.col(actual)
    return long.groupBy("method").agg(
        F.count(F.lit(1)).alias("days"), F.min(day).alias("first_day"), F.max(day).alias("last_day"),
        F.round(F.avg(F.abs(err)) * scale, digits).alias("mae"),
        F.round(F.sqrt(F.avg(err * err)) * scale, digits).alias("rmse"),
        F.round(F.avg(err) * scale, digits).alias("bias"))


def forecast_window_check(forecast: DataFrame, series: DataFrame, rates: Sequence[str], day: str = "day",
                          n: int = 7) -> DataFrame:
    """Kept days lacking any of their ``n`` prior days in ``series``, and rates NULL or
    outside [0, 1]. The prior days are checked by an equi-join on exploded day offsets."""
    needed = forecast.select(F.col(day).alias("__t"), F.explode(F.sequence(F.lit(1), F.lit(n))).alias("__k")).select(
        "__t", F.date_sub("__t", F.col("__k")).alias("__d"))
    present = series.select(F.col(day).alias("__d")).distinct()
    missing = needed.join(present, "__d", "left_anti").select("__t").distinct()
    bad_rate = F.lit(False)
    for r in rates:
        bad_rate = bad_rate | F.col(r).isNull() | (F.col(r) < 0) | (F.col(r) > 1)
    return forecast.agg(F.count(F.lit(1)).alias("rows"), F.count_if(bad_rate).alias("bad_rates")).select(
        "rows", missing.select(F.count(F.lit(1))).scalar().alias("bad_windows"), "bad_rates")
