"""Typed staging of the raw retail CSV text.

Every text field is stripped and blank becomes NULL. A non-blank value that does not cast
stops the job with an error naming the column, whatever the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import blank_to_null
from quarry.plans.retail.catalog import CSV_TYPES

PERIOD_PATTERN = r"^[0-9]{4}-(0[1-9]|1[0-2])$"


def strict(col: str, type_name: str, table: str) -> Column:
    text = blank_to_null(col)
    if type_name == "string":
        return text.alias(col)
    value = text.try_cast(type_name)
    message = F.concat(F.lit(f"{table}.{col}: cannot cast to {type_name}: "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(type_name)).otherwise(value).alias(col)


def cast_staging(df: DataFrame, table: str, types: dict[str, str] | None = None) -> DataFrame:
    types = types or CSV_TYPES[table]
    return df.select(*[strict(c, t, table) for c, t in types.items()])


def staged_stock(raw: DataFrame) -> DataFrame:
    return cast_staging(raw, "stock_snapshots")


def staged_returns(raw: DataFrame) -> DataFrame:
    return cast_staging(raw, "product_returns")


def staged_promotions(raw: DataFrame) -> DataFrame:
    return cast_staging(raw, "promotions")


def parse_period(col: str) -> Column:
    """``YYYY-MM`` as the first day of that month; blank or malformed text is NULL."""
    text = blank_to_null(col)
    return F.when(text.rlike(PERIOD_PATTERN), F.to_date(F.concat(text, F.lit("-01"))))


def staged_targets(raw: DataFrame) -> DataFrame:
    types = dict(CSV_TYPES["sales_targets"])
    types.pop("periodo")
    return raw.select(parse_period("periodo").alias("periodo"),
                      *[strict(c, t, "sales_targets") for c, t in types.items()])
