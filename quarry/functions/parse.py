"""Strict and lenient parsers written as column expressions.

Strict parsers return NULL for text that does not parse; callers turn "non-blank input with
NULL output" into a named rule failure instead of aborting a whole load on the first bad row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import ColumnOrName, _col, blank_to_null, strip

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_int(c: ColumnOrName, type_name: str = "bigint") -> Column:
    """Integer text (optional sign, digits only) after stripping; anything else is NULL."""
    text = strip(c)
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(type_name))


def parse_money(c: ColumnOrName, scale: int = 2, type_name: str = "decimal(12,2)") -> Column:
    """Decimal text with a comma or a point, rounded half-even to ``scale`` places; junk is NULL."""
    text = F.regexp_replace(strip(c), ",", ".")
    exact = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("decimal(38,18)"))
    return F.bround(exact, scale).try_cast(type_name)


def parse_amount_lenient(c: ColumnOrName, symbol: str = "Q") -> Column:
    """Drop the currency symbol and spaces, read a comma as the decimal point; junk is NULL.

    ``1,234.50`` has both separators and is therefore junk.
    """
    text = F.regexp_replace(F.regexp_replace(_col(c), symbol, ""), r"\s", "")
    text = F.regexp_replace(text, ",", ".")
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value), value)


def uuid_hex(c: ColumnOrName) -> Column:
    """Lower-case text without braces, ``urn:``/``uuid:`` prefixes and hyphens; a valid UUID
    leaves exactly 32 hexadecimal digits."""
    text = F.lower(strip(c))
    text = F.replace(F.replace(text, F.lit("urn:"), F.lit("")), F.lit("uuid:"), F.lit(""))
    return F.replace(F.btrim(text, F.lit("{}")), F.lit("-"), F.lit(""))


def uuid_from_hex(hex_col: ColumnOrName) -> Column:
    """Hyphenated 8-4-4-4-12 form of 32 hexadecimal digits, else NULL. Pass a column that is
    already computed: the text is referenced several times."""
    h = _col(hex_col)
    return F.when(
        h.rlike("^[0-9a-f]{32}$"),
        F.concat(F.substring(h, 1, 8), F.lit("-"), F.substring(h, 9, 4), F.lit("-"), F.substring(h, 13, 4),
                 F.lit("-"), F.substring(h, 17, 4), F.lit("-"), F.substring(h, 21, 12)),
    )


def normalize_uuid(c: ColumnOrName) -> Column:
    """Lower-case hyphenated UUID from text with optional braces, ``urn:uuid:`` prefix or no
    hyphens; NULL when it is not 32 hexadecimal digits."""
    return uuid_from_hex(uuid_hex(c))


def parse_date_multi(c: ColumnOrName) -> Column:
    """First reading of ``yyyy-MM-dd``, then ``dd/MM/yyyy``; NULL when neither is a real date."""
    text = blank_to_null(c)
    iso = F.regexp_extract(text, r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$", 0)
    dmy = F.regexp_extract(text, r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$", 0)
    from_iso = F.when(iso != "", F.try_make_timestamp_ntz(
        F.regexp_extract(text, r"^([0-9]{4})-", 1).cast("int"),
        F.regexp_extract(text, r"^[0-9]{4}-([0-9]{1,2})-", 1).cast("int"),
        F.regexp_extract(text, r"-([0-9]{1,2})$", 1).cast("int"),
        F.lit(0), F.lit(0), F.lit(0)))
    from_dmy = F.when(dmy != "", F.try_make_timestamp_ntz(
        F.regexp_extract(text, r"/([0-9]{4})$", 1).cast("int"),
        F.regexp_extract(text, r"^[0-9]{1,2}/([0-9]{1,2})/", 1).cast("int"),
        F.regexp_extract(text, r"^([0-9]{1,2})/", 1).cast("int"),
        F.lit(0), F.lit(0), F.lit(0)))
    return F.to_date(F.coalesce(from_iso, from_dmy))


def strict_cast(c: ColumnOrName, type_name: str) -> Column:
    """Stripped text, blank as NULL, cast with ANSI semantics: a bad value fails the job."""
    return blank_to_null(c).cast(type_name)
