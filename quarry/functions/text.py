"""Text normalisation expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Characters Python's str.strip() removes: ASCII white space, the file/group/record/unit
# separators, next line, no-break space and the Unicode space separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
              "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def strip(c: ColumnOrName) -> Column:
    """Remove leading and trailing white space of any kind (Spark's ``trim`` keeps tabs)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def is_blank(c: ColumnOrName) -> Column:
    """True for NULL, empty or white-space-only text."""
    return F.coalesce(strip(c) == F.lit(""), F.lit(True))


def blank_to_null(c: ColumnOrName) -> Column:
    """Stripped text, or NULL when nothing is left."""
    return F.nullif(strip(c), F.lit(""))


def normalize_text(c: ColumnOrName) -> Column:
    """Strip, collapse white-space runs to one space, and turn blank into NULL."""
    return F.nullif(strip(F.regexp_replace(_col(c), r"(?U)\s+", " ")), F.lit(""))


def normalize_code(c: ColumnOrName, default: str | None = None) -> Column:
    """Stripped upper-case code; blank becomes NULL, or ``default`` when one is given."""
    code = F.nullif(F.upper(strip(c)), F.lit(""))
    return F.coalesce(code, F.lit(default)) if default is not None else code


def title_case(c: ColumnOrName) -> Column:
    """Title case in which a new word starts after any non-letter (``o'neil`` -> ``O'Neil``).

    The text is split after every non-letter, each piece gets an upper-case first letter and
    a lower-case rest, and the pieces are joined back.
    """
    pieces = F.split(_col(c), r"(?<=\P{L})")
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def lookup(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Value of ``mapping`` for the key, or NULL. The map is a literal inside the plan."""
    if not mapping:
        return F.lit(None).cast("string")
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    return F.try_element_at(F.create_map(*pairs), _col(c))


def map_values_default(c: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    """Case-folded lookup; unknown and NULL values both become ``default``."""
    return F.coalesce(lookup(F.lower(_col(c)), mapping), F.lit(default))


def map_values_strict(c: ColumnOrName, mapping: Mapping[str, str]) -> Column:
    """Case-folded lookup of a stripped value; NULL stays NULL and an unknown value fails
    the query with the offending text."""
    key = F.lower(strip(c))
    known = lookup(key, mapping)
    return F.when(_col(c).isNull(), F.lit(None).cast("string")).when(known.isNotNull(), known).otherwise(
        F.raise_error(F.concat(F.lit("unknown value: "), _col(c))).cast("string"))


def map_values_or_title(c: ColumnOrName, mapping: Mapping[str, str], default: str) -> Column:
    """Known spellings map (case-folded); unknown values are title-cased; NULL is ``default``."""
    col = _col(c)
    return F.coalesce(lookup(F.lower(col), mapping), title_case(col), F.lit(default))


def label_raw_values(c: ColumnOrName) -> Column:
    """Show raw text so defects are visible: NULL, white space only, and padded values."""
    col = _col(c)
    return (
        F.when(col.isNull(), F.lit("<VACÍO>"))
        .when(strip(col) == "", F.lit("<ESPACIO EN BLANCO>"))
        .when(strip(col) != col, F.concat(strip(col), F.lit(" [con espacios]")))
        .otherwise(col)
    )
