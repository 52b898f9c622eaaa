"""Cleaning of the loyalty customer export and its before-and-after reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.parse import DECIMAL_TEXT, parse_date_multi
from quarry.functions.text import label_raw_values, map_values_default, map_values_or_title, normalize_text, strip, \
    title_case
from quarry.operators.cleaning import dedupe_keep_first, impute_group_median, impute_mode
from quarry.session import cut_lineage

TEXT_COLUMNS = ["nombre", "genero", "ciudad", "categoria"]
BUSINESS_COLUMNS = ["id_cliente", "nombre", "genero", "fecha_registro", "gasto_q", "ciudad", "categoria"]

MISSING_NAME = "No Especificado"
MISSING = "No especificado"
TOTAL = "Total"

# Gender spellings (case-folded) -> label.
GENDERS = {"m": "Masculino", "masculino": "Masculino", "f": "Femenino", "femenino": "Femenino"}
# Known city spellings (case-folded) -> official name with accents.
CITIES = {
    "antigua": "Antigua",
    "villa nueva": "Villa Nueva",
    "quetzaltenango": "Quetzaltenango",
    "amatitlan": "Amatitlán",
    "amatitlán": "Amatitlán",
    "guatemala": "Guatemala",
    "escuintla": "Escuintla",
}
# Known category spellings (case-folded) -> label.
CATEGORIES = {"retail": "Retail", "services": "Services", "education": "Education"}


def parse_spend(c: str) -> Column:
    """Spend text without ``Q`` and spaces, comma as the decimal point; junk is NULL."""
    text = F.regexp_replace(F.regexp_replace(F.regexp_replace(strip(c), "Q", ""), " ", ""), ",", ".")
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))


def clean_members(raw: DataFrame) -> DataFrame:
    """Normalise text, drop repeats, standardise values, parse dates and spend, impute gaps.

    Dropping rows equal to an earlier one and then keeping the first row per id keep the
    same rows as keeping the earliest row per id, which is one partial aggregation.
    """
    normalised = raw.select("source_row", "id_cliente", *[normalize_text(c).alias(c) for c in TEXT_COLUMNS],
                            "fecha_registro", "gasto_q")
    first = dedupe_keep_first(normalised, "id_cliente", "source_row")
    standard = first.select(
        "id_cliente",
        F.coalesce(title_case("nombre"), F.lit(MISSING_NAME)).alias("nombre"),
        map_values_default(F.col("genero"), GENDERS, MISSING).alias("genero"),
        parse_date_multi("fecha_registro").alias("fecha_registro"),
        parse_spend("gasto_q").alias("gasto_q"),
        map_values_or_title(F.col("ciudad"), CITIES, MISSING).alias("ciudad"),
        map_values_or_title(F.col("categoria"), CATEGORIES, MISSING).alias("categoria"),
    )
    dated = impute_mode(cut_lineage(standard), "fecha_registro")
    spent = impute_group_median(dated, "gasto_q", "categoria")
    # numpy-style rounding: half-even on the binary value of spend x 100
    return spent.withColumn("gasto_q", F.rint(F.col("gasto_q") * 100) / 100).select(*BUSINESS_COLUMNS)


def cleaning_report(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows, surplus duplicate rows, surplus ids, NULL cells and distinct categories and
    genders (NULL counted as a value) per side, plus rows removed.

    Each side is grouped once on all business columns; every indicator follows from the
    distinct rows and their counts, so a side is read and shuffled once (map-side combined).
    """
    cols = BUSINESS_COLUMNS

    def side(df: DataFrame, name: str) -> DataFrame:
        distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
        null_cells = sum((F.col(c).isNull().cast("bigint") for c in cols[1:]), F.col(cols[0]).isNull().cast("bigint"))
        agg = distinct.agg(F.sum("__n").alias("rows"), F.count(F.lit(1)).alias("distinct_rows"),
                           F.count_distinct("id_cliente").alias("ids"),
                           F.sum(null_cells * F.col("__n")).alias("null_cells"),
                           F.count_distinct(F.struct("categoria")).alias("distinct_categories"),
                           F.count_distinct(F.struct("genero")).alias("distinct_genders"))
        return agg.select(F.lit(name).alias("side"), F.coalesce("rows", F.lit(0)).alias("rows"),
                          (F.coalesce("rows", F.lit(0)) - F.col("distinct_rows")).alias("duplicate_rows"),
                          (F.coalesce("rows", F.lit(0)) - F.col("ids")).alias("duplicate_ids"),
                          F.coalesce("null_cells", F.lit(0)).alias("null_cells"),
                          "distinct_categories", "distinct_genders")

    stats = side(before.select(*cols), "before").unionByName(side(after.select(*cols), "after"))
    stacked = stats.selectExpr(
        "side", "stack(6, 'rows', rows, 'duplicate_rows', duplicate_rows, 'duplicate_ids', duplicate_ids, "
        "'null_cells', null_cells, 'distinct_categories', distinct_categories, "
        "'distinct_genders', distinct_genders) as (indicator, value)").select(
        "indicator", "side", F.col("value").cast("bigint").alias("value"))
    removed = stats.agg(F.sum(F.when(F.col("side") == "before", F.col("rows")).otherwise(-F.col("rows")))
                        .cast("bigint").alias("value")).select(
        F.lit("rows_removed").alias("indicator"), F.lit("change").alias("side"), "value")
    return stacked.unionByName(removed)


def crosstab(df: DataFrame, row: str, col: str, value: str, side: str) -> DataFrame:
    """Counts of non-NULL ``value`` by two labels, zero-filled over all label pairs, with
    ``Total`` rows per row label, per column label and overall.

    One ``cube`` computes cells and margins in a single aggregation; pivoting on the column
    labels (a short, bounded list) fills missing pairs with 0 without a cross join.
    """
    cubed = df.cube(row, col).agg(F.count(value).alias("customers"), F.grouping(row).alias("__gr"),
                                  F.grouping(col).alias("__gc"))
    counts = cubed.select(F.when(F.col("__gr") == 1, F.lit(TOTAL)).otherwise(F.col(row)).alias(row),
                          F.when(F.col("__gc") == 1, F.lit(TOTAL)).otherwise(F.col(col)).alias(col), "customers")
    col_labels = df.agg(F.sort_array(F.collect_set(col))).scalar()
    grid = (counts.select(row).distinct()
            .select(row, F.explode(F.concat(col_labels, F.array(F.lit(TOTAL)))).alias(col)))
    cells = grid.join(counts, [row, col], "left")
    return cells.select(F.lit(side).alias("side"), row, col,
                        F.coalesce(F.col("customers"), F.lit(0)).cast("bigint").alias("customers"))


def labelled_raw(raw: DataFrame) -> DataFrame:
    return raw.select("id_cliente", label_raw_values("ciudad").alias("ciudad"),
                      label_raw_values("categoria").alias("categoria"))


def loyalty_crosstab(raw: DataFrame, clean: DataFrame) -> DataFrame:
    return crosstab(labelled_raw(raw), "ciudad", "categoria", "id_cliente", "before").unionByName(
        crosstab(clean, "ciudad", "categoria", "id_cliente", "after"))


def city_mean_spend(clean: DataFrame) -> DataFrame:
    return clean.groupBy("ciudad").agg(F.avg("gasto_q").alias("mean_spend"),
                                       F.count(F.lit(1)).alias("customers")).orderBy(F.desc("mean_spend"))


def value_counts(clean: DataFrame, cols: list[str]) -> DataFrame:
    out = None
    for c in cols:
        part = clean.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("members")).select(
            F.lit(c).alias("column_name"), "value", "members")
        out = part if out is None else out.unionByName(part)
    return out
