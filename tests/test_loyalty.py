"""Loyalty cleaning of a few customers, and the counts of its reports."""

import datetime as dt
import os

import pandas as pd

from quarry.plans.loyalty import cleaning

COLUMNS = "source_row long, id_cliente long, nombre string, genero string, fecha_registro string, gasto_q string, ciudad string, categoria string"
# Made-up customers, not in file order.
RAW = [
    (6, 4, "josé", None, "2024-03-01", None, "  ", "other  things"),
    (5, 4, " josé", None, "2024-03-01", None, "  ", "other things"),
    (4, 3, "ANA-LUISA", "x", "31/02/2024", "100.01", "san marcos", "Retail"),
    (3, 2, None, "masculino", "05/01/2024", "1,234.50", "VILLA NUEVA", "RETAIL"),
    (2, 1, "changed", "M", "2024-03-01", "9", "guatemala", "services"),
    (1, 1, "  maría   o'neil ", "F", "2024-01-05", "Q 373,33", "amatitlan", " retail"),
]
JANUARY = dt.date(2024, 1, 5)
CLEAN = [
    (1, "María O'Neil", "Femenino", JANUARY, 373.33, "Amatitlán", "Retail"),
    (2, "No Especificado", "Masculino", JANUARY, 236.67, "Villa Nueva", "Retail"),  # the median of the category
    (3, "Ana-Luisa", "No especificado", JANUARY, 100.01, "San Marcos", "Retail"),  # the most frequent date
    (4, "José", "No especificado", dt.date(2024, 3, 1), 236.67, "No especificado", "Other Things"),  # the median of all
]


def test_cleaned_customers(spark):
    got = cleaning.clean_members(spark.createDataFrame(RAW, COLUMNS))
    assert sorted(map(tuple, got.collect())) == CLEAN


def test_report_counts(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "loyalty_members.parquet")
    raw = spark.read.parquet(path)
    clean = cleaning.clean_members(raw)
    report = {(r["indicator"], r["side"]): r["value"] for r in cleaning.cleaning_report(raw, clean).collect()}
    pdf = pd.read_parquet(path).drop(columns=["source_row"])
    assert report[("rows", "before")] == len(pdf)
    assert report[("duplicate_rows", "before")] == len(pdf) - len(pdf.drop_duplicates())
    assert report[("duplicate_ids", "before")] == len(pdf) - pdf["id_cliente"].nunique()
    assert report[("null_cells", "before")] == int(pdf.isna().sum().sum())
    assert report[("distinct_categories", "before")] == pdf["categoria"].nunique(dropna=False)
    assert report[("null_cells", "after")] == 0
    assert report[("rows_removed", "change")] == len(pdf) - report[("rows", "after")]


def test_crosstab_totals(spark, data_root):
    path = os.path.join(data_root, "sf0.01", "loyalty_members.parquet")
    raw = spark.read.parquet(path)
    tab = cleaning.loyalty_crosstab(raw, cleaning.clean_members(raw)).toPandas()
    for side, n in (("before", raw.count()), ("after", None)):
        part = tab[tab.side == side]
        grand = part[(part.ciudad == "Total") & (part.categoria == "Total")].customers.iloc[0]
        if n is not None:
            assert grand == n
        cells = part[(part.ciudad != "Total") & (part.categoria != "Total")]
        assert cells.customers.sum() == grand
        assert len(cells) == cells.ciudad.nunique() * cells.categoria.nunique()
