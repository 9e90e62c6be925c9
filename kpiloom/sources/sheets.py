"""Spreadsheet exports: header-named cells and typed rows.

Each sheet's first row is its header. Data rows are joined to their sheet's
header row (one small row per sheet) and cells are taken by position; short rows
lack trailing fields and cells beyond the header are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.values import money, whole_number

# Typed fields and the header text that names them (trimmed, case-insensitive).
SHEET_FIELDS = {"date": "date", "region": "region", "channel": "channel", "revenue": "revenue",
                "orders": "orders", "ad_spend": "ad spend"}


def split_header(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(header row per sheet, data rows), each (sheet_id, row_number) once."""
    rows = rows.dropDuplicates(["sheet_id", "row_number"])
    header = rows.where(F.col("row_number") == 1).select("sheet_id", F.col("cells").alias("header"))
    data = rows.where(F.col("row_number") > 1)
    return header, data


def header_cells(rows: DataFrame) -> DataFrame:
    """One row per data row and header position: the header text and the cell."""
    header, data = split_header(rows)
    joined = data.join(header, "sheet_id")
    return joined.select(
        "sheet_id", "row_number", "cells", F.posexplode("header").alias("_p", "field")
    ).select(
        "sheet_id", "row_number", (F.col("_p") + 1).cast("int").alias("position"), "field",
        F.try_element_at("cells", (F.col("_p") + 1)).alias("value"),
    )


def typed_rows(rows: DataFrame) -> DataFrame:
    """Typed sheet rows; ``width_flag`` marks rows shorter or longer than the header."""
    header, data = split_header(rows)
    names = F.transform("header", lambda h: F.lower(F.trim(h)))
    joined = data.join(header, "sheet_id").withColumn("_names", names)

    def cell(name):
        pos = F.array_position("_names", F.lit(name))
        return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))

    day = F.trim(cell("date"))
    date = F.coalesce(
        F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(day, "yyyy-MM-dd")),
        F.when(day.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(day, "dd/MM/yyyy")),
    )
    width = F.size("cells") - F.size("header")
    return joined.select(
        "sheet_id", "row_number", date.alias("date"),
        F.trim(cell("region")).alias("region"), F.trim(cell("channel")).alias("channel"),
        money(cell("revenue")).alias("revenue"), whole_number(cell("orders")).alias("orders"),
        money(cell(SHEET_FIELDS["ad_spend"])).alias("ad_spend"),
        F.when(width < 0, "short").when(width > 0, "long").alias("width_flag"),
    )
