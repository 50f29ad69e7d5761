"""Dashboard tiles and breakdowns for many saved filter selections at once.

A selection keeps rows whose class, sex and port are each in a list.  Rather
than pairing every row with every selection, the rows are first folded into
cells of (class, sex, port) with their row and outcome counts -- a table
bounded by the product of the three label domains, not by the data.  Each
selection's lists are exploded and matched to the cells with null-safe
equi-joins, so a listed null matches rows whose value is null and an empty
list matches nothing.  Tiles and breakdowns are then sums over matched cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.common import attach_row

DIMENSIONS = ("pclass", "sex", "embark_town")


def selection_cells(rows: DataFrame, y: str, dims=DIMENSIONS) -> DataFrame:
    """Row count and outcome sum per combination of the filter dimensions."""
    return rows.groupBy(*dims).agg(F.count(F.lit(1)).alias("n"),
                                   F.sum(F.col(y).cast("double")).alias("s"))


def matched_cells(cells: DataFrame, selections: DataFrame, id_col: str,
                  lists: dict[str, str]) -> DataFrame:
    """Cells kept by each selection: ``(id_col, dims..., n, s)``.

    ``lists`` maps a dimension to the selection column holding its values.
    """
    out = cells
    first = True
    for dim, list_col in lists.items():
        values = selections.select(F.col(id_col).alias("_sid"),
                                   F.explode(F.array_distinct(F.col(list_col))).alias("_v"))
        if first:
            cond = out[dim].eqNullSafe(values["_v"])
            out = out.join(values, on=cond, how="inner").withColumnRenamed("_sid", id_col).drop("_v")
            first = False
        else:
            cond = (out[id_col] == values["_sid"]) & out[dim].eqNullSafe(values["_v"])
            out = out.join(values, on=cond, how="inner").drop("_sid", "_v")
    return out


def selection_kpis(rows: DataFrame, selections: DataFrame, y: str, id_col: str,
                   lists: dict[str, str], worst_dim: str = "pclass") -> DataFrame:
    """Per selection: filtered rate (0 when empty), worst group, rows shown, total."""
    cells = selection_cells(rows, y, tuple(lists))
    matched = matched_cells(cells, selections, id_col, lists)
    tiles = matched.groupBy(id_col).agg(F.sum("n").alias("shown"), F.sum("s").alias("_s"))
    by_group = (matched.where(F.col(worst_dim).isNotNull())
                .groupBy(id_col, worst_dim)
                .agg((F.sum("s") / F.sum("n")).alias("_rate")))
    worst = by_group.groupBy(id_col).agg(
        F.min_by(F.struct(F.col(worst_dim).alias("g"), F.col("_rate").alias("r")),
                 F.struct(F.col("_rate"), F.col(worst_dim))).alias("_w"))
    total = rows.agg(F.count(F.lit(1)).alias("total"))
    base = selections.select(id_col)
    out = (base.join(tiles, id_col, "left").join(worst, id_col, "left"))
    return (attach_row(out, total)
            .select(id_col,
                    F.coalesce(F.col("_s") / F.col("shown"), F.lit(0.0)).alias("rate"),
                    F.col("_w.g").alias(f"worst_{'class' if worst_dim == 'pclass' else worst_dim}"),
                    F.col("_w.r").alias("worst_rate"),
                    F.coalesce(F.col("shown"), F.lit(0)).cast("bigint").alias("shown"),
                    F.col("total").cast("bigint").alias("total")))


def selection_breakdowns(rows: DataFrame, selections: DataFrame, y: str, id_col: str,
                         lists: dict[str, str]) -> DataFrame:
    """Per selection and dimension value: filtered rows, rate, unfiltered overall rate."""
    cells = selection_cells(rows, y, tuple(lists))
    matched = matched_cells(cells, selections, id_col, lists)
    parts = []
    for dim in lists:
        parts.append(matched.where(F.col(dim).isNotNull())
                     .groupBy(id_col, dim)
                     .agg(F.sum("n").alias("n"), F.sum("s").alias("_s"))
                     .select(id_col, F.lit(dim).alias("dimension"),
                             F.col(dim).cast("string").alias("segment"),
                             F.col("n").cast("bigint").alias("n"),
                             (F.col("_s") / F.col("n")).alias("rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    overall = rows.agg(F.avg(F.col(y).cast("double")).alias("overall_rate"))
    return attach_row(out, overall)
