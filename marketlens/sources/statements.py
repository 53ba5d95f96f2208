"""Financial statements: provider lines, one array of periods each, to long rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def unpivot_statements(statements: DataFrame, empty_cells: bool = False) -> DataFrame:
    """One row per (symbol, statement, line_item, period_end) of the latest fetch.

    period_rank counts every period from 1 (the latest), omitted cells
    included; null and NaN amounts are omitted. With ``empty_cells`` they stay, as nulls, and a
    line without periods gives one empty row, so that every line shows up.
    """
    winner = F.max_by(F.struct("period_ends", "amounts"), "fetched_at")
    latest = (statements.groupBy("symbol", "statement", "line_item").agg(winner.alias("w"))
              .select("symbol", "statement", "line_item", "w.period_ends", "w.amounts"))
    cells = latest.select(
        "symbol", "statement", "line_item",
        F.least(F.size("period_ends"), F.size("amounts")).alias("n"),
        F.posexplode_outer(F.arrays_zip("period_ends", "amounts")).alias("i", "cell"))
    rows = (cells.select("symbol", "statement", "line_item", "i", "n",
                         F.col("cell.period_ends").alias("period_end"),
                         (F.col("i") + 1).cast("int").alias("period_rank"),
                         F.when((F.col("i") < F.col("n")) & ~F.isnan("cell.amounts"),
                                F.col("cell.amounts")).alias("amount"))
            .drop("i", "n"))
    return rows if empty_cells else rows.where("period_end is not null and amount is not null")


def first_label_amount(long: DataFrame, statement: str, labels) -> DataFrame:
    """symbol, amount: the latest-period amount of the first label a symbol has.

    A symbol "has" a label when the long table holds any cell of it. The
    amount is null when that label's latest cell is missing; later labels are
    not consulted then.
    """
    order = {label: i for i, label in enumerate(labels)}
    rank = F.lit(None).cast("int")
    for label, i in order.items():
        rank = F.when(F.col("line_item") == label, F.lit(i)).otherwise(rank)
    df = long.where((F.col("statement") == statement) & F.col("line_item").isin(list(labels)))
    per_label = (df.select("symbol", rank.alias("label_rank"),
                           F.when(F.col("period_rank") == 1, F.col("amount")).alias("amount"))
                 .groupBy("symbol", "label_rank").agg(F.max("amount").alias("amount")))
    return per_label.groupBy("symbol").agg(
        F.min_by("amount", "label_rank").alias("amount"))
