"""The front page: every panel built from the landed data and published in one run."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import run_path
from ..sources.sinks import write_documents
from . import feeds, prices, quotes

# Per panel: its report, the column that names a row, and the order of the rows.
PANELS = {
    "overview": (quotes.market_overview_board, "symbol", ["pos", "symbol"]),
    "commodities": (quotes.commodity_fx_board, "symbol", ["pos", "symbol"]),
    "active": (feeds.most_active_board, "ticker", ["rank"]),
    "penny": (prices.penny_screen, "ticker", ["rank"]),
    "social": (feeds.social_mentions, "ticker", ["rank"]),
    "news": (lambda spark, root: feeds.news_feed(spark, root).where("query = 'SPY'"), "title",
             ["rank"]),
}
VALUES = {"price": "double", "change_pct": "double", "sentiment": "string", "error": "string"}
ROW = "panel string, pos int, label string, " + ", ".join(f"{c} {t}" for c, t in VALUES.items())


def panel_rows(report: DataFrame, panel: str, label: str, order: list[str]) -> DataFrame:
    """A report's rows in the form all panels share; values that it lacks are null."""
    return report.select(
        F.lit(panel).alias("panel"), F.row_number().over(Window.orderBy(*order)).alias("pos"),
        F.col(label).alias("label"),
        *((F.col(c) if c in report.columns else F.lit(None)).cast(t).alias(c)
          for c, t in VALUES.items()))


def publish_dashboard(spark: SparkSession, root: str, out: str | None = None,
                      panels=None) -> DataFrame:
    """All panels as one table, and one JSON document per panel below ``out``.

    A document holds the panel's rows, none for an empty panel, and the error of a panel that
    failed; the others are published all the same.
    """
    out, stored = out or run_path(spark, "dashboard"), run_path(spark, "dashboard_rows")
    page = spark.createDataFrame([], ROW)
    for panel, (report, label, order) in (panels or PANELS).items():
        error = None
        try:
            panel_rows(report(spark, root), panel, label, order).write.parquet(f"{stored}/{panel}")
            rows = spark.read.schema(ROW).parquet(f"{stored}/{panel}")
        except (PySparkException, Py4JJavaError) as failure:
            error, rows = str(failure), spark.createDataFrame([], ROW)
        items = F.array_sort(F.collect_list(F.struct("pos", "label", *VALUES)))
        write_documents(rows.agg(F.lit(panel).alias("panel"), items.alias("rows"),
                                 F.lit(error).cast("string").alias("error")), f"{out}/{panel}")
        page = page.unionByName(rows)
    return page
