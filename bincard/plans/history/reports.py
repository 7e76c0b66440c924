"""Stock history reports, most of which cover the quarter of the run date."""

from pyspark.sql import DataFrame, SparkSession

from bincard.plans.history import card, fifo, levels
from bincard.run import STANDARD_RUN, Run
from bincard.sources.tables import Tables, open_tables


def part_stock_card(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each part's postings in order, with a running balance."""
    return card.part_stock_card(open_tables(spark, source))


def stock_level_history(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return daily stock levels as validity intervals."""
    return levels.stock_level_history(open_tables(spark, source), run.quarter)


def negative_stock_spells(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Find each part's runs of consecutive days with negative book stock."""
    return levels.negative_stock_spells(open_tables(spark, source), run.quarter)


def inventory_turnover(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Compute the ratio of monthly issues to average stock for each part."""
    return levels.inventory_turnover(open_tables(spark, source), run.quarter)


def fifo_stock_aging(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Split each part's stock as of the run date into age bands."""
    return fifo.fifo_stock_aging(open_tables(spark, source), run.day)


def fifo_issue_matching(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Match daily issues to daily receipts in FIFO order."""
    return fifo.fifo_issue_matching(open_tables(spark, source), run.quarter)


def goods_stock_aging(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Split each model's stock as of the run date into age bands."""
    return fifo.goods_stock_aging(
        open_tables(spark, source), run.day, run.company, run.sites
    )
