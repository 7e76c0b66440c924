"""Estimate reports. The part-level models are trained on the last eleven complete weeks."""

from pyspark.sql import DataFrame, SparkSession

from bincard.periods import Period, last_sunday
from bincard.plans.estimates import demand, risks, segments, sketches
from bincard.run import STANDARD_RUN, Run
from bincard.sources.tables import Tables, open_tables

HISTORY_WEEKS = 11


def _history_period(run: Run) -> Period:
    return Period.ending(last_sunday(run.day), HISTORY_WEEKS * 7)


def approx_active_parts(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Estimate the number of distinct parts with movements, per warehouse and week and overall."""
    return sketches.approx_active_parts(open_tables(spark, source))


def approx_posting_delays(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Estimate posting delays per ledger and warehouse."""
    return sketches.approx_posting_delays(open_tables(spark, source))


def approx_busiest_parts(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Estimate the most active parts (heavy hitters) in each ledger."""
    return sketches.approx_busiest_parts(open_tables(spark, source))


def part_demand_forecast(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Forecast each part's usage for the next two weeks."""
    return demand.part_demand_forecast(open_tables(spark, source), _history_period(run))


def usage_level_shifts(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Report parts with a level shift in weekly usage, and the week it occurred."""
    return demand.usage_level_shifts(open_tables(spark, source), _history_period(run))


def model_shipment_trends(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Fit a linear trend to each model's weekly shipments over the quarter."""
    return demand.model_shipment_trends(open_tables(spark, source), run.quarter)


def stockout_risk(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Estimate the probability that each in-stock part's balance goes negative within two weeks."""
    return risks.stockout_risk(open_tables(spark, source), _history_period(run))


def late_loading_risk(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Estimate the probability that each of the month's deliveries misses its due date."""
    return risks.late_loading_risk(open_tables(spark, source), run.day, run.company)


def part_usage_segments(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Group parts into six segments by volume, regularity and recency of usage in the quarter."""
    return segments.part_usage_segments(open_tables(spark, source), run.quarter)
