"""Reports on finished goods."""

from pyspark.sql import DataFrame, SparkSession

from bincard.plans.goods import deliveries, pallets, sales, stock, transfers
from bincard.run import STANDARD_RUN, Run
from bincard.sources.tables import Tables, open_tables


def active_models(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the active product models with their factory, ordered by model."""
    return stock.active_models(open_tables(spark, source))


def monthly_model_stock(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the month's booked opening, inbound, outbound and closing quantities per model."""
    return stock.monthly_model_stock(
        open_tables(spark, source), run.day, run.company, run.sites
    )


def assortment_movements(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the month's inbound and outbound pallet movements."""
    return stock.assortment_movements(open_tables(spark, source), run.day, run.company)


def goods_inventory(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return on-hand inventory per active model, or null where it cannot be computed."""
    return stock.goods_inventory(
        open_tables(spark, source), run.day, run.company, run.sites
    )


def factory_inventory_rollup(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Roll up finished-goods inventory by model type and factory, with a grand total."""
    return stock.factory_inventory_rollup(
        open_tables(spark, source), run.day, run.company, run.sites
    )


def first_load_dates(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each delivery's first load date within the run month."""
    return sales.first_load_dates(open_tables(spark, source)["delivery_loads"], run.day)


def shipped_sales(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the month's shipped quantity per delivery and model."""
    return sales.shipped_sales(open_tables(spark, source), run.day)


def export_sales(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the month's confirmed export picks per invoice, update date and model."""
    return sales.export_sales(open_tables(spark, source), run.day, run.company)


def domestic_sales(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the month's confirmed ordered, allocated and picked units per day, model and pallet type."""
    return sales.domestic_sales(open_tables(spark, source), run.day, run.company)


def top_models_per_factory(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the top ten models by shipped quantity per factory and month."""
    return sales.top_models_per_factory(open_tables(spark, source))


def delivery_service_levels(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return weekly on-time, in-full and fill rate metrics."""
    return deliveries.delivery_service_levels(open_tables(spark, source), run.company)


def goods_shortage_warnings(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return models whose open demand exceeds inventory."""
    return deliveries.goods_shortage_warnings(
        open_tables(spark, source), run.day, run.company, run.sites
    )


def available_to_promise(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each model's available-to-promise quantity, net of all open deliveries."""
    return deliveries.available_to_promise(
        open_tables(spark, source), run.day, run.company, run.sites
    )


def allocate_stock_to_orders(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Allocate opening stock to the month's deliveries, ordered by due time."""
    return deliveries.allocate_stock_to_orders(
        open_tables(spark, source), run.day, run.company, run.sites
    )


def pallet_dwell_times(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the dwell time for each outbound pallet event."""
    return pallets.pallet_dwell_times(open_tables(spark, source), run.company)


def site_transfers(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the month's transfer lines from or to the home site, in order of receipt."""
    return transfers.site_transfers(open_tables(spark, source), run.day, run.home)


def site_net_flows(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return inbound and outbound transfer quantities per site, month and model."""
    return transfers.site_net_flows(open_tables(spark, source))


def site_supply_tiers(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each site's supplier and its distance from the home site in transfer hops."""
    return transfers.site_supply_tiers(open_tables(spark, source), run.home)
