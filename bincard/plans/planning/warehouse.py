"""Warehouse planning: part co-location, stock rebalancing and cycle counts."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from bincard.codes import INSPECTION_WAREHOUSE, ISSUE, LOCATION_KEY, PART_KEY
from bincard.functions.quantities import ratio, total
from bincard.operators.aggregates import aggregate, distinct_rows, union_all
from bincard.operators.filters import filter_nonzero_balances
from bincard.operators.graph import connected_components
from bincard.operators.joins import skew_join
from bincard.operators.matching import match_in_order
from bincard.operators.overlap import overlap_links
from bincard.operators.sampling import stratified_sample
from bincard.periods import Period, ym
from bincard.plans import part_ledger as ledger
from bincard.plans.parts.balances import warehouse_openings
from bincard.scratch import materialize
from bincard.sources.tables import TableMap


def co_issue_families(
    tables: TableMap, min_slips: int = 3, min_share: Fraction = Fraction(1, 4)
) -> DataFrame:
    """Group parts that are frequently issued on the same slips into families.

    Two parts are linked if they share at least ``min_slips`` slips and ``min_share`` of each part's slips.
    A family is a connected component of the resulting graph, identified by its lowest part number.
    """
    issues_df = ledger.movements(tables, ledgers=[ISSUE])
    issues_df = issues_df.where("qty > 0 AND slip_no IS NOT NULL AND part_no <> ''")
    basket_items_df = issues_df.selectExpr(
        "slip_no AS basket", "part_no AS item"
    ).distinct()
    parts_df, edges_df = overlap_links(basket_items_df, min_slips, min_share)
    members_df = materialize(
        connected_components(edges_df).withColumnRenamed("node", "item")
    )
    families_df = aggregate(
        members_df, ["component"], family=F.min("item"), family_size=count("*")
    )
    return parts_df.join(
        skew_join(members_df, families_df, ["component"]), "item", "left"
    ).selectExpr(
        "item AS part_no",
        "coalesce(family, item) AS family",
        "coalesce(family_size, 1) AS family_size",
        "baskets AS slips",
    )


def warehouse_rebalancing(tables: TableMap, run_date: date) -> DataFrame:
    """Propose transfers that cover a part's negative warehouse balances from its other warehouses.

    The largest shortfall is filled first, from the largest balance, to limit the number of transfers.
    ``from_warehouse`` is null for any quantity that cannot be covered. Stock under inspection is excluded.
    """
    movements_df = ledger.dated_movements(tables, Period.month_to_date(run_date))
    entries_df = union_all(movements_df, warehouse_openings(tables, run_date))
    balances_df = aggregate(
        entries_df.where(~col("warehouse").isin("", INSPECTION_WAREHOUSE)),
        LOCATION_KEY,
        balance=F.max("opening_qty") + total(ledger.WAREHOUSE_CHANGE),
    )
    matches_df = match_in_order(
        filter_nonzero_balances(balances_df).withColumn("qty", F.abs("balance")),
        PART_KEY,
        is_demand=col("balance") < 0,
        turn=expr("struct(-qty AS smallness, warehouse)"),
    )
    route_columns = [
        "supply.warehouse AS from_warehouse",
        "demand.warehouse AS to_warehouse",
    ]
    return matches_df.selectExpr(*PART_KEY, *route_columns, "qty")


def cycle_count_sample(
    tables: TableMap,
    run_date: date,
    sampling_interval: int = 20,
    seed: int | None = None,
) -> DataFrame:
    """Return a reproducible random sample of parts to count, stratified by warehouse.

    The default seed changes monthly. ``weight`` is the number of the warehouse's locations that each
    sampled location represents.
    """
    openings_df = warehouse_openings(tables, run_date).where("warehouse IS NOT NULL")
    seed = int(ym(run_date)) if seed is None else seed
    sample_df = stratified_sample(
        distinct_rows(openings_df, ["warehouse", *PART_KEY]),
        ["warehouse"],
        sampling_interval,
        seed,
    )
    weight = ratio("stratum_rows", "stratum_draws").alias("weight")
    return sample_df.select(
        "warehouse", *PART_KEY, col("stratum_rows").alias("locations"), weight
    )
