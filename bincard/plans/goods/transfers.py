"""Transfers of finished goods between sites."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    inline,
    isnotnull,
    posexplode_outer,
    trim,
    when,
)

from bincard.functions.dates import month_of, format_ym, format_ymd
from bincard.functions.labels import transfer_direction
from bincard.functions.quantities import to_amount, total
from bincard.operators.aggregates import aggregate, sort_rows
from bincard.operators.cleaning import normalize_keys
from bincard.operators.filters import filter_time_in_run_month
from bincard.operators.graph import shortest_hops
from bincard.plans.goods_ledger import completed_transfers
from bincard.sources.tables import TableMap


def site_transfers(tables: TableMap, run_date: date, home_site: str) -> DataFrame:
    """Return the run month's completed transfer lines from or to the home site, ordered by receipt time.

    A transfer without lines yields one row whose line-level columns, including ``transfer_no``, are null.
    """
    received = filter_time_in_run_month(
        completed_transfers(tables), "received_at", run_date
    )
    home_transfers = received.where(
        (col("from_site") == home_site) | (col("to_site") == home_site)
    )
    line = posexplode_outer("transfer_lines").alias("place", "line")
    lines = sort_rows(home_transfers, ["received_at"]).select("*", line)
    return lines.select(
        format_ymd("received_at").alias("received_ymd"),
        when(isnotnull("place"), col("transfer_no")).alias("transfer_no"),
        trim("line.model").alias("model"),
        trim("line.pallet_type").alias("pallet_type"),
        "line.qty",
        "from_site",
        "to_site",
        transfer_direction("from_site", home_site).alias("direction"),
    )


def site_net_flows(tables: TableMap) -> DataFrame:
    """Compute inbound, outbound and net transfer quantities per month, site and model."""
    site_movements = (
        completed_transfers(tables)
        .where("received_at IS NOT NULL AND from_site <> to_site")
        .select(
            month_of("received_at").alias("ym"),
            "from_site",
            "to_site",
            inline("transfer_lines"),
        )
        .where("model IS NOT NULL AND qty IS NOT NULL")
        .selectExpr("*", "stack(2, to_site, true, from_site, false) AS (site, gains)")
    )
    flows = aggregate(
        normalize_keys(site_movements, ["model"]),
        ["ym", "site", "model"],
        in_qty=total("qty", "gains"),
        out_qty=total("qty", "NOT gains"),
    )
    return flows.withColumns(
        {"ym": format_ym("ym"), "net_qty": to_amount(expr("in_qty - out_qty"))}
    )


def site_supply_tiers(tables: TableMap, home_site: str) -> DataFrame:
    """Return each site's minimum number of transfer hops from the home site, and its supplying site."""
    intersite_transfers = completed_transfers(tables).where("from_site <> to_site")
    edges = intersite_transfers.selectExpr("from_site AS source", "to_site AS target")
    return shortest_hops(edges, home_site).selectExpr(
        "node AS site", "hops AS tier", "parent AS supplied_by"
    )
