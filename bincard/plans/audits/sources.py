"""Pre-run data quality checks for the source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit

from bincard.codes import DELIVERY_KEY, PART_KEY, TOTAL
from bincard.functions.quantities import null_to_zero
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.cleaning import add_date_keys, add_month_bounds
from bincard.operators.filters import filter_by_codes
from bincard.plans.part_ledger import movements
from bincard.sources.tables import TableMap

# Expected unique keys, which no source enforces. The part_openings key applies only to TOTAL rows.
EXPECTED_KEYS = {
    "part_openings": ("ym", *PART_KEY),
    "part_master": PART_KEY,
    "part_units": ("part_no", "start_ymd"),
    "supplier_shares": ("part_no", "division", "vendor_code", "start_ymd"),
    "models": ("model",),
    "stock_balance": ("company", "ym", "site", "model"),
    "delivery_headers": ("company", *DELIVERY_KEY),
    "transfers": ("transfer_no",),
}


def check_sources(tables: TableMap) -> DataFrame:
    """Count each table's null keys, which joins drop, and duplicate keys, which cause join fan-out."""
    keys = union_all(
        *(_select_keys(tables, table_name) for table_name in EXPECTED_KEYS)
    )
    key_counts = aggregate(keys, ["source_table", "key"], copies=count("*"))
    # Add a zero-count row per table so that empty tables still appear in the result.
    table_names = explode(lit(list(EXPECTED_KEYS))).alias("source_table")
    zero_counts = keys.sparkSession.range(1, numPartitions=1).select(
        table_names, lit(0).alias("copies")
    )
    return aggregate(
        union_all(key_counts, zero_counts),
        ["source_table"],
        row_count=F.sum("copies"),
        null_key_rows=expr("sum(copies) FILTER (WHERE key IS NULL)"),
        distinct_keys=count("key"),
        repeated_keys=expr("count(key) FILTER (WHERE copies > 1)"),
        most_rows=null_to_zero(expr("max(copies) FILTER (WHERE key IS NOT NULL)")),
    )


def _select_keys(tables: TableMap, table_name: str) -> DataFrame:
    df = filter_by_codes(
        tables[table_name], {"book": [TOTAL]} if table_name == "part_openings" else {}
    )
    has_key = " AND ".join(
        f"{column} IS NOT NULL" for column in EXPECTED_KEYS[table_name]
    )
    key_values = ", ".join(f"trim({column})" for column in EXPECTED_KEYS[table_name])
    return df.selectExpr(
        f"'{table_name}' AS source_table",
        f"if({has_key}, array({key_values}), NULL) AS key",
    )


def ledger_calendar(tables: TableMap) -> DataFrame:
    """Return each ledger date string with its date keys and month bounds, which are null for invalid dates."""
    dates = aggregate(movements(tables), ["move_ymd"], row_count=count("*"))
    return add_month_bounds(add_date_keys(dates, "move_ymd"), "ym")
