"""Row-level extracts that also serve as examples of the individual operators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, isnull, when

from bincard import codes
from bincard.codes import DELIVERY_KEY, PART_KEY
from bincard.functions import labels, numbers, quantities
from bincard.functions.dates import timestamp_ntz_literal
from bincard.operators import aggregates, cleaning, filters, joins, merge
from bincard.periods import Period
from bincard.plans import goods_ledger, part_ledger
from bincard.plans.parts import balances, current
from bincard.run import STANDARD_RUN, Run
from bincard.sources.tables import Tables, open_tables

# Predefined part key patterns: all parts, one product family, and one check-digit group.
KEY_PATTERNS = (
    {"part_no": "%", "cm": "%"},
    {"part_no": "HK%", "cm": "A"},
    {"part_no": "%7-_", "cm": "_"},
)


def in_period(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the raw opening balance rows of all books for the run month."""
    return filters.filter_ym_in_run_month(
        open_tables(spark, source)["part_openings"], run.day
    )


def month_to_date(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the raw month-to-date part movements."""
    return filters.month_to_date(
        open_tables(spark, source)["part_movements"], "move_ymd", run.day
    )


def in_month(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the raw pallet movements for the full run month."""
    return filters.filter_time_in_run_month(
        open_tables(spark, source)["assortments"], "moved_at", run.day
    )


def as_of(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the raw loading events up to and including the run date."""
    return filters.filter_as_of(
        open_tables(spark, source)["delivery_loads"], "loaded_at", run.day
    )


def in_scope(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the company's stock balance rows for sites excluded from finished-goods stock."""
    stock_balance = open_tables(spark, source)["stock_balance"]
    return filters.filter_by_codes(
        stock_balance, include={"company": [run.company]}, exclude={"site": run.sites}
    )


def export_invoices(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the raw delivery headers for export invoices."""
    return filters.filter_export_invoices(
        open_tables(spark, source)["delivery_headers"]
    )


def match_keys(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return ledger totals for the parts matching each entry in ``KEY_PATTERNS``.

    Patterns are evaluated after aggregation to avoid matching every individual movement.
    """
    totals = aggregates.aggregate(
        part_ledger.movements(open_tables(spark, source)),
        [*PART_KEY, "ledger"],
        row_count=count("*"),
        qty=quantities.total_or_null("qty"),
    )
    matches = [
        when(filters.keys_match(pattern), index)
        for index, pattern in enumerate(KEY_PATTERNS, start=1)
    ]
    return totals.select(explode(array(matches)).alias("pattern_no"), "*").where(
        "pattern_no IS NOT NULL"
    )


def nonzero_balances(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the part balances that are neither null nor zero."""
    return filters.filter_nonzero_balances(
        balances.part_balances(open_tables(spark, source), run.day)
    )


def attach_movements(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Join listed parts' opening balances to the second issue ledger's totals, which part balances exclude."""
    tables = open_tables(spark, source)
    parts = part_ledger.listed_parts(tables, Period.month_of(run.day)).select(
        *PART_KEY, "opening_qty"
    )
    totals = balances.ledger_totals(tables, run.day, ["extra_qty"], [codes.EXTRA])
    return joins.attach_movements(parts, totals, PART_KEY)


def attach_lookups(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Enrich each listed part with its opening reject balance, first rack location and description."""
    tables = open_tables(spark, source)
    parts = part_ledger.listed_parts(tables, Period.month_of(run.day)).select(*PART_KEY)
    master = cleaning.normalize_keys(
        tables["part_master"].select(*PART_KEY, "loc1", "description")
    )
    rejects = balances.reject_openings(tables, run.day)
    return joins.attach_lookups(parts, [(rejects, PART_KEY), (master, PART_KEY)])


def attach_delivery_header(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the order lines due in the run month, with their delivery header dates."""
    tables = open_tables(spark, source)
    items = goods_ledger.delivery_lines(tables, codes.ITEM).select(
        *DELIVERY_KEY, "model", "qty"
    )
    return joins.attach_delivery_header(
        items, tables["delivery_headers"], run.company, run.day
    )


def expand_lines(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Left join the company's deliveries to their picks, with nulls where nothing was picked."""
    tables = open_tables(spark, source)
    deliveries = goods_ledger.due_deliveries(tables, run.company)
    return joins.expand_lines(deliveries, goods_ledger.picks(tables), DELIVERY_KEY)


def sum_per_model(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return each active product with its all-time ordered quantity."""
    tables = open_tables(spark, source)
    items = goods_ledger.delivery_lines(tables, codes.ITEM)
    return joins.sum_per_model(goods_ledger.product_rows(tables), items, "qty")


def upsert(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Upsert the run date's inventory into the snapshot from the first day of the month."""
    tables = open_tables(spark, source)
    month_start = run.day.replace(day=1)
    target = current.current_stock(tables, month_start).withColumn(
        "updated_at", timestamp_ntz_literal(month_start)
    )
    updates = current.current_stock(tables, run.day)
    return merge.upsert(
        target,
        updates,
        PART_KEY,
        on_update={"updated_at": timestamp_ntz_literal(run.at)},
    )


def sum_by(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Sum the booked quantity per ledger and warehouse."""
    movements = part_ledger.movements(open_tables(spark, source))
    return aggregates.sum_by(movements, ["ledger", "warehouse"], ["qty"])


def sum_by_day(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Sum pallet movement quantities per day, company and direction."""
    movements = cleaning.normalize_keys(open_tables(spark, source)["assortments"])
    return aggregates.sum_by_day(
        movements, "moved_at", ["company", "direction"], ["qty"]
    )


def distinct_rows(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the distinct part and warehouse combinations in the ledgers."""
    return aggregates.distinct_rows(
        part_ledger.movements(open_tables(spark, source)), codes.LOCATION_KEY
    )


def ordered(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return all loading events sorted by load time."""
    return aggregates.sort_rows(
        open_tables(spark, source)["delivery_loads"], ["loaded_at"]
    )


def combine_ledgers(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Union both issue ledgers, dropping the second ledger's reject flag because it is not meaningful."""
    tables = open_tables(spark, source)
    main, extra = (
        part_ledger.movements(tables, ledgers=[ledger])
        for ledger in (codes.ISSUE, codes.EXTRA)
    )
    return aggregates.combine_ledgers(main, extra.drop("reject_flag"))


def roll_forward(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Compute each monthly stock row's closing balance from its opening, inbound and outbound quantities."""
    stock_balance = open_tables(spark, source)["stock_balance"]
    return stock_balance.withColumn(
        "computed_qty", quantities.roll_forward("opening_qty", "in_qty", "out_qty")
    )


def reject_balance(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Roll the month's opening reject balances forward to the run date."""
    tables = open_tables(spark, source)
    totals = balances.ledger_totals(tables, run.day, ["reject_in", "reject_out"])
    joined = joins.skew_join(
        balances.reject_openings(tables, run.day), totals, PART_KEY
    )
    reject_qty = quantities.reject_balance("reject_opening", "reject_in", "reject_out")
    return joined.select(*PART_KEY, "reject_opening", reject_qty.alias("reject_qty"))


def transfer_direction(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Label each transfer with its direction relative to the home site."""
    transfers = cleaning.normalize_keys(open_tables(spark, source)["transfers"])
    direction = labels.transfer_direction("from_site", run.home).alias("direction")
    return transfers.select("transfer_no", "from_site", "to_site", direction)


def factory_code(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Add the factory code to each product master row."""
    return open_tables(spark, source)["models"].withColumn(
        "factory", labels.factory_code("model_type")
    )


def normalize_keys(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return the part master with its key columns trimmed."""
    return cleaning.normalize_keys(open_tables(spark, source)["part_master"], PART_KEY)


def stamp_rows(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Add the run's audit columns to the product master for archiving."""
    audit_columns = {"company": run.company, "run_date": run.day, "copied_at": run.at}
    return cleaning.add_constant_columns(
        open_tables(spark, source)["models"], audit_columns
    )


def date_keys(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Parse each part master row's stop date and derive its date keys."""
    master = cleaning.normalize_keys(
        open_tables(spark, source)["part_master"].select(*PART_KEY, "stop_ymd")
    )
    return cleaning.add_date_keys(master, "stop_ymd", "stop_date")


def month_bounds(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Count opening balance rows per month and book, adding month bounds to reveal invalid months."""
    openings = cleaning.normalize_keys(open_tables(spark, source)["part_openings"])
    return cleaning.add_month_bounds(
        aggregates.aggregate(openings, ["ym", "book"], row_count=count("*")), "ym"
    )


def clean_numbers(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Cast text counts and opening quantities to numeric types, defaulting to 0 on failure."""
    openings = open_tables(spark, source)["part_openings"].select(
        "part_no", "count_text", "opening_qty"
    )
    conversions = {
        "count_int": ("count_text", numbers.text_to_int),
        "count_decimal": ("count_text", numbers.text_to_decimal),
        "count_double": ("count_text", numbers.text_to_double),
        "opening_int": ("opening_qty", numbers.decimal_to_int),
        "opening_double": ("opening_qty", numbers.decimal_to_double),
    }
    return cleaning.clean_numbers(openings, conversions)


def pad_codes(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return pallet movements with the pallet number padded to the eight-digit label format."""
    movements = open_tables(spark, source)["assortments"].select(
        "moved_at", "model", "pallet_no"
    )
    return cleaning.pad_codes(
        movements.withColumn("pallet_code", col("pallet_no")), {"pallet_code": 8}
    )


def split_rejects(
    spark: SparkSession, source: str | Tables, run: Run = STANDARD_RUN
) -> DataFrame:
    """Return pallet movements that are invalid for finished-goods stock, each with its first failed rule."""
    rules = {
        f"no_{name}": isnull(name) for name in ("moved_at", "model", "pallet_no", "qty")
    }
    rules["bad_direction"] = ~filters.has_code(
        "direction", [codes.INBOUND, codes.OUTBOUND]
    ).eqNullSafe(True)
    _, rejected = cleaning.split_rejects(
        open_tables(spark, source)["assortments"], rules
    )
    return rejected
