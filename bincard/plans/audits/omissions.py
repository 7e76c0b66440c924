"""Audits of stock missing from the published tables, with causes and suggested repairs."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from bincard.codes import ACTIVE, PART_KEY, STOCK_LEDGERS
from bincard.functions.quantities import total
from bincard.operators.aggregates import aggregate, distinct_rows
from bincard.operators.cleaning import first_reason, normalize_keys
from bincard.operators.joins import skew_join
from bincard.periods import Period
from bincard.plans import goods_ledger, part_ledger
from bincard.plans.goods.stock import stock_entries
from bincard.sources.tables import TableMap


def orphan_key_repairs(tables: TableMap, run_date: date) -> DataFrame:
    """Suggest a repair for each key that has month-to-date receipts or issues but no opening balance.

    ``repair`` is ``add_opening`` if the key exists in the part master and only the opening row is
    missing. It is ``rekey``, to ``listed_part_no`` and ``listed_cm``, if exactly one listed key
    matches case-insensitively, with a missing cm on the orphan key matching any cm. It is
    ``choose_key`` if several keys match and ``add_part`` if none do.
    """
    month = Period.month_to_date(run_date)
    listed_keys = distinct_rows(
        part_ledger.listed_parts(tables, month).where(part_ledger.HAS_KEY), PART_KEY
    )
    movements = part_ledger.movements(tables, month, STOCK_LEDGERS).where(
        "part_no <> ''"
    )
    totals = aggregate(
        movements,
        PART_KEY,
        row_count=count("*"),
        missed_qty=total(part_ledger.STOCK_CHANGE),
    )
    master = distinct_rows(normalize_keys(tables["part_master"]), PART_KEY).withColumn(
        "known", lit(True)
    )
    orphans = totals.join(listed_keys, list(PART_KEY), "left_anti").join(
        master, list(PART_KEY), "left"
    )

    # Explode each listed key into its match keys so that matching is an equi-join, not a cross join.
    match_key = expr("array(upper(part_no), upper(cm))")
    key_without_cm = expr("array(upper(part_no), NULL)")
    candidates = aggregate(
        listed_keys.withColumn("spelling", explode(array(match_key, key_without_cm))),
        ["spelling"],
        candidates=count("*"),
        meant=F.min(struct(*PART_KEY)),
    )
    repair = first_reason(
        {
            "add_opening": col("known"),
            "rekey": col("candidates") == 1,
            "choose_key": col("candidates") > 1,
            "add_part": lit(True),
        }
    )
    return skew_join(
        orphans.withColumn("spelling", match_key), candidates, ["spelling"]
    ).select(
        *PART_KEY,
        "row_count",
        "missed_qty",
        repair.alias("repair"),
        *(
            when(repair == "rekey", col(f"meant.{name}")).alias(f"listed_{name}")
            for name in PART_KEY
        ),
    )


def unlisted_goods(
    tables: TableMap, run_date: date, company: str, sites: Collection[str]
) -> DataFrame:
    """Return models that have non-zero stock on the run date but are missing from the goods snapshot.

    ``reason`` is ``not_in_master``, ``not_active``, or ``not_a_product`` if none of the model's
    active master rows has a product type.
    """
    entries = stock_entries(
        tables, Period(run_date, run_date), company, sites, grouped=False
    )
    stock = aggregate(entries, ["model"], inventory=total("change")).where(
        "inventory <> 0"
    )
    is_active = bool_or(col("status").eqNullSafe(ACTIVE))
    master = aggregate(normalize_keys(tables["models"]), ["model"], active=is_active)
    unlisted = stock.join(goods_ledger.products(tables), "model", "left_anti").join(
        master, "model", "left"
    )
    reason = first_reason(
        {
            "not_in_master": isnull("active"),
            "not_active": ~col("active"),
            "not_a_product": lit(True),
        }
    )
    return unlisted.select("model", "inventory", reason.alias("reason"))
