"""Root cause analysis that finds the most plausible explanation for each stock discrepancy.

A discrepancy is a recorded opening balance minus the previous month's computed closing balance
(``carry_over``), or a physical count minus the recorded opening balance (``count``). An explanation
combines all of the previous month's suspect postings for a set of causes with at most one posting
from another cause. Errors in the opening balances are ranked by the same criteria. Exact explanations
rank above partial ones, and those with fewer causes rank higher. Arbitrary subsets of postings are
deliberately not searched: with a few dozen quantities, some subset would match by chance.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    expr,
    map_from_arrays,
    when,
)

from bincard.codes import LOCATION_KEY, PART_KEY
from bincard.functions.dates import parse_ym, real_date, format_ym
from bincard.functions.quantities import to_amount, null_to_zero, total
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.cleaning import add_constant_columns
from bincard.operators.filters import filter_ym_in_period
from bincard.operators.joins import skew_join
from bincard.periods import Period
from bincard.plans.audits.books import counted_openings, opening_continuity
from bincard.plans.audits.doubts import (
    CARRY_OVER,
    CAUSES,
    COUNT,
    find_suspect_postings,
    slip_lines,
)
from bincard.plans.part_ledger import opening_entries
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

CASE = ("kind", *LOCATION_KEY, "month")

# Non-posting causes: a missing opening balance, duplicate opening balances with different quantities,
# a discrepancy exactly offset in an adjacent month, and a count with the wrong sign.
UNOPENED = "unopened"
REPEATED = "repeated"
UNDONE = "undone"
WRONG_SIGN = "sign"
# Ordered roughly from most to least common; used to break ties between explanations.
ALL_CAUSES = (UNOPENED, *CAUSES, REPEATED, UNDONE, WRONG_SIGN)


def explain_stock_discrepancies(
    tables: TableMap, months: Period | None = None
) -> DataFrame:
    """Return discrepancies with their ``causes``, per-cause quantities and residual, optionally limited to ``months``.

    The ``verdict`` is ``explained``, ``partly`` or ``unexplained``. If a single posting accounts for the
    remainder, ``closing_slip_no`` identifies its slip. A missing opening balance is treated as 0 and
    reported as the cause. The ledger is scanned once and materialized as deduplicated slip lines.
    """
    lines = materialize(slip_lines(tables, months and months.whole_months()))
    movements = lines.withColumn("qty", to_amount(expr("qty * copies")))
    cases = materialize(
        _find_differences(
            {"part_movements": movements, "part_openings": tables["part_openings"]},
            months,
        )
    )
    candidate_errors = union_all(
        _posting_errors(cases, find_suspect_postings(lines)),
        _book_errors(cases, opening_entries(tables)),
    )
    cause_effects = materialize(
        aggregate(
            candidate_errors,
            [*CASE, "cause", "effect"],
            lines=F.sum("lines"),
            slip_no=F.min("slip_no"),
            qty=total("effect * greatest(lines, 1)"),
        )
    )

    # In a partial explanation, each additional cause must halve the residual to offset its penalty.
    cost = "abs(residual) * pow(2, size(causes)) AS cost, size(causes) AS length"
    rarity = f"aggregate(causes.cause, 0L, (sum, name) -> sum + array_position(array{ALL_CAUSES}, name))"
    lowest_cost = expr(
        f"min(struct({cost}, {rarity} AS rarity, closing_slip_no, causes, residual))"
    )
    best = aggregate(
        _build_explanations(cases, cause_effects),
        [*CASE, "difference"],
        best=lowest_cost,
    )

    verdict = when(col("residual") == 0, "explained").when(col("length") > 0, "partly")
    qty_by_cause = map_from_arrays("causes.cause", "causes.qty")
    return best.select("*", "best.*").select(
        "kind",
        format_ym("month").alias("ym"),
        *PART_KEY,
        when(col("kind") == COUNT, col("warehouse")).alias("warehouse"),
        "difference",
        verdict.otherwise("unexplained").alias("verdict"),
        array_join("causes.cause", " + ").alias("causes"),
        expr("aggregate(causes.lines, 0L, (so_far, lines) -> so_far + lines)").alias(
            "slip_lines"
        ),
        "closing_slip_no",
        *(null_to_zero(qty_by_cause[name]).alias(f"{name}_qty") for name in ALL_CAUSES),
        to_amount("residual").alias("residual_qty"),
    )


def _find_differences(tables: TableMap, months: Period | None) -> DataFrame:
    """Return the discrepancy cases. Carry-overs use an empty warehouse because null join keys never match."""
    difference = to_amount(
        null_to_zero("next_opening_qty") - null_to_zero("closing_qty")
    )
    carry_overs = opening_continuity(tables, months).withColumns(
        {"month": parse_ym("ym"), "difference": difference}
    )
    counts = counted_openings(tables).where("variance IS NOT NULL")
    closest_counts = aggregate(
        filter_ym_in_period(counts, months.months_after()) if months else counts,
        [*LOCATION_KEY, add_months(real_date(expr("ym || '01'")), -1).alias("month")],
        # If a location has multiple counts, keep the one closest to the recorded balance.
        nearest=expr(
            "min(struct(abs(variance) AS size, variance AS difference, opening_qty))"
        ),
    )
    cases = union_all(
        add_constant_columns(carry_overs, {"kind": CARRY_OVER, "warehouse": ""}),
        add_constant_columns(
            closest_counts.select("*", "nearest.*").where("difference <> 0"),
            {"kind": COUNT},
        ),
    )
    return cases.select(*CASE, "difference", "opening_qty", "finding")


def _posting_errors(cases: DataFrame, suspect_postings: DataFrame) -> DataFrame:
    """Join suspect postings to cases by kind, part and month. A null cm or warehouse acts as a wildcard."""
    suspect_postings = suspect_postings.withColumnsRenamed(
        {"cm": "line_cm", "warehouse": "line_warehouse"}
    )
    return (
        skew_join(suspect_postings, cases, ["kind", "part_no", "month"], "inner")
        .where("coalesce(line_cm, cm) = cm")
        .where(
            f"kind = '{CARRY_OVER}' OR coalesce(line_warehouse, warehouse) = warehouse"
        )
    )


def _book_errors(cases: DataFrame, openings: DataFrame) -> DataFrame:
    """Compute the ``effect`` of non-posting causes on each case."""
    join_keys = [*PART_KEY, "month"]
    carry_overs = cases.where(col("kind") == CARRY_OVER)
    surplus = to_amount(F.max("opening_qty") - F.min("opening_qty"))
    # An overstated opening balance increases the previous month's difference and decreases its own month's.
    monthly_effects = "stack(2, add_months(move_date, -1), surplus, move_date, -surplus) AS (month, effect)"
    duplicates = aggregate(openings, [*PART_KEY, "move_date"], surplus=surplus).where(
        "surplus > 0"
    )
    adjacent_months = (
        "explode(array(add_months(month, -1), add_months(month, 1))) AS month"
    )
    offsetting = carry_overs.selectExpr(
        *PART_KEY, adjacent_months, "-difference AS difference"
    )

    full_effect = {"effect": col("difference")}
    errors_by_cause = {
        UNOPENED: carry_overs.where("finding <> 'differs'").withColumns(full_effect),
        REPEATED: carry_overs.join(
            duplicates.selectExpr(*PART_KEY, monthly_effects), join_keys
        ),
        UNDONE: carry_overs.join(
            offsetting, [*join_keys, "difference"], "left_semi"
        ).withColumns(full_effect),
        WRONG_SIGN: cases.where("difference = -2 * opening_qty").withColumns(
            full_effect
        ),
    }
    return union_all(
        *(
            add_constant_columns(rows, {"cause": cause, "lines": 0})
            for cause, rows in errors_by_cause.items()
        )
    )


def _build_explanations(cases: DataFrame, cause_effects: DataFrame) -> DataFrame:
    """Enumerate all subsets of each case's few causes, adding a single line if it matches the ``residual``."""
    cause_totals = aggregate(
        cause_effects, [*CASE, "cause"], qty=total("qty"), lines=F.sum("lines")
    )
    case_causes = aggregate(
        cause_totals,
        CASE,
        present=expr("sort_array(collect_list(struct(cause, qty, lines)))"),
    )
    cause_subsets = (
        cases.join(case_causes, list(CASE), "left")
        .withColumn("present", expr("coalesce(present, array())"))
        .withColumn(
            "bits", expr("explode(sequence(0, shiftleft(1, size(present)) - 1))")
        )
        .withColumn(
            "causes",
            expr("filter(present, (cause, place) -> bit_get(bits, place) = 1)"),
        )
        .withColumn(
            "effect",
            F.aggregate(
                "causes.qty",
                "difference",
                lambda residual, qty: to_amount(residual - qty),
            ),
        )
    )
    explains_residual = "NOT array_contains(causes.cause, cause)"
    single_line = "struct(cause, effect AS qty, least(lines, 1) AS lines)"
    return skew_join(cause_subsets, cause_effects, [*CASE, "effect"]).selectExpr(
        *CASE,
        "difference",
        f"if({explains_residual}, array_append(causes, {single_line}), causes) AS causes",
        f"if({explains_residual}, 0, effect) AS residual",
        f"if({explains_residual}, slip_no, NULL) AS closing_slip_no",
    )
