"""A parameterized Spark SQL query for part balances over caller-supplied periods."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bincard.operators.aggregates import union_all
from bincard.periods import Period, ym, ymd
from bincard.sources.statements import bound_query
from bincard.sources.tables import TableMap

# The predicates on raw columns are implied by those on trimmed columns, but enable predicate pushdown.
PERIOD_BALANCES = """
    WITH moved AS (
        SELECT trim(part_no) AS part_no, trim(cm) AS cm,
               sum(CASE trim(ledger) WHEN 'RECEIPT' THEN qty WHEN 'ISSUE' THEN -qty END) AS change
        FROM {part_movements}
        WHERE (move_ymd < '0' OR move_ymd BETWEEN :start_ymd AND :run_ymd || '0')
          AND trim(move_ymd) BETWEEN :start_ymd AND :run_ymd AND trim(part_no) <> ''
        GROUP BY ALL
    ),
    listed AS (
        SELECT trim(part_no) AS part_no, trim(cm) AS cm, opening_qty
        FROM {part_openings}
        WHERE (ym < '0' OR ym BETWEEN :ym AND :ym || '0')
          AND trim(ym) = :ym AND trim(book) = 'TOTAL' AND cm IS NOT NULL
    )
    SELECT part_no, cm, CAST(opening_qty + coalesce(change, 0) AS decimal(28, 4)) AS balance
    FROM listed LEFT JOIN moved USING (part_no, cm)
"""


def period_parameters(period: Period) -> dict[str, str]:
    return {
        "ym": ym(period.first),
        "start_ymd": ymd(period.first),
        "run_ymd": ymd(period.last),
    }


def period_balances(
    tables: TableMap, parameter_sets: Sequence[Mapping[str, str]]
) -> DataFrame:
    """Return each listed part's balance for every set of ``ym``, ``start_ymd`` and ``run_ymd``.

    ``set_no`` is the 1-based index of the parameter set.
    """
    results = [
        bound_query(PERIOD_BALANCES, parameters, tables).select(
            lit(set_no).alias("set_no"), "*"
        )
        for set_no, parameters in enumerate(parameter_sets, start=1)
    ]
    return union_all(*results)
