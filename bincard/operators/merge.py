"""Key-based upsert of new values into existing rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, when

_STORED, _NEW = "_stored", "_new"


def upsert(
    current: DataFrame,
    updates: DataFrame,
    keys: Sequence[str],
    on_update: Mapping[str, Column] | None = None,
    on_insert: Mapping[str, Column] | None = None,
    changed_only: bool = False,
) -> DataFrame:
    """Upsert ``updates`` into ``current``. Keys must be unique in both, and no rows are deleted.

    Matched rows take their values from ``updates`` and ``on_update``; other columns are unchanged.
    Inserted rows take their values from ``updates`` and ``on_insert``; other columns are null.
    With ``changed_only``, existing rows that have no update are omitted.
    """
    on_update, on_insert = on_update or {}, on_insert or {}
    target = current.select(*keys, struct("*").alias(_STORED))
    source = updates.select(*keys, struct("*").alias(_NEW))

    def merge_column(name: str) -> Column:
        value = col(f"{_NEW if name in updates.columns else _STORED}.{name}")
        return (
            when(isnull(_NEW), col(f"{_STORED}.{name}"))
            .when(isnull(_STORED), on_insert.get(name, value))
            .otherwise(on_update.get(name, value))
            .alias(name)
        )

    joined = target.join(source, list(keys), "right" if changed_only else "full")
    return joined.select(
        *(name if name in keys else merge_column(name) for name in current.columns)
    )
