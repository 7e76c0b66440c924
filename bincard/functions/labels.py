"""Labels derived from codes."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, ifnull, length, lit, trim, when

from bincard import codes
from bincard.functions import ColumnOrName, as_column
from bincard.periods import ymd

IN_USE = " "


def part_status(code: ColumnOrName, stop_ymd: ColumnOrName, run_date: date) -> Column:
    """Return ``OBSOLETE``, ``DEAD STOCK``, ``NOT USE <day>`` (from the stop date on), or a single space."""
    status = as_column(code)
    stop_date = as_column(stop_ymd)
    is_stopped = (
        (status == codes.STOPPED) & (stop_date != "") & (stop_date <= ymd(run_date))
    )
    return (
        when(status == codes.OBSOLETE, codes.STATUS_LABELS[codes.OBSOLETE])
        .when(status == codes.DEAD_STOCK, codes.STATUS_LABELS[codes.DEAD_STOCK])
        .when(
            is_stopped,
            concat_ws(" ", lit(codes.STATUS_LABELS[codes.STOPPED]), stop_date),
        )
        .otherwise(IN_USE)
    )


def transfer_direction(from_site: ColumnOrName, home_site: str) -> Column:
    """Return ``OUT`` for transfers from the home site, including to itself, and ``IN`` otherwise."""
    return when(as_column(from_site) == home_site, codes.OUTBOUND).otherwise(
        codes.INBOUND
    )


def factory_code(model_type: ColumnOrName) -> Column:
    """Extract the factory code prefix from a model type, or null if the type is too short."""
    trimmed = trim(model_type)
    return when(
        length(trimmed) >= codes.FACTORY_CODE_LENGTH,
        trimmed.substr(1, codes.FACTORY_CODE_LENGTH),
    )


def null_to_empty(col: ColumnOrName) -> Column:
    """Replace null with an empty string, which is how published tables represent a missing key."""
    return ifnull(col, lit(""))
