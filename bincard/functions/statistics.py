"""Aggregates over sparse time series, where empty periods have no row."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, var_pop


def sum_squared_deviations_with_zeros(col_name: str, n_periods: int) -> Column:
    """Sum the squared deviations from the mean over ``n_periods`` values, treating missing periods as 0.

    Both terms are non-negative, which avoids catastrophic cancellation for large, nearly equal values.
    """
    count = F.count(col_name)
    value = col(col_name).cast("double")
    return count * (
        var_pop(value) + F.pow(avg(value), 2) * (n_periods - count) / n_periods
    )
