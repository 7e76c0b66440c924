"""Part segmentation by usage pattern, so that each segment can have its own stocking policy."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    lit,
    log,
    stddev_pop,
    struct,
)

from bincard.codes import PART_KEY
from bincard.functions.quantities import ratio
from bincard.operators.aggregates import aggregate
from bincard.periods import Period
from bincard.plans.planning.usage import daily_usage
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

FEATURES = ("log_qty", "log_days", "mean_day")
POINTS_PER_TASK = 250_000
MIN_TASKS = 8
# Partial sums are merged in nondeterministic order. Round the scaling statistics to remove floating-point noise.
SCALE_DIGITS = 9


def part_usage_segments(
    tables: TableMap, period: Period, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Cluster parts by usage volume, frequency and recency, using k-means on standardized features.

    K-means initialization depends on partitioning and row order as well as the seed, so the training
    points are repartitioned and sorted by feature value to make the result deterministic.
    """
    part_features = materialize(
        aggregate(
            daily_usage(tables, period),
            PART_KEY,
            log_qty=log(F.sum("qty")),
            log_days=log(count("*")),
            mean_day=ratio(expr("sum(qty * day)"), F.sum("qty")),
        )
    )
    stats = part_features.agg(
        count("*").alias("parts"),
        *(struct(avg(name), stddev_pop(name)).alias(name) for name in FEATURES),
    ).first()
    scaling_params = {
        name: [round(value or 0, SCALE_DIGITS) for value in stats[name]]
        for name in FEATURES
    }
    scaled_features = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in scaling_params.items()
        if stddev
    ]
    if not scaled_features:
        return part_features.withColumn("segment", lit(0))
    feature_vector = array_to_vector(array(*scaled_features))

    training_points = (
        aggregate(part_features, FEATURES, weight=count("*"))
        .repartition(max(MIN_TASKS, stats.parts // POINTS_PER_TASK), *FEATURES)
        .sortWithinPartitions(*FEATURES)
    )
    kmeans = KMeans(
        k=num_segments,
        seed=seed,
        weightCol="weight",
        predictionCol="segment",
        maxIter=30,
        tol=0.01,
    )
    model = kmeans.fit(training_points.withColumn("features", feature_vector))
    return model.transform(part_features.withColumn("features", feature_vector)).drop(
        "features"
    )
