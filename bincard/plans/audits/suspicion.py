"""Rank postings for audit by how anomalous they are relative to other postings of the same part.

Each feature is scored by its surprisal: its negative log probability under the profile for that part
and flow. A flow is a ledger's regular or negative postings, separated because rejects have different
quantity and warehouse distributions. Feature scores are summed, so several mild anomalies can
outrank one strong one. Scoring is leave-one-out, and sparse profiles are smoothed toward the
flow-level profile, so neither rare parts nor large errors mask themselves. A posting without a part
number or cm is scored against the flow-level profile and gets an additional missing-key score.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    datediff,
    expr,
    greatest,
    isnull,
    lit,
    log,
    log1p,
    posexplode,
    rint,
    struct,
    var_pop,
    when,
)

from bincard.codes import PART_KEY
from bincard.functions.dates import as_date, real_date
from bincard.operators.aggregates import aggregate, union_all
from bincard.operators.cleaning import add_constant_columns
from bincard.operators.joins import skew_join, salted_join
from bincard.operators.running import weight_above
from bincard.operators.skew import find_hot_keys
from bincard.plans import part_ledger as ledger
from bincard.plans.audits.postings import inactive_parts
from bincard.scratch import materialize
from bincard.sources.tables import TableMap

PROFILE_KEY = (*PART_KEY, "flow")
# Sentinel key for flow-level profiles. It cannot collide because no part has a blank number.
FLOW_DEFAULT_KEY = {"part_no": "", "cm": ""}

# Weight of the flow-level prior, as a pseudocount of the part's own postings.
PRIOR_POSTINGS = 4
# Log quantities are modeled with a Student's t-distribution, which has heavier tails than a normal.
DEGREES_OF_FREEDOM = 10
MIN_LOG_VARIANCE = 0.05
# Score for a missing quantity, a missing key or an inactive part; about -ln(1/20).
FIXED_ANOMALY_SCORE = 3.0

# Low-cardinality features, mapped to the SQL for a posting's category. Null is its own category.
CATEGORICAL_FEATURES = {
    "warehouse": "warehouse",
    "timing": "weekday(posted_at) < 5, hour(posted_at) DIV 3",
    "delay": "sign(delay_days) * ceil(log2(1 + abs(delay_days)))",
}


def suspicious_posting_scores(tables: TableMap) -> DataFrame:
    """Return every movement with its feature scores, total ``score``, ``main_reason`` and ``audit_rank``."""
    has_key = expr(ledger.HAS_KEY)
    postings = ledger.movements(tables).withColumns(
        {
            "booked": struct(*PART_KEY),
            **{
                name: when(has_key, col(name)).otherwise(default)
                for name, default in FLOW_DEFAULT_KEY.items()
            },
            "flow": expr("if(qty < 0, '-', '+') || ledger"),
            "delay_days": datediff(as_date("posted_at"), real_date("move_ymd")),
            "log_qty": log(F.abs("qty")),
        }
    )
    qty_profiles = _build_quantity_profiles(postings)
    profiles = qty_profiles.join(_build_category_profiles(postings), list(PROFILE_KEY))
    profiles = profiles.join(
        inactive_parts(tables).where(has_key), list(PART_KEY), "left"
    )
    is_inactive = expr(
        "state IS NOT NULL AND (stop_ymd IS NULL OR move_ymd >= stop_ymd)"
    )
    feature_scores = {
        "quantity": _quantity_anomaly_score(),
        **{name: _category_anomaly_score(name) for name in CATEGORICAL_FEATURES},
        "status": when(is_inactive, FIXED_ANOMALY_SCORE).otherwise(0.0),
        "key": when(has_key, 0.0).otherwise(FIXED_ANOMALY_SCORE),
    }
    hot_keys = find_hot_keys(qty_profiles, PROFILE_KEY, "postings")
    scored = salted_join(postings, profiles, PROFILE_KEY, hot_keys, "inner").select(
        "slip_no",
        "ledger",
        "booked.*",
        "warehouse",
        "move_ymd",
        "qty",
        "posted_at",
        *(
            _round_to_hundredths(score).alias(f"{name}_surprise")
            for name, score in feature_scores.items()
        ),
    )
    return _add_score_and_rank(scored, list(feature_scores))


def _add_score_and_rank(df: DataFrame, features: list[str]) -> DataFrame:
    """Add the total ``score``, its ``main_reason`` and the ``audit_rank``. Tied scores share a rank."""
    score = _round_to_hundredths(
        sum(col(f"{feature}_surprise") for feature in features)
    )
    reasons = [
        expr(f"struct({feature}_surprise AS size, '{feature}' AS trait)")
        for feature in features
    ]
    scored = materialize(
        df.withColumns({"score": score, "main_reason": greatest(*reasons)["trait"]})
    )
    ranked = weight_above(scored, "score", lit(1))
    return ranked.selectExpr(*scored.columns, "weight_above + 1 AS audit_rank")


def _round_to_hundredths(value: Column) -> Column:
    return rint(value * 100) / 100


def _hash_category(name: str) -> Column:
    return expr(f"xxhash64('{name}', {CATEGORICAL_FEATURES[name]})")


def _build_category_profiles(postings: DataFrame) -> DataFrame:
    """Build ``habits`` per part and flow: a map from category hash to smoothed leave-one-out count."""
    category_hashes = posexplode(
        array(*map(_hash_category, CATEGORICAL_FEATURES))
    ).alias("trait", "habit")
    categories = postings.select(*PROFILE_KEY, category_hashes)
    part_counts = materialize(
        aggregate(categories, categories.columns, seen=count("*"))
    )

    flow_counts = aggregate(part_counts, ["flow", "trait", "habit"], seen=F.sum("seen"))
    share = col("seen") / F.sum("seen").over(Window.partitionBy("flow", "trait"))
    priors = flow_counts.select("flow", "habit", share.alias("share"))

    with_priors = skew_join(
        _append_flow_defaults(part_counts, flow_counts), priors, ["flow", "habit"]
    )
    map_entry = f"struct(habit, seen - 1 + {PRIOR_POSTINGS} * share)"
    return aggregate(
        with_priors,
        PROFILE_KEY,
        habits=expr(f"map_from_entries(collect_list({map_entry}))"),
    )


def _category_anomaly_score(name: str) -> Column:
    probability = col("habits")[_hash_category(name)] / (
        col("postings") - 1 + PRIOR_POSTINGS
    )
    return F.abs(log(probability))


def _build_quantity_profiles(postings: DataFrame) -> DataFrame:
    """Compute log-quantity statistics per part and flow.

    These are the count, mean and sum of squared deviations (``scatter``), plus the flow's pooled variance.
    """
    part_stats = materialize(
        aggregate(
            postings,
            PROFILE_KEY,
            postings=count("*"),
            sized=count("log_qty"),
            mean=avg("log_qty"),
            scatter=var_pop("log_qty") * count("log_qty"),
        )
    )
    eligible_stats = part_stats.where(f"sized > 1 AND {ledger.HAS_KEY}")
    pooled_variance = aggregate(
        eligible_stats, ["flow"], variance=expr("sum(scatter) / sum(sized - 1)")
    )
    flow_stats = aggregate(
        part_stats,
        ["flow"],
        postings=F.sum("postings"),
        sized=F.sum("sized"),
        mean=expr("try_divide(sum(sized * mean), sum(sized))"),
        scatter=expr(
            "sum(scatter + sized * mean * mean) - try_divide(pow(sum(sized * mean), 2), sum(sized))"
        ),
    )
    return skew_join(
        _append_flow_defaults(part_stats, flow_stats), pooled_variance, ["flow"]
    )


def _append_flow_defaults(part_stats: DataFrame, flow_stats: DataFrame) -> DataFrame:
    return union_all(
        part_stats.where(ledger.HAS_KEY),
        add_constant_columns(flow_stats, FLOW_DEFAULT_KEY),
    )


def _quantity_anomaly_score() -> Column:
    """Score a posting's log quantity against its profile's leave-one-out mean and variance."""
    loo_count = col("sized") - 1
    deviation = col("log_qty") - col("mean")
    residual = deviation * col("sized") / loo_count
    loo_sum_squares = col("scatter") - deviation * residual
    variance = (loo_sum_squares + PRIOR_POSTINGS * col("variance")) / (
        loo_count - 1 + PRIOR_POSTINGS
    )
    predictive_var = greatest(variance, lit(MIN_LOG_VARIANCE)) * (1 + 1 / loo_count)
    score = (
        (DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(residual * residual / predictive_var / DEGREES_OF_FREEDOM)
    )
    return (
        when(isnull("log_qty"), FIXED_ANOMALY_SCORE)
        .when(loo_count > 0, score)
        .otherwise(0.0)
    )
