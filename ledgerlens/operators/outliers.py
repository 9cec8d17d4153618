"""Net-amount outlier screening with interquartile fences or z-scores.

Fences are computed per data set ("global") and per (data set,
counterparty) with enough lines ("contextual"); each line is judged against
its counterparty's fences when that group is large enough, else against the
data set's. Quartiles use linear interpolation between order statistics.

Scale notes: quartiles are exact; those of large data sets are found by
counting (``quantiles.exact_quantiles``), so no task orders more than a million
rows of a group. The ``*_approx`` variants use
``percentile_approx`` (a bounded sketch per group) when one pass is preferred
to a sort. The severity cap keeps the top rows per data set with a
``row_number() <= 50`` filter, which Spark plans as a partial per-partition
top-k before the shuffle (window group limit), so no task ever sorts a whole
data set's candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.cells import strip_ws
from ledgerlens.operators.duplicates import _as_findings
from ledgerlens.operators.joins import join_small
from ledgerlens.operators.quantiles import exact_quantiles
from ledgerlens.schema import CAP_MAX, CAP_MIN, CAP_SHARE, CONTEXT_MIN_ROWS, IQR_FENCE, ZSCORE_LIMIT

_Q = [0.25, 0.75]
_QUARTILES = dict(zip(("q1", "q3"), _Q, strict=True))


def numeric_nets(parsed: DataFrame) -> DataFrame:
    """(dataset_name, row_index, net_value, net_amount, cp_key) for lines with a numeric net amount."""
    key = strip_ws("counterparty_ref")
    return parsed.filter(F.col("net_ok") & F.col("net_value").isNotNull()).select(
        "dataset_name",
        "row_index",
        "net_value",
        "net_amount",
        F.when(key != "", key).alias("cp_key"),
    )


def _fences(q1: F.Column, q3: F.Column) -> list[F.Column]:
    iqr = q3 - q1
    return [
        q1.alias("q1"),
        q3.alias("q3"),
        (q1 - F.lit(IQR_FENCE) * iqr).alias("lower_bound"),
        (q3 + F.lit(IQR_FENCE) * iqr).alias("upper_bound"),
    ]


def global_fences(nets: DataFrame) -> DataFrame:
    """Per data set: valid_count, q1, q3, fences, mean and population std of net amounts."""
    moments = nets.groupBy("dataset_name").agg(
        F.count(F.lit(1)).alias("valid_count"),
        F.avg("net_value").alias("mean"),
        F.stddev_pop("net_value").alias("std_pop"),
    )
    quart = exact_quantiles(nets, ["dataset_name"], "net_value", _QUARTILES).drop("n")
    return moments.join(quart, "dataset_name").select(
        "dataset_name", "valid_count", *_fences(F.col("q1"), F.col("q3")), "mean", "std_pop"
    )


def contextual_fences(nets: DataFrame) -> DataFrame:
    """Per (data set, counterparty) with at least four numeric lines: fences of the group."""
    keyed = nets.filter(F.col("cp_key").isNotNull())
    quart = exact_quantiles(keyed, ["dataset_name", "cp_key"], "net_value", _QUARTILES)
    return quart.filter(F.col("n") >= CONTEXT_MIN_ROWS).select(
        "dataset_name", "cp_key", F.col("n").alias("line_count"), *_fences(F.col("q1"), F.col("q3"))
    )


# percentile_approx returns input values whose rank error is at most n / accuracy;
# 10 000 keeps it well inside 0.1 % of the group size.
APPROX_ACCURACY = 10_000


def approx_global_fences(nets: DataFrame) -> DataFrame:
    """One row over all lines: approximate quartiles (rank error within 0.1 % of n)."""
    agg = nets.agg(
        F.count(F.lit(1)).alias("valid_count"),
        F.percentile_approx("net_value", _Q, APPROX_ACCURACY).alias("q"),
    )
    return agg.select("valid_count", *_fences(F.col("q")[0], F.col("q")[1]))


def approx_contextual_fences(nets: DataFrame) -> DataFrame:
    """Per (data set, counterparty) with at least four lines: approximate quartiles."""
    agg = (
        nets.filter(F.col("cp_key").isNotNull())
        .groupBy("dataset_name", "cp_key")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.percentile_approx("net_value", _Q, APPROX_ACCURACY).alias("q"),
        )
        .filter(F.col("line_count") >= CONTEXT_MIN_ROWS)
    )
    return agg.select("dataset_name", "cp_key", "line_count", *_fences(F.col("q")[0], F.col("q")[1]))


def iqr_candidates(nets: DataFrame, glob: DataFrame, ctx: DataFrame) -> DataFrame:
    """Every line outside its fences, with the score and which fences were used."""
    g = glob.select(
        "dataset_name", F.col("lower_bound").alias("g_lower"), F.col("upper_bound").alias("g_upper")
    )
    c = ctx.select(
        "dataset_name", "cp_key", F.col("lower_bound").alias("c_lower"), F.col("upper_bound").alias("c_upper")
    )
    judged = join_small(join_small(nets, g, "dataset_name", "inner"), c, ["dataset_name", "cp_key"], "left")
    has_ctx = F.col("c_lower").isNotNull()
    lower = F.when(has_ctx, F.col("c_lower")).otherwise(F.col("g_lower"))
    upper = F.when(has_ctx, F.col("c_upper")).otherwise(F.col("g_upper"))
    x = F.col("net_value")
    scored = judged.select(
        "dataset_name",
        "row_index",
        "net_value",
        "net_amount",
        lower.alias("lower_bound"),
        upper.alias("upper_bound"),
        F.when(x < lower, lower - x).when(x > upper, x - upper).otherwise(F.lit(0.0)).alias("anomaly_score"),
        F.when(has_ctx, "contextual").otherwise("global").alias("detection_scope"),
        F.when(has_ctx, F.concat(F.lit("counterparty_ref="), F.col("cp_key"))).alias("context_label"),
    )
    return scored.filter(F.col("anomaly_score") > 0)


def cap_expr(valid_count: F.Column) -> F.Column:
    """How many outliers a data set keeps: min(50, max(10, floor(2 % of its numeric lines)))."""
    return F.least(
        F.lit(CAP_MAX), F.greatest(F.lit(CAP_MIN), F.floor(valid_count * F.lit(CAP_SHARE)).cast("int"))
    )


def keep_most_severe(cands: DataFrame, glob: DataFrame, score: str) -> DataFrame:
    """Per data set, the first ``cap`` candidates by score descending, then row_index."""
    w = Window.partitionBy("dataset_name").orderBy(F.col(score).desc(), F.col("row_index").asc())
    top = cands.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= CAP_MAX)
    caps = glob.select("dataset_name", cap_expr(F.col("valid_count")).alias("cap"))
    return join_small(top, caps, "dataset_name", "inner").filter(F.col("rank") <= F.col("cap")).drop("cap")


def unusual_amount_findings(kept: DataFrame) -> DataFrame:
    """VR015 findings from the kept fence outliers."""
    df = kept.select(
        "dataset_name",
        "row_index",
        F.col("net_amount").alias("cell"),
        F.col("net_value").alias("amount"),
        "lower_bound",
        "upper_bound",
        "anomaly_score",
        "detection_scope",
        "context_label",
    )
    return _as_findings(df, "VR015", "unusual_net_amount", ["net_amount"])


def zscore_candidates(nets: DataFrame, glob: DataFrame) -> DataFrame:
    """Lines more than two population standard deviations from their data set's mean."""
    g = glob.filter(F.col("std_pop") > 0).select("dataset_name", "mean", "std_pop")
    z = F.abs(F.col("net_value") - F.col("mean")) / F.col("std_pop")
    return (
        join_small(nets, g, "dataset_name", "inner")
        .select(
            "dataset_name",
            "row_index",
            "net_value",
            z.alias("z_score"),
            (F.col("mean") - F.lit(ZSCORE_LIMIT) * F.col("std_pop")).alias("lower_bound"),
            (F.col("mean") + F.lit(ZSCORE_LIMIT) * F.col("std_pop")).alias("upper_bound"),
        )
        .filter(F.col("z_score") > ZSCORE_LIMIT)
    )
