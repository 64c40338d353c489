"""What is normal for each symbol: its trade size, its price moves and its hours."""

from datetime import datetime
import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    avg,
    call_function,
    col,
    collect_list,
    count_if,
    get,
    greatest,
    lit,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from tickloom.functions.clock import (
    HALF_HOUR,
    SESSION_SLOTS,
    bucket_start,
    filter_to_session,
    timestamp_literal,
)
from tickloom.models import UNBOUNDED_MAX_ITER
from tickloom.operators.alert_rules import DEFAULT_RULES, AlertRules, trailing_stats
from tickloom.plans.lookup import join_lookup
from tickloom.plans.running import Reach, Total, with_running_aggregates
from tickloom.plans.scratch import cached, materialize
from tickloom.plans.selection import exact_percentile

# Fixed, so that the same profiles give the same clusters on any cluster size.
_PROFILE_PARTITIONS = 8


def clipped_volume_baseline(trades: DataFrame, deviations: int = 3) -> DataFrame:
    """Each symbol's trade sizes after discarding, again and again, those far above the mean.

    What is kept is always every size up to some cut-off. One running pass over the histogram of
    sizes gives the next cut-off for each possible one, so no pass is repeated: the result is the
    greatest size that survives its own cut-off, and ``rounds`` is the number of steps down to it.
    """
    volume = col("volume")
    trade_count = col("count").cast("decimal(18,0)")
    sums = {
        "trade_count": Total("count", Reach.ALL),
        "kept_count": Total("count"),
        "kept_volume": Total(trade_count * volume),
        "kept_squares": Total(trade_count * volume * volume),
    }
    sizes = trades.filter(volume > 0).groupBy("symbol", "volume").count()
    cutoffs = _with_clip_threshold(
        with_running_aggregates(sizes, ["symbol"], ["volume"], sums), deviations
    )
    stable = volume <= col("cutoff")
    kept = when(stable, struct(volume, "kept_count", "kept_volume"))

    def step_down(state: Column, step: Column) -> Column:
        taken = struct(
            step["cutoff"].alias("cutoff"), (state["rounds"] + 1).alias("rounds")
        )
        applies = step["least"].between(col("kept.volume"), state["cutoff"])
        return when(applies, taken).otherwise(state)

    start = struct(lit(2**31).alias("cutoff"), lit(0).alias("rounds"))
    step = when(col("cutoff").isNotNull(), struct("least", "cutoff"))
    mean_volume = col("kept.kept_volume").cast("double") / col("kept.kept_count")
    return (
        cutoffs.groupBy(
            "symbol", "trade_count", when(~stable, col("cutoff")).alias("cutoff")
        )
        .agg(F.max(kept).alias("kept"), F.min(volume).alias("least"))
        .groupBy("symbol", "trade_count")
        .agg(
            F.max("kept").alias("kept"),
            sort_array(collect_list(step), False).alias("steps"),
        )
        .select(
            "symbol",
            "trade_count",
            "kept.kept_count",
            mean_volume.alias("mean_volume"),
            col("kept.volume").alias("max_volume"),
            aggregate("steps", start, step_down)["rounds"].alias("rounds"),
        )
    )


def learn_alert_thresholds(
    trades: DataFrame,
    test_from: datetime,
    pct: int = 99,
    min_moves: int = 100,
    rules: AlertRules = DEFAULT_RULES,
) -> DataFrame:
    """A price threshold per symbol, the ``pct`` percentile of its moves before ``test_from``.

    Later moves show how often it would fire, next to the fixed threshold. A symbol with fewer than
    ``min_moves`` training moves keeps the fixed one.
    """
    move, training = col("move"), col("training")
    moves = materialize(
        trailing_stats(trades, rules.window_seconds)
        .filter((col("window_count") >= 2) & col("pct_change").isNotNull())
        .select(
            "symbol",
            F.abs("pct_change").alias("move"),
            (col("ingested_at") < timestamp_literal(test_from)).alias("training"),
        )
    )
    learned = materialize(
        exact_percentile(moves.filter(training), ["symbol"], "move", pct).toDF(
            "symbol", "learned"
        )
    )
    enough = count_if(training) >= min_moves
    above_learned = count_if(~training & (move > col("learned")))
    above_fixed = count_if(~training & (move > rules.price_pct))
    return (
        join_lookup(moves, learned, ["symbol"], "left")
        .groupBy("symbol")
        .agg(
            count_if(training).alias("train_count"),
            count_if(~training).alias("test_count"),
            when(enough, F.max("learned"))
            .otherwise(rules.price_pct)
            .alias("threshold_pct"),
            when(enough, above_learned).otherwise(above_fixed).alias("learned_alerts"),
            count_if(~training & (move >= rules.price_pct)).alias("default_alerts"),
        )
    )


def cluster_symbols(trades: DataFrame, clusters: int = 4) -> DataFrame:
    """K-means on each symbol's share of trades per half hour of the session, run until stable.

    Clusters are numbered by their first symbol; ``distance`` is to the cluster's mean profile.
    """
    half_hours = trades.groupBy(
        "symbol", bucket_start("ingested_at", HALF_HOUR).alias("start")
    )
    shares = [
        F.sum(when(col("slot") == slot, col("count")).otherwise(0)) / F.sum("count")
        for slot in range(SESSION_SLOTS)
    ]
    profiles = materialize(
        filter_to_session(half_hours.count(), "start")
        .groupBy("symbol")
        .agg(F.sum("count").alias("trade_count"), array(*shares).alias("profile"))
    )
    members = _with_cluster(profiles, clusters)
    mean = array(*[avg(col("profile")[slot]) for slot in range(SESSION_SLOTS)])
    centres = (
        members.groupBy("cluster")
        .agg(struct(F.min("symbol"), "cluster", mean.alias("mean")).alias("centre"))
        .agg(sort_array(collect_list("centre")))
    )
    cluster_no = array_position("centres.cluster", col("cluster")).cast("int") - 1
    squares = zip_with(
        "profile", get("centres.mean", "cluster_no"), lambda a, b: (a - b) ** 2
    )
    return (
        members.withColumn("centres", centres.scalar())
        .withColumn("cluster_no", cluster_no)
        .withColumn("distance", sqrt(aggregate(squares, lit(0.0), lambda a, b: a + b)))
        .select("symbol", "trade_count", "cluster_no", "distance")
    )


def _with_clip_threshold(kept: DataFrame, deviations: int) -> DataFrame:
    """Add the greatest whole size that is not above the mean plus that many deviations.

    Doubles come within one of it. The last step is settled in integers, which are measured from
    the whole part of the mean so that they fit 38 digits.
    """
    n = col("kept_count").cast("decimal(18,0)")
    total = col("kept_volume")
    base, rest, scatter, near = map(col, ["base", "rest", "scatter", "near"])
    offset = rest.cast("double") / col("kept_count")
    variance = greatest(
        scatter.cast("double") / col("kept_count") - offset**2, lit(0.0)
    )
    # near - rest / n > deviations * sqrt(scatter / n - (rest / n)^2), squared and times n.
    slack = scatter * deviations**2 - n * near * near + rest * near * 2
    excess = call_function("div", rest * rest * (deviations**2 + 1) + n - 1, n)
    too_far = (near > 0) & (excess > slack)
    return (
        kept.withColumns({"base": call_function("div", total, n), "rest": total % n})
        .withColumn("scatter", col("kept_squares") - (total + rest) * base)
        .withColumn("near", rint(offset + deviations * sqrt(variance)).cast("bigint"))
        .withColumn("cutoff", base + near - too_far.cast("int"))
    )


def _with_cluster(profiles: DataFrame, clusters: int) -> DataFrame:
    """Add a ``cluster`` label, which takes ``clusters`` values unless there are fewer profiles."""
    features = array_to_vector(col("profile")).alias("features")
    distinct = (
        profiles.groupBy("profile")
        .count()
        .repartition(_PROFILE_PARTITIONS, "profile")
        .sortWithinPartitions("profile")
        .select(features, "count")
    )
    with cached(distinct):
        if distinct.count() <= clusters:
            return profiles.withColumn("cluster", col("profile"))
        means = KMeans(
            k=clusters, weightCol="count", seed=0, tol=1e-9, maxIter=UNBOUNDED_MAX_ITER
        )
        centres = [centre.tolist() for centre in means.fit(distinct).clusterCenters()]
    return profiles.withColumn(
        "cluster",
        _nearest_centroid(refine_centroids(profiles, centres, clusters))["cluster"],
    )


def refine_centroids(
    profiles: DataFrame, centres: list[list[float]], clusters: int
) -> list[list[float]]:
    """Go on with k-means until it is stable, restarting an empty cluster at the farthest profile.

    Each step lowers the summed squared distances, so this ends, given enough distinct profiles.
    """
    while True:
        members = profiles.withColumn("nearest", _nearest_centroid(centres)).groupBy(
            "nearest.cluster"
        )
        mean = array(*[avg(col("profile")[slot]) for slot in range(len(centres[0]))])
        groups = sorted(
            members.agg(mean, F.max(struct("nearest.squares", "profile"))).collect()
        )
        means = [mean for _, mean, _ in groups]
        if len(means) < clusters:
            means.append(max(far for _, _, far in groups).profile)
        elif np.allclose(means, centres, rtol=0, atol=1e-9):
            return centres
        centres = means


def _nearest_centroid(centres: list[list[float]]) -> Column:
    """The summed ``squares`` between a profile and the nearest centre, and that ``cluster``."""

    def measured(centre: Column, number: Column) -> Column:
        squares = zip_with("profile", centre, lambda a, b: (a - b) ** 2)
        total = aggregate(squares, lit(0.0), lambda a, b: a + b)
        return struct(total.alias("squares"), number.alias("cluster"))

    return array_min(transform(lit(centres), measured))
