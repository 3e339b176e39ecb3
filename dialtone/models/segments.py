"""Agent segmentation using k-means clustering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dialtone.functions.calls import is_connected, is_long, is_promise_to_pay
from dialtone.functions.draws import DEFAULT_SEED
from dialtone.session import materialize


def cluster_agents(
    calls: DataFrame,
    num_segments: int = 4,
    min_calls: int = 30,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return each agent's ``segment`` and shares of connected, dropped, PTP and long calls.

    Agents with fewer than ``min_calls`` calls are too noisy to cluster and get a null segment.
    """
    features = {
        "connect_share": is_connected(),
        "drop_share": F.col("call_outcome") == "dropped",
        "promise_share": is_promise_to_pay(),
        "long_share": is_long(),
    }
    agents = materialize(
        calls.groupBy("agent_id").agg(
            (F.count("*") >= min_calls).alias("is_placed"),
            *[
                (F.count_if(condition) / F.count("*")).alias(name)
                for name, condition in features.items()
            ],
        )
    )
    eligible = agents.filter("is_placed")
    result = agents.filter(~F.col("is_placed")).withColumn(
        "segment", F.lit(None).cast("int")
    )

    stat_exprs = [
        F.struct(F.avg(n), F.stddev_pop(n), F.min(n) < F.max(n)) for n in features
    ]
    feature_stats = eligible.agg(*stat_exprs).first()
    if not any(has_variance for _, _, has_variance in feature_stats):
        # Spark's k-means fails on fewer than two distinct points.
        result = result.unionByName(eligible.withColumn("segment", F.lit(0)))
    else:
        z_scores = [
            (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
            for name, (mean, stddev, has_variance) in zip(features, feature_stats)
        ]
        features_df = eligible.withColumn(
            "features", array_to_vector(F.array(*z_scores))
        )
        model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(
            features_df
        )
        result = result.unionByName(model.transform(features_df).drop("features"))
    return result.drop("is_placed")
