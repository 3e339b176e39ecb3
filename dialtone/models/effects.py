"""An additive model of categorical effects, for factors with up to billions of levels.

A prediction is the global mean plus one effect per factor. Factors are fitted sequentially, each
with one aggregation over the residuals of the earlier ones, and saved as Parquet tables. Levels
with fewer examples are shrunk further toward zero, with the shrinkage strength estimated from the
data (empirical Bayes). Unseen levels have zero effect.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dialtone.operators.skew import salted_join
from dialtone.sources import files

_METADATA_FILE = "model.json"
_MAX_BROADCAST_LEVELS = 200_000
_MAX_BROADCAST_BYTES = 8 << 20

# A level's weight in the shrinkage estimate saturates at roughly this many examples.
_LEVEL_WEIGHT_CAP = 30


@dataclass(frozen=True)
class Factor:
    """A fitted factor. ``signal`` is the ratio of between-level to within-level variance."""

    keys: list[str]
    schema: str
    levels: int
    signal: float


@dataclass(frozen=True)
class EffectsModel:
    """An additive effects model saved under ``path``."""

    spark: SparkSession
    path: str
    mean: float
    factors: list[Factor]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        target: Column,
        factors: Sequence[Sequence[str]],
        path: str,
    ) -> None:
        """Fit a model to ``target`` and save it to the new directory ``path``."""
        spark = train_df.sparkSession
        train_df = train_df.withColumn("_target", target.cast("double"))
        mean = train_df.agg(F.avg("_target")).first()[0]
        model = cls(spark, path, mean or 0.0, [])
        for keys in factors:
            model.factors.append(model._fit_factor(train_df, list(keys)))
        metadata = {
            "mean": model.mean,
            "factors": [vars(factor) for factor in model.factors],
        }
        files.publish_small_file(spark, path, _METADATA_FILE, json.dumps(metadata))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EffectsModel":
        """Load a saved model."""
        metadata_path = files.require_exists(
            spark, files.join_path(path, _METADATA_FILE), "model"
        )
        metadata = json.loads(files.read_small_file(spark, metadata_path))
        return cls(
            spark, path, metadata["mean"], [Factor(**f) for f in metadata["factors"]]
        )

    def effects_of(self, *keys: str) -> DataFrame:
        """Return the ``effect`` of each of a factor's levels seen in training."""
        factor = next(factor for factor in self.factors if factor.keys == list(keys))
        level_stats = self.spark.read.schema(factor.schema).parquet(self._folder(keys))
        effect = (
            factor.signal * F.col("total") / (factor.signal * F.col("examples") + 1)
        )
        return level_stats.select(*keys, effect.alias("effect"))

    def predict(self, df: DataFrame, identity: str | None = "call_id") -> DataFrame:
        """Add a ``prediction`` column.

        ``identity`` is the column used to salt hot keys; pass None if no large factor can be skewed.
        """
        predicted = df.withColumn("prediction", F.lit(self.mean))
        for factor in self.factors:
            effects = self.effects_of(*factor.keys)
            if self._is_small(factor):
                joined = predicted.join(F.broadcast(effects), factor.keys, "left")
            elif identity:
                joined = salted_join(
                    predicted, effects, factor.keys, [identity], shaped_like=df
                )
            else:
                joined = predicted.join(effects, factor.keys, "left")
            updated = F.col("prediction") + F.zeroifnull("effect")
            predicted = joined.withColumn("prediction", updated).drop("effect")
        return predicted

    def _fit_factor(self, train_df: DataFrame, keys: list[str]) -> Factor:
        residual = F.col("_target") - F.col("prediction")
        count = F.col("examples").cast("double")
        total = F.col("total")
        squares = F.col("squares")
        weight = (count + _LEVEL_WEIGHT_CAP) ** -2
        # The covariance of two examples from the same level equals the between-level variance.
        between_var = F.try_divide(
            F.sum(weight * (total * total - squares)),
            F.sum(weight * count * (count - 1)),
        )
        within_var = F.try_divide(
            F.sum(squares - total * total / count), F.sum(count - 1)
        )
        signal = F.greatest(
            between_var / F.greatest(within_var, F.lit(1e-12)), F.lit(0.0)
        )

        observation = Observation()
        level_stats = (
            self.predict(train_df)
            .groupBy(*keys)
            .agg(
                F.count("*").alias("examples"),
                F.sum(residual).alias("total"),
                F.sum(residual * residual).alias("squares"),
            )
            .observe(observation, F.count("*").alias("levels"), signal.alias("signal"))
            .drop("squares")
        )
        level_stats.write.parquet(self._folder(keys))
        return Factor(keys, level_stats.schema.toDDL(), **observation.get)

    def _is_small(self, factor: Factor) -> bool:
        size_bytes = files.size_in_bytes(self.spark, self._folder(factor.keys))
        return (
            factor.levels <= _MAX_BROADCAST_LEVELS
            and size_bytes <= _MAX_BROADCAST_BYTES
        )

    def _folder(self, keys: Sequence[str]) -> str:
        return files.join_path(self.path, "-".join(keys))
