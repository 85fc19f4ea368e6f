"""A latent-factor model of personal taste, fitted by alternating least squares.

Every user and every item gets ``rank`` numbers. Two of them hold how far the user's and the item's
ratings lie from the overall mean; the rest are factors fitted to what those leave unexplained.
A prediction is the overall mean plus the product of the user's and the item's numbers.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.functions.scoring import SCALE_HIGH, SCALE_LOW
from ratewise.operators.positions import dense_positions
from ratewise.sources.sinks import ensure_checkpoint_dir, stage

RANK = 10
#: Ratings that pull the mean of a rarely seen item or user towards the overall one.
ITEM_SHRINKAGE, USER_SHRINKAGE = 10, 3
REGULARIZATION = 0.3
ROUNDS = 8


@dataclass(frozen=True)
class FactorModel:
    """``users(user_id, numbers)``, ``items(item_id, numbers)`` and one row ``overall(mean)``."""

    users: DataFrame
    items: DataFrame
    overall: DataFrame

    def save(self, folder: str) -> None:
        """Write the model tables below ``folder``, which must be new."""
        for name in ("users", "items", "overall"):
            getattr(self, name).write.parquet(f"{folder}/{name}")

    @staticmethod
    def load(spark: SparkSession, folder: str) -> FactorModel:
        return FactorModel(*(spark.read.parquet(f"{folder}/{name}") for name in ("users", "items", "overall")))


def fit_factors(ratings: DataFrame, rank: int = RANK) -> FactorModel:
    """Fit on ``user_id, item_id, rating`` without nulls.

    Ratings beyond the scale count as its nearest end; of several ratings of a pair the mean counts.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    clipped = F.least(F.greatest("rating", F.lit(SCALE_LOW)), F.lit(SCALE_HIGH))
    pairs = stage(ratings.groupBy("user_id", "item_id").agg(F.avg(clipped).alias("rating")), "pairs")
    overall = stage(pairs.agg(F.avg("rating").alias("mean")), "overall")
    mean = F.broadcast(overall)
    rest = F.col("rating") - F.col("mean")
    items = pairs.crossJoin(mean).groupBy("item_id").agg((F.sum(rest) / (F.count(F.lit(1)) + ITEM_SHRINKAGE)).alias("item_bias"))
    rest = rest - F.col("item_bias")
    users = pairs.crossJoin(mean).join(items, "item_id").groupBy("user_id")
    users = users.agg((F.sum(rest) / (F.count(F.lit(1)) + USER_SHRINKAGE)).alias("user_bias"))
    # The solver wants ids that fit in 32 bits, which the service's need not.
    users = stage(dense_positions(users.withColumn("all", F.lit(0)), "all", [F.col("user_id")], position_col="user"), "users")
    items = stage(dense_positions(items.withColumn("all", F.lit(0)), "all", [F.col("item_id")], position_col="item"), "items")
    rest = (rest - F.col("user_bias")).alias("rest")
    residuals = stage(pairs.crossJoin(mean).join(items, "item_id").join(users, "user_id").select("user", "item", rest), "residuals")
    solver = ALS(rank=rank - 2, maxIter=ROUNDS, regParam=REGULARIZATION, userCol="user", itemCol="item", ratingCol="rest", seed=1)
    if residuals.isEmpty():
        return FactorModel(users.selectExpr("user_id", "array(0.0D) as numbers"), items.selectExpr("item_id", "array(0.0D) as numbers"), overall)
    fitted = solver.fit(residuals)

    def numbers(table: DataFrame, factors: DataFrame, place: str, first: str, second: str) -> DataFrame:
        found = table.join(factors.withColumnRenamed("id", place), place, "left")
        factors = F.coalesce(F.col("features").cast("array<double>"), F.array_repeat(F.lit(0.0), rank - 2))
        return found.select(f"{place}_id", F.concat(F.array(F.expr(first), F.expr(second)), factors).alias("numbers"))

    return FactorModel(
        numbers(users, fitted.userFactors, "user", "user_bias", "1.0D"), numbers(items, fitted.itemFactors, "item", "1.0D", "item_bias"), overall
    )


def predict_by_factors(model: FactorModel, pairs: DataFrame) -> DataFrame:
    """``pairs`` with ``prediction`` on the rating scale; pairs with an unknown user or item are dropped."""
    users = model.users.withColumnRenamed("numbers", "_user")
    items = model.items.withColumnRenamed("numbers", "_item")
    product = F.aggregate(F.zip_with("_user", "_item", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    prediction = F.least(F.greatest(F.col("mean") + product, F.lit(SCALE_LOW)), F.lit(SCALE_HIGH))
    joined = pairs.join(users, "user_id").join(items, "item_id").crossJoin(F.broadcast(model.overall))
    return joined.select(*pairs.columns, prediction.alias("prediction"))
