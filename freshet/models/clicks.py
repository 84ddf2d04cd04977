"""Calibration of recommendation scores into click probabilities."""

import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.functions.predicates import is_true
from freshet.plans.recommendations import rec_wide_table
from freshet.schemas import USER_ITEM_KEY
from freshet.storage.folders import Journal
from freshet.storage.workspace import resolve_job_root, materialize


@dataclass(frozen=True)
class ClickModel:
    """Logistic regression with click log-odds ``intercept + score * rec_score + exposure * ln(imp_cnt)``."""

    intercept: float
    score: float = 0.0
    exposure: float = 0.0

    @classmethod
    def fit(cls, pairs: DataFrame) -> "ClickModel":
        """Minimise the summed log loss of ``clicked`` plus half the squared L2 norm of the two coefficients."""
        num_pairs, num_clicked = pairs.agg(F.count("*"), F.count_if("clicked")).first()
        if num_clicked in (0, num_pairs):
            return cls(math.inf if num_clicked else -math.inf)
        features = array_to_vector(F.array("rec_score", F.ln("imp_cnt")))
        train_df = pairs.select(
            features.alias("features"), F.col("clicked").cast("double").alias("label")
        )
        # MLlib regularises the mean loss rather than the sum, so divide the penalty by the row count.
        model = LogisticRegression(
            regParam=1 / num_pairs, standardization=False, tol=1e-12, maxIter=200
        ).fit(train_df)
        return cls(model.intercept, *map(float, model.coefficients))

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "ClickModel":
        """Load the latest model saved under ``root``."""
        record = _open_model_journal(spark, root).newest()
        if not record:
            raise FileNotFoundError(f"no click model has been saved under {root}")
        return cls(**record)

    def save(self, spark: SparkSession, root: str) -> None:
        _open_model_journal(spark, root).append(asdict(self))

    def probability(self) -> Column:
        """Compute the click probability from ``rec_score`` and ``imp_cnt``, in a batch or streaming query."""
        log_odds = (
            self.intercept
            + self.score * F.col("rec_score")
            + self.exposure * F.ln("imp_cnt")
        )
        return 1 / (1 + F.exp(-log_odds))


def click_probability_model(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Fit and save the click model on all scored pairs with impressions, and return their click probabilities."""
    shown = rec_wide_table(spark, data_dir).filter(
        F.col("rec_score").between(0, 1) & (F.col("imp_cnt") > 0)
    )
    pairs = materialize(
        shown.select(
            *USER_ITEM_KEY,
            "rec_score",
            "imp_cnt",
            is_true(F.col("click_cnt") > 0).alias("clicked"),
        )
    )
    model = ClickModel.fit(pairs)
    model.save(spark, resolve_job_root(spark, root, "clicks"))
    return pairs.select(
        *USER_ITEM_KEY, "clicked", model.probability().alias("click_probability")
    )


def _open_model_journal(spark: SparkSession, root: str) -> Journal:
    return Journal(spark, f"{root}/click_model")
