"""Predict the family of uncategorised fees."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    avg,
    col,
    count,
    get,
    isnull,
    lit,
    log,
    stddev,
    tanh,
)

from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.operators.rules import classify
from stagewright.plans.fees.loads import LATEST_FEE_ORDER, categorise_fees
from stagewright.plans.models.classifier import MAX_LABELS, Classifier
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import FEE_KEY
from stagewright.sources.scratch import materialise

_FEATURES = ("size", "recurrence", "credit_share", "volatility", "flat_share")
# A fee is a flat charge if the standard deviation of its monthly log amounts is below this.
_FLAT_TOLERANCE = 0.05


def fee_category_suggest(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    max_families: int = MAX_LABELS,
) -> DataFrame:
    """Suggest a family for each billed fee id from its charges' size, frequency and volatility.

    Labelled fees whose id is divisible by five are held out as the 'test' split. The job fails if
    the training split has more than `max_families` families.
    """
    run = Run(spark, data_dir, settings)
    fees = categorise_fees(
        _build_fee_features(run.read("raw_fees")), run.read("fee_dimension")
    )
    split_rules = [(isnull("known_l2"), "unknown"), (col("fee_id") % 5 == 0, "test")]
    fees = materialise(
        classify(
            fees.withColumnRenamed("category_l2", "known_l2"),
            split_rules,
            "split",
            "train",
        )
    )

    train_df = fees.filter(col("split") == "train")
    model = Classifier.fit(train_df, _FEATURES, "known_l2", max_families)
    confidence = array_max("chances")
    predicted_index = array_position("chances", confidence).cast("int") - 1
    return model.score(fees, "chances").select(
        "fee_id",
        "known_l2",
        "split",
        get(lit(model.labels).cast("array<string>"), predicted_index).alias(
            "suggested_l2"
        ),
        confidence.alias("confidence"),
    )


def _build_fee_features(raw_fees: DataFrame) -> DataFrame:
    """Build features per fee id, weighting accounts equally so that large ones do not dominate."""
    fees = drop_null_keys(raw_fees, ["fee_id"]).select(*FEE_KEY, *LATEST_FEE_ORDER)
    log_amount = log(F.abs("fee_value"))
    by_account = (
        latest_per_key(fees, FEE_KEY, LATEST_FEE_ORDER)
        .groupBy("fee_id", "internal_mid")
        .agg(
            count("*").alias("months"),
            avg(log_amount).alias("size"),
            stddev(log_amount).alias("swing"),
            avg((col("fee_value") < 0).cast("int")).alias("credit_share"),
        )
    )
    return by_account.groupBy("fee_id").agg(
        avg("size").alias("size"),
        avg(log("months")).alias("recurrence"),
        avg("credit_share").alias("credit_share"),
        # Bound with tanh, because a single 100x outlier would otherwise dominate the average.
        avg(tanh(3 * col("swing"))).alias("volatility"),
        avg((col("swing") < _FLAT_TOLERANCE).cast("int")).alias("flat_share"),
    )
