"""Predict account closure risk."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    lit,
    log,
    log1p,
    regr_sxx,
    regr_sxy,
    right,
    tanh,
    try_divide,
    when,
)

from stagewright.functions.calendar import to_month_index, period_month
from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import drop_null_keys
from stagewright.plans.fees.loads import LATEST_FEE_ORDER, categorise_fees
from stagewright.plans.models.classifier import Classifier
from stagewright.plans.profit.history import newest_figures
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY, FEE_KEY
from stagewright.sources.scratch import materialise

# Fee families whose amounts scale with an account's turnover.
TURNOVER_FAMILIES = ("Service_Charge", "Authorisation", "Gateway")

_FEATURES = (
    "months_billed",
    "chargeback_rate",
    "fee_trend",
    "profit_trend",
    "loss_share",
)
# Monthly growth beyond this indicates a billing error or a very short history, not a trend.
_MAX_ABS_TREND = 0.2


def account_closure_risk(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DRY_RUN_SETTINGS,
    lead_months: int = 5,
) -> DataFrame:
    """Predict each billed account's closure probability from chargebacks and declining turnover.

    Feature history ends `lead_months` before the run month, so the model learns leading indicators
    rather than the end of billing itself. Accounts whose id ends in 0 or 1 are held out as the
    'test' split.
    """
    run = Run(spark, data_dir, settings)
    in_history = period_month() <= to_month_index(run.time) - lead_months
    status = col("open_closed")
    is_holdout = right(col("internal_mid"), lit(1)).isin("0", "1")
    outcomes = (
        drop_null_keys(run.read("raw_accounts"), ACCOUNT_KEY)
        .filter(status.isin("Open", "Closed"))
        .groupBy("internal_mid")
        .agg(bool_or(status == "Closed").alias("closed"))
        .withColumn("split", when(is_holdout, "test").otherwise("train"))
    )
    billing_features = _build_billing_features(
        run.read("raw_fees").filter(in_history), run.read("fee_dimension")
    )
    profit_features = _build_profit_features(run.read("raw_pnl").filter(in_history))
    accounts = materialise(
        outcomes.join(billing_features, "internal_mid").join(
            profit_features, "internal_mid", "left"
        )
    )

    model = Classifier.fit(
        accounts.filter(col("split") == "train"), _FEATURES, "closed"
    )
    risk = (
        col("chances")[model.labels.index(True)] if True in model.labels else lit(0.0)
    )
    return model.score(accounts, "chances").select(
        *outcomes.columns, risk.alias("risk")
    )


def _build_billing_features(fees: DataFrame, fee_dimension: DataFrame) -> DataFrame:
    latest_fees = latest_per_key(
        fees.select(*FEE_KEY, *LATEST_FEE_ORDER), FEE_KEY, LATEST_FEE_ORDER
    )
    month = col("month")
    log_amount = log(col("fee_value"))
    by_fee = (
        latest_fees.withColumn("month", period_month())
        .groupBy("internal_mid", "fee_id")
        .agg(
            count("*").alias("lines"),
            F.min(month).alias("first_month"),
            F.max(month).alias("last_month"),
            regr_sxy(log_amount, month).alias("covariation"),
            regr_sxx(log_amount, month).alias("spread"),
        )
    )
    family = col("category_l2")

    def sum_for_turnover_fees(column: str) -> Column:
        return F.sum(when(family.isin(*TURNOVER_FAMILIES), col(column)))

    month_span = F.max("last_month") - F.min("first_month") + 1
    chargeback_count = F.sum(when(family == "Chargebacks", col("lines")))
    trend = _regularised_slope(
        sum_for_turnover_fees("covariation"), sum_for_turnover_fees("spread")
    )
    return (
        categorise_fees(by_fee, fee_dimension)
        .groupBy("internal_mid")
        .agg(
            log(month_span).alias("months_billed"),
            log1p(chargeback_count / month_span).alias("chargeback_rate"),
            trend.alias("fee_trend"),
        )
    )


def _build_profit_features(raw_pnl: DataFrame) -> DataFrame:
    value = col("value").cast("double")
    month = col("month")
    normalised_sxy = try_divide(regr_sxy(value, month), avg(F.abs(value)))
    return (
        newest_figures(raw_pnl)
        .withColumn("month", period_month())
        .groupBy("internal_mid")
        .agg(
            _regularised_slope(normalised_sxy, regr_sxx(value, month)).alias(
                "profit_trend"
            ),
            avg((value < 0).cast("int")).alias("loss_share"),
        )
    )


def _regularised_slope(sxy: Column, sxx: Column) -> Column:
    """Return a bounded least-squares slope, shrunk towards zero when few months are observed."""
    return _MAX_ABS_TREND * tanh(sxy / (sxx + 20) / _MAX_ABS_TREND)
