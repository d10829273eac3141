"""Outlet pricing jobs: interchange rates, pence-per-transaction rates and margins."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from stagewright.functions.calendar import is_valid_period, month_start, period_month
from stagewright.functions.totals import money_or_zero
from stagewright.operators.dedupe import latest_per_key
from stagewright.operators.filters import filter_eligible, drop_null_keys
from stagewright.operators.joins import join_small_dimension, enrich
from stagewright.operators.merge import DuplicateKeyPolicy, upsert_audited
from stagewright.operators.rules import classify
from stagewright.operators.shaping import union_all
from stagewright.plans.accounts.ownership import get_account_attribute, get_live_outlets
from stagewright.plans.fees.categories import fee_definitions
from stagewright.plans.merchants.performance import aggregate_by_merchant
from stagewright.plans.rates.tariffs import get_tariff_rates
from stagewright.plans.run import DRY_RUN_SETTINGS, Run, Settings
from stagewright.schemas import ACCOUNT_KEY, MONEY, PNL_KEY, RATE
from stagewright.sources.scratch import materialise

# Maps each fee family that is billed per transaction to its column prefix.
PER_TRANSACTION_FAMILIES = {"Authorisation": "authorisation", "Gateway": "gateway"}
_PERCENT = Decimal("0.01")


def with_interchange(
    sales_df: DataFrame,
    accounts_df: DataFrame,
    schedule_df: DataFrame,
    as_of_date: Column,
) -> DataFrame:
    """Enrich sales with the account's `industry_code` and the interchange `rate` on `as_of_date`.

    Uses the card type's latest effective rate for the industry, falling back to its latest general
    rate, then to null. Ties on `valid_from` resolve to the highest rate. Duplicate lookup rows do
    not fan out the sales.
    """
    rate_history_df = (
        drop_null_keys(schedule_df, ["card_type", "valid_from", "rate"])
        .groupBy("card_type", "industry_code")
        .agg(collect_set(struct("valid_from", "rate")).alias("special"))
    )
    general_rates_df = rate_history_df.filter(isnull("industry_code")).drop(
        "industry_code"
    )

    def get_effective_rate(history_column: str) -> Column:
        return array_max(
            F.filter(history_column, lambda entry: entry["valid_from"] <= as_of_date)
        )["rate"]

    sales_df = enrich(
        sales_df, get_account_attribute(accounts_df, "industry_code"), ACCOUNT_KEY
    )
    joined_df = join_small_dimension(
        sales_df, rate_history_df, ["card_type", "industry_code"]
    )
    joined_df = join_small_dimension(
        joined_df, general_rates_df.toDF("card_type", "general"), ["card_type"]
    )
    rate = coalesce(get_effective_rate("special"), get_effective_rate("general"))
    return joined_df.select(*sales_df.columns, rate.alias("rate"))


def interchange_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Write `interchange_rates`: each live outlet's blended interchange rate and remaining margin.

    Rates effective on the run date are weighted by the outlet's net sales per card type, giving a
    `basis` of 'own'. Sales of a card type without a rate are reported as `unpriced_turnover`. An
    outlet with no priced sales falls back to the 'industry' blended rate, then the 'overall' one.
    If there are no priced sales at all, the rate is null and the basis is 'none'.
    """
    run = Run(spark, data_dir, settings)
    accounts_df = run.read("raw_accounts")
    sales_df = (
        filter_eligible(
            run.read("outlet_turnover"), isnotnull("internal_mid"), is_valid_period()
        )
        .groupBy("internal_mid", "card_type")
        .agg(F.sum("turnover").alias("turnover"))
    )
    schedule_df = run.read("interchange_schedule")
    turnover = col("turnover")
    priced_turnover = when(isnotnull("rate") & (turnover > 0), turnover)
    account_totals_df = materialise(
        with_interchange(sales_df, accounts_df, schedule_df, run.time.cast("date"))
        .groupBy("internal_mid", "industry_code")
        .agg(
            F.sum(turnover).alias("turnover_total"),
            F.sum(when(isnull("rate"), turnover)).alias("unpriced_turnover"),
            F.sum(priced_turnover).alias("priced"),
            F.sum(priced_turnover * col("rate")).alias("weighted"),
        )
    )
    blended_rate = (F.sum("weighted") / F.sum("priced")).cast(RATE)
    account_rates_df = account_totals_df.withColumn(
        "own", (col("weighted") / col("priced")).cast(RATE)
    )
    outlets_df = get_live_outlets(accounts_df)
    for lookup_df in (
        get_account_attribute(accounts_df, "industry_code"),
        _read_tariff_rates(run),
    ):
        outlets_df = outlets_df.join(lookup_df, "internal_mid", "left")
    outlets_df = outlets_df.join(
        account_rates_df.drop("industry_code"), "internal_mid", "left"
    )
    industry_rates_df = account_totals_df.groupBy("industry_code").agg(
        blended_rate.alias("industry")
    )
    outlets_df = join_small_dimension(outlets_df, industry_rates_df, ["industry_code"])
    outlets_df = outlets_df.withColumn(
        "overall", account_totals_df.select(blended_rate).scalar()
    )

    rate_columns = ["own", "industry", "overall"]
    classified_df = classify(
        outlets_df,
        [(isnotnull(basis), basis) for basis in rate_columns],
        "basis",
        "none",
    )
    return run.save(
        "interchange_rates",
        classified_df.select(
            "internal_mid",
            "industry_code",
            "service_rate",
            *[
                money_or_zero(name).alias(name)
                for name in ("turnover_total", "unpriced_turnover")
            ],
            coalesce(*rate_columns).alias("interchange_rate"),
            "basis",
            (col("service_rate") - coalesce(*rate_columns)).alias("margin_rate"),
        ),
    )


def pence_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Upsert each outlet's pence-per-transaction rates, by fee family, into `outlet_rates`.

    Includes every account with a tariff or a per-transaction fee. Each family's basis column
    records how its rate was derived:

    - 'billed_months': fees divided by transactions, for the months that have both.
    - 'other_months': no month has both, so mean monthly fee divided by mean monthly transactions.
    - 'no_transactions': fees are billed, but no transactions are reported, so the rate is null.
    - 'not_billed': no month has a positive charge, so the rate is null.
    """
    run = Run(spark, data_dir, settings)
    table = run.target("outlet_rates")
    run_id = run.id("pence_rates")
    if table.has_applied(run_id):
        return table.read()
    transactions = when(col("transactions") > 0, col("transactions"))
    agg_exprs = {}
    for prefix in PER_TRANSACTION_FAMILIES.values():
        pence = when(col(prefix) > 0, 100 * col(prefix))
        has_both = pence.isNotNull() & transactions.isNotNull()
        direct_rate = F.sum(when(has_both, pence)) / F.sum(when(has_both, transactions))
        fallback_rate = avg(pence) / avg(transactions)
        agg_exprs[f"{prefix}_pence"] = coalesce(
            direct_rate.try_cast(MONEY), fallback_rate.try_cast(MONEY)
        )
        agg_exprs[f"{prefix}_basis"] = (
            when(direct_rate.isNotNull(), "billed_months")
            .when(fallback_rate.isNotNull(), "other_months")
            .when(count(pence) > 0, "no_transactions")
        )
    basis_columns = [f"{prefix}_basis" for prefix in PER_TRANSACTION_FAMILIES.values()]
    pence_rates_df = (
        _aggregate_monthly_billing(run)
        .groupBy("internal_mid")
        .agg(*[expr.alias(name) for name, expr in agg_exprs.items()])
        .dropna("all", subset=basis_columns)
    )
    rates_df = _read_tariff_rates(run).join(pence_rates_df, "internal_mid", "full")
    source_df = materialise(rates_df.fillna("not_billed", basis_columns))
    columns = ["service_rate", *agg_exprs]
    table.rewrite(
        lambda target_df: upsert_audited(
            target_df,
            source_df,
            ACCOUNT_KEY,
            columns,
            run.time,
            DuplicateKeyPolicy.NEVER,
        ),
        run_id,
    )
    return table.read()


def merchant_margin(
    spark: SparkSession, data_dir: str, settings: Settings = DRY_RUN_SETTINGS
) -> DataFrame:
    """Compute each merchant's monthly margin: fees minus the interchange cost of its card sales.

    Each turnover row is priced at the rate effective on the first of its month and rounded to the
    penny. Rows without a rate add no cost and are reported as `unpriced_turnover`.
    """
    run = Run(spark, data_dir, settings)
    accounts_df = run.read("raw_accounts")
    turnover = col("turnover")
    sales_df = filter_eligible(
        run.read("outlet_turnover"), is_valid_period(), turnover.isNotNull()
    )
    sales_df = sales_df.withColumn("day", month_start(period_month()))
    sales_df = with_interchange(
        sales_df, accounts_df, run.read("interchange_schedule"), col("day")
    )
    fees_df = filter_eligible(
        run.read("stage_fees"), is_valid_period(), isnotnull("fee_value")
    )
    totals_df = aggregate_by_merchant(
        union_all([sales_df, fees_df]),
        accounts_df,
        turnover_total=turnover,
        unpriced_turnover=when(isnull("rate"), turnover),
        interchange_cost=F.round(turnover * col("rate") * _PERCENT, 2),
        fee_total=col("fee_value"),
    )
    margin = money_or_zero(col("fee_total") - col("interchange_cost"))
    return totals_df.drop("accounts").withColumn("margin", margin)


def _read_tariff_rates(run: Run) -> DataFrame:
    return get_tariff_rates(run.read("stage_tariffs")).drop("has_rate")


def _aggregate_monthly_billing(run: Run) -> DataFrame:
    """Sum `transactions` and each fee family's billed amount by account and month."""
    staged_df = run.read("stage_fees")
    fees_df = join_small_dimension(
        staged_df,
        _resolve_fee_families(staged_df, run.read("fee_dimension")),
        ["fee_id"],
    )
    fees_df = fees_df.filter(col("family").isin(*PER_TRANSACTION_FAMILIES))
    family_totals = [
        F.sum(when(col("family") == family, col("fee_value"))).alias(prefix)
        for family, prefix in PER_TRANSACTION_FAMILIES.items()
    ]
    combined_df = union_all([fees_df, run.read("outlet_turnover")])
    monthly_groups = filter_eligible(
        combined_df, isnotnull("internal_mid"), is_valid_period()
    ).groupBy(*PNL_KEY)
    return monthly_groups.agg(
        F.sum("transactions").alias("transactions"), *family_totals
    )


def _resolve_fee_families(staged_df: DataFrame, dimension_df: DataFrame) -> DataFrame:
    """Resolve each fee's `family` from the dimension, falling back to its most frequent staged value."""
    counts_df = (
        drop_null_keys(staged_df, ["fee_id", "category_l2"])
        .groupBy("fee_id", "category_l2")
        .count()
    )
    definitions_df = drop_null_keys(fee_definitions(dimension_df), ["category_l2"])
    candidates_df = union_all(
        [counts_df, definitions_df.withColumn("is_listed", lit(True))]
    )
    resolved_df = latest_per_key(candidates_df, ["fee_id"], ["is_listed", "count"])
    return resolved_df.select("fee_id", col("category_l2").alias("family"))
