"""Small least-squares models, one per trust or region, solved in closed form from aggregates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK, date_literal
from wardlens.functions.rates import round_for_comparison, has_variation
from wardlens.sources.tables import Tables
from wardlens.thresholds import EMERGENCY_RATE
from wardlens.views.context import with_temperature
from wardlens.views.days import filter_known_regions, get_valid_trust_days
from wardlens.views.search import with_flu_interest

MIN_FLU_EXAMPLES = 10

# Two regressors with correlation r are treated as collinear if 1 - r^2 is at most this value.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_flu_regressions(
    regions: DataFrame, tables: Tables, lag: int = DAYS_PER_WEEK
) -> DataFrame:
    """Regress flu patients per region on search interest and temperature ``lag`` days earlier.

    Coefficients are null for regions with too few examples, or constant or collinear regressors.
    """
    daily_df = filter_known_regions(regions).withColumn(
        "signal_date", F.date_sub("report_date", lag)
    )
    daily_df = with_temperature(daily_df, tables, "temp", on="signal_date")
    daily_df = with_flu_interest(daily_df, tables["trends"], "search", delay=lag)
    examples = daily_df.select(
        "region_name", "search", "temp", F.col("flu_beds_occupied").alias("flu")
    )

    # Fit over a window so that the residuals can be aggregated in the same pass.
    region_window = Window.partitionBy("region_name")

    def cov(a: str, b: str) -> Column:
        return F.covar_pop(a, b).over(region_window)

    def varies_within_region(column: str) -> Column:
        return has_variation(
            F.min(column).over(region_window), F.max(column).over(region_window)
        )

    variance_product = cov("search", "search") * cov("temp", "temp")
    determinant = variance_product - cov("search", "temp") ** 2
    is_solvable = (
        (F.count("*").over(region_window) >= MIN_FLU_EXAMPLES)
        & varies_within_region("search")
        & varies_within_region("temp")
        & (determinant > variance_product * _COLLINEARITY_TOLERANCE)
    )

    def coefficient(regressor: str, other: str) -> Column:
        numerator = cov(regressor, "flu") * cov(other, other) - cov(other, "flu") * cov(
            "search", "temp"
        )
        return F.when(is_solvable, F.try_divide(numerator, determinant)).alias(
            f"{regressor}_coef"
        )

    linear_term = F.col("search_coef") * F.col("search") + F.col("temp_coef") * F.col(
        "temp"
    )
    return (
        examples.dropna()
        .select("*", coefficient("search", "temp"), coefficient("temp", "search"))
        .groupBy("region_name")
        .agg(
            F.count("*").alias("examples"),
            F.avg(F.col("flu") - linear_term).alias("intercept"),
            F.max("search_coef").alias("search_coef"),
            F.max("temp_coef").alias("temp_coef"),
            F.stddev_pop(F.col("flu") - linear_term).alias("rmse"),
        )
    )


def forecast_breaches(
    tables: Tables, history_days: int = 35, horizon_days: int = 14
) -> DataFrame:
    """Extrapolate each trust's recent occupancy trend and classify whether it exceeds 95%."""
    fact_daily = tables["fact_daily"]
    # Collect the latest date as a literal so that the filter can be pushed down to the scan.
    latest_date = date_literal(fact_daily.agg(F.max("report_date")).first()[0])
    recent_df = fact_daily.filter(
        F.col("report_date") > F.date_sub(latest_date, history_days)
    )

    day_offset = F.datediff("report_date", latest_date)
    fitted_rate = F.regr_intercept("ga_occupancy_rate", day_offset)
    projected_rate = (
        fitted_rate + F.regr_slope("ga_occupancy_rate", day_offset) * horizon_days
    )
    outlook = (
        F.when(round_for_comparison(fitted_rate, 9) > EMERGENCY_RATE, "already_above")
        .when(
            round_for_comparison(projected_rate, 9) > EMERGENCY_RATE, "breach_expected"
        )
        .otherwise("below")
    )
    return (
        get_valid_trust_days({"fact_daily": recent_df, "dim_org": tables["dim_org"]})
        .groupBy("org_key", "trust_code")
        .agg(
            F.count("*").alias("days_used"),
            fitted_rate.alias("fitted_rate"),
            projected_rate.alias("projected_rate"),
            outlook.alias("outlook"),
        )
        .filter(F.col("days_used") >= 2)
    )
