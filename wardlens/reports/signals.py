"""Reports on weather and search interest as leading indicators of bed demand.

All reports operate on region-days, so window partition size is bounded by the number of dates.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.functions.calendar import DAYS_PER_WEEK
from wardlens.functions.rates import is_spike, has_variation, label_below
from wardlens.operators.joins import join_by_date
from wardlens.operators.reshape import records
from wardlens.operators.series import calendar_window, value_at_day_offset
from wardlens.sources.tables import Tables
from wardlens.thresholds import SEARCH_SPIKE_FACTOR
from wardlens.views.context import with_temperature
from wardlens.views.days import REGION_DAY_KEYS, filter_known_regions
from wardlens.views.search import FLU_KEYWORD, compute_daily_interest, with_flu_interest

# Temperature bands and their exclusive upper bounds in degrees Celsius.
TEMPERATURE_BANDS = {
    "< 0°C (Freezing)": 0,
    "0-5°C (Very Cold)": 5,
    "5-10°C (Cold)": 10,
    "10-15°C (Mild)": 15,
}
WARMEST_BAND = "> 15°C (Warm)"

RECENT_TREND = "trend_cold_flu_7days_prior"
EARLIER_TREND = "trend_cold_flu_14days_prior"


def early_warnings(
    region_days_df: DataFrame, factor: float = SEARCH_SPIKE_FACTOR
) -> DataFrame:
    """Flag region-days where flu search interest spiked a week earlier.

    Lags are row offsets within each region, so they span more calendar days if dates are missing.
    """
    region_window = Window.partitionBy("region_name").orderBy("report_date")
    has_spiked = is_spike(F.col(RECENT_TREND), F.col(EARLIER_TREND), factor)
    signal = F.when(has_spiked, "Trend Spike Detected 7 Days Prior")
    return (
        filter_known_regions(region_days_df)
        .select(
            *REGION_DAY_KEYS,
            F.col("flu_beds_occupied").alias("total_flu_patients"),
            F.col("trend_cold_flu").alias("current_trend"),
            F.lag("trend_cold_flu", DAYS_PER_WEEK)
            .over(region_window)
            .alias(RECENT_TREND),
            F.lag("trend_cold_flu", 2 * DAYS_PER_WEEK)
            .over(region_window)
            .alias(EARLIER_TREND),
        )
        .filter(F.col(EARLIER_TREND).isNotNull())
        .withColumn("early_warning_signal", signal.otherwise("No Early Warning"))
        .orderBy(F.desc("report_date"), "region_name")
    )


def demand_by_temperature(region_days_df: DataFrame) -> DataFrame:
    """Return mean regional demand per temperature band, highest critical care demand first."""
    band = label_below(F.col("region_temp_mean"), TEMPERATURE_BANDS, WARMEST_BAND)
    return (
        region_days_df.filter(F.col("region_temp_mean").isNotNull())
        .groupBy(band.alias("temperature_band"))
        .agg(
            F.count("*").alias("observation_count"),
            F.avg("cc_beds_occupied").alias("avg_cc_patients"),
            F.avg("flu_beds_occupied").alias("avg_flu_patients"),
            F.avg("ga_beds_occupied").alias("avg_ga_patients"),
        )
        .orderBy(F.desc("avg_cc_patients"), "temperature_band")
    )


def correlation_by_lag(
    region_days_df: DataFrame, tables: Tables, lags: Sequence[int] = range(15)
) -> DataFrame:
    """Correlate critical care with lagged temperature and flu with lagged searches, per region.

    Lags are in calendar days and can refer to dates with no bed reports. Correlation and slope are
    null if either series is constant.
    """
    lagged = (
        filter_known_regions(region_days_df)
        .withColumn("lag_days", F.explode(F.lit(list(lags))))
        .withColumn("signal_date", F.date_sub("report_date", "lag_days"))
    )
    interest = compute_daily_interest(tables["trends"], {"search": FLU_KEYWORD})
    lagged = join_by_date(
        with_temperature(lagged, tables, "temperature", on="signal_date"),
        interest.withColumnRenamed("report_date", "signal_date"),
        "signal_date",
    )
    demand_cols_by_signal = {
        "temperature": "cc_beds_occupied",
        "search": "flu_beds_occupied",
    }
    pairs = records(
        {"driver": signal_col, "x": F.col(signal_col), "y": F.col(demand_col)}
        for signal_col, demand_col in demand_cols_by_signal.items()
    )

    is_complete_pair = F.col("x").isNotNull() & F.col("y").isNotNull()
    x = F.when(is_complete_pair, F.col("x"))
    y = F.when(is_complete_pair, F.col("y"))
    both_vary = has_variation(F.min(x), F.max(x)) & has_variation(F.min(y), F.max(y))
    covariance = F.when(both_vary, F.covar_pop(x, y))
    return (
        lagged.select("region_name", "lag_days", F.inline(pairs))
        .groupBy("region_name", "driver", "lag_days")
        .agg(
            F.count(x).alias("pairs"),
            F.try_divide(covariance, F.sqrt(F.var_pop(x) * F.var_pop(y))).alias(
                "correlation"
            ),
            F.try_divide(covariance, F.var_pop(x)).alias("slope"),
        )
    )


def spike_hit_rate(
    region_days_df: DataFrame,
    trends: DataFrame,
    lead_days: int = DAYS_PER_WEEK,
    factor: float = SEARCH_SPIKE_FACTOR,
) -> DataFrame:
    """Compute the share of flu search spikes followed by a rise in flu patients, per region."""
    region_window = calendar_window(["region_name"], "report_date")
    df = filter_known_regions(region_days_df).select(
        *REGION_DAY_KEYS,
        F.col("flu_beds_occupied").alias("flu"),
        value_at_day_offset("flu_beds_occupied", lead_days, region_window).alias(
            "later_flu"
        ),
    )
    df = with_flu_interest(df, trends, "interest")
    df = with_flu_interest(df, trends, "earlier_interest", delay=DAYS_PER_WEEK)

    spiked = is_spike(F.col("interest"), F.col("earlier_interest"), factor)
    increased = F.col("later_flu") > F.col("flu")
    spikes = F.count_if(spiked & increased.isNotNull())
    hits = F.count_if(spiked & increased)
    return df.groupBy("region_name").agg(
        F.count_if(spiked.isNotNull() & increased.isNotNull()).alias("days_tested"),
        spikes.alias("spikes"),
        hits.alias("hits"),
        F.try_divide(hits, spikes).alias("hit_rate"),
    )
