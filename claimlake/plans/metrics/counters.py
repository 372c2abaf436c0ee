"""Reports on counters and histograms."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import translate
from claimlake.functions.text import coalesce_text
from claimlake.functions.times import HOUR
from claimlake.operators.series import (
    histogram_quantiles,
    expand_to_windows,
    compute_sample_increases,
)
from claimlake.plans.metrics import signals
from claimlake.plans.metrics.signals import REPORT_STEP, SERIES_KEY, Total, label
from claimlake.sources.inputs import METRIC_SAMPLES

# Maps each error counter to the label that holds its category.
CATEGORY_LABELS = {
    signals.ERRORS.metric: "error_category",
    signals.DEAD_LETTER_MESSAGES.metric: "reason",
}
QUANTILES = {"p50": 0.50, "p95": 0.95, "p99": 0.99}
RATIOS = {
    "error_rate": signals.ERROR_RATE,
    "download_failure_rate": signals.DOWNLOAD_FAILURE_RATE,
    "write_success_rate": Total(signals.SUCCESSFUL_WRITES, over=signals.WRITES),
}
# Dashboard panels. Each is a fleet-wide total, usually grouped by a label.
PANELS = {
    "throughput": Total(signals.CONSUMED),
    "throughput_by_topic": Total(signals.CONSUMED, by=("topic",)),
    "throughput_by_group": Total(signals.CONSUMED, by=("consumer_group",)),
    "download_throughput": Total(
        signals.CONSUMED.containing("topic", "downloads-pending")
    ),
    "errors_by_category": Total(signals.ERRORS, by=("error_category",)),
    "download_errors_by_category": Total(
        signals.ERRORS.containing("topic", "downloads-pending"), by=("error_category",)
    ),
    "dead_letters_by_domain": Total(signals.DEAD_LETTER_MESSAGES, by=("domain",)),
    "dead_letters_by_reason": Total(signals.DEAD_LETTER_MESSAGES, by=("reason",)),
    "writes_by_table": Total(signals.SUCCESSFUL_WRITES, by=("table",)),
    "lag": Total(signals.LAG, of_levels=True),
    "lag_by_topic": Total(signals.LAG, by=("topic",), of_levels=True),
    "lag_by_group_and_topic": Total(
        signals.LAG, by=("consumer_group", "topic"), of_levels=True
    ),
    "partitions_by_group": Total(
        signals.ASSIGNED_PARTITIONS, by=("consumer_group",), of_levels=True
    ),
}


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each counter's five-minute rate at every sample, accounting for counter resets.

    Returns one row per sample with another sample in the preceding five minutes. The rate is the
    increase between the window's first and last samples divided by the time between them.
    """
    counters_df = METRIC_SAMPLES.read(spark, data_dir).filter(
        F.col("metric_name").endswith("_total")
    )
    rates_df = compute_sample_increases(
        signals.to_points(counters_df), SERIES_KEY, REPORT_STEP
    )
    return rates_df.filter(F.col("sample_count") > 1).withColumnRenamed(
        "at", "sampled_at"
    )


def hourly_error_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors and dead letters per category over the trailing hour, every five minutes.

    Counters reset when their worker restarts, so increases are computed per series before summing.
    """
    ranges = [(metric, HOUR) for metric in CATEGORY_LABELS]
    blocks_df = signals.build_labelled_blocks(
        METRIC_SAMPLES.read(spark, data_dir), ranges
    )
    category = coalesce_text(
        label(translate("metric_name", CATEGORY_LABELS)), "unknown"
    )
    windows_df = expand_to_windows(
        blocks_df.withColumn("category", category), REPORT_STEP
    )
    totals_df = windows_df.groupBy(
        F.col("at").alias("window_end"), "metric_name", "category"
    ).agg(
        F.count("increase").alias("series_count"), F.sum("increase").alias("increase")
    )
    return totals_df.filter(F.col("series_count") > 0)


def quantiles_by(
    samples: DataFrame, bucket_series: signals.Series, by: Sequence[str]
) -> DataFrame:
    """Compute a histogram's p50, p95 and p99 per five-minute window and ``by`` label values."""
    blocks_df = signals.build_labelled_blocks(
        samples, [(bucket_series.metric, REPORT_STEP)]
    )
    matched_df = blocks_df.filter(bucket_series.selected()).withColumns(
        {name: label(name) for name in by}
    )
    rates_df = signals.bucket_rates(matched_df, by, REPORT_STEP)
    return histogram_quantiles(rates_df, ["at", *by], QUANTILES).withColumnRenamed(
        "at", "window_end"
    )


def latency_histogram_quantiles(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("topic",)
) -> DataFrame:
    """Compute processing latency quantiles per topic and five-minute window from histogram buckets.

    Per-worker percentiles cannot be averaged, but their buckets can be summed, so the results are
    valid for the whole fleet.
    """
    samples = METRIC_SAMPLES.read(spark, data_dir)
    return quantiles_by(samples, signals.Series(signals.PROCESSING_TIME), by)


def table_write_quantiles(
    spark: SparkSession, data_dir: str, by: Sequence[str] = ("table",)
) -> DataFrame:
    """Compute write latency quantiles per table and five-minute window from histogram buckets."""
    samples = METRIC_SAMPLES.read(spark, data_dir)
    return quantiles_by(samples, signals.Series(signals.WRITE_TIME), by)


def error_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute fleet-wide error, download failure and write success ratios per five-minute window.

    Rates are summed before dividing, so each worker is weighted by its traffic. A ratio is null
    when there is no traffic.
    """
    ratios_df = signals.evaluate_totals(
        METRIC_SAMPLES.read(spark, data_dir), RATIOS, REPORT_STEP
    )
    return ratios_df.dropna(subset=["denominator"]).select(
        F.col("at").alias("window_end"),
        F.col("name").alias("ratio_name"),
        "numerator",
        "denominator",
        F.col("value").alias("ratio"),
    )


def dashboard_panels(
    spark: SparkSession, data_dir: str, panels: Mapping[str, Total] = PANELS
) -> DataFrame:
    """Compute five-minute dashboard time series for throughput, errors, writes and lag."""
    time_series_df = signals.evaluate_totals(
        METRIC_SAMPLES.read(spark, data_dir), panels, REPORT_STEP
    )
    return time_series_df.select(
        F.col("name").alias("panel"), "scope", F.col("at").alias("window_end"), "value"
    )
