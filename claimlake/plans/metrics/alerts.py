"""Evaluate alert rules over historical metrics, and gauge rules over the live stream."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimlake.functions.expressions import (
    Rule,
    literal_struct,
    all_matches,
    coalesce_zero,
)
from claimlake.functions.times import HOUR, MICROS_PER_SECOND, MINUTE
from claimlake.operators.frames import checkpoint, create_literal_df, union_by_name
from claimlake.operators.joins import prefilter_by_keys
from claimlake.operators.runs import find_run_fragments, find_sustained_runs
from claimlake.operators.series import (
    block_starts,
    histogram_quantiles,
    assign_to_blocks,
    compute_sample_increases,
)
from claimlake.plans.metrics import signals
from claimlake.plans.metrics.alert_rules import ALERT_RULES, AlertRule
from claimlake.plans.metrics.signals import (
    SERIES_KEY,
    Quantile,
    Series,
    SeriesRate,
    Total,
)
from claimlake.session import run_in_parallel
from claimlake.settings import DEFAULTS, Settings
from claimlake.site import Site
from claimlake.sources.inputs import METRIC_SAMPLES
from claimlake.sources.tables import TableSpec
from claimlake.streaming.microbatch import MicroBatch
from claimlake.streaming.workers import Worker, drain

Rules = Sequence[AlertRule]

# A gap between samples longer than this ends the series' current run.
MAX_SAMPLE_GAP = 5 * MINUTE
# Evaluation interval for signals that aggregate multiple series.
EVALUATION_STEP = MINUTE

_BLOCK_SECONDS = HOUR
_RULE_COLUMNS = ("rule_name", "severity")
_SERIES_SCOPE = ("instance_id", "labels")

GAUGE_SAMPLES = TableSpec("alerts/gauge_samples")
GAUGE_RUNS = TableSpec("alerts/gauge_runs", replace_by=("series",))
GAUGE_ALERTS = TableSpec("alerts/gauge_alerts", replace_by=("series",))
ALERT_HISTORY = TableSpec("alerts/history", snapshot=True)


def _filter_rules_by_signal_type(rules: Rules, signal_type: type) -> Rules:
    return [rule for rule in rules if isinstance(rule.signal, signal_type)]


def _lookback_seconds(rules: Rules, max_gap: int) -> int:
    return max(rule.hold_minutes for rule in rules) * MINUTE + max_gap


def _build_run_fragments(
    points_df: DataFrame,
    scope: Sequence[str],
    rules: Rules,
    matches_rule: Callable[[AlertRule], Column],
    max_gap: int,
) -> DataFrame:
    """Match each point to its applicable rules and find run fragments where the condition holds."""

    def build_rule_struct(rule: AlertRule) -> Column:
        return literal_struct(
            rule_name=rule.name,
            severity=rule.severity,
            hold_seconds=rule.hold_minutes * MINUTE,
            **rule.condition._asdict(),
        )

    matched_df = points_df.select(
        "*",
        F.inline(all_matches((matches_rule(r), build_rule_struct(r)) for r in rules)),
    )
    blocks_df = assign_to_blocks(
        matched_df, _BLOCK_SECONDS, _lookback_seconds(rules, max_gap)
    )
    condition_met = F.col("value").between(F.col("low"), F.col("high"))
    return find_run_fragments(
        blocks_df, (*scope, *_RULE_COLUMNS), condition_met, max_gap
    )


def _merge_into_firings(fragments_df: DataFrame, scope: Sequence[str]) -> DataFrame:
    return find_sustained_runs(fragments_df, (*scope, *_RULE_COLUMNS)).select(
        "rule_name",
        *scope,
        "pending_at",
        "fired_at",
        "last_at",
        "severity",
        "fired_value",
    )


def _gauge_points(samples: DataFrame, rules: Rules) -> DataFrame:
    return signals.to_points(samples, (rule.signal.metric for rule in rules))


def _gauge_fragments(points_df: DataFrame, rules: Rules) -> DataFrame:
    labelled_df = signals.with_labels(points_df)
    return _build_run_fragments(
        labelled_df, _SERIES_SCOPE, rules, lambda r: r.signal.selected(), MAX_SAMPLE_GAP
    )


def gauge_firings(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return firings for rules on the gauge values of individual series."""
    return _merge_into_firings(
        _gauge_fragments(_gauge_points(samples, rules), rules), _SERIES_SCOPE
    )


def rate_firings(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return firings for rules on the rates of individual series."""

    def compute_rates(minutes: int) -> DataFrame:
        metrics = (
            rule.signal.series.metric
            for rule in rules
            if rule.signal.minutes == minutes
        )
        rates_df = compute_sample_increases(
            signals.to_points(samples, metrics), SERIES_KEY, minutes * MINUTE
        )
        return rates_df.withColumns({"minutes": F.lit(minutes), "value": F.col("rate")})

    def matches_rule(rule: AlertRule) -> Column:
        return rule.signal.series.selected() & (F.col("minutes") == rule.signal.minutes)

    all_rates_df = union_by_name(
        map(compute_rates, sorted({rule.signal.minutes for rule in rules}))
    )
    fragments_df = _build_run_fragments(
        signals.with_labels(all_rates_df),
        _SERIES_SCOPE,
        rules,
        matches_rule,
        MAX_SAMPLE_GAP,
    )
    return _merge_into_firings(fragments_df, _SERIES_SCOPE)


def fleet_firings(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return firings for rules on totals aggregated across all instances."""

    def matches_rule(rule: AlertRule) -> Column:
        return F.col("name") == rule.name

    totals_df = signals.evaluate_totals(
        samples, {rule.name: rule.signal for rule in rules}, EVALUATION_STEP
    )
    return _merge_into_firings(
        _build_run_fragments(
            totals_df, ["scope"], rules, matches_rule, EVALUATION_STEP
        ),
        ["scope"],
    )


def latency_firings(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return firings for rules on quantiles per instance and subject."""
    scope = ("instance_id", "subject")
    signal_ids = {rule.signal: index for index, rule in enumerate(rules)}

    def build_signal_matcher(signal: Quantile) -> Rule:
        matches_range = F.col("range_seconds") == signal.minutes * MINUTE
        signal_struct = literal_struct(signal=signal_ids[signal], share=signal.share)
        subject = signals.label(signal.subject)
        return (
            (F.col("metric_name") == signal.metric) & matches_range,
            signal_struct.withField("subject", subject),
        )

    def matches_rule(rule: AlertRule) -> Column:
        return F.col("signal") == signal_ids[rule.signal]

    ranges = [(signal.metric, signal.minutes * MINUTE) for signal in signal_ids]
    blocks_df = signals.build_labelled_blocks(samples, ranges, EVALUATION_STEP)
    matched_df = blocks_df.select(
        "*", F.inline(all_matches(map(build_signal_matcher, signal_ids)))
    )
    keys = ("signal", "share", *scope)
    buckets_df = signals.bucket_rates(matched_df, keys, EVALUATION_STEP)
    quantiles_df = histogram_quantiles(
        buckets_df, (*keys, "at"), {"value": F.col("share")}
    )
    return _merge_into_firings(
        _build_run_fragments(quantiles_df, scope, rules, matches_rule, EVALUATION_STEP),
        scope,
    )


_EVALUATORS_BY_SIGNAL_TYPE = {
    Series: gauge_firings,
    SeriesRate: rate_firings,
    Total: fleet_firings,
    Quantile: latency_firings,
}


def evaluate_alert_rules(samples: DataFrame, rules: Rules) -> DataFrame:
    """Return firings for any mix of rules. Columns that do not apply to a signal type are null.

    Signal types are evaluated as separate parallel jobs, because a single combined query would be
    fully replanned after each of its many stages.
    """

    def evaluate(signal_type: type) -> DataFrame:
        return checkpoint(
            _EVALUATORS_BY_SIGNAL_TYPE[signal_type](
                samples, _filter_rules_by_signal_type(rules, signal_type)
            )
        )

    signal_types = [
        signal_type
        for signal_type in _EVALUATORS_BY_SIGNAL_TYPE
        if _filter_rules_by_signal_type(rules, signal_type)
    ]
    return union_by_name(run_in_parallel(samples.sparkSession, evaluate, signal_types))


def _with_series_key(df: DataFrame) -> DataFrame:
    """Add the composite key ``series``, which is non-null even when its components are null."""
    return df.withColumn("series", F.to_json(F.array(*_SERIES_SCOPE)))


def build_gauge_alert_worker(rules: Rules = ALERT_RULES) -> Worker:
    """Build a worker that incrementally updates the gauge alerts.

    A late-arriving sample can split a run or merge two, so samples are persisted. Each batch
    recomputes the affected hourly blocks and replaces alerts only for the series in that batch.
    """
    rules = _filter_rules_by_signal_type(rules, Series)
    lookback = _lookback_seconds(rules, MAX_SAMPLE_GAP)
    block_keys = ["series", "block_start"]

    def process_batch(points_df: DataFrame, batch: MicroBatch) -> None:
        points_df = batch.cache(points_df)
        batch.emit(GAUGE_SAMPLES, points_df)
        block_start = F.explode(
            block_starts(F.unix_micros("at"), _BLOCK_SECONDS, lookback)
        )
        affected_blocks_df = (
            _with_series_key(points_df)
            .withColumn("block_start", block_start)
            .select(*block_keys)
            .distinct()
        )
        affected_blocks_df = batch.cache(affected_blocks_df)
        affected_series_df = affected_blocks_df.select("series").distinct()
        if (stored_points_df := batch.stored(GAUGE_SAMPLES)) is not None:
            (cutoff_micros,) = affected_blocks_df.agg(
                F.min("block_start") - lookback * MICROS_PER_SECOND
            ).first()
            recent_points_df = stored_points_df.filter(
                F.col("at") >= F.timestamp_micros(F.lit(cutoff_micros).cast("bigint"))
            )
            points_df = points_df.unionByName(
                prefilter_by_keys(recent_points_df, points_df.select(*_SERIES_SCOPE))
            )

        fragments_df = _with_series_key(_gauge_fragments(points_df, rules)).join(
            affected_blocks_df, block_keys, "left_semi"
        )
        if (stored_fragments_df := batch.stored(GAUGE_RUNS)) is not None:
            series_fragments_df = stored_fragments_df.join(
                affected_series_df, "series", "left_semi"
            )
            fragments_df = fragments_df.unionByName(
                series_fragments_df.join(affected_blocks_df, block_keys, "left_anti")
            )
        fragments_df = batch.cache(fragments_df)
        batch.emit(GAUGE_RUNS, union_by_name([fragments_df, affected_series_df]))
        batch.emit(
            GAUGE_ALERTS,
            union_by_name(
                [
                    _with_series_key(_merge_into_firings(fragments_df, _SERIES_SCOPE)),
                    affected_series_df,
                ]
            ),
        )

    return Worker(
        "gauge-watcher",
        METRIC_SAMPLES,
        process_batch,
        partial(_gauge_points, rules=rules),
    )


def gauge_alerts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rules: Rules = ALERT_RULES,
) -> DataFrame:
    """Evaluate lag, connection and circuit-breaker rules on the sample stream; return the alerts.

    Returns one row per rule, series and continuous run of samples that lasted long enough to fire.
    Runs still pending at shutdown resume after a restart.
    """
    site = Site(spark, data_dir, settings)
    drain(site, build_gauge_alert_worker(rules))
    return site.table(GAUGE_ALERTS).read().drop("series")


def rate_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = ALERT_RULES
) -> DataFrame:
    """Return alerts on individual dead-letter, producer-error and breaker-failure counters.

    The rate is computed at every sample of each series. Returns one row per rule, series and
    continuous run above the threshold that lasted long enough to fire.
    """
    return rate_firings(
        METRIC_SAMPLES.read(spark, data_dir),
        _filter_rules_by_signal_type(rules, SeriesRate),
    )


def fleet_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = ALERT_RULES
) -> DataFrame:
    """Return alerts on error ratios, throughput, writes and backlog across all instances.

    Totals are evaluated every minute. A minute with no series has no value, so it ends the current
    run instead of counting as zero.
    """
    return fleet_firings(
        METRIC_SAMPLES.read(spark, data_dir), _filter_rules_by_signal_type(rules, Total)
    )


def latency_alerts(
    spark: SparkSession, data_dir: str, rules: Rules = ALERT_RULES
) -> DataFrame:
    """Return alerts on each instance's p95 processing or table-write latency.

    The percentile is evaluated every minute per instance and topic or table, so one slow worker
    is not masked by many fast ones.
    """
    return latency_firings(
        METRIC_SAMPLES.read(spark, data_dir),
        _filter_rules_by_signal_type(rules, Quantile),
    )


def full_alert_rule_set(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    rules: Rules = ALERT_RULES,
) -> DataFrame:
    """Write all firings to the alert history and return firing statistics per rule.

    Returns one row per rule, including rules that never fired. Use this to backtest new thresholds
    on historical data before they page anyone.
    """
    site = Site(spark, data_dir, settings)
    history_table = site.table(ALERT_HISTORY)
    history_table.write(evaluate_alert_rules(site.read(METRIC_SAMPLES), rules))
    rules_df = create_literal_df(
        spark,
        [(rule.name, rule.severity) for rule in rules],
        "rule_name string, severity string",
    )
    firing_micros = coalesce_zero(
        F.sum(F.unix_micros("last_at") - F.unix_micros("fired_at"))
    )
    grouped_by_rule = union_by_name([history_table.read(), rules_df]).groupBy(
        "rule_name", "severity"
    )
    return grouped_by_rule.agg(
        F.count("fired_at").alias("firings"),
        (firing_micros / MICROS_PER_SECOND).alias("firing_seconds"),
        F.min("fired_at").alias("first_fired_at"),
        F.max("last_at").alias("last_firing_at"),
    )
