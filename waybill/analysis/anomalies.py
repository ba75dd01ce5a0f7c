"""Detect periods in which a producer deviates from its own baseline.

Four signals are computed per producer and period. Two are magnitudes, compared on a log scale with
the producer's median and quartiles: ``pace`` (record count) and ``pause`` (mean milliseconds
between records in a session). Two are rates, compared with the producer's other periods using a
likelihood ratio: ``retries`` (fraction of manifests) and ``failures`` (fraction of sessions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from waybill.analysis.models import labelled_sessions
from waybill.operators.routing import PRODUCER_KEY, select_manifests
from waybill.settings import HOUR, JOIN_TIMING, Timing

_PERIOD_KEYS = [*PRODUCER_KEY, "period_ms"]
_SIGNAL_KEYS = [*PRODUCER_KEY, "signal"]

# Interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Lower bound on the log-scale spread, so small variations in a very regular producer are not flagged.
_MIN_SPREAD = 0.5


def compute_period_signals(
    messages_df: DataFrame, period_ms: int = 6 * HOUR, timing: Timing = JOIN_TIMING
) -> DataFrame:
    """Return one row per producer, period and signal with its ``value`` and, for rates, the sample size ``trials``."""

    def floor_to_period(time_column: str) -> Column:
        return expr(f"floor({time_column} / {period_ms}) * {period_ms}").alias(
            "period_ms"
        )

    def build_signal_expr(
        name: str, value_expr: str, trials_expr: str = "bigint(NULL)"
    ) -> str:
        return f"named_struct('signal', '{name}', 'value', double({value_expr}), 'trials', {trials_expr})"

    session_signal_exprs = (
        build_signal_expr("pace", "sum(record_count)"),
        build_signal_expr(
            "pause", "try_divide(sum(end_ms - start_ms), sum(record_count - 1))"
        ),
        build_signal_expr("failures", "avg(int(NOT completed))", "count(*)"),
    )
    manifest_signal_expr = build_signal_expr(
        "retries",
        "1 - count(DISTINCT created_ms, total_records) / count(*)",
        "count(*)",
    )
    sessions_per_period = labelled_sessions(messages_df, timing).groupBy(
        *PRODUCER_KEY, floor_to_period("start_ms")
    )
    manifests_per_period = select_manifests(messages_df).groupBy(
        *PRODUCER_KEY, floor_to_period("manifest_ms")
    )
    return (
        sessions_per_period.agg(
            expr(f"array({', '.join(session_signal_exprs)}) AS signals")
        )
        .unionByName(
            manifests_per_period.agg(expr(f"array({manifest_signal_expr}) AS signals"))
        )
        .selectExpr(*_PERIOD_KEYS, "inline(signals)")
        .filter("value IS NOT NULL")
    )


def fit_baselines(signals_df: DataFrame) -> DataFrame:
    """Compute baseline statistics for each producer and signal."""
    return signals_df.groupBy(*_SIGNAL_KEYS).agg(
        expr("count(*) AS periods"),
        expr("percentile_approx(log1p(value), array(0.25, 0.5, 0.75)) AS quartiles"),
        expr("sum(trials) AS all_trials"),
        expr("sum(round(value * trials)) AS all_hits"),
    )


def flag_anomalies(
    signals_df: DataFrame,
    baselines_df: DataFrame,
    threshold: float = 3.5,
    min_periods: int = 5,
) -> DataFrame:
    """Return signals at least ``threshold`` standard deviations from the baselines fitted on those same signals.

    ``score`` is the signed deviation, positive when the value is higher than ``expected``.
    """
    # Apply a small-sample correction, since the IQR underestimates the spread with few periods.
    spread = f"greatest((quartiles[2] - quartiles[0]) / {_NORMAL_IQR}, {_MIN_SPREAD}) * (1 + 2 / periods)"
    leave_one_out_rate = (
        "(all_hits - round(value * trials) + 0.5) / (all_trials - trials + 1)"
    )
    kl_divergence = """if(value > 0, value * ln(value / expected), 0)
        + if(value < 1, (1 - value) * ln((1 - value) / (1 - expected)), 0)"""
    effective_sample_size = "trials * (all_trials - trials) / all_trials"
    rate_score = f"sign(value - expected) * sqrt(greatest(2 * {effective_sample_size} * ({kl_divergence}), 0))"
    return (
        signals_df.join(baselines_df.filter(f"periods >= {min_periods}"), _SIGNAL_KEYS)
        .withColumn(
            "expected",
            expr(f"if(trials IS NULL, expm1(quartiles[1]), {leave_one_out_rate})"),
        )
        .withColumn(
            "score",
            expr(
                f"if(trials IS NULL, (log1p(value) - quartiles[1]) / ({spread}), {rate_score})"
            ),
        )
        .filter(f"abs(score) >= {threshold}")
        .selectExpr(*_PERIOD_KEYS, "signal", "value AS observed", "expected", "score")
    )
