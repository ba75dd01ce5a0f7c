"""Reports and models for capacity planning, tuning and monitoring."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from waybill.analysis import anomalies, capacity, tuning
from waybill.analysis.models import (
    BatchSizeModel,
    CompletionModel,
    declared_sizes,
    labelled_sessions,
)
from waybill.operators.routing import by_arrival_time
from waybill.queries.common import read_messages_by_send_time
from waybill.settings import SECOND
from waybill.sources.output import Output
from waybill.sources.tables import read_table

SWEPT_GAP_SECONDS = (5, 20, 60, 120, 300)
SWEPT_WINDOW_SECONDS = (60, 240, 600)
TRAINING_CUTOFF_MS = (
    int(datetime(2025, 3, 25, tzinfo=timezone.utc).timestamp()) * SECOND
)


def gap_window_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count verified batches and ambiguous matches for each combination of session gap and join window.

    Returns one row per combination. A good setting has many ``matched_manifests`` and few
    ``ambiguous_manifests``.
    """
    gaps_ms, windows_ms = (
        [seconds * SECOND for seconds in candidates]
        for candidates in (SWEPT_GAP_SECONDS, SWEPT_WINDOW_SECONDS)
    )
    return tuning.sweep_timing_parameters(
        read_messages_by_send_time(spark, tables_dir), gaps_ms, windows_ms
    ).selectExpr(
        f"int(gap_ms div {SECOND}) AS gap_seconds",
        f"int(window_ms div {SECOND}) AS window_seconds",
        "* EXCEPT (gap_ms, window_ms)",
    )


def learn_session_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the session gap that best separates each producer's batches and write it to a settings table.

    Manifests provide the ground truth for batch boundaries. ``errors`` counts the intervals between
    records that the best gap misclassifies, and ``default_errors`` is the same count for the default gap.
    """
    return Output.scratch(spark, "gaps").write(
        "session_gaps", tuning.learn_gaps(read_messages_by_send_time(spark, tables_dir))
    )


def lateness_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile record lateness relative to each partition's stream time, to help choose a grace period.

    Returns one row per partition and day, counting records that are late by any amount, by more than
    the grace period, by more than the session gap plus grace period, and by more than the retention period.
    """
    return tuning.lateness(read_messages_by_send_time(spark, tables_dir))


def replay_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each producer's send-time sessions with the sessions built live by arrival time.

    A backfill reproduces the live results only for ``stable_sessions``, which contain the same records
    whichever timestamp is used.
    """
    return tuning.clock_drift(read_messages_by_send_time(spark, tables_dir))


def state_size_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report the size of the session store at each minute.

    Use the peak to size the store. A steadily growing ``largest_session`` indicates a producer that is
    never idle long enough to close its session.
    """
    return capacity.state_per_minute(read_messages_by_send_time(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the daily median and tail latency from manifest creation to live delivery.

    Deliveries follow the eager rule by arrival time. Delivery counts are exact, and the quantiles are
    approximated with a sketch.
    """
    return capacity.daily_latency_quantiles(
        by_arrival_time(read_table(spark, tables_dir, "message_log"))
    )


def approx_active_producers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write daily distinct-count sketches and use them to estimate daily and weekly active producers.

    The sketches are mergeable, so any date range can be estimated later without rescanning the log.
    """
    sketches = capacity.daily_producer_sketches(
        read_messages_by_send_time(spark, tables_dir)
    )
    return capacity.estimate_daily_and_weekly_producers(
        Output.scratch(spark, "producers").write("daily_sketches", sketches)
    )


def predict_session_completion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on messages before the cutoff and predict each later session's probability of becoming a verified batch.

    ``p_complete`` uses only features available at session start, so it can serve as an early warning.
    ``completed`` is the actual outcome under the final rule.
    """
    messages = read_messages_by_send_time(spark, tables_dir)
    model_output = Output.scratch(spark, "completion-model")
    CompletionModel.train(
        labelled_sessions(messages.filter(f"ts_ms < {TRAINING_CUTOFF_MS}"))
    ).save(model_output)
    holdout_sessions = labelled_sessions(messages).filter(
        f"start_ms >= {TRAINING_CUTOFF_MS}"
    )
    predictions = CompletionModel.load(spark, model_output.location).score(
        holdout_sessions
    )
    return predictions.select("producer_id", "start_ms", "completed", "p_complete")


def forecast_batch_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on manifests before the cutoff and flag later manifests whose record count is an outlier.

    Each row includes the producer's typical batch size and a 90% prediction interval. ``is_unusual`` is
    true for counts outside that interval.
    """
    batch_sizes = declared_sizes(read_messages_by_send_time(spark, tables_dir))
    model_output = Output.scratch(spark, "size-model")
    BatchSizeModel.train(
        batch_sizes.filter(f"manifest_ms < {TRAINING_CUTOFF_MS}")
    ).save(model_output)
    holdout_sizes = batch_sizes.filter(f"manifest_ms >= {TRAINING_CUTOFF_MS}").drop(
        "manifest_ms"
    )
    return BatchSizeModel.load(spark, model_output.location).score(holdout_sizes)


def detect_producer_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag six-hour periods in which a producer's send rate, idle time, retries or failures deviate from its baseline.

    Returns one row per producer, period and signal, with the ``observed`` and ``expected`` values.
    ``score`` is their difference in standard deviations.
    """
    output = Output.scratch(spark, "anomalies")
    signals = output.write(
        "signals",
        anomalies.compute_period_signals(read_messages_by_send_time(spark, tables_dir)),
    )
    return anomalies.flag_anomalies(
        signals, output.write("baselines", anomalies.fit_baselines(signals))
    )
