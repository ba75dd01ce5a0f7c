"""Statistical models of per-producer behavior.

There can be millions of producers, so a model is stored as two tables: per-producer parameters, and a few
rows of global parameters that serve as the fallback for unseen producers. Training is an aggregation and
scoring is a join.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, coalesce, expr, lit, percentile_approx

from waybill.operators.matching import attach_manifests
from waybill.operators.routing import (
    PRODUCER_KEY,
    select_data_records,
    select_manifests,
)
from waybill.operators.sessions import sessions
from waybill.plans.skew import join_skew_aware
from waybill.plans.staging import stage_and_measure
from waybill.settings import JOIN_TIMING, Timing
from waybill.sources.output import Output


@dataclass(frozen=True)
class ProducerModel:
    """Base class for trained per-producer models.

    Attributes:
        producers: One row per producer seen in training.
        shared: A fixed number of rows of parameters that apply to all producers.
    """

    producers: DataFrame
    shared: DataFrame

    def save(self, output: Output) -> None:
        """Write the model as the tables ``producers`` and ``shared``."""
        output.write_all(producers=self.producers, shared=self.shared)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Self:
        """Read the model that :meth:`save` wrote to ``location``."""
        return cls(
            spark.read.parquet(f"{location}/producers"),
            spark.read.parquet(f"{location}/shared"),
        )


def labelled_sessions(messages: DataFrame, timing: Timing = JOIN_TIMING) -> DataFrame:
    """Return sessions with a ``completed`` label from the final rule and the log2 bucket of the preceding pause."""
    pause_sql = (
        "start_ms - lag(end_ms) OVER (PARTITION BY producer_id ORDER BY start_ms)"
    )
    sessions_df = sessions(select_data_records(messages), timing.gap_ms).selectExpr(
        "*", f"coalesce(int(log2({pause_sql})), 0) AS pause_class"
    )
    with_manifests = attach_manifests(
        sessions_df, select_manifests(messages), timing.window_ms
    )
    return with_manifests.selectExpr(
        "* EXCEPT (manifest, matching_manifests)", "matching_manifests > 0 AS completed"
    )


class CompletionModel(ProducerModel):
    """Predicts the probability that a session ends as a verified batch, using features known at session start.

    The prediction is the producer's historical completion rate, shrunk toward the overall rate for small
    samples, with a log-odds correction for the length of the preceding pause. A session that starts soon
    after another is often the remainder of a stalled batch.
    """

    PRIOR_SESSIONS = 3
    CORRECTION_PENALTY = 5
    PAUSE_CLASSES = 64

    @classmethod
    def train(cls, training_df: DataFrame) -> CompletionModel:
        """Fit the model to the output of :func:`labelled_sessions`."""
        training_df, metrics = stage_and_measure(
            training_df, rate=expr("(count_if(completed) + 0.5D) / (count(*) + 1)")
        )
        prior_sql = f"{cls.PRIOR_SESSIONS * metrics['rate']}D"
        producer_stats = training_df.groupBy(*PRODUCER_KEY).agg(
            expr("count(*) AS seen"), expr("count_if(completed) AS verified")
        )
        producers = producer_stats.selectExpr(
            *PRODUCER_KEY,
            f"(verified + {prior_sql}) / (seen + {cls.PRIOR_SESSIONS}) AS rate",
        )

        # Take one Newton step per pause class, using leave-one-out rates as the baseline.
        leave_one_out_rate_sql = f"(verified - int(completed) + {prior_sql}) / (seen - 1 + {cls.PRIOR_SESSIONS})"
        newton_step_sql = f"sum(int(completed) - rate) / (sum(rate * (1 - rate)) + {cls.CORRECTION_PENALTY}) AS correction"
        corrections = (
            training_df.join(producer_stats, list(PRODUCER_KEY))
            .withColumn("rate", expr(leave_one_out_rate_sql))
            .groupBy("pause_class")
            .agg(expr(newton_step_sql))
        )
        pause_classes = training_df.sparkSession.range(
            cls.PAUSE_CLASSES, numPartitions=1
        ).toDF("pause_class")
        shared = pause_classes.join(corrections, "pause_class", "left").fillna(0.0)
        return cls(producers, shared.withColumn("overall_rate", lit(metrics["rate"])))

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``p_complete`` to rows that have a ``producer_id`` and a ``pause_class``."""
        # The shared table has exactly one row per pause class.
        return (
            features.join(self.producers, list(PRODUCER_KEY), "left")
            .join(broadcast(self.shared), "pause_class")
            .withColumn("rate", coalesce("rate", "overall_rate"))
            .select(
                *features.columns,
                expr("rate / (rate + (1 - rate) * exp(-correction)) AS p_complete"),
            )
        )


def declared_sizes(messages: DataFrame) -> DataFrame:
    """Return the batch sizes of manifests that declare at least one record."""
    manifests = select_manifests(messages).filter("total_records >= 1")
    return manifests.select(
        *PRODUCER_KEY, "manifest_seq", "manifest_ms", "total_records"
    )


class BatchSizeModel(ProducerModel):
    """Estimates each producer's median batch size and a 90% prediction interval, fitted on a log scale.

    A producer's variance is shrunk toward the pooled variance when it has few manifests. The interval
    width, in standard deviations, is calibrated on the leave-one-out residuals of the training manifests.
    """

    PRIOR_MANIFESTS = 3
    COVERAGE = 0.9
    NORMAL_WIDTH = 1.645
    SMALLEST_VARIANCE = 1e-4

    @classmethod
    def train(cls, batch_sizes: DataFrame) -> BatchSizeModel:
        """Fit the model to the output of :func:`declared_sizes`."""
        log_sizes = batch_sizes.selectExpr(
            *PRODUCER_KEY, "manifest_seq", "ln(total_records) AS size"
        )
        producer_stats, pooled_stats = stage_and_measure(
            log_sizes.groupBy(*PRODUCER_KEY).agg(
                expr("count(*) AS seen"),
                expr("avg(size) AS mean"),
                expr("percentile_approx(size, 0.5, 1000) AS median"),
                expr("var_pop(size) * count(*) AS squares"),
            ),
            variance=expr("try_divide(sum(squares), sum(seen - 1))"),
        )
        prior_sql = f"{cls.PRIOR_MANIFESTS * max(pooled_stats['variance'] or 0, cls.SMALLEST_VARIANCE)}D"

        def build_stddev_sql(sum_squares: str, sample_count: str) -> str:
            return f"sqrt(({sum_squares} + {prior_sql}) / ({sample_count} - 1 + {cls.PRIOR_MANIFESTS}) * (1 + 1 / ({sample_count})))"

        residual_sql = "((size - mean) * seen / (seen - 1))"
        leave_one_out_stddev_sql = build_stddev_sql(
            f"greatest(squares - {residual_sql} * (size - mean), 0)", "seen - 1"
        )
        calibration_df = join_skew_aware(
            log_sizes,
            producer_stats.filter("seen > 1"),
            PRODUCER_KEY,
            salt="manifest_seq",
        )
        critical_value = calibration_df.agg(
            percentile_approx(
                expr(f"abs({residual_sql}) / {leave_one_out_stddev_sql}"), cls.COVERAGE
            )
        ).first()[0]
        margin_sql = f"{critical_value or cls.NORMAL_WIDTH}D * {build_stddev_sql('squares', 'seen')}"
        producers = producer_stats.selectExpr(
            *PRODUCER_KEY,
            f"array(least(mean - {margin_sql}, median), median, greatest(mean + {margin_sql}, median)) AS sizes",
        )
        tail_prob = (1 - cls.COVERAGE) / 2
        global_quantiles = coalesce(
            percentile_approx("size", [tail_prob, 0.5, 1 - tail_prob]),
            lit([0.0, 0.0, 0.0]),
        )
        return cls(producers, log_sizes.agg(global_quantiles.alias("sizes")))

    def score(self, batch_sizes: DataFrame) -> DataFrame:
        """Add ``expected_total``, ``low_total``, ``high_total`` and ``is_unusual`` to manifests."""
        return (
            join_skew_aware(
                batch_sizes,
                self.producers,
                PRODUCER_KEY,
                salt="manifest_seq",
                how="left",
            )
            .withColumn("sizes", coalesce("sizes", self.shared.scalar()))
            .selectExpr(
                *batch_sizes.columns,
                "round(exp(sizes[1]), 6) AS expected_total",
                "greatest(round(exp(sizes[0]), 6), 1) AS low_total",
                f"least(round(exp(sizes[2]), 6), {2**31}) AS high_total",
            )
            .withColumn(
                "is_unusual", expr("total_records NOT BETWEEN low_total AND high_total")
            )
        )
