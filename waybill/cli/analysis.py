"""Commands that audit a stored message log, train and apply models, and run the built-in queries."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from waybill.analysis import audits, capacity, recovery, tuning
from waybill.analysis.models import (
    BatchSizeModel,
    CompletionModel,
    declared_sizes,
    labelled_sessions,
)
from waybill.cli import options
from waybill.cli.options import OUTPUT_HELP, add_command
from waybill.queries.catalog import all_queries
from waybill.settings import JOIN_TIMING
from waybill.sources.output import Output

# Reports that take the join rule's timing settings.
_TIMED_REPORTS = {
    "rules": audits.compare_rules,
    "completeness": audits.daily_completeness,
    "foreign-records": audits.deliveries_of_foreign_records,
    "not-delivered-once": audits.records_not_delivered_once,
    "tangles": audits.tangles,
    "resent": recovery.repair_resent,
    "split": recovery.recover_split,
    "completed-late": recovery.completed_late,
    "one-to-one": recovery.one_to_one,
    "lateness": tuning.lateness,
    "clock-drift": tuning.clock_drift,
    "state-size": capacity.state_per_minute,
    "latency": capacity.daily_latency_quantiles,
}
_UNTIMED_REPORTS = {
    "reconcile": audits.reconcile,
    "mismatched-ids": audits.mismatched_ids,
    "gaps": tuning.learn_gaps,
    "producer-sketches": capacity.daily_producer_sketches,
}

# Maps each model name to its class and the function that builds its input from messages.
_MODELS = {
    "completion": (CompletionModel, labelled_sessions),
    "batch-size": (BatchSizeModel, declared_sizes),
}


def add_commands(subparsers) -> None:
    """Register this module's commands with ``subparsers``."""
    parser = add_command(subparsers, "report", _run_report, output=OUTPUT_HELP)
    options.add_job_argument(parser, "report", {**_TIMED_REPORTS, **_UNTIMED_REPORTS})
    options.add_message_options(parser)
    options.add_timing_options(parser)

    for parser in (
        add_command(subparsers, "train", _run_train, model="new folder for the model"),
        add_command(
            subparsers,
            "score",
            _score,
            model="folder of a trained model",
            output=OUTPUT_HELP,
        ),
    ):
        options.add_job_argument(
            parser,
            "kind",
            {name: model_class for name, (model_class, _) in _MODELS.items()},
        )
        options.add_message_options(parser)

    parser = add_command(
        subparsers,
        "query",
        _run_query,
        tables="folder of the standard tables",
        output=OUTPUT_HELP,
    )
    options.add_job_argument(parser, "name", all_queries())


def _run_report(spark: SparkSession, args: Namespace) -> None:
    """Write an audit, recovery or tuning report for a stored message log to the table 'report'."""
    messages = options.messages(spark, args)
    if args.report in _TIMED_REPORTS:
        report_df = _TIMED_REPORTS[args.report](
            messages, options.timing(args, JOIN_TIMING)
        )
    else:
        report_df = _UNTIMED_REPORTS[args.report](messages)
    Output(args.output).write("report", report_df)


def _run_train(spark: SparkSession, args: Namespace) -> None:
    """Train a per-producer model on a stored message log and save it."""
    model_class, prepare_input = _MODELS[args.kind]
    model_class.train(prepare_input(options.messages(spark, args))).save(
        Output(args.model)
    )


def _score(spark: SparkSession, args: Namespace) -> None:
    """Apply a saved model to a stored message log and write the results to the table 'scores'."""
    model_class, prepare_input = _MODELS[args.kind]
    scores = model_class.load(spark, args.model).score(
        prepare_input(options.messages(spark, args))
    )
    Output(args.output).write("scores", scores)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a built-in query with the default settings and write its flat rows to a table named after the query."""
    Output(args.output).write(args.name, all_queries()[args.name](spark, args.tables))
