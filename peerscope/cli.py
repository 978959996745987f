"""Command-line interface. Each job is a subcommand whose options are derived from the job's parameters."""

import argparse
import inspect
import signal
import threading
import typing
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from peerscope.jobs import compliance, files, metrics, polls, topics, updates
from peerscope.operators.staging import temporary_stages
from peerscope.plans.catalog import QUERIES
from peerscope.session import build_session
from peerscope.streaming import collector, cpu, snapshots, status, subscriptions
from peerscope.streaming.files import follow_files
from peerscope.streaming.responses import load_update_log

STREAMING_JOBS = (
    collector.collect_snapshots,
    collector.collect_timed_snapshots,
    collector.responses_to_alerts,
    snapshots.archive_snapshots,
    snapshots.raise_alerts,
    snapshots.ingest_snapshots,
    snapshots.watch_ingest,
    cpu.relay_spikes,
    cpu.store_spikes,
    cpu.deliver_anomalies,
    status.publish_status,
    status.keep_history,
    subscriptions.keep_current_values,
    subscriptions.subscribe_on_change,
    subscriptions.subscribe_sampled,
    subscriptions.subscribe_path_list,
    subscriptions.keep_latest_states,
    load_update_log,
    follow_files,
)

BATCH_JOBS = (
    metrics.load_metrics,
    metrics.append_shifted,
    metrics.fill_metrics,
    files.load_files,
    files.load_captures,
    polls.count_states,
    polls.merge_history,
    polls.triage_neighbors,
    topics.decode_topics,
    topics.replay_topic,
    topics.normalize_snapshots,
    topics.packet_matrix,
    topics.export_anomalies,
    updates.export_session_states,
    updates.export_neighbor_fields,
    updates.export_subtrees,
    updates.export_history,
    updates.export_state_as_of,
    updates.backfill_snapshots,
    updates.convert_responses,
    updates.fold_responses,
    updates.repair_stored_lists,
    compliance.audit_switches,
    compliance.enforce_intents,
    compliance.apply_config_changes,
    compliance.preview_config_changes,
    compliance.audit_config_requests,
    compliance.validate_configs,
    compliance.validate_switches,
)


def _run_query(spark: SparkSession, name: str, data: str, output: str | None) -> None:
    result_df = QUERIES[name](spark, data)
    if output is None:
        result_df.show(truncate=80)
    else:
        result_df.write.parquet(output)


def _add_option(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    flag = "--" + parameter.name.replace("_", "-")
    annotation = parameter.annotation
    if annotation is bool:
        subparser.add_argument(flag, action="store_true")
        return
    if parameter.default is parameter.empty:
        kwargs = {"required": True}
    else:
        kwargs = {"default": parameter.default, "help": "default: %(default)s"}
    if typing.get_origin(annotation) is typing.Literal:
        kwargs["choices"] = typing.get_args(annotation)
    elif typing.get_origin(annotation) is Sequence:
        kwargs["nargs"], annotation = "+", typing.get_args(annotation)[0]
    subparser.add_argument(
        flag, type=annotation if annotation in (int, float) else str, **kwargs
    )


def _add_commands(parser: argparse.ArgumentParser, jobs: Sequence[Callable]):
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(metavar="command", required=True)
    for job in jobs:
        doc = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=doc.partition("\n")[0], description=doc
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(subparser, parameter)
        subparser.set_defaults(job=job)
    return subparsers


def job_parser(
    program: str, description: str, jobs: Sequence[Callable]
) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job. Each job takes a SparkSession followed by its options."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    _add_commands(parser, jobs)
    return parser


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for all telemetry commands."""
    parser = argparse.ArgumentParser(
        prog="peerscope", description="Run a router telemetry job or query on Spark."
    )
    subparsers = _add_commands(parser, (*STREAMING_JOBS, *BATCH_JOBS))
    query_parser = subparsers.add_parser(
        "query", help="Run a ready-made query, and show or save its result."
    )
    query_parser.add_argument(
        "name", choices=sorted(QUERIES), metavar="name", help="one of: %(choices)s"
    )
    query_parser.add_argument(
        "--data", required=True, help="the folder that holds the input tables"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    query_parser.set_defaults(job=_run_query)
    return parser


def _get_streaming_queries(result: object) -> list[StreamingQuery]:
    return [
        item
        for item in (result if isinstance(result, list) else [result])
        if isinstance(item, StreamingQuery)
    ]


def run_job(
    spark: SparkSession, job: Callable, options: dict, shutdown_event: threading.Event
) -> None:
    """Run a job to completion.

    In follow mode, the job runs until ``shutdown_event`` is set. It is then stopped and rerun once
    to drain any data that arrived in the meantime.
    """
    queries = _get_streaming_queries(job(spark, **options))
    if options.get("follow"):
        while all(query.isActive for query in queries) and not shutdown_event.wait(0.5):
            pass
        for query in queries:
            query.stop()
        if shutdown_event.is_set():
            queries = _get_streaming_queries(job(spark, **{**options, "follow": False}))
    for query in queries:
        query.awaitTermination()


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    """Parse the arguments and run the selected job. In follow mode, SIGTERM triggers a graceful shutdown."""
    options = vars((parser or build_parser()).parse_args(argv))
    job = options.pop("job")
    spark_conf = dict(setting.partition("=")[::2] for setting in options.pop("conf"))
    spark = build_session(f"peerscope {job.__name__.strip('_')}", spark_conf)
    shutdown_event = threading.Event()
    if options.get("follow"):
        signal.signal(signal.SIGTERM, lambda *_: shutdown_event.set())
    with temporary_stages():
        run_job(spark, job, options, shutdown_event)
