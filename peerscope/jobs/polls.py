"""Jobs that process polled session states."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, format_string, when

from peerscope.operators import polls, sessions
from peerscope.operators.matrices import pivot_to_wide
from peerscope.operators.staging import stage
from peerscope.sinks.reports import format_report_lines, write_report
from peerscope.sinks.tables import KeyedTable, day_partition
from peerscope.sources.files import read_files
from peerscope.sources.state_files import (
    STATE_CSV,
    STATUS_LOG,
    parse_state_csv,
    parse_status_log,
)
from peerscope.sources.tables import read_table


def count_states(spark: SparkSession, source: str, wide_table: str) -> DataFrame:
    """Write neighbor counts per poll, pivoted by state, and return the counts in long format."""
    counts = stage(polls.state_counts(read_table(spark, source, "state_polls")))
    pivot_to_wide(counts, ["router", "ts"], "state", "neighbors").write.parquet(
        wide_table
    )
    return polls.with_zero_counts(counts)


def merge_history(
    spark: SparkSession,
    table: str,
    poll_table: str | None = None,
    csv_files: str | None = None,
    log_files: str | None = None,
) -> DataFrame:
    """Upsert polls, poller CSV files and session logs into a history table keyed by session and timestamp."""
    source_dfs = []
    if poll_table:
        source_dfs.append(
            polls.history_from_polls(read_table(spark, poll_table, "state_polls"))
        )
    if csv_files:
        source_dfs.append(
            polls.history_from_files(
                parse_state_csv(read_files(spark, csv_files, STATE_CSV))
            )
        )
    if log_files:
        source_dfs.append(
            polls.history_from_files(
                parse_status_log(read_files(spark, log_files, STATUS_LOG))
            )
        )
    history = KeyedTable(spark, table, polls.HISTORY_SCHEMA, day_partition("ts"))
    if source_dfs:
        history.merge(reduce(DataFrame.unionByName, source_dfs), polls.resolve_history)
    return polls.with_merge_action(history.read())


def triage_neighbors(
    spark: SparkSession, poll_table: str, probe_table: str, report: str
) -> DataFrame:
    """Report the latest name lookup, ping and admin status of every session that isn't established."""
    probes = read_table(spark, probe_table, "neighbor_probes")
    findings = stage(
        sessions.triage_sessions(read_table(spark, poll_table, "state_polls"), probes)
    )
    lookup_status = when(col("resolves"), "name resolves").otherwise(
        "name does not resolve"
    )
    ping_status = when(
        col("reachable"), format_string("ping takes %s ms", "rtt_ms")
    ).otherwise("no answer to ping")
    template = "%s: neighbor %s is %s; %s; %s; admin status %s"
    write_report(
        format_report_lines(
            findings,
            template,
            "router",
            "neighbor",
            "state",
            lookup_status,
            ping_status,
            "admin_status",
        ),
        report,
    )
    return findings
