"""Jobs that load raw files into tables. A source is a ``device_files`` table or a directory of files."""

from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from peerscope.sinks.reports import format_report_lines, write_report
from peerscope.sinks.tables import write_table
from peerscope.sources import captures, state_files, switches
from peerscope.sources.files import read_files

FileKind = Literal["state_csv", "status_log", "switch_json", "switch_xml"]

PARSERS = {
    state_files.STATE_CSV: state_files.parse_state_csv,
    state_files.STATUS_LOG: state_files.parse_status_log,
    switches.SWITCH_JSON: switches.json_interfaces,
    switches.SWITCH_XML: switches.xml_interfaces,
}


def load_files(
    spark: SparkSession, source: str, kind: FileKind, table: str
) -> DataFrame:
    """Parse poller files or switch documents, append the rows to a table, and return the table."""
    return write_table(PARSERS[kind](read_files(spark, source, kind)), table, "append")


def load_captures(
    spark: SparkSession, source: str, table: str, report: str
) -> DataFrame:
    """Append updates from captured device responses to a table, report unreadable files, and return the table."""
    parsed_df = captures.parse_captures(read_files(spark, source, *captures.DIALECTS))
    write_report(
        format_report_lines(
            captures.find_unreadable_captures(parsed_df), "%s: UNREADABLE", "file_name"
        ),
        report,
    )
    return write_table(captures.extract_capture_updates(parsed_df), table, "append")
