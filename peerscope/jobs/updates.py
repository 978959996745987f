"""Jobs that transform and export the update log, raw responses and stored snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, upper

from peerscope.functions.times import Instant, from_epoch_ns
from peerscope.operators import (
    readings,
    responses,
    router_snapshots,
    stored_snapshots,
    updates,
)
from peerscope.operators.staging import spread, temporary_stages
from peerscope.sinks.csv_files import read_csv, write_csv
from peerscope.sinks.tables import SaveMode, write_table
from peerscope.sources.tables import read_table

# Maps each column to the CSV header name used by the pollers.
_STATE_HEADER = {
    "ts": "timestamp",
    "neighbor": "neighbor-address",
    "state": "session-state",
    "router": "router",
    "seq": "seq",
}


def _read_update_log(spark: SparkSession, source: str) -> DataFrame:
    return spread(read_table(spark, source, "path_updates"))


def export_session_states(
    spark: SparkSession, source: str, folder: str, mode: SaveMode = "errorifexists"
) -> DataFrame:
    """Write the update log's session states as CSV with a header, and return all rows in the output folder."""
    states = readings.extract_state_readings(_read_update_log(spark, source))
    states = states.withColumns(
        {"ts": from_epoch_ns(col("ts_ns")), "state": upper("state")}
    )
    records = states.select(*_STATE_HEADER).toDF(*_STATE_HEADER.values())
    write_csv(records, folder, mode)
    return read_csv(spark, folder, records.schema).toDF(*_STATE_HEADER)


def export_neighbor_fields(
    spark: SparkSession, source: str, folder: str, mode: SaveMode = "errorifexists"
) -> DataFrame:
    """Write all reported neighbor fields as CSV with a header, and return all rows in the output folder."""
    fields = responses.neighbor_fields(
        spread(read_table(spark, source, "gnmi_responses"))
    )
    write_csv(fields, folder, mode)
    return read_csv(spark, folder, fields.schema)


def export_subtrees(
    spark: SparkSession,
    source: str,
    folder: str,
    paths: Sequence[str],
    prefix: str = "",
    router: str | None = None,
    data_type: str = "all",
) -> DataFrame:
    """Write the updates under the requested subtrees as JSON, and return the rows read back from the output."""
    request = updates.PathRequest(paths, prefix, router, data_type)
    subtree_updates = updates.select_subtrees(_read_update_log(spark, source), request)
    subtree_updates.write.json(folder)
    return spark.read.schema(subtree_updates.schema).json(folder)


def export_history(
    spark: SparkSession, source: str, table: str, start: Instant, end: Instant
) -> DataFrame:
    """Write each router's numbered updates and deletes from ``start`` up to ``end``."""
    return write_table(
        updates.history_range(_read_update_log(spark, source), start, end), table
    )


def export_state_as_of(
    spark: SparkSession, source: str, table: str, instants: Sequence[Instant]
) -> DataFrame:
    """Write the value of every path on every router as of each timestamp in ``instants``."""
    return write_table(
        updates.get_state_as_of(_read_update_log(spark, source), instants), table
    )


def backfill_snapshots(
    spark: SparkSession, source: str, table: str, interval_seconds: int = 3
) -> DataFrame:
    """Rebuild router snapshots from the update log into a sorted table, overwriting any previous backfill."""
    with temporary_stages():
        snapshots = router_snapshots.rebuild_snapshots(
            _read_update_log(spark, source), interval_seconds
        )
        return write_table(snapshots, table, "overwrite")


def convert_responses(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Convert stored responses to an update log table usable by any job that reads ``path_updates``."""
    with temporary_stages():
        return write_table(
            responses.update_log(spread(read_table(spark, source, "gnmi_responses"))),
            table,
        )


def fold_responses(
    spark: SparkSession,
    source: str,
    table: str,
    interval_seconds: int = 3,
    timer: bool = False,
) -> DataFrame:
    """Replay a table of archived responses and write the snapshots that the collector would publish."""
    archived_responses = spread(read_table(spark, source, "gnmi_responses"))
    cadence = router_snapshots.Cadence(interval_seconds, timer)
    return write_table(
        router_snapshots.build_session_snapshots(archived_responses, cadence), table
    )


def repair_stored_lists(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Write the stored snapshots with both list columns normalized to arrays."""
    return write_table(
        stored_snapshots.repair_lists(spread(read_table(spark, source, "bgp_events"))),
        table,
    )
