"""Parse and query the stored snapshot table, which holds neighbor and interface lists as text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    ifnull,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    replace,
    struct,
    transform,
    when,
)

from peerscope.functions import json_values
from peerscope.functions.binding import bind_columns, let
from peerscope.functions.json_values import Json
from peerscope.functions.states import state_code
from peerscope.functions.text import UNKNOWN, is_blank, null_if_empty, fill_null
from peerscope.operators import ordered
from peerscope.operators.ranking import newest, top_n
from peerscope.operators.snapshot_entries import (
    INTERFACE_RECORD,
    NEIGHBOR_RECORD,
    read_interfaces,
    read_neighbors,
)
from peerscope.operators.snapshot_messages import LIST_FIELDS


def _router_name() -> Column:
    return fill_null(null_if_empty("router"), UNKNOWN).alias("router")


def _parse_single_quoted_json(column_name: str) -> Column:
    return json_values.parse(replace(column_name, lit("'"), lit('"')))


def _to_entry_array(parsed: Column, entry_type: str = "VARIANT") -> Column:
    document = Json.of(parsed)
    singleton_array = array(document.cast(entry_type))
    entry_array = document.cast(f"ARRAY<{entry_type}>")
    return when(document.is_object(), singleton_array).otherwise(entry_array)


def _explode_records(
    snapshots: DataFrame, column_name: str, record_type: str
) -> DataFrame:
    """Parse and explode a JSON list column, repairing single quotes if needed. A top-level object is one entry."""
    parsed = coalesce(
        json_values.parse(col(column_name)), _parse_single_quoted_json(column_name)
    )
    parsed_df = snapshots.select(_router_name(), "ts", parsed.alias("parsed"))
    return parsed_df.select(
        "router",
        "ts",
        explode(_to_entry_array(col("parsed"), record_type)).alias("record"),
    )


def get_latest_snapshots(snapshots: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest stored snapshots across all routers, with their values unchanged."""
    return top_n(
        snapshots.select("router", "ts", *LIST_FIELDS),
        limit,
        desc_nulls_last("ts"),
        "router",
        *LIST_FIELDS,
    )


def repair_lists(snapshots: DataFrame) -> DataFrame:
    """Parse both list columns into arrays of JSON entries, recording the parse status in ``<list>_outcome``."""
    repaired_df = snapshots
    for name in LIST_FIELDS:
        strict_json = col("strict")
        entries = col("entries")
        outcome = (
            when(is_blank(name), "blank")
            .when(entries.isNull(), "unusable")
            .when(strict_json.isNull(), "repaired")
            .when(Json.of(strict_json).is_object(), "object")
            .otherwise("array")
        )
        serialized_entries = ifnull(transform(entries, json_values.printed), array())
        repaired_df = bind_columns(repaired_df, strict=json_values.parse(col(name)))
        repaired_df = bind_columns(
            repaired_df,
            entries=let(
                coalesce(strict_json, _parse_single_quoted_json(name)), _to_entry_array
            ),
        )
        repaired_df = repaired_df.withColumns(
            {f"{name}_outcome": outcome, name: serialized_entries}
        ).drop("strict", "entries")
    return repaired_df


def summarize_repairs(repaired_snapshots: DataFrame) -> DataFrame:
    """Summarize ``repair_lists`` output with one row per snapshot and list."""
    outcomes = (
        struct(
            lit(name).alias("list_name"),
            col(f"{name}_outcome").alias("outcome"),
            array_size(name).alias("entries"),
        )
        for name in LIST_FIELDS
    )
    return repaired_snapshots.select("router", "ts", inline(array(*outcomes)))


def extract_neighbor_states(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots to one row per neighbor entry that has an address and a state."""
    states_df = read_neighbors(
        _explode_records(snapshots, "bgp_neighbors", NEIGHBOR_RECORD)
    )
    return states_df.withColumn("state_code", state_code("state"))


def interface_counters(snapshots: DataFrame) -> DataFrame:
    """Flatten snapshots to one row per interface entry, skipping entries that are not JSON objects."""
    return read_interfaces(_explode_records(snapshots, "interfaces", INTERFACE_RECORD))


def build_topology_overview(snapshots: DataFrame) -> DataFrame:
    """Return each neighbor's latest state, breaking timestamp ties by the state that sorts last."""
    states_df = extract_neighbor_states(snapshots).select(
        "router", "neighbor", "state", "ts"
    )
    return newest(states_df, ["router", "neighbor"], ["ts", "state"])


def compute_mean_packets(counters: DataFrame) -> DataFrame:
    """Average the input counter per interface. Summing as a decimal keeps the total exact beyond 64 bits."""
    total = F.sum(col("in_packets").cast("decimal(38,0)"))
    return counters.groupBy("router", "interface").agg(
        count("*").alias("samples"),
        (total.cast("double") / count("*")).alias("mean_in_packets"),
    )


def entities(snapshots: DataFrame) -> DataFrame:
    """List all routers and their distinct neighbors and interfaces, numbered by name within each router and level."""

    def select_entities(df: DataFrame, level: str) -> DataFrame:
        return df.select(
            "router", lit(level).alias("level"), col(level).alias("entity")
        )

    entities_df = (
        select_entities(snapshots.select(_router_name()), "router")
        .union(select_entities(extract_neighbor_states(snapshots), "neighbor"))
        .union(select_entities(interface_counters(snapshots), "interface"))
    )
    hot_keys = ordered.detect_hot_keys(snapshots.select(_router_name()), ["router"])
    numbered_df = ordered.scan(
        entities_df.distinct(),
        ["router", "level"],
        ["entity"],
        hot_keys,
        entity_no=ordered.row_number(),
    )
    return numbered_df.withColumn("entity_no", col("entity_no").cast("int"))


def find_busiest_router(snapshots: DataFrame) -> str | None:
    """Return the router with the most stored snapshots, breaking ties by the name that sorts first."""
    counts_df = snapshots.filter(col("router") != "").groupBy("router").count()
    top_row = counts_df.orderBy(desc("count"), "router").first()
    return top_row and top_row.router


def _extract_points(snapshots: DataFrame) -> DataFrame:
    def to_entity_series(df: DataFrame, kind: str) -> DataFrame:
        return df.withColumnRenamed(kind, "entity").withColumn("entity_kind", lit(kind))

    states_df = to_entity_series(extract_neighbor_states(snapshots), "neighbor")
    counters_df = to_entity_series(interface_counters(snapshots), "interface")
    return states_df.unionByName(counters_df, allowMissingColumns=True)


def router_history(snapshots: DataFrame, router: str | None) -> DataFrame:
    """Return one router's neighbor states and interface counters, numbered per entity in time order."""
    router_df = snapshots.filter((col("router") == router) & isnotnull("ts"))
    value_columns = ["ts", "state", "in_packets", "out_packets"]
    # Duplicate rows are interchangeable; a unique tiebreaker lets a large group of them be split across tasks.
    numbered_df = ordered.scan(
        _extract_points(router_df).withColumn("copy", monotonically_increasing_id()),
        ["router", "entity_kind", "entity"],
        [*value_columns, "copy"],
        ordered.detect_hot_keys(router_df, ["router"]),
        point_no=ordered.row_number(),
    )
    return numbered_df.select(
        "entity_kind", "entity", "point_no", "router", *value_columns
    )
