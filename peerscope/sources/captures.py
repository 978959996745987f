"""Parsers for device responses captured as JSON in three client dialects.

``capture_client``
    A banner line, then ``{notification: [{timestamp, prefix, update: [{path, val}]}]}``.
``capture_cli``
    ``[{timestamp, updates: [{Path, values: {<path without keys>: value}}]}]``.
``capture_stream``
    Concatenated ``{path: {elem: [...]}, val: {Value: {<type>: value}}}`` objects with no timestamps.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_size,
    col,
    concat,
    concat_ws,
    flatten,
    forall,
    ifnull,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    upper,
    when,
)

from peerscope.functions import json_values, paths
from peerscope.functions.binding import bind_columns, let
from peerscope.functions.json_depth import STRING_TOKEN
from peerscope.functions.json_values import Json
from peerscope.functions.readings import extract_session_state
from peerscope.functions.text import fill_null
from peerscope.schemas import PATH_ELEMENTS

CLIENT, CLI, STREAM = DIALECTS = ("capture_client", "capture_cli", "capture_stream")

# Match up to a "}" followed by "{" outside a string. That sequence cannot occur within a single JSON value.
_STREAMED_OBJECT_PATTERN = rf"(?:{STRING_TOKEN}|[^}}]|\}}(?!\s*\{{))++\}}?"


def _detect_dialect() -> Column:
    content = col("content")
    starts_with_object = content.rlike(r'\A\s*\{\s*["}]')
    starts_with_array = content.rlike(r"\A\s*\[\s*[{\]]")
    return ifnull(
        "kind",
        when(starts_with_object, STREAM).when(starts_with_array, CLI).otherwise(CLIENT),
    )


def _select_by_dialect(client: Column, cli: Column, stream: Column) -> Column:
    dialect = col("dialect")
    return when(dialect == CLIENT, client).when(dialect == CLI, cli).otherwise(stream)


def _wrap_as_notification(objects: Column) -> Column:
    all_valid = (array_size(objects) > 0) & forall(
        objects, lambda text: isnotnull(json_values.parse(text))
    )
    return when(
        all_valid, concat(lit('[{"updates":['), array_join(objects, ","), lit("]}]"))
    )


def parse_captures(files: DataFrame) -> DataFrame:
    """Parse each file according to its dialect, inferred from the content when ``kind`` is null."""
    without_banner = regexp_replace("content", r"\A[^\n]*+", "")
    stream_body = let(
        regexp_extract_all("content", lit(_STREAMED_OBJECT_PATTERN), 0),
        _wrap_as_notification,
    )
    bodies_df = bind_columns(
        files.withColumn("dialect", _detect_dialect()),
        body=_select_by_dialect(without_banner, col("content"), stream_body),
    )
    return bind_columns(
        bodies_df.drop("content"), parsed=json_values.parse(col("body"))
    )


def find_unreadable_captures(captures_df: DataFrame) -> DataFrame:
    """Return the file ID and name of each parsed capture that is empty or contains invalid JSON."""
    return captures_df.filter(isnull("parsed")).select("file_id", "file_name")


def extract_capture_updates(captures_df: DataFrame) -> DataFrame:
    """Explode parsed captures into one row per update. ``pos`` is the 1-based position within the file."""
    document = Json.of(col("parsed"), col("body"))
    is_client = col("dialect") == CLIENT

    def extract_updates(entry: Column) -> Column:
        notification = Json.of_entry(entry)
        updates = when(is_client, notification["update"].entries()).otherwise(
            notification["updates"].entries()
        )
        ts_ns = fill_null(notification["timestamp"].integer(), 0).alias("ts_ns")
        prefix = notification["prefix"].string().alias("prefix")
        objects = F.filter(updates, lambda update: Json.of_entry(update).is_object())
        return transform(
            objects, lambda update: struct(ts_ns, prefix, update.alias("update"))
        )

    notifications = when(is_client, document["notification"].entries()).otherwise(
        document.entries()
    )
    flattened_updates = flatten(
        array_compact(transform(notifications, extract_updates))
    )
    updates_df = captures_df.select(
        "file_id",
        "device",
        "dialect",
        posexplode(flattened_updates).alias("index", "found"),
    )

    update = Json.of_entry(col("found.update"))
    raw_path = _select_by_dialect(
        concat_ws("/", "found.prefix", update["path"].string()),
        update["Path"].string(),
        paths.to_canonical_path(update["path"]["elem"].cast(PATH_ELEMENTS)),
    )
    value_json = _select_by_dialect(
        update["val"].written(),
        update["values"].only_member().written(),
        update["val"]["Value"].only_member().written(),
    )
    raw_json = col("val_json")
    path = col("spelling")
    state = when(
        isnotnull(paths.extract_entity(path, paths.NEIGHBOR)),
        extract_session_state(paths.leaf(path), raw_json),
    )
    return bind_columns(updates_df, spelling=raw_path, val_json=value_json).select(
        "file_id",
        (col("index") + 1).alias("pos"),
        col("device").alias("router"),
        "found.ts_ns",
        paths.canonical(path).alias("path"),
        when(~raw_json.rlike(r"\A[\[{]"), json_values.read(raw_json, Json.text)).alias(
            "scalar_text"
        ),
        upper(state).alias("state"),
        json_values.minify_json(raw_json).alias("val_json"),
    )
