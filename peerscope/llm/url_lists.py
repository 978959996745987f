"""Classify captured URLs against blocklists and allowlists as of fetch time, using built-in Spark functions.

Timestamped entries are converted to validity intervals. Each capture is exploded into a few candidate
patterns, and an as-of join finds each pattern's interval at the fetch time. The join sorts captures and
intervals into one timeline per pattern, which avoids a row explosion for hot hosts with long histories.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_remove,
    btrim,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    lower,
    max_by,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substring_index,
    url_decode,
    when,
)

from peerscope.functions.binding import bind_columns, let
from peerscope.functions.text import fill_null, trim_whitespace
from peerscope.operators import ordered
from peerscope.operators.staging import reshuffle_for_skew_join, stage, temporary_stages

ALLOW, BLOCK, REMOVE = "allow", "block", "remove"

_URL_PATTERN = r"^(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?(?=[/?#]|\z)([^?#]*)"
_ENTRY_KEYS = ["list_name", "pattern"]
_CAPTURE_KEYS = ("page_id", "url", "fetched_at")
# A pattern's timeline with fewer rows than this is not worth splitting across tasks.
_MIN_HOT_ROWS = 1000
_ALL_SEGMENTS = 2**31 - 1


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without userinfo, port or leading and trailing dots; empty if it has none."""
    return lower(btrim(regexp_extract(trim_whitespace(url), _URL_PATTERN, 1), lit(".")))


def _percent_decode(path: Column) -> Column:
    """Percent-decode a path once. For invalid UTF-8, decode only ASCII escapes so that such paths stay distinct."""

    def decode_escapes(hex_pattern: str) -> Column:
        return url_decode(
            replace(
                regexp_replace(path, f"%(?!{hex_pattern})", "%25"), lit("+"), lit("%2B")
            )
        )

    as_utf8 = decode_escapes("[0-9A-Fa-f]{2}")
    as_ascii = decode_escapes("[0-7][0-9A-Fa-f]")
    return (
        when(~path.contains("%"), path)
        .when(~as_utf8.contains("\ufffd"), as_utf8)
        .otherwise(as_ascii)
    )


def _extract_path_segments(
    url: Column | str, max_segments: int = _ALL_SEGMENTS
) -> Column:
    """Decode and normalize a URL's full path, then return its first ``max_segments`` segments."""

    def resolve_segment(acc: Column, segment: Column) -> Column:
        depth = greatest(acc["depth"] + when(segment == "..", -1).otherwise(1), lit(0))
        segments = F.slice(
            array_append(acc["segments"], segment), 1, least(depth, lit(max_segments))
        )
        return struct(segments.alias("segments"), depth.alias("depth"))

    raw_segments = split(
        let(regexp_extract(trim_whitespace(url), _URL_PATTERN, 2), _percent_decode), "/"
    )
    root = struct(
        array().cast("array<string>").alias("segments"), lit(0).alias("depth")
    )
    return aggregate(
        array_remove(array_remove(raw_segments, ""), "."), root, resolve_segment
    )["segments"]


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Convert timestamped entries to disjoint intervals ``[valid_from, valid_to)`` per list and pattern.

    An entry has ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. A pattern is a
    domain, which also matches its subdomains, with an optional path, which also matches its subpaths. A
    block or allow entry is valid until it expires or is superseded by a later entry for the same list and
    pattern, such as a removal. Timestamp ties are broken by action (remove > block > allow), then by latest
    expiry. Entries without a host, a timestamp or a known action are ignored, and a null list name is
    treated as an empty string.
    """
    selected = entries.select(
        "list_name", "pattern", "action", "listed_at", "expires_at"
    )
    parsed = bind_columns(
        selected,
        host=extract_host("pattern"),
        segments=_extract_path_segments("pattern"),
    ).filter("host != ''")
    valid_entries = parsed.filter(
        isnotnull("listed_at") & col("action").isin(ALLOW, BLOCK, REMOVE)
    ).select(
        fill_null("list_name", "").alias("list_name"),
        concat_ws("/", "host", "segments").alias("pattern"),
        "action",
        col("listed_at").alias("valid_from"),
        isnull("expires_at").alias("lasts"),
        "expires_at",
    )
    order_by = ["valid_from", "action", "lasts", "expires_at"]
    history = ordered.scan(
        valid_entries, _ENTRY_KEYS, order_by, replaced=ordered.lead("valid_from")
    )
    intervals = history.select(
        *_ENTRY_KEYS,
        "action",
        "valid_from",
        least("replaced", "expires_at").alias("valid_to"),
    )
    return intervals.filter(
        (col("action") != REMOVE) & fill_null(col("valid_from") < col("valid_to"), True)
    )


def _expand_candidate_patterns(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    """Explode captures into combinations of host suffix and path prefix, using only lengths found in the lists."""
    num_labels = size(split(substring_index("pattern", "/", 1), r"\."))
    lengths = intervals.agg(
        collect_set(num_labels), collect_set(regexp_count("pattern", lit("/")))
    ).first()

    def explode_lengths(max_length: Column, listed_lengths: list[int]) -> Column:
        return explode(
            F.filter(
                lit(listed_lengths).cast("array<int>"),
                lambda length: length <= max_length,
            )
        )

    parts = bind_columns(
        captures,
        host=extract_host("url"),
        segments=_extract_path_segments("url", max(lengths[1], default=0)),
    ).filter("host != ''")
    parts = parts.withColumn(
        "labels", explode_lengths(size(split("host", r"\.")), lengths[0])
    )
    parts = parts.withColumn("depth", explode_lengths(size("segments"), lengths[1]))
    pattern = concat_ws(
        "/",
        expr("substring_index(host, '.', -labels)"),
        F.slice("segments", 1, col("depth")),
    )
    return parts.select(*_CAPTURE_KEYS, "labels", "depth", pattern.alias("pattern"))


def _select_best_matches(captures: DataFrame, intervals: DataFrame) -> DataFrame:
    listed_patterns = reshuffle_for_skew_join(intervals.select(*_ENTRY_KEYS).distinct())
    probes = (
        _expand_candidate_patterns(captures, intervals)
        .join(listed_patterns, "pattern")
        .withColumn("at", col("fetched_at"))
    )
    interval_starts = intervals.select(
        *_ENTRY_KEYS,
        col("valid_from").alias("at"),
        struct(*intervals.columns).alias("entry"),
    )
    timeline = stage(
        probes.unionByName(interval_starts, allowMissingColumns=True).withColumn(
            "is_probe", isnull("entry")
        )
    )
    hot_keys = ordered.detect_hot_keys(timeline, _ENTRY_KEYS, min_rows=_MIN_HOT_ROWS)
    filled = ordered.scan(
        timeline,
        _ENTRY_KEYS,
        ["at", "is_probe", "page_id"],
        hot_keys,
        current=ordered.forward_fill("entry"),
    )
    active = filled.filter(col("is_probe") & isnotnull("current"))
    active = active.filter(fill_null(col("at") < col("current.valid_to"), True))
    precedence = struct("depth", "labels", "current.action", "list_name")
    return active.groupBy(struct(*_CAPTURE_KEYS).alias("capture")).agg(
        max_by("current", precedence).alias("entry"), count("*").alias("active_entries")
    )


def classify_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Classify each capture (``page_id``, ``url``, ``fetched_at``) using the entries valid at its fetch time.

    ``active_entries`` counts the matches. Precedence goes to the longest path, then the longest domain, then
    block over allow, then the greatest list name. The best match supplies ``blocked``, ``list_name``,
    ``pattern``, ``action``, ``valid_from`` and ``valid_to``. A capture without a host, a fetch time or an
    active entry is not blocked. Hosts match case-insensitively. Paths match exactly, ignoring query and
    fragment, after percent-decoding and resolving ``.`` and ``..``. Duplicate rows are preserved.
    """
    captures = captures.select(*_CAPTURE_KEYS)
    with temporary_stages() as retain:
        distinct_captures = captures.filter(isnotnull("fetched_at")).distinct()
        best_matches = retain(
            _select_best_matches(distinct_captures, stage(validity_intervals(entries)))
        )
    joined = captures.withColumn("capture", struct(*_CAPTURE_KEYS)).join(
        best_matches, "capture", "left"
    )
    return joined.select(
        *_CAPTURE_KEYS,
        col("entry.action").eqNullSafe(BLOCK).alias("blocked"),
        fill_null("active_entries", 0).alias("active_entries"),
        "entry.*",
    )
