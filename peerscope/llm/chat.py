"""Format conversations as token-limited training windows, using Spark built-ins.

The chat template is ``<s>[SYS]...[/SYS][INST]...[/INST][REPLY]...</s>``, and other roles are rendered as
``[ROLE]name[TEXT]...[/TEXT]``. To prevent turn injection, control strings in the text are escaped by
inserting a backslash after their first character, in addition to any backslashes already there.

Each turn is bucketed by its end offset, a prefix sum of token counts. The bucket size is the token budget
minus the space reserved for the system turn and history. A turn's window does not depend on earlier
window boundaries, so a very large conversation can be split across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    collect_list,
    concat,
    create_map,
    explode,
    flatten,
    floor,
    greatest,
    ifnull,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    min_by,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from peerscope.functions.text import fill_null
from peerscope.operators import ordered

_BOS_TOKEN = "<s>"
_ROLE_MARKERS = {
    "system": ("[SYS]", "[/SYS]"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("[REPLY]", "</s>"),
}
_MARKER_TOKENS = 2
_CONTROL_SUFFIX_PATTERN = (
    r"(?:(?<=<)\\{n}/?s>|(?<=\[)\\{n}/?(?:SYS|INST|REPLY|ROLE|TEXT)\])"
)
_TURN_PATTERN = r"(?s)(\[SYS\]|\[INST\]|\[REPLY\]|\[ROLE\].*?\[TEXT\])(.*?)(?:</s>|\[/(?:SYS|INST|TEXT)\])"
_CONVERSATION_KEYS = ["conv_id"]


def escape(text: Column) -> Column:
    """Escape chat template control strings in the text."""
    return regexp_replace(
        text, rf"([<\[])(?={_CONTROL_SUFFIX_PATTERN.format(n='*')})", r"$1\\"
    )


def unescape(text: Column) -> Column:
    """Remove the backslashes added by ``escape``."""
    return regexp_replace(
        text, rf"([<\[])(?={_CONTROL_SUFFIX_PATTERN.format(n='+')})\\", "$1"
    )


def _lookup(mapping: dict[str, str], key: Column) -> Column:
    return try_element_at(
        create_map(*(lit(item) for pair in mapping.items() for item in pair)), key
    )


def _render_turns(conversations: DataFrame, token_count: Column) -> DataFrame:
    role = fill_null("role", "")
    text = fill_null("text", "")
    open_marker, close_marker = (
        _lookup({name: markers[index] for name, markers in _ROLE_MARKERS.items()}, role)
        for index in (0, 1)
    )
    role_tokens = when(isnull(open_marker), octet_length(role) + 1).otherwise(0)
    open_marker = ifnull(
        open_marker, concat(lit("[ROLE]"), escape(role), lit("[TEXT]"))
    )
    return conversations.select(
        "conv_id",
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        open_marker.alias("opening"),
        escape(text).alias("body"),
        fill_null(close_marker, "[/TEXT]").alias("closing"),
        (
            greatest(token_count, lit(0)).cast("long") + role_tokens + _MARKER_TOKENS
        ).alias("tokens"),
    )


def _assign_windows(
    turns: DataFrame, hot_keys: ordered.HotKeys, max_tokens: int, history_tokens: int
) -> DataFrame:
    """Add each turn's ``window_no`` and an ``is_history`` flag for turns repeated in the next window."""
    is_system = col("role") == "system"
    offsets_df = ordered.scan(
        turns,
        _CONVERSATION_KEYS,
        ["unnumbered", "turn", "role", "body"],
        hot_keys,
        place=ordered.row_number(),
        end=ordered.running_sum("tokens"),
        char_end=ordered.running_sum(
            length("opening") + length("body") + length("closing")
        ),
        systems=ordered.running_sum(is_system.cast("int")),
        system=ordered.forward_fill(when(is_system, struct("body", "tokens"))),
        reserved=ordered.group_max(when(is_system, col("tokens")).otherwise(0)),
        next=ordered.lead(struct("tokens", is_system.cast("int").alias("systems"))),
    )
    first_limit = max_tokens - 1
    capacity = first_limit - col("reserved")
    history_budget = least(lit(history_tokens), floor(capacity / 2))
    stride = greatest(capacity - history_budget, lit(1))

    def get_window_limit(start: Column, end: Column) -> Column:
        """Return the end offset of the turn's window. A turn starting too far before its bucket gets its own."""
        bucket_end = (
            first_limit + greatest(ceil((end - first_limit) / stride), lit(0)) * stride
        )
        needs_own_window = (end > first_limit) & (bucket_end - start > capacity)
        return when(needs_own_window, end).otherwise(bucket_end)

    end = col("end")
    start = end - col("tokens")
    next_limit = get_window_limit(end, end + col("next.tokens"))
    offsets_df = offsets_df.withColumns(
        {"own_limit": get_window_limit(start, end), "next_limit": next_limit}
    )
    is_boundary = isnotnull("next") & (col("own_limit") != col("next_limit"))
    next_window = struct(
        end.alias("start"),
        "next_limit",
        (col("systems") + col("next.systems")).alias("systems"),
    )
    numbered_df = ordered.scan(
        offsets_df,
        _CONVERSATION_KEYS,
        ["place"],
        hot_keys,
        closed=ordered.running_sum(is_boundary.cast("int")),
        coming=ordered.backward_fill(when(is_boundary, next_window)),
    )
    fits_next_window = (col("coming.start") - start <= history_budget) & (
        col("coming.next_limit") - start <= capacity
    )
    is_history = (
        fits_next_window & ~is_system & (col("coming.systems") == col("systems"))
    )
    return numbered_df.withColumns(
        {"window_no": col("closed") - is_boundary.cast("int"), "is_history": is_history}
    )


def format_windows(
    conversations: DataFrame,
    max_tokens: int = 2048,
    history_tokens: int = 512,
    token_count: Column | None = None,
) -> DataFrame:
    """Group rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training windows without splitting turns.

    Each window after the first starts with the active system turn and up to ``history_tokens`` of preceding
    turns; ``repeated_turns`` counts these. ``loss_spans`` holds the zero-based ``start`` and ``length``,
    in code points, of each non-repeated assistant text, so every target is trained on once.
    ``token_count`` gives the tokens per row (default: one per four bytes); each control string adds one. A
    single turn that exceeds ``max_tokens`` is not truncated, and its window is flagged as ``oversize``.

    Null roles and texts are treated as empty. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows count as separate turns. Rows with a null ``conv_id`` form one conversation.
    """
    if max_tokens < 1 or history_tokens < 0:
        raise ValueError("the budget must be positive and the history not negative")
    turns = _render_turns(
        conversations,
        ceil(octet_length("text") / 4) if token_count is None else token_count,
    )
    hot_keys = ordered.detect_hot_keys(conversations, _CONVERSATION_KEYS)
    # Without hot keys, all later steps reuse this partitioning, so only one shuffle is needed.
    turns = _assign_windows(
        turns if hot_keys else turns.repartition(*_CONVERSATION_KEYS),
        hot_keys,
        max_tokens,
        history_tokens,
    )

    exploded_df = turns.withColumn(
        "repeated",
        explode(sequence(lit(0), fill_null("is_history", False).cast("int"))),
    )
    rendered_turn = concat("opening", "body", "closing")
    is_target = (col("role") == "assistant") & (col("repeated") == 0)
    target = struct(
        (col("char_end") - length("closing")).alias("end"),
        length("body").alias("length"),
    )
    windows = exploded_df.groupBy(
        "conv_id", (col("window_no") + col("repeated")).alias("window_no")
    ).agg(
        sort_array(collect_list(struct("place", rendered_turn.alias("piece"))))[
            "piece"
        ].alias("pieces"),
        sort_array(collect_list(when(is_target, target))).alias("targets"),
        F.min(col("char_end") - length(rendered_turn)).alias("char_start"),
        min_by(when(col("role") != "system", col("system")), "place").alias("system"),
        F.sum("tokens").alias("tokens"),
        F.sum("repeated").alias("repeated"),
    )
    open_marker, close_marker = map(lit, _ROLE_MARKERS["system"])
    prefix = concat(
        lit(_BOS_TOKEN), fill_null(concat(open_marker, "system.body", close_marker), "")
    )
    windows = windows.withColumns(
        {"head": prefix, "shift": length(prefix) - col("char_start")}
    )

    def to_loss_span(target: Column) -> Column:
        start = target["end"] - target["length"] + col("shift")
        return struct(
            start.cast("int").alias("start"), target["length"].alias("length")
        )

    n_tokens = col("tokens") + fill_null("system.tokens", 0) + 1
    return windows.select(
        "conv_id",
        "window_no",
        concat("head", array_join("pieces", "")).alias("text"),
        transform("targets", to_loss_span).alias("loss_spans"),
        (col("repeated") + isnotnull("system").cast("int"))
        .cast("int")
        .alias("repeated_turns"),
        n_tokens.alias("n_tokens"),
        (n_tokens > max_tokens).alias("oversize"),
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a window's text into an array of turns, each with ``role`` and ``text``."""
    marker_to_role = {
        open_marker: role for role, (open_marker, _) in _ROLE_MARKERS.items()
    }

    def parse_turn(open_marker: Column, body: Column) -> Column:
        custom_role = unescape(
            regexp_extract(open_marker, r"(?s)\[ROLE\](.*)\[TEXT\]", 1)
        )
        return struct(
            ifnull(_lookup(marker_to_role, open_marker), custom_role).alias("role"),
            unescape(body).alias("text"),
        )

    return zip_with(
        *(regexp_extract_all(text, lit(_TURN_PATTERN), group) for group in (1, 2)),
        parse_turn,
    )


def audit_windows(windows: DataFrame) -> DataFrame:
    """Compute counts and checksums of each conversation's windows for reconciliation with the source.

    ``turns_sha256`` hashes the role and text of every non-repeated turn, each followed by a newline.
    ``loss_sha256`` hashes all text in the loss spans. SHA-256 can't be partially aggregated, so unlike
    formatting, this collects each conversation's text into a single row.
    """
    new_turns = F.filter(
        parse_turns("text"), lambda _, index: index >= col("repeated_turns")
    )
    lines = transform(
        new_turns, lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    span_texts = transform(
        "loss_spans",
        lambda span: unescape(substring("text", span["start"] + 1, span["length"])),
    )
    window_content = struct(
        "window_no", lines.alias("lines"), array_join(span_texts, "").alias("loss")
    )
    aggregated_df = windows.groupBy("conv_id").agg(
        sort_array(collect_list(window_content)).alias("parts"),
        F.sum(length("text")).alias("formatted_chars"),
    )
    lines = flatten("parts.lines")
    loss_text = array_join("parts.loss", "")
    return aggregated_df.select(
        "conv_id",
        size(lines).cast("long").alias("n_turns"),
        sha2(array_join(lines, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
        size("parts").alias("n_windows"),
    )
