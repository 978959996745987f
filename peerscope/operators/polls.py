"""Clean polled session states, count them per poll, and merge them into a state history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    isnotnull,
    isnull,
    lit,
    lower,
    map_from_entries,
    row_number,
    struct,
    try_element_at,
    when,
)

from peerscope.functions.states import TRACKED_STATES, normalized_state
from peerscope.functions.text import capitalize, is_blank, fill_null, trim_whitespace
from peerscope.operators.ordered import sort_keys
from peerscope.operators.ranking import newest
from peerscope.operators.staging import reshuffle_for_skew_join

SESSION_KEYS = ("router", "neighbor")
POLL_ORDER = ("ts", "seq")

HISTORY_SCHEMA = """
    router STRING, neighbor STRING, ts TIMESTAMP, state STRING,
    file_id BIGINT, line_no INT, seq BIGINT, polled BOOLEAN"""


def clean_states(states: DataFrame) -> DataFrame:
    """Drop rows missing a timestamp, neighbor or state, and normalize the state."""
    valid_states = states.filter(
        isnotnull("ts") & isnotnull("neighbor") & ~is_blank("state")
    )
    return valid_states.withColumn("state", normalized_state("state"))


def latest_states(polls: DataFrame) -> DataFrame:
    """Return the latest valid poll for each session."""
    return newest(
        clean_states(polls).select(*SESSION_KEYS, "state", *POLL_ORDER),
        SESSION_KEYS,
        POLL_ORDER,
    )


def state_counts(polls: DataFrame) -> DataFrame:
    """Count rows per poll and state, omitting states absent from the poll. States are capitalized."""
    return (
        polls.filter(isnotnull("ts") & ~is_blank("state"))
        .groupBy("router", "ts", capitalize(trim_whitespace("state")).alias("state"))
        .agg(count("*").alias("neighbors"))
    )


def with_zero_counts(counts: DataFrame) -> DataFrame:
    """Zero-fill ``state_counts`` so that every poll has a row for each state ever reported by its router."""
    polls = counts.groupBy("router", "ts").agg(
        map_from_entries(collect_list(struct("state", "neighbors"))).alias("seen")
    )
    states = counts.select("router", "state").distinct()
    neighbor_count = fill_null(try_element_at("seen", "state"), 0)
    return (
        reshuffle_for_skew_join(polls)
        .join(reshuffle_for_skew_join(states), "router")
        .select("router", "ts", "state", neighbor_count.alias("neighbors"))
    )


def compute_state_histogram(polls: DataFrame, max_polls: int = 100) -> DataFrame:
    """Count the tracked states in each router's latest polls. ``poll_index`` is 0 for the latest, then -1, and so on."""
    counts = (
        polls.filter(isnotnull("ts"))
        .groupBy("router", "ts")
        .agg(
            *(
                count_if(lower("state") == state).alias(f"n_{state}")
                for state in TRACKED_STATES
            )
        )
    )
    recency_rank = row_number().over(Window.partitionBy("router").orderBy(desc("ts")))
    recent_counts = counts.withColumn("age", recency_rank).filter(
        col("age") <= max_polls
    )
    return recent_counts.select(
        "router", (1 - col("age")).alias("poll_index"), *counts.columns[1:]
    )


def history_from_polls(polls: DataFrame) -> DataFrame:
    """Convert polls to candidate rows for the state history."""
    null_file_columns = {
        "file_id": lit(None).cast("bigint"),
        "line_no": lit(None).cast("int"),
    }
    return clean_states(polls).withColumns({**null_file_columns, "polled": lit(True)})


def history_from_files(file_rows: DataFrame) -> DataFrame:
    """Convert rows from poller files to candidate rows for the state history."""
    return clean_states(file_rows).withColumns(
        {"seq": lit(None).cast("bigint"), "polled": lit(False)}
    )


def resolve_history(candidates: DataFrame) -> DataFrame:
    """Deduplicate by session and timestamp, preferring the last line of the highest ``file_id``, then the latest poll.

    ``polled`` is true if any of the candidates came from a poll.
    """
    return (
        candidates.groupBy(*sort_keys([*SESSION_KEYS, "ts"]))
        .agg(
            F.max(struct("file_id", "line_no", "seq", "state")).alias("winner"),
            F.max("polled").alias("polled"),
        )
        .select(*SESSION_KEYS, "ts", "winner.*", "polled")
    )


def with_merge_action(history: DataFrame) -> DataFrame:
    """Label each history row with the action the file merge took: ``kept``, ``inserted`` or ``replaced``."""
    action = (
        when(isnull("file_id"), "kept")
        .when(col("polled"), "replaced")
        .otherwise("inserted")
    )
    return history.select(*SESSION_KEYS, "ts", "state", action.alias("action"))
