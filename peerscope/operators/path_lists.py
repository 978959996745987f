"""Multi-path subscriptions with per-path mode, sampling, suppression and heartbeat settings.

A *series* is one subscribed path on a router. Its *steps* are its updates and the deletes that cover it,
ordered by device time; a sampled series keeps only the last step in each interval (``slot``). A step's
event depends only on the previous step, so new rows revise a series only from their timestamp onward.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    equal_null,
    explode,
    get,
    ifnull,
    isnotnull,
    lit,
    pmod,
    struct,
    when,
)

from peerscope.functions import paths
from peerscope.functions.times import NS_PER_SECOND
from peerscope.operators import ordered
from peerscope.operators.ranking import newest
from peerscope.operators.staging import reshuffle_for_skew_join, stage
from peerscope.operators.subtrees import (
    DELETE,
    UPDATE,
    join_subtrees,
    find_next_deletes,
)
from peerscope.operators.updates import EVENT_ORDER, get_timestamped_edits

# Raw deletes are also stored, with a null subscription, to handle late-arriving updates.
STEP_SCHEMA = """
    subscription INT, router STRING, path STRING, slot BIGINT,
    seq BIGINT, ts_ns BIGINT, op STRING, val STRING, event STRING, revision BIGINT"""

_SERIES_KEYS = ("subscription", "router", "path")
_STEP_COLUMNS = (*_SERIES_KEYS, "slot", "seq", "ts_ns", "op", "val")


@dataclass(frozen=True)
class Subscription:
    """An on-change or sampled subscription to a subtree. A key omitted from the path matches any value.

    Samples repeat unchanged values unless ``suppress_redundant`` is set. A heartbeat reports an unchanged
    value once per heartbeat interval. Intervals are aligned to the epoch.
    """

    path: str
    mode: Literal["on_change", "sample"] = "on_change"
    sample_seconds: int = 10
    suppress_redundant: bool = False
    heartbeat_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.mode not in ("on_change", "sample"):
            raise ValueError(f"mode must be on_change or sample, not {self.mode!r}")
        if self.sample_seconds <= 0 or (
            self.heartbeat_seconds is not None and self.heartbeat_seconds <= 0
        ):
            raise ValueError("intervals must be positive")

    @classmethod
    def of(cls, spec: "str | Subscription") -> "Subscription":
        """Parse a subscription from a JSON object, or return an existing instance unchanged."""
        return cls(**json.loads(spec)) if isinstance(spec, str) else spec


@dataclass(frozen=True)
class PathList:
    """A list of subscriptions, numbered from 1."""

    subscriptions: Sequence[Subscription]

    def edits(self, log: DataFrame) -> DataFrame:
        """Return the log's timestamped edits: each delete once, and each update once per matching subscription."""
        matching_ids = (
            when(paths.in_subtrees(col("path"), [sub.path]), subscription_id)
            for subscription_id, sub in enumerate(self.subscriptions, 1)
        )
        subscription_ids = when(
            col("op") == UPDATE, array_compact(array(*matching_ids))
        ).otherwise(array(lit(None)))
        timestamped = get_timestamped_edits(log, UPDATE, DELETE).withColumn(
            "val", when(col("op") == UPDATE, col("val"))
        )
        return self._slotted(
            timestamped.withColumn("subscription", explode(subscription_ids))
        )

    def revised_steps(
        self, edits: DataFrame, stored: DataFrame | None = None
    ) -> DataFrame:
        """Return the rows to store for new ``edits``: the raw deletes, and all steps that the edits add or may change."""
        has_subscription = isnotnull("subscription")
        hot_keys = ordered.detect_hot_keys(edits, ["router"])
        steps = edits.filter(has_subscription).withColumn("is_context", lit(False))
        deletes = edits.filter(~has_subscription)
        if stored is not None:
            routers = reshuffle_for_skew_join(
                edits.groupBy("router").agg(F.min("ts_ns").alias("first_ns"))
            )
            stored = stored.join(routers, "router")
            steps = steps.unionByName(
                stage(
                    self._affected(
                        stored.filter(has_subscription).select(*_STEP_COLUMNS), edits
                    )
                )
            )
            lookback_ns = (
                max(sub.sample_seconds for sub in self.subscriptions) * NS_PER_SECOND
            )
            recent_deletes = stored.filter(
                ~has_subscription & (col("ts_ns") >= col("first_ns") - lookback_ns)
            )
            deletes = deletes.unionByName(recent_deletes.select(*_STEP_COLUMNS))
        all_steps = steps.unionByName(
            self._ending(steps, deletes, hot_keys).withColumn("is_context", lit(False))
        )
        previous_step = ordered.lag(struct("op", "ts_ns", "val"))
        latest_steps = newest(all_steps, [*_SERIES_KEYS, "slot"], EVENT_ORDER)
        revised = ordered.scan(
            latest_steps, _SERIES_KEYS, EVENT_ORDER, hot_keys, before=previous_step
        ).filter(~col("is_context"))
        return revised.select(*_STEP_COLUMNS, self._event()).unionByName(
            edits.filter(~has_subscription), allowMissingColumns=True
        )

    def _setting(
        self, values: Sequence[int | None], data_type: str = "bigint"
    ) -> Column:
        return get(
            array(*(lit(value).cast(data_type) for value in values)),
            col("subscription") - 1,
        )

    def _sample_start(self, time_col: str) -> Column:
        """Return the start of the sample interval containing ``time_col``, or null if the series isn't sampled."""
        seconds = self._setting(
            [
                sub.sample_seconds if sub.mode == "sample" else None
                for sub in self.subscriptions
            ]
        )
        return _interval_start(col(time_col), seconds)

    def _slotted(self, df: DataFrame) -> DataFrame:
        return df.withColumn("slot", ifnull(self._sample_start("ts_ns"), "seq")).select(
            *_STEP_COLUMNS
        )

    def _affected(self, steps: DataFrame, edits: DataFrame) -> DataFrame:
        """Select each series' stored steps from its earliest edited slot onward, plus the previous step as context."""
        edited_paths = edits.groupBy("router", "path").agg(
            F.min("ts_ns").alias("from_ns")
        )
        series = join_subtrees(
            steps.select("router", "path").distinct(),
            reshuffle_for_skew_join(edited_paths),
            "inner",
        )
        start_times = series.groupBy("router", "path").agg(
            F.min("from_ns").alias("from_ns")
        )
        is_context = col("ts_ns") < ifnull(self._sample_start("from_ns"), "from_ns")
        flagged = steps.join(
            reshuffle_for_skew_join(start_times), ["router", "path"]
        ).withColumn("is_context", is_context)
        keyed = flagged.withColumn("own_slot", when(~col("is_context"), col("slot")))
        return newest(keyed, [*_SERIES_KEYS, "own_slot"], EVENT_ORDER).select(
            *_STEP_COLUMNS, "is_context"
        )

    def _ending(
        self, steps: DataFrame, deletes: DataFrame, hot_keys: ordered.HotKeys
    ) -> DataFrame:
        """Build steps for the deletes that can directly follow an update. Subsequent deletes don't affect any event."""
        subscription_ids = explode(lit(list(range(1, len(self.subscriptions) + 1))))
        latest_deletes = newest(
            self._slotted(deletes.withColumn("subscription", subscription_ids)),
            [*_SERIES_KEYS, "slot"],
            EVENT_ORDER,
        )
        updates = steps.filter(col("op") == UPDATE).select(*_SERIES_KEYS, *EVENT_ORDER)
        next_deletes = find_next_deletes(
            updates, latest_deletes, ["subscription", "router"], EVENT_ORDER, hot_keys
        )
        return next_deletes.filter(isnotnull("deleted")).select(
            *_SERIES_KEYS, "deleted.*"
        )

    def _event(self) -> Column:
        heartbeat = self._setting([sub.heartbeat_seconds for sub in self.subscriptions])
        emit_unchanged = [
            sub.mode == "sample" and not sub.suppress_redundant
            for sub in self.subscriptions
        ]
        follows_update = col("before.op").eqNullSafe(UPDATE)
        return (
            when(col("op") == DELETE, when(follows_update, DELETE))
            .when(~follows_update, "initial")
            .when(~equal_null("val", "before.val"), "change")
            .when(
                _interval_start(col("ts_ns"), heartbeat)
                != _interval_start(col("before.ts_ns"), heartbeat),
                "heartbeat",
            )
            .when(self._setting(emit_unchanged, "boolean"), "sample")
            .alias("event")
        )


def _interval_start(ts_ns: Column, seconds: Column) -> Column:
    return ts_ns - pmod(ts_ns, seconds * NS_PER_SECOND)


def resolve_steps(steps: DataFrame) -> DataFrame:
    """Deduplicate steps, keeping the latest revision of the last step in each slot."""
    return newest(steps, [*_SERIES_KEYS, "slot"], [*EVENT_ORDER, "revision"])


def get_subscriber_events(steps: DataFrame) -> DataFrame:
    """Return the resolved steps that emit an event to the subscriber."""
    return steps.filter(isnotnull("event")).select(
        *_SERIES_KEYS, "seq", "ts_ns", "event", "val"
    )
