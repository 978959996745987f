"""Merge-on-read tables whose upsert cost scales with the size of the changes rather than the table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from peerscope import storage
from peerscope.session import size_tasks

_COMPACTION_FAN_IN = 8


class UpsertTable:
    """A single-writer, merge-on-read Parquet table.

    ``resolve`` reduces any subset of rows to the rows to retain. It must be idempotent so that merges can
    be retried, and must retain deletes as tombstones. Each directory holds a range of merges and is committed
    atomically. Every 8 directories in a tier are compacted into one, so after n merges a row has been
    rewritten O(log n) times and a read scans O(log n) directories. Files are sorted by ``sort_cols``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        resolve: Callable[[DataFrame], DataFrame],
        sort_cols: Sequence[str],
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._resolve = resolve
        self._sorted_by = sort_cols
        self._own: dict[range, storage.ManagedDirectory] = {}

    def is_new(self) -> bool:
        """Return whether the table has no committed merges."""
        return not self._ranges()

    def changes(self) -> DataFrame:
        """Return the unresolved changes, so callers can filter by key before resolving."""
        return self._read(self._ranges())

    def read(self) -> DataFrame:
        """Return the table as of the last committed merge."""
        return self._resolve(self.changes())

    def merge(self, changes_df: DataFrame) -> None:
        """Upsert rows."""
        ranges = self._ranges()
        # Cleanup after the previous merge was deferred in case readers had just listed the superseded directories.
        for superseded in self._own.keys() - set(ranges):
            self._own.pop(superseded).remove()
        merge_count = ranges[-1].stop + 1 if ranges else 1
        self._write(changes_df, range(merge_count - 1, merge_count))
        span = 1
        while merge_count % (span * _COMPACTION_FAN_IN) == 0:
            span *= _COMPACTION_FAN_IN
        if span > 1:
            ranges_to_compact = [
                merge_range
                for merge_range in self._ranges()
                if merge_range.start >= merge_count - span
            ]
            self._write(
                self._resolve(self._read(ranges_to_compact)),
                range(merge_count - span, merge_count),
            )

    def _folder(self, merge_range: range) -> str:
        return f"{self._path}/merges={merge_range.start:010d}-{merge_range.stop:010d}"

    def _ranges(self) -> list[range]:
        """List the merge ranges not superseded by compaction, oldest first."""
        names = (
            path.rpartition("=")[2]
            for path in storage.glob_paths(self._spark, f"{self._path}/merges=*")
        )
        max_stop_by_start = dict(map(int, name.split("-")) for name in names)
        ranges, start = [], 0
        while start in max_stop_by_start:
            ranges.append(range(start, start := max_stop_by_start[start]))
        return ranges

    def _read(self, ranges: Sequence[range]) -> DataFrame:
        size_tasks(
            self._spark,
            sum(
                storage.get_size_bytes(self._spark, self._folder(merge_range))
                for merge_range in ranges
            ),
        )
        return self._spark.read.schema(self._schema).parquet(*map(self._folder, ranges))

    def _write(self, df: DataFrame, merge_range: range) -> None:
        with storage.committing(self._spark, self._folder(merge_range)) as output_dir:
            df.sortWithinPartitions(*self._sorted_by).write.parquet(output_dir.path)
        self._own[merge_range] = output_dir
