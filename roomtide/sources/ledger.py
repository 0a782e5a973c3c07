"""Exactly-once processing: track which captured pages or payloads have been loaded into a table.

The ledger is a separate table, so it still records pages that produced no rows or whose rows were compacted or deleted.
Entries are written ahead of the target write and reference it. They become valid only once that specific write commits,
so neither a crash between the two writes nor a race between two jobs can skip or duplicate a page.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from roomtide.schemas import Table
from roomtide.session import materialize
from roomtide.sources.store import TableStore

DataFrameFilter = Callable[[DataFrame], DataFrame]


def unseen(
    captures_df: DataFrame,
    processed_df: DataFrame | None,
    key: str = "page_id",
    eligibility_filter: DataFrameFilter | None = None,
) -> DataFrame:
    """Return the `TableStore.read_captures` rows whose key is not in `processed_df` and that pass `eligibility_filter`.

    Only narrow columns are compared, to find the earliest arrival and fetch times of any pending row. Older files are
    then skipped, and the scan filters out earlier fetches, even from files that mix old and new rows. Few keys remain
    to be excluded, so Spark can anti-join them without shuffling the pages.
    """

    def filter_pending(df: DataFrame) -> DataFrame:
        if processed_df is not None:
            df = df.join(
                processed_df.filter(
                    col("run_date") >= df.agg(F.min("run_date")).scalar()
                ),
                key,
                "left_anti",
            )
        return eligibility_filter(df) if eligibility_filter else df

    if (pending_df := filter_pending(captures_df)) is captures_df:
        return captures_df
    min_arrived_at, min_fetched_at = pending_df.agg(
        F.min("arrived_at"), F.min("fetched_at").cast("string")
    ).first()
    if min_arrived_at is None:
        return captures_df.limit(0)
    may_be_new = col("fetched_at").isNull() | (
        col("fetched_at") >= lit(min_fetched_at).cast("timestamp_ntz")
    )
    recent_df = captures_df.filter((col("arrived_at") >= min_arrived_at) & may_be_new)
    return recent_df.join(
        materialize(
            recent_df.select(key).subtract(filter_pending(recent_df).select(key))
        ),
        key,
        "left_anti",
    )


class Ledger:
    """A job's view of `<target>_ledger`, which has one row per capture: its key, `run_date` and any `extra_columns`."""

    def __init__(
        self,
        store: TableStore,
        target: Table,
        key: str = "page_id",
        **extra_columns: str,
    ):
        columns = {key: "bigint", "run_date": "date", **extra_columns}
        self.table = Table(
            f"{target.name}_ledger",
            columns,
            {"target_write": "string"},
            partition_by=("run_date",),
        )
        self._store = store
        self._target = target
        self._key = key
        self._own = TableStore(store.spark, store.data_dir, store.root)
        # The run id of each ledger write encodes the target table version it was written for.
        self._aimed_at = max(
            (
                int(run_id.split("/")[1])
                for run_id in self._own.version(self.table).runs
            ),
            default=0,
        )
        self._next_version = store.version(target).number + 1
        if self._aimed_at > self._next_version:
            raise FileExistsError(f"another writer has changed {target.name}")

    def entries(self) -> DataFrame:
        return (
            self._own.read(self.table)
            .filter(f"NOT ({self._is_void()})")
            .select(*self.table.columns)
        )

    def unseen(
        self, captures_df: DataFrame, eligibility_filter: DataFrameFilter | None = None
    ) -> DataFrame:
        """Return the unprocessed captures, or no rows if this run has already written the target.

        Captures rejected by `eligibility_filter` stay pending for a later run.
        """
        if self._store.version_written(self._target):
            return captures_df.limit(0)
        return unseen(
            captures_df,
            self.entries() if self._aimed_at else None,
            self._key,
            eligibility_filter,
        )

    def enter(self, captures_df: DataFrame) -> None:
        """Record these captures as the input of the store's next write to the target."""
        if self._store.version_written(self._target):
            return
        target_write = self._store.next_write(self._target)
        entries_df = (
            captures_df.select(*self.table.columns)
            .distinct()
            .withColumn("target_write", lit(target_write))
        )
        self._own.run_id = f"ledger/{self._next_version}/{target_write}"
        # Keep entries for the same target version: they may belong to a concurrent job that could still commit first.
        if self._aimed_at in (0, self._next_version):
            self._own.append(self.table, entries_df)
        else:
            self._own.replace(self.table, entries_df, where=self._is_void())

    def _is_void(self) -> str:
        """Return a SQL predicate matching entries whose target write has not been committed.

        Only the latest targeted version can have any, because `enter` removes them once that version is committed.
        """
        is_committed = self._aimed_at < self._next_version
        committed_write = (
            self._store.version(self._target, self._aimed_at).write
            if is_committed
            else ""
        )
        return f"target_write LIKE 'v{self._aimed_at:08d}-%' AND target_write != '{committed_write}'"
