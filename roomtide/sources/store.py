"""Versioned tables with atomic commits on top of plain Parquet folders.

Spark cannot update a Parquet table in place, and a failed overwrite destroys it. Each write therefore
goes to its own folder and is committed by a small version file that lists its partitions:

    <store>/<table>/write_id=v00000002-5f1c09ab/checkin=2024-11-11/part-*.parquet
    <store>/<table>/_versions/2.json

Updates are copy-on-write per partition, so a read is a plain scan. Reads also include the files that the collector
delivers to `<data>/<table>.parquet`. The first update after a delivery ingests its rows into the store and does not
affect later deliveries. Reads fail if an ingested file changes afterwards. No file is ever modified or deleted.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from functools import cached_property, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from roomtide.schemas import ALL_ROWS, COLLECTED_TABLES, Table
from roomtide.session import scratch_dir, temporary_copy
from roomtide.sources import files
from roomtide.sources.deliveries import DeliveryListing, FileFingerprints

_APPENDED_SUFFIX = "-appended"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Version:
    """Metadata of one table version.

    `folders` lists its data folders, `taken_in` names the write whose manifest lists the ingested collector files, and
    `runs` maps each writer's latest run id to the version it committed.
    """

    number: int = 0
    write_id: str = ""
    folders: list[str] = field(default_factory=list)
    taken_in: str = ""
    runs: dict[str, int] = field(default_factory=dict)

    @property
    def write(self) -> str:
        return self.write_id.removeprefix("write_id=").removesuffix(_APPENDED_SUFFIX)


class TableStore:
    """A job's snapshot of the tables, each pinned to its version at first access.

    Without `store_dir`, writes go to a new scratch folder under the shared folder, which makes the job a dry run.
    With a `run_id` of the form "writer/run", writes are idempotent: each table is written at most once across restarts.
    Concurrency is optimistic: a write fails if another job has changed the table since this one first read it.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        store_dir: str | None = None,
        run_id: str | None = None,
    ):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")
        self.run_id = run_id
        self.listed: dict[str, DeliveryListing] = {}
        self.appended_to: dict[str, Table] = {}
        self._store_dir = store_dir
        self._name = uuid.uuid4().hex
        self._versions: dict[str, Version] = {}

    @cached_property
    def root(self) -> str:
        return str(
            self._store_dir or scratch_dir(self.spark, "store", self._name)
        ).rstrip("/")

    def collected_path(self, table: Table) -> str:
        return f"{self.data_dir}/{table.name}.parquet"

    def path(self, table: Table) -> str:
        return f"{self.root}/{table.name}"

    def appended_pattern(self, table: Table) -> str:
        """Return a glob matching only the folders of committed appends, including those since rewritten."""
        self._current(table)
        return f"{files.escape_glob(self.path(table))}/write_id=*{_APPENDED_SUFFIX}"

    def deliveries(self, table: Table) -> DeliveryListing:
        if table.name not in self.listed:
            self.listed[table.name] = DeliveryListing(
                self.spark, self.collected_path(table), table
            )
        return self.listed[table.name]

    def arrivals(self, table: Table) -> str:
        """Return a digest that changes whenever a delivered file or an append adds rows to a collected table."""
        fingerprints = (
            self._taken_in(table, self._current(table))
            | self.deliveries(table).identities
        )
        append_count = len(files.glob_paths(self.spark, self.appended_pattern(table)))
        return hashlib.sha256(
            json.dumps([fingerprints, append_count], sort_keys=True).encode()
        ).hexdigest()[:16]

    def version(self, table: Table, number: int | None = None) -> Version:
        return self._current(table) if number is None else self._load(table, number)

    def next_write(self, table: Table) -> str:
        """Return the name of this job's next write to a table."""
        return f"v{self._current(table).number + 1:08d}-{self._name[:8]}"

    def folders(self, table: Table) -> list[str]:
        """Return the data folders of the current version, excluding those that only belong to older versions."""
        return [
            f"{self.path(table)}/{folder}" for folder in self._current(table).folders
        ]

    def version_written(self, table: Table) -> int | None:
        """Return the table version committed by this run, if any."""
        return self._current(table).runs.get(self.run_id)

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read the table with its declared schema, at the current or an earlier version."""
        snapshot = self.version(table, version)
        return self._scan(table, snapshot.folders, self._not_taken_in(table, snapshot))

    def read_captures(self, table: Table) -> DataFrame:
        """Read the table with `arrived_at`, the modification time of each row's file. Filtering on it prunes files."""
        snapshot = self._current(table)
        arrived_at = "unix_micros(_metadata.file_modification_time) AS arrived_at"
        return self._scan(
            table, snapshot.folders, self._not_taken_in(table, snapshot), arrived_at
        )

    def read_partitions(self, table: Table, df: DataFrame) -> DataFrame:
        """Read at least the partitions that the rows of `df` belong to, without listing the others."""
        folders = self._folders_with(table, _with_generated_columns(table, df))
        return self._scan(
            table, folders, self._not_taken_in(table, self._current(table))
        )

    def read_written(self, table: Table) -> DataFrame:
        """Read only the rows in the store, excluding collector files that have not been ingested."""
        return self._scan(table, self._current(table).folders)

    def read_deliveries(self, table: Table) -> tuple[DataFrame, DataFrame]:
        """Read the collector's files as two DataFrames: the ingested files, and the new or changed files."""
        deliveries = self.deliveries(table)
        pending_files = deliveries.other_than(
            self._taken_in(table, self._current(table))
        )
        ingested_files = sorted(deliveries.identities.keys() - pending_files)
        return self._scan(table, [], deliveries.rows(ingested_files)), self._scan(
            table, [], deliveries.rows(pending_files)
        )

    def greatest(self, table: Table, column: str, where: str = ALL_ROWS) -> Column:
        """Return the maximum of an increasing column such as an id, using Parquet statistics to skip older files."""
        df = self.read(table).filter(where)
        if latest_folders := self._current(table).folders[-1:]:
            (lower_bound,) = (
                self._scan(table, latest_folders)
                .filter(where)
                .agg(F.max(column))
                .first()
            )
            df = df if lower_bound is None else df.filter(col(column) >= lower_bound)
        return df.agg(F.max(column)).scalar()

    def partitions_with(self, table: Table, df: DataFrame) -> str:
        """Return a SQL predicate for the partitions to rewrite to update `df`, or all rows if the table has none."""
        if not (table.partition_by and self.folders(table)):
            return ALL_ROWS
        return f"{_partition_name_sql(table)} IN ({', '.join(map(repr, ['', *sorted(_collect_partition_names(table, df))]))})"

    def create_views(self, *tables: Table) -> None:
        """Register the current version of each table as a temp view. Defaults to all collected tables."""
        for table in tables or COLLECTED_TABLES:
            self.read(table).createOrReplaceTempView(table.name)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows and, like every write, return them as written, including any extra input columns.

        Extra columns let a job report on its output without recomputing it; `read` never returns them.
        """
        self.appended_to[table.name] = table
        return self._commit(table, df, replacing=None, takes_in=False)

    def take_in(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` in place of the collector's new and changed files, marking those as ingested."""
        return self._commit(table, df, replacing=[])

    def replace(self, table: Table, df: DataFrame, where: str = ALL_ROWS) -> DataFrame:
        """Overwrite the whole table, or only the existing rows that match a SQL predicate."""
        if where == ALL_ROWS:
            return self._commit(table, df, replacing=self._current(table).folders)
        affected_df = self.read_written(table).filter(where)
        return self._rewrite(
            table,
            df,
            affected_df,
            lambda existing_df: existing_df.filter(f"({where}) IS NOT TRUE"),
        )

    def delete(self, table: Table, where: str = ALL_ROWS) -> None:
        """Delete the rows that match a SQL predicate, or all rows by default."""
        self.replace(table, self._scan(table, []), where)

    def upsert(
        self, table: Table, df: DataFrame, cleared: DataFrame | None = None
    ) -> DataFrame:
        """Upsert rows by upsert key and partition columns. Existing rows that match `cleared` are also removed."""
        if not (self.folders(table) or table in COLLECTED_TABLES):
            return self.replace(table, df)
        join_keys = list(dict.fromkeys([*table.upsert_key, *table.partition_by]))
        with temporary_copy(self.spark, _conform_to_schema(table, df)) as updates_df:
            keys_df = (
                updates_df.select(join_keys)
                if cleared is None
                else updates_df.select(join_keys).union(cleared.select(join_keys))
            )
            return self._rewrite(
                table,
                updates_df,
                keys_df,
                lambda existing_df: existing_df.join(keys_df, join_keys, "left_anti"),
            )

    def merge_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Compact the given folders into one per partition, leaving their rows unchanged. Deliveries are not read."""
        df = self._scan(table, folders)
        if not folders:
            return df
        return self._commit(
            table,
            df if table.partition_by else df.hint("rebalance"),
            folders,
            takes_in=False,
        )

    def _rewrite(
        self,
        table: Table,
        df: DataFrame,
        affected_df: DataFrame,
        filter_existing: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Write `df` plus the rows that `filter_existing` retains from new deliveries and the affected partitions."""
        snapshot = self._current(table)
        folders = self._folders_with(table, affected_df)
        retained_df = filter_existing(
            self._scan(table, folders, self._not_taken_in(table, snapshot))
        ).withColumn("carried", lit(True))
        written_df = self._commit(
            table,
            _conform_to_schema(table, df).unionByName(
                retained_df, allowMissingColumns=True
            ),
            folders,
        )
        return written_df.filter("carried IS NULL").drop("carried")

    def _folders_with(self, table: Table, df: DataFrame) -> list[str]:
        folders = self._current(table).folders
        if not (folders and table.partition_by):
            return folders
        partitions = _collect_partition_names(table, df)
        return [
            folder
            for folder in folders
            if unquote(folder.partition("/")[2]) in partitions
        ]

    def _commit(
        self,
        table: Table,
        df: DataFrame,
        replacing: Sequence[str] | None,
        takes_in: bool = True,
    ) -> DataFrame:
        """Commit `df` as a new version, unless this run already has, and return the written rows.

        `replacing` lists the folders to replace, or is None for an append. With `takes_in`, the write also replaces
        the pending deliveries, which are marked as ingested.
        """
        df, snapshot = _conform_to_schema(table, df), self._current(table)
        if committed_version := self.version_written(table):
            write_id = self._load(table, committed_version).write_id
        else:
            number = snapshot.number + 1
            is_append = replacing is None
            write_id = f"write_id={self.next_write(table)}{_APPENDED_SUFFIX if is_append else ''}"
            manifest_name = (
                self._list_deliveries(table) if takes_in else snapshot.taken_in
            )
            new_folders = [
                write_id + partition
                for partition in self._write(table, df, self._draft(table, write_id))
            ]
            other_runs = {
                run: n
                for run, n in snapshot.runs.items()
                if _get_writer_id(run) != _get_writer_id(self.run_id or "")
            }
            version = Version(
                number,
                write_id,
                sorted({*snapshot.folders} - {*(replacing or ())}) + new_folders,
                manifest_name,
                other_runs | ({self.run_id: number} if self.run_id else {}),
            )
            files.create_file(
                self.spark,
                self._version_file(table, number),
                json.dumps(asdict(version)),
            )
            self._adopt(table, version)
        written_df = self.spark.read.load(
            f"{self.path(table)}/{write_id}", table.file_format, df.schema
        )
        return written_df.selectExpr(*df.columns)

    def _write(self, table: Table, df: DataFrame, folder: str) -> list[str]:
        """Write `df` and return the partitions created, rebalancing first on high-cardinality partition columns."""
        if any(
            table.types[name] == "date" or name in table.generated
            for name in table.partition_by
        ):
            df = df.hint("rebalance", *table.partition_by)
        df.write.save(
            folder, table.file_format, partitionBy=list(table.partition_by) or None
        )
        partition_paths = files.glob_paths(
            self.spark, files.escape_glob(folder) + "/*=*" * len(table.partition_by)
        )
        return [
            path.rpartition(folder.rpartition("/")[2])[2] for path in partition_paths
        ]

    def _scan(
        self,
        table: Table,
        folders: Sequence[str],
        delivered_df: DataFrame | None = None,
        *extra_exprs: str,
    ) -> DataFrame:
        dfs = []
        if folders:
            base_path = self.path(table)
            paths = [f"{base_path}/{folder}" for folder in folders]
            schema = f"{table.ddl}, write_id string"
            dfs.append(
                self.spark.read.load(
                    paths, table.file_format, schema, basePath=base_path
                )
            )
        if delivered_df is not None:
            dfs.append(_with_generated_columns(table, delivered_df))
        if not dfs:
            null_metadata = (
                "named_struct('file_modification_time', timestamp(NULL)) AS _metadata"
            )
            dfs.append(
                _conform_to_schema(
                    table, self.spark.range(1).limit(0).selectExpr(null_metadata)
                )
            )
        return reduce(
            DataFrame.union, (df.selectExpr(*table.types, *extra_exprs) for df in dfs)
        )

    def _taken_in(self, table: Table, snapshot: Version) -> FileFingerprints:
        manifest_path = self._version_file(table, snapshot.taken_in)
        return (
            json.loads(files.read_file(self.spark, manifest_path))
            if snapshot.taken_in
            else {}
        )

    def _not_taken_in(self, table: Table, snapshot: Version) -> DataFrame | None:
        if table not in COLLECTED_TABLES:
            return None
        deliveries = self.deliveries(table)
        return (
            deliveries.rows(deliveries.added_to(self._taken_in(table, snapshot)))
            if snapshot.taken_in
            else deliveries.all_rows
        )

    def _list_deliveries(self, table: Table) -> str:
        """Write a new manifest if the next write ingests any files, and return the name of the latest manifest."""
        snapshot = self._current(table)
        ingested_files = self._taken_in(table, snapshot)
        if table not in COLLECTED_TABLES or not self.deliveries(table).other_than(
            ingested_files
        ):
            return snapshot.taken_in
        manifest = json.dumps(ingested_files | self.deliveries(table).identities)
        files.create_file(
            self.spark, self._version_file(table, self.next_write(table)), manifest
        )
        return self.next_write(table)

    def _current(self, table: Table) -> Version:
        if table.name not in self._versions:
            latest = (
                files.find_last_file_number(
                    self.spark, lambda n: self._version_file(table, n)
                )
                if self._store_dir
                else 0
            )
            self._adopt(table, self._load(table, latest))
        return self._versions[table.name]

    def _adopt(self, table: Table, version: Version) -> None:
        """Make `version` current and, for an append, move its staging folder to the final path.

        Streams watch for append folders, so the move happens only after the commit, in whichever job sees it first.
        """
        if (write_id := version.write_id).endswith(_APPENDED_SUFFIX):
            files.finish_move(
                self.spark,
                self._draft(table, write_id),
                f"{self.path(table)}/{write_id}",
            )
        self._versions[table.name] = version

    def _load(self, table: Table, number: int) -> Version:
        if number == 0:
            return Version()
        return Version(
            **json.loads(files.read_file(self.spark, self._version_file(table, number)))
        )

    def _draft(self, table: Table, write_id: str) -> str:
        return f"{self.path(table)}/{write_id.removesuffix(_APPENDED_SUFFIX)}"

    def _version_file(self, table: Table, name: int | str) -> str:
        return f"{self.path(table)}/_versions/{name}.json"


def _get_writer_id(run_id: str) -> str:
    return run_id.partition("/")[0]


def _partition_name_sql(table: Table) -> str:
    parts = (
        f"'{name}=' || coalesce(string({name}), '{_NULL_PARTITION}')"
        for name in table.partition_by
    )
    return f"concat_ws('/', {', '.join(parts)})"


def _collect_partition_names(table: Table, df: DataFrame) -> set[str]:
    partitions_df = df.select(*table.partition_by).distinct()
    return {
        name
        for (name,) in partitions_df.selectExpr(_partition_name_sql(table)).collect()
    }


def _conform_to_schema(table: Table, df: DataFrame) -> DataFrame:
    """Cast to the table's declared schema, filling missing columns with null and keeping extra columns at the end."""
    input_columns = df.columns
    cast_exprs = [
        f"CAST({name if name in input_columns else 'NULL'} AS {dtype}) AS {name}"
        for name, dtype in table.types.items()
    ]
    return _with_generated_columns(
        table,
        df.selectExpr(
            *cast_exprs, *(name for name in input_columns if name not in table.types)
        ),
    )


def _with_generated_columns(table: Table, df: DataFrame) -> DataFrame:
    return (
        df.withColumns({name: expr(sql) for name, sql in table.generated.items()})
        if table.generated
        else df
    )
