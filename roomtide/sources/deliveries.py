"""Track the files that the collector delivers to a table, fingerprinted by name, size and modification time."""

import json
import threading
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roomtide.schemas import Table
from roomtide.sources import files

FileFingerprints = dict[str, list[int]]

_FULL_RECORD_EVERY = 100


class ChangedDeliveryError(RuntimeError):
    """Raised when an already processed file is redelivered under the same name."""


class DeliveryListing:
    """A point-in-time listing of a table's files, so that a job's reads and writes are consistent.

    File names are fetched into Python lazily, only when fingerprints are needed.
    """

    def __init__(self, spark: SparkSession, source: str, table: Table):
        self.spark = spark
        self.source = source
        self.table = table
        self.all_rows = spark.read.load(source, "parquet", table.ddl)

    @cached_property
    def identities(self) -> FileFingerprints:
        """Each file's size and modification time, keyed by its path relative to the table root."""
        names = sorted(
            files.to_relative_paths(self.spark, self.source, self.all_rows.inputFiles())
        )
        return files.get_file_stats(self.spark, self.source, names)

    def other_than(self, known: FileFingerprints) -> list[str]:
        """Return the files that are new or modified compared with `known`."""
        return [
            name
            for name, fingerprint in self.identities.items()
            if known.get(name) != fingerprint
        ]

    def added_to(self, known: FileFingerprints) -> list[str]:
        """Return the new files. Raise on a modified file: reading it would duplicate rows and skipping it lose some."""
        names = self.other_than(known)
        if changed := [self.source + name for name in names if name in known]:
            raise ChangedDeliveryError(
                f"{changed[0]} has changed since its rows were used ({len(changed)} such files). Take it away and "
                "deliver its new rows under a new name. For batch jobs on hotels and snapshots, running "
                "merge_collector_deliveries is enough."
            )
        return names

    def rows(self, names: Sequence[str]) -> DataFrame | None:
        if not names:
            return None
        if len(names) == len(self.identities):
            return self.all_rows
        options = (
            {"basePath": self.source} if any("=" in name for name in names) else {}
        )
        paths = [files.escape_glob(self.source + name) for name in names]
        return self.spark.read.load(paths, "parquet", self.table.ddl, **options)


class DeliveryTracker:
    """Track the files of a table that a stream has seen across restarts. `listing` is validated on construction.

    `log_dir` holds numbered log entries of new files. Every 100th entry is a full snapshot, so a restart reads at
    most 100 entries.
    """

    def __init__(self, listing: DeliveryListing, log_dir: str):
        self._spark = listing.spark
        self._source = listing.source
        self._table = listing.table
        self._folder = log_dir
        self._lock = threading.Lock()
        self._last = files.find_last_file_number(self._spark, self._record)
        self._known: FileFingerprints = {}
        for version in range(
            max(self._last - self._last % _FULL_RECORD_EVERY, 1), self._last + 1
        ):
            self._known |= json.loads(
                files.read_file(self._spark, self._record(version))
            )
        self._note(listing)

    def check(self) -> None:
        """Refresh the file listing, raise if a known file has changed, and record the new files."""
        with self._lock:
            self._note(DeliveryListing(self._spark, self._source, self._table))

    def _note(self, listing: DeliveryListing) -> None:
        if added := {
            name: listing.identities[name] for name in listing.added_to(self._known)
        }:
            version = self._last + 1
            known = self._known | added
            entry = added if version % _FULL_RECORD_EVERY else known
            files.create_file(self._spark, self._record(version), json.dumps(entry))
            self._last, self._known = version, known

    def _record(self, version: int) -> str:
        return f"{self._folder}/{version}.json"
