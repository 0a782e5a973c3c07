"""Compaction of small folders to keep reads fast, since every append adds a folder to each partition it touches."""

from collections import defaultdict

from pyspark.sql import DataFrame

from roomtide.schemas import Table
from roomtide.sources import files
from roomtide.sources.store import TableStore

SMALL_FOLDER_MAX_BYTES = 128 << 20


def merge_small_folders(
    store: TableStore,
    table: Table,
    min_folders: int,
    threshold_bytes: int = SMALL_FOLDER_MAX_BYTES,
    *,
    last_write_only: bool = False,
) -> DataFrame:
    """Compact each partition's folders under `threshold_bytes` into one, if there are at least `min_folders` of them.

    Returns the rewritten rows. Folders that have reached the threshold are never compacted again, so the cost does not
    grow with the table. With `last_write_only`, only partitions touched by the table's last write are considered.
    """
    if min_folders < 2:
        raise ValueError("a merge takes at least two folders")
    version = store.version(table)
    folders_by_partition = defaultdict(list)
    for folder in version.folders:
        folders_by_partition[folder.partition("/")[2]].append(folder)

    def is_small(folder: str) -> bool:
        return (
            files.total_bytes(store.spark, f"{store.path(table)}/{folder}")
            < threshold_bytes
        )

    folders_to_merge = []
    for folders in folders_by_partition.values():
        is_candidate = not last_write_only or any(
            folder.startswith(version.write_id) for folder in folders
        )
        if (
            is_candidate
            and len(folders) >= min_folders
            and len(small_folders := [*filter(is_small, folders)]) >= min_folders
        ):
            folders_to_merge += small_folders
    return store.merge_folders(table, folders_to_merge)
