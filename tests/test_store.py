from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error, when

from roomtide import session
from roomtide.schemas import DAILY_SNAPSHOTS, HOTEL_LINKS, Table
from roomtide.sources import files
from roomtide.sources.store import TableStore
from tests.support import day, collect_sorted_rows

COUNTS = Table("counts", {"name": "string", "amount": "int"}, upsert_key=("name",))


@pytest.fixture
def links(spark, collector):
    collector.add(HOTEL_LINKS, {"id": 1, "link": "a"}, {"id": 2, "link": None})
    return lambda *rows: spark.createDataFrame(list(rows), HOTEL_LINKS.ddl)


def test_append_and_replace_create_versions_on_top_of_source_table(collector, links):
    collector.store().append(HOTEL_LINKS, links((3, "c")))
    assert collector.stored(HOTEL_LINKS) == [(1, "a"), (2, None), (3, "c")]
    collector.store().replace(HOTEL_LINKS, links((9, "z")))
    assert collector.stored(HOTEL_LINKS) == [(9, "z")]
    assert [
        collector.store().read(HOTEL_LINKS, version).count() for version in range(3)
    ] == [2, 3, 1]


def test_replace_where_affects_only_existing_rows_and_preserves_nulls(collector, links):
    collector.store().replace(HOTEL_LINKS, links((7, "a")), where="link = 'a'")
    collector.store().append(HOTEL_LINKS, links((8, "a")))
    assert collector.stored(HOTEL_LINKS) == [(2, None), (7, "a"), (8, "a")]
    collector.store().delete(HOTEL_LINKS, "id < 8")
    assert collector.stored(HOTEL_LINKS) == [(8, "a")]


def test_tables_can_be_queried_as_views_and_truncated(spark, collector, links):
    collector.store().create_views()
    assert spark.sql("SELECT max(id) FROM hotel_links").first()[0] == 2
    collector.store().delete(HOTEL_LINKS)
    truncated_df = collector.store().read(HOTEL_LINKS)
    assert truncated_df.isEmpty() and dict(truncated_df.dtypes) == HOTEL_LINKS.columns


def test_max_id_is_computed_across_all_writes(spark, collector, links):
    for rows, expected_max in [([], 2), ([(9, "z")], 9), ([(4, "d")], 9)]:
        collector.store().append(HOTEL_LINKS, links(*rows))
        assert (
            spark.range(1)
            .select(collector.store().greatest(HOTEL_LINKS, "id"))
            .first()[0]
            == expected_max
        )


def test_failed_write_leaves_table_unchanged(collector, links):
    failing_df = links((3, "c"), (4, "d")).withColumn(
        "link", when(col("id") == 4, raise_error("lost")).otherwise("c")
    )
    with pytest.raises(Exception, match="lost"):
        collector.store().replace(HOTEL_LINKS, failing_df)
    assert collector.stored(HOTEL_LINKS, "id") == [(1,), (2,)]


def test_writes_are_idempotent_per_run_id_with_interleaved_writers(collector, links):
    collector.store("nightly/1").append(HOTEL_LINKS, links((3, "c")))
    collector.store("other/1").append(HOTEL_LINKS, links((4, "d")))
    assert collector.store("nightly/1").append(
        HOTEL_LINKS, links((3, "again"))
    ).collect() == [(3, "c")]
    collector.store("nightly/2").append(HOTEL_LINKS, links((5, "e")))
    assert collector.stored(HOTEL_LINKS, "id") == [(1,), (2,), (3,), (4,), (5,)]


def test_write_based_on_stale_read_is_rejected(collector, links):
    stale_store = collector.store()
    stale_df = stale_store.read(HOTEL_LINKS)
    collector.store().append(HOTEL_LINKS, links((3, "c")))
    with pytest.raises(FileExistsError):
        stale_store.replace(HOTEL_LINKS, stale_df)
    assert len(collector.stored(HOTEL_LINKS)) == 3


def test_upsert_replaces_or_deletes_all_rows_for_a_key(spark, collector):
    batches = [
        (
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
            [],
            [("a", 1), ("a", 2), ("b", 1), ("c", 1)],
        ),
        ([("a", 3)], ["a", "b"], [("a", 3), ("c", 1)]),
        ([("b", None)], [], [("a", 3), ("b", None), ("c", 1)]),
        ([], ["c"], [("a", 3), ("b", None)]),
    ]
    for batch_id, (rows, delete_keys, expected) in enumerate(batches):
        delete_keys_df = spark.createDataFrame(
            [(name,) for name in delete_keys], "name string"
        )
        collector.store(f"stream/{batch_id}").upsert(
            COUNTS, spark.createDataFrame(rows, COUNTS.ddl), delete_keys_df
        )
        assert collector.stored(COUNTS) == expected
    assert len(collector.store().folders(COUNTS)) == 1


def test_delete_rewrites_only_affected_partitions_and_read_prunes_partitions(
    spark, collector
):
    collector.add(
        DAILY_SNAPSHOTS,
        *({"checkin": day(n), "hotel_id": hotel} for n in range(3) for hotel in (1, 2)),
    )
    collector.store().delete(DAILY_SNAPSHOTS, "false")
    dirs_before = collector.store().folders(DAILY_SNAPSHOTS)
    collector.store().delete(DAILY_SNAPSHOTS, f"checkin = '{day(1)}' AND hotel_id = 2")
    assert set(dirs_before) - set(collector.store().folders(DAILY_SNAPSHOTS)) == {
        dirs_before[1]
    }

    partition_df = (
        collector.store().read(DAILY_SNAPSHOTS).filter(col("checkin") == day(1))
    )
    plan = partition_df._jdf.queryExecution().executedPlan().toString()
    assert (
        collect_sorted_rows(partition_df, "hotel_id") == [(1,)]
        and len(collector.stored(DAILY_SNAPSHOTS)) == 5
    )
    assert (
        "PartitionFilters: [isnotnull(checkin" in plan
        and "Join" not in plan
        and "Union" not in plan
    )


@pytest.mark.parametrize("where", ["true", "id > 0"])
def test_files_arriving_during_or_after_replace_are_preserved(collector, links, where):
    store = collector.store()
    replacement_df = store.read(HOTEL_LINKS).filter("id = 2")
    collector.add(HOTEL_LINKS, {"id": 3})
    store.replace(HOTEL_LINKS, replacement_df, where)
    late_file = collector.add(HOTEL_LINKS, {"id": 4})
    late_file.rename(late_file.with_name("late [1] 100%.parquet"))
    assert collector.stored(HOTEL_LINKS, "id") == [(2,), (3,), (4,)]
    collector.store().delete(HOTEL_LINKS, "id = 3")
    assert collector.stored(HOTEL_LINKS, "id") == [(2,), (4,)]


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 8, 9])
def test_finds_latest_version_without_directory_listing(spark, tmp_path, count):
    for version in range(1, count + 1):
        (tmp_path / str(version)).touch()
    assert (
        files.find_last_file_number(spark, lambda version: f"{tmp_path}/{version}")
        == count
    )


def test_store_without_output_dir_writes_under_shared_dir(spark, collector, links):
    temp_store = TableStore(spark, str(collector.data_dir))
    temp_store.replace(HOTEL_LINKS, links((9, "z")))
    assert temp_store.root.startswith(session.shared_dir(spark))
    assert TableStore(spark, str(collector.data_dir)).read(HOTEL_LINKS).count() == 2


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(SimpleNamespace(conf={}, sparkContext=fake_context))


def test_temporary_copy_is_removed_after_use(spark):
    with session.temporary_copy(spark, spark.range(3)) as copy_df:
        assert copy_df.count() == 3
        temp_dir = Path.from_uri(copy_df.inputFiles()[0]).parent
    assert not temp_dir.exists() and temp_dir.parent.exists()
