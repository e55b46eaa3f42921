from __future__ import annotations

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import expr

from quotelake.sources.database import Database
from quotelake.sources.parquet import TASK_LIMITS, small_tasks
from quotelake.sources.pruning import get_affected_folders
from quotelake.sources.scratch import materialize, get_shared_folder
from quotelake.sources.tables import Partitioning, Table
from quotelake.sources.upkeep import (
    MERGE_FAN_IN,
    compact_folders,
    compact_size_tiered,
    find_orphan_folders,
)
from tests.builders import make_df
from tests.comparing import collect_rows

EVENTS = Table("events", "id int, at date", partitions=(Partitioning.by_month("at"),))
NOTES = Table("notes", "id int")
JANUARY = date(2024, 1, 5)
FEBRUARY = date(2024, 2, 5)


def events(spark, *rows):
    return make_df(spark, EVENTS.schema, rows)


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def test_write_is_invisible_until_published_and_persists_after_reopen(spark, database):
    staged_write = database.write(EVENTS, events(spark, (1, JANUARY)))
    assert not database.has(EVENTS) and ids(database.read(EVENTS)) == []
    database.publish(staged_write, marks={"loads": 1})
    reopened = Database(spark, database.folder.location)
    assert ids(reopened.read(EVENTS)) == [1] and reopened.mark("loads") == 1


def test_failed_write_leaves_table_unchanged(spark, database):
    database.save(NOTES, events(spark, (1, None)))
    with pytest.raises(Exception, match="halfway"):
        database.save(
            NOTES,
            spark.range(0, 10, 1, 2).selectExpr(
                "if(id < 7, int(id), raise_error('halfway')) as id"
            ),
        )
    assert ids(database.read(NOTES)) == [1]


def test_task_limits_are_only_lowered_and_are_restored_on_exit(spark):
    session = spark.newSession()
    for name, limit in zip(TASK_LIMITS, ("1GB", "4096")):
        session.conf.set(name, limit)
    with small_tasks(session):
        with pytest.raises(InterruptedError), small_tasks(session):
            raise InterruptedError
        assert list(map(session.conf.get, TASK_LIMITS)) == ["16m", "4096"]
    assert list(map(session.conf.get, TASK_LIMITS)) == ["1GB", "4096"]


def test_readers_keep_their_snapshot_and_other_handles_see_latest(spark, database):
    other_handle = Database(spark, database.folder.location)
    snapshot_df = database.save(EVENTS, events(spark, (1, JANUARY)))
    database.save(EVENTS, events(spark, (2, JANUARY)))
    assert (ids(snapshot_df), ids(other_handle.read(EVENTS))) == ([1], [2])


def test_only_affected_partitions_are_rewritten(spark, database):
    database.save(EVENTS, events(spark, (1, JANUARY), (2, FEBRUARY), (3, None)))
    january_folders = get_affected_folders(
        database, EVENTS, events(spark, (0, JANUARY))
    )
    updates_df = events(spark, (4, FEBRUARY), (5, None))
    affected_folders = get_affected_folders(database, EVENTS, updates_df)
    database.publish(database.write(EVENTS, updates_df).superseding(affected_folders))
    assert ids(database.read(EVENTS)) == [1, 4, 5]
    assert (
        len(january_folders) == 1
        and get_affected_folders(database, EVENTS, events(spark, (0, JANUARY)))
        == january_folders
    )
    assert sorted(find_orphan_folders(database)) == sorted(affected_folders)


def test_rewrite_preserves_concurrent_appends_and_rejects_conflicting_rewrite(
    spark, database
):
    database.save(NOTES, events(spark, (1, None)))
    rewrite, conflicting_rewrite = (
        database.replacing(database.write(NOTES, events(spark, (n, None))))
        for n in (2, 3)
    )
    database.publish(database.write(NOTES, events(spark, (4, None))))
    database.publish(rewrite)
    with pytest.raises(RuntimeError, match="another job"):
        database.publish(conflicting_rewrite)
    assert ids(database.read(NOTES)) == [2, 4]


def test_routed_rows_are_written_to_their_target_tables(spark, database):
    events_df = events(spark, (1, JANUARY), (2, FEBRUARY), (3, JANUARY))
    unused_table = Table("unused", "id int")
    database.publish(
        *database.write_routed(
            [EVENTS, NOTES, unused_table],
            events_df,
            expr("if(id < 3, 'events', 'notes')"),
        )
    )
    assert [ids(database.read(table)) for table in (EVENTS, NOTES, unused_table)] == [
        [1, 2],
        [3],
        [],
    ]
    assert len(database.folders(EVENTS)) == 2 and database.has(unused_table)


def test_named_database_can_be_queried_with_sql(spark, tmp_path):
    events(spark, (1, JANUARY)).select("id").write.parquet(str(tmp_path / "existing"))
    database = Database(spark, str(tmp_path / "it's here"), "named_for_test")
    database.save(EVENTS, events(spark))
    assert spark.table("named_for_test.events").collect() == []
    database.save(EVENTS, events(spark, (1, JANUARY), (2, FEBRUARY)))
    database.adopt({NOTES: str(tmp_path / "existing")})
    database.publish(database.write(NOTES, events(spark, (2, None))))
    assert collect_rows(
        spark.table("named_for_test.events"), *EVENTS.columns
    ) == collect_rows(database.read(EVENTS))
    assert ids(spark.table("named_for_test.notes")) == [1, 2]
    assert ids(spark.read.parquet(str(tmp_path / "existing"))) == [1]
    Database(spark, database.folder.location, "renamed_for_test")
    assert ids(spark.table("renamed_for_test.notes")) == [1, 2]


def count_scanned_partitions(df) -> int:
    query = df.select("*")
    query.collect()
    scan = query._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numPartitions").value()


def test_month_filter_prunes_partitions_for_direct_and_catalog_reads(spark, tmp_path):
    database = Database(spark, str(tmp_path / "a space"), "pruned_for_test")
    for rows in ([(1, JANUARY), (2, FEBRUARY)], [(3, None), (4, date(2024, 3, 5))]):
        database.publish(database.write(EVENTS, events(spark, *rows)))
    for df in (database.read(EVENTS), spark.table("pruned_for_test.events")):
        february_df = df.filter("month = date '2024-02-01'")
        assert (
            ids(february_df),
            count_scanned_partitions(february_df),
            count_scanned_partitions(df),
        ) == ([2], 1, 4)
        assert ids(df.filter("month is null")) == [3]


def test_compaction_leaves_one_folder_per_partition_and_preserves_rows(spark, database):
    database.save(EVENTS, events(spark, (0, FEBRUARY)))
    february_folders = database.folders(EVENTS)
    for row_id in (1, 2, 2):
        database.publish(
            *(
                database.write(table, events(spark, (row_id, JANUARY)))
                for table in (EVENTS, NOTES)
            )
        )
    reopened = Database(spark, database.folder.location)
    assert (
        compact_folders(reopened) == {"events": 2, "notes": 2}
        and compact_folders(reopened) == {}
    )
    assert (ids(database.read(EVENTS)), ids(database.read(NOTES))) == (
        [0, 1, 2, 2],
        [1, 2, 2],
    )
    assert database.folders(EVENTS)[:-1] == february_folders


def test_size_tiered_compaction_merges_small_folders_at_threshold_and_skips_large_ones(
    spark, database
):
    table = Table("noise", "id bigint")
    row_count = 3_000_000
    database.save(table, spark.range(row_count).selectExpr("xxhash64(id) as id"))
    large_folders = database.folders(table)
    folder_counts = []
    for row_id in range(MERGE_FAN_IN):
        database.publish(database.write(table, spark.range(row_id, row_id + 1)))
        compact_size_tiered(database, table)
        folder_counts.append(len(database.folders(table)))
    *unchanged_folders, compacted_folder = database.folders(table)
    assert (
        folder_counts == [*range(2, MERGE_FAN_IN + 1), 2]
        and unchanged_folders == large_folders
    )
    assert ids(database.read(table, [compacted_folder])) == list(range(MERGE_FAN_IN))


def test_bucket_count_persists_after_reopen(spark, database):
    table = Table("hashed", "id bigint", partitions=(Partitioning.by_hash("id"),))
    database.save(table, spark.range(100))
    reopened = Database(spark, database.folder.location, buckets=16)
    reopened.save(table, spark.range(100))
    assert len(reopened.folders(table)) == 2


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
