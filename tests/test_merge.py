"""Keyed merge on small made-up batches."""

from datetime import datetime

from tessera import Settings
from tessera.operators import merge

SCHEMA = "RecordId long, Qty long, Note string, DataLakeModified_DateTime timestamp"
T1, T2, T3 = datetime(2024, 1, 1), datetime(2024, 2, 1), datetime(2024, 3, 1)


def state(spark, table):
    return sorted(tuple(r) for r in merge.read_target(spark, table).collect())


def test_newest_wins_and_replays_change_nothing(spark):
    s = Settings.fresh(spark, "t_merge")
    table = s.silver("target")
    b1 = spark.createDataFrame([(1, 5, "a", T1), (2, 1, "b", T2), (3, 1, "c", None), (None, 9, "z", T3)], SCHEMA)
    b2 = spark.createDataFrame([(1, 4, "a2", T2), (2, 9, "b-old", T1), (3, 2, "c2", None), (4, 1, "d", T1), (4, 2, "d2", T1)], SCHEMA)
    rewritten = [merge.merge_into(spark, table, batch, "RecordId", merge.latest_first(), buckets=4) for batch in (b1, b2, b2, b1)]
    assert state(spark, table) == [(1, 4, "a2", T2), (2, 1, "b", T2), (3, 2, "c2", None), (4, 2, "d2", T1)]
    assert rewritten[0] > 0 and rewritten[2:] == [0, 0]


def test_ties_keep_the_stored_row(spark):
    s = Settings.fresh(spark, "t_merge_tie")
    table = s.silver("target")
    merge.merge_into(spark, table, spark.createDataFrame([(1, 5, "first", T1)], SCHEMA), "RecordId", merge.latest_first())
    merge.merge_into(spark, table, spark.createDataFrame([(1, 5, "again", T1)], SCHEMA), "RecordId", merge.latest_first())
    assert state(spark, table) == [(1, 5, "first", T1)]


def test_earliest_first_keeps_the_first_landed_row(spark):
    s = Settings.fresh(spark, "t_merge_early")
    table = s.silver("target")
    late_first = spark.createDataFrame([(1, 5, "late", T3)], SCHEMA)
    early_later = spark.createDataFrame([(1, 7, "early", T1), (1, 3, "null-landing", None)], SCHEMA)
    for batch in (late_first, early_later):
        merge.merge_into(spark, table, batch, "RecordId", merge.earliest_first())
    assert state(spark, table) == [(1, 3, "null-landing", None)]


def test_a_merge_leaves_stored_files_alone_until_compacted(spark):
    s = Settings.fresh(spark, "t_merge_files")
    table = s.silver("target")
    first = spark.range(100).selectExpr("id RecordId", "1L Qty", "'old' Note", "timestamp'2024-01-01' DataLakeModified_DateTime")
    later = first.where("RecordId % 10 = 0").selectExpr("RecordId", "Qty", "'new' Note", "timestamp'2024-02-01' DataLakeModified_DateTime")
    merge.merge_into(spark, table, first, "RecordId", merge.latest_first(), buckets=4)
    files = set(spark.table(table).inputFiles())
    merge.merge_into(spark, table, later, "RecordId", merge.latest_first(), buckets=4)
    assert files < set(spark.table(table).inputFiles())
    merged = state(spark, table)
    assert len(merged) == 100 and sum(row[2] == "new" for row in merged) == 10
    assert sorted(tuple(r) for r in merge.compact(spark, table).collect()) == merged == state(spark, table)
    assert spark.table(table).count() == 100


def test_an_earlier_row_that_arrives_later_is_the_only_one_stored(spark):
    s = Settings.fresh(spark, "t_merge_only")
    table = s.silver("target")
    for note, landed in (("second", T2), ("third", T3), ("first", T1), ("third", T3)):
        batch = spark.createDataFrame([(1, 5, note, landed), (2, 5, "same", T1)], SCHEMA)
        merge.merge_into(spark, table, batch, "RecordId", merge.earliest_first(), buckets=4)
    # Only rows that won were added: the first batch's two, then the earlier one.
    assert spark.table(table).count() == 3
    merge.compact(spark, table)
    assert sorted(r["Note"] for r in spark.table(table).collect()) == ["first", "same"]


def test_compaction_leaves_files_alone_when_no_row_was_replaced(spark):
    s = Settings.fresh(spark, "t_merge_unreplaced")
    table = s.silver("target")
    for note, landed in (("first", T1), ("second", T2)):
        batch = spark.createDataFrame([(1, 5, note, landed), (landed.month + 1, 5, note, landed)], SCHEMA)
        merge.merge_into(spark, table, batch, "RecordId", merge.earliest_first(), buckets=4)
    files = set(spark.table(table).inputFiles())
    kept = sorted(tuple(r) for r in merge.compact(spark, table).collect())
    assert kept == [(1, 5, "first", T1), (2, 5, "first", T1), (3, 5, "second", T2)]
    assert set(spark.table(table).inputFiles()) == files


def test_merges_are_numbered_without_reading_the_table(spark):
    s = Settings.fresh(spark, "t_merge_number")
    table = s.silver("target")

    def merged(note, landed):
        batch = spark.createDataFrame([(key, 5, note, landed) for key in range(20)], SCHEMA)
        buckets = merge.merge_into(spark, table, batch, "RecordId", merge.latest_first(), buckets=4)
        noted = spark.sql(f"SHOW TBLPROPERTIES {table} ('{merge.NUMBER_PROPERTY}')").first()["value"]
        added = spark.table(table).where(f"{merge.MERGE} = {noted}")
        return buckets, int(noted), added.count(), added.select(merge.BUCKET).distinct().count()

    assert merged("first", T1) == (4, 1, 20, 4)
    assert merged("again", T1) == (0, 2, 0, 0)
    assert merged("second", T2) == (4, 3, 20, 4)
    # A table from before merges were noted goes on after its last stored number.
    spark.sql(f"ALTER TABLE {table} UNSET TBLPROPERTIES ('{merge.NUMBER_PROPERTY}')")
    assert merged("third", T3) == (4, 4, 20, 4)
    assert {row[2] for row in state(spark, table)} == {"third"}
