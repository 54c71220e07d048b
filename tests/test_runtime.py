"""Session helpers: shared work folder, fresh settings, temporary shuffle partitions."""

from tessera import Settings, runtime


def test_work_folders_live_under_the_shared_root(spark):
    root = runtime.shared_root(spark)
    a, b = runtime.work_folder(spark, "x"), runtime.work_folder(spark, "x")
    assert a.startswith(root) and b.startswith(root) and a != b


def test_fresh_settings_make_empty_databases(spark):
    s = Settings.fresh(spark, "t_runtime")
    names = {d.name for d in spark.catalog.listDatabases()}
    assert {s.bronze_db, s.silver_db} <= names
    assert [t for t in spark.catalog.listTables(s.silver_db) if not t.isTemporary] == []
    assert s.landing_root.startswith(runtime.shared_root(spark))


def test_shuffle_partitions_are_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with runtime.shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_utc_session(spark):
    runtime.use_utc(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
