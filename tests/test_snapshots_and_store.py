"""Type-2 snapshot rules, replace/append/upsert writes, and check-gated snapshots.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from emberline.operators.snapshot import empty_history, snapshot_merge
from emberline.operators.store import HISTORY, TableSet, TableStore
from emberline.plans import snapshots

D = dt.date
T = dt.datetime


def source(spark, rows):
    return spark.createDataFrame(rows, "city string, date date, aqi double")


def open_rows(hist):
    return {(r["city"], r["date"], r["aqi"]) for r in hist.where(F.col("valid_to").isNull()).collect()}


def test_new_key_inserted_then_same_date_change_ignored_then_removed_closed(spark):
    run1 = source(spark, [("A", D(2024, 1, 1), 10.0), ("B", D(2024, 1, 1), 20.0)])
    h1 = snapshot_merge(empty_history(spark, run1.schema), run1, snapshots.daily_key(),
                        T(2024, 1, 2, 4, 20))
    assert open_rows(h1) == {("A", D(2024, 1, 1), 10.0), ("B", D(2024, 1, 1), 20.0)}
    row = h1.where("city = 'A'").first()
    assert row["valid_from"] == T(2024, 1, 1) and row["updated_at_ts"] == T(2024, 1, 1)

    # Same key and date with a new AQI: no new version. B leaves the source: closed at run_ts.
    run2 = source(spark, [("A", D(2024, 1, 1), 99.0)])
    h2 = snapshot_merge(h1, run2, snapshots.daily_key(), T(2024, 1, 3, 4, 20))
    assert open_rows(h2) == {("A", D(2024, 1, 1), 10.0)}
    closed = h2.where(F.col("valid_to").isNotNull()).collect()
    assert [(r["city"], r["valid_to"]) for r in closed] == [("B", T(2024, 1, 3, 4, 20))]
    assert h2.count() == 2

    # Replaying the same run changes nothing.
    h3 = snapshot_merge(h2, run2, snapshots.daily_key(), T(2024, 1, 3, 4, 20))
    assert sorted(map(tuple, h3.collect()), key=repr) == sorted(map(tuple, h2.collect()), key=repr)


def test_later_updated_at_closes_and_inserts(spark):
    run1 = source(spark, [("A", D(2024, 1, 1), 10.0)])
    key = F.col("city")  # a key without the date, so a later date is a new version
    h1 = snapshot_merge(empty_history(spark, run1.schema), run1, key, T(2024, 1, 2))
    run2 = source(spark, [("A", D(2024, 1, 5), 11.0)])
    h2 = snapshot_merge(h1, run2, key, T(2024, 1, 6))
    rows = {(r["aqi"], r["valid_from"], r["valid_to"]) for r in h2.collect()}
    assert rows == {(10.0, T(2024, 1, 1), T(2024, 1, 5)), (11.0, T(2024, 1, 5), None)}


def test_forecast_key_marks_missing_pollutant(spark):
    df = spark.createDataFrame([("A", D(2024, 1, 1), None), ("A", D(2024, 1, 1), "O3")],
                               "city string, date date, aqi_parameter string")
    keys = sorted(r[0] for r in df.select(snapshots.forecast_key()).collect())
    assert keys == ["A-2024-01-01-O3", "A-2024-01-01-UNKNOWN"]


def test_store_replace_keeps_old_when_empty_and_append_aligns(spark):
    store = TableStore(spark)
    first = spark.createDataFrame([(1, "x")], "id int, v string")
    store.overwrite("raw.test_table", first)
    kept = store.overwrite("raw.test_table", first.limit(0), skip_empty=True)
    # The empty result comes back as it is; the stored table stays.
    assert kept.count() == 0
    assert store.read("raw.test_table").count() == 1
    replaced = store.overwrite("raw.test_table", first.limit(0))
    assert replaced.count() == 0
    store.overwrite("raw.test_table", first)
    appended = store.append("raw.test_table", spark.createDataFrame([(2,)], "id int"))
    assert sorted(map(tuple, appended.collect()), key=repr) == [(1, "x"), (2, None)]


def test_upsert_by_month_equals_full_upsert(spark, data_root):
    import os

    from emberline import schemas
    from emberline.operators.store import reject_repeated_keys, stage_upsert, upsert
    from emberline.plans import ingest
    from emberline.sources.tables import Tables

    t = Tables(spark, os.path.join(data_root, "odd"))
    spark.sql("DROP TABLE IF EXISTS raw.test_set")
    tables, key = TableSet(TableStore(spark), "raw.test_set"), list(schemas.WEATHER_KEY)
    columns = [*schemas.WEATHER_COLUMNS, "fetched_at"]
    batch = reject_repeated_keys(ingest.weather_increment_batch(t.weather_payloads, t.locations).select(*columns), key)
    change = stage_upsert(tables, "weather", batch, key, ["fetched_at"], initial=t.weather_days)
    assert not tables.has("weather")  # written, but not published
    tables.publish(change)
    rows = lambda df: sorted((tuple(r) for r in df.select(*schemas.WEATHER_COLUMNS).collect()), key=repr)
    want = rows(upsert(t.weather_days.select(*schemas.WEATHER_COLUMNS), batch, key))
    assert rows(tables.read("weather")) == want
    # The same batch again rewrites its months to the same rows, and older values replace nothing.
    before = tables.folders("weather")
    older = batch.withColumns({"fetched_at": F.col("fetched_at") - F.expr("INTERVAL 1 DAY"), "temp_max": F.lit(99.0)})
    for repeated in (batch, older):
        tables.publish(stage_upsert(tables, "weather", repeated, key, ["fetched_at"], initial=t.weather_days))
        assert rows(tables.read("weather")) == want
    changed = {r[0] for r in batch.select(F.date_format("date", "yyyy-MM")).distinct().collect()}
    assert {part for part, folder in tables.folders("weather").items() if folder != before[part]} == changed


def test_readers_see_all_tables_of_a_set_change_at_once(spark):
    spark.sql("DROP TABLE IF EXISTS raw.test_pair")
    tables = TableSet(TableStore(spark), "raw.test_pair")
    first, second = (spark.createDataFrame([(i, f"m{i % 2}", run) for i in range(4)], "id int, m string, run int") for run in (1, 2))
    tables.publish(tables.stage("a", first, F.col("m")), tables.stage("b", first, F.col("m")))
    reader = tables.read("a")
    changes = [tables.stage(name, second.where("m = 'm1'"), F.col("m"), ["m1"]) for name in ("a", "b")]
    runs = lambda df: sorted((r["id"], r["run"]) for r in df.collect())
    # Nothing changes until both are published; who began to read before goes on with the old rows.
    assert runs(tables.read("a")) == runs(tables.read("b")) == [(i, 1) for i in range(4)]
    tables.publish(*changes)
    assert runs(tables.read("a")) == runs(tables.read("b")) == [(0, 1), (1, 2), (2, 1), (3, 2)]
    assert runs(reader) == [(i, 1) for i in range(4)]
    # A part left without rows goes; the table keeps its columns.
    tables.publish(tables.stage("a", second.limit(0), F.col("m")))
    assert tables.read("a").columns == ["id", "m", "run"] and tables.read("a").count() == 0


def test_partition_scoped_snapshot_equals_full_replay(spark):
    from emberline.plans.snapshots import daily_key, replay
    spark.sql("DROP TABLE IF EXISTS snapshot.test_history")
    store = TableStore(spark)
    run1 = source(spark, [("A", D(2024, 1, 1), 1.0), ("B", D(2024, 1, 1), 2.0),
                          ("C", D(2024, 1, 2), 3.0)])
    run2 = source(spark, [("A", D(2024, 1, 1), 9.0), ("D", D(2024, 1, 3), 4.0)])
    run3 = source(spark, [("D", D(2024, 1, 3), 4.0)])
    runs = [(run1, T(2024, 1, 2, 4, 20)), (run2, T(2024, 1, 3, 4, 20)), (run3, T(2024, 2, 1, 4, 20))]
    empty = empty_history(spark, run1.schema)
    for src, ts in runs:
        got = store.merge_snapshot("snapshot.test_history", src, daily_key(), ts, empty)
    # Replaying the last run changes nothing.
    got = store.merge_snapshot("snapshot.test_history", run3, daily_key(), runs[-1][1], empty)
    want = replay(runs, daily_key())
    rows = lambda df: sorted((tuple(r) for r in df.collect()), key=repr)
    assert rows(got) == rows(want)
    assert got.where(F.col("valid_to").isNotNull()).count() == 3


def test_snapshot_merge_leaves_other_months_and_closes_all_rows(spark):
    from emberline.plans.snapshots import daily_key
    spark.sql("DROP TABLE IF EXISTS snapshot.test_months")
    store, name = TableStore(spark), "snapshot.test_months"
    run1 = source(spark, [("A", D(2024, 1, 1), 1.0), ("B", D(2024, 1, 1), 2.0)])
    empty = empty_history(spark, run1.schema)
    store.merge_snapshot(name, run1, daily_key(), T(2024, 1, 2), empty)
    store.merge_snapshot(name, run1.where("city = 'A'"), daily_key(), T(2024, 1, 3), empty)
    folder = lambda: TableSet(store, name).folders(HISTORY)["2024-01"]
    january = folder()
    # A source without rows leaves only closed ones, and January's file as it is.
    last = store.merge_snapshot(name, run1.limit(0), daily_key(), T(2024, 2, 5), empty)
    assert {(r["city"], r["valid_to"]) for r in last.collect()} == {("A", T(2024, 2, 5)), ("B", T(2024, 1, 3))}
    assert last.count() == 2 and folder() == january


def test_site_register_history(spark, tmp_path):
    from emberline import schemas
    from emberline.plans import jobs

    # Made-up register: a changes, b stays with an ignored change, c leaves and returns, d is listed twice.
    day = lambda n: T(2024, 1, n, tzinfo=dt.timezone.utc)
    rows = [(1, day(10), "a", day(1)), (2, day(10), "b", day(1)), (3, day(10), "c", day(1)),
            (4, day(11), "a", day(5)), (5, day(11), "b", day(1)), (6, day(11), "d", day(2)), (7, day(11), "d", day(2)),
            (8, day(12), "a", day(4)), (9, day(12), "b", day(1)), (10, day(12), "c", day(1)), (11, day(12), "d", day(2))]
    frame = spark.createDataFrame([(i, run, site, f"name {i}", None, "on", at) for i, run, site, at in rows],
                                  schemas.SITE_REGISTER_RUNS)
    frame.write.parquet(str(tmp_path / "site_register_runs.parquet"))
    got = jobs.site_register_history(spark, str(tmp_path)).collect()
    assert {(r["row_id"], r["valid_from"].day, r["valid_to"]) for r in got} == {
        (1, 1, T(2024, 1, 5)), (4, 5, None), (2, 1, None), (3, 1, T(2024, 1, 11)), (10, 1, None), (7, 2, None)}
    ids = {r["row_id"]: r["scd_id"] for r in got}
    assert len(got) == 6 and ids[3] == ids[10] and len(set(ids.values())) == 5


def test_a_single_part_is_written_from_where_its_rows_lie(spark, tmp_path):
    tables = TableSet(TableStore(spark, str(tmp_path)), "snapshot.written_in_place")
    change = tables.stage("t", spark.range(30).repartition(3), F.lit("open"), gather=False)
    assert len(tables.staged(change).inputFiles()) == 3
    assert tables.staged(change).count() == 30
