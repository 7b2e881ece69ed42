"""Tables merged from batches, the item funnel with its change log, and clock times that survive a repeat."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import assert_same
from tidemark.plans import activity, funnel, profiles, streams
from tidemark.session import scratch_path
from tidemark.sinks.snapshots import SnapshotTable
from tidemark.sources.tables import read_table
from tidemark.streaming.runner import each_batch, replayed, run_available, with_clock


def test_snapshots_bound_what_a_reader_opens(spark):
    table = SnapshotTable(spark, scratch_path(spark, "totals"), "k string, n bigint", ["k"], every=3)
    assert table.read(spark).count() == 0
    for batch in (0, 1, 2, 2, 3, 1, 4, 5, 6):  # some are delivered twice
        rows = spark.createDataFrame([("all", 1), (f"k{batch}", 1)], "k string, more bigint")
        table.merge(spark, batch, lambda now: rows.join(now, "k", "left").select(
            "k", (F.coalesce("n", F.lit(0)) + F.col("more")).alias("n")))
    assert {r.k: r.n for r in table.read(spark).collect()} == {"all": 7} | {f"k{i}": 1 for i in range(7)}
    assert len(table.read(spark).inputFiles()) <= len(table.changes(spark, 6).inputFiles()) + 8
    assert table._latest(spark).asDict() == {"batch": 6, "snapshot": 5, "changes": [6]}


@pytest.mark.parametrize("tables,parts", [("smoke_dir", 4), ("odd_dir", 3)])
def test_funnel_equals_sql_and_its_changes_rebuild_it(spark, request, tables, parts):
    base = request.getfixturevalue(tables)
    found = funnel.run_funnel(spark, base, parts, every=2)
    assert_same(found.read(spark), base, funnel.ITEM_FUNNEL_SQL)
    rebuilt, log = {}, found.change_log(spark).orderBy("batch").collect()
    for row in log:
        assert rebuilt.get(row.item_id, (None,) * 3) == (row.old_viewed, row.old_carted, row.old_bought)
        rebuilt[row.item_id] = (row.viewed, row.carted, row.bought)
    assert rebuilt == {r.item_id: tuple(r[1:]) for r in found.read(spark).collect()}
    assert len({row.batch for row in log}) == parts


def test_clock_rises_with_the_log(spark, smoke_dir):
    found = streams.sensor_clock_stream(spark, smoke_dir)
    assert found.drop("proc_time").exceptAll(
        read_table(spark, smoke_dir, "sensor_readings").select("id", "ts", "vc", "seq")).count() == 0
    assert found.count() == read_table(spark, smoke_dir, "sensor_readings").count()
    spans = found.groupBy("proc_time").agg(F.min("seq"), F.max("seq")).orderBy("proc_time").collect()
    assert len(spans) == 2 and spans[0][0] is not None and spans[0][2] < spans[1][1]


def test_repeated_batch_keeps_its_clock(spark, smoke_dir):
    """The first attempt fails after its work is done, so the restarted stream runs the batch again."""
    seen, checkpoint = [], scratch_path(spark, "clock-checkpoint")

    def note(batch, batch_id):
        seen.append((batch_id, batch.select("clock").distinct().first()[0]))
        if len(seen) == 1:
            raise RuntimeError("lost after writing")

    def run():
        rows = with_clock(replayed(spark, smoke_dir, "sensor_readings", "seq", None), "clock")
        run_available(each_batch(rows, note, "append"), checkpoint)

    with pytest.raises(Exception, match="lost after writing"):
        run()
    run()
    assert len(seen) == 2 and seen[0] == seen[1]


@pytest.mark.parametrize("tables", ["smoke_dir", "odd_dir"])
@pytest.mark.parametrize("job,sql", [(profiles.user_profiles, profiles.USER_PROFILES_SQL),
                                     (activity.user_retention, activity.USER_RETENTION_SQL),
                                     (activity.ad_conversions, activity.AD_CONVERSIONS_SQL),
                                     (activity.app_installed_daily, activity.APP_INSTALLED_DAILY_SQL)])
def test_user_reports_equal_sql(spark, request, tables, job, sql):
    base = request.getfixturevalue(tables)
    assert_same(job(spark, base), base, sql)
