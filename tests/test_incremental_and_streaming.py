"""Incremental drop loading, single-drop upserts and streaming jobs against the batch results."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from daypanel.operators import cleaning, metrics, profile, quality
from daypanel.plans import incremental, vintage
from daypanel.plans.drop_folders import add_parts
from daypanel.streaming import panel as sp
from tests.helpers import raw_rows, series

AS_OF = dt.date(2021, 12, 31)
TS = "2021-04-{:02d} 10:00:00"


def _drops(spark):
    """Made-up drops (invented counts): revisions with higher and lower seq, late rows, copies and a failed drop."""
    rows = []
    for d in range(1, 16):
        rows.append(dict(seq=d, batch_id=1, country="Ecuador", date=f"2021-03-{d:02d}", new_cases=str(d),
                         people_vaccinated="1", population="100000"))
        rows.append(dict(seq=100 + d, batch_id=1, country="Peru", date=f"2021-03-{d:02d}", new_cases=str(2 * d),
                         people_vaccinated="1", population="200000"))
    # drop 2 revises Ecuador days 3-5 with higher seq, one of them incomplete
    rows += [dict(seq=300 + d, batch_id=2, country="Ecuador", date=f"2021-03-{d:02d}", new_cases=str(10 * d),
                  people_vaccinated="1" if d != 4 else None, population="100000") for d in (3, 4, 5)]
    # drop 3 lands late with an older seq for Ecuador day 3 (must lose) and a late Peru day
    rows += [dict(seq=50, batch_id=3, country="Ecuador", date="2021-03-03", new_cases="999",
                  people_vaccinated="1", population="100000"),
             dict(seq=400, batch_id=3, country="Peru", date="2021-02-20", new_cases="7",
                  people_vaccinated="1", population="200000")]
    # drop 4 landed twice: every row repeated exactly
    twice = [dict(seq=500 + d, batch_id=4, country="Chile", date=f"2021-03-{d:02d}", new_cases="3",
                  people_vaccinated="1", population="50000") for d in range(1, 9)]
    rows += twice + twice
    raw = raw_rows(spark, rows)
    batches = spark.createDataFrame(
        [
            (1, "f1", dt.date(2021, 4, 1), dt.datetime(2021, 4, 1, 10), 30, "complete", None, None),
            (2, "f2", dt.date(2021, 4, 2), dt.datetime(2021, 4, 3, 10), 3, "complete", None, None),
            (3, "f3", dt.date(2021, 4, 3), dt.datetime(2021, 4, 2, 10), 2, "complete", None, None),
            (4, "f4", dt.date(2021, 4, 4), dt.datetime(2021, 4, 4, 10), 8, "complete", dt.datetime(2021, 4, 4, 11), None),
            (5, "f5", dt.date(2021, 4, 5), dt.datetime(2021, 4, 5, 10), 9, "failed", None, None),
        ],
        "batch_id bigint, file_name string, published_on date, landed_at timestamp, declared_rows bigint, "
        "status string, relanded_at timestamp, publisher_note string",
    )
    return raw, batches


def _same(a, b):
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))


def test_incremental_load_survives_stops_and_reapplies(spark):
    raw, batches = _drops(spark)
    store = tempfile.mkdtemp(prefix="store-")
    expected = cleaning.clean_observations(raw, None, AS_OF)
    incremental.incremental_batch_load(raw, batches, store, None, AS_OF, max_drops=2)
    # a fresh run resumes after the last committed drop
    result = incremental.incremental_batch_load(raw, batches, store, None, AS_OF)
    _same(result, expected)
    # running again changes nothing
    again = incremental.incremental_batch_load(raw, batches, store, None, AS_OF)
    _same(again, expected)


def test_small_drops_are_stored_in_one_file_each(spark):
    store = tempfile.mkdtemp(prefix="files-")
    rows = spark.range(400, numPartitions=8).select((F.col("id") % 4).alias("part"), "id")
    add_parts(rows, store)
    for part in range(4):
        assert len([f for f in os.listdir(f"{store}/part={part}") if f.endswith(".parquet")]) == 1


def test_vintages_list_changes_only(spark):
    # Made-up drops: the second sends the same eight days again, the third corrects the last one and the
    # fourth takes its cases away, so that day has no incidence any more.
    history = series("A", [10] * 8, seq_from=1)
    again = [dict(r, seq=r["seq"] + 10) for r in history]
    drops = [history, again, [dict(history[-1], seq=30, new_cases="80")], [dict(history[-1], seq=40, new_cases=None)]]
    raw = raw_rows(spark, [dict(r, batch_id=i + 1) for i, rows in enumerate(drops) for r in rows])
    batches = spark.createDataFrame(
        [(i, dt.date(2021, 4, i), dt.datetime(2021, 4, i), "complete") for i in range(1, 5)],
        "batch_id long, published_on date, landed_at timestamp, status string",
    )
    got = vintage.vintage_incidence(raw, batches, AS_OF).orderBy("date", "batch_id").collect()
    last = dt.date(2021, 3, 8)
    assert [(r.batch_id, r.date, r.incidence_7d) for r in got] == [
        (1, dt.date(2021, 3, 7), 10.0), (1, last, 10.0), (3, last, 20.0), (4, last, None)
    ]


def test_vintages_equal_the_incidence_of_the_rows_landed_so_far(spark):
    # Made-up drops that bring days late, correct them and take their figures away.
    rng = random.Random(3)
    rows = [
        dict(r, seq=k * 100 + i, batch_id=k, new_cases=rng.choice(["7", "14", "21", None]))
        for k in range(1, 13)
        for i, r in enumerate(rng.sample(series("A", [1] * 25, seq_from=1), 12))
    ]
    raw = raw_rows(spark, rows)
    batches = spark.createDataFrame(
        [(i, dt.date(2021, 4, i), dt.datetime(2021, 4, i), "complete") for i in range(1, 13)],
        "batch_id long, published_on date, landed_at timestamp, status string",
    )
    changes = vintage.vintage_incidence(raw, batches, AS_OF)
    # Nothing multiplies the days by the drops.
    assert "Generate" not in changes._jdf.queryExecution().executedPlan().toString()
    changes, shown = changes.orderBy("batch_id").collect(), {}
    for k in range(1, 13):
        shown |= {r.date: r.incidence_7d for r in changes if r.batch_id == k}
        landed = metrics.incidence_7d(cleaning.clean_observations(raw.where(F.col("batch_id") <= k), None, AS_OF))
        assert {d: v for d, v in shown.items() if v is not None} == {r.date: r.incidence_7d for r in landed.collect()}


def test_landing_order_skips_failed_drops(spark):
    _, batches = _drops(spark)
    assert incremental.landing_order(batches) == [1, 3, 2, 4]


@pytest.mark.parametrize("drop", [2, 3, 4])
def test_upsert_equals_clean_up_to_the_drop(spark, drop):
    raw, _ = _drops(spark)
    store = tempfile.mkdtemp(prefix="upsert-")
    result = incremental.upsert_clean_panel(raw, drop, store, None, AS_OF)
    expected = cleaning.clean_observations(raw.where(F.col("batch_id") <= drop), None, AS_OF)
    _same(result, expected)
    _same(incremental.upsert_clean_panel(raw, drop, store, None, AS_OF), expected)


def test_upsert_merges_drops_that_land_late(spark):
    raw, _ = _drops(spark)
    store = tempfile.mkdtemp(prefix="late-")
    on_time = raw.where("batch_id IN (1, 2, 4)")
    _same(incremental.upsert_clean_panel(on_time, 4, store, None, AS_OF), cleaning.clean_observations(on_time, None, AS_OF))
    _same(incremental.upsert_clean_panel(raw, 4, store, None, AS_OF), cleaning.clean_observations(raw, None, AS_OF))
    # An earlier drop's panel doesn't show what came with later ones.
    _same(incremental.upsert_clean_panel(raw, 2, store, None, AS_OF), cleaning.clean_observations(raw.where("batch_id <= 2"), None, AS_OF))


def _land(raw, landing, batch_ids):
    for b in batch_ids:
        raw.where(F.col("batch_id") == b).coalesce(1).write.mode("overwrite").parquet(os.path.join(landing, f"drop={b}"))


def _stream(spark, landing):
    return sp.observation_stream(spark, os.path.join(landing, "*"), max_files_per_trigger=1)


def _stream_days(spark, landing, root, *metric_names):
    """Run the streaming job over what has landed, with metrics kept current beside it."""
    store, checkpoint = sp.paths(root)
    refresh = [sp.metric_refresher(spark, m, store, os.path.join(root, m)) for m in metric_names]
    sp.start_day_summaries(_stream(spark, landing), store, checkpoint, after=lambda batch_id: [r(batch_id) for r in refresh]).awaitTermination()
    return store


def test_streaming_panel_and_metrics_through_a_restart(spark):
    raw, _ = _drops(spark)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    names = ("incidence_7d", "growth_factor_7d")
    # More drops land after a stop, including late rows, older versions and a day that loses its figures.
    for drops in ([1], [3, 2], [4]):
        _land(raw, landing, drops)
        store = _stream_days(spark, landing, root, *names)
        landed = spark.read.parquet(os.path.join(landing, "*"))
        expected = cleaning.clean_observations(landed, None, AS_OF)
        _same(sp.stored_clean_panel(spark, store, AS_OF), expected)
        for name in names:
            _same(sp.stored_metric(spark, name, os.path.join(root, name), AS_OF), getattr(metrics, name)(expected))


def test_streaming_counters_and_profile(spark):
    raw, _ = _drops(spark)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-")
    _land(raw, landing, [1, 3, 2, 4])
    days = incremental.stored_days(spark, _stream_days(spark, landing, root))
    _same(cleaning.audit_days(days, None, AS_OF), cleaning.cleaning_audit(raw, None, AS_OF))
    _same(quality.raw_verdicts(days, None, AS_OF, 0)[1], quality.check_keys(raw, None))

    store, checkpoint = sp.paths(os.path.join(root, "profile"))
    sp.start_profile(_stream(spark, landing), store, checkpoint).awaitTermination()
    _same(sp.stored_profile(spark, store), profile.profile_table(raw))


def test_replayed_micro_batch_catches_up_the_metrics(spark):
    raw, _ = _drops(spark)
    root = tempfile.mkdtemp(prefix="replay-")
    store, metric_root = os.path.join(root, "store"), os.path.join(root, "incidence")
    # Micro-batch 0 was stored, but the job stopped before it refreshed the metric.
    part = cleaning.summarise_days(raw).withColumn("part", F.lit(0).cast("bigint"))
    add_parts(part, store)
    assert sp.stored_metric(spark, "incidence_7d", metric_root, AS_OF).count() == 0
    add_parts(part, store)
    sp.metric_refresher(spark, "incidence_7d", store, metric_root)(0)
    clean = cleaning.clean_observations(raw, None, AS_OF)
    _same(sp.stored_clean_panel(spark, store, AS_OF), clean)
    _same(sp.stored_metric(spark, "incidence_7d", metric_root, AS_OF), metrics.incidence_7d(clean))


@pytest.mark.parametrize("order", [[4, 3, 2, 1], [2, 4, 1, 3]])
def test_streaming_panel_ignores_arrival_order(spark, order):
    raw, _ = _drops(spark)
    landing = tempfile.mkdtemp(prefix="landing-")
    root = tempfile.mkdtemp(prefix="order-")
    for b in order:
        _land(raw, landing, [b])
        store = _stream_days(spark, landing, root)
    _same(sp.stored_clean_panel(spark, store, AS_OF), cleaning.clean_observations(raw, None, AS_OF))


def test_scale_settings_size_partitions():
    from daypanel.session import scale_settings

    small = scale_settings(10 * 1024**2, cores=8)
    assert small["spark.sql.shuffle.partitions"] == "16"
    huge = scale_settings(100 * 1024**4, cores=8000)
    assert int(huge["spark.sql.shuffle.partitions"]) == 32000
    assert huge["spark.sql.adaptive.skewJoin.enabled"] == "true"
