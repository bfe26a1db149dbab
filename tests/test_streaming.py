"""Streaming jobs driven one staged file at a time."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import BASE, BASE_MS, at, lines_df, reading_lines
from tachyard import schemas
from tachyard.operators import alerts as A
from tachyard.operators import fleet as FL
from tachyard.operators import recency as RC
from tachyard.operators import windows as W
from tachyard.operators import readings as R
from tachyard.sources import topics
from tachyard.streaming import consumers, detection
from tachyard.streaming.views import live_views_job


class Topic:
    """A folder topic that receives one file per step."""

    def __init__(self, spark, path, schema=schemas.READING_LINES):
        self.spark, self.path, self.schema, self.offset = spark, path, schema, 0

    def add_lines(self, triples):
        df = lines_df(self.spark, reading_lines(triples), start_offset=self.offset)
        self.offset += len(triples)
        df.coalesce(1).write.mode("append").parquet(self.path)

    def add_rows(self, df):
        df.coalesce(1).write.mode("append").parquet(self.path)

    def stream(self):
        return topics.folder_stream(self.spark, self.path, self.schema)


def _keys(rows):
    return {(r.car_id, int((r.window_start - at(0)).total_seconds() * 1000), r.avg_speed)
            for r in rows}


def test_closing_and_lateness_step_by_step(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    steps = [
        ([("car1", 120, 0), ("car1", 110, 1000)], set()),
        ([("car2", 50, 2999)], set()),
        ([("car2", 50, 3000)], {("car1", -4000, 120.0)}),
        ([("car1", 130, 500)], set()),
        ([("car2", 50, 7000)], {("car1", -2000, 120.0), ("car1", 0, 120.0)}),
        ([("car1", 149, 600)], set()),
    ]
    seen = set()
    emitted = None
    for triples, expected_alerts in steps:
        topic.add_lines(triples)
        emitted = detection.closed_windows_job(spark, topic.stream(), f"{scratch}/job")
        alerts = _keys(emitted.where(F.col("avg_speed") > 100).collect())
        assert alerts - seen == expected_alerts
        seen |= alerts
    # each window is emitted exactly once
    assert emitted.groupBy("car_id", "window_start").count().where("count > 1").count() == 0
    all_lines = spark.read.parquet(topic.path)
    report = {(r.car_id, int((r.window_start - at(0)).total_seconds() * 1000)): r
              for r in detection.late_data_report(emitted, all_lines).collect()}
    first = report[("car1", -4000)]
    assert (first.readings_counted, first.readings_total, first.readings_left_out) == (1, 3, 2)
    assert report[("car1", 0)].readings_counted == 3 and report[("car1", 0)].readings_left_out == 1


def test_in_order_stream_equals_batch_on_closed_windows(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    triples = [(f"car{i % 3}", 60 + (i * 37) % 90, i * 400) for i in range(300)]
    for k in range(0, 300, 60):
        topic.add_lines(triples[k:k + 60])
    streamed = detection.report_stream_job(spark, topic.path, f"{scratch}/job",
                                           max_files_per_trigger=1)
    batch = W.reports(R.valid_readings(spark.read.parquet(topic.path)))
    max_ms = BASE_MS + max(t[2] for t in triples)
    closed = batch.where(F.unix_millis("window_end") <= F.lit(max_ms - 2000))
    assert sorted(streamed.collect()) == sorted(closed.collect())


def test_restart_neither_loses_nor_repeats(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    triples = [("car7", 95 + (i % 20), i * 500) for i in range(200)]
    topic.add_lines(triples[:100])
    detection.alert_stream_job(spark, topic.path, f"{scratch}/job")
    topic.add_lines(triples[100:])
    resumed = detection.alert_stream_job(spark, topic.path, f"{scratch}/job").collect()
    once = Topic(spark, f"{scratch}/topic2")
    once.add_lines(triples)
    straight = detection.alert_stream_job(spark, once.path, f"{scratch}/job2").collect()
    assert len(resumed) == len({r.payload for r in resumed})
    assert sorted(r.payload for r in resumed) == sorted(r.payload for r in straight)


def _alert_rows(spark, triples, start_offset):
    """Alert messages for (vehicle, speed, second) triples, one second apart."""
    rows = []
    for i, (car, speed, sec) in enumerate(triples):
        start = BASE + dt.timedelta(seconds=sec)
        payload = ('{"carId":"%s","avgSpeed":%s,"start":"%s.0","end":"%s.0"}' % (
            car, speed, start.strftime("%Y-%m-%d %H:%M:%S"),
            (start + dt.timedelta(seconds=5)).strftime("%Y-%m-%d %H:%M:%S")))
        rows.append((0, start_offset + i, BASE + dt.timedelta(seconds=start_offset + i), payload))
    return spark.createDataFrame(rows, schemas.ALERT_MESSAGES)


def test_live_views_equal_batch_views_across_batches_and_restart(spark, scratch):
    roster = spark.createDataFrame([(f"car{i}", None, None) for i in range(6)],
                                   schemas.FLEET_ROSTER)
    topic = Topic(spark, f"{scratch}/alerts", schemas.ALERT_MESSAGES)
    triples = [(f"car{i % 8}", 90 + (i * 7) % 30, i * 2) for i in range(150)]
    chunks = [triples[:40], triples[40:90], triples[90:]]
    offset = 0
    for n, chunk in enumerate(chunks):
        topic.add_rows(_alert_rows(spark, chunk, offset))
        offset += len(chunk)
        live = live_views_job(spark, topic.stream(), roster, f"{scratch}/job")
    alerts = A.ingest_alerts(spark.read.parquet(topic.path))
    gated = FL.fleet_members(alerts, roster)
    snap = FL.fleet_snapshot(roster, alerts)
    assert sorted(live.current("snapshot").collect()) == sorted(snap.collect())
    assert live.current("stats").collect() == FL.fleet_stats(snap).collect()
    assert sorted(live.current("series").collect()) == sorted(
        RC.speed_series(RC.recent_per_vehicle(gated)).collect())
    assert (live.current("history").orderBy("recency_rank").collect()
            == RC.recent_history(gated).orderBy("recency_rank").collect())


def test_dedup_stream_keeps_first_in_feed_order_across_batches(spark, scratch):
    topic = Topic(spark, f"{scratch}/alerts", schemas.ALERT_MESSAGES)
    first = _alert_rows(spark, [("car1", 101.0, 0), ("car2", 102.0, 0)], 10)
    topic.add_rows(first)
    consumers.dedup_job(spark, topic.stream(), f"{scratch}/job")
    # a later file carries an earlier copy in feed order and a plain repeat
    later = _alert_rows(spark, [("car1", 150.0, 0), ("car2", 103.0, 0)], 0).withColumn(
        "msg_offset", F.col("msg_offset") + 100)
    earlier = later.where(F.col("payload").contains("car1"))
    earlier = earlier.withColumn("broker_time", F.lit(BASE - dt.timedelta(hours=1)))
    repeat = first.where(F.col("payload").contains("car2")).withColumn(
        "msg_offset", F.lit(500).cast("bigint")).withColumn(
        "broker_time", F.lit(BASE + dt.timedelta(hours=1)))
    topic.add_rows(earlier.unionByName(repeat))
    out = {r.car_id: r.avg_speed
           for r in consumers.dedup_job(spark, topic.stream(), f"{scratch}/job").collect()}
    assert out == {"car1": 150.0, "car2": 102.0}


def test_fanout_and_sink_deliver_every_record_once(spark, scratch):
    topic = Topic(spark, f"{scratch}/alerts", schemas.ALERT_MESSAGES)
    rows = _alert_rows(spark, [("car1", 101.0, 0)], 0).unionByName(
        spark.createDataFrame([(0, 1, BASE, "not json"), (0, 2, BASE, None)],
                              schemas.ALERT_MESSAGES))
    topic.add_rows(rows)
    topic.add_rows(rows)
    out = consumers.fanout_job(spark, topic.stream(), ["a", "b"], f"{scratch}/fan")
    counts = {r.sink: r["count"] for r in out.groupBy("sink").count().collect()}
    assert counts == {"a": 4, "b": 4}
    assert out.where(F.col("payload") == "not json").count() == 4
    sink = consumers.alert_sink_job(spark, topic.stream().select("payload"), f"{scratch}/sink")
    assert sink.count() == 4 and sink.where("record_key IS NOT NULL").count() == 0


def test_long_running_detection_resumes(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    triples = [("car1", 130, i * 1000) for i in range(20)]
    topic.add_lines(triples[:10])
    query = detection.start_detection(topic.stream(), f"{scratch}/out", f"{scratch}/ck",
                                      trigger_interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    topic.add_lines(triples[10:])
    query = detection.start_detection(topic.stream(), f"{scratch}/out", f"{scratch}/ck",
                                      trigger_interval="0 seconds")
    query.processAllAvailable()
    query.stop()
    out = [r.payload for r in spark.read.parquet(f"{scratch}/out").collect()]
    assert len(out) == len(set(out)) and len(out) > 0


def test_live_views_over_reports_equal_batch_current_status(spark, scratch):
    from tachyard.streaming.views import live_status_job

    roster = spark.createDataFrame([(f"car{i}", None, None) for i in range(4)],
                                   schemas.FLEET_ROSTER)
    topic = Topic(spark, f"{scratch}/reports", schemas.REPORT)
    rows = [(f"car{i % 5}", 80.0 + (i * 13) % 50, at(i * 2000), at(i * 2000 + 5000))
            for i in range(90)]
    for part in (rows[:30], rows[30:60], rows[60:]):
        topic.add_rows(spark.createDataFrame(part, schemas.REPORT))
        live = live_status_job(spark, topic.stream(), roster, f"{scratch}/job")
    reports = spark.createDataFrame(rows, schemas.REPORT)
    snap = FL.fleet_snapshot(roster, reports, order=FL.REPORT_FEED_ORDER)
    assert sorted(live.current("snapshot").collect()) == sorted(snap.collect())
    assert live.current("stats").collect() == FL.fleet_stats(snap).collect()
    gated = FL.fleet_members(reports, roster)
    assert (live.current("history").orderBy("recency_rank").collect()
            == RC.recent_history(gated, order=FL.REPORT_FEED_ORDER, time_col="window_end")
            .orderBy("recency_rank").collect())


def test_failed_sink_fails_the_batch_and_replay_delivers_once(spark, scratch):
    import os

    import pytest

    topic = Topic(spark, f"{scratch}/alerts", schemas.ALERT_MESSAGES)
    topic.add_rows(_alert_rows(spark, [("car1", 101.0, 0), ("car2", 150.0, 0)], 0))
    work = f"{scratch}/fan"
    # a plain file where the second sink's folder belongs makes its write fail
    os.makedirs(f"{work}/sinks", exist_ok=True)
    blocker = f"{work}/sinks/archive"
    with open(blocker, "w") as fh:
        fh.write("not a folder")
    with pytest.raises(Exception):
        consumers.fanout_job(spark, topic.stream(), ["dashboard", "archive"], work)
    os.remove(blocker)
    out = consumers.fanout_job(spark, topic.stream(), ["dashboard", "archive"], work)
    counts = {r.sink: r["count"] for r in out.groupBy("sink").count().collect()}
    assert counts == {"dashboard": 2, "archive": 2}



def test_live_views_replay_a_batch_that_failed_halfway(spark, scratch):
    import pytest

    from tachyard.streaming.runner import run_available
    from tachyard.streaming.views import LiveViews

    class BreaksOnce(LiveViews):
        """Fails in batch 1 after the snapshot, statistics and series of that
        version were written, as a lost executor or driver would."""

        broken = False

        def _fold_history(self, batch, batch_id):
            if batch_id == 1 and not BreaksOnce.broken:
                BreaksOnce.broken = True
                raise RuntimeError("made-up failure for the test")
            return super()._fold_history(batch, batch_id)

    roster = spark.createDataFrame([(f"car{i}", None, None) for i in range(5)],
                                   schemas.FLEET_ROSTER)
    topic = Topic(spark, f"{scratch}/alerts", schemas.ALERT_MESSAGES)
    triples = [(f"car{i % 6}", 95 + (i * 11) % 40, i * 2) for i in range(90)]

    def run(views_class):
        gated = FL.fleet_members(A.ingest_alerts(topic.stream()), roster)
        live = views_class(spark, roster, f"{scratch}/job/views")
        run_available(gated.writeStream.foreachBatch(live.update), f"{scratch}/job/checkpoint")
        return live

    topic.add_rows(_alert_rows(spark, triples[:40], 0))
    run(BreaksOnce)
    topic.add_rows(_alert_rows(spark, triples[40:], 40))
    with pytest.raises(Exception):
        run(BreaksOnce)
    live = run(LiveViews)
    alerts = A.ingest_alerts(spark.read.parquet(topic.path))
    gated = FL.fleet_members(alerts, roster)
    snap = FL.fleet_snapshot(roster, alerts)
    assert sorted(live.current("snapshot").collect()) == sorted(snap.collect())
    assert (live.current("history").orderBy("recency_rank").collect()
            == RC.recent_history(gated).orderBy("recency_rank").collect())
    assert sorted(live.current("series").collect()) == sorted(
        RC.speed_series(RC.recent_per_vehicle(gated)).collect())


def test_live_views_keep_a_fixed_number_of_folders(spark, scratch):
    import os

    from tachyard.streaming.views import LiveViews

    roster = spark.createDataFrame([(f"car{i}", None, None) for i in range(3)], schemas.FLEET_ROSTER)
    live = LiveViews(spark, roster, f"{scratch}/views")
    rows = A.ingest_alerts(_alert_rows(spark, [(f"car{i % 3}", 101.0 + i, i * 2) for i in range(45)], 0))
    batches = rows.collect()
    for batch_id in range(45):  # one alert a batch; every vehicle rests for two batches
        live.update(spark.createDataFrame([batches[batch_id]], rows.schema), batch_id)
        if batch_id == 20:
            folders = {name: len(os.listdir(f"{scratch}/views/{name}")) for name in ("points", "history")}
    assert folders == {name: len(os.listdir(f"{scratch}/views/{name}")) for name in folders}
    later = LiveViews(spark, roster, f"{scratch}/views")  # views asked for only now
    assert sorted(later.current("series").collect()) == sorted(
        RC.speed_series(RC.recent_per_vehicle(rows)).collect())
    assert later.current("history").count() == 45
    assert {r.car_id: r.avg_speed for r in later.current("snapshot").collect()} == {
        "car0": 143.0, "car1": 144.0, "car2": 145.0}


def test_emitted_windows_have_left_the_state(spark, scratch):
    topic = Topic(spark, f"{scratch}/topic")
    topic.add_lines([("car1", 130, i * 1000) for i in range(20)] + [("car2", 90, 3000)])
    emitted = detection.closed_windows_job(spark, topic.stream(), f"{scratch}/job")
    closed = {(r.car_id, r.window_end) for r in emitted.collect()}
    still_open = {(r.car_id, r.window_end) for r in detection.open_windows(spark, f"{scratch}/job").collect()}
    assert ("car2", at(7000)) in closed and not closed & still_open
    # the largest event time is 19 s, so windows that end after 17 s are open
    assert still_open == {("car1", at(end * 1000)) for end in (19, 21, 23)}


def test_dedup_of_an_empty_topic(spark, scratch):
    topic = Topic(spark, f"{scratch}/alerts", schemas.ALERT_MESSAGES)
    topic.add_rows(spark.createDataFrame([], schemas.ALERT_MESSAGES))
    assert consumers.dedup_job(spark, topic.stream(), f"{scratch}/job").count() == 0
