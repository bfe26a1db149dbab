"""The nightly alert table: corrections by delayed readings, and repeated runs."""

import datetime as dt

from helpers import BASE, at, lines_df, reading_lines
from tachyard.operators.alert_table import load_all

DAY = dt.timedelta(days=1)


def test_delayed_readings_change_withdraw_and_add_alerts(spark, scratch):
    # Each window of car "a" is looked at by its last one, which starts at 4 s.
    sent = [("a", 120, 4000, 0), ("a", 110, 4000, 1), ("b", 120, 4000, 0), ("b", 20, 4000, 1),
            ("b", 400, 4000, 2), ("c", 50, 4000, 0), ("d", 130, 4000, 0), ("d", 10, 4000, 2)]
    sent.sort(key=lambda r: r[3])
    lines = lines_df(spark, reading_lines([r[:3] for r in sent]), broker=[BASE + r[3] * DAY for r in sent])
    table = load_all(lines, f"{scratch}/alerts")

    def rows():
        found = table.read().where(f"window_start = timestamp '{at(4000)}'")
        return sorted((r.car_id, r.avg_speed, r.added_on.day, r.changed_on.day) for r in found.collect())
    expected = [("a", 115.0, 1, 2), ("b", 180.0, 3, 3)]
    assert rows() == expected
    table.load(lines, (BASE + 2 * DAY).date())
    assert rows() == expected


def test_a_topic_without_records_gives_an_empty_table(spark, scratch):
    assert load_all(lines_df(spark, []), f"{scratch}/alerts").read().count() == 0
