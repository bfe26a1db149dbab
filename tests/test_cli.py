"""The command-line runner."""

import json
import os

from tachyard.__main__ import jobs, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out
    for name in ("overspeed_alerts", "fleet_stats", "late_data", "live_views"):
        assert name in listed
    assert set(jobs()) >= {"overspeed_alerts", "alert_dedup_stream", "arrival_order_alerts"}


def test_run_writes_the_result(spark, data_root, scratch):
    out = os.path.join(scratch, "stats")
    assert main(["run", "fleet_stats", os.path.join(data_root, "sf0.001"), out,
                 "--format", "json"]) == 0
    rows = [json.loads(line) for name in os.listdir(out) if name.endswith(".json")
            for line in open(os.path.join(out, name))]
    assert len(rows) == 1 and set(rows[0]) == {"total_cars", "overspeed_cars", "overspeed_pct"}


def test_unknown_job(capsys):
    assert main(["run", "no_such_job", "/nowhere", "/nowhere"]) == 2
