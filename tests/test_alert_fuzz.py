"""Alert loading on generated payloads agrees with the reference SQL."""

import datetime as dt
import json
import random

from compare import diff, duck_rows
from helpers import BASE
from tachyard import schemas
from tachyard.operators import alerts as A
from tachyard.plans import reference_sql as sql

# Field values around the loading rules (made up for the test).
CAR_IDS = ['"car1"', '"CAR12"', '" car1"', '"车辆-7"', '"c\\u00e9"', '""', "12", "null",
           "true", '["car1"]', '{"id":"car1"}']
SPEEDS = ["101.5", "100", "-0.5", "1e2", "1E+2", "149.99", '"101.5"', "null", "true",
          "[101]", "0", "12345678901234567890"]
TIMES = ['"2024-03-04 00:05:48.0"', '"2024-03-04 00:05:48"', '"2024-03-04 00:05:48.123456789"',
         '"2024-03-04T00:05:48Z"', '"2024-02-30 00:00:00.0"', '"2024-03-04 24:00:00.0"',
         '"24-03-04 00:05:48.0"', "1709510748000", "null", '""', '"2024-03-04 00:05:48.0 "']


def _payloads(seed: int, n: int):
    rnd = random.Random(seed)
    out = []
    for _ in range(n):
        def pick(values):
            # half the time a value that loads, so that many records are kept
            return values[0] if rnd.random() < 0.5 else rnd.choice(values)

        fields = {"carId": pick(CAR_IDS), "avgSpeed": pick(SPEEDS),
                  "start": pick(TIMES), "end": pick(TIMES)}
        for key in list(fields):
            if rnd.random() < 0.1:
                del fields[key]
        if rnd.random() < 0.2:
            fields["source"] = json.dumps("replay")
        keys = list(fields)
        rnd.shuffle(keys)
        sep = rnd.choice([",", ", ", ",\n  "])
        text = "{" + sep.join(f'"{k}":{fields[k]}' for k in keys) + "}"
        kind = rnd.random()
        if kind < 0.05:
            text = text[: rnd.randint(0, len(text) - 1)]
        elif kind < 0.08:
            text = rnd.choice(["heartbeat", "null", "[]", "{}", "", " ", "42", '"x"'])
        elif kind < 0.1:
            text = None
        out.append(text)
    return out


def test_generated_payloads_match_reference_sql(spark, scratch):
    payloads = _payloads(31, 6000)
    rows = [(i % 3, i, BASE + dt.timedelta(seconds=i), p) for i, p in enumerate(payloads)]
    messages = spark.createDataFrame(rows, schemas.ALERT_MESSAGES)
    messages.coalesce(1).write.parquet(f"{scratch}/alert_messages.parquet")
    spark.createDataFrame([], schemas.READING_LINES).write.parquet(
        f"{scratch}/reading_lines.parquet")
    spark.createDataFrame([], schemas.FLEET_ROSTER).write.parquet(
        f"{scratch}/fleet_roster.parquet")
    kept = A.ingest_alerts(messages)
    assert kept.count() > 200
    for frame, query in ((kept, sql.INGEST_ALERTS_SQL),
                         (A.alert_rejects(messages), sql.ALERT_REJECTS_SQL)):
        _, expected = duck_rows(scratch, query)
        extra, missing = diff(frame.collect(), expected)
        assert not extra and not missing, (list(extra)[:3], list(missing)[:3])
