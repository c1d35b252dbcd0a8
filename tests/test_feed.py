"""Streaming jobs against a plain-Python reading of the same feed.

Also runs the feed split into several files, one file per micro-batch,
and with a stop and restart over the same checkpoints: the stored results
must not change.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import shutil

import pyarrow.parquet as pq
import pytest

from farelane.plans import feed as jobs
from farelane.streaming import feed
from farelane.streaming.messages import MESSAGE_SCHEMA, PARSED_COLUMNS, PAYLOAD_FIELDS
from tests.compare import assert_same_rows


def _int(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v
    if isinstance(v, str):
        try:
            return int(v.strip())
        except ValueError:
            return None
    return None


def _float(v):
    if v is None or isinstance(v, bool):
        return None
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, str):
        try:
            return float(v.strip())
        except ValueError:
            return None
    return None


def _ts(v):
    if not isinstance(v, str):
        return None
    try:
        return dt.datetime.fromisoformat(v.strip())
    except ValueError:
        return None


def _reason(p):
    if p is None:
        return "null_payload"
    if p == "":
        return "empty_payload"
    try:
        obj = json.loads(p)
    except ValueError:
        return "invalid_json"
    return None if isinstance(obj, dict) else "invalid_json"


@pytest.fixture(scope="module")
def messages(sf_dir):
    table = pq.read_table(os.path.join(sf_dir, "trip_messages.parquet")).to_pylist()
    seen, out = set(), []
    for m in table:
        if m["message_id"] in seen:
            continue
        seen.add(m["message_id"])
        out.append(m)
    return out


def parsed_rows(messages):
    rows = []
    for m in messages:
        if _reason(m["payload"]) is not None:
            continue
        obj = json.loads(m["payload"])
        attrs = m["attributes"] or {}
        vals = []
        for name, kind in PAYLOAD_FIELDS:
            v = obj.get(name)
            vals.append(_int(v) if kind == "bigint" else _float(v) if kind == "double" else _ts(v))
        rows.append((m["message_id"], m["publish_time"], attrs.get("producer"), attrs.get("schema_version"),
                     *vals, m["payload"]))
    return rows


def first_send_rows(messages):
    rows = sorted(parsed_rows(messages), key=lambda r: (r[1], r[0]))
    last, kept = {}, []
    for r in rows:
        prev = last.get(r[-1])
        if prev is None or (r[1] - prev).total_seconds() > 600:
            kept.append(r)
        last[r[-1]] = r[1]
    return kept


def _ok(x):
    return x is not None and not math.isnan(x)


def _valid(r):
    names = [n for n, _ in PAYLOAD_FIELDS]
    f = dict(zip(names, r[4:-1]))
    return (f["pickup_at"] is not None and f["dropoff_at"] is not None and f["dropoff_at"] > f["pickup_at"]
            and _ok(f["trip_distance"]) and f["trip_distance"] > 0 and _ok(f["total_amount"])
            and f["total_amount"] > 0 and _ok(f["fare_amount"]) and f["fare_amount"] >= 0)


def test_ingest_matches_plain_parse(spark, sf_dir, messages):
    got = jobs.stream_ingest_trip_messages(spark, sf_dir)
    assert got.columns == PARSED_COLUMNS
    assert_same_rows(got.collect(), [r[:-1] for r in parsed_rows(messages)], "ingest")


def test_quarantine_partitions_the_distinct_ids(spark, sf_dir, messages):
    got = jobs.stream_quarantine_bad_messages(spark, sf_dir).collect()
    expected = [(m["message_id"], m["publish_time"], _reason(m["payload"]), m["payload"])
                for m in messages if _reason(m["payload"]) is not None]
    assert_same_rows(got, expected, "quarantine")


def test_dedupe_resent_matches_pairwise_rule(spark, sf_dir, messages):
    got = jobs.stream_dedupe_resent_trips(spark, sf_dir).collect()
    assert_same_rows(got, [r[:-1] for r in first_send_rows(messages)], "dedupe")


def test_daily_upsert_matches_batch_totals(spark, sf_dir, messages):
    got = jobs.stream_daily_revenue_upsert(spark, sf_dir).collect()
    names = [n for n, _ in PAYLOAD_FIELDS]
    per = {}
    for r in first_send_rows(messages):
        if not _valid(r):
            continue
        f = dict(zip(names, r[4:-1]))
        d = f["pickup_at"].date()
        n, rev, fare = per.get(d, (0, 0.0, 0.0))
        per[d] = (n + 1, rev + f["total_amount"], fare + f["fare_amount"])
    expected = [(d, n, rev, fare / n) for d, (n, rev, fare) in per.items()]
    assert_same_rows(got, expected, "daily upsert")


def test_zone_windows_drop_late_messages(spark, sf_dir, messages):
    got = jobs.stream_zone_window_counts(spark, sf_dir).collect()
    names = [n for n, _ in PAYLOAD_FIELDS]
    per = {}
    for r in first_send_rows(messages):
        f = dict(zip(names, r[4:-1]))
        if f["pickup_at"] is None or f["pu_location_id"] is None:
            continue
        p = f["pickup_at"]
        start = p.replace(minute=p.minute - p.minute % 15, second=0, microsecond=0)
        end = start + dt.timedelta(minutes=15)
        if r[1] > end + dt.timedelta(hours=1):
            continue
        key = (start, end, f["pu_location_id"])
        n, rev = per.get(key, (0, None))
        t = f["total_amount"]
        per[key] = (n + 1, rev if t is None else (t if rev is None else rev + t))
    expected = [(*k, n, rev) for k, (n, rev) in per.items()]
    assert_same_rows(got, expected, "zone windows")


def _split_feed(sf_dir, folder, parts):
    table = pq.read_table(os.path.join(sf_dir, "trip_messages.parquet"))
    size = math.ceil(table.num_rows / parts)
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _tables(spark, root):
    return {
        "messages": feed.read_log(spark, root, "messages").select(*PARSED_COLUMNS).collect(),
        "quarantine": feed.read_log(spark, root, "quarantine").select(
            "message_id", "publish_time", "reason", "payload").collect(),
        "first sends": feed.first_sends(spark, root).collect(),
        "fact": feed.streamed_fact_rows(spark, root).collect(),
        "daily": spark.read.parquet(f"{root}/daily_revenue").select(
            "pickup_date", "trips", "total_revenue", "avg_fare").collect(),
        "windows": spark.read.parquet(f"{root}/zone_windows").select(
            "window_start", "window_end", "pu_location_id", "trips", "revenue").collect(),
    }


@pytest.fixture(scope="module")
def whole_feed(spark, sf_dir, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("whole"))
    path = feed.stream_path_for_file(os.path.join(sf_dir, "trip_messages.parquet"))
    feed.run_feed(feed.feed_stream(spark, path), root)
    return _tables(spark, root)


@pytest.mark.parametrize("order", [[0, 1, 2, 3, 4], [4, 3, 2, 1, 0], [2, 0, 4, 1, 3]])
def test_batches_order_and_restart_do_not_change_results(spark, sf_dir, tmp_path, whole_feed, order):
    parts = _split_feed(sf_dir, str(tmp_path), 5)
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    root = str(tmp_path / "out")

    def run():
        feed.run_feed(feed.feed_stream(spark, str(inbox), max_files_per_trigger=1), root)

    for at, part in enumerate(order):
        # Files are read in the order of their times, a second apart.
        target = shutil.copy(parts[part], inbox)
        os.utime(target, (1_700_000_000 + at,) * 2)
        if at == 2:
            run()
    run()
    run()
    for name, rows in _tables(spark, root).items():
        assert_same_rows(rows, whole_feed[name], name)


def test_late_first_send_replaces_later_ones(spark, tmp_path):
    """Made-up messages, one a batch: sends of one trip, the first of them arriving last."""
    trip = json.dumps({"vendor_id": 1, "pickup_at": "2023-03-01T23:40:00", "dropoff_at": "2023-03-01T23:50:00",
                       "pu_location_id": 7, "do_location_id": 8, "trip_distance": 1.5, "fare_amount": 9.0,
                       "total_amount": 11.0})
    day = dt.datetime(2023, 3, 1)
    sent = [(3, day + dt.timedelta(hours=24, minutes=4)), (2, day + dt.timedelta(hours=23, minutes=56)),
            (4, day + dt.timedelta(hours=24, minutes=15)), (3, day + dt.timedelta(hours=24, minutes=4)),
            (1, day + dt.timedelta(hours=23, minutes=51)), (9, day + dt.timedelta(days=9))]
    inbox = tmp_path / "inbox"
    root = str(tmp_path / "out")
    kept = []
    for number, publish_time in sent:
        spark.createDataFrame([(number, publish_time, ("gateway", "1"), trip)], MESSAGE_SCHEMA).coalesce(1).write.mode(
            "append").parquet(str(inbox))
        feed.run_feed(feed.feed_stream(spark, str(inbox)), root)
        kept.append(sorted(r.message_id for r in feed.first_sends(spark, root).collect()))
    assert kept == [[3], [2], [2, 4], [2, 4], [1, 4], [1, 4, 9]]
    daily = spark.read.parquet(f"{root}/daily_revenue").collect()
    assert [(r.trips, r.total_revenue, r.avg_fare) for r in daily] == [(3, 33.0, 9.0)]
    assert feed.streamed_fact_rows(spark, root).count() == 3


def test_late_report_holds_what_windows_leave_out(spark, sf_dir, messages):
    late = jobs.stream_zone_window_late_report(spark, sf_dir).collect()
    counted = jobs.stream_zone_window_counts(spark, sf_dir).agg({"trips": "sum"}).first()[0]
    at = 4 + [n for n, _ in PAYLOAD_FIELDS].index("pickup_at")
    zone = 4 + [n for n, _ in PAYLOAD_FIELDS].index("pu_location_id")
    trips = [r for r in first_send_rows(messages) if r[at] is not None and r[zone] is not None]
    assert late and sum(r.late_trips for r in late) + counted == len(trips)
    assert all(r.max_delay_seconds > 3600 for r in late)


def test_continuous_ingest_picks_up_new_files(spark, sf_dir, tmp_path):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    parts = _split_feed(sf_dir, str(tmp_path), 2)
    shutil.copy(parts[0], inbox)
    root = str(tmp_path / "out")
    query = feed.run_feed(feed.feed_stream(spark, str(inbox)), root, tables=(), every="1 second")
    try:
        query.processAllAvailable()
        first = feed.read_log(spark, root, "messages").count()
        shutil.copy(parts[1], inbox)
        query.processAllAvailable()
        total = feed.read_log(spark, root, "messages").count()
    finally:
        query.stop()
    assert 0 < first < total
    assert total == feed.read_log(spark, root, "messages").select("message_id").distinct().count()
