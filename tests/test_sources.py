"""Message decoding, bounded scans, catalog appends and small helpers."""

import datetime as dt


from rivulet.functions.scalar import json_int_field, wall_clock
from rivulet.sources import messages
from rivulet.sources.sinks import append

T = dt.datetime(2026, 3, 2, 12, 0, tzinfo=dt.timezone.utc)


def test_decode_json_binds_by_name_and_aliases(spark):
    # Made-up messages; one is truncated, one uses the producer's key name.
    raw = spark.createDataFrame([
        ('{"id": 1, "edit_timestamp": "2026-03-02T12:00:00Z", "extra": 5}', T),
        ('{"id": 2, "timestamp": "2026-03-02T12:00:01Z"}', T + dt.timedelta(seconds=1)),
        ('{"id": 3, "edit_ti', T + dt.timedelta(seconds=2)),
    ], "value string, timestamp timestamp")
    out = messages.decode_json(raw, "id int, edit_timestamp timestamp", aliases={"timestamp": "edit_timestamp"})
    got = sorted((r.id, r.edit_timestamp) for r in out.collect() if r.id is not None)
    assert [g[0] for g in got] == [1, 2] and all(g[1] is not None for g in got)
    assert messages.json_rejects(raw).count() == 1
    scanned = messages.scan_topic(raw, "id int", T, T + dt.timedelta(seconds=2))
    assert sorted(r.id for r in scanned.collect()) == [1, 2]


def test_read_messages_filters_topic_and_drops_repeats(spark):
    raw = spark.createDataFrame([("m/a", '{"k": 1}'), ("m/a", '{"k": 1}'), ("m/b", '{"k": 2}')],
                                "topic string, payload string")
    assert messages.read_messages(raw, "m/a", "k int").count() == 2
    assert messages.read_messages(raw, "m/a", "k int", dedup_on=["k"]).count() == 1


def test_normalize_quotes_takes_top_level(spark):
    snaps = spark.createDataFrame([(T, "X", "E", [(1.0, 2.0), (0.5, 2.5)]), (T, "Y", "E", [])],
                                  "ts_event timestamp, symbol string, exchange string, "
                                  "levels array<struct<bid_px: double, ask_px: double>>")
    got = {r.symbol: (r.bid_px_00, r.ask_px_00) for r in messages.normalize_quotes(snaps).collect()}
    assert got == {"X": (1.0, 2.0), "Y": (None, None)}


def test_json_int_field_and_wall_clock(spark):
    df = spark.createDataFrame([('{"k": 7}',), ('{"k": "7"}',), ('{"k": 7.5}',), ("[1]",), ("bad",), (None,)],
                               "props string")
    assert [r[0] for r in df.select(json_int_field("props", "k")).collect()] == [7, None, None, None, None, None]
    one = spark.createDataFrame([(T,)], "t timestamp")
    local = one.select(wall_clock("t", "America/Chicago")).collect()[0][0]
    assert local == dt.datetime(2026, 3, 2, 6, 0)


def test_append_creates_then_appends(spark):
    df = spark.createDataFrame([(1, "a")], "id int, v string")
    name = "append_probe_" + str(abs(hash(spark.sparkContext.applicationId)) % 10**8)
    append(df, name)
    append(df, name)
    assert spark.table(name).count() == 2


def test_infer_fields_reads_numbers_as_written(spark):
    from rivulet.sources.changefeed import infer_fields
    # Made-up payloads covering every kind and the widening rules.
    payloads = ['{"a": 123456789012345678901234, "b": 1.0, "c": 5, "d": 2e3, "e": "7", "f": [1], '
                '"g": null, "h": true, "i": 3000000000, "t": "2026-03-01T00:00:37.5Z", "w": 1}',
                '{"c": 6, "w": 2.5, "i": 1, "t": "2026-03-01"}', "not json", '{"c": 7']
    df = spark.createDataFrame([(n, "users", "insert", 1, None, p) for n, p in enumerate(payloads)],
                               "seq long, table_name string, op string, row_key long, commit_ts timestamp, "
                               "payload string")
    got = {r.field_name: (r.field_type, r.seen) for r in infer_fields(df).collect()}
    assert got == {"a": ("BIGINT", 1), "b": ("DECIMAL", 1), "c": ("INT", 2), "d": ("DECIMAL", 1),
                   "e": ("VARCHAR", 1), "f": ("VARCHAR", 1), "g": ("VARCHAR", 1), "h": ("BOOLEAN", 1),
                   "i": ("BIGINT", 2), "t": ("VARCHAR", 2), "w": ("DECIMAL", 2)}


def test_parse_times_iso_and_pattern(spark):
    df = spark.createDataFrame([("2026-03-02T12:00:00Z", "02/03/2026 12:00"), ("not a time", None)],
                               "iso string, local string")
    out = messages.parse_times(messages.parse_times(df, ["iso"]), ["local"], "dd/MM/yyyy HH:mm").collect()
    assert out[0].iso == dt.datetime(2026, 3, 2, 12, 0)  # sessions run in UTC
    assert out[0].local == dt.datetime(2026, 3, 2, 12, 0)
    assert out[1].iso is None and out[1].local is None
