"""Streaming jobs: results after each micro-batch equal the batch query over
everything delivered so far, and a restart neither loses nor repeats rows."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from support import sf_dir


def _split_table(name, parts=2):
    """Copy a table into a fresh folder as ``parts`` files, returning (base, writer)."""
    table = pq.read_table(os.path.join(sf_dir("0.001"), f"{name}.parquet"))
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder = os.path.join(base, f"{name}.parquet")
    os.makedirs(folder)
    n = table.num_rows
    chunks = [table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts) for i in range(parts)]

    def deliver(i):
        pq.write_table(chunks[i], os.path.join(folder, f"part-{i:03d}.parquet"))

    return base, deliver


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=lambda r: tuple(repr(v) for v in r))


def test_keyed_table_keeps_every_key_through_stops_and_repeats(spark):
    import shutil
    from rivulet.session import work_path
    from rivulet.streaming.keyed import KeyedTable
    path = work_path(spark, "test_keyed", unique=True)
    table = KeyedTable(spark, path, ["k"], buckets=8, compact_every=3)
    expected, states = {}, []
    for n in range(8):
        rows = {n: "added", 3: f"v{n}", None: f"none{n}"} | ({i: "many" for i in range(100, 200)} if n == 0 else {})
        update = spark.createDataFrame(list(rows.items()), "k long, v string")
        touched = update.select("k").unionByName(spark.createDataFrame([(100 + n,)], "k long"))
        expected = {k: v for k, v in (expected | rows).items() if k != 100 + n or k in rows}
        states.append(expected)
        table.replace(update, touched, n)
        if n % 2:  # as after a stop in the middle of the batch: its folder is missing, and the batch comes again
            folder = next(f"{path}/{f}/batch_id={n}" for f in sorted(os.listdir(path), key=lambda f: int(f[5:]), reverse=True)
                          if os.path.exists(f"{path}/{f}/batch_id={n}"))
            shutil.move(folder, f"{path}_lost{n}")
            assert dict(map(tuple, table.read(upto=n - 1).collect())) == states[n - 1]
            table.replace(update, touched, n)
        found = [tuple(r) for r in table.read().collect()]
        assert dict(found) == expected and len(found) == len(expected)
    assert any(f"from={n}" in os.listdir(path) for n in (3, 6))
    assert dict(map(tuple, table.read(upto=1).collect())) == states[1]
    some = spark.createDataFrame([(3,), (150,), (100,), (None,)], "k long")
    assert dict(map(tuple, table.rows_of(some, update.schema).collect())) == {3: "v7", 150: "many", None: "none7"} | (
        {100: "many"} if 100 in expected else {})
