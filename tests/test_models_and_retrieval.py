"""Forecasting, embedding and retrieval helpers on inputs built by the test."""

import datetime as dt
import gzip
import math

import numpy as np
from pyspark.sql import functions as F

from rivulet.plans import retrieval, traffic
from rivulet.functions.scalar import cosine_similarity


def _linear_features(spark, roads=3, minutes=80):
    # Made-up flows: each minute's count is 2 + 0.5 x the previous one plus a
    # road offset, and speeds follow the count, so a linear model is exact.
    rows = []
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    for r in range(roads):
        c = 10.0 + r
        for m in range(minutes):
            rows.append((f"road_{r}", t0 + dt.timedelta(minutes=m), int(round(c)), 50.0 + c))
            c = 2 + 0.5 * c + (m % 7)
    return spark.createDataFrame(rows, "road_id string, window_start timestamp_ntz, vehicle_count long, "
                                       "avg_speed_kph double")


def test_forecaster_fits_known_linear_series(spark):
    feats = _linear_features(spark)
    seqs = traffic.flow_sequences(feats)
    assert seqs.count() == 3 * (80 - 5)
    train, test = traffic.chronological_split(seqs, dt.datetime(2024, 1, 1, 1, 0))
    model = traffic.fit_forecaster(train)
    metrics = traffic.regression_metrics(traffic.predict(model, test)).collect()[0]
    assert metrics.rows == test.count() > 0
    assert math.isclose(metrics.rmse, math.sqrt(metrics.mse))
    baseline = test.agg(F.stddev_pop("label")).collect()[0][0]
    assert metrics.rmse < baseline


def test_scoring_publishes_one_row_per_road(spark):
    feats = _linear_features(spark)
    train, _ = traffic.chronological_split(traffic.flow_sequences(feats), dt.datetime(2024, 1, 1, 1, 0))
    model = traffic.fit_forecaster(train)
    scored = traffic.score_forecast(model, feats, dt.datetime(2024, 1, 1, 0, 3)).collect()
    assert len(scored) == 3 and all(r.predicted_flow is None for r in scored)  # under five minutes of history
    scored = traffic.score_forecast(model, feats, dt.datetime(2024, 1, 1, 1, 10)).collect()
    assert len(scored) == 3 and all(r.predicted_flow is not None for r in scored)
    assert len({r.id for r in scored}) == 3
    scored = traffic.score_forecast(model, feats, dt.datetime(2024, 1, 1, 1, 21)).collect()
    assert len(scored) == 3 and all(r.predicted_flow is None for r in scored)  # the last minute has no rows


def test_history_has_a_forecast_per_minute(spark):
    gap = dt.datetime(2024, 1, 1, 0, 30)
    feats = _linear_features(spark).where(F.col("window_start") != F.lit(gap).cast("timestamp_ntz"))
    model = traffic.fit_forecaster(traffic.flow_sequences(feats))
    history = traffic.history_flow(feats, traffic.past_forecasts(model, feats), dt.datetime(2024, 1, 1, 1, 20)).collect()
    found = {k: {r.minute.hour * 60 + r.minute.minute for r in history if r.kind == k} for k in ("actual", "predicted")}
    assert found["actual"] == set(range(80)) - {30}
    assert found["predicted"] == set(range(5, 80)) - set(range(30, 36))
    assert len(history) == 3 * (79 + 69)


def test_missing_speeds_are_not_read_as_standing_traffic(spark):
    steps = [[[1.0, 50.0], [2.0, None], [3.0, 70.0]], [[1.0, None], [2.0, None], [3.0, None]]]
    rows = traffic._lag_vector(spark.createDataFrame([(s,) for s in steps], "steps array<array<double>>")).collect()
    assert [list(r.features) for r in rows] == [[1.0, 50.0, 2.0, 60.0, 3.0, 70.0]]


def test_scaler_maps_training_range_to_unit_interval(spark):
    feats = _linear_features(spark)
    scaled = traffic.flow_scaler(feats, dt.datetime(2024, 1, 1, 1, 0))
    train = scaled.where(F.col("window_start") < F.lit(dt.datetime(2024, 1, 1, 1, 0)).cast("timestamp_ntz"))
    lo, hi = train.agg(F.min("scaled_count"), F.max("scaled_count")).collect()[0]
    assert lo == 0.0 and hi == 1.0


def test_cosine_similarity_edge_cases(spark):
    rows = [([1.0, 0.0], [1.0, 0.0]), ([1.0, 0.0], [0.0, 2.0]), ([0.0, 0.0], [1.0, 1.0]),
            ([], []), (None, [1.0]), ([1.0], [1.0, 2.0]), ([3.0, 4.0], [4.0, 3.0])]
    df = spark.createDataFrame(rows, "a array<float>, b array<float>")
    got = [r[0] for r in df.select(cosine_similarity("a", "b")).collect()]
    assert got[:6] == [1.0, 0.0, None, None, None, None]
    assert math.isclose(got[6], 24 / 25)


def test_embeddings_drop_failures_and_audit_lists_them(spark):
    # Made-up documents; the empty and NULL texts cannot be embedded.
    docs = spark.createDataFrame([(1, "the cat sat"), (2, ""), (3, None), (4, "Cat the SAT")],
                                 "doc_id long, text string")
    emb = retrieval.document_embeddings(docs)
    got = {r.doc_id: np.array(r.embedding) for r in emb.collect()}
    assert set(got) == {1, 4}
    assert np.allclose(got[1], got[4]) and math.isclose(float(np.linalg.norm(got[1])), 1.0, rel_tol=1e-6)
    assert sorted(r.doc_id for r in retrieval.failed_embeddings(docs, emb).collect()) == [2, 3]


def test_search_and_context(spark):
    vecs = spark.createDataFrame([(i, [float(i % 3), 1.0, float(i)]) for i in range(30)],
                                 "vec_id long, embedding array<float>")
    docs = spark.createDataFrame([(i, f"src{i}", f"text {i}") for i in range(30)],
                                 "doc_id long, source string, text string")
    q = retrieval.question_vectors(vecs, 2)
    hits = retrieval.vector_top_k(vecs, q, 5)
    rows = hits.collect()
    assert len(rows) == 10 and all(r.vec_id != r.question_id for r in rows)
    ctx = {r.question_id: r for r in retrieval.build_context(hits, docs).collect()}
    for qid in (0, 1):
        mine = sorted((r.rank, r.vec_id) for r in rows if r.question_id == qid)
        assert ctx[qid].doc_ids == [v for _, v in mine]
        assert ctx[qid].context.index(f"text {mine[0][1]}") < ctx[qid].context.index(f"text {mine[-1][1]}")


def test_one_failing_text_does_not_cost_its_batch(spark):
    def picky(texts):
        # A made-up model that fails on one text.
        if (texts == "bad").any():
            raise ValueError("bad text")
        return texts.map(lambda t: [float(len(t))])

    df = spark.range(1000).select("id", F.when(F.col("id") == 500, "bad").otherwise("good").alias("text")).coalesce(1)
    failed = retrieval.embed(df, "text", picky).where("embedding is null").collect()
    assert [r.id for r in failed] == [500]


def test_plain_files_are_loaded_as_bytes_and_compressed_ones_unpacked(spark, tmp_path):
    # Made up for this test, the invalid bytes too.
    texts = {"a/one.txt": "café\r\nsecond line\n\n".encode(), "a/b/two.txt": b"\xff not UTF-8 \xed\xa0\x80", "three.txt": b"\n"}
    for name, data in texts.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(data)
    (tmp_path / "four.txt.gz").write_bytes(gzip.compress(b"packed\n"))

    def found(loaded):
        return {r.file_name.removeprefix(f"file:{tmp_path}/"): bytes(r.data) for r in loaded.selectExpr(
            "file_name", "cast(content AS binary) AS data").collect()}

    loaded = retrieval.load_documents(spark, str(tmp_path))
    assert found(loaded) == texts
    assert "binaryFile" in loaded._jdf.queryExecution().toString()  # the faster reader for small files
    assert found(retrieval.load_documents(spark, str(tmp_path), "*.gz")) == {"four.txt.gz": b"packed\n"}


def test_small_files_share_tasks(spark, tmp_path):
    for i in range(1000):
        (tmp_path / f"{i}.txt").write_text(f"text {i}")
    loaded = retrieval.load_documents(spark, str(tmp_path))
    assert loaded.rdd.getNumPartitions() <= 12  # Spark alone plans 32
    assert {r.content for r in loaded.collect()} == {f"text {i}" for i in range(1000)}
