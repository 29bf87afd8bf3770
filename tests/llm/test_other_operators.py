"""Pages, URLs, shards, vectors and the pipeline on small made-up rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from marketlens.llm import hilbert_shards, neighbour_graph, url_filter


def test_hilbert_curve_visits_neighbouring_cells():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    index = hilbert_shards.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(1) == 1).all()


def test_shards_hold_equal_runs(spark):
    rows = [(i if i % 9 else None, "hot" if i % 3 else None, i % 7) for i in range(101)]
    out = hilbert_shards.hilbert_shards(spark.createDataFrame(rows, "id long, source string, size int"), ["source", "size"], 8, "id").toPandas()
    counts = out.groupby("shard")["slot"].agg(["count", "max", "nunique"])
    assert len(out) == 101 and set(counts["count"]) == {12, 13} and (counts["max"] + 1 == counts["nunique"]).all()
    assert hilbert_shards.hilbert_shards(spark.createDataFrame([], "id long, size int"), ["size"], 8, "id").count() == 0


def test_longest_rule_decides(spark):
    rules = spark.createDataFrame([("com", "/", "allow"), ("a.com", "/x/", "block"), ("www.a.com", "/x/", "allow")], "host string, path string, verdict string")
    urls = ["http://A.com/x/1?q", "http://www.a.com/x/", "http://b.a.com/y", "http://ba.com/x/", "http://a.com", "a.com/x/", None, "ftp://a.org/x/#f", "http://A.com/x/1?q"]
    rows = url_filter.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).orderBy("page_id").collect()
    assert [r.rule for r in rows] == ["a.com/x/", "www.a.com/x/", "com/", "com/", None, None, None, None, "a.com/x/"]
    assert [r.verdict for r in rows] == ["block", "allow", "allow", "allow", "allow", "allow", "allow", "allow", "block"]
    assert (rows[0].host, rows[0].path, rows[5].host, rows[6].path) == ("a.com", "/x/1", "", "")


def test_neighbours_are_found_with_exact_distances(spark):
    draw = np.random.default_rng(3)
    points = draw.normal(size=(600, 8)).astype(np.float32)
    points[100:140] = points[0]  # a hot vector
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(600, None), (601, [0.0] * 8), (602, [float("nan")] * 8), (603, [None] * 8)]
    out = neighbour_graph.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), neighbour_graph.F.col("vec_id") % 100 == 0).toPandas()
    exact = points.astype(float)
    hits = 0
    for query, found in out.groupby("query_id"):
        gaps = np.sqrt(((exact - exact[query]) ** 2).sum(1))
        assert np.allclose(gaps[found["vec_id"]], found["score"]) and query not in set(found["vec_id"])
        gaps[query] = np.inf
        hits += len(set(np.lexsort((np.arange(600), gaps))[:10]) & set(found["vec_id"]))
    assert hits >= 0.9 * 60
    assert out[out["query_id"] == 0].sort_values("rank")["vec_id"].tolist() == list(range(100, 110))


def test_walk_goes_on_until_nothing_nearer_is_left(spark):
    # node 0 knows only the far end of a chain whose nodes know the next ones
    known = [(0, [14], [196.0])] + [(i, [max(i - 1, 1), min(i + 1, 14)], [1.0, 1.0]) for i in range(1, 15)]
    graph = spark.createDataFrame(known, neighbour_graph.FOUND_SCHEMA)
    nodes = spark.createDataFrame([(i, [float(i)]) for i in range(15)], "node long, v array<double>").select("node", neighbour_graph.packed("v").alias("code"))
    assert neighbour_graph.walk(nodes.where("node = 0"), graph, nodes, width=4).first().ids[:3] == [1, 2, 3]


def test_pipeline_keeps_one_clean_copy(spark, scratch_dir):
    # made-up documents: one prose text three times, a near-empty one and a null one
    prose = "The river rises in the hills and runs past three old mills before it meets the sea near the town."
    rows = [(1, prose, "en"), (2, prose, "en"), (3, prose + " Still.", "en"), (4, "Hi.", "en"), (5, None, "en")]
    docs = spark.createDataFrame([(*r, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    assert [r.doc_id for r in corpus_pipeline.run(spark, scratch_dir).collect()] == [1]


def test_texts_that_share_their_beginning_fall_into_different_cells(spark, scratch_dir):
    rows = [(i, f"common_source_{'abcd'[i % 4]}", i % 32) for i in range(4096)]
    out = hilbert_shards.hilbert_shards(spark.createDataFrame(rows, "id long, source string, size int"), ["source", "size"], 16, "id")
    hilbert_shards.write_shards(out, f"{scratch_dir}/shards")
    files = spark.read.parquet(f"{scratch_dir}/shards").groupBy("shard").agg(
        *[f(c).alias(f"{n}_{c}") for c in ("source", "size") for n, f in (("low", neighbour_graph.F.min), ("high", neighbour_graph.F.max))]).toPandas()
    # a filter on either column skips at least half of the shards
    assert len(files) == 16
    assert max(((files["low_source"] <= s) & (files["high_source"] >= s)).sum() for s in {r[1] for r in rows}) <= 8
    assert max(((files["low_size"] <= s) & (files["high_size"] >= s)).sum() for s in range(32)) <= 8


def test_large_components_settle(spark):
    draw = np.random.default_rng(4)
    points = draw.normal(size=(500, 8)) * 100_000
    out = neighbour_graph.nearest_neighbours(spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>"),
                                             neighbour_graph.F.col("vec_id") == 0).toPandas()
    gaps = np.sqrt(((points - points[0]) ** 2).sum(1))
    assert out.sort_values("rank")["vec_id"].tolist() == np.argsort(gaps)[1:11].tolist()


def test_a_search_runs_few_jobs(spark):
    # the driver keeps a record of every job, so their number must not follow the steps of a walk
    draw = np.random.default_rng(5)
    rows = [(i, p.tolist()) for i, p in enumerate(draw.normal(size=(3000, 16)))]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    spark.sparkContext.setJobGroup("search", "search")
    try:
        assert neighbour_graph.nearest_neighbours(vectors, neighbour_graph.F.col("vec_id") % 100 == 0).count() == 300
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert 0 < len(spark.sparkContext.statusTracker().getJobIdsForGroup("search")) <= 40


def test_walks_cross_all_parts(spark):
    draw = np.random.default_rng(6)
    points = draw.normal(size=(400, 4))
    nodes = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "node long, v array<double>").select(
        "node", neighbour_graph.packed("v").alias("code"))
    graph = neighbour_graph.build_graph(nodes, degree=8, parts=3)
    found = neighbour_graph.walk(nodes.where("node = 7"), graph, nodes, width=40, parts=3, keep=5).collect()
    assert len(found) == 3 and all(len(r.ids) == 5 for r in found)
    ids = [i for _, i in sorted((g, i) for r in found for i, g in zip(r.ids, r.gaps, strict=True))]
    assert ids[:5] == np.argsort(((points - points[7]) ** 2).sum(1))[1:6].tolist()


def test_pipeline_without_labels_keeps_texts_and_drops_failing_lines(spark, scratch_dir):
    # made-up documents without a language, one with a cookie notice and a menu
    prose = "The river rises in the hills and runs past three old mills before it meets the sea near the town."
    rows = [(1, f"{prose}\nThis site uses cookies.\nhome | about | shop | cart | help | more"), (2, "12 34")]
    docs = spark.createDataFrame([(*r, None, "s", 0) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    known = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert [r.doc_id for r in known.collect()] == [1]
    assert [(r.text, r.n_chars) for r in corpus_pipeline.keep_clean_text(spark, known, scratch_dir).collect()] == [(prose, len(prose))]
