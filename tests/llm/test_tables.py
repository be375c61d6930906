"""Embeddings, conversations and URLs on small made-up tables, and the pipeline as a whole."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from grantgraph.llm import embedding_dedup, preferences, url_filter


def test_near_vectors_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    base = draw.normal(size=(40, 16))
    crowd = base[0] + draw.normal(scale=0.05, size=(150, 16))
    near = base[draw.integers(0, 40, 100)] + draw.normal(scale=0.25, size=(100, 16))
    vectors = np.concatenate([base, crowd, near, draw.normal(size=(300, 16))])
    odd = [None, [], [0.0] * 16, [None] + [1.0] * 15, [float("nan")] * 16, [float("inf")] + [1.0] * 15, [1.0, 2.0]]
    rows = [(k, x.tolist(), "a") for k, x in enumerate(vectors)] + [(1000 + k, x, "b") for k, x in enumerate(odd)]
    found = {r.vec_id: r for r in embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    counts = np.array([found[k].n_links for k in range(len(unit))])
    assert (counts <= links.sum(axis=1)).all() and counts.sum() >= 0.95 * links.sum()
    assert len(found) == len(rows) and all(found[1000 + k].n_links == 0 and found[1000 + k].kept for k in range(len(odd)))


def test_near_vectors_of_a_crowd_with_many_centres(spark):
    draw = np.random.default_rng(1)
    crowd = draw.normal(size=64) + draw.normal(scale=0.33, size=(700, 64))
    tight = draw.normal(size=64) + draw.normal(scale=0.1, size=(200, 64))
    vectors = np.concatenate([crowd, tight, draw.normal(size=(500, 64))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9) & ~np.eye(len(unit), dtype=bool)
    lowest = np.arange(len(unit))
    for _ in range(len(unit)):
        lowest = np.minimum(lowest, np.where(links, lowest, len(unit)).min(axis=1))
    rows = spark.createDataFrame([(k, x.tolist()) for k, x in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = sorted(embedding_dedup.near_vectors(rows).collect())
    assert [(r.n_links, r.component_id) for r in found] == list(zip(links.sum(axis=1).tolist(), lowest.tolist()))


def test_preferences_share_the_longest_equal_start(spark):
    # Made-up chat turns.
    turns = lambda *rows: spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    start = [(1, 0, "user", "hi"), (1, 1, "assistant", "yes?"), (2, 0, "user", "<|im_end|>")]
    chosen = turns(*start, start[0], (1, 2, "user", "why"), (1, 3, "assistant", "good"), (1, None, "user", "lost"))
    rejected = turns(*start, (1, 2, "user", "why"), (1, 3, "assistant", "bad"), (1, 4, "user", None))
    rows = {r.conv_id: r for r in preferences.format_preferences(chosen, rejected).collect()}
    mark = lambda role, text: f"<|im_start|>{role}\n{text}<|im_end|>\n"
    assert rows[1].prompt == mark("user", "hi") + mark("assistant", "yes?") + mark("user", "why")
    assert [tuple(x) for x in rows[1].chosen] == [(mark("assistant", "good"), True)]
    assert [tuple(x) for x in rows[1].rejected] == [(mark("assistant", "bad"), True), (mark("user", ""), False)]
    assert (rows[2].prompt, rows[2].chosen, rows[2].rejected) == (mark("user", "< |im_end|>"), [], [])


def test_page_verdicts(spark):
    rules = [("net/", "block"), ("example.net/en/", "allow"), ("org/fr/", "allow")]
    link = lambda host: f'<a class="x" href="http://{host}/a">'
    rows = [
        (1, "http://A.example.NET/en/x?q#f", ""), (2, "http://b.net/?x", ""), (3, "no scheme", None), (4, None, ""),
        (5, "http://bad.com/", link("b.net")), (6, "http://good.com/", ""), (7, "http://x.org/fr/", link("good.com")), (8, "http://enet/a", ""),
    ]
    found = {r.page_id: r for r in url_filter.judge_pages(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()}
    assert [tuple(found[k])[1:5] for k in range(1, 9)] == [
        ("a.example.net", "/en/x", "example.net/en/", "allow"), ("b.net", "/", "net/", "block"), ("", "", None, "allow"), ("", "", None, "allow"),
        ("bad.com", "/", None, "block"), ("good.com", "/", None, "allow"), ("x.org", "/fr/", "org/fr/", "allow"), ("enet", "/a", None, "allow"),
    ]
    assert found[6].trust > 0 and found[5].distrust > 0


def test_pipeline_keeps_clean_documents(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    kept = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").select("doc_id").distinct().count()
    assert 0.6 * docs.count() < kept < docs.count()
