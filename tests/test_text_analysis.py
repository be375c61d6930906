"""Topics, ranked search and bursts of words, compared with direct calculations."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import numpy as np
import pytest

from grantgraph.operators import search as text_search
from grantgraph.operators.bursts import term_bursts
from grantgraph.operators.search import search, write_search_index
from grantgraph.plans import patents
from grantgraph.session import stored


def made_up_documents(count: int, seed: int = 0) -> list[tuple[str, str, list[str]]]:
    """Made-up documents (id, year, words) about one of four fields each."""
    draw = random.Random(seed)
    fields = [[f"{field}{k}" for k in range(8)] for field in ("laser", "pump", "cell", "wheel")]
    texts = [draw.choices(draw.choice(fields), k=draw.randint(3, 12)) + draw.choices(["device", "method", "part"], k=2) for _ in range(count)]
    return [(f"d{k:03}", str(2008 + draw.randrange(6)), words) for k, words in enumerate(texts)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "id string, year string, words array<string>")


def check_topics(weights, found, topics):
    """Every document's own topic has the closest centre, and the topics are of sensible sizes."""
    weights = [w for w in weights.collect() if w.weight > 0]
    ids, terms = sorted({w.id for w in weights}), sorted({w.term for w in weights})
    vectors = np.zeros((len(ids), len(terms)))
    for w in weights:
        vectors[ids.index(w.id), terms.index(w.term)] = w.weight
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    topic = np.array([found[i] for i in ids])
    centres = np.array([vectors[topic == t].sum(axis=0) for t in range(topics)])
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    cosines = vectors @ centres.T
    assert (cosines.max(axis=1) <= cosines[np.arange(len(ids)), topic] + 1e-6).mean() >= 0.99
    assert np.bincount(topic, minlength=topics).min() > 0 and np.bincount(topic).max() <= len(ids) / 2
    return centres, terms


def test_topics_of_stored_patents(spark, data_dir):
    found = {r.id: r.topic for r in patents.patent_topics(spark, f"{data_dir}/odd").collect()}
    check_topics(patents.patent_term_weights(spark, f"{data_dir}/odd"), found, 20)


def test_search_equals_a_full_scan(spark, scratch):
    rows = made_up_documents(80, 1) + [("empty", "2010", [])]
    queries = [("q1", ["laser1", "laser1", "device"]), ("q2", ["pump3", "cell2", "unknown"]), ("q3", ["unknown"]), ("q4", [])]
    write_search_index(documents(spark, rows), f"{scratch}/index")
    found = [tuple(r) for r in search(spark, f"{scratch}/index", spark.createDataFrame(queries, "query_id string, words array<string>"), 10).collect()]
    df, mean = Counter(w for _, _, words in rows for w in set(words)), sum(len(r[2]) for r in rows) / len(rows)
    want = []
    for query, asked in queries:
        scores = []
        for id, _, words in rows:
            score = sum(
                math.log(1 + (len(rows) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * words.count(w) / (words.count(w) + 1.2 * (0.25 + 0.75 * len(words) / mean))
                for w in set(asked) & set(words)
            )
            scores += [(-round(score, 9), id)] if score else []
        want += [(query, k + 1, id, -score) for k, (score, id) in enumerate(sorted(scores)[:10])]
    assert sorted((q, rank, id, round(score, 9)) for q, rank, id, score in found) == want


def test_index_reads_word_counts_twice(spark, scratch, monkeypatch):
    """Once to count the documents of each word, once to write the index: its rows are dealt out without a sample."""
    read = spark.sparkContext.accumulator(0)

    def watched(df):
        def passed(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch

        kept = stored(df)
        return kept.mapInArrow(passed, kept.schema) if "tf" in df.columns else kept

    monkeypatch.setattr(text_search, "stored", watched)
    rows = made_up_documents(60, 3)
    write_search_index(documents(spark, rows), f"{scratch}/index")
    pairs = sum(len(set(words)) for _, _, words in rows)
    assert spark.read.parquet(f"{scratch}/index").count() == pairs
    assert read.value == 2 * pairs


def test_searched_titles_are_of_the_latest_versions(spark, scratch):
    # Made-up patents: p1 came twice with another title, p2 is not clean, one has no id.
    columns = "id type number country date abstract title kind num_claims filename withdrawn".split()
    row = lambda id, title, file, kind="utility": (id, kind, "", "US", "2010-01-05", "text", title, "B2", "1", file, "0")
    rows = [row("p1", "old pump", "ipg100105.xml"), row("p1", "laser", "ipg100112.xml"), row("p2", "laser", "ipg100105.xml", "design"), row(None, "laser", "ipg100105.xml")]
    spark.createDataFrame(rows, columns).write.parquet(f"{scratch}/patent.parquet")
    spark.createDataFrame([("PATENT", x) for x in ("p1", "p1", "p2", "p3", None)], "label string, id string").write.parquet(f"{scratch}/graph_keys.parquet")
    found = {(r.query_id, r["rank"]) for r in patents.search_patents(spark, scratch).where("id = 'p1'").collect()}
    assert {query for query, _ in found} == {"p1", "p2"}


def test_search_over_many_blocks_stores_no_pairs(spark, scratch, monkeypatch):
    """Documents dealt to several tasks give the same finds, without a row for each search and document."""
    write_search_index(documents(spark, made_up_documents(80, 2)), f"{scratch}/index")
    queries = spark.createDataFrame([(f"q{k}", ["device", "method", f"cell{k}"]) for k in range(8)], "query_id string, words array<string>")
    whole = search(spark, f"{scratch}/index", queries, 3).collect()
    monkeypatch.setattr(text_search, "BLOCK_ROWS", 60)
    dealt = search(spark, f"{scratch}/index", queries, 3)
    assert sorted(dealt.collect()) == sorted(whole) and len(whole) == 24
    assert "Aggregate [query_id" not in dealt._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("seed", [0, 1])
def test_bursts_equal_a_search_over_all_sequences(spark, seed):
    draw = random.Random(seed)
    rows = []
    for year in range(2008, 2014):
        for _ in range(draw.randint(5, 15)):
            words = [w for w in ("rare", "wave", "common") if draw.random() < {"rare": 0.1, "wave": 0.8 if year in (2010, 2011) else 0.05, "common": 0.7}[w]]
            rows.append((str(len(rows)), str(year), words * 2))
    years = sorted({r[1] for r in rows})
    want = set()
    for term in ("rare", "wave"):
        share = sum(term in r[2] for r in rows) / len(rows)
        if not 0 < share < 0.5:
            continue
        costs = []
        for year in years:
            own = [term in r[2] for r in rows if r[1] == year]
            costs.append([-(sum(own) * math.log(s) + (len(own) - sum(own)) * math.log(1 - s)) for s in (share, 2 * share)])
        cost = lambda states: sum(c[s] for c, s in zip(costs, states)) + math.log(len(years)) * sum(s > b for b, s in zip((0, *states), states))
        best = min(itertools.product((0, 1), repeat=len(years)), key=lambda s: (round(cost(s), 9), sum(s)))
        for on, run in itertools.groupby(range(len(years)), key=lambda k: best[k]):
            run = list(run)
            if on:
                want.add((term, years[run[0]], years[run[-1]], round(sum(costs[k][0] - costs[k][1] for k in run), 6)))
    found = term_bursts(documents(spark, rows)).collect()
    assert {(*r[:3], round(r[3], 6)) for r in found} == want and any(r.term == "wave" for r in found)
    assert term_bursts(documents(spark, rows).where("false")).count() == 0
