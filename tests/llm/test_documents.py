"""Document operators on small made-up texts, against brute force or another implementation."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from grantgraph.llm import bpe, decontaminate, jaccard_join, license_scan, quality, repeated_text, toxicity
from grantgraph.llm.license_texts import LICENSE_NOTICES
from grantgraph.operators.graph.components import connected_components

ODD = [None, "", "  \n\t", "one", "one two three", "É ß 日本語 x²", "same same " * 300]


def made_texts(seed: int, count: int = 60) -> list[str]:
    """Invented texts of random syllables, with exact copies, near copies and shared passages."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice(["ta", "re", "mi", "ö", "sol", "K"]) for _ in range(draw.randint(1, 4)))
    shared = " ".join(word() for _ in range(70))
    texts = []
    for k in range(count):
        words = [word() for _ in range(draw.randint(5, 120))]
        if texts and k % 5 == 0:
            words = (draw.choice(texts) or "x").split()
            if k % 10 == 0:
                words[len(words) // 2] = word()
        if k % 7 == 0:
            words.insert(len(words) // 3, shared)
        texts.append(" ".join(words))
    return texts


def table(spark, texts, **columns):
    rows = [(k, text, *(values[k] for values in columns.values())) for k, text in enumerate(texts)]
    kinds = "".join(f", {name} string" for name in columns)
    return spark.createDataFrame(rows, f"doc_id long, text string{kinds}").repartition(3)


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_near_duplicates_equal_brute_force(spark, words, percent):
    texts = ODD + made_texts(1) + ODD
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_join.near_duplicates(table(spark, texts), words, percent).collect()}
    sets = []
    for text in texts:
        tokens = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(tokens[i : i + words]) for i in range(max(1, len(tokens) - words + 1))} if tokens else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                shared = len(sets[a] & sets[b])
                if sets[a] and sets[b] and 100 * shared >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    assert found == {k: (len(sets[k]), group[k]) for k in range(len(texts))}


def test_small_sets_that_differ_by_one_shingle_are_linked(spark):
    texts = [" ".join(f"v{k}x{n}" for n in range(size)) for k in range(40) for size in (8, 9)]
    found = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(table(spark, texts), 5, 80).collect()}
    assert found == {k: k - k % 2 for k in range(80)}


def test_count_tree_keeps_every_pair_that_can_reach_the_threshold():
    draw = np.random.default_rng(0)
    base = draw.poisson(2, (300, jaccard_join.GROUPS))
    base[150:] = np.maximum(base[:150] + draw.integers(-1, 2, (150, jaccard_join.GROUPS)) * (draw.random((150, jaccard_join.GROUPS)) < 0.1), 0)
    counts = jaccard_join._unpacked([x.astype(np.uint8).tobytes() for x in base])
    sizes = base.sum(axis=1)
    tree = jaccard_join.CountTree(counts, sizes)
    found = set(zip(*(x.tolist() for x in tree.pairs(jaccard_join.CountTree(counts[:20], sizes[:20]), 85))))
    shared = np.minimum(base[:, None], base[None, :20]).sum(axis=2)
    wanted = np.nonzero(185 * shared >= 85 * (sizes[:, None] + sizes[None, :20]))
    assert found == set(zip(*(x.tolist() for x in wanted)))


@pytest.mark.parametrize("crowd", [repeated_text.CROWD, 1])
def test_repeats_equal_brute_force(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeated_text, "CROWD", crowd)
    texts = ODD + made_texts(2, 40)
    rows = {r.doc_id: r for r in repeated_text.remove_repeats(table(spark, texts)).collect()}
    data, window = [(x or "").encode() for x in texts], repeated_text.WINDOW
    seen = Counter(x[i : i + window] for x in data for i in range(len(x) - window + 1))
    assert any(times > 1 for times in seen.values())
    for k, x in enumerate(data):
        gone = np.zeros(len(x), dtype=bool)
        for i in range(len(x) - window + 1):
            if seen[x[i : i + window]] > 1:
                gone[i : i + window] = True
        assert bytes(rows[k].kept) == bytes(np.frombuffer(x, dtype=np.uint8)[~gone])
        assert sum(r.end - r.start for r in rows[k].removed) == gone.sum()


def test_dropping_repeats_keeps_all_columns(spark):
    text = "".join(map(chr, range(0x3B1, 0x3B1 + 24))) * 10
    docs = table(spark, [text, "x" + text, None, "short"], ranges=["a", "b", "c", None], id=["1", "2", "3", "4"])
    found = repeated_text.drop_repeats(docs)
    assert found.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.ranges, r.id) for r in found.collect()) == [(0, "", "a", "1"), (1, "x", "b", "2"), (2, None, "c", "3"), (3, "short", None, "4")]


def test_tokens_equal_the_tokenizers_library(spark):
    tokenizers = pytest.importorskip("tokenizers")
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = tokenizers.Tokenizer.from_file(file)
    known.no_truncation()
    known.no_padding()
    texts = ODD + made_texts(3, 20) + ["ΟΔΟΣ İ ﬁ é", "a<|endoftext|>b <|STARTOFTEXT|>", "don't I'LL 12３", "\x1c\x85\x00y"]
    for row in bpe.encode_documents(table(spark, texts), file).collect():
        wanted = known.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == wanted
        assert row.decoded == known.decode(wanted, skip_special_tokens=False)


def test_leaks_are_found_also_in_another_order(spark):
    items = [" ".join(f"w{k}x{n}" for n in range(30)) for k in range(3)] + [None, "", "two words"]
    parts = [items[1].split()[k : k + 10] for k in (20, 0, 10)]
    texts = ["intro " + items[0].upper() + " end", "a b " + " c ".join(" ".join(x) for x in parts), " ".join(items[2].split()[:15]), *ODD]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    docs = table(spark, texts, coverage=[str(k) for k in range(len(texts))])
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_leaks(docs, benchmark).collect()) == [(0, 0), (1, 1)]
    clean = decontaminate.drop_leaks(docs, benchmark)
    assert clean.columns == docs.columns
    assert sorted(r.doc_id for r in clean.collect()) == list(range(2, len(texts)))
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_tiles_take_the_longest_match_first():
    item, text = np.array([1, 2, 3, 4, 5, 6, 7, 8]), np.array([5, 6, 7, 8, 0, 1, 2, 3, 4, 5, 6])
    assert decontaminate.tiles(item, text) == [(0, 5, 6)]
    assert sum(n for *_, n in decontaminate.tiles(item, np.array([5, 6, 7, 8, 0, 1, 2, 3, 4]))) == 8


def longest_tiles(item, text, shortest):
    """Greedy tiling by its definition: look at all pairs of places for each tile."""
    item, text, found = list(item), list(text), []
    while True:
        best = (0, 0, 0)
        for i in range(len(item)):
            for j in range(len(text)):
                n = 0
                while i + n < len(item) and j + n < len(text) and item[i + n] == text[j + n] != None:
                    n += 1
                best = min(best, (-n, i, j))
        n, i, j = -best[0], best[1], best[2]
        if n < shortest:
            return found
        item[i : i + n] = text[j : j + n] = [None] * n
        found.append((i, j, n))


def test_tiles_equal_their_definition():
    draw = np.random.default_rng(4)
    for _ in range(150):
        item, text = draw.integers(1, draw.integers(2, 6), draw.integers(1, 40)), draw.integers(1, 5, draw.integers(1, 60))
        assert sorted(decontaminate.tiles(item, text)) == sorted(longest_tiles(item, text, 3))


def test_leaks_equal_a_tiling_of_all_pairs(spark):
    draw = random.Random(11)
    items = [" ".join(draw.choices("abcdefgh", k=n)) for n in (1, 2, 2, 3, 4, 5, 7, 12, 25)] + ["same " * 40]
    texts = [" ".join(draw.choices("abcdefghijklmn", k=draw.randint(0, 60))) for _ in range(40)]
    texts += [f"x {item} y" for item in items] + [" ".join(items[8].split()[12:] + items[8].split()[:12]), "same " * 5000, *ODD]
    want = set()
    for t, text in enumerate(texts):
        if text != "same " * 5000:
            for i, item in enumerate(items):
                parts = item.split()
                if sum(n for *_, n in longest_tiles(parts, (text or "").lower().split(), min(3, len(parts)))) >= 0.8 * len(parts):
                    want.add((t, i))
        else:
            want.add((t, 9))
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in decontaminate.find_leaks(table(spark, texts), benchmark).collect()} == want
    assert decontaminate.find_leaks(table(spark, []), benchmark).count() == 0


def test_licence_notices(spark):
    notices = {"MIT": "Released under the MIT License.", "long": " ".join(f"term{k}" for k in range(60))}
    texts = ["x " * 50 + "released UNDER the\nMIT License. y", notices["long"] + " z", " ".join(notices["long"].split()[:30]), *ODD]
    found = license_scan.find_licenses(table(spark, texts), notices).collect()
    assert sorted((r.doc_id, r.license) for r in found) == [(0, "MIT"), (1, "long")]
    place = next(r for r in found if r.doc_id == 0)
    assert texts[0][place.start : place.end] == "released UNDER the\nMIT License."


def test_usual_licence_wordings(spark):
    gnu = "the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or"
    bsd = """Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.
 * 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer
 * in the documentation and/or other materials provided with the distribution.
 * """
    texts = {
        '# Licensed under the Apache License, Version 2.0 (the "License");\n# you may not use this file': ["Apache-2.0"],
        "Some words. (c) Somebody. All rights reserved. More words follow here.": ["all-rights-reserved"],
        gnu.format("", 2): ["GPL-2.0"], gnu.format("", 3): ["GPL-3.0"], gnu.format("Lesser ", "2.1"): ["LGPL-2.1"], gnu.format("Affero ", 3): ["AGPL-3.0"],
        bsd + "THIS SOFTWARE IS PROVIDED BY THE AUTHOR": ["BSD-2-Clause"],
        bsd + "3. Neither the name of the University nor the names of its contributors may be used to endorse or promote products derived from "
        "this software without specific prior written permission.": ["BSD-3-Clause"],
        "This is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": ["MPL-2.0"],
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided": ["ISC"],
        "Text under a Creative Commons Attribution-ShareAlike 4.0 International License.": ["CC-BY-SA-4.0"],
        "They reserved all rights to the licence of the house.": [],
    }
    found = license_scan.find_licenses(table(spark, list(texts)), LICENSE_NOTICES).collect()
    assert [sorted(r.license for r in found if r.doc_id == k) for k in range(len(texts))] == list(texts.values())


def test_maximal_segments_equal_their_definition():
    draw = np.random.default_rng(5)
    for _ in range(200):
        scores = draw.integers(-4, 5, 12).astype(float)
        rises = np.flatnonzero(scores > 0)
        sums = np.concatenate(([0.0], np.cumsum(scores)))
        before = np.concatenate(([0], rises[:-1] + 1))
        found = toxicity.maximal_segments(rises, rises, scores[rises], sums[rises] - sums[before])

        def split(a, b):
            """The best segment of a range, the shortest of equals, then those on either side of it."""
            best = max(((sums[j] - sums[i], i - j, -i) for i in range(a, b) for j in range(i + 1, b + 1)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            i, j = -best[2], -best[2] - best[1]
            return split(a, i) + [(i, j - 1, best[0])] + split(j, b)

        assert sorted(x[2] for x in found) == sorted(x[2] for x in split(0, len(scores)))


def test_segments_of_falling_sums_take_linear_time():
    runs = np.arange(200_000)
    found = toxicity.maximal_segments(runs, runs, np.ones(len(runs)), np.full(len(runs), -2.0))
    assert len(found) == len(runs)  # a search through all earlier segments would take hours


def test_toxicity_on_held_out_texts(spark):
    draw = random.Random(6)
    # Made-up insults in made-up texts.
    texts = [f"{t} {draw.choice(['zorkhead', 'blimfool', 'grumbag'])} {t[:40]}" if k % 4 == 0 else t for k, t in enumerate(made_texts(7, 800))]
    labels = spark.createDataFrame([(t, int(k % 4 == 0)) for k, t in enumerate(texts[:600])] + [(None, None), ("", 0)], "text string, label int")
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(table(spark, texts[600:] + ODD), toxicity.learn(labels)).collect()}
    right = sum((scores[k] >= 0.7) == (k % 4 == 0) for k in range(200))
    assert right >= 190 and all(0 <= x < 0.7 for k, x in scores.items() if k >= 200)
    none = toxicity.learn(labels.limit(0))
    assert all(0 <= r.score <= 1 for r in toxicity.score_toxicity(table(spark, ODD), none).collect())


def test_attention_gradient_equals_finite_differences():
    draw = np.random.default_rng(8)
    model, x, bounds, labels = quality.PassageAttention(), draw.random((7, quality.FEATURES)), np.array([0, 3, 4, 7]), np.array([1.0, 0.0, 1.0])
    loss = lambda: -np.mean(np.log(np.where(labels == 1, s := model.forward(x, bounds)[0], 1 - s)))
    for name, slope in model.slopes(x, bounds, labels).items():
        at = tuple(draw.integers(0, n) for n in slope.shape)
        model.p[name][at] += 1e-5
        high = loss()
        model.p[name][at] -= 2e-5
        assert (high - loss()) / 2e-5 == pytest.approx(slope[at], abs=1e-6)
        model.p[name][at] += 1e-5


def test_quality_on_held_out_texts(spark):
    texts = [" | ".join(t.split()) if k % 3 == 0 else t for k, t in enumerate(made_texts(9, 300))]
    examples = spark.createDataFrame([(t, int(k % 3 > 0)) for k, t in enumerate(texts[:200])] + [("x", None)], "text string, label int")
    found = quality.score_quality(table(spark, texts[200:] + ODD, score=["old"] * (100 + len(ODD))), quality.learn(examples)).collect()
    assert len(found) == 100 + len(ODD) and all(0 <= r.score <= 1 for r in found)
    assert sum((r.score >= 0.3) == ((r.doc_id + 200) % 3 > 0) for r in found if r.doc_id < 100) >= 95


def test_quality_sample_counts_copies_once(spark, monkeypatch):
    used = []
    monkeypatch.setattr(quality.PassageAttention, "fit", lambda self, bags, labels: used.extend(labels))
    quality.learn(spark.createDataFrame([(f"text {k}", k % 2) for k in range(20)] * 10, "text string, label int"), sample=5)
    assert sorted(used) == [0] * 5 + [1] * 5


def test_components_of_chains_hubs_and_nothing(spark):
    chain = [(k, k + 1) for k in range(100, 140)]
    links = chain + [(1, k) for k in range(2, 30)] + [(5, 5), (None, 3), (200, 201), (201, 200)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 141)}, **{k: 1 for k in range(1, 30)}, 200: 200, 201: 200}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_empty_tables(spark):
    docs = table(spark, [])
    assert jaccard_join.near_duplicates(docs).count() == 0
    assert repeated_text.remove_repeats(docs).count() == 0
    assert license_scan.find_licenses(docs, {"MIT": "Released under the MIT License."}).count() == 0
    assert quality.score_quality(docs, quality.PassageAttention()).count() == 0
