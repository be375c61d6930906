"""Top-k search, token alignment and the prefix trie, compared with direct calculations on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from grantgraph.llm import prefix_trie, token_alignment, top_k


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(0)
    vectors = [*draw.normal(size=(250, 8)), *([draw.normal(size=8)] * 60), *(draw.normal(size=8) * 3 + draw.normal(scale=0.01, size=(90, 8))), np.zeros(8)]
    rows = [(k, x.tolist(), "a") for k, x in enumerate(vectors)]
    odd = [None, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8, [1e300] * 8]
    frame = spark.createDataFrame(rows + [(1000 + k, x, "b") for k, x in enumerate(odd)], "vec_id long, embedding array<double>, score string")
    found = sorted(map(tuple, top_k.top_products(frame, frame.where("vec_id % 5 = 0"), 7).collect()))
    whole = np.floor(64 * np.array(vectors)).astype(int)
    want = []
    for k in range(0, len(whole), 5):
        scores = whole @ whole[k]
        order = [x for x in np.lexsort((np.arange(len(whole)), -scores)) if x != k][:7]
        want += [(k, n + 1, int(x), int(scores[x])) for n, x in enumerate(order)]
    assert found == want


def test_top_products_of_few_and_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0]), (3, [])], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, top_k.top_products(frame, frame, 5).collect())) == [(0, 1, 1, 8192), (1, 1, 0, 8192)]
    assert top_k.top_products(frame.where("false"), frame, 5).count() == top_k.top_products(frame, frame.where("false"), 5).count() == 0


def test_galloping_finds_the_lower_bound():
    draw = np.random.default_rng(1)
    for size in (1, 5, 400):
        short, long = (np.unique(draw.integers(0, 1000, n)) for n in (size, 300))
        for start in (np.zeros(len(short), int), np.full(len(short), len(long)), draw.integers(0, len(long) + 1, len(short))):
            assert (token_alignment.gallop(short, long, start) == np.searchsorted(long, short)).all()


def test_alignment_equals_a_walk_along_both_lists(spark):
    files = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    first, second = Tokenizer.from_file(files[0]), sentencepiece.SentencePieceProcessor(model_file=files[1])
    first.encode_special_tokens = True
    texts = [
        "The quick brown fox", "the <|endoftext|> token </s> is text", "naïve café 日本語 🙂", "  two  blanks\n\n\tand a tab ", "", None, " ", "x" * 3000,
        "The quick brown fox", "a" + " " * 25_000 + "b", "ab1 " * 2000, "\u0000▁　",
    ]
    rows = [(k % 11, text, "x") for k, text in enumerate(texts)]  # one id occurs twice
    frame = spark.createDataFrame(rows, "doc_id long, text string, pairs string")
    found = token_alignment.count_links(token_alignment.align_documents(frame, *files)).collect()
    piece = lambda k: bytes([int(second.id_to_piece(k)[3:5], 16)]) if second.is_byte(k) else second.id_to_piece(k).replace("▁", " ").encode()
    want, counts = [], Counter()
    for id, text, _ in rows:
        whole = (" " + (text or "")).encode()
        b = second.encode(text or "")
        groups = []
        if text and b"".join(map(piece, b)) == whole:
            coded = first.encode(" " + text, add_special_tokens=False).ids
            codes = {c: k for k, c in enumerate(token_alignment.byte_symbols())}
            ends_a = np.cumsum([len([codes[c] for c in first.id_to_token(k)]) for k in coded])
            ends_b = np.cumsum([len(piece(k)) for k in b])
            cuts = sorted(set(ends_a.tolist()) & set(ends_b.tolist()))
            for low, high in zip([0, *cuts], cuts):
                groups.append(([k for k, e in zip(coded, ends_a) if low < e <= high], [k for k, e in zip(b, ends_b) if low < e <= high]))
        links = Counter((x, y) for one, two in groups for x in one for y in two)
        counts.update(links.keys())
        want.append((id, sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups), len(groups), links,
                     ";".join(f"{','.join(map(str, one))}|{','.join(map(str, two))}" for one, two in groups)))
    most = Counter()
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    want = [
        (id, a, b, n, sum(links.values()), text, sum(m for k, m in links.items() if counts[k] == most[k[0]]), sum(m * counts[k] for k, m in links.items()))
        for id, a, b, n, links, text in want
    ]
    assert sorted(map(tuple, found)) == sorted(want)
    assert token_alignment.count_links(token_alignment.align_documents(frame.where("false"), *files)).count() == 0


def test_prefix_trie_equals_brute_force(spark):
    # Made-up chat turns, few enough to be shared by many conversations.
    draw = random.Random(2)
    turns = [("user", "hi there"), ("assistant", "yes"), ("user", None), (None, "so what now"), ("user", "")]
    talks = {k: [draw.choice(turns) for _ in range(draw.randint(1, 5))] for k in range(150)} | {k: turns[:3] for k in range(200, 260)} | {300: [], 301: turns * 20}
    rows = [(conv, k or None, role, text, 1) for conv, talk in talks.items() for k, (role, text) in enumerate(talk)] + [(None, 1, "user", "lost", 1)]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, node int")
    nodes, ends = prefix_trie.prefix_trie(frame, spark.createDataFrame([(k,) for k in talks], "conv_id long"))
    found = nodes.join(prefix_trie.end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
    members, last = defaultdict(list), defaultdict(list)
    for conv, talk in sorted(talks.items()):
        path = tuple((role or "", text or "") for role, text in talk)
        last[path].append(conv)
        for k in range(len(path) + 1):
            members[path[:k]].append(conv)
    children = Counter(path[:-1] for path in members if path)
    leaves, saved = Counter(), Counter()
    for path, own in members.items():
        words = len(re.findall(prefix_trie.WORD, path[-1][1])) if path else 0
        for k in range(len(path) + 1):
            saved[path[:k]] += (len(own) - 1) * words
            leaves[path[:k]] += not children[path]
    digest = lambda path: hashlib.sha256(",".join(map(str, last[path])).encode()).hexdigest() if path in last else None
    want = [
        (own[0], len(path), members[path[:-1]][0] if path else None, len(own), children[path], leaves[path], saved[path], digest(path))
        for path, own in members.items()
    ]
    key = lambda row: tuple(str(x) for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)
    assert prefix_trie.prefix_trie(frame.where("false"))[0].count() == 0
