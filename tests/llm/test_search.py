"""Ranked search against scores computed one document and item at a time."""

from __future__ import annotations

import math
import random
import re

from kassa.llm.lexical_search import SharedSums, item_blocks, search, share_sums
from kassa.llm.queries import benchmark_matches
from kassa.llm.terms import SLICE

import numpy as np

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items, top):
    split = [(doc, terms_of(text)) for doc, text in docs]
    filled, total = sum(1 for _, own in split if own), sum(len(own) for _, own in split)
    out = []
    for item, text in items:
        wanted = set(terms_of(text))
        weight = {t: math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(t in own for _, own in split) + 1))) for t in wanted}
        scores = []
        for doc, own in split:
            m = 50 + 50 * len(own) * filled // total if total else 0
            score = sum(w * (10**9 * own.count(t) // (1000 * own.count(t) + 20 * m)) for t, w in weight.items() if t in own)
            if score > 0:
                scores.append((-score, doc is None, doc))
        out += [(item, k, doc, -score) for k, (score, _, doc) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out, key=str)


def made_up_tables():
    rng = random.Random(5)
    words = [f"w{k}" for k in range(60)] + ["Ñandú", "ÑANDÚ", "café", "The", "the", "42"]
    text = lambda n: " ".join(rng.choice(words) + rng.choice(["", ",", ".\n", "-"]) for _ in range(n))
    docs = [(k, text(rng.randint(1, 80))) for k in range(150)]
    docs += [(500 + k, docs[3][1]) for k in range(30)]
    docs += [(600, None), (601, ""), (602, " ,.- \n"), (None, docs[3][1]), (603, "w1 " * 5000), (604, "x" * SLICE + " w2")]
    items = [(k, text(rng.randint(1, 12))) for k in range(25)] + [(90, None), (91, ""), (92, "nowhere"), (93, "w1"), (93, "w1"), (None, "w2")]
    return docs, items


def test_ranks_equal_brute_force_on_odd_tables(spark, scratch):
    docs, items = made_up_tables()
    spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "1 AS score", "2 AS item").repartition(5).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").selectExpr("*", "3 AS doc_id").write.parquet(f"{scratch}/benchmark.parquet")
    found = sorted((tuple(row) for row in benchmark_matches(spark, scratch).collect()), key=str)
    assert found == brute_force(docs, items, 50)


def test_few_best_of_many_equal_ones(spark):
    docs, items = made_up_tables()
    rows = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert sorted((tuple(row) for row in search(*rows, top=3).collect()), key=str) == brute_force(docs, items, 3)


def test_empty_tables_give_empty_results(spark):
    docs, items = spark.createDataFrame([(1, "a")], "doc_id long, text string"), spark.createDataFrame([("i", "a")], "item_id string, text string")
    assert search(docs.limit(0), items).count() == 0
    assert search(docs, items.limit(0)).count() == 0
    assert [tuple(row)[:3] for row in search(docs, items).collect()] == [("i", 1, 1)]


def test_every_item_is_the_sum_of_its_terms_and_parts_are_shared():
    rng = random.Random(1)
    common = [set(rng.sample(range(40), 8)) for _ in range(4)]
    items = [rng.choice(common) | set(rng.sample(range(40), 3)) for _ in range(30)]
    added = np.array([rng.randint(1, 1000) for _ in range(40)])
    graph = SharedSums.of(items, 40)
    scores = graph.score(added, np.arange(40), np.zeros(40, int), 1)[:, 0]
    assert scores.tolist() == [int(added[sorted(item)].sum()) for item in items]
    additions = graph.size - 40 + len(graph.parts) - len(items)
    assert additions < sum(len(item) - 1 for item in items) / 2
    left = [set(item) for item in items]
    share_sums(left, 40)
    assert not any(len(a & b) > 1 for k, a in enumerate(left) for b in left[:k])


def test_blocks_hold_every_item_once():
    rows = [(k, " ".join(f"t{j}" for j in range(k % 7))) for k in range(50)]
    blocks = list(item_blocks(rows, most=40))
    assert [item for block in blocks for item, _ in block] == [k for k, text in rows if text]
    assert all(len(block) == 1 or sum(len(t) * (len(t) + 1) // 2 for _, t in block) <= 40 for block in blocks)
