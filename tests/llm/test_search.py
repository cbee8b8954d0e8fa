"""Ranked search against a plain ranking of every document for every item."""

import math
import random
import re
from collections import Counter

from pixclass.llm import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, items, most):
    terms = {i: Counter(TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for i, t in docs}
    texts = sum(1 for c in terms.values() if c)
    length = sum(sum(c.values()) for c in terms.values())
    within = Counter(t for c in terms.values() for t in c)
    for item in sorted({i for i, _ in items if i is not None}):
        wanted = {t for i, text in items if i == item for t in TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))}
        scores = []
        for doc, c in terms.items():
            size = 50 + 50 * sum(c.values()) * texts // length
            gains = (
                math.floor(1000 * math.log((2 * texts + 2) / (2 * within[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * size))
                for t in wanted & c.keys()
            )
            scores.append((-sum(gains), doc))
        for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:most], 1):
            yield item, rank, doc, -score


def test_ranking_equals_the_plain_one(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_TERMS", 30)  # several blocks of queries
    random.seed(5)
    words = ["Alpha", "beta", "gamma-ray", "δέλτα", "É", "x1", "the", "THE", "of", "rare", "İ"]
    docs = [(i, " ".join(random.choices(words, k=random.randrange(40)))) for i in range(300)]
    docs += [(300 + i, docs[7][1]) for i in range(30)] + [(400, None), (401, ""), (402, "the " * 300_000)]
    items = [(i, " ".join(random.sample(words, 6))) for i in range(12)]
    items += [(12, "rare"), (12, "É of"), (13, None), (14, "absent"), (None, "the"), (3, items[3][1])]
    doc_rows = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(4)
    found = search.rank_documents(doc_rows, spark.createDataFrame(items, "item_id long, text string"), most=9)
    assert sorted(map(tuple, found.collect())) == sorted(plain_ranking(docs, items, 9))


def test_shared_sums_add_each_term_once():
    random.seed(6)
    queries = [set(random.sample(range(40), random.randrange(25))) for _ in range(30)]
    summand, pairs, parts = search.shared_sums(queries)
    holds = [{t for t, s in summand.items() if s == node} for node in range(len(set(summand.values())))]
    for a, b in pairs:
        assert not holds[a] & holds[b]
        holds.append(holds[a] | holds[b])
    assert [sorted(t for p in part for t in holds[p]) for part in parts] == [sorted(q) for q in queries]
    assert len(pairs) + sum(map(len, parts)) < sum(map(len, queries))


def test_no_rows(spark):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search.rank_documents(none, some).collect() == []
    assert search.rank_documents(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).collect() == []
