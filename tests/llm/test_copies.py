"""Near-duplicate groups and repeated passages on small built texts."""

from __future__ import annotations

import random

import numpy as np

from pixclass.llm import passages, simhash

SCHEMA = "doc_id long, text string, source string"


def _prose(words: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('abcdefgh')}{rng.randint(0, 5000)}" for _ in range(words))


def test_tree_links_give_the_components_of_all_pairs():
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 62, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (400, 2)).astype(np.uint64)
    prints = np.unique(rng.choice(centres, 400) ^ flips[:, 0] ^ flips[:, 1]).view(np.int64)
    a, b = simhash.tree_links(prints, np.array([0]), 2)
    label = simhash._merged(np.arange(len(prints)), a, b)
    near = np.bitwise_count(prints.view(np.uint64)[:, None] ^ prints.view(np.uint64)) <= 2
    assert np.array_equal(label, simhash._merged(np.arange(len(prints)), *np.nonzero(near)))


def test_split_shards_lose_no_link(spark):
    rng = np.random.default_rng(6)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 3)).astype(np.uint64)
    prints = np.unique(np.uint64(12345) ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]).view(np.int64)
    table = spark.createDataFrame([(int(p),) for p in prints], "print long")
    whole, split = (simhash.components(simhash._links(table, 2, rows)).collect() for rows in (4096, 16))
    assert sorted(whole) == sorted(split)


def test_copies_nulls_and_empty_texts_are_grouped(spark):
    text = _prose(400, 1)
    rows = [(3, text, "a"), (2, text.upper(), "b"), (2, text.upper(), "b"), (7, None, "a"), (5, "", None), (None, text, "a"), (9, _prose(50, 2), "a")]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["component_id"]) for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {(3, 2), (2, 2), (7, 5), (5, 5), (None, 2), (9, 9)}
    kept = [r["doc_id"] for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == [2, 5, 9, None]
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_passages_are_found_with_edits_and_cut_from_later_documents(spark):
    shared = _prose(80, 3)
    edited = shared.split()
    edited[40] = "changed"
    edited.insert(60, "added")
    rows = [
        (1, f"{_prose(100, 4)} {shared} {_prose(50, 5)}", "a"),
        (2, f"{_prose(30, 6)} {' '.join(edited)} {_prose(40, 7)}", "a"),
        (3, _prose(200, 8), "a"),
        (4, f"{_prose(10, 9)} {' '.join(shared.split()[:30])}", "a"),
        (5, None, "a"),
        (6, "", None),
        (None, shared, "a"),
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = passages.repeated_passages(docs).collect()
    assert [(r["doc_id"], r["source_doc_id"], r["n_words"]) for r in found] == [(2, 1, 81)]
    assert rows[1][1][found[0]["start"] : found[0]["end"]].split() == edited
    cut = {r["doc_id"]: r["text"] for r in passages.drop_repeated_passages(docs).collect()}
    assert len(cut) == 7 and cut[1] == rows[0][1] and len(cut[2].split()) == 70
    assert passages.repeated_passages(docs.limit(0)).count() == 0


def test_passages_are_found_though_their_phrases_occur_before(spark):
    shared = _prose(60, 20)
    words = shared.split()
    rows = [
        (i, " ".join(f"{' '.join(words[at : at + 5])} {_prose(6, 100 * i + at)}" for at in range(56)), "a") for i in range(1, 4)
    ]
    rows += [(10, f"{_prose(90, 21)} {shared} {_prose(90, 22)}", "a"), (20, f"{_prose(70, 23)} {shared} {_prose(70, 24)}", "a")]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["doc_id"], r["source_doc_id"], r["n_words"]) for r in found] == [(20, 10, 60)]


def test_passages_are_found_inside_a_looser_match_with_another_document(spark):
    lines = [_prose(14, 40 + i) for i in range(12)]

    def spread(seed):
        return [f"{line} {_prose(18, seed + i)}" for i, line in enumerate(lines)]

    own = spread(300)
    shared = " ".join(own[5:7])
    rows = [(1, " ".join(spread(100)), "a"), (2, f"{_prose(80, 60)} {shared} {_prose(80, 61)}", "a"), (3, " ".join(own), "a")]
    found = passages.repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["doc_id"], r["source_doc_id"], r["n_words"]) for r in found] == [(3, 2, 64)]


def test_a_line_repeated_over_and_over_is_cut_to_its_end(spark):
    line = _prose(10, 70)
    own = [(_prose(60, 80 + i), _prose(60, 90 + i)) for i in range(4)]
    rows = [(i, f"{a} {' '.join([line] * times)} {b}", "a") for i, ((a, b), times) in enumerate(zip(own, (3, 50, 50, 173)))]
    docs = spark.createDataFrame(rows, SCHEMA)
    found = {(r["doc_id"], r["source_doc_id"], r["n_words"]) for r in passages.repeated_passages(docs).collect()}
    assert (2, 1, 500) in found
    cut = {r["doc_id"]: r["text"].split() for r in passages.drop_repeated_passages(docs).collect()}
    assert [len(cut[i]) for i in range(4)] == [150, 620, 120, 120]


def test_different_texts_under_one_id_are_all_kept(spark):
    first, second = _prose(300, 30), _prose(300, 31)
    rows = [(1, first, "a"), (1, second, "a"), (1, second.upper(), "a"), (2, first, "a"), (3, second, "a"), (4, _prose(300, 32), "a")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r["doc_id"], r["text"].lower()) for r in kept) == sorted([(1, first), (1, second), (4, rows[5][1])])
