"""Near duplicates and top-k search against brute force, on made-up rows."""

import random

import numpy as np

from periodshift.llm.near_duplicates import near_duplicate_groups
from periodshift.llm.topk_search import search_block, top_k


def test_near_duplicates_equal_brute_force(spark):
    draw = random.Random(8)
    base = [f"w{i}" for i in range(120)]
    rows = [(500, None), (501, ""), (502, "two words"), (503, "Two  WORDS"), (504, "two words É"), (505, "two words é")]
    for i in range(70):
        words = list(base) if i % 2 else [f"v{draw.randint(0, 9999)}" for _ in range(60)]
        for _ in range(draw.randint(0, 9)):
            words[draw.randrange(len(words))] = f"x{draw.randint(0, 99999)}"
        rows.append((i, " ".join(words)))
    sets = {}
    for doc, text in rows:
        words = (text or "").encode().lower().split()
        size = min(4, len(words))
        sets[doc] = {tuple(words[i:i + size]) for i in range(len(words) - size + 1)} if words else set()
    group = {doc: doc for doc in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    frame = spark.createDataFrame([(*r, True) for r in rows], "doc_id long, text string, kept boolean")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(frame, words=4).collect()}
    assert found == {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def test_search_block_equals_brute_force():
    random_ = np.random.default_rng(4)
    rows, queries = random_.integers(-300, 300, (900, 12)), random_.integers(-300, 300, (20, 12))
    rows[100:200] = rows[0]  # ties
    found = list(search_block(rows, np.arange(900), queries, np.arange(20), 5))
    wanted = []
    for i, query in enumerate(queries):
        scores = rows @ query
        order = [j for j in np.lexsort((np.arange(900), -scores)) if j != i][:5]
        wanted += [(i, int(j), int(scores[j])) for j in order]
    assert found == wanted


def test_vectors_with_holes_take_no_part(spark):
    nan = float("nan")
    rows = [(0, [1.0, 0.5]), (1, [1.0, 0.5]), (2, None), (3, [None, 1.0]), (4, [nan, 1.0]), (5, []), (6, [2.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = top_k(frame, frame.where("vec_id in (0, 3)"), k=3, scale=10).collect()
    assert [tuple(r) for r in found] == [(0, 1, 6, 200), (0, 2, 1, 125)]
