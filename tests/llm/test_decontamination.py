import random
import re

from periodshift.llm.decontamination import contamination, phrase_matches

DOCS = "doc_id long, text string, items string"


def split(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def brute_force(docs, items, width):
    result = {}
    for doc, text in docs:
        words, hit, found = split(text), set(), set()
        for item, item_text in items:
            own = split(item_text)
            size = min(width, len(own))
            for start in range(len(own) - size + 1) if own else []:
                for at in range(len(words) - size + 1):
                    if words[at:at + size] == own[start:start + size]:
                        hit.update(range(at, at + size))
                        found.add(item)
        result[doc] = (len(words), len(hit), sorted(found), bool(hit) and len(hit) >= 0.05 * len(words))
    return result


def check(spark, docs, items, width):
    rows = contamination(spark.createDataFrame([(*d, "old") for d in docs], DOCS),
                         spark.createDataFrame(items, "item_id long, text string"), width).collect()
    found = {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"]), r.contaminated) for r in rows}
    assert found == brute_force(docs, items, width)


def test_random_texts_equal_brute_force(spark):
    draw = random.Random(3)

    def text(least, most):
        return " ".join(draw.choice(["a", "B", "b", "cé", "CÉ", "d,", "e1", "ff"]) for _ in range(draw.randint(least, most)))
    docs = [(i, text(0, 30)) for i in range(40)] + [(90, None), (91, ""), (92, "!?"), (93, "a " * 3000)]
    items = [(i, text(0, 9)) for i in range(25)] + [(70, None), (71, ""), (72, "a a a a a a"), (3, "b")]
    check(spark, docs, items, 4)


def test_empty_tables(spark):
    check(spark, [], [(1, "a b")], 3)
    check(spark, [(1, "a b")], [], 3)


def test_proximity_finds_words_in_another_order(spark):
    docs = spark.createDataFrame([(1, "x red fox the runs x"), (2, "red x x x x x x x fox runs the")], "doc_id long, text string")
    items = spark.createDataFrame([(5, "the red fox runs")], "item_id long, text string")
    assert phrase_matches(docs, items, 4).count() == 0
    assert {(r.doc_id, r.exact) for r in phrase_matches(docs, items, 4, reach=4).collect()} == {(1, False)}
