"""Toxicity scores. Insults and texts are made up for the tests."""

import random

import pytest
from pyspark.sql import functions as F

from periodshift.llm import toxicity

TERMS = ["grubber", "sniv", "mudwit", "crawkel"]
PLAIN = "the a house tree river walks stands under over green small day night road light".split()


def edit_distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = [i]
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
        last = row
    return last[-1]


def test_automaton_finds_what_edit_distances_allow():
    draw = random.Random(1)
    terms = ["abcab", "abca", "bcabc", "cabca", "aaaaa", "ab"]
    lexicon = toxicity.Lexicon(terms)
    words = ["".join(draw.choice("abcx") for _ in range(draw.randint(1, 7))) for _ in range(4000)]
    found = {begin: find for begin, _, find in lexicon.find(" ".join(words))}
    at = 0
    for word in words:
        near = [(edit_distance(word, t), t) for t in terms]
        fits = [(d, t) for d, t in near if d == 0 or (d == 1 and len(t) >= toxicity.EDIT_LETTERS)]
        if fits:
            edits, _ = min(fits)
            assert (lexicon.terms[found[at] >> 1] in {t for d, t in fits if d == edits}) and found[at] & 1 == edits
        else:
            assert at not in found
        at += len(word) + 1


def labelled_texts(count, seed):
    draw = random.Random(seed)
    for i in range(count):
        words = [draw.choice(PLAIN) for _ in range(30)]
        toxic = i % 4 == 0
        for _ in range(2 * toxic):
            words.insert(draw.randint(0, 30), draw.choice(TERMS))
        yield " ".join(words), int(toxic)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(i, text, toxic) for i, (text, toxic) in enumerate(labelled_texts(400, 2))]
    # A text copied often must not make its words terms.
    rows += [(1000 + i, f"rareword and otherword in one place {i % 3}", 1) for i in range(60)]
    rows += [(2000, None, 1), (2001, "unlabelled", None), (2002, "", 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    return toxicity.train(table.select("doc_id", "text"), table.select("doc_id", "toxic"))


def test_lexicon_holds_the_terms_only(model):
    assert model.lexicon.terms == sorted(TERMS)


def test_held_out_texts(spark, model):
    rows = list(labelled_texts(200, 3))
    frame = spark.createDataFrame(rows, "text string, toxic int")
    scored = frame.select("toxic", toxicity.score_toxicity(F.col("text"), model)["score"].alias("score")).collect()
    assert all((r.score >= 0.5) == (r.toxic == 1) and 0 <= r.score <= 1 for r in scored)


@pytest.mark.parametrize("text,is_toxic", [
    ("you MUDWIT!!", True), ("such a mudw1t, really", True), ("a mud*it walks", True), ("gruber under a tree", True),
    ("snivs are small", False), ("the river", False), ("", False), (None, False),
    ('he said: "the mudwit walks" and left', False), ("„mudwit“ stands there", False),
    ('"small"\nmudwit "tree"', True), ('a "green" mudwit and a "tree"', True)])
def test_misspelt_and_quoted_terms(model, text, is_toxic):
    assert (model.score(model.finds(text)) >= 0.5) == is_toxic


def test_long_texts_are_searched_in_stretches(model, monkeypatch):
    text = "the river " * 50 + "mudwit " + "day" * 40
    whole = model.finds(text)
    monkeypatch.setattr(toxicity, "BLOCK_CHARS", 37)
    assert [f[:3] for f in model.finds(text)] == [f[:3] for f in whole] and len(whole) == 1


def test_no_labels_give_no_toxicity(spark):
    none = spark.createDataFrame([], "doc_id long, text string, toxic int")
    empty = toxicity.train(none, none)
    assert empty.score(empty.finds("any text")) == 0.0
