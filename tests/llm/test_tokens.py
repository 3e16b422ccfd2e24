"""BPE, token files and language identification. Texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from periodshift.llm import bpe, language_id, token_files

ODD = ["", " ", "\n\n  x", "it's we'll", "Straße é中文🙂", "a" * 5000, "x<|endoftext|>y", "½²Ⅷ 12", "\x1c\x85\xa0", None]


def random_texts(count, seed):
    draw = random.Random(seed)
    parts = ["the", "ing", " ", "  ", "\t", "'s", "ß", "日本", "🙂", "123", "aaaa", "!!", "tion", " "]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 20))) for _ in range(count)]


def test_encoding_equals_the_library_and_decodes_back(spark, tokenizer_file):
    rows = list(enumerate(ODD + random_texts(300, 1)))
    frame = spark.createDataFrame(rows, "id long, text string").withColumn("ids", bpe.encode_text(F.col("text"), tokenizer_file))
    library = Tokenizer.from_file(tokenizer_file)
    for row in frame.withColumn("back", bpe.decode_ids(F.col("ids"), tokenizer_file)).collect():
        assert np.frombuffer(row.ids, "<u4").tolist() == library.encode(row.text or "", add_special_tokens=False).ids
        assert row.back == (row.text or "")
    checked = frame.select("text", "ids", bpe.encode_and_check(F.col("text"), tokenizer_file).alias("made"))
    for row in checked.collect():
        assert row.made.ids == row.ids
        assert row.made.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()


@pytest.mark.parametrize("size,vocabulary", [(0, 5), (1, 1), (3000, 7), (5000, 70_000)])
def test_wavelet_matrix_equals_plain_ids(size, vocabulary):
    ids = np.random.default_rng(size).integers(0, vocabulary, size).astype("<u4")
    matrix = token_files.read_shard(token_files.shard_bytes(np.array([1]), np.array([size]), ids))[2]
    assert (matrix.ids() == ids).all()
    for at in range(0, size, 97):
        token = int(ids[at])
        assert matrix.access(at) == token
        assert matrix.rank(token, at) == int((ids[:at] == token).sum())
        assert matrix.select(token, matrix.rank(token, at)) == at
    assert matrix.rank(vocabulary + 1, size) == 0 and matrix.select(vocabulary + 1, 0) == -1


def test_token_files_hold_documents_in_order(spark, tokenizer_file, monkeypatch):
    texts = ODD + random_texts(60, 2)
    rows = [(i * 7 % 101, t) for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    folder = token_files.new_folder(documents)
    shards = token_files.write_token_files(documents, folder, tokenizer_file, 2)
    library, start, corpus = Tokenizer.from_file(tokenizer_file), 0, []
    found = {r.id: r for r in token_files.read_documents(shards, folder).collect()}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        ids = library.encode(text or "", add_special_tokens=False).ids + [2]
        assert (found[doc].start, found[doc].n_tokens) == (start, len(ids))
        assert np.frombuffer(found[doc].token_ids, "<u4").tolist() == ids
        start += len(ids)
        corpus += ids
    places = {r.place for r in token_files.find_token(shards, folder, 2).collect()}
    assert places == {i for i, token in enumerate(corpus) if token == 2}


def test_language_of_held_out_texts(spark):
    draw = random.Random(5)
    words = {"en": ["the", "of", "thing", "and", "with"], "de": ["der", "und", "nicht", "schön", "ich"]}

    def text(lang):
        return " ".join(draw.choice(words[lang]) for _ in range(12))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 60)] + [(900, None, "en"), (901, "x", None)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(0, text("en"), "en"), (1, text("de"), "de"), (2, None, "und"), (3, "12 !?", "und"), (4, "", "und")]
    frame = spark.createDataFrame(asked, "id long, text string, lang string")
    for row in frame.select("lang", language_id.identify(F.col("text"), model).alias("found")).collect():
        assert row.found.lang == row.lang and row.found.rejected == (row.lang == "und") and 0 <= row.found.score <= 1


def test_text_in_no_learnt_language_is_rejected():
    draw = random.Random(8)
    parts = {"en": ["the", "ing", "tion", "and", "er", "on"], "de": ["sch", "ung", "ein", "der", "ich", "ver"]}

    def text(letters, length=30):
        return " ".join("".join(draw.choice(letters) for _ in range(draw.randint(1, 4))) for _ in range(length))
    labels = ["en", "de"] * 150
    model = language_id.fit([text(parts[label]) for label in labels], labels)
    learnt = [text(parts[label]) for label in labels] + [text(parts["en"]) + " " + text(parts["de"]) for _ in range(100)]
    assert sum(model.predict(t)[2] for t in learnt) <= len(learnt) // 100
    for letters in ("bcdfghjklmnpqrstvwxz", "абвгдежзиклмнопрст"):
        assert sum(model.predict(text(letters))[2] for _ in range(100)) >= 95


def test_no_labelled_text_gives_no_language(spark):
    model = language_id.train(spark.createDataFrame([], "doc_id long, text string, lang string"))
    assert model.predict("some text") == ("und", 0.0, True)
