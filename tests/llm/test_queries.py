"""The operators over whole tables, against plain versions on a small table with odd rows."""

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer
from periodshift.llm import queries, token_files

LOWER = {c: c + 32 for c in range(65, 91)}


@pytest.fixture(scope="module")
def odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="module")
def texts(spark, odd):
    return {r.doc_id: r.text for r in queries.read(spark, odd, "documents").collect()}


def test_nearest_vectors(spark, odd):
    vectors = {}
    for row in queries.read(spark, odd, "embeddings").collect():
        vector = row.embedding
        if vector and all(x is not None and math.isfinite(x) for x in vector):
            vectors[row.vec_id] = np.array([math.floor(1024 * float(x)) for x in vector])
    expected = set()
    for query in (i for i in vectors if i % 100 == 0):
        scores = sorted((-int(vectors[query] @ v), i) for i, v in vectors.items() if i != query)
        expected |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, odd).collect()} == expected


def test_near_duplicate_documents(spark, odd, texts):
    sets, holders = {}, collections.defaultdict(list)
    for doc, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets[doc] = {tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set()
        for shingle in sets[doc]:
            holders[shingle].append(doc)
    head = {doc: doc for doc in texts}

    def find(doc):
        while head[doc] != doc:
            doc = head[doc]
        return doc
    for doc, own in sets.items():
        shared = collections.Counter(other for s in own for other in holders[s] if other < doc)
        for other, both in shared.items():
            if 100 * both >= 80 * (len(own) + len(sets[other]) - both):
                a, b = sorted((find(doc), find(other)))
                head[b] = a
    found = {r.doc_id: tuple(r)[1:] for r in queries.near_duplicate_documents(spark, odd).collect()}
    assert found == {d: (len(sets[d]), find(d), find(d) == d) for d in texts}


def test_encoded_documents_and_token_files(spark, odd, texts):
    library = Tokenizer.from_file(queries.tokenizer_file())
    encoded, files, start = {}, {}, 0
    for doc in sorted(texts):
        ids = np.array(library.encode(texts[doc] or "", add_special_tokens=False).ids, dtype="<u4")
        decoded = library.decode(ids.tolist(), skip_special_tokens=False)
        encoded[doc] = (len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
        ended = np.append(ids, np.uint32(queries.END_OF_DOCUMENT)).astype("<u4")
        files[doc] = (start, len(ended), zlib.crc32(ended.tobytes()))
        start += len(ended)
    assert {r.doc_id: tuple(r)[1:] for r in queries.encoded_documents(spark, odd).collect()} == encoded
    assert {r.doc_id: tuple(r)[1:] for r in queries.token_file_documents(spark, odd).collect()} == files


def test_contaminated_documents(spark, odd, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = collections.defaultdict(set)
    for row in queries.read(spark, odd, "benchmark").collect():
        words = word.findall((row.text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(row.item_id))
    expected = {}
    for doc, text in texts.items():
        words, hit, items = word.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        told = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc] = (len(words), len(hit), len(items), told, bool(hit) and 20 * len(hit) >= len(words))
    assert {r.doc_id: tuple(r)[1:] for r in queries.contaminated_documents(spark, odd).collect()} == expected


def test_rules_of_judged_urls(spark, odd):
    rules = {(r.host, r.path or "/"): (r.name, r.verdict) for r in queries.URL_RULES}
    urls = {r.page_id: r.url for r in queries.read(spark, odd, "pages").collect()}
    for row in queries.judged_urls(spark, odd).collect():
        _, scheme, rest = (urls[row.page_id] or "").partition("://")
        host = re.split(r"[/?#]", rest)[0].translate(LOWER) if scheme else ""
        path = re.split(r"[?#]", rest[len(host):])[0] if scheme else ""
        fits = [rule for (h, p), rule in rules.items() if (host == h or host.endswith("." + h)) and path.startswith(p)]
        rule = max(fits, key=lambda f: len(f[0]), default=(None, row.verdict))
        assert (row.host, row.path, row.rule, row.verdict) == (host, path, *rule)


def test_languages_and_toxicity_of_held_out_documents(spark, odd):
    known = {r.doc_id: r.lang for r in queries.read(spark, odd, "documents").collect()}
    told = [r for r in queries.document_languages(spark, odd).collect() if r.held_out and known[r.doc_id] and r.lang_pred != "und"]
    assert sum(r.lang_pred == known[r.doc_id] for r in told) >= 0.97 * len(told) > 100
    labels = {r.doc_id: r.toxic for r in queries.read(spark, odd, "labels").collect()}
    judged = [r for r in queries.document_toxicity(spark, odd).collect() if r.held_out and labels.get(r.doc_id) is not None]
    assert sum(r.predicted == labels[r.doc_id] for r in judged) >= 0.9 * len(judged) > 20


def test_token_files_in_a_plain_path(spark, tmp_path):
    documents = spark.createDataFrame([(2, "b b"), (1, None)], "doc_id long, text string")
    shards = token_files.write_token_files(documents, str(tmp_path), queries.tokenizer_file(), 2)
    assert list(tmp_path.glob("*.tokens"))
    assert [(r.id, r.n_tokens) for r in token_files.read_documents(shards, str(tmp_path)).orderBy("id").collect()] == [(1, 1), (2, 3)]
