"""Token alignment and importance resampling against plain versions. Texts are made up for the tests."""

import collections
import hashlib
import math
import random
import re
import zlib

import pytest
import sentencepiece
from tokenizers import Tokenizer

from periodshift.llm import importance_resampling, token_alignment
from periodshift.llm.bpe import byte_characters

ODD = [None, "", " ", "a ▁ b", "\n\n x\t y", "naïve 日本語🙂 Straße", "x<|endoftext|>y</s><s>", "a" * 3000, "1234567 !!??", "İK ½"]


def random_texts(count, seed):
    draw = random.Random(seed)
    parts = ["the", "ing", " ", "  ", "\n", "tion", "ß", "日本", "123", "aaaa", "!!", " and", "ed", "The "]
    return ["".join(draw.choice(parts) for _ in range(draw.randint(0, 60))) for _ in range(count)]


def plain_alignment(texts, byte_file, piece_file):
    """Counts, groups and links of every text, cut token by token."""
    a_side, b_side = Tokenizer.from_file(byte_file), sentencepiece.SentencePieceProcessor(model_file=piece_file)
    a_side.encode_special_tokens = True
    names, to_byte = {i: t for t, i in a_side.get_vocab().items()}, byte_characters()

    def b_bytes(i):
        piece = b_side.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_side.is_byte(i) else piece.replace("▁", " ").encode()
    found = []
    for text in texts:
        groups, whole = [], f" {text}".encode()
        a = a_side.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = b_side.encode(text) if text else []
        sides = [[(i, bytes(to_byte[c] for c in names[i])) for i in a], [(i, b_bytes(i)) for i in b]]
        if any(b"".join(s for _, s in side) != whole for side in sides):
            found.append([])
            continue
        while any(sides):
            cut, length = ([], []), [0, 0]
            while not length[0] or length[0] != length[1]:
                short = int(length[1] < length[0])
                i, content = sides[short].pop(0)
                cut[short].append(i)
                length[short] += len(content)
            groups.append(cut)
        found.append(groups)
    return found


@pytest.mark.parametrize("shared_pairs,slice_bytes", [(1 << 20, 1 << 20), (40, 50), (0, 1000)])
def test_alignment_equals_a_plain_one(spark, tokenizer_file, piece_file, monkeypatch, shared_pairs, slice_bytes):
    monkeypatch.setattr(token_alignment, "SLICE_BYTES", slice_bytes)
    texts = ODD + random_texts(80, 3)
    expected = plain_alignment(texts, tokenizer_file, piece_file)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in expected]
    held = collections.Counter(pair for own in links for pair in set(own))
    most = collections.Counter()
    for (x, _), count in held.items():
        most[x] = max(most[x], count)
    # The column `id` and a repeated doc_id must not disturb anything.
    rows = [(i // 2, i, t, "kept out") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, row long, text string, id string").repartition(3)
    told, pairs = token_alignment.align_tokens(documents, tokenizer_file, piece_file, shared_pairs=shared_pairs)
    got = collections.Counter((r.doc_id, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, r.groups)
                              for r in told.collect())
    assert got == collections.Counter(
        (i // 2, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(own),
         sum(held[p] == most[p[0]] for p in own), sum(held[p] for p in own),
         ";".join("|".join(",".join(map(str, side)) for side in cut) for cut in groups))
        for i, (groups, own) in enumerate(zip(expected, links)))
    assert {(r.a, r.b): (r.documents, r.best) for r in pairs.collect()} == {
        p: (count, count == most[p[0]]) for p, count in held.items()}


def test_alignment_of_an_empty_table(spark, tokenizer_file, piece_file):
    told, pairs = token_alignment.align_tokens(spark.createDataFrame([], "doc_id long, text string"), tokenizer_file, piece_file)
    assert told.count() == pairs.count() == 0


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def plain_runs(text, longest):
    words = WORD.findall((text or "").translate(LOWER))
    return [zlib.crc32(" ".join(words[i:i + n]).encode()) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


@pytest.mark.parametrize("block_bytes", [1, 9, 1 << 20])
@pytest.mark.parametrize("longest", [1, 2, 4])
def test_checksums_of_runs_follow_from_prefixes(monkeypatch, block_bytes, longest):
    monkeypatch.setattr(importance_resampling, "BLOCK_BYTES", block_bytes)
    for text in ODD + random_texts(40, 4) + ["b " + "y" * 70_000 + " end"]:
        got = [int(c) for _, runs in importance_resampling.run_checksums(text, longest) for c in runs]
        assert sorted(got) == sorted(plain_runs(text, longest))


@pytest.mark.parametrize("longest,percent", [(1, 10), (2, 55)])
def test_resampling_equals_a_plain_one(spark, longest, percent):
    texts = ODD + random_texts(150, 5) + ["the and tion " * 9] * 3
    target = ["the tion and the", None, "ing the"]
    buckets, least, seed = 97, 5, 11
    counts = []
    for table in (texts, target):
        counts.append(collections.Counter(c % buckets for t in table for c in plain_runs(t, longest)))
    s, t = counts
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
             for b in range(buckets)]
    expected, fit = {}, []
    for i, text in enumerate(texts):
        runs = plain_runs(text, longest)
        weight = sum(gains[c % buckets] for c in runs) // len(runs) if runs else 0
        drawn = (int(hashlib.sha256(f"{seed}:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        expected[i] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(drawn))), None]
        if len(plain_runs(text, 1)) >= least:
            fit.append((-expected[i][2], i))
    for rank, (_, i) in enumerate(sorted(fit)[:len(fit) * percent // 100], 1):
        expected[i][3] = rank
    documents = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, score string")
    drawn = importance_resampling.resample(
        documents.repartition(5), spark.createDataFrame([(t,) for t in target], "text string"), percent,
        longest=longest, buckets=buckets, least_words=least, seed=seed)
    assert {r.doc_id: [r.n_features, r.weight, r.score, r.rank] for r in drawn.collect()} == expected


def test_resampling_of_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_resampling.resample(none, none).count() == 0
    some = spark.createDataFrame([(None, "a b"), (1, None)], "doc_id long, text string")
    assert {(r.doc_id, r.weight, r.rank) for r in importance_resampling.resample(some, none).collect()} == {
        (1, 0, None), (None, importance_resampling.resample(some, none).where("doc_id IS NULL").first().weight, None)}
