"""Which tokens of two tokenizers cover the same text, and how often they do.

Tokenizer A is a byte-level BPE, tokenizer B a sentencepiece model. Both read
a document from the same leading space on, so its tokens spell the same bytes.
The places where a token of A and a token of B end together cut the document
into groups, the smallest stretches that both tokenizers cover with whole
tokens. Every token of A is linked with every token of B in its group. How many
documents hold a pair of ids linked tells which tokens stand for each other.

Documents are aligned in Arrow tables, a bounded stretch of text at a time: list
columns of ids are flattened beside their document's index, running sums of
byte lengths give every token's end, and hash joins on these ends, then on the
groups between them, make the links. Repeats of an id within a group are counted
before they are linked, so a long run of the same tokens stays one row.

Each task counts its pairs; Spark adds the counts up. The most frequent pairs, a
bounded table, go to every task, and only links of rarer pairs are joined to
their counts through a shuffle.

Documents whose text is null or empty, or that a tokenizer doesn't spell byte for
byte, have no tokens, groups or links. Strings of special tokens inside a text are
plain text. Rows that repeat an id are documents of their own.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from periodshift.llm.bpe import WORDS, byte_characters
from periodshift.llm.components import save
from periodshift.session import work_dir

#: Bytes of text aligned in one Arrow table; a longer document has a table of its own.
SLICE_BYTES = 1 << 20
#: Pairs a task counts before it hands them on.
COUNTED_PAIRS = 1 << 20
#: Frequent pairs, with their counts, that every task holds: 17 bytes each.
SHARED_PAIRS = 1 << 20

_KEY = np.dtype("<i8")


class Tokens:
    """One tokenizer: the ids of a text, and the bytes that each id spells."""

    def __init__(self, encode: Callable[[str], np.ndarray], contents: list[bytes]):
        self.encode = encode
        self.size = len(contents)
        self.lengths = np.array([len(c) for c in contents], dtype=np.int64)
        self._begins = np.cumsum(self.lengths) - self.lengths
        self._bytes = np.frombuffer(b"".join(contents), dtype=np.uint8)

    def spell(self, ids: np.ndarray) -> bytes:
        lengths = self.lengths[ids]
        where = np.repeat(self._begins[ids] - (np.cumsum(lengths) - lengths), lengths)
        where += np.arange(where.size)
        return self._bytes[where].tobytes()


@lru_cache(maxsize=2)
def byte_level_tokens(path: str) -> Tokens:
    """The byte-level BPE of a tokenizer file, reading texts after a space."""
    with open(path, encoding="utf-8") as file:
        model = json.load(file)["model"]
    ids, to_byte = model["vocab"], byte_characters()
    merged = [ids["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of this vocabulary don't follow the order of its merges")
    ranks = {bytes(to_byte[c] for c in token): i for token, i in ids.items()}
    merges = tiktoken.Encoding("byte-level", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
    contents = dict(zip(ranks.values(), ranks, strict=True))
    return Tokens(lambda text: np.array(merges.encode_ordinary(f" {text}"), dtype=np.int64),
                  [contents.get(i, b"") for i in range(max(contents) + 1)])


@lru_cache(maxsize=2)
def piece_tokens(path: str) -> Tokens:
    """The sentencepiece model of a file, which puts the space first itself."""
    pieces = sentencepiece.SentencePieceProcessor(model_file=path)

    def content(i: int) -> bytes:
        piece = pieces.id_to_piece(i)
        if pieces.is_byte(i):
            return bytes([int(piece[3:-1], 16)])
        return b"" if pieces.is_control(i) or pieces.is_unknown(i) else piece.replace("\u2581", " ").encode()

    return Tokens(lambda text: np.array(pieces.encode(text, num_threads=1), dtype=np.int64),
                  [content(i) for i in range(pieces.get_piece_size())])


def _encode_alike(text: str | None, a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray]:
    """A text's ids under both tokenizers, none if either spells other bytes."""
    if text:
        content, ids = f" {text}".encode(), (a.encode(text), b.encode(text))
        if a.spell(ids[0]) == content == b.spell(ids[1]):
            return ids
    return np.zeros(0, np.int64), np.zeros(0, np.int64)


def _offsets(sizes: list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)


def _token_rows(ids: list[np.ndarray], tokens: Tokens) -> pa.Table:
    """(doc, id, end) of every token, ends counted in bytes from the first document on."""
    lists = pa.ListArray.from_arrays(_offsets([i.size for i in ids]), np.concatenate(ids))
    flat = pc.list_flatten(lists)
    return pa.table({"doc": pc.list_parent_indices(lists), "id": flat,
                     "end": pc.cumulative_sum(pc.take(pa.array(tokens.lengths), flat))})


def _joined_ids(rows: pa.Table, cuts: np.ndarray) -> pa.Array:
    """The ids of each group as text, such as `17,4`."""
    last = np.searchsorted(rows["end"].to_numpy(), cuts, side="right")
    ids = rows["id"].combine_chunks().cast(pa.string())
    return pc.binary_join(pa.ListArray.from_arrays(np.concatenate([[0], last]).astype(np.int32), ids), ",")


def align_texts(texts: list[str | None], a: Tokens, b: Tokens) -> pa.Table:
    """One row per text: token, group and link counts, the groups, and its linked pairs.

    groups reads `a1,a2|b1;a3|b2,b3`. A pair (x, y) of ids has the key
    x * b.size + y. keys holds a text's distinct keys in ascending order, times how
    often each is linked, both packed as little-endian integers.
    """
    encoded = [_encode_alike(t, a, b) for t in texts]
    sides = [_token_rows([e[i] for e in encoded], tokens) for i, tokens in enumerate((a, b))]
    # Both sides of a document are equally long, so its last token always ends a group.
    ends = sides[0].select(["end"]).join(sides[1].select(["end"]), "end", join_type="inner", use_threads=False)
    cuts = np.sort(ends["end"].to_numpy())
    doc_of = sides[0]["doc"].to_numpy()[np.searchsorted(sides[0]["end"].to_numpy(), cuts)]
    groups = pc.binary_join_element_wise(*[_joined_ids(rows, cuts) for rows in sides], "|")
    first = np.searchsorted(doc_of, np.arange(len(texts) + 1)).astype(np.int32)

    repeats = []
    for name, rows in zip("ab", sides, strict=True):
        group = np.searchsorted(cuts, rows["end"].to_numpy())
        counted = pa.table({"group": group, name: rows["id"]}).group_by(["group", name], use_threads=False)
        repeats.append(counted.aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"]))
    links = repeats[0].join(repeats[1], "group", join_type="inner", use_threads=False)
    column = {name: links[name].to_numpy() for name in links.column_names}
    pairs = a.size * b.size
    places = doc_of[column["group"]].astype(np.int64) * pairs + column["a"] * b.size + column["b"]
    order = np.argsort(places)
    places, times = places[order], (column["n_a"] * column["n_b"])[order]
    new = np.flatnonzero(np.diff(places, prepend=-1))
    times = np.add.reduceat(times, new) if new.size else times
    doc, key = np.divmod(places[new], pairs)
    cut = np.searchsorted(doc, np.arange(len(texts) + 1))
    n_links = np.diff(np.concatenate([[0], np.cumsum(times)])[cut])

    def packed(values: np.ndarray, kind: np.dtype) -> pa.Array:
        return pa.Array.from_buffers(pa.binary(), len(texts), [
            None, pa.py_buffer((cut * kind.itemsize).astype(np.int32)), pa.py_buffer(values.astype(kind))])

    return pa.table({
        "n_a": np.array([e[0].size for e in encoded]), "n_b": np.array([e[1].size for e in encoded]),
        "n_groups": np.diff(first).astype(np.int64), "n_links": n_links,
        "groups": pc.binary_join(pa.ListArray.from_arrays(first, groups), ";"),
        "keys": packed(key, _KEY), "times": packed(times, _KEY)})


def _stretches(texts: pa.Array) -> Iterator[pa.Array]:
    """Consecutive rows with about SLICE_BYTES of text, or with one longer text."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    number = (np.cumsum(sizes) - sizes) // SLICE_BYTES
    starts = [*np.flatnonzero(np.diff(number, prepend=-1)), len(texts)]
    for start, end in zip(starts, starts[1:]):
        yield texts[start:end]


def _align(documents: DataFrame, a_path: str, b_path: str, digests: bool) -> DataFrame:
    """`align_texts` over the columns (id, text); digests: SHA-256 of the groups in their place."""
    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = byte_level_tokens(a_path), piece_tokens(b_path)
        for batch in batches:
            done = 0
            for texts in _stretches(batch["text"]):
                made = align_texts(texts.to_pylist(), a, b)
                if digests:
                    told = [g and hashlib.sha256(g.encode()).hexdigest() for g in made["groups"].to_pylist()]
                    made = made.set_column(made.column_names.index("groups"), "groups", pa.array(told, pa.string()))
                yield from made.add_column(0, "id", batch["id"][done:done + len(texts)]).to_batches()
                done += len(texts)

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(align, f"id {kind}, n_a long, n_b long, n_groups long, n_links long, "
                                       "groups string, keys binary, times binary")


def _numbers(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of a packed column, and where each row's begin and end."""
    sizes = pc.binary_length(packed).to_numpy(zero_copy_only=False) // _KEY.itemsize
    return np.frombuffer(b"".join(packed.to_pylist()), _KEY), np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, documents): partial counts of the documents that hold a pair linked."""
    counts = pa.table({"key": pa.array([], pa.int64()), "documents": pa.array([], pa.int64())})
    for batch in batches:
        keys = _numbers(batch["keys"])[0]
        fresh = pa.table({"key": keys, "documents": np.ones(keys.size, np.int64)})
        counts = pa.concat_tables([counts, fresh]).group_by("key", use_threads=False).aggregate(
            [("documents", "sum")]).rename_columns(["key", "documents"])
        if len(counts) > COUNTED_PAIRS:
            yield from counts.to_batches()
            counts = counts[:0]
    yield from counts.to_batches()


def _most_frequent(pairs: DataFrame, limit: int) -> DataFrame:
    """The pairs held by the most documents, at most `limit` of them.

    They are told apart by the magnitude of their count, so nothing is sorted.
    """
    size = F.floor(F.log2("documents") * 8).cast("int")
    sizes = pairs.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect()
    total, least = 0, None
    for row in sizes:
        total += row["count"]
        if total > limit:
            break
        least = row["size"]
    return pairs.where(size >= least) if least is not None else pairs.limit(0)


def align_tokens(documents: DataFrame, a_path: str, b_path: str, id: str = "doc_id", text: str = "text",
                 digests: bool = False, shared_pairs: int = SHARED_PAIRS) -> tuple[DataFrame, DataFrame]:
    """Align two tokenizers over a table; returns (documents, pairs).

    a_path, b_path: a byte-level BPE file and a sentencepiece model that every
    executor can read.
    documents: id, n_a, n_b, n_groups, n_links, groups (`a1,a2|b1;a3|b2,b3`, or its
    SHA-256 with digests), n_best (links to the id of B that A's id is linked with in
    the most documents, ties included), count_sum (documents with the pair, over all links).
    pairs: a, b, documents, best, one row per linked pair of ids.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "token-alignment")
    source = documents.select(F.col(id).alias("id"), F.col(text).alias("text"))
    aligned = _align(source, a_path, b_path, digests).withColumn("row", F.monotonically_increasing_id())
    aligned = save(aligned, f"{folder}/aligned")

    size_b = piece_tokens(b_path).size
    counted = aligned.select("keys").mapInArrow(_count_pairs, "key long, documents long")
    counted = save(counted.groupBy("key").agg(F.sum("documents").alias("documents")), f"{folder}/counted")
    # One row per id of A, as many as its vocabulary has.
    most = counted.groupBy(F.expr(f"key DIV {size_b}").alias("a")).agg(F.max("documents").alias("most"))
    pairs = counted.withColumn("a", F.expr(f"key DIV {size_b}")).join(F.broadcast(most), "a")
    pairs = save(pairs.select("key", "a", (F.col("key") % size_b).alias("b"), "documents",
                              (F.col("documents") == F.col("most")).alias("best")), f"{folder}/pairs")

    shared = _most_frequent(pairs, shared_pairs).select("key", "documents", "best").toArrow().sort_by("key")
    known_keys, known_counts = shared["key"].to_numpy(), shared["documents"].to_numpy()
    known_best = shared["best"].to_numpy().astype(np.int64)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, cut = _numbers(batch["keys"])
            times = _numbers(batch["times"])[0]
            place = np.searchsorted(known_keys, keys)
            known = np.zeros(keys.size, bool)
            inside = place < known_keys.size
            known[inside] = known_keys[place[inside]] == keys[inside]
            place = place[known]

            def summed(values: np.ndarray) -> np.ndarray:
                every = np.zeros(keys.size + 1, np.int64)
                every[1:][known] = values * times[known]
                return np.diff(np.cumsum(every)[cut])
            rare = np.concatenate([[0], np.cumsum(~known)])[cut].astype(np.int32)
            lists = [pa.ListArray.from_arrays(rare, pa.array(v[~known])) for v in (keys, times)]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array(summed(known_best[place])), pa.array(summed(known_counts[place])), *lists],
                names=["row", "n_best", "count_sum", "rare_keys", "rare_times"])

    found = save(aligned.select("row", "keys", "times").mapInArrow(
        look_up, "row long, n_best long, count_sum long, rare_keys array<long>, rare_times array<long>"), f"{folder}/found")
    rare = found.select("row", F.inline(F.arrays_zip("rare_keys", "rare_times"))).withColumnRenamed("rare_keys", "key")
    rare = rare.join(pairs, "key").select(
        "row", F.when(F.col("best"), F.col("rare_times")).otherwise(0).alias("n_best"),
        (F.col("rare_times") * F.col("documents")).alias("count_sum"))
    sums = found.select("row", "n_best", "count_sum").union(rare).groupBy("row").agg(
        F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    told = aligned.drop("keys", "times").join(sums, "row").select(
        F.col("id").alias(id), "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum")
    return told, pairs.select("a", "b", "documents", "best")
