"""Near-duplicate documents by b-bit MinHash.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold; a group is everything that links connect. The
steps:

1. Each text becomes its set of hashed shingles, the minima of that set under
   many hash functions, and a signature that keeps only the low bits of each
   minimum. Documents with equal sets count as one from here on.
2. Bands of minima propose candidates: documents that agree on a whole band
   share a bucket.
3. Candidates whose packed signatures agree in too few places are dropped (a
   bit count, corrected for chance agreement of the low bits); the others are
   confirmed on their full sets.

A bucket never produces all its pairs. First each member is compared with the
bucket's smallest one; only members still in different groups are compared
further, in small buckets by a join and in large ones in blocks, where a task
holds two blocks of bounded size and returns only links that connect groups.

Null and empty texts have no shingles and are linked with nothing. Texts with
fewer words than a shingle count as one shingle. Words are separated by ASCII
white space and compared with ASCII letters in lower case. Rows that repeat an
id are copies of one document; rows without an id stay outside all groups.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodshift.llm.components import connected_components, save
from periodshift.session import work_dir

BANDS, ROWS = 32, 4
HASHES = BANDS * ROWS
#: Bits kept of each minimum.
LOW_BITS = 8
#: An estimate may lie this far below the threshold before a pair is dropped:
#: four standard errors of the estimate at a similarity of 0.8.
SLACK = 0.14
#: Buckets up to this size are compared by a join, larger ones in blocks.
SMALL_BUCKET = 16
#: Documents that one block of a large bucket holds on average.
BLOCK_DOCUMENTS = 512

_PRIME = np.uint64(0x9E3779B97F4A7C15)
_random = np.random.default_rng(20240229)
_FACTORS = (_random.integers(0, 1 << 32, HASHES, dtype=np.uint32) | np.uint32(1))[:, None]
_SHIFTS = _random.integers(0, 1 << 32, HASHES, dtype=np.uint32)[:, None]


def _mix(codes: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit hash over all of it."""
    codes = (codes ^ (codes >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(31))


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """The sorted distinct 64-bit hashes of a text's word shingles."""
    tokens = (text or "").encode().lower().split()
    if not tokens:
        return np.zeros(0, dtype=np.uint64)
    codes = pd.util.hash_array(np.array(tokens, dtype=object), categorize=False)
    width = min(words, len(tokens))
    count = len(tokens) - width + 1
    rolling = np.full(count, width, dtype=np.uint64)
    for i in range(width):
        rolling = _mix(rolling * _PRIME + codes[i:i + count])
    return np.unique(rolling)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    lowest = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    for begin in range(0, short.size, 2048):
        np.minimum(lowest, (short[begin:begin + 2048] * _FACTORS + _SHIFTS).min(axis=1), out=lowest)
    return lowest


def band_keys(lowest: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of minima."""
    keys = np.arange(BANDS, dtype=np.uint64)
    for part in lowest.reshape(BANDS, ROWS).T:
        keys = _mix(keys * _PRIME + part)
    return keys.view(np.int64)


def pack_signature(lowest: np.ndarray) -> bytes:
    """The low bits of each minimum, side by side."""
    lanes = (lowest & np.uint32((1 << LOW_BITS) - 1)).astype(np.uint64).reshape(-1, 64 // LOW_BITS)
    return np.bitwise_or.reduce(lanes << (np.arange(64 // LOW_BITS, dtype=np.uint64)
                                          * np.uint64(LOW_BITS)), axis=1).tobytes()


def estimate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Similarity estimated from packed signatures (uint64 in the last axis)."""
    differing = left ^ right
    step = LOW_BITS // 2
    while step:
        differing = differing | (differing >> np.uint64(step))
        step //= 2
    ones = np.uint64(sum(1 << i for i in range(0, 64, LOW_BITS)))
    unequal = np.bitwise_count(differing & ones).sum(axis=-1, dtype=np.int64)
    chance = 2.0 ** -LOW_BITS
    return ((1 - unequal / HASHES) - chance) / (1 - chance)


def similar(left: np.ndarray, right: np.ndarray, percent: int) -> bool:
    """Whether two full sets reach the similarity, in whole numbers."""
    if 100 * min(left.size, right.size) < percent * max(left.size, right.size):
        return False
    at = np.searchsorted(right, left)
    at[at == right.size] = 0
    shared = int(np.count_nonzero(right[at] == left)) if right.size else 0
    return 100 * shared >= percent * (left.size + right.size - shared)


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, signatures, bands = [], [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), words)
                counts.append(shingles.size)
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                lowest = minima(shingles) if shingles.size else None
                signatures.append(None if lowest is None else pack_signature(lowest))
                bands.append(None if lowest is None else band_keys(lowest))
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                names=["id", "n_shingles", "digest", "signature", "bands"])
    return sketch


def _shingles(text: Column, words: int) -> Column:
    @F.arrow_udf("binary")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_set(t.as_py(), words).tobytes() for t in texts], pa.binary())
    return hashed(text)


def _confirmed(pairs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that reach the similarity on their full sets."""
    lowest = percent / 100 - SLACK

    @F.arrow_udf("boolean")
    def likely(left: pa.Array, right: pa.Array) -> pa.Array:
        signatures = [np.frombuffer(b"".join(side.to_pylist()), dtype="<u8").reshape(len(side), -1)
                      for side in (left, right)]
        return pa.array(estimate(*signatures) >= lowest)

    @F.arrow_udf("boolean")
    def linked(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([similar(np.frombuffer(a.as_py(), dtype="<u8"),
                                 np.frombuffer(b.as_py(), dtype="<u8"), percent)
                         for a, b in zip(left, right, strict=True)], pa.bool_())

    for check, column in ((likely, "signature"), (linked, "shingles")):
        for end in ("a", "b"):
            pairs = pairs.join(members.select(F.col("id").alias(end), F.col(column).alias(f"{end}_own")), end)
        pairs = pairs.where(check("a_own", "b_own")).select("a", "b")
    return pairs


def _block_links(percent: int):
    """Links between groups inside the documents of two blocks of one bucket."""
    lowest = percent / 100 - SLACK

    def connect(table: pa.Table) -> pa.Table:
        ids, groups = table["id"].to_numpy(), table["component"].to_numpy()
        signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), dtype="<u8").reshape(len(ids), -1)
        sets = [np.frombuffer(s, dtype="<u8") for s in table["shingles"].to_pylist()]
        names, group = np.unique(groups, return_inverse=True)
        parent = list(range(len(names)))

        def root(node: int) -> int:
            while parent[node] != node:
                parent[node] = node = parent[parent[node]]
            return node

        found = []
        for i in range(1, len(ids)):
            guesses = estimate(signatures[:i], signatures[i])
            for j in np.flatnonzero((guesses >= lowest) & (group[:i] != group[i])):
                left, right = root(group[i]), root(group[j])
                if left != right and similar(sets[i], sets[j], percent):
                    parent[left] = right
                    found.append((ids[i], ids[j]))
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})
    return connect


def near_duplicate_groups(documents: DataFrame, id: str = "doc_id", text: str = "text",
                          words: int = 5, percent: int = 80) -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of a table of documents.

    component_id is the smallest id that links reach from a document, itself
    included; kept marks that document in each group.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "near-duplicates")
    rows = documents.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    sketches = save(rows.mapInArrow(
        _sketches(words), "id long, n_shingles long, digest binary, signature binary, bands array<long>"),
        f"{folder}/sketches")

    filled = sketches.where("n_shingles > 0 AND id IS NOT NULL")
    sets = save(filled.groupBy("digest").agg(F.min("id").alias("node")), f"{folder}/sets")
    chosen = filled.join(sets.select("digest", F.col("node").alias("id")), ["digest", "id"])
    buckets = chosen.select("id", F.explode("bands").alias("bucket")).distinct()
    sizes = buckets.groupBy("bucket").agg(F.min("id").alias("leader"), F.count("*").alias("size"))
    sizes = save(sizes.where("size > 1"), f"{folder}/sizes")
    shared = save(buckets.join(sizes, "bucket"), f"{folder}/buckets")

    wanted = save(shared.select("id").distinct(), f"{folder}/wanted")
    members = save(
        rows.join(wanted, "id").select("id", _shingles(F.col("text"), words).alias("shingles"))
        .join(filled.select("id", "signature"), "id").dropDuplicates(["id"]), f"{folder}/members")

    starred = shared.where("id != leader").select(F.col("leader").alias("a"), F.col("id").alias("b")).distinct()
    links = save(_confirmed(starred, members, percent), f"{folder}/star-links")
    first = save(connected_components(spark, links, f"{folder}/first"), f"{folder}/first-components")

    labelled = shared.join(first.withColumnRenamed("node", "id"), "id", "left").withColumn(
        "component", F.coalesce("component", "id"))
    labelled = save(labelled, f"{folder}/labelled")
    mixed = labelled.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    mixed = save(mixed.where("low < high").select("bucket"), f"{folder}/mixed")
    open_buckets = labelled.join(mixed, "bucket")

    small = open_buckets.where(F.col("size") <= SMALL_BUCKET).select("bucket", "id", "component")
    left = small.select("bucket", F.col("id").alias("a"), F.col("component").alias("a_component"))
    right = small.select("bucket", F.col("id").alias("b"), F.col("component").alias("b_component"))
    pairs = left.join(right, "bucket").where("a < b AND a_component != b_component")
    pairs = pairs.select("a", "b").distinct().join(starred, ["a", "b"], "left_anti")
    more = _confirmed(pairs, members, percent)

    blocks = F.ceil(F.col("size") / BLOCK_DOCUMENTS)
    large = (open_buckets.where(F.col("size") > SMALL_BUCKET)
             .withColumn("own", F.pmod(F.xxhash64("id"), blocks))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
             .select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
                     "id", "component"))
    blocked = (large.join(members, "id").groupBy("bucket", "low", "high")
               .applyInArrow(_block_links(percent), "a long, b long"))
    links = links.union(more).union(blocked)
    groups = save(connected_components(spark, links, f"{folder}/all"), f"{folder}/components")

    # Every copy of a set carries the group of the set's smallest document.
    named = save(sets.join(groups, "node", "left").select(
        "digest", F.coalesce("component", "node").alias("component")), f"{folder}/named")
    result = sketches.select("id", "n_shingles", "digest").join(named, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component"))
    return result.select(
        F.col("id").alias(id), "n_shingles", F.coalesce(component, "id").alias("component_id"),
        F.coalesce(F.coalesce(component, "id") == F.col("id"), F.lit(True)).alias("kept"))
