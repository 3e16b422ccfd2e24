"""Draws documents that resemble a target corpus, by importance resampling.

Features are runs of consecutive words. Hashed into buckets, they are counted
over the whole corpus and over the target; a bucket's gain is the log ratio of
its two smoothed frequencies, in thousandths. A document's weight is its mean
gain. Adding Gumbel noise to the weights and keeping the highest sums draws
documents without replacement, in proportion to their importance. The noise
comes from a digest of the document's id, so every run draws the same ones.

The hash of a run is the CRC-32 of its words joined by single spaces. Each
document is written in that form and scanned once, which gives the checksum of
every prefix. A run's checksum follows from the two prefixes that end where it
begins and where it ends: shifted by the run's length, the first one cancels.

Null, empty and wordless texts have no features and weight 0. Rows that repeat
an id have the same noise and may both be drawn, in no promised order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodshift.llm.components import save
from periodshift.session import work_dir

BUCKETS = 10_000
LEAST_WORDS = 20
#: Bytes of a text, or a few more, whose checksums are derived at once.
BLOCK_BYTES = 1 << 20

# Bytes of words, A-Z in lower case: ASCII letters and digits, and all of non-ASCII characters.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                    for b in range(256))


_SEPARATED = re.compile(rb" [^ ]+")


def _apply(map: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit values, given as the images of their four bytes."""
    return (map[..., 0, values & 255] ^ map[..., 1, values >> 8 & 255]
            ^ map[..., 2, values >> 16 & 255] ^ map[..., 3, values >> 24])


@lru_cache(maxsize=8)
def _shift_maps(place: int) -> np.ndarray:
    """How a CRC-32 changes when d * 64**place zero bytes follow, for d from 0 to 63.

    Following zeros act linearly over GF(2) on the plain remainder, which crc32
    inverts before and after its work.
    """
    bytes_in_place = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if place:
        smaller = _shift_maps(place - 1)
        step = _apply(smaller[1], smaller[63])
    else:
        inverted = 0xFFFFFFFF
        step = np.array([[crc32(b"\0", int(v) ^ inverted) ^ inverted for v in row] for row in bytes_in_place], np.uint32)
    maps = [bytes_in_place]
    while len(maps) < 64:
        maps.append(_apply(step, maps[-1]))
    return np.stack(maps)


def _shifted(checksums: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Checksums of prefixes as they enter those of texts `lengths` bytes longer."""
    place, rest = 0, lengths
    while rest.any():
        maps, digit = _shift_maps(place), rest & 63
        checksums = (maps[digit, 0, checksums & 255] ^ maps[digit, 1, checksums >> 8 & 255]
                     ^ maps[digit, 2, checksums >> 16 & 255] ^ maps[digit, 3, checksums >> 24])
        place, rest = place + 1, rest >> 6
    return checksums


def run_checksums(text: str | None, longest: int) -> Iterator[tuple[int, np.ndarray]]:
    """(words, CRC-32 of the runs of 1 to `longest` words that end there) of each block of a text."""
    content = b" " + (text or "").encode().translate(_WORD_BYTES)
    checksum = at = done = 0
    starts, places = np.zeros(0, np.uint32), np.zeros(0, np.int64)
    while done < len(content):
        # Blocks end before a separator.
        end = content.find(b" ", done + BLOCK_BYTES)
        end = len(content) if end < 0 else end
        block = _SEPARATED.findall(content, done, end)
        done = end
        if not block:
            continue
        prefixes = np.fromiter(accumulate(block, lambda before, word: crc32(word, before), initial=checksum),
                               np.uint32, len(block) + 1)
        ends = at + np.cumsum(np.fromiter(map(len, block), np.int64, len(block)))
        # A word begins after its separator, one byte behind the end of the word before.
        begins = np.concatenate([[at], ends[:-1]]) + 1
        old = starts.size
        starts = np.concatenate([starts, _apply(_shift_maps(0)[1], prefixes[:-1]) ^ np.uint32(crc32(b" "))])
        places = np.concatenate([places, begins])
        found = []
        for words_before in range(longest):
            first = max(0, words_before - old)
            run = slice(old + first - words_before, old + len(block) - words_before)
            found.append(prefixes[1 + first:] ^ _shifted(starts[run], ends[first:] - places[run]))
        yield len(block), np.concatenate(found)
        checksum, at = int(prefixes[-1]), int(ends[-1])
        kept = max(0, starts.size - longest + 1)
        starts, places = starts[kept:], places[kept:]


def feature_counts(documents: DataFrame, text: str = "text", longest: int = 1, buckets: int = BUCKETS) -> DataFrame:
    """(bucket, features) over all texts; each task sends one row per bucket at most."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for content in batch.column(0):
                for _, runs in run_checksums(content.as_py(), longest):
                    counts += np.bincount(runs % buckets, minlength=buckets)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[used])], names=["bucket", "features"])

    return documents.select(text).mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(
        F.sum("features").alias("features"))


def bucket_gains(corpus: DataFrame, target: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Each bucket's log ratio of smoothed frequencies, target to corpus, in whole thousandths."""
    counts = []
    for table in (corpus, target):
        rows = table.toArrow()
        counts.append(np.zeros(buckets))
        counts[-1][rows["bucket"].to_numpy()] = rows["features"].to_numpy()
    s, t = counts
    return np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64)


def weigh(text: Column, gains: np.ndarray, longest: int = 1) -> Column:
    """A struct (n_words, n_features, weight) for a column of whole texts."""
    @F.arrow_udf("struct<n_words:long,n_features:long,weight:long>")
    def weights(texts: pa.Array) -> pa.Array:
        rows = []
        for content in texts:
            n_words = n_features = total = 0
            for words, runs in run_checksums(content.as_py(), longest):
                n_words, n_features = n_words + words, n_features + runs.size
                total += int(gains[runs % gains.size].sum())
            rows.append((n_words, n_features, total // max(1, n_features)))
        columns = zip(*rows, strict=True) if rows else [[]] * 3
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                          names=["n_words", "n_features", "weight"])

    # Otherwise Spark may copy the call to every place that uses its result.
    return weights.asNondeterministic()(text)


def gumbel_noise(id: Column, seed: int) -> Column:
    """Gumbel noise in whole thousandths, drawn from a digest of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))).cast("binary"), 256)
    drawn = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / float(1 << 32)))).cast("long")


def resample(documents: DataFrame, target: DataFrame, percent: int = 10, id: str = "doc_id", text: str = "text",
             longest: int = 1, buckets: int = BUCKETS, least_words: int = LEAST_WORDS, seed: int = 0) -> DataFrame:
    """(id, n_words, n_features, weight, score, rank) of every document.

    percent: share, of the documents with at least `least_words` words, that is
    drawn. rank counts from 1, best first, ties to smaller ids; it is null for
    documents that are not drawn. longest: words in the longest run counted.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "importance-resampling")
    gains = bucket_gains(feature_counts(documents, text, longest, buckets),
                         feature_counts(target, text, longest, buckets), buckets)
    weighed = documents.select(F.col(id).alias("id"), weigh(F.col(text), gains, longest).alias("found"))
    scored = save(weighed.select("id", "found.*", (F.col("found.weight") + gumbel_noise(F.col("id"), seed)).alias("score"),
                                 (F.col("found.n_words") >= least_words).alias("eligible")), f"{folder}/scored")
    drawn = scored.where("eligible").count() * percent // 100

    # Sorted rows know their place in their partition; the partitions' sizes give the rest.
    place = F.monotonically_increasing_id()
    ordered = save(scored.orderBy(F.desc("eligible"), F.desc("score"), "id").withColumn("place", place), f"{folder}/ordered")
    part = F.shiftright("place", 33).alias("part")
    sizes = ordered.groupBy(part).count().orderBy("part").collect()
    before = [0, *accumulate(row["count"] for row in sizes)]
    offsets = spark.createDataFrame([(r["part"], b) for r, b in zip(sizes, before)], "part long, before long")
    rank = F.col("before") + F.col("place") % F.lit(1 << 33) + 1
    return ordered.withColumn("part", part).join(F.broadcast(offsets), "part").select(
        F.col("id").alias(id), "n_words", "n_features", "weight", "score",
        F.when(F.col("eligible") & (rank <= drawn), rank).alias("rank"))
