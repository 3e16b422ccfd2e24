"""Token ids of a corpus in compact binary files that can be searched in place.

Each file is a shard: the ids of consecutive documents as a wavelet matrix. The
matrix stores one plane of bits per bit of an id; in each plane the ids are those
of the plane above, zeros first. Counts of ones at regular places let it find any
token, count a token's occurrences before a place and find the n-th occurrence
without unpacking the file, in about as many bits per token as its ids have.

File layout, little-endian: the magic `WVLT0001`, then as unsigned 64-bit
integers the numbers of documents, tokens and planes; the documents' ids (signed)
and token counts; the zeros in each plane; for each plane, from the highest bit
down, its bits and the number of ones before every 64 bytes.

Files are written by tasks under names of their own. A table of shards, written
when all tasks are done, says which files count, so those of a lost or repeated
task are never read. Documents are in ascending order of id, and every one ends
with an end token. Null texts hold that token alone.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import islice
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from periodshift.llm.bpe import CACHED_WORD_CHARS, byte_characters, pack_ids, split_words
from periodshift.llm.components import save
from periodshift.session import work_dir

MAGIC = b"WVLT0001"
#: A shard is closed once it holds this many tokens.
SHARD_TOKENS = 1 << 22
#: Bytes of a plane between two stored counts of ones.
STEP = 64
#: Words whose ids a Python worker remembers; when full, it forgets the older half.
WORD_CACHE = 1_000_000


class WaveletMatrix:
    """A sequence of ids as planes of bits."""

    def __init__(self, size: int, zeros: np.ndarray, planes: list[np.ndarray], ones: list[np.ndarray]):
        self.size, self.zeros, self.planes, self.ones = size, zeros, planes, ones

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        width = max(1, int(ids.max(initial=0)).bit_length())
        level = ids.astype(np.uint16 if width <= 16 else np.uint32)
        zeros, planes, ones = [], [], []
        for bit in reversed(range(width)):
            plane = np.packbits(level & (1 << bit) != 0, bitorder="little")
            planes.append(plane)
            ones.append(_ones_before(plane))
            low, high = _chosen(level, ~plane), _chosen(level, plane)
            zeros.append(low.size)
            level = np.concatenate([low, high])
        return cls(len(ids), np.array(zeros, dtype="<u8"), planes, ones)

    def _rank(self, plane: int, at: int) -> int:
        """Ones before a place in a plane."""
        block = at // (8 * STEP)
        bits = self.planes[plane][block * STEP: at // 8 + 1]
        whole, rest = bits[: at // 8 - block * STEP], at % 8
        extra = int(bits[-1] & ((1 << rest) - 1)).bit_count() if rest else 0
        return int(self.ones[plane][block]) + int(np.bitwise_count(whole).sum()) + extra

    def access(self, at: int) -> int:
        """The id at a place."""
        found = 0
        for plane, zeros in enumerate(self.zeros):
            bit = int(self.planes[plane][at // 8] >> (at % 8) & 1)
            before = self._rank(plane, at)
            at = int(zeros) + before if bit else at - before
            found = found << 1 | bit
        return found

    def rank(self, token: int, end: int) -> int:
        """Occurrences of a token before a place."""
        if token >> len(self.planes):
            return 0
        begin = 0
        for plane, zeros in enumerate(self.zeros):
            before = self._rank(plane, begin), self._rank(plane, end)
            if token >> (len(self.planes) - 1 - plane) & 1:
                begin, end = int(zeros) + before[0], int(zeros) + before[1]
            else:
                begin, end = begin - before[0], end - before[1]
        return end - begin

    def select(self, token: int, number: int) -> int:
        """The place of a token's occurrence, numbered from 0; -1 if there is none."""
        if self.rank(token, self.size) <= number:
            return -1
        low, high = 0, self.size
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle) > number else (middle, high)
        return low

    def ids(self) -> np.ndarray:
        """All ids in order, from the lowest plane up."""
        level = np.zeros(self.size, dtype=np.uint16 if len(self.planes) <= 16 else np.uint32)
        for place, (zeros, plane) in enumerate(zip(self.zeros[::-1], self.planes[::-1], strict=True)):
            is_one = np.unpackbits(plane, count=self.size, bitorder="little").astype(bool)
            above = np.empty_like(level)
            above[~is_one] = level[:int(zeros)]
            above[is_one] = level[int(zeros):] | level.dtype.type(1 << place)
            level = above
        return level.astype("<u4")


def _chosen(values: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """The values whose bit is set. Arrow filters by packed bits, faster than NumPy by booleans."""
    mask = pa.Array.from_buffers(pa.bool_(), values.size, [None, pa.py_buffer(bits)])
    return pa.array(values).filter(mask).to_numpy()


def _ones_before(plane: np.ndarray) -> np.ndarray:
    counts = np.add.reduceat(np.bitwise_count(plane), np.arange(0, plane.size, STEP), dtype=np.uint32) if plane.size else []
    return np.concatenate([[0], np.cumsum(counts)]).astype("<u4")


def shard_bytes(documents: np.ndarray, lengths: np.ndarray, ids: np.ndarray) -> bytes:
    """One shard file."""
    matrix = WaveletMatrix.build(ids)
    head = np.array([len(documents), len(ids), len(matrix.planes)], dtype="<u8")
    parts = [head, documents.astype("<i8"), lengths.astype("<u8"), matrix.zeros]
    parts += [x for pair in zip(matrix.planes, matrix.ones, strict=True) for x in pair]
    return MAGIC + b"".join(p.tobytes() for p in parts)


def read_shard(content: bytes) -> tuple[np.ndarray, np.ndarray, WaveletMatrix]:
    """Document ids, token counts and the wavelet matrix of one shard file."""
    if content[:8] != MAGIC:
        raise ValueError("not a token file")
    at = 8

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        found = np.frombuffer(content, dtype=kind, count=count, offset=at)
        at += found.nbytes
        return found
    n_documents, size, width = map(int, take("<u8", 3))
    documents, lengths, zeros = take("<i8", n_documents), take("<u8", n_documents), take("<u8", width)
    n_bytes = -(-size // 8)
    pairs = [(take("u1", n_bytes), take("<u4", -(-n_bytes // STEP) + 1)) for _ in range(width)]
    return documents, lengths, WaveletMatrix(size, zeros, [p for p, _ in pairs], [o for _, o in pairs])


class LibraryEncoder(dict):
    """Packed token ids by the tokenizers library, whose model sees each word once.

    Byte-level tokenizers encode words independently of each other. The words
    encoded so far and their ids are the entries of this dictionary.
    """

    def __init__(self, path: str):
        super().__init__()
        from tokenizers import Tokenizer
        self._library = Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self._model = self._library.model
        self._special = [t.content for t in self._library.get_added_tokens_decoder().values()]
        self._characters = {byte: character for character, byte in byte_characters().items()}

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self._special):
            return pack_ids(self._library.encode(text, add_special_tokens=False).ids)
        if len(self) > WORD_CACHE:
            for word in list(islice(self, len(self) // 2)):
                del self[word]
        return b"".join(map(self.__getitem__, split_words(text)))

    def __missing__(self, word: str) -> bytes:
        written = word.encode().decode("latin-1").translate(self._characters)
        packed = pack_ids([token.id for token in self._model.tokenize(written)])
        if len(word) <= CACHED_WORD_CHARS:
            self[word] = packed
        return packed


@lru_cache(maxsize=2)
def _encoder(path: str) -> LibraryEncoder:
    return LibraryEncoder(path)


def _located(spark: SparkSession, folder: str) -> str:
    """A folder with the file system that Spark finds it on, which a plain path leaves open."""
    mark = save(spark.range(1).coalesce(1), f"{folder}/place")
    return unquote(mark.inputFiles()[0].rsplit("/place/", 1)[0])


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


def _writer(folder: str, path: str, end_token: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        end = pack_ids([end_token])
        documents: list[int] = []
        packed: list[bytes] = []

        def close() -> pa.RecordBatch:
            name = f"{uuid.uuid4().hex}.tokens"
            lengths = np.array([len(p) // 4 for p in packed])
            content = shard_bytes(np.array(documents), lengths, np.frombuffer(b"".join(packed), dtype="<u4"))
            store.create_dir(base, recursive=True)
            with store.open_output_stream(f"{base}/{name}") as file:
                file.write(content)
            made = pa.RecordBatch.from_pydict({
                "file": [name], "first_id": pa.array([documents[0]], pa.int64()),
                "n_documents": pa.array([len(documents)], pa.int64()),
                "n_tokens": pa.array([int(lengths.sum())], pa.int64())})
            documents.clear()
            packed.clear()
            return made

        encode, waiting = _encoder(path).encode, 0
        for batch in batches:
            for id_, text in zip(batch["id"], batch["text"], strict=True):
                documents.append(id_.as_py())
                packed.append(encode(text.as_py() or "") + end)
                waiting += len(packed[-1]) // 4
                if waiting >= SHARD_TOKENS:
                    yield close()
                    waiting = 0
        if documents:
            yield close()
    return write


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_token: int,
                      id: str = "doc_id", text: str = "text") -> DataFrame:
    """Write shards to a shared folder and return the table of shards.

    Its columns are file, first_id, n_documents, n_tokens and start, the number of
    tokens in all shards before. tokenizer: a byte-level file of the tokenizers
    library that every executor can read. Rows without an id are left out.
    """
    folder = _located(documents.sparkSession, folder)
    rows = documents.where(F.col(id).isNotNull()).select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    shards = save(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        _writer(folder, tokenizer, end_token), "file string, first_id long, n_documents long, n_tokens long"),
        f"{folder}/written")
    # One row per few million tokens, so the running sum is over a short table.
    before = Window.orderBy("first_id", "file").rowsBetween(Window.unboundedPreceding, -1)
    return save(shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0))), f"{folder}/shards")


def _per_shard(shards: DataFrame, folder: str, read, schema: str) -> DataFrame:
    """Apply a function of (shard row, file content) that yields record batches."""
    folder = _located(shards.sparkSession, folder)

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _store(folder)
        for batch in batches:
            for shard in batch.to_pylist():
                with store.open_input_stream(f"{base}/{shard['file']}") as file:
                    yield from read(shard, file.read())
    return shards.repartition(max(1, min(shards.count(), 10_000))).mapInArrow(each, schema)


def read_documents(shards: DataFrame, folder: str) -> DataFrame:
    """(id, start, n_tokens, token_ids) of every document, from the files.

    token_ids are packed as little-endian unsigned 32-bit integers.
    """
    def read(shard: dict, content: bytes) -> Iterator[pa.RecordBatch]:
        documents, lengths, matrix = read_shard(content)
        ids = matrix.ids().tobytes()
        ends = np.cumsum(lengths.astype(np.int64))
        begins = ends - lengths.astype(np.int64)
        for low in range(0, len(documents), 1000):
            part = slice(low, low + 1000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(documents[part], pa.int64()), pa.array(shard["start"] + begins[part], pa.int64()),
                 pa.array(lengths[part].astype(np.int64)),
                 pa.array([ids[4 * b: 4 * e] for b, e in zip(begins[part], ends[part], strict=True)], pa.binary())],
                names=["id", "start", "n_tokens", "token_ids"])
    return _per_shard(shards, folder, read, "id long, start long, n_tokens long, token_ids binary")


def find_token(shards: DataFrame, folder: str, token: int) -> DataFrame:
    """(place) of every occurrence of a token in the whole corpus, found without unpacking."""
    def read(shard: dict, content: bytes) -> Iterator[pa.RecordBatch]:
        matrix = read_shard(content)[2]
        places = [shard["start"] + matrix.select(token, i) for i in range(matrix.rank(token, matrix.size))]
        yield pa.RecordBatch.from_arrays([pa.array(places, pa.int64())], names=["place"])
    return _per_shard(shards, folder, read, "place long")


def new_folder(documents: DataFrame) -> str:
    """A new folder for token files in the shared work folder."""
    return work_dir(documents.sparkSession, "token-files")
