"""Byte-level BPE encoding and decoding of text columns.

A word is encoded in linear time instead of by repeated merging. One
Aho-Corasick pass finds every vocabulary token in the word; the encoder then
walks from left to right, taking the longest token that may stand next to the
one before it and stepping back when none fits. Two tokens may be neighbours
when no merge would have joined across their boundary; that answer is kept in
a pair table. A sequence in which all neighbours are compatible is exactly
what the merges produce. Decoding gathers bytes through an offset table.

Null texts encode to no ids, as empty ones do. Special tokens written inside a
text become their own id, as the tokenizer file says.
"""

from __future__ import annotations

import hashlib
import json
import re
import sys
from array import array
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How byte-level BPE splits a text into words before merging.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The same split for texts of plain Latin characters, which `re` matches faster.
LATIN = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
LATIN_WORDS = re.compile(
    rf" ?[{LATIN}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[0-9]+| ?[^\s{LATIN}0-9]+|\s+(?!\S)|\s+")
NOT_LATIN = re.compile(rf"[^\t\n\r -~{LATIN}]")

#: Words and pairs remembered in each Python worker; recomputed when forgotten.
WORD_CACHE = 300_000
PAIR_CACHE = 500_000
CACHED_WORD_CHARS = 64


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a vocabulary file.

    Printable bytes stand for themselves; the others take the code points from
    256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1),
             *range(ord("®"), ord("ÿ") + 1)]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def split_words(text: str) -> list[str]:
    """The words of a text; joined, they are the text again."""
    return (WORDS if NOT_LATIN.search(text) else LATIN_WORDS).findall(text)


class BytePairTokenizer:
    """Encodes and decodes with the vocabulary of one tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        to_byte = byte_characters()
        ids = spec["model"]["vocab"]
        raw = {token: bytes(to_byte[c] for c in token) for token in ids
               if all(c in to_byte for c in token)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special = special
        self._special_split = (regex.compile(
            "(" + "|".join(regex.escape(t) for t in sorted(special, key=len, reverse=True)) + ")")
            if special else None)

        self._rank = {ids[t]: -1 for t, b in raw.items() if len(b) == 1}
        self._halves: dict[int, tuple[int, int]] = {}
        self._merge_rank: dict[tuple[int, int], int] = {}
        self._neighbours: dict[tuple[int, int], bool] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair, whole = (ids[left], ids[right]), ids[left + right]
            self._merge_rank[pair] = rank
            # A token that the merges never build from its own bytes is no candidate.
            if (whole not in self._rank and pair[0] in self._rank and pair[1] in self._rank
                    and self._boundary_holds(*pair, before=rank)):
                self._rank[whole], self._halves[whole] = rank, pair

        self._matcher = ahocorasick.Automaton()
        for token, content in raw.items():
            if ids[token] in self._rank:
                self._matcher.add_word(content.decode("latin-1"), (len(content), ids[token]))
        self._matcher.make_automaton()

        contents = {ids[t]: b for t, b in raw.items()} | {i: t.encode() for t, i in special.items()}
        size = max(contents, default=-1) + 1
        pieces = [contents.get(i, b"") for i in range(size)]
        self._offsets = np.zeros(size + 1, dtype=np.int64)
        np.cumsum([len(p) for p in pieces], out=self._offsets[1:])
        self._bytes = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        self._words = _Words(self)

    def _boundary_holds(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether no merge joins across the boundary of two tokens.

        Goes back in time: undoes the later of the two tokens' last merges and
        asks each time whether the pieces then touching would have merged first.
        Among equal merges the leftmost comes first.
        """
        limit = len(self._merge_rank) if before is None else before
        while True:
            if self._merge_rank.get((left, right), limit) < limit:
                return False
            left_rank, right_rank = self._rank[left], self._rank[right]
            if left_rank > right_rank:
                limit, left = left_rank, self._halves[left][1]
            elif right_rank >= 0:
                limit, right = right_rank + 1, self._halves[right][0]
            else:
                return True

    def _fits(self, left: int, right: int) -> bool:
        pair = (left, right)
        known = self._neighbours.get(pair)
        if known is None:
            if len(self._neighbours) >= PAIR_CACHE:
                self._neighbours.clear()
            known = self._neighbours[pair] = self._boundary_holds(left, right)
        return known

    def encode_word(self, word: str) -> list[int]:
        """The ids of one word, found by longest matches with stepping back."""
        content = word.encode().decode("latin-1")
        end = len(content)
        starts: list[list[tuple[int, int]]] = [[] for _ in content]
        for last, match in self._matcher.iter(content):
            starts[last + 1 - match[0]].append(match)  # ascending length
        dead = set()
        path: list[int] = []
        begins: list[int] = []
        at, before, known = 0, -1, self._neighbours
        while at < end:
            options = starts[at]
            while options:
                length, token = options.pop()
                if at + length in dead:
                    continue
                if before < 0 or known.get((before, token)) or self._fits(before, token):
                    path.append(token)
                    begins.append(at)
                    at += length
                    before = token
                    break
            else:
                dead.add(at)
                if not path:
                    raise ValueError("the vocabulary lacks a byte of this text")
                path.pop()
                at = begins.pop()
                before = path[-1] if path else -1
        return path

    def encode(self, text: str | None) -> bytes:
        """The ids of a whole text as little-endian unsigned 32-bit integers."""
        if not text:
            return b""
        self._words.trim()
        packed = self._words.__getitem__
        if self._special_split is None or not self._special_split.search(text):
            return b"".join(map(packed, split_words(text)))
        parts = []
        for i, part in enumerate(self._special_split.split(text)):
            if i % 2:
                parts.append(pack_ids([self._special[part]]))
            else:
                parts.extend(map(packed, split_words(part)))
        return b"".join(parts)

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids; bytes that are no UTF-8 become U+FFFD."""
        ids = np.frombuffer(packed or b"", dtype="<u4")
        if ids.size == 0:
            return ""
        begins = self._offsets[ids]
        lengths = self._offsets[ids + np.uint32(1)] - begins
        shift = begins - (np.cumsum(lengths) - lengths)
        where = np.repeat(shift, lengths)
        where += np.arange(where.size)
        return self._bytes[where].tobytes().decode("utf-8", errors="replace")


def pack_ids(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit integers."""
    packed = array("I", ids)
    if sys.byteorder == "big":
        packed.byteswap()
    return packed.tobytes()


class _Words(dict):
    """Packed ids by word, filled as words are asked for."""

    def __init__(self, tokenizer: BytePairTokenizer):
        super().__init__()
        self._tokenizer = tokenizer

    def __missing__(self, word: str) -> bytes:
        packed = pack_ids(self._tokenizer.encode_word(word))
        if len(word) <= CACHED_WORD_CHARS and len(self) < 2 * WORD_CACHE:
            self[word] = packed
        return packed

    def trim(self) -> None:
        if len(self) > WORD_CACHE:
            self.clear()


@lru_cache(maxsize=4)
def tokenizer(path: str) -> BytePairTokenizer:
    """The tokenizer of a file, loaded once in each Python process."""
    return BytePairTokenizer(path)


def encode_text(text: Column, path: str) -> Column:
    """The token ids of a text column, packed as little-endian 32-bit integers.

    path: a byte-level BPE tokenizer file that every executor can read.
    """
    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        own = tokenizer(path)
        return pa.array([own.encode(t.as_py()) for t in texts], pa.binary())

    return encode(text)


def decode_ids(packed: Column, path: str) -> Column:
    """The text of a column of packed token ids; null decodes to empty text."""
    @F.arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        own = tokenizer(path)
        return pa.array([own.decode(i.as_py()) for i in ids], pa.string())

    return decode(packed)


def encode_and_check(text: Column, path: str) -> Column:
    """A struct (ids, decoded_sha256): packed token ids, and the digest of what they decode to.

    One Python worker a task does both, so the tokenizer is held once and the
    decoded text never leaves it. The digest is that of the text in UTF-8, in
    lower-case hex digits as `sha2` writes them.
    """
    @F.arrow_udf("struct<ids:binary,decoded_sha256:string>")
    def both(texts: pa.Array) -> pa.Array:
        own = tokenizer(path)
        ids = [own.encode(t.as_py()) for t in texts]
        digests = [hashlib.sha256(own.decode(i).encode()).hexdigest() for i in ids]
        return pa.StructArray.from_arrays(
            [pa.array(ids, pa.binary()), pa.array(digests, pa.string())], names=["ids", "decoded_sha256"])

    # Otherwise Spark may copy the call to every place that uses its result.
    return both.asNondeterministic()(text)


def count_ids(packed: Column) -> Column:
    """How many ids a packed column holds."""
    return (F.octet_length(packed) / 4).cast("long")
