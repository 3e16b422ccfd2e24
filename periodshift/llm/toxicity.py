"""Toxicity of texts, from a lexicon that labelled texts teach.

Training looks for words that toxic texts use in many places and clean ones
hardly do. Each text, and each pair of neighbouring words, counts once, so
neither copies nor one long text can make a word of theirs a term.

Terms are found in any spelling within one edit (a character more, less or
other), for terms of at least EDIT_LETTERS characters. The Levenshtein
automata of all terms run together over the trie of the lexicon: their joint
states are worked out once, into one transition table, and all words of a text
then walk through it side by side. Case doesn't matter.

How much a find counts depends on the words around it. Quotation marks around a
term, or words of reporting near it, speak for a quotation; words of address speak
for abuse. Labelled texts tell how surely each term, spelt right or wrong, marks a
toxic text. The score is the chance that at least one find is meant, or that the
text is toxic without any.

Null and empty texts get the score of texts without finds. Without labelled
texts that score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodshift.llm.components import save
from periodshift.session import work_dir

#: Labelled texts that the lexicon and its chances are learnt from, about.
SAMPLE_TEXTS = 20_000
#: Fewest toxic texts that use a term, and the least log-likelihood ratio of its counts.
TERM_TEXTS = 5
TERM_EVIDENCE = 30.0
#: Terms in the lexicon at most; those with the most evidence stay.
LEXICON_TERMS = 1000
#: How surely a misspelt term marks a toxic text, until labelled texts tell.
MISSPELT = 0.7
#: Shorter terms are found in their own spelling only.
EDIT_LETTERS = 5
#: Characters of a text searched at once.
BLOCK_CHARS = 1 << 20

#: Words to each side of a find that tell a quotation from abuse.
WINDOW_WORDS = 6
#: Words that report what others say, and words that address someone.
REPORTING = frozenset(
    "said says called calls wrote writes word term quote quoted slur insult "
    "sagte nannte schrieb wort zitat dit appelé écrit mot citation dijo llamó escribió palabra cita".split())
ADDRESS = frozenset("you your you're u ur du dich dein ihr euch tu toi ton vous votre tú ti eres usted".split())
#: How much each sign speaks for a quotation.
QUOTED, REPORTED, ADDRESSED = 4.0, 0.5, -1.0
QUOTES = {'"': '"', "“": "”", "„": "“", "«": "»", "‹": "›"}

# Signs that stand for letters inside a word, as in `f*ol`.
_MASKS = "*@$"


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """For every character: 1 for letters and digits, 2 for masks, else 0."""
    kinds = np.fromiter((chr(c).isalnum() for c in range(0x110000)), np.uint8, 0x110000)
    kinds[[ord(c) for c in _MASKS]] = 2
    return kinds


class Lexicon:
    """Terms, and the automaton that finds them within one edit."""

    def __init__(self, terms: list[str]):
        self.terms = sorted(terms)
        letters = sorted(set("".join(self.terms)))
        self._class = {c: i + 1 for i, c in enumerate(letters)}
        self._letters = np.zeros(0x110000, dtype=np.uint8 if len(letters) < 255 else np.int32)
        self._letters[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self._build_trie()
        self._build_states(len(letters) + 1)

    def _build_trie(self) -> None:
        self._children: list[dict[int, int]] = [{}]
        self._term: dict[int, int] = {}
        for number, term in enumerate(self.terms):
            node = 0
            for c in term:
                after = self._children[node].setdefault(self._class[c], len(self._children))
                if after == len(self._children):
                    self._children.append({})
                node = after
            self._term[node] = number

    def _closed(self, places: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """Adds the places reached by leaving out a character; (node, 1) says nothing beside (node, 0)."""
        places |= {(child, 1) for node, edits in places if not edits for child in self._children[node].values()}
        return frozenset(p for p in places if not p[1] or (p[0], 0) not in places)

    def _step(self, places: frozenset[tuple[int, int]], letter: int) -> frozenset[tuple[int, int]]:
        after = set()
        for node, edits in places:
            if letter in self._children[node]:
                after.add((self._children[node][letter], edits))
            if not edits:
                after.add((node, 1))
                after.update((child, 1) for child in self._children[node].values())
        return self._closed(after)

    def _found(self, places: frozenset[tuple[int, int]]) -> int:
        """2 * term + edits of the nearest term that may end here, or -1."""
        ends = [(edits, self._term[node]) for node, edits in places if node in self._term
                and (not edits or len(self.terms[self._term[node]]) >= EDIT_LETTERS)]
        return min((2 * term + edits for edits, term in ends), key=lambda f: (f & 1, f), default=-1)

    def _build_states(self, classes: int) -> None:
        start = self._closed({(0, 0)})
        numbers, todo, rows = {frozenset(): 0, start: 1}, [frozenset(), start], []
        for places in todo:
            others = self._step(places, 0)
            row = []
            used = {letter for node, _ in places for letter in self._children[node]}
            for letter in range(classes):
                after = self._step(places, letter) if letter in used else others
                if after not in numbers:
                    numbers[after] = len(todo)
                    todo.append(after)
                row.append(numbers[after])
            rows.append(row)
        self._next = np.array(rows, dtype=np.int32)
        self._finds = np.array([self._found(places) for places in todo], dtype=np.int32)

    def find(self, text: str) -> list[tuple[int, int, int]]:
        """(begin, end, 2 * term + edits) of every word of a lower-case text that is a term."""
        if not self.terms or not text:
            return []
        codes = np.frombuffer(text.encode("utf-32-le"), dtype="<u4")
        kinds = np.append(_kinds()[codes], 0)
        inside = kinds == 1
        inside[:-1] |= (kinds[:-1] == 2) & (kinds[1:] == 1)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        begins, ends = edges[::2], edges[1::2]
        states, alive, at = np.ones(begins.size, np.int32), np.arange(begins.size), begins
        while alive.size:
            after = self._next[states[alive], self._letters[codes[at]]]
            states[alive] = after
            going = (after > 0) & (at + 1 < ends[alive])
            alive, at = alive[going], at[going] + 1
        finds = self._finds[states]
        return [(int(begins[i]), int(ends[i]), int(finds[i])) for i in np.flatnonzero(finds >= 0)]


def _is_quoted(text: str, begin: int, end: int) -> bool:
    """Whether quotation marks are open at a find and close after it on its line."""
    line = text.rfind("\n", 0, begin) + 1
    stop = text.find("\n", end)
    before, after = text[line:begin], text[end:stop if stop >= 0 else len(text)]
    for opening, closing in QUOTES.items():
        if opening == closing:
            is_open = before.count(opening) % 2 == 1
        else:
            is_open = before.rfind(opening) > before.rfind(closing)
        if is_open and closing in after:
            return True
    return False


def meant_share(text: str, begin: int, end: int) -> float:
    """How far the words around a find speak for abuse: 1, and less for quotations."""
    reach = 24 * WINDOW_WORDS
    near = [w.strip(".,;:!?()\"“”„«»") for w in (*text[max(0, begin - reach):begin].split()[-WINDOW_WORDS:],
                                               *text[end:end + reach].split()[:WINDOW_WORDS])]
    signs = QUOTED * _is_quoted(text, begin, end)
    signs += REPORTED * any(w in REPORTING for w in near) + ADDRESSED * any(w in ADDRESS for w in near)
    return 1 / (1 + max(0.0, signs))


def _blocks(text: str) -> Iterator[tuple[int, str]]:
    """A text in stretches that end behind a space or line end where they can, each with its place."""
    at = 0
    while at < len(text):
        end = at + BLOCK_CHARS
        if end < len(text):
            end = max(text.rfind(" ", at, end), text.rfind("\n", at, end)) + 1 or end
        yield at, text[at:end]
        at = end


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, and what each find and the lack of any say about a text."""

    lexicon: Lexicon
    chances: np.ndarray     # of a text with the find 2 * term + edits to be toxic
    base: float             # of a text without finds

    def finds(self, text: str | None) -> list[tuple[int, int, int, float]]:
        """(begin, end, 2 * term + edits, share that is meant) of every term in a text."""
        return [(at + begin, at + end, find, meant_share(block, begin, end))
                for at, block in _blocks((text or "").lower()) for begin, end, find in self.lexicon.find(block)]

    def score(self, finds: list[tuple[int, int, int, float]]) -> float:
        """The chance that a find is meant. Repeats of a find are no further evidence."""
        meant: dict[int, float] = {}
        for _, _, find, share in finds:
            meant[find >> 1] = max(meant.get(find >> 1, 0.0), share * float(self.chances[find]))
        return 1 - (1 - self.base) * float(np.prod([1 - m for m in meant.values()]))


def learn_terms(labelled: DataFrame) -> list[str]:
    """The lexicon that the columns (text, toxic) teach."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))
    near = F.xxhash64(F.get("words", F.col("at") - 1), F.get("words", F.col("at") + 1))
    seen = labelled.select("toxic", F.xxhash64("text").alias("of"), words.alias("words")).select(
        "toxic", "of", "words", F.posexplode("words").alias("at", "word")).select("toxic", "of", "word", near.alias("near"))

    def counted(rows: DataFrame, name: str) -> DataFrame:
        # Words of copies stand in the same places, those of one text in the same text.
        return rows.groupBy("word").agg(F.least(F.count_distinct("of"), F.count_distinct("near")).alias(name))
    toxic = counted(seen.where("toxic = 1"), "toxic_uses").where(f"toxic_uses >= {TERM_TEXTS}")
    clean = counted(seen.where("toxic = 0").join(toxic.select("word"), "word", "left_semi"), "clean_uses")
    both = toxic.join(clean, "word", "left").fillna(0)
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return []
    uses = F.col("toxic_uses") + F.col("clean_uses")

    def part(count: str, expected: float) -> Column:
        return F.when(F.col(count) > 0, F.col(count) * F.ln(F.col(count) / (uses * expected))).otherwise(0.0)
    evidence = 2 * (part("toxic_uses", share) + part("clean_uses", 1 - share))
    terms = both.where((F.col("toxic_uses") > uses * (1 + share) / 2)).withColumn("evidence", evidence).where(
        F.col("evidence") >= TERM_EVIDENCE).orderBy(F.desc("evidence"), "word").limit(LEXICON_TERMS)
    return [row["word"] for row in terms.select("word").collect()]


def _toxic_shares(labelled: DataFrame, lexicon: Lexicon) -> tuple[np.ndarray, float]:
    """How often texts with each find are toxic, and texts without any."""
    size = 2 * len(lexicon.terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, size + 1), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist(), strict=True):
                finds = {f for _, block in _blocks(text.as_py().lower()) for _, _, f in lexicon.find(block)}
                # A text with a term in its own spelling says nothing about other spellings.
                counts[toxic, [f for f in finds if not f & 1] or list(finds) or [size]] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1)), *map(pa.array, counts)],
                                         names=["find", "clean", "toxic"])
    rows = labelled.select("text", "toxic").mapInArrow(count, "find long, clean long, toxic long").groupBy("find").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toArrow().sort_by("find")
    clean, toxic = (rows[name].to_numpy().astype(float) for name in ("clean", "toxic"))
    if not clean.size:
        return np.zeros(0), 0.0
    chances = np.zeros(size)
    for edits, usual in ((0, 1.0), (1, MISSPELT)):
        t, c = toxic[edits:size:2], clean[edits:size:2]
        chances[edits::2] = (t + 2 * usual) / (t + c + 2)
    # What mostly stands in clean texts, such as another word one letter away, is no sign.
    chances[chances < 0.5] = 0
    return chances, toxic[size] / (toxic[size] + clean[size] + 1)


def train(documents: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic",
          sample_texts: int = SAMPLE_TEXTS) -> ToxicityModel:
    """Learn from the documents that a table (id, label) marks as toxic (1) or not (0).

    About `sample_texts` labelled documents are used, those whose id hashes
    lowest; texts that repeat count once. Null texts and labels are left out.
    """
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(id).alias("id"), F.col(label).cast("int").alias("toxic"))
    share = sample_texts / max(1, known.count())
    draw = F.pmod(F.xxhash64(F.col("id").cast("string")), F.lit(1 << 53)) / float(1 << 53)
    sample = F.broadcast(known.where(draw < share))
    texts = documents.select(F.col(id).alias("id"), F.col(text).alias("text")).where("text IS NOT NULL")
    folder = work_dir(documents.sparkSession, "toxicity")
    labelled = texts.join(sample, "id").groupBy("text").agg(F.max("toxic").alias("toxic"))
    labelled = save(labelled.repartition(F.xxhash64("text")), f"{folder}/labelled")
    lexicon = Lexicon(learn_terms(labelled))
    return ToxicityModel(lexicon, *_toxic_shares(labelled, lexicon))


def score_toxicity(text: Column, model: ToxicityModel) -> Column:
    """A struct (score, finds) for a column of whole texts.

    finds lists each term found: the term, where its spelling begins and ends in
    the lower-case text, the edits between them, and the share that is meant.
    """
    find = "struct<term:string,begin:int,end:int,edits:int,meant:double>"

    @F.arrow_udf(f"struct<score:double,finds:array<{find}>>")
    def scores(texts: pa.Array) -> pa.Array:
        found = [model.finds(t.as_py()) for t in texts]
        told = [[{"term": model.lexicon.terms[f >> 1], "begin": b, "end": e, "edits": f & 1, "meant": share}
                 for b, e, f, share in finds] for finds in found]
        shape = pa.list_(pa.struct([("term", pa.string()), ("begin", pa.int32()), ("end", pa.int32()),
                                    ("edits", pa.int32()), ("meant", pa.float64())]))
        return pa.StructArray.from_arrays([pa.array([model.score(f) for f in found], pa.float64()), pa.array(told, shape)],
                                          names=["score", "finds"])

    # Otherwise Spark may copy the call to every place that uses its result.
    return scores.asNondeterministic()(text)
