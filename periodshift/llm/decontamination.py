"""Benchmark decontamination with a positional inverted index.

Every test item is cut into phrases: each run of `width` consecutive words, or
the whole item when it is shorter. The index holds postings (word, document,
position). A phrase is looked up from its rarest word: each posting of that
word, moved back by the word's offset in the phrase, is a place where the phrase
could begin; the second rarest word must stand at its own offset there, and what
is left is compared word by word. Only the postings of rarest words are ever
joined, so frequent words cost nothing.

Words are runs of ASCII letters, digits and all non-ASCII characters; ASCII
letters compare in lower case. Null texts have no words, match nothing and stay
in the result. Document ids are unique; rows that repeat an id share one result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodshift.llm.components import save
from periodshift.llm.text import ascii_lower
from periodshift.operators.sizing import broadcast_if_small
from periodshift.session import work_dir

#: Phrases looked up in one pass over the documents; their table is broadcast.
PHRASES_PER_PASS = 100_000


def words_of(text: Column) -> Column:
    """The words of a text, as an array; null has none."""
    lowered = ascii_lower(F.coalesce(text, F.lit("")))
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def test_phrases(items: DataFrame, item: str, text: str, width: int) -> DataFrame:
    """(item, phrase, phrase_words) for every phrase of every item."""
    words = items.select(F.col(item).alias("item"), words_of(F.col(text)).alias("words")).where("size(words) > 0")
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("words") - width + 1)))
    cut = words.select("item", "words", start.alias("start")).select(
        "item", F.slice("words", F.col("start"), F.lit(width)).alias("phrase_words"))
    return cut.select("item", F.array_join("phrase_words", " ").alias("phrase"), "phrase_words").distinct()


def _postings(documents: DataFrame) -> DataFrame:
    """(id, words, at, word): one row per word of each document, positions from 1."""
    return documents.select("id", "words", F.posexplode("words").alias("at", "word")).withColumn(
        "at", F.col("at") + 1)


def _rarest(phrases: DataFrame, documents: DataFrame, folder: str) -> DataFrame:
    """Each phrase with its rarest and second rarest word and their offsets.

    Rarity is the number of postings in all documents.
    """
    terms = save(phrases.select(F.explode("phrase_words").alias("word")).distinct(), f"{folder}/terms")
    counted = (_postings(documents).join(broadcast_if_small(terms), "word")
               .groupBy("word").agg(F.count("*").alias("postings")))
    counted = save(counted, f"{folder}/term-counts")
    placed = phrases.select("phrase", F.posexplode("phrase_words").alias("offset", "word"))
    ranked = placed.join(counted, "word", "left").groupBy("phrase").agg(F.array_sort(F.collect_list(
        F.struct(F.coalesce("postings", F.lit(0)).alias("postings"), "offset", "word"))).alias("by_rarity"))
    return ranked.where(F.col("by_rarity")[0]["postings"] > 0).select(
        "phrase", F.col("by_rarity")[0]["word"].alias("word"), F.col("by_rarity")[0]["offset"].alias("offset"),
        F.coalesce(F.get("by_rarity", F.lit(1)), F.col("by_rarity")[0]).alias("second"))


def phrase_matches(documents: DataFrame, items: DataFrame, width: int = 13, id: str = "doc_id",
                   item: str = "item_id", text: str = "text", reach: int | None = None) -> DataFrame:
    """(id, start, length, phrase, item, exact): places where test phrases stand.

    Without `reach`, only exact phrases are found. With it, proximity matches are
    added: places where every word of a phrase lies within `reach` words of the
    phrase's rarest one, in any order; `start` and `length` then bound that
    neighbourhood.
    """
    folder = work_dir(documents.sparkSession, "decontamination")
    texts = documents.select(F.col(id).alias("id"), words_of(F.col(text)).alias("words"))
    phrases = save(test_phrases(items, item, text, width), f"{folder}/phrases")
    distinct = phrases.select("phrase", "phrase_words").distinct()
    lookups = save(_rarest(distinct, texts, folder).join(distinct, "phrase"), f"{folder}/lookups")
    passes = max(1, -(-lookups.count() // PHRASES_PER_PASS))

    begin = F.col("at") - F.col("offset")
    exact = ((begin >= 1)
             & (F.get("words", begin - 1 + F.col("second.offset")) == F.col("second.word"))
             & (F.slice("words", F.greatest(begin, F.lit(1)), F.size("phrase_words")) == F.col("phrase_words")))
    found = []
    for part in range(passes):
        share = lookups.where(F.pmod(F.xxhash64("phrase"), F.lit(passes)) == part)
        places = _postings(texts).join(F.broadcast(share), "word")
        found.append(places.where(exact).select(
            "id", begin.alias("start"), F.size("phrase_words").alias("length"), "phrase", F.lit(True).alias("exact")))
        if reach is not None:
            low = F.greatest(F.lit(1), F.col("at") - reach)
            around = F.slice("words", low, F.col("at") + reach - low + 1)
            near = (F.size(F.array_except("phrase_words", around)) == 0) & ~F.coalesce(exact, F.lit(False))
            found.append(places.where(near).select(
                "id", low.alias("start"), F.size(around).alias("length"), "phrase", F.lit(False).alias("exact")))
    matches = save(reduce(DataFrame.union, found), f"{folder}/matches")
    return matches.join(phrases.select("phrase", "item"), "phrase").select(
        F.col("id").alias(id), "start", "length", "phrase", F.col("item").alias(item), "exact")


def contamination(documents: DataFrame, items: DataFrame, width: int = 13, share: float = 0.05,
                  id: str = "doc_id", item: str = "item_id", text: str = "text") -> DataFrame:
    """(id, n_words, n_hit, items, contaminated) for every document.

    n_hit counts the document's words inside any exact test phrase, items lists
    the test items found, and a document is contaminated when such words make up
    at least `share` of it.
    """
    folder = work_dir(documents.sparkSession, "contamination")
    matches = save(phrase_matches(documents, items, width, id, item, text), f"{folder}/matches")
    spans = matches.groupBy(id).agg(
        F.array_sort(F.collect_set(F.struct("start", "length"))).alias("spans"))
    # Sorted spans: each adds the words beyond the furthest end so far.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda so_far, span: F.struct(
            (so_far["hit"] + F.greatest(F.lit(0), span["start"] + span["length"]
                                        - F.greatest(span["start"], so_far["end"]))).alias("hit"),
            F.greatest(so_far["end"], span["start"] + span["length"]).alias("end")),
        lambda total: total["hit"].cast("long"))
    found = matches.select(id, item).distinct().groupBy(id).agg(F.collect_list(item).alias("items"))
    hits = spans.select(id, covered.alias("n_hit")).join(found, id)
    counted = documents.select(id, F.size(words_of(F.col(text))).cast("long").alias("n_words"))
    kind = matches.schema[item].dataType
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return counted.join(hits, id, "left").select(
        id, "n_words", n_hit.alias("n_hit"),
        F.coalesce("items", F.array().cast(f"array<{kind.simpleString()}>")).alias("items"),
        ((n_hit > 0) & (n_hit >= F.col("n_words") * share)).alias("contaminated"))
