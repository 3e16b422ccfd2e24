"""Removal of repeated lines across documents, near repeats included.

A line goes when an earlier line, anywhere in the table, equals it or differs
from it by few edits (characters inserted, deleted or replaced). The edits allowed
grow with the shorter line: one for every EDIT_CHARS characters, less one, and
one at least. Documents are ordered by id and lines by their place, so the first
of each kind stays. In short lines one character can make another word or number,
so they go only when equal.

Equal lines are found by grouping on a 128-bit hash.

Where one edit is allowed, each distinct line is cut into two segments: one
edit leaves at least one segment whole, so two near lines meet in an index of
(line length, segment number, segment). A line is looked up under its own length
and under the length one shorter. Segments that very many lines share are not
paired. There the other segment decides: two lines are near when these rests are
equal after one character is left out, which a grouping finds without any pair.

Where more edits are allowed, they are always fewer than the segments of
EDIT_CHARS characters that the shorter line has, so one segment is whole in both
lines, though it may have moved. Pieces of the lines are indexed at places whose
distances take every value modulo CYCLE; however far a segment moved, both lines
have one of its pieces in the index. Lines that share a piece are first compared
with the earliest line that has it, and only those still not settled with the
others. All that meet are verified with the edit distance, computed in a band of
the allowed width.

Null texts stay null and blank lines stay. A text whose every line is a repeat
becomes empty.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from periodshift.llm.components import save
from periodshift.operators.sizing import broadcast_if_small
from periodshift.session import work_dir

#: Shorter lines are not compared with near ones.
NEAR_CHARS = 20

#: Characters of a line for each edit allowed.
EDIT_CHARS = 25

#: Pieces start at these places of every cycle; any shift takes one of them to another.
CYCLE, STARTS = 13, (0, 1, 3, 9)
#: A segment of EDIT_CHARS characters holds a whole cycle of pieces of this size.
PIECE = EDIT_CHARS - CYCLE + 1
#: Shortest line in which more than one edit is allowed.
LONG_CHARS = 3 * EDIT_CHARS
#: Lines are read in stretches of so many cycles.
STRETCH = 20 * CYCLE

#: Lines under one segment that are still compared in pairs.
PAIRED_LINES = 32

#: Line numbers, over all documents, that a broadcast table may list.
LISTED_LINES = 2_000_000

_LINE = ["doc", "line"]


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def _listed(table: DataFrame, lines: int) -> DataFrame:
    """Mark a table of line lists for broadcasting if it lists few enough lines."""
    return F.broadcast(table) if lines <= LISTED_LINES else table


def _segment_keys(near_chars: int) -> Column:
    """Index entries of a line: its own two segments, and those of lines one shorter.

    long says that the line is looked up as one character longer than the entry.
    Lines of fewer than near_chars characters have no entries, nor have lines that
    are near to others only by the longer measure.
    """
    def entry(length, number, segment, long):
        return F.struct(F.xxhash64(length, F.lit(number), segment).alias("key"),
                        F.lit(number).alias("segment"), F.lit(long).alias("long"))
    text, n = F.col("text"), F.char_length("text")
    half, shorter = F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")
    entries = F.array(
        entry(n, 0, F.substr(text, F.lit(1), half), False),
        entry(n, 1, F.substr(text, half + 1), False),
        entry(n - 1, 0, F.substr(text, F.lit(1), shorter), True),
        entry(n - 1, 1, F.substr(text, shorter + 2), True))
    return F.filter(entries, lambda _: (n >= near_chars) & (n <= LONG_CHARS))


def _near_pairs(entries: DataFrame, texts: DataFrame) -> DataFrame:
    """Lines one edit away from an earlier line, among segments that few lines share."""
    left = entries.where("NOT long").select("key", F.struct(*_LINE).alias("a"))
    right = entries.select("key", "long", F.struct(*_LINE).alias("b"))
    pairs = left.join(right, "key").where("a != b AND (long OR a < b)").select("a", "b").distinct()
    for end in ("a", "b"):
        pairs = pairs.join(texts.select(F.struct(*_LINE).alias(end), F.col("text").alias(f"{end}_text")), end)
    near = pairs.where(F.levenshtein("a_text", "b_text", 1).between(0, 1))
    return near.select(F.greatest("a", "b").alias("later")).select("later.*").distinct()


def _near_in_crowds(entries: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
    """The same among segments that many lines share, without making pairs."""
    n = F.char_length("text")
    half = F.floor((n - F.col("long").cast("int")) / 2).cast("int")
    rest = F.when(F.col("segment") == 0, F.substr("text", half + 1)).otherwise(
        F.substr("text", F.lit(1), half + F.col("long").cast("int")))
    rests = entries.join(texts, _LINE).select("key", "long", *_LINE, rest.alias("rest"))
    gap = F.explode(F.sequence(F.lit(1), F.char_length("rest")))
    shorter = F.concat(F.expr("left(rest, gap - 1)"), F.expr("substr(rest, gap + 1)"))
    gapped = rests.where("rest != ''").select("*", gap.alias("gap")).withColumn("shorter", shorter)
    marks = save(
        # Replaced character: equal rests but for the character at one place.
        gapped.where("NOT long").select("key", F.col("gap").alias("gap"), "shorter", *_LINE, "long")
        # Inserted character: the longer rest without one character is the shorter rest.
        .union(gapped.where("long").select("key", F.lit(0).alias("gap"), "shorter", *_LINE, "long").distinct())
        .union(rests.where("NOT long").select("key", F.lit(0), "rest", *_LINE, "long"))
        .withColumn("mark", F.xxhash64("key", "gap", "shorter")), f"{folder}/marks")
    place = F.struct(*_LINE)
    first = save(marks.groupBy("mark", "gap").agg(
        F.min(F.when(~F.col("long"), place)).alias("same"), F.min(F.when(F.col("long"), place)).alias("longer")),
        f"{folder}/first-marks")
    earlier = F.when((F.col("gap") == 0) & ~F.col("long"), F.col("longer")).otherwise(F.col("same"))
    return marks.join(first, ["mark", "gap"]).where(earlier < place).select(*_LINE).distinct()


def _pieces(lines: DataFrame) -> DataFrame:
    """(key, number, place, size) of the indexed pieces of numbered lines."""
    stretch = F.explode(F.sequence(F.lit(0), F.col("size") - PIECE, F.lit(STRETCH)))
    starts = F.array(*[F.lit(cycle + start) for cycle in range(0, STRETCH, CYCLE) for start in STARTS])
    cut = lines.select("number", "size", "text", stretch.alias("from")).select(
        "number", "size", "from", F.substr("text", F.col("from") + 1, F.lit(STRETCH + PIECE - 1)).alias("part"))
    cut = cut.select("*", F.explode(starts).alias("start")).where(F.col("from") + F.col("start") <= F.col("size") - PIECE)
    return cut.select(F.xxhash64(F.substr("part", F.col("start") + 1, F.lit(PIECE))).alias("key"), "number",
                      (F.col("from") + F.col("start")).alias("place"), "size")


def _within_edits(pairs: DataFrame, lines: DataFrame) -> DataFrame:
    """(number) of the later lines b of pairs (a, b) that are near the earlier line a."""
    for end in ("a", "b"):
        pairs = pairs.join(lines.select(F.col("number").alias(end), F.col("text").alias(f"{end}_text"),
                                        F.col("size").alias(f"{end}_size")), end)
    edits = f"CAST(least(a_size, b_size) DIV {EDIT_CHARS} - 1 AS INT)"
    # Equal texts are rows that repeat id and text, which count as one document.
    return pairs.where(f"levenshtein(a_text, b_text, {edits}) > 0").select(F.col("b").alias("number")).distinct()


def _near_long_lines(lines: DataFrame, folder: str) -> DataFrame:
    """(doc, line) of the distinct long lines (doc, line, text) that are near an earlier one."""
    lines = save(lines.orderBy(*_LINE).select(
        F.monotonically_increasing_id().alias("number"), *_LINE, "text", F.char_length("text").alias("size")),
        f"{folder}/long-lines")
    # Numbers follow the order of the lines.
    same = Window.partitionBy("key")
    shared = _pieces(lines).select("*", F.min(F.struct("number", "place", "size")).over(same).alias("first"),
                                   F.max("number").over(same).alias("last"))
    shared = save(shared.where("first.number < last").drop("last"), f"{folder}/shared-pieces")

    def fits(place, size):
        edits = f"(least(size, {size}) DIV {EDIT_CHARS} - 1)"
        return f"abs(size - {size}) <= {edits} AND abs(place - {place}) <= {edits}"
    led = shared.where("first.number < number").where(fits("first.place", "first.size"))
    led = save(led.select(F.col("first.number").alias("a"), F.col("number").alias("b")).distinct(), f"{folder}/led")
    settled = save(_within_edits(led, lines), f"{folder}/settled")

    later = shared.where("first.number < number").join(settled, "number", "left_anti")
    earlier = shared.select("key", F.col("number").alias("a"), F.col("place").alias("a_place"),
                            F.col("size").alias("a_size"))
    pairs = later.join(earlier, "key").where("a < number").where(fits("a_place", "a_size"))
    pairs = pairs.select("a", F.col("number").alias("b")).distinct().join(led, ["a", "b"], "left_anti")
    more = save(_within_edits(save(pairs, f"{folder}/pairs"), lines), f"{folder}/more")
    return lines.select("number", *_LINE).join(settled.union(more), "number").select(*_LINE)


def repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text",
                   near_chars: int = NEAR_CHARS) -> DataFrame:
    """(doc, line) of every line, numbered from 1, that repeats an earlier one.

    near_chars: the fewest characters of lines that near repeats are sought for.
    """
    folder = work_dir(documents.sparkSession, "line-dedup")
    numbered = documents.where(F.col(text).isNotNull()).select(
        F.col(id).alias("doc"), F.posexplode(_lines(F.col(text))).alias("line", "text"))
    numbered = numbered.where("trim(text) != ''").withColumn("line", F.col("line") + 1)
    codes = [F.xxhash64("text").alias("h1"), F.xxhash64(F.lit(7), "text").alias("h2")]
    distinct = numbered.select(*_LINE, *codes, _segment_keys(near_chars).alias("entries")).groupBy("h1", "h2").agg(
        F.min(F.struct(*_LINE)).alias("first"), F.count("*").alias("copies"), F.any_value("entries").alias("entries"))
    distinct = save(distinct, f"{folder}/distinct")
    copied = distinct.where("copies > 1").select("h1", "h2", "first")
    copied = broadcast_if_small(copied)
    exact = numbered.select(*_LINE, *codes).join(copied, ["h1", "h2"]).where(
        F.struct(*_LINE) != F.col("first")).select(*_LINE)
    long = numbered.where(F.char_length("text") >= max(LONG_CHARS, near_chars)).select(*_LINE, "text", *codes)
    long = long.join(copied, ["h1", "h2"], "left").where(F.coalesce(F.struct(*_LINE) == F.col("first"), F.lit(True)))
    near_long = _near_long_lines(long.select(*_LINE, "text"), folder)

    entries = distinct.select("first.*", F.inline("entries"))
    crowds = entries.groupBy("key").agg(F.count("*").alias("lines"), F.min("long").alias("only_long"))
    crowds = save(crowds.where("lines > 1 AND NOT only_long").select("key", "lines"), f"{folder}/crowds")
    met = save(entries.join(crowds, "key"), f"{folder}/met")

    wanted = save(met.groupBy("doc").agg(F.collect_set("line").alias("wanted")), f"{folder}/wanted")
    source = documents.select(F.col(id).alias("doc"), F.col(text).alias("whole"))
    texts = source.join(_listed(wanted, met.count()), "doc").select(
        "doc", F.explode("wanted").alias("line"), _lines(F.col("whole")).alias("parts")).select(
        *_LINE, F.get("parts", F.col("line") - 1).alias("text"))
    texts = save(texts, f"{folder}/texts")
    near = _near_pairs(met.where(F.col("lines") <= PAIRED_LINES), texts)
    crowded = _near_in_crowds(met.where(F.col("lines") > PAIRED_LINES), texts, folder)
    return save(exact.union(near).union(crowded).union(near_long).distinct(), f"{folder}/repeated")


def drop_repeated_lines(documents: DataFrame, id: str = "doc_id", text: str = "text",
                        near_chars: int = NEAR_CHARS) -> DataFrame:
    """The documents without repeated lines, with a column n_lines_dropped.

    Other columns pass through; a column that is called n_lines_dropped already
    is replaced. Rows that repeat both id and text count as one document and keep
    the same lines; rows that repeat only the id are documents of their own. Null
    ids come first.
    """
    keyed = documents.withColumn("_doc", F.struct(F.col(id).alias("id"), F.xxhash64(text).alias("copy")))
    repeated = repeated_lines(keyed, "_doc", text, near_chars)
    folder = work_dir(documents.sparkSession, "line-drops")
    drops = save(repeated.groupBy(F.col("doc").alias("_doc")).agg(F.collect_list("line").alias("_drops")),
                 f"{folder}/drops")
    lines = _lines(F.col(text))
    kept = F.array_except(F.sequence(F.lit(1), F.size(lines)), "_drops")
    rebuilt = F.array_join(F.transform(kept, lambda i: F.get(F.col("_lines"), i - 1)), "\n")
    return (keyed.drop("n_lines_dropped").join(_listed(drops, repeated.count()), "_doc", "left")
            .withColumn("_lines", F.when(F.col("_drops").isNotNull(), lines))
            .withColumn(text, F.when(F.col("_drops").isNotNull(), rebuilt).otherwise(F.col(text)))
            .withColumn("n_lines_dropped", F.coalesce(F.size("_drops"), F.lit(0)))
            .select(*[c for c in documents.columns if c != "n_lines_dropped"], "n_lines_dropped"))
