"""Chat formatting of conversations with text, image, audio and document parts.

Each turn is written as

    <|turn|>role<|says|>body<|end|>

with a line break after it. A body is the turn's parts in order: text as it is,
every other part as a placeholder such as <|image|>. Attachments are listed in
the order of their placeholders, each with its reference and the number of
tokens that a model expands it to.

Texts can hold anything, control strings of this or other templates included.
A backslash after every `<` and `[`, and a second one after every backslash,
keeps such strings from being read as control strings and can be undone.

Turns are ordered by their number, equal numbers by role and text. Null roles,
texts and references count as empty; a turn without parts has an empty body.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>\n"

#: Tokens that a model makes of one unit of an attachment: a tile of an image,
#: a second of audio, a page of a document.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 800}

PART = "struct<kind:string,text:string,reference:string,units:int>"


def escape(text: Column) -> Column:
    """The text with control strings broken up."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    for opening in "<[":
        text = F.replace(text, F.lit(opening), F.lit(opening + "\\"))
    return text


def unescape(text: Column) -> Column:
    """Undoes `escape`."""
    return F.regexp_replace(text, r"([<\[])\\|\\(\\)", "$1$2")


def text_parts(text: Column) -> Column:
    """The parts of a turn that is one plain text."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("reference"), F.lit(0).alias("units")))


def _written(part: Column) -> Column:
    """What a part becomes in the body of its turn."""
    shown = escape(part["text"])
    for kind in TOKENS_PER_UNIT:
        shown = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(shown)
    return shown


def _attachments(parts: Column) -> Column:
    """References and expanded token counts of the parts that are no text."""
    rates = F.create_map(*[F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair])
    others = F.filter(parts, lambda p: F.coalesce(p["kind"], F.lit("text")).isin(*TOKENS_PER_UNIT))
    return F.transform(others, lambda p: F.struct(
        p["kind"].alias("kind"), F.coalesce(p["reference"], F.lit("")).alias("reference"),
        (F.coalesce(p["units"], F.lit(0)) * F.element_at(rates, p["kind"])).alias("tokens")))


def format_conversations(turns: DataFrame, id: str = "conv_id", order: str = "turn", role: str = "role",
                         parts: str = "parts", learnt_role: str = "assistant") -> DataFrame:
    """(id, formatted, loss_spans, attachments), one row per conversation.

    turns: one row per turn, `parts` an array of PART. loss_spans holds start
    (from 1) and length, in characters, of the text a model learns to write: the
    bodies of the turns of `learnt_role`.
    """
    content = F.coalesce(parts, F.array().cast(f"array<{PART}>"))
    body = F.array_join(F.transform(content, _written), "")
    head = F.concat(F.lit(TURN), escape(F.col(role)), F.lit(SAYS))
    rows = turns.select(F.col(id).alias("_id"), F.col(order).alias("turn"), F.coalesce(role, F.lit("")).alias("role"),
                        head.alias("head"), body.alias("body"), _attachments(content).alias("attached"))
    written = F.char_length("head") + F.char_length("body") + len(END)
    before = Window.partitionBy("_id").orderBy("turn", "role", "body")
    rows = rows.withColumn("place", F.row_number().over(before)).withColumn(
        "begin", F.sum(written).over(before.rowsBetween(Window.unboundedPreceding, 0)) - written + F.char_length("head") + 1)
    ordered = F.array_sort(F.collect_list(F.struct("place", "role", "head", "body", "begin", "attached")))
    learnt = F.filter("turns", lambda t: t["role"] == learnt_role)
    return rows.groupBy("_id").agg(ordered.alias("turns")).select(
        F.col("_id").alias(id),
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        F.transform(learnt, lambda t: F.struct(t["begin"].cast("int").alias("start"),
                                               F.char_length(t["body"]).alias("length"))).alias("loss_spans"),
        F.flatten(F.transform("turns", lambda t: t["attached"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """An array of (role, text) read back from a formatted conversation.

    Placeholders of attachments stay in the text.
    """
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")
    return F.transform(pieces, lambda p: F.struct(
        unescape(F.substring_index(p, SAYS, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(p, SAYS, -1), END, 1)).alias("text")))


def read_learnt_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, one turn after the other."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"], s["length"]))), "")
