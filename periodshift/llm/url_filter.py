"""Filtering of URLs by rules and by a character language-model ratio.

Rules name a host and a path prefix and decide the URLs they fit. For all other
URLs two smoothed Markov models over characters, one of accepted and one of
rejected URLs, say which kind a URL resembles: its score is the difference of
the two log-likelihoods per character. The models are of variable order: each
character is predicted from those before it, as many as CONTEXT, smoothed with the
prediction from one fewer, and so on down to none, by as much as the longer context
is rare. A context that was never seen leaves the prediction to the shorter one.

Characters count as they are, and every context that occurs in a labelled URL is
kept with its counts, so the models grow with the URLs. They are distributed tables
that the characters of the URLs to score are joined with.

The threshold is calibrated on labelled URLs left out of the counts: a given
small share of the accepted ones scores below it. Null and empty URLs score 0.
With no accepted or no rejected URL to learn from, every URL scores 0 and passes.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from periodshift.llm.components import save
from periodshift.llm.text import ascii_lower
from periodshift.session import work_dir

#: The most characters that predict the next one.
CONTEXT = 7
#: Characters of a URL that are taken apart at once.
STRETCH = 500
#: How many observations of a context weigh as much as the shorter context.
SMOOTHING = 5.0
#: Share of accepted URLs that calibration lets fall below the threshold.
REJECTED_SHARE = 0.01


@dataclass(frozen=True)
class Rule:
    """Decides URLs of a host and its subdomains whose path starts with a prefix."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both empty without `://` or for null."""
    shape = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(url, F.lit(""))
    return ascii_lower(F.regexp_extract(url, shape, 1)), F.regexp_extract(url, shape, 2)


def matching_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """A struct (size, rule, verdict) of the longest rule that fits, else null.

    Meant for short lists of rules; each is one condition in the plan.
    """
    fits = [F.when(((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
                   F.struct(F.lit(len(r.name)).alias("size"), F.lit(r.name).alias("rule"),
                            F.lit(r.verdict).alias("verdict"))) for r in rules]
    none = F.lit(None).cast("struct<size:int,rule:string,verdict:string>")
    return F.greatest(none, none, *fits)


def _characters(urls: DataFrame, url: str, *others: str) -> DataFrame:
    """(gram, *others) for each character of each URL: the character after its full context.

    Long URLs are cut into stretches first, so no character carries a whole one.
    """
    padded = F.concat(F.lit(" " * CONTEXT), url)
    begins = F.explode(F.sequence(F.lit(1), F.length(url), F.lit(STRETCH))).alias("begin")
    parts = urls.where(F.length(url) > 0).select(padded.alias("padded"), *others, begins).select(
        F.substr("padded", "begin", F.lit(STRETCH + CONTEXT)).alias("part"), *others)
    places = F.explode(F.sequence(F.lit(1), F.length("part") - CONTEXT)).alias("place")
    return parts.select("part", *others, places).select(
        F.substr("part", "place", F.lit(CONTEXT + 1)).alias("gram"), *others)


def _shorter(grams: DataFrame) -> DataFrame:
    """Each gram once for every length of context, with that context and the string it ends in."""
    string = F.expr("right(gram, size + 1)")
    return grams.select("*", F.explode(F.sequence(F.lit(0), F.lit(CONTEXT))).alias("size")).withColumn(
        "string", string).withColumn("context", F.expr("left(string, size)"))


def count_strings(labelled: DataFrame, url: str, accepted: str) -> DataFrame:
    """(string, context, good, bad): how often each context is followed by a character.

    labelled: URLs with a boolean column that says whether each was accepted.
    string is the context with that character.
    """
    whole = _characters(labelled, url, accepted).groupBy("gram").agg(
        F.count_if(accepted).alias("good"), F.count_if(~F.col(accepted)).alias("bad"))
    return _shorter(whole).groupBy("string", "context").agg(F.sum("good").alias("good"), F.sum("bad").alias("bad"))


def log_ratios(grams: DataFrame, strings: DataFrame) -> DataFrame:
    """(gram, ratio) of distinct grams, by the counts of strings."""
    contexts = strings.groupBy("context").agg(F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))
    # Every gram has the empty context, so its counts come as one value. In the join
    # the gram stands for it, which is longer than any context and spreads evenly.
    empty = strings.where("context = ''").select(F.struct(
        F.count("*").alias("characters"), F.sum("good").alias("all_good"), F.sum("bad").alias("all_bad"))).scalar()
    counts = _shorter(grams).withColumn("context", F.when(F.col("size") == 0, F.col("gram")).otherwise(F.col("context")))
    counts = counts.join(strings.drop("context"), "string", "left").join(contexts, "context", "left")
    counts = counts.withColumn("empty", empty).withColumns({
        name: F.when(F.col("size") == 0, F.col("empty")[name]).otherwise(F.col(name)) for name in ("all_good", "all_bad")})
    names = ["good", "bad", "all_good", "all_bad"]
    counts = counts.na.fill(0, names).groupBy("gram").agg(
        F.array_sort(F.collect_list(F.struct("size", *names))).alias("sizes"),
        (1 / (F.any_value("empty")["characters"] + 1)).alias("even"))

    # Where nothing is known, every character seen and one unseen are equally likely.
    def chance(kind: str) -> Column:
        return F.aggregate("sizes", F.col("even"), lambda shorter, seen: (
            seen[kind] + SMOOTHING * shorter) / (seen[f"all_{kind}"] + SMOOTHING))
    return counts.select("gram", (F.ln(chance("good")) - F.ln(chance("bad"))).alias("ratio"))


def score_urls(urls: DataFrame, strings: DataFrame, folder: str, url: str = "url") -> DataFrame:
    """(url, score) of every distinct URL: the log-likelihood difference per character."""
    # Characters carry a 128-bit hash of their URL, which is joined back once.
    hashes = {"h1": F.xxhash64(url), "h2": F.xxhash64(F.lit(7), url)}
    urls = urls.select(url).distinct().withColumns(hashes)
    ratios = save(log_ratios(_characters(urls, url).distinct(), strings), f"{folder}/ratios")
    scores = _characters(urls, url, *hashes).join(ratios, "gram").groupBy(*hashes).agg(F.avg("ratio").alias("score"))
    return urls.join(scores, [*hashes]).select(url, "score")


def filter_urls(urls: DataFrame, rules: list[Rule], url: str = "url") -> DataFrame:
    """Adds host, path, rule, score and verdict (`allow` or `block`) to a table of URLs.

    The URLs that rules decide are the labelled ones the two models learn from.
    Columns of these names are replaced; all others pass through.
    """
    folder = work_dir(urls.sparkSession, "url-filter")
    names = ["host", "path", "rule", "score", "verdict"]
    host, path = host_and_path(F.col(url))
    judged = urls.drop(*[n for n in names if n != url]).withColumns({"host": host, "path": path})
    judged = judged.withColumn("_rule", matching_rule(F.col("host"), F.col("path"), rules))
    labelled = judged.where("_rule IS NOT NULL").select(
        F.col(url).alias("url"), (F.col("_rule.verdict") == "allow").alias("accepted")).distinct()
    left_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    strings = save(count_strings(labelled.where(~left_out), "url", "accepted"), f"{folder}/strings")
    both = save(labelled.agg(F.coalesce(F.bool_or("accepted") & F.bool_or(~F.col("accepted")), F.lit(False))
                             .alias("both")), f"{folder}/kinds")
    scores = save(score_urls(judged.select(F.col(url).alias("url")), strings, folder), f"{folder}/scores")
    accepted = labelled.where(left_out & F.col("accepted")).join(scores, "url")
    threshold = save(accepted.agg(F.coalesce(F.percentile_approx("score", REJECTED_SHARE, 10_000), F.lit(0.0))
                                  .alias("threshold")), f"{folder}/threshold")
    scored = judged.join(scores.select(F.col("url").alias(url), F.col("score").alias("_score")), url, "left")
    score = F.when(both.scalar(), F.coalesce("_score", F.lit(0.0))).otherwise(0.0)
    scored = scored.withColumn("score", score).withColumn("_least", threshold.scalar())
    passes = (F.col("score") >= F.col("_least")) | (F.col("score") == 0)
    verdict = F.coalesce("_rule.verdict", F.when(passes, "allow").otherwise("block"))
    return scored.withColumns({"rule": F.col("_rule.rule"), "verdict": verdict}).drop("_rule", "_score", "_least")
