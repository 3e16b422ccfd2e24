"""Language identification with averaged subword embeddings.

A text is the average of the embeddings of its hashed subwords (short byte
sequences of its letters), and a linear softmax turns that average into one
probability per language. Embeddings and softmax are trained together by
stochastic gradient descent in numpy on a bounded sample of labelled texts.
Part of the sample is held back to calibrate the probabilities and the rejection.

The softmax always favours some language, also for text in none of them. What
tells such text is how usual its subwords are in the sample: a text is rejected
when they are rarer on average than in nearly all held-back texts. Texts that mix
known languages stay.

Texts that are null or hold no letter get the language `und`, score 0, and are
rejected. An empty training table gives a model that says `und` for all texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"

#: Labelled texts used for training at most; four languages need far fewer.
SAMPLE_TEXTS = 4000
#: Hash buckets for subwords, and the lengths of subwords in bytes.
BUCKETS = 1 << 16
SUBWORD_BYTES = (2, 3, 4)
#: Bytes of a text whose subwords are counted at once.
BLOCK_BYTES = 1 << 18
DIMENSIONS = 16
EPOCHS = 4
BATCH = 32
LEARNING_RATE = 2.0
#: Share of held-back texts that may be less familiar than the limit.
REJECTED_SHARE = 0.001
#: Distance of the limit from there, in standard deviations of their familiarity.
MARGIN = 2
#: Usual subwords that every text is credited with, so a few odd ones don't reject a short text.
CREDIT = 20

# ASCII letters in lower case; other ASCII becomes a space; bytes of non-ASCII
# characters stay as they are.
_FOLD = np.full(256, 32, dtype=np.uint8)
for _letter in range(ord("a"), ord("z") + 1):
    _FOLD[_letter] = _FOLD[_letter - 32] = _letter
_FOLD[128:] = np.arange(128, 256)


def has_letter(text: str | None) -> bool:
    """Whether any character of the text is a letter of some script."""
    return bool(text) and any(map(str.isalpha, text))


def subword_counts(text: str) -> np.ndarray:
    """How often each hash bucket occurs among all subwords of a whole text.

    Long texts are counted block by block, so they need little more memory than
    the text itself.
    """
    folded = _FOLD[np.frombuffer(f" {text} ".encode(), dtype=np.uint8)]
    # Runs of spaces say nothing about a language.
    spaces = folded == 32
    spaces[1:] &= spaces[:-1].copy()
    spaces[0] = False
    folded = folded[~spaces]
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for begin in range(0, folded.size, BLOCK_BYTES):
        codes = folded[begin:begin + BLOCK_BYTES + max(SUBWORD_BYTES) - 1].astype(np.uint32)
        rolling, found = codes, [np.zeros(0, dtype=np.uint32)]
        for length in range(2, min(max(SUBWORD_BYTES), codes.size) + 1):
            rolling = rolling[:-1] * np.uint32(256) + codes[length - 1:]
            if length in SUBWORD_BYTES:
                mixed = rolling[:BLOCK_BYTES] ^ np.uint32(length * 0x9E3779B1 & 0xFFFFFFFF)
                found.append(mixed * np.uint32(0x85EBCA6B) >> np.uint32(16))
        counts += np.bincount(np.concatenate(found), minlength=BUCKETS)
    return counts


@dataclass(frozen=True)
class LanguageModel:
    """Scores of every subword bucket for each language, and the calibration."""

    languages: tuple[str, ...]
    scores: np.ndarray      # buckets x languages: embedding times softmax weights
    bias: np.ndarray
    sharpness: float        # factor on the logits that fits held-back texts best
    usual: np.ndarray       # log frequency of every bucket in the sample, less its mean
    least_familiar: float   # texts whose subwords are less usual are rejected

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """The language of a text, its probability, and whether the text is rejected."""
        if not self.languages or not has_letter(text):
            return UNKNOWN, 0.0, True
        counts = subword_counts(text)
        used = np.flatnonzero(counts)
        weights = counts[used].astype(np.float32)
        logits = weights @ self.scores[used] / max(1.0, float(weights.sum())) + self.bias
        probabilities = _softmax(self.sharpness * logits)
        best = int(np.argmax(probabilities))
        return (self.languages[best], float(probabilities[best]),
                familiarity(used, counts[used], self.usual) < self.least_familiar)


def familiarity(buckets: np.ndarray, counts: np.ndarray, usual: np.ndarray) -> float:
    """How usual a text's subwords are; 0 for a text like the sample."""
    return float(counts @ usual[buckets] / (counts.sum() + CREDIT))


def _softmax(logits: np.ndarray) -> np.ndarray:
    powers = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def train(labelled: DataFrame, text: str = "text", label: str = "lang",
          key: str = "doc_id", sample_texts: int = SAMPLE_TEXTS) -> LanguageModel:
    """Fit a model on at most `sample_texts` rows of a labelled table.

    The sample is the rows whose key and text hash lowest, so it is the same in
    every run and free of the table's order. Rows without a text or label are left
    out. Only about twice the sample is sorted, however large the table is.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(label).isNotNull())
    sorted_share = 2 * sample_texts / max(1, known.count())
    draw = F.pmod(F.xxhash64(F.col(key).cast("string"), F.col(text)), F.lit(1 << 53)) / float(1 << 53)
    rows = (known.select(F.col(text).alias("text"), F.col(label).cast("string").alias("label"), draw.alias("draw"))
            .where(F.col("draw") < sorted_share)
            .orderBy("draw", "text").limit(sample_texts).select("text", "label").toArrow())
    return fit(rows["text"].to_pylist(), rows["label"].to_pylist())


def fit(texts: list[str], labels: list[str], seed: int = 7) -> LanguageModel:
    """Train embeddings and softmax by stochastic gradient descent."""
    known = [(t, l) for t, l in zip(texts, labels, strict=True) if has_letter(t)]
    languages = tuple(sorted({l for _, l in known}))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS, 0)), np.zeros(0), 1.0, np.zeros(BUCKETS), 0.0)
    target = np.array([languages.index(l) for _, l in known])
    features, found = [], []
    for text, _ in known:
        counts = subword_counts(text)
        bucket = np.flatnonzero(counts)
        count = counts[bucket]
        features.append((bucket, (count / count.sum()).astype(np.float32)))
        found.append((bucket, count))
    random = np.random.default_rng(seed)
    order = random.permutation(len(known))
    held_back = order[: len(known) // 5]
    used = order[len(held_back):]
    usual, least_familiar = calibrate_rejection([found[i] for i in used], [found[i] for i in held_back])
    embeddings = random.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    weights = random.normal(0, 0.1, (DIMENSIONS, len(languages))).astype(np.float32)
    bias = np.zeros(len(languages), dtype=np.float32)
    steps = EPOCHS * -(-len(used) // BATCH)
    step = 0
    for _ in range(EPOCHS):
        used = random.permutation(used)
        for begin in range(0, len(used), BATCH):
            rate = LEARNING_RATE * (1 - step / steps)
            step += 1
            batch = used[begin:begin + BATCH]
            means = np.stack([features[i][1] @ embeddings[features[i][0]] for i in batch])
            error = _softmax(means @ weights + bias)
            error[np.arange(len(batch)), target[batch]] -= 1
            error /= len(batch)
            to_means = error @ weights.T
            weights -= rate * means.T @ error
            bias -= rate * error.sum(axis=0)
            for i, gradient in zip(batch, to_means, strict=True):
                bucket, share = features[i]
                # Shares are tiny in long texts; their root mean square keeps steps alike.
                scale = 1 / max(float(share @ share), 1e-6)
                embeddings[bucket] -= rate * 0.1 * scale * np.outer(share, gradient)
    scores = embeddings @ weights
    sharpness = 1.0
    if len(held_back):
        logits = np.stack([features[i][1] @ scores[features[i][0]] + bias for i in held_back])
        sharpness = calibrate_scores(logits, target[held_back])
    return LanguageModel(languages, scores, bias, sharpness, usual, least_familiar)


def calibrate_scores(logits: np.ndarray, target: np.ndarray) -> float:
    """The logit factor with the least log loss."""
    rows = np.arange(len(target))
    factors = np.geomspace(0.25, 32, 29)
    losses = [-np.log(_softmax(f * logits)[rows, target] + 1e-9).mean() for f in factors]
    return float(factors[int(np.argmin(losses))])


def calibrate_rejection(sample: list[tuple[np.ndarray, np.ndarray]],
                        held_back: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, float]:
    """How usual each bucket is in the sample's (buckets, counts), and the familiarity to ask for.

    Every text of the sample counts alike, however long it is.
    """
    shares = np.full(BUCKETS, 0.5 / BUCKETS)
    for bucket, count in sample:
        shares[bucket] += count / count.sum()
    logs = np.log(shares / shares.sum())
    usual = logs - shares @ logs / shares.sum()
    found = np.array([familiarity(bucket, count, usual) for bucket, count in held_back])
    if not found.size:
        return usual, -np.inf
    return usual, float(np.quantile(found, REJECTED_SHARE) - MARGIN * found.std())


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct (lang, score, rejected) for a column of whole texts."""
    shape = "struct<lang:string,score:double,rejected:boolean>"

    @F.arrow_udf(shape)
    def predict(texts: pa.Array) -> pa.Array:
        found = [model.predict(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array([lang for lang, _, _ in found], pa.string()),
             pa.array([score for _, score, _ in found], pa.float64()),
             pa.array([rejected for _, _, rejected in found], pa.bool_())],
            names=["lang", "score", "rejected"])

    # Otherwise a filter on the result would run the model a second time.
    return predict.asNondeterministic()(text)
