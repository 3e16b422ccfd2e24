"""The operators applied to whole tables, with production parameters.

Each function takes the session and the folder that holds the tables, one
Parquet file or folder each, and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from periodshift.llm import (bpe, chat_format, decontamination, html_text, importance_resampling, language_id,
                             line_dedup, near_duplicates, token_alignment, token_files, topk_search, toxicity, url_filter)
from periodshift.llm.url_filter import Rule

#: Documents are split four ways by a checksum of their id; this part is never learnt from.
HELD_OUT_PART = 2


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def piece_model_file() -> str:
    """The sentencepiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def id_part(parts: int) -> F.Column:
    """Which of so many parts a document belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def held_out() -> F.Column:
    return id_part(4) == HELD_OUT_PART


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of near copies: four-word shingles, a similarity of 0.8 or more."""
    return near_duplicates.near_duplicate_groups(read(spark, tables, "documents"), words=4, percent=80)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a model that never saw the held-out part."""
    documents = read(spark, tables, "documents")
    model = language_id.train(documents.where(~held_out()))
    found = documents.select("doc_id", held_out().alias("held_out"),
                             language_id.identify(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score",
                        "found.rejected")


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of any document."""
    cleaned = line_dedup.drop_repeated_lines(read(spark, tables, "documents"))
    return cleaned.select("doc_id", "n_lines_dropped", "text")


def encoded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    made = read(spark, tables, "documents").select(
        "doc_id", bpe.encode_and_check(F.col("text"), tokenizer_file()).alias("made"))
    return made.select("doc_id", bpe.count_ids(F.col("made.ids")).alias("n_tokens"),
                       F.sha2("made.ids", 256).alias("ids_sha256"),
                       "made.decoded_sha256")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document is benchmark text, by runs of 13 words."""
    found = decontamination.contamination(read(spark, tables, "documents"), read(spark, tables, "benchmark"))
    items = F.array_sort(F.transform("items", lambda i: i.cast("string")))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"),
                        "contaminated")


#: Sites and sections that are decided by hand.
URL_RULES = [
    Rule("allow", "com"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
]


def judged_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Every page's URL, allowed or blocked by a rule or by what it resembles."""
    judged = url_filter.filter_urls(read(spark, tables, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def formatted_conversations(spark: SparkSession, tables: str, more: DataFrame | None = None) -> DataFrame:
    """Counts and digests of every conversation, read back from its formatted text.

    more: further turns (conv_id, turn, role, text) to format with the table's.
    """
    turns = read(spark, tables, "conversations").select("conv_id", "turn", "role", "text")
    turns = turns if more is None else turns.unionByName(more)
    made = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_parts(F.col("text"))))
    back = made.select("conv_id", F.char_length("formatted").cast("long").alias("formatted_chars"),
                       chat_format.read_turns(F.col("formatted")).alias("turns"),
                       chat_format.read_learnt_text(F.col("formatted"), F.col("loss_spans")).alias("learnt"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(told.cast("binary"), 256).alias("turns_sha256"),
                       F.char_length("learnt").cast("long").alias("loss_chars"),
                       F.sha2(F.col("learnt").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, among all others."""
    vectors = read(spark, tables, "embeddings")
    return topk_search.top_k(vectors, vectors.where("vec_id % 100 = 0"), k=10)


#: Token that ends every document in the token files.
END_OF_DOCUMENT = 2


def token_file_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place, length and checksum of every document, read back from token files."""
    documents = read(spark, tables, "documents")
    folder = token_files.new_folder(documents)
    shards = token_files.write_token_files(documents, folder, tokenizer_file(), END_OF_DOCUMENT)
    return token_files.read_documents(shards, folder).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32"))


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    pages = read(spark, tables, "pages").select("page_id", "url", "html")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def aligned_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document, with a digest of the groups."""
    told, _ = token_alignment.align_tokens(read(spark, tables, "documents"), tokenizer_file(), piece_model_file(),
                                           digests=True)
    return told.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                       F.col("groups").alias("groups_sha256"))


#: Seed of the draw of documents that resemble the benchmark.
RESAMPLING_SEED = 2024


def resampled_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the tenth drawn by it."""
    drawn = importance_resampling.resample(read(spark, tables, "documents"), read(spark, tables, "benchmark"),
                                           percent=10, seed=RESAMPLING_SEED)
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of every document, by a model that never saw the labels of a fifth of them."""
    documents, unseen = read(spark, tables, "documents"), id_part(5) == 0
    model = toxicity.train(documents, read(spark, tables, "labels").where(~unseen))
    found = documents.select("doc_id", unseen.alias("held_out"),
                             toxicity.score_toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", "found.score", (F.col("found.score") >= 0.5).cast("int").alias("predicted"))
