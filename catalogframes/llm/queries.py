"""Corpus jobs over a folder of tables: each takes a session and the folder, and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catalogframes.llm import chat, decontaminate, html_text, line_dedup, mixing, quality, simhash, surrogates, tokens, topk, vector_codes
from catalogframes.session import materialize


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document before and after shared lines go, and the hash of what stays."""
    docs = line_dedup.drop_shared_lines(_table(spark, folder, "documents").select("doc_id", "text"))
    return docs.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    mix = mixing.mix_sources(_table(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash fingerprint of every document and the group of near copies that it belongs to."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which benchmark items every document holds passages of, and how many of its words they cover."""
    found = decontaminate.benchmark_hits(_table(spark, folder, "documents").select("doc_id", "text"),
                                         _table(spark, folder, "benchmark"))
    items = F.array_sort(F.array_distinct(F.transform("hits", lambda h: h["item_id"])))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is of good quality; a fifth of the labels is held out for testing."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs.where(~quality.held_out()), _table(spark, folder, "labels"))
    return quality.score(docs, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it passes 2,048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found = tokens.count_tokens(_table(spark, folder, "documents").select("doc_id", "text"), path)
    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
                        (F.col("n_tokens") > 2048).alias("over_limit"), "n_chunks")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten vectors with the highest inner product for each hundredth vector."""
    return topk.top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation from the point of view of each of its speakers."""
    return chat.rotate_perspectives(_table(spark, folder, "conversations"))


def documents_with_surrogates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with made-up data in place of personal data.

    The key is for trying the job out; keep a secret one for texts that leave the house.
    """
    return surrogates.replace_personal_data(_table(spark, folder, "documents"), b"catalogframes")


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every vector, what it loses, what vectors of its label lose together, and the codebooks' hash."""
    codes, books = vector_codes.compress(_table(spark, folder, "embeddings").select("vec_id", "embedding", "label"))
    codes = materialize(codes, "vector-codes")
    by_label = materialize(codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")), "label-errors")
    entries = hashlib.sha256(",".join(str(x) for book in books for x in book.flatten().tolist()).encode()).hexdigest()
    return codes.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", vector_codes.code_text(F.col("code")).alias("code"), "error", "label_error", F.lit(entries).alias("codebooks_sha256"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page, without what its site repeats."""
    found = html_text.main_texts(_table(spark, folder, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
