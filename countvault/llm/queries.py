"""One job per operator over the tables of a folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from countvault.llm.chat import format_conversations
from countvault.llm.decontaminate import benchmark_hits
from countvault.llm.exact_dedup import duplicate_groups
from countvault.llm.filter_audit import filter_interactions, judged_documents
from countvault.llm.language import predict_language, train_language_model
from countvault.llm.lexical_search import best_documents
from countvault.llm.license_scan import NOTICES, PHRASES, find_notices
from countvault.llm.main_text import extract_main_text
from countvault.llm.packing import pack_documents
from countvault.llm.simhash import near_duplicates
from countvault.llm.token_counts import count_tokens
from countvault.llm.warc import archive_pages, read_archives
from countvault.session import new_job_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third, by a checksum of the key, is held out of the training."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = train_language_model(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), predict_language(model, F.col("text")).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), F.col("p.score").alias("score"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in code points."""
    texts = _table(spark, folder, "pages").select("page_id", "url", extract_main_text("html").alias("text"))
    return texts.withColumn("n_chars", F.char_length("text").cast("long"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every page to web archives, reads them back and describes each record."""
    archives = new_job_folder(spark, "archives")
    archive_pages(_table(spark, folder, "pages"), archives)
    page = lambda name: F.substring_index(name, ":", -1).cast("long")
    return read_archives(spark, archives).select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.coalesce(F.sha2("payload", 256), F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 2048 tokens, with a checksum of each piece's tokens."""
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def chat_turns(spark: SparkSession, folder: str) -> DataFrame:
    """Every conversation turn with its repaired role and its part of the rendered conversation."""
    return format_conversations(_table(spark, folder, "conversations"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    return near_duplicates(_table(spark, folder, "documents"), shingle=3, distance=2)


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document lie in passages of benchmark items, and whose."""
    hits = benchmark_hits(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), window=10)
    return hits.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy longest-match tokens of every document."""
    docs = _table(spark, folder, "documents")
    counted = docs.select("doc_id", count_tokens(docs, tokenizer_file("byte_bpe_50k.json")).alias("c"))
    return counted.select("doc_id", "c.n_words", "c.n_tokens")


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the one that stays of all with the same text but for white space."""
    return duplicate_groups(_table(spark, folder, "documents"))


def _span(finding: Column) -> Column:
    return F.concat_ws(":", finding.kind, finding.start.cast("string"), finding.getField("end").cast("string"))


def filter_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from every source in each of their 120 orders, good and toxic documents apart."""
    rows = judged_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    return filter_interactions(rows, list("ABCDE"), losses=("good", "toxic"))


def benchmark_searches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents closest in words to each benchmark item."""
    found = best_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"), top=10)
    return found.select("item_id", "rank", "doc_id", "score")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Places of license names in every document, and the licenses that names and longer notices speak of."""
    found = find_notices(_table(spark, folder, "documents"), PHRASES + NOTICES)
    names = F.filter("found", lambda f: f.template < len(PHRASES))
    starts = F.transform(names, lambda f: f.first_word)
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda f: f.label))), ",")
    return found.select(
        "doc_id", "n_words", F.size(names).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"), labels(F.col("found")).alias("labels"), F.coalesce(F.array_max(F.transform("found", lambda f: f.score)), F.lit(0.0)).alias("score"))
