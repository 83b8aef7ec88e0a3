"""The corpus operators applied to whole tables, with production settings.

Every function takes (spark, tables), where ``tables`` is the folder that holds
the Parquet tables, and returns a DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattaudit.llm.chunk_tokens import encode_documents
from wattaudit.llm.hash_ring import assign_shards
from wattaudit.llm.licence_scan import scan_licences
from wattaudit.llm.line_dedup import remove_repeated_passages
from wattaudit.llm.main_text import extract_main_text
from wattaudit.llm.personal_data import KINDS, find_personal_data, listed
from wattaudit.llm.phrase_mining import mine_phrases
from wattaudit.llm.risk_rules import judge_documents
from wattaudit.llm.simhash import near_duplicate_groups
from wattaudit.llm.source_mix import mix_sources
from wattaudit.llm.storage import read
from wattaudit.llm.url_rules import judge_urls
from wattaudit.llm.vantage import nearest_neighbours
from wattaudit.llm.words import word_count


def tokenizer_definition(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """The JSON definition of a tokenizer in ``folder``, by default the one that TOKENIZER_DIR names. Tasks get the text, not the path."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def judge_page_urls(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page by its URL; rules are mined from the labels of pages that have some."""
    pages, labels = read(spark, tables, "pages"), read(spark, tables, "labels")
    unwanted = ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("unwanted")
    labelled = pages.select("page_id", "url").join(labels, F.col("page_id") == F.col("doc_id")).select("url", unwanted)
    return judge_urls(pages, labelled)


def mix_document_sources(spark: SparkSession, tables: str) -> DataFrame:
    """How many words the training mix takes of each document, against its source's target."""
    mixed = mix_sources(read(spark, tables, "documents"))
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def page_main_text(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(read(spark, tables, "pages"))


def judge_document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    judged = judge_documents(read(spark, tables, "documents"), read(spark, tables, "labels"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc.doc_id", *counts, "base_failed", "kept", "rejected_by")


def documents_without_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages that an earlier one, or itself, had already."""
    cleaned = remove_repeated_passages(read(spark, tables, "documents"))
    removed = word_count(F.col("doc.text")) - word_count(F.col("text"))
    return cleaned.select("doc.doc_id", "text", removed.alias("n_removed_words"))


def tokenize_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    rows = encode_documents(read(spark, tables, "documents"), tokenizer_definition(), with_text=True)

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    return rows.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        digest(F.array_join(F.col("token_ids").cast("array<string>"), " ")).alias("ids_sha256"),
        digest(F.col("decoded")).alias("decoded_sha256"),
    )


def scan_document_licences(spark: SparkSession, tables: str) -> DataFrame:
    """Licences that each document's notices name."""
    return scan_licences(read(spark, tables, "documents"))


def find_document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what fixed patterns find, and all spans."""
    found = find_personal_data(read(spark, tables, "documents"))

    def counted(number: int) -> Column:
        return F.size(F.filter("base", lambda x: x["kind"] == number)).cast("long")

    counts = [counted(i).alias(f"n_{kind}") for i, kind in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(listed(F.col("base")).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def search_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = read(spark, tables, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def group_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's fingerprint and the group of near duplicates it belongs to."""
    return near_duplicate_groups(read(spark, tables, "documents"), shingle_words=4, max_bits=4)


def mine_document_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """The strongest collocations of every language, out of phrases that occur thirty times or more."""
    return mine_phrases(read(spark, tables, "documents"), least=30)


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's shard and its place there; shards differ by one document at most, and equal texts stay together where they can."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    sized = read(spark, tables, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash")
    )
    placed = assign_shards(sized, F.col("text_hash"), F.col("doc_id"), shards=16)
    return placed.select(
        "row.doc_id", "row.size", "row.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
