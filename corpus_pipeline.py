"""From raw documents to an encoded training mix, in five stages.

Each stage takes (spark, docs, tables) and returns a DataFrame; ``run`` writes
each result as Parquet and hands it to the next stage. ``tables`` is the folder
with the Parquet tables, of which the first stage reads the quality labels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattaudit.llm.chunk_tokens import encode_documents
from wattaudit.llm.line_dedup import remove_repeated_passages
from wattaudit.llm.queries import tokenizer_definition
from wattaudit.llm.risk_rules import judge_documents
from wattaudit.llm.simhash import near_duplicate_groups, one_of_each_group
from wattaudit.llm.source_mix import mixed_documents
from wattaudit.llm.storage import read, shared_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs, read(spark, tables, "labels")).where("kept").select("doc.*")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages seen before; those that held nothing else go."""
    cleaned = remove_repeated_passages(docs)
    emptied = (F.col("text") == "") & (F.col("doc.text") != "")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    rows = cleaned.where(~F.coalesce(emptied, F.lit(False))).select(F.col("doc").withField("text", F.col("text")).withField("n_chars", length).alias("doc"))
    return rows.select("doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return one_of_each_group(docs, near_duplicate_groups(docs, shingle_words=4, max_bits=4))


def mix_sources_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The training mix: documents as often as their source's target weight asks for."""
    return mixed_documents(docs)


def encode_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The mix as token ids."""
    return encode_documents(docs, tokenizer_definition()).withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("source mix", mix_sources_to_weights),
    ("token ids", encode_mix),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table of documents, each written to a new folder in the cluster's shared one."""
    docs = read(spark, tables, "documents")
    folder = f"{shared_folder(spark)}/corpus-{uuid.uuid4().hex[:12]}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
