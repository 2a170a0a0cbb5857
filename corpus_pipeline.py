"""From raw documents to training sequences.

Documents in no recognisable language go, then near-duplicates of earlier ones,
passages that earlier documents have, and secrets; what remains is tokenized
and packed. Each stage reads what the one before has written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.language import keep_identified, train
from eventide.llm.minhash import drop_near_duplicates
from eventide.llm.packing import pack_documents
from eventide.llm.repeats import remove_repeats
from eventide.llm.secret_scan import redact_secrets
from eventide.llm.token_counts import model_path
from eventide.plans.workspace import new_run_folder

#: Documents that pass to Python at a time; Spark and the Python worker each hold a whole batch of them.
BATCH_ROWS = 2_000


def in_small_batches(docs: DataFrame) -> DataFrame:
    """The same documents; from now on their session hands Python a few of them at a time, as texts can be long."""
    docs.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tell the language of each document; those in none that can be told, or without any letter, go."""
    docs = in_small_batches(docs)
    return keep_identified(docs, train(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(in_small_batches(docs))


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out the passages that a document with a smaller id has."""
    return with_length(remove_repeats(in_small_batches(docs)))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of passwords, keys and what belongs to them."""
    return with_length(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens, each piece with its language."""
    return pack_documents(in_small_batches(docs), model_path("byte_bpe_50k.json"), model_path("byte_bpe_50k.tiktoken"),
                          keep=("lang_pred", "lang_score"))


def with_length(docs: DataFrame) -> DataFrame:
    """Documents whose number of letters, if they have that column, is that of their new text."""
    return docs.withColumns({c: F.length("text").cast("long") for c in docs.columns if c == "n_chars"})


STAGES = [
    ("language identification", identify),
    ("near-duplicate removal", drop_copies),
    ("repeated passages", cut_repeats),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written to the shared folder before the next begins."""
    folder = new_run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
