"""A training corpus from raw documents, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written as
Parquet and read again as the next one's ``docs``. All but the last keep the columns of
``documents``; the last returns where each piece of a text stands in the packed sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.llm import decontamination, language_id, near_duplicates, packing, personal_data
from headway.llm.batches import read_columns, tokenizer_file
from headway.session import checkpoint_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set ``lang`` to the language predicted from the text; texts without a letter go.

    Profiles are learnt from the labels that the documents came with.
    """
    profiles = language_id.learn_profiles(docs.select("text", "lang"))
    found = language_id.identify(docs, profiles).where(F.col("lang_pred") != language_id.UNKNOWN_LANGUAGE)
    return found.withColumn("lang", F.col("lang_pred")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, that with the smallest doc_id."""
    return near_duplicates.keep_first(docs).select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = read_columns(spark, sf_dir, "benchmark", "item_id", "text")
    return decontamination.find_benchmark(docs, benchmark).where("found.n_hit = 0").select(*docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    clean = personal_data.find_personal_data(docs, redact=True).select(*docs.columns)
    return clean.withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokenized texts into sequences of 2048 tokens."""
    return packing.pack_texts(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("identify language", identify_language),
    ("drop near-duplicates", drop_near_duplicates),
    ("drop benchmark text", drop_benchmark_text),
    ("redact personal data", redact_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the data set's documents; each one's result is a table of its own."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = read_columns(spark, sf_dir, "documents", "doc_id", "text", "lang", "source", "n_chars")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
