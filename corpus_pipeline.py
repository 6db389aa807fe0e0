"""Prepares a table of documents for training: filters it, removes duplicates and packs it.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, sf_dir)``, where ``docs`` is what the stage before
has kept and ``sf_dir`` the folder with the tables. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import language, packing, quality, repeats, simhash
from quarry.session import work_dir
from quarry.sources.tables import read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told."""
    return language.keep_identified(docs)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of poor quality, as learned from the ``labels`` table."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def cut_repeated_strings(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cuts strings of about fifty words that occur more than once out of the texts. A document may end up empty."""
    return repeats.without_repeats(docs, min_bytes=REPEATED_BYTES)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Gives every piece of every document its place in a training sequence."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], packing.WORD_VOCABULARY))


REPEATED_BYTES = 250  # fifty short words

STAGES = [
    ("language identification", identify_language),
    ("quality classifier", filter_quality),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated-string removal", cut_repeated_strings),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table. What each stage returns is written as Parquet into a new folder
    under ``spark.checkpoint.dir`` and read again, so a lost executor costs at most part of one stage."""
    folder = f"{work_dir(spark)}/quarry/corpus-pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
