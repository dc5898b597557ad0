"""From raw documents to token ids: filter, identify, remove near duplicates, mix and encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame. ``run`` writes what a stage returns as
Parquet to the shared folder and hands it to the next one, so a lost executor costs no finished stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spark_tabular.llm import bpe, jaccard, language, mixing, quality
from spark_tabular.llm.components import saved
from spark_tabular.llm.text import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or look like no language."""
    return quality.keep_good(docs, quality.fit_references(docs))


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit none of the corpus's languages."""
    return language.keep_identified(docs, language.fit_languages(docs))


def no_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return jaccard.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Raise small sources by reading them again, at most twice in all."""
    return mixing.mix_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts: doc_id, n_tokens and ids."""
    return bpe.encode_documents(docs, bpe.read_tokenizer())


STAGES = [
    ("quality rules", good_quality),
    ("language identification", known_language),
    ("near duplicates", no_near_duplicates),
    ("source mixing", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), "stage-" + name.replace(" ", "-"))
    return docs
