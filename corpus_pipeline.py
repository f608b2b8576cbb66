"""From raw documents to token ids: the stages that make a training corpus.

Each stage takes (spark, docs, folder of the extracts) and works on all that the one
before it kept.  Between stages the documents are written and read again, so a
lost executor costs no more than its own stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourbank.llm.bpe import encode_texts, read_ranks
from hourbank.llm.language_id import UNKNOWN, identify_languages
from hourbank.llm.mixing import mix
from hourbank.llm.quality import score_quality
from hourbank.llm.shingle_join import join_by_shingles
from hourbank.plans.materialize import materialize
from hourbank.session import new_work_dir

LEAST_QUALITY = 0.3
# A text unlike all that was learned scores about 0.5 or less; of documents held out from learning, 99.9 % score higher than this limit.
LEAST_LANGUAGE_SCORE = 0.53


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is probably of low quality, as the labels mark it."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), F.lit(True))
    return scored.filter(F.col("score") >= LEAST_QUALITY).select(*docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters, and those that resemble none of the languages of the corpus."""
    found = identify_languages(docs, F.lit(True))
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of near copies, keep the document with the smallest id; of repeated rows, keep one."""
    copies = join_by_shingles(docs).filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin the documents of each source to its target weight."""
    return mix(docs)


def to_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document of the mix."""
    ranks = read_ranks(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_multi_50k.tiktoken")
    return encode_texts(docs, ranks).select("doc_id", "lang", "source", "ids")


STAGES = [
    ("quality", keep_good),
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("mix", mix_to_targets),
    ("token ids", to_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages; return the token ids of the corpus."""
    folder, docs = new_work_dir(spark, "corpus"), spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), folder, name.replace(" ", "_"))
    return docs
