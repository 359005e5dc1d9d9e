"""From raw documents to packed training sequences, stage by stage.

Every stage takes the documents that the one before kept. The result of each is written to
shared storage and read again, so a lost executor costs one stage at most.
"""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from quillstream.config import saved
from quillstream.llm.exact_dedup import keep_one_copy
from quillstream.llm.language import keep_identified, learn_languages
from quillstream.llm.near_dedup import keep_one_of_each_group
from quillstream.llm.packing import pack_documents
from quillstream.llm.quality import keep_good, learn_quality


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a clear language, by those that name theirs. If none does, all stay."""
    model = learn_languages(docs)
    return keep_identified(docs, model) if model else docs


def good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of good quality, as the table ``labels`` marks it. Without both kinds of labels,
    all stay."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", "quality")
    model = learn_quality(docs, labels)
    return keep_good(docs, model) if model else docs


def distinct(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    index = f"digests_{uuid.uuid4().hex}"
    kept = keep_one_copy(docs, index)
    spark.sql(f"DROP TABLE {index}")  # created above; the result no longer reads it
    return kept


def dissimilar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' places in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=0)


STAGES = [("language ID", identified), ("quality classifier", good), ("exact dedup", distinct),
          ("near dedup", dissimilar), ("best-fit packing", packed)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` and return the packed sequences."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
