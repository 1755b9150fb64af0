"""From raw documents to token ids: filter, deduplicate, mix and encode.

Every stage takes the documents its predecessor kept and, but for the last,
returns documents with the same columns; mixing adds ``mix_slot``, which the
result keeps, since tables read again have no order of their own. Stages are
written as Parquet and read again in between, so a lost executor costs no more
than its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.llm.byte_bpe import default_ranks_path, encode_texts
from zonecast.llm.compression_quality import GOOD_ENOUGH, quality_scorer
from zonecast.llm.near_duplicates import near_duplicate_groups
from zonecast.llm.source_mix import mix_sources
from zonecast.llm.toxic_spans import toxicity_tagger
from zonecast.llm.working import Scratch, read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts, each row judged by its text; a null text is an empty one."""
    score = quality_scorer(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(score(F.col("text")) >= GOOD_ENOUGH)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a toxic span, each row judged by its text; null and empty texts stay."""
    tag = toxicity_tagger(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(tag(F.col("text"))["score"] < 0.5)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates, one row of each id; rows without an id stay."""
    copies = near_duplicate_groups(docs).where("not kept and doc_id is not null").select("doc_id").distinct()
    # Longer than any column, so that none has this name.
    unnamed = "_".join(["row", *docs.columns])
    numbers = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    first = docs.join(copies, "doc_id", "left_anti").withColumn(unnamed, numbers)
    return first.dropDuplicates(["doc_id", unnamed]).select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, repeated rows too, with the slot that holds every source at its target weight.

    Readers sort by ``mix_slot``; the table itself is in no order. A document
    column called ``mix_block`` stays as it is.
    """
    aside = "_".join(["own", *docs.columns])
    mixed = mix_sources(docs.withColumnRenamed("mix_block", aside)).drop("mix_block")
    return mixed.withColumnRenamed(aside, "mix_block")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every row as byte-level BPE token ids, none for a null text, with its slot in the mix."""
    return encode_texts(docs, default_ranks_path(), keep=["mix_slot"])


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each),
    ("source_mix", mix),
    ("byte_bpe", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    scratch = Scratch(spark)
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
        if i:
            scratch.drop(STAGES[i - 1][0])
    return docs
