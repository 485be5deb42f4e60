"""From raw documents to packed training sequences, stage by stage.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; run() writes every stage's result
as Parquet under spark.checkpoint.dir and reads it back as the documents of the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adtrail.llm.decontamination import without_leaks
from adtrail.llm.language import known_languages, train
from adtrail.llm.line_dedup import drop_boilerplate
from adtrail.llm.packing import packed_documents
from adtrail.llm.simhash import near_duplicates
from adtrail.llm.subwords import tokenizer_path
from adtrail.llm.tables import materialise, read_table


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that fit a language's model; rejected ones, and those without a letter, go."""
    return known_languages(docs, train(docs))


def without_boilerplate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that are boilerplate of their source."""
    cleaned = drop_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest doc_id of every near-duplicate group; documents without a doc_id stay."""
    kept = near_duplicates(docs).where("doc_id = component_id").select("doc_id").distinct()
    return docs.where("doc_id IS NOT NULL").join(kept, "doc_id", "left_semi").unionByName(docs.where("doc_id IS NULL"))


def without_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that repeat no item of the benchmark table."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' token ids, packed into sequences of 2048."""
    return packed_documents(docs, tokenizer_path("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("language", known_language),
    ("line dedup", without_boilerplate),
    ("near-duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
