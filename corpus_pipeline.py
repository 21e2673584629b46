"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns the documents that go
on, with the columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import language, near_duplicates, packing, repeats, toxicity
from starloom.llm.queries import TOXIC_FROM, tokenizer
from starloom.llm.rows import free_name, with_row_ids
from starloom.session import new_work_dir

#: Documents that share so many of a hundred shingles are near copies.
NEAR_COPY_PERCENT = 80


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without a letter, and those for which no language holds half of the belief."""
    model = language.fit_languages(docs)
    found = free_name(docs, "found")
    sure = (F.col(f"{found}.lang") != language.UNKNOWN) & (F.col(f"{found}.score") >= 0.5)
    return docs.withColumn(found, language.identify(model, F.col("text"))).filter(sure).select(docs.columns)


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that the classifier, fitted on the labels, takes for toxic."""
    model = toxicity.fit_toxicity(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(toxicity.toxicity(model, F.col("text")) < TOXIC_FROM)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies, and one of several equal rows."""
    row_id = free_name(docs, "row_id")
    rows = with_row_ids(docs, row_id, distinct=True)
    groups = near_duplicates.near_duplicates(rows.select(F.col(row_id).alias("doc_id"), "text"), least_percent=NEAR_COPY_PERCENT)
    kept = groups.filter("kept").select(F.col("doc_id").alias(row_id))
    return rows.join(kept, row_id, "left_semi").select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cuts passages that an earlier document has; bytes of a cut character go too."""
    row_id = free_name(docs, "row_id")
    rows = with_row_ids(docs, row_id)
    cut = repeats.cut_repeats(rows.select(F.col(row_id).alias("doc_id"), "text")).select(F.col("doc_id").alias(row_id), F.try_validate_utf8("kept").alias("_whole"), "kept")
    text = F.coalesce("_whole", F.regexp_replace(F.make_valid_utf8("kept"), "�", ""))
    new = cut.select(row_id, text.alias("text"))
    return rows.drop("text", "n_chars").join(new, row_id).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the documents into sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer("word_bpe_49k.json"))


STAGES = [
    ("language", with_language),
    ("toxicity", without_toxic),
    ("near duplicates", one_of_each),
    ("repeated passages", without_repeats),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs all stages over the documents; each one's result is written and read again."""
    docs, folder = spark.read.parquet(f"{data_dir}/documents.parquet"), new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
