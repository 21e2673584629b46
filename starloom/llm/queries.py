"""The corpus operators applied to the tables of a folder.

Each query takes ``(spark, data_dir)``; the folder holds ``<name>.parquet``.
Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import embedding_duplicates as vectors
from starloom.llm import language, packing, quality, repeats, token_counts, token_ids, toxicity, url_filter, wavelet
from starloom.llm import near_duplicates as near
from starloom.session import new_work_dir

#: Scores from here on count as toxic.
TOXIC_FROM = 0.7
#: Urls to take or leave: host with its subdomains, start of the path, verdict.
URL_RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"), ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _fold(of: int) -> Column:
    """A fixed fold of each document, to hold some out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % of


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three of four folds."""
    documents = _documents(spark, data_dir).select("doc_id", "text", "lang")
    model = language.fit_languages(documents.filter(_fold(4) != 2))
    found = documents.select("doc_id", (_fold(4) == 2).alias("held_out"), language.identify(model, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.ambiguous")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two of three folds."""
    documents, labels = _documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    model = toxicity.fit_toxicity(documents, labels.filter(_fold(3) != 1))
    found = documents.select("doc_id", (_fold(3) == 1).alias("held_out"), toxicity.toxicity(model, F.col("text")).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    both = token_ids.round_trip(F.col("text"), tokenizer("byte_bpe_50k.json"))
    found = _documents(spark, data_dir).select("doc_id", both.alias("both")).select("doc_id", "both.*")
    return found.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their five-word shingles."""
    return near.near_duplicates(_documents(spark, data_dir), least_percent=85)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1024."""
    documents = _documents(spark, data_dir)
    # About so many examples, however large the table; a fixed draw from the ids picks them.
    share = 4000 / max(documents.count(), 1)
    drawn = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5 < share
    examples = documents.filter((F.length("text") <= 10_000) & drawn).select("text").toPandas()["text"].tolist()
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(F.col("text"), tokenizer("byte_bpe_50k.json"), examples).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > 1024)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of every document, and whether its rules' votes make it likelier good than bad."""
    counted = _documents(spark, data_dir).select("doc_id", quality.text_counts(F.col("text")).alias("counts")).checkpoint()
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    judged = quality.judge(counted).select("doc_id", *[F.col(f"counts.{n}").alias(n) for n in names], "quality")
    return judged.select("doc_id", *names, failed.alias("base_failed"), (~failed & (F.col("quality") > 0.5)).alias("kept"), "quality")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.9 or more."""
    return vectors.embedding_duplicates(spark.read.parquet(f"{data_dir}/embeddings.parquet"), least_cosine=0.9)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' token ids to wavelet files and reads them back."""
    path = new_work_dir(spark, "token-files")
    wavelet.write_token_files(_documents(spark, data_dir), path, tokenizer("byte_bpe_50k.json"), end_id=2)
    found = wavelet.read_token_files(spark, path)
    return found.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes that came before."""
    cut = repeats.cut_repeats(_documents(spark, data_dir))
    return cut.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document's tokens go in training sequences of 2048."""
    packed = packing.pack(_documents(spark, data_dir), tokenizer("word_bpe_49k.json"), end_id=0, capacity=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether to take each page, by rules for its url and by the hosts that its host is linked with."""
    return url_filter.judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)
