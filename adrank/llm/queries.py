"""The corpus operators applied to whole tables.

Each function takes a session and the folder that holds the tables as
``<name>.parquet``, and applies one operator to every row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.chat_format import maximal_conversations
from adrank.llm.collocations import collocations
from adrank.llm.decontamination import contamination_report
from adrank.llm.exact_dedup import exact_duplicates
from adrank.llm.jaccard_join import near_duplicates
from adrank.llm.line_dedup import remove_shared_lines
from adrank.llm.packing import pack
from adrank.llm.substring_dedup import remove_repeated_passages
from adrank.llm.token_alignment import align_tokenizers
from adrank.llm.token_counts import cut_for_budget, prefix_counts, token_count, token_length
from adrank.llm.toxicity import score, train
from adrank.sources.tables import table_path

#: Of this many hash classes of documents, class 0 is held out from training.
FOLDS = 5


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer's file: a path, or a name in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), name), encoding="utf-8") as file:
        return file.read()


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of near duplicates and number of links."""
    return near_duplicates(table(spark, base_dir, "documents"))


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats passages of ten words from the benchmark."""
    return contamination_report(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that has not seen the held-out fold."""
    docs, labels = table(spark, base_dir, "documents"), table(spark, base_dir, "labels")
    fold = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(FOLDS))
    return score(docs, train(docs, labels.where(fold != 0), label_col="toxic")).select(
        "doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def packed_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's training batch of 16,384 tokens or fewer."""
    return pack(table(spark, base_dir, "documents"), token_length(F.col("text"), tokenizer_file("byte_bpe_50k.json")))


def lines_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without lines that five sources or more share."""
    return remove_shared_lines(table(spark, base_dir, "documents"))


def document_token_counts(
    spark: SparkSession, base_dir: str, tokenizer: str = "byte_bpe_50k.json", limit: int = 1024
) -> DataFrame:
    """Tokens of every document, whether they exceed ``limit``, and how many of its first characters fit in (``n_fitting``)."""
    tables = prefix_counts(table(spark, base_dir, "documents"), tokenizer_file(tokenizer))
    n_tokens = token_count(F.col("tokens"))
    whole = F.coalesce(F.get("ends", F.size("ends") - 1), F.lit(0))
    fitting = F.when(n_tokens > limit, cut_for_budget(F.col("ends"), F.col("tokens"), limit)).otherwise(whole)
    return tables.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > limit).alias("over_limit"), fitting.alias("n_fitting"))


def training_chats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whole logged conversations in the chat template, without their earlier snapshots."""
    return maximal_conversations(table(spark, base_dir, "conversations"))


def exact_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's group of equal texts and whether it is the one that stays."""
    return exact_duplicates(table(spark, base_dir, "documents"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's size and digest without passages of 13 words that an earlier one has."""
    kept = remove_repeated_passages(table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def tokenizer_alignment(
    spark: SparkSession, base_dir: str, byte_tokenizer: str = "byte_bpe_50k.json", piece_tokenizer: str = "piece_bpe_32k.model"
) -> DataFrame:
    """How the tokens of two tokenizers line up in every document."""
    with open(os.path.join(os.environ.get("TOKENIZER_DIR", ""), piece_tokenizer), "rb") as file:
        return align_tokenizers(table(spark, base_dir, "documents"), tokenizer_file(byte_tokenizer), file.read())[1]


def language_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two to four words in every language."""
    return collocations(table(spark, base_dir, "documents"))
