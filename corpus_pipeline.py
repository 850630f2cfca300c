"""A corpus-cleaning pipeline: raw documents in, training batches out.

Each stage takes (spark, docs, base_dir) and returns the documents that it
keeps, with their columns; the last one returns the training batches.  ``run``
writes every stage's result and reads it again for the next one, so a lost
executor never takes the pipeline back further than the stage it is in.

The first stage gives every row a key of its own (``row_key``, or a longer name
if the documents have such a column), which the next ones decide by and the last
one leaves out.  So each row is kept or dropped by its own text,
also when it has no doc_id or repeats one.  Of copies, the first row stays.  An
empty table gives an empty one at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrank.llm.decontamination import find_passages
from adrank.llm.exact_dedup import exact_duplicates
from adrank.llm.jaccard_join import near_duplicates
from adrank.llm.ngram_filter import small_batches
from adrank.llm.packing import pack
from adrank.llm.queries import table, tokenizer_file
from adrank.llm.token_counts import token_length
from adrank.llm.toxicity import score, train
from adrank.storage import stage


#: How the name of the column with each row's own key starts.
KEY = "row_key"


def key_of(docs: DataFrame) -> str:
    """The key column that the first stage has added: the last one."""
    return docs.columns[-1]


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose key is in the single column of ``dropped``."""
    return docs.join(stage(dropped.toDF("dropped_key"), "dropped-documents"), docs[key_of(docs)] == F.col("dropped_key"), "left_anti")


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labelled ones, scores below 0.5, with their keys."""
    # Written once, because the keys would change with the way the table is read.
    key = KEY
    while key in docs.columns:
        key += "_"
    docs = stage(docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    model = train(docs, table(spark, base_dir, "labels"), label_col="toxic")
    with small_batches(spark):
        return without(docs, score(docs, model, id_col=key).where("score >= 0.5").select("doc_id"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every group of equal texts."""
    return without(docs, exact_duplicates(docs, id_col=key_of(docs)).where("not kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of every class of near duplicates."""
    return without(docs, near_duplicates(docs, id_col=key_of(docs)).where("doc_id != class_id").select("doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without a passage of ten words from the benchmark."""
    return without(docs, find_passages(docs, table(spark, base_dir, "benchmark"), id_col=key_of(docs)).select("doc_id"))


def pack_batches(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The remaining documents dealt into training batches with little padding."""
    with small_batches(spark):
        return pack(docs, token_length(F.col("text"), tokenizer_file("byte_bpe_50k.json")))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack_batches),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``base_dir``."""
    docs = table(spark, base_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, base_dir), "pipeline-" + name.replace(" ", "-"))
    return docs
