"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the corpus directory. All stages except
the last preserve the input columns. Null and empty texts pass the filters and are treated as
duplicates of each other. See the operator docstrings for other edge cases.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import byte_bpe
from feedgate.llm.decontamination import drop_contaminated
from feedgate.llm.line_chunks import remove_duplicate_chunks
from feedgate.llm.near_duplicates import drop_near_duplicates
from feedgate.llm.queries import TOXIC_SCORE, toxicity_model
from feedgate.llm.tables import load
from feedgate.llm.toxicity import drop_toxic
from feedgate.llm.vocabulary import read_vocabulary
from feedgate.operators.layout import repartition_small_input
from feedgate.storage.scratch import save, scratch_dir, scratch_scope


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in `sf_dir`."""
    return drop_toxic(
        repartition_small_input(docs), toxicity_model(spark, sf_dir), TOXIC_SCORE
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line chunks, update `n_chars`, and drop documents that become blank."""
    deduped_df = remove_duplicate_chunks(
        docs.select("doc_id", "text", F.struct("*").alias("row"))
    )
    is_unchanged = F.col("removed_lines") == 0
    n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text"))
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    filtered_df = deduped_df.where(is_unchanged | F.col("text").rlike(r"\S"))
    return filtered_df.select(row.alias("row")).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that leak an item from the benchmark in `sf_dir`."""
    return drop_contaminated(
        repartition_small_input(docs), load(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `is_lossless` (whether decoding restores the text)."""
    input_df = repartition_small_input(docs).drop(
        "token_ids", "n_tokens", "is_lossless"
    )
    packed_df = input_df.select("text", F.struct("*").alias("row"))
    original_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return byte_bpe.encode_and_decode(packed_df, read_vocabulary()).select(
        "row.*",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded_bytes") == original_bytes).alias("is_lossless"),
    )


STAGES = [
    ("toxicity", filter_toxicity),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing each result to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for stage_name, stage_fn in STAGES:
        output_dir = scratch_dir(spark, stage_name)
        with scratch_scope(spark):
            docs = save(stage_fn(spark, docs, sf_dir), output_dir)
    return docs
