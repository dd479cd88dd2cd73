"""Queries that run the corpus operators on a directory of tables with standard parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedgate.llm import byte_bpe, warc
from feedgate.llm.capture_index import build_capture_index
from feedgate.llm.decontamination import with_leaks
from feedgate.llm.kd_search import top_k
from feedgate.llm.line_chunks import remove_duplicate_chunks
from feedgate.llm.near_duplicates import with_duplicate_class
from feedgate.llm.tables import load
from feedgate.llm.toxicity import fit_toxicity, with_toxicity
from feedgate.llm.toxicity_model import ToxicityModel
from feedgate.llm.url_rules import ALLOW, BLOCK, classify_urls
from feedgate.llm.vocabulary import read_vocabulary
from feedgate.operators.layout import repartition_small_input
from feedgate.storage.scratch import scratch_dir

TOXIC_SCORE = 0.7
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)
QUANTISATION_STEPS = 64
QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def is_held_out(key: str) -> Column:
    """Return whether a row is in the one-third holdout split excluded from training."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 3 == 1


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on the labelled documents outside the holdout split."""
    labels = load(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    return fit_toxicity(load(spark, data_dir, "documents"), labels)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id and size of each document's class of exact and near duplicates."""
    classes = with_duplicate_class(load(spark, data_dir, "documents"))
    is_duplicate = F.col("doc_id") != F.col("class_id")
    return classes.select(
        "doc_id", "class_id", "class_size", is_duplicate.alias("is_duplicate")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    docs = repartition_small_input(load(spark, data_dir, "documents"))
    return with_toxicity(docs, toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out("doc_id").alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        "toxic_sentences",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applied URL rule and verdict for each page. Pages that match no rule are allowed."""
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules = (
        spark.range(1, numPartitions=1)
        .select(F.inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    classified = classify_urls(load(spark, data_dir, "pages"), rules)
    return classified.select("page_id", "host", "path", "rule", "verdict")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing line chunks that occur earlier in the corpus."""
    docs = remove_duplicate_chunks(load(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "removed_lines")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-k neighbours of every twentieth vector by inner product after quantisation."""

    def quantise(value: Column) -> Column:
        return F.when(F.abs(value) < float("inf"), F.floor(value * QUANTISATION_STEPS))

    embeddings = load(spark, data_dir, "embeddings")
    vectors = embeddings.withColumn("embedding", F.transform("embedding", quantise))
    return top_k(
        vectors,
        vectors.where(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0),
        NUM_NEIGHBOURS,
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    docs = repartition_small_input(load(spark, data_dir, "documents"))
    return byte_bpe.encode_and_decode(docs, read_vocabulary()).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded_bytes", 256).alias("decoded_sha256"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and build the per-URL capture index."""
    archive_dir = scratch_dir(spark, "archives")
    warc.write_archives(load(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(warc.read_archives(spark, archive_dir)).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "timestamp",
        "capture",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's leaked benchmark items and maximum overlap."""
    docs = repartition_small_input(load(spark, data_dir, "documents"))
    return with_leaks(docs, load(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.col("leaks.item_id").alias("item_ids"),
        F.coalesce(F.array_max("leaks.overlap"), F.lit(0.0)).alias("overlap"),
    )
