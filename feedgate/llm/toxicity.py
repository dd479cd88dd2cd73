"""Train a toxicity model on a bounded sample of labelled texts and score every corpus sentence.

The model is defined in `toxicity_model`. Its size is fixed by the number of landmarks, so it is
shipped in the task closure, and scoring is a map step without a shuffle.
"""

from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedgate.llm.frames import Arrays, map_chunks, sanitise_text, with_struct_fields
from feedgate.llm.toxicity_model import ToxicityModel, TrainingConfig, train

# The kernel runs once per distinct word in a chunk, so larger chunks save work.
_CHUNK_BYTES = 5_000_000


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a sample of the `docs` labelled in `labels` (doc_id, toxic), capped by `config`.

    Texts may be single sentences or whole documents. Sampling uses a hash of the id, so it doesn't
    depend on partitioning. Null ids and labels are dropped, texts are deduplicated, and an id with
    conflicting labels is treated as toxic. If either class has no examples, the model gives all
    texts the same score of at most 0.5.
    """
    valid_labels = labels.select(
        "doc_id", (F.col("toxic").cast("int") == 1).alias("toxic")
    ).dropna()
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_order = (F.xxhash64("doc_id"), "doc_id")
    toxic_labels, clean_labels = (
        valid_labels.where(F.col("toxic") == label)
        .orderBy(*sample_order)
        .limit(config.max_texts // 2)
        for label in (True, False)
    )
    char_limit = config.max_chars // 2
    texts = docs.select("doc_id", sanitise_text("text").alias("text"))
    grouped = texts.join(
        F.broadcast(toxic_labels.union(clean_labels)), "doc_id"
    ).groupBy("toxic", "text")
    deduplicated = grouped.agg(
        F.min("doc_id").alias("doc_id"), F.max(F.length("text")).alias("chars")
    )
    cumulative_chars = F.sum("chars").over(
        Window.partitionBy("toxic").orderBy(*sample_order, "text")
    )
    sample = deduplicated.where(F.col("chars") <= char_limit).select(
        "toxic", cumulative_chars.alias("spent"), "text"
    )
    rows = sorted(sample.where(F.col("spent") <= char_limit).collect())
    return train([row.text for row in rows], [row.toxic for row in rows], config)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity `score` from 0 to 1 and a `toxic_sentences` count for each `text`.

    The score depends only on the text, which is never truncated. Null and empty texts get the
    baseline score of a text with no evidence of toxicity. All rows are preserved, including
    duplicates, and empty input gives empty output.
    """
    score_fn = partial(_score_chunks, model)
    schema = "score double, toxic_sentences bigint"
    return with_struct_fields(
        docs, map_chunks(sanitise_text("text"), score_fn, schema, _CHUNK_BYTES)
    )


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Return the rows that score below `threshold`, with their original columns."""
    scored = with_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.where(F.col("score") < threshold).select("row.*")


def _score_chunks(model: ToxicityModel, chunks: Arrays) -> Arrays:
    for texts in chunks:
        columns = model.judge(texts.to_pylist())
        yield pa.StructArray.from_arrays(columns, ["score", "toxic_sentences"])
