"""Assign documents to holdout folds and draw size-limited samples of labelled documents."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    crc32,
    lit,
    min_by,
    octet_length,
    pmod,
    row_number,
    xxhash64,
)

from lodgeclime.llm.batches import sanitize_utf8
from lodgeclime.sources.scratch import materialize, materialize_with_metrics


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether `doc_id`, as a string, hashes to `fold` by CRC-32. A null id is in no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, label_col: str, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample distinct, untruncated labelled texts by hash: `example` (0-based), `text`, `label`.

    The sample has at most `max_rows` texts and `max_bytes` in total. Null ids and labels other than
    0 and 1 are ignored. If an id or text has conflicting labels, 1 takes precedence. If an id has
    several texts, only one is used.
    """
    labelled = labels.where(col(label_col).isin(0, 1)).groupBy("doc_id")
    labelled = labelled.agg(F.max(label_col).cast("int").alias("label"))
    labelled = labelled.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
    labelled, metrics = materialize_with_metrics(labelled, rows=count("*"))

    # Pre-filter so the single task that merges the top-k doesn't receive k rows from every partition.
    sample_key = pmod(xxhash64("doc_id"), lit(1 << 40)) / (1 << 40)
    candidates = labelled.where(sample_key * metrics["rows"] < 2 * max_rows + 100)
    sampled_ids = broadcast(candidates.orderBy(sample_key, "doc_id").limit(max_rows))
    texts = docs.select("doc_id", "text").join(sampled_ids, "doc_id")
    texts = texts.withColumn("text", sanitize_utf8("text"))
    texts = texts.withColumns({"hash": xxhash64("text"), "bytes": octet_length("text")})
    texts = materialize(texts.where(col("bytes") <= max_bytes))

    per_id = texts.groupBy("doc_id", "label")
    per_id = per_id.agg(
        F.min("hash").alias("hash"), min_by("bytes", "hash").alias("bytes")
    )
    hash_window = Window.orderBy("hash")
    examples = per_id.groupBy("hash", "bytes").agg(F.max("label").alias("label"))
    examples = examples.withColumns(
        {
            "example": row_number().over(hash_window) - 1,
            "bytes": F.sum("bytes").over(hash_window),
        }
    )
    examples = broadcast(examples.where(col("bytes") <= max_bytes))
    sample = (
        texts.select("hash", "text")
        .join(examples, "hash")
        .select("example", "text", "label")
    )
    return materialize(sample.distinct())
