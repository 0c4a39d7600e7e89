"""Queries that run each operator on its full input table. Each takes `(spark, sf_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad, octet_length, sha2

from lodgeclime.llm import (
    language,
    packing,
    quality_classifier,
    quality_rules,
    recipe,
    simhash,
    token_files,
    top_k,
    toxicity,
    web_archives,
)
from lodgeclime.llm.samples import in_fold
from lodgeclime.llm.tables import read_corpus_table
from lodgeclime.llm.tokens import tokenizer_file
from lodgeclime.sources.scratch import new_scratch_path


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    capacity = recipe.SEQUENCE_TOKENS
    pieces = packing.tokenize_into_pieces(
        docs, tokenizer_file(), capacity, recipe.SEQUENCE_END_ID
    )
    return packing.pack_pieces(_replace_ids_with_checksum(pieces), capacity)


def best_matching_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by quantised inner product."""
    vectors = top_k.quantise(
        read_corpus_table(spark, sf_dir, "embeddings"), recipe.VECTOR_SCALE
    )
    queries = vectors.where(col("vec_id") % recipe.QUERY_SAMPLE_INTERVAL == 0)
    return top_k.search(top_k.build_index(vectors), queries, recipe.NUM_NEIGHBOURS)


def quality_rule_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and whether it meets the limits for its language and source."""
    doc_stats = quality_rules.with_counts(read_corpus_table(spark, sf_dir, "documents"))
    verdicts = quality_rules.fit_and_apply_rules(doc_stats.drop("text"))
    return verdicts.select(
        "doc_id", *quality_rules.COUNT_COLUMNS, "base_failed", "kept", "failed_rules"
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out."""
    held_out = in_fold(*recipe.QUALITY_HOLDOUT)
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, sf_dir, "labels").where(~held_out)
    scored = quality_classifier.with_quality(
        docs, quality_classifier.fit_quality(docs, labels)
    )
    return _select_predictions(scored, held_out, recipe.QUALITY_THRESHOLD)


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip documents through token files and return their locations, sizes and checksums."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    output_dir = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        docs, output_dir, tokenizer_file(), recipe.FILE_END_ID
    )
    return _replace_ids_with_checksum(token_files.read_token_files(spark, output_dir))


def mixed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the documents in the training mixture, once per epoch that includes them."""
    return recipe.build_training_mixture(read_corpus_table(spark, sf_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the smallest id in its group."""
    docs = simhash.with_fingerprints(read_corpus_table(spark, sf_dir, "documents"))
    grouped = simhash.label_duplicate_groups(docs.select("doc_id", "fingerprint"))
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    return grouped.select(
        "doc_id", hex_fingerprint.alias("fingerprint"), "component_id"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's predicted toxicity score and whether its label was held out."""
    held_out = in_fold(*recipe.TOXICITY_HOLDOUT)
    docs = read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, sf_dir, "labels").where(~held_out)
    scored = toxicity.with_toxicity(docs, toxicity.fit_toxicity(docs, labels))
    return _select_predictions(scored, held_out, toxicity.THRESHOLD)


def predicted_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's detected language and whether it was held out from profile fitting."""
    held_out = in_fold(*recipe.LANGUAGE_HOLDOUT)
    docs = read_corpus_table(spark, sf_dir, "documents")
    predictions = language.with_language(
        docs, language.fit_profiles(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "margin"
    )


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip pages through web archives and return their records and resolved payload digests."""
    output_dir = new_scratch_path(spark, "archives")
    web_archives.write_archives(read_corpus_table(spark, sf_dir, "pages"), output_dir)
    digests = {
        "payload_bytes": octet_length("payload").cast("long"),
        "payload_digest": sha2("payload", 256),
    }
    records = (
        web_archives.read_archives(spark, output_dir)
        .withColumns(digests)
        .drop("payload")
    )
    resolved = web_archives.resolve_revisits(records, list(digests))
    return resolved.select("page_id", *digests, "record_type", "refers_to")


def _replace_ids_with_checksum(rows: DataFrame) -> DataFrame:
    return rows.withColumn("ids_crc32", crc32("ids")).drop("ids")


def _select_predictions(
    scored: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)
