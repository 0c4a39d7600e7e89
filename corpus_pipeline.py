"""Five-stage pipeline from raw documents to packed training sequences, with Parquet intermediates.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All
but the last preserve the input columns, including extra ones. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from lodgeclime.llm import language, packing, recipe, simhash, toxicity
from lodgeclime.llm.carried import carried, restore_columns
from lodgeclime.llm.samples import in_fold
from lodgeclime.llm.tables import read_corpus_table
from lodgeclime.llm.tokens import tokenizer_file
from lodgeclime.sources.folders import OwnedFolder
from lodgeclime.sources.scratch import new_scratch_path, scratch_scope


def filter_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on `labels`. Keep null and empty texts."""
    labels = read_corpus_table(spark, sf_dir, "labels").where(
        ~in_fold(*recipe.TOXICITY_HOLDOUT)
    )
    return toxicity.drop_toxic(docs, toxicity.fit_toxicity(docs, labels))


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that have no letters or match no corpus language, and fill null `lang` values."""
    profiles = language.fit_profiles(docs.where(~in_fold(*recipe.LANGUAGE_HOLDOUT)))
    return language.filter_by_language(docs, profiles)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group.

    Null and empty texts form a single group, and null ids sort last.
    """
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample and upsample documents to the target weights, returning one row per occurrence.

    A null `source` is treated as web, a null `lang` gets the weight of unlisted languages, and a
    null or empty text counts as one token.
    """
    mixture_input = docs.select(carried(docs), "doc_id", "text", "lang", "source")
    return restore_columns(recipe.build_training_mixture(mixture_input), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack texts, returning one row per chunk with token `ids` and sequence position.

    Duplicate rows are packed separately. A null or empty text yields only the end-of-sequence id.
    """
    capacity = recipe.SEQUENCE_TOKENS
    chunks = packing.tokenize_into_pieces(
        docs, tokenizer_file(), capacity, recipe.SEQUENCE_END_ID
    )
    return packing.pack_pieces(chunks, capacity)


STAGES = [
    ("toxicity", filter_toxic_documents),
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table.

    Each stage's output is written to the shared scratch directory. Its temporary tables and the
    previous output are deleted as soon as it finishes, so at most two outputs are stored at a time.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_output = None
    for name, stage in STAGES:
        stage_output = OwnedFolder(spark, new_scratch_path(spark, name))
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.mode("append").parquet(stage_output.path)
        if previous_output:
            previous_output.remove()
        docs = spark.read.parquet(stage_output.path)
        previous_output = stage_output
    return docs
