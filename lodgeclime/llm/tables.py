"""Schemas and reader for the corpus tables, stored in one folder as `<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from lodgeclime.sources.tables import table_path

COLUMNS = {
    "documents": dict(
        doc_id="long", text="string", lang="string", source="string", n_chars="long"
    ),
    "labels": dict(doc_id="long", quality="int", toxic="int"),
    "embeddings": dict(vec_id="long", embedding="array<double>"),
    "pages": dict(page_id="long", url="string", html="string"),
}


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table's known columns and cast them to the types declared in `COLUMNS`."""
    raw_df = spark.read.parquet(table_path(folder, name))
    return raw_df.select(
        *[col(column).cast(dtype) for column, dtype in COLUMNS[name].items()]
    )
