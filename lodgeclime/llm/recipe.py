"""Operator settings shared by the built-in queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from lodgeclime.llm.mixing import MixtureLevel, mix_to_weights

SEQUENCE_TOKENS = 2048
# End-of-document token ids for packed sequences and token files.
SEQUENCE_END_ID = 0
FILE_END_ID = 2

# (number of folds, holdout fold) for each model.
QUALITY_HOLDOUT = 4, 2
TOXICITY_HOLDOUT = 5, 0
LANGUAGE_HOLDOUT = 4, 2
QUALITY_THRESHOLD = 0.7

VECTOR_SCALE = 64
NUM_NEIGHBOURS = 20
QUERY_SAMPLE_INTERVAL = 20

# Sources in each curated domain. All other sources map to "web".
DOMAINS = {
    "reference": ["src1", "src2"],
    "books": ["src3", "src4", "src5"],
    "news": ["src6", "src7", "src8", "src9"],
}
MIXTURE = (
    MixtureLevel("domain", {"web": 0.4, "reference": 0.2, "books": 0.2, "news": 0.2}),
    MixtureLevel(
        "lang", {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}, default=0.02
    ),
    MixtureLevel("source"),
)
MAX_EPOCHS = 2
MIXTURE_SEED = 1


def domain() -> Column:
    cases = [
        when(col("source").isin(sources), name) for name, sources in DOMAINS.items()
    ]
    return coalesce(*cases, lit("web"))


def build_training_mixture(docs: DataFrame) -> DataFrame:
    """Resample to the `MIXTURE` weights, targeting the input token count. Add `domain` and `epoch`."""
    docs = docs.withColumn("domain", domain())
    return mix_to_weights(docs, MIXTURE, max_epochs=MAX_EPOCHS, seed=MIXTURE_SEED)
