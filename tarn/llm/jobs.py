"""Ready-to-run corpus jobs. Each takes ``(spark, data_dir)`` and applies one operator to a whole table."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, crc32, get, length, lit

from tarn.llm.decontamination import find_leaks
from tarn.llm.embedding_duplicates import near_duplicate_vectors
from tarn.llm.language import identify_language, learn_profiles
from tarn.llm.lm_scoring import score_texts
from tarn.llm.main_text import extract_main_text
from tarn.llm.mixing import plan_mix, allocate_targets, compute_source_sizes
from tarn.llm.near_duplicates import SimilarityConfig, near_duplicate_groups
from tarn.llm.tables import BENCHMARK, DOCUMENTS, EMBEDDINGS, LABELS, PAGES
from tarn.llm.toxicity import train_toxicity_model, score_toxicity
from tarn.llm.words import word_count
from tarn.operators.ordered import with_row_numbers
from tarn.scratch import spill

# Mixing weights, assigned round-robin to the sources sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Brute-force reference implementation of ``minhash_near_dedup`` in DuckDB SQL.
NEAR_DUPLICATE_GROUPS_SQL = (
    resources.files(__package__) / "sql/near_duplicate_groups.sql"
).read_text(encoding="utf-8")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. Trains on 75% of the documents and flags the rest as held out."""
    docs = DOCUMENTS.read_as_stored(spark, data_dir).withColumn(
        "held_out", _in_fold(2, of=4)
    )
    profiles = learn_profiles(docs.filter("NOT held_out"))
    return identify_language(docs, profiles).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using a 0.85 similarity threshold on five-word shingle sets."""
    return near_duplicate_groups(
        DOCUMENTS.read_as_stored(spark, data_dir), SimilarityConfig(threshold=0.85)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with the site template removed."""
    extracted = extract_main_text(PAGES.read_as_stored(spark, data_dir))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "template_blocks", "furniture_blocks"
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix the same size as the corpus."""
    plan = plan_weighted_mix(DOCUMENTS.read_as_stored(spark, data_dir))
    sampled_words = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Trains on the labels of 80% of the documents and flags the rest as held out."""
    docs = DOCUMENTS.read_as_stored(spark, data_dir)
    held_out = _in_fold(0, of=5)
    model = train_toxicity_model(
        docs, LABELS.read_as_stored(spark, data_dir).filter(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group within its label, at a cosine similarity threshold of 0.98."""
    return near_duplicate_vectors(
        EMBEDDINGS.read_as_stored(spark, data_dir), threshold=0.98
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that contain a benchmark item, verbatim or edited, with the item and the aligned passage."""
    return find_leaks(
        DOCUMENTS.read_as_stored(spark, data_dir),
        BENCHMARK.read_as_stored(spark, data_dir),
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log probability. Trains on 6/7 of the documents and holds out the rest."""
    return score_texts(
        DOCUMENTS.read_as_stored(spark, data_dir).withColumn(
            "held_out", _in_fold(2, of=7)
        )
    )


def plan_weighted_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with the same word count as ``docs``, assigning ``SOURCE_WEIGHTS`` by source name (nulls last)."""
    sizes = spill(
        docs.select("doc_id", col("source").cast("string"), word_count().alias("size"))
    )
    sources = with_row_numbers(
        compute_source_sizes(sizes), [], [asc_nulls_last("source")], "number"
    )
    weight = get(
        lit(list(SOURCE_WEIGHTS)),
        ((col("number") - 1) % len(SOURCE_WEIGHTS)).cast("int"),
    )
    return plan_mix(sizes, allocate_targets(sources.withColumn("weight", weight)))


def _in_fold(fold: int, of: int) -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % of == fold
