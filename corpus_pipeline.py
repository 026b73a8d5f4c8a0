"""Build a training corpus: language and toxicity filtering, near-deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
dataset directory containing the labels and the benchmark. All stages except the last only filter ``docs``.
"""

from pyspark.sql import DataFrame, SparkSession

from tarn.llm.decontamination import drop_contaminated
from tarn.llm.jobs import plan_weighted_mix
from tarn.llm.language import filter_known_languages, learn_profiles
from tarn.llm.mixing import replicate_documents
from tarn.llm.near_duplicates import drop_near_duplicates
from tarn.llm.tables import BENCHMARK, DOCUMENTS, LABELS
from tarn.llm.toxicity import drop_toxic, train_toxicity_model
from tarn.scratch import create_scratch_folder, spill


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches none of the languages in the ``lang`` column."""
    return filter_known_languages(docs, learn_profiles(docs))


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a classifier on the labelled documents and drop predicted toxic ones. No-op without toxic labels."""
    return drop_toxic(
        docs, train_toxicity_model(docs, LABELS.read_as_stored(spark, sf_dir))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate group. Documents without words are always kept."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or edited. No-op if the benchmark is empty."""
    return drop_contaminated(docs, BENCHMARK.read_as_stored(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, numbered by ``copy``, to match the source weights by word count."""
    return replicate_documents(docs, plan_weighted_mix(docs))


STAGES = [
    ("language_id", filter_language),
    ("toxicity", filter_toxicity),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents. Each stage's Parquet output is deleted once the next is written."""
    docs = DOCUMENTS.read_as_stored(spark, sf_dir)
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        docs = spill(stage(spark, docs, sf_dir), str(folder))
        if previous_folder:
            previous_folder.remove()
        previous_folder = folder
    return docs
