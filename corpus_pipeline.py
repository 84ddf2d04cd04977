"""Build training blocks from raw documents: ``python corpus_pipeline.py DATA_DIR OUTPUT_DIR``.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve their input columns, including any extra ones.
Empty input produces empty output, and texts are never truncated.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.decontamination import decontaminate
from freshet.llm.language import keep_known_languages, train_language_model
from freshet.llm.mixing import MixPlan
from freshet.llm.near_duplicates import drop_near_duplicates
from freshet.llm.pii import mask_pii, train_tagger
from freshet.llm.pii_examples import generate_synthetic_examples
from freshet.llm.queries import TRAINING_MIX, read_corpus_table
from freshet.llm.staging import keeps_only_its_result
from freshet.session import build_session


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` labels and drop documents in unknown languages.

    Texts that are null, empty or contain no letters are dropped. A null ``lang`` only excludes a row from training.
    """
    return keep_known_languages(docs, train_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (similarity threshold 0.8 on five-word shingles).

    Identical rows are deduplicated. Rows with no words or a null id are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing an exact or edited copy of a ``benchmark`` item. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars``. No rows are dropped; a null text stays null and gets a null count."""
    masked_df = mask_pii(docs, train_tagger(generate_synthetic_examples(spark)))
    return (
        masked_df.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else masked_df
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents into shards of fixed-length blocks in which each source has its target weight.

    Null is treated as a separate source. Texts with no words are skipped, and duplicate rows count once.
    """
    return MixPlan(docs, TRAINING_MIX).blocks()


STAGES = [
    ("language_id", filter_languages),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_copies),
    ("pii", mask_private_data),
    ("source_mixing", mix_sources),
]


@keeps_only_its_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result in the shared staging directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = keeps_only_its_result(stage)(spark, docs, sf_dir)
    return final_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and mix it into training blocks."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the blocks")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
