"""Batch jobs that run the corpus operators on full tables with production settings.

``data_dir`` contains the Parquet tables ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality),
``benchmark`` (item_id, text), ``embeddings`` (vec_id, embedding, label) and ``pages`` (page_id, url, html).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freshet.llm.backoff import backoff_scores
from freshet.llm.decontamination import find_leaks
from freshet.llm.embedding_duplicates import embedding_duplicate_groups
from freshet.llm.language import identify_language, train_language_model
from freshet.llm.licenses import scan_licenses
from freshet.llm.main_text import extract_main_text
from freshet.llm.mixing import MixPlan, MixConfig
from freshet.llm.near_duplicates import near_duplicate_groups
from freshet.llm.pii import detect_pii, train_tagger
from freshet.llm.pii_examples import generate_synthetic_examples
from freshet.llm.pii_patterns import PATTERNS
from freshet.llm.quality import score_quality, train_quality_model, with_statistics
from freshet.llm.shipping import ship_library
from freshet.llm.staging import stage
from freshet.llm.superminhash import SimilarityConfig

TRAINING_MIX = MixConfig(weights=(3, 1, 2), volume=1.5, max_repeats=2)


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table after making sure the executors can import freshet."""
    ship_library(spark)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents and mark the first of each group as kept."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words, threshold),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out()
    )
    predictions_df = identify_language(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions_df.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def embedding_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.93
) -> DataFrame:
    """Group embeddings by cosine similarity within each label and mark the first of each group as kept."""
    return embedding_duplicate_groups(
        read_corpus_table(spark, data_dir, "embeddings"), threshold, "label"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and report the best match and its position."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = F.get("leaks", 0)
    return find_leaks(docs.select("doc_id", "text"), benchmark).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("bigint").alias("n_items"),
        F.coalesce(best_match["score"], F.lit(0.0)).alias("score"),
        *[
            best_match[name].alias(name)
            for name in ("item_id", "first_word", "last_word")
        ],
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans as ``kind:start:end``, with counts and a hash of the pattern matches."""
    docs = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    pii_df = detect_pii(docs, train_tagger(generate_synthetic_examples(spark)))
    pii_df = pii_df.withColumn(
        "certain", F.filter("spans", lambda span: span["by_pattern"])
    )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("certain", lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    def format_spans(column: str) -> Column:
        return F.array_join(
            F.transform(
                column, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans("certain"), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id",
        *map(count_matches, PATTERNS),
        digest,
        format_spans("spans").alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses detected by name or by notice text."""
    licenses_df = scan_licenses(read_corpus_table(spark, data_dir, "documents"))
    return licenses_df.withColumns(
        {name: F.array_join(name, ",") for name in ("base_labels", "labels")}
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights and report the number of words used from each document."""
    return MixPlan(
        read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX
    ).usage()


def document_perplexities(
    spark: SparkSession, data_dir: str, order: int = 3
) -> DataFrame:
    """Score each document with a leave-one-out n-gram model."""
    return backoff_scores(read_corpus_table(spark, data_dir, "documents"), order=order)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def document_quality(
    spark: SparkSession, data_dir: str, min_score: float = 0.3
) -> DataFrame:
    """Score each document's quality with a model fitted on the labels of the training split."""
    docs = with_statistics(read_corpus_table(spark, data_dir, "documents"))
    docs = stage(docs.select("doc_id", _is_held_out(), "statistics"))
    labels = read_corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    scored_df = score_quality(
        docs, train_quality_model(docs.filter("NOT held_out").join(labels, "doc_id"))
    )
    return scored_df.select(
        "doc_id",
        "held_out",
        "score",
        (F.col("score") >= min_score).cast("int").alias("predicted"),
    )


def _is_held_out() -> Column:
    """Flag a deterministic 20% holdout split, excluded from training. Documents with a null id are always held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True)
    ).alias("held_out")
