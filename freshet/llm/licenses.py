"""Detect license notices with an exact set-similarity join, using only built-in Spark functions.

Tokens are word bigrams. Texts are split into blocks with 50% overlap, so a notice fits entirely within one block
regardless of line breaks. A block matches a template if it contains a given fraction of the template's tokens.
The join orders tokens by corpus frequency and applies the prefix, length and positional filters of PPJoin
(Xiao, Wang, Lin and Yu, 2008), none of which introduces false negatives.
"""

import math
import re
import string
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.license_templates import PHRASES, TEMPLATES, LicenseTemplate
from freshet.llm.staging import stage
from freshet.sources.literals import nested_literal

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
CONTAINMENT_THRESHOLD = 0.75
# Template tokens are capped because they are broadcast and embedded in the query plan.
MAX_TEMPLATE_TOKENS = 100_000


def find_notices(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    threshold: float = CONTAINMENT_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per matching (block, template) pair.

    The output columns are the id, ``block_start`` (a word offset), ``template`` (an index into ``templates``),
    ``label`` and ``containment``. Blocks start every ``compute_block_stride(templates)`` words and are two strides
    long. Null and empty texts have no blocks, and duplicate rows produce duplicate matches.
    """
    scanned = _scan(docs, templates, {}, id_column, text_column)
    matches = _matches(scanned, templates, threshold).join(
        scanned.select("row", "id"), "row"
    )
    return matches.select(
        F.col("id").alias(id_column), "block_start", "template", "label", "containment"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = CONTAINMENT_THRESHOLD,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_words``, phrase match positions and license labels for each row.

    ``n_base`` counts the matches of ``phrases``, ``first_word`` and ``last_word`` are the start offsets of the first
    and last match, and ``base_labels`` holds the matched labels. ``labels`` adds the label of the matching template
    with the highest containment in each family, breaking ties by larger overlap and then by label order. Both are
    sorted arrays. ``score`` is the highest containment: 1 for a phrase match and 0 if there are no labels.

    Texts are scanned in full, and null is treated as empty. Rows are scored independently, even if their ids are null
    or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    scanned = _scan(docs, templates, phrases, id_column, text_column)
    sort_key = F.struct(-F.col("containment"), -F.col("overlap"), "label")
    best_matches = (
        _matches(scanned, templates, threshold)
        .groupBy("row", "family")
        .agg(
            F.min(sort_key)["label"].alias("label"), F.max("containment").alias("score")
        )
    )
    row_labels = best_matches.groupBy("row").agg(
        F.collect_set("label").alias("found"), F.max("score").alias("score")
    )
    phrase_labels = F.array_sort(F.array_distinct("named.label"))
    return scanned.join(row_labels, "row", "left").select(
        F.col("id").alias(id_column),
        "n_words",
        F.size("named").cast("bigint").alias("n_base"),
        F.array_min("named.place").alias("first_word"),
        F.array_max("named.place").alias("last_word"),
        phrase_labels.alias("base_labels"),
        F.coalesce(
            F.array_sort(F.array_union(phrase_labels, "found")), phrase_labels
        ).alias("labels"),
        F.when(F.size("named") > 0, 1.0)
        .otherwise(F.coalesce("score", F.lit(0.0)))
        .alias("score"),
    )


def compute_block_stride(templates: Sequence[LicenseTemplate]) -> int:
    """Return the block stride in words: 1.5 times the longest template, to allow for inserted words."""
    return math.ceil(
        1.5
        * max((len(_split_words(template.text)) for template in templates), default=1)
    )


def _scan(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate],
    phrases: Mapping[str, str],
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Extract phrase matches and tokens in a single pass over the texts.

    Only tokens that occur in a template are kept, since no others can contribute to an overlap.
    """
    token_sets = [_template_bigrams(template) for template in templates]
    if not all(token_sets) or sum(map(len, token_sets)) > MAX_TEMPLATE_TOKENS:
        raise ValueError(
            f"a template needs two words, and all may have {MAX_TEMPLATE_TOKENS} tokens together"
        )
    text = F.translate(
        F.coalesce(F.col(text_column), F.lit("")),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    tokenized = docs.select(
        F.col(id_column).alias("id"),
        F.array_remove(F.split(text, SEPARATORS), "").alias("words"),
    )

    def match_phrase(phrase: str, label: str) -> Column:
        words = _split_words(phrase)
        positions = F.when(
            F.array_contains("words", words[0]),
            _find_phrase_positions([" ".join(words)]),
        ).otherwise(F.array())
        return F.transform(
            positions,
            lambda position: F.struct(
                position.alias("place"), F.lit(label).alias("label")
            ),
        )

    def token_at(position: Column) -> Column:
        return F.struct(position.alias("place"), _ngram_at(position, 2).alias("token"))

    empty_matches = F.array().cast("array<struct<place: bigint, label: string>>")
    scanned = tokenized.select(
        "id",
        F.size("words").cast("bigint").alias("n_words"),
        F.concat(
            empty_matches,
            *[match_phrase(phrase, label) for phrase, label in phrases.items()],
        ).alias("named"),
        F.transform(
            _find_phrase_positions(sorted(set().union(*token_sets))), token_at
        ).alias("tokens"),
    )
    return stage(scanned.withColumn("row", F.monotonically_increasing_id()))


def _matches(
    scanned: DataFrame, templates: Sequence[LicenseTemplate], threshold: float
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    min_ratio = Fraction(threshold).limit_denominator(1_000_000)
    stride = compute_block_stride(templates)
    template_rows = [
        {
            **template._asdict(),
            "template": index,
            "tokens": tokens,
            "needed": math.ceil(min_ratio * len(tokens)),
        }
        for index, (template, tokens) in enumerate(
            zip(templates, map(_template_bigrams, templates), strict=True)
        )
    ]
    schema = "array<struct<template: int, label: string, family: string, needed: int, tokens: array<string>>>"
    template_df = scanned.sparkSession.range(1, numPartitions=1).select(
        F.inline(nested_literal(template_rows, schema))
    )
    template_df = template_df.withColumn("token", F.explode("tokens")).drop("tokens")

    # Rank tokens by ascending frequency. The window and the broadcasts are bounded by the number of template tokens.
    all_tokens = scanned.select(F.explode("tokens.token").alias("token")).union(
        template_df.select("token")
    )
    rank = F.row_number().over(Window.orderBy("count", "token"))
    ranks = F.broadcast(
        stage(all_tokens.groupBy("token").count().select("token", rank.alias("rank")))
    )
    sorted_ranks = F.sort_array(F.collect_set("rank"))
    template_df = (
        template_df.join(ranks, "token")
        .groupBy("template", "label", "family", "needed")
        .agg(sorted_ranks.alias("wanted"))
    )

    min_overlap = min((template["needed"] for template in template_rows), default=1)
    doc_tokens = (
        scanned.filter(F.size("tokens") >= min_overlap)
        .select("row", F.inline("tokens"))
        .join(ranks, "token")
    )
    block_start = F.floor(F.col("place") / stride) * stride
    doc_tokens = doc_tokens.withColumn(
        "block_start", F.explode(F.array(block_start - stride, block_start))
    ).filter("block_start >= 0")
    blocks = doc_tokens.groupBy("row", "block_start").agg(sorted_ranks.alias("held"))

    prefix_index = F.broadcast(
        _explode_prefix_tokens(template_df, "wanted", F.col("needed"))
    )
    candidates = _explode_prefix_tokens(blocks, "held", F.lit(min_overlap)).join(
        prefix_index, "rank"
    )
    length_filter = F.size("held") >= F.col("needed")
    positional_filter = F.size("held") - F.col("held_place") >= F.col("needed")
    verified = candidates.filter(length_filter & positional_filter).withColumn(
        "shared", F.array_intersect("wanted", "held")
    )
    # The join emits a pair once per shared prefix token. Deduplicate by keeping the row for the rarest token.
    verified = verified.filter(
        (F.array_min("shared") == F.col("rank")) & (F.size("shared") >= F.col("needed"))
    )
    metrics = {
        "overlap": F.size("shared"),
        "containment": F.size("shared") / F.size("wanted"),
    }
    return verified.withColumns(metrics).select(
        "row", "block_start", "template", "label", "family", *metrics
    )


def _explode_prefix_tokens(
    token_sets: DataFrame, column: str, min_overlap: Column
) -> DataFrame:
    """Emit one row per token in each set's prefix. Any overlap of ``min_overlap`` tokens must include one of them."""
    prefix_length = F.greatest(F.size(column) - min_overlap + 1, F.lit(0))
    return token_sets.select(
        "*",
        F.posexplode(F.slice(column, 1, prefix_length)).alias(
            f"{column}_place", "rank"
        ),
    )


def _find_phrase_positions(phrases: Sequence[str]) -> Column:
    """Return the start positions of ``phrases`` in the ``words`` column. All phrases must have the same word count."""
    first_words = sorted({phrase.split(" ")[0] for phrase in phrases})
    length = phrases[0].count(" ") + 1 if phrases else 1

    def is_phrase_start(position: Column) -> Column:
        return F.get("words", position).isin(first_words) & _ngram_at(
            position, length
        ).isin(phrases)

    return F.filter(F.sequence(F.lit(0), F.size("words")), is_phrase_start)


def _ngram_at(position: Column, length: int) -> Column:
    return F.concat_ws(
        " ", *[F.get("words", position + offset) for offset in range(length)]
    )


def _template_bigrams(template: LicenseTemplate) -> list[str]:
    return sorted({" ".join(pair) for pair in pairwise(_split_words(template.text))})


def _split_words(text: str) -> list[str]:
    return [
        word for word in re.split(SEPARATORS, text.encode().lower().decode()) if word
    ]
