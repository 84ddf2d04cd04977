"""Mix data sources according to target weights, using only built-in Spark functions.

Each source's documents are packed in random order into blocks with a fixed word count. The output is a sequence
of shards with a fixed number of slots, and each source's slot count is sampled per shard. A source's slots are
numbered across all shards, and a pseudorandom permutation maps each number to a block index. A block is not
repeated until all other blocks of its source have been used. All randomness comes from seeded hashes, so results
are reproducible regardless of partitioning.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.staging import stage
from freshet.operators.joins import lookup_join
from freshet.operators.ordered import running_sum, scan_in_order
from freshet.session import get_shuffle_partitions

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_ROUNDS = 24
_TICKETS_PER_ROW = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a data mix.

    ``weights`` maps each source to its weight, and unlisted sources are excluded. A sequence of weights is instead
    assigned round-robin to the sources in code point order, nulls last. The word budget is ``volume`` times the corpus
    word count, split between sources by weight. Each source is capped at ``max_repeats`` times its own word count, and
    any excess is redistributed to the other sources.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_repeats: int = 2
    block_words: int = 512
    shard_blocks: int = 1024
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.volume) < 0:
            raise ValueError(
                "a recipe needs weights, and neither they nor the volume may be negative"
            )
        if min(self.max_repeats, self.block_words, self.shard_blocks) < 1:
            raise ValueError(
                "max_repeats, block_words and shard_blocks must be at least 1"
            )


class MixPlan:
    """A plan for mixing ``docs``. Planning reads the texts once and shuffles only their word counts.

    Each source contributes its target, rounded to a whole word, so the only partial blocks are a source's last block
    and the block that reaches its target. Null is treated as a regular source. Null and empty texts have no words, and
    long texts span multiple blocks. Rows are deduplicated on id, source and text, even when the id is null. Other
    columns are ignored, and empty input produces an empty mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        config: MixConfig,
        id_column: str = "doc_id",
        source_column: str = "source",
        text_column: str = "text",
    ):
        self._recipe, self._id_column = config, id_column
        # Wrap the join keys in structs to make the joins null-safe.
        source = F.struct(F.col(source_column).alias("name"))
        text = F.coalesce(F.col(text_column), F.lit(""))
        doc_hash = F.xxhash64(
            F.lit(config.seed), id_column, F.isnull(source_column), source_column, text
        )
        doc_key = F.struct(doc_hash.alias("lot"), F.col(id_column).alias("id"))
        self._texts = docs.select(
            doc_key.alias("doc"), source.alias("source"), text.alias("text")
        )
        word_count = F.regexp_count("text", F.lit(WORD_PATTERN)).cast("bigint")
        self._sizes = stage(
            self._texts.select("doc", "source", word_count.alias("size")).distinct()
        )
        self._sources = stage(_compute_quotas(self._sizes, config))

    def shard_counts(self) -> DataFrame:
        """Return the slot ``count`` for each ``shard`` and ``source``."""
        return self._shard_counts().withColumn("source", F.col("source.name"))

    def spans(self) -> DataFrame:
        """Return the document spans that make up the mix.

        Each row maps ``n_words`` words of a document, starting at ``first_word``, to offset ``place`` in the block
        identified by ``shard`` and ``slot``.
        """
        doc_id = F.col("doc.id").alias(self._id_column)
        return self._spans().select(
            "shard", "slot", "place", doc_id, "first_word", "n_words"
        )

    def usage(self) -> DataFrame:
        """Return each document's id, ``size`` and words ``taken``, with its source's ``source_size`` and ``target``."""
        words_taken = self._spans().groupBy("doc").agg(F.sum("n_words").alias("taken"))
        doc_stats = lookup_join(
            self._sizes, self._sources, ["source"], "doc", "inner"
        ).join(words_taken, "doc", "left")
        doc_id = F.col("doc.id").alias(self._id_column)
        return doc_stats.select(
            doc_id,
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).alias("taken"),
        )

    def blocks(self) -> DataFrame:
        """Return the mixed blocks, partitioned by shard.

        The output columns are ``shard``, ``slot``, ``source``, ``doc_ids``, ``n_words`` and ``text``.
        """
        span = F.struct("shard", "slot", "place", "first_word", "n_words")
        doc_spans = stage(
            self._spans().groupBy("doc").agg(F.collect_list(span).alias("spans"))
        )

        def with_text(span: Column) -> Column:
            words = F.slice(
                "words",
                (span["first_word"] + 1).cast("int"),
                span["n_words"].cast("int"),
            )
            return span.withField("text", F.array_join(words, " "))

        tokenized = self._texts.join(doc_spans, "doc").withColumn(
            "words", F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0)
        )
        span_texts = tokenized.select(
            "doc.id", "source", F.inline(F.transform("spans", with_text))
        )
        sorted_spans = F.sort_array(
            F.collect_set(F.struct("place", "id", "n_words", "text"))
        )
        blocks = (
            span_texts.repartition("shard")
            .groupBy("shard", "slot", "source")
            .agg(sorted_spans.alias("pieces"))
        )
        return blocks.sortWithinPartitions("shard", "slot").select(
            "shard",
            "slot",
            F.col("source.name").alias("source"),
            F.col("pieces.id").alias("doc_ids"),
            F.aggregate(
                "pieces.n_words", F.lit(0).cast("long"), lambda total, n: total + n
            ).alias("n_words"),
            F.array_join("pieces.text", " ").alias("text"),
        )

    def _shard_counts(self) -> DataFrame:
        """Sample multinomial counts per shard, conditioned on each source's total matching its quota.

        This is sampling without replacement: each source gets one index per slot, and all indices are permuted.
        """
        sources = self._sources.filter("quota > 0")
        batches = sources.withColumn(
            "first", F.explode(_range_array(F.col("quota"), step=_TICKETS_PER_ROW))
        )
        batches = batches.repartition(
            get_shuffle_partitions(sources.sparkSession), "source", "first"
        )
        batch_size = F.least(F.col("quota") - F.col("first"), F.lit(_TICKETS_PER_ROW))
        slots = batches.withColumn("number", F.explode(_range_array(batch_size)))
        global_index = F.col("earlier_quotas") + F.col("first") + F.col("number")
        permuted_index = permute_index(
            global_index, F.col("all_quotas"), F.lit(self._recipe.seed)
        )
        shard = F.floor(permuted_index / self._recipe.shard_blocks)
        return (
            slots.select(shard.alias("shard"), "source")
            .groupBy("shard", "source")
            .count()
        )

    def _slots(self) -> DataFrame:
        """Return the source, block index and number of words to take for each slot of each shard."""
        block_words = self._recipe.block_words
        seed = F.lit(self._recipe.seed)
        counts = scan_in_order(
            stage(self._shard_counts()),
            ["source"],
            ["shard"],
            so_far=running_sum(F.col("count")),
        )
        counts = stage(counts.withColumn("earlier", F.col("so_far") - F.col("count")))
        counts = lookup_join(counts, self._sources, ["source"], "shard", "inner")
        counts = counts.repartition(
            get_shuffle_partitions(counts.sparkSession), "shard"
        )
        draws = counts.withColumn(
            "draw",
            F.explode(F.sequence("earlier", F.col("earlier") + F.col("count") - 1)),
        )

        source_size = F.col("source_size")
        n_blocks = F.ceil(source_size / block_words)
        epoch = F.floor(F.col("draw") / n_blocks)
        position = F.col("draw") % n_blocks
        draws = draws.withColumns(
            {
                "full_blocks": F.floor(source_size / block_words),
                "key": F.xxhash64(seed, "source", epoch),
            }
        )
        # A partial final block is not permuted, so the number of words before any position in the epoch is known.
        block = F.when(
            position < F.col("full_blocks"),
            permute_index(position, F.col("full_blocks"), F.col("key")),
        ).otherwise(position)
        remaining_words = (
            F.least(source_size, F.col("goal") - epoch * source_size)
            - position * block_words
        )
        shard_window = Window.partitionBy("shard").orderBy(
            F.xxhash64(seed, "source", "draw"), "source", "draw"
        )
        return draws.select(
            "shard",
            (F.row_number().over(shard_window) - 1).alias("slot"),
            "source",
            block.alias("block"),
            F.least(remaining_words, F.lit(block_words)).alias("length"),
        )

    def _spans(self) -> DataFrame:
        block_words = self._recipe.block_words
        packed = scan_in_order(
            self._sizes.filter("size > 0"),
            ["source"],
            ["doc"],
            end=running_sum(F.col("size")),
        )
        doc_start = F.col("end") - F.col("size")
        block_indices = F.sequence(
            F.floor(doc_start / block_words), F.floor((F.col("end") - 1) / block_words)
        )
        joined = packed.withColumn("block", F.explode(block_indices)).join(
            self._slots(), ["source", "block"]
        )
        block_start = F.col("block") * block_words
        span_start = F.greatest(doc_start, block_start)
        span_columns = {
            "place": span_start - block_start,
            "first_word": span_start - doc_start,
            "n_words": F.least("end", block_start + F.col("length")) - span_start,
        }
        return (
            joined.withColumns(span_columns)
            .filter("n_words > 0")
            .select("shard", "slot", "doc", *span_columns)
        )


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through the pseudorandom permutation of ``0 .. size - 1`` determined by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which works for any size and needs no sort.
    """

    def swap_or_not(position: Column, round_number: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(key, round_number), size) - position, size)
        return F.when(
            F.xxhash64(key, round_number, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_SHUFFLE_ROUNDS)), index.cast("bigint"), swap_or_not
    )


def _compute_quotas(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, also expressed in whole words (``goal``) and slots (``quota``).

    The unpartitioned windows process only one row per source.
    """
    source_size = F.col("source_size")
    block_words = config.block_words
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", _weight(config.weights).cast("double"))
    sources = sources.withColumn(
        "cap",
        F.when(F.col("weight") > 0, source_size * config.max_repeats).otherwise(0),
    )

    # Sort sources in the order they reach their caps. Each row computes words per unit weight assuming that exactly
    # the preceding sources are capped. A wrong assumption underestimates the rate, so the true rate is the maximum.
    cap_order = Window.orderBy(F.try_divide("cap", "weight"), "source")
    preceding_rows = cap_order.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = cap_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = config.volume * F.sum(source_size).over(all_rows) - F.coalesce(
        F.sum("cap").over(preceding_rows), F.lit(0)
    )
    remaining_weight = F.sum("weight").over(all_rows) - F.coalesce(
        F.sum("weight").over(preceding_rows), F.lit(0)
    )
    sources = sources.withColumn(
        "rate", F.coalesce(F.try_divide(remaining_words, remaining_weight), F.lit(0.0))
    )
    sources = sources.withColumn(
        "target", F.least("cap", F.max("rate").over(all_rows) * F.col("weight"))
    )
    sources = sources.withColumn("goal", F.round("target").cast("bigint"))

    quota = F.floor(F.col("goal") / source_size) * F.ceil(
        source_size / block_words
    ) + F.ceil(F.col("goal") % source_size / block_words)
    sources = sources.withColumn("quota", F.when(source_size > 0, quota).otherwise(0))
    totals = {
        "earlier_quotas": F.coalesce(F.sum("quota").over(preceding_rows), F.lit(0)),
        "all_quotas": F.sum("quota").over(all_rows),
    }
    return sources.withColumns(totals).drop("weight", "cap", "rate")


def _weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    name = F.col("source.name")
    if isinstance(weights, Mapping):
        return F.coalesce(
            *[
                F.when(name.eqNullSafe(source), weight)
                for source, weight in weights.items()
            ],
            F.lit(0)
        )
    source_index = F.row_number().over(Window.orderBy(name.asc_nulls_last())) - 1
    return F.get(F.array(*map(F.lit, weights)), source_index % len(weights))


def _range_array(stop: Column, step: int = 1) -> Column:
    return F.sequence(F.lit(0), stop - 1, F.lit(step))
