"""Group near-duplicate texts using SuperMinHash signatures, LSH banding, exact verification and union-find.

A group may contain a large fraction of the corpus, so a bucket's pairs are never fully enumerated:

1. Texts with identical shingle sets are collapsed to one representative.
2. Each text that shares a bucket is verified against only the most central text in its buckets.
   This resolves groups of nearly identical texts in linear time.
3. Buckets that still span multiple groups are compared by signature in tiles, skipping pairs within the
   bucket's largest group. The remaining candidates are verified, so step 2 introduces no false negatives.
"""

from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from freshet.llm.arrays import run_offsets
from freshet.llm.sieve import bloom_prefilter, bloom_anti_join
from freshet.llm.staging import keeps_only_its_result, stage
from freshet.llm.superminhash import (
    SLOT_TYPE,
    SimilarityConfig,
    build_shingle_sets,
    compute_signatures,
)
from freshet.llm.text import (
    texts_to_bytes,
    slice_by_bytes,
    batched_text_udf,
    to_valid_utf8,
)
from freshet.llm.tiles import replicate_to_tiles, map_tiles, iter_tile_sides
from freshet.llm.union_find import find_components
from freshet.operators.joins import (
    SALT,
    replicate_per_salt,
    add_salt,
    find_skewed_keys,
    lookup_join,
    restrict,
)

CHUNK_ROWS = 256
_CANDIDATES_SCHEMA = pa.schema(
    {
        "tile": pa.int64(),
        "id": pa.int64(),
        "component": pa.int64(),
        "partners": pa.list_(pa.int64()),
    }
)


@keeps_only_its_result
def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Return each row's integer id, ``n_shingles``, ``component_id`` (the smallest id in its component) and ``kept``.

    Texts that are null or contain no words have no shingles and never match. Rows with a null id never match either;
    they are kept and have a null component. Rows that share an id are treated as one document with multiple texts.
    Texts are never truncated. Other columns are ignored, and empty input produces empty output. Shingles are compared
    by their 64-bit hashes.
    """
    texts = docs.select(
        F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text")
    )
    sketch_udf = batched_text_udf(
        partial(_compute_sketches, similarity),
        "struct<size: bigint, digest: binary, signature: binary>",
    )
    sketches = stage(
        texts.select("id", sketch_udf("text").alias("sketch")).select("id", "sketch.*")
    )

    valid_sketches = sketches.filter("size > 0 AND id IS NOT NULL")
    sketch_aggs = [F.first(name).alias(name) for name in ("size", "signature")]
    unique_sets = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("id").alias("id"), F.count("*").alias("copies"), *sketch_aggs
        )
    )
    representatives = stage(
        unique_sets.filter("copies > 1").select("digest", F.col("id").alias("a"))
    )
    exact_edges = lookup_join(
        valid_sketches.select("digest", F.col("id").alias("b")),
        representatives,
        ["digest"],
        "b",
        "inner",
    )

    members = _assign_lsh_buckets(unique_sets, similarity)
    central_edges = _verify_candidates(
        _build_central_tiles(members, chunk_rows), texts, similarity
    )
    tiles = _build_unresolved_tiles(
        members, find_components(central_edges), unique_sets, chunk_rows
    )
    candidates = map_tiles(
        tiles,
        partial(_compare_signatures, similarity),
        "tile long, id long, component long, partners array<long>",
    )
    edges = (
        stage(exact_edges.select("a", "b"))
        .union(central_edges)
        .union(_verify_candidates(candidates, texts, similarity))
    )

    component = F.coalesce("component", "id")
    return sketches.join(find_components(edges), "id", "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each group from ``near_duplicate_groups``, preserving all columns.

    If several rows share that id, the one with the smallest hash is kept. Rows with a null id are always kept.
    """
    groups = near_duplicate_groups(docs, similarity, id_column, text_column).dropna(
        subset=[id_column]
    )
    id_stats = groups.groupBy(id_column).agg(
        F.every("kept").alias("kept"), F.count("*").alias("rows")
    )
    affected_ids = stage(id_stats.filter("NOT kept OR rows > 1"))
    unaffected_docs = bloom_anti_join(docs, affected_ids, id_column)
    duplicate_ids = affected_ids.filter("kept").select(id_column)
    if duplicate_ids.isEmpty():
        return unaffected_docs
    rows = restrict(
        bloom_prefilter(docs, duplicate_ids, id_column), duplicate_ids
    ).select(F.struct("*").alias("row"))
    min_hash_row = F.min_by("row", F.xxhash64(F.col("row").cast("string"))).alias(
        "chosen"
    )
    return unaffected_docs.union(
        rows.groupBy(F.col("row")[id_column]).agg(min_hash_row).select("chosen.*")
    )


def _assign_lsh_buckets(
    unique_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``id``, ``band`` and ``bucket`` for the members of LSH buckets that hold more than one shingle set.

    ``centrality`` is the total size of the shared buckets a set belongs to.
    """
    band_bytes = similarity.band_slots * SLOT_TYPE.itemsize
    bucket = F.xxhash64(
        "band", F.substring("signature", F.col("band") * band_bytes + 1, band_bytes)
    )
    bands = F.explode(F.sequence(F.lit(0), F.lit(similarity.bands - 1)))
    banded = unique_sets.withColumn("band", bands).select(
        "id", "band", bucket.alias("bucket")
    )
    shared_buckets = stage(banded.groupBy("bucket").count().filter("count > 1"))
    members = lookup_join(
        bloom_prefilter(banded, shared_buckets, "bucket"),
        shared_buckets,
        ["bucket"],
        "id",
        "inner",
    )
    return stage(
        members.withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("id"))
        ).drop("count")
    )


def _build_central_tiles(members: DataFrame, chunk_rows: int) -> DataFrame:
    """Build tiles that pair each set with the most central set in its buckets.

    A centre's centrality is an upper bound on the number of sets paired with it.
    """
    sort_key = F.struct("centrality", "id")
    centres = stage(members.groupBy("bucket").agg(F.max(sort_key).alias("centre")))
    with_centres = lookup_join(
        members.select("id", "bucket"), centres, ["bucket"], "id", "inner"
    )
    pairs = (
        with_centres.groupBy("id")
        .agg(F.max("centre").alias("centre"))
        .filter("id <> centre.id")
    )
    tile = F.xxhash64(
        "centre.id",
        F.pmod(F.xxhash64("id"), F.ceil(F.col("centre.centrality") / chunk_rows)),
    )
    endpoints = pairs.select(
        tile.alias("tile"), "centre", F.explode(F.array("id", "centre.id")).alias("id")
    ).distinct()
    partners = F.array_remove(F.array("centre.id"), F.col("id"))
    return endpoints.select(
        "tile", "id", F.col("id").alias("component"), partners.alias("partners")
    )


def _build_unresolved_tiles(
    members: DataFrame, components: DataFrame, unique_sets: DataFrame, chunk_rows: int
) -> DataFrame:
    """Build tiles covering all pairs of sets that share a bucket but are still in different components.

    In a large bucket, the largest component gets its own chunks, which are paired only with the remaining chunks.
    """
    labelled = members.drop("centrality").join(components, "id", "left")
    labelled = stage(labelled.withColumn("component", F.coalesce("component", "id")))
    component_sizes = labelled.groupBy("bucket", "component").count()
    bucket_stats = component_sizes.groupBy("bucket").agg(
        F.sum("count").alias("rows"),
        F.max(F.struct("count", "component")).alias("largest"),
    )
    unresolved = lookup_join(
        labelled,
        stage(bucket_stats.filter("rows > largest.count")),
        ["bucket"],
        "id",
        "inner",
    )
    with_signatures = unresolved.join(
        bloom_prefilter(unique_sets.select("id", "size", "signature"), labelled, "id"),
        "id",
    )

    is_large_bucket = F.col("rows") > chunk_rows
    n_largest_chunks = F.when(
        is_large_bucket, F.ceil(F.col("largest.count") / chunk_rows)
    ).otherwise(0)
    n_other_chunks = F.ceil((F.col("rows") - F.col("largest.count")) / chunk_rows)
    in_largest = is_large_bucket & (F.col("component") == F.col("largest.component"))
    id_hash = F.xxhash64("id")
    chunk = F.when(
        in_largest, n_other_chunks + F.pmod(id_hash, n_largest_chunks)
    ).otherwise(F.pmod(id_hash, n_other_chunks))
    n_paired_chunks = F.when(in_largest, n_other_chunks).otherwise(
        n_other_chunks + n_largest_chunks
    )
    return replicate_to_tiles(
        with_signatures, F.col("bucket"), chunk, n_paired_chunks
    ).drop("bucket", "rows", "largest")


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Verify ``candidates`` and return enough edges (``a``, ``b``) to connect every similar pair.

    Most texts are not candidates and are filtered out before the shuffle. The rest form the probe side of a shuffle
    hash join, which avoids sorting them by id.
    """
    candidates = stage(candidates)
    skewed_keys = find_skewed_keys(candidates, ["id"])
    salted_texts = replicate_per_salt(
        bloom_prefilter(texts, candidates, "id").withColumn(
            "text", to_valid_utf8("text")
        ),
        skewed_keys,
        ["id"],
    )
    with_texts = (
        add_salt(candidates, skewed_keys, ["id"], "tile")
        .hint("shuffle_hash")
        .join(salted_texts, ["id", SALT])
        .drop(SALT)
    )
    return stage(
        map_tiles(with_texts, partial(_compare_sets, similarity), "a bigint, b bigint")
    )


def _compute_sketches(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, sizes = build_shingle_sets(texts, similarity.shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingle_set)
        for shingle_set in np.split(shingles, run_offsets(sizes)[1:-1])
    ]
    signatures = [
        row.tobytes() for row in compute_signatures(shingles, sizes, similarity.slots)
    ]
    return pa.StructArray.from_arrays(
        [sizes, digests, signatures], ["size", "digest", "signature"]
    )


def _compare_signatures(
    similarity: SimilarityConfig, rows: pa.RecordBatch
) -> pa.RecordBatch:
    """Return one row per set with a candidate match in its tile. Only one side of each pair lists the other."""
    signatures = (
        texts_to_bytes(rows["signature"])[0].view(SLOT_TYPE).reshape(len(rows), -1)
    )
    ids, sizes, bands, components = (
        rows[name].to_numpy() for name in ("id", "size", "band", "component")
    )
    partners: dict[int, list[int]] = {}
    for left, right in iter_tile_sides(rows):
        is_cross_component = components[left, None] != components[right]
        smaller = np.minimum.outer(sizes[left], sizes[right])
        larger = np.maximum.outer(sizes[left], sizes[right])
        i, j = np.nonzero(is_cross_component & similarity.is_reached(smaller, larger))
        a, b = (
            (left[i[i < j]], right[j[i < j]]) if left is right else (left[i], right[j])
        )
        slot_matches = signatures[a] == signatures[b]
        is_candidate = (
            slot_matches.sum(axis=1, dtype=np.uint16) >= similarity.agreeing_slots
        )
        if not is_candidate.any():
            continue
        # Deduplicate pairs that share several buckets by emitting them only for the first matching band.
        band = bands[left[0]]
        band_slots = similarity.band_slots
        is_candidate &= (
            ~slot_matches[:, : band * band_slots]
            .reshape(len(a), band, band_slots)
            .all(axis=2)
            .any(axis=1)
        )
        for row, other in zip(
            a[is_candidate].tolist(), b[is_candidate].tolist(), strict=True
        ):
            partners.setdefault(row, []).append(ids[other])
            partners.setdefault(other, [])
    candidate_rows = rows.select(["tile", "id", "component"]).take(
        pa.array(partners.keys(), pa.int64())
    )
    return pa.record_batch(
        [*candidate_rows.columns, list(partners.values())], schema=_CANDIDATES_SCHEMA
    )


def _compare_sets(similarity: SimilarityConfig, rows: pa.RecordBatch) -> pa.RecordBatch:
    """Verify candidate pairs on their full shingle sets, skipping pairs that are already connected."""
    texts, shingle_sets = rows["text"].dictionary_encode(), []
    for batch_slice in slice_by_bytes(texts.dictionary):
        shingles, sizes = build_shingle_sets(
            texts.dictionary[batch_slice], similarity.shingle_words
        )
        shingle_sets += np.split(shingles, run_offsets(sizes)[1:-1])
    ids = rows["id"].to_pylist()
    texts_by_id = defaultdict(set)
    for doc_id, text_index in zip(ids, texts.indices.to_pylist(), strict=True):
        texts_by_id[doc_id].add(text_index)
    parents = dict(zip(ids, rows["component"].to_pylist(), strict=True))

    def find_root(node: int) -> int:
        while (parent := parents.get(node, node)) != node:
            parents[node] = parents.get(parent, parent)
            node = parent
        return node

    edges = []
    for a, partners in zip(ids, rows["partners"].to_pylist(), strict=True):
        for b in partners:
            pairs = (
                (shingle_sets[x], shingle_sets[y])
                for x in texts_by_id[a]
                for y in texts_by_id[b]
            )
            if find_root(a) != find_root(b) and any(
                similarity.links(*pair) for pair in pairs
            ):
                parents[find_root(a)] = find_root(b)
                edges.append((a, b))
    return pa.record_batch(
        list(np.array(edges, np.int64).reshape(-1, 2).T), names=["a", "b"]
    )
