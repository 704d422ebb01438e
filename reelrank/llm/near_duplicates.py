"""Cluster near-duplicate documents using weighted MinHash over TF-IDF shingles.

1. Deduplicate exact copies, so that each distinct text is compared and counted once.
2. Compute the document frequency of every shingle, which gives boilerplate a low weight.
3. Prune texts whose unshared shingles carry too much weight for any match. For the remaining
   texts, merge those shingles into one feature, which leaves all similarities unchanged.
4. Split the consistent weighted samples into LSH bands. Texts that match on a band share a bucket.
5. Verify texts that share a bucket by their exact weighted Jaccard similarity.

Verification runs on *comparison groups* of bounded size (the ``panel`` column). Each is processed
by one task, which skips pairs it has already connected and returns one link per member. A large
bucket is salted across many groups, and its most representative text (the ``chair`` column) is
replicated to all of them. Only members left outside the representative's cluster are then compared
with the other groups, so no link is lost and candidate pairs are never materialized.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    log2,
    md5,
    pmod,
    row_number,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from reelrank.llm.arrays import (
    lengths_to_offsets,
    expand_ranges,
    mix,
    is_group_start,
    segment_sums,
    salt_hashes,
    to_blobs,
)
from reelrank.llm.blocks import (
    KeyOccurrences,
    KeyStats,
    read_block_documents,
    partition_documents,
)
from reelrank.llm.components import connected_components
from reelrank.llm.frames import (
    DOCUMENT_KEY_COLUMNS,
    document_key,
    given_id,
    skew_join_aggregate,
    pack_rows,
    materialize_step,
    unpack_rows,
    text_or_empty,
)
from reelrank.llm.panels import link_similar_members
from reelrank.llm.weighted_minhash import compute_band_keys, compute_weighted_minhash
from reelrank.llm.words import RollingHash, tokenize_texts

_NODE_TYPE = "STRUCT<doc_id: LONG, text_hash: LONG>"
_VECTOR_SCHEMA = (
    f"node {_NODE_TYPE}, weight DOUBLE, own_weight DOUBLE, size LONG, buckets ARRAY<LONG>,"
    " features BINARY, weights BINARY"
)
# Each member counts as at least this many features, which also caps members per comparison group.
_MEMBER_SIZE = 100
# Allow for floating-point error in weight sums, so a pair exactly at the threshold still matches.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityRule:
    """Similarity threshold and search parameters for near-duplicate detection.

    A shingle's weight is its term frequency times ``(1 + ln((1 + N) / (1 + df))) ** idf_power``,
    where ``df`` of the ``N`` distinct texts contain it. At a power of 1, content shared by
    thousands of near duplicates gets so little weight that their few differences prevent a match;
    hence the lower default.

    The default bands miss 6 in 100,000 pairs exactly at the threshold. ``panel_size`` is the number
    of features from one bucket that a task verifies at a time. It does not affect the result.
    """

    similarity: float = 0.8
    shingle_words: int = 5
    idf_power: float = 0.5
    bands: int = 32
    band_samples: int = 6
    panel_size: int = 200_000

    def __post_init__(self) -> None:
        if not 0 < self.similarity <= 1:
            raise ValueError("similarity must be above 0 and at most 1")
        if min(self.shingle_words, self.bands, self.band_samples, self.panel_size) < 1:
            raise ValueError("sizes and counts must be at least 1")

    @property
    def share_needed(self) -> float:
        """Minimum weighted overlap of two near duplicates, as a fraction of their summed weight."""
        return self.similarity / (1 + self.similarity) - _TOLERANCE


def near_duplicate_classes(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Return ``doc_id, class_id, is_duplicate`` for every document.

    A cluster is a connected component of near duplicates. Its ``class_id`` is the id of its
    earliest document, the only one not flagged as a duplicate. Words are runs of letters and
    digits, with A-Z lower-cased, and a text shorter than a shingle is treated as one shingle.

    A text without words matches only its exact copies, and null is treated as empty. Duplicate rows
    count as one document and produce one row. If all ids in a cluster are null, so is ``class_id``.
    """
    return _assign_classes(documents, rule).select(
        given_id("node.doc_id").alias("doc_id"),
        given_id("root.doc_id").alias("class_id"),
        (col("node") != col("root")).alias("is_duplicate"),
    )


def drop_near_duplicates(
    documents: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row, with all its columns, for the earliest document in each cluster."""
    root_keys = (
        _assign_classes(documents, rule)
        .filter(col("node") == col("root"))
        .select("node.*")
    )
    dedup_window = Window.partitionBy(*DOCUMENT_KEY_COLUMNS).orderBy(
        xxhash64(col("row").cast("string"))
    )
    ranked = pack_rows(documents).withColumn("number", row_number().over(dedup_window))
    return unpack_rows(
        ranked.filter(col("number") == 1).join(
            root_keys, DOCUMENT_KEY_COLUMNS, "left_semi"
        )
    )


def _assign_classes(documents: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Map each document key (``node``) to the earliest document key in its cluster (``root``)."""
    digests = documents.select(
        struct(*document_key()).alias("node"),
        unhex(md5(text_or_empty())).alias("digest"),
    )
    digests = materialize_step(digests.distinct())
    originals = digests.groupBy("digest").agg(F.min("node").alias("original"))
    members = materialize_step(
        skew_join_aggregate(digests, originals, "digest").drop("digest")
    )
    is_exact_duplicate = col("node") != col("original")
    num_texts = members.filter(~is_exact_duplicate).count()

    vectors = partition_documents(
        documents, without=members.filter(is_exact_duplicate).select("node.*")
    ).census(
        partial(_extract_shingle_keys, rule=rule),
        partial(_build_tfidf_vectors, texts=num_texts, rule=rule),
        _VECTOR_SCHEMA,
        key_bytes=6,
    )
    roots = _cluster_near_duplicates(materialize_step(vectors), rule).withColumnRenamed(
        "node", "original"
    )
    return members.join(roots, "original", "left").select(
        "node", coalesce("root", "original").alias("root")
    )


class _BlockShingles(NamedTuple):
    """A block's documents, with each document's distinct shingles and their term frequencies."""

    documents: pa.Table
    bounds: np.ndarray
    features: np.ndarray
    counts: np.ndarray


def _extract_shingle_keys(
    block: pa.Table, rule: SimilarityRule
) -> tuple[KeyOccurrences, _BlockShingles]:
    documents = read_block_documents(block)
    words = tokenize_texts(documents["text"])
    starts, ends = words.bounds[:-1], words.bounds[1:]
    widths = np.clip(ends - starts, 1, rule.shingle_words)
    doc_indices, positions = expand_ranges(starts, ends - widths + 1)
    shingles = mix(
        RollingHash(words.hashes).between(positions, positions + widths[doc_indices])
    )

    doc_shingle_keys = salt_hashes(shingles, doc_indices)
    order = np.argsort(doc_shingle_keys)
    group_starts = np.flatnonzero(is_group_start(doc_shingle_keys[order]))
    counts = np.zeros(len(order), np.int64)
    counts[order[group_starts]] = np.diff(group_starts, append=len(order))
    is_distinct = counts > 0
    offsets = np.searchsorted(
        doc_indices[is_distinct], np.arange(documents.num_rows + 1)
    )
    block_shingles = _BlockShingles(
        documents, offsets, shingles[is_distinct], counts[is_distinct]
    )
    return KeyOccurrences(block_shingles.features), block_shingles


def _build_tfidf_vectors(
    shingles: _BlockShingles, key_stats: KeyStats, texts: int, rule: SimilarityRule
) -> pa.Table:
    """Build shared-feature TF-IDF vectors and LSH buckets for the texts that could have a match."""
    documents, offsets, features, counts = shingles
    weights = (
        counts * (1 + np.log((1 + texts) / (1 + key_stats.totals))) ** rule.idf_power
    )
    is_shared = key_stats.totals > 1
    total_weight = segment_sums(weights, offsets)
    unshared_weight = segment_sums(weights * ~is_shared, offsets)
    is_candidate = (total_weight > 0) & (
        total_weight - unshared_weight >= (rule.similarity - _TOLERANCE) * total_weight
    )

    is_shared &= np.repeat(is_candidate, np.diff(offsets))
    sizes = segment_sums(is_shared, offsets)[is_candidate]
    features = features[is_shared]
    weights = weights[is_shared]
    offsets = lengths_to_offsets(sizes)
    nodes = {
        name: documents[name].to_numpy()[is_candidate] for name in DOCUMENT_KEY_COLUMNS
    }
    unshared_features = nodes["text_hash"].view(np.uint64)
    unshared_weight = unshared_weight[is_candidate]
    buckets = np.empty((len(sizes), rule.bands), np.int64)
    for row, span in enumerate(map(slice, offsets[:-1], offsets[1:])):
        vector = features[span], weights[span]
        if unshared_weight[row] > 0:
            vector = np.append(vector[0], unshared_features[row]), np.append(
                vector[1], unshared_weight[row]
            )
        signature = compute_weighted_minhash(*vector, rule.bands * rule.band_samples)
        buckets[row] = compute_band_keys(signature, rule.bands)
    return pa.table(
        {
            "node": pa.record_batch(nodes).to_struct_array(),
            "weight": total_weight[is_candidate],
            "own_weight": unshared_weight,
            "size": np.maximum(sizes, _MEMBER_SIZE),
            "buckets": pa.array(list(buckets), pa.list_(pa.int64())),
            "features": to_blobs(features, offsets),
            "weights": to_blobs(weights, offsets),
        }
    )


def _cluster_near_duplicates(vectors: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the connected components of the verified links between texts that share a bucket."""
    bucket_members = vectors.select(
        "node", "size", "weight", "own_weight", explode("buckets").alias("bucket")
    )
    representative = F.min(struct(col("own_weight") / col("weight"), "node"))["node"]
    bucket_stats = bucket_members.groupBy("bucket").agg(
        count("*").alias("members"),
        representative.alias("chair"),
        F.min("weight").alias("lightest"),
        _comparison_group_count(rule).alias("parts"),
    )
    bucket_members = materialize_step(
        skew_join_aggregate(
            bucket_members, bucket_stats.filter(col("members") > 1), "bucket"
        )
    )

    salts = when(col("node") == col("chair"), _all_salts("parts"))
    assignments = bucket_members.withColumn(
        "part", explode(salts.otherwise(array(_hash_salt("parts"))))
    )
    assignments = assignments.select(
        xxhash64("chair", "parts", "part").alias("panel"),
        "node",
        col("node").alias("root"),
    )
    roots = connected_components(_find_verified_links(assignments, vectors, rule))
    salted_members = bucket_members.filter(col("parts") > 1)
    if salted_members.isEmpty():
        return roots
    cross_group_links = _find_verified_links(
        _assign_unmatched_to_groups(salted_members, roots, rule), vectors, rule
    )
    return connected_components(roots.unionByName(cross_group_links))


def _assign_unmatched_to_groups(
    members: DataFrame, roots: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Group members outside the representative's cluster with the rest of their bucket."""
    members = members.join(roots, "node", "left").join(
        roots.toDF("chair", "main"), "chair", "left"
    )
    members = members.withColumn("root", coalesce("root", "node"))
    min_overlap = rule.share_needed * (col("weight") + col("lightest"))
    can_match = col("weight") - col("own_weight") >= min_overlap
    is_unmatched = col("root") != coalesce("main", "chair")
    members = materialize_step(members.withColumn("visitor", is_unmatched & can_match))
    unmatched_group_counts = (
        members.filter("visitor")
        .groupBy("bucket")
        .agg(_comparison_group_count(rule).alias("visits"))
    )
    members = skew_join_aggregate(members, unmatched_group_counts, "bucket")
    member_assignments = members.withColumns(
        {"part": _hash_salt("parts"), "visit": explode(_all_salts("visits"))}
    )
    unmatched_assignments = members.filter("visitor").withColumns(
        {"part": explode(_all_salts("parts")), "visit": _hash_salt("visits")}
    )
    return member_assignments.unionByName(unmatched_assignments).select(
        xxhash64("chair", "parts", "visits", "part", "visit").alias("panel"),
        "node",
        "root",
    )


def _comparison_group_count(rule: SimilarityRule) -> Column:
    """Return the number of comparison groups for a bucket, rounded up to a power of two.

    Similar buckets with the same representative then share groups, so vectors are shuffled once.
    """
    exponent = ceil(log2(ceil(F.sum("size") / rule.panel_size)))
    return F.pow(2, exponent).cast("long")


def _hash_salt(count_col: str) -> Column:
    return pmod(xxhash64("node"), col(count_col))


def _all_salts(count_col: str) -> Column:
    return sequence(lit(0), col(count_col) - 1)


def _find_verified_links(
    assignments: DataFrame, vectors: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Link the current clusters (``root``) of matching nodes within each comparison group."""
    groups = assignments.distinct().join(vectors, "node").groupBy("panel")
    return groups.applyInArrow(
        lambda group: link_similar_members(group, rule.share_needed),
        f"node {_NODE_TYPE}, root {_NODE_TYPE}",
    )
