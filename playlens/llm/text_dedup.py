"""Near-duplicate text detection using Order MinHash, verified by banded alignment.

Two texts are near duplicates if their word shingle sequences have a high edit similarity, so
reordered passages do not match. Texts that share a sketch key fall into the same bucket. The
result is equivalent to aligning every pair in every bucket, but is much cheaper to compute:

1. Identical texts are collapsed into one node.
2. Each node is aligned with its leader, the most central node of its buckets, and joins the
   leader's group if they match.
3. Only buckets that still contain multiple groups are searched, in tiles of bounded size.
   Members of a bucket's largest group are never compared with each other.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playlens.functions.vectors import from_matrix
from playlens.llm import text_links
from playlens.llm.components import find_component_roots
from playlens.llm.order_minhash import sketch, hash_words
from playlens.llm.prefilter import build_bloom_filter
from playlens.llm.ragged import to_binary
from playlens.llm.texts import (
    SLICE_BYTES,
    column_named,
    map_texts,
    rebatch_by_bytes,
    text_or_empty,
)
from playlens.llm.tiles import replicate_to_tiles
from playlens.storage.scratch import materialize, workspace

# Minimum weight of a text, in words. This also bounds the number of texts per block.
_MIN_WEIGHT = 512


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity criteria and search parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares a key with probability 0.99.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    picks: int = 4
    """Number of minimum-hash shingles combined, in text order, into one key."""
    keys: int = 24
    block_words: int = 1 << 19
    """Size in words of the blocks compared in a tile. Does not affect the result."""


def _text_digest() -> Column:
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def _row_key() -> Column:
    """Build a null-safe join key from the document id and the text digest."""
    return F.struct("doc_id", _text_digest().alias("digest")).alias("identity")


def _build_minhash_nodes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Build one ``node`` per distinct text, with its ``keys`` and its lowest id's ``identity``."""
    sketch_params = config.shingle_words, config.picks, config.keys
    sketches = map_texts(
        docs.select("doc_id", _text_digest().alias("digest"), "text"),
        lambda texts: [from_matrix(sketch(texts, *sketch_params))],
        "keys array<long>",
        ["doc_id", "digest"],
    )
    return (
        sketches.groupBy("digest", "keys")
        .agg(F.min("doc_id").alias("doc_id"))
        .select(
            F.monotonically_increasing_id().alias("node"),
            F.struct("doc_id", "digest").alias("identity"),
            "keys",
        )
    )


def _get_bucket_members(nodes: DataFrame, store: Callable) -> DataFrame:
    """Return ``key``, ``node`` and ``centrality`` for keys shared by multiple nodes.

    A node's centrality is the total size of its shared buckets.
    """
    postings = nodes.select("node", F.explode("keys").alias("key"))
    shared_keys = store(postings.groupBy("key").count().filter(F.col("count") > 1))
    centrality = F.sum("count").over(Window.partitionBy("node"))
    return postings.join(shared_keys, "key").select(
        "key", "node", centrality.alias("centrality")
    )


def _get_candidate_words(
    docs: DataFrame, nodes: DataFrame, members: DataFrame, store: Callable
) -> DataFrame:
    """Return ``node``, ``leader`` and hashed ``words`` for the nodes that share a key."""
    bucket_leaders = store(
        members.groupBy("key").agg(F.max(F.struct("centrality", "node")).alias("best"))
    )
    node_leaders = (
        members.join(bucket_leaders, "key")
        .groupBy("node")
        .agg(F.max("best")["node"].alias("leader"))
    )
    candidates = store(node_leaders.join(nodes.select("node", "identity"), "node"))
    slot, might_contain = build_bloom_filter(candidates, "identity")

    def hash_candidate_words(batches):
        prefiltered = (
            batch.filter(might_contain(batch["slot"].to_numpy())) for batch in batches
        )
        for text_batch in rebatch_by_bytes(prefiltered, SLICE_BYTES):
            words = to_binary(*hash_words(text_batch["text"]))
            yield text_batch.select(["identity"]).append_column("words", words)

    texts = docs.select(_row_key(), text_or_empty().alias("text"))
    schema = texts.select("identity", F.lit(None).cast("binary").alias("words")).schema
    words = texts.select("identity", slot.alias("slot"), "text").mapInArrow(
        hash_candidate_words, schema
    )
    return (
        words.dropDuplicates(["identity"]).join(candidates, "identity").drop("identity")
    )


def _link_to_leaders(words: DataFrame, config: SimilarityConfig) -> DataFrame:
    leaders = words.select(
        F.col("node").alias("leader"), F.col("words").alias("leader_words")
    )
    shingle_size = config.shingle_words
    similarity = config.similarity
    return (
        words.filter(F.col("node") != F.col("leader"))
        .join(leaders, "leader")
        .mapInArrow(
            lambda pairs: text_links.filter_similar_pairs(
                pairs, shingle_size, similarity
            ),
            "node long, leader long",
        )
    )


def _find_multi_group_buckets(
    members: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return multi-group buckets with block counts for the ``main`` group and for the rest.

    The main group is the largest by weight. A bucket that fits in one block has no main group.
    """
    groups = members.groupBy("key", "group").agg(F.sum("weight").alias("weight"))
    exceeds_block = F.sum("weight") > config.block_words
    main_weight = F.when(exceeds_block, F.max("weight")).otherwise(0)
    return (
        groups.groupBy("key")
        .agg(
            F.count("*").alias("groups"),
            F.when(exceeds_block, F.max_by("group", "weight")).alias("main"),
            F.ceil(main_weight / config.block_words).alias("main_blocks"),
            F.ceil((F.sum("weight") - main_weight) / config.block_words).alias(
                "other_blocks"
            ),
        )
        .filter(F.col("groups") > 1)
    )


def _find_unmatchable_nodes(
    members: DataFrame, words: DataFrame, config: SimilarityConfig, store: Callable
) -> DataFrame:
    """Find nodes in oversized buckets that share too few shingles with other groups to match.

    These buckets arise when many different texts share a passage. Counting shingles is linear in
    the bucket size, whereas the tile comparisons it avoids are quadratic.
    """
    shingle_size = config.shingle_words
    outside_main = F.col("group") != F.col("main")
    texts = members.groupBy("node", "group").agg(F.max(outside_main).alias("outside"))
    shingles = texts.join(words.select("node", "words"), "node").mapInArrow(
        lambda batches: text_links.explode_shingles(batches, shingle_size),
        "node long, group long, outside boolean, shingle long",
    )
    shingle_flags = shingles.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("common")
    )
    return (
        shingles.filter("outside")
        .join(store(shingle_flags.filter("common")), "shingle", "left")
        .groupBy("node")
        .agg(
            (F.count("common") + 1e-6 < config.similarity * F.count("*")).alias(
                "hopeless"
            )
        )
        .filter("hopeless")
    )


def _link_across_groups(
    members: DataFrame, words: DataFrame, config: SimilarityConfig, store: Callable
) -> DataFrame:
    buckets = store(_find_multi_group_buckets(members, config))
    is_oversized = F.col("other_blocks") > 2
    if not buckets.filter(is_oversized).isEmpty():
        bucket_members = members.join(buckets, "key")
        unmatchable = store(
            _find_unmatchable_nodes(
                bucket_members.filter(is_oversized), words, config, store
            )
        )
        is_candidate = F.col("hopeless").isNull() | ~is_oversized
        remaining = bucket_members.join(unmatchable, "node", "left").filter(
            is_candidate
        )
        members = store(remaining.select(members.columns))
        buckets = store(_find_multi_group_buckets(members, config))
    in_main = F.col("group") == F.col("main")
    node_hash = F.xxhash64("node")
    main_blocks = F.col("main_blocks")
    other_blocks = F.col("other_blocks")
    tiled = replicate_to_tiles(
        members.join(buckets, "key").join(words.select("node", "words"), "node"),
        F.when(in_main, other_blocks + F.pmod(node_hash, main_blocks)).otherwise(
            F.pmod(node_hash, other_blocks)
        ),
        F.when(in_main, other_blocks).otherwise(other_blocks + main_blocks),
    )
    shingle_size = config.shingle_words
    similarity = config.similarity
    return (
        tiled.select("key", "tile", "diagonal", "block", "group", "words")
        .groupBy("key", "tile")
        .applyInArrow(
            lambda tile: text_links.link_tile(tile, shingle_size, similarity),
            "node long, leader long",
        )
    )


def _cluster_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Map each distinct text's ``digest`` to ``keeper``, the key of its cluster's canonical row."""
    with workspace(docs.sparkSession) as store:
        nodes = store(_build_minhash_nodes(docs, config))
        members = store(_get_bucket_members(nodes, store))
        words = store(_get_candidate_words(docs, nodes, members, store))
        leader_edges = store(_link_to_leaders(words, config))
        weight = F.greatest(F.length("words") / 4, F.lit(_MIN_WEIGHT)).alias("weight")
        grouped = store(
            members.join(words.select("node", weight), "node")
            .join(leader_edges, "node", "left")
            .select(
                "key", "node", F.coalesce("leader", "node").alias("group"), "weight"
            )
        )
        roots = find_component_roots(
            leader_edges.union(_link_across_groups(grouped, words, config, store))
        )
        clustered = store(
            nodes.join(roots, "node", "left").select(
                "identity", F.coalesce("root", "node").alias("root")
            )
        )
        min_row_key = F.min(F.struct(F.col("identity.doc_id").isNull(), "identity"))[
            "identity"
        ]
        canonical_keys = store(
            clustered.groupBy("root").agg(min_row_key.alias("keeper"))
        )
        return materialize(
            clustered.join(canonical_keys, "root").select("identity.digest", "keeper")
        )


def find_near_duplicate_clusters(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster near duplicates and return ``doc_id``, ``class_id`` and ``kept`` for each document.

    A cluster is a connected component of near-duplicate pairs. Its ``class_id`` is its lowest
    document id, and that document is kept. Matching ignores case and the type of whitespace. A
    text shorter than one shingle matches only texts with the same words, and all null and blank
    texts form one cluster. Null ids sort last. Rows with the same id and text get the same result.
    """
    row_keys = docs.select(_row_key()).withColumn("digest", F.col("identity.digest"))
    return row_keys.join(_cluster_texts(docs, config), "digest").select(
        "identity.doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        (F.col("keeper") == F.col("identity")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_near_duplicate_clusters`` cluster, with all its columns."""
    canonical_keys = _cluster_texts(docs, config).filter(
        F.col("digest") == F.col("keeper.digest")
    )
    row = F.struct(*map(column_named, docs.columns)).alias("row")
    return (
        docs.select(_row_key(), row)
        .dropDuplicates(["identity"])
        .join(canonical_keys.select(F.col("keeper").alias("identity")), "identity")
        .select("row.*")
    )
