"""Exact Jaccard similarity self-join on word shingles, using prefix filtering and tries.

1. Documents with identical shingle sets are deduplicated into one node, and
   `shingles.find_candidate_fingerprints` filters out nodes that provably have no match.
2. The remaining shingles are ordered globally, rarest first. A shingle unique to one node counts
   towards its size but is not stored, and nodes that differ only in such shingles share a profile.
3. Similar profiles share a prefix token. Each such token is assigned to a block, and each profile
   is replicated to the few blocks of its prefix. Large blocks are split into tiles of bounded size.
4. Each task builds a trie from one tile and probes it with another (`set_trie`). A pair is counted
   only in the block of its first common token. Tasks return link counts and a spanning forest,
   never the pairs.

Counting links within a cluster of distinct near-duplicates requires joining every pair of its
tiles. When only components are needed, a large block is first joined with one of its tiles, and
then only the profiles outside its largest component are joined with the rest.

Shingles are compared by 64-bit hashes.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from holdfast.llm.arrays import release_memory
from holdfast.llm.frames import (
    broadcast_if_small,
    pack_record,
    record_key,
    salted_join,
    unpack_record,
    text_or_empty,
)
from holdfast.llm.set_trie import SetTrie
from holdfast.llm.shingles import (
    find_candidate_fingerprints,
    shingle_column,
    sketch_column,
)
from holdfast.operators.components import connected_components, relabel_with_roots
from holdfast.operators.joins import lookup_join
from holdfast.session import get_shuffle_partitions
from holdfast.sources.scratch import WorkingTable, materialize, scratch_scope

_TOKENS_PER_TILE_SET = 256
_MAX_BROADCAST_SHINGLES = 10_000


def cluster_similar_documents(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_sets: int = 512,
    count_links: bool = False,
) -> DataFrame:
    """Cluster documents, returning `doc_id`, `n_shingles` and `component_id` for each row.

    Text is split into words on ASCII whitespace, with A-Z lowercased. Two documents are linked if
    the Jaccard similarity of their shingle sets is at least `threshold`. `component_id` is the
    smallest id in the connected component. `count_links` adds `n_links`, the number of rows linked
    to each row, at a cost quadratic in the number of distinct near-duplicates in a cluster.

    A text shorter than a shingle yields one shingle. Null or empty text has no shingles or links.
    Duplicate rows link to each other. `component_id` is null only if every id in the component is
    null. Empty input returns no rows, and other columns are ignored. `tile_sets` bounds the work
    per task and does not affect the result.
    """
    components = _compute_components(
        docs, threshold, shingle_words, tile_sets, count_links
    )
    link_cols = ["n_links"] if count_links else []
    return components.select(
        "doc_id", F.col("size").alias("n_shingles"), "component_id", *link_cols
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    tile_sets: int = 512,
) -> DataFrame:
    """Keep the row with the smallest id in each component of `cluster_similar_documents`.

    Among rows with the same id and text, an arbitrary one is kept. Documents without words are
    always kept.
    """
    components = _compute_components(
        docs, threshold, shingle_words, tile_sets, count_links=False
    )
    key_counts = (
        components.filter("size > 0")
        .groupBy("key", F.expr("key = first_key AS stays"))
        .count()
    )
    duplicate_keys = materialize(
        key_counts.filter("NOT stays OR count > 1").drop("count")
    )
    keyed = pack_record(docs, key=record_key())
    unique_rows = keyed.join(broadcast_if_small(duplicate_keys), "key", "left_anti")
    repeated_rows = keyed.join(
        broadcast_if_small(duplicate_keys.filter("stays")), "key", "left_semi"
    )
    return unpack_record(unique_rows.unionByName(repeated_rows.dropDuplicates(["key"])))


def _compute_components(
    docs: DataFrame, threshold: float, width: int, tile_sets: int, count_links: bool
) -> DataFrame:
    """Return each row's key, id, set size, links found, component id and representative key."""
    least = Fraction(threshold).limit_denominator(1_000_000)
    if not 0 < least <= 1 or min(width, tile_sets) < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and sizes at least 1."
        )
    texts = docs.select(
        record_key().alias("key"), "doc_id", text_or_empty().alias("text")
    )
    result = WorkingTable()
    with scratch_scope():
        members, nodes, candidates = _prefilter_shingle_sets(texts, width, least)
        node_profiles = _build_profiles(texts, candidates, width, least)
        profiles = materialize(
            node_profiles.groupBy("profile", "size").agg(
                F.min("node").alias("node"),
                F.sum("copies").alias("weight"),
                F.first("tokens").alias("tokens"),
            )
        )
        assignments = _assign_blocks(profiles, least)
        if count_links:
            matches = _join_blocks(profiles, assignments, F.lit(True), least, tile_sets)
        else:
            matches = _connect_blocks(profiles, assignments, least, tile_sets)
        node_roots = materialize(
            _assign_component_roots(nodes, node_profiles, profiles, matches, least)
        )
        return result.save(_map_components_to_documents(members, node_roots))


def _prefilter_shingle_sets(
    texts: DataFrame, width: int, least: Fraction
) -> tuple[DataFrame, ...]:
    """Return per-row set fingerprints, distinct sets as numbered nodes, and candidate nodes."""
    sketch_table = WorkingTable()
    sketched = texts.withColumn("sketch", sketch_column(F.col("text"), width, least))
    sketches = sketch_table.save(sketched.select("key", "doc_id", "sketch.*"))
    members = materialize(sketches.select("key", "doc_id", "fingerprint", "size"))
    sort_key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "key")
    distinct_sets = (
        members.filter("size > 0")
        .groupBy("fingerprint", "size")
        .agg(F.min(sort_key).alias("first"), F.count("*").alias("copies"))
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )
    filtered_nodes = nodes.join(find_candidate_fingerprints(sketches), "fingerprint")
    candidates = materialize(
        filtered_nodes.select("first.key", "node", "size", "copies")
    )
    sketch_table.discard()
    return members, nodes, candidates


def _min_overlap(least: Fraction) -> Column:
    return F.expr(
        f"(size * {least.numerator} + {least.denominator - 1}) DIV {least.denominator}"
    )


def _build_profiles(
    texts: DataFrame, candidates: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Return nodes with enough shared shingles, encoding those as globally ordered `tokens`."""
    result = WorkingTable()
    with scratch_scope():
        candidate_texts = texts.join(
            broadcast_if_small(candidates), "key"
        ).dropDuplicates(["node"])
        shingles = F.explode_outer(shingle_column(F.col("text"), width))
        postings = materialize(
            candidate_texts.select("node", shingles.alias("shingle"))
        )
        # A token's top byte is its frequency bucket, and the remaining bits are a unique id.
        token = (
            F.shiftleft(F.floor(F.log2("count") * 2), 56)
            + F.monotonically_increasing_id()
        )
        shared_shingles = postings.groupBy("shingle").count().filter("count > 1")
        tokens = materialize(shared_shingles.withColumn("token", token))
        tokens_by_node = _join_postings_with_tokens(postings, tokens).groupBy("node")
        token_sets = tokens_by_node.agg(
            F.sort_array(F.collect_list("token")).alias("tokens")
        )
        eligible = token_sets.join(candidates, "node").filter(
            F.size("tokens") >= _min_overlap(least)
        )
        serialized = F.concat(
            F.col("size").cast("string"), F.col("tokens").cast("string")
        )
        return result.save(eligible.withColumn("profile", F.unhex(F.md5(serialized))))


def _join_postings_with_tokens(postings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Join on `shingle`, broadcasting the hot keys, which are bounded in number, to avoid skew."""
    hot_tokens = F.broadcast(
        tokens.filter(F.col("count") > postings.count() // _MAX_BROADCAST_SHINGLES)
    )
    rare_postings = postings.join(hot_tokens, "shingle", "left_anti").join(
        tokens, "shingle"
    )
    return rare_postings.union(postings.join(hot_tokens, "shingle"))


def _assign_blocks(profiles: DataFrame, least: Fraction) -> DataFrame:
    """Assign each profile to blocks, recording the prefix tokens that map it to each block.

    A token's hub is the smallest node with that token in its prefix. The token's block is the
    smallest of that node's own hubs, which groups near-duplicates into very few blocks.
    """
    prefix = F.slice(
        "tokens", 1, (F.size("tokens") - _min_overlap(least) + 1).cast("int")
    )
    postings = materialize(
        profiles.select(
            "node", F.size("tokens").alias("length"), F.explode(prefix).alias("token")
        )
    )
    token_hubs = postings.groupBy("token").agg(
        F.min("node").alias("hub"), F.count("*").alias("nodes")
    )
    node_hubs = lookup_join(postings, token_hubs.filter("nodes > 1"), "token", "inner")
    node_hubs = materialize(
        node_hubs.groupBy("node", "length", "hub").agg(
            F.collect_list("token").alias("firsts")
        )
    )
    hub_blocks = (
        node_hubs.groupBy("node")
        .agg(F.min("hub").alias("block"))
        .withColumnRenamed("node", "hub")
    )
    assignments = lookup_join(node_hubs, hub_blocks, "hub").groupBy(
        "block", "node", "length"
    )
    return materialize(
        assignments.agg(F.flatten(F.collect_list("firsts")).alias("firsts"))
    )


def _count_tiles(among: Column, tile_sets: int) -> Column:
    """Count the tiles needed for a block's rows matching `among`, given row and token limits."""
    token_count = F.sum(F.when(among, F.col("length")))
    return F.ceil(
        F.greatest(F.count_if(among), token_count / _TOKENS_PER_TILE_SET) / tile_sets
    )


def _connect_blocks(
    profiles: DataFrame, assignments: DataFrame, least: Fraction, tile_sets: int
) -> DataFrame:
    """Find enough links for exact components, skipping only pairs that are already connected."""
    tile_counts = assignments.groupBy("block").agg(
        _count_tiles(F.lit(True), tile_sets).alias("tiles")
    )
    with_counts = materialize(salted_join(assignments, tile_counts, "block", "node"))
    matches = _join_blocks(
        profiles, with_counts, F.expr("pmod(hash(node), tiles) = 0"), least, tile_sets
    )
    large_blocks = with_counts.filter("tiles > 1")
    if large_blocks.isEmpty():
        return matches
    roots = connected_components(matches.selectExpr("node AS a", "root AS b"))
    with_roots = materialize(
        relabel_with_roots(
            large_blocks.withColumn("root", F.col("node")), "root", roots
        )
    )
    component_sizes = with_roots.groupBy("block", "root").count()
    largest = component_sizes.groupBy("block").agg(
        F.max(F.struct("count", "root")).alias("largest")
    )
    with_largest = materialize(salted_join(with_roots, largest, "block", "node"))
    remaining_matches = _join_blocks(
        profiles, with_largest, F.expr("root != largest.root"), least, tile_sets
    )
    return matches.unionByName(remaining_matches)


def _join_blocks(
    profiles: DataFrame,
    assignments: DataFrame,
    query_filter: Column,
    least: Fraction,
    tile_sets: int,
) -> DataFrame:
    """Join profiles matching `query_filter` with their whole block, one tile pair at a time.

    These query profiles occupy a block's first tiles, and the other profiles occupy the rest.
    """

    def join_tiles(members: pa.Table) -> pa.Table:
        matches = _join_tiles(members, least)
        if 2 * members.num_rows > tile_sets:
            release_memory()
        return matches

    assignments = assignments.withColumn("seeks", query_filter)
    is_query = F.col("seeks")
    tile_counts = assignments.groupBy("block").agg(
        _count_tiles(is_query, tile_sets).alias("front"),
        _count_tiles(~is_query, tile_sets).alias("back"),
    )
    active_assignments = salted_join(
        assignments, tile_counts.filter("front > 0"), "block", "node"
    )
    replicated = lookup_join(
        active_assignments, profiles.drop("profile"), "node"
    ).selectExpr(
        "*",
        "IF(seeks, pmod(xxhash64(node), front), front + pmod(xxhash64(node), back)) AS tile",
        "explode(sequence(0, IF(seeks, front + back, front) - 1)) AS other",
    )
    tile_pair_cols = ["block", "low", "high"]
    return materialize(
        replicated.withColumns(
            {"low": F.least("tile", "other"), "high": F.greatest("tile", "other")}
        )
        .select(*tile_pair_cols, "tile", "node", "size", "weight", "tokens", "firsts")
        .repartition(get_shuffle_partitions(assignments.sparkSession), *tile_pair_cols)
        .groupBy(*tile_pair_cols)
        .applyInArrow(join_tiles, "node bigint, root bigint, links bigint")
    )


def _join_tiles(members: pa.Table, least: Fraction) -> pa.Table:
    """Return each matched profile's linked row count and component root within one tile pair."""
    tile, node, size, weight = (
        members[c].to_numpy() for c in ("tile", "node", "size", "weight")
    )
    token_lists = members["tokens"].combine_chunks()
    sets = np.split(
        token_lists.flatten().to_numpy(),
        np.cumsum(token_lists.value_lengths().to_numpy())[:-1],
    )
    low = members["low"][0].as_py()
    high = members["high"][0].as_py()
    build_rows = np.flatnonzero(tile == low)
    probe_rows = np.flatnonzero(tile == high)
    root = node.copy()
    links = np.zeros(len(node), np.int64)
    if len(build_rows) and len(probe_rows):
        trie = SetTrie([sets[i] for i in build_rows], size[build_rows])
        prefix_tokens = members["firsts"].combine_chunks().flatten().to_numpy()
        for leaf, probes in trie.matches(
            [sets[i] for i in probe_rows], size[probe_rows], least, prefix_tokens
        ):
            build_row = build_rows[leaf]
            matches = probe_rows[probes]
            matches = matches[matches > build_row] if low == high else matches
            links[build_row] += weight[matches].sum()
            links[matches] += weight[build_row]
            roots_to_merge = root[matches][root[matches] != root[build_row]]
            if len(roots_to_merge):
                root[np.isin(root, roots_to_merge)] = root[build_row]
    return pa.table({"node": node, "root": root, "links": links}).filter(links > 0)


def _assign_component_roots(
    nodes: DataFrame,
    node_profiles: DataFrame,
    profiles: DataFrame,
    matches: DataFrame,
    least: Fraction,
) -> DataFrame:
    """Return every node with its component `root` and the link count for each of its rows.

    Nodes in the same profile link to each other if their shared tokens meet the threshold, and
    they all have the same links to other profiles.
    """
    roots = connected_components(matches.selectExpr("node AS a", "root AS b"))
    external_links = matches.groupBy("node").agg(F.sum("links").alias("outside"))
    overlap = F.size("tokens").cast("long")
    is_similar = (
        overlap * least.denominator >= (2 * F.col("size") - overlap) * least.numerator
    )
    profile_links = profiles.join(
        roots.join(external_links, "node"), "node", "left"
    ).select(
        "profile",
        "outside",
        F.when(is_similar, F.col("weight")).alias("inside"),
        F.coalesce("root", F.when(is_similar, F.col("node"))).alias("root"),
    )
    node_links = lookup_join(
        node_profiles.select("node", "profile"), profile_links, "profile"
    )
    n_links = F.coalesce("inside", "copies") - 1 + F.coalesce("outside", F.lit(0))
    return nodes.join(node_links, "node", "left").select(
        "fingerprint",
        "first",
        F.coalesce("root", "node").alias("root"),
        n_links.alias("n_links"),
    )


def _map_components_to_documents(
    members: DataFrame, node_roots: DataFrame
) -> DataFrame:
    representatives = node_roots.groupBy("root").agg(F.min("first").alias("first"))
    components = lookup_join(node_roots.drop("first"), representatives, "root")
    return lookup_join(members, components, "fingerprint").select(
        "key",
        "doc_id",
        "size",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.col("first.key").alias("first_key"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )
