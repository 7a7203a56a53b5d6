"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Similar pairs (links) are found with signature trees. A single tree over the whole corpus would
saturate a few levels above its leaves and prune nothing, so the shingle sets are first split into
candidate groups without losing any pair:

1. Prefix filtering: shingles are sorted by ascending document frequency. Two similar sets must
   share a prefix shingle, and a shingle that occurs only once cannot be shared. This rules out
   most documents.
2. Deduplication: sets of equal size that differ only in unshared shingles have the same links to
   all other sets, so they are collapsed into one set with a document count. This covers exact
   duplicates and templates with unique fields.
3. Blocking: the *leader* of a prefix shingle is the set with the lowest hashed id among those with
   it in their prefix. Each set is assigned to the group of each of its leaders, and a pair is
   evaluated in the group of its lowest common leader.
4. Clique detection: trees cannot prune when all sets are similar. In a group too large for one
   task, the sets close to its centre form a *clique*, whose link counts are derived from its size.
5. Pairwise comparison: each group is split into pages of bounded size. Every pair of pages is
   compared in a task, unless both belong to the same clique. The task traverses the two trees
   together and returns one row per set rather than per link, with a link count and a local root.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from waybill.llm.arrays import (
    binary_array,
    to_flat_bytes,
    list_array,
    list_lengths,
    mix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    concat_ranges,
    unique_per_row,
    row_sums,
)
from waybill.llm.cliques import find_clique_members
from waybill.llm.documents import document_key, filter_by_key, select_id_and_text
from waybill.llm.key_lists import join_on_keys, unique_column_name
from waybill.llm.messages import Columns
from waybill.llm.signature_tree import (
    TreeLevel,
    common_bits,
    find_similar_pairs,
    build_token_bitmaps,
)
from waybill.llm.words import LOWER_CASE, Words
from waybill.llm.zones import ZONE_BYTES, Zones, add_up, fingerprints, explode_copies
from waybill.operators.graph import connected_components
from waybill.operators.joins import skew_join
from waybill.sources.folders import materialize, scratch_folder

# Approximate number of sets per page. A large set counts once per `_SET_SHINGLES` shingles.
PAGE_SETS = 512

_SET_SHINGLES = 512
# Approximate counts are safe: they only order the shingles, and any order gives the same links.
_SHINGLE_BITS = 28
_PROFILE = """doc_id long, text_hash long, copies long, n_shingles long, set_id binary,
    links_itself boolean, rarest array<long>, shingles binary"""


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    page_sets: int = PAGE_SETS,
    zone_bytes: int = ZONE_BYTES,
) -> DataFrame:
    """Cluster documents by linking those whose shingle sets have Jaccard similarity >= `threshold`.

    Returns one row per input row: `doc_id`, `n_shingles` (distinct shingle count), `component_id`
    (the smallest id in its connected component) and `n_links` (the number of other similar rows).

    A-Z are lowercased, and a text shorter than a shingle is treated as a single shingle. Null or
    blank texts have no shingles or links. Duplicate rows link to each other; rows that only share
    an id are distinct documents. Null ids sort last. Texts are never truncated. Other columns are
    ignored, and empty input gives an empty result.
    """
    clusters = explode_copies(
        _classes(documents, shingle_words, threshold, page_sets, zone_bytes)
    )
    component_id = F.col("first.doc_id").alias("component_id")
    return clusters.select("key.doc_id", "n_shingles", component_id, "n_links")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    page_sets: int = PAGE_SETS,
    zone_bytes: int = ZONE_BYTES,
) -> DataFrame:
    """Keep one row per cluster from `cluster_near_duplicates`, preserving all columns.

    The row with the smallest id is kept, with ties broken by text hash and exact duplicates reduced
    to one row. Rows with null or blank text are not clustered and are all kept.
    """
    clusters = _classes(documents, shingle_words, threshold, page_sets, zone_bytes)
    linked = clusters.filter(F.col("n_links") > 0)
    is_canonical = F.col("key") == F.col("first")
    has_duplicates = F.col("copies") > 1
    unique_docs = filter_by_key(
        documents, linked.filter(~is_canonical | has_duplicates), "left_anti"
    )
    duplicate_keys = linked.filter(is_canonical & has_duplicates)
    if duplicate_keys.isEmpty():
        return unique_docs
    key_col = unique_column_name(documents, "key")
    duplicates = filter_by_key(documents, duplicate_keys, "left_semi").withColumn(
        key_col, document_key()
    )
    return unique_docs.union(duplicates.dropDuplicates([key_col]).drop(key_col))


def _classes(
    documents: DataFrame,
    shingle_words: int,
    threshold: float,
    page_sets: int,
    zone_bytes: int,
) -> DataFrame:
    """Assign each distinct row to a near-duplicate cluster.

    Returns `key`, `copies`, `n_shingles`, `n_links` and `first` (the cluster's smallest key).
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    joiner = _JaccardJoiner(shingle_words, Fraction(threshold).limit_denominator(10**6))
    hashed_docs = select_id_and_text(documents).withColumn(
        "text_hash", document_key()["text_hash"]
    )
    zones = Zones.of(hashed_docs, zone_bytes)
    key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")

    with scratch_folder(documents.sparkSession) as scratch:
        profiles = zones.apply(
            joiner.profiles, _PROFILE, zones.ask(joiner.shingle_counts, add_up)
        )
        profiles = materialize(profiles, scratch).withColumn("key", key)
        candidates = profiles.filter(F.col("set_id").isNotNull())
        sets = candidates.groupBy("set_id", "n_shingles", "links_itself").agg(
            F.sum("copies").alias("documents"),
            F.min("key").alias("first"),
            F.any_value("rarest").alias("rarest"),
        )
        sets = materialize(sets, scratch)
        members = materialize(_with_leaders(sets), scratch)
        cliques = _find_cliques(
            members, candidates, page_sets, joiner.threshold, scratch
        )
        matches = (
            _page_pairs(members, cliques, candidates, page_sets)
            .groupBy("leader", "low_page", "high_page")
            .applyInArrow(
                lambda page_pair: joiner.links(page_pair),
                "set_id binary, root binary, links long",
            )
            .union(_build_clique_links(cliques))
        )
        clusters = _cluster_sets(sets, materialize(matches, scratch), scratch)

        base_cols = ["key", "copies", "n_shingles"]
        singletons = profiles.filter(F.col("set_id").isNull()).select(
            *base_cols, F.lit(0), "key"
        )
        clustered = skew_join(
            candidates.select("set_id", *base_cols), clusters, ["set_id"], "inner"
        )
        canonical_key = (
            F.when(F.col("n_links") > 0, F.col("first"))
            .otherwise(F.col("key"))
            .alias("first")
        )
        return materialize(
            clustered.select(*base_cols, "n_links", canonical_key).union(singletons)
        )


def _with_leaders(sets: DataFrame) -> DataFrame:
    """Return the sets that share a prefix shingle with another set, adding their `leaders`."""
    postings = sets.select(
        F.xxhash64("set_id").alias("member"), F.explode("rarest").alias("token")
    )
    leaders = (
        postings.groupBy("token")
        .agg(F.min("member").alias("leader"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    by_member = skew_join(postings, leaders, ["token"], "inner").groupBy("member")
    members = by_member.agg(F.collect_set("leader").alias("leaders"))
    return (
        sets.drop("rarest")
        .withColumn("member", F.xxhash64("set_id"))
        .join(members, "member")
    )


def _find_cliques(
    members: DataFrame,
    profiles: DataFrame,
    page_sets: int,
    threshold: Fraction,
    scratch: str,
) -> DataFrame:
    """Return `set_id`, `documents` and `clique` for sets near the centre of their largest group."""
    memberships = members.withColumn("group", F.explode("leaders")).drop("leaders")
    groups = memberships.groupBy("group").agg(
        F.ceil(_page_weight() / page_sets).alias("pages")
    )
    candidates = (
        skew_join(memberships, groups.filter(F.col("pages") > 1), ["group"], "inner")
        .groupBy("set_id", "n_shingles", "documents", "member", "first")
        .agg(F.max(F.struct("pages", "group")).alias("largest"))
        .select("set_id", "n_shingles", "documents", "member", "first", "largest.*")
    )
    candidates = materialize(candidates, scratch)
    if not candidates.isEmpty():
        on_first_page = F.pmod("member", "pages") == 0
        with_shingles = candidates.join(_join_shingles(candidates, profiles), "first")
        candidates = find_clique_members(with_shingles, on_first_page, threshold).drop(
            "shingles"
        )
        candidates = materialize(candidates, scratch)
    return candidates.select("set_id", "documents", F.col("group").alias("clique"))


def _build_clique_links(cliques: DataFrame) -> DataFrame:
    """Return each set with its clique's lowest `set_id` and the other members' document count."""
    totals = cliques.groupBy("clique").agg(
        F.min("set_id").alias("root"), F.sum("documents").alias("total")
    )
    link_count = (F.col("total") - F.col("documents")).alias("links")
    return skew_join(cliques, totals, ["clique"], "inner").select(
        "set_id", "root", link_count
    )


def _page_pairs(
    members: DataFrame, cliques: DataFrame, profiles: DataFrame, page_sets: int
) -> DataFrame:
    """Replicate each set and its shingles for every page it is compared with in any of its groups.

    A group's leading pages hold mixed sets, and the rest hold its largest clique. To avoid double
    counting, two sets that share a `counted_in` value (a lower leader or a clique) have their link
    counted in that group or clique instead.
    """
    memberships = members.join(cliques.drop("documents"), "set_id", "left")
    memberships = memberships.withColumn("leader", F.explode("leaders"))
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("weight", "clique"))
    )
    clique_weight = F.coalesce(largest_clique["weight"], F.lit(0))
    groups = (
        memberships.groupBy("leader", "clique")
        .agg(_page_weight().alias("weight"))
        .groupBy("leader")
        .agg(
            largest_clique["clique"].alias("largest_clique"),
            F.ceil((F.sum("weight") - clique_weight) / page_sets).alias("mixed_pages"),
            F.ceil(clique_weight / page_sets).alias("clique_pages"),
        )
    )
    in_clique = F.col("clique") == F.col("largest_clique")
    n_mixed_pages = F.col("mixed_pages")
    page = F.when(in_clique, n_mixed_pages + F.pmod("member", "clique_pages"))
    n_comparisons = n_mixed_pages + F.when(in_clique, 0).otherwise(
        F.col("clique_pages")
    )
    lower_leaders = F.filter("leaders", lambda x: x < F.col("leader"))
    counted_in = F.array_compact(F.array_append(lower_leaders, F.bitwise_not("clique")))
    return (
        skew_join(memberships, groups.filter(n_mixed_pages > 0), ["leader"], "inner")
        .join(_join_shingles(members, profiles), "first")
        .withColumn("page", page.otherwise(F.pmod("member", n_mixed_pages)))
        .withColumn("other_page", F.explode(F.sequence(F.lit(0), n_comparisons - 1)))
        .select(
            "leader",
            F.least("page", "other_page").alias("low_page"),
            F.greatest("page", "other_page").alias("high_page"),
            "page",
            "set_id",
            "documents",
            "n_shingles",
            "shingles",
            counted_in.alias("counted_in"),
        )
    )


def _page_weight() -> Column:
    """Sum the page capacity used by the sets, in units of `_SET_SHINGLES` shingles."""
    return F.sum(F.ceil(F.col("n_shingles") / _SET_SHINGLES))


def _join_shingles(sets: DataFrame, profiles: DataFrame) -> DataFrame:
    """Look up the `shingles` of each set's representative (`first`) document."""
    shingles = profiles.select(F.col("key").alias("first"), "shingles")
    return join_on_keys(
        shingles, F.col("first"), sets.select("first").toDF("led"), "left_semi"
    )


def _cluster_sets(sets: DataFrame, matches: DataFrame, scratch: str) -> DataFrame:
    """Return each `set_id` with its per-document `n_links` and its cluster's `first` key."""
    edges = matches.select(
        F.col("set_id").alias("source"), F.col("root").alias("target")
    )
    roots = connected_components(edges, scratch).withColumnRenamed("node", "set_id")
    link_counts = matches.groupBy("set_id").agg(F.sum("links").alias("links"))
    intra_set_links = F.when(F.col("links_itself"), F.col("documents") - 1).otherwise(0)
    clustered = (
        sets.join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .select(
            "set_id",
            "first",
            F.coalesce("root", "set_id").alias("root"),
            (F.coalesce("links", F.lit(0)) + intra_set_links).alias("n_links"),
        )
    )
    clustered = materialize(clustered, scratch)
    canonical_keys = clustered.groupBy("root").agg(F.min("first").alias("first"))
    return skew_join(clustered.drop("first"), canonical_keys, ["root"], "inner")


@dataclass(frozen=True)
class _JaccardJoiner:
    """Executor-side join logic: two passes over each zone and a similarity search per page pair."""

    shingle_words: int
    threshold: Fraction

    def shingle_counts(self, zone: pa.Table) -> tuple[np.ndarray, Columns]:
        keys, key_indices, offsets = self._sets(zone)
        copies = np.repeat(zone["copies"].to_numpy(), np.diff(offsets))
        return keys, [
            fingerprints(keys, _SHINGLE_BITS),
            np.bincount(key_indices, copies),
        ]

    def profiles(self, zone: pa.Table, counts: np.ndarray | tuple = ()) -> pa.Table:
        """Compute each document's set size and, for candidates, its shared and prefix shingles.

        `links_itself` indicates whether two documents with that `set_id` are similar to each other.
        """
        keys, key_indices, offsets = self._sets(zone)
        sizes = np.diff(offsets)
        counts = np.asarray(counts, np.int64)[key_indices]
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        n_unshared = row_sums(counts == 1, offsets)
        prefix_lengths = np.clip(sizes - min_overlap + 1 - n_unshared, 0, sizes)

        n_shared = sizes - n_unshared
        n_union = sizes + n_unshared
        links_itself = (
            n_shared * self.threshold.denominator >= n_union * self.threshold.numerator
        )

        keep_mask = np.repeat(prefix_lengths > 0, sizes) & (counts > 1)
        shingles, offsets = keys[key_indices[keep_mask]], lengths_to_offsets(
            n_shared * (prefix_lengths > 0)
        )
        frequency_order = np.lexsort(
            (counts[keep_mask], offsets_to_row_indices(offsets))
        )
        prefixes = shingles[
            frequency_order[concat_ranges(offsets[:-1], prefix_lengths)]
        ]
        checksums = [
            row_sums(x.view(np.int64), offsets) for x in (shingles, mix64(shingles))
        ]
        checksums = np.column_stack(checksums) + sizes[:, None]
        set_ids = binary_array(checksums.ravel(), 16 * np.arange(len(zone) + 1))
        return pa.table(
            {
                **{name: zone[name] for name in ("doc_id", "text_hash", "copies")},
                "n_shingles": sizes,
                "set_id": set_ids.take(
                    pa.array(np.arange(len(zone)), mask=prefix_lengths == 0)
                ),
                "links_itself": links_itself,
                "rarest": list_array(
                    prefixes.view(np.int64), lengths_to_offsets(prefix_lengths)
                ),
                "shingles": binary_array(shingles, 8 * offsets),
            }
        )

    def links(self, page_pair: pa.Table) -> pa.Table:
        """Return each linked set in a page pair with its linked document count and local root."""
        data, offsets = to_flat_bytes(page_pair["shingles"])
        shingles = data.view(np.uint64)
        offsets = offsets // 8
        bitmaps = build_token_bitmaps(shingles, offsets)
        sizes = page_pair["n_shingles"].to_numpy()
        sort_order = np.lexsort((sizes, shingles[offsets[:-1]]))
        pages = page_pair["page"].to_numpy()[sort_order]
        low, high = (page_pair[name][0].as_py() for name in ("low_page", "high_page"))
        page_rows = sort_order[pages == low], sort_order[pages == high]
        left, right = (
            TreeLevel(bitmaps[rows], sizes[rows], sizes[rows]) for rows in page_rows
        )
        a, b = find_similar_pairs(left, left if low == high else right, self.threshold)
        a, b = page_rows[0][a], page_rows[1][b]

        counted_in = page_pair["counted_in"]
        counted_in = build_token_bitmaps(
            pc.list_flatten(counted_in).to_numpy(),
            lengths_to_offsets(list_lengths(counted_in)),
        )
        should_count = common_bits(counted_in, counted_in, a, b) == 0
        a, b = a[should_count], b[should_count]
        src = np.concatenate([a, b])
        dst = np.concatenate([b, a])
        n_links = np.bincount(
            src, page_pair["documents"].to_numpy()[dst], len(page_pair)
        ).astype(np.int64)
        roots = page_pair["set_id"].take(
            _find_local_components(src, dst, len(page_pair))
        )
        return pa.table(
            {"set_id": page_pair["set_id"], "root": roots, "links": n_links}
        ).filter(n_links > 0)

    def _sets(self, zone: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return unique_per_row(
            *Words.of(zone["text"], LOWER_CASE).shingles(self.shingle_words)
        )


def _find_local_components(
    src: np.ndarray, dst: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest node in its connected component.

    Edges must be listed in both directions.
    """
    roots = np.arange(n_nodes)
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
