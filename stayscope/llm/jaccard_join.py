"""Exact Jaccard similarity self-join of word shingle sets, using prefix trees.

Sets with the same size and tokens have the same matches, so they are deduplicated before the join
and their *copies* are counted. This covers identical texts as well as pages that fill one template
with unique words. Each set is routed to the *group* of the owner of each token in its prefix, so two
similar sets are compared in the group of their first common token. Each group is joined using a
prefix tree; groups larger than one block are split into blocks, which are joined pairwise.

Very large groups usually consist mostly of small edits of one text. Sets close enough to a common
centroid are guaranteed to match each other. Links within such a *clique* are counted without
comparisons, and its blocks are only joined with the rest of the group. Matching pairs are never
materialized: tasks return link counts and a spanning forest.
"""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.components import connected_components
from stayscope.llm.frames import (
    arrow_schema,
    to_record_batch,
    salted_join,
    checkpoint_and_release,
    with_group_aggregates,
)
from stayscope.llm.prefix_tree import PrefixTree, is_similar
from stayscope.llm.shingle_sets import TOKEN_FIELDS, build_ordered_sets
from stayscope.session import get_shuffle_partitions

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 80
SETS_PER_BLOCK = 512

_CENTRE_SAMPLE_SIZE = 31
_BLOCK_PAIR_KEY = ("group", "probe_block", "tree_block")
_MATCH_SCHEMA = "digest binary, set_id bigint, links bigint, reached bigint"


def _find_cliques(large_group_members: DataFrame, percent: int) -> DataFrame:
    """Assign each set near the centroid of an oversized group to a ``clique``: the largest such group.

    The centroid consists of the tokens found in the majority of a small sample of members. The choice
    of centroid does not affect the links: the overlap of two sets is at least the sum of their overlaps
    with it minus its size, so sets that would each match themselves under that bound also match each other.
    """
    sample = large_group_members.where(
        F.pmod(F.xxhash64("digest"), "sets") < _CENTRE_SAMPLE_SIZE
    )
    sample_tokens = sample.withColumn(
        "voters", F.count("*").over(Window.partitionBy("group"))
    ).selectExpr(
        "group", "voters", "inline(arrays_zip(tokens, weights)) AS (token, weight)"
    )
    centroids = (
        sample_tokens.groupBy(*sample_tokens.columns)
        .count()
        .where("2 * count > voters")
        .groupBy("group")
        .agg(
            F.collect_list("token").alias("centre"),
            F.sum("weight").alias("centre_size"),
        )
    )

    @F.pandas_udf("boolean")
    def is_near_centroid(batch: pd.DataFrame) -> pd.Series:
        overlap = np.array(
            [
                row.weights[np.isin(row.tokens, row.centre)].sum()
                for row in batch.itertuples()
            ]
        )
        return is_similar(
            2 * overlap - batch.centre_size, batch.n_shingles, batch.n_shingles, percent
        )

    with_centroids = salted_join(
        large_group_members, centroids, ["group"], ["digest"], "inner"
    )
    near_centroid = with_centroids.where(
        is_near_centroid(
            F.struct("tokens", "weights", "n_shingles", "centre", "centre_size")
        )
    )
    return near_centroid.groupBy("digest", "set_id", "copies").agg(
        F.max_by("group", F.struct("sets", "group")).alias("clique")
    )


def _assign_block_pairs(members: DataFrame, block_sets: int) -> DataFrame:
    """Hash-partition each group into blocks and replicate each set to every block pair it belongs to.

    Blocks of the group's largest clique are numbered after the ``loose`` blocks and are not paired with each other.
    """
    largest_clique = F.max(
        F.when(F.col("clique").isNotNull(), F.struct("count", "clique"))
    )
    block_counts = (
        members.groupBy("group", "clique")
        .count()
        .groupBy("group")
        .agg(F.sum("count").alias("sets"), largest_clique.alias("largest"))
        .where(F.col("sets") > block_sets)
        .selectExpr(
            "group",
            "largest.clique AS largest",
            f"int(ceil((sets - nvl(largest.count, 0)) / {block_sets})) AS loose",
            f"int(ceil(nvl(largest.count, 0) / {block_sets})) AS tight",
        )
    )
    block_expr = "IF(clique = largest, loose + pmod(hash(digest), tight), pmod(hash(digest), loose))"
    partner_count_expr = "IF(block < loose, loose + tight, loose)"
    return (
        salted_join(members, block_counts, ["group"], ["digest"])
        .fillna({"loose": 1, "tight": 0})
        .where("loose > 0")
        .selectExpr("*", f"{block_expr} AS block")
        .selectExpr("*", f"explode(sequence(0, {partner_count_expr} - 1)) AS partner")
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) AS probe_block",
            "greatest(block, partner) AS tree_block",
        )
    )


def _join_cells(cells: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Return, per set and block pair, the number of ``links`` to other sets' documents and the smallest id ``reached``."""
    schema = arrow_schema(_MATCH_SCHEMA)

    def join_block_pair(cell: pa.Table) -> pa.Table:
        if len(cell) < 2:
            return schema.empty_table()
        group, probe_block, tree_block = (
            cell[name][0].as_py() for name in _BLOCK_PAIR_KEY
        )
        blocks, set_ids, copies = (
            cell[name].to_numpy() for name in ("block", "set_id", "copies")
        )
        # Treat each set without a clique as a singleton clique, which also excludes self-matches.
        clique_ids = (
            cell["clique"]
            .combine_chunks()
            .dictionary_encode()
            .indices.fill_null(-1)
            .to_numpy()
        )
        clique_ids = np.where(clique_ids < 0, -1 - np.arange(len(cell)), clique_ids)
        link_counts = np.zeros(len(cell), np.int64)
        component_ids = set_ids.copy()
        tree_rows = np.flatnonzero(blocks == tree_block)
        probe_rows = np.flatnonzero(blocks == probe_block)
        for probe, matches in PrefixTree(cell).join(
            tree_rows, probe_rows, percent, group
        ):
            matches = matches[clique_ids[matches] != clique_ids[probe]]
            link_counts[probe] += copies[matches].sum()
            if probe_block != tree_block:
                link_counts[matches] += copies[probe]
            ids_to_merge = np.append(component_ids[matches], component_ids[probe])
            component_ids[np.isin(component_ids, ids_to_merge)] = ids_to_merge.min()
        columns = {
            "digest": cell["digest"].combine_chunks(),
            "set_id": set_ids,
            "links": link_counts,
            "reached": component_ids,
        }
        return pa.table(to_record_batch(columns, schema)).filter(link_counts > 0)

    # Set the partition count explicitly, or Spark would size these tasks by bytes rather than compute cost.
    partitioned = cells.join(sets, "digest").repartition(
        get_shuffle_partitions(sets.sparkSession), *_BLOCK_PAIR_KEY
    )
    return partitioned.groupBy(*_BLOCK_PAIR_KEY).applyInArrow(
        join_block_pair, _MATCH_SCHEMA
    )


def _find_matches(sets: DataFrame, percent: int, block_sets: int) -> DataFrame:
    """Find links between sets. Groups and blocks are assigned by digest; tokens are joined in later, for comparison."""
    set_groups = sets.select(
        "digest",
        F.explode(F.array_distinct(F.slice("owners", 1, "prefix"))).alias("group"),
    )
    members = checkpoint_and_release(
        with_group_aggregates(
            set_groups, ["group"], ["digest"], {"sets": F.count("*")}
        ).where("sets > 1")
    )
    large_group_members = members.where(F.col("sets") > block_sets)
    if large_group_members.isEmpty():
        single_block_columns = dict.fromkeys(
            ("block", "probe_block", "tree_block"), F.lit(0)
        )
        return _join_cells(
            members.withColumns(
                single_block_columns | {"clique": F.lit(None).cast("bigint")}
            ),
            sets,
            percent,
        )

    cliques = checkpoint_and_release(
        _find_cliques(
            checkpoint_and_release(
                large_group_members.join(sets.drop("frequencies", "owners"), "digest")
            ),
            percent,
        )
    )
    aggregates = {"documents": F.sum("copies"), "reached": F.min("set_id")}
    clique_totals = with_group_aggregates(cliques, ["clique"], ["digest"], aggregates)
    members = checkpoint_and_release(
        members.join(cliques.select("digest", "clique"), "digest", "left")
    )
    block_matches = _join_cells(_assign_block_pairs(members, block_sets), sets, percent)
    return block_matches.unionByName(
        clique_totals.selectExpr(
            "digest", "set_id", "documents - copies AS links", "reached"
        )
    )


def find_near_duplicates(
    docs: DataFrame,
    percent: int = SIMILARITY_PERCENT,
    shingle_words: int = SHINGLE_WORDS,
    block_sets: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each document.

    Two documents are linked if the Jaccard similarity of their shingle sets, with A-Z lower-cased, is at
    least ``percent``. ``component_id`` is the smallest id in the connected component. A text shorter
    than one shingle counts as a single shingle. Shingles are compared by 64-bit fingerprints.

    Null or empty texts have no shingles and no links. Rows with a null id are dropped. Rows with
    duplicate ids are each compared and returned, and share a component if both have links. Other
    columns are ignored. Empty input returns no rows.
    """
    if not 0 < percent <= 100:
        raise ValueError(f"percent must be from 1 to 100, not {percent}")
    doc_sets = checkpoint_and_release(build_ordered_sets(docs, shingle_words, percent))
    shared_columns = (
        F.first(name).alias(name) for name in ("n_shingles", "prefix", *TOKEN_FIELDS)
    )
    digest = F.unhex(F.md5(F.to_json(F.struct("n_shingles", "tokens", "owners"))))
    candidates = doc_sets.where("prefix > 0").withColumn("digest", digest)
    by_digest = candidates.groupBy("digest")
    sets = checkpoint_and_release(
        by_digest.agg(
            F.min("doc_id").alias("set_id"),
            F.count("*").alias("copies"),
            *shared_columns,
        )
    )
    matches = checkpoint_and_release(_find_matches(sets, percent, block_sets))
    components = connected_components(matches.selectExpr("set_id AS a", "reached AS b"))

    copy_overlap = F.expr("aggregate(weights, 0L, (sum, weight) -> sum + weight)")
    size = F.col("n_shingles")
    copy_links = F.when(
        is_similar(copy_overlap, size, size, percent), F.col("copies") - 1
    ).otherwise(0)
    set_results = (
        sets.select("digest", "set_id", copy_links.alias("own_links"))
        .join(components.withColumnRenamed("node", "set_id"), "set_id", "left")
        .join(
            matches.groupBy("digest").agg(F.sum("links").alias("links")),
            "digest",
            "left",
        )
        .selectExpr(
            "digest",
            "nvl(component, set_id) AS component",
            "nvl(links, 0) + own_links AS n_links",
        )
    )
    candidate_results = salted_join(
        candidates.select("doc_id", "n_shingles", "digest"),
        set_results,
        ["digest"],
        ["doc_id"],
    )
    return candidate_results.unionByName(
        doc_sets.where("prefix = 0"), allowMissingColumns=True
    ).selectExpr(
        "doc_id",
        "n_shingles",
        "IF(n_links > 0, component, doc_id) AS component_id",
        "nvl(n_links, 0) AS n_links",
    )
