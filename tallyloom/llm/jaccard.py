"""Cluster near-duplicate documents with an exact Jaccard similarity self-join on word shingles.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that have too many shingles found in no other set. Checking a fixed fraction of the
   hash range is enough to prune most sets, so most shingles are never shuffled.
3. Sort each remaining set's shingles by ascending frequency for prefix filtering. A shingle's blocking
   key (``home``) is the smallest id of a set that contains it. Each set is replicated to the distinct
   blocks of its prefix, so it is copied a few times rather than once per shingle.
4. Split large blocks into tiles of bounded size and join each tile with ``skip_join``.
5. Return a spanning forest and link counts per tile, rather than pairs, and merge the forests.

In a large cluster of near-duplicates (``crowd``), the sets close to the cluster's consensus provably form a
clique. Their links are counted without pairwise comparison, which keeps the work on such a cluster linear.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyloom.functions.sql_text import quoted
from tallyloom.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    run_start_mask,
    rolling_hashes,
)
from tallyloom.llm.components import connected_components
from tallyloom.llm.documents import (
    KEY,
    attach,
    join_skewed_aggregate,
    select_keyed_texts,
    store,
    store_with_cleanup,
)
from tallyloom.llm.skip_join import OrderedSets, similar_sets
from tallyloom.llm.texts import Words, list_array, struct_array, make_text_udf

# The fraction of the hash range checked in step 2, as a multiple of the allowed fraction of unshared shingles.
_PREFILTER_MARGIN = 1.6
_VOTERS = 64

_PROFILE = pa.struct(
    {"digest": pa.binary(), "size": pa.int64(), "tokens": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class JoinSettings:
    """Settings for the Jaccard similarity join.

    Documents are linked if ``100 * intersection >= percent * union`` over their ``shingle_words``-word shingles.

    ``tile_shingles`` limits the size of each side of a tile, and ``crowd`` is the minimum number of sets a
    cluster needs for clique detection. Neither affects the result.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_shingles: int = 1 << 18
    crowd: int = 256

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.shingle_words < 1:
            raise ValueError(
                "The similarity must be 1 to 100 percent, and a shingle at least one word"
            )

    def spare(self, size: Column) -> Column:
        """Return the maximum number of unshared shingles a set can have and still meet the threshold."""
        return F.floor(size * (100 - self.percent) / 100)


def similarity_groups(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns one row per input row, with ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id``,
    ``n_links`` and ``is_first``. Other input columns are ignored, and empty input gives an empty result.

    Text is tokenized on ASCII whitespace, with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than the shingle length forms one shingle; null or blank text has none and is never
    linked. ``component_id`` is the smallest id in the component, and is null only if all its ids are null.
    ``is_first`` marks that document. Rows with the same id and text count as one document in ``n_links``.
    """
    return store_with_cleanup(
        docs.sparkSession,
        lambda: _self_join(select_keyed_texts(docs), settings),
        "groups",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id in each group, with all its columns. Rows without words are always kept."""
    groups = (
        similarity_groups(docs, settings)
        .where("n_shingles > 0")
        .groupBy(*KEY, "is_first")
        .count()
    )
    duplicates = store(groups.where("count > 1 OR NOT is_first"), "near-duplicates")
    other_cols = [
        quoted(name) for name in docs.columns if name.lower() not in ("doc_id", "text")
    ]
    flagged = attach(
        docs.select("doc_id", "text", F.struct(*other_cols).alias("others")),
        duplicates,
        "is_first",
    )
    deduped = flagged.where("is_first IS NULL")
    if not duplicates.where("is_first").isEmpty():
        deduped = deduped.unionByName(
            flagged.where("is_first").dropDuplicates(["doc_id", "text"])
        )
    return deduped.select("doc_id", "text", "others.*").select(
        *map(quoted, docs.columns)
    )


def _self_join(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    prefilter_fraction = _PREFILTER_MARGIN * (100 - settings.percent + 1) / 100
    profile = _make_profile_udf(settings.shingle_words, prefilter_fraction)(
        "text"
    ).alias("profile")
    profiles = texts.select(*KEY, profile).select(
        *KEY, "profile.*", F.monotonically_increasing_id().alias("set_id")
    )
    profiles = store(profiles, "shingle-profiles")

    doc_key = F.struct(F.isnull("doc_id").alias("is_unnamed"), *KEY)
    doc_aggs = F.count_distinct(doc_key).alias("copies"), F.min(doc_key).alias("first")
    distinct_sets = (
        profiles.where("size > 0")
        .groupBy("digest")
        .agg(F.min("set_id").alias("set_id"), *doc_aggs)
    )
    distinct_sets = store(distinct_sets, "distinct-sets")
    distinct_profiles = profiles.join(
        distinct_sets.select("set_id", "copies").hint("merge"), "set_id"
    )

    sets = _ordered_sets(
        texts, _filter_candidate_sets(distinct_profiles, settings), settings
    )
    cliques = _find_cliques(sets, settings)
    links = _join_tiles(
        sets.join(cliques.selectExpr("set_id", "root clique"), "set_id", "left"),
        settings,
    )
    groups = _build_groups(
        distinct_sets, store(links, "set-links").unionByName(cliques)
    )
    canonical_key = F.coalesce("first", doc_key)
    return profiles.join(groups, "digest", "left").select(
        *KEY,
        F.col("size").alias("n_shingles"),
        canonical_key.doc_id.alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        canonical_key.eqNullSafe(doc_key).alias("is_first"),
    )


def _make_profile_udf(
    shingle_words: int, fraction: float = 1.0
) -> Callable[[str], Column]:
    """Build a UDF that profiles each text's shingle set.

    A profile holds the set's digest, its size, and its shingles in the lowest ``fraction`` of the hash range.
    """
    max_hash = np.uint64(min(int(fraction * 2**64), 2**64 - 1))

    def compute_profiles(texts: pa.Array) -> pa.Array:
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingle_hashes = splitmix64(rolling_hashes(word_hashes, shingle_words))
        digests, sizes, samples = [], [], []
        for start, end in pairwise(words.offsets.tolist()):
            if end - start >= shingle_words:
                shingles = np.sort(shingle_hashes[start : end - shingle_words + 1])
                shingles = shingles[run_start_mask(shingles)]
            else:
                shingles = splitmix64(
                    rolling_hashes(word_hashes[start:end], max(end - start, 1))
                )
            digests.append(xxhash.xxh3_128_digest(shingles))
            sizes.append(len(shingles))
            samples.append(shingles[: shingles.searchsorted(max_hash, side="right")])
        tokens = list_array(
            lengths_to_offsets([len(s) for s in samples]),
            np.concatenate(samples).view(np.int64),
        )
        return struct_array(_PROFILE, digests, sizes, tokens)

    return make_text_udf(compute_profiles, _PROFILE)


def _filter_candidate_sets(profiles: DataFrame, settings: JoinSettings) -> DataFrame:
    """Prune sets with too many unshared shingles in their sample to meet the similarity threshold."""
    postings = profiles.select("set_id", F.explode("tokens").alias("token"))
    token_freqs = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("set_id")
    )
    unshared_counts = token_freqs.where("holders = 1").groupBy("set_id").count()
    set_stats = profiles.select(*KEY, "set_id", "copies", "size").join(
        unshared_counts, "set_id", "left"
    )
    return store(
        set_stats.where(F.coalesce("count", F.lit(0)) <= settings.spare(F.col("size"))),
        "open-sets",
    )


def _ordered_sets(
    texts: DataFrame, candidate_sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Sort each candidate set's shared shingles by ascending frequency and add the blocking keys of its prefix."""
    set_texts = attach(
        texts,
        candidate_sets.withColumn("set", F.struct("set_id", "copies")),
        "set",
        "inner",
    )
    set_texts = set_texts.select("set.*", "text").dropDuplicates(["set_id"])
    profiles = set_texts.select(
        "set_id",
        "copies",
        _make_profile_udf(settings.shingle_words)("text").alias("profile"),
    )
    profiles = store(
        profiles.select("set_id", "copies", "profile.size", "profile.tokens"),
        "open-shingles",
    )

    postings = profiles.select("set_id", F.explode("tokens").alias("token"))
    freqs = postings.groupBy("token").agg(
        F.count("*").alias("holders"), F.min("set_id").alias("home")
    )
    ranked = (
        join_skewed_aggregate(postings, freqs.where("holders > 1"), "token")
        .repartition("set_id")
        .groupBy("set_id")
    )
    ranked = ranked.agg(
        F.sort_array(F.collect_list(F.struct("holders", "home", "token"))).alias(
            "ranked"
        )
    )

    n_shared = F.size("ranked")
    prefix_length = (
        settings.spare(F.col("size")) + 1 - (F.col("size") - n_shared)
    ).cast("int")
    middle = F.floor(n_shared / 2).cast("int")
    cluster_id = F.when(
        F.col("ranked")[middle].holders >= settings.crowd,
        F.sort_array("ranked.home")[middle],
    )
    sets = profiles.drop("tokens").join(ranked, "set_id").where(prefix_length > 0)
    columns = {
        "tokens": F.col("ranked.token"),
        "homes": F.slice("ranked.home", 1, prefix_length),
        "crowd": cluster_id,
    }
    return store(sets.withColumns(columns).drop("ranked"), "ordered-sets")


def _find_cliques(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Find sets that provably form cliques, returning each member's ``root`` and linked document count.

    Two sets containing ``a`` and ``b`` of the same ``n`` shingles share at least ``a + b - n``, so each set
    can check its half of that bound independently. The bound is tightest for the cluster's consensus: the
    shingles found in most of its sets. The consensus is estimated by majority vote over a sample of a few
    dozen sets. A poor estimate hurts performance but never loses a link.
    """
    clustered = sets.where("crowd IS NOT NULL")
    clusters = store(
        clustered.groupBy("crowd").count().where(F.col("count") >= settings.crowd),
        "crowds",
    )
    if clusters.isEmpty():
        return clustered.selectExpr("set_id", "set_id root", "copies n_links").limit(0)
    sample = store(
        clustered.join(clusters, "crowd").where(
            F.pmod(F.xxhash64("set_id"), "count") < _VOTERS
        ),
        "voters",
    )
    votes = sample.select(
        "crowd",
        F.least("count", F.lit(_VOTERS)).alias("voters"),
        F.explode("tokens").alias("token"),
    )
    majority = (
        votes.groupBy("crowd", "voters", "token").count().where("2 * count > voters")
    )
    joined = join_skewed_aggregate(
        clustered,
        majority.groupBy("crowd").agg(F.collect_list("token").alias("consensus")),
        "crowd",
    )
    overlap_bound = 2 * F.size(F.array_intersect("tokens", "consensus")).cast(
        "long"
    ) - F.size("consensus")
    is_member = (
        100 + settings.percent
    ) * overlap_bound >= 2 * settings.percent * F.col("size")
    members = store(
        joined.where(is_member).select("crowd", "set_id", "copies"), "clique-members"
    )
    cliques = members.groupBy("crowd").agg(
        F.min("set_id").alias("root"), F.sum("copies").alias("documents")
    )
    return join_skewed_aggregate(members, cliques, "crowd").selectExpr(
        "set_id", "root", "documents - copies n_links"
    )


def _join_tiles(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Join sets within each tile, returning each linked set's tile-local ``root`` and linked document count."""
    exploded = sets.withColumn("home", F.explode(F.array_distinct("homes")))
    # Add a small fixed overhead per set so that the number of sets in a tile is also bounded.
    weight = F.col("size") / settings.tile_shingles + 1 / 1024
    loads = exploded.groupBy("home", "clique").agg(
        F.count("*").alias("n_sets"), F.sum(weight).alias("load")
    )
    largest_clique = F.max(
        F.when(F.isnotnull("clique"), F.struct("load", "clique", "n_sets"))
    ).alias("inner")
    loads = loads.groupBy("home").agg(
        F.sum("n_sets").alias("n_sets"), F.sum("load").alias("load"), largest_clique
    )
    # The largest clique gets dedicated partitions, which are never joined with each other.
    blocks = loads.where("n_sets > coalesce(inner.n_sets, 1)").selectExpr(
        "home",
        "inner.clique inner_clique",
        "ceil(coalesce(inner.load, 0)) inner_parts",
        "ceil(load - coalesce(inner.load, 0)) outer_parts",
    )
    is_inner = F.col("clique") == F.col("inner_clique")
    set_hash = F.xxhash64("set_id")
    inner_parts = F.col("inner_parts")
    outer_parts = F.col("outer_parts")
    part = F.when(is_inner, outer_parts + F.pmod(set_hash, inner_parts)).otherwise(
        F.pmod(set_hash, outer_parts)
    )
    paired_parts = F.sequence(
        F.lit(0), outer_parts + F.when(is_inner, 0).otherwise(inner_parts) - 1
    )
    tiles = exploded.join(store(blocks, "homes").hint("merge"), "home").withColumn(
        "part", part
    )
    tiles = tiles.withColumn("other", F.explode(paired_parts)).selectExpr(
        *("home", "least(part, other) low", "greatest(part, other) high", "part"),
        *(
            "set_id",
            "copies",
            "size",
            "coalesce(clique, -1 - set_id) clique",
            "tokens",
            "homes",
        ),
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        part, set_ids, copies, cliques = (
            tile[name].to_numpy() for name in ("part", "set_id", "copies", "clique")
        )
        tokens = tile["tokens"].combine_chunks()
        blocking_keys = tile["homes"].combine_chunks()
        ordered_sets = OrderedSets(
            sizes=tile["size"].to_numpy(),
            offsets=lengths_to_offsets(tokens.value_lengths().to_numpy()),
            tokens=np.unique(tokens.flatten().to_numpy(), return_inverse=True)[1],
            prefix_lengths=blocking_keys.value_lengths().to_numpy(),
        )
        sides = (
            np.flatnonzero(part == tile[side][0].as_py()) for side in ("low", "high")
        )
        is_in_block = blocking_keys.flatten().to_numpy() == tile["home"][0].as_py()
        roots = set_ids.copy()
        n_links = np.zeros(len(tile), np.int64)
        for probe, matches in similar_sets(
            ordered_sets, *sides, is_in_block, settings.percent
        ):
            matches = matches[cliques[matches] != cliques[probe]]
            n_links[probe] += copies[matches].sum()
            n_links[matches] += copies[probe]
            if (
                roots_to_merge := np.append(roots[matches], roots[probe])
            ).min() < roots_to_merge.max():
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"set_id": set_ids, "root": roots, "n_links": n_links}).filter(
            n_links > 0
        )

    # Repartition to avoid skew: the join's partitioning would put all tiles of a block in one task.
    tiles = tiles.repartition("home", "low", "high")
    return tiles.groupBy("home", "low", "high").applyInArrow(
        join_tile, "set_id long, root long, n_links long"
    )


def _build_groups(distinct_sets: DataFrame, links: DataFrame) -> DataFrame:
    """Return each linked set's ``digest``, the ``first`` document of its component, and ``n_links`` per document."""
    roots = connected_components(links.select("set_id", "root")).withColumnRenamed(
        "node", "set_id"
    )
    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    sets = distinct_sets.join(roots, "set_id", "left").join(
        link_counts, "set_id", "left"
    )
    sets = sets.withColumn(
        "n_links", F.expr("coalesce(n_links, 0) + copies - 1")
    ).where("n_links > 0")
    sets = store(
        sets.selectExpr("digest", "first", "coalesce(root, set_id) root", "n_links"),
        "linked-sets",
    )
    return join_skewed_aggregate(
        sets.drop("first"),
        sets.groupBy("root").agg(F.min("first").alias("first")),
        "root",
    )
