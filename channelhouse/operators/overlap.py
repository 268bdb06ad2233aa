"""Exact set similarity join that finds overlapping sets without comparing all pairs."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import ceil_div
from channelhouse.operators.groups import first_per_group
from channelhouse.operators.joins import explode_salts, lookup, hash_salt
from channelhouse.operators.ordered import ordered_scan
from channelhouse.sources.scratch import checkpoint

_PAIR_COLUMNS = [
    "small",
    "large",
    "small_size",
    "large_size",
    "small_popular",
    "large_popular",
]


def find_overlapping_sets(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: Fraction = Fraction(0),
    popularity_threshold: int = 64,
) -> DataFrame:
    """Return all set pairs with at least ``min_shared`` common members and ``min_jaccard`` similarity.

    ``memberships`` must contain distinct, non-null ``set_id, member`` rows. The result has columns
    ``set_a`` (the lower id), ``set_b``, ``shared``, ``size_a`` and ``size_b``.

    A member of n sets generates n(n-1)/2 pairs, so members are handled according to frequency:

    * A *rare* member is in at most ``popularity_threshold`` sets. It is counted with a self-join,
      at a bounded cost per membership.
    * A *popular* member, such as a bot that comments everywhere, is only looked up for existing
      candidate pairs. It generates a candidate only if both sets have enough members of even higher
      frequency left to qualify on those alone (prefix filtering; Xiao et al., 2008).

    ``popularity_threshold`` affects performance only, never the result.
    """
    index = checkpoint(
        _build_inverted_index(memberships, min_shared, popularity_threshold)
    )
    pairs = _find_qualifying_pairs(
        index, index, min_shared, min_jaccard, popularity_threshold
    )
    small = F.struct(F.col("small").alias("id"), F.col("small_size").alias("size"))
    large = F.struct(F.col("large").alias("id"), F.col("large_size").alias("size"))
    first = F.least(small, large)
    second = F.greatest(small, large)
    return pairs.select(
        first["id"].alias("set_a"),
        second["id"].alias("set_b"),
        "shared",
        first["size"].alias("size_a"),
        second["size"].alias("size_b"),
    )


def find_spanning_edges(
    memberships: DataFrame,
    min_shared: int,
    min_jaccard: Fraction = Fraction(0),
    popularity_threshold: int = 64,
) -> DataFrame:
    """Return edges ``a, b``: a subset of ``find_overlapping_sets`` with the same connected components.

    A few bots can link every small set to every other. To avoid this, sets with identical popular
    members are grouped into a *family*, represented by its smallest set. Any set that matches a set
    in the family on popular members alone also matches the representative. Popular members
    therefore generate candidates among representatives only, and every other set needs at most one
    edge: to the representative that its family matches by the widest margin.
    """
    index = checkpoint(
        _build_inverted_index(memberships, min_shared, popularity_threshold)
    )
    fingerprint = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (0, 1))
    )
    sets = index.filter(F.col("frequency") > popularity_threshold).groupBy(
        "set_id", "size", "popular"
    )
    sets = checkpoint(sets.agg(fingerprint.alias("family")))
    representatives = checkpoint(first_per_group(sets, ["family"], ["size", "set_id"]))
    probe_index = lookup(
        index, representatives.select("set_id"), ["set_id"], "left_semi"
    )
    pairs = checkpoint(
        _find_qualifying_pairs(
            index, probe_index, min_shared, min_jaccard, popularity_threshold
        )
    )

    matches = (
        representatives.select("set_id", "set_id", "size", "popular")
        .union(pairs.select("small", "large", "large_size", "shared_popular"))
        .union(pairs.select("large", "small", "small_size", "shared_popular"))
        .toDF("set_id", "partner", "partner_size", "shared")
        .filter(F.col("shared") >= min_shared)
    )
    p, q = min_jaccard.as_integer_ratio()
    margin = (F.col("shared") * (p + q) - F.col("partner_size") * p).alias("room")
    matches = lookup(matches, representatives.select("set_id", "family"), ["set_id"])
    best_matches = matches.groupBy("family").agg(
        F.max(F.struct(margin, "partner")).alias("best")
    )
    matched_sets = lookup(sets, best_matches, ["family"]).filter(
        F.col("size") * p <= F.col("best.room")
    )
    edges = pairs.select("small", "large").union(
        matched_sets.select("set_id", "best.partner")
    )
    return edges.toDF("a", "b").filter(F.col("a") != F.col("b"))


def _find_qualifying_pairs(
    index: DataFrame,
    probe_index: DataFrame,
    min_shared: int,
    min_jaccard: Fraction,
    popularity_threshold: int,
) -> DataFrame:
    """Return the qualifying pairs that share a rare member or have both sets in ``probe_index``."""
    is_popular = F.col("frequency") > popularity_threshold
    rare = index.filter(~is_popular)
    popular = index.filter(is_popular)

    # With t = p/q, shared / (sizes - shared) >= t means shared >= sizes * p / (p + q).
    p, q = min_jaccard.as_integer_ratio()
    required_overlap = F.greatest(
        F.lit(min_shared),
        ceil_div((F.col("small_size") + F.col("large_size")) * p, p + q),
    )

    rare_pairs = lookup(
        _select_pair_side(rare, "small"), _select_pair_side(rare, "large"), ["member"]
    )
    rare_pairs = rare_pairs.filter(
        _is_canonical_pair() & (F.col("small_size") >= required_overlap)
    )
    popular_pairs = _find_popular_candidates(
        probe_index.filter(is_popular),
        required_overlap,
        min_shared,
        min_jaccard,
        popularity_threshold,
    )
    max_overlap = F.col("shared") + F.least("small_popular", "large_popular")
    candidates = checkpoint(
        rare_pairs.select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
        .unionByName(popular_pairs.select(*_PAIR_COLUMNS, F.lit(0).alias("shared")))
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
        .filter(max_overlap >= required_overlap)
    )
    shared_popular = _find_shared_popular_members(candidates, popular).withColumn(
        "is_popular", F.lit(True)
    )
    return (
        candidates.unionByName(shared_popular, allowMissingColumns=True)
        .groupBy(_PAIR_COLUMNS)
        .agg(
            F.sum("shared").alias("shared"),
            F.count("is_popular").alias("shared_popular"),
        )
        .filter(F.col("shared") >= required_overlap)
    )


def _build_inverted_index(
    memberships: DataFrame, min_shared: int, popularity_threshold: int
) -> DataFrame:
    """Return memberships that can overlap, with member frequency, set size and popular count."""
    frequencies = memberships.groupBy("member").agg(F.count("*").alias("frequency"))
    with_frequency = checkpoint(lookup(memberships, frequencies, ["member"]))
    set_stats = with_frequency.groupBy("set_id").agg(
        F.count("*").alias("size"),
        F.count_if(F.col("frequency") > popularity_threshold).alias("popular"),
    )
    eligible_sets = set_stats.filter(F.col("size") >= min_shared)
    return lookup(
        with_frequency.filter(F.col("frequency") > 1), eligible_sets, ["set_id"]
    )


def _select_pair_side(index: DataFrame, side: str, *extra_cols: Column) -> DataFrame:
    return index.select(
        "member",
        F.col("set_id").alias(side),
        F.col("size").alias(f"{side}_size"),
        F.col("popular").alias(f"{side}_popular"),
        *extra_cols,
    )


def _is_canonical_pair() -> Column:
    """Return a predicate that deduplicates symmetric pairs: smaller set first, ties broken by id."""
    small_size = F.col("small_size")
    large_size = F.col("large_size")
    tiebreak = (small_size == large_size) & (F.col("small") < F.col("large"))
    return (small_size < large_size) | tiebreak


def _find_popular_candidates(
    popular: DataFrame,
    required_overlap: Column,
    min_shared: int,
    min_jaccard: Fraction,
    sets_per_salt: int,
) -> DataFrame:
    """Return the candidate pairs that could qualify without sharing any rare member.

    ``suffix_size`` counts a set's members that are at least as popular as the current one. At a
    pair's rarest common member, both suffixes must be large enough to contain the whole overlap.
    The join key is salted to spread each member's comparisons across many tasks.
    """
    p, q = min_jaccard.as_integer_ratio()
    ranked = popular.withColumn("rarity", -F.col("frequency"))
    ranked = ordered_scan(ranked, ["set_id"], ["rarity", "member"])
    suffix_size = F.col("position")
    set_size = F.col("size")
    ranked = ranked.filter(
        (suffix_size >= min_shared) & (suffix_size * q >= set_size * p)
    )
    num_salts = ceil_div(F.col("frequency"), sets_per_salt)
    small = _select_pair_side(
        ranked.filter(suffix_size * (p + q) >= 2 * set_size * p),
        "small",
        suffix_size.alias("small_room"),
        explode_salts(num_salts).alias("lane"),
    )
    large = _select_pair_side(
        ranked,
        "large",
        suffix_size.alias("large_room"),
        hash_salt("set_id", num_salts).alias("lane"),
    )
    return lookup(small, large, ["member", "lane"]).filter(
        _is_canonical_pair() & (F.least("small_room", "large_room") >= required_overlap)
    )


def _find_shared_popular_members(
    candidates: DataFrame, popular: DataFrame
) -> DataFrame:
    """Return one row, with ``shared`` set to 1, per popular member common to a candidate pair."""
    small_members = popular.select(F.col("set_id").alias("small"), "member")
    large_members = popular.select(F.col("set_id").alias("large"), "member")
    members = lookup(
        candidates.filter(F.col("large_popular") > 0), small_members, ["small"]
    )
    shared_members = lookup(members, large_members, ["large", "member"], "left_semi")
    return shared_members.select(*_PAIR_COLUMNS, F.lit(1).alias("shared"))
