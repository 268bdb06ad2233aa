"""Set similarity join: find a few neighbours per item with a Jaccard similarity of at least 0.5."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import ceil_div
from channelhouse.operators.groups import top_n_per_group
from channelhouse.operators.joins import explode_salts, lookup, hash_salt
from channelhouse.sources.scratch import checkpoint, staged_table

# Two sets whose combined size exceeds this are joined on single tokens instead of token pairs,
# because the number of pairs grows quadratically with set size.
_MAX_PAIR_SIGNATURE_SET_SIZE = 48

_BUCKET_KEY = ["signature", "other_size", "other_reach"]


def find_similar_items(items: DataFrame, count: int, lane_size: int = 4) -> DataFrame:
    """Return up to ``count`` neighbours per item with a Jaccard similarity of at least 0.5.

    ``items`` has a unique ``item_id`` and ``tokens``, a sorted array without duplicates. The result
    has ``item_id``, ``other_id`` and their exact ``similarity``. The neighbours are the best of the
    candidates compared, which are not necessarily the best overall.

    Identical token sets are deduplicated. Each set is first compared with one salted sub-bucket of
    about ``lane_size`` sets from each bucket that could contain a match. Only sets that still have
    fewer than ``count`` neighbours then search those buckets in full. This keeps frequent tokens
    from causing an all-pairs comparison, while an item gets fewer than ``count`` neighbours only
    if no more exist.
    """
    keyed_items = items.filter(F.size("tokens") > 0).withColumn(
        "set_id", F.md5(F.to_json("tokens"))
    )
    keyed_items = checkpoint(keyed_items)
    # Keep ``count + 1`` example items per set, because an item is not its own neighbour.
    token_sets = checkpoint(
        top_n_per_group(keyed_items, ["set_id"], ["item_id"], count + 1)
        .groupBy("set_id", "tokens")
        .agg(F.sort_array(F.collect_list("item_id")).alias("examples"))
    )
    probes = checkpoint(_build_probes(_build_signatures(token_sets), lane_size))
    is_own_bucket = (F.col("size") == F.col("other_size")) & (
        F.col("reach") == F.col("other_reach")
    )
    salt = hash_salt("set_id", F.col("lanes")).alias("lane")
    bucket_members = probes.filter(is_own_bucket).select(
        *_BUCKET_KEY,
        salt,
        F.col("set_id").alias("partner"),
        F.col("bits").alias("partner_bits")
    )
    probes = probes.filter("may_match")

    def find_matches(salted_probes: DataFrame) -> DataFrame:
        # Each differing bit implies a token that is in only one of the two sets.
        hamming_distance = F.bit_count(F.col("bits").bitwiseXOR(F.col("partner_bits")))
        passes_bitmap_filter = 3 * hamming_distance <= F.col("size") + F.col(
            "other_size"
        )
        candidates = lookup(salted_probes, bucket_members, [*_BUCKET_KEY, "lane"])
        candidates = candidates.filter(
            passes_bitmap_filter & (F.col("set_id") != F.col("partner"))
        )
        return _verify_pairs(
            candidates.select("set_id", "partner").distinct(), token_sets
        )

    exact_matches = token_sets.select(
        "set_id", "examples", F.lit(1.0).alias("similarity")
    )
    # Staged rather than checkpointed: Spark 4.1 fails on the constraints of a checkpoint that is
    # read twice under a union.
    initial_matches = staged_table(
        exact_matches.unionByName(find_matches(probes.select("*", salt)))
    )
    match_counts = initial_matches.groupBy("set_id").agg(
        F.sum(F.size("examples")).alias("items")
    )
    incomplete_sets = match_counts.filter(F.col("items") <= count)
    fallback_probes = lookup(
        probes.filter(F.col("lanes") > 1), incomplete_sets, ["set_id"], "left_semi"
    )
    fallback_matches = find_matches(
        fallback_probes.withColumn("lane", explode_salts(F.col("lanes")))
    )
    return _expand_matches_to_items(
        keyed_items, initial_matches.unionByName(fallback_matches), count
    )


def _build_signatures(token_sets: DataFrame) -> DataFrame:
    """Build each set's prefix-filter signatures: join keys made of one or two of its rarest tokens.

    Sets of sizes a and b match if they share at least (a + b) / 3 tokens. If a signature contains
    their rarest common tokens, they can share only those and the tokens after them. This gives
    ``reach``, the maximum size of a set that can match through the signature. ``bits`` is a 64-bit
    bitmap of the set's token hashes.
    """
    tokens = token_sets.select("set_id", F.explode("tokens").alias("token"))
    frequencies = tokens.groupBy("token").agg(F.count("*").alias("frequency"))
    rarest_first = F.sort_array(F.collect_list(F.struct("frequency", "token")))["token"]
    tokens_with_frequency = lookup(tokens, frequencies, ["token"])
    token_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash("token"), F.lit(64))
    )
    ordered_sets = tokens_with_frequency.groupBy("set_id").agg(
        rarest_first.alias("all"),
        F.count("*").alias("size"),
        F.bit_or(token_bit).alias("bits"),
    )
    size, position = F.col("size"), F.col("at")
    needs_singles = (size <= 2) | (3 * size > _MAX_PAIR_SIGNATURE_SET_SIZE)
    needs_pairs = 3 * size <= 2 * _MAX_PAIR_SIGNATURE_SET_SIZE
    # Only short token arrays are copied to every exploded row.
    ordered_sets = ordered_sets.withColumn("short", F.when(needs_pairs, F.col("all")))
    token_positions = ordered_sets.select("*", F.posexplode("all").alias("at", "token"))

    def make_signature(*token_cols: Column) -> Column:
        max_overlap = len(token_cols) + size - position - 1
        return F.struct(
            F.xxhash64(*token_cols).alias("signature"),
            F.lit(len(token_cols)).alias("width"),
            (3 * max_overlap - size).alias("reach"),
        )

    token = F.col("token")
    singles = F.when(needs_singles, F.array(make_signature(token)))
    pairs = F.transform(
        F.slice("short", 1, position),
        lambda rarer_token: make_signature(rarer_token, token),
    )
    signature_array = F.concat(
        F.coalesce(singles, F.array()), F.coalesce(pairs, F.array())
    )
    signatures = token_positions.select(
        "set_id", "size", "bits", F.inline(signature_array)
    )
    return signatures.filter(2 * F.col("reach") >= size)


def _build_probes(signatures: DataFrame, lane_size: int) -> DataFrame:
    """Join each set to its own buckets and to the buckets that may contain a match.

    A bucket is identified by signature, set size and reach.
    """
    signatures = checkpoint(signatures)
    buckets = signatures.groupBy(
        "signature",
        F.col("size").alias("other_size"),
        F.col("reach").alias("other_reach"),
    ).agg(ceil_div(F.count("*"), lane_size).alias("lanes"))
    size = F.col("size")
    other_size = F.col("other_size")
    required_width = F.when(
        (size + other_size).between(4, _MAX_PAIR_SIGNATURE_SET_SIZE), 2
    ).otherwise(1)
    within_size_bounds = (other_size <= F.col("reach")) & (size <= F.col("other_reach"))
    probes = lookup(signatures, buckets, ["signature"])
    probes = probes.withColumn(
        "may_match", within_size_bounds & (F.col("width") == required_width)
    )
    return probes.filter(F.col("may_match") | (size == other_size))


def _verify_pairs(candidate_pairs: DataFrame, token_sets: DataFrame) -> DataFrame:
    """Keep pairs with an exact Jaccard similarity of at least 0.5, with the match's example items."""
    other_sets = token_sets.select(
        F.col("set_id").alias("partner"),
        F.col("tokens").alias("partner_tokens"),
        "examples",
    )
    joined = lookup(
        lookup(candidate_pairs, token_sets.drop("examples"), ["set_id"]),
        other_sets,
        ["partner"],
    )
    intersection_size = F.size(F.array_intersect("tokens", "partner_tokens"))
    union_size = F.size("tokens") + F.size("partner_tokens") - intersection_size
    scored = joined.select(
        "set_id", "examples", (intersection_size / union_size).alias("similarity")
    )
    return scored.filter(F.col("similarity") >= 0.5)


def _expand_matches_to_items(
    keyed_items: DataFrame, matches: DataFrame, count: int
) -> DataFrame:
    """Join each set's top ``count`` neighbours back to its items, excluding self-matches."""
    neighbours = matches.select(
        "set_id", F.explode("examples").alias("other_id"), "similarity"
    )
    order_by = [F.desc("similarity"), "other_id"]
    top_neighbours = top_n_per_group(
        neighbours.distinct(), ["set_id"], order_by, count + 1
    )
    ranked_array = F.sort_array(
        F.collect_list(F.struct("place", "other_id", "similarity"))
    )
    neighbours = top_neighbours.groupBy("set_id").agg(ranked_array.alias("offers"))
    without_self = F.filter(
        "offers", lambda neighbour: neighbour["other_id"] != F.col("item_id")
    )
    joined = lookup(keyed_items, neighbours, ["set_id"])
    return joined.select("item_id", F.inline(F.slice(without_self, 1, count))).drop(
        "place"
    )
