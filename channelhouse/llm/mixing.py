"""Mix sources to target weights by Pareto order sampling. No Python runs on the executors.

A source whose target is 2.4 times its size contributes two guaranteed copies of each document, plus
a sample for the remaining 0.4. Sampling follows Rosén (1997): documents are ranked by random odds
divided by their inclusion odds, and a predetermined number of them is selected.

Sizes are heavy-tailed, so fixing only the document count would miss the target by a wide margin.
Sampling is therefore stratified by source and size *band*, where sizes in a band lie within a
factor of two. This also preserves each source's mix of long and short documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions.arithmetic import safe_divide
from channelhouse.llm.columns import unwrap_row, wrap_row
from channelhouse.operators.joins import lookup
from channelhouse.operators.ordered import ordered_scan
from channelhouse.sources.scratch import staged_table

STRATUM_COLUMNS = ["source", "band"]


def assign_round_robin_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin by code point, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    weight = F.get(F.array(*(F.lit(float(weight)) for weight in weights)), weight_index)
    return ordered_scan(sources, [], ["unnamed", "source"]).select(
        "source", weight.alias("weight")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and the number of ``copies`` in the mix to each row.

    ``docs`` requires ``doc_id``, ``source`` and an integer ``size`` in any unit, such as words or
    tokens. A budget of ``total_share`` times the total size is split among the sources by
    ``weights`` (``source, weight``). Each target is capped at ``max_copies`` times its source's
    size, and the excess is redistributed to the other sources.

    ``preference``, from 0 to 1, makes some documents more likely to be sampled than others in their
    band without changing the band's total; a quality score works well. By default it increases with
    the size.

    Null is treated as a regular source. Sources without a positive weight and rows without a
    positive size get no copies. Rows with the same id, source and size get the same random value.
    The result is deterministic.
    """
    size = F.greatest(F.col("size").cast("bigint"), F.lit(0))
    band = F.length(F.bin(size)) - 1
    if preference is None:
        preference = size / F.pow(2, band) - 1
    rows = wrap_row(
        docs,
        source=F.col("source"),
        size=size,
        band=band,
        preference=F.least(
            F.greatest(preference.cast("double"), F.lit(0.0)), F.lit(1.0)
        ),
        lot=(
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "source", size), 12)
            + 0.5
        )
        / 2**52,
    )
    candidates = staged_table(rows.drop("row").filter(F.col("size") > 0))
    strata = staged_table(
        _compute_sample_sizes(
            candidates,
            _compute_source_targets(candidates, weights, total_share, max_copies),
        )
    )
    sampling_plan = staged_table(
        lookup(strata, _find_cutoff_keys(candidates, strata), STRATUM_COLUMNS, "left")
    )

    source_targets = sampling_plan.select("source", "source_size", "target").distinct()
    joined = lookup(
        rows, sampling_plan.drop("source_size", "target"), STRATUM_COLUMNS, "left"
    )
    joined = lookup(joined, source_targets, ["source"], "left")
    sampled_copies = F.coalesce(_pareto_key() <= F.col("last_key"), F.lit(False)).cast(
        "int"
    )
    return unwrap_row(
        joined,
        source_size=F.coalesce("source_size", F.lit(0)),
        target=F.coalesce("target", F.lit(0.0)),
        copies=F.when(F.col("size") > 0, F.col("certain") + sampled_copies).otherwise(
            0
        ),
    )


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row of ``mix_sources`` once per copy, adding a 1-based ``copy`` number."""
    selected = mixed.filter(F.col("copies") > 0)
    return selected.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies")))


def _compute_source_targets(
    candidates: DataFrame, weights: DataFrame, total_share: float, max_copies: int
) -> DataFrame:
    """Return ``source, source_size, target``, where a target is ``min(cap, weight * level)``.

    The level is found by water-filling: sources reach their caps in order of ``cap / weight``. For
    each source, assume all earlier ones are capped and split the remaining budget among the rest.
    This never overestimates the level and is exact for one source, so the maximum is used.
    """
    sizes = candidates.groupBy("source").agg(F.sum("size").alias("source_size"))
    weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy("source")
        .agg(F.max("weight").alias("w"))
    )
    cap = F.col("source_size") * max_copies
    sources = staged_table(
        lookup(sizes, weights, ["source"], "left").withColumns(
            {
                "cap": F.when(F.isnotnull("w"), cap).otherwise(0),
                "full_at": cap / F.col("w"),
            }
        )
    )
    running_totals = ordered_scan(
        sources, [], ["full_at", "source"], running=["cap", "w", "source_size"]
    )
    remaining_budget = total_share * F.col("total_source_size") - (
        F.col("running_cap") - F.col("cap")
    )
    remaining_weight = F.col("total_w") - F.col("running_w") + F.col("w")
    level = (
        running_totals.agg(F.max(remaining_budget / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(F.col("cap").cast("double"), F.col("w") * level)
    return sources.select("source", "source_size", target.alias("target"))


def _compute_sample_sizes(candidates: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute the guaranteed copies (``certain``) and sample size (``draws``) of each stratum.

    Sample sizes are rounded from the band of longest documents down, carrying the rounding error
    into the next band.
    """
    decimal_preference = F.col("preference").cast("decimal(10,9)")
    strata = candidates.groupBy(STRATUM_COLUMNS).agg(
        F.count("*").alias("members"),
        F.sum("size").alias("words"),
        safe_divide(F.sum(decimal_preference), F.count("*")).alias("per_member"),
        safe_divide(F.sum(decimal_preference * F.col("size")), F.sum("size")).alias(
            "per_word"
        ),
    )
    # Safe to collect into an array: a source has at most 64 bands.
    bands = F.sort_array(F.collect_list(F.struct(strata.columns[1:])), asc=False)
    sources = lookup(
        strata.groupBy("source").agg(bands.alias("bands")), targets, ["source"]
    )
    rate = F.col("target") / F.col("source_size")
    sources = sources.withColumns(
        {"certain": F.floor(rate).cast("int"), "rest": rate % 1}
    )
    fraction = F.col("rest")

    def allocate_draws(acc: Column, band: Column) -> Column:
        quota = acc.owed + fraction * band.words
        preference_factor = 1 + (1 - fraction) * (band.per_member - band.per_word)
        size_per_draw = band.words / (band.members * preference_factor)
        draws = F.greatest(
            F.least(F.rint(quota / size_per_draw).cast("bigint"), band.members),
            F.lit(0),
        )
        allocated = F.when(draws == band.members, band.words).otherwise(
            draws * size_per_draw
        )
        return F.struct(
            (quota - allocated).alias("owed"),
            F.array_append(acc.draws, draws).alias("draws"),
        )

    initial = F.struct(
        F.lit(0.0).alias("owed"), F.array().cast("array<bigint>").alias("draws")
    )
    with_draws = sources.withColumn(
        "draws", F.aggregate("bands", initial, allocate_draws).draws
    )
    source_columns = ["source", "source_size", "target", "certain", "rest"]
    per_band = with_draws.select(
        *source_columns, F.inline(F.arrays_zip("bands", "draws"))
    )
    return per_band.select(
        *source_columns, "bands.band", "bands.members", "bands.per_word", "draws"
    )


def _pareto_key() -> Column:
    """Return the Pareto ranking key: random odds divided by inclusion odds.

    The inclusion probability is the source's sampling fraction (``rest``), adjusted by the
    preference's deviation from its size-weighted mean in the band. It stays between 0 and 1, and
    the expected sampled share of the total size is ``rest``.
    """
    fraction, uniform = F.col("rest"), F.col("lot")
    inclusion_prob = fraction + fraction * (1 - fraction) * (
        F.col("preference") - F.col("per_word")
    )
    return F.try_divide(
        uniform / (1 - uniform), F.try_divide(inclusion_prob, 1 - inclusion_prob)
    )


def _find_cutoff_keys(candidates: DataFrame, strata: DataFrame) -> DataFrame:
    """Find ``last_key``, the key of rank ``draws`` in each band, without sorting the whole band.

    The keys of a band of n rows are counted in a histogram of about √n bins, and only the bin
    that contains the target rank is sorted.
    """
    keyed = lookup(
        candidates, strata.filter(F.col("draws") > 0), STRATUM_COLUMNS
    ).withColumn("key", _pareto_key())
    bin_index = F.floor(F.sqrt("members") * F.col("key") / (1 + F.col("key")))
    keyed = keyed.select(*STRATUM_COLUMNS, "draws", "key", bin_index.alias("slice"))

    histogram = keyed.groupBy(*STRATUM_COLUMNS, "draws", "slice").count()
    cumulative_count = F.sum("count").over(
        Window.partitionBy(STRATUM_COLUMNS).orderBy("slice")
    )
    cutoff_bins = histogram.withColumn(
        "wanted", F.col("draws") - cumulative_count + F.col("count")
    )
    cutoff_bins = cutoff_bins.filter(F.col("wanted").between(1, F.col("count"))).drop(
        "draws"
    )

    cutoff_bin_rows = lookup(keyed, cutoff_bins, [*STRATUM_COLUMNS, "slice"])
    ranked = cutoff_bin_rows.withColumn(
        "rank", F.row_number().over(Window.partitionBy(STRATUM_COLUMNS).orderBy("key"))
    )
    cutoffs = ranked.filter(F.col("rank") == F.col("wanted"))
    return cutoffs.select(*STRATUM_COLUMNS, F.col("key").alias("last_key"))
