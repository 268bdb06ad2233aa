"""Window functions for groups that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.operators.joins import lookup
from channelhouse.sources.bucketed import stage_bucketed


def ordered_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    running: Sequence[str] = (),
) -> DataFrame:
    """Compute window columns for each group of ``keys``, sorted by ``order_by`` ascending.

    ``order_by`` must be unique within a group. Adds ``position`` (the 1-based row number) and, for
    each column ``c`` listed in

    * ``previous``: ``previous_c``, its value in the previous row (lag);
    * ``following``: ``next_c``, its value in the next row (lead);
    * ``running``: ``running_c``, its cumulative sum, and ``total_c``, its group total.

    A plain window would sort an entire group in one task. Instead, the rows are range-partitioned
    into evenly sized slices, windows are evaluated per slice, and groups that span slices are
    corrected using a boundary summary. At most one group crosses each boundary, so the summary has
    fewer than two rows per slice and is safe to broadcast. Staging fixes the sampled range
    boundaries and keeps each slice in one bucket, so the rows are shuffled only once.
    """
    helper_cols = {"slice": F.spark_partition_id(), "one": F.lit(1)}
    sliced = stage_bucketed(
        df.repartitionByRange(*keys, *order_by).withColumns(helper_cols), "slice"
    )
    group_cols = list(keys) or ["one"]
    sum_cols = ["one", *running]
    boundaries = _compute_slice_boundaries(
        sliced, group_cols, order_by, previous, following, sum_cols
    )

    slice_window = Window.partitionBy(*group_cols, "slice").orderBy(*order_by)
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def running_sum(name: str) -> Column:
        return F.sum(name).over(running_window) + F.coalesce(
            f"seam_before_{name}", F.lit(0)
        )

    def value_at_offset(name: str, offset: int, boundary_col: str) -> Column:
        in_slice = F.lead("one", offset).over(slice_window).isNotNull()
        return F.when(in_slice, F.lead(name, offset).over(slice_window)).otherwise(
            F.col(boundary_col)
        )

    window_cols = {"position": running_sum("one")}
    for name in previous:
        window_cols[f"previous_{name}"] = value_at_offset(
            name, -1, f"seam_previous_{name}"
        )
    for name in following:
        window_cols[f"next_{name}"] = value_at_offset(name, 1, f"seam_next_{name}")
    for name in running:
        window_cols[f"running_{name}"] = running_sum(name)
        window_cols[f"total_{name}"] = F.coalesce(
            f"seam_total_{name}", F.sum(name).over(full_window)
        )

    joined = lookup(sliced, F.broadcast(boundaries), ["slice", *group_cols], "left")
    return joined.select(
        *df.columns, *(expr.alias(name) for name, expr in window_cols.items())
    )


def _compute_slice_boundaries(
    sliced: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    previous: Sequence[str],
    following: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute per-slice prefix sums, totals and lag/lead values for groups that span slices."""
    sort_key = F.struct(*order_by)
    slice_stats = sliced.groupBy(*group_cols, "slice").agg(
        *(F.sum(name).alias(f"sum_{name}") for name in sum_cols),
        *(F.max_by(name, sort_key).alias(f"last_{name}") for name in previous),
        *(F.min_by(name, sort_key).alias(f"first_{name}") for name in following),
    )
    window = Window.partitionBy(*group_cols).orderBy("slice")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return slice_stats.select(
        "slice",
        *group_cols,
        F.count("*").over(full_window).alias("seam_pieces"),
        *(
            F.sum(f"sum_{name}").over(preceding_window).alias(f"seam_before_{name}")
            for name in sum_cols
        ),
        *(
            F.sum(f"sum_{name}").over(full_window).alias(f"seam_total_{name}")
            for name in sum_cols
        ),
        *(
            F.lag(f"last_{name}").over(window).alias(f"seam_previous_{name}")
            for name in previous
        ),
        *(
            F.lead(f"first_{name}").over(window).alias(f"seam_next_{name}")
            for name in following
        ),
    ).filter(F.col("seam_pieces") > 1)


def median_per_group(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregates: Column
) -> DataFrame:
    """Return the ``value_count`` and exact ``median`` of each group's non-null values.

    Spark's built-in ``median`` holds all values of a group in one task's memory. This counts each
    distinct value first and locates the median from cumulative counts. Additional ``aggregates``
    are evaluated over the same rows: one per distinct value, with its frequency in ``copies``.
    """
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ranked = ordered_scan(counts, keys, [value_col], running=["copies"])
    running_count = F.col("running_copies")
    total_count = F.col("total_copies")
    is_middle = (2 * (running_count - F.col("copies")) <= total_count) & (
        2 * running_count >= total_count
    )
    return ranked.groupBy(*keys).agg(
        F.sum("copies").alias("value_count"),
        F.avg(F.when(is_middle, F.col(value_col))).alias("median"),
        *aggregates,
    )
