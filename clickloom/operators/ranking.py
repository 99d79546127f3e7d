"""Exact ranks in groups that are too large to sort in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log1p,
    posexplode,
    row_number,
    signum,
    when,
)

from clickloom.operators.timeline import preceding_rows_window


def with_cumulative_weight(
    df: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order_cols: Sequence[str],
    weight: Column,
) -> DataFrame:
    """Add the total weight of preceding rows (`weight_before`) and of the group (`weight_total`).

    Rows in each group are ordered by `bucket`, then by `order_cols`. Each bucket is sorted
    independently, and only the bucket totals are shuffled to a single task per group.
    """
    bucketed = df.withColumns({"_band": bucket, "_weight": weight})
    weight_sum = F.sum("_weight")
    offsets = (
        bucketed.groupBy(*group_cols, "_band")
        .agg(weight_sum.alias("_weight"))
        .select(
            *group_cols,
            "_band",
            coalesce(
                weight_sum.over(preceding_rows_window(group_cols, "_band")), lit(0)
            ).alias("_offset"),
            weight_sum.over(Window.partitionBy(*group_cols)).alias("weight_total"),
        )
    )
    local_offset = coalesce(
        weight_sum.over(preceding_rows_window([*group_cols, "_band"], *order_cols)),
        lit(0),
    )
    return bucketed.join(offsets, [*group_cols, "_band"]).select(
        *df.columns,
        (col("_offset") + local_offset).alias("weight_before"),
        "weight_total",
    )


def with_quantile_scores(
    df: DataFrame, scores: Mapping[str, Column], num_quantiles: int
) -> DataFrame:
    """Score integers from 1 to `num_quantiles` by the share of rows with a strictly smaller value.

    Only distinct values are ranked, which gives the lower bound of each quantile. Rows are scored
    against those few thresholds, which avoids a join on heavily skewed values.
    """
    measures = array(*(value.cast("bigint") for value in scores.values()))
    histogram = (
        df.select(posexplode(measures).alias("measure", "value"))
        .groupBy("measure", "value")
        .count()
    )
    # Log-scale buckets, each spanning about 1% of its values' magnitude.
    bucket = floor(signum("value") * log1p(F.abs("value")) * 100)
    ranked = with_cumulative_weight(
        histogram, ["measure"], bucket, ["value"], col("count")
    )
    quantile = expr(f"int(1 + {num_quantiles} * weight_before DIV weight_total)").alias(
        "level"
    )
    lower_bounds = (
        ranked.groupBy("measure", quantile).agg(F.min("value").alias("least")).collect()
    )

    def build_score(measure_index: int, value: Column) -> Column:
        thresholds = sorted(
            (bound for bound in lower_bounds if bound.measure == measure_index),
            reverse=True,
        )
        return coalesce(
            *(when(value >= bound.least, bound.level) for bound in thresholds), lit(1)
        )

    return df.withColumns(
        {name: build_score(n, scores[name]) for n, name in enumerate(scores)}
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in `rank_col`.

    Spark applies the window group limit in each task before the shuffle, so large groups are cheap.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)
