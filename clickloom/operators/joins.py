"""Joins and row expansion for inputs with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    sort_array,
    struct,
)

COPIES_PER_CHUNK = 10_000

# Bloom filter sizing: keys per 64-bit word, with the total size capped at 16 MB.
KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**21


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key. Null keys match.

    Adaptive query execution splits a skewed key across tasks, but only if both sides of the join
    come directly from a shuffle. A plain join would reuse the partitioning of a table that was
    just aggregated by the join keys, preventing the split; the null-safe join never does.
    Spark broadcasts the lookup table instead if it is small enough.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def semi_join(df: DataFrame, members: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in `members`. Keys containing a null never match."""
    return lookup_join(df, _distinct_keys(members, keys), keys, "left_semi")


def salted_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], scatter: str
) -> DataFrame:
    """Run a `lookup_join`, salting the null keys in `df`. `lookup_df` must have no null keys.

    Rows with null keys can't match, so they are salted by the `scatter` column to avoid skew.
    """
    has_null_key = " OR ".join(f"`{key}` IS NULL" for key in keys)
    salted_df = df.withColumn(
        "_scatter", expr(f"if({has_null_key}, xxhash64(`{scatter}`), 0)")
    )
    # With a literal here, the optimizer would turn the join key into a filter.
    salted_lookup = lookup_df.withColumn("_scatter", expr(f"bigint({has_null_key})"))
    return lookup_join(salted_df, salted_lookup, [*keys, "_scatter"]).drop("_scatter")


def flag_members(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    output_col: str,
    scatter: str | None = None,
) -> DataFrame:
    """Flag whether each row's key exists in `members`. Keys containing a null never match."""
    flagged = _distinct_keys(members, keys).withColumn(output_col, lit(True))
    joined = (
        salted_lookup_join(df, flagged, keys, scatter)
        if scatter
        else lookup_join(df, flagged, keys)
    )
    return joined.fillna({output_col: False})


def split_by_bloom_filter(
    df: DataFrame,
    members: DataFrame,
    keys: Sequence[str],
    max_words: int = MAX_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose key may exist in `members` and rows whose key definitely doesn't.

    `df` is not shuffled, so an exact join only needs to shuffle the first part. The Bloom filter's
    false positive rate is about 1%, and rises once its size reaches `max_words`. Null keys match,
    and the key types must be the same on both sides.
    """
    num_words = min(members.count() // KEYS_PER_WORD + 1, max_words)
    hash_sql = f"xxhash64({', '.join(f'`{key}`' for key in keys)})"
    word_index = expr(f"int(shiftrightunsigned({hash_sql}, 18) % {num_words})")
    bit_positions = (
        f"int(shiftright({hash_sql}, {shift}) & 63)" for shift in (0, 6, 12)
    )
    bitmask = expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )

    empty_filter = df.sparkSession.range(num_words).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    bloom_filter = (
        empty_filter.union(members.select(word_index, bitmask))
        .groupBy("word")
        .agg(bit_or("bits").alias("bits"))
        .select(sort_array(collect_list(struct("word", "bits")))["bits"])
    )
    might_contain = (
        get(bloom_filter.scalar(), word_index).bitwiseAND(bitmask).eqNullSafe(bitmask)
    )
    return df.filter(might_contain), df.filter(~might_contain)


def repartition_for_explode(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of an explode.

    The partition count is explicit, as Spark would otherwise coalesce the still-small partitions.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(num_partitions, *columns)


def repeat_rows(
    df: DataFrame, num_copies: Column, chunk: int = COPIES_PER_CHUNK
) -> DataFrame:
    """Repeat each row `num_copies` times, with a 1-based `copy_number`.

    Copies are generated in chunks, so a row with a very large count is spread across tasks.
    """
    with_counts = df.withColumn("_copies", num_copies.cast("bigint")).filter(
        "_copies > 0"
    )
    chunks = with_counts.withColumn(
        "_first", explode(sequence(lit(1), "_copies", lit(chunk)))
    )
    copy_numbers = sequence("_first", least("_copies", col("_first") + (chunk - 1)))
    return repartition_for_explode(chunks, *chunks.columns).select(
        *df.columns, explode(copy_numbers).alias("copy_number")
    )


def _distinct_keys(members: DataFrame, keys: Sequence[str]) -> DataFrame:
    return members.select(*keys).dropna().distinct()
