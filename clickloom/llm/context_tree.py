"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens 1995), one table per depth.

Each byte is modelled as eight binary decisions. A node is keyed by a context of up to `depth` bytes
and the current byte's bit prefix, and counts the zeros and ones that followed. Its weighted
probability is the mean of its Krichevsky-Trofimov (KT) estimate and the product over its children,
whose contexts are one byte longer. The root thus mixes all context trees by training likelihood.
"""

import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    exp,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    log,
    log10,
    log1p,
    map_from_entries,
    shiftright,
    struct,
    when,
)

from clickloom.operators.joins import lookup_join
from clickloom.sources.folders import Folder

# Broadcast up to this depth: at most 256 contexts of 255 nodes, each matching very many n-grams.
BROADCAST_DEPTH = 1

BIT_POSITIONS = list(range(8))


def compute_ngram_log_probabilities(
    ngrams: DataFrame, depth: int, scratch: Folder
) -> DataFrame:
    """Return each n-gram's `key` and, as `value`, the conditional log10 probability of its last byte.

    A key packs `depth` + 1 bytes, with the most recent in the lowest bits, and `total` is its count
    in the training text. The count may be zero: an unseen node gives both bits equal probability.
    """
    bit_probs = ngrams.select(
        "key", *(lit(0.5).alias(f"chance_{place}") for place in BIT_POSITIONS)
    )
    for context_length, nodes in _iter_tree_levels(ngrams, depth, scratch):
        entries = collect_list(struct("node", struct("weight", "zeros", "ones")))
        trees = nodes.groupBy("context").agg(map_from_entries(entries).alias("tree"))
        joined = lookup_join(
            bit_probs.withColumn(
                "context", _latest(shiftright("key", 8), context_length)
            ),
            broadcast(trees) if context_length <= BROADCAST_DEPTH else trees,
            ["context"],
        )
        path_nodes = {
            f"node_{place}": col("tree")[_bit_prefix(lit(place))]
            for place in BIT_POSITIONS
        }
        bit_probs = joined.withColumns(path_nodes).select(
            "key", *map(_weighted_bit_probability, BIT_POSITIONS)
        )
    return bit_probs.select(
        "key", sum(log10(f"chance_{place}") for place in BIT_POSITIONS).alias("value")
    )


def _iter_tree_levels(
    ngrams: DataFrame, depth: int, scratch: Folder
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each context length and its nodes, longest first. `weight` is the KT mixture weight."""
    place = col("place")
    decisions = ngrams.filter("total > 0").withColumn(
        "place", explode(lit(BIT_POSITIONS))
    )
    nodes = decisions.select(
        shiftright("key", 8).alias("context"),
        _bit_prefix(place).alias("node"),
        (col("total") * (1 - _bit_at(place))).alias("zeros"),
        (col("total") * _bit_at(place)).alias("ones"),
        lit(0.0).alias("log_weighted"),
    )
    log_kt = col("own")
    log_children = col("split")
    log_mean = (
        greatest(log_kt, log_children)
        + log1p(exp(-F.abs(log_kt - log_children)))
        - math.log(2)
    )
    kt_weight = 1 / (1 + exp(log_children - log_kt))
    for context_length in reversed(range(depth + 1)):
        weight, log_weighted = (
            (lit(1.0), log_kt) if context_length == depth else (kt_weight, log_mean)
        )
        nodes = scratch.keep(
            nodes.groupBy(
                _latest(col("context"), context_length).alias("context"), "node"
            )
            .agg(
                *map(
                    expr,
                    ["sum(zeros) zeros", "sum(ones) ones", "sum(log_weighted) split"],
                )
            )
            .withColumn("own", _log_kt_estimate(col("zeros"), col("ones")))
            .withColumns({"weight": weight, "log_weighted": log_weighted})
            .drop("own", "split")
        )
        yield context_length, nodes


def _weighted_bit_probability(place: int) -> Column:
    """Return the probability of the bit at `place`, mixing this node's estimate with deeper ones."""
    node = col(f"node_{place}")
    child_prob = col(f"chance_{place}")
    observed_count = when(_bit_at(lit(place)) == 1, node.ones).otherwise(node.zeros)
    kt_estimate = (observed_count + 0.5) / (node.zeros + node.ones + 1)
    weighted_prob = node.weight * kt_estimate + (1 - node.weight) * child_prob
    return coalesce(weighted_prob, child_prob).alias(f"chance_{place}")


def _latest(context: Column, num_bytes: int) -> Column:
    return context.bitwiseAND((1 << 8 * num_bytes) - 1)


def _bit_prefix(place: Column) -> Column:
    """Return the last byte's bits before `place`, prefixed with a sentinel 1 bit."""
    with_sentinel = col("key").bitwiseAND(0xFF).cast("int") + 0x100
    return call_function("shiftright", with_sentinel, 8 - place)


def _bit_at(place: Column) -> Column:
    return getbit("key", 7 - place)


def _log_kt_estimate(zeros: Column, ones: Column) -> Column:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    log_numerator = _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5)
    return log_numerator - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


def _log_gamma(x: Column) -> Column:
    """Approximate log-gamma using Stirling's series at `x + 4`, where it is accurate to about 1e-8."""
    z = x + 4
    series = (1 / 12 - (1 / 360 - 1 / (1260 * z * z)) / (z * z)) / z
    stirling = (z - 0.5) * log(z) - z + math.log(2 * math.pi) / 2 + series
    return stirling - log(x * (x + 1) * (x + 2) * (x + 3))
