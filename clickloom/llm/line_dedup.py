"""Remove exact and near-duplicate lines across the corpus, using only Spark built-in functions.

Each distinct line gets a MinHash signature over its character shingles, split into LSH bands.
Lines that agree on a band share a bucket, and are linked if the exact Jaccard similarity of their
shingles meets the threshold. Only the first line of each connected component is retained.

Buckets are never expanded into all pairs. Their lines are first verified against a single center
line, which connects groups of duplicates. Pairs that remain unconnected go through a bitmap filter,
which prunes candidates without false negatives, and those that pass are verified as well.
"""

import random
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_union,
    bit_xor,
    btrim,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    encode,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from clickloom.llm.components import empty_components, merge_components, with_component
from clickloom.llm.corpus import (
    doc_id,
    deduplicate_by_keys,
    read_table,
    text_or_empty,
    row_struct,
    workspace,
)
from clickloom.llm.words import WHITESPACE
from clickloom.operators.joins import lookup_join, repartition_for_explode
from clickloom.sources.folders import Folder, materialize

THRESHOLD = 0.8

# Characters are fixed-width UTF-16 code units, so shingles can be sliced without scanning the line.
SHINGLE_CHARS, CHAR_BYTES = 10, 2
SHINGLE_BYTES = SHINGLE_CHARS * CHAR_BYTES

# A pair shares a bucket with probability 99.7% at a similarity of 0.8, and 99.997% at 0.9.
BANDS, BAND_HASHES = 8, 3

# Hashing several shingles per row avoids most of the aggregation's key lookups.
SHINGLES_PER_ROW = 16

BITMAP_WORDS = 32

# Larger buckets are salted; only lines outside the largest component are replicated to every part.
BUCKET_PART_LINES = 256

DOCUMENT_KEYS = ["owner", "version"]
LINE_KEYS = [*DOCUMENT_KEYS, "number"]
MAX_ID = (1 << 63) - 1


def dedupe_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Deduplicate lines and return each document's `doc_id`, `text`, `n_lines` and `n_removed`.

    Lines are split on line feeds and trimmed before comparison. Blank lines are always retained
    and aren't counted. Lines shorter than a shingle only match exactly. Each group retains the
    earliest line of the document with the minimum `doc_id`, with nulls sorted last.

    Null text stays null. Rows with the same id and text are deduplicated into one document; other
    rows that share an id are ordered by a hash. Extra columns are ignored.
    """
    return _dedupe_document_lines(docs, threshold).select(
        "row.doc_id", "row.text", "n_lines", "n_removed"
    )


def remove_duplicate_lines(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Like `dedupe_lines`, but keep all input columns and drop documents with every line removed."""
    return (
        _dedupe_document_lines(docs, threshold)
        .filter("n_removed = 0 OR n_removed < n_lines")
        .select("row.*")
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document with exact and near-duplicates of earlier lines removed."""
    return dedupe_lines(read_table(spark, data_dir, "documents"))


def _dedupe_document_lines(docs: DataFrame, threshold: float) -> DataFrame:
    keyed_docs = docs.select(
        row_struct(docs),
        coalesce(doc_id(), lit(MAX_ID)).alias("owner"),
        xxhash64(doc_id(), col("text").cast("string")).alias("version"),
    )
    split_docs = (
        deduplicate_by_keys(keyed_docs, *DOCUMENT_KEYS)
        .join(_get_retained_line_numbers(keyed_docs, threshold), DOCUMENT_KEYS, "left")
        .select(
            "row",
            _split_lines().alias("lines"),
            coalesce("kept", array()).alias("kept"),
        )
    )
    blank_indices = transform("lines", lambda line, i: when(_is_blank(line), i))
    retained_lines = transform(
        sort_array(concat("kept", "blank")), lambda i: col("lines")[i]
    )
    text = when(col("row.text").isNotNull(), array_join(retained_lines, "\n"))
    n_lines = (size("lines") - size("blank")).cast("bigint")
    return split_docs.withColumn("blank", array_compact(blank_indices)).select(
        col("row").withField("text", text).alias("row"),
        n_lines.alias("n_lines"),
        (n_lines - size("kept")).alias("n_removed"),
    )


def _get_retained_line_numbers(keyed_docs: DataFrame, threshold: float) -> DataFrame:
    """Return each document's `kept` line numbers: the lines that come first in their component."""
    with workspace(keyed_docs.sparkSession) as scratch:
        lines = scratch.keep(_compute_line_signatures(keyed_docs))
        candidates = scratch.keep(_find_candidate_lines(keyed_docs, lines))
        components = empty_components(keyed_docs.sparkSession)
        pairs = _pair_with_bucket_centers(candidates)
        components = merge_components(
            components, scratch.keep(_verify_pairs(pairs, candidates, threshold))
        )
        pairs = _find_remaining_pairs(
            with_component(candidates, components), threshold, scratch
        )
        components = merge_components(
            components, scratch.keep(_verify_pairs(pairs, candidates, threshold))
        )

        members = candidates.join(components, "node").withColumn(
            "place", struct(*LINE_KEYS)
        )
        representatives = members.groupBy("component").agg(
            F.min("place").alias("leader")
        )
        duplicates = lookup_join(members, representatives, ["component"]).filter(
            "place != leader"
        )
        line_numbers = lines.select(*LINE_KEYS).unionByName(
            duplicates.select(*DOCUMENT_KEYS, col("number").alias("lost")),
            allowMissingColumns=True,
        )
        retained = array_except(collect_list("number"), collect_list("lost"))
        return materialize(
            line_numbers.repartition(*DOCUMENT_KEYS)
            .groupBy(*DOCUMENT_KEYS)
            .agg(retained.alias("kept"))
        )


def _compute_line_signatures(keyed_docs: DataFrame) -> DataFrame:
    """Return one `node` per distinct line with its first position, count (`copies`) and `buckets`."""
    line = col("line")
    distinct_lines = (
        keyed_docs.select(
            *DOCUMENT_KEYS, posexplode(_split_lines()).alias("number", "line")
        )
        .filter(~_is_blank(line))
        .withColumn("line", _trim_line(line))
        .groupBy(xxhash64(line).alias("high"), xxhash64(lit(1), line).alias("low"))
        .agg(
            F.min(struct(*LINE_KEYS, "line")).alias("first"), count("*").alias("copies")
        )
        .select("high", "low", "copies", "first.*")
        .withColumn("units", _encode_utf16(line))
        .withColumn("last", _last_shingle_start(col("units")))
    )
    starts = sequence(lit(1), "last", lit(SHINGLES_PER_ROW * CHAR_BYTES))
    hashes = {
        f"hash_{i}": _shingle_hash(
            col("units"), least(col("start") + i * CHAR_BYTES, "last")
        )
        for i in range(SHINGLES_PER_ROW)
    }
    return (
        distinct_lines.withColumn("start", explode(starts))
        .withColumns(hashes)
        .groupBy("high", "low", "copies", *LINE_KEYS)
        .agg(_lsh_buckets(hashes).alias("buckets"))
        .select(
            monotonically_increasing_id().alias("node"), *LINE_KEYS, "copies", "buckets"
        )
    )


def _lsh_buckets(hashes: Iterable[str]) -> Column:
    """Build an aggregate expression that maps shingle hash columns to one LSH bucket per band.

    Each MinHash function multiplies a hash's upper 32 bits by its own odd constant, modulo 2^32, so
    even small shingle sets are permuted differently. The 31-bit multipliers can't overflow a long.
    """
    rng = random.Random(0)
    multipliers = [rng.getrandbits(31) | 1 for _ in range(BANDS * BAND_HASHES)]
    permuted_hashes = [
        ", ".join(
            f"shiftleft(shiftright({col_name}, 32) * {multiplier}L, 32)"
            for col_name in hashes
        )
        for multiplier in multipliers
    ]
    signature = [expr(f"min(least({terms}))") for terms in permuted_hashes]
    return array(
        *(xxhash64(lit(band), *signature[band::BANDS]) for band in range(BANDS))
    )


def _find_candidate_lines(keyed_docs: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each `line` that shares a bucket, its shared `buckets` and their total size (`company`)."""
    members = lines.select("node", explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    candidate_nodes = (
        lookup_join(members, shared_buckets.hint("shuffle_hash"), ["bucket"], "inner")
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )
    candidate_struct = struct("node", "number", "copies", "buckets", "company")
    candidates_by_doc = (
        lines.drop("buckets")
        .join(candidate_nodes, "node")
        .groupBy(*DOCUMENT_KEYS)
        .agg(collect_list(candidate_struct).alias("wanted"))
    )
    return (
        keyed_docs.join(candidates_by_doc.hint("shuffle_hash"), DOCUMENT_KEYS)
        .withColumn("lines", _split_lines())
        .select(*DOCUMENT_KEYS, "lines", inline("wanted"))
        .withColumn("line", _trim_line(col("lines")[col("number")]))
        .drop("lines")
        .dropDuplicates(["node"])
    )


def _pair_with_bucket_centers(candidates: DataFrame) -> DataFrame:
    """Pair each line with its buckets' centers, chosen by most copies, then most bucket collisions."""
    members = candidates.withColumn("bucket", explode("buckets"))
    center_node = F.max(struct("copies", "company", "node")).node
    centers = members.groupBy("bucket").agg(center_node.alias("target"))
    return lookup_join(
        members.selectExpr("bucket", "node AS source"), centers, ["bucket"]
    )


def _find_remaining_pairs(
    candidates: DataFrame, threshold: float, scratch: Folder
) -> DataFrame:
    """Return pairs from different components that share a bucket and pass the bitmap filter."""
    members = candidates.select("node", "component", explode("buckets").alias("bucket"))
    unresolved_buckets = (
        members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("main"),
            F.sum("count").alias("lines"),
        )
        .filter("lines > main.count AND lines > 2")
    )
    membership = struct(
        "bucket",
        (col("component") != col("main.component")).alias("stray"),
        ceil(col("lines") / BUCKET_PART_LINES).alias("parts"),
    )
    memberships_by_node = lookup_join(
        members, unresolved_buckets, ["bucket"], "inner"
    ).groupBy("node")
    unresolved_lines = candidates.join(
        memberships_by_node.agg(collect_list(membership).alias("seats")), "node"
    )
    unresolved_lines = scratch.keep(
        unresolved_lines.select("node", "component", "seats", "line")
    )
    line_bitmaps = scratch.keep(
        unresolved_lines.drop("line").join(_build_bitmaps(unresolved_lines), "node")
    )

    # Eliminating null checks keeps the generated bitmap comparison small enough to be compiled.
    line_bitmaps = line_bitmaps.fillna(0).select("*", inline("seats"))

    all_salts = explode(sequence(lit(0), col("parts") - 1))
    replicated = line_bitmaps.filter("stray").withColumn("part", all_salts).alias("a")
    salted = line_bitmaps.withColumn("part", pmod(xxhash64("node"), "parts")).alias("b")
    hamming_sql = " + ".join(
        f"bit_count(a.bits_{i} ^ b.bits_{i})" for i in range(BITMAP_WORDS)
    )
    max_distance = ceil(expr("a.size + b.size") * (1 - threshold) / (1 + threshold))
    return (
        replicated.join(salted, ["bucket", "part"])
        .filter("a.component != b.component AND (NOT b.stray OR a.node < b.node)")
        .filter(
            (expr("abs(a.size - b.size)") <= max_distance)
            & (expr(hamming_sql) <= max_distance)
        )
        .selectExpr("a.node AS source", "b.node AS target")
    )


def _build_bitmaps(lines: DataFrame) -> DataFrame:
    """Return each `node`'s shingle count (`size`) and a bitmap in which each shingle flips one bit.

    The Hamming distance between two bitmaps is a lower bound on the size of the symmetric
    difference of their shingle sets (Sandes et al. 2020).
    """
    bit_mask = expr("shiftleft(1L, int(shiftrightunsigned(shingle, 58)))")
    bitmap_words = (
        repartition_for_explode(lines.select("node", "line"), "node")
        .select("node", _shingles(col("line")).alias("shingles"))
        .select("node", explode(array_distinct("shingles")).alias("shingle"))
        .groupBy("node", pmod("shingle", lit(BITMAP_WORDS)).alias("word"))
        .agg(bit_xor(bit_mask).alias("bits"), count("*").alias("size"))
    )
    bitmap_cols = (
        expr(f"bit_xor(if(word = {i}, bits, 0)) AS bits_{i}")
        for i in range(BITMAP_WORDS)
    )
    return bitmap_words.groupBy("node").agg(F.sum("size").alias("size"), *bitmap_cols)


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, threshold: float
) -> DataFrame:
    """Return the distinct pairs of lines whose exact Jaccard similarity meets the threshold."""
    ordered_endpoints = (
        "least(source, target) AS source",
        "greatest(source, target) AS target",
    )
    pairs = pairs.filter("source != target").selectExpr(*ordered_endpoints).distinct()
    for endpoint in ("source", "target"):
        pairs = lookup_join(
            pairs,
            candidates.select("node", "line").toDF(endpoint, f"{endpoint}_line"),
            [endpoint],
        )

    a, b = (_shingles(col(f"{endpoint}_line")) for endpoint in ("source", "target"))
    with_shingles = pairs.select("source", "target", a.alias("a"), b.alias("b"))

    # The explode prevents predicate pushdown, which would compute each line's shingles twice.
    with_union_size = with_shingles.withColumn(
        "union", explode(array(size(array_union("a", "b"))))
    )

    def meets_threshold(a: Column | str, b: Column | str) -> Column:
        return (size(a) + size(b) - col("union")) / col("union") >= threshold

    # Counting duplicate shingles can only overestimate the overlap, so it is a cheap prefilter.
    is_similar = meets_threshold("a", "b") & meets_threshold(
        array_distinct("a"), array_distinct("b")
    )
    return with_union_size.filter(is_similar).select("source", "target")


def _split_lines() -> Column:
    return split(text_or_empty("row.text"), "\n")


def _is_blank(line: Column) -> Column:
    return ltrim(line, lit(WHITESPACE)) == ""


def _trim_line(line: Column) -> Column:
    """Trim surrounding whitespace only when present, because Spark's trim scans the whole line."""
    needs_trim = greatest(
        *(line.startswith(char) | line.endswith(char) for char in WHITESPACE)
    )
    return when(needs_trim, btrim(line, lit(WHITESPACE))).otherwise(line)


def _encode_utf16(line: Column) -> Column:
    return encode(line, "UTF-16BE")


def _last_shingle_start(encoded_line: Column) -> Column:
    return greatest(length(encoded_line) - SHINGLE_BYTES + 1, lit(1))


def _shingle_hash(encoded_line: Column, start: Column) -> Column:
    return xxhash64(substring(encoded_line, start, SHINGLE_BYTES))


def _shingles(line: Column) -> Column:
    def compute_hashes(encoded_line: Column) -> Column:
        starts = sequence(lit(1), _last_shingle_start(encoded_line), lit(CHAR_BYTES))
        return transform(starts, lambda start: _shingle_hash(encoded_line, start))

    # Wrap the line in an array so it is encoded once rather than once per shingle.
    return transform(array(_encode_utf16(line)), compute_hashes)[0]
