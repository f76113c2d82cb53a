"""An exact Jaccard self-join of documents on word shingles, using prefix trees.

Spark first reduces the search space without losing any matches:

1. Texts with too many exclusive shingles (found in no other text) to meet the threshold are pruned.
2. Shingles that occur in exactly the same texts are merged into one weighted token. Tokens are
   ordered globally by ascending frequency.
3. Texts with the same tokens and set size are equivalent, and are grouped into one `shape`.
4. Shapes are partitioned into tiles of bounded size, colocating similar ones. Similar sets share a
   prefix token, so each shape is compared only against tiles that share one of its prefix tokens.

Each pair of tiles is then joined using a prefix tree. Tasks emit match counts (`links`) and a
spanning forest rather than pairs, so large near-duplicate clusters never produce quadratic output.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    greatest,
    least,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from skyledger.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    slice_by_bytes,
    to_lists,
)
from skyledger.llm.prefix_tree import TokenSets, find_similar_sets
from skyledger.llm.words import build_shingle_sets, split_words
from skyledger.llm.workspace import Materializer, scratch_tables
from skyledger.operators.components import connected_components
from skyledger.operators.joins import join_lookup
from skyledger.runtime import materialize, estimate_num_partitions

# Fixed per-shape overhead, added to the token count when estimating a tile's load.
_SHAPE_LOAD = 100

_LINKS_SCHEMA = "shape BIGINT, links BIGINT, root BIGINT"


def _text_digest() -> Column:
    return unhex(md5(coalesce("text", lit("")))).alias("digest")


def _meets_threshold(overlap: Column, total: Column, threshold: Fraction) -> Column:
    return overlap * threshold.denominator >= total * threshold.numerator


def _with_shingles(
    texts_df: DataFrame, width: int, sample_fraction: Fraction = Fraction(1)
) -> DataFrame:
    """Replace `text` with the `size` of its full shingle set and a sample of its `shingles`.

    The sample consists of the shingles in the lowest `sample_fraction` of the hash range.
    """
    max_hash = np.uint64(int(sample_fraction * 2**64) - 1)

    def compute_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in slice_by_bytes(batch["text"])
        ):
            hashes, offsets = build_shingle_sets(
                split_words(chunk["text"].fill_null("")), width
            )
            sample_indices = np.flatnonzero(hashes <= max_hash)
            shingle_lists = to_lists(
                hashes[sample_indices].view(np.int64),
                np.searchsorted(sample_indices, offsets),
            )
            with_size = chunk.drop_columns("text").append_column(
                "size", pa.array(np.diff(offsets))
            )
            yield with_size.append_column("shingles", shingle_lists)

    passthrough_schema = texts_df.drop("text").schema.toDDL()
    return texts_df.mapInArrow(
        compute_shingles, f"{passthrough_schema}, size BIGINT, shingles ARRAY<BIGINT>"
    )


def _prefilter_documents(
    docs_df: DataFrame, width: int, threshold: Fraction, store: Materializer
) -> DataFrame:
    """Return each row's `doc_id`, text `digest`, set `size` and a `may_link` candidate flag.

    A sample of the hash range contains enough exclusive shingles to prune most texts. Undercounting
    them is safe: the text just proceeds to the exact join.
    """
    texts_df = docs_df.select("doc_id", _text_digest(), "text")
    shingled_df = store(
        _with_shingles(
            texts_df, width, min(max(1 - threshold, Fraction(1, 50)) * 5 / 3, 1)
        )
    )
    shingled_df = shingled_df.withColumn("owner", xxhash64("digest"))
    exclusive_counts_df = (
        shingled_df.select("owner", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("owner").alias("owner"), F.max("owner").alias("last_owner"))
        .filter(col("owner") == col("last_owner"))
        .groupBy("owner")
        .count()
    )
    max_overlap = col("size") - coalesce("count", lit(0))
    is_candidate = (max_overlap > 0) & _meets_threshold(
        max_overlap, col("size"), threshold
    )
    with_counts_df = join_lookup(
        shingled_df.drop("shingles"), exclusive_counts_df, ["owner"], "left"
    )
    return store(
        with_counts_df.select(
            "doc_id", "digest", "size", is_candidate.alias("may_link")
        )
    )


def _tokenize(texts_df: DataFrame, width: int, store: Materializer) -> DataFrame:
    """Return `size`, sorted `tokens` and their hash `form` for each `text_id` sharing a shingle."""
    shingled_df = store(_with_shingles(texts_df.select("text_id", "text"), width))
    exploded_df = shingled_df.select(
        "text_id", "size", explode("shingles").alias("shingle")
    )
    tokens_df = store(
        exploded_df.groupBy("shingle")
        .agg(
            count("*").alias("frequency"), bit_xor(xxhash64("text_id")).alias("holders")
        )
        .filter(col("frequency") > 1)
        .groupBy("frequency", "holders")
        .agg(F.min("shingle").alias("shingle"), count("*").alias("weight"))
        .drop("holders")
    )
    sorted_tokens = sort_array(collect_list(struct("frequency", "shingle", "weight")))
    fingerprint = unhex(
        md5(concat_ws(" ", "size", col("tokens.shingle").cast("ARRAY<STRING>")))
    )
    grouped = join_lookup(exploded_df, tokens_df, ["shingle"]).groupBy(
        "text_id", "size"
    )
    return grouped.agg(sorted_tokens.alias("tokens")).withColumn("form", fingerprint)


def _prefix_tokens(threshold: Fraction) -> Column:
    """Return a shape's prefix: the tokens at which the remaining weight still meets `threshold`."""
    weights = col("tokens.weight")
    size = col("size")

    def extend_prefix(acc: Column, weight: Column) -> Column:
        in_prefix = _meets_threshold(acc.left, size, threshold).cast("int")
        return struct((acc.left - weight).alias("left"), (acc.n + in_prefix).alias("n"))

    initial = struct(col("shared").alias("left"), lit(0).alias("n"))
    return F.slice("tokens.shingle", 1, aggregate(weights, initial, extend_prefix).n)


def _aggregate_shapes(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return one row per `form` that could have a match, with its total row count in `copies`."""
    shared_weight = aggregate(
        "tokens.weight", lit(0).cast("bigint"), lambda acc, w: acc + w
    )
    return (
        members_df.groupBy("form", "size", "tokens")
        .agg(F.min("text_id").alias("shape"), F.sum("copies").alias("copies"))
        .withColumn("shared", shared_weight)
        .withColumn("prefix", _prefix_tokens(threshold))
        .filter(F.size("prefix") > 0)
    )


def _assign_tiles(shapes_df: DataFrame, tile_size: int) -> DataFrame:
    """Add a `tile` column, colocating shapes with the same minimum shingle where they fit."""
    load = F.sum(F.size("tokens") + _SHAPE_LOAD)
    num_tiles = (shapes_df.agg(load).first()[0] or 0) // tile_size + 1
    keyed_df = shapes_df.withColumn("anchor", array_min("tokens.shingle"))
    salt_counts_df = keyed_df.groupBy("anchor").agg(
        ceil(load / tile_size).alias("spread")
    )
    tile = pmod(xxhash64("anchor"), lit(num_tiles)) + pmod(xxhash64("form"), "spread")
    return join_lookup(keyed_df, salt_counts_df, ["anchor"]).withColumn(
        "tile", tile % num_tiles
    )


def _replicate_to_tile_pairs(tiled_df: DataFrame) -> DataFrame:
    """Replicate each shape to every (`low`, `high`) tile pair in which it could have a match."""
    prefixes_df = tiled_df.select("shape", "tile", explode("prefix").alias("shingle"))
    inverted_index_df = prefixes_df.select(
        "shingle", col("tile").alias("host")
    ).distinct()
    candidate_tiles_df = (
        join_lookup(prefixes_df, inverted_index_df, ["shingle"])
        .select("shape", "host")
        .distinct()
    )
    tile_pair = (
        least("tile", "host").alias("low"),
        greatest("tile", "host").alias("high"),
    )
    return tiled_df.join(candidate_tiles_df, "shape").select(
        *tile_pair, "tile", "shape", "size", "copies", "tokens"
    )


def _build_token_sets(shapes: pa.Table) -> TokenSets:
    """Convert shapes to `TokenSets`, assigning token ids in the global token order."""
    token_lists = shapes["tokens"].combine_chunks()
    tokens = pa.Table.from_struct_array(token_lists.flatten())
    order = pc.sort_indices(
        tokens, [("frequency", "ascending"), ("shingle", "ascending")]
    ).to_numpy()
    run_offsets = find_run_offsets(tokens["shingle"].to_numpy()[order])
    token_ids = np.empty(len(order), np.int64)
    token_ids[order] = offsets_to_parent_indices(run_offsets)
    weights = tokens["weight"].to_numpy()[order[run_offsets[:-1]]]
    offsets = lengths_to_offsets(token_lists.value_lengths().to_numpy())
    return TokenSets(token_ids, offsets, weights, shapes["size"].to_numpy())


def _join_tiles(shapes: pa.Table, threshold: Fraction) -> pa.Table:
    """Join one pair of tiles, returning a row for each shape that has a match.

    `links` is the number of matching rows, and `root` the smallest connected shape id in this pair.
    """
    shapes = shapes.sort_by("tile")
    tiles, shape_ids, row_counts = (
        shapes[name].to_numpy() for name in ("tile", "shape", "copies")
    )
    build_indices, probe_indices = (
        np.flatnonzero(tiles == shapes[side][0].as_py()) for side in ("low", "high")
    )
    match_counts = np.zeros(len(shape_ids), np.int64)
    roots = shape_ids.copy()
    for shape_idx, matches in find_similar_sets(
        _build_token_sets(shapes), build_indices, probe_indices, threshold
    ):
        neighbors = matches[matches > shape_idx]
        match_counts[shape_idx] += row_counts[neighbors].sum()
        match_counts[neighbors] += row_counts[shape_idx]
        if (roots[neighbors] != roots[shape_idx]).any():
            roots_to_merge = np.append(roots[neighbors], roots[shape_idx])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"shape": shape_ids, "links": match_counts, "root": roots}).filter(
        match_counts > 0
    )


def _find_linked_shapes(
    shapes_df: DataFrame, threshold: Fraction, tile_size: int, store: Materializer
) -> DataFrame:
    """Return the `component` and match counts of each `form` whose texts match other texts."""
    matches_df = store(
        _replicate_to_tile_pairs(store(_assign_tiles(shapes_df, tile_size)))
        .repartition(
            estimate_num_partitions(shapes_df.sparkSession, shapes_df.count()),
            "low",
            "high",
        )
        .groupBy("low", "high")
        .applyInArrow(lambda group: _join_tiles(group, threshold), _LINKS_SCHEMA)
    )
    match_counts_df = matches_df.groupBy("shape").agg(F.sum("links").alias("links"))
    components_df = connected_components(matches_df.select("shape", "root")).toDF(
        "shape", "component"
    )
    # The intersection of two texts with the same shape is exactly that shape's tokens.
    matches_within_shape = _meets_threshold(
        col("shared"), 2 * col("size") - col("shared"), threshold
    )
    return (
        shapes_df.join(match_counts_df.join(components_df, "shape"), "shape", "left")
        .filter(matches_within_shape | col("links").isNotNull())
        .select(
            "form",
            coalesce("component", "shape").alias("component"),
            when(matches_within_shape, col("copies")).alias("alike"),
            coalesce("links", lit(0)).alias("links"),
        )
    )


def _classify(
    docs_df: DataFrame, width: int, similarity: float, tile_size: int
) -> DataFrame:
    """Compute the `find_jaccard_components` output, plus `digest` and `first` columns.

    `digest` is the hash of the text, and `first` flags each component's canonical document.
    """
    threshold = Fraction(similarity).limit_denominator(10**6)
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "the width must be positive, and the similarity above 0 and at most 1"
        )
    with scratch_tables(docs_df.sparkSession, "jaccard-join") as store:
        flagged_df = _prefilter_documents(docs_df, width, threshold, store)
        texts_df = store(
            flagged_df.groupBy("digest", "may_link")
            .agg(count("*").alias("copies"), F.min("doc_id").alias("least_id"))
            .withColumn("text_id", monotonically_increasing_id())
        )
        candidate_ids_df = texts_df.filter("may_link").select("digest", "text_id")
        candidates_df = join_lookup(
            docs_df.select(_text_digest(), "text"), candidate_ids_df, ["digest"]
        )
        tokenized_df = _tokenize(
            candidates_df.dropDuplicates(["text_id"]), width, store
        )
        members_df = store(tokenized_df.join(texts_df, "text_id"))
        shapes_df = _find_linked_shapes(
            store(_aggregate_shapes(members_df, threshold)), threshold, tile_size, store
        )
        matched_df = store(join_lookup(members_df.drop("tokens"), shapes_df, ["form"]))

        sort_key = struct(
            col("least_id").isNull().alias("unnamed"), "least_id", "digest"
        )
        canonical_df = matched_df.groupBy("component").agg(
            F.min(sort_key).alias("leader")
        )
        match_count = (coalesce("alike", "copies") + col("links")).alias("reached")
        assignments_df = join_lookup(matched_df, canonical_df, ["component"]).select(
            "digest", "leader", match_count
        )
        text_results_df = texts_df.join(assignments_df, "digest", "left")

        canonical = coalesce("leader", sort_key)
        is_empty = col("size") == 0
        is_canonical = canonical.least_id.eqNullSafe(col("doc_id")) & (
            canonical.digest == col("digest")
        )
        return materialize(
            join_lookup(
                flagged_df, text_results_df.drop("may_link"), ["digest"]
            ).select(
                "doc_id",
                col("size").alias("n_shingles"),
                when(is_empty, col("doc_id"))
                .otherwise(canonical.least_id)
                .alias("component_id"),
                when(is_empty, 0)
                .otherwise(coalesce("reached", "copies") - 1)
                .alias("n_links"),
                "digest",
                (is_empty | is_canonical).alias("first"),
            )
        )


def find_jaccard_components(
    docs_df: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    tile_size: int = 300_000,
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `n_links` for each row of `docs_df`.

    Two rows match if the Jaccard similarity of their shingle sets (see `build_shingle_sets`) is at
    least `similarity`. `component_id` is the smallest id in the row's connected component, and
    `n_links` is the number of other rows it matches. `tile_size`, the approximate number of tokens
    per tile, bounds task memory and does not affect the result.

    Text that is null or has no words has no shingles and never matches. Duplicate rows are
    preserved and match each other. `component_id` is null only if every id in the component is
    null. Other columns are ignored.
    """
    return _classify(docs_df, width, similarity, tile_size).drop("digest", "first")


def drop_near_duplicates(
    docs_df: DataFrame,
    width: int = 5,
    similarity: float = 0.8,
    tile_size: int = 300_000,
) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns.

    See `find_jaccard_components` for how components are defined.
    """
    canonical_df = _classify(docs_df, width, similarity, tile_size).filter("first")
    join_keys = ["doc_id", "digest"]
    keyed_df = docs_df.select("doc_id", _text_digest(), struct("*").alias("row"))
    return (
        join_lookup(keyed_df, canonical_df.select(join_keys), join_keys, "left_semi")
        .dropDuplicates(join_keys)
        .select("row.*")
    )
