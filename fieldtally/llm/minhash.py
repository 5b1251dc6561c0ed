"""Near-duplicate detection with MinHash and locality-sensitive hashing (LSH).

1. In a single pass, compute each document's shingle set digest and one-permutation sketch, densified
   as in Shrivastava, "Optimal Densification for Fast and Accurate Minwise Hashing" (ICML 2017).
   Documents with identical shingle sets are deduplicated to one representative.
2. Split the sketches into bands and hash each band to a bucket. A bucket's candidate pairs form a star
   graph, with the minimum ID as the centre and every other member as a spoke. This yields at most one
   pair per document and band, regardless of bucket size.
3. Verify the candidates against their full shingle sets and compute connected components.
4. A star misses members that are similar to each other but not to its centre. In buckets that still span
   several components, each member outside the largest component therefore becomes a centre too. These
   buckets are partitioned into tiles, and candidates are filtered by sketch similarity before verification.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldtally.llm.arrays import (
    binary_array,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
    returns_memory,
    offsets_to_row_indices,
    splitmix64_finalize,
    split_words,
    split_text_batches,
)
from fieldtally.llm.grouping import (
    connected_components,
    salted_join,
    salt_bitmask,
    hash_bucket,
    union_edges,
    with_component_id,
)
from fieldtally.llm.inputs import select_text_columns
from fieldtally.runtime import checkpoint, materialize, run_concurrently, scratch_scope

# Sketch agreement margin, in standard deviations. A pair at the threshold falls below it with probability 3e-7.
_SKETCH_MARGIN = 5


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity criteria and LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity `s` shares no bucket with probability `(1 - s ** band_rows) ** bands`.
    With the defaults, this false negative rate is 5e-6 at 0.8 and below 1e-8 at 0.85.
    `tile_rows` is the approximate number of bucket members a task holds at once; it does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    tile_rows: int = 256

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_rows, self.tile_rows) < 1
        ):
            raise ValueError(
                f"The threshold must lie in (0, 1] and all sizes be positive: {self}"
            )

    @property
    def bins(self) -> int:
        return self.bands * self.band_rows

    @property
    def least_agreement(self) -> float:
        """The minimum number of matching sketch bins for a pair to proceed to exact verification."""
        expected = self.bins * self.threshold
        return expected - _SKETCH_MARGIN * math.sqrt(expected * (1 - self.threshold))


def find_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (the component's minimum ID) and `kept` for each input row.

    Text is tokenized by splitting on ASCII whitespace and lowercasing A-Z. A text shorter than the
    shingle size produces one shingle, and texts are never truncated. Two documents are connected if the
    Jaccard similarity of their shingle sets is at or above the threshold.

    A null or blank text has no shingles and matches nothing. A row with a null ID also matches nothing;
    it is kept with a null component. Duplicate rows get the same result. If an ID has multiple texts,
    a match with any of them connects to that ID. Empty input produces an empty result.
    """
    texts = select_text_columns(documents)
    schema = "doc_id bigint, n_shingles bigint, digest binary, sketch binary"
    is_matchable = F.isnotnull("doc_id") & (F.col("n_shingles") > 0)
    sketches = texts.mapInArrow(partial(_sketch_batches, settings), schema)
    sketches = materialize(
        sketches.withColumn("digest", F.when(is_matchable, F.col("digest")))
    )
    distinct_sets = materialize(
        sketches.filter(is_matchable)
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.first("sketch").alias("sketch"),
            salt_bitmask("doc_id"),
        )
    )

    components = _find_duplicate_components(
        distinct_sets.select("doc_id", "sketch"), texts, settings
    )
    components = _merge_components_by_id(components, sketches, distinct_sets)
    digest_components = with_component_id(distinct_sets, "doc_id", components).select(
        "digest", "lanes", "component_id"
    )
    component_id = F.coalesce("component_id", "doc_id")
    return salted_join(sketches, digest_components, "digest", "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return the documents kept by `find_near_duplicates`, with all columns, deduplicated on non-null `doc_id`."""
    with scratch_scope():
        retained_ids = checkpoint(
            find_near_duplicates(documents, settings).filter("kept").select("doc_id")
        )
    deduplicated = documents.join(retained_ids, "doc_id", "left_semi").dropDuplicates(
        ["doc_id"]
    )
    return documents.filter(F.isnull("doc_id")).unionByName(deduplicated)


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, along with the per-text offsets."""
    words = split_words(texts)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.vocabulary.to_pylist()), np.uint64
    )[words.codes]
    lengths = np.diff(words.offsets)
    shingle_counts = np.maximum(lengths - shingle_words + 1, lengths > 0)
    starts = concat_ranges(words.offsets[:-1], shingle_counts)
    text_ends = np.repeat(words.offsets[1:], shingle_counts)
    hashes = np.zeros(len(starts), np.uint64)
    for i in range(shingle_words):
        hashes = splitmix64_finalize(
            hashes
            + word_hashes.take(starts + i, mode="clip") * (starts + i < text_ends)
        )

    offsets = lengths_to_offsets(shingle_counts)
    for start, end in pairwise(offsets):
        hashes[start:end].sort()
    is_first_occurrence = np.ones(len(hashes), bool)
    is_first_occurrence[1:] = (hashes[1:] != hashes[:-1]) | (
        text_ends[1:] != text_ends[:-1]
    )
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def densified_sketches(
    hashes: np.ndarray, offsets: np.ndarray, bins: int
) -> np.ndarray:
    """Sketch each set from `shingle_sets` as 16 bits of the minimum hash in each of `bins` equal-width ranges.

    An empty bin copies the first non-empty bin in its own pseudorandom probe sequence, which is the same
    for all sets.
    """
    flat_bins = offsets_to_row_indices(offsets) * bins + (
        (hashes >> 32) * np.uint64(bins) >> 32
    ).astype(np.int64)
    bin_starts = np.flatnonzero(np.diff(flat_bins, prepend=-1))
    min_hashes = np.zeros((len(offsets) - 1, bins), np.uint64)
    is_filled = np.zeros(min_hashes.shape, bool)
    min_hashes.ravel()[flat_bins[bin_starts]] = hashes[bin_starts]
    is_filled.ravel()[flat_bins[bin_starts]] = True

    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe_bins in (
        splitmix64_finalize(np.arange(bins * bins, dtype=np.uint64))
        .reshape(bins, bins)
        .argsort(axis=0)
    ):
        if not len(rows):
            break
        found = is_filled[rows, probe_bins[empty_bins]]
        min_hashes[rows[found], empty_bins[found]] = min_hashes[
            rows[found], probe_bins[empty_bins[found]]
        ]
        rows = rows[~found]
        empty_bins = empty_bins[~found]
    # Rehash per bin so that copied hashes yield different bits. Otherwise a tiny set would have only 16 bits in total.
    return splitmix64_finalize(min_hashes + np.arange(bins, dtype=np.uint64)).astype(
        np.uint16
    )


@returns_memory
def _sketch_batches(
    settings: MinHashSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches):
        hashes, offsets = shingle_sets(batch["text"], settings.shingle_words)
        sketches = densified_sketches(hashes, offsets, settings.bins)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                "digest": [
                    xxhash.xxh3_128_digest(hashes[start:end])
                    for start, end in pairwise(offsets)
                ],
                "sketch": binary_array(
                    sketches.ravel(), np.arange(len(offsets)) * settings.bins
                ),
            }
        )


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    members = materialize(_find_candidate_buckets(sketches, settings))
    candidate_ids = members.select("doc_id").distinct()
    texts, sketches = run_concurrently(
        members.sparkSession,
        partial(
            materialize, texts.join(candidate_ids, "doc_id", "left_semi").distinct()
        ),
        partial(materialize, sketches.join(candidate_ids, "doc_id", "left_semi")),
    )
    components = connected_components(
        _verify_candidate_edges(_build_initial_stars(members), texts, settings)
    )
    extra_edges = materialize(
        _verify_candidate_edges(
            _build_remaining_stars(members, sketches, components, settings),
            texts,
            settings,
        )
    )
    return (
        components
        if extra_edges.isEmpty()
        else connected_components(components.unionByName(extra_edges))
    )


def _merge_components_by_id(
    components: DataFrame, sketches: DataFrame, distinct_sets: DataFrame
) -> DataFrame:
    """Merge components whose shingle sets share a `doc_id`. If IDs are unique, this costs one aggregation on the ID."""
    id_digests = sketches.select("doc_id", "digest").dropna()
    duplicate_ids = materialize(
        id_digests.groupBy("doc_id").count().filter("count > 1")
    )
    if duplicate_ids.isEmpty():
        return components
    representatives = distinct_sets.selectExpr("digest", "lanes", "doc_id AS root")
    edges = salted_join(
        id_digests.join(duplicate_ids, "doc_id", "left_semi").distinct(),
        representatives,
        "digest",
        "doc_id",
    )
    return connected_components(
        components.unionByName(edges.selectExpr("doc_id AS node", "root"))
    )


def _find_candidate_buckets(
    sketches: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Return `bucket`, `doc_id`, `centre`, `size` and `tiles` for each member of every non-singleton LSH bucket."""
    band_bytes = 2 * settings.band_rows
    band_hashes = sketches.withColumn(
        "band", F.explode(F.sequence(F.lit(0), F.lit(settings.bands - 1)))
    ).selectExpr(
        "doc_id",
        f"xxhash64(band, substring(sketch, band * {band_bytes} + 1, {band_bytes})) AS bucket",
    )
    buckets = band_hashes.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"),
        F.count("*").alias("size"),
        salt_bitmask("doc_id"),
    )
    candidate_buckets = materialize(buckets.filter("size > 1"))
    num_tiles = F.ceil(F.col("size") / settings.tile_rows).cast("int")
    return salted_join(band_hashes, candidate_buckets, "bucket", "doc_id").withColumn(
        "tiles", num_tiles
    )


def _build_initial_stars(members: DataFrame) -> DataFrame:
    """Assign each document to a comparison group (`cell`) along with the centres of all its buckets.

    Documents with the same minimum centre share a cell, salted into several if one of their buckets is large.
    """
    return (
        members.filter("doc_id != centre")
        .groupBy("doc_id")
        .agg(F.collect_set("centre").alias("centres"), F.max("tiles").alias("tiles"))
        .withColumn(
            "cell",
            F.xxhash64(F.array_min("centres"), hash_bucket("doc_id", F.col("tiles"))),
        )
        .selectExpr(
            "cell", "posexplode(concat(array(doc_id), centres)) AS (place, doc_id)"
        )
        .groupBy("cell", "doc_id")
        .agg(
            F.expr("bool_or(place > 0) AS is_centre"),
            F.expr("bool_or(place = 0) AS is_spoke"),
        )
    )


def _build_remaining_stars(
    members: DataFrame,
    sketches: DataFrame,
    components: DataFrame,
    settings: MinHashSettings,
) -> DataFrame:
    """Build cells that compare members outside a bucket's largest component (centres) with all members (spokes)."""
    remaining_members = materialize(
        with_component_id(
            members.filter("doc_id != centre AND size > 2"), "doc_id", components
        ).select(
            "bucket",
            "doc_id",
            "component_id",
            "tiles",
            hash_bucket("doc_id", F.col("tiles")).alias("spoke_tile"),
        )
    )
    unresolved_tiles = (
        remaining_members.groupBy("bucket", "tiles", "component_id")
        .count()
        .groupBy("bucket", "tiles")
        .agg(
            F.max_by("component_id", F.struct("count", "component_id")).alias(
                "largest"
            ),
            F.ceil((F.sum("count") - F.max("count")) / settings.tile_rows)
            .cast("int")
            .alias("centre_tiles"),
        )
        .filter("centre_tiles > 0")
        .selectExpr(
            "bucket",
            "largest",
            "centre_tiles",
            "explode(sequence(0, tiles - 1)) AS spoke_tile",
        )
    )
    centre_tile = F.when(
        F.col("component_id") != F.col("largest"),
        hash_bucket("doc_id", F.col("centre_tiles"), "centre"),
    )
    tile_pairs_sql = """array_union(
        transform(sequence(0, centre_tiles - 1), n -> struct(n AS centres, spoke_tile AS spokes)),
        if(centre_tile IS NULL, array(),
            transform(sequence(0, tiles - 1), n -> struct(centre_tile AS centres, n AS spokes))))"""
    cell_assignments = (
        remaining_members.join(unresolved_tiles, ["bucket", "spoke_tile"])
        .join(sketches, "doc_id")
        .withColumn("centre_tile", centre_tile)
        .selectExpr("*", f"inline({tile_pairs_sql})")
        .selectExpr(
            "xxhash64(bucket, centres, spokes) AS cell",
            "centre_tile <=> centres AS is_centre",
            "spoke_tile = spokes AS is_spoke",
            "centre_tile IS NULL AS in_largest",
            "doc_id",
            "component_id",
            "sketch",
        )
    )
    schema = "cell bigint, doc_id bigint, is_centre boolean, is_spoke boolean"
    return cell_assignments.groupBy("cell").applyInArrow(
        lambda cell: _filter_candidates_by_sketch(cell, settings), schema
    )


def _filter_candidates_by_sketch(cell: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Filter a cell to the centres and spokes whose sketch is similar to one in another component."""
    ids, component_ids, is_centre, is_spoke, in_largest = (
        cell[name].to_numpy()
        for name in ("doc_id", "component_id", "is_centre", "is_spoke", "in_largest")
    )
    sketches = (
        flatten_bytes(cell["sketch"].combine_chunks())[0]
        .view(np.uint16)
        .reshape(len(ids), settings.bands, -1)
    )
    first_common_band = (sketches == sketches[0]).all(axis=(0, 2)).argmax()
    centre_mask, spoke_mask = np.zeros((2, len(ids)), bool)
    for centre in np.flatnonzero(is_centre):
        candidates = np.flatnonzero(
            is_spoke
            & (component_ids != component_ids[centre])
            & (in_largest | (ids < ids[centre]))
        )
        bins_equal = sketches[candidates] == sketches[centre]
        matches = np.flatnonzero(
            np.count_nonzero(bins_equal, axis=(1, 2)) >= settings.least_agreement
        )
        # Skip pairs that also share an earlier band, since that band's bucket handles them.
        matches = matches[
            ~bins_equal[matches, :first_common_band].all(axis=2).any(axis=1)
        ]
        centre_mask[centre] = len(matches) > 0
        spoke_mask[candidates[matches]] = True
    roles = pa.table(
        {
            "cell": cell["cell"],
            "doc_id": ids,
            "is_centre": centre_mask,
            "is_spoke": spoke_mask,
        }
    )
    return roles.filter(centre_mask | spoke_mask)


def _verify_candidate_edges(
    stars: DataFrame, texts: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Compare each cell's centres with its spokes, shuffling each text once per cell without materializing pairs."""
    cells = stars.join(texts, "doc_id").groupBy("cell")
    return cells.applyInArrow(
        lambda cell: _verify_cell(cell, settings), "node bigint, root bigint"
    )


def _verify_cell(cell: pa.Table, settings: MinHashSettings) -> pa.Table:
    """Return a spanning forest of the cell's centre-spoke pairs that meet the Jaccard threshold."""
    shingle_batches = [
        shingle_sets(batch["text"], settings.shingle_words)
        for batch in split_text_batches(cell.to_batches())
    ]
    sizes = np.concatenate([np.diff(offsets) for _, offsets in shingle_batches])
    offsets = lengths_to_offsets(sizes)
    shingles = pa.array(
        np.concatenate([hashes for hashes, _ in shingle_batches])
    ).dictionary_encode()
    codes = shingles.indices.to_numpy()

    threshold = Fraction(settings.threshold).limit_denominator(10**6)
    is_spoke = cell["is_spoke"].to_numpy() & (sizes > 0)
    roots = np.arange(len(cell))
    for centre in np.flatnonzero(cell["is_centre"].to_numpy()):
        spokes = np.flatnonzero(is_spoke & (roots != roots[centre]))
        if len(spokes):
            in_centre = np.zeros(len(shingles.dictionary), bool)
            in_centre[codes[offsets[centre] : offsets[centre + 1]]] = True
            is_shared = in_centre[codes[concat_ranges(offsets[spokes], sizes[spokes])]]
            intersection_sizes = np.add.reduceat(
                is_shared, lengths_to_offsets(sizes[spokes])[:-1], dtype=np.int64
            )
            union_sizes = sizes[centre] + sizes[spokes] - intersection_sizes
            matches = spokes[
                intersection_sizes * threshold.denominator
                >= union_sizes * threshold.numerator
            ]
            union_edges(roots, matches, np.full_like(matches, centre))
    ids = cell["doc_id"].to_numpy()
    return pa.table({"node": ids, "root": ids[roots]}).filter(ids != ids[roots])
