"""SimHash near-duplicate detection using a byte-position index with count filtering.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. An inverted index
maps each (position, byte) to a posting list of fingerprints. Matches are counted per pair across
these lists, and pairs that reach the minimum count are verified by exact Hamming distance.

A single index would have only 2,048 posting lists regardless of corpus size, so it is sharded. At
least half of a pair's matching bytes lie in one half of the fingerprint. Each shard is keyed by one
such set of bytes, which count as known matches, and indexes the remaining positions. For d = 3 each
fingerprint is in 8 of 134 million shards, and there are no false negatives.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    min_by,
    size,
    struct,
    to_json,
    when,
)

from tallymill.llm.arrays import slice_by_budget, run_positions
from tallymill.llm.clusters import EDGE_SCHEMA, union_components, with_cluster_leaders
from tallymill.llm.expressions import utf8_bytes
from tallymill.llm.tiles import TILE_COLUMNS, with_tiles
from tallymill.operators.joins import skew_aware_join
from tallymill.plans.lineage import materialize

N_BYTES = 8
SEED = 42
SHARD_ROWS = 256
PAIRS_PER_BATCH = 250_000


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    shard_rows: int = SHARD_ROWS,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    ``component_id`` is the smallest id in the row's connected component. Fingerprints are connected
    if their Hamming distance is at most ``max_distance``. Null or blank text has fingerprint zero
    and is matched normally. Duplicate rows are preserved. A row with a null id matches nothing and
    has a null component. Only ``doc_id`` and ``text`` are read.

    Fingerprints are deduplicated before indexing, shards larger than ``shard_rows`` are split into
    tiles, and each tile emits at most one edge per fingerprint instead of every matching pair.
    """
    groups = _with_leader(
        compute_fingerprints(docs, shingle_words), max_distance, shard_rows
    )
    return groups.select(
        "doc_id", "fingerprint", col("leader.first_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, plus all rows with a null id.

    All columns are preserved. Rows that share an id are evaluated on their own text. Ties within a
    group are broken by smallest fingerprint, then by the row's JSON sort order. Only rows that
    share a leader's id go through this tie-breaking aggregation.
    """
    has_id = col("doc_id").isNotNull()
    docs_with_id = docs.filter(has_id)
    groups = _with_leader(
        compute_fingerprints(docs_with_id, shingle_words), max_distance, SHARD_ROWS
    )
    is_leader = col("leader") == _default_leader()
    ids_to_resolve = materialize(
        groups.groupBy("doc_id")
        .agg(count("*").alias("n_rows"), bool_or(is_leader).alias("leads"))
        .filter("n_rows > 1 OR NOT leads")
    )
    retained_docs = (
        docs_with_id.join(ids_to_resolve, "doc_id", "left_anti")
        .to(docs.schema)
        .union(docs.filter(~has_id))
    )
    if (duplicate_leader_ids := ids_to_resolve.filter("leads")).isEmpty():
        return retained_docs

    keys = ["doc_id", "fingerprint"]
    leader_rows = (
        docs_with_id.select("doc_id", "text", struct("*").alias("row"))
        .join(duplicate_leader_ids, "doc_id", "left_semi")
        .withColumn("fingerprint", _fingerprint_column(shingle_words))
        .groupBy(*keys)
        .agg(min_by("row", to_json("row")).alias("row"))
        .join(groups.filter(is_leader).select(*keys).distinct(), keys)
    )
    return retained_docs.union(leader_rows.select("row.*"))


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id`` and the SimHash ``fingerprint`` (a signed 64-bit integer) for each row."""
    fingerprint = _fingerprint_column(shingle_words)
    return docs.select(col("doc_id").cast("bigint"), fingerprint.alias("fingerprint"))


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash: the bits set in more than half of the word shingles' XXH64 hashes.

    ASCII letters are lowercased, repeated shingles count once per occurrence, and a text with fewer
    than ``shingle_words`` words forms a single shingle.
    """
    words = text.lower().split()
    shingles = zip(
        *(words[n:] for n in range(min(shingle_words, len(words)))), strict=False
    )
    hashes = b"".join(map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(SEED)))
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 8 * N_BYTES)
    majority = bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2
    return int.from_bytes(np.packbits(majority).tobytes(), signed=True)


def _fingerprint_column(shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (compute_simhash(text.as_py(), shingle_words) for text in texts), pa.int64()
        )

    return simhash(utf8_bytes("text"))


def _default_leader() -> Column:
    return struct(col("doc_id").alias("first_id"), col("fingerprint").alias("node"))


def _with_leader(
    fingerprints: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    """Add a ``leader`` struct with the group's smallest id and that document's fingerprint."""
    if not 0 <= max_distance < N_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {N_BYTES - 1}, not {max_distance}"
        )
    fingerprints = materialize(fingerprints)
    nodes = materialize(
        fingerprints.dropna()
        .groupBy(col("fingerprint").alias("node"))
        .agg(F.min("doc_id").alias("first_id"), count("*").alias("n_copies"))
    )
    leader_lookup = (
        with_cluster_leaders(
            nodes, _find_similar_pairs(nodes, max_distance, shard_rows)
        )
        .filter("n_copies > 1 OR leader.node <> node")
        .select(col("node").alias("fingerprint"), "leader")
    )
    leader = when(col("doc_id").isNotNull(), coalesce("leader", _default_leader()))
    joined = skew_aware_join(
        fingerprints, materialize(leader_lookup), ["fingerprint"], "left"
    )
    return joined.withColumn("leader", leader)


def _find_similar_pairs(
    nodes: DataFrame, max_distance: int, shard_rows: int
) -> DataFrame:
    masks = _shard_masks(N_BYTES - max_distance)
    sharded = nodes.select("node", explode(lit(masks)).alias("mask"))
    sharded = sharded.withColumn("shard", col("node").bitwiseAND(col("mask")))
    return (
        with_tiles(sharded, ["mask", "shard"], "node", shard_rows)
        .groupBy("mask", "shard", *TILE_COLUMNS)
        .agg(collect_list("node").alias("members"))
        .filter(size("members") > 1)
        .mapInArrow(
            partial(_find_pairs_in_tiles, max_distance=max_distance), EDGE_SCHEMA
        )
    )


def _shard_masks(min_matches: int) -> list[int]:
    """Return byte masks such that any ``min_matches`` byte positions cover at least one mask."""
    return [
        int.from_bytes(
            bytes(0xFF * (i in positions) for i in range(N_BYTES)), signed=True
        )
        for half in (range(N_BYTES // 2), range(N_BYTES // 2, N_BYTES))
        for positions in combinations(half, math.ceil(min_matches / 2))
    ]


def _find_pairs_in_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for tile_slice in slice_by_budget(sizes**2, PAIRS_PER_BATCH):
            fingerprints = batch["members"][tile_slice].flatten().to_numpy()
            tile_ids, _ = run_positions(sizes[tile_slice])
            a, b, match_counts = _count_matching_bytes(
                tile_ids, fingerprints, batch["mask"][tile_slice].to_numpy()[tile_ids]
            )

            is_candidate = match_counts >= N_BYTES - max_distance
            a, b = a[is_candidate], b[is_candidate]
            is_match = (
                np.bitwise_count((fingerprints[a] ^ fingerprints[b]).view(np.uint64))
                <= max_distance
            )

            roots = fingerprints[
                union_components(np.arange(len(fingerprints)), a[is_match], b[is_match])
            ]
            yield pa.record_batch({"a": roots, "b": fingerprints}).filter(
                roots != fingerprints
            )


def _count_matching_bytes(
    tile_ids: np.ndarray, fingerprints: np.ndarray, masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row pairs that share a posting list in a tile, and their matching byte counts."""
    byte_values = fingerprints.view(np.uint8).reshape(-1, N_BYTES)
    is_known_match = masks.view(np.uint8).reshape(-1, N_BYTES) != 0
    # If one match is enough, the shard key byte must also be indexed or the pair would be missed.
    is_known_match &= is_known_match.sum(axis=1, keepdims=True) > 1

    rows, positions = np.nonzero(~is_known_match)
    posting_keys = (tile_ids[rows] * N_BYTES + positions) * 256 + byte_values[
        rows, positions
    ]
    order = np.argsort(posting_keys, kind="stable")
    rows = rows[order]
    posting_keys = posting_keys[order]

    posting_starts = np.searchsorted(posting_keys, posting_keys)
    entries, earlier_offsets = run_positions(np.arange(len(rows)) - posting_starts)
    pairs = (
        rows[posting_starts[entries] + earlier_offsets] * len(fingerprints)
        + rows[entries]
    )
    pairs, match_counts = np.unique(pairs, return_counts=True)
    a, b = np.divmod(pairs, len(fingerprints))
    return a, b, match_counts + is_known_match.sum(axis=1)[a]
