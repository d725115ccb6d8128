"""Find near-duplicate documents by the Hamming distance of their SimHash fingerprints.

The search is exact. The bits are split into ``radius + 1`` bands, so two fingerprints within the radius
match on at least one band and share that band's bucket. Oversized buckets are split recursively
on their remaining bits. Distances within each bucket are computed with bit slicing.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from tillhouse.llm.arrays import bounded_slices, lengths_to_offsets
from tillhouse.llm.bit_slices import BITS, find_hamming_pairs
from tillhouse.llm.groups import UnionFind, assign_component_ids
from tillhouse.llm.workers import Fields, map_texts, ship_library
from tillhouse.operators.joins import join_null_safe, lookup
from tillhouse.scratch import materialize

SHINGLE_WORDS = 3
RADIUS = 2
BUCKET_LIMIT = 4096

_HASH_SEED = 42
# Row v holds the bits of byte value v, least significant first.
_BYTE_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)
_BYTE_BINS = 256 * np.arange(8)


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Return the text's SimHash as a long. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and only A-Z are lowercased. Text with fewer than ``shingle_words``
    words forms a single shingle. Null text and text without words have fingerprint 0.
    """

    def fingerprint_batch(texts: pa.Array) -> Fields:
        packed = b"".join(
            _compute_fingerprint(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return {"fingerprint": np.frombuffer(packed, "<i8")}

    return map_texts(text, fingerprint_batch, "fingerprint long")["fingerprint"]


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + _BYTE_BINS).ravel(), minlength=8 * 256
    )
    return np.packbits(
        byte_counts.reshape(8, 256) @ _BYTE_BITS > len(hashes) / 2, bitorder="little"
    ).tobytes()


def simhash_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return the ``doc_id``, text ``fingerprint`` and ``component_id`` for each row of ``docs``."""
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    return group_fingerprints(fingerprints, radius)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Keep one full row per near-duplicate group, choosing the smallest ``doc_id`` (nulls last)."""
    key_cols = ["doc_id", "text_hash"]
    hashed = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), "text", struct("*").alias("row")
    )
    fingerprints = materialize(
        hashed.select(
            *key_cols, fingerprint("text", shingle_words).alias("fingerprint")
        )
    )
    # The text hash breaks ties between rows with duplicate or null IDs.
    sort_key = struct(isnull("doc_id").alias("missing"), *key_cols).alias("doc_id")
    groups = group_fingerprints(fingerprints.select(sort_key, "fingerprint"), radius)
    canonical_keys = materialize(
        groups.where("doc_id = component_id")
        .select("doc_id.*")
        .groupBy(key_cols)
        .count()
    )

    deduped = join_null_safe(
        hashed.drop("text"),
        canonical_keys.where("count = 1").hint("shuffle_hash"),
        key_cols,
        "left_semi",
    )
    if not (duplicate_keys := canonical_keys.where("count > 1")).isEmpty():
        deduped = deduped.union(
            join_null_safe(
                hashed.drop("text"), duplicate_keys, key_cols, "left_semi"
            ).dropDuplicates(key_cols)
        )
    return deduped.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame, radius: int = RADIUS, bucket_limit: int = BUCKET_LIMIT
) -> DataFrame:
    """Label each ``doc_id`` and ``fingerprint`` with ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if they differ in at most ``radius`` bits, and are deduplicated before comparison.
    ``bucket_limit`` caps the distinct fingerprints per bucket, which partitions the work without changing the
    result. Duplicate rows are preserved. Null IDs are assigned to components but never chosen as a component's ID.
    """
    if not 0 <= radius < BITS or bucket_limit < 2**radius:
        raise ValueError(
            "The radius must lie between 0 and 63, and a bucket must hold 2 ** radius fingerprints"
        )
    ship_library(fingerprints.sparkSession)
    doc_fingerprints = fingerprints.select("doc_id", "fingerprint")
    distinct_df = (
        doc_fingerprints.where("fingerprint IS NOT NULL")
        .groupBy("fingerprint")
        .agg(F.min("doc_id").alias("smallest_id"))
    )
    distinct_df = materialize(distinct_df)

    bucketed = _assign_buckets(distinct_df, radius, bucket_limit).repartition("bucket")
    # Sorting makes each bucket link to a group's smallest fingerprint, which saves connected-components iterations.
    bucketed = bucketed.sortWithinPartitions("bucket", "fingerprint")
    edges = materialize(
        bucketed.mapInArrow(partial(_link_buckets, radius=radius), "a long, b long")
    )
    components = assign_component_ids(distinct_df, "fingerprint", edges)
    labels = distinct_df.join(components, "fingerprint", "left").select(
        "fingerprint", coalesce("component_id", "smallest_id").alias("component_id")
    )
    return lookup(doc_fingerprints, labels, "fingerprint")


def _assign_buckets(
    distinct_df: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return ``bucket`` and ``fingerprint`` rows such that any two fingerprints within the radius share a bucket.

    ``mask`` marks the bits shared by a bucket's members. A bucket with f unmasked bits has at most
    2 ** f members, and each split reduces f, so the loop terminates after a few iterations.
    """
    pending, masks, finalized = (
        distinct_df.select("fingerprint", lit(0).cast("long").alias("mask")),
        {0},
        [],
    )
    while True:
        bands = {mask: _build_band_masks(mask, radius) for mask in masks}
        entries = ", ".join(
            f"{mask}L, array({'L, '.join(map(str, band_masks))}L)"
            for mask, band_masks in bands.items()
        )
        bucketed = pending.selectExpr(
            "fingerprint", f"explode(map({entries})[mask]) AS mask"
        )
        bucketed = bucketed.withColumn(
            "bucket", expr("xxhash64(mask, fingerprint & mask)")
        )
        oversized = materialize(
            bucketed.groupBy("bucket").count().where(col("count") > bucket_limit)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.union, finalized, bucketed).drop("mask")
        finalized.append(lookup(bucketed, oversized, "bucket", "left_anti"))
        pending = materialize(
            lookup(bucketed, oversized, "bucket", "left_semi").drop("bucket").distinct()
        )
        masks = {band for band_masks in bands.values() for band in band_masks}


def _build_band_masks(mask: int, radius: int) -> list[int]:
    """Split the unset bits of ``mask`` into ``radius + 1`` bands and return ``mask | band`` for each, as signed longs."""
    unset_bits = np.array(
        [1 << bit for bit in range(BITS) if not (mask >> bit) & 1], np.uint64
    ).view(np.int64)
    return [
        mask | int(np.bitwise_or.reduce(band))
        for band in np.array_split(unset_bits, radius + 1)
    ]


def _link_buckets(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    """Yield edges that connect near-duplicate fingerprints, at most one per row. Input must be sorted by bucket."""
    for fingerprints, sizes in _iter_complete_buckets(batches):
        fingerprints = fingerprints[np.repeat(sizes > 1, sizes)]
        sizes = sizes[sizes > 1]
        offsets = lengths_to_offsets(sizes)
        for chunk in bounded_slices(sizes, BUCKET_LIMIT):
            members = fingerprints[offsets[chunk.start] : offsets[chunk.stop]]
            union_find = UnionFind(len(members))
            for pairs in find_hamming_pairs(
                members.view(np.uint64),
                np.repeat(np.cumsum(sizes[chunk]), sizes[chunk]),
                radius,
            ):
                union_find.link(*pairs)
            non_roots = np.flatnonzero(union_find.roots != np.arange(len(members)))
            yield pa.record_batch(
                {"a": members[non_roots], "b": members[union_find.roots[non_roots]]}
            )


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket sizes. Each batch's last bucket is buffered, since it may continue in the next."""
    buckets = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        buckets = np.concatenate([buckets, batch["bucket"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        yield fingerprints[:last_bucket_start], np.unique(
            buckets[:last_bucket_start], return_counts=True
        )[1]
        buckets = buckets[last_bucket_start:]
        fingerprints = fingerprints[last_bucket_start:]
    yield fingerprints, np.array([len(buckets)])
