import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64

from tests.llm.corpus import (
    generate_text,
    run_report,
    reference_component_ids,
    generate_varied_texts,
)
from tillhouse.llm.bit_slices import find_hamming_pairs
from tillhouse.llm.queries import simhash_duplicates
from tillhouse.llm.simhash import (
    _assign_buckets,
    drop_near_duplicates,
    group_fingerprints,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(1, len(words) - 2))] if words else []
    )
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_pairs(fingerprints, radius):
    return [
        (a, b)
        for a, b in combinations(range(len(fingerprints)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius
    ]


def generate_clustered_fingerprints(count):
    """Generate chains, duplicates and near misses by flipping up to three bits of earlier fingerprints."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    while len(fingerprints) < count:
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 3)))
        )
    return fingerprints


def make_fingerprints_df(spark, fingerprints):
    rows = list(enumerate(np.array(fingerprints, np.uint64).view(np.int64).tolist()))
    return spark.createDataFrame(rows, "doc_id long, fingerprint long").coalesce(2)


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 9])
def test_bit_sliced_hamming_pairs_match_brute_force(radius):
    fingerprints = generate_clustered_fingerprints(384)
    bucket_ends = np.repeat([1, 64, 130, 384], [1, 63, 66, 254])
    pairs = [
        pair
        for batch in find_hamming_pairs(
            np.array(fingerprints, np.uint64), bucket_ends, radius
        )
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (a, b) for a, b in brute_force_pairs(fingerprints, radius) if b < bucket_ends[a]
    ]


def test_fingerprints_and_components_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    original = generate_text(rng, 1500)
    texts = [
        *generate_varied_texts(40)[:-1],
        original.upper(),
        *(f"{original} {generate_text(rng, count)}" for count in range(12)),
    ]
    fingerprints = [reference_simhash(text) for text in texts]
    rows = run_report(spark, simhash_duplicates, tmp_path, texts)
    assert [row["fingerprint"] for row in rows] == [
        f"{fingerprint:016x}" for fingerprint in fingerprints
    ]
    assert [row["component_id"] for row in rows] == reference_component_ids(
        len(texts), brute_force_pairs(fingerprints, 2)
    )
    assert len({row["component_id"] for row in rows}) < len(set(fingerprints))


def test_splitting_oversized_buckets_preserves_components(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    fingerprints = generate_clustered_fingerprints(400)
    groups = (
        group_fingerprints(make_fingerprints_df(session, fingerprints), bucket_limit=10)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.component_id for row in groups] == reference_component_ids(
        len(fingerprints), brute_force_pairs(fingerprints, 2)
    )

    distinct_df = make_fingerprints_df(session, list(set(fingerprints)))
    split_sizes, unsplit_sizes = (
        Counter(row.bucket for row in _assign_buckets(distinct_df, 2, limit).collect())
        for limit in (10, 400)
    )
    assert max(split_sizes.values()) <= 10 < max(unsplit_sizes.values())


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    rows = [
        (5, "a b c d"),
        (3, "A  b c D"),
        (None, "a b c d"),
        *[(8, "other")] * 3,
        (8, "its own text"),
    ]
    rows += [(None, "nameless"), (None, "Nameless"), (11, None), (12, "")]
    docs_df = spark.createDataFrame(
        [(*row, "x") for row in rows], "doc_id long, text string, text_hash string"
    )
    deduplicated_df = drop_near_duplicates(docs_df.coalesce(2))
    assert deduplicated_df.columns == docs_df.columns
    expected = [
        (11, ""),
        (3, "a  b c d"),
        (8, "its own text"),
        (None, "nameless"),
        (8, "other"),
    ]
    assert Counter(
        (row.doc_id, (row.text or "").lower()) for row in deduplicated_df.collect()
    ) == Counter(expected)
