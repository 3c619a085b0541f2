"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from collections import Counter

import xxhash

from meterline.llm import simhash
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_sorted_by_id,
    make_documents,
    generate_prose,
    add_conflicting_columns,
    split_words,
)


def plain_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, 1)) if words
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints, max_distance=3):
    labels = {}
    for root in range(len(fingerprints)):
        queue = [] if root in labels else [root]
        labels.setdefault(root, root)
        for node in queue:
            for candidate, fingerprint in enumerate(fingerprints):
                if (
                    candidate not in labels
                    and (fingerprint ^ fingerprints[node]).bit_count() <= max_distance
                ):
                    labels[candidate] = root
                    queue.append(candidate)
    return [labels[node] for node in range(len(fingerprints))]


def test_grouping_matches_brute_force(spark):
    base = generate_prose(1, 600)
    variants = [f"{base} {generate_prose(seed, seed)}" for seed in range(1, 40)]
    texts = [
        *EDGE_CASE_TEXTS,
        base,
        base.upper(),
        *variants,
        generate_prose(2, 40_000),
        *[generate_prose(3, 50)] * 30,
    ]
    rows = collect_sorted_by_id(
        simhash.group_near_duplicates(
            add_conflicting_columns(make_documents(spark, texts))
        )
    )
    fingerprints = list(map(plain_fingerprint, texts))
    assert [row.fingerprint % 2**64 for row in rows] == fingerprints
    assert [row.component_id for row in rows] == reference_components(fingerprints)
    assert len({row.component_id for row in rows}) < len(set(fingerprints))


def test_dense_cluster_and_chain_stay_connected_across_tiles(spark):
    rng = random.Random(0)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64) | 1 << 63
    fingerprints = [flip_random_bits(centre, rng.randint(1, 5)) for _ in range(500)] + [
        rng.getrandbits(64)
    ]
    for _ in range(60):
        fingerprints.append(
            flip_random_bits(fingerprints[-1], rng.choice([3, 3, 3, 4]))
        )
    fingerprints += [2**64 - 1, 2**61 - 1, 2**57 - 1, 0, 7]
    signed_rows = [
        (n, value - (value >> 63 << 64)) for n, value in enumerate(fingerprints)
    ]
    fingerprints_df = spark.createDataFrame(
        signed_rows, "doc_id long, fingerprint long"
    )
    rows = collect_sorted_by_id(
        simhash.group_fingerprints(fingerprints_df, tile_size=8)
    )
    assert [row.component_id for row in rows] == reference_components(fingerprints)


def test_tile_pairs_prunes_by_bit_count_range(spark):
    schema = "tile int, members array<long>, fewest_bits int, most_bits int"
    tiles = spark.createDataFrame(
        [(0, [0], 10, 12), (1, [1], 15, 15), (2, [2], 16, 30)], schema
    )
    pairs = simhash.tile_pairs(
        tiles.selectExpr("*", "0 AS bucket", "true AS is_split"), 3
    )
    actual = sorted((left[0], right[0]) for left, right in pairs.collect())
    assert actual == [(0, 0), (0, 1), (1, 1), (1, 2), (2, 2)]


def test_keeps_one_row_per_group_with_duplicate_or_null_ids(spark):
    expected_rows = [
        (1, "alone"),
        (2, "A b  c d"),
        (7, "x y z"),
        (8, ""),
        (None, "no id"),
        (None, "z"),
    ]
    duplicate_rows = [
        (5, "a b c d"),
        (7, "x y z"),
        (7, "ALONE"),
        (9, None),
        (None, "no id"),
        (None, ""),
    ]
    ids, texts = zip(*duplicate_rows, *expected_rows)
    docs = add_conflicting_columns(make_documents(spark, texts, ids))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row[:2] for row in deduplicated_df.collect()) == Counter(
        expected_rows
    )
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
