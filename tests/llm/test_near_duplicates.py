"""Tests that LSH banding, odd sketches and tiling find the same groups as an exact all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa

from railtempo.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from railtempo.llm.odd_sketches import (
    ShingleSets,
    SimilarityConfig,
    estimate_jaccard,
    compute_odd_sketches,
)
from railtempo.llm.queries import NEAR_DUPLICATE_SIMILARITY, text_near_duplicates
from tests.conftest import LARGE_DATA_CONF, settings
from tests.llm.corpus import (
    assert_passed_through,
    documents,
    min_component_ids,
    make_edge_case_rows,
    prose,
    read_sample_rows,
    with_clashing_columns,
    words,
)
from tests.support.compare import assert_rows_equal


def shingles(text, width):
    tokens = words((text or "").encode().lower().decode())
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def brute_force_duplicates(rows):
    ids = [row[0] for row in rows]
    sets = [shingles(row[1], 3) for row in rows]
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(rows)), 2)
    )
    edges = [
        (a, b)
        for a, b, overlap in overlaps
        if overlap and 100 * overlap >= 85 * (len(sets[a]) + len(sets[b]) - overlap)
    ]
    return [
        (doc_id, len(ngrams), min_id, doc_id == min_id)
        for doc_id, ngrams, min_id in zip(ids, sets, min_component_ids(ids, edges))
    ]


def mutate_text(text, num_edits, rng):
    tokens = words(text)
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = f"new{rng.random()}"
    return " ".join(tokens)


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = brute_force_duplicates(
        [(row["doc_id"], row["text"]) for row in read_sample_rows(sample_dir)]
    )
    assert_rows_equal(text_near_duplicates(spark, sample_dir), expected)


def test_dense_clusters_chains_and_threshold_pairs_match_brute_force(spark):
    rng = random.Random(5)
    texts = [
        mutate_text(prose("crowd", 150), rng.randrange(9), rng) for _ in range(200)
    ]
    texts += [mutate_text(text, 2, rng) for text in texts[:60]]
    chain = [prose("chain", 200)]
    for _ in range(30):
        chain.append(mutate_text(chain[-1], 4, rng))
    for seed, prefix_length in enumerate([87, 86] * 5):
        texts += [prose(seed, 102), " ".join(words(prose(seed, 102))[:prefix_length])]
    texts += [*chain, "TWO words", "two\twords", "É", "é", "a b a b a", "b a b a"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows(), (None, chain[0])]
    with settings(spark, LARGE_DATA_CONF):
        groups_df = find_near_duplicate_groups(
            with_clashing_columns(documents(spark, rows)),
            NEAR_DUPLICATE_SIMILARITY,
            tile_rows=16,
        )
        assert_rows_equal(groups_df, brute_force_duplicates(rows))


def test_deduplication_keeps_one_row_per_group(spark):
    text = prose("original", 300)
    unique_rows = [
        (1, text),
        (2, prose("other", 300)),
        (3, None),
        (4, ""),
        (None, prose("no id", 50)),
    ]
    duplicate_rows = [
        (1, text),
        (3, None),
        (5, text.upper().replace("É", "é")),
        (6, f"{text} more"),
        (None, text),
    ]
    result = drop_near_duplicates(
        with_clashing_columns(documents(spark, unique_rows + duplicate_rows))
    ).collect()
    assert_rows_equal([(row.doc_id, row.text) for row in result], unique_rows)
    assert_passed_through(result)


def test_odd_sketches_estimate_high_jaccard_similarity_accurately():
    rng = random.Random(7)
    pairs = [
        (text, mutate_text(text, rng.randrange(12), rng))
        for text in (prose(seed, 400) for seed in range(300))
    ]
    sets = [[shingles(text, 3) for text in pair] for pair in pairs]
    sketches = (
        compute_odd_sketches(ShingleSets(pa.array(texts), 3).samples())
        for texts in zip(*pairs)
    )
    errors = estimate_jaccard(*sketches) - [
        len(left & right) / len(left | right) for left, right in sets
    ]
    assert abs(errors.mean()) < 0.005 and errors.std() < 0.025
    assert (
        np.abs(errors).max()
        < NEAR_DUPLICATE_SIMILARITY.threshold
        - NEAR_DUPLICATE_SIMILARITY.least_estimate()
    )


def test_lsh_banding_stays_within_miss_rate():
    for config in (
        SimilarityConfig(),
        NEAR_DUPLICATE_SIMILARITY,
        SimilarityConfig(threshold=0.1, miss_rate=1e-10),
    ):
        bands, rows_per_band = config.banding()
        assert (
            1 - config.threshold**rows_per_band
        ) ** bands <= config.miss_rate and bands * rows_per_band <= 256


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(documents(spark, [])).isEmpty()
