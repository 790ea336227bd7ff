from itertools import combinations

import numpy as np
import pytest

from meterflow.llm import hyperminhash, near_duplicates, queries, queries_sql, tiles
from meterflow.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparing import assert_same_table
from tests.llm.corpora import (
    preserves_colliding_columns,
    generate_text,
    perturb_text,
    run_sql,
    find_connected_components,
    create_df,
    with_colliding_columns,
    generate_words,
)


def brute_force_near_duplicates(rows: list[tuple], width: int) -> list[tuple]:
    shingles = {}
    for doc_id, text in rows:
        tokens = (text or "").encode().lower().split()
        shingles[doc_id] = {
            tuple(tokens[i : i + width])
            for i in range(max(len(tokens) - width, 0) + 1)
            if tokens
        }
    edges = [
        (a, b)
        for a, b in combinations(shingles, 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]) > 0
    ]
    components = find_connected_components(shingles, edges)
    return sorted(
        (
            doc_id,
            len(shingles[doc_id]),
            components[doc_id],
            components[doc_id] == doc_id,
        )
        for doc_id in shingles
    )


def make_overlapping_sketches(
    rng: np.random.Generator, num_shared: int, num_unique: int
) -> np.ndarray:
    hashes = rng.integers(0, 2**64, num_shared + 2 * num_unique, np.uint64)
    return np.array(
        [
            hyperminhash.compute_sketch(np.sort(subset))
            for subset in (hashes[: num_shared + num_unique], hashes[num_unique:])
        ]
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    bucket_prefix = 3 << 57
    min_hash = bucket_prefix | 0b001_1000000101 << 44
    registers = hyperminhash.compute_sketch(
        np.array([min_hash, bucket_prefix | 1 << 56], np.uint64)
    )
    assert registers[3] == 3 << 10 | 0b1000000101
    assert np.count_nonzero(registers) == 1


@pytest.mark.parametrize("size", [50, 5000])
def test_collision_correction_removes_bias_for_disjoint_sets(size):
    rng = np.random.default_rng(0)
    registers = np.array(
        [make_overlapping_sketches(rng, 0, size)[0] for _ in range(500)]
    )
    sizes = np.full(500, size)
    collisions = np.concatenate(
        [
            ((registers[:n] == registers[n]) & (registers[n] > 0)).sum(1)
            for n in range(500)
        ]
    )
    assert collisions.mean() == pytest.approx(
        hyperminhash.expected_collisions(size, sizes[:1])[0], rel=0.15
    )
    estimates = [
        hyperminhash.estimate_jaccard(registers[n], size, registers[:n], sizes[:n])[0]
        for n in range(500)
    ]
    assert abs(np.concatenate(estimates).mean()) < 2e-5


@pytest.mark.parametrize("shared", [8, 80, 4000])
def test_pairs_at_threshold_share_an_lsh_band_and_pass_jaccard_prefilter(shared):
    rng, estimates = np.random.default_rng(shared), []
    for _ in range(200):
        sketches = make_overlapping_sketches(rng, shared, shared // 8)
        size = shared + shared // 8
        assert np.equal(
            *hyperminhash.compute_band_keys(sketches, hyperminhash.band_width(0.8))
        ).any()
        estimate = hyperminhash.estimate_jaccard(
            sketches[0], size, sketches[1:], np.array([size])
        )
        assert hyperminhash.may_reach_threshold(0.8, *estimate)
        estimates.append(estimate[0])
    assert np.mean(estimates) == pytest.approx(0.8, abs=0.01)


def test_groups_match_brute_force_when_a_cluster_spans_many_blocks(strained_spark):
    base = generate_text("base", 120)
    boundary_words = generate_words("edge", 14)
    long_text = generate_text("long", 60_000)
    texts = (
        [perturb_text(base, n, 1 + n % 4) for n in range(90)]
        + [base] * 30
        + [generate_text(n, 40) for n in range(20)]
    )
    texts += [
        " ".join(boundary_words),
        " ".join(boundary_words[:12]),
        " ".join(boundary_words[3:]),
    ]
    texts += [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one\xa0two",
        "É",
        "é",
        long_text,
        perturb_text(long_text, 0, 900),
    ]
    rows = [(n * 37 % 211 - 20, text) for n, text in enumerate(texts)]
    actual = find_near_duplicate_groups(
        with_colliding_columns(create_df(strained_spark, rows)), block_rows=8
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_near_duplicates(rows, 5)


def test_pages_sharing_only_a_template_are_pruned_before_pairing(spark, monkeypatch):
    rows, tiled_nodes = [
        (n, f"{generate_text('template', 150)} {generate_text(n, 45)}")
        for n in range(300)
    ], []
    rows += [(1000 + n, perturb_text(text, n, 1)) for n, text in rows[100:110]]

    def spy_open_tiles(members_df, *args):
        tiled_nodes.extend(row.node for row in members_df.collect())
        return tiles.open_tiles(members_df, *args)

    monkeypatch.setattr(near_duplicates, "open_tiles", spy_open_tiles)
    assert sorted(
        map(
            tuple,
            find_near_duplicate_groups(create_df(spark, rows), block_rows=8).collect(),
        )
    ) == brute_force_near_duplicates(rows, 5)
    assert tiled_nodes and set(tiled_nodes) <= {*range(100, 110), *range(1100, 1110)}


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    base = generate_text("base", 100)
    unrelated_text = generate_text("other", 50)
    rows = [
        (5, base),
        (5, base),
        (9, perturb_text(base, 1, 1)),
        (None, base),
        (7, unrelated_text),
        (2, None),
        (3, None),
    ]
    deduped_rows = drop_near_duplicates(
        with_colliding_columns(create_df(spark, rows))
    ).collect()
    assert sorted(str(row.doc_id) for row in deduped_rows) == [
        "2",
        "3",
        "5",
        "7",
        "None",
    ]
    assert all(map(preserves_colliding_columns, deduped_rows))


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(create_df(spark, [])).collect() == []


def test_sample_document_groups_match_reference_sql(spark, small_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS_SQL, small_dir, "documents")
    assert_same_table(
        queries.near_duplicate_documents(spark, small_dir).toArrow(), expected
    )
