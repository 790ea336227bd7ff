import math
import random
from itertools import product

import pytest

from meterflow.llm import edit_candidates
from meterflow.llm.fuzzy_lines import dedup_lines
from tests.llm.corpora import generate_text, create_df
from tests.test_hot_keys import capture_job_plans


def collect_candidate_pairs(
    spark, lines: list[str], min_similarity: float
) -> list[tuple[int, int]]:
    nodes_df = create_df(spark, enumerate(lines), "node long, line string").selectExpr(
        "*", "node AS component"
    )
    batches = edit_candidates.generate_candidate_pairs(
        nodes_df, min_similarity, 1_000_000
    )
    return [
        tuple(sorted(pair))
        for pairs_df in batches
        for pair in pairs_df.select("one", "other").collect()
    ]


def test_batches_hold_half_the_blocks_and_cover_all_pairs_of_equal_length_lines(
    spark, monkeypatch
):
    monkeypatch.setattr(edit_candidates, "_FEWEST_TILES_PER_BATCH", 1)
    nodes = range(80)
    lines_df = create_df(
        spark,
        [(node, node, f"{node:0100}") for node in nodes],
        "node long, component long, line string",
    )
    pairs = []
    for batch_df, _ in edit_candidates._build_tile_batches(
        lines_df.selectExpr("*", "100 AS length", "20 AS band"), 0.8, 10_000
    ):
        rows = batch_df.collect()
        assert len({(row.longer_block, row.shorter_block) for row in rows}) == 1
        pairs += product(
            *(
                [row.node for row in rows if row.is_longer == side]
                for side in (True, False)
            )
        )
    assert sorted(pairs) == list(product(nodes, nodes))


@pytest.mark.parametrize("percent", [55, 80, 93])
def test_each_similar_pair_is_a_candidate_once_regardless_of_edit_positions(
    spark, percent
):
    # Synthetic corruptions use the full edit budget: at one end, at both ends, in the middle, or spread out.
    rng = random.Random(percent)
    lines = {"a" * length for length in (1, 2, *range(1020, 1030))}
    for length, (head_edit, tail_edit) in product(
        (5, 40, 41, 130, 603), product(("𐐨", "", "ß{}"), repeat=2)
    ):
        base, num_edits = (
            "".join(rng.choices("abcdeé ", k=length)),
            length * (100 - percent) // 100,
        )
        lines.add(base)
        for positions in (
            range(num_edits),
            range(length - num_edits, length),
            [*range(num_edits // 2), *range(length - (num_edits + 1) // 2, length)],
            range((length - num_edits) // 2, (length + num_edits) // 2),
            [i * length // num_edits for i in range(num_edits)],
            sorted(range(1, length, 4), key=lambda pos: min(pos, length - pos))[
                :num_edits
            ],
            rng.sample(range(length), num_edits),
        ):
            edits = {
                pos: head_edit if 2 * pos < length else tail_edit for pos in positions
            }
            lines.add(
                "".join(
                    edits.get(pos, "{}").format(char) for pos, char in enumerate(base)
                )
            )
    lines = sorted(lines)
    lines_df = create_df(spark, enumerate(lines), "one long, x string").repartition(8)
    pairs_df = lines_df.join(lines_df.toDF("other", "y")).filter("one < other")
    similar_df = pairs_df.filter(
        f"levenshtein(x, y, int(greatest(length(x), length(y)) * {100 - percent} DIV 100)) >= 0"
    )
    similar_pairs = set(map(tuple, similar_df.select("one", "other").collect()))

    candidates = collect_candidate_pairs(spark, lines, percent / 100)
    assert len(similar_pairs) > 250
    assert similar_pairs <= set(candidates)
    assert len(candidates) == len(set(candidates))


def test_lines_sharing_only_syllables_are_rarely_candidates(spark):
    rng = random.Random(0)
    syllables = "th er in an on re at en es ou".split()
    lines = ["".join(rng.choices(syllables, k=200)) for _ in range(70)]
    candidates = collect_candidate_pairs(spark, [*lines, f"new {lines[0]}"], 0.8)
    assert (0, 70) in candidates
    assert len(candidates) < math.comb(70, 2) / 8


def test_search_shuffles_lines_but_not_candidate_pairs(spark):
    docs_df = create_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    )
    original_conf = spark.conf.getAll
    (search_plan,) = (
        plan
        for plan in capture_job_plans(lambda: dedup_lines(docs_df))
        if "longer_block" in plan
    )
    plan_nodes = [
        (len(node) - len(node.lstrip(" :+-")), node)
        for node in search_plan.splitlines()
    ] + [(0, "")]
    shuffle_indices = [
        i
        for i, (_, node) in enumerate(plan_nodes)
        if "partitioning(" in node and "longer_block" in node
    ]
    assert shuffle_indices
    for start in shuffle_indices:
        end = next(
            i
            for i in range(start + 1, len(plan_nodes))
            if plan_nodes[i][0] <= plan_nodes[start][0]
        )
        assert not any(
            "regexp_extract_all" in node for _, node in plan_nodes[start:end]
        )
    assert spark.conf.getAll == original_conf
