import re
import time
from itertools import combinations, product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from meterflow.llm import fuzzy_lines, simhash
from meterflow.llm.fuzzy_lines import is_similar, dedup_lines, normalise
from tests.llm.corpora import (
    preserves_colliding_columns,
    generate_text,
    perturb_text,
    find_connected_components,
    create_df,
    with_colliding_columns,
    generate_words,
)
from tests.test_hot_keys import capture_job_plans


def edit_distance(left: str, right: str) -> int:
    right_chars = np.array(list(right))
    offsets = np.arange(len(right) + 1)
    row = offsets
    for char in left:
        row = np.r_[
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char))
        ]
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def alike(left: str, right: str, percent: int) -> bool:
    return 100 * edit_distance(left, right) <= (100 - percent) * max(
        len(left), len(right)
    )


def compute_signature_bits(spark, lines: list[str]) -> np.ndarray:
    """Compute reference SimHash signatures by a per-bit majority vote over each line's distinct word hashes."""
    vocabulary_df = create_df(
        spark, [(word,) for word in set(" ".join(lines).split())], "word string"
    )
    hashes = vocabulary_df.selectExpr(
        "word", *(f"xxhash64({seed}, hash(word) & 1048575)" for seed in range(4))
    ).collect()
    bits_by_word = {
        word: [part >> bit & 1 for part in parts for bit in range(63)]
        for word, *parts in hashes
    }
    return np.array(
        [
            np.mean([bits_by_word[word] for word in set(line.split())], axis=0) > 0.5
            for line in lines
        ]
    )


def collect_retained_ids(spark, lines: list[str], **options) -> set[int]:
    return {
        row.doc_id
        for row in dedup_lines(
            create_df(spark, enumerate(lines)), drop_emptied=True, **options
        ).collect()
    }


def test_normalise_keeps_only_lowercase_letters_digits_and_single_spaces(spark):
    lines_df = create_df(
        spark, [("  Héllo,   WORLD -- 42!\r",), ("*** ",), ("a_b\tc",)], "line string"
    )
    assert [row[0] for row in lines_df.select(normalise(col("line"))).collect()] == [
        "héllo world 42",
        "",
        "a b c",
    ]


def test_simhash_matches_majority_vote_and_block_keys_cover_all_bits(spark):
    lines = [
        " ".join(generate_words(num_words, num_words))
        for num_words in (1, 2, 3, 10, 300)
    ] + ["a a a b"]
    signatures_df = simhash.compute_signatures(
        create_df(spark, enumerate(lines)), ["doc_id"], "text"
    )
    for (_, keys), expected_bits in zip(
        sorted(signatures_df.select("doc_id", simhash.pigeonhole_keys(7)).collect()),
        compute_signature_bits(spark, lines),
    ):
        assert [
            key >> 5 + bit & 1 for key in keys for bit in range(36)
        ] == expected_bits.tolist()


def test_edit_similarity_is_exact_for_short_and_long_lines(spark):
    long_line = " ".join(generate_words("long", 300))
    pairs = [
        ("abcdefghij", "abcdefghxy"),
        ("abcdefghij", "abcdefgxyz"),
        ("ab cd ef gh", "b cd ef g"),
        ("a", "a b c"),
    ]
    pairs += [
        (long_line, variant)
        for variant in (
            "new " + long_line,
            perturb_text(long_line, 1, 50),
            perturb_text(long_line, 1, 90),
            long_line[380:],
        )
    ]
    result_df = create_df(spark, pairs, "one string, other string").select(
        is_similar(col("one"), col("other"), 0.8)
    )
    assert [row[0] for row in result_df.collect()] == [
        alike(*pair, 80) for pair in pairs
    ]


def test_dedup_matches_brute_force_when_large_buckets_are_split(strained_spark):
    bases = [" ".join(generate_words(("base", n), 40)) for n in range(2)]
    permuted = [
        " ".join(np.random.default_rng(n).permutation(bases[0].split()))
        for n in range(3)
    ]
    lines = [perturb_text(bases[n % 2], n, 1 + n % 3) for n in range(70)] + bases * 5
    lines += (
        permuted
        + [perturb_text(line, n, 1) for line in permuted for n in range(3)]
        + generate_words("lone", 8)
    )
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if alike(lines[a], lines[b], 93)
    ]
    retained_ids = set(find_connected_components(range(len(lines)), edges).values())

    docs_df = create_df(
        strained_spark,
        [(n, "\n".join(lines[n : n + 4])) for n in range(0, len(lines), 4)],
    )
    actual = dedup_lines(docs_df, min_similarity=0.93, blocks=12, tile_rows=4).collect()
    assert dict(actual) == {
        n: "\n".join(lines[i] for i in range(n, n + 4) if i in retained_ids)
        for n in range(0, 100, 4)
    }
    assert 12 < len(retained_ids) < 70


@pytest.mark.parametrize(
    ("percent", "options"), [(80, {}), (55, {"min_similarity": 0.55, "tile_rows": 2})]
)
def test_dedup_matches_all_pairs_comparison(spark, percent, options):
    # Synthetic corruptions use evenly spaced edits, just above and just below the similarity threshold.
    lines = []
    for num_words, edit, extra_edits in product(
        (1, 2, 3, 8, 25), ("𐐨", "", "{}ß"), (0, 1)
    ):
        base = " ".join(generate_words((num_words, edit, extra_edits), num_words))
        num_edits = (
            len(base) * (100 - percent) // (percent if "{}" in edit else 100)
            + extra_edits
        )
        positions = {i * len(base) // num_edits for i in range(num_edits)}
        lines += [
            base,
            "".join(
                edit.format(char) if pos in positions else char
                for pos, char in enumerate(base)
            ),
        ]
    for seed in range(5):
        base = " ".join(generate_words(("reworded", seed), 20))
        lines += [
            base,
            perturb_text(base, seed, 3),
            base[len(base) * (100 - percent) // 100 :],
        ]
    lines = [" ".join(line.split()) for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(range(len(lines)), 2)
        if alike(lines[a], lines[b], percent)
    ]
    assert len(edges) > 20
    assert collect_retained_ids(spark, lines, **options) == set(
        find_connected_components(range(len(lines)), edges).values()
    )


def test_batched_tile_search_finds_all_duplicates(spark):
    # Synthetic corruptions change the first letter of most words so that SimHash misses the near-duplicates.
    bases = [
        " ".join(generate_words(("batched", i), 20))[:60].strip() for i in range(40)
    ]
    lines = bases + [re.sub(r"\b\w", "ß", base, count=11) for base in bases]
    results = []

    def run_dedup():
        results.append(
            dedup_lines(
                create_df(spark, enumerate(lines)), drop_emptied=True, tile_rows=1
            )
        )
        return results[0]

    partition_counts = re.findall(
        r"partitioning\(longer_block#.*, (\d+)\), REPARTITION_BY_NUM",
        "".join(capture_job_plans(run_dedup)),
    )
    assert 64 < max(map(int, partition_counts)) <= 128
    assert {row.doc_id for row in results[0].collect()} == set(range(len(bases)))


def test_upstream_shuffle_files_are_cleaned_up_before_search(spark, monkeypatch):
    local_dirs = [
        Path(str(local_dir))
        for local_dir in spark._jsc.env().blockManager().diskBlockManager().localDirs()
    ]

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in local_dir.glob("*/shuffle_*.data")
        }

    def fake_search(groups_df, *_):
        deadline = time.monotonic() + 5
        while list_shuffle_files() - existing_files and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - existing_files
        return groups_df

    monkeypatch.setattr(fuzzy_lines, "_completed_groups", fake_search)
    docs_df = create_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    )
    existing_files = list_shuffle_files()
    original_conf = spark.conf.getAll
    dedup_lines(docs_df)
    assert spark.conf.getAll == original_conf


def test_lines_are_normalised_once_and_stored_as_zstd_parquet(spark, monkeypatch):
    input_files = []

    def fake_search(groups_df, texts_df, *_):
        input_files.extend(texts_df.inputFiles())
        return groups_df

    monkeypatch.setattr(fuzzy_lines, "_completed_groups", fake_search)
    docs_df = create_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(20)]
    )
    assert (
        sum(
            "lower(" in plan for plan in capture_job_plans(lambda: dedup_lines(docs_df))
        )
        == 1
    )
    assert input_files and all(path.endswith(".zstd.parquet") for path in input_files)


def test_handles_edge_case_rows_and_preserves_columns(spark):
    long_line = generate_text("long", 30_000)
    repeated_line = generate_text("own", 9)
    rows = [
        (2, f"All rights reserved.\n\n---\n{repeated_line}\n{repeated_line}\n"),
        (3, "ALL  rights, reserved\r\n---"),
        (None, "all rights reserved\nOnly here"),
        (4, None),
        (5, ""),
        (6, "Twice the same row"),
        (6, "Twice the same row"),
        (7, long_line),
        (8, f"Inserted {perturb_text(long_line, 0, 2)}\nThe end"),
        (
            9,
            "Copyright 2023 by the publisher\nCopyright 2024 by the publisher\n10 20\n10 30\n10 45",
        ),
    ]
    docs_df = with_colliding_columns(create_df(spark, rows)).withColumn(
        "gone", lit("replaced")
    )
    actual = dedup_lines(docs_df, drop_emptied=True, removed_col="gone").collect()
    assert sorted(
        ((row.doc_id or 99, row.text, row.gone) for row in actual),
        key=lambda row: row[0],
    ) == [
        (2, f"All rights reserved.\n\n---\n{repeated_line}\n", 1),
        (4, None, 0),
        (5, "", 0),
        (6, "Twice the same row", 0),
        (6, "Twice the same row", 0),
        (7, long_line, 0),
        (8, "The end", 1),
        (9, "Copyright 2023 by the publisher\n10 20\n10 45", 2),
        (99, "Only here", 1),
    ]
    assert all(map(preserves_colliding_columns, actual))


def test_huge_lines_with_same_vocabulary_in_different_order_are_not_candidates(spark):
    lines = [
        " ".join(np.random.default_rng(seed).choice(generate_words("few", 20), 100_000))
        for seed in range(2)
    ]
    signatures_df = simhash.compute_signatures(
        create_df(spark, enumerate(lines)), ["doc_id"], "text"
    )
    (left_keys,), (right_keys,) = signatures_df.select(
        simhash.pigeonhole_keys(8)
    ).collect()
    assert set(left_keys).isdisjoint(right_keys)


def test_removes_long_near_duplicates_regardless_of_length(spark):
    lines = []
    for max_length in (4000, 8000, 28_000):
        base = (
            " ".join(generate_words(max_length, max_length // 5))
            .replace("é", "e")[: max_length - 2]
            .strip()
        )
        lines += [base, f"inserted {base}"]
    long_line = " ".join(generate_words("edited", 1400))
    lines += [
        long_line,
        perturb_text(long_line, 0, 140),
        " ".join(reversed(long_line.split())),
    ]
    assert collect_retained_ids(spark, lines) == {0, 2, 4, 6, 8}


def test_removes_lines_differing_only_in_numbers_regardless_of_length(spark):
    notices = [
        " ".join(generate_words(("notice", num_words), num_words))
        for num_words in (50, 55, 60, 65, 70)
    ]
    notices.append(
        " ".join(generate_words("around 250 bytes", 60)).replace("é", "e")[:232].strip()
    )
    lines = [
        f"{notice} on {d} at {h} no {n}"
        for notice in notices
        for d, h, n in ((1, 2, 3), (28, 17, 90210))
    ]
    assert collect_retained_ids(spark, lines) == set(range(0, len(lines), 2))


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(create_df(spark, [])).collect() == []
