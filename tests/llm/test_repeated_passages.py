import hashlib
import re
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs

from meterflow.llm import collection_bwt, queries
from meterflow.llm.arrays import lengths_to_offsets
from meterflow.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    get_executed_plan,
    generate_text,
    perturb_text,
    read_sample_rows,
    create_df,
    with_colliding_columns,
)


def brute_force_repeated_passages(rows: list[tuple], width: int) -> list[tuple]:
    texts = sorted(
        (2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    )
    first_doc_ids, results = {}, []
    for doc_id, data in texts:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if first_doc_ids.setdefault(data[start : start + width], doc_id) < doc_id:
                removal_mask[start : start + width] = b"\1" * width
        spans = [match.span() for match in re.finditer(b"\1+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(
                    byte
                    for byte, is_removed in zip(data, removal_mask)
                    if not is_removed
                ),
            )
        )
    return sorted(results)


@settings(max_examples=60, deadline=None)
@given(
    strings=st.lists(
        st.text("ab\0é", max_size=14).map(str.encode), min_size=1, max_size=8
    ),
    chunk_size=st.integers(1, 40),
)
def test_bwt_and_lcp_array_match_sorted_suffixes(tmp_path_factory, strings, chunk_size):
    spill_dir = tmp_path_factory.mktemp("columns")
    data = np.frombuffer(b"".join(strings), np.uint8)
    offsets = lengths_to_offsets(list(map(len, strings)))
    symbols, lcp = collection_bwt.build_bwt(
        data, offsets, fs.LocalFileSystem(), str(spill_dir), chunk_size
    )
    suffixes = sorted(
        (
            text[start:],
            (-len(text), index),
            text[start - 1] if start else collection_bwt.START_SYMBOL,
        )
        for index, text in enumerate(strings)
        for start in range(len(text) + 1)
    )
    assert symbols.tolist() == [symbol for _, _, symbol in suffixes]
    assert lcp.tolist() == [0] + [
        len(commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert not list(spill_dir.iterdir())


@pytest.mark.parametrize(
    ("width", "options"),
    [
        (50, {}),
        (50, {"crowd": 3, "block_bytes": 30_000, "collection_bytes": 20_000}),
        (9, {"crowd": 20}),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, width, options):
    passage = generate_text("passage", 60)
    edge_text = generate_text("edge", 30).replace("é", "e")
    long_text = generate_text("long", 30_000)
    rows = [
        (100 + n, f"{generate_text(n, 5)} {passage} {generate_text(-n, 4)}")
        for n in range(1, 25)
    ]
    rows += [(200 + n, perturb_text(passage, n, 3)) for n in range(8)]
    rows += [
        (1, edge_text),
        (2, f"#{edge_text[:49]}#"),
        (3, f"%{edge_text[60:110]}%"),
        (4, edge_text[:50] + edge_text[100:150]),
        (5, edge_text[:30]),
    ]
    rows += [
        (6, edge_text[30:70]),
        (7, generate_text("twice", 20) * 2),
        (8, "é" * 300),
        (9, "è" + "é" * 25),
        (-1, "a" * 500),
    ]
    rows += [
        (10, None),
        (11, ""),
        (None, edge_text),
        (12, generate_text("same", 20)),
        (12, generate_text("same", 20)),
        (13, "a" * 50),
    ]
    rows += [(14, long_text), (15, long_text[-300:])]
    result_rows = remove_repeated_passages(
        with_colliding_columns(create_df(spark, rows)), min_bytes=width, **options
    ).collect()
    actual = [
        (
            2**63 if doc_id is None else doc_id,
            n,
            list(map(tuple, spans)),
            bytes(retained),
        )
        for doc_id, n, spans, retained in result_rows
    ]
    assert sorted(actual) == brute_force_repeated_passages(rows, width)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(create_df(spark, [])).collect() == []


def test_sample_documents_match_brute_force_with_single_scan(spark, small_dir):
    result_df = queries.deduplicated_passages(spark, small_dir).drop("spans")
    assert sorted(map(tuple, result_df.collect())) == [
        (
            doc_id,
            size,
            size - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, size, spans, retained in brute_force_repeated_passages(
            read_sample_rows(small_dir, "documents", "doc_id", "text"), 50
        )
    ]
    assert get_executed_plan(result_df).count("FileScan") == 1
