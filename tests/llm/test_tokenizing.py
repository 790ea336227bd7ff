import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from meterflow.llm import queries, tokenizing
from meterflow.llm.arrays import GOLDEN_GAMMA, mix64
from tests.llm.corpora import (
    preserves_colliding_columns,
    generate_text,
    read_sample_rows,
    create_df,
    with_colliding_columns,
)

FRAGMENT_STRATEGY = st.sampled_from(
    [
        " ",
        "   ",
        "the",
        "ing",
        "information",
        "-" * 70,
        "ab" * 40,
        "\n",
        "é",
        "梦",
        "😀",
        "\0",
        "<s>",
    ]
)
TEXT_STRATEGY = st.lists(FRAGMENT_STRATEGY, max_size=8).map("".join)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizing.load_vocabulary()


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(
        str(Path(os.environ["TOKENIZER_DIR"], tokenizing.DEFAULT_MODEL))
    )


def naive_bpe_encode(processor, text: str, key: int, dropout: float) -> list[int]:
    """Encode text with a reference BPE-dropout implementation that rescans all adjacent pairs before each merge."""
    symbols = list(enumerate(f" {text}".replace(" ", "▁"))) if text else []
    while True:
        candidates = []
        for index, ((start, left), (_, right)) in enumerate(zip(symbols, symbols[1:])):
            piece_id = processor.piece_to_id(left + right)
            random_value = (
                mix64(
                    np.array(
                        [(key + start * int(GOLDEN_GAMMA)) % 2**64 ^ piece_id],
                        np.uint64,
                    )
                )[0]
                / 2**64
            )
            if piece_id != processor.unk_id() and random_value >= dropout:
                candidates.append(
                    (-processor.get_score(piece_id), index, start, left + right)
                )
        if not candidates:
            break
        _, index, start, merged = min(candidates)
        symbols[index : index + 2] = [(start, merged)]
    symbol_pieces = (
        [s] if processor.piece_to_id(s) else [f"<0x{byte:02X}>" for byte in s.encode()]
        for _, s in symbols
    )
    return [
        processor.piece_to_id(piece) for pieces in symbol_pieces for piece in pieces
    ]


@settings(max_examples=100, deadline=None)
@given(
    texts=st.lists(
        TEXT_STRATEGY | st.text().filter(lambda text: "▁" not in text),
        min_size=1,
        max_size=4,
    )
)
@example(texts=["é" + "ab" * 40, "internationalization" * 9])
def test_token_ids_match_sentencepiece_without_dropout(vocabulary, library, texts):
    assert vocabulary.encode(
        pa.array(texts), np.zeros(len(texts), np.uint64), 0
    ).to_pylist() == library.encode(texts)


@settings(max_examples=25, deadline=None)
@given(
    text=TEXT_STRATEGY,
    key=st.integers(0, 2**64 - 1),
    dropout=st.sampled_from([0.1, 0.5]),
    chunk_size=st.integers(3, 300),
)
def test_dropout_skips_only_merges_selected_by_hash(
    vocabulary, library, text, key, dropout, chunk_size
):
    ids = vocabulary.encode(
        pa.array(["another text", text]),
        np.array([5, key], np.uint64),
        dropout,
        chunk_size,
    )
    assert ids[1].as_py() == naive_bpe_encode(library, text, key, dropout)


@settings(max_examples=100, deadline=None)
@given(text=TEXT_STRATEGY | st.text() | st.text(" ▁a"), dropout=st.floats(0, 1))
def test_any_text_decodes_losslessly_with_vocabulary_and_sentencepiece(
    vocabulary, library, text, dropout
):
    ids = vocabulary.encode(pa.array([text]), np.ones(1, np.uint64), dropout)
    assert vocabulary.decode(ids).to_pylist() == [text.encode()]
    assert library.decode(ids[0].as_py()) == text


def test_segmentation_depends_on_seed_and_key_but_not_partitioning(spark, vocabulary):
    docs_df = create_df(
        spark, [(doc_id, generate_text("same", 80)) for doc_id in range(6)]
    )

    def collect_token_ids(df, **options) -> list[tuple]:
        return [
            tuple(row.token_ids)
            for row in sorted(
                tokenizing.encode_texts(df, vocabulary, **options).collect()
            )
        ]

    baseline = collect_token_ids(docs_df)
    assert baseline == collect_token_ids(docs_df.repartition(3))
    assert len({*baseline, *collect_token_ids(docs_df, seed=1)}) == 12
    assert (
        len(collect_token_ids(docs_df, dropout=0)[0])
        < len(baseline[0])
        < len(collect_token_ids(docs_df, dropout=0.6)[0])
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    rows = [
        (1, None),
        (2, ""),
        (3, "  "),
        (None, "no id"),
        (4, "▁ 😀"),
        (4, "▁ 😀"),
        (5, generate_text("long", 60_000)),
    ]
    docs_df = with_colliding_columns(create_df(spark, rows)).withColumns(
        {"token_ids": lit(0), "original": col("text")}
    )
    decoded_rows = tokenizing.decode_tokens(
        tokenizing.encode_texts(docs_df, vocabulary), vocabulary
    ).collect()
    assert [(row.doc_id, row.text) for row in decoded_rows] == rows
    assert [row.token_ids for row in decoded_rows[:2]] == [None, []]
    assert all(
        row.lossless and preserves_colliding_columns(row) for row in decoded_rows
    )
    assert tokenizing.encode_texts(create_df(spark, []), vocabulary).collect() == []


def test_invalid_token_ids_decode_to_replacement_characters(spark, vocabulary, library):
    ids = [
        library.bos_id(),
        *library.encode("ok"),
        None,
        -1,
        10**6,
        library.piece_to_id("<0xFF>"),
        library.eos_id(),
    ]
    decoded_df = tokenizing.decode_tokens(
        create_df(spark, [(ids,)], "token_ids array<int>"), vocabulary
    )
    assert decoded_df.first().text == "ok" + "�" * 4


def test_sample_documents_round_trip(spark, small_dir, library):
    decoded_texts = {
        row.doc_id: library.decode(row.token_ids)
        for row in queries.dropout_tokens(spark, small_dir).collect()
    }
    assert decoded_texts == dict(
        read_sample_rows(small_dir, "documents", "doc_id", "text")
    )
