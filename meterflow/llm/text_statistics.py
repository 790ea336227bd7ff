"""Document-level statistics that measure how closely text resembles prose, for any space-delimited language."""

import math
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

STATISTIC_NAMES = (
    "log_words",
    "word_length",
    "letter_share",
    "capital_share",
    "digit_share",
    "stop_share",
    "symbol_share",
    "plain_word_share",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "stutter_share",
    "words_per_line",
    "finished_line_share",
    "repeated_line_share",
    "compressed_share",
)

# Punctuation common in prose, and the characters that can end a sentence.
_COMMON_PUNCTUATION = ".,;:'’。、"
_SENTENCE_TERMINATORS = tuple('.?!"”。')


def text_statistics(text: Column) -> Column:
    """Return a struct with a double field for each of ``STATISTIC_NAMES``. All are 0 if the text has no words."""

    @arrow_udf(", ".join(f"{name} double" for name in STATISTIC_NAMES))
    def measure_texts(texts: pa.Array) -> pa.Array:
        matrix = np.array(
            [_compute_statistics(text.as_py() or "") for text in texts], np.float64
        ).reshape(-1, len(STATISTIC_NAMES))
        return pa.StructArray.from_arrays(
            list(np.ascontiguousarray(matrix.T)), STATISTIC_NAMES
        )

    return measure_texts(text)


def _compute_statistics(text: str) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    word_counts = Counter(words)
    type_counts = _count_character_types(text)
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    num_chars = type_counts.total()
    num_letters = type_counts["capital"] + type_counts["letter"]
    encoded = text.encode()
    stats = {
        "log_words": math.log1p(len(words)),
        "word_length": num_chars / len(words),
        "letter_share": num_letters / num_chars,
        "capital_share": type_counts["capital"] / max(num_letters, 1),
        "digit_share": type_counts["digit"] / num_chars,
        "stop_share": type_counts["stop"] / num_chars,
        "symbol_share": type_counts["symbol"] / num_chars,
        "plain_word_share": sum(map(str.isalpha, words)) / len(words),
        "short_word_share": np.count_nonzero(
            np.fromiter(map(len, words), int, len(words)) <= 3
        )
        / len(words),
        "distinct_word_share": len(word_counts) / len(words),
        "top_word_share": max(word_counts.values()) / len(words),
        "stutter_share": sum(map(str.__eq__, words, words[1:])) / len(words),
        "words_per_line": len(words) / len(lines),
        "finished_line_share": sum(
            line.endswith(_SENTENCE_TERMINATORS) for line in lines
        )
        / len(lines),
        "repeated_line_share": 1 - len(set(lines)) / len(lines),
        "compressed_share": len(zlib.compress(encoded, 1)) / len(encoded),
    }
    return [stats[name] for name in STATISTIC_NAMES]


def _count_character_types(text: str) -> Counter:
    """Count the non-whitespace characters in a text by character type."""
    code_points, counts = np.unique(
        np.frombuffer(text.encode("utf-32-le"), np.uint32), return_counts=True
    )
    type_counts = Counter()
    for character, count in zip(map(chr, code_points.tolist()), counts.tolist()):
        if character.isalpha() or unicodedata.category(character).startswith("M"):
            type_counts["capital" if character.isupper() else "letter"] += count
        elif character.isdigit():
            type_counts["digit"] += count
        elif not character.isspace():
            type_counts[
                "stop" if character in _COMMON_PUNCTUATION else "symbol"
            ] += count
    return type_counts
