"""Secret scanning that separates leaked credentials from example values by how widely they occur.

Regex detectors extract candidates. A value found under many owners or in many repositories was copied from
documentation or a template; a random-looking value with a single owner is probably live. Only hashes of the
values leave the scanning tasks.
"""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from meterflow.llm.columns import sanitize_text
from meterflow.operators.joins import join_lookup
from meterflow.storage import checkpoint_table


@dataclass(frozen=True)
class Detector:
    """A regex detector. A match is a candidate if its value (last group, else whole match) meets ``min_length``."""

    kind: str
    pattern: str
    min_length: int = 1


# Matches from these detectors are always reported, regardless of verdict.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    Detector("access", r"AKIA[A-Z0-9]+", 20),
    Detector("hex", r"[0-9a-f]{24,}"),
)
# These detectors match more broadly, so their matches are reported only if classified as live.
EXTENDED_DETECTORS = (
    Detector(
        "prefixed",
        r"\b(?:gh[oprsu]_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza)[\w-]{20,}",
    ),
    Detector("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{8,}"),
    Detector("url_password", r"://[^\s/:@]++:([^\s/@]++)@", 8),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]++)-----END [A-Z ]+-----",
        40,
    ),
    Detector(
        "opaque",
        r"(?<![A-Za-z0-9+])(?=[A-Za-z0-9+]{24})(?=[A-Za-z+]*+\d)(?=[a-z0-9+]*+[A-Z])(?=[A-Z0-9+]*+[a-z])"
        r"[A-Za-z0-9+/]+={0,2}",
    ),
)
BASE_KINDS = tuple(detector.kind for detector in BASE_DETECTORS)

# Substrings that indicate a placeholder value.
_PLACEHOLDER_PATTERN = re.compile(
    r"example|sample|dummy|placeholder|change_?me|redacted|your|x{4}|1234567|abcdefg|[$<{]",
    re.I,
)
_MIN_ENTROPY_BITS = 2.5

_CANDIDATES_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "digest": pa.string(),
            "random": pa.bool_(),
        }
    )
)


def scan_secrets(
    docs: DataFrame,
    *,
    owner_col: str,
    repository_col: str,
    example_owners: int = 3,
    example_repositories: int = 20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id and its ``findings``, ordered by start offset and then by detector.

    A finding has a ``kind``, the ``start`` and exclusive ``end`` of the whole match in code points, the SHA-256
    ``digest`` of its value, the counts of distinct ``owners`` and ``repositories`` with that value across the
    corpus, and a ``verdict``:

    * ``example``: found under at least ``example_owners`` owners, or under multiple owners in at least
      ``example_repositories`` repositories;
    * ``placeholder``: below those thresholds, but not random-looking;
    * ``live``: random-looking with a single owner, in any number of repositories;
    * ``shared``: random-looking with a few owners.

    Null text has no findings. All null owners count as one owner, and an owner's null repositories as one
    repository. Duplicate rows and rows with a null id each get an output row, and duplicates do not inflate the
    counts. Other columns are ignored, and empty input returns an empty result.
    """
    scanned = checkpoint_table(
        docs.select(
            col(id_col).alias("id"),
            col(owner_col).cast("string").alias("owner"),
            col(repository_col).cast("string").alias("repository"),
            _extract_candidates(sanitize_text(text_col)).alias("candidates"),
        ).withColumn("row", monotonically_increasing_id())
    )
    candidates = scanned.select("*", posexplode("candidates")).select(
        "row", "owner", "repository", "pos", "col.*"
    )
    is_widespread = (col("owners") >= example_owners) | (
        (col("owners") > 1) & (col("repositories") >= example_repositories)
    )
    verdict = (
        when(is_widespread, "example")
        .when(~col("random"), "placeholder")
        .when(col("owners") == 1, "live")
        .otherwise("shared")
    )
    finding = struct(
        "kind", "start", "end", "digest", "owners", "repositories", "verdict"
    ).alias("finding")
    findings = (
        join_lookup(
            candidates,
            checkpoint_table(_count_owners_and_repositories(candidates)),
            ["digest"],
        )
        .withColumn("verdict", verdict)
        .where(col("kind").isin(*BASE_KINDS) | (col("verdict") == "live"))
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("pos", finding)))["finding"].alias(
                "findings"
            )
        )
    )
    return scanned.join(findings, "row", "left").select(
        col("id").alias(id_col), coalesce("findings", array()).alias("findings")
    )


def _count_owners_and_repositories(candidates: DataFrame) -> DataFrame:
    """Count distinct owners and repositories per digest, aggregating in stages to avoid skew on common values."""
    occurrences = candidates.select("digest", "owner", "repository").distinct()
    by_owner = occurrences.groupBy("digest", "owner").count()
    return by_owner.groupBy("digest").agg(
        F.count("*").alias("owners"), F.sum("count").alias("repositories")
    )


def _extract_candidates(text: Column) -> Column:
    @arrow_udf(from_arrow_type(_CANDIDATES_TYPE))
    def find_candidates(texts: pa.Array) -> pa.Array:
        matches = [
            sorted(_iter_matches(text.as_py()), key=lambda match: match["start"])
            for text in texts
        ]
        return pa.array(matches, _CANDIDATES_TYPE)

    return find_candidates(text)


def _iter_matches(text: str) -> Iterator[dict]:
    for detector in BASE_DETECTORS + EXTENDED_DETECTORS:
        for match in re.finditer(detector.pattern, text, re.ASCII):
            value = match[match.lastindex or 0]
            if len(value) >= detector.min_length:
                yield {
                    "kind": detector.kind,
                    "start": match.start(),
                    "end": match.end(),
                    "digest": hashlib.sha256(value.encode()).hexdigest(),
                    "random": _looks_random(value),
                }


def _looks_random(value: str) -> bool:
    """Return whether a value mixes character classes, meets the entropy threshold and has no placeholder marker."""
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    num_classes = sum(
        any(map(predicate, value))
        for predicate in (str.islower, str.isupper, str.isdigit)
    )
    return (
        num_classes > 1
        and entropy >= _MIN_ENTROPY_BITS
        and not _PLACEHOLDER_PATTERN.search(value)
    )
