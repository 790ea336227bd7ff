"""Tests for secret scanning. All credentials are synthetic and grant no access."""

import hashlib
import random
import re

from meterflow.llm import queries
from meterflow.llm.secret_scan import BASE_KINDS, scan_secrets
from tests.llm.corpora import read_sample_rows, create_df, with_colliding_columns

FILES_SCHEMA = "doc_id long, text string, owner string, repository string"


def find_reference_spans(text: str) -> list[tuple]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text, re.I | re.A)
        if len(match[2]) >= 6
    ]
    spans += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 20
    ]
    spans += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_findings(spark, rows: list[tuple]) -> list:
    files_df = with_colliding_columns(create_df(spark, rows, FILES_SCHEMA))
    return scan_secrets(
        files_df, owner_col="owner", repository_col="repository"
    ).collect()


def make_fake_secret(seed: str) -> str:
    return "aZ3" + "".join(random.Random(seed).choices("ghjkmnpqGHJKMNPQ2345", k=27))


def test_base_spans_match_reference_regex_code_point_offsets(spark):
    fragments = [
        "PassWord",
        "api_key",
        "apikey",
        "toKen",
        "ſecret",
        "token",
        "=",
        ": ",
        " = '",
        '"',
        "abcde",
        "f",
        "😀",
    ]
    fragments += ["AKIA", "A" * 15, "7", "0123456789a", "0123456789abc", " ", "\n"]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(200)] + [
        "é " * 500_000 + "secret=at-the-end"
    ]
    findings_by_doc = dict(
        collect_findings(spark, [(n, text, "o", "r") for n, text in enumerate(texts)])
    )
    spans = [
        [
            tuple(finding)[:3]
            for finding in findings_by_doc[n]
            if finding.kind in BASE_KINDS
        ]
        for n in range(len(texts))
    ]
    assert spans == list(map(find_reference_spans, texts))
    assert {span[0] for row in spans for span in row} == set(BASE_KINDS)


def test_ownership_distinguishes_examples_from_leaks(strained_spark):
    locations_by_secret = {
        make_fake_secret("famous"): [(f"owner {n % 40}", "site") for n in range(120)],
        make_fake_secret("template"): [
            (f"owner {n % 2}", f"repository {n}") for n in range(20)
        ],
        make_fake_secret("leak"): [("one", f"repository {n}") for n in range(30)],
        make_fake_secret("forked"): [("one", "app"), (None, "app"), (None, "app")],
        "change_me": [("one", None)],
    }
    rows = [
        (n, f"token={secret}", *location)
        for n, secret in enumerate(locations_by_secret)
        for location in locations_by_secret[secret]
    ]
    verdicts_by_doc = {
        doc_id: [
            (finding.kind, finding.owners, finding.repositories, finding.verdict)
            for finding in findings
        ]
        for doc_id, findings in collect_findings(strained_spark, rows)
    }
    assert verdicts_by_doc == {
        0: [("assign", 40, 40, "example")],
        1: [("assign", 2, 20, "example")],
        2: [("assign", 1, 30, "live"), ("opaque", 1, 30, "live")],
        3: [("assign", 2, 2, "shared")],
        4: [("assign", 1, 1, "placeholder")],
    }


def test_extended_patterns_add_live_spans_and_edge_case_rows_are_preserved(spark):
    short_secret = make_fake_secret("short")[:20]
    private_key = f"-----BEGIN TEST PRIVATE KEY-----\n{short_secret}\n{short_secret[::-1]}\n-----END TEST PRIVATE KEY-----"
    text = f"ghp_{short_secret} db://me:{short_secret[:9]}@host eyJ{short_secret}.{short_secret}.{short_secret} {private_key} db://me:${{PASSWORD}}@host"
    rows = [
        (1, text, None, None),
        (2, None, "a", "b"),
        (2, None, "a", "b"),
        (None, "", "a", "b"),
    ]
    assert sorted(
        (str(doc_id), [f.kind for f in findings])
        for doc_id, findings in collect_findings(spark, rows)
    ) == [
        ("1", ["prefixed", "url_password", "web_token", "private_key"]),
        ("2", []),
        ("2", []),
        ("None", []),
    ]
    assert collect_findings(spark, []) == []


def test_sample_document_digests_match_reference_regex(spark, medium_dir):
    results_by_doc = {
        row.doc_id: row for row in queries.secret_findings(spark, medium_dir).collect()
    }
    for doc_id, text in read_sample_rows(medium_dir, "documents", "doc_id", "text"):
        spans, row = find_reference_spans(text), results_by_doc[doc_id]
        assert [row.n_assign, row.n_access, row.n_hex] == [
            sum(s[0] == kind for s in spans) for kind in BASE_KINDS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(
                ",".join("{}:{}:{}".format(*s) for s in spans).encode()
            ).hexdigest()
        )
    assert any(row.n_live for row in results_by_doc.values())
