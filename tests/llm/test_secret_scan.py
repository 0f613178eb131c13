"""Tests that secret detection matches a reference regex search and uses ownership to classify example and live secrets.

All credentials in this file are fake test data.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256

from tests.llm.corpora import DOCUMENTS_SCHEMA, get_executed_plan
from tests.support import collect_sorted_tuples
from touchmark.llm.queries import DOCUMENT_OWNERSHIP, secret_findings
from touchmark.llm.secret_scan import OwnershipConfig, redact_secrets, scan_secrets

FILES_SCHEMA = "doc_id long, owner string, repository string, text string"
BY_REPOSITORY = OwnershipConfig("owner", "repository")
REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 18),
    "hex": ("([0-9a-f]+)", 16),
}


def reference_spans(text: str | None) -> list[str]:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(REFERENCE_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    return [span for *_, span in spans]


def test_spans_match_reference_regex_search(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        "token=",
        "Secret : '",
        'API_KEY":',
        "toKen=",
        "AKIA",
        "Q7ZP3W1",
        "0a1b2c3d",
        " ",
        "\n",
        "é😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(300)]
    texts += [
        None,
        "token=secret: abcdefghijklmn",
        " é".join(f"{rng.getrandbits(64):016x}" for _ in range(5000)),
    ]
    rows = [(doc_id, text, None, "one", None) for doc_id, text in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS_SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    findings = secret_findings(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(findings, texts, strict=True):
        expected_spans = reference_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(REFERENCE_PATTERNS))
        ] == expected_spans
        assert row.base_sha256 == sha256(",".join(expected_spans).encode()).hexdigest()
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected_spans)
            for kind in REFERENCE_PATTERNS
        )


def test_assignment_span_includes_key_but_only_value_is_redacted(spark, tmp_path):
    docs_df = spark.createDataFrame(
        [(1, 'é token = "0123456789abcdef" secret=tooShort', None, "one", None)],
        DOCUMENTS_SCHEMA,
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_tuples(secret_findings(spark, str(tmp_path)), "spans") == [
        ("assign:2:27,hex:11:27",)
    ]
    assert collect_sorted_tuples(
        redact_secrets(docs_df, DOCUMENT_OWNERSHIP), "text"
    ) == [('é token = "[SECRET]" secret=tooShort',)]


def test_classifies_secrets_by_ownership(spark):
    locations_by_text = {
        "token=fromTheManual42": [(f"owner{n}", "site") for n in range(5)],
        "token=inEveryFork4711": [("ada", f"fork{n}") for n in range(9)],
        "token=twoPartners0815": [("ada", "app"), ("ada", "app"), ("bo", "app")],
        "token=xxxxxxxxxxxxxxx": [("ada", "app")],
        "token=ownerUnknown123": [(None, f"dump{n}") for n in range(9)],
        "key Zk3vQ8mLp2Xw9RtB6nYc4HsD": [("ada", "app")],
        "key Jd7sW1qNe5Ug0KaV8xTf3MbR": [("ada", "app"), ("bo", "app")],
        "see AbstractSingletonProxyFactoryBean2": [("ada", "app")],
        "token=threeAndNobody77": [
            (owner, f"app{n}")
            for n, owner in enumerate(["ada", "bo", "cy", None, None])
        ],
    }
    rows = [
        (doc_id, *location, text)
        for doc_id, (text, locations) in enumerate(locations_by_text.items())
        for location in locations
    ]
    scanned_df = scan_secrets(spark.createDataFrame(rows, FILES_SCHEMA), BY_REPOSITORY)
    findings_df = scanned_df.selectExpr("doc_id", "inline(secrets)").distinct()
    assert collect_sorted_tuples(
        findings_df, "doc_id", "kind", "verdict", "n_owners", "n_repositories"
    ) == [
        (0, "assign", "example", 5, 5),
        (1, "assign", "live", 1, 9),
        (2, "assign", "shared", 2, 2),
        (3, "assign", "placeholder", 1, 1),
        (4, "assign", "live", 0, 0),
        (5, "opaque", "live", 1, 1),
        (6, "opaque", "shared", 2, 2),
        (8, "assign", "shared", 3, 3),
    ]
    unredacted_df = redact_secrets(
        spark.createDataFrame(rows, FILES_SCHEMA), BY_REPOSITORY
    ).filter("text NOT LIKE '%[SECRET]'")
    assert collect_sorted_tuples(unredacted_df.select("doc_id").distinct()) == [
        (0,),
        (3,),
        (7,),
    ]


def test_redaction_merges_overlapping_spans_and_skips_examples(spark):
    example_text = "passwd=fromTheManual42"
    leaked_text = f"é😀 token='x-0123456789abcdef-y' {example_text} fedcba9876543210"
    rows = [
        (None, "ada", "app", leaked_text),
        *((n, f"owner{n}", "site", example_text) for n in range(5)),
    ]
    redacted_df = redact_secrets(
        spark.createDataFrame(rows, FILES_SCHEMA), BY_REPOSITORY
    )
    assert {text for (text,) in collect_sorted_tuples(redacted_df, "text")} == {
        example_text,
        f"é😀 token='[SECRET]' {example_text} [SECRET]",
    }


def test_edge_cases_without_secrets_are_unchanged(odd_docs, no_docs):
    redacted_df = redact_secrets(odd_docs, DOCUMENT_OWNERSHIP)
    assert "Python" not in get_executed_plan(redacted_df) and collect_sorted_tuples(
        redacted_df
    ) == collect_sorted_tuples(odd_docs)
    assert redact_secrets(no_docs, DOCUMENT_OWNERSHIP).isEmpty()
