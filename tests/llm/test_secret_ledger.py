"""Tests for secret scanning and the scan ledger. All credentials here are fake and grant no access."""

from dataclasses import replace
from pathlib import Path

from doorstep.llm.secret_ledger import read_ledger, scan_secrets
from doorstep.llm.secret_rules import FORMAT_RULES, GENERIC_RULES
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df
from tests.support import to_multiset, table

ASSIGNED = "password = 'made-up-value'"
ACCESS_KEY = "AKIA" + "MADEUP12345678"
FAKE_SECRET_BODY = "MadeUp0123456789qrstuvwxyzQRSTUVWXYZ"


def test_generic_rules_match_reference_patterns_with_edge_case_rows(spark, tmp_path):
    texts = [
        f'😀 "API_KEY": "{"0f" * 10}", {ACCESS_KEY} {ACCESS_KEY[:-1]}',
        "token=elevenchars secret=token=twelve+chars ſecret=not-in-ascii-case",
        f"{'a' * 15} {'b' * 16} {'C' * 16} passwd :\nnot-on-this-line",
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    scan_results = scan_secrets(
        create_documents_df(spark, rows), str(tmp_path / "ledger"), rules=GENERIC_RULES
    ).collect()
    actual = [
        (row.path.doc_id, *[(span.kind, span.start, span.end) for span in row.findings])
        for row in scan_results
    ]
    assert to_multiset(actual) == to_multiset(
        (doc_id, *brute_force.generic_secrets(text)) for doc_id, text in rows
    )


def test_format_rules_detect_secrets_and_ignore_placeholders():
    samples = {
        "private_key": f"-----BEGIN RSA PRIVATE KEY-----\n{FAKE_SECRET_BODY}\n-----END RSA PRIVATE KEY-----",
        "jwt": f"eyJ{FAKE_SECRET_BODY}.eyJ{FAKE_SECRET_BODY}.{FAKE_SECRET_BODY}",
        "github_token": f"ghp_{FAKE_SECRET_BODY}",
        "slack_token": f"xoxb-{FAKE_SECRET_BODY}",
        "google_api_key": f"AIza{FAKE_SECRET_BODY[:35]}",
        "url_password": "://reader:made-up@",
        "bearer": f"Bearer {FAKE_SECRET_BODY}",
    }
    for rule in FORMAT_RULES:
        assert rule.spans(f"é {samples[rule.kind]} !") == [
            (2, 2 + len(samples[rule.kind]))
        ]
        assert not rule.spans(
            f"ghp_{'x' * 36} Bearer {'x' * 30} https://user:******@example.com {'eyJ' * 50_000}"
        )


def test_scans_only_new_blob_and_rule_version_pairs(spark, tmp_path):
    ledger_path = str(tmp_path / "ledger")
    history = [
        ("app.cfg", 1, ASSIGNED),
        *[("copy.cfg", commit, ASSIGNED) for commit in range(50)],
    ]

    def run_scan(rules):
        versions_df = table(spark, "file string, commit int, text string", history)
        scan_results = scan_secrets(
            versions_df, ledger_path, ["file", "commit"], rules
        ).collect()
        assert len(scan_results) == len(history)
        pair_count = sum(
            len(row.rule_versions) for row in read_ledger(spark, ledger_path).collect()
        )
        return (
            to_multiset(
                (row.path.file, span.kind)
                for row in scan_results
                for span in row.findings
            ),
            pair_count,
        )

    assignment_findings = {("app.cfg", "assign"): 1, ("copy.cfg", "assign"): 50}
    assert (
        run_scan(GENERIC_RULES) == run_scan(GENERIC_RULES) == (assignment_findings, 3)
    )
    history.append(("app.cfg", 2, ACCESS_KEY))
    assert run_scan(GENERIC_RULES) == (
        {**assignment_findings, ("app.cfg", "access"): 1},
        6,
    )
    assert run_scan([replace(GENERIC_RULES[0], min_length=20), *GENERIC_RULES[1:]]) == (
        {("app.cfg", "access"): 1},
        8,
    )

    read_ledger(spark, ledger_path).write.mode("append").parquet(ledger_path)
    assert run_scan(GENERIC_RULES) == (
        {**assignment_findings, ("app.cfg", "access"): 1},
        16,
    )
    assert not any(
        b"MADEUP" in file.read_bytes() for file in Path(ledger_path).iterdir()
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        scan_secrets(create_documents_df(spark, []), str(tmp_path / "ledger")).collect()
        == []
    )
