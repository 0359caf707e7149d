"""Test confirmed PII spans against reference regexes, and the span model on held-out text. All values are synthetic."""

import random
import re

import pytest
from pyspark.sql.functions import col, inline

from doorstep.llm.personal_data import find_personal_data
from doorstep.llm.span_model import SpanModel, train_span_model
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df, generate_text
from tests.support import to_multiset, get_physical_plan, table

CARD_NUMBER = "4111 1111 1111 1111"
# Each case is (preceding context, value template with # for each digit, PII kind or None if not PII).
PII_CONTEXT_CASES = [
    ("call me on", "(###) ###-####", "phone"),
    ("phone", "###-###-####", "phone"),
    ("order", "###-###-####", None),
    ("it is", "+44 ## #### ####", "phone"),
    ("call on", "20##-0#-1#", None),
    ("my SSN is", "###-##-####", "national_id"),
    ("serial", "###-##-####", None),
    ("write to", "nobody# [at] example [dot] org", "email"),
    ("a sum of", "##########", None),
]


def create_annotated_df(spark, seeds):
    rows = []
    for seed in seeds:
        rng = random.Random(seed)
        context, template, kind = rng.choice(PII_CONTEXT_CASES)
        prefix, value = f"{generate_text(seed, 6)} {context} ", re.sub(
            "#", lambda _: str(rng.randrange(10)), template
        )
        annotations = (
            [{"start": len(prefix), "end": len(prefix + value), "kind": kind}]
            if kind
            else []
        )
        rows.append((seed, f"{prefix}{value} {generate_text(-seed, 4)}", annotations))
    return table(
        spark,
        "doc_id long, text string, truth array<struct<start: int, end: int, kind: string>>",
        rows,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_span_model(create_annotated_df(spark, range(600)), col("truth"))


def test_confirmed_spans_match_brute_force_including_edge_cases(spark, model):
    rng = random.Random(1)
    fragments = [
        *"a@..+ -(1😀",
        "25",
        "256",
        "007",
        "b.c",
        "1.2.3.4",
        "x@y.z",
        "+1 555 0100",
        CARD_NUMBER,
    ]
    rows = [
        (doc_id, "".join(rng.choices(fragments, k=rng.randrange(40))))
        for doc_id in range(400)
    ]
    rows += [
        (400, "a@b.c+d@e.f 1.2.3.4.5.6.7.8"),
        (401, "9.8.7.6 x " * 3000),
        (402, "a@b" + ".c" * 20_000),
    ]
    actual = (
        find_personal_data(create_documents_df(spark, rows + EDGE_CASE_ROWS), model)
        .drop("redacted_text")
        .collect()
    )
    assert len(actual) == len(rows + EDGE_CASE_ROWS)
    confirmed = [
        (row.doc_id, span.kind, span.start, span.end)
        for row in actual
        for span in row.spans
        if span.confirmed
    ]
    assert to_multiset(confirmed) == to_multiset(
        (doc_id, *span)
        for doc_id, text in rows
        for span in brute_force.confirmed_personal_data(text)
    )


def test_model_uses_context_to_distinguish_pii_in_held_out_text(spark, model):
    held_out_df = create_annotated_df(spark, range(600, 900))
    result_df = find_personal_data(held_out_df, model)
    spans = result_df.select("doc_id", inline("spans")).collect()
    expected = set(held_out_df.select("doc_id", inline("truth")).collect())
    predicted = {row[:4] for row in spans}
    assert len(expected & predicted) >= 0.97 * max(len(expected), len(predicted))
    assert sum(not row.confirmed for row in spans) > 100 and all(
        0 <= row.probability <= 1 for row in spans
    )
    assert not re.search("Exchange|Python|Arrow|UDF", get_physical_plan(result_df))


def test_trains_on_rule_based_labels_without_annotations(spark):
    model = train_span_model(create_annotated_df(spark, range(600)))
    result_df = find_personal_data(
        create_documents_df(
            spark, [(1, "fax 555-010-0199"), (2, "invoice 555-010-0199")]
        ),
        model,
    )
    assert [row.redacted_text for row in result_df.collect()] == [
        "fax [PHONE]",
        "invoice 555-010-0199",
    ]


def test_redacts_overlapping_spans_once_and_preserves_other_text(spark):
    cases = {
        f"😀 a@b.co, {CARD_NUMBER}\n": "😀 [EMAIL], [CARD]\n",
        "+1 10.20.30.40 55 x": "[PHONE] x",
        "": "",
        None: None,
    }
    result_df = find_personal_data(
        create_documents_df(spark, list(enumerate(cases))), SpanModel()
    )
    assert [row.redacted_text for row in result_df.collect()] == list(cases.values())


def test_model_trained_on_empty_corpus_distinguishes_pii_without_context_cues(spark):
    pii_cases = {
        "Ask Sam, (202) 555-0143, about it": "Ask Sam, [PHONE], about it",
        "Erreichbar unter 020 7946 0958.": "Erreichbar unter [PHONE].",
        "202.555.0143 after six": "[PHONE] after six",
        "my cell is 2025550143": "my cell is [PHONE]",
        "filed as 987-65-4321 last year": "filed as [NATIONAL_ID] last year",
        "from 2001:db8:85a3::8a2e:370:7334 twice": "from [IP] twice",
        "or kim.lee (AT) example (DOT) net": "or [EMAIL]",
        "paid with 4012.8888.8888.1881": "paid with [CARD]",
    }
    non_pii_texts = [
        "a debt of 8 250 000 000 euros",
        "pi is 3.141592653",
        "at 1700000000 seconds",
        "tracking 202-555-0143",
        "on 2021-11-30 09:15:42",
        "the years 1914-1918",
        "in 978-3-16-148410-0",
    ]
    model = train_span_model(create_documents_df(spark, []))
    result_df = find_personal_data(
        create_documents_df(spark, list(enumerate([*pii_cases, *non_pii_texts]))), model
    )
    assert [row.redacted_text for row in result_df.collect()] == [
        *pii_cases.values(),
        *non_pii_texts,
    ]


def test_empty_annotations_return_default_model_and_empty_input_returns_no_rows(spark):
    assert train_span_model(create_annotated_df(spark, []), col("truth")) == SpanModel()
    assert (
        find_personal_data(create_documents_df(spark, []), SpanModel()).collect() == []
    )
