"""Test license detection against brute-force Dice similarity with every template."""

import random
import re
import textwrap
from itertools import combinations

import pytest

from doorstep.llm.license_templates import TEMPLATES
from doorstep.llm.licenses import scan_licenses
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    replace_words,
    generate_text,
)
from tests.support import to_multiset, get_physical_plan


def bigrams(text):
    return set(brute_force.windows(re.findall(r"[^\W_]+", text.lower()), 2))


def dice_coefficient(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_pruning_bounds_preserve_all_matches(spark, threshold):
    rng, rows, expected = random.Random(1), [], []
    for doc_id, template in enumerate(TEMPLATES * 4):
        words = replace_words(
            " ".join(re.findall(r"[^\W_]+", template.text)), doc_id, doc_id % 2
        ).split()
        rows.append(
            (
                doc_id,
                " ".join(
                    words[rng.randrange(len(words) // 2) :]
                    + ["and", "so", "on"][: doc_id % 4]
                ),
            )
        )
        dice, name = max(
            (
                dice_coefficient(bigrams(rows[-1][1]), bigrams(candidate.text)),
                candidate.license,
            )
            for candidate in TEMPLATES
        )
        expected.append(
            (doc_id, name, dice) if dice >= threshold else (doc_id, None, None)
        )
    result_df = scan_licenses(create_documents_df(spark, rows), threshold=threshold)
    assert to_multiset(result_df.select("doc_id", "license", "dice")) == to_multiset(
        expected
    )


def test_detects_embedded_licenses_and_ignores_incidental_mentions(spark):
    license_text = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    license_comment = "# " + re.sub(r"\n(?=\d\.)", "\n\n", license_text).replace(
        "\n", "\n# "
    )
    cases = {
        f"{generate_text(1, 300)}\nLicensed under CC BY-NC 4.0.\n{generate_text(2, 300)}": [
            "CC-BY-NC-4.0"
        ],
        f"{generate_text(3, 50)}. RELEASED UNDER THE MIT LICENCE! {generate_text(4, 50)}": [
            "MIT"
        ],
        f"# Copyright 2020 Nobody. All rights reserved.\n#\n{license_comment}\n\n{generate_text(5, 400)}": [
            "LicenseRef-Proprietary",
            "BSD-3-Clause",
        ],
        "The courier's license was released under the condition that all rights are respected.": [],
    }
    result_df = scan_licenses(
        create_documents_df(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    )
    actual = [[match.license for match in row.matches] for row in result_df.collect()]
    assert actual == [*cases.values(), *[[]] * len(EDGE_CASE_ROWS)]
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result_df))


def test_parses_spdx_tags_and_distinguishes_restricted_from_permissive_variants(spark):
    notice = (
        "This work is licensed under a Creative Commons {} 4.0 International License."
    )
    cases = {
        notice.format("Attribution"): ("CC-BY-4.0", "permissive"),
        notice.format("Attribution-NoDerivatives"): ("CC-BY-ND-4.0", "no_derivatives"),
        "Licensed under CC BY-NC-SA 4.0.": ("CC-BY-NC-SA-4.0", "non_commercial"),
        "Released under the GNU Lesser General Public License, version 2.1.": (
            "LGPL-2.1",
            "copyleft",
        ),
        f"// SPDX-License-Identifier: GPL-2.0-or-later\n{generate_text(6, 80)}": (
            "GPL-2.0",
            "copyleft",
        ),
        "# SPDX-License-Identifier: MIT": ("MIT", "permissive"),
        "# SPDX-License-Identifier: SSPL-1.0": (None, None),
    }
    result_df = scan_licenses(create_documents_df(spark, list(enumerate(cases))))
    assert result_df.select("license", "terms").collect() == list(cases.values())


def test_detects_every_template_without_surrounding_blank_lines_regardless_of_wrapping(
    spark,
):
    prefix, suffix = (textwrap.fill(generate_text(seed, 150), 70) for seed in (7, 8))
    cases = [(template.text, template.license) for template in TEMPLATES]
    multiline_cases = [(text, name) for text, name in cases if "\n" in text]
    cases += [
        (separator.join(text.split()), name)
        for text, name in multiline_cases
        for separator in (" ", "\n", "\r\n\r\n")
    ]
    rows = [
        (doc_id, f"{prefix}\n{text}\n{suffix}")
        for doc_id, (text, _) in enumerate(cases)
    ]
    actual = (
        scan_licenses(create_documents_df(spark, rows))
        .select("matches.license", "dice")
        .collect()
    )
    assert actual == [([name], 1.0) for _, name in cases]


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_best_match_equals_brute_force_over_all_line_ranges(spark, threshold):
    rng, rows, expected = random.Random(2), [], []
    template_bigrams = [
        (bigrams(template.text), template.license) for template in TEMPLATES
    ]
    for doc_id, template in enumerate(TEMPLATES[:12] * 4):
        # Synthetic input: license text with replaced words, random line breaks and some duplicated lines.
        edited_text = replace_words(
            " ".join(re.findall(r"[^\W_]+", template.text)), doc_id, doc_id // 12
        )
        words = f"{generate_text(doc_id, 25)} {edited_text} {generate_text(-doc_id, 25)}".split()
        lines = "".join(word + rng.choice("      \n") for word in words).splitlines()
        lines = [line for line in lines for _ in range(rng.choice([1, 1, 1, 3]))]
        passages = {
            frozenset(bigrams(" ".join(lines[start:end])))
            for start, end in combinations(range(len(lines) + 1), 2)
        }
        top_matches = [
            max(
                (dice_coefficient(passage, candidate), name)
                for candidate, name in template_bigrams
            )
            for passage in passages
        ]
        best_scores = {
            name: dice for dice, name in sorted(top_matches) if dice >= threshold
        }
        if "BSD-3-Clause" in best_scores:
            best_scores.pop("BSD-2-Clause", None)
        dice, name = max(
            ((dice, name) for name, dice in best_scores.items()), default=(None, None)
        )
        rows.append((doc_id, "\n".join(lines)))
        expected.append((doc_id, name, dice))
    result_df = scan_licenses(create_documents_df(spark, rows), threshold=threshold)
    assert to_multiset(result_df.select("doc_id", "license", "dice")) == to_multiset(
        expected
    )


def test_match_can_span_many_duplicate_lines(spark):
    license_text = next(
        template.text for template in TEMPLATES if template.license == "BSD-3-Clause"
    )
    # Synthetic input: one line repeated between two clauses.
    padded_text = license_text.replace(
        "\n2.", "\nAll rights reserved." * 5_000 + "\n2."
    )
    result_df = scan_licenses(
        create_documents_df(
            spark,
            [(1, f"{generate_text(9, 200)}\n{padded_text}\n{generate_text(10, 200)}")],
        )
    )
    assert [match.license for match in result_df.first().matches] == [
        "LicenseRef-Proprietary",
        "BSD-3-Clause",
    ]


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(create_documents_df(spark, [])).collect() == []
