"""Tests for license matching against hand-written cases and a brute-force search."""

import random
import re
import textwrap
from collections import Counter
from itertools import combinations, pairwise

import pytest

from milepost.llm import queries
from milepost.llm.licenses.scan import find_licenses
from milepost.llm.licenses.templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_TEXTS,
    read_licenses,
)
from tests.compare import column
from tests.llm.made_up import create_documents_df, collect_sorted, generate_text, sample
from tests.made_up_fleet import create_df

COMMENTED_MIT = textwrap.indent(textwrap.fill(LICENSE_TEXTS["MIT"], 40), " * ")
CASES = {
    "a notice on a line": (
        f"{generate_text(6, 1)}\nLICENCED under the MIT licence\n{generate_text(6, 2)}",
        ["MIT"],
    ),
    "a notice within a line": (
        "😀 Bread. Licensed under CC BY-NC 4.0. Enjoy!",
        ["CC-BY-NC-4.0"],
    ),
    "the version decides": (
        "Released under the GNU General Public License, version 2.",
        ["GPL-2.0"],
    ),
    "a tag": ("// SPDX-License-Identifier: Apache-2.0\nint x;", ["Apache-2.0"]),
    "a comment of many lines": (
        f"{generate_text(90, 3)}\n/*\n{COMMENTED_MIT}\n */\n{generate_text(90, 4)}",
        ["MIT"],
    ),
    **{
        f"{name} in a text without line breaks": (
            " ".join(
                f"{generate_text(60, 5)} {LICENSE_TEXTS[name]} {generate_text(60, 6)}".split()
            ),
            [name],
        )
        for name in ("MIT", "BSD-3-Clause", "Apache-2.0", "GPL-3.0")
    },
    **{
        f"{name} wrapped at {width} between lines of prose": (
            f"{generate_text(60, 7)}\n{textwrap.fill(LICENSE_TEXTS[name], width)}\n{generate_text(60, 8)}",
            [name],
        )
        for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause")
        for width in (20, 80)
    },
    "a notice spread over blank lines": (
        ("\n" * 3000).join(
            [generate_text(9, 9), "All", "rights", "reserved", generate_text(9, 10)]
        ),
        [ALL_RIGHTS_RESERVED],
    ),
    "a holder filled in": (
        LICENSE_TEXTS["BSD-3-Clause"].replace("copyright holder", "Acme"),
        ["BSD-3-Clause"],
    ),
    "the shorter relative": (LICENSE_TEXTS["BSD-2-Clause"], ["BSD-2-Clause"]),
    "two in a row": (
        "Licensed under the GNU General Public License, version 3.\nAll rights reserved.",
        ["GPL-3.0", ALL_RIGHTS_RESERVED],
    ),
    "one many times": ("All rights reserved. " * 30_000, [ALL_RIGHTS_RESERVED]),
    "an unknown licence": ("Released under the Acme License.", []),
    "talk about licences": (
        "We asked whether it was released under the MIT License or not.",
        [],
    ),
}


@pytest.fixture(scope="module")
def found(spark):
    docs = create_documents_df(spark, [text for text, _ in CASES.values()])
    return dict(zip(CASES, collect_sorted(find_licenses(docs)), strict=True))


@pytest.mark.parametrize("case", CASES)
def test_detects_expected_licenses(found, case):
    assert [match.license for match in found[case].licenses] == CASES[case][1]


def test_match_includes_span_and_dice_coefficient(found):
    row = found["a notice within a line"]
    [match] = row.licenses
    assert (row.text[match.start : match.end], match.dice) == (
        "Licensed under CC BY-NC 4.0. ",
        1.0,
    )


def dice(left: str, right: str) -> float:
    a, b = (Counter(pairwise(text.split())) for text in (left, right))
    return 2 * (a & b).total() / max(a.total() + b.total(), 1)


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(5)
    templates = [
        (f"L{size}", " ".join(rng.choices("abcd", k=size)))
        for size in (4, 7, 12, 20, 33)
    ]
    texts = [
        " ".join(rng.choice([word] * 9 + ["", f"{word} x"]) for word in text.split())
        for _, text in templates * 40
    ]
    templates_df = create_df(
        spark,
        "license string, text string",
        *templates,
        (None, "a b"),
        ("One", "a"),
        ("No", None),
    )
    for text, row in zip(
        texts,
        collect_sorted(
            find_licenses(create_documents_df(spark, texts), templates_df, 0.75)
        ),
    ):
        expected_scores = {
            name: dice(text, template)
            for name, template in templates
            if dice(text, template) >= 0.75
        }
        assert len(row.licenses) == bool(expected_scores)
        assert all(
            match.dice == expected_scores[match.license] for match in row.licenses
        )


def test_finds_best_matching_line_span(spark):
    rng = random.Random(6)
    template = " ".join(rng.choices("abcdefgh", k=24))

    def find_best_match(text: str) -> list[tuple]:
        line_offsets = [0, *(newline.end() for newline in re.finditer("\n", text))]
        template_bigrams = Counter(pairwise(template.split()))
        candidates = []
        for start, end in combinations(line_offsets, 2):
            if (score := dice(text[start:end], template)) >= 0.75:
                bigrams = Counter(pairwise(text[start:end].split()))
                candidates.append(
                    (
                        bigrams.total() - 3 * (bigrams & template_bigrams).total(),
                        start,
                        end,
                        score,
                    )
                )
        return [
            ("L", score, start, end) for _, start, end, score in sorted(candidates)[:1]
        ]

    def generate_noisy_text() -> str:
        edited_words = [
            rng.choice([word] * 14 + ["", f"{word} x"]) for word in template.split()
        ]
        words = [
            *rng.choices("abxyz", k=12),
            *edited_words,
            *rng.choices("abxyz", k=12),
        ]
        return (
            "".join(word + rng.choice([" ", "\n", "\n", "\n\n"]) for word in words)
            + "\n"
        )

    texts = [generate_noisy_text() for _ in range(40)]
    templates_df = create_df(spark, "license string, text string", ("L", template))
    actual = collect_sorted(
        find_licenses(create_documents_df(spark, texts), templates_df, 0.75)
    )
    assert any(row.licenses for row in actual)
    assert [row.licenses for row in actual] == [find_best_match(text) for text in texts]


def test_supports_template_files_and_empty_template_set(spark, tmp_path):
    (tmp_path / "Own-1.0.txt").write_text("Use this as you please,\nbut feed the cat.")
    docs = create_documents_df(spark, ["Use this as you please but feed the cat"])
    templates_df = read_licenses(spark, str(tmp_path))
    assert column(find_licenses(docs, templates_df), "license") == ["Own-1.0"]
    assert column(find_licenses(docs, templates_df.limit(0)), "license") == [None]


def test_sample_licenses_match_keyword_search(spark, medium_fleet):
    keywords_by_id = {
        doc["doc_id"]: re.findall("MIT|GNU|Apache|BY-NC|rights", doc["text"])
        for doc in sample(medium_fleet, "documents")
        if re.search("[Ll]icense|rights reserved", doc["text"])
    }
    license_by_keyword = {
        "MIT": "MIT",
        "GNU": "GPL-3.0",
        "Apache": "Apache-2.0",
        "BY-NC": "CC-BY-NC-4.0",
    }
    actual = (
        queries.license_matches(spark, medium_fleet)
        .filter("license IS NOT NULL")
        .collect()
    )
    expected = {
        doc_id: license_by_keyword.get(keywords[0], ALL_RIGHTS_RESERVED)
        for doc_id, keywords in keywords_by_id.items()
    }
    assert expected and {row.doc_id: row.license for row in actual} == expected
