"""All license notices and company names in this module are synthetic test data."""

import random
import textwrap
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_df, random_prose, has_shuffle
from zonalog.llm.license_templates import (
    LicenseTemplate,
    standard_templates,
    templates_from_folder,
)
from zonalog.llm.licenses import LicenseMatcher, scan_licenses


def bigrams(words):
    return set(zip(words, words[1:]))


def dice_coefficient(left, right):
    return 2 * len(left & right) / (len(left) + len(right))


def scan_texts(templates, *texts):
    return LicenseMatcher(templates, 80).scan_all(pa.array(texts)).to_pylist()


@pytest.mark.parametrize("distinct_words", [3, 25])
def test_window_size_pruning_has_no_false_negatives(distinct_words):
    rng = random.Random(8)
    vocabulary = [f"w{n}" for n in range(distinct_words)]
    n_matched = 0
    for _ in range(300):
        template = rng.choices(vocabulary, k=rng.randint(2, 24))
        mutated = [
            rng.choice([*vocabulary, "x", "y", "z"]) if rng.random() < 0.15 else word
            for word in template
        ]
        repeat_idx = rng.randrange(len(mutated))
        mutated[repeat_idx:repeat_idx] = mutated[
            repeat_idx : repeat_idx + 2
        ] * rng.choice([0, 12])
        words = [
            *rng.choices(vocabulary, k=rng.randrange(5)),
            *mutated,
            *rng.choices(vocabulary, k=rng.randrange(5)),
        ]
        text, required_phrase = "".join(
            word + rng.choice("  \n") for word in words
        ), template[-2:] * rng.randrange(2)
        windows = (
            bigrams(words[first : last + 1])
            for first, last in combinations(range(len(words)), 2)
        )
        best_dice = max(
            (
                dice_coefficient(window, bigrams(template))
                for window in windows
                if bigrams(required_phrase) <= window
            ),
            default=0,
        )

        matcher = LicenseMatcher(
            [
                LicenseTemplate(
                    "T", "any", " ".join(template), (" ".join(required_phrase),)
                )
            ],
            80,
        )
        (matches,) = matcher.scan_all(pa.array([text])).to_pylist()
        assert bool(matches) == (best_dice >= 0.8)
        for match in matches:
            window = bigrams(text[match["start"] : match["end"]].split())
            assert (
                0.8
                <= match["dice"]
                == dice_coefficient(window, bigrams(template))
                <= best_dice
                and bigrams(required_phrase) <= window
            )
        n_matched += bool(matches)
    assert 100 < n_matched < 295


def test_identifies_common_notices_and_reports_version_only_when_matched():
    expected = {
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "# SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0"],
        "Copyright 2020 Example Corp, all rights reserved.": ["All-Rights-Reserved"],
        "all rights reserved " * 3: ["All-Rights-Reserved"] * 3,
        "This project is licensed under the MIT License - see the LICENSE file for details.": [
            "MIT"
        ],
        "Photo licensed under CC BY-NC 2.0 by someone.": ["CC-BY-NC-2.0"],
        "This work is licensed under CC BY-NC 1.0.": ["CC-BY-NC"],
        "This work is licensed under the GNU General Public License, version 7.": [
            "GPL"
        ],
        "Creative Commons Legal Code\n\nCC0 1.0 Universal\n\nStatement of Purpose": [
            "CC0-1.0"
        ],
        "GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": ["LGPL-3.0"],
        "GNU LIBRARY GENERAL PUBLIC LICENSE\n   Version 2, June 1991": ["LGPL-2.0"],
        "MOZILLA PUBLIC LICENSE\n   Version 1.1": ["MPL-1.1"],
        "This work is licensed under the laws of the land.": [],
        "Todos los derechos humanos son iguales.": [],
    }
    results = scan_texts(standard_templates(), *expected)
    assert {
        text: [match["license"] for match in matches]
        for text, matches in zip(expected, results)
    } == expected


def test_breaks_ties_by_window_position_then_license_name():
    templates = [
        LicenseTemplate("later", "any", "b c d"),
        LicenseTemplate("z", "any", "a b c"),
        LicenseTemplate("y", "any", "a b c"),
    ]
    assert [match["license"] for match in scan_texts(templates, "a b c d")[0]] == ["y"]


def test_matches_edited_copy_of_long_template_loaded_from_folder(tmp_path):
    rng = random.Random(10)
    license_text = random_prose(rng, 400)
    (tmp_path / "Long-1.0.txt").write_text(license_text)
    edited = " ".join(
        "changed" if i % 40 == 20 else word
        for i, word in enumerate(license_text.split())
    )
    ((match,),) = scan_texts(
        templates_from_folder(tmp_path),
        f"{random_prose(rng, 50)} {edited} {random_prose(rng, 50)}",
    )
    assert match["license"] == "Long-1.0" and match["dice"] == pytest.approx(
        0.95, abs=0.01
    )


def test_identifies_every_standard_template_in_code_comment():
    templates = standard_templates()
    texts = [
        "import os\n"
        + textwrap.indent(
            textwrap.fill(template.text, 60, break_on_hyphens=False), "# "
        )
        + "\nmain()"
        for template in templates
    ]
    results = LicenseMatcher(templates, 80).scan_all(pa.array(texts)).to_pylist()
    assert [[match["license"] for match in matches] for matches in results] == [
        [template.license] for template in templates
    ]


def test_detects_notices_in_long_texts_and_handles_edge_case_rows(spark):
    filler = random_prose(random.Random(9), 8000)
    rows = [
        (
            1,
            f"😀 {filler} Released under the MIT Licence. {filler}\nALL RIGHTS RESERVED",
        ),
        (2, "The licence plate was under the car. We reserved all rights of way."),
        *EDGE_CASE_ROWS,
    ]
    result_df = scan_licenses(
        create_df(
            spark,
            [(*row, "old") for row in rows],
            "doc_id long, text string, licenses string",
        )
    )
    assert not has_shuffle(result_df)
    actual = [
        (match.license, row.text[match.start : match.end])
        for row in result_df.collect()
        for match in row.licenses
    ]
    assert actual == [
        ("MIT", "Released under the MIT Licence."),
        ("All-Rights-Reserved", "ALL RIGHTS RESERVED"),
    ]


def test_handles_empty_input_and_no_usable_templates(spark):
    assert scan_licenses(create_df(spark, [])).collect() == []
    for templates in ([], [LicenseTemplate("T", "any", "one")]):
        assert (
            scan_licenses(create_df(spark, [(1, "one two")]), templates)
            .first()
            .licenses
            == []
        )
