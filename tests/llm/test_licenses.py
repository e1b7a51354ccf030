"""Tests for license detection. The copyright holders and the edits to the license texts are synthetic."""

import random
from itertools import accumulate, combinations
from pathlib import Path

import pytest

from rubric_spark.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    Template,
    standard_templates,
)
from rubric_spark.llm.licenses import LicenseConfig, find_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    column,
    make_documents,
    replace_random_words,
    random_words,
)

PROSE = " ".join(random_words(random.Random(5), 300))
FULL_TEXTS = {
    template.license_id: template.text for template in reversed(standard_templates())
}


def test_detects_every_template_embedded_in_other_text(spark):
    templates = standard_templates()
    result_df = find_licenses(
        make_documents(
            spark, [f"{PROSE}\n{template.text}\n{PROSE}" for template in templates]
        )
    )
    assert [
        [(match["license_id"], match["dice"]) for match in matches]
        for matches in column(result_df, "license_matches")
    ] == [[(template.license_id, 1.0)] for template in templates]


def test_tolerates_wording_changes_but_requires_matching_name_and_version(spark):
    expected = {
        "// "
        + FULL_TEXTS["MIT"].upper().replace("\n", "\n// ").replace('"', "”"): ["MIT"],
        FULL_TEXTS["BSD-3-Clause"].replace(
            "the copyright holder", "Made Up Widgets of Nowhere Ltd"
        ): ["BSD-3-Clause"],
        f"© Made Up. All rights reserved.\n{FULL_TEXTS['BSD-2-Clause']}": [
            "BSD-2-Clause",
            ALL_RIGHTS_RESERVED,
        ],
        f"{FULL_TEXTS['ISC']}\n{FULL_TEXTS['MIT']}\n{FULL_TEXTS['Apache-2.0']}": [
            "Apache-2.0",
            "ISC",
            "MIT",
        ],
        "Licenced under the Apache Licence, v. 2.0": ["Apache-2.0"],
        f"{PROSE * 300} Licensed under CC BY–NC 4.0.": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 7.": [],
        "This work is licensed under the Artistic License.": [],
        "The MIT campus holds a license under the state's law, and reserved all rights.": [],
        "An essay on the GNU General Public License, version 3.": [],
        FULL_TEXTS["MIT"][:400]: [],
        **dict.fromkeys(EDGE_CASE_TEXTS, []),
    }
    assert column(
        find_licenses(make_documents(spark, list(expected))), "licenses"
    ) == list(expected.values())


def test_common_notices_are_not_misclassified_as_more_permissive_licenses(spark):
    cc_prefix = "This work is licensed under a Creative Commons"
    expected = {
        f"{cc_prefix} Attribution-NoDerivs 3.0 License.": ["CC-BY-ND-3.0"],
        f"{cc_prefix} Attribution-NonCommercial-NoDerivs 3.0 Unported License.": [
            "CC-BY-NC-ND-3.0"
        ],
        f"{cc_prefix} Attribution-Noncommercial-No Derivative Works 3.0 United States License.": [
            "CC-BY-NC-ND-3.0"
        ],
        f"{cc_prefix} Attribution-Share Alike 2.5 License": ["CC-BY-SA-2.5"],
        f"{cc_prefix} Attribution 4.0 International License.": ["CC-BY-4.0"],
        f"{cc_prefix} Attribution No Commerce 4.0 International License.": [],
        "Text is available under the Creative Commons Attribution-ShareAlike 4.0 License; more": [
            "CC-BY-SA-4.0"
        ],
        "This project is licensed under the terms of the MIT license.": ["MIT"],
        "This project is licensed under the GNU Affero General Public License v3.0": [
            "AGPL-3.0"
        ],
        "This work is licensed under the GNU Affero General Public License, version 2.": [],
        "// SPDX-License-Identifier: MIT": ["MIT"],
        "/* SPDX-License-Identifier: LGPL-2.1-or-later */": ["LGPL-2.1"],
        "# SPDX-License-Identifier: CC-BY-NC-SA-4.0": ["CC-BY-NC-SA-4.0"],
    }
    assert (
        dict(
            zip(
                expected,
                column(
                    find_licenses(make_documents(spark, list(expected))), "licenses"
                ),
            )
        )
        == expected
    )


def test_identifies_system_license_files(spark):
    license_dir = Path("/usr/share/common-licenses")
    names = "Apache-2.0 CC0-1.0 GFDL-1.2 GFDL-1.3 GPL-1 GPL-2 GPL-3 LGPL-2 LGPL-2.1 LGPL-3 MPL-2.0".split()
    if not (names := [name for name in names if (license_dir / name).exists()]):
        pytest.skip("this system has no licence texts")
    result_df = find_licenses(
        make_documents(spark, [(license_dir / name).read_text() for name in names])
    )
    assert column(result_df, "licenses") == [
        [name if "." in name else f"{name}.0"] for name in names
    ]


def test_dice_score_matches_brute_force_across_insertion_lengths(spark):
    rng = random.Random(7)
    template_words = [f"term{i}" for i in range(100)]
    template_bigrams = set(zip(template_words, template_words[1:]))
    texts = []
    best_scores = []
    for length in range(13, 61):
        offset = rng.randrange(20, 80)
        texts.append(
            template_words[:offset]
            + [f"foreign{i}" for i in range(length)]
            + template_words[offset:]
        )
        cumulative_hits = [
            0,
            *accumulate(
                bigram in template_bigrams for bigram in zip(texts[-1], texts[-1][1:])
            ),
        ]
        spans = combinations(range(len(cumulative_hits)), 2)
        best_scores.append(
            max(
                2
                * (cumulative_hits[end] - cumulative_hits[start])
                / (end - start + len(template_bigrams))
                for start, end in spans
            )
        )
    docs = make_documents(
        spark, [f"{PROSE} {' '.join(words)} {PROSE}" for words in texts]
    )
    actual = column(
        find_licenses(docs, [Template("own", " ".join(template_words))]),
        "license_matches",
    )
    assert [[match["dice"] for match in matches] for matches in actual] == [
        [dice] * (dice >= 0.8) for dice in best_scores
    ]
    assert 30 < sum(map(bool, actual)) < len(texts)


def test_reports_code_point_offsets_for_each_repeated_notice(spark):
    text = "😀 “é” " + "All rights reserved. " * 3000
    (matches,) = column(find_licenses(make_documents(spark, [text])), "license_matches")
    assert [text[match["start"] : match["end"]] for match in matches] == [
        "All rights reserved"
    ] * 3000


def test_scans_many_reworded_licenses_in_linear_time(spark):
    text = f"{FULL_TEXTS['MIT'].replace('merge', 'blend')}\nCopyright Made Up\n" * 300
    (matches,) = column(find_licenses(make_documents(spark, [text])), "license_matches")
    assert [match["license_id"] for match in matches] == ["MIT"] * 300


def test_ties_resolve_to_first_template_and_empty_templates_never_match(spark):
    docs = make_documents(spark, ["use it as you like"])
    templates = [
        Template("none", ""),
        Template("first", "Use it as you like"),
        Template("next", "use it as you like!"),
    ]
    assert column(find_licenses(docs, templates), "licenses") == [["first"]]
    assert column(find_licenses(docs, []), "licenses") == [[]]


def test_pruning_keeps_all_passages_that_meet_threshold(spark):
    def extract_bigrams(words):
        return set(zip(words, words[1:]))

    rng = random.Random(6)
    template_words = random_words(rng, 24, "ba ko mi")
    texts = []
    for _ in range(150):
        variant = replace_random_words(
            rng,
            template_words[rng.randrange(5) : rng.randrange(18, 25)],
            rng.randrange(5),
        )
        texts.append(
            random_words(rng, 6, "ba ko mi")
            + variant
            + random_words(rng, 6, "ba ko mi")
        )
    template_bigrams = extract_bigrams(template_words)
    passages_per_doc = [
        [
            extract_bigrams(words[start:end])
            for end in range(len(words) + 1)
            for start in range(end)
        ]
        for words in texts
    ]
    best_scores = [
        max(
            2 * len(bigrams & template_bigrams) / (len(bigrams) + len(template_bigrams))
            for bigrams in passages
        )
        for passages in passages_per_doc
    ]
    docs = make_documents(spark, [" ".join(words) for words in texts])
    actual = column(
        find_licenses(
            docs, [Template("own", " ".join(template_words))], LicenseConfig(0.7)
        ),
        "license_matches",
    )
    assert 30 < sum(map(bool, actual)) < 120
    assert [
        max((match["dice"] for match in matches), default=0) for matches in actual
    ] == pytest.approx([dice if dice >= 0.7 else 0 for dice in best_scores])
