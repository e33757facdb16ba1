"""Test license template matching and inheritance from the nearest license file."""

import numpy as np
import pytest

from stakewatch.llm.license_match import TemplateIndex, count_terms
from stakewatch.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LEGAL_TEXT,
    default_templates,
)
from stakewatch.llm.licenses import MIN_SIMILARITY, UNRECOGNISED, scan_licenses
from tests.llm import corpus
from tests.support import assert_same_rows

TEMPLATES = default_templates()
INDEX = TemplateIndex(TEMPLATES)
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def best_license(text: str) -> str | None:
    return next(
        (notice.license for notice in INDEX.notices(text, False, MIN_SIMILARITY)), None
    )


@pytest.mark.parametrize(
    "template",
    [t for t in TEMPLATES if t.strength == LEGAL_TEXT],
    ids=lambda t: t.license,
)
def test_license_header_takes_precedence_over_all_rights_reserved(template):
    # The copyright holder is fictional.
    lines = [
        "Copyright 2020 Acme. All rights reserved.",
        "",
        *template.text.upper().splitlines(),
    ]
    header = "".join(f" * {line}\n" for line in lines)
    assert best_license(f"/*\n{header} */\n\nint main() {{}}") == template.license


@pytest.mark.parametrize(
    "line, expected",
    [
        (MIT, "MIT"),
        ("This project is licensed under the MIT licence", "MIT"),
        (
            "This work is licensed under the GNU General Public License, version 2.",
            "GPL-2.0",
        ),
        ("# SPDX-License-Identifier: LGPL-2.1", "LGPL-2.1"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        (
            "Copyright 2020 Some Made-Up Company, all rights reserved",
            ALL_RIGHTS_RESERVED,
        ),
        ("Released under the Acme License.", None),
        ("Licensed under the GNU General Public License, version 1.", UNRECOGNISED),
        (
            "Licensed under the GNU Lesser General Public License, version 2.",
            UNRECOGNISED,
        ),
        ("This work is licensed under the GNU General Public License", UNRECOGNISED),
        ("Licensed under CC BY-NC", UNRECOGNISED),
        ("Licensed under CC BY-NC 3.0", UNRECOGNISED),
        ("Licensed under the Apache License, Version 2.0 only.", "Apache-2.0"),
        ("They lost their driving license last year.", None),
    ],
)
def test_classifies_license_statement_embedded_in_text(line, expected):
    assert (
        best_license(
            f"{corpus.generate_prose(1, 5000)}\n{line}\n{corpus.generate_prose(2)}"
        )
        == expected
    )


def test_sparse_cosine_similarity_matches_dense():
    passage = "You may redistribute this under the terms of the new BSD license, or so they say."
    texts = [passage, *(template.text for template in TEMPLATES)]
    vectors = [INDEX.unit_vector(count_terms(text)) for text in texts]
    terms = sorted(set().union(*vectors))
    dense = np.array([[vector.get(term, 0.0) for term in terms] for vector in vectors])
    sparse = INDEX.cosines(count_terms(passage))
    assert np.allclose(np.linalg.norm(dense, axis=1), 1)
    assert np.allclose(
        [sparse.get(n, 0.0) for n in range(len(TEMPLATES))], dense[1:] @ dense[0]
    )


def test_files_inherit_from_their_nearest_licensed_ancestor(spark, as_if_large):
    cases = [
        (("a", "LICENSE", MIT), ("MIT", "own", "LICENSE")),
        (("a", "main.c", ""), ("MIT", "inherited", "LICENSE")),
        (("a", "lib/COPYING.txt", APACHE), ("Apache-2.0", "own", "lib/COPYING.txt")),
        (
            ("a", "lib/LICENSE", "See elsewhere."),
            ("Apache-2.0", "inherited", "lib/COPYING.txt"),
        ),
        (("a", "./lib//x/y/z.c", None), ("Apache-2.0", "inherited", "lib/COPYING.txt")),
        (("a", "lib/own.c", f"// {MIT}"), ("MIT", "own", "lib/own.c")),
        (
            ("a", "library/license.py", APACHE),
            ("Apache-2.0", "own", "library/license.py"),
        ),
        (("a", "library/z.c", "code"), ("MIT", "inherited", "LICENSE")),
        (
            ("a", "art.md", "Licensed under CC BY-NC 3.0"),
            (UNRECOGNISED, "own", "art.md"),
        ),
        (("a", "vendor/LICENSE", None), (UNRECOGNISED, "inherited", "vendor/LICENSE")),
        (("a", "vendor/z.c", "code"), (UNRECOGNISED, "inherited", "vendor/LICENSE")),
        (("a", None, "code"), (None, "none", None)),
        (("b", "lib/z.c", corpus.generate_prose(1, 40_000)), (None, "none", None)),
        ((None, "LICENSE.md", MIT), ("MIT", "own", "LICENSE.md")),
        ((None, "z.c", "code"), ("MIT", "inherited", "LICENSE.md")),
    ] * 2
    files = spark.createDataFrame(
        [(None, *file) for file, _ in cases],
        "doc_id long, repository string, path string, text string",
    )
    actual = scan_licenses(
        corpus.with_clashing_columns(files, "license", "folder", "notices")
    )
    assert_same_rows(
        actual.select("repository", "path", "license", "origin", "license_path"),
        [(*file[:2], *expected) for file, expected in cases],
    )
