"""Tests for license detection. All files and notices are synthetic."""

import math
from collections import Counter
from itertools import pairwise

import pytest

from tablecook.llm.license_templates import RIGHTS_RESERVED, TEMPLATES
from tablecook.llm.licenses import scan_licenses
from tests.llm.support import random_text
from tests.support import assert_rows_equal

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"
MIT = "Released under the MIT License."
APACHE = "Licensed under the Apache License, Version 2.0."


def test_score_is_tf_idf_cosine_similarity(frame):
    def count_terms(text):
        return Counter([*text.split(), *pairwise(text.split())])

    def vectorize(text):
        doc_freq = {
            term: sum(term in count_terms(template) for _, template in templates)
            for term in count_terms(text)
        }
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(3 / (1 + doc_freq[term])))
            for term, n in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    templates = [("A", "free free license to use"), ("B", "license to sell")]
    notice = "a free license to use use"
    cosine = sum(
        weight * vectorize(templates[0][1]).get(term, 0)
        for term, weight in vectorize(notice).items()
    )
    (row,) = scan_licenses(frame(FILES_SCHEMA, [(1, "f", notice)]), templates).collect()
    assert (row.license, row.score) == ("A", pytest.approx(cosine, abs=1e-6))


def test_detects_notices_at_any_position_and_ignores_prose(frame):
    def format_header(template):
        lines = [
            "Copyright (c) 2020 Some Body.",
            "All rights reserved.",
            "",
            *template.strip().splitlines(),
        ]
        return "".join(f" * {line}\n" for line in lines) + "int main() {}\n"

    filler = "\n".join(random_text(seed, 200) for seed in range(200))
    cases = [(format_header(template), name) for name, template in TEMPLATES]
    notice = "This work is licensed under the GNU General Public License, version 3."
    cases += [
        (f"{filler}\n{notice}\n{filler}", "GPL-3.0"),
        ("All rights reserved.", RIGHTS_RESERVED),
    ]
    cases += [("I lost my driving license in May.", None), ("License", None)]
    cases += [(f"{MIT}\nx\n" * 20_000, "MIT"), (filler, None), ("", None), (None, None)]
    result_df = scan_licenses(
        frame(
            FILES_SCHEMA,
            [(doc_id, f"{doc_id}.c", text) for doc_id, (text, _) in enumerate(cases)],
        )
    )
    assert_rows_equal(
        result_df.select("doc_id", "license"),
        [(doc_id, name) for doc_id, (_, name) in enumerate(cases)],
    )


@pytest.mark.usefixtures("small_keys_are_heavy")
def test_files_inherit_from_nearest_ancestor_license_file(frame):
    cases = [
        ("r/LICENSE", MIT, "MIT", "license_file", "r/LICENSE"),
        ("r/a/b/c/deep.py", None, "MIT", "inherited", "r/LICENSE"),
        ("r/a/own.py", APACHE, "Apache-2.0", "notice", "r/a/own.py"),
        ("r/a/license.py", APACHE, "Apache-2.0", "notice", "r/a/license.py"),
        ("r/a/sibling.py", "x", "MIT", "inherited", "r/LICENSE"),
        (
            "r/vendor/COPYING.txt",
            APACHE,
            "Apache-2.0",
            "license_file",
            "r/vendor/COPYING.txt",
        ),
        ("r/vendor/LICENSE", APACHE, "Apache-2.0", "license_file", "r/vendor/LICENSE"),
        ("r/vendor/lib/x.py", "", "Apache-2.0", "inherited", "r/vendor/LICENSE"),
        ("r/vendor2/x.py", "x", "MIT", "inherited", "r/LICENSE"),
        ("other/x.py", "x", None, "none", None),
        ("top.py", "x", None, "none", None),
        (None, "x", None, "none", None),
    ]
    files_df = frame(
        f"{FILES_SCHEMA}, license INT, match INT",
        [(None, path, text, 1, 1) for path, text, *_ in cases] * 2,
    )
    assert_rows_equal(
        scan_licenses(files_df).drop("doc_id", "score"),
        [(path, *expected) for path, _, *expected in cases],
    )


def test_empty_input_returns_no_rows(frame):
    assert_rows_equal(scan_licenses(frame(FILES_SCHEMA)), [])
