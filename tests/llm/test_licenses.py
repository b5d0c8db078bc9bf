"""Tests for license matching and inheritance. All data except the license texts is synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

import pyarrow as pa
import pytest

from farelex.llm import license_templates, licenses
from farelex.llm.license_templates import (
    FULL_TEXTS,
    PROPRIETARY,
    NOTICES,
    build_default_templates,
)
from tests.llm import corpus

FILES_SCHEMA = pa.schema(
    {name: pa.string() for name in ("repo", "path", "text", "expected")}
)


def scan(spark, rows):
    return licenses.scan_licenses(
        corpus.table(spark, FILES_SCHEMA, rows), build_default_templates(spark)
    )


def count_terms(text):
    tokens = re.findall(r"[a-z]+|\d+(?:\.\d+)*", text.lower())
    return Counter(tokens + [" ".join(bigram) for bigram in zip(tokens, tokens[1:])])


def test_cosine_similarity_matches_reference_implementation(spark):
    templates = build_default_templates(spark).collect()
    term_license_pairs = {
        (term, name) for name, text in templates for term in count_terms(text)
    }
    doc_freq = Counter(term for term, _ in term_license_pairs)
    license_names = {name for name, _ in templates}
    idf = {
        term: 1 + math.log((1 + len(license_names)) / (1 + n))
        for term, n in doc_freq.items()
    }

    def compute_unit_vector(text):
        vector = {
            t: (1 + math.log(n)) * idf.get(t, 1) for t, n in count_terms(text).items()
        }
        return Counter(
            {t: value / math.hypot(*vector.values()) for t, value in vector.items()}
        )

    rng = random.Random(0)
    template_vectors = [(name, compute_unit_vector(text)) for name, text in templates]
    texts = [
        " ".join(word if rng.random() < 0.8 else "blank" for word in text.split())
        + " license"
        for _, text in templates
    ]
    schema = pa.schema({"passage": pa.int64(), "text": pa.string()})
    passages = corpus.table(spark, schema, enumerate(texts))
    matches = licenses.match_templates(
        passages, build_default_templates(spark)
    ).collect()
    assert len(matches) == len(texts)
    for match in matches:
        passage_vector = compute_unit_vector(texts[match.passage])
        similarities = [
            (sum(passage_vector[t] * template_vector[t] for t in passage_vector), name)
            for name, template_vector in template_vectors
        ]
        max_similarity = pytest.approx(max(similarities)[0])
        assert (
            match.similarity == max_similarity
            and (max_similarity, match.license) in similarities
        )


def test_detects_headers_license_files_and_notices(spark):
    copyright_line = "Copyright (c) 2020 Some Owner. All rights reserved.\n\n"
    rows = []
    for name, notice_text in NOTICES.items():
        rows.append((name, "LICENSE.txt", copyright_line + notice_text, name))
        rows.append(
            (
                None,
                "a.py",
                textwrap.indent(copyright_line + notice_text, "# ") + "\nimport os",
                name,
            )
        )
        rows.append(
            (None, "a.c", f"\n/* {copyright_line}{notice_text} */\nint x;", name)
        )
    filler = corpus.generate_text(1, 30_000)
    notices = {
        "Released under the MIT License.": "MIT",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "Licensed under CC BY 4.0.": "CC-BY-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved. Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "// SPDX-License-Identifier: BSD-2-Clause": "BSD-2-Clause",
        "(c) 2020 Some Owner. All rights reserved.": PROPRIETARY,
        "She lost her driving license under the bridge.": None,
        "The license.": None,
        "See the LICENSE file.": None,
        "": None,
    }
    rows += [
        (None, "a.txt", f"{filler}\n{notice}", name) for notice, name in notices.items()
    ]
    title = "  GNU GENERAL PUBLIC LICENSE\n  Version 2, June 1991\n\n"
    rows += [
        ("long", "COPYING", title + filler, "GPL-2.0"),
        (None, "license.py", "x = 1", None),
    ]
    rows += [(None, "b.py", "# remark\n" * 50_000, None), (None, None, None, None)]
    scanned = scan(spark, rows)
    results = scanned.collect()
    assert [
        (row.text[-60:], row.license) for row in results if row.license != row.expected
    ] == []
    assert len(results) == len(rows) and not corpus.uses_python_udf(scanned)


def test_full_texts_are_not_misclassified_as_licenses_they_mention(spark):
    assert {"GPL-3.0", "MPL-2.0"} <= FULL_TEXTS.keys()
    copyright_line = "Copyright (c) 2020 Some Owner. All rights reserved.\n\n"
    gpl = FULL_TEXTS["GPL-3.0"]
    # Synthetic substitute for the published AGPL: the GPL text under the Affero name.
    agpl = re.sub(r"(?i)GNU\s+General", "GNU Affero General", gpl).replace(
        "13. Use with", license_templates._NETWORK_CLAUSE
    )
    texts = [
        *FULL_TEXTS.items(),
        ("AGPL-3.0", agpl),
        ("LGPL-3.0", FULL_TEXTS["LGPL-3.0"] + gpl),
    ]
    for name, bundled in [("BSD-3-Clause", gpl), ("MIT", FULL_TEXTS["Apache-2.0"])]:
        texts.append((name, f"{NOTICES[name]}\n\nBundled code:\n\n{bundled}"))
    texts += [(name, copyright_line + text) for name, text in texts]
    rows = []
    for repo, (name, text) in enumerate(texts):
        rows += [
            (str(repo), "COPYING", text, name),
            (str(repo), "src/a.c", "int x;", name),
        ]
    results = scan(spark, rows).collect()
    assert [
        (row.expected, row.license) for row in results if row.license != row.expected
    ] == []
    assert len(results) == len(rows)


def test_title_overrides_mention_but_copyright_line_does_not(spark):
    filler = corpus.generate_text(1, 3_000)
    mention = "Other parts are licensed under the GNU Affero General Public License, version 3."
    rows = [
        ("a", "LICENSE", f"The ISC License\n\n{filler}\n{mention}", "ISC"),
        ("b", "LICENSE", f"All rights reserved.\n\n{filler}\n{mention}", "AGPL-3.0"),
    ]
    assert sorted(scan(spark, rows)["repo", "license"].collect()) == [
        row[::3] for row in rows
    ]


@pytest.mark.usefixtures("as_if_large")
def test_files_inherit_from_nearest_licensed_directory(spark):
    rows = [
        ("r", "LICENSE", NOTICES["MIT"], "MIT license_file LICENSE"),
        ("r", "a.py", None, "MIT inherited LICENSE"),
        ("r", "a.py", None, "MIT inherited LICENSE"),
        ("r", "vendored/deep/a.py", "", "MIT inherited LICENSE"),
        (
            "r",
            "vendor/COPYING",
            NOTICES["GPL-3.0"],
            "GPL-3.0 license_file vendor/COPYING",
        ),
        ("r", "./vendor//x/y/a.py", "x", "GPL-3.0 inherited vendor/COPYING"),
        (
            "r",
            "vendor/b.py",
            "# Licensed under the ISC License",
            "ISC notice vendor/b.py",
        ),
        ("r", "own/LICENSE", "Ask first.", "NOASSERTION license_file own/LICENSE"),
        ("r", "own/a.py", "x", "NOASSERTION inherited own/LICENSE"),
        ("r", None, "x", "None None None"),
        ("other", "vendor/a.py", "x", "None None None"),
        (None, "d/LICENSE-MIT", NOTICES["MIT"], "MIT license_file d/LICENSE-MIT"),
        (None, "d/LICENSE-ISC", NOTICES["ISC"], "ISC license_file d/LICENSE-ISC"),
        (None, "d/e/a.py", "x", "ISC AND MIT inherited d/LICENSE-ISC"),
        (None, "a.py", "x", "None None None"),
    ]
    files = corpus.add_conflicting_columns(
        corpus.table(spark, FILES_SCHEMA, rows), "LICENSE", "directory"
    )
    results = licenses.scan_licenses(files, build_default_templates(spark)).collect()
    actual = [
        (*row[:3], f"{row.license} {row.evidence} {row.license_path}")
        for row in results
    ]
    assert Counter(actual) == Counter(rows)
    assert corpus.are_conflicting_columns_preserved(results)


def test_reads_templates_from_folder(spark, tmp_path):
    (tmp_path / "Tea-1.0.txt").write_text(
        "Use this as you like, and make the author some tea."
    )
    license_text = "Use this as you like. Make the author tea."
    files = corpus.table(spark, FILES_SCHEMA, [("r", "LICENCE", license_text)])
    scanned = licenses.scan_licenses(
        files, license_templates.read_templates(spark, str(tmp_path))
    )
    assert scanned.first().license == "Tea-1.0"


def test_empty_input(spark):
    assert scan(spark, []).collect() == []
