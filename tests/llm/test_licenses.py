"""Tests for license detection in headers and license files, and nearest-directory inheritance."""

import re

from pyspark.sql.functions import concat, lit

from cancelmart.llm.license_templates import get_common_templates
from cancelmart.llm.licenses import LICENSE_KEYWORD_PATTERN, scan_licenses
from tests.llm.support import (
    LONG_TEXT,
    INTERNAL_COLUMN_NAMES,
    collect_sorted_by_id,
    make_edge_case_documents,
)

LICENSE_TEMPLATES = dict(reversed(get_common_templates()))


def run_license_scan(spark, files, **options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    docs = spark.createDataFrame(
        rows, "doc_id bigint, path string, text string"
    ).coalesce(2)
    return collect_sorted_by_id(scan_licenses(docs, **options))


def test_every_template_contains_a_keyword_and_matches_its_own_license(spark):
    templates = get_common_templates()
    assert all(re.search(LICENSE_KEYWORD_PATTERN, text) for _, text in templates)
    rows = run_license_scan(spark, [("repo/file", text) for _, text in templates])
    assert [row.license for row in rows] == [license_id for license_id, _ in templates]


def test_detects_notices_at_any_position_and_ignores_unrelated_prose(spark):
    # The copyright holder in this header is fictitious.
    header = f"Copyright 2020 Jo Doe\nAll rights reserved.\n\n{LICENSE_TEMPLATES['BSD-3-Clause']}"
    expected = {
        re.sub("(?m)^", " * ", header) + "\n */\nint main() {}": "BSD-3-Clause",
        f"{LONG_TEXT}\nReleased under the MIT License.": "MIT",
        "Intro.\nThis work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "Some words first. Distributed under the GNU GPL v2. Then more words.": "GPL-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "# SPDX-License-Identifier: LGPL-2.1\nimport os": "LGPL-2.1",
        "A story.\nAll rights reserved.": "LicenseRef-Proprietary",
        "She lost her driving license and asked the judge for permission to walk.": None,
        "The license is in the drawer.": None,
    }
    rows = run_license_scan(spark, [("repo/file", text) for text in expected])
    assert [row.license for row in rows] == list(expected.values())


def test_files_inherit_from_nearest_license_file(spark):
    expected_by_file = {
        ("r/LICENSE", LICENSE_TEMPLATES["MIT"]): ("MIT", "license_file", "r/LICENSE"),
        ("r/src/deep/a.py", "code"): ("MIT", "inherited", "r/LICENSE"),
        ("r/src/license.py", "code"): ("MIT", "inherited", "r/LICENSE"),
        ("r/src/b.py", LICENSE_TEMPLATES["MPL-2.0"]): (
            "MPL-2.0",
            "header",
            "r/src/b.py",
        ),
        ("r/lib/COPYING.txt", LICENSE_TEMPLATES["ISC"]): (
            "ISC",
            "license_file",
            "r/lib/COPYING.txt",
        ),
        ("./r//lib/x/c.c", None): ("ISC", "inherited", "r/lib/COPYING.txt"),
        ("r/library/d.c", ""): ("MIT", "inherited", "r/LICENSE"),
        ("r/own/LICENCE", "Ask us first."): (
            "NOASSERTION",
            "license_file",
            "r/own/LICENCE",
        ),
        ("r/own/e.c", "code"): ("NOASSERTION", "inherited", "r/own/LICENCE"),
        ("r2/f.c", "code"): (None, None, None),
        ("tie/LICENSE-B", LICENSE_TEMPLATES["MIT"]): (
            "MIT",
            "license_file",
            "tie/LICENSE-B",
        ),
        ("tie/LICENSE-A", LICENSE_TEMPLATES["MIT"]): (
            "MIT",
            "license_file",
            "tie/LICENSE-A",
        ),
        ("tie/g.c", "code"): ("MIT", "inherited", "tie/LICENSE-A"),
        (None, LICENSE_TEMPLATES["ISC"]): ("ISC", "header", None),
    }
    actual = [
        (row.license, row.license_origin, row.license_path)
        for row in run_license_scan(spark, expected_by_file)
    ]
    assert actual == list(expected_by_file.values())


def test_supports_custom_templates(spark):
    templates = [
        ("Tea", "Brew freely for your guests"),
        ("Coffee", "Brew only at dawn"),
    ]
    files = [("a", "brew freely for all your guests")]
    rows = run_license_scan(spark, files, templates=templates, cues="(?i)brew")
    assert rows[0].license == "Tea" and 0.65 < rows[0].license_cosine < 1


def test_handles_edge_case_rows(spark):
    files = make_edge_case_documents(spark, "license").withColumn(
        "path", concat("source", lit("/same"))
    )
    rows = scan_licenses(files).collect()
    assert [row.license for row in rows] == [None] * 10
    assert all(row[name] == "extra" for row in rows for name in INTERNAL_COLUMN_NAMES)
    assert scan_licenses(files.limit(0)).collect() == []
