"""Tests for license detection. All copyright holders are fictional."""

import re
import textwrap
from pathlib import Path

import pytest

from pawledger.llm import queries
from pawledger.llm.known_licenses import (
    APACHE_HEADER,
    FULL_TEXTS,
    RIGHTS_RESERVED,
    iter_known_texts,
)
from pawledger.llm.licenses import scan_licenses
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import get_physical_plan, read_records, rows

MIT = FULL_TEXTS["MIT"]
BSD = FULL_TEXTS["BSD-3-Clause"]

# License files shipped with Debian-based distributions, mapped to their SPDX identifiers.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")
SYSTEM_LICENSES = {
    **{name: name for name in ("Apache-2.0", "CC0-1.0", "MPL-1.1", "MPL-2.0")},
    **{name: f"{name}-only" for name in ("GFDL-1.2", "GFDL-1.3", "LGPL-2.1")},
    **{
        name: f"{name}.0-only"
        for name in ("GPL-1", "GPL-2", "GPL-3", "LGPL-2", "LGPL-3")
    },
    "Artistic": "Artistic-1.0-Perl",
    "BSD": "BSD-3-Clause",
}


def test_identifies_every_known_license_text(spark):
    license_ids, texts = zip(*iter_known_texts())
    assert collect_by_doc_id(scan_licenses(documents(spark, texts)), "license") == dict(
        enumerate(license_ids)
    )


def test_matching_ignores_cosmetic_but_not_substantive_changes(spark):
    cases = {
        f"MIT Licence\r\n\r\nCopyright (c) 2031 Pip Example\r\n\r\n{MIT}\r\n": "MIT",
        textwrap.indent(textwrap.fill(MIT.upper(), 23), " * "): "MIT",
        "© 2031 Fenby\n"
        + MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "“"): "MIT",
        "Copyright 2031 Wob\nAll rights reserved.\n\n"
        + re.sub(r"\n\d\.", "\n  *", BSD): "BSD-3-Clause",
        BSD.replace("HOLDER", "OWNER").replace("\n1.", "\n(a)"): "BSD-3-Clause",
        BSD.replace(
            "the copyright holder nor", "Wob & Sons,\nLtd. nor"
        ): "BSD-3-Clause",
        MIT.replace("THE\nAUTHORS OR COPYRIGHT HOLDERS", "PIP EXAMPLE"): "MIT",
        BSD.replace("the copyright holder nor", f"{prose(1, 60)} nor"): None,
        MIT.replace("without restriction", "with restriction"): None,
        MIT + " Use it for good only.": None,
        MIT[:-20]: None,
        "Licensed under a GPL-3.0 licence.": "GPL-3.0-only",
        "Licensed under AGPL-3.0 licence.": "AGPL-3.0-only",
    }
    result_df = scan_licenses(documents(spark, list(cases)))
    assert collect_by_doc_id(result_df, "license") == dict(enumerate(cases.values()))
    assert collect_by_doc_id(result_df, "is_license_text") == {
        doc_id: bool(name) for doc_id, name in enumerate(cases.values())
    }


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="this system has no licence files"
)
def test_identifies_long_licenses_regardless_of_formatting(spark):
    cases = []
    for name, license_id in SYSTEM_LICENSES.items():
        text = (SYSTEM_LICENSES_DIR / name).read_text()
        terms, end_marker, _ = text.partition("END OF TERMS AND CONDITIONS")
        reformatted = "Copyright (C) 2031 Wob\r\n" + textwrap.indent(
            text.upper().replace("LICENSE", "LICENCE"), " * "
        )
        cases += [
            (license_id, variant)
            for variant in (text, terms, terms + end_marker, reformatted)
        ]
        cases.append((None, text.lower().replace(" not ", " ", 1)))
    license_ids, texts = zip(*cases)
    result_df = scan_licenses(documents(spark, texts)).selectExpr(
        "doc_id", "if(is_license_text, license, NULL) AS whole"
    )
    assert collect_by_doc_id(result_df, "whole") == dict(enumerate(license_ids))


def test_notices_match_only_whole_lines_or_paragraphs(spark):
    texts = [
        f"All rights reserved.\n{prose(1)}\nReleased under the MIT license!\n// SPDX-License-Identifier: ISC",
        f"# Copyright 2031 Wob\n#\n{textwrap.indent(APACHE_HEADER, '# ')}\n#\nimport pets",
        "It is not released under the MIT License.",
        "All rights reserved.",
    ]
    assert rows(
        scan_licenses(documents(spark, texts)), "doc_id", "license", "licenses"
    ) == [
        (0, "MIT", ["ISC", RIGHTS_RESERVED, "MIT"]),
        (1, "Apache-2.0", ["Apache-2.0"]),
        (2, None, []),
        (3, RIGHTS_RESERVED, [RIGHTS_RESERVED]),
    ]


def test_handles_edge_case_rows(spark):
    texts = [None, "", "!!", f"{prose(2, 200_000)}\nours", "Ours", "Ours", "OURS."]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [0, 1, 2, 3, 4, 4, None]),
        "license",
        "digest",
        "lines",
        "place",
    )
    known_licenses = [("B", "ours"), ("A", "Ours"), ("Blank", " ")]
    expected = [(0, None), (1, None), (2, None), (3, "A"), (4, "A"), (None, "A")]
    assert rows(scan_licenses(docs_df, known_licenses), "doc_id", "license") == expected
    assert scan_licenses(docs_df.limit(0)).isEmpty()


def test_finds_sample_notices_without_python_udfs(spark, data_dir):
    result_df = queries.document_licenses(spark, data_dir)
    notice_pattern = re.compile(
        r"^(?:.*(?:icensed|Released) under .*|All rights reserved\.)$", re.MULTILINE
    )
    expected = {
        row["doc_id"]
        for row in read_records(data_dir, "documents")
        if notice_pattern.search(row["text"])
    }
    assert expected
    assert {
        doc_id
        for doc_id, name in collect_by_doc_id(result_df, "license").items()
        if name
    } == expected
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(result_df))
