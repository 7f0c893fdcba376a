"""Test that licence detection matches every template and distinguishes near misses."""

import re
import textwrap

import pytest

from riskframe.llm.license_templates import STANDARD_TEMPLATES, LicenseTemplate
from riskframe.llm.licenses import LicenseScan, find_licenses
from riskframe.llm.queries import license_report
from tests.llm.support import collect_sorted, make_documents_df, make_text, read_texts

LICENSE_TEXTS = {
    template.license: template.wording
    for template in STANDARD_TEMPLATES
    if template.form == "text"
}


def collect_license_notices(spark, texts, **scan_options):
    notices_df = find_licenses(
        make_documents_df(spark, texts), LicenseScan(**scan_options)
    )
    return collect_sorted(notices_df, "license_notices")


def test_detects_every_template_in_wrapped_comment(spark):
    def format_as_comment(wording):
        return "\n".join(f"    # {line}" for line in textwrap.wrap(wording.upper(), 60))

    prefix = make_text(300, "before") + "\n"
    texts = [
        f"{prefix}{format_as_comment(template.wording)}\n{make_text(300, 0)}"
        for template in STANDARD_TEMPLATES
    ]
    for template, text, notices in zip(
        STANDARD_TEMPLATES, texts, collect_license_notices(spark, texts)
    ):
        assert [(notice.license, notice.form) for notice in notices] == [template[:2]]
        (notice,) = notices
        assert notice.missing_words == notice.added_words == []
        matched_words = re.findall(r"\w+", text[notice.start : notice.end])
        assert matched_words == re.findall(r"\w+", template.wording.upper())


def test_reports_changed_wording_and_rejects_changed_meaning(spark):
    renamed, negated, other_version, denied, mention = collect_license_notices(
        spark,
        [
            LICENSE_TEXTS["BSD-3-Clause"].replace(
                "name of the copyright holder", "name of Example Ltd"
            ),
            LICENSE_TEXTS["MIT"].replace("is hereby granted", "is hereby not granted"),
            "Licensed under the GNU General Public License, version 4.",
            "This is not released under the MIT License.",
            "A driving licence gives you permission to drive, without any warranty.",
        ],
    )
    assert [(n.license, n.missing_words, n.added_words) for n in renamed] == [
        ("BSD-3-Clause", ["the", "copyright", "holder"], ["example", "ltd"])
    ]
    assert negated == other_version == denied == mention == []


def test_returns_all_notices_in_long_text_in_order(spark):
    parts = [
        "All rights reserved.",
        LICENSE_TEXTS["ISC"],
        "Released under CC BY-SA 4.0",
        LICENSE_TEXTS["MIT"],
    ]
    (notices,) = collect_license_notices(
        spark, [make_text(30_000, 0) + "\n" + "\n".join(parts * 6)]
    )
    expected = ["LicenseRef-All-Rights-Reserved", "ISC", "CC-BY-SA-4.0", "MIT"]
    assert [notice.license for notice in notices] == expected * 6


def test_custom_templates_require_cue_and_ties_resolve_to_first_template(spark):
    tied_templates = [
        LicenseTemplate(name, "text", "Share this recipe with every baker")
        for name in "BA"
    ]
    with pytest.raises(ValueError, match="no cue"):
        LicenseScan(tied_templates)
    texts = ["Do share this recipe with every baker!"]
    (notices,) = collect_license_notices(
        spark, texts, templates=tied_templates, cues="bak"
    )
    assert [(notice.license, notice.start, notice.rank) for notice in notices] == [
        ("B", 3, 1)
    ]


def test_report_counts_every_license_notice_in_corpus(spark, medium_dir):
    expected_counts = [
        len(re.findall(r"d under|rights reserved", text))
        for text in read_texts(medium_dir)
    ]
    assert (
        collect_sorted(license_report(spark, medium_dir), "n_notices")
        == expected_counts
    )
