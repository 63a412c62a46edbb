"""Test winnowing, banded alignment and end-to-end license scans."""

from __future__ import annotations

import time
from importlib import resources
from random import Random

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    assign_doc_ids,
    generate_text,
    load_sample_texts,
    with_duplicate_and_null_ids,
)
from tests.support import values
from tillwright.llm import licenses, queries
from tillwright.llm.license_templates import Template, standard_templates

INDEX = licenses.TemplateIndex(standard_templates(), min_coverage=0.8)
SAMPLE_NOTICES = {
    "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    "All rights reserved": "All-Rights-Reserved",
    "Released under the MIT License": "MIT",
    "Licensed under the Apache License, Version 2.0": "Apache-2.0",
    "licensed under the GNU General Public License, version 3": "GPL-3.0",
}


def find_licenses(text: str) -> list[tuple]:
    return [
        (name, coverage, text[start:end])
        for name, coverage, start, end in INDEX.scan([text.encode()])[0]
    ]


def read_license_text(name: str) -> str:
    return (
        resources.files("tillwright.llm") / "license_texts" / f"{name}.txt"
    ).read_text(encoding="utf-8")


def test_winnow_selects_a_fingerprint_in_every_window():
    hashes = np.random.default_rng(0).integers(50, size=1000)
    positions = licenses.winnow(hashes)
    assert (
        np.diff([-1, *positions, len(hashes)]).max() <= licenses.WINNOW_WINDOW_SIZE
        and len(positions) < len(hashes) / 2
    )


@pytest.mark.parametrize("seed", range(20))
def test_banded_alignment_score_matches_full_alignment_for_small_edits(seed):
    rng = Random(seed)
    template = [rng.randrange(30) for _ in range(60)]
    text = [
        word
        for original in template
        for word in rng.choices([[original], [], [original, 99], [98]], [17, 1, 1, 1])[
            0
        ]
    ]
    scores = -np.add.outer(np.arange(len(template) + 1), np.arange(len(text) + 1))
    for i, j in np.ndindex(len(template), len(text)):
        match_score = licenses.MATCH if template[i] == text[j] else licenses.MISMATCH
        scores[i + 1, j + 1] = max(
            scores[i, j] + match_score,
            scores[i, j + 1] + licenses.GAP,
            scores[i + 1, j] + licenses.GAP,
        )
    assert licenses.extend(tuple(template), tuple(text))[0] == scores.max()


def test_each_template_matches_only_its_own_license():
    for template in standard_templates():
        matches = find_licenses(
            f"{generate_text(1, 30)} {template.text}\n{generate_text(2, 30)}"
        )
        assert matches == [(template.license, 1.0, template.text.rstrip("."))]


def test_reports_partial_coverage_for_reflowed_and_edited_license():
    words = standard_templates()[0].text.upper().split()
    edited = [*words[:20], "and", "their", "heirs", *words[20:40], *words[45:]]
    ((name, coverage, span),) = find_licenses("/* é " + "\n * ".join(edited) + " */")
    assert (
        name == "MIT"
        and 0.9 < coverage < 0.96
        and span.startswith("PERMISSION")
        and span.endswith("SOFTWARE")
    )
    assert find_licenses(" ".join(words[:40])) == []


def test_full_license_span_includes_disclaimer():
    text = f"""{standard_templates()[0].text}
    The software is provided "as is", without warranty of any kind, express or implied, including but not limited to
    the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the
    authors or copyright holders be liable for any claim, damages or other liability, whether in an action of
    contract, tort or otherwise, arising from, out of or in connection with the software or the use or other
    dealings in the software"""
    assert find_licenses(f"{generate_text(1, 30)} {text}. {generate_text(2, 30)}") == [
        ("MIT", 1.0, text)
    ]


@pytest.mark.parametrize("name", ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1"])
def test_detects_license_terms_without_appendix_header(name):
    terms = "".join(
        read_license_text(name).partition("END OF TERMS AND CONDITIONS")[:2]
    ).strip()
    assert find_licenses(terms) == [(name, 1.0, terms)]


def test_rejects_partial_long_license_without_realigning_every_hit():
    text = read_license_text("GPL-3.0")
    start_time = time.process_time()
    assert (
        find_licenses(
            f"{text[: len(text) // 2]} {' '.join(reversed(text[len(text) // 2 :].split()))}"
        )
        == []
    )
    assert time.process_time() - start_time < 10


def test_ignores_unknown_versions_and_finds_all_repeated_notices():
    assert (
        find_licenses(
            "Licensed under the GNU General Public License, version 1. Released under the ABC License."
        )
        == []
    )
    assert len(find_licenses("All rights reserved.\n" * 50)) == 50
    assert INDEX.scan([b"All rights", b"reserved"]) == [[], []]


def test_detects_license_notices_in_sample(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    rows = queries.license_scan(spark, sample_dir).collect()
    assert len(rows) == len(texts) and any(row.n_matches for row in rows)
    for row in rows:
        text = texts[row.doc_id]
        expected = [
            (name, text.find(notice), len(notice))
            for notice, name in SAMPLE_NOTICES.items()
            if notice in text
        ]
        assert {
            f"{name}:{start}:{start + size}" for name, start, size in expected
        } <= set(row.spans.split(","))
        assert (
            row.n_matches == 0 or "licens" in text.lower() or "reserved" in text.lower()
        )


def test_edge_case_rows_custom_templates_and_empty_input(spark):
    rows = with_duplicate_and_null_ids(
        assign_doc_ids(
            [*EDGE_CASE_TEXTS, generate_text(1, 100_000) + " For staff only"]
        )
    )
    results = licenses.scan_licenses(
        documents(spark, rows), [Template("Staff", "for staff only")]
    ).collect()
    assert (
        sorted(len(row.matches) for row in results) == [0] * (len(rows) - 3) + [1] * 3
    )
    assert values(licenses.scan_licenses(documents(spark, {1: "a b c"}), [])) == [
        (1, [])
    ]
    assert values(licenses.scan_licenses(documents(spark, {}))) == []
    with pytest.raises(ValueError, match="fewer than 3 words"):
        licenses.TemplateIndex([Template("Short", "too short")], 0.8)
