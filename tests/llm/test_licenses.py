"""Tests for the licence scan against a brute-force match of every template at every position."""

import math
import re
from itertools import groupby
from pathlib import Path

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_random_words,
    get_executed_plan,
    generate_words,
    get_ngrams,
)
from touchline.llm import frames, licenses, queries
from touchline.llm.license_notices import NOTICES, LicenseTemplate, load_templates
from touchline.llm.licenses import BandingConfig, scan_licenses

SYSTEM_LICENCES = Path("/usr/share/common-licenses")


def shingles(text):
    return get_ngrams(re.findall(r"[^\W_]+", (text or "").lower()), 3)


def occurrences(doc_shingles, template):
    """Yield (containment, specificity, extent) for the best span in each run of matching windows."""
    template_set = set(template)
    span = math.ceil(1.5 * len(template))
    if len(template_set & set(doc_shingles)) < 0.8 * len(template_set):
        return
    starts = range(1 - span, len(doc_shingles))
    overlaps = {
        start: len(template_set & set(doc_shingles[max(start, 0) : start + span]))
        for start in starts
    }
    for meets_threshold, run in groupby(
        starts, lambda start: 5 * overlaps[start] >= 4 * len(template_set)
    ):
        if meets_threshold:
            max_overlap, best_starts = max(
                (count, list(group)) for count, group in groupby(run, overlaps.get)
            )
            first, last = sorted((best_starts[-1], best_starts[0] + span - 1))
            yield max_overlap / len(template_set), 2 * max_overlap - len(
                template_set
            ), set(range(first, last + 1))


def scan_licenses_reference(texts):
    expected = {}
    templates = [(name, shingles(text)) for name, text in NOTICES]
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        matches = [
            (name, *m)
            for name, template in templates
            for m in occurrences(doc_shingles, template)
        ]
        for name, containment, specificity, extent in matches:
            more_specific = [
                other
                for *_, other_specificity, other in matches
                if other_specificity > specificity
            ]
            if not any(
                2 * len(other & extent) >= len(extent) for other in more_specific
            ):
                expected[doc_id, name] = max(
                    containment, expected.get((doc_id, name), 0)
                )
    return expected


def detect_license_names(spark, texts, templates=NOTICES):
    matches = scan_licenses(make_documents_df(spark, texts), templates).collect()
    return [
        {row.license for row in matches if row.doc_id == doc_id}
        for doc_id in range(len(texts))
    ]


def longest_notice(name):
    return max((text for license_, text in NOTICES if license_ == name), key=len)


@pytest.mark.parametrize("broadcast_rows", [frames.BROADCAST_ROWS, -1])
def test_finds_all_contained_templates(spark, settings, monkeypatch, broadcast_rows):
    def keep_with_plan_check(workspace, df, path, original_keep=frames.Workspace.keep):
        assert not re.search(
            "Python|InArrow|Cartesian|NestedLoop", get_executed_plan(df)
        )
        return original_keep(workspace, df, path)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    monkeypatch.setattr(frames.Workspace, "keep", keep_with_plan_check)
    texts = [
        *EDGE_CASE_TEXTS,
        " ".join(generate_words(0, 100_000)) + "\nALL RIGHTS\nRESERVED",
        "all rights",
    ]
    for i, (_, notice) in enumerate(NOTICES):
        words = notice.split()
        for variant in (
            words,
            words[1:],
            words[: len(words) // 2],
            [*words[:9], "odd", *words[10:]],
        ):
            texts.append(
                " ".join(generate_words(i, i % 7) + variant + generate_words(-i, i % 4))
            )
    expected = scan_licenses_reference(texts)
    matches_df = scan_licenses(
        make_documents_df(spark, texts, clashing=["license", "band", "start", "place"])
    )
    assert {row[:2]: row.containment for row in matches_df.collect()} == expected
    assert len(expected) > len(NOTICES) and min(expected.values()) < 1


def test_each_notice_matches_only_its_own_license(spark):
    assert detect_license_names(spark, [text for _, text in NOTICES]) == [
        {name} for name, _ in NOTICES
    ]


def test_distinguishes_six_creative_commons_licenses(spark):
    terms = {
        "BY": "Attribution",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
        "SA": "ShareAlike",
    }
    notices = {}
    for variant in ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND"):
        name = "-".join(terms[term] for term in variant.split("-"))
        notices[f"Licensed under CC {variant} 4.0."] = variant
        notices[f"Under a Creative Commons {name} 4.0 International License."] = variant
    expected = [
        (doc_id, f"CC-{variant}-4.0", 1.0)
        for doc_id, variant in enumerate(notices.values())
    ]
    assert (
        sorted(scan_licenses(make_documents_df(spark, notices)).collect()) == expected
    )


def test_spdx_tag_matches_only_its_own_license(spark):
    tags = {
        "MIT": "MIT",
        "Apache-2.0": "Apache-2.0",
        "BSD-3-Clause": "BSD-3-Clause",
        "GPL-2.0-only": "GPL-2.0",
        "GPL-3.0-or-later": "GPL-3.0",
        "LGPL-3.0-only": "LGPL-3.0",
        "AGPL-3.0-only": "AGPL-3.0",
        "CC-BY-NC-SA-4.0": "CC-BY-NC-SA-4.0",
    }
    texts = [
        f"// SPDX-License-Identifier: {tag}\nint main();"
        for tag in (*tags, "Unheard-Of")
    ]
    expected = [(doc_id, name, 1.0) for doc_id, name in enumerate(tags.values())]
    assert sorted(scan_licenses(make_documents_df(spark, texts)).collect()) == expected


def test_matches_adjacent_related_notices_but_not_scattered_fragments(spark):
    gpl, affero, mit = map(longest_notice, ("GPL-3.0", "AGPL-3.0", "MIT"))
    fragments = [" ".join(ngram) for ngram in get_ngrams(mit.split(), 6)[::3]]
    scattered = f" {' '.join(generate_words(0, 30))} ".join(fragments)
    assert detect_license_names(spark, [f"{gpl} {affero}", scattered]) == [
        {"GPL-3.0", "AGPL-3.0"},
        set(),
    ]


@pytest.mark.skipif(
    not (SYSTEM_LICENCES / "MPL-1.1").exists(), reason="needs licence texts"
)
def test_full_license_texts_match_their_own_license(spark):
    texts_by_name = dict(load_templates(str(SYSTEM_LICENCES)))
    texts = list(texts_by_name.values())
    assert detect_license_names(spark, texts, load_templates(str(SYSTEM_LICENCES))) == [
        {name} for name in texts_by_name
    ]
    spdx_ids = {"BSD": "BSD-3-Clause"} | {
        n: f"{n}.0" for n in texts_by_name if re.search(r"GPL-\d$", n)
    }
    expected = [{spdx_ids.get(name, name)} - {"Artistic"} for name in texts_by_name]
    assert detect_license_names(spark, texts) == expected


def test_only_near_duplicates_are_candidates_for_long_template(spark):
    template_words = generate_words("terms", 5000)
    texts = [replace_random_words(template_words, 30 * i, i) for i in range(10)]
    texts += [generate_words(i, 300) + template_words[i : i + 20] for i in range(100)]
    docs = make_documents_df(spark, map(" ".join, texts))
    templates = [LicenseTemplate("Long", " ".join(template_words))]
    matches = sorted(scan_licenses(docs, templates).collect())
    assert [row.doc_id for row in matches] == list(range(10)) and 0.8 < matches[
        -1
    ].containment < 0.9
    template_table = licenses._build_template_table(
        spark, templates, 0.8, BandingConfig()
    )
    assert (
        licenses._retrieve_candidates(docs, template_table, BandingConfig()).count()
        == 10
    )


def test_custom_templates_duplicate_rows_and_empty_input(spark):
    templates = [
        LicenseTemplate("Mine", "do not copy this"),
        LicenseTemplate("A", "no"),
        LicenseTemplate("B", None),
    ]
    docs = make_documents_df(
        spark, [(1, "Do not copy this!")] * 2 + [(None, "do not copy this")]
    )
    assert scan_licenses(docs, templates).collect() == [(1, "Mine", 1.0)]
    assert scan_licenses(docs, []).collect() == []
    assert scan_licenses(make_documents_df(spark, [])).collect() == []


def test_job_returns_one_row_per_doc_id_and_license(spark, tmp_path):
    rows = [(1, "All rights reserved")] * 2 + [(2, None), (None, "All rights reserved")]
    make_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    actual = sorted(queries.license_scan(spark, str(tmp_path)).collect())
    assert actual == [(1, "All-Rights-Reserved", 1.0), (2, None, None)]


@pytest.mark.parametrize("rows", [1, 2])
def test_band_count_is_minimal_for_least_similar_windows(rows):
    banding = BandingConfig(window=6, rows=rows, miss_probability=1e-4)
    band_miss_prob = 1 - (1 / 11) ** rows
    num_bands = banding.bands(size=6, shared=1)
    assert band_miss_prob**num_bands <= 1e-4 < band_miss_prob ** (num_bands - 1)
    assert banding.bands(size=5000, shared=4000) < num_bands / 10
