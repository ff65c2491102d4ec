"""Test detection of license notices embedded in synthetic text."""

import random

import pytest

from logtally.llm.license_templates import LICENSES, License
from logtally.llm.licenses import compute_num_bands, scan_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_corpus,
    empty_corpus,
    random_text,
    random_words,
)


def get_license_names(row: dict) -> list[str]:
    return [match["license"] for match in row["matches"]]


def test_detects_every_wording_at_every_offset_without_false_positives(spark):
    rng = random.Random(1)
    cases = [
        (
            lic.name,
            f"{random_text(rng, offset)}\n{wording.upper()} {random_text(rng, offset % 3 * 9)}",
        )
        for lic in LICENSES
        for wording in lic.wordings
        for offset in range(7)
    ]
    negative_texts = [
        random_text(rng, 200),
        "all rights are reserved by the general public, version 3",
    ]
    actual = collect_by_id(
        scan_licenses(
            make_corpus(spark, [text for _, text in cases] + negative_texts)[0]
        )
    )
    for doc_id, (name, _) in enumerate(cases):
        (match,) = actual.pop(doc_id)["matches"]
        assert (match["license"], match["containment"], match["start"]) == (
            name,
            1.0,
            doc_id % 7,
        )
    assert list(actual.values()) == [{"matches": [], "category": None}] * (
        2 + len(EDGE_CASE_TEXTS)
    )


def test_containment_is_exact(spark):
    template = [
        f"{word}{i}" for i, word in enumerate(random_words(random.Random(2), 62))
    ]
    texts = [
        " ".join(
            "x" if i in range(4, 5 * num_edits, 5) else word
            for i, word in enumerate(template)
        )
        for num_edits in range(7)
    ]
    custom_licenses = [License("Made-Up-1.0", "restricted", (" ".join(template),))]
    actual = collect_by_id(scan_licenses(make_corpus(spark, texts)[0], custom_licenses))
    containments = [
        [match["containment"] for match in actual[num_edits]["matches"]]
        for num_edits in range(7)
    ]
    assert containments == [[(60 - 3 * num_edits) / 60] for num_edits in range(5)] + [
        [],
        [],
    ]


def test_long_document_with_multiple_notices_gets_strictest_category(spark):
    filler = (
        f"{random_text(random.Random(3), 100)}. Released under the MIT Licence. " * 500
    )
    row = collect_by_id(
        scan_licenses(make_corpus(spark, [filler + "Images: CC BY-NC 4.0"])[0])
    )[0]
    assert (get_license_names(row), row["category"]) == (
        ["CC-BY-NC-4.0", "MIT"],
        "restricted",
    )
    assert (row["matches"][1]["start"], row["matches"][1]["end"]) == (102, 105)


def test_detects_separate_notices_with_shared_wording(spark):
    wordings = {lic.name: lic.wordings for lic in LICENSES}
    cases = [
        [("BSD-3-Clause", -1), ("BSD-2-Clause", -1)],
        [("LGPL-3.0", -1), ("GPL-3.0", 2)],
        [("GPL-2.0", 1), ("GPL-3.0", -1)],
    ]
    separator = f" {random_text(random.Random(4), 250)} "
    texts = [
        separator.join(wordings[name][index] for name, index in case) for case in cases
    ]
    actual = collect_by_id(scan_licenses(make_corpus(spark, texts)[0]))
    for doc_id, case in enumerate(cases):
        assert get_license_names(actual[doc_id]) == sorted(name for name, _ in case)


def test_overlap_resolution_is_independent_of_position(spark):
    (lgpl_notice,) = (lic.wordings[-1] for lic in LICENSES if lic.name == "LGPL-3.0")
    apache_mit_notice = (
        "Apache License, Version 2.0 or the MIT License or Apache License, Version 2.0"
    )
    prefixes = [
        random_text(random.Random(5), num_words) for num_words in range(235, 260)
    ]
    texts = [
        f"{prefix} {notice}"
        for notice in (lgpl_notice, apache_mit_notice)
        for prefix in prefixes
    ]
    actual = collect_by_id(scan_licenses(make_corpus(spark, texts)[0]))
    names = [get_license_names(actual[doc_id]) for doc_id in range(len(texts))]
    assert names == [["LGPL-3.0"]] * len(prefixes) + [["Apache-2.0", "MIT"]] * len(
        prefixes
    )


def test_long_templates_need_fewer_bands_and_too_short_templates_are_rejected(spark):
    assert (
        compute_num_bands([200], 0.8, 1e-6)
        < 12
        < compute_num_bands([200, 1], 0.8, 1e-6)
    )
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(
            empty_corpus(spark), [License("Short", "permissive", ("two words",))]
        )


def test_empty_input(spark):
    assert scan_licenses(empty_corpus(spark)).isEmpty()
