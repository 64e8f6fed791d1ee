import random
import re
from itertools import pairwise, product

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_id,
    make_documents_df,
    read_sample_rows,
    with_conflicting_columns,
)
from yieldmap.llm.licenses import (
    PHRASES,
    TEMPLATES,
    find_matching_blocks,
    scan_licenses,
)
from yieldmap.llm.queries import license_labels

# Synthetic test data: a BSD notice with two words changed in its first sentence.
EDITED_BSD_NOTICE = """
Redistribution and usage in source and binary forms, with or without changes, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
distribution. THIS SOFTWARE IS PROVIDED BY THE REGENTS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE REGENTS OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS
OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT,
STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN
IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""


def tokenize_license_text(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def expected_phrase_positions(text):
    words = tokenize_license_text(text)
    return sorted(
        (n, label)
        for phrase, label in PHRASES.items()
        for n in range(len(words))
        if words[n : n + len(phrase.split())] == phrase.split()
    )


def assert_finds_every_span(spark, texts, templates, percent):
    """Assert that the maximum containment per text and template matches a brute-force sliding-window search."""
    expected = []
    for (doc_id, text), (template_id, template) in product(
        enumerate(texts), enumerate(templates)
    ):
        text_bigrams, template_bigrams = list(pairwise(text.split())), list(
            pairwise(template.split())
        )
        spans = (
            text_bigrams[
                start : start + len(template_bigrams) + len(template_bigrams) // 4
            ]
            for start in range(len(text_bigrams))
        )
        max_overlap = max(
            (len(set(template_bigrams) & set(span)) for span in spans), default=0
        )
        if 100 * max_overlap >= percent * len(set(template_bigrams)):
            expected.append(
                (doc_id, template_id, max_overlap / len(set(template_bigrams)))
            )
    actual_df = (
        find_matching_blocks(make_documents_df(spark, texts), templates, percent)
        .groupBy("doc_id", "template")
        .max("containment")
    )
    assert expected and sorted(map(tuple, actual_df.collect())) == expected


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_block_filters_have_no_false_negatives(spark, percent):
    rng = random.Random(percent)
    templates = {
        " ".join(rng.choices("abcde", k=rng.randint(2, 11))): f"label-{n}"
        for n in range(12)
    }
    texts = [
        " ".join(rng.choices("abcdez", [6, 4, 3, 2, 1, 1], k=rng.randint(0, 90)))
        for _ in range(60)
    ]
    assert_finds_every_span(spark, texts, templates, percent)


def test_detects_notices_with_line_breaks_and_edits(spark):
    edited_notice = "Permission is hereby granted,\n * free of charge, to any person obtaining a copy of THAT software"
    texts = [
        "filler " * 20_000 + edited_notice,
        "Under the MIT-License; CC BY-NC cc by nc. All rights reserved",
        "released under the Apache license, under the mİt license",
        *EDGE_CASE_TEXTS,
        "superseded",
    ]
    ids = [*range(len(texts) - 1), 0]
    actual = collect_by_id(
        scan_licenses(
            with_conflicting_columns(
                make_documents_df(spark, [*texts[:-1], "a " + texts[-1]], ids)
            )
        )
    )
    assert (actual[0]["labels"], actual[0]["score"], actual[0]["places"]) == (
        ["mit"],
        13 / 15,
        [],
    )
    assert (actual[1]["labels"], actual[1]["score"]) == (
        ["all-rights-reserved", "cc-by-nc", "mit"],
        1.0,
    )
    assert [tuple(match.values()) for match in actual[1]["places"]] == [
        (0, "mit"),
        (4, "cc-by-nc"),
        (7, "cc-by-nc"),
    ]
    for n, text in list(enumerate(texts))[2:-1]:
        assert (actual[n]["labels"], actual[n]["score"], actual[n]["n_words"]) == (
            [],
            0.0,
            len(tokenize_license_text(text)),
        )


def test_detects_edited_full_notice_and_license_names_without_article(spark):
    expected = {
        "filler " * 333 + EDITED_BSD_NOTICE: ["bsd"],
        "Licensed under GNU General Public License v3": ["gpl"],
        "Licensed under GNU Lesser General Public License v3": ["lgpl"],
        "Licensed under GNU Affero General Public License v3": ["agpl"],
        "all rights " + "filler " * 40 + "rights reserved": [],
    }
    actual = collect_by_id(scan_licenses(make_documents_df(spark, list(expected))))
    assert [actual[n]["labels"] for n in range(len(expected))] == list(
        expected.values()
    )


def test_each_template_matches_only_its_own_label(spark):
    actual = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, ["filler " * 7 * n + text for n, text in enumerate(TEMPLATES)]
            )
        )
    )
    for n, label in enumerate(TEMPLATES.values()):
        assert (actual[n]["labels"], actual[n]["score"]) == ([label], 1.0)


def test_mixed_template_lengths_cause_no_false_negatives(spark):
    rng = random.Random(8)
    templates = {
        " ".join(rng.choices("abcdefg", k=n_words)): f"label-{n_words}"
        for n_words in (4, 9, 25, 33, 100)
    }
    texts = [
        " ".join(rng.choices("abcdefgz", k=rng.randint(0, 400))) for _ in range(30)
    ]
    assert_finds_every_span(spark, texts, templates, 60)


def test_detects_gpl_notice_without_gnu_keyword(spark):
    notices = [
        text for text, label in TEMPLATES.items() if label == "gpl" and len(text) > 200
    ]
    actual = collect_by_id(
        scan_licenses(
            make_documents_df(
                spark, [re.sub(r"GNU\s+General", "General", text) for text in notices]
            )
        )
    )
    assert notices and all(
        row["labels"] == ["gpl"] and row["score"] > 0.9 for row in actual.values()
    )


def test_distant_words_do_not_match_at_any_offset(spark):
    texts = [
        "filler " * offset + "all rights " + "other " * 18 + "rights reserved"
        for offset in range(45)
    ]
    assert {
        row["score"]
        for row in collect_by_id(
            scan_licenses(make_documents_df(spark, texts))
        ).values()
    } == {0}


def test_license_labels_match_reference_on_sample_documents(spark, data_dir):
    actual = collect_by_id(license_labels(spark, data_dir))
    for document in read_sample_rows(data_dir, "documents"):
        text = document["text"]
        row = actual[document["doc_id"]]
        matches = expected_phrase_positions(text)
        starts = [start for start, _ in matches]
        assert (row["n_words"], row["n_base"]) == (
            len(tokenize_license_text(text)),
            len(matches),
        )
        assert (row["first_word"], row["last_word"]) == (
            min(starts, default=None),
            max(starts, default=None),
        )
        assert row["base_labels"] == ",".join(sorted({label for _, label in matches}))
        assert ("gpl" in row["labels"].split(",")) == (
            " gnu general public license" in " ".join(tokenize_license_text(text))
        )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_documents_df(spark, [])).count() == 0
