"""Tests for PII redaction. All addresses, numbers and names used here are synthetic."""

import math
import random
import re
from collections import Counter
from hashlib import sha256

import pytest

from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)
from yieldmap.llm.queries import personal_data
from yieldmap.llm.sanitising import DisclosurePolicy, revealing_terms, sanitise


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def expected_spans(text):
    spans = [
        (match.start(), priority, kind, match.end())
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def test_entity_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    fragments = [
        "4111 1111 1111 1111",
        "a@b.c",
        "1.2.3.4",
        "+1 (555) 010-0199",
        *"0179.@+- _😀\n",
        "256",
        "0255",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS[:6],
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 +4111111111111111@x.y 😀😀 00000000000000000001.2.3.4",
        "7" * 30_000 + " and " + "1.2.3.4, " * 3000,
        *("".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)),
    ]
    actual = collect_by_id(
        sanitise(make_documents_df(spark, texts), DisclosurePolicy(min_contexts=10**6))
    )
    for doc_id, text in enumerate(texts):
        spans = [
            tuple(span.values())
            for span in actual[doc_id]["spans"]
            if span["kind"] in REFERENCE_PII_RULES
        ]
        assert spans == expected_spans(text), text


def test_replaces_entities_with_placeholders_and_preserves_other_columns(spark):
    texts = [
        "😀 mail jo@example.org, call +1 555 010 0199.",
        "+4111111111111111@x.y!",
        None,
        "x" * 300_000 + " @",
        "a",
        "b",
    ]
    documents = with_conflicting_columns(
        make_documents_df(spark, texts, [0, 1, 2, 3, 4, 4])
    )
    actual = collect_by_id(sanitise(documents))
    assert [actual[doc_id]["sanitised"] for doc_id in range(5)] == [
        "😀 mail [EMAIL], call [PHONE].",
        "[EMAIL]!",
        None,
        texts[3],
        "b",
    ]
    assert actual[0]["term"] == [("kept", 1)]


def test_redacts_adjacent_numeric_entities(spark):
    card = "4111111111111111"
    phone = "+1 (555) 010-0199"
    expected = {
        f"{phone} {card}.": "[PHONE] [CARD].",
        f"{card} {card} 10.0.0.7 {card}, {card}": "[CARD] [CARD] [IP] [CARD], [CARD]",
        f"{phone} 110.120.130.7": "[PHONE] [IP]",
        "+1 234 567 890 123 456 789 and 7 4111111111111112": "+1 234 567 890 123 456 789 and 7 4111111111111112",
    }
    actual = collect_by_id(sanitise(make_documents_df(spark, list(expected))))
    assert {row["text"]: row["sanitised"] for row in actual.values()} == expected
    assert [span["kind"] for span in actual[1]["spans"]] == [
        "run_on",
        "run_on",
        "ip",
        "run_on",
        "card",
    ]


def test_redacts_disclosing_terms_and_ignores_duplicates_as_evidence(spark):
    rng = random.Random(5)
    mentions = [
        f"the {generate_text(rng, 3)} Quillfeather Zorblat q7@example.org {generate_text(rng, 3)}"
        for _ in range(30)
    ]
    duplicates = ["Wobblewick 10.0.0.7"] * 20
    texts = [
        *mentions,
        "ask Zorblat about it",
        *duplicates,
        *(f"the {generate_text(rng, 40)}" for _ in range(300)),
    ]
    actual = collect_by_id(sanitise(make_documents_df(spark, texts)))
    for doc_id in range(30):
        assert actual[doc_id]["sanitised"] == texts[doc_id].replace(
            "Quillfeather Zorblat q7@example.org", "[REMOVED] [EMAIL_RELATED] [EMAIL]"
        )
    assert actual[30]["sanitised"] == "ask [EMAIL_RELATED] about it"
    assert actual[30]["spans"] == [{"kind": "term", "start": 4, "end": 11}]
    assert actual[31]["sanitised"] == "Wobblewick [IP]"
    assert all(
        actual[doc_id]["sanitised"] == texts[doc_id] for doc_id in range(51, len(texts))
    )


def test_redacts_name_in_boilerplate_signature(spark):
    rng = random.Random(6)
    boilerplate = "with kind regards and best wishes from all of us here"
    signed_texts = [
        f"{generate_text(rng, 30)} {boilerplate} Quillfeather q7@example.org"
        for _ in range(10)
    ]
    texts = [
        *signed_texts,
        *(f"{generate_text(rng, 30)} {boilerplate}" for _ in range(100)),
    ]
    actual = collect_by_id(sanitise(make_documents_df(spark, texts)))
    expected = [
        text.replace("Quillfeather q7@example.org", "[REMOVED] [EMAIL]")
        for text in texts
    ]
    assert [actual[doc_id]["sanitised"] for doc_id in range(len(texts))] == expected


def test_name_far_from_email_counts_as_cooccurrence(spark):
    rng = random.Random(7)
    near_texts = [
        f"{generate_text(rng, 5)} Zorblat Wobblewick q7@example.org {generate_text(rng, 5)}"
        for _ in range(3)
    ]
    far_texts = [f"Zorblat {generate_text(rng, 60)} q7@example.org" for _ in range(20)]
    other_email_texts = [
        f"Wobblewick {generate_text(rng, 60)} other{i}@example.org" for i in range(20)
    ]
    texts = [
        *near_texts,
        *far_texts,
        *other_email_texts,
        *(generate_text(rng, 40) for _ in range(300)),
    ]
    actual = collect_by_id(sanitise(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["sanitised"] == re.sub(
            r"\w+@example.org", "[EMAIL]", text
        ).replace("Zorblat", "[REMOVED]")


def test_redacts_name_that_never_appears_near_its_email(spark):
    rng = random.Random(8)
    vocabulary = generate_text(rng, 3000).split()
    filler = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(330)]
    texts = [*(f"Zorblat {text} q7@example.org" for text in filler[:30]), *filler[30:]]
    actual = collect_by_id(sanitise(make_documents_df(spark, texts)))
    assert [actual[doc_id]["sanitised"] for doc_id in range(330)] == [
        f"[REMOVED] {text} [EMAIL]" for text in filler[:30]
    ] + filler[30:]


def test_near_duplicates_do_not_trigger_term_redaction(spark):
    rng = random.Random(9)
    base_text = "the photosynthesis lecture is at 10.0.0.7"
    near_duplicates = [
        base_text,
        f"{base_text} today",
        f"so {base_text}",
        *(f"{base_text} {generate_text(rng, 1)}" for _ in range(200)),
    ]
    actual = collect_by_id(
        sanitise(
            make_documents_df(
                spark, [*near_duplicates, *(generate_text(rng, 40) for _ in range(900))]
            )
        )
    )
    assert [actual[doc_id]["sanitised"] for doc_id in range(len(near_duplicates))] == [
        text.replace("10.0.0.7", "[IP]") for text in near_duplicates
    ]


def test_disclosure_scores_match_brute_force_cooccurrence_counts(spark):
    rng, texts = random.Random(10), []
    for _ in range(600):
        person_ids = rng.sample(range(25), rng.choice([0, 1, 1, 2]))
        names = [
            f"name{person_id}"
            for person_id in [*person_ids, rng.randrange(80)]
            if rng.random() < 0.8
        ]
        texts.append(
            " ".join(
                [
                    *names,
                    generate_text(rng, 20),
                    *(f"p{person_id}@example.org" for person_id in person_ids),
                ]
            )
        )
    terms_and_entities = [
        (set(re.findall(r"\w+", text)), set(re.findall(r"\w+@", text)))
        for text in texts
    ]
    term_counts, entity_counts = (
        Counter(item for sets in terms_and_entities for item in sets[i]) for i in (0, 1)
    )
    expected = {}
    for (term, entity), pair_count in Counter(
        (t, e)
        for terms, entities in terms_and_entities
        for t in terms
        for e in entities
    ).items():
        information = math.log(600 / entity_counts[entity])
        disclosure = (
            math.log(600 * pair_count / (term_counts[term] * entity_counts[entity]))
            / information
        )
        if (
            pair_count >= 3
            and pair_count * information >= math.log(600)
            and disclosure >= 0.7
        ):
            expected[term] = max(disclosure, expected.get(term, 0))
    actual_df = revealing_terms(
        make_documents_df(spark, texts),
        DisclosurePolicy(min_novelty=0, generalise_from=0.7),
    )
    assert len(expected) >= 50 and {
        row.term: row.disclosure for row in actual_df.collect()
    } == pytest.approx(expected)


def test_pii_report_on_sample_documents(spark, data_dir):
    actual = collect_by_id(personal_data(spark, data_dir))
    for document in read_sample_rows(data_dir, "documents"):
        spans, row = expected_spans(document["text"]), actual[document["doc_id"]]
        serialised_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == sha256(",".join(serialised_spans).encode()).hexdigest()
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in REFERENCE_PII_RULES
        ] == serialised_spans
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans)
            for kind in REFERENCE_PII_RULES
        )


def test_empty_input_returns_no_rows(spark):
    assert sanitise(make_documents_df(spark, [])).count() == 0
