"""Tests for PII redaction against reference regexes. All names and numbers are synthetic."""

import random
import re

from logtally.llm.privacy import sanitise
from tests.llm.corpora import collect_by_id, make_corpus, empty_corpus, random_text


def extract_digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    digits = extract_digits(value)[::-1]
    checksum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 14 <= len(digits) <= 19 and checksum % 10 == 0


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_RULES.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def get_spans(row: dict) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in row["spans"]]


def test_detects_and_masks_pii_entities(spark):
    rng = random.Random(1)
    fragments = [
        *(
            "a.b@c.example",
            "10.0.0.255",
            "1.2.3.256",
            "4111 1111-1111 1111",
            "+1 (555) 010-0000",
        ),
        *(
            "@",
            ".",
            "_x",
            "0",
            "00",
            " ",
            " ",
            "-",
            "+",
            "é\U0001f600",
            "﻿",
            "\n",
            " and ",
        ),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(400)]
    documents, texts_by_id = make_corpus(spark, texts)
    actual = collect_by_id(sanitise(documents, max_disclosure=2))
    assert {doc_id: get_spans(row) for doc_id, row in actual.items()} == {
        doc_id: find_expected_spans(text) for doc_id, text in texts_by_id.items()
    }
    for doc_id, text in texts_by_id.items():
        masked_positions = {
            pos
            for _, start, end in find_expected_spans(text)
            for pos in range(start, end)
        }
        unmasked_text = "".join(
            char for pos, char in enumerate(text) if pos not in masked_positions
        )
        assert (
            re.sub(r"\[(EMAIL|IP|CARD|PHONE)]", "", actual[doc_id]["text"])
            == unmasked_text
        )


def test_handles_very_long_words_numbers_and_lists(spark):
    email_list = "".join(f"é user{i}@mail.example " for i in range(3000))
    texts = [
        "a" * 500_000 + "@",
        "7" * 500_000,
        "1 " * 200_000,
        "a@b" + ".c" * 100_000,
        email_list,
    ]
    actual = collect_by_id(sanitise(make_corpus(spark, texts)[0]))
    assert [len(actual[doc_id]["spans"]) for doc_id in range(5)] == [0, 0, 0, 1, 3000]
    assert actual[4]["text"] == "é [EMAIL] " * 3000


def test_generalises_or_removes_quasi_identifiers(spark):
    rng = random.Random(2)
    texts = [
        "Write to Marwick Zyqx at mz@mail.example today.",
        "Zyqx, marwick (MZ@mail.example) will write today.",
        "Marwick keeps bees.",
        "Seen once: Oddname and other@mail.example",
        "The glimpox ward uses tarvex.",
        "Tarvex treats Glimpox.",
        *(f"Write to the market today at {random_text(rng, 5)}" for _ in range(300)),
    ]
    documents, texts_by_id = make_corpus(spark, texts)
    actual = collect_by_id(sanitise(documents, protected_terms=["glimpox"]))
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == texts_by_id | {
        0: "Write to mar* [REMOVED] at [EMAIL] today.",
        1: "[REMOVED], mar* ([EMAIL]) will write today.",
        2: "mar* keeps bees.",
        3: "Seen once: Oddname and [EMAIL]",
        4: "The [PROTECTED] ward uses [REMOVED].",
        5: "[REMOVED] treats [PROTECTED].",
    }
    assert get_spans(actual[0]) == [
        ("term", 9, 16),
        ("term", 17, 21),
        ("email", 25, 40),
    ]
    assert get_spans(actual[2]) == [("term", 0, 7)]
    assert (
        collect_by_id(sanitise(documents, everywhere=False))[2]["text"]
        == "Marwick keeps bees."
    )


def test_redacts_name_that_cooccurs_with_distant_email(spark):
    body = "and so on " * 200
    messages = [
        f"Zyqx {body}zq@mail.example",
        f"Zyqx, {body}zq@mail.example or 10.0.0.1",
    ]
    documents, texts_by_id = make_corpus(
        spark, [*messages, messages[0], *["and so on, or not"] * 100]
    )
    assert {
        doc_id: row["text"]
        for doc_id, row in collect_by_id(sanitise(documents)).items()
    } == texts_by_id | {
        0: f"[REMOVED] {body}[EMAIL]",
        1: f"[REMOVED], {body}[EMAIL] or [IP]",
        2: f"[REMOVED] {body}[EMAIL]",
    }


def test_handles_empty_corpus(spark):
    assert sanitise(empty_corpus(spark)).isEmpty()
