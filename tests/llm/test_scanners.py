"""Personal data and licenses in single texts. All identifiers are made up or public examples."""

from __future__ import annotations

import time

import pytest

from fundcast.llm import licenses, pii


@pytest.mark.parametrize(
    ("text", "found"),
    [
        ("Social Security Number: 123-45-6789", ["123-45-6789"]),
        ("social security number 000-45-6789", []),
        ("İ: Account Number: 12345678.", ["12345678"]),
        ("account 2019 report 2020", []),
        ("account 2015 2016", []),
        ("Passport No. X1234567", ["X1234567"]),
        ("Swift 2015 2016", []),
        ("SWIFT code: DEUTDEFF500", ["DEUTDEFF500"]),
        ("IBAN DE89 3704 0044 0532 0130 00 and more", ["DE89 3704 0044 0532 0130 00"]),
        ("IBAN DE88 3704 0044 0532 0130 00", []),
        ("Account: GB82WEST12345698765432", ["GB82WEST12345698765432"]),
        ("routing number 021000021, routing number 021000022", ["021000021"]),
        ("api_key = 'abcd1234efgh'", ["abcd1234efgh"]),
        ("the token: nothing here", []),
        ("HTTPS://site.example/a).", ["HTTPS://site.example/a"]),
    ],
)
def test_identifiers_after_cues(text, found):
    assert [text[s.start : s.end] for s in pii.find_spans(text) if s.kind not in pii.BASE_KINDS] == found


def test_long_texts_take_linear_time():
    began = time.monotonic()
    for text in ("token:" * 100_000, "account " * 100_000, "1" * 500_000, "a@" * 200_000, "-----BEGIN PRIVATE KEY-----\n" * 20_000, "iban DE89 " * 50_000):
        pii.find_spans(text)
        licenses.Scanner(licenses.signatures()).scan(text.encode())
    assert time.monotonic() - began < 60


@pytest.mark.parametrize(
    ("text", "label"),
    [
        ("GNU GPL v3 or later", "gpl-3"),
        ("Licensed under the GPLv3", "gpl-3"),
        ("licensed under the Apache-2.0 license", "apache-2"),
        ("Zero-Clause BSD License", "0bsd"),
        ("released under the BSD Zero Clause license", "0bsd"),
        ("CC0 1.0 Universal", "cc0"),
        ("available under the terms of Creative Commons Zero", "cc0"),
        ("available under MIT", "mit"),
        ("submit it to the Apache 2 server", None),
    ],
)
def test_common_wordings(text, label):
    _, found = licenses.Scanner(licenses.signatures()).scan(text.encode())
    assert {d.label for d in found} == ({label} if label else set())


def test_every_rule_has_keywords():
    assert all(k.strip() for rule in licenses.signatures() for k in rule.keywords)
