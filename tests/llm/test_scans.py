"""License, secret and personal-data scans. All credentials and personal data here are made up."""

from __future__ import annotations

import datetime as dt
import re
import time
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from seriesmart.llm.license_scan import TEMPLATES, scan_licenses
from seriesmart.llm.pseudonyms import luhn_digit, permute, pseudonym, pseudonymise, replace_values
from seriesmart.llm.secret_scan import candidates, scan_secrets
from tests.llm.documents import ODD, documents, words

KEY = b"a key made up for the tests"


def test_license_phrases_and_blocks(spark):
    filler = " ".join(words(3, 300))
    notice = TEMPLATES[1][1]
    docs = [
        f"{filler} MIT  License, apache-license", f"{filler}\n{notice}.\n{filler}", f"{filler} {notice[:60]}", filler,
        "Licensed under CC\nBY-NC 4.0.", "license mit",
    ]
    rows = {row.doc_id: row for row in scan_licenses(documents(spark, [*enumerate(docs), *ODD])).collect()}
    assert [(p.label, p.start) for p in rows[0].phrases] == [("mit", 300), ("apache", 302)]
    assert {block.label for block in rows[1].blocks} == {"mit"} and rows[1].phrases == []
    assert rows[2].blocks == [] and rows[3].blocks == [] and rows[5].phrases == []
    assert {block.label for block in rows[4].blocks} == {"cc-by-nc"}
    assert [rows[key].n_words for key in (100, 101, 102, 103, 104, 105)] == [0, 0, 0, 3, 60000, 6]
    assert scan_licenses(documents(spark, [])).count() == 0


def test_license_blocks_match_brute_force(spark):
    """Every passage that holds a template's words is found, wherever it starts."""
    label, notice = TEMPLATES[5]
    texts = [" ".join([*words(at, at), notice, *words(at + 50, 40)]) for at in range(0, 60, 7)]
    rows = scan_licenses(documents(spark, texts), templates=[(label, notice)]).collect()
    assert all(max(block.containment for block in row.blocks) == 1.0 for row in rows)


def test_license_notice_with_inserted_words_is_found_anywhere(spark):
    notice = "licensed under the terms of CC BY-NC 4.0"
    texts = [" ".join([*words(9, at), notice, *words(10, 20)]) for at in range(15)]
    rows = scan_licenses(documents(spark, texts), templates=[("cc-by-nc", "Licensed under CC BY-NC 4.0.")]).collect()
    assert [max((block.containment for block in row.blocks), default=0) for row in rows] == [1.0] * 15
    assert all(row.doc_id in {block.start for block in row.blocks} for row in rows)


def test_secrets_and_their_owners(spark):
    key = "Zx9Qw8Er7Ty6Ui5Op4As3"  # made up
    shared = "Ab1Cd2Ef3Gh4Ij5Kl6Mn7"  # made up
    texts = [
        f"key {key} end", *[f"example {shared} end"] * 4, "password = token : \"abcdefgh\"", "SECRET:'abcdef'",
        "AKIA" + "A1" * 8 + " " + "0f" * 12, None, "",
    ]
    rows = {row.doc_id: row.findings for row in scan_secrets(documents(spark, texts, [f"s{i}" for i in range(10)])).collect()}
    assert [(f.kind, f.start, f.end, f.live) for f in rows[0]] == [("loose", 4, 25, True)]
    assert all(rows[at] == [] for at in (1, 2, 3, 4, 5, 8, 9))
    assert [(f.kind, f.start, f.end) for f in rows[6]] == [("assign", 0, 14)]
    assert [(f.kind, f.start, f.end) for f in rows[7]] == [("access", 0, 20), ("hex", 21, 45)]
    assert scan_secrets(documents(spark, ODD)).count() == len(ODD) and scan_secrets(documents(spark, [])).count() == 0


@settings(max_examples=30, deadline=None)
@given(st.integers(2, 60))
def test_permutation_is_one_to_one(size):
    assert sorted(permute(value, size, KEY, "t") for value in range(size)) == list(range(size))


def test_pseudonyms_keep_their_format(spark):
    card = "4929 3483 8614 630"
    card += luhn_digit(re.sub(r"\D", "", card))
    text = f"mail jo.doe7@mail.example.com card {card} on 2024-02-29 or 31.12.1999 from 10.1.2.3 call +1 (555) 555-0199."
    bad = "1234567890123456 2023-02-30 300.1.1.1 version 1.2.3"
    rows = {row.doc_id: row for row in pseudonymise(documents(spark, [text, f"x {text}", bad, *ODD]), KEY).collect()}
    new = rows[0].text
    assert rows[0].n_replaced == 6 and rows[0].kinds == "card,date,email,ip,phone"
    assert rows[1].text == f"x {new}" and rows[2].text == bad and rows[2].n_replaced == 0
    shape = r"mail [a-z]{2}\.[a-z]{3}\d@[a-z]{4}\.[a-z]{7}\.com card (\d{4} \d{4} \d{4} \d{4}) on (\S+) or (\S+) from (\S+) call \+1 \(\d{3}\) \d{3}-\d{4}\."
    found = re.fullmatch(shape, new)
    digits = found[1].replace(" ", "")
    assert luhn_digit(digits[:-1]) == digits[-1] and found[1] != card
    dt.datetime.strptime(found[2], "%Y-%m-%d"), dt.datetime.strptime(found[3], "%d.%m.%Y")
    assert all(int(part) < 256 for part in found[4].split("."))
    assert rows[100].text == "" and rows[103].text == "a short text"
    assert pseudonym("iban", "GB82 WEST 1234 5698 7654 32", KEY) not in (None, "GB82 WEST 1234 5698 7654 32")
    assert pseudonymise(documents(spark, []), KEY).count() == 0


def test_values_side_by_side_are_all_replaced():
    """All numbers are made up or published examples."""
    card, iban = ("card", "4111 1111 1111 1111"), ("iban", "BE68 5390 0754 7034")
    phone, other, ssn = ("phone", "555-123-4567"), ("phone", "555-987-6543"), ("ssn", "123-45-6789")
    for parts in [
        [card, " 123"], [card, " 12/27"], [phone, " ", other], [ssn, " ", other, " x"], ["1234 ", card], [phone, " ", card],
        ["12345 ", ("date", "2024-01-15"), " 10:20"], [iban, " CODE"], ["ID12 ", card],
    ]:
        text = "".join(part if isinstance(part, str) else part[1] for part in parts)
        new, kinds = replace_values(text, KEY)
        assert kinds == [part[0] for part in parts if not isinstance(part, str)] and len(new) == len(text), text
        for part in parts:
            old = part if isinstance(part, str) else part[1]
            assert (new[:len(old)] == old) == isinstance(part, str), text
            new = new[len(old):]
    for text in ("4111 1111 1111 1112", "4111-1111-1111-1112.", "GB82 WEST 1234 5698 7654 33", "999.888.777.666", "2023-02-30 1"):
        assert replace_values(text, KEY) == (text, [])


def test_long_texts_are_scanned_in_linear_time():
    """Unbroken letters, a very long made-up address, and tens of thousands of made-up secrets."""
    start = time.monotonic()
    assert replace_values("a" * 1_000_000, KEY) == ("a" * 1_000_000, [])
    new, kinds = replace_values("ab." * 300_000 + "c@mail.example.com joe@mail.example.com", KEY)
    assert kinds == ["email", "email"] and new.count(".") == 300_004 and "joe@" not in new
    assert replace_values("jo@example.org " * 20_000, KEY)[1] == ["email"] * 20_000
    found = candidates("token=abcdefgh1 " + "aB3" * 9 + " " + "0123456789abcdef" * 2 + " \n")
    assert [kind for kind, *_ in found] == ["assign", "loose", "hex"]
    many = candidates(("token=abcdefgh1 " + "aB3" * 9 + " ") * 50_000)
    assert Counter(kind for kind, *_ in many) == {"assign": 50_000, "loose": 50_000}
    assert time.monotonic() - start < 30


def test_values_in_few_repositories_of_few_owners_look_live(spark):
    """The keys are made up."""
    keys = [letter + "aB3" * 9 for letter in "XYZ"]
    rows = [(at, keys[0]) for at in range(3)] + [(at, keys[1]) for at in range(3, 9)] + [(9, keys[2])]
    found = scan_secrets(documents(spark, rows, ["a", "b", "c", *"aaaaaa", "b"]), example_repositories=5).collect()
    assert {row.doc_id: [one.live for one in row.findings] for row in found} == {at: [True] if at == 9 else [] for at in range(10)}
