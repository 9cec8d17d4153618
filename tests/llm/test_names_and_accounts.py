"""Whole names, accounts and addresses are found and replaced. All people and numbers are made up."""

from __future__ import annotations

import ipaddress
import re

import pytest

from ledgerlens.llm.pii_surrogates import GIVEN_NAMES, entities, surrogate


def replaced(text, key="key"):
    out, at = [], 0
    for start, end, kind in entities(text):
        out += [text[at:start], surrogate(key, kind, text[start:end])]
        at = end
    return "".join([*out, text[at:]])


@pytest.mark.parametrize(
    ("text", "gone", "stays"),
    [
        ("Ask Mr. O'Brien today", "O'Brien Brien", "Ask Mr. today"),
        ("to Mr. JOHN DOE, here", "JOHN DOE", "to Mr. here"),
        ("Dr. Miller called", "Miller", "Dr. called"),
        ("as Robert Miller said", "Robert Miller", "as said"),
        ("dear Mr. McDonald, we", "McDonald Donald", "dear Mr. we"),
        ("from Anna Smith-Jones to", "Anna Smith Jones", "from to"),
        ("by Max van der Berg in", "Max Berg", "by van der in"),
        ("Frau von der Leine kommt", "Leine", "Frau von der kommt"),
        ("Max Berg came. Later Berg left, not the berg", "Max Berg", "came. Later left, not the berg"),
    ],
)
def test_no_part_of_a_name_is_left(text, gone, stays):
    for key in map(str, range(20)):
        new = replaced(text, key)
        assert not set(re.findall(r"[\w']+", new)) & set(gone.split()) and set(re.findall(r"[\w.]+", stays)) <= set(re.findall(r"[\w.]+", new)), new


def test_given_names_keep_gender_and_capitals():
    assert replaced("ANNA Kohl").split()[0].capitalize() == replaced("Anna Kohl").split()[0] in GIVEN_NAMES["female", "latin"]
    assert len({surrogate("key", "name", name) for names in GIVEN_NAMES.values() for name in names}) == sum(map(len, GIVEN_NAMES.values()))


def test_accounts_stay_valid_and_apart():
    """The check digits of an account number leave 1 when all of it is divided by 97."""
    made = {f"DE00 5001 0517 5407 3249 {i:02}" for i in range(50)}
    new = {replaced(f"IBAN {x}.") for x in made}
    assert len(new) == 50 and not any(x[10:] in y for x in made for y in new)
    for text in new:
        plain = text[5:-1].replace(" ", "")
        assert plain.startswith("DE") and int("".join(str(int(x, 36)) for x in plain[4:] + plain[:4])) % 97 == 1


@pytest.mark.parametrize("address", ["2001:db8:0:0:1:0:0:1", "2001:db8::8a2e:370:7334", "fe80::1"])
def test_long_network_addresses(address):
    new = replaced(f"from {address} at 12:30:45")
    assert address not in new and new.endswith(" at 12:30:45") and ipaddress.ip_address(new.split()[1])


@pytest.mark.parametrize("text", ["It was Max who", "at 10:20:30", "Model AB12 fits", "std::vector", "The van is here"])
def test_plain_text_stays(text):
    assert entities(text) == []
