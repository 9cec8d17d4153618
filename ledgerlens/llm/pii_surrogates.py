"""Personal data replaced by surrogates of the same kind, format, script and gender.

A surrogate is the entity itself under a keyed permutation: letters become
letters, digits digits, given names other given names of the same gender. Equal
entities get equal surrogates in every document and run with the same key, and
different ones stay different, since a permutation never sends two to one place.
Where a surrogate would leave the permuted set, for instance by turning an
unlisted name into a listed one, it is permuted again.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common given names by gender and script; names in a list are exchanged with each other.
GIVEN_NAMES = {
    ("female", "latin"): (
        "Alice Amelia Amy Andrea Angela Anna Anne Barbara Camille Carla Carmen Carol Caroline Charlotte Christine Clara Claudia Diana Elena Elisabeth Elizabeth Emily "
        "Emma Eva Fatima Grace Greta Hannah Helen Helena Isabel Isabella Jane Jennifer Jessica Julia Karen Kate Katharina Laura Lena Linda Lisa Lucia Lucy "
        "Margaret Maria Marie Marta Mary Michelle Monica Nicole Nina Nora Olivia Patricia Paula Rachel Sandra Sara Sarah Sofia Sophie Susan Susanne Teresa Victoria"
    ).split(),
    ("male", "latin"): (
        "Adam Ahmed Alan Alexander Andreas Andrew Anthony Antonio Ben Benjamin Brian Bruno Carlos Charles Christian Christopher Daniel David Diego Edward Emil Eric "
        "Felix Francisco Frank George Hans Henry Hugo Ivan Jack Jacques James Jan Javier Jean Jens John Jorge Joseph Juan Karl Kevin Leo Louis Luis Manuel Marco "
        "Mark Martin Matthew Max Michael Miguel Mohamed Nicolas Oliver Oscar Pablo Paul Pedro Peter Philip Pierre Richard Robert Samuel Simon Stefan Steven Thomas Tom Walter William"
    ).split(),
    ("female", "cyrillic"): "Анна Вера Дарья Елена Ирина Мария Нина Ольга Софья Юлия".split(),
    ("male", "cyrillic"): "Антон Борис Иван Игорь Максим Олег Павел Пётр Роман Юрий".split(),
}
#: Forms of address before a name. They stay, so the surrogate is addressed as the person was.
TITLES = "Mrs Ms Miss Mr Dr Prof Professor Frau Herr Madame Mme Monsieur Señora Señor Sra Sr Госпожа Господин Доктор".split()
#: Small words inside family names, which stay too.
PARTICLES = "van von der den de del della di da dos du la le ter ten zu bin ibn al el".split()
_LISTED = {name: group for group, names in GIVEN_NAMES.items() for name in names}
#: A capital, then letters; parts may be joined by hyphens and apostrophes.
_NAME = r"[^\W\d_a-zа-яё][^\W\d_]*(?:['’-][^\W\d_]+)*"
_FAMILY = rf"(?:(?: (?:{'|'.join(PARTICLES)}))* {_NAME})"

#: Phone numbers without + or 0 before them: an area code in brackets, 3-3-4 digits, or nine digits in groups. Without separators they look like any number.
_NATIONAL = (
    r"(?<!\w)\((?:[1-9]\d\)[ .-]?\d{3,5}[ .-]?\d{4}|[1-9]\d\d\)[ .-]?\d{3}[ .-]?\d{3,4})(?![.,-]?\d|\w)"
    r"|(?<!\w)(?<!\d[.,])[2-9]\d\d([ .-])\d{3}\2\d{4}(?![.,-]?\d|\w)"
    r"|(?<!\w)(?<!\d[ .,-])[4-9]\d(?:\d(?:([ -])\d{3}\3\d{3}|(?: \d\d){3})|[ ]\d{3}(?: \d\d){2})(?![ .,-]?\d|\w)"
)

_HEX = "[0-9a-fA-F]{1,4}"

#: Kinds of entity: a quick pattern that occurs in every text with one, and their own. What a group ``keep`` matches stays.
PATTERNS = {
    "email": (re.compile("@"), re.compile(r"[\w.%+-]+@[\w-]+(?:\.[\w-]+)+")),
    "ip": (re.compile(r"\.\d{1,3}\.\d"), re.compile(r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)")),
    "ipv6": (re.compile(":[0-9a-fA-F]*:"), re.compile(rf"(?<![\w:])(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}})(?![\w:])")),
    "iban": (re.compile(r"[A-Z]{2}\d\d"), re.compile(r"\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b")),
    "card": (re.compile(r"\d{4}"), re.compile(r"(?<![\w.])[3-6]\d{3}(?:[ -]?\d{4}){2}[ -]?\d{3,4}(?!\w)")),
    "phone": (re.compile(r"\d\d"), re.compile(r"(?<!\w)(?P<keep>\+\d{1,3}|0)[ (.-]{0,2}\d{2,4}\)?(?:[ .-]?\d{2,4}){2,4}(?!\w)|" + _NATIONAL)),
    "national id": (re.compile(r"-\d\d-"), re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])")),
    "secret": (re.compile("[=:]|[Aa][KkSsKſ][Iiİı][Aa]"), re.compile(r"(?P<keep>\b(?:password|passwd|pwd|secret|token|api[_-]?key)\s?[=:]\s?)[^\s\"',;]{4,}|\bA[KS]IA[0-9A-Z]{12,}", re.IGNORECASE)),
    "name": (re.compile("|".join([*TITLES, *_LISTED, *(x.upper() for x in _LISTED)])), re.compile(rf"(?P<keep>\b(?:{'|'.join(TITLES)})\.? )(?:(?:{'|'.join(PARTICLES)}) )*{_NAME}{_FAMILY}{{0,2}}|\b(?:{'|'.join([*_LISTED, *(x.upper() for x in _LISTED)])}){_FAMILY}")),
}


def _range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


#: Characters that are exchanged with each other; all others stay. Common consonants keep to themselves, so names stay easy to say.
ALPHABETS = [
    "aeiou", "bdfgklmnprst", "ch", "jvwz", "qxy", "0123456789", "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "áéíóúàèìòùâêîôûäëïöü",
    "ãõåæøœąęěůőűāēīōū", "çñčďňřšťžćńśźżłşğ", "ёіїє",
    "αεηιουω", "βγδζθκλμνξπρστφχψ", "άέήίόύώ", _range("א", "ת"), _range("ء", "غ") + _range("ف", "ي") + "پچژگکی",
    _range("一", "鿿"), _range("ぁ", "ゖ"), _range("ァ", "ヺ"), _range("가", "힣"), _range("ա", "ֆ"), _range("ა", "ჰ"), _range("ก", "ฮ"), _range("अ", "ह"),
]
_PLACE = {x: (alphabet, i) for alphabet in ALPHABETS for i, x in enumerate(alphabet)}


def _stream(key: str, *parts: object) -> Iterator[int]:
    """Endless numbers under 2**32 that depend on the key and parts."""
    for block in iter(int, None):
        block = hashlib.blake2b(repr(parts).encode(), key=hashlib.sha256(key.encode()).digest(), digest_size=64).digest()
        parts = (*parts[:1], block)
        yield from (int.from_bytes(block[i : i + 4]) for i in range(0, 64, 4))


def _permuted(key: str, kind: str, values: list[int], sizes: list[int]) -> list[int]:
    """A permutation of all lists of numbers under ``sizes``: each half is moved, in turn, by amounts that the other gives."""
    values, half = list(values), (len(values) + 1) // 2
    if len(values) == 1:
        return [(values[0] + 1 + next(_stream(key, kind)) % max(sizes[0] - 1, 1)) % sizes[0]]
    # A step between the turns and their reverse leaves no list where it was.
    for turn, sign in [*((t, 1) for t in range(6)), *((t, -1) for t in reversed(range(6)))] if values else ():
        moved, other = (range(half), values[half:]) if turn % 2 else (range(half, len(values)), values[:half])
        for i, step in zip(moved, _stream(key, kind, turn, sizes, other)):
            values[i] = (values[i] + sign * step) % sizes[i]
        if (turn, sign) == (5, 1):
            values[0] = (values[0] + 1) % sizes[0]
    return values


def _letters(key: str, kind: str, text: str) -> str:
    """``text`` with each letter and digit replaced by one of its alphabet, upper case where it was; case changes nothing else."""
    low = [x.lower() if len(x.lower()) == 1 else x for x in text]
    at = [i for i, x in enumerate(low) if x in _PLACE]
    found = [_PLACE[low[i]] for i in at]
    out = list(text)
    for i, (alphabet, _), n in zip(at, found, _permuted(key, kind, [n for _, n in found], [len(a) for a, _ in found]), strict=True):
        out[i] = alphabet[n].upper() if text[i] != low[i] else alphabet[n]
    return "".join(out)


def _ip(key: str, text: str) -> str:
    return ".".join(map(str, _permuted(key, "ip", list(map(int, text.split("."))), [256] * 4)))


def _luhn(digits: str) -> int:
    """The remainder that is 0 for a valid card number."""
    return sum(sum(divmod(int(x) * (1 + i % 2), 10)) for i, x in enumerate(reversed(digits))) % 10


def _card(key: str, text: str) -> str:
    """A number of the same issuer digit and spacing, valid if ``text`` is."""
    digits = re.sub(r"\D", "", text)
    new = digits[0] + _letters(key, "card", digits[1:-1])
    new = next(x for x in (new + last for last in "0123456789") if _luhn(x) == _luhn(digits))
    rest = iter(new)
    return re.sub(r"\d", lambda _: next(rest), text)


def _ipv6(key: str, text: str) -> str:
    new = iter(_permuted(key, "ipv6", [int(x, 16) for x in text if x != ":"], [16] * len(text.replace(":", ""))))
    return re.sub("[^:]", lambda _: f"{next(new):x}", text)


def _iban(key: str, text: str) -> str:
    """An account of the same country, length and spacing, with the check digits that belong to it."""
    plain = text.replace(" ", "")
    account = _letters(key, "iban", plain[4:])
    number = "".join(str(int(x, 36)) for x in f"{account}{plain[:2]}00")
    rest = iter(f"{plain[:2]}{98 - int(number) % 97:02}{account}")
    return re.sub(r"\w", lambda _: next(rest), text)


def _name(key: str, text: str) -> str:
    """One word of a name: a listed given name becomes another of its list, any other word is spelt anew."""
    if text in PARTICLES:
        return text
    if text.isupper() and text.capitalize() in _LISTED:
        return _name(key, text.capitalize()).upper()
    if group := _LISTED.get(text):
        order = sorted(GIVEN_NAMES[group], key=lambda x: next(_stream(key, "order", x)))
        return order[(order.index(text) + 1) % len(order)]
    new = _letters(key, "name", text)
    while new in _LISTED or new.capitalize() in _LISTED and new.isupper():
        new = _letters(key, "name", new)
    return new


def _email(key: str, text: str) -> str:
    """An address under the reserved top-level domain ``example``, where nobody gets mail."""
    return _letters(key, "email", text.lower()) + ".example"


MAKERS: dict[str, Callable[[str, str], str]] = {"email": _email, "ip": _ip, "ipv6": _ipv6, "iban": _iban, "card": _card, "name": lambda key, text: " ".join(_name(key, x) for x in text.split(" "))}


@functools.lru_cache(maxsize=100_000)
def surrogate(key: str, kind: str, text: str) -> str:
    """What stands for the entity ``text`` of one of the PATTERNS."""
    return MAKERS[kind](key, text) if kind in MAKERS else _letters(key, kind, text)


def _mention(name: str) -> str:
    """A pattern for a name; in East Asian scripts other words may follow without a space."""
    return re.escape(name) if name[0] >= "\u3040" else rf"\b{re.escape(name)}\b"


def entities(text: str) -> list[tuple[int, int, str]]:
    """Start, end and kind of each entity, in order and apart; of entities that overlap the first, then the longest, counts."""
    found = []
    for kind, (hint, pattern) in PATTERNS.items():
        if hint.search(text):
            found += [(m.end("keep") if "keep" in pattern.groupindex and m["keep"] else m.start(), m.end(), kind) for m in pattern.finditer(text)]
    names = {word for start, end, kind in found if kind == "name" for word in text[start:end].split(" ") if word not in PARTICLES}
    if names:
        # Later mentions by one of the names alone.
        found += [(m.start(), m.end(), "name") for m in re.finditer("|".join(map(_mention, sorted(names))), text)]
    out: list[tuple[int, int, str]] = []
    for start, end, kind in sorted(found, key=lambda x: (x[0], -x[1])):
        if not out or start >= out[-1][1]:
            out.append((start, end, kind))
    return out


def replace_pii(docs: DataFrame, key: str) -> DataFrame:
    """For each row: doc_id, text with surrogates, and entities (start and end in the old text, and kind).

    Null texts stay null and have no entities. Rows are independent of each
    other: repeated rows and rows without an id each give a row.
    """

    @F.pandas_udf("text string, entities array<struct<start: int, end: int, kind: string>>")
    def replace(texts: pd.Series) -> pd.DataFrame:
        out = []
        for text in texts:
            found, parts, at = entities(text) if text else [], [], 0
            for start, end, kind in found:
                parts += [text[at:start], surrogate(key, kind, text[start:end])]
                at = end
            out.append(("".join([*parts, text[at:]]) if text else text, [dict(zip(("start", "end", "kind"), x, strict=True)) for x in found]))
        return pd.DataFrame(out, columns=["text", "entities"])

    return docs.select("doc_id", replace("text").alias("found")).select("doc_id", "found.*")
