"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each value found is checked (check digits, calendar, octet ranges), mapped to an integer below the
size of its format, and permuted there by a keyed Feistel network. The result has the same format,
passes the same checks and depends only on the value and the key, so equal values stay linked
across documents while nobody without the key can undo or recompute the change.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import re
import string
from collections.abc import Generator, Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesmart.llm.rows import map_rows, text_of

ROUNDS = 8
#: Characters that are permuted together at most.
PIECE = 256
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()

IBAN = r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?"
CARD = r"[0-9](?:[ -]?[0-9]){12,18}"
UNCHECKED = (
    r"(?P<ssn>[0-9]{3}-[0-9]{2}-[0-9]{4})(?![\w-])"
    r"|(?P<phone>(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)[ .-]?|[0-9]{2,4}[ .-])[0-9]{3,4}[ .-][0-9]{3,4}"
    r"|\+[0-9]{8,15})(?![\w])"
)
#: E-mail addresses from the @ on, the characters before it, and the one that a name starts with.
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}")
NAME_CHARS, NAME_START = frozenset(string.ascii_letters + string.digits + "._%+-"), re.compile(r"[A-Za-z0-9]")
#: What else is looked for, the first alternative that fits being tried first at each place.
PATTERN = re.compile(
    r"(?<![\w.])(?:"
    r"(?P<iban>" + IBAN + r")(?!\w)"
    r"|(?P<date>[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}[./][0-9]{2}[./][0-9]{4})(?![\w])"
    r"|(?P<ip>[0-9]{1,3}(?:\.[0-9]{1,3}){3})(?!\w|\.[0-9])"
    r"|(?P<card>" + CARD + r")(?![\w])"
    r"|" + UNCHECKED + r")",
)
#: Kinds of several lengths, which can run on into the words or numbers behind them.
LONG = {"iban": re.compile(IBAN), "card": re.compile(CARD)}
UNCHECKED = re.compile(UNCHECKED)
#: Card numbers as they are printed.
GROUPED = re.compile(
    r"[0-9]{13,19}|[0-9]{4}([ -])(?:[0-9]{4}\1){2}[0-9]{4}(?:\1[0-9]{1,3})?|[0-9]{4}([ -])[0-9]{6}\2[0-9]{4,5}"
)
WORD, MORE_DIGITS = re.compile(r"\w"), re.compile(r"[ -]?[0-9]")


def permute(value: int, size: int, key: bytes, tweak: str) -> int:
    """A keyed permutation of 0..size-1: a Feistel network, repeated until it lands in the range."""
    half = max(1, (max(size - 1, 1).bit_length() + 1) // 2)
    mask = (1 << half) - 1
    while True:
        left, right = value >> half, value & mask
        for turn in range(ROUNDS):
            said = f"{tweak}:{size}:{turn}:{right}".encode()
            mixed = int.from_bytes(hashlib.blake2b(said, key=key, digest_size=32).digest(), "big")
            left, right = right, left ^ mixed & mask
        value = left << half | right
        if value < size:
            return value


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = 0
    for place, digit in enumerate(reversed(digits)):
        total += sum(divmod(int(digit) * 2, 10)) if place % 2 == 0 else int(digit)
    return str(-total % 10)


def _refill(shape: str, kinds: str, values: str) -> str:
    """``shape`` with the characters found in ``kinds`` replaced, in order, by those of ``values``."""
    rest = iter(values)
    return "".join(next(rest) if char in kinds else char for char in shape)


DIGITS = "0123456789"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _digits(text: str) -> str:
    return "".join(char for char in text if char in DIGITS)


def _permute_mixed(text: str, key: bytes, tweak: str) -> str:
    """Permute digits among digits and letters among letters of the same case; the rest stays.

    Very long values are permuted in pieces.
    """
    if len(text) > PIECE:
        return "".join(_permute_mixed(text[at:at + PIECE], key, f"{tweak}/{at}") for at in range(0, len(text), PIECE))
    value, size, sets = 0, 1, []
    for char in text:
        kind = next((kind for kind in (DIGITS, UPPER, UPPER.lower()) if char in kind), None)
        sets.append(kind)
        if kind:
            value, size = value * len(kind) + kind.index(char), size * len(kind)
    value, out = permute(value, size, key, tweak), []
    for char, kind in zip(reversed(text), reversed(sets)):
        if kind:
            value, place = divmod(value, len(kind))
            char = kind[place]
        out.append(char)
    return "".join(reversed(out))


def _iban_check(country: str, account: str) -> int:
    return 98 - int("".join(str(int(char, 36)) for char in account + country + "00")) % 97


def pseudonym(kind: str, found: str, key: bytes) -> str | None:
    """The pseudonym of one value, or None if the value fails its checks."""
    if kind == "email":
        name, _, ending = found.rpartition(".")
        return f"{_permute_mixed(name, key, kind)}.{ending}"
    if kind == "date":
        numbers = re.split(r"\D", found)
        iso = len(numbers[0]) == 4
        try:
            day = dt.date(*map(int, numbers if iso else reversed(numbers))).toordinal()
        except ValueError:
            return None
        if not FIRST_DAY <= day <= LAST_DAY:
            return None
        new = dt.date.fromordinal(FIRST_DAY + permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, kind))
        return new.strftime(f"%Y-%m-%d" if iso else f"%d{found[2]}%m{found[5]}%Y")
    if kind == "ip":
        octets = [int(part) for part in found.split(".")]
        if max(octets) > 255:
            return None
        return ".".join(map(str, permute(int.from_bytes(bytes(octets), "big"), 1 << 32, key, kind).to_bytes(4, "big")))
    if kind == "card":
        digits = _digits(found)
        if luhn_digit(digits[:-1]) != digits[-1]:
            return None
        body = str(permute(int(digits[:-1]), 10 ** (len(digits) - 1), key, kind)).zfill(len(digits) - 1)
        return _refill(found, DIGITS, body + luhn_digit(body))
    if kind == "iban":
        plain = found.replace(" ", "")
        country, check, account = plain[:2], plain[2:4], plain[4:]
        if int(check) != _iban_check(country, account):
            return None
        account = _permute_mixed(account, key, kind + country)
        return country + _refill(found[2:], DIGITS + UPPER, f"{_iban_check(country, account):02d}{account}")
    # Phone and social security numbers: the country code stays, the other digits are permuted.
    code = re.match(r"\+[0-9]{1,3}(?=[ .(-])|", found)[0]
    digits = _digits(found[len(code):])
    new = str(permute(int(digits), 10 ** len(digits), key, kind)).zfill(len(digits))
    return code + _refill(found[len(code):], DIGITS, new)


def _values(kind: str, text: str, start: int, end: int, key: bytes) -> Iterator[tuple[int, str]]:
    """Ends and pseudonyms of the values of a long kind from ``start`` to at most ``end``, the longest first."""
    while match := LONG[kind].match(text, start, end):
        end = match.end()
        if not WORD.match(text, end) and (new := pseudonym(kind, match[0], key)) is not None:
            yield end, new
        end -= 1


def _read_card(match: re.Match, key: bytes) -> tuple[int, str | None, str]:
    """What stands where a card number may start: its end, kind and pseudonym; the kind is None if it stays.

    Numbers side by side can look like one card number, and every tenth has the right check digit. So
    a card number must be grouped as printed or end where the digits end, or else nothing else fits.
    """
    text, (start, end) = match.string, match.span()
    cards = list(_values("card", text, start, end, key))
    for stop, new in cards:
        if GROUPED.fullmatch(text, start, stop) or not MORE_DIGITS.match(text, stop):
            return stop, "card", new
    if GROUPED.fullmatch(text, start, end) and not MORE_DIGITS.match(text, end):
        return end, None, ""  # one number with a wrong check digit
    other = UNCHECKED.match(text, start)
    if other and not any(
        GROUPED.fullmatch(text, at, stop)
        for at in range(start + 1, other.end()) if text[at - 1] in " -" for stop, _ in _values("card", text, at, at + 23, key)
    ):
        return other.end(), other.lastgroup, pseudonym(other.lastgroup, other[0], key)
    if cards and not re.search(r"[0-9][ -]$", text[max(0, start - 2):start]):
        return cards[0][0], "card", cards[0][1]
    return start + 1, None, ""


def _addresses(text: str) -> Iterator[tuple[int, int, int]]:
    """Start of the name, place of the @ and end of every e-mail address. Found from the @ on, since a search
    from the front would try every letter of a long unbroken text."""
    at = text.find("@")
    while at >= 0:
        if domain := DOMAIN.match(text, at):
            start = at
            while start and text[start - 1] in NAME_CHARS:
                start -= 1
            yield start, at, domain.end()
        at = text.find("@", at + 1)


def _findings(text: str) -> Generator[tuple[str, int, int, re.Match | None], int, None]:
    """Kind, start, end and match of what may be a personal value, from left to right. Each time, the place to go
    on from is sent back."""
    addresses, match, at = _addresses(text), PATTERN.search(text), 0
    address = next(addresses, None)
    while True:
        if match and match.start() < at:
            match = PATTERN.search(text, at)
        name = None
        while address and not (name := NAME_START.search(text, max(address[0], at), address[1])):
            address = next(addresses, None)
        if name and (not match or name.start() <= match.start()):
            at = yield "email", name.start(), address[2], None
        elif match:
            at = yield match.lastgroup, *match.span(), match
        else:
            return


def replace_values(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with its personal values replaced, and the kind of each."""
    out, kinds, done, failed = [], [], 0, 0
    findings = _findings(text)
    found = next(findings, None)
    while found:
        kind, start, end, match = found
        if kind == "card":
            end, kind, new = _read_card(match, key)
        elif kind == "iban":
            value = next(_values(kind, text, start, end, key), None)
            # Behind the start of a failed one, other values may follow; its own digits are no phone number.
            failed = failed if value else end
            end, kind, new = (value[0], kind, value[1]) if value else (start + 1, None, "")
        else:
            new = pseudonym(kind, text[start:end], key)
            kind = kind if new is not None else None
        if kind in ("ssn", "phone") and start < failed:
            end, kind = start + 1, None
        if kind:
            out += text[done:start], new
            kinds.append(kind)
            done = end
        try:
            found = findings.send(end)
        except StopIteration:
            break
    return "".join([*out, text[done:]]), kinds


def pseudonymise(
    docs: DataFrame, key: bytes, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Replace the personal values in every text by pseudonyms of the same format.

    Returns one row per input row: the id column, ``text`` with the replacements, ``n_replaced`` and
    ``kinds`` (the kinds replaced, sorted and comma-joined). Found are e-mail addresses, IBANs and
    payment-card numbers with right check digits, calendar dates of 1900-2099, IPv4 addresses,
    phone numbers and social security numbers, also right behind other numbers. Numbers that fail their
    checks stay. ``key`` (16 to
    64 bytes) must be kept secret. Null and empty texts give an empty text; repeated rows and null
    ids are kept as they are.
    """

    def run(columns):
        ids, texts = columns
        out, counts, kinds = [], [], []
        for text in texts:
            new, seen = replace_values(text, key)
            out.append(new)
            counts.append(len(seen))
            kinds.append(",".join(sorted(set(seen))))
        return [ids, out, counts, kinds]

    kind = docs.schema[id_col].dataType.simpleString()
    return map_rows(
        docs.select(F.col(id_col), text_of(text_col)), run,
        f"`{id_col}` {kind}, text string, n_replaced bigint, kinds string",
    )
