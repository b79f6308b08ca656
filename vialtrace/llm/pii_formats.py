"""PII formats: detection patterns, validation and format-preserving pseudonymization."""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Sequence
from datetime import date
from functools import partial
from string import ascii_lowercase, digits
from typing import NamedTuple

from vialtrace.llm.feistel import KeyedPermutation

# Longer values are permuted block by block to keep the running time linear.
CHARS_PER_BLOCK = 512
HEX_LETTERS = "abcdef"
OCTETS_BY_WIDTH = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())

# Month names by language.
ENGLISH_MONTHS = "January February March April May June July August September October November December".split()
GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()
FRENCH_MONTHS = "janvier février mars avril mai juin juillet août septembre octobre novembre décembre".split()
SPANISH_MONTHS = "enero febrero marzo abril mayo junio julio agosto septiembre octubre noviembre diciembre".split()
ABBREVIATED_MONTHS = [name[:3] for name in ENGLISH_MONTHS]
ORDINAL_SUFFIXES = {1: "st", 2: "nd", 3: "rd", 21: "st", 22: "nd", 23: "rd", 31: "st"}

# Countries whose IBANs end in a full four-character group, keyed by IBAN length.
# Only the length distinguishes the end of such an IBAN from the text that follows it.
FULL_GROUP_IBANS = {
    16: "BE",
    20: "AT|BA|EE|KZ|LT|LU|MN|XK",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    32: "LC",
}
# Country calling codes other than +1. One- and two-digit codes are listed explicitly; all others have three digits.
CALLING_CODE = r"(?>7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9]\d\d)"

# Boundary assertions: a number must not be part of a longer word or number.
OPEN = r"(?<!\w)(?<!\d[-./])"
CLOSE = r"(?!\w|[-./]\d)"
# Separator between a config key and its value. Colons also occur in prose, so a value after one must contain a digit.
ASSIGNMENT_PATTERN = r"""["']? ?(?:=|:(?= ?\S{0,64}\d)) ?["']?"""
YEAR = r"(?P<year>(?:19|20)\d\d)"
MONTH = r"(?P<month>\d\d?)"
DAY = r"(?P<day>\d\d?)"
ORDINAL_DAY = f"{DAY}(?P<ending>st|nd|rd|th)?"
KEY_MARK = "PRIVATE KEY-----"
KEY_BODY = r"[A-Za-z0-9+/=\s]++(?=-----END)"


class PiiFormat(NamedTuple):
    """A PII pattern. ``rewrite`` returns the pseudonym for a match's ``value`` group, or None if validation fails."""

    kind: str
    pattern: re.Pattern
    rewrite: Callable[[re.Match, KeyedPermutation], str | None]


def _permute_chars(
    text: str, permutation: KeyedPermutation, tweak: str, letters: str = ""
) -> str:
    """Permute the digits and any ``letters`` as a single value, preserving separators and letter case."""
    chars = list(text)
    positions = [
        pos
        for pos, char in enumerate(text)
        if char.isascii() and char.lower() in digits + letters
    ]
    for start in range(0, len(positions), CHARS_PER_BLOCK):
        block = positions[start : start + CHARS_PER_BLOCK]
        values = [text[pos].lower() for pos in block]
        alphabets = [digits if value in digits else letters for value in values]
        for pos, char in zip(
            block, permutation.fields(values, alphabets, f"{tweak} {start}")
        ):
            chars[pos] = char.upper() if text[pos].isupper() else char
    return "".join(chars)


def _extract_digits(text: str) -> str:
    return "".join(char for char in text if char in digits)


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - pos % 2)
        for pos, digit in enumerate(reversed(_extract_digits(payload)))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _pseudonymize_card(match: re.Match, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize a card number, preserving the first (network) digit and recomputing the Luhn check digit."""
    card = match["value"]
    if _luhn_check_digit(card[:-1]) != card[-1]:
        return None
    payload = card[0] + _permute_chars(card[1:-1], permutation, f"card {card[0]}")
    return payload + _luhn_check_digit(payload)


def _iban_check_digits(country: str, account: str) -> str:
    number = "".join(
        str(int(char, 36)) for char in f"{account}{country}00".replace(" ", "")
    )
    return f"{98 - int(number) % 97:02d}"


def _pseudonymize_iban(match: re.Match, permutation: KeyedPermutation) -> str | None:
    country = match["value"][:2]
    check_digits = match["value"][2:4]
    account = match["value"][4:]
    if (
        len(account.replace(" ", "")) < 11
        or _iban_check_digits(country, account) != check_digits
    ):
        return None
    account = _permute_chars(account, permutation, f"iban {country}", ascii_lowercase)
    return country + _iban_check_digits(country, account) + account


def _is_valid_ssn(ssn: str) -> bool:
    area, group, serial = map(int, ssn.split("-"))
    return 0 < area < 900 and area != 666 and group > 0 and serial > 0


def _pseudonymize_ssn(match: re.Match, permutation: KeyedPermutation) -> str | None:
    if not _is_valid_ssn(ssn := match["value"]):
        return None
    while not _is_valid_ssn(ssn := _permute_chars(ssn, permutation, "ssn")):
        pass
    return ssn


def _pseudonymize_phone(match: re.Match, permutation: KeyedPermutation) -> str:
    """Pseudonymize a phone number, preserving the country code."""
    return match["value"].removesuffix(match["line"]) + _permute_chars(
        match["line"], permutation, "phone"
    )


def _pseudonymize_ipv4(match: re.Match, permutation: KeyedPermutation) -> str | None:
    parts = match["value"].split(".")
    if max(octets := list(map(int, parts))) > 255:
        return None
    octets = permutation.fields(
        octets, [OCTETS_BY_WIDTH[len(str(octet))] for octet in octets], "ipv4"
    )
    return ".".join(str(octet).zfill(len(part)) for octet, part in zip(octets, parts))


def _pseudonymize_ipv6(match: re.Match, permutation: KeyedPermutation) -> str | None:
    try:
        ipaddress.IPv6Address(match["value"])
    except ValueError:
        return None
    return (
        _permute_chars(match["value"], permutation, "ipv6", HEX_LETTERS)
        if _extract_digits(match["value"])
        else None
    )


def _pseudonymize_email(match: re.Match, permutation: KeyedPermutation) -> str:
    """Pseudonymize an email address, preserving the top-level domain and non-ASCII letters."""
    address, _, tld = match["value"].rpartition(".")
    return f"{_permute_chars(address, permutation, 'email', ascii_lowercase)}.{tld}"


def _is_hex(secret: str) -> bool:
    return not re.search("[g-zG-Z]", secret)


def _secret(match: re.Match, permutation: KeyedPermutation) -> str | None:
    """Pseudonymize a secret. The result is hexadecimal if and only if the input is."""
    if not re.search("[0-9a-zA-Z]", secret := match["value"]):
        return None
    if _is_hex(secret):
        return _permute_chars(secret, permutation, "secret", HEX_LETTERS)
    while _is_hex(
        secret := _permute_chars(secret, permutation, "secret", ascii_lowercase)
    ):
        pass
    return secret


def _permute_date(original: date, permutation: KeyedPermutation) -> date:
    """Permute a date, preserving whether the day is at most 12 so that both dates parse in the same day/month order."""
    permuted = original
    while True:
        permuted = date.fromordinal(
            *permutation.fields([permuted.toordinal()], [DATE_ORDINALS], "date")
        )
        if (permuted.day <= 12) == (original.day <= 12):
            return permuted


def _pseudonymize_date(
    match: re.Match, permutation: KeyedPermutation, months: Sequence[str] = ()
) -> str | None:
    """Pseudonymize a date. A given date maps to the same replacement in every format and language."""
    month, day = match["month"], match["day"]
    try:
        original = date(
            int(match["year"]),
            months.index(month) + 1 if months else int(month),
            int(day),
        )
    except ValueError:
        return None
    permuted = _permute_date(original, permutation)
    width = 1 + day.startswith("0") if months else min(len(day), len(month))
    new_month = months[permuted.month - 1] if months else f"{permuted.month:0{width}}"
    replacements = {
        "year": permuted.year,
        "month": new_month,
        "day": f"{permuted.day:0{width}}",
    }
    if suffix := match.groupdict().get("ending"):
        replacements["ending"] = (
            suffix * (permuted.day == 1)
            if suffix == "er"
            else ORDINAL_SUFFIXES.get(permuted.day, "th")
        )

    text = match["value"]
    offset = match.start("value")
    for group in sorted(replacements, key=match.start, reverse=True):
        text = f"{text[: match.start(group) - offset]}{replacements[group]}{text[match.end(group) - offset :]}"
    return text


def _make_format(
    kind: str,
    rewrite: Callable,
    value_pattern: str,
    before: str = OPEN,
    after: str = CLOSE,
) -> PiiFormat:
    return PiiFormat(
        kind,
        re.compile(f"{before}(?P<value>{value_pattern}){after}", re.ASCII),
        rewrite,
    )


def _make_month_name_format(template: str, months: Sequence[str]) -> PiiFormat:
    """Build a date format that matches a month name in place of ``MONTH`` in ``template``."""
    return _make_format(
        "date",
        partial(_pseudonymize_date, months=months),
        template.replace(MONTH, f"(?P<month>{'|'.join(months)})"),
    )


# Ordered by precedence. Every quantifier is either bounded or never backtracked into, so matching takes linear time.
PII_FORMATS = (
    _make_format(
        "secret", _secret, KEY_BODY, rf"-----BEGIN [A-Z ]{{0,20}}{KEY_MARK}", ""
    ),
    _make_format("secret", _secret, r"[^\s/@\0]{1,256}", r"://[^\s:/@]{0,64}:", "@"),
    _make_format(
        "email",
        _pseudonymize_email,
        r"(?u:[\w.%+-]{1,64}@(?:[\w-]{1,63}\.){1,8})[A-Za-z]{2,24}",
        r"(?<!(?u:\w))(?=(?u:\w))",
        "",
    ),
    _make_format("secret", _secret, r"[0-9A-Z]{16}", r"\bA[KS]IA", r"\b"),
    _make_format(
        "secret", _secret, r"[\w-]{20,}", r"\b(?:gh[opsu]_|sk-|xox[abp]-)", ""
    ),
    _make_format(
        "secret",
        _secret,
        r"""[^\s"'\0]{8,}""",
        rf"(?i:password|passwd|secret){ASSIGNMENT_PATTERN}",
        "",
    ),
    _make_format(
        "secret",
        _secret,
        r"[\w+/-]{16}[\w.+/=-]*",
        rf"(?i:token|api[_-]?key){ASSIGNMENT_PATTERN}",
        "",
    ),
    _make_format(
        "secret", _secret, r"[\w+/-]{16}[\w.+/=-]*", r"Bearer (?=\S{0,64}\d)", ""
    ),
    _make_format(
        "iban",
        _pseudonymize_iban,
        "|".join(
            rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
            for length, countries in FULL_GROUP_IBANS.items()
        ),
    ),
    _make_format(
        "iban",
        _pseudonymize_iban,
        r"[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
    ),
    _make_format(
        "card",
        _pseudonymize_card,
        r"\d{16}|[2-6]\d{12,18}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
    ),
    _make_format(
        "ip",
        _pseudonymize_ipv4,
        r"\d{1,3}(?:\.\d{1,3}){3}",
        r"(?<!\w)(?<!\d\.)",
        r"(?!\w|\.\d)",
    ),
    _make_format(
        "ip",
        _pseudonymize_ipv6,
        r"[0-9a-fA-F]{4}(?::[0-9a-fA-F]{0,4}){2,7}",
        r"(?<![\w:])",
        r"(?![\w:])",
    ),
    _make_format("ssn", _pseudonymize_ssn, r"\d{3}-\d\d-\d{4}"),
    _make_format(
        "date",
        _pseudonymize_date,
        rf"{YEAR}[-/](?P<month>\d\d)[-/](?P<day>\d\d)",
        after=rf"(?:(?=T\d)|{CLOSE})",
    ),
    _make_format("date", _pseudonymize_date, rf"{DAY}\.{MONTH}\.{YEAR}"),
    _make_format(
        "date", _pseudonymize_date, f"{MONTH}(?P<sign>[-/]){DAY}(?P=sign){YEAR}"
    ),
    _make_format(
        "date", _pseudonymize_date, f"{DAY}(?P<sign>[-/]){MONTH}(?P=sign){YEAR}"
    ),
    _make_month_name_format(f"{MONTH} {ORDINAL_DAY},? {YEAR}", ENGLISH_MONTHS),
    _make_month_name_format(f"{ORDINAL_DAY} (?:of )?{MONTH},? {YEAR}", ENGLISH_MONTHS),
    _make_month_name_format(rf"{MONTH}\.? {ORDINAL_DAY},? {YEAR}", ABBREVIATED_MONTHS),
    _make_month_name_format(
        rf"{ORDINAL_DAY}[ -]{MONTH}\.?[ -]{YEAR}", ABBREVIATED_MONTHS
    ),
    _make_month_name_format(rf"{DAY}\. {MONTH} {YEAR}", GERMAN_MONTHS),
    _make_month_name_format(f"{DAY}(?P<ending>er)? {MONTH} {YEAR}", FRENCH_MONTHS),
    _make_month_name_format(f"{DAY} de {MONTH} del? {YEAR}", SPANISH_MONTHS),
    _make_format(
        "phone",
        _pseudonymize_phone,
        r"\+1[ .-]?(?P<line>(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4})",
    ),
    _make_format(
        "phone",
        _pseudonymize_phone,
        rf"\+{CALLING_CODE}(?P<line>(?:[ .-]?\(?\d\)?){{6,12}}[ .-]?\d)",
    ),
    _make_format(
        "phone",
        _pseudonymize_phone,
        r"(?:1[.-])?(?P<line>(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4})",
    ),
)
