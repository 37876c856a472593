"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated and then mapped to a valid value of the same format by a permutation under a secret key.
Equal values therefore get equal pseudonyms across documents and runs, distinct values stay distinct, and there is
no lookup table to build, shuffle or secure.
"""

import re
from collections.abc import Iterable, Iterator
from datetime import date
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.feistel import Feistel
from loglens.llm.texts import (
    Fields,
    TextBlock,
    passthrough_columns,
    passthrough_text,
    restore_passthrough_columns,
    map_text_blocks,
    to_valid_utf8,
    expand_struct,
)

# Latin-1 letters that have an uppercase form, and the characters allowed in the local part of an email address.
_ACCENTED = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
_MAILBOX = rf"[\w.%+{_ACCENTED}{_ACCENTED.upper()}ßÿ-]"

# Regex for each PII type. If several match at the same position, the first takes precedence.
FORMATS = {
    "email": rf"(?<!{_MAILBOX}){_MAILBOX}{{1,64}}@"
    r"(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}(?![\w-])",
    "iban": r"\b[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){3,7}(?: \d{1,3})?)\b",
    "card": r"(?<![\w+])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})\b",
    "ipv4": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?!\w|-\d)",
    "date": r"(?<![\w./-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?!\d|[./-]\d)",
    "phone": (
        r"(?<![\w+])(?:(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+1\d{10}|\+[2-9](?:[ .-]?\d){7,14})\b"
    ),
}
_ANY_FORMAT = re.compile(
    "|".join(f"(?P<{kind}>{regex})" for kind, regex in FORMATS.items()), re.ASCII
)
# Every format contains a digit or "@" within _SCAN_MARGIN characters of its start.
_PII_HINT = re.compile("[0-9@]")
_SCAN_MARGIN = 64

_DATE_ORDINALS = range(date(1900, 1, 1).toordinal(), date(2100, 1, 1).toordinal())
# Date field order, keyed by separator.
_DATE_FIELDS = {
    "-": ("year", "month", "day"),
    "/": ("month", "day", "year"),
    ".": ("day", "month", "year"),
}
# Valid octet values, keyed by digit count.
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
_SSN_PARTS = (
    [area for area in range(1, 900) if area != 666],
    range(1, 100),
    range(1, 10_000),
)

_RESULT_SCHEMA = "text string, pii array<struct<kind string, start long, end long>>"


def pseudonymize(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace the PII in ``text`` and add a ``pii`` column with each value's kind, start and end in code points.

    Covers email addresses, IBANs, payment cards, IPv4 addresses, US social security numbers, dates from 1900
    to 2099 and phone numbers. Length and punctuation are preserved, check digits are recomputed, and punctuation
    does not affect how a value is mapped. Values that fail validation, e.g. on a check digit, are left unchanged.

    Null and empty texts are returned unchanged, without ``pii``. Long texts are scanned in full, and duplicate
    rows produce identical output. All rows are preserved, an existing ``pii`` column is overwritten, and empty
    input returns an empty result.
    """
    return _replace_pii(docs, Feistel(key))


def restore(docs: DataFrame, key: bytes) -> DataFrame:
    """Reverse ``pseudonymize`` using the same key.

    If a grouped card number or IBAN is adjacent to further groups, only its check digits determine its boundaries.
    Its pseudonym may then also validate with those groups by chance, in which case it is not restored correctly.
    """
    return _replace_pii(docs, Feistel(key, inverse=True))


def _replace_pii(docs: DataFrame, cipher: Feistel) -> DataFrame:
    def replace_in_block(block: TextBlock) -> Fields:
        texts, pii_spans = zip(
            *(_replace_pii_in_text(text, cipher) for text in block.texts.to_pylist()),
            strict=True,
        )
        return {"text": texts, "pii": pii_spans}

    # Only texts that may contain PII are sent to Python, and only modified texts are sent back.
    candidate_text = F.when(
        F.col("text").rlike(_PII_HINT.pattern), to_valid_utf8("text")
    )
    replaced = expand_struct(
        docs.select(*passthrough_columns(docs), "text"),
        map_text_blocks(replace_in_block, _RESULT_SCHEMA, candidate_text),
    )
    return restore_passthrough_columns(
        replaced.withColumn("text", F.coalesce("text", passthrough_text())),
        "text",
        "pii",
    )


def _replace_pii_in_text(
    text: str, cipher: Feistel
) -> tuple[str | None, list[tuple[str, int, int]]]:
    """Return the rewritten text (None if nothing was replaced) and the (kind, start, end) of each replacement."""
    parts = []
    pii_spans = []
    copy_pos = 0
    search_pos = 0
    while hint := _PII_HINT.search(text, search_pos):
        starts = range(max(search_pos, hint.start() - _SCAN_MARGIN), hint.end())
        search_pos = hint.end()
        for match in _iter_candidate_matches(text, starts):
            if pseudonym := _PERMUTATIONS[match.lastgroup](match[0], cipher):
                parts += text[copy_pos : match.start()], pseudonym
                pii_spans.append((match.lastgroup, *match.span()))
                copy_pos = search_pos = match.end()
                break
    return "".join(parts) + text[copy_pos:] if pii_spans else None, pii_spans


def _iter_candidate_matches(text: str, starts: range) -> Iterator[re.Match]:
    """Yield matches leftmost and longest first. Shorter ones follow, as a grouped number may absorb trailing words."""
    for start in starts:
        end = len(text)
        while end > start and (match := _ANY_FORMAT.match(text, start, end)):
            yield match
            end = text.rfind(" ", start, match.end())


def _extract_digits(value: str) -> str:
    return re.sub(r"\D", "", value)


def _replace_digits(value: str, replacements: Iterable[str]) -> str:
    replacement_iter = iter(replacements)
    return re.sub(r"\d", lambda _: next(replacement_iter), value)


def _permute_digits(number: str, cipher: Feistel, tweak: str) -> str:
    return "".join(cipher.permute_choices(number, [digits] * len(number), tweak))


def _luhn_check_digit(number: str) -> str:
    weighted = (
        int(digit) * (2 - position % 2)
        for position, digit in enumerate(reversed(number))
    )
    return str(-sum(sum(divmod(value, 10)) for value in weighted) % 10)


def _permute_card(value: str, cipher: Feistel) -> str | None:
    """Permute a valid card number, preserving its first digit (the major industry identifier)."""
    number = _extract_digits(value)
    if _luhn_check_digit(number[:-1]) != number[-1]:
        return None
    payload = number[0] + _permute_digits(number[1:-1], cipher, f"card {number[0]}")
    return _replace_digits(value, payload + _luhn_check_digit(payload))


def _iban_check_digits(iban: str) -> str:
    rotated = (iban[4:] + iban[:2] + "00").replace(" ", "")
    return (
        f"{98 - int(''.join(str(int(character, 36)) for character in rotated)) % 97:02}"
    )


def _permute_iban(value: str, cipher: Feistel) -> str | None:
    """Permute a valid IBAN, preserving the country code and any letters in the account number."""
    country = value[:2]
    check_digits = value[2:4]
    account = value[4:]
    if _iban_check_digits(value) != check_digits or not _extract_digits(account):
        return None
    account = _replace_digits(
        account, _permute_digits(_extract_digits(account), cipher, f"iban {country}")
    )
    return country + _iban_check_digits(country + check_digits + account) + account


def _permute_phone(value: str, cipher: Feistel) -> str:
    """Permute a phone number, preserving the start of the country code.

    Phone numbers have no check digit, so they are validated by format only.
    """
    number = _extract_digits(value)
    if value.startswith("+") and not value.startswith("+1"):
        return _replace_digits(
            value,
            number[:2] + _permute_digits(number[2:], cipher, f"phone {number[:2]}"),
        )
    return _replace_digits(
        value, number[:-10] + _permute_digits(number[-10:], cipher, "phone 1")
    )


def _permute_ssn(value: str, cipher: Feistel) -> str | None:
    parts = [int(part) for part in value.split("-")]
    if not all(
        part in allowed for part, allowed in zip(parts, _SSN_PARTS, strict=True)
    ):
        return None
    return "{:03}-{:02}-{:04}".format(*cipher.permute_choices(parts, _SSN_PARTS, "ssn"))


def _permute_ipv4(value: str, cipher: Feistel) -> str | None:
    octets = value.split(".")
    if not all(int(octet) in _OCTET_RANGES[len(octet)] for octet in octets):
        return None
    choices = [_OCTET_RANGES[len(octet)] for octet in octets]
    return ".".join(
        map(
            str,
            cipher.permute_choices([int(octet) for octet in octets], choices, "ipv4"),
        )
    )


def _permute_date(value: str, cipher: Feistel) -> str | None:
    separator = value.strip(digits)[0]
    fields = dict(
        zip(_DATE_FIELDS[separator], map(int, value.split(separator)), strict=True)
    )
    try:
        day_index = _DATE_ORDINALS.index(date(**fields).toordinal())
    except ValueError:
        return None
    permuted_date = date.fromordinal(
        _DATE_ORDINALS[cipher.permute(day_index, len(_DATE_ORDINALS), "date")]
    )
    return separator.join(f"{getattr(permuted_date, name):02}" for name in fields)


def _permute_email(value: str, cipher: Feistel) -> str:
    """Permute an email address, preserving the top-level domain. Addresses that share a domain still share one."""

    def permute(part: str, tweak: str) -> str:
        choices = [
            next(
                (
                    alphabet
                    for alphabet in (ascii_lowercase, digits, _ACCENTED)
                    if c in alphabet
                ),
                c,
            )
            for c in part.lower()
        ]
        permuted = cipher.permute_choices(part.lower(), choices, tweak)
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip(part, permuted, strict=True)
        )

    local_part, domain = value.split("@")
    domain_name, tld = domain.rsplit(".", 1)
    return f"{permute(local_part, 'mailbox')}@{permute(domain_name, 'domain')}.{tld}"


_PERMUTATIONS = dict(
    zip(
        FORMATS,
        (
            _permute_email,
            _permute_iban,
            _permute_card,
            _permute_ipv4,
            _permute_ssn,
            _permute_date,
            _permute_phone,
        ),
        strict=True,
    )
)
