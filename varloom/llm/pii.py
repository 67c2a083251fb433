"""Format-preserving pseudonymization of personally identifiable information (PII).

Each value is validated, then mapped to another valid value of its format by a secret-keyed permutation.
Equal values therefore get the same pseudonym in every document, without a shuffle or a lookup table of originals.
"""

import hashlib
import re
import string
import unicodedata
from calendar import monthrange
from collections.abc import Callable, Iterator
from datetime import date
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from varloom.llm.feistel import permute
from varloom.llm.rows import with_struct_fields
from varloom.llm.texts import map_texts, make_struct_array

_SPAN_TYPE = pa.struct(
    [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]
)
_RESULT_SCHEMA = (
    "struct<text string, pii_spans array<struct<kind string, start int, end int>>>"
)

_YEARS = range(1900, 2100)
_MONTHS = "January February March April May June July August September October November December".split()
_MONTH_PATTERN = f"(?i:{'|'.join(f'{name[:3]}(?:{name[3:]})?' for name in _MONTHS)})"
_OCTET_RANGES = {1: range(10), 2: range(10, 100), 3: range(100, 256)}
# Longer secrets are permuted in chunks of this many characters, each with a tweak derived from the preceding chunks.
_SECRET_CHUNK_SIZE = 512
_SECRET_NAME_PATTERN = "token|secret|passw(?:or)?d|key"
# Colons also occur in prose, so one counts as an assignment only if the value is quoted, has a digit, or is a password.
_ASSIGNMENT_PATTERN = r"""(?:= ?|: ?(?=["']|[A-Za-z_+/-]*+[0-9]))"""


def _get_alphabet(character: str) -> str:
    """Return the replacement alphabet: characters of the same Unicode category in the same 128-code-point block."""
    if character.isascii():
        return string.digits if character.isdigit() else string.ascii_lowercase
    block = map(chr, range(ord(character) & ~127, (ord(character) | 127) + 1))
    return "".join(
        candidate
        for candidate in block
        if unicodedata.category(candidate) == unicodedata.category(character)
    )


def _permute_characters(
    key: bytes,
    tweak: str,
    value: str,
    get_alphabet: Callable[[str], str] = _get_alphabet,
) -> str:
    """Permute the letters and digits. Separators and ASCII case are preserved and do not affect the permutation."""
    symbols = [c.lower() if c.isascii() else c for c in value if c.isalnum()]
    permuted = iter(
        permute(key, tweak, symbols, [get_alphabet(symbol) for symbol in symbols])
    )
    return "".join(
        (
            next(permuted).upper()
            if "A" <= c <= "Z"
            else next(permuted) if c.isalnum() else c
        )
        for c in value
    )


def _pseudonymize_email(key: bytes, value: str) -> str:
    prefix, _, tld = value.rpartition(".")
    return f"{_permute_characters(key, 'email', prefix)}.{tld}"


def _get_hex_alphabet(character: str) -> str:
    return string.digits if character.isdigit() else "abcdef"


def _pseudonymize_secret(key: bytes, value: str) -> str:
    get_alphabet = (
        _get_hex_alphabet if set(value) <= set(string.hexdigits) else _get_alphabet
    )
    permuted_chunks, tweak = [], "secret"
    for chunk in (
        value[start : start + _SECRET_CHUNK_SIZE]
        for start in range(0, len(value), _SECRET_CHUNK_SIZE)
    ):
        permuted_chunks.append(_permute_characters(key, tweak, chunk, get_alphabet))
        tweak = hashlib.sha256(f"{tweak} {chunk.lower()}".encode()).hexdigest()
    return "".join(permuted_chunks)


def _luhn_remainder(value: str) -> int:
    digits = [int(c) for c in reversed(value) if c.isdigit()]
    return (
        sum(digits[::2]) + sum(2 * digit - 9 * (digit > 4) for digit in digits[1::2])
    ) % 10


def _pseudonymize_card(key: bytes, value: str) -> str | None:
    if _luhn_remainder(value):
        return None
    payload = _permute_characters(key, "card", value[:-1])
    return payload + str(-_luhn_remainder(payload + "0") % 10)


def _iban_check_digits(country: str, account: str) -> str:
    return f"{98 - int(''.join(str(int(c, 36)) for c in account.replace(' ', '') + country + '00')) % 97:02}"


def _pseudonymize_iban(key: bytes, value: str) -> str | None:
    country, account = value[:2], value[4:]
    if _iban_check_digits(country, account) != value[2:4]:
        return None
    account = _permute_characters(key, f"iban {country}", account)
    return country + _iban_check_digits(country, account) + account


def _pseudonymize_ssn(key: bytes, value: str) -> str | None:
    ranges = [
        [area for area in range(1, 900) if area != 666],
        range(1, 100),
        range(1, 10000),
    ]
    parts = [int(part) for part in value.split("-")]
    if all(part in allowed for part, allowed in zip(parts, ranges)):
        return "{:03}-{:02}-{:04}".format(*permute(key, "ssn", parts, ranges))
    return None


def _pseudonymize_ipv4(key: bytes, value: str) -> str | None:
    octets = [int(part) for part in value.split(".")]
    if max(octets) > 255:
        return None
    permuted = permute(
        key, "ipv4", octets, [_OCTET_RANGES[len(str(octet))] for octet in octets]
    )
    return ".".join(
        str(octet).zfill(len(part)) for octet, part in zip(permuted, value.split("."))
    )


def _pseudonymize_phone(key: bytes, value: str) -> str | None:
    if not 8 <= sum(map(str.isdigit, value)) <= 15:
        return None
    country_code = re.match(r"(\+[17]|\+[0-9]{2}|1[ .-])?", value)[0]
    return country_code + _permute_characters(key, "phone", value[len(country_code) :])


def _permute_date(key: bytes, original: date) -> date:
    """Permute a date. Days 1-12 could be read as months, so they map to each other to keep every format one-to-one."""
    fields = [original.year, original.month, original.day]
    day_range = range(1, 13) if original.day <= 12 else range(13, 32)
    while True:
        year, month, day = fields = permute(
            key, "date", fields, [_YEARS, range(1, 13), day_range]
        )
        if day <= monthrange(year, month)[1]:
            return date(year, month, day)


def _pseudonymize_date(key: bytes, value: str) -> str | None:
    """Pseudonymize a date, preserving its format.

    Dots imply day-first and slashes or dashes month-first, falling back to the other order if the date is invalid.
    """
    fields = re.findall(r"\w+", value)
    orders = (
        ["ymd"] if fields[0][:4].isdigit() and len(fields[0]) == 4 else ["mdy", "dmy"]
    )
    for order in reversed(orders) if "." in value else orders:
        year, month, day = (fields[order.index(part)] for part in "ymd")
        try:
            month_number = (
                int(month)
                if month.isdigit()
                else [name[:3] for name in _MONTHS].index(month[:3].title()) + 1
            )
            new_date = _permute_date(key, date(int(year), month_number, int(day)))
        except ValueError:
            continue
        if month.isdigit():
            width = min(len(month), len(day))
            new_month = str(new_date.month).zfill(width)
        else:
            width = 1 + day.startswith("0")
            name = _MONTHS[new_date.month - 1][
                : None if month.title() in _MONTHS else 3
            ]
            new_month = (
                name.upper()
                if month.isupper()
                else name.lower() if month.islower() else name
            )
        formatted_fields = map(
            {
                "y": str(new_date.year),
                "m": new_month,
                "d": str(new_date.day).zfill(width),
            }.get,
            order,
        )
        return re.sub(r"\w+", "{}", value).format(*formatted_fields)
    return None


# Maps each PII kind to (prefix pattern, value pattern, function that returns the pseudonym of a valid value).
# If several valid values start at the same position, the first kind listed takes precedence, then its longest match.
_FORMATS = {
    "secret": (
        rf"""(?i:\w{{0,24}}(?:passw(?:or)?d ?: ?|(?:{_SECRET_NAME_PATTERN})["']? ?{_ASSIGNMENT_PATTERN}))["']?""",
        r"[A-Za-z0-9_+/-]{12,}",
        _pseudonymize_secret,
    ),
    "email": (
        "",
        r"\w[\w.%+-]{0,63}+@(?:[\w-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    "iban": (
        "",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?",
        _pseudonymize_iban,
    ),
    "card": (
        r"(?<![0-9]\.)",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}",
        _pseudonymize_card,
    ),
    "ssn": ("", r"[0-9]{3}-[0-9]{2}-[0-9]{4}", _pseudonymize_ssn),
    "ipv4": (
        r"(?<![0-9]\.)",
        r"[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?!\.[0-9])",
        _pseudonymize_ipv4,
    ),
    "date": (
        "",
        r"[0-9]{4}[-/.][0-9]{1,2}[-/.][0-9]{1,2}|[0-9]{1,2}[-/.][0-9]{1,2}[-/.][0-9]{4}"
        rf"|{_MONTH_PATTERN}\.? [0-9]{{1,2}},? [0-9]{{4}}|[0-9]{{1,2}} {_MONTH_PATTERN},? [0-9]{{4}}",
        _pseudonymize_date,
    ),
    "phone": (
        "",
        r"(?:\+1[ .-]?|1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|\+[1-9](?:\)?[ .-]?\(?[0-9]){7,14}",
        _pseudonymize_phone,
    ),
}
KINDS = tuple(_FORMATS)


def pseudonymize(
    docs: DataFrame, key: bytes, kinds: tuple[str, ...] = KINDS
) -> DataFrame:
    """Replace the PII in `text` and add `pii_spans`: each pseudonym's kind, start and end in code points.

    Supported kinds are email addresses, phone, card, IBAN and social security numbers, IPv4 addresses,
    dates from 1900 to 2099, and secrets in assignments. A pseudonym always differs from the original
    value, and does not depend on separators, ASCII case or date format. Matches that fail validation (an
    impossible date, an octet over 255, a wrong check digit) are not replaced, but are still searched for
    nested valid values. A secret is 12 or more letters, digits and `_+/-`, with no maximum length,
    assigned to a name ending in key, token, secret or password. Shorter values and other characters
    are left unchanged.

    Null text becomes an empty string. Texts without PII and all other columns are unchanged, except that
    an existing `pii_spans` is overwritten. Duplicate rows get identical results, and empty input returns no rows.
    """
    return with_struct_fields(docs, build_pseudonym_column(key, kinds))


def build_pseudonym_column(key: bytes, kinds: tuple[str, ...] = KINDS) -> Column:
    """Build a struct column with the pseudonymized `text` and its `pii_spans`. See `pseudonymize`."""
    if not key or not kinds or not set(kinds) <= set(KINDS):
        raise ValueError(f"Pseudonyms need a key, and kinds from {KINDS}")
    detector = _PiiDetector(key, kinds)

    def pseudonymize_batch(texts: pa.Array) -> pa.Array:
        # Every format contains a digit, an at sign or a secret name, so this prefilter skips the search for most texts.
        candidate_mask = pc.match_substring_regex(
            texts, f"[0-9@]|(?i:{_SECRET_NAME_PATTERN})"
        )
        new_texts, spans = [], [[]] * len(texts)
        for row in np.flatnonzero(candidate_mask):
            new_text, spans[row] = detector.rewrite(texts[row].as_py())
            new_texts.append(new_text)
        return make_struct_array(
            text=pc.replace_with_mask(
                texts, candidate_mask, pa.array(new_texts, texts.type)
            ),
            pii_spans=pa.array(spans, pa.list_(_SPAN_TYPE)),
        )

    return map_texts(lambda: pseudonymize_batch, _RESULT_SCHEMA)


class _PiiDetector:
    """Detects valid PII of the given kinds. An invalid match never hides a nested or overlapping valid one."""

    def __init__(self, key: bytes, kinds: tuple[str, ...]):
        patterns = {
            kind: f"{prefix}({pattern})"
            for kind, (prefix, pattern, _) in _FORMATS.items()
            if kind in kinds
        }
        end_boundary = r"(?:(?!\w)|(?=T[0-9]{2}:))"
        self._any = re.compile(
            rf"(?<!\w)(?:{'|'.join(patterns.values())}){end_boundary}"
        )
        self._key = key
        self._each = {
            kind: re.compile(pattern + end_boundary)
            for kind, pattern in patterns.items()
        }

    def _values_at(self, text: str, start: int) -> Iterator[tuple[str, re.Match, str]]:
        """Yield (kind, match, pseudonym) for each valid value that begins at `start`."""
        for kind, pattern in self._each.items():
            if longest := pattern.match(text, start):
                shorter_ends = (
                    end
                    for end in range(longest.end() - 1, longest.start(1), -1)
                    if not text[end].isalnum()
                )
                for match in filter(
                    None,
                    chain(
                        [longest],
                        (pattern.fullmatch(text, start, end) for end in shorter_ends),
                    ),
                ):
                    if pseudonym := _FORMATS[kind][2](self._key, match[1]):
                        yield kind, match, pseudonym

    def rewrite(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        segments = []
        spans = []
        search_pos = 0
        copy_pos = 0
        length_delta = 0
        while candidate := self._any.search(text, search_pos):
            search_pos = candidate.start() + 1
            for kind, match, pseudonym in islice(
                self._values_at(text, candidate.start()), 1
            ):
                start, search_pos = match.span(1)
                segments += text[copy_pos:start], pseudonym
                spans.append(
                    (kind, start + length_delta, start + length_delta + len(pseudonym))
                )
                copy_pos = search_pos
                length_delta = length_delta + len(pseudonym) - (search_pos - start)
        return "".join([*segments, text[copy_pos:]]), spans
