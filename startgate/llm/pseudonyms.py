"""Format-preserving PII pseudonymisation using only native column expressions.

Candidates are matched by regex and validated with checksum, range or date checks. A keyed Feistel network
then maps each one to a valid value of the same format. As a result, a card number remains a valid card
number, a value gets the same pseudonym regardless of document or formatting, distinct values never
collide, and no lookup table is stored. No shuffle is required.
"""

import hashlib
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from string import digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    date_add,
    date_format,
    datediff,
    element_at,
    floor,
    forall,
    format_string,
    greatest,
    instr,
    left,
    lit,
    lower,
    lpad,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    size,
    split,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    zip_with,
)

from startgate.llm import feistel
from startgate.llm.expressions import case_when, let, rewrite_matches

# Each character is replaced within its own alphabet, preserving case, so hexadecimal stays hexadecimal.
_ALPHABETS = (
    digits,
    "abcdef",
    "ghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
    "абвгдежзийклмнопрстуфхцчшщъыьэюя",
)
# Supported country codes, keyed by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|NL",
    19: "SI",
    20: "AT|EE|LT|LU",
    21: "CH|HR|LI|LV",
    22: "BG|DE|GB|IE",
    24: "CZ|ES|RO|SE|SK",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC",
    28: "CY|HU|PL",
}
# Dates are permuted among the 17 x 4,297 days of the years 1900 to 2099.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)
_YEAR = r"(?:19|20)\d\d"
_MONTH = "(?:January|February|March|April|May|June|July|August|September|October|November|December)"
# Supported Spark date formats and their regexes. The first matching format is used.
_DATE_FORMATS = {
    "yyyy-MM-dd": rf"{_YEAR}-\d\d-\d\d",
    "dd.MM.yyyy": rf"\d\d\.\d\d\.{_YEAR}",
    "d.M.yyyy": rf"\d\d?\.\d\d?\.{_YEAR}",
    "MM/dd/yyyy": rf"(?:0\d|1[0-2])/\d\d/{_YEAR}",
    "M/d/yyyy": rf"(?:0?\d|1[0-2])/\d\d?/{_YEAR}",
    "MMMM d, yyyy": rf"{_MONTH} \d\d?, {_YEAR}",
    "d MMMM yyyy": rf"\d\d? {_MONTH} {_YEAR}",
}
# Minimum value and number of possible values for IPv4 octets with one, two and three digits.
_OCTET_FLOORS = [0, 10, 100]
_OCTET_COUNTS = [10, 90, 156]
_SUBSCRIBER_DIGITS = 10

# Match a number only when it is not part of a longer word or number.
_NUMBER_START = r"(?<!\d[.-])"
_NUMBER_END = r"(?![.-]\d)(?:(?![\p{L}\p{N}])|(?=T\d\d:))"


@dataclass(frozen=True)
class _Cipher:
    """A keyed permutation for one PII type."""

    key: Column
    inverse: bool

    def symbols(self, symbols: Column, radices: Column) -> Column:
        return feistel.permute(symbols, radices, self.key, self.inverse)

    def characters(
        self, characters: Column, alphabets: Sequence[str] = _ALPHABETS
    ) -> Column:
        """Permute an array of characters, each within its alphabet."""

        def find_alphabet(character: Column) -> Column:
            return F.filter(
                lit(list(alphabets)),
                lambda alphabet: alphabet.contains(lower(character)),
            )[0]

        def decode_symbol(character: Column, symbol: Column) -> Column:
            replacement = substring(find_alphabet(character), symbol.cast("int") + 1, 1)
            return when(character == lower(character), replacement).otherwise(
                upper(replacement)
            )

        symbols = transform(
            characters,
            lambda character: instr(find_alphabet(character), lower(character)) - 1,
        )
        radices = transform(
            characters, lambda character: F.length(find_alphabet(character))
        )
        return zip_with(characters, self.symbols(symbols, radices), decode_symbol)

    def text(self, text: Column, alphabets: Sequence[str] = _ALPHABETS) -> Column:
        """Permute the characters of ``text`` that belong to the alphabets, leaving the rest unchanged."""
        charset = "".join(alphabets)
        return rewrite_matches(
            text,
            f"[{charset}{charset.upper()}]",
            lambda matches: let(
                matches, lambda chars: self.characters(chars, alphabets)
            ),
        )


class PiiType(NamedTuple):
    """A PII type: its regex, the required lookarounds, and a function that pseudonymises valid matches."""

    pattern: str
    pseudonym: Callable[[Column, _Cipher], Column]
    before: str = _NUMBER_START
    after: str = _NUMBER_END


def _extract_digits(value: Column) -> Column:
    return regexp_extract_all(value, lit(r"\d"), 0)


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for an array of digits."""
    doubled = transform(
        reverse(payload.cast("array<int>")), lambda digit, i: digit * (2 - i % 2)
    )
    total = aggregate(
        doubled, lit(0), lambda acc, n: acc + when(n > 9, n - 9).otherwise(n)
    )
    return pmod(-total, lit(10)).cast("string")


def _pseudonymise_card(value: Column, cipher: _Cipher) -> Column:
    """Pseudonymise a card number, preserving the first (network) digit and recomputing the check digit."""

    def permute_digits(card_digits: Column) -> Column:
        payload = concat(
            F.slice(card_digits, 1, 1),
            cipher.characters(F.slice(card_digits, 2, size(card_digits) - 2), [digits]),
        )
        return let(payload, lambda bound: array_append(bound, _luhn_check_digit(bound)))

    is_valid = _luhn_check_digit(
        _extract_digits(regexp_replace(value, r"\d$", ""))
    ) == right(value, lit(1))
    return when(
        is_valid,
        rewrite_matches(value, r"\d", lambda matches: let(matches, permute_digits)),
    )


def _pseudonymise_iban(value: Column, cipher: _Cipher) -> Column:
    """Pseudonymise an IBAN, preserving the country code and bank letters and recomputing the check digits."""
    country = left(value, lit(2))
    account = substring(value, 5, F.length(value))

    def compute_check_digits(bban: Column) -> Column:
        characters = regexp_extract_all(concat(bban, country, lit("00")), lit(r"\w"), 0)
        remainder = aggregate(
            characters,
            lit(0),
            lambda acc, c: concat(acc, conv(c, 36, 10)).cast("int") % 97,
        )
        return lpad((98 - remainder).cast("string"), 2, "0")

    pseudonym = let(
        cipher.text(account, [digits]),
        lambda bban: concat(country, compute_check_digits(bban), bban),
    )
    return when(compute_check_digits(account) == substring(value, 3, 2), pseudonym)


def _pseudonymise_ssn(value: Column, cipher: _Cipher) -> Column:
    """Pseudonymise an SSN. A valid SSN has no all-zero part, and its area is neither 666 nor above 899."""
    area, group, serial = (split(value, "-")[i].cast("int") for i in range(3))
    symbols = array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)

    def format_ssn(parts: Column) -> Column:
        new_area = parts[0] + 1 + (parts[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", new_area, parts[1] + 1, parts[2] + 1)

    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return when(
        is_valid, let(cipher.symbols(symbols, lit([898, 99, 9999])), format_ssn)
    )


def _pseudonymise_phone(value: Column, cipher: _Cipher) -> Column:
    """Permute up to the last ten digits, always preserving a leading +1 or else the first two digits after +."""

    def permute_digits(phone_digits: Column) -> Column:
        prefix_length = greatest(
            size(phone_digits) - _SUBSCRIBER_DIGITS,
            F.length(regexp_extract(value, r"^\+(1|\d\d?)", 1)),
        )
        subscriber = cipher.characters(
            F.slice(phone_digits, prefix_length + 1, _SUBSCRIBER_DIGITS), [digits]
        )
        return concat(F.slice(phone_digits, 1, prefix_length), subscriber)

    is_valid = size(_extract_digits(value)).between(8, 15)
    return when(
        is_valid,
        rewrite_matches(value, r"\d", lambda matches: let(matches, permute_digits)),
    )


def _pseudonymise_ip_address(value: Column, cipher: _Cipher) -> Column:
    """Pseudonymise an IPv4 address, preserving the number of digits in each octet."""
    octets = split(value, r"\.")
    min_values, radices = (
        transform(octets, lambda octet: element_at(lit(by_length), F.length(octet)))
        for by_length in (_OCTET_FLOORS, _OCTET_COUNTS)
    )
    symbols = zip_with(
        octets, min_values, lambda octet, min_value: octet.cast("int") - min_value
    )
    new_octets = zip_with(
        cipher.symbols(symbols, radices),
        min_values,
        lambda symbol, min_value: (symbol + min_value).cast("string"),
    )
    return when(
        forall(octets, lambda octet: octet.cast("int") <= 255),
        array_join(new_octets, "."),
    )


def _pseudonymise_date(value: Column, cipher: _Cipher) -> Column:
    """Pseudonymise a date, preserving its format. A given date maps to the same date in every format."""
    format_matches = {
        fmt: value.rlike(f"^{pattern}$") for fmt, pattern in _DATE_FORMATS.items()
    }
    parsed_date = case_when(
        (is_match, try_to_date(value, fmt)) for fmt, is_match in format_matches.items()
    )

    def permute_date(day_offset: Column) -> Column:
        symbols = array(
            floor(day_offset / _DAY_RADICES[1]), day_offset % _DAY_RADICES[1]
        )
        new_offset = let(
            cipher.symbols(symbols, lit(list(_DAY_RADICES))),
            lambda parts: parts[0] * _DAY_RADICES[1] + parts[1],
        )
        return when(
            day_offset.isNotNull(), date_add(lit(_FIRST_DAY), new_offset.cast("int"))
        )

    def format_date(new_date: Column) -> Column:
        return case_when(
            (is_match, date_format(new_date, fmt))
            for fmt, is_match in format_matches.items()
        )

    return let(let(datediff(parsed_date, lit(_FIRST_DAY)), permute_date), format_date)


def _pseudonymise_email(value: Column, cipher: _Cipher) -> Column:
    """Pseudonymise the local part of an email address, preserving the domain."""
    return concat_ws(
        "@",
        cipher.text(substring_index(value, "@", 1)),
        substring_index(value, "@", -1),
    )


def _pseudonymise_secret(value: Column, cipher: _Cipher) -> Column:
    """Pseudonymise a credential. A long token is treated as one only if it contains a digit."""
    return when(value.rlike(r"\d"), cipher.text(value))


# Order matters: when two types could match at the same position, the one listed first is tried first.
PII_TYPES = {
    "email": PiiType(
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,63}",
        _pseudonymise_email,
        "",
        "",
    ),
    "iban": PiiType(
        "|".join(
            rf"(?:{codes})\d\d(?: ?[A-Z\d]){{{length - 4}}}"
            for length, codes in _IBAN_COUNTRIES.items()
        ),
        _pseudonymise_iban,
        before=r"(?=[A-Z]{2}\d)",
    ),
    "card": PiiType(
        r"[2-6]\d{3}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymise_card,
    ),
    "social_security_number": PiiType(r"\d{3}-\d\d-\d{4}", _pseudonymise_ssn),
    "ip_address": PiiType(
        r"(?:(?:0|[1-9]\d{0,2})\.){3}(?:0|[1-9]\d{0,2})", _pseudonymise_ip_address
    ),
    "date": PiiType("|".join(_DATE_FORMATS.values()), _pseudonymise_date),
    "phone": PiiType(
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\+[1-9]\d{0,2}(?:[ .-]?(?:\(\d{1,4}\)|\d{1,4})){2,5}",
        _pseudonymise_phone,
    ),
    "secret": PiiType(
        r"[A-Za-z\d_-]{20,256}",
        _pseudonymise_secret,
        before=r"""(?=[\w-]{20})(?<=(?i:token|secret|key|password)["']?\s{0,3}[=:]\s{0,3}["']?)""",
        after=r"(?![\w-])",
    ),
}


def pseudonymise_text(
    text: Column,
    key: str,
    kinds: Sequence[str] = tuple(PII_TYPES),
    inverse: bool = False,
) -> Column:
    """Replace valid values of the given PII types with pseudonyms. Other text and nulls are unchanged.

    Anyone with the key can restore the original values using ``inverse``. The query plan contains a digest
    that is as sensitive as the key, so protect event logs accordingly. A day or month written without
    a leading zero may change length; every other value keeps its length and punctuation.
    """
    if not key:
        raise ValueError("Pseudonyms need a key")
    if not kinds or set(kinds) - set(PII_TYPES):
        raise ValueError(f"Choose kinds from {', '.join(PII_TYPES)}")
    selected_types = {
        name: pii_type for name, pii_type in PII_TYPES.items() if name in kinds
    }

    def pseudonymise_match(value: Column) -> Column:
        def build_case(name: str, pii_type: PiiType) -> tuple[Column, Column]:
            cipher = _Cipher(
                lit(hashlib.sha256(f"{name}:{key}".encode()).hexdigest()), inverse
            )
            return value.rlike(f"^(?:{pii_type.pattern})$"), pii_type.pseudonym(
                value, cipher
            )

        return coalesce(
            case_when(
                build_case(name, pii_type) for name, pii_type in selected_types.items()
            ),
            value,
        )

    alternatives = "|".join(
        f"{pii_type.before}(?:{pii_type.pattern}){pii_type.after}"
        for pii_type in selected_types.values()
    )
    # Every candidate has a digit or an @ in or right after its first word, so the lookahead rejects most words early.
    candidate_pattern = (
        rf"(?<![\p{{L}}\p{{N}}])(?=[^\s\d@]{{0,256}}+ ?[\d@])(?:{alternatives})"
    )
    rewritten = rewrite_matches(
        text, candidate_pattern, lambda matches: transform(matches, pseudonymise_match)
    )
    return when(text.rlike(r"[\d@]"), rewritten).otherwise(text)


def pseudonymise(
    docs: DataFrame, key: str, kinds: Sequence[str] = tuple(PII_TYPES)
) -> DataFrame:
    """Pseudonymise the ``text`` column, preserving all rows and all other columns.

    Texts that are null, empty or free of PII are unchanged. Duplicate rows produce identical output.
    """
    return docs.withColumn("text", pseudonymise_text(col("text"), key, kinds))
