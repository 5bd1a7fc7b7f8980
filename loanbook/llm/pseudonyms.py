"""Format-preserving pseudonymisation of personally identifiable information (PII).

Each value that passes validation is encoded as an array of mixed-radix digits and encrypted with a
keyed Feistel network (Black and Rogaway, 2002). The mapping is deterministic across documents,
one-to-one, and reversible with the key, and a pseudonym is as valid as its original. It needs no
lookup table and no shuffle.

This is not a certified cipher, and short formats have small domains. A digest of the key appears
in the query plan, so treat Spark's logs as being as sensitive as the key.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial
from string import ascii_lowercase, ascii_uppercase
from string import digits as DIGITS

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanbook.llm.expressions import array_literal, let

CIPHER_ROUNDS = 10

ACCENTED_LETTERS = "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ"
EMAIL_ALPHABETS = (
    DIGITS,
    ascii_lowercase,
    ascii_uppercase,
    ACCENTED_LETTERS,
    ACCENTED_LETTERS.upper(),
)
HEX_DIGITS = DIGITS + "abcdef"
OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
# The 73,049 days from 1900 to 2099, encoded as two mixed-radix digits.
FIRST_DAY = date(1900, 1, 1)
DAY_RADICES = (17, 4297)
# A valid social security number has no all-zero part, and its area is neither 666 nor above 899.
SSN_RADICES, UNUSED_AREA = (898, 99, 9999), 666
CARD_DIGITS = 16
# European country codes, keyed by IBAN length.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE",
    24: "CZ ES RO SE SK",
    25: "PT",
    26: "IS",
    27: "FR GR IT MC SM",
    28: "CY HU PL",
    31: "MT",
}

Cipher = Callable[[Column, Column], Column]


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and record the kind of each value in ``replaced``.

    The kinds are ``email``, ``secret``, ``ipv4``, ``date``, ``ssn``, ``phone``, ``iban`` and
    ``card``. Values that fail validation, such as 30 February, are left unchanged, as are null and
    empty texts. Rows are processed independently, so ids and duplicates do not matter.
    """
    return _rewrite_pii(docs, key, inverse=False)


def restore(docs: DataFrame, key: str) -> DataFrame:
    """Undo :func:`pseudonymise`, given the same key."""
    return _rewrite_pii(docs, key, inverse=True)


def feistel(digits: Column, radices: Column, key: str, inverse: bool = False) -> Column:
    """Apply a keyed Feistel permutation to ``digits``, each of which must be less than its radix.

    The halves are the even and odd positions. Each round adds a hash of one half to the other.
    """
    key_digest = hashlib.sha256(key.encode()).hexdigest()
    rounds, sign = (
        (range(CIPHER_ROUNDS)[::-1], -1) if inverse else (range(CIPHER_ROUNDS), 1)
    )

    def permute(radix: Column) -> Column:
        def apply_round(state: Column, round_index: Column) -> Column:
            def shift_digit(round_hash: Column, digit: Column, i: Column) -> Column:
                shift = sign * F.pmod(F.xxhash64(round_hash, i), radix[i])
                in_active_half = (i + round_index) % 2 == 0
                return F.when(
                    in_active_half, F.pmod(digit + shift, radix[i])
                ).otherwise(digit)

            fixed_half = F.filter(state, lambda _, i: (i + round_index) % 2 == 1)
            message = F.concat(F.array(round_index, F.size(state)), fixed_half).cast(
                "array<string>"
            )
            return let(
                F.sha2(F.concat_ws(":", F.lit(key_digest), message), 256),
                lambda round_hash: F.transform(
                    state, lambda digit, i: shift_digit(round_hash, digit, i)
                ),
            )

        return F.aggregate(
            array_literal(list(rounds), "array<int>"),
            digits.cast("array<long>"),
            apply_round,
        )

    return let(radices, permute).cast("array<int>")


@dataclass(frozen=True)
class PiiFormat:
    """A PII format: its regex pattern, required lookarounds and rewrite function.

    ``rewrite`` returns null for a value that matches the pattern but fails validation.
    """

    kind: str
    pattern: str
    rewrite: Callable[[Column, Cipher], Column]
    before: str = ""
    after: str = ""


def _interleave(separators: Column, values: Column) -> Column:
    """Concatenate ``separators`` and ``values`` alternately, starting with the first separator."""
    return F.array_join(
        F.zip_with(separators, values, lambda a, b: F.concat_ws("", a, b)), ""
    )


def _permute_characters(value: Column, cipher: Cipher, *alphabets: str) -> Column:
    """Encrypt the characters of ``value`` within their alphabets, leaving any others unchanged."""
    symbols = "".join(alphabets)
    pattern = f"[{symbols}]"
    lookup_rows = [
        {"digit": digit, "radix": len(alphabet), "first": symbols.index(alphabet) + 1}
        for alphabet in alphabets
        for digit in range(len(alphabet))
    ]
    lookup_table = array_literal(
        lookup_rows, "array<struct<digit: int, radix: int, first: int>>"
    )

    def encrypt_characters(encoded: Column) -> Column:
        encrypted = cipher(encoded["digit"], encoded["radix"])
        return F.zip_with(
            encoded["first"],
            encrypted,
            lambda a, b: F.substring(F.lit(symbols), a + b, 1),
        )

    characters = F.regexp_extract_all(value, F.lit(pattern), 0)
    encoded = F.transform(
        characters, lambda c: lookup_table[F.position(c, F.lit(symbols)) - 1]
    )
    return _interleave(F.split(value, pattern), let(encoded, encrypt_characters))


def _rewrite_email(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an email address, preserving its top-level domain."""
    tld = F.substring_index(value, ".", -1)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(_permute_characters(prefix, cipher, *EMAIL_ALPHABETS), tld)


def _rewrite_secret(value: Column, cipher: Cipher) -> Column:
    return let(
        _permute_characters(F.lower(value), cipher, HEX_DIGITS),
        lambda encrypted: F.when(value == F.lower(value), encrypted).otherwise(
            F.upper(encrypted)
        ),
    )


def _rewrite_phone(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a phone number, preserving the world zone digit after a leading plus sign."""
    zone = F.regexp_extract(value, r"^\+\d", 0)
    return F.concat(
        zone, _permute_characters(F.substr(value, F.length(zone) + 1), cipher, DIGITS)
    )


def _rewrite_ipv4(value: Column, cipher: Cipher) -> Column:
    octets = cipher(F.split(value, r"\."), F.array_repeat(F.lit(256), 4))
    return F.array_join(octets.cast("array<string>"), ".")


def _rewrite_ssn(value: Column, cipher: Cipher) -> Column:
    def format_ssn(encrypted: Column) -> Column:
        area = encrypted[0] + 1 + (encrypted[0] + 1 >= UNUSED_AREA).cast("int")
        return F.format_string(
            "%03d-%02d-%04d", area, encrypted[1] + 1, encrypted[2] + 1
        )

    area, group, serial = (F.split(value, "-")[part].cast("int") for part in range(3))
    digits = F.array(area - 1 - (area > UNUSED_AREA).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != UNUSED_AREA) & (group > 0) & (serial > 0)
    return F.when(is_valid, let(cipher(digits, F.lit(list(SSN_RADICES))), format_ssn))


def _rewrite_date(layout: str, value: Column, cipher: Cipher) -> Column:
    def format_date(encrypted: Column) -> Column:
        day = F.date_add(F.lit(FIRST_DAY), encrypted[0] * low_radix + encrypted[1])
        template = (
            layout.replace("yyyy", "%1$04d")
            .replace("MM", "%2$02d")
            .replace("DD", "%3$02d")
        )
        return F.format_string(template, F.year(day), F.month(day), F.day(day))

    high_radix, low_radix = DAY_RADICES
    parts = [
        F.substring(value, layout.index(part) + 1, len(part))
        for part in ("yyyy", "MM", "DD")
    ]
    days = F.datediff(F.concat_ws("-", *parts).try_cast("date"), F.lit(FIRST_DAY))
    encrypted = cipher(
        F.array(F.floor(days / low_radix), days % low_radix),
        F.lit([high_radix, low_radix]),
    )
    return F.when(
        days.between(0, high_radix * low_radix - 1), let(encrypted, format_date)
    )


def _rewrite_card(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise a card number, choosing the check digit to preserve its Luhn checksum.

    A standard 16-digit number is replaced even if its checksum is invalid, because a mistyped
    number still reveals most of the real one. Its pseudonym's checksum is off by the same amount.
    """

    def encrypt_with_checksum(digits: Column, radices: Column) -> Column:
        def append_check_digit(payload: Column) -> Column:
            check_digit = F.pmod(
                _luhn_sum(digits) - _luhn_sum(F.array_append(payload, 0)), F.lit(10)
            )
            return F.array_append(payload, check_digit)

        return let(
            cipher(F.slice(digits, 1, F.size(digits) - 1), radices), append_check_digit
        )

    digits = F.regexp_extract_all(value, F.lit(r"\d"), 0).cast("array<int>")
    is_card = (F.size(digits) == CARD_DIGITS) | (_luhn_sum(digits) % 10 == 0)
    return F.when(is_card, _permute_characters(value, encrypt_with_checksum, DIGITS))


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .when(digit < 5, 2 * digit)
            .otherwise(2 * digit - 9)
        )

    return F.aggregate(
        F.transform(F.reverse(digits), weight_digit), F.lit(0), lambda acc, x: acc + x
    )


def _rewrite_iban(value: Column, cipher: Cipher) -> Column:
    """Pseudonymise an IBAN, preserving its country code and its checksum, valid or not."""

    def format_iban(encrypted: Column) -> Column:
        # In the checksum, six digits follow the account: four for the country and two check digits.
        shift = (_mod_97(account) - _mod_97(encrypted)) * 10**6
        check_digits = (
            F.pmod(F.substring(value, 3, 2).cast("int") - 2 + shift, F.lit(97)) + 2
        )
        return F.format_string(
            "%s%02d%s", F.substring(value, 1, 2), check_digits, encrypted
        )

    account = F.substr(value, F.lit(5))
    return let(
        _permute_characters(account, cipher, DIGITS, ascii_uppercase), format_iban
    )


def _mod_97(account: Column) -> Column:
    """Return the account number modulo 97, with the letters A to Z mapped to 10 to 35."""
    characters = F.regexp_extract_all(account, F.lit(r"\S"), 0)
    numbers = F.transform(
        characters, lambda character: F.conv(character, 36, 10).cast("int")
    )
    return F.aggregate(
        numbers,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )


def _iban_pattern(length: int, countries: str) -> str:
    """Build a regex for IBANs of one length with check digits 02-98, optionally grouped in fours."""
    groups, remainder = divmod(length - 4, 4)
    account = rf"(?: ?[A-Z\d]{{4}}){{{groups}}}" + (
        rf" ?[A-Z\d]{{{remainder}}}" if remainder else ""
    )
    return rf"(?:{countries.replace(' ', '|')})(?!0[01]|99)\d\d{account}"


# Every quantifier is bounded, which keeps matching linear in the length of the text.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}\p{L}{2,24}",
        _rewrite_email,
    ),
    PiiFormat(
        "secret",
        r"[0-9a-f]{32,128}|[0-9A-F]{32,128}",
        _rewrite_secret,
        before=r"""(?=\p{XDigit}{32})(?<=(?i:token|secret|key|password)["']? ?[=:] ?["']?)""",
    ),
    PiiFormat(
        "ipv4",
        rf"{OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}",
        _rewrite_ipv4,
        before=r"(?<!\d\.)",
        after=r"(?!\.\d)",
    ),
    PiiFormat("date", r"\d{4}-\d\d-\d\d", partial(_rewrite_date, "yyyy-MM-DD")),
    PiiFormat("date", r"\d\d/\d\d/\d{4}", partial(_rewrite_date, "MM/DD/yyyy")),
    PiiFormat("date", r"\d\d\.\d\d\.\d{4}", partial(_rewrite_date, "DD.MM.yyyy")),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _rewrite_ssn),
    PiiFormat(
        "phone",
        r"(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|\+[1-9](?:[ ().-]{0,2}\d){7,14}",
        _rewrite_phone,
    ),
    PiiFormat(
        "iban",
        "|".join(_iban_pattern(*layout) for layout in IBAN_COUNTRIES.items()),
        _rewrite_iban,
        before=r"(?=[A-Z]{2}\d)",
    ),
    PiiFormat(
        "card",
        r"\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        _rewrite_card,
        before=r"(?<!\d\.)",
    ),
)
_ANY_FORMAT_PATTERN = "|".join(
    f"{fmt.before}(?:{fmt.pattern}){fmt.after}" for fmt in PII_FORMATS
)
# A match must not be adjacent to a letter or digit, except for an ISO time suffix after a date.
CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z\d])(?:{_ANY_FORMAT_PATTERN})(?:(?![A-Za-z\d])|(?=T\d\d:))"
)


def _rewrite_pii(docs: DataFrame, key: str, inverse: bool) -> DataFrame:
    if not key:
        raise ValueError("the key must not be empty")

    def rewrite_match(value: Column) -> Column:
        case_expr = F
        for fmt in PII_FORMATS:
            cipher = partial(feistel, key=f"{fmt.kind}:{key}", inverse=inverse)
            fields = F.lit(fmt.kind).alias("kind"), fmt.rewrite(value, cipher).alias(
                "pseudonym"
            )
            case_expr = case_expr.when(
                value.rlike(rf"\A(?:{fmt.pattern})\z"), F.struct(*fields)
            )
        return case_expr.withField("original", value)

    text = F.col("row.text").cast("string")
    matches = F.col("found")
    candidates = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(CANDIDATE_PATTERN), 0
    )
    matches_df = docs.select(F.struct("*").alias("row"))
    matches_df = matches_df.withColumn("found", F.transform(candidates, rewrite_match))

    replacements = F.transform(
        matches, lambda value: F.coalesce(value.pseudonym, value.original)
    )
    rewritten = F.when(
        F.size(matches) > 0, _interleave(F.split(text, CANDIDATE_PATTERN), replacements)
    ).otherwise(text)
    kinds = F.filter(matches, lambda value: value.pseudonym.isNotNull())["kind"]
    row = F.col("row").withField("text", rewritten).withField("replaced", kinds)
    return matches_df.select(F.inline(F.array(row)))
