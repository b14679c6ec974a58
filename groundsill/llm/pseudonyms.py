"""Format-preserving pseudonymisation of PII, using only built-in Spark SQL functions.

A value that passes its format's validation is parsed into an array of symbols, each with a radix. A keyed
Feistel network permutes these arrays, and the result is rendered in the original layout with recomputed
check digits. Pseudonyms therefore remain valid, distinct values remain distinct, and equal values map
consistently across documents and formatting variants, with no lookup table and no shuffle.

This is pseudonymisation, not anonymisation: it is reversible with the key and preserves value frequencies.
"""

import hashlib
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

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
    get,
    length,
    lit,
    lower,
    lpad,
    overlay,
    pmod,
    position,
    regexp_extract_all,
    regexp_replace,
    sequence,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    try_to_date,
    upper,
    when,
    xxhash64,
    zip_with,
)

_FEISTEL_ROUNDS = 10

# The 73,049 days from 1900 through 2099, factored into two radices.
_FIRST_DAY = date(1900, 1, 1)
_DAY_RADICES = (17, 4297)

# Country calling codes have three digits, except for the one- and two-digit codes listed here.
_COUNTRY_CODE_PATTERN = (
    r"^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
)

# Countries whose IBANs end in a full four-character group, keyed by the number of groups after the check digits.
_IBAN_GROUPS = {
    3: "BE",
    4: "AT|BA|EE|KZ|LT|LU|MN|XK",
    5: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    6: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV",
    7: "LC",
}

# Each character in an email's local part is substituted within its own alphabet, preserving case.
_ALPHABETS = (
    "0123456789",
    "abcdefghijklmnopqrstuvwxyz",
    "àáâãäåæçèéêëìíîïðñòóôõöøùúûüýþ",
)
_NAME_CHAR_PATTERN = f"[{''.join(_ALPHABETS)}{''.join(_ALPHABETS[1:]).upper()}]"

_MONTHS = "January February March April May June July August September October November December".split()
_MONTH, _SHORT_MONTH = (
    f"(?:{'|'.join(month[:size] for month in _MONTHS)})" for size in (None, 3)
)

# (regex, Spark datetime pattern) pairs. The first one that parses to a valid date is used.
_DATE_LAYOUTS = (
    (r"\d{4}-\d\d-\d\d", "yyyy-MM-dd"),
    (r"\d{4}/\d\d/\d\d", "yyyy/MM/dd"),
    (r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy"),
    (r"\d\d?\.\d\d?\.\d{4}", "d.M.yyyy"),
    (r"\d\d/\d\d/\d{4}", "MM/dd/yyyy"),
    (r"\d\d/\d\d/\d{4}", "dd/MM/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "M/d/yyyy"),
    (r"\d\d?/\d\d?/\d{4}", "d/M/yyyy"),
    (rf"{_MONTH} \d\d?, \d{{4}}", "MMMM d, yyyy"),
    (rf"{_SHORT_MONTH} \d\d?, \d{{4}}", "MMM d, yyyy"),
    (rf"\d\d? {_MONTH} \d{{4}}", "d MMMM yyyy"),
    (rf"\d\d? {_SHORT_MONTH} \d{{4}}", "d MMM yyyy"),
)


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one ``kind`` of PII.

    ``read`` parses a ``pattern`` match that passes ``valid`` into an array of ``struct<value, radix>``.
    ``write`` takes the match and an array of new values, and returns the replacement text.
    """

    kind: str
    pattern: str
    read: Callable[[Column], Column]
    write: Callable[[Column, Column], Column]
    valid: Callable[[Column], Column] = lambda match: lit(True)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return transform(array(value), lambda bound: body(bound))[0]


def _make_symbol(value: Column, radix: Column | int) -> Column:
    return struct(
        value.cast("int").alias("value"), lit(radix).cast("int").alias("radix")
    )


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _replace_matches(text: Column, pattern: str, replacements: Column) -> Column:
    """Replace each match of ``pattern`` with the corresponding element of ``replacements``."""
    segments = zip_with(
        split(text, pattern),
        replacements,
        lambda prefix, replacement: concat_ws("", prefix, replacement),
    )
    return array_join(segments, "")


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, r"\D", "")


def _to_decimal_symbols(digits: Column) -> Column:
    return transform(
        _extract_matches(digits, r"\d"), lambda digit: _make_symbol(digit, 10)
    )


def _replace_last_digits(match: Column, values: Column) -> Column:
    """Replace the trailing digits of ``match`` with ``values``."""
    digits = _extract_matches(match, r"\d")
    leading_digits = F.slice(digits, 1, F.size(digits) - F.size(values))
    return _replace_matches(
        match, r"\d", concat(leading_digits, values.cast("array<string>"))
    )


def _luhn_check_digit(payload: Column) -> Column:
    """Compute the Luhn check digit for a card number's ``payload`` digits."""
    terms = transform(
        _to_decimal_symbols(F.reverse(payload)),
        lambda digit, i: digit["value"] * (2 - i % 2),
    )
    return pmod(
        -aggregate(
            terms, lit(0), lambda acc, term: acc + term - 9 * (term > 9).cast("int")
        ),
        10,
    )


def _card_format() -> PiiFormat:
    """Build the card format, preserving the first (network) digit. A year preceding four digit groups is excluded."""
    grouped_pattern = "|".join(
        rf"(?!(?:19|20)\d\d(?:{sep}\d{{4}}){{4}}\b)\d{{4}}(?:{sep}\d{{4}}){{3}}"
        for sep in " -"
    )

    def extract_payload(match: Column) -> Column:
        return regexp_replace(match, r"\D|\d$", "")

    def write(match: Column, values: Column) -> Column:
        check_digit = _luhn_check_digit(
            concat(substring(match, 1, 1), array_join(values.cast("array<string>"), ""))
        )
        return _replace_last_digits(match, array_append(values, check_digit))

    return PiiFormat(
        "card",
        r"\d{16}|[2-6]\d{12,18}|3\d{3}[ -]\d{6}[ -]\d{4,5}|" + grouped_pattern,
        read=lambda match: _to_decimal_symbols(
            substring(extract_payload(match), 2, 19)
        ),
        write=write,
        valid=lambda match: _luhn_check_digit(extract_payload(match))
        == substring(match, -1, 1).cast("int"),
    )


def _iban_format() -> PiiFormat:
    """Build the IBAN format, preserving the country code and any letters in the account number.

    The country code is the only way to distinguish a full final group from the text that follows it.
    """
    full_group_pattern = "|".join(
        rf"(?:{countries})\d\d(?: [A-Z\d]{{4}}){{{n}}}"
        for n, countries in _IBAN_GROUPS.items()
    )
    generic_pattern = r"[A-Z]{2}\d\d(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7} (?=[A-Z]{0,3}\d)[A-Z\d]{1,4})"

    def compute_check_digits(match: Column) -> Column:
        rearranged = concat(substring(match, 5, 64), substring(match, 1, 2), lit("00"))
        values = transform(
            _extract_matches(rearranged, r"\w"),
            lambda char: conv(char, 36, 10).cast("int"),
        )
        remainder = aggregate(
            values,
            lit(0),
            lambda acc, n: (acc * when(n > 9, 100).otherwise(10) + n) % 97,
        )
        return format_string("%02d", 98 - remainder)

    def write(match: Column, values: Column) -> Column:
        return _let(
            _replace_last_digits(match, values),
            lambda iban: overlay(iban, compute_check_digits(iban), 3),
        )

    return PiiFormat(
        "iban",
        rf"(?=[A-Z]{{2}}\d)(?:{full_group_pattern}|{generic_pattern})",
        read=lambda match: _to_decimal_symbols(substring(match, 5, 64)),
        write=write,
        valid=lambda match: (compute_check_digits(match) == substring(match, 3, 2))
        & match.rlike(r"^.{4}.*\d"),
    )


def _ssn_format() -> PiiFormat:
    """Build the SSN format: area 1-899 (excluding 666), group 1-99 and serial 1-9999."""

    def read(match: Column) -> Column:
        area, group, serial = (split(match, "-")[i].cast("int") for i in range(3))
        area_index = area - 1 - (area > 666).cast("int")
        return array(
            _make_symbol(area_index, 898),
            _make_symbol(serial - 1, 9999),
            _make_symbol(group - 1, 99),
        )

    def write(_: Column, values: Column) -> Column:
        area = values[0] + 1 + (values[0] >= 665).cast("int")
        return format_string("%03d-%02d-%04d", area, values[2] + 1, values[1] + 1)

    return PiiFormat(
        "ssn", r"(?!000|666)[0-8]\d\d-(?!00)\d\d-(?!0000)\d{4}", read, write
    )


def _ip_address_format() -> PiiFormat:
    """Build the IPv4 format, preserving the number of digits in each octet."""

    def select_by_digit_count(octet: Column, *choices: int) -> Column:
        return element_at(lit(list(choices)), length(octet.cast("int").cast("string")))

    def read_octet(octet: Column) -> Column:
        return _make_symbol(
            octet.cast("int") - select_by_digit_count(octet, 0, 10, 100),
            select_by_digit_count(octet, 10, 90, 156),
        )

    def write_octet(octet: Column, value: Column) -> Column:
        return lpad(
            (value + select_by_digit_count(octet, 0, 10, 100)).cast("string"),
            length(octet),
            lit("0"),
        )

    return PiiFormat(
        "ip",
        r"\d{1,3}(?:\.\d{1,3}){3}",
        read=lambda match: transform(_extract_matches(match, r"\d+"), read_octet),
        write=lambda match, values: array_join(
            zip_with(_extract_matches(match, r"\d+"), values, write_octet), "."
        ),
        valid=lambda match: forall(
            _extract_matches(match, r"\d+"), lambda octet: octet.cast("int") <= 255
        ),
    )


def _phone_formats() -> list[PiiFormat]:
    """Build the North American (optional leading 1) and international (+ prefix) formats, preserving the country code."""
    north_american = PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}|\+1 ?\d{3} ?\d{3}[ -]?\d{4}",
        read=lambda match: _to_decimal_symbols(
            substring(_extract_digits(match), -10, 10)
        ),
        write=_replace_last_digits,
    )
    international = PiiFormat(
        "phone",
        r"\+[2-9](?:(?:[ .-]| ?\(|\) ?)?\d){7,14}",
        read=lambda match: _to_decimal_symbols(
            regexp_replace(_extract_digits(match), _COUNTRY_CODE_PATTERN, "")
        ),
        write=_replace_last_digits,
    )
    return [north_american, international]


def _email_format() -> PiiFormat:
    """Build the email format, preserving the domain and any punctuation in the local part."""

    def extract_local_chars(match: Column) -> Column:
        return _extract_matches(substring_index(match, "@", 1), _NAME_CHAR_PATTERN)

    def get_alphabet(char: Column) -> Column:
        return F.filter(
            lit(list(_ALPHABETS)), lambda alphabet: alphabet.contains(lower(char))
        )[0]

    def read_char(char: Column) -> Column:
        return _let(
            get_alphabet(char),
            lambda alphabet: _make_symbol(
                position(lower(char), alphabet) - 1, length(alphabet)
            ),
        )

    def write_char(char: Column, value: Column) -> Column:
        alphabet = when(char == lower(char), get_alphabet(char)).otherwise(
            upper(get_alphabet(char))
        )
        return substring(alphabet, value + 1, 1)

    def write(match: Column, values: Column) -> Column:
        local_part = _replace_matches(
            substring_index(match, "@", 1),
            _NAME_CHAR_PATTERN,
            zip_with(extract_local_chars(match), values, write_char),
        )
        return concat_ws("@", local_part, substring_index(match, "@", -1))

    return PiiFormat(
        "email",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@(?:[\p{L}\d-]{1,63}+\.){1,8}[A-Za-z]{2,24}",
        read=lambda match: transform(extract_local_chars(match), read_char),
        write=write,
        valid=lambda match: F.size(extract_local_chars(match)) > 0,
    )


def _date_format(pattern: str, spark_format: str) -> PiiFormat:
    small_radix, large_radix = _DAY_RADICES

    def to_day_offset(match: Column) -> Column:
        return datediff(try_to_date(match, spark_format), lit(_FIRST_DAY))

    return PiiFormat(
        "date",
        pattern,
        read=lambda match: array(
            _make_symbol(to_day_offset(match) % large_radix, large_radix),
            _make_symbol(floor(to_day_offset(match) / large_radix), small_radix),
        ),
        write=lambda _, values: date_format(
            date_add(lit(_FIRST_DAY), values[0] + large_radix * values[1]), spark_format
        ),
        valid=lambda match: to_day_offset(match).between(
            0, small_radix * large_radix - 1
        ),
    )


PII_FORMATS = (
    _email_format(),
    _iban_format(),
    _card_format(),
    _ssn_format(),
    _ip_address_format(),
    *_phone_formats(),
    *(_date_format(pattern, spark_format) for pattern, spark_format in _DATE_LAYOUTS),
)


def feistel_permute(symbols: Column, secret: Column, reverse: bool = False) -> Column:
    """Apply a keyed permutation with no fixed points to an array of ``struct<value, radix>`` and return its values.

    Each round hashes the secret and one half (the even or odd positions) with SHA-256 and adds the result
    to the other half. The array is encrypted, its first symbol is incremented, and it is then decrypted, so
    the output never equals the input. ``reverse`` decrements that symbol instead, giving the inverse.
    """

    def apply_round(state: Column, round_num: Column, sign: int) -> Column:
        source_half = transform(
            state, lambda symbol, i: when((i + round_num) % 2 == 1, symbol["value"])
        )
        message = concat_ws(
            " ",
            secret,
            concat(array(round_num), state["radix"], source_half).cast("array<string>"),
        )

        def shift_symbol(digest: Column, symbol: Column, i: Column) -> Column:
            shift = when(
                (i + round_num) % 2 == 0, pmod(xxhash64(digest, i), symbol["radix"])
            ).otherwise(0)
            return _make_symbol(
                pmod(symbol["value"] + sign * shift, symbol["radix"]), symbol["radix"]
            )

        return _let(
            sha2(message, 256),
            lambda digest: transform(state, lambda s, i: shift_symbol(digest, s, i)),
        )

    def shift_first_symbol(symbol: Column, i: Column) -> Column:
        step = when(i == 0, -1 if reverse else 1).otherwise(0)
        return _make_symbol(
            pmod(symbol["value"] + step, symbol["radix"]), symbol["radix"]
        )

    rounds = sequence(lit(1), lit(_FEISTEL_ROUNDS))
    encrypted = aggregate(
        rounds, symbols, lambda state, round_num: apply_round(state, round_num, 1)
    )
    shifted = transform(encrypted, shift_first_symbol)
    return aggregate(
        F.reverse(rounds),
        shifted,
        lambda state, round_num: apply_round(state, round_num, -1),
    )["value"]


def _pseudonymise_match(
    match: Column, formats: tuple[PiiFormat, ...], secret: str, reverse: bool
) -> Column:
    """Return ``struct<kind, pseudonym>``. A match that no format validates is left unchanged, with a null kind."""
    candidate_indices = [
        when(match.rlike(f"^(?:{fmt.pattern})$"), when(fmt.valid(match), k))
        for k, fmt in enumerate(formats)
    ]

    def build_pseudonym(format_index: Column) -> Column:
        def dispatch_by_format(func: Callable[[PiiFormat], Column]) -> Column:
            return coalesce(
                *(when(format_index == k, func(fmt)) for k, fmt in enumerate(formats))
            )

        kind = get(lit([fmt.kind for fmt in formats]), format_index)
        values = feistel_permute(
            dispatch_by_format(lambda fmt: fmt.read(match)),
            concat(lit(secret), kind),
            reverse,
        )
        pseudonym = _let(
            values,
            lambda new_values: dispatch_by_format(
                lambda fmt: fmt.write(match, new_values)
            ),
        )
        return struct(
            kind.alias("kind"),
            when(format_index.isNull(), match).otherwise(pseudonym).alias("pseudonym"),
        )

    return _let(coalesce(*candidate_indices), build_pseudonym)


def pseudonymise(
    documents: DataFrame,
    key: str,
    formats: tuple[PiiFormat, ...] = PII_FORMATS,
    reverse: bool = False,
) -> DataFrame:
    """Replace PII throughout ``text`` and add a ``pseudonyms`` array of ``struct<kind, pseudonym>``.

    The default ``formats`` cover card numbers and IBANs with valid check digits, social security numbers,
    IPv4 addresses, phone numbers, valid dates from 1900 to 2099, and the local part of email addresses.
    Values embedded in a longer word or decimal number are ignored, and all other text is unchanged.
    ``reverse`` restores the original values, although a date's padding or field order may differ.

    Null text stays null and has no pseudonyms. Rows are processed independently. Other columns are preserved,
    except that an existing ``pseudonyms`` column is overwritten. A hash of ``key`` is embedded in the query
    plan, so protect plans and event logs as you would the key.
    """
    if not key:
        raise ValueError("the key must not be empty")
    secret = hashlib.sha256(key.encode()).hexdigest()
    alternatives = "|".join(dict.fromkeys(fmt.pattern for fmt in formats))
    pattern = (
        rf"(?<![A-Za-z\d])(?<!\d\.)(?:{alternatives})(?:(?=T\d\d:)|(?![A-Za-z\d]|\.\d))"
    )
    text = col("text")

    def apply_replacements(replacements: Column) -> Column:
        new_text = when(
            F.size(replacements) > 0,
            _replace_matches(text, pattern, replacements["pseudonym"]),
        ).otherwise(text)
        return struct(
            new_text.alias("text"),
            F.filter(replacements, lambda x: x["kind"].isNotNull()).alias("listed"),
        )

    # Every supported value contains a digit or "@", and checking for those is much faster than the full regex.
    matches = when(text.rlike(r"[\d@]"), _extract_matches(text, pattern)).otherwise(
        array()
    )
    result = _let(
        transform(
            matches, lambda match: _pseudonymise_match(match, formats, secret, reverse)
        ),
        apply_replacements,
    )
    result_col = col("pseudonyms")
    return documents.withColumn("pseudonyms", result).withColumns(
        {"text": result_col["text"], "pseudonyms": result_col["listed"]}
    )
