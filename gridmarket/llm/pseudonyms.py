"""Format-preserving pseudonymization of personally identifiable information (PII) in text.

Each value that passes its format's validation is replaced with another valid value of the same format and length, using
a keyed Feistel permutation. Equal values map to the same pseudonym across documents, regardless of punctuation, and
distinct values never collide, so records remain linkable. Reversing it requires only the key; no lookup table is kept.

The implementation uses only built-in DataFrame and SQL functions and runs in a single pass without a shuffle.
"""

import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridmarket.functions.numeric import int_div
from gridmarket.llm.feistel import FeistelCipher, let

# The Gregorian calendar repeats every 400 years, or 189 * 773 days.
_FIRST_DAY = "1800-01-01"
_DAY_RADICES = [189, 773]


def pseudonymize(docs: DataFrame, key: str, inverse: bool = False) -> DataFrame:
    """Replace PII in ``text`` with pseudonyms and add their ``spans`` as ``(kind, start, end)`` in code points.

    Supported formats are listed in ``PII_FORMATS``. Values that fail validation, such as a card number with a bad check
    digit or February 30, are left unchanged. Set ``inverse`` to restore values pseudonymized with the same key. The key
    is embedded in the query plan, so treat plans and event logs as secrets too.

    Null or empty text is returned unchanged with no spans. Rows are processed independently, so duplicates and null ids
    need no special handling. An existing ``spans`` column is overwritten; other columns pass through.
    """
    if not key:
        raise ValueError("The key must not be empty")
    replaced = _replace_pii(F.col("text"), FeistelCipher(key, inverse))
    rows = docs.select(F.struct("*").alias("row"), F.inline(F.array(replaced)))
    columns = {
        name: F.col("row")[name] for name in docs.columns if name.lower() != "spans"
    }
    columns |= {"text": F.col("text"), "spans": F.col("spans")}
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _pseudonymize_email(value: Column, cipher: FeistelCipher) -> Column:
    """Permute letters and digits, preserving character class, case, punctuation and the top-level domain."""
    tld = F.substring_index(value, ".", -1)
    prefix = F.left(value, F.length(value) - F.length(tld))
    return F.concat(
        _permute_characters(prefix, cipher, F.concat(F.lit("email"), F.lower(tld))), tld
    )


def _pseudonymize_iban(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the account number, preserving the country code and recomputing the two check digits."""

    def build_iban(country: Column, account: Column) -> Column:
        digits = F.transform(
            _split_characters(F.concat(account, country, F.lit("00"))),
            lambda c: F.conv(c, 36, 10),
        )
        remainder = F.aggregate(
            digits,
            F.lit(0),
            lambda acc, d: F.concat(acc.cast("string"), d).cast("int") % 97,
        )
        return F.concat(country, F.format_string("%02d", 98 - remainder), account)

    def replace(iban: Column) -> Column:
        country = F.substring(iban, 1, 2)
        account = F.substring(iban, 5, 40)
        permuted = _permute_characters(
            account, cipher, F.concat(F.lit("iban"), country)
        )
        new_iban = let(permuted, lambda new_account: build_iban(country, new_account))
        return F.when(
            F.length(iban).between(15, 34) & (build_iban(country, account) == iban),
            new_iban,
        )

    return _transform_characters(value, "A-Z0-9", replace)


def _pseudonymize_card(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a card number, preserving the first digit (the card network) and recomputing the Luhn check digit."""

    def append_check_digit(payload: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
        digits = _split_characters(F.reverse(payload)).cast("array<int>")
        terms = F.transform(
            digits, lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit)
        )
        return F.concat(
            payload,
            F.pmod(
                -F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10)
            ).cast("string"),
        )

    def replace(number: Column) -> Column:
        network = F.substring(number, 1, 1)
        account = F.substring(number, 2, F.length(number) - 2)
        payload = F.concat(
            network,
            _permute_characters(account, cipher, F.concat(F.lit("card"), network)),
        )
        return F.when(
            append_check_digit(F.concat(network, account)) == number,
            let(payload, append_check_digit),
        )

    return _transform_characters(value, "0-9", replace)


def _pseudonymize_ssn(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an SSN within the valid range: area 001 to 899 excluding 666, and no all-zero segment."""

    def format_ssn(parts: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d",
            parts[0] + 1 + (parts[0] >= 665).cast("int"),
            parts[1] + 1,
            parts[2] + 1,
        )

    area, group, serial = (F.split(value, "-")[i].cast("int") for i in range(3))
    symbols = F.array(area - 1 - (area > 666).cast("int"), group - 1, serial - 1)
    is_valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(
        is_valid,
        let(cipher.permute(symbols, F.lit([898, 99, 9999]), F.lit("ssn")), format_ssn),
    )


def _pseudonymize_north_american_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute the ten national digits. Area codes and exchanges stay in their range: issued (200-999) or unissued."""

    def replace(number: Column) -> Column:
        *codes, line = (
            F.substring(number, start, size).cast("int")
            for start, size in ((-10, 3), (-7, 3), (-4, 4))
        )
        lower_bounds = F.array(
            *(F.when(code >= 200, 200).otherwise(0) for code in codes), F.lit(0)
        )
        sizes = F.array(
            *(F.when(code >= 200, 800).otherwise(200) for code in codes), F.lit(10_000)
        )
        permuted = _permute_within_ranges(
            F.array(*codes, line), lower_bounds, sizes, cipher, F.lit("phone")
        )
        national = let(
            permuted,
            lambda parts: F.format_string("%03d%03d%04d", parts[0], parts[1], parts[2]),
        )
        return F.concat(F.left(number, F.length(number) - 10), national)

    return _transform_characters(value, "0-9", replace)


def _pseudonymize_international_phone(value: Column, cipher: FeistelCipher) -> Column:
    """Permute a phone number of 9 to 15 digits, preserving the first three, which contain the country code."""

    def replace(number: Column) -> Column:
        country = F.substring(number, 1, 3)
        permuted = _permute_characters(
            F.substring(number, 4, 12), cipher, F.concat(F.lit("phone"), country)
        )
        return F.when(F.length(number).between(9, 15), F.concat(country, permuted))

    return _transform_characters(value, "0-9", replace)


def _pseudonymize_ip_address(value: Column, cipher: FeistelCipher) -> Column:
    """Permute an IPv4 address, keeping each octet at most 255 and preserving its digit count."""

    def replace(octets: Column) -> Column:
        lower_bounds = F.transform(
            octets, lambda octet: F.lit([0, 10, 100])[F.length(octet) - 1]
        )
        sizes = F.transform(
            octets, lambda octet: F.lit([10, 90, 156])[F.length(octet) - 1]
        )
        numbers = octets.cast("array<int>")
        permuted = _permute_within_ranges(
            numbers, lower_bounds, sizes, cipher, F.lit("ip")
        )
        return F.when(
            F.array_max(numbers) <= 255,
            F.array_join(permuted.cast("array<string>"), "."),
        )

    return let(F.split(value, r"\."), replace)


def _pseudonymize_date(order: str, value: Column, cipher: FeistelCipher) -> Column:
    """Permute a date within the years 1800 to 2199. ``order`` is the digit layout, such as ``DDMMYYYY``."""
    field_spans = {unit: (order.index(unit) + 1, order.count(unit)) for unit in "YMD"}
    radix = _DAY_RADICES[1]
    first_day = F.lit(_FIRST_DAY).cast("date")

    def format_date(symbols: Column) -> Column:
        iso_parts = F.split(
            F.date_add(first_day, (symbols[0] * radix + symbols[1]).cast("int")).cast(
                "string"
            ),
            "-",
        )
        return F.concat(
            *(
                iso_parts["YMD".index(unit)]
                for unit in sorted(field_spans, key=field_spans.get)
            )
        )

    def permute(days: Column) -> Column:
        symbols = F.array(int_div(days, radix), days % radix)
        return F.when(
            days.isNotNull(),
            let(
                cipher.permute(symbols, F.lit(_DAY_RADICES), F.lit("date")), format_date
            ),
        )

    def replace(digits: Column) -> Column:
        date = F.concat_ws(
            "-", *(F.substring(digits, *span) for span in field_spans.values())
        ).try_cast("date")
        return let(F.datediff(date, first_day), permute)

    return _transform_characters(value, "0-9", replace)


@dataclass(frozen=True)
class PiiFormat:
    """A text format for one kind of PII. ``pseudonym`` returns null for matches that fail validation."""

    kind: str
    pattern: str
    pseudonym: Callable[[Column, FeistelCipher], Column]


_OCTET = r"(?:0|[1-9]\d{0,2})"
_YEAR = r"(?:1[89]|2[01])\d\d"
_PHONE_WITH_COUNTRY_CODE_PATTERN = r"\+1[ .-]?(?:\(\d{3}\)|\d{3})[ .-]?\d{3}[ .-]?\d{4}"
_PHONE_WITHOUT_COUNTRY_CODE_PATTERN = r"(?:\(\d{3}\) ?|[2-9]\d\d[.-])\d{3}[.-]\d{4}"

# The first matching format takes precedence. All quantifiers are bounded, so matching runs in linear time.
PII_FORMATS = (
    PiiFormat(
        "email",
        r"[A-Za-z0-9][\w.%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
        _pseudonymize_email,
    ),
    PiiFormat(
        "iban",
        r"[A-Z]{2}\d\d(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?![A-Za-z])",
        _pseudonymize_iban,
    ),
    PiiFormat(
        "card",
        r"[1-9]\d{3}(?:\d{9,15}|(?: \d{4}){3}|(?:-\d{4}){3}|[ -]\d{6}[ -]\d{4,5})",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "phone",
        rf"{_PHONE_WITH_COUNTRY_CODE_PATTERN}|{_PHONE_WITHOUT_COUNTRY_CODE_PATTERN}",
        _pseudonymize_north_american_phone,
    ),
    PiiFormat(
        "phone",
        r"\+[2-9](?:[ -]?\(?\d\)?){7,13}[ -]?\d",
        _pseudonymize_international_phone,
    ),
    PiiFormat(
        "ip", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _pseudonymize_ip_address
    ),
    PiiFormat(
        "date",
        rf"{_YEAR}(?:-\d\d-|/\d\d/)\d\d",
        partial(_pseudonymize_date, "YYYYMMDD"),
    ),
    PiiFormat("date", rf"\d\d\.\d\d\.{_YEAR}", partial(_pseudonymize_date, "DDMMYYYY")),
    PiiFormat("date", rf"\d\d/\d\d/{_YEAR}", partial(_pseudonymize_date, "MMDDYYYY")),
)
_PII_CANDIDATE_PATTERN = (
    rf"(?<![A-Za-z0-9])(?:{'|'.join(fmt.pattern for fmt in PII_FORMATS)})(?!\d)"
)


def _replace_pii(text: Column, cipher: FeistelCipher) -> Column:
    """Return a struct of the pseudonymized ``text`` and the ``spans`` that were replaced."""

    def match_format(fmt: PiiFormat, value: Column) -> Column:
        pseudonym = fmt.pseudonym(value, cipher)
        match = F.struct(
            F.lit(fmt.kind).alias("kind"), pseudonym.alias("new"), value.alias("old")
        )
        return F.when(value.rlike(f"^(?:{fmt.pattern})$"), match)

    def match_first_format(value: Column) -> Column:
        return F.coalesce(*(match_format(fmt, value) for fmt in PII_FORMATS))

    def rebuild_text(parts: Column) -> Column:
        values = F.transform(
            parts.found, lambda match: F.coalesce(match.new, match.old)
        )
        lengths = F.transform(
            parts.found, lambda match, i: F.length(parts.gaps[i]) + F.length(match.old)
        )
        spans = F.zip_with(parts.found, _prefix_sums(lengths), build_span)
        valid_spans = F.filter(spans, lambda span: span.isNotNull())
        return F.struct(
            _interleave(parts.gaps, values).alias("text"), valid_spans.alias("spans")
        )

    def build_span(match: Column, end: Column) -> Column:
        start = end - F.length(match.old)
        return F.when(
            match.new.isNotNull(),
            F.struct(match.kind.alias("kind"), start.alias("start"), end.alias("end")),
        )

    matches = F.transform(
        F.regexp_extract_all(text, F.lit(_PII_CANDIDATE_PATTERN), 0), match_first_format
    )
    replaced = let(
        F.struct(
            F.split(text, _PII_CANDIDATE_PATTERN).alias("gaps"), matches.alias("found")
        ),
        rebuild_text,
    )
    unchanged = F.struct(text.alias("text"), F.array().alias("spans"))
    return F.when(text.rlike("[0-9@]"), replaced).otherwise(unchanged)


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by doubling the stride. Appending one sum at a time would take quadratic time."""

    def add_stride(sums: Column, stride: Column) -> Column:
        next_sums = F.transform(
            sums, lambda value, i: value + F.coalesce(F.get(sums, i - stride), F.lit(0))
        )
        return F.when(stride < F.size(sums), next_sums).otherwise(sums)

    return F.aggregate(F.lit([1 << power for power in range(30)]), values, add_stride)


def _split_characters(text: Column) -> Column:
    return F.split(text, "")


def _interleave(gaps: Column, values: Column) -> Column:
    return F.array_join(
        F.zip_with(gaps, values, lambda gap, value: F.concat_ws("", gap, value)), ""
    )


def _transform_characters(
    value: Column, alphabet: str, replace: Callable[[Column], Column]
) -> Column:
    """Strip characters outside ``alphabet``, apply ``replace``, then restore them at their original positions."""
    replaced = let(F.regexp_replace(value, f"[^{alphabet}]", ""), replace)
    return _interleave(F.split(value, f"[{alphabet}]"), _split_characters(replaced))


def _permute_within_ranges(
    numbers: Column,
    lower_bounds: Column,
    sizes: Column,
    cipher: FeistelCipher,
    tweak: Column,
) -> Column:
    """Permute an array of numbers, keeping each within ``[low, low + size)``."""
    permuted = cipher.permute(
        F.zip_with(numbers, lower_bounds, lambda number, low: number - low),
        sizes,
        tweak,
    )
    return F.zip_with(permuted, lower_bounds, lambda symbol, low: symbol + low)


def _permute_characters(text: Column, cipher: FeistelCipher, tweak: Column) -> Column:
    """Permute ASCII text, preserving punctuation, character class and case. The permutation is case-insensitive."""

    def to_ascii_codes(column: Column) -> Column:
        return F.transform(
            _split_characters(column), lambda character: F.ascii(character)
        )

    mask = F.translate(
        text, string.digits + string.ascii_letters, "0" * 10 + "a" * 26 + "A" * 26
    )
    sizes = F.transform(
        _split_characters(F.lower(mask)),
        lambda c: F.when(c == "0", 10).when(c == "a", 26).otherwise(1),
    )
    permuted = _permute_within_ranges(
        to_ascii_codes(text),
        to_ascii_codes(mask),
        sizes,
        cipher,
        F.concat(tweak, F.lower(mask)),
    )
    return F.array_join(F.transform(permuted, lambda code: F.char(code)), "")
