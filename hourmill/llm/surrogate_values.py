"""Format-preserving surrogate values for entities, derived from a secret key."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmill.llm.entities import GIVEN_NAMES, API_KEY_PREFIX_PATTERN
from hourmill.llm.expressions import array_sum, let


def _char_range(first: str, last: str) -> str:
    return "".join(map(chr, range(ord(first), ord(last) + 1)))


# Replacement alphabet for each character class. The first matching class is used.
_ALPHABETS = {
    r"\d": _char_range("0", "9"),
    "[aeiouà-æè-ïò-öø-ü]": "aeiou",
    r"\p{IsLatin}": "bcdfghjklmnprstvwz",
    "[аеёиоуыэюя]": "аеиоуя",
    r"\p{IsCyrillic}": "бвгдзклмнпрстфхчш",
    "[αεηιουωάέήίόύώ]": "αεηιουω",
    r"\p{IsGreek}": "βγδζθκλμνπρτφχ",
    r"\p{IsArabic}": _char_range("ت", "غ"),
    r"\p{IsHebrew}": _char_range("א", "י"),
    r"\p{IsDevanagari}": _char_range("क", "न"),
    r"\p{IsHiragana}": _char_range("か", "も"),
    r"\p{IsKatakana}": _char_range("カ", "モ"),
    r"\p{IsHangul}": _char_range("가", "힣")[::196],
    r"\p{IsHan}": _char_range("一", "仿"),
    r"\p{L}": _char_range("a", "z"),
}
# Prefixes and suffixes that are preserved because they reveal only the entity type or gender.
_PRESERVED_PREFIXES = {
    "card": r"\d",
    "phone": "0",
    "iban": "[a-z]{2}",
    "key": f"(?i){API_KEY_PREFIX_PATTERN}",
}
_PRESERVED_SUFFIXES = {
    "email": r"\.\p{L}+",
    "name": "(?<=..)(?:[ое]ва?|ина?|ск(?:ий|ая)|[οηα]ς|ου|sk[ia]|ov[aá]?)",
}
# After this many collisions, each attempt adds a character so that retries terminate.
_MAX_FORMAT_PRESERVING_ATTEMPTS = 8


def build_given_name_mapping(secret: str) -> dict[str, str]:
    """Map each lowercase given name one-to-one to another of the same script and gender."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            (name.lower() for name in names),
            key=lambda name: hmac.digest(secret.encode(), name.encode(), "sha256"),
        )
        mapping.update(zip(shuffled, shuffled[1:] + shuffled[:1]))
    return mapping


def draw(entity: Column, attempt: Column, secret: str) -> Column:
    """Generate a deterministic surrogate from the entity, attempt number and secret."""
    kind, value = entity["kind"], entity["value"]
    key = hashlib.sha256(secret.encode()).hexdigest()
    seed = F.sha2(
        F.concat_ws(":", F.lit(key), kind, attempt.cast("string"), value), 256
    )
    names, replacements = zip(*build_given_name_mapping(secret).items())
    mapped_name = F.try_element_at(
        F.map_from_arrays(F.lit(list(names)), F.lit(list(replacements))), value
    )

    def generate_from_seed(seed: Column) -> Column:
        octets = (
            F.pmod(F.xxhash64(seed, F.lit(index)), F.lit(254)) + 1 for index in range(4)
        )
        extra_chars = F.greatest(
            attempt - _MAX_FORMAT_PRESERVING_ATTEMPTS + 1, F.lit(0)
        )
        return let(
            _randomize_chars(kind, value, seed, extra_chars),
            lambda candidate: F.when(kind == "ipv4", F.concat_ws(".", *octets))
            .when(kind == "card", _with_luhn_check_digit(candidate, _luhn_sum(value)))
            .when(kind == "iban", _with_iban_check_digits(candidate))
            .when(kind == "name", F.coalesce(mapped_name, candidate))
            .otherwise(candidate),
        )

    return let(seed, generate_from_seed)


def _extract_preserved_affix(
    kind: Column, value: Column, patterns: dict[str, str], anchor_template: str
) -> Column:
    affixes = (
        F.when(
            kind == name, F.regexp_extract(value, anchor_template.format(pattern), 0)
        )
        for name, pattern in patterns.items()
    )
    return F.coalesce(*affixes, F.lit(""))


def _randomize_chars(
    kind: Column, value: Column, seed: Column, extra_chars: Column
) -> Column:
    """Randomise letters and digits within their character class, adding ``extra_chars`` more."""
    prefix = _extract_preserved_affix(kind, value, _PRESERVED_PREFIXES, "^(?:{})")
    suffix = _extract_preserved_affix(kind, value, _PRESERVED_SUFFIXES, "{}$")
    body = F.substring(
        value,
        F.length(prefix) + 1,
        F.length(value) - F.length(prefix) - F.length(suffix),
    )
    padded = F.concat(
        body, F.repeat(F.regexp_extract(body, r"[\p{L}\d]", 0), extra_chars)
    )

    def replace_char(character: Column, index: Column) -> Column:
        alphabet = F.coalesce(
            F.when(kind.isin("hex", "ipv6") & character.rlike("[a-f]"), "abcdef"),
            *(
                F.when(character.rlike(pattern), letters)
                for pattern, letters in _ALPHABETS.items()
            ),
            character,
        )
        hash_value = F.xxhash64(seed, index)
        return let(
            alphabet,
            lambda chars: F.substring(
                chars, F.pmod(hash_value, F.length(chars)) + 1, 1
            ),
        )

    return F.concat(
        prefix, F.array_join(F.transform(F.split(padded, ""), replace_char), ""), suffix
    )


def _luhn_sum(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(index % 2 == 1, doubled).otherwise(digit).try_cast("int")

    return array_sum(F.transform(F.reverse(F.split(digits, "")), weight_digit))


def _with_luhn_check_digit(card_number: Column, target_sum: Column) -> Column:
    """Set the check digit so the Luhn sum matches ``target_sum`` mod 10, preserving validity."""
    payload = F.left(card_number, F.length(card_number) - 1)
    return F.concat(
        payload,
        F.pmod(target_sum - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)),
    )


def _with_iban_check_digits(iban: Column) -> Column:
    """Recompute the two check digits so the IBAN passes mod-97 validation."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        return F.concat(remainder, F.conv(character, 36, 10)).try_cast("int") % 97

    country = F.left(iban, F.lit(2))
    account = F.substr(iban, F.lit(5))
    remainder = F.aggregate(
        F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), update_remainder
    )
    return F.concat(country, F.format_string("%02d", 98 - remainder), account)
