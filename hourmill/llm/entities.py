"""Detect PII and secrets in text using regular expressions and a list of given names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hourmill.llm.expressions import let

# Common given names, by script and gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Charlotte Claire Claudia Elizabeth
        Emily Emma Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucia Margaret
        Maria Marie Mary Monika Olivia Patricia Sabine Sarah Sofia Sophie Susan""".split(),
    (
        "latin",
        "male",
    ): """Andrew Antonio Carlos Charles Daniel David Francisco François George Hans
        Jacques James Javier Jean John José Joseph Juan Klaus Luis Manuel Matthew Michael Miguel
        Paul Pedro Peter Pierre Richard Robert Stefan Thomas William Wolfgang""".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Дмитрий Иван Михаил Николай Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Χρήστος".split(),
}
# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Señor Señora Sr Sra".split()

_OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET_PATTERN = r"[\da-fA-F]{1,4}"
# Prefixes that identify the type of API key and are not secret themselves.
API_KEY_PREFIX_PATTERN = r"AKIA|AIza|gh[pousr]_|xox[abpr]-|sk-|[ps]k_(?:live|test)_"

# Patterns for entity kinds recognisable without context. The first match takes precedence.
_ENTITY_PATTERNS = {
    "email": r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,255}+@[\p{L}\p{N}.-]{1,255}\.\p{L}{2,24}",
    "ipv4": rf"(?=\d)(?<!\d\.)(?:{_OCTET_PATTERN}\.){{3}}{_OCTET_PATTERN}(?!\.\d)",
    "ipv6": rf"(?=[\da-fA-F]{{1,4}}:)(?:(?:{_HEXTET_PATTERN}:){{7}}{_HEXTET_PATTERN}"
    rf"|(?:{_HEXTET_PATTERN}:){{2,6}}(?::{_HEXTET_PATTERN}){{1,5}})",
    "card": r"(?=\d)(?:\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "iban": r"[A-Z]{2}\d{2}(?:[A-Z\d]{11,27}|(?: [A-Z\d]{4})(?: \d{4}){2,6}(?: \d{1,3})?)",
    "key": rf"(?:{API_KEY_PREFIX_PATTERN})(?=[\w-]{{0,64}}[\dA-Z])[\w-]{{16,}}+",
    "hex": r"(?=[a-fA-F]{0,31}\d)[\da-fA-F]{32,}+",
}
# Exclude the country code so that a number resolves to the same entity with or without it.
_PHONE_PATTERN = (
    r"(?=[\d(])(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
    r"|(?<=\+\d{1,3}[ .-])(?=(?:[ ().-]{0,2}\d){7})(?:\(\d{1,4}\) ?)?\d{1,10}(?:[ .-]\d{2,8}){0,4}"
    r"|(?<=\+)\d{9,15})"
)
_SECRET_ASSIGNMENT_PATTERN = (
    r"(?<=[\"'=])(?<=(?i:password|passwd|secret|token|api_key|apikey)[\"']? ?[:=] ?[\"']?)"
    r"(?=[^\s\"']{0,8}[\p{L}\d])[^\s\"']{8,}+"
)
_MENTION_PATTERN = "|".join(
    [*_ENTITY_PATTERNS.values(), _PHONE_PATTERN, _SECRET_ASSIGNMENT_PATTERN]
)
_NOT_AFTER_WORD = r"(?<![\p{L}\p{N}])"
_NOT_BEFORE_WORD = r"(?![\p{L}\p{N}])"

_GIVEN_NAME_PATTERN = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_NAME_PART_PATTERN = r"\p{Lu}\p{Ll}++(?:\p{Lu}\p{Ll}++)?"
_FULL_NAME_PATTERN = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? \p{{Lu}}){_NOT_AFTER_WORD}"
    rf"(?:(?:{'|'.join(TITLES)})\.? |(?:{_GIVEN_NAME_PATTERN}) ){{1,4}}{_NAME_PART_PATTERN}(?:-{_NAME_PART_PATTERN})?"
)

# Entity kinds in which spaces and punctuation are only formatting.
_KINDS_WITH_SEPARATORS = ("card", "ssn", "iban", "phone")


def build_mention_pattern(text: Column) -> Column:
    """Build a regex that matches every entity mention in the text.

    A person's name is detected as a title or known given name followed by a capitalised word. Each
    part of that name then matches anywhere in the same text, even on its own.
    """
    full_names = F.array_join(
        F.regexp_extract_all(text, F.lit(_FULL_NAME_PATTERN), 0), " "
    )
    name_parts = F.array_except(
        F.regexp_extract_all(full_names, F.lit(r"\p{L}+"), 0), F.lit(TITLES)
    )
    alternatives = F.concat_ws("|", F.lit(_MENTION_PATTERN), name_parts)
    return F.concat(
        F.lit(f"{_NOT_AFTER_WORD}(?:"), alternatives, F.lit(f"){_NOT_BEFORE_WORD}")
    )


def normalise_mention(mention: Column) -> Column:
    """Return a mention's entity ``kind`` and its ``value`` with case and separators normalised."""
    kind = F.coalesce(
        *(
            F.when(mention.rlike(f"^(?:{pattern})$"), kind)
            for kind, pattern in _ENTITY_PATTERNS.items()
        ),
        F.when(mention.rlike(r"^[\d ().-]+$"), "phone"),
        F.when(mention.rlike(f"^{_NAME_PART_PATTERN}$"), "name").otherwise("key"),
    )

    def build_entity(kind: Column) -> Column:
        stripped = F.when(
            kind.isin(*_KINDS_WITH_SEPARATORS), F.translate(mention, " ().-", "")
        ).otherwise(mention)
        return F.struct(kind.alias("kind"), F.lower(stripped).alias("value"))

    return let(kind, build_entity)


def apply_mention_format(value: Column, mention: Column, kind: Column) -> Column:
    """Format a value with the same case and separators as the mention."""
    segment_pattern = F.when(
        kind.isin(*_KINDS_WITH_SEPARATORS), r"[ ().-]*."
    ).otherwise("(?s).")

    def format_character(segment: Column, character: Column) -> Column:
        cased = F.when(segment != F.lower(segment), F.upper(character)).otherwise(
            character
        )
        return F.concat_ws("", F.left(segment, F.length(segment) - 1), cased)

    segments = F.regexp_extract_all(mention, segment_pattern, 0)
    return F.array_join(F.zip_with(segments, F.split(value, ""), format_character), "")
