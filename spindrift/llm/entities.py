"""Java regular expressions for PII detection, and replacement names for pseudonymisation."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class IdentifierType:
    """Matching and normalisation rules for one type of PII identifier.

    A match of `pattern` consists of a `prefix`, a body and a `suffix`; only the body is replaced.
    Bodies that differ only in `separators`, or in case unless `is_cased`, are the same entity.
    """

    name: str
    pattern: str
    prefix: str = ""
    suffix: str = ""
    separators: str = ""
    is_cased: bool = False


@dataclass(frozen=True)
class NamePool:
    """Replacement names for one script and role, with rules to generate more once exhausted.

    The pool applies to names matching the `serves` regex. A generated name consists of syllables
    built from `consonants` and `vowels`, followed by one of the `endings`.
    """

    role: str
    serves: str
    names: str
    endings: str
    consonants: str
    vowels: str


FEMALE = "female_name"
MALE = "male_name"
GIVEN = "unknown_given_name"
FAMILY = "family_name"

_SECRET_LABEL_PATTERN = r"""(?i:(?:api|access|secret|private)[_-]?key|token|secret|passw(?:or)?d)["']? ?[:=] ?["']?"""
# API key prefixes used by well-known services.
_KEY_PREFIX_PATTERN = r"(?:AKIA|gh[opsu]_|xox[abp]-|sk_live_|sk-)"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9a-fA-F]"
_START, _END = r"(?<![0-9A-Za-z])", r"(?!\d)"

EMAIL = IdentifierType(
    "email",
    r"(?<![\p{L}\p{N}])[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+"
    r"@(?:[\p{L}\p{N}-]{1,63}\.){1,8}\p{L}{2,24}",
    suffix=r"\.\p{L}+",
)
# If several patterns match at the same position, the first takes precedence.
_DELIMITED_TYPES = (
    IdentifierType(
        "secret",
        rf"(?:{_SECRET_LABEL_PATTERN}(?=[\w/+-]{{0,64}}\d)[\w/+-]{{8,}}+|{_KEY_PREFIX_PATTERN}[\w-]{{16,}}+)",
        prefix=f"(?:{_SECRET_LABEL_PATTERN})?{_KEY_PREFIX_PATTERN}?",
        is_cased=True,
    ),
    IdentifierType(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
        separators=" ",
        is_cased=True,
    ),
    IdentifierType(
        "card",
        r"\d{4}(?:\d{11,12}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
        separators=" -",
    ),
    IdentifierType("ssn", r"\d{3}-\d\d-\d{4}", separators="-"),
    IdentifierType("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    IdentifierType(
        "ipv6",
        rf"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}"
        rf"|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})",
    ),
    IdentifierType(
        "phone",
        r"(?=[\d(+])(?:(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\) ?)?\d(?:[ .-]?\d){6,11})",
        prefix=r"(?:\+(?:[17]|\d\d\d(?=[ .(-])|\d\d))?",
        separators=" .()-",
    ),
)
IDENTIFIER_TYPES = (EMAIL, *_DELIMITED_TYPES)
IDENTIFIER_PATTERN = f"{EMAIL.pattern}|{_START}(?:{'|'.join(id_type.pattern for id_type in _DELIMITED_TYPES)}){_END}"

# Honorifics, keyed by the role they imply for an unknown first name.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Mlle Sra Señora Госпожа госпожа Κυρία κυρία",
    MALE: "Mr Herr Monsieur Sr Señor Господин господин Κύριος κύριος",
    GIVEN: "Dr Prof",
}

_LATIN = {"consonants": "bdfgklmnrstv", "vowels": "aeio"}
_CYRILLIC = {"consonants": "бвгдзклмнрст", "vowels": "аеио"}
_GREEK = {"consonants": "βγδκλμνπρστφ", "vowels": "αειο"}
# Common names. The first matching pool for a role is used, so the catch-all Latin pools come last.
NAME_POOLS = (
    NamePool(
        FEMALE,
        r"\p{IsCyrillic}",
        "Анна Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "на ра лия",
        **_CYRILLIC,
    ),
    NamePool(
        MALE,
        r"\p{IsCyrillic}",
        "Александр Алексей Андрей Дмитрий Иван Михаил Павел Сергей",
        "н мир слав",
        **_CYRILLIC,
    ),
    NamePool(
        FAMILY,
        r"[ая]\z",
        "Волкова Иванова Кузнецова Петрова Попова Смирнова Соколова",
        "нова лева рина",
        **_CYRILLIC,
    ),
    NamePool(
        FAMILY,
        r"\p{IsCyrillic}",
        "Волков Иванов Кузнецов Петров Попов Смирнов Соколов",
        "нов лев рин",
        **_CYRILLIC,
    ),
    NamePool(
        FEMALE,
        r"\p{IsGreek}",
        "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία",
        "νία ρίνα λένη",
        **_GREEK,
    ),
    NamePool(
        MALE,
        r"\p{IsGreek}",
        "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος",
        "νίκος τέλης ρέας",
        **_GREEK,
    ),
    NamePool(
        FAMILY,
        r"ς\z",
        "Βλάχος Καραγιάννης Μακρής Παπαδάκης Παπαδόπουλος",
        "δάκης νίδης τόπουλος",
        **_GREEK,
    ),
    NamePool(
        FAMILY,
        r"\p{IsGreek}",
        "Βλάχου Καραγιάννη Μακρή Παπαδάκη Παπαδοπούλου",
        "δάκη νίδου τοπούλου",
        **_GREEK,
    ),
    NamePool(
        FEMALE,
        "",
        "Alice Amelia Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Julia Laura Linda Lucia Maria Marie Mary Olivia "
        "Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula",
        "na ra lia",
        **_LATIN,
    ),
    NamePool(
        MALE,
        "",
        "Ahmed Andrew Antonio Bob Carlos Charles Daniel David Diego George Hans Henry "
        "Jacques James Javier John Joseph Juan Klaus Louis Lukas Michael Miguel Omar Paul "
        "Peter Pierre Richard Robert Stefan Thomas William",
        "n s rio",
        **_LATIN,
    ),
    NamePool(
        FAMILY,
        "",
        "Baker Becker Bernard Brown Clark Davis Dubois Fischer Garcia Gomez Johnson Jones "
        "Laurent Lopez Martinez Meyer Miller Moreau Rossi Schmidt Smith Taylor Weber Wilson",
        "son ley man",
        **_LATIN,
    ),
)

CAPITALISED_WORD_PATTERN = (
    r"(?=\p{Lu})(?<![\p{L}\p{N}])(?:O'|Ma?c)?\p{Lu}\p{Ll}{1,40}+(?![\p{L}\p{N}])"
)


def get_first_names(pools: tuple[NamePool, ...], role: str) -> list[str]:
    """Return the names from all pools with the given role."""
    return [name for pool in pools if pool.role == role for name in pool.names.split()]


def build_person_pattern(pools: tuple[NamePool, ...]) -> str:
    """Build a regex for person names.

    Matches a title followed by up to three capitalised words, or a known first name followed by
    up to two.
    """
    titles = "|".join(" ".join(TITLES.values()).split())
    first_names = "|".join(
        get_first_names(pools, FEMALE) + get_first_names(pools, MALE)
    )
    name_part = rf"(?:(?: \p{{Lu}}\.)?[ -]{CAPITALISED_WORD_PATTERN})"
    return (
        rf"(?=\p{{Lu}}|[гκ])(?<![\p{{L}}\p{{N}}])"
        rf"(?:(?:{titles})\.?{name_part}{{1,3}}|(?:{first_names})(?![\p{{L}}\p{{N}}]){name_part}{{0,2}})"
    )
