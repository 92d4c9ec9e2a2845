"""Pseudonymise personal data (PII) with keyed surrogates, using only built-in Spark functions.

Mentions are matched by regex and normalised to entities: a phone number is the same entity however
it is punctuated, as is a surname with or without its first name. Each distinct entity gets a
surrogate seeded by its HMAC. A candidate that collides with a real entity or another entity's
surrogate is regenerated, so the mapping is consistent, one-to-one and never yields a real entity
from the corpus. Documents without a mention are never shuffled.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    contains,
    conv,
    count,
    explode,
    get,
    initcap,
    inline_outer,
    left,
    length,
    lit,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    repeat,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from spindrift.llm import entities
from spindrift.llm.corpus import sanitise_text
from spindrift.llm.entities import (
    FAMILY,
    FEMALE,
    GIVEN,
    IDENTIFIER_TYPES,
    MALE,
    NAME_POOLS,
    TITLES,
    NamePool,
)
from spindrift.llm.scratch import materialise
from spindrift.llm.skew import skew_join_summary
from spindrift.operators.shape import union_all
from spindrift.session import checkpoint

# Replacement alphabet for each regex character class. The first matching class is used.
_ALPHABETS = {
    r"\p{N}": "0123456789",
    r"[\p{IsLatin}&&\p{Lu}]": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    r"\p{IsCyrillic}": "абвгдезиклмнопрстуфхя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρστυφχω",
    r"\p{IsArabic}": "ابتجحدرزسشصعفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगचजटडतदनपबमयरलवशसह",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "山川天月日水火木金土文明安平中大",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}
_HEX_ALPHABETS = {"[a-f]": "abcdef", "[A-F]": "ABCDEF"}
# Add a character or syllable after this many failed attempts to enlarge the candidate space.
_ATTEMPTS_PER_LENGTH = 4
_MAX_ATTEMPTS = 100


def replace_personal_data(
    docs: DataFrame, key: str, pools: tuple[NamePool, ...] = NAME_POOLS
) -> DataFrame:
    """Replace PII in `text` with surrogates and add `n_entities`, the number of replaced mentions.

    E-mail addresses, phone, card, social security and bank account numbers, IP addresses and
    secrets keep their script, case and punctuation, and check digits are valid. A person is
    detected by a title or by a first name in `pools`; their names are then replaced throughout that
    document with names of the same script and gender.

    The result depends only on `key` and the set of entities. Anyone with the key can test guesses,
    and it is visible in the query plan, so event logs are as sensitive as the key. The original
    texts and surrogate mapping are written to the shared directory; protect it as you do the input.

    Null texts and texts without a mention are unchanged, and long texts are not truncated. No id
    column is required. Other columns pass through, except that an existing `n_entities` is
    replaced. Empty input produces empty output.
    """
    docs = docs.drop("n_entities")
    person_pattern = entities.build_person_pattern(pools)
    has_mention = sanitise_text().rlike(
        f"{entities.IDENTIFIER_PATTERN}|{person_pattern}"
    )
    flagged = docs.filter(has_mention).withColumn("text", sanitise_text())
    flagged = materialise(
        flagged.select(
            monotonically_increasing_id().alias("row"),
            struct("*").alias("doc"),
            array_distinct(regexp_extract_all("text", lit(person_pattern), 0)).alias(
                "persons"
            ),
        ),
        "personal-data",
    )
    mentions = checkpoint(_extract_mentions(flagged, pools))
    pii_mentions = mentions.filter(col("entity").isNotNull())
    entity_counts = pii_mentions.groupBy("entity").agg(count("*").alias("n_rows"))
    replaced = skew_join_summary(
        pii_mentions, assign_surrogates(entity_counts, key, pools), "entity"
    ).withColumn("mention", concat("prefix", _format_surrogate(), "suffix"))
    by_row = (
        union_all([replaced, mentions.filter(col("entity").isNull())])
        .groupBy("row")
        .agg(
            sort_array(collect_list(struct("position", "mention"))).alias("in_order"),
            count("entity").alias("n_entities"),
        )
    )
    gaps = _apply_mention_pattern(lambda pattern: split("doc.text", pattern))
    parts = zip_with(
        gaps, "in_order.mention", lambda gap, mention: concat_ws("", gap, mention)
    )
    doc = col("doc").withField("text", array_join(parts, ""))
    rewritten = flagged.join(by_row.hint("merge"), "row").select(
        doc.alias("doc"), "n_entities"
    )
    unchanged = docs.filter(~has_mention).withColumn("n_entities", lit(0).cast("long"))
    return unchanged.union(rewritten.select("doc.*", "n_entities"))


def assign_surrogates(
    distinct_entities: DataFrame, key: str, pools: tuple[NamePool, ...] = NAME_POOLS
) -> DataFrame:
    """Add a `surrogate` to each distinct `entity`, a struct of `kind` and `value`.

    Surrogates are unique and never equal the value of an input entity.
    """
    pending = checkpoint(distinct_entities)
    real_values = pending.select(col("entity.value").alias("surrogate"))
    assigned: list[DataFrame] = []
    for attempt in range(_MAX_ATTEMPTS):
        message = concat_ws("\n", lit(str(attempt)), "entity.kind", "entity.value")
        seeded = pending.select(
            struct("*").alias("bid"), "entity.*", _hmac(key, message)
        )
        candidates = seeded.groupBy(
            _generate_candidate(attempt, pools).alias("surrogate")
        )
        reserved = union_all([real_values, *assigned]).select("surrogate").hint("merge")
        accepted = candidates.agg(F.min("bid").alias("bid")).join(
            reserved, "surrogate", "left_anti"
        )
        assigned.append(checkpoint(accepted.select("bid.*", "surrogate")))
        pending = checkpoint(
            pending.join(assigned[-1].hint("merge"), "entity", "left_anti")
        )
        if not pending.count():
            return union_all(assigned)
    raise RuntimeError(
        f"Some entities found no free surrogate in {_MAX_ATTEMPTS} draws"
    )


def _case_when(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs, defaulting to null."""
    return functools.reduce(lambda acc, case: acc.when(*case), cases, F)


def _apply_mention_pattern(func: Callable[[str], Column]) -> Column:
    """Apply `func` to the mention regex, including capitalised words if the text names a person."""
    with_words = func(
        f"{entities.IDENTIFIER_PATTERN}|{entities.CAPITALISED_WORD_PATTERN}"
    )
    return when(size("persons") > 0, with_words).otherwise(
        func(entities.IDENTIFIER_PATTERN)
    )


def _extract_mentions(flagged: DataFrame, pools: tuple[NamePool, ...]) -> DataFrame:
    """Extract and parse each `mention` by `row` and `position`. Non-PII has a null `entity`."""
    matches = _apply_mention_pattern(
        lambda pattern: regexp_extract_all("doc.text", lit(pattern), 0)
    )
    mentions = flagged.select(
        "row", posexplode_outer(matches).alias("position", "mention")
    ).dropna()
    mention = col("mention")

    def parse_mention(kind: entities.IdentifierType, name: Column) -> Column:
        regex = rf"\A({kind.prefix})(.*?)({kind.suffix})\z"
        prefix, body, suffix = (
            regexp_extract(mention, regex, group) for group in (1, 2, 3)
        )
        value = translate(body if kind.is_cased else lower(body), kind.separators, "")
        return struct(
            struct(name.alias("kind"), value.alias("value")).alias("entity"),
            prefix.alias("prefix"),
            body.alias("body"),
            suffix.alias("suffix"),
            lit(kind.separators).alias("separators"),
        )

    cases = [
        (mention.rlike(rf"\A(?:{k.pattern})\z"), parse_mention(k, lit(k.name)))
        for k in IDENTIFIER_TYPES
    ]
    parsed_name = parse_mention(
        entities.IdentifierType(
            "name", entities.CAPITALISED_WORD_PATTERN, is_cased=True
        ),
        col("role"),
    )
    parts = _case_when([*cases, (col("role").isNotNull(), parsed_name)]).alias("parts")
    with_roles = mentions.join(
        _extract_name_roles(flagged, pools).hint("merge"), ["row", "mention"], "left"
    )
    return with_roles.select(*mentions.columns, inline_outer(array(parts)))


def _extract_name_roles(flagged: DataFrame, pools: tuple[NamePool, ...]) -> DataFrame:
    """Return the `role` of every word that is part of a person's name in a document."""
    persons = flagged.select("row", explode("persons").alias("person"))
    first_word = regexp_extract("person", r"\A\p{L}+", 0)
    title_role = _case_when(
        (first_word.isin(words.split()), role) for role, words in TITLES.items()
    )
    name = when(title_role.isNull(), col("person")).otherwise(
        regexp_replace("person", r"\A\p{L}+", "")
    )
    words = regexp_extract_all(name, lit(entities.CAPITALISED_WORD_PATTERN), 0)

    def lookup_gender(word: Column) -> Column:
        return _case_when(
            (word.isin(entities.get_first_names(pools, r)), r) for r in (FEMALE, MALE)
        )

    exploded = persons.select(
        "row", title_role.alias("titled"), words.alias("words")
    ).select("*", posexplode("words").alias("place", "mention"))
    is_last = col("place") == size("words") - 1
    is_family = is_last & ((col("place") > 0) | col("titled").isNotNull())
    given_role = coalesce(
        lookup_gender(col("mention")), lookup_gender(col("words")[0]), "titled"
    )
    role = when(is_family, FAMILY).otherwise(given_role)
    return exploded.groupBy("row", "mention").agg(F.max(role).alias("role"))


def _hmac(key: str, message: Column) -> Column:
    """Return the HMAC-SHA-256 as `seed`, using `explode` so it is evaluated only once per row."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = unhex(
            sha2(concat(lit(bytes(byte ^ pad for byte in block)), digest), 256)
        )
    return explode(array(digest)).alias("seed")


def _seeded_int(limit: Column | int, *salts: Column | int | str) -> Column:
    """Return a pseudorandom integer in [0, `limit`), derived from the row's seed and `salts`."""
    return pmod(xxhash64("seed", *map(lit, salts)), lit(limit)).cast("int")


def _seeded_choice(choices: Iterable[str], *salts: Column | int | str) -> Column:
    choices = list(choices)
    return get(split(lit(" ".join(choices)), " "), _seeded_int(len(choices), *salts))


def _split_chars(text: Column) -> Column:
    return regexp_extract_all(text, lit("."), 0)


def _generate_candidate(attempt: int, pools: tuple[NamePool, ...]) -> Column:
    """Generate a candidate surrogate with the same `kind` and format as `value`."""
    kind = col("kind")
    value = col("value")
    extra_chars = attempt // _ATTEMPTS_PER_LENGTH
    scrambled = _randomize_chars(
        concat(value, repeat(right(value, lit(1)), extra_chars))
    )
    octets = [
        1 + _seeded_int(223, 0),
        _seeded_int(256, 1),
        _seeded_int(256, 2),
        1 + _seeded_int(254, 3),
    ]
    card = concat(left(value, lit(1)), substr(scrambled, lit(3)))
    country = left(value, lit(2))
    account = substr(scrambled, lit(5))
    role = when(kind == GIVEN, _seeded_choice([FEMALE, MALE], "gender")).otherwise(kind)
    names = (
        ((role == p.role) & value.rlike(p.serves), _generate_name(p, attempt))
        for p in pools
    )
    return _case_when(
        [
            (kind == "ipv4", concat_ws(".", *octets)),
            (kind == "card", concat(card, _luhn_check_digit(card))),
            (
                kind == "iban",
                concat(country, _iban_check_digits(country, account), account),
            ),
            *names,
        ]
    ).otherwise(scrambled)


def _randomize_chars(template: Column) -> Column:
    is_hex = template.rlike(r"\A[\p{XDigit}:-]+\z")

    def replace_char(character: Column, index: Column) -> Column:
        hex_cases = (
            (character.rlike(c) & is_hex, letters)
            for c, letters in _HEX_ALPHABETS.items()
        )
        script_cases = (
            (character.rlike(c), letters) for c, letters in _ALPHABETS.items()
        )
        alphabet = _case_when([*hex_cases, *script_cases]).otherwise(character)
        return substr(alphabet, 1 + _seeded_int(length(alphabet), index), lit(1))

    return array_join(transform(_split_chars(template), replace_char), "")


def _generate_name(pool: NamePool, attempt: int) -> Column:
    """Pick a name from the pool on the first attempt; build one from syllables on retries."""
    if attempt == 0:
        return _seeded_choice(pool.names.split(), "name")
    syllables = [
        consonant + vowel for consonant in pool.consonants for vowel in pool.vowels
    ]
    stem = (
        _seeded_choice(syllables, index)
        for index in range(2 + attempt // _ATTEMPTS_PER_LENGTH)
    )
    return initcap(concat(*stem, _seeded_choice(pool.endings.split(), "ending")))


def _luhn_check_digit(digits: Column) -> Column:
    def weight_digit(digit: Column, index: Column) -> Column:
        product = digit.cast("int") * (2 - index % 2)
        return when(product > 9, product - 9).otherwise(product)

    terms = transform(_split_chars(reverse(digits)), weight_digit)
    return aggregate(terms, lit(0), lambda acc, term: pmod(acc - term, 10)).cast(
        "string"
    )


def _iban_check_digits(country: Column, account: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    remainder = aggregate(
        _split_chars(concat(account, country, lit("00"))), lit(0), update_mod97
    )
    return lpad((98 - remainder).cast("string"), 2, "0")


def _format_surrogate() -> Column:
    """Format `surrogate` with the separators and capitalisation of the mention's `body`."""
    surrogate = col("surrogate")

    def make_state(text: Column, consumed: Column) -> Column:
        return struct(text.alias("text"), consumed.alias("used"))

    def append_char(acc: Column, character: Column) -> Column:
        is_separator = contains("separators", character)
        next_char = substr(surrogate, acc.used + 1, lit(1))
        cased = when(character != lower(character), upper(next_char)).otherwise(
            next_char
        )
        output_char = when(is_separator, character).otherwise(cased)
        return make_state(
            concat(acc.text, output_char), acc.used + (~is_separator).cast("int")
        )

    formatted = aggregate(
        _split_chars(col("body")),
        make_state(lit(""), lit(0)),
        append_char,
        lambda acc: concat(acc.text, substr(surrogate, acc.used + 1)),
    )
    return when(col("body") == col("entity.value"), surrogate).otherwise(formatted)
