"""PII entity kinds, with the regex patterns and gazetteers used by the labelers.

The patterns use possessive quantifiers and match only from the start of a run of their characters.
This does not change the matches, but avoids quadratic time and stack overflows on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from dialtone.llm.expressions import let

# Gazetteers: common given names, street types, organisation words and shared mailboxes.
_GIVEN_NAMES = """
    Aarav Ahmed Alejandro Alice Amit Andreas Anjali Anna Antonio Barbara Carlos Carmen Catherine
    Charles Chen Claire Daniel David Elizabeth Emily Emma Fatima Francisco François Hans Isabel
    Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Jürgen Karen Klaus
    Laura Linda Lucía Luis Manuel Margaret Maria María Marie Mary Michael Michel Mohammed Monika
    Nathalie Neha Olivia Patricia Paul Peter Petra Philippe Pierre Priya Rahul Richard Robert Sabine
    Sarah Sophie Stefan Sunita Susan Thomas Ursula Vikram Wei William Wolfgang Yuki
"""
_STREET_TYPES = (
    "Avenue Ave Boulevard Blvd Court Drive Lane Marg Nagar Place Road Rd Street St Way"
)
_ORGANISATION_WORDS = """
    Airport Bank Company Corp Corporation Foundation Hospital Hotel Inc Institute License Ltd Museum
    School Software University
"""
_SHARED_MAILBOXES = (
    "abuse admin contact info no-reply noreply postmaster sales support webmaster"
)


def any_word_pattern(words: str) -> str:
    """Build a regex that matches any of the whitespace-separated ``words`` as a whole word."""
    return rf"(?<!\p{{L}})(?:{'|'.join(words.split())})(?!\p{{L}})"


@dataclass(frozen=True)
class EntityKind:
    """Detection rules for one entity kind. All strings except ``name`` and ``cues`` are regexes."""

    name: str
    pattern: str
    # Prefilter that occurs in every match and is much faster than the full pattern.
    hint: str
    # Context keywords that typically precede this kind of entity.
    cues: str
    # Optional checksum or range validation.
    check: Callable[[Column], Column] | None = None
    # The conventional format.
    usual: str | None = None
    # Gazetteer patterns that indicate personal (known) or non-personal (public) values.
    known: str | None = None
    public: str | None = None


def extract_digits(match: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(match, "[^0-9]", "")


def _has_valid_octets(match: Column) -> Column:
    return F.forall(F.split(match, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_card_number(match: Column) -> Column:
    def compute_luhn_value(digit: Column, index_from_right: Column) -> Column:
        value = digit.cast("int") * (index_from_right % 2 + 1)
        return F.when(value > 9, value - 9).otherwise(value)

    def is_valid(digits: Column) -> Column:
        values = F.transform(F.split(F.reverse(digits), ""), compute_luhn_value)
        checksum = F.aggregate(values, F.lit(0), lambda acc, value: acc + value)
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(extract_digits(match), is_valid)


def _is_iban(match: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        value = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(value > 9, 100).otherwise(10) + value) % 97

    rotated = F.regexp_replace(F.replace(match, F.lit(" ")), "^(.{4})(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_mod97) == 1


_MAIL_CUES = "contact correo courriel e-mail email mail reach write"
_MAIL_TLD_PATTERN = any_word_pattern("com de edu es fr gov in io net org uk") + "$"
_PHONE_CUES = (
    "call cell fax handy mobile móvil phone tel telefon telephone teléfono téléphone"
)
_CAPITALISED = r"\p{Lu}\p{Ll}{1,24}+(?!\p{L})"

# Matches of these kinds that pass validation are always PII, regardless of labeler votes.
BASE_KINDS = (
    EntityKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        cues=_MAIL_CUES,
        check=lambda match: F.lit(True),
        usual=r"^[A-Za-z0-9][^@]{0,63}@.{1,250}\.[A-Za-z]{2,}$",
        known=_MAIL_TLD_PATTERN,
        public=f"(?i)^{any_word_pattern(_SHARED_MAILBOXES)}@",
    ),
    EntityKind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        hint=r"\.[0-9]",
        cues="address client from host ip login",
        check=_has_valid_octets,
        usual=r"^(?=.*[0-9]{2})(?:(?:0|[1-9][0-9]{0,2})(?:\.|$)){4}$",
        public=r"^(?:0|10|127|192\.168|255)\.",
    ),
    EntityKind(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        hint="[0-9]",
        cues="amex card carte credit debit karte kreditkarte mastercard tarjeta visa",
        check=_is_card_number,
        usual=r"^[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
        public="^[01789]",
    ),
    EntityKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        cues=_PHONE_CUES,
        check=lambda match: F.length(extract_digits(match)).between(9, 15),
        usual=r"^\+[0-9]{1,3}(?:[ .-]\(?[0-9]{1,8}\)?){2,5}$",
        known=r"^\+(?:1|33|34|41|43|44|49|52|61|81|86|91)",
    ),
)

# Matches of these kinds are PII only if the classifier labels them as such.
EXTENDED_KINDS = (
    EntityKind(
        "local_phone",
        r"(?=[(0-9])(?<![+0-9][ ().-]{0,3})\(?[0-9]{2,5}\)?(?:[ .-]?[0-9]){5,9}+(?![0-9])",
        hint="[0-9]",
        cues=_PHONE_CUES,
        usual=r"^(?:(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9](?: [0-9]{2}){4})$",
        public=r"^\(?0?8(?:00|88)",
    ),
    EntityKind(
        "spelled_email",
        r"(?<![\w.-])[\w.-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"[\[(]at",
        cues=_MAIL_CUES,
        known=_MAIL_TLD_PATTERN,
        public=f"(?i)^{any_word_pattern(_SHARED_MAILBOXES)}",
    ),
    EntityKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        hint="[A-Z][0-9]",
        cues="account compte cuenta iban konto",
        check=_is_iban,
    ),
    EntityKind(
        "national_id",
        r"(?=[0-9])(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        hint="-[0-9]",
        cues="security social ssn",
        usual="^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
    ),
    EntityKind(
        "birth_date",
        r"[0-9]{4}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./](?:19|20)[0-9]{2}",
        hint="[0-9]",
        cues="birth birthday born dob geboren nacida nacido né née",
    ),
    EntityKind(
        "address",
        rf"(?=[0-9])(?<![0-9.-])[0-9]{{1,5}}(?: {_CAPITALISED}){{2,4}}",
        hint="[0-9] ",
        cues="address adresse dirección live lives resides wohnt",
        known=any_word_pattern(_STREET_TYPES),
        public=any_word_pattern(_ORGANISATION_WORDS),
    ),
    EntityKind(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!{any_word_pattern('Dear Frau Herr Mme Mr Mrs Ms')})"
        rf"{_CAPITALISED}(?: {_CAPITALISED}){{1,3}}",
        hint=r" (?<![.!?] )\p{Lu}",
        cues="dear dr frau herr madame mme monsieur mr mrs ms name señor señora signed",
        known=any_word_pattern(_GIVEN_NAMES) + " ",
        public=any_word_pattern(_ORGANISATION_WORDS + _STREET_TYPES),
    ),
)

KINDS = BASE_KINDS + EXTENDED_KINDS
