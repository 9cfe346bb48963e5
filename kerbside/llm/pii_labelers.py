"""PII candidate patterns and the labeling functions that vote on each match, as column expressions.

The patterns use possessive quantifiers and only match from the start of a run. This does not change
the matches, but keeps Java's regex engine linear and avoids stack overflows on very long runs.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    call_function,
    coalesce,
    concat,
    conv,
    forall,
    length,
    lit,
    regexp_replace,
    replace,
    split,
    when,
)

from kerbside.llm.spans import let

LABELERS = ("format", "gazetteer", "cue_words", "neighbours")
FEATURES = ("constant", "long", "grouped", "after_colon")

# Common first names of English, German, French and Spanish speakers.
FIRST_NAMES = (
    "Alice Andrea Andreas Anna Antonio Barbara Camille Carlos Carmen Catherine Charles Christian Claire Claudia "
    "Daniel David Elena Elizabeth Emily Emma Francisco François Hans Isabel Isabelle Jacques James Jane Javier "
    "Jean Jennifer John José Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel Maria María Marie "
    "Mary Michael Michel Miguel Monika Nathalie Nicolas Olivia Pablo Patricia Paul Peter Petra Philippe Pierre "
    "Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang"
).split()

# Words that end the name of a place, organisation or document.
NOT_SURNAMES = (
    "Airport Avenue Church City Commons Company Foundation Hospital License Road School Street University"
).split()

# Cue words indicating that the following number or name is unlikely to be PII.
NON_PII_CUES = "build|invoice|isbn|model|order|release|section|serial|sku|version"

_NEVER_MATCH = "(?!)"


@dataclass(frozen=True)
class PiiFinder:
    """The candidate regex (``pattern``) and labeling rules for one kind of PII.

    A ``base`` finder's ``well_formed`` matches count as PII regardless of the votes. ``known`` and
    ``harmless`` are the gazetteer's positive and negative patterns. ``needs`` is a prefilter regex:
    texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    needs: str
    well_formed: Callable[[Column], Column]
    cues: str
    known: str = _NEVER_MATCH
    harmless: str = _NEVER_MATCH
    base: bool = False

    def votes(
        self, value: Column, left_context: Column, right_context: Column
    ) -> list[Column]:
        """Return each labeler's vote on a match given its context, in ``LABELERS`` order."""
        well_formed = self.well_formed(value)
        inside_word = left_context.rlike(r"[\p{L}\p{N}_]\z") | right_context.rlike(
            r"\A[\p{L}\p{N}_]"
        )
        return [
            coalesce(2 * well_formed.cast("int") - 1, lit(0)),
            _vote(value.rlike(self.known), value.rlike(self.harmless)),
            _vote(
                _has_trailing_cue(left_context, self.cues),
                _has_trailing_cue(left_context, NON_PII_CUES),
            ),
            -inside_word.cast("int"),
        ]


def extract_features(value: Column, left_context: Column) -> list[Column]:
    """Return the ``FEATURES`` of a match as 0/1 flags. The labelers do not use them."""
    flags = (
        lit(True),
        length(value) >= 12,
        value.rlike("[ -]"),
        left_context.rlike(r": ?\z"),
    )
    return [flag.cast("int") for flag in flags]


def _vote(positive: Column, negative: Column) -> Column:
    return when(negative, -1).when(positive, 1).otherwise(0)


def _has_trailing_cue(text: Column, cues: str) -> Column:
    """Check whether either of the last two words in ``text`` is a cue word."""
    return text.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues})\P{{L}}++(?:\p{{L}}++\P{{L}}++)?\z")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _has_digits(min_digits: int, max_digits: int) -> Callable[[Column], Column]:
    return lambda value: length(_extract_digits(value)).between(min_digits, max_digits)


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    return let(
        _extract_digits(value),
        lambda digits: length(digits).between(12, 19)
        & call_function("luhn_check", digits),
    )


def _is_north_american_phone(value: Column) -> Column:
    """Return true on a match and null (abstain) otherwise, since digit grouping varies in other countries."""
    return when(
        value.rlike(r"\A(?:\([0-9]{3}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}\z"),
        True,
    )


def _is_iban(value: Column) -> Column:
    def update_checksum(remainder: Column, char: Column) -> Column:
        return concat(remainder.cast("string"), conv(char, 36, 10)).cast("int") % 97

    rotated = regexp_replace(replace(value, lit(" ")), "^(....)(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_checksum) == 1


_PHONE_CUES = "call|cell|fax|handy|mobile?|móvil|phone|portable|tel|tél|telefon|teléfono|telephone|téléphone"

FINDERS = (
    PiiFinder(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="@",
        well_formed=lambda value: lit(True),
        cues="contact|correo|courriel|email|kontakt|mail|write",
        known=r"(?i)\.(?:com|de|edu|es|fr|gov|net|org|uk)\z",
        harmless=r"(?i)\Ano-?reply@|\.(?:gif|jpe?g|png|svg)\z",
        base=True,
    ),
    PiiFinder(
        "ip",
        r"[0-9](?<![0-9].)[0-9]*+(?:\.[0-9]++){3}",
        needs="[0-9]",
        well_formed=_is_ip,
        cues="address|client|from|host|ip",
        harmless=r"\A(?:0|10|127|192\.168|255)\.",
        base=True,
    ),
    PiiFinder(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="[0-9]",
        well_formed=_is_card,
        cues="amex|kreditkarte|mastercard|visa|(?:credit|debit) card",
        known=r"\A(?:4[0-9]|5[1-5]|3[47]|6[05])(?:[ -]?[0-9]){13,14}\z",
        harmless=r"\A.{0,11}\z",
        base=True,
    ),
    PiiFinder(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="[0-9]",
        well_formed=_has_digits(9, 15),
        cues=_PHONE_CUES,
        known=r"\A\+(?:1|3[1-49]|4[134689]|5[25]|61|8[16]|91)[ (.-].{7}",
        base=True,
    ),
    PiiFinder(
        "local_phone",
        r"(?:\([0-9]{2,5}\) ?|[0-9](?<![0-9+].)[0-9]{1,4}[ /.-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])",
        needs="[0-9]",
        well_formed=_is_north_american_phone,
        cues=_PHONE_CUES,
        harmless=r"\A\(?0?800|000\z",
    ),
    PiiFinder(
        "social_security",
        r"[0-9](?<![0-9-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="[0-9]",
        well_formed=lambda value: ~value.rlike(r"\A(?:000|666|9)|-00-|0000\z"),
        cues="security|ssn",
    ),
    PiiFinder(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        needs="[0-9]",
        well_formed=_is_iban,
        cues="account|compte|cuenta|iban|konto",
    ),
    PiiFinder(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ \p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        needs=" ",
        well_formed=lambda value: lit(None).cast("boolean"),
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name|señora?",
        known=rf"\A(?:{'|'.join(FIRST_NAMES)}) ",
        harmless=rf" (?:{'|'.join(NOT_SURNAMES)})\z",
    ),
)
