"""Weak labelers for candidate spans. Each votes 1 (PII), -1 (not PII) or 0 (abstain)."""

import re
from typing import NamedTuple

from simrec.llm.pii_patterns import Span, extract_digits, is_card

CONTEXT_CHARACTERS = 40
CONTEXT_WORDS = 3

# Common given names and surnames in English, French, German and Spanish.
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara camille carlos carmen charles claire daniel david
    elizabeth emily emma françois hans isabel james jane javier jean jennifer john jose josé juan
    julia jürgen klaus laura linda lucas manuel maria marie mary maría michael michel monika
    nathalie olivia patricia paul peter pierre richard robert sabine sarah sophie stefan susan
    thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia garcía
    gonzález hoffmann jackson johnson jones lefebvre leroy lopez lópez martin martínez meyer miller
    moore moreau müller petit pérez rodriguez rodríguez schmidt schneider schulz smith sánchez
    taylor wagner weber williams wilson""".split()
)
STREET_WORDS = frozenset(
    "ave avenue blvd boulevard court drive lane rd road square street".split()
)

# Known prefixes by PII kind: card issuers, IBAN country codes, IPv6 blocks and API keys.
KNOWN_PREFIXES = {
    "card": ("34", "37", "4", "51", "52", "53", "54", "55", "6011"),
    "iban": ("AT", "BE", "CH", "DE", "ES", "FR", "GB", "IE", "IT", "NL", "PL", "PT"),
    "ip": ("2001:", "2600:", "2a00:", "2a01:", "2a02:", "fe80:"),
    "secret": ("AIza", "AKIA", "ghp_", "sk-", "sk_live_", "xoxb-"),
}

# Preceding keywords that indicate each kind of PII, and those that indicate a non-PII value.
CONTEXT_KEYWORDS = {
    kind: frozenset(words.split())
    for kind, words in {
        "address": "address adresse dirección live lives ship",
        "birth_date": "birth birthday born dob geboren nacida nacido né née",
        "card": "amex card carte credit karte mastercard tarjeta visa",
        "iban": "account bank compte cuenta iban konto",
        "ip": "address client host ip ipv",
        "name": "contact dear dr frau herr madame monsieur mr mrs ms name señor señora signed",
        "national_id": "security social ssn taxpayer",
        "phone": "call cell fax mobile phone tel telefon téléphone teléfono",
        "secret": "apikey bearer key passwd password pwd secret token",
    }.items()
}
NEGATIVE_CONTEXT_KEYWORDS = frozenset(
    """build chapter checksum commit hash invoice isbn license model order page published release
    serial sha sku version""".split()
)

# Standard formats by PII kind.
_STANDARD_FORMATS = {
    kind: re.compile(pattern)
    for kind, pattern in {
        "card": r"[0-9]{4}([ .-][0-9]{4,6}){2,3}",
        "iban": r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}( ?[0-9]){7}.*",
        "ip": r".+::.+|([^:]+:){7}[^:]+",
        "national_id": r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        "phone": r"(\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}|0[0-9]([ .][0-9]{2}){4}",
        "secret": r"[A-Z]{4}[A-Z0-9]{16}|[a-z]{2,4}[_-].{20,}",
    }.items()
}
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")


class Mention(NamedTuple):
    """A candidate value and its surrounding context."""

    kind: str
    value: str
    before: str
    after: str
    words_before: list[str]

    @classmethod
    def at(cls, text: str, span: Span) -> "Mention":
        """Build the mention for ``span`` in ``text``."""
        kind, start, end = span
        left_context = text[max(0, start - CONTEXT_CHARACTERS) : start]
        words = _LETTERS_PATTERN.findall(left_context.lower())[-CONTEXT_WORDS:]
        return cls(kind, text[start:end], left_context, text[end : end + 1], words)


def usual_layout(mention: Mention) -> int:
    """Regex: vote 1 if the value matches the standard format for its kind."""
    pattern = _STANDARD_FORMATS.get(mention.kind)
    return int(bool(pattern and pattern.fullmatch(mention.value)))


def check_digits(mention: Mention) -> int:
    """Regex: vote 1 or -1 on card and IBAN checksums, and -1 on an invalid national ID."""
    if mention.kind == "card":
        is_valid = is_card(mention.value)
    elif mention.kind == "iban":
        iban = mention.value.replace(" ", "")
        is_valid = (
            int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
        )
    elif mention.kind == "national_id":
        return -bool(
            re.match(r"000|666|9|...00|.{5}0000", extract_digits(mention.value))
        )
    else:
        return 0
    return 1 if is_valid else -1


def known_start(mention: Mention) -> int:
    """Gazetteer: vote 1 if the value starts with a known given name or issuer prefix."""
    if mention.kind == "name":
        return int(mention.value.split()[0].lower() in GIVEN_NAMES)
    return int(mention.value.startswith(KNOWN_PREFIXES.get(mention.kind, ())))


def known_end(mention: Mention) -> int:
    """Gazetteer: vote 1 if the value ends with a known surname or street suffix."""
    gazetteer = {"name": SURNAMES, "address": STREET_WORDS}.get(mention.kind, ())
    return int(mention.value.split()[-1].lower() in gazetteer)


def announced(mention: Mention) -> int:
    """Context: vote 1 if the preceding words include a keyword for the mention's kind."""
    return int(not CONTEXT_KEYWORDS[mention.kind].isdisjoint(mention.words_before))


def impersonal(mention: Mention) -> int:
    """Context: vote -1 if the preceding words include a non-PII keyword."""
    return -(not NEGATIVE_CONTEXT_KEYWORDS.isdisjoint(mention.words_before))


def embedded(mention: Mention) -> int:
    """Context: vote -1 if the value is part of a longer word or number."""
    return -(mention.before[-1:].isalnum() or mention.after.isalnum())


LABELERS = (
    usual_layout,
    check_digits,
    known_start,
    known_end,
    announced,
    impersonal,
    embedded,
)


def extract_votes_and_features(
    mention: Mention,
) -> tuple[tuple[int, ...], tuple[str, ...]]:
    """Return the labeler votes and span classifier features for a mention.

    The features include the votes plus signals that no labeler uses, so the classifier can still
    decide when the labelers disagree or abstain.
    """
    votes = tuple(labeler(mention) for labeler in LABELERS)
    vote_features = [
        f"{labeler.__name__}={vote}" for labeler, vote in zip(LABELERS, votes) if vote
    ]
    extra_features = [
        f"length={len(mention.value).bit_length()}",
        f"unbroken={mention.value.isalnum()}",
        f"assigned={mention.before.rstrip(' "').endswith((':', '='))}",
    ]
    return votes, (
        "any",
        *vote_features,
        *(f"{mention.kind} {feature}" for feature in extra_features),
    )
