"""Personal data by anchor expansion: cheap anchors first, exact local parsers second."""

from __future__ import annotations

import re
from collections.abc import Callable

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from .texts import map_texts

# Kinds in the order in which spans are listed; the first four have exact patterns.
EXACT = ("email", "ip", "card", "phone")
KINDS = (*EXACT, "iban", "ssn", "account", "login", "secret")

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A stretch that holds every address, card or phone number around one of its digits.
NUMERIC = re.compile(r"[\x20().0-9+-]*")
NUMBERS = {
    "ip": re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+"),  # each run of digits is read once
    "card": re.compile(r"[0-9](?:[\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}

# Characters of an IBAN by country.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
IBAN = "|".join(
    f"(?:{'|'.join(countries.split())})[0-9]{{2}}(?:\\x20?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_LENGTHS.items()
)

# Words that announce an identifier, and what may follow them; an identifier can itself begin with "NO".
GAP = r"[\x20\t]*(?:number|no\.?|nr\.?|#)??[\x20\t]*(?:[:=#]|is\b)?[\x20\t]*"


def _after_cue(identifier: str) -> re.Pattern[str]:
    return re.compile(GAP + identifier, re.IGNORECASE | re.ASCII)


# A secret stands behind a colon or an equals sign, mostly in quotes; a sentence's full stop is not part of it.
SECRET = re.compile(r"""(?:[_\x20-]?key)?["']?[\x20\t]*[:=][\x20\t]*["']?([^\s"',;]{7,}[^\s"',;.!?)])""", re.IGNORECASE)
SECRET_CUES = ("token", "secret", "password", "passwd", "api key", "api_key", "api-key", "apikey", "access key", "access_key")

CUES = {
    "iban": ("iban", _after_cue(f"({IBAN})(?![0-9])")),
    "ssn": ("ssn", _after_cue(r"([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])")),
    "social security": ("ssn", _after_cue(r"([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])")),
    "account": ("account", _after_cue(r"([0-9](?:[\x20-]?[0-9]){5,17})(?![0-9])")),
    "passport": ("account", _after_cue(r"([A-Z]{0,2}[0-9]{6,9})(?![A-Z0-9])")),
    "://": ("login", re.compile(r"([^\s/@:]+:[^\s/@]+)(?=@)")),
    **{cue: ("secret", SECRET) for cue in SECRET_CUES},
}

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def valid_iban(text: str) -> bool:
    """Whether the country's account number has the right check digits."""
    plain = re.sub(r"\s", "", text).upper()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


def _digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


VALID: dict[str, Callable[[str], bool]] = {
    "ip": lambda t: all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in t.split(".")),
    "card": lambda t: 13 <= len(_digits(t)) <= 19 and luhn(_digits(t)),
    "phone": lambda t: 9 <= len(_digits(t)) <= 15,
    "iban": valid_iban,
    "secret": lambda t: re.search("[0-9]", t) is not None and re.search("[A-Za-z]", t) is not None,
}


def _is_local(character: str) -> bool:
    return character.isascii() and (character.isalnum() or character in "._%+-")


def anchors() -> ahocorasick.Automaton:
    """Finds at-signs, digits and cues in a text in lower case."""
    found = ahocorasick.Automaton()
    for sign in "@0123456789":
        found.add_word(sign, (sign, 1))
    for cue in CUES:
        found.add_word(cue, (cue, len(cue)))
    found.make_automaton()
    return found


def _lower(text: str) -> str:
    """ASCII letters in lower case; ``str.lower`` can change the length of others."""
    return text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")


def find_spans(text: str, automaton: ahocorasick.Automaton) -> list[Span]:
    """Kind, start and end (exclusive, in code points) of all personal data, by kind and then start.

    Spans of one kind do not overlap; the leftmost is taken and a candidate
    that fails its check is passed over as a whole.
    """
    found: set[Span] = set()
    email_end = number_end = 0
    cued_end = dict.fromkeys(KINDS, 0)
    for last, (anchor, length) in automaton.iter(_lower(text)):
        at = last - length + 1
        if anchor == "@":
            domain, start = DOMAIN.match(text, at), at
            while start > email_end and _is_local(text[start - 1]):
                start -= 1
            if domain and start < at:
                email_end = domain.end()
                found.add(("email", start, email_end))
        elif length == 1:
            if at >= number_end:
                start = at - (at > number_end and text[at - 1] == "+")
                number_end = NUMERIC.match(text, start).end()
                for kind, pattern in NUMBERS.items():
                    for match in pattern.finditer(text, start, number_end):
                        if VALID[kind](match[0]):
                            found.add((kind, *match.span()))
        else:
            kind, pattern = CUES[anchor]
            match = pattern.match(text, last + 1) if at >= cued_end[kind] else None
            if match:
                cued_end[kind] = match.end()
                if VALID.get(kind, bool)(match[1]):
                    found.add((kind, *match.span(1)))
    return sorted(found, key=lambda s: (KINDS.index(s[0]), s[1]))


def _listed(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(documents: DataFrame, text: str = "text") -> DataFrame:
    """The documents with the spans of personal data in place of the text.

    Adds ``spans``, all spans as ``kind:start:end`` joined by commas, and
    ``exact_spans``, those of the four kinds with exact patterns: email, ip,
    card and phone.  Null and empty texts have none.  Repeated rows get equal
    results; an empty table gives no rows.
    """

    def start():
        automaton = anchors()

        def work(texts: list[str]) -> tuple[list, ...]:
            found = [find_spans(t, automaton) for t in texts]
            return [_listed(f) for f in found], [_listed([s for s in f if s[0] in EXACT]) for f in found]

        return work

    return map_texts(documents, text, {"spans": pa.string(), "exact_spans": pa.string()}, start)
