"""Personal data by anchor expansion.

An Aho-Corasick automaton finds anchors in one pass over a text: at-signs, plus signs, digits,
URL schemes and words that announce an identifier or a credential. Each anchor starts the parser of its kind,
which expands to the boundaries of the address or number around it and validates it. Parsers
move forward only, so the time is linear in the text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from fundcast.llm.words import text_blocks

#: Kinds in the order in which they are reported. The first four follow fixed patterns.
BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "url", "account", "secret")

_LOCAL = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_URL_REST = re.compile(r"[^\s<>\"'`]+")
#: What may stand between a cue such as "IBAN" and its identifier.
_FILLER = re.compile(r"(?:[\x20_-]?(?:no|nr|num|number|id|code|is)\b\.?){0,2}[\x20:#=]{0,3}", re.I | re.A)
_SCHEMES = ("http://", "https://", "ftp://")


class Span(NamedTuple):
    """A find: code points ``[start, end)`` of the text."""

    kind: str
    start: int
    end: int


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def _email(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    start = at
    while start > free and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1) if start < at else None
    return (start, domain.end(), True) if domain else None


def _ip(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    if at > free and text[at - 1] in "0123456789":
        return None  # inside a number that was tried from its first digit
    m = _IP.match(text, at)
    # A part of more than three digits, but for leading zeros, is over 255.
    return (at, m.end(), all(len(p := x.lstrip("0")) < 4 and int(p or 0) <= 255 for x in m[0].split("."))) if m else None


def _card(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    m = _CARD.match(text, at)
    digits = m[0].replace(" ", "").replace("-", "") if m else ""
    return (at, m.end(), 13 <= len(digits) <= 19 and _luhn(digits)) if m else None


def _phone(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    m = _PHONE.match(text, at)
    return (at, m.end(), 9 <= sum(map(str.isdigit, m[0])) <= 15) if m else None


def _url(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    m = _URL_REST.match(text, text.index("//", at) + 2)
    return (at, at + len(text[at : m.end()].rstrip(".,;:!?)]}")), True) if m else None


#: Length of an IBAN by country.
_IBAN_LENGTHS = {country: int(size) for size, countries in {
    "15": "NO", "16": "BE", "18": "DK FI FK FO GL NL SD", "19": "MK SI", "20": "AT BA EE KZ LT LU MN XK", "21": "CH HR LI LV",
    "22": "BG BH CR DE GB GE IE ME RS VA", "23": "AE GI IL IQ OM SO TL", "24": "AD CZ ES MD PK RO SA SE SK TN VG", "25": "LY PT ST", "26": "IS TR",
    "27": "BI DJ FR GR IT MC MR SM", "28": "AL AZ BY CY DO GT HU LB NI PL SV", "29": "BR EG PS QA UA", "30": "JO KW MU YE", "31": "MT SC", "32": "LC", "33": "RU",
}.items() for country in countries.split()}


def _iban(value: str) -> int:
    """Characters of the IBAN that ``value`` begins with; 0 if its length or check digits are wrong."""
    places = [i for i, c in enumerate(value) if c.isalnum()]
    size = _IBAN_LENGTHS.get(value[:2].upper(), len(places) + 1)
    if size > len(places):
        return 0
    end = places[size - 1] + 1
    compact = "".join(value[i] for i in places[:size])
    rest = int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97
    return end if rest == 1 and not value[end : end + 1].isalnum() else 0


def _routing(value: str) -> int:
    return len(value) if sum(int(d) * w for d, w in zip(value, (3, 7, 1) * 3)) % 10 == 0 else 0


def _bank_account(value: str) -> int:
    """Six digits or more; nine if spaces part them, since years and amounts may stand side by side."""
    return len(value) if sum(map(str.isdigit, value)) >= (9 if " " in value else 6) else 0


def _layout(pattern: str, valid: Callable[[str], int] = len, flags: int = re.I) -> tuple[re.Pattern, Callable[[str], int]]:
    return re.compile(rf"(?:{pattern})(?![A-Za-z0-9])", flags | re.A), valid


_IBAN = (re.compile(r"[A-Z]{2}[0-9]{2}(?:[\x20-]?[A-Z0-9]){11,30}", re.I | re.A), _iban)
_BANK_ACCOUNT = _layout(r"[0-9](?:[\x20-]?[0-9]){5,16}", _bank_account)
_SOCIAL_SECURITY = _layout(r"(?!000|666|9)[0-9]{3}([\x20-]?)(?!00)[0-9]{2}\1(?!0000)[0-9]{4}")
#: Words that announce an identifier, and the layouts it may have, each with a check that returns
#: how many characters of the match are valid.
_CUES = {
    "iban": (_IBAN,),
    "account": (_IBAN, _BANK_ACCOUNT),
    "acct": (_IBAN, _BANK_ACCOUNT),
    "passport": (_layout(r"[A-Z]{0,2}[0-9]{6,9}[A-Z]?"),),
    "ssn": (_SOCIAL_SECURITY,),
    "social security": (_SOCIAL_SECURITY,),
    "routing": (_layout(r"[0-9]{9}", _routing),),
    "swift": (_layout(r"(?<=[:#=]\x20|.[:#=])[A-Z]{6}[A-Z0-9]{2}(?:[A-Z0-9]{3})?", flags=0),),
}


def _account(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """The valid identifier that follows a cue."""
    if at and text[at - 1].isalnum():
        return None
    cue = next(c for c in _CUES if text[at : at + len(c)].lower() == c)
    start = _FILLER.match(text, at + len(cue)).end()
    for layout, valid in _CUES[cue]:
        if (m := layout.match(text, start)) and (size := valid(m[0])):
            return start, start + size, True
    return None


#: Words before a credential, and the beginnings and layouts of well-known tokens.
_SECRET_CUES = ("password", "passwd", "api key", "api_key", "api-key", "apikey", "secret", "token", "access key", "access_key")
_TOKENS = {"akia": r"AKIA[0-9A-Z]{16}", "ghp_": r"ghp_[A-Za-z0-9]{36}", "-----begin": r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END (?:[A-Z]+ )?PRIVATE KEY-----)?"}
_TOKEN = re.compile(rf"(?:{'|'.join(_TOKENS.values())})(?![A-Za-z0-9])")
_ASSIGNED = re.compile(r"[A-Za-z \x20_-]{0,12}[\"']?\x20?[:=]\x20?[\"']?((?=[^\s\"',;]{0,199}[0-9])(?=[^\s\"',;]{0,199}[A-Za-z])[^\s\"',;]{8,200})")


def _secret(text: str, at: int, free: int) -> tuple[int, int, bool] | None:
    """A token of a known layout, or what is assigned to a cue: 8 to 200 characters with a letter
    and a digit."""
    if m := _TOKEN.match(text, at):
        return at, m.end(), True
    cue = next((c for c in _SECRET_CUES if text[at : at + len(c)].lower() == c), None)
    m = _ASSIGNED.match(text, at + len(cue)) if cue else None
    return (m.start(1), m.end(), True) if m else None


#: The parsers that an anchor starts. Each gets the text, the anchor's start and the end of its
#: kind's last match, and returns start, end and whether the match is valid.
_PARSERS: dict[str, Callable[[str, int, int], tuple[int, int, bool] | None]] = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "url": _url, "account": _account, "secret": _secret}


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    anchors = {"@": ("email",), "+": ("phone",)} | {d: ("ip", "card") for d in "0123456789"} | {s: ("url",) for s in _SCHEMES}
    anchors |= dict.fromkeys(_CUES, ("account",)) | dict.fromkeys((*_SECRET_CUES, *_TOKENS), ("secret",))
    for anchor, kinds in anchors.items():
        found.add_word(anchor, (len(anchor), kinds))
    found.make_automaton()
    return found


_ANCHORS = _automaton()


def find_spans(text: str | None) -> list[Span]:
    """All personal data of a text, by kind in the order of ``KINDS``, then by start.

    Matches of one kind are leftmost and do not overlap; an invalid match is dropped, and
    nothing inside it is tried again. Kinds may overlap each other.
    """
    found: dict[str, list[Span]] = {k: [] for k in KINDS}
    free = dict.fromkeys(KINDS, 0)
    text = text or ""
    # Lowering bytes changes ASCII letters only, so all places stay the same.
    for last, (length, kinds) in _ANCHORS.iter(text.encode().lower().decode()):
        at = last - length + 1
        for kind in kinds:
            if at >= free[kind] and (match := _PARSERS[kind](text, at, free[kind])):
                start, free[kind], valid = match
                if valid:
                    found[kind].append(Span(kind, start, free[kind]))
    return [span for kind in KINDS for span in found[kind]]


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with ``pii``: an array of (kind, start, end), empty for a null or clean text.

    Each row is judged by itself, so repeated rows and ids stay as they are and an empty table gives
    an empty one. A column named ``pii`` is replaced.
    """
    rows = docs.select(*[c for c in docs.columns if c.lower() != "pii"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch, texts in text_blocks(batches):
            spans = [[s._asdict() for s in find_spans((t or b"").decode())] for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(spans, kind)], [*batch.schema.names, "pii"])

    schema = rows.selectExpr("*", "cast(null as array<struct<kind: string, start: bigint, end: bigint>>) as pii").schema
    return rows.mapInArrow(find, schema)
