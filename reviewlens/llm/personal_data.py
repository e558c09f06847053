"""Personal data in texts, found from anchors and expanded by small parsers.

One Aho-Corasick pass over a text finds the places where personal data can lie: at-signs, plus
signs, digits, schemes of personal addresses, and words that announce an identifier. At each
anchor a deterministic parser works out how far the item reaches and checks it:

* ``email``: a local part before the at-sign and a domain of two labels or more behind it
* ``ip``: four numbers of at most 255 joined by dots
* ``card``: 14 to 19 digits, single spaces or hyphens between them, with a valid Luhn sum
* ``phone``: a plus sign and 10 to 15 digits
* ``address``: a mailto:, tel:, sip: or xmpp: address, or a URL that holds a user name
* ``account``: an account, passport or insurance number behind its cue; an IBAN must pass its checksum
* ``credential``: a long token, key or password behind its cue

Items of one kind never overlap; those of different kinds may. Positions count code points, the
end is exclusive. Null and empty texts hold nothing; every row is judged for itself, so repeated
rows give repeated results, and columns beside the text pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "address", "account", "credential")
_SCHEMES = ("mailto:", "tel:", "sip:", "xmpp:", "://")
_ACCOUNT_CUES = ("iban", "account", "acct", "passport", "ssn", "social security")
_CREDENTIAL_CUES = (
    "password", "passwd", "secret", "token", "api_key", "api key", "api-key", "apikey",
    "access_key", "access key", "access-key", "accesskey",
)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ADDRESS = re.compile(r"[A-Za-z0-9._%+@:/?=&~;()-]*[A-Za-z0-9/]")
_USER = re.compile(r"[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+[^\s\"'<>]*")
_BEFORE_NUMBER = r"(?:[ _-]?(?:no|nr|number|id)\b\.?)?[ \t]*(?:[:#=][ \t]*)?"
_ACCOUNT = re.compile(_BEFORE_NUMBER + r"([A-Z]{0,3}[0-9](?:[ -]?[0-9]){5,}[A-Z0-9]*)", re.I | re.A)
# No IBAN has more than 34 letters and digits.
_IBAN = re.compile(_BEFORE_NUMBER + r"([A-Z]{2}[ -]?[0-9](?:[ -]?[A-Z0-9]){12,31})", re.I | re.A)
_CREDENTIAL = re.compile(r"[\"']?[ \t]*[:=][ \t]*[\"']?([A-Za-z0-9_./+~-]{8,}=*)")


def _luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(reversed(digits)):
        n = int(d) * (1 + i % 2)
        total += n - 9 * (n > 9)
    return total % 10 == 0


def _iban(code: str) -> bool:
    return 15 <= len(code) <= 34 and int("".join(str(int(c, 36)) for c in code[4:] + code[:4])) % 97 == 1


def _account(cue: str, text: str, at: int) -> tuple[int, int] | None:
    if cue != "iban":
        return m.span(1) if (m := _ACCOUNT.match(text, at)) else None
    if m := _IBAN.match(text, at):
        # Words behind the number may look like more of it: the checksum shows where it ends.
        for end in range(len(m[1]), 14, -1):
            own = re.sub("[ -]", "", m[1][:end])
            if m[1][end - 1].isalnum() and own[2:4].isdigit() and _iban(own):
                return m.start(1), m.start(1) + end
    return None


class Finder:
    """Finds the items of one text after the other with one automaton."""

    def __init__(self) -> None:
        import ahocorasick

        self._anchors = ahocorasick.Automaton()
        words = [(s, "address") for s in _SCHEMES]
        words += [(c, "account") for c in _ACCOUNT_CUES] + [(c, "credential") for c in _CREDENTIAL_CUES]
        for word, kind in words:
            self._anchors.add_word(word, (kind, word))
        for sign in "@+0123456789":
            self._anchors.add_word(sign, ("digit" if sign.isdigit() else sign, sign))
        self._anchors.make_automaton()

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """(start, end, kind) of all items, by start and then in the order of ``KINDS``."""
        if not text:
            return []
        found = list(self._expand(text))
        return sorted(found, key=lambda x: (x[0], KINDS.index(x[2]), x[1]))

    def _expand(self, text: str) -> Iterator[tuple[int, int, str]]:
        ends = dict.fromkeys(KINDS, 0)
        number = 0  # end of the latest run of digits
        # Of the latest run of address letters: its end, its last at-sign, and the seventh digit from its end.
        address, sign, seventh = 0, -1, -1
        # Bytes lower A-Z alone, so that every place stays the same.
        lowered = text.encode("utf-8", "surrogatepass").lower().decode("utf-8", "surrogatepass")
        for last, (kind, word) in self._anchors.iter(lowered):
            if kind == "digit":
                if last < number:
                    continue
                number = _DIGITS.match(text, last).end()
                if last >= ends["ip"] and (m := _IP.match(text, last)):
                    ends["ip"] = m.end()
                    if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m.groups()):
                        yield last, m.end(), "ip"
                if last >= ends["card"] and (m := _CARD.match(text, last)):
                    ends["card"] = m.end()
                    digits = m[0].replace(" ", "").replace("-", "")
                    if 14 <= len(digits) <= 19 and _luhn(digits):
                        yield last, m.end(), "card"
            elif kind == "@":
                start = last
                while start > ends["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < last and (m := _DOMAIN.match(text, last + 1)):
                    ends["email"] = m.end()
                    yield start, m.end(), "email"
            elif kind == "+":
                if last >= ends["phone"] and (m := _PHONE.match(text, last)):
                    ends["phone"] = m.end()
                    if 10 <= sum(map(str.isdigit, m[0])) <= 15:
                        yield last, m.end(), "phone"
            else:
                start, at = last + 1 - len(word), last + 1
                if start < ends[kind]:
                    continue
                span = None
                if kind == "account":
                    span = _account(word, text, at)
                elif kind == "credential":
                    m = _CREDENTIAL.match(text, at)
                    if m and any(map(str.isdigit, m[1])) and any(map(str.isalpha, m[1])):
                        span = m.span(1)
                elif word == "://":
                    m = _USER.match(text, at)
                    while m and start > ends[kind] and text[start - 1].isascii() and text[start - 1].isalnum():
                        start -= 1
                    span = (start, m.end()) if m else None
                else:
                    if at >= address and (m := _ADDRESS.match(text, at)):
                        address, sign = m.end(), text.rfind("@", at, m.end())
                        digits = [d.start() for d in _DIGIT.finditer(text, at, address)][-7:]
                        seventh = digits[0] if len(digits) == 7 else -1
                    if at < address and (sign >= at or word == "tel:" and seventh >= at):
                        span = (start, address)
                if span:
                    ends[kind] = span[1]
                    yield *span, kind


def find_spans(text: Column | str) -> Column:
    """All items of a text column as ``kind:start:end``, joined by commas; nothing gives ''."""

    @F.pandas_udf("string")
    def find(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder()
        for column in texts:
            yield column.map(lambda t: ",".join(f"{k}:{s}:{e}" for s, e, k in finder.spans(t)), na_action=None)

    return find(text)


def redact(documents: DataFrame, text: str = "text") -> DataFrame:
    """Replace every item in the text by its kind in brackets, such as ``[EMAIL]``.

    Items that overlap become one, named after the first. Texts without items stay as they are,
    null texts stay null.
    """

    @F.pandas_udf("string")
    def clean(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        finder = Finder()

        def one(value: str | None) -> str | None:
            if not value or not (spans := finder.spans(value)):
                return value
            parts, at = [], 0
            for start, end, kind in spans:
                if start >= at:
                    parts += [value[at:start], f"[{kind.upper()}]"]
                at = max(at, end)
            return "".join(parts) + value[at:]

        for column in texts:
            yield column.map(one, na_action=None)

    return documents.withColumn(text, clean(F.col(text)))
