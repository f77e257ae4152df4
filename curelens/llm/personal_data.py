"""Personal data in texts, found from anchors that are expanded to whole values.

One Aho-Corasick pass finds the few places where a value can begin or be centred: at-signs,
plus signs, digits, URL schemes and words that announce an identifier.  A small parser for each
kind then expands the anchor to the value's boundaries and checks it.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
from pyspark.sql import DataFrame

from curelens.llm.rows import map_rows

#: In the order in which spans are listed.  ``address`` is a URL that carries a login, or a
#: mail or telephone link; ``account`` is an identifier or secret that a cue announces.
KINDS = ("email", "ip", "card", "phone", "address", "account")

LOCAL = string.ascii_letters + string.digits + "._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGITS = re.compile(r"[0-9]+")
IP = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
LOGIN = re.compile(r"[^\s/?#@\"'<>]+@[A-Za-z0-9.-]+(?::[0-9]+)?")
LINKED = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+|\+?[0-9][().0-9-]{5,}[0-9]")
#: What may stand between a cue and its value.
SORT = r"(?i:[ _-]?(?:no\.|(?:access|number|no|id|key|code)(?![a-z]))){0,2}"
VALUE = re.compile(SORT + r"[\"']? ?[:=#]? ?[\"']?"
                   r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b|[A-Za-z0-9][A-Za-z0-9_/+-]{6,})")
#: A secret that is assigned: all that stands in quotes, or up to white space or a separator.  A plain
#: word that another one follows begins a sentence.
SECRET = re.compile(SORT + r"[\"']? ?[:=] ?(?:\"([^\"\n]{4,})\"|'([^'\n]{4,})'|(?![A-Za-z]+ +[A-Za-z])([^\s\"'<>,;&]{3,}[^\s\"'<>,;&.)]))")
#: A token, with or without dots inside.
TOKEN = re.compile(SORT + r"[\"']? ?[:=]? ?(?:Bearer )?[\"']?([A-Za-z0-9](?:\.?[A-Za-z0-9_/+-]){6,}=*)")
SCHEMES = ("http://", "https://", "ftp://", "sftp://", "ssh://", "mailto:", "tel:", "sms:")
SECRETS, TOKENS = ("password", "passwd", "secret"), ("token", "api_key", "api-key", "apikey")
CUES = ("iban", "account", "acct", "passport", "ssn", "customer", *SECRETS, *TOKENS, "apiKey")


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in string.digits:
        automaton.add_word(digit, ("digit", 1))
    automaton.add_word("@", ("at", 1))
    automaton.add_word("+", ("plus", 1))
    for kind, words in (("scheme", SCHEMES), ("cue", CUES)):
        for word in words:
            for form in {word, word.upper(), word.capitalize()}:
                automaton.add_word(form, (kind, len(form)))
    automaton.make_automaton()
    return automaton


def _run_start(text: str, end: int, least: int) -> int:
    """Where the run of mailbox characters before ``end`` begins, at ``least`` or later."""
    start = end
    while start > least:
        low = max(least, start - 64)
        kept = text[low:start].rstrip(LOCAL)
        start = low + len(kept)
        if kept:
            break
    return start


def _luhn(digits: str) -> bool:
    doubled = [int(x) * 2 for x in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(x - 9 * (x > 9) for x in doubled)) % 10 == 0


def _is_card(value: str) -> bool:
    digits = value.replace(" ", "").replace("-", "")
    return 13 <= len(digits) <= 19 and _luhn(digits)


def _is_ip(value: str) -> bool:
    return all(len(part) < 4 and int(part or 0) <= 255 for part in (part.lstrip("0") for part in value.split(".")))


def _is_phone(value: str) -> bool:
    return 9 <= sum(char in string.digits for char in value) <= 15


def _is_account(value: str) -> bool:
    """Long enough and with digits, unlike a word that merely follows the cue."""
    return sum(char in string.digits for char in value) >= 4


def _is_token(value: str) -> bool:
    """With digits among its letters, or longer than words are."""
    return sum(char in string.digits for char in value) >= 2 or len(value) >= 24


class _Finder:
    """The spans of one text; ``after`` holds for each kind where the next one may begin."""

    def __init__(self, text: str):
        self.text, self.spans, self.after = text, {kind: [] for kind in KINDS}, dict.fromkeys(KINDS, 0)

    def take(self, kind: str, match: re.Match | None, valid: Callable[[str], bool]) -> bool:
        """Keep a match, or the group in it, that is valid; either way the search goes on behind it."""
        if match is None:
            return False
        group = match.lastindex or 0
        self.after[kind] = match.end()
        if valid(match[group]):
            self.spans[kind].append(match.span(group))
        return True

    def at(self, place: int, _: int) -> None:
        start = _run_start(self.text, place, self.after["email"])
        if start < place and (domain := DOMAIN.match(self.text, place + 1)):
            self.after["email"] = domain.end()
            self.spans["email"].append((start, domain.end()))

    def plus(self, place: int, _: int) -> None:
        if place >= self.after["phone"]:
            self.take("phone", PHONE.match(self.text, place), _is_phone)

    def digit(self, place: int, _: int) -> None:
        if place >= self.after["card"]:
            self.take("card", CARD.match(self.text, place), _is_card)
        if place >= self.after["ip"] and not self.take("ip", IP.match(self.text, place), _is_ip):
            self.after["ip"] = DIGITS.match(self.text, place).end()

    def scheme(self, place: int, end: int) -> None:
        if place >= self.after["address"]:
            own = LOGIN if self.text[end - 1] == "/" else LINKED
            if match := own.match(self.text, end):
                self.after["address"] = match.end()
                self.spans["address"].append((place, match.end()))

    def cue(self, place: int, end: int) -> None:
        before = self.text[place - 1:place]
        inner = before.islower() and self.text[place].isupper()  # as in accessToken
        if place >= self.after["account"] and (inner or not before.isalnum()) and not self.text[end:end + 1].isalpha():
            word = self.text[place:end].lower()
            if word not in SECRETS or not self.take("account", SECRET.match(self.text, end), bool):
                pattern, valid = (TOKEN, _is_token) if word in TOKENS else (TOKEN if word in SECRETS else VALUE, _is_account)
                self.take("account", pattern.match(self.text, end), valid)


def find(text: str | None) -> dict[str, list[tuple[int, int]]]:
    """The spans of each kind in the whole text, in code points with the end exclusive.

    Spans of one kind are in order and never overlap; those of different kinds may.  A null or
    empty text has none.
    """
    finder = _Finder(text or "")
    if text:
        for last, (anchor, length) in _anchors().iter(text):
            getattr(finder, anchor)(last - length + 1, last + 1)
    return finder.spans


def listed(spans: dict[str, list[tuple[int, int]]], kinds: tuple[str, ...] = KINDS) -> str:
    """Spans as ``kind:start:end``, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind in kinds for start, end in spans[kind])


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in every document: ``doc_id``, the number of spans of each kind, ``base``
    (the spans of the first four kinds as text) and ``spans`` (those of all kinds).  Repeated rows
    give repeated rows, and an empty table gives none."""
    def rows(values: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in values:
            spans = find(text)
            yield doc_id, *[len(spans[kind]) for kind in KINDS], listed(spans, KINDS[:4]), listed(spans)

    counts = ", ".join(f"n_{kind} bigint" for kind in KINDS)
    return map_rows(documents.select("doc_id", "text"), rows, f"doc_id bigint, {counts}, base string, spans string")
