"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones included.

Plain identifiers are found in the text as it stands. Then a chain of transducers rewrites
disguises - look-alike characters, spelled digits, "at" and "dot" - while recording for every
character it writes the span of the source it came from. Identifiers that show up in the
rewritten text are mapped back, so every span counts code points of the original text.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable

from pyspark.sql import DataFrame

from tripstar.llm.common import map_rows

KINDS = ("email", "ip", "card", "phone")
SPANS = "array<struct<kind:string,start:bigint,end:bigint>>"

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters of other scripts that look like Latin ones, then the Latin ones in the same order.
_LOOKALIKES = str.maketrans("аеіјорсухѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧο", "aeijopcyxsdABEZHIKMNOPTYXo")
_UNUSUAL = re.compile("[Ͱ-ԯ٠-٩۰-۹०-९​-‏⁠﻿！-～]")
_SPELLED = {w: str(n) for n, w in enumerate("zero one two three four five six seven eight nine".split())} | {"oh": "0"}
_WORD = f"(?:{'|'.join(_SPELLED)})"
_SPELLED_DIGIT = re.compile(rf"\b{_WORD}\b", re.IGNORECASE)
_NUMBER = re.compile(rf"{_WORD}|[0-9]+", re.IGNORECASE)
_NUMBERS = re.compile(rf"(?<![A-Za-z0-9_])(?:{_NUMBER.pattern})(?:[ ,-]+(?:{_NUMBER.pattern}))*(?![A-Za-z0-9_])", re.IGNORECASE)
_AT_DOT = re.compile(
    r"(?<=[A-Za-z0-9])(\s*[\[({<]\s*at\s*[\])}>]\s*|\s+at\s+|@)"
    r"([A-Za-z0-9-]+(?:(?:\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+|\.)[A-Za-z0-9-]+)+)", re.IGNORECASE,
)
_DOT = re.compile(r"\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|\s+dot\s+", re.IGNORECASE)
_DIGIT_DOT = re.compile(rf"(?<=[0-9])(?:{_DOT.pattern})(?=[0-9])", re.IGNORECASE)
_DOTTED = re.compile(rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]+(?:(?:{_DOT.pattern})[A-Za-z0-9._%+-]+)+", re.IGNORECASE)


def luhn(digits: str) -> bool:
    """Whether the digits pass the check sum of card numbers."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    free = 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def plain_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of identifiers written out plainly, by kind and place."""
    found = [(0, *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() < 40:
                digits = m[0].replace(" ", "").replace("-", "")
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found.append((2, *m.span()))
        for m in _PHONE.finditer(text):
            if 8 <= sum(c in "0123456789" for c in m[0]) <= 15:
                found.append((3, *m.span()))
    return found


class Traced:
    """A text under rewriting, with the source span that each of its characters stands for."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, range(len(text)), range(1, len(text) + 1)

    def rewrite(self, pattern: re.Pattern, replace: Callable[[re.Match], list[tuple[str, int, int]]]) -> bool:
        """Put ``(characters, start, end)`` parts of each match, placed in the match's text, for it."""
        text, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            for part, low, high in [(None, done, m.start()), *replace(m)]:
                if part is None:
                    text.append(self.text[low:high])
                    starts += self.starts[low:high]
                    ends += self.ends[low:high]
                else:
                    text.append(part)
                    starts += [self.starts[low]] * len(part)
                    ends += [self.ends[high - 1]] * len(part)
            done = m.end()
        if not done:
            return False
        self.text = "".join([*text, self.text[done:]])
        self.starts, self.ends = [*starts, *self.starts[done:]], [*ends, *self.ends[done:]]
        return True


def _plain_character(m: re.Match) -> list[tuple[str, int, int]]:
    c = m[0]
    digit = unicodedata.digit(c, None)
    if digit is not None:
        c = str(digit)
    elif "！" <= c <= "～":
        c = chr(ord(c) - 0xFEE0)
    elif unicodedata.category(c) == "Cf":
        return []
    return [(c.translate(_LOOKALIKES), *m.span())]


def _digits(m: re.Match) -> list[tuple[str, int, int]]:
    """Digits for spelled ones. Single digits in a row are one number; longer numbers stay apart."""
    parts, last = [], None
    for n in _NUMBER.finditer(m.string, m.start(), m.end()):
        digit = _SPELLED.get(n[0].lower())
        if last:
            before, spelled = last
            if not digit and not spelled:
                parts.append((None, before.end(), n.start()))
            elif not (digit or len(n[0]) == 1) or not (spelled or len(before[0]) == 1):
                parts.append((" ", before.end(), n.start()))
        parts.append((digit, *n.span()))
        last = n, digit
    return parts


def _dots(m: re.Match) -> list[tuple[str, int, int]]:
    """Dots for disguised ones in what stands before an @."""
    if not m.string.startswith("@", m.end()):
        return [(None, *m.span())]
    parts, done = [], m.start()
    for dot in _DOT.finditer(m.string, m.start(), m.end()):
        parts += [(None, done, dot.start()), (".", *dot.span())]
        done = dot.end()
    return [*parts, (None, done, m.end())]


def _address(m: re.Match) -> list[tuple[str, int, int]]:
    if m[1].strip().lower() == "at" and not _DOT.search(m[2]):
        return [(None, *m.span())]  # "at" alone is just a word
    parts, done = [("@", *m.span(1))], m.start(2)
    for dot in _DOT.finditer(m.string, m.start(2), m.end(2)):
        parts += [(None, done, dot.start()), (".", *dot.span())]
        done = dot.end()
    return [*parts, (None, done, m.end(2))]


def disguised_spans(text: str, plain: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Identifiers that only show once disguises are undone, apart from those in ``plain``."""
    traced = Traced(text)
    changed = not text.isascii() and traced.rewrite(_UNUSUAL, _plain_character)
    if _SPELLED_DIGIT.search(traced.text):
        changed |= traced.rewrite(_NUMBERS, _digits)
    changed |= traced.rewrite(_DIGIT_DOT, lambda m: [(".", *m.span())])
    if traced.rewrite(_AT_DOT, _address):
        changed = True
        traced.rewrite(_DOTTED, _dots)
    if not changed:
        return []
    taken = {kind: [(s, e) for k, s, e in plain if k == kind] for kind in range(len(KINDS))}
    found = []
    for kind, start, end in plain_spans(traced.text):
        start, end = traced.starts[start], traced.ends[end - 1]
        if not any(s < end and start < e for s, e in taken[kind]):
            found.append((kind, start, end))
    return found


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``plain`` and ``disguised``: spans ``(kind, start, end)`` of every document.

    Spans count code points, the end excluded, and are ordered by kind as in ``KINDS``, then by
    start. A missing or empty text has none. Disguised spans never overlap a plain one of their
    kind. Repeated rows and rows without a doc_id are answered like any other; other columns
    are ignored.
    """

    def make():
        def spans(doc_id, text):
            plain = plain_spans(text or "")
            named = [[{"kind": KINDS[k], "start": s, "end": e} for k, s, e in x]
                     for x in (plain, disguised_spans(text or "", plain))]
            return [(doc_id, *named)]

        return spans

    return map_rows(docs.select("doc_id", "text"), make, f"doc_id bigint, plain {SPANS}, disguised {SPANS}")
