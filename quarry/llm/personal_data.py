"""Personal identifiers in text, also where they are written in disguise.

Two passes over each text. The plain pass finds e-mail addresses, IPv4 addresses, payment cards
and phone numbers as they stand. The disguise pass runs the text through a chain of transducers
(look-alike characters, "at"/"dot" wording, spelled digits); every transducer keeps, for each
character that it emits, the source range that it stands for, so identifiers found in the
normalised text map back to exact source offsets.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.batches import map_records

KINDS = ("email", "ip", "card", "phone")

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")
_LOCAL_CHARS = frozenset("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-")


def luhn(digits: str) -> bool:
    """Whether the digits pass the Luhn checksum."""
    total = sum(map(int, digits[-1::-2]))
    for d in digits[-2::-2]:
        total += 2 * int(d) - (9 if d > "4" else 0)
    return total % 10 == 0


def plain_spans(text: str) -> dict[str, list[tuple[int, int]]]:
    """Leftmost, non-overlapping identifiers of each kind as they stand in ``text``.

    Every scan is linear: addresses grow outwards from their ``@`` and dotted numbers are read
    as whole runs, so very long texts without separators cost no more than others.
    """
    found: dict[str, list[tuple[int, int]]] = {"email": [], "ip": [], "card": [], "phone": []}
    if "@" in text:
        last = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > last and text[start - 1] in _LOCAL_CHARS:
                start -= 1
            if start < m.start():
                found["email"].append((start, m.end()))
                last = m.end()
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = _NOT_DIGIT.sub("", m.group())
            if 16 <= len(digits) <= 19 and luhn(digits):
                found["card"].append(m.span())
    for m in _DOTTED.finditer(text):
        parts = m.group().split(".")
        at = m.start()
        for i in range(0, len(parts) - 3, 4):
            four = parts[i:i + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                found["ip"].append((at, end))
            at = end + 1
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= len(_NOT_DIGIT.sub("", m.group())) <= 15:
                found["phone"].append(m.span())
    return found


class Mapped:
    """A text with the source range of each of its characters."""

    def __init__(self, text: str, starts: list[int], ends: list[int]):
        self.text, self.starts, self.ends = text, starts, ends

    @classmethod
    def source(cls, text: str) -> "Mapped":
        return cls(text, list(range(len(text))), list(range(1, len(text) + 1)))

    def rewrite(self, pattern: re.Pattern, emit) -> "Mapped":
        """Replace each match by ``emit(match)``; all emitted characters map to the whole match."""
        out, starts, ends, at = [], [], [], 0
        for m in pattern.finditer(self.text):
            new = emit(m)
            if new is None:
                continue
            a, b = m.span()
            out += [self.text[at:a], new]
            starts += self.starts[at:a] + [self.starts[a]] * len(new)
            ends += self.ends[at:a] + [self.ends[b - 1]] * len(new)
            at = b
        if not at:
            return self
        return Mapped("".join([*out, self.text[at:]]), starts + self.starts[at:], ends + self.ends[at:])


# Cyrillic and Greek letters that look like the Latin letters below them.
_LOOK_ALIKE = dict(zip("аеорсухіјѕԁАВЕКМНОРСТХІЈЅοανρυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
                       "aeopcyxijsdABEKMHOPCTXIJSoavpuABEZHIKMNOPTYX"))
# Ranges of styled letters, full-width signs, digits of other scripts and dashes.
_STYLED = ((0x660, 0x669), (0x6F0, 0x6F9), (0x966, 0x96F), (0x2010, 0x2015), (0x2024, 0x2024), (0x2080, 0x2089),
           (0x2460, 0x2468), (0xFE52, 0xFE52), (0xFE6B, 0xFE6B), (0xFF01, 0xFF5E), (0x1D400, 0x1D7FF))


def _one_to_one() -> dict[int, str]:
    """The ASCII character for each look-alike, styled or foreign character that has one."""
    table = {ord(k): v for k, v in _LOOK_ALIKE.items()}
    for first, last in _STYLED:
        for code in range(first, last + 1):
            c = chr(code)
            plain = "-" if unicodedata.category(c) == "Pd" else unicodedata.normalize("NFKC", c)
            if not plain.isascii() and unicodedata.digit(c, None) is not None:
                plain = str(unicodedata.digit(c))
            if len(plain) == 1 and plain.isascii():
                table[code] = plain
    return table


_PLAIN = _one_to_one()
_HIDDEN = re.compile("[\u00ad\u200b-\u200f\u2060-\u2064\ufeff]+")
_ODD = re.compile("[\u00ad\u0370-\u052f\u0660-\u0669\u06f0-\u06f9\u0966-\u096f\u200b-\u2015\u2024\u2060-\u2064"
                  "\u2080-\u2089\u2460-\u2468\ufe52\ufe6b\ufeff\uff01-\uff5e\U0001d400-\U0001d7ff]")
_DIGIT_WORDS = {"zero": "0", "oh": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6",
                "seven": "7", "eight": "8", "nine": "9"}
_WORD = "|".join(_DIGIT_WORDS)
_SPELLED_RUN = re.compile(rf"(?<![A-Za-z])(?:plus[ -]+)?(?:(?:{_WORD}|[0-9])(?![A-Za-z])[ ().,-]{{0,3}}){{7,}}", re.I)
_SPELLED = re.compile(rf"plus[ -]+|(?:{_WORD})(?:,(?= ?[a-z0-9]))?", re.I)
_BRACKET_AT = re.compile(r"[ \t]{0,3}[\[({<][ \t]{0,3}(?:at|@)[ \t]{0,3}[\])}>][ \t]{0,3}", re.I)
_BRACKET_DOT = re.compile(r"[ \t]{0,3}[\[({<][ \t]{0,3}(?:dot|\.)[ \t]{0,3}[\])}>][ \t]{0,3}", re.I)
# Last labels that make "name at host dot ..." an address rather than a sentence: country codes are
# any two letters but common words that are none, the others are well-known domains.
_LAST_LABELS = ("(?!(?:an|go|he|if|of|oh|ok|on|or|up|we)\\b)[a-z]{2}|com|org|net|edu|gov|mil|int|info|biz|name|pro|mobi|museum|coop|aero|jobs|"
                "travel|asia|app|dev|page|blog|shop|store|site|online|website|tech|cloud|digital|email|agency|academy|art|bank|berlin|bio|cafe|"
                "care|center|chat|city|click|club|community|company|consulting|design|earth|education|energy|events|expert|finance|foundation|"
                "fun|games|global|gmbh|group|guru|health|host|hosting|institute|international|law|legal|life|link|live|london|ltd|marketing|"
                "media|network|news|ngo|paris|photography|press|rocks|school|science|security|services|social|software|solutions|space|studio|"
                "support|systems|team|today|tools|top|university|ventures|video|vip|wiki|work|works|world|xyz|zone|example")
# Words that make "at ... dot in" a sentence about a dot, unless a domain such as "com" follows.
_NO_HOST = "the|an?|this|that|each|every|any|some|which|his|her|its|my|your|our|their|polka"
_LABEL = "[A-Za-z0-9-]{1,63}"
_SAID_AT = re.compile(
    rf"(?<=[A-Za-z0-9]) at (?=(?:{_LABEL}(?:\.| dot )){{0,4}}{_LABEL}{_BRACKET_DOT.pattern}{_LABEL}"
    rf"|(?!(?:{_NO_HOST}) dot (?!(?:com|org|net)\b))(?:{_LABEL}\.){{0,4}}{_LABEL} dot "
    rf"(?:{_LABEL}(?:\.| dot )){{0,4}}(?:{_LAST_LABELS})\b)", re.I)
# An address whose "@" is in place, and dotted numbers, where "dot" may still be a word.
_SAID_DOTS = re.compile(rf"(?<![A-Za-z0-9._%+-])(?:[A-Za-z0-9._%+-]++(?: dot (?=[A-Za-z0-9]))?+){{1,5}}+@{_LABEL}(?:(?:\.| dot ){_LABEL})+"
                        r"|(?<![0-9])[0-9]{1,3}(?:(?:\.| dot )[0-9]{1,3}){3}(?![0-9])", re.I)
_SAID_DOT = re.compile(" dot ", re.I)


def _within(runs: list[tuple[int, int]]):
    """A function that tells for matches in ascending order whether they start in one of the runs."""
    at = 0

    def test(m: re.Match) -> bool:
        nonlocal at
        while at < len(runs) and runs[at][1] <= m.start():
            at += 1
        return at < len(runs) and m.start() >= runs[at][0]

    return test


def _addresses(mapped: Mapped) -> Mapped:
    """Write "at" and "dot" as signs wherever they stand for them, each in whichever form it has."""
    mapped = mapped.rewrite(_SAID_AT, lambda m: "@").rewrite(_BRACKET_AT, lambda m: "@").rewrite(_BRACKET_DOT, lambda m: ".")
    inside = _within([m.span() for m in _SAID_DOTS.finditer(mapped.text)])
    return mapped.rewrite(_SAID_DOT, lambda m: "." if inside(m) else None)


def _spelled_digits(mapped: Mapped) -> Mapped:
    """Turn digit words into digits where at least seven digits follow each other."""
    runs = [m.span() for m in _SPELLED_RUN.finditer(mapped.text)]
    inside = _within(runs)

    def emit(m: re.Match) -> str | None:
        if not inside(m):
            return None
        word = m.group().lower().rstrip(", -")
        return _DIGIT_WORDS.get(word, "+")

    return mapped.rewrite(_SPELLED, emit) if runs else mapped


def normalised(text: str) -> Mapped | None:
    """The text after all transducers, or None if none of them has anything to rewrite.

    Substring tests come first: most texts hold no disguise and get no offset lists. Each tests for
    something that every match of its pattern holds, so other parts of the text change nothing.
    """
    plain = text.translate(_PLAIN) if _ODD.search(text) else text
    odd = plain is not text
    if odd:
        shown = _HIDDEN.sub("", plain)
        odd = shown != text
        low = shown.lower()
    else:
        shown, low = text, text.lower()
    dots = (" dot " in low
            or any(c in shown for c in "[({<") and (_BRACKET_AT.search(shown) or _BRACKET_DOT.search(shown)))
    spelled = any(w in low for w in ("plus", *_DIGIT_WORDS)) and any(_SPELLED.search(m.group()) for m in _SPELLED_RUN.finditer(shown))
    if not (odd or dots or spelled):
        return None
    mapped = Mapped.source(text)
    if odd:
        mapped.text = plain
        mapped = mapped.rewrite(_HIDDEN, lambda m: "")
    if dots:
        mapped = _addresses(mapped)
    return _spelled_digits(mapped) if spelled else mapped


def disguised_spans(text: str, plain: dict[str, list[tuple[int, int]]]) -> dict[str, list[tuple[int, int]]]:
    """Source ranges of identifiers that only the normalised text shows.

    A range that touches any identifier of the plain pass is left out, so plain spans stay as
    they are.
    """
    mapped = normalised(text)
    if mapped is None:
        return {}
    taken = sorted(s for spans in plain.values() for s in spans)
    added: dict[str, list[tuple[int, int]]] = {}
    for kind, spans in plain_spans(mapped.text).items():
        for a, b in spans:
            start, end = mapped.starts[a], mapped.ends[b - 1]
            if text[start:end] != mapped.text[a:b] and not any(s < end and start < e for s, e in taken):
                added.setdefault(kind, []).append((start, end))
    if "ip" in added and "phone" in added:  # digits of a phone number can be spelled with dots between them
        added["ip"] = [(a, b) for a, b in added["ip"] if not any(s <= a and b <= e for s, e in added["phone"])]
    return added


def find_spans(text: str | None) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Plain spans, and all spans, as (kind, start, end) by kind and then start.

    Offsets count code points; the end is exclusive. A null text has no spans.
    """
    if not text:
        return [], []
    plain = plain_spans(text)
    more = disguised_spans(text, plain)
    base = [(k, a, b) for k in KINDS for a, b in plain[k]]
    if not more:
        return base, base
    return base, [(k, a, b) for k in KINDS for a, b in sorted(plain[k] + more.get(k, []))]


def personal_data(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text with its plain spans and all its spans.

    Columns: the id, ``plain`` and ``spans``, both arrays of (kind, start, end). Null and empty
    texts give empty arrays; repeated rows each keep a row; other columns are ignored.
    """
    id_type = df.schema[id_col].dataType.simpleString()
    span = "array<struct<kind:string,start:int,end:int>>"

    def make():
        def apply(ids, texts):
            for i, text in zip(ids, texts):
                base, spans = find_spans(text)
                yield (i, [dict(zip(("kind", "start", "end"), s)) for s in base],
                       [dict(zip(("kind", "start", "end"), s)) for s in spans])
        return apply

    return map_records(df, [id_col, text_col], make, f"`{id_col}` {id_type}, plain {span}, spans {span}")


def mask(text: str | None) -> str | None:
    """The text with each identifier replaced by its kind in brackets; null stays null."""
    if not text:
        return text
    out, at = [], 0
    for kind, a, b in sorted(find_spans(text)[1], key=lambda s: (s[1], -s[2])):
        if b <= at:
            continue
        if a >= at:
            out += [text[at:a], f"[{kind.upper()}]"]
        at = b
    return "".join([*out, text[at:]]) if at else text


def mask_personal_data(df: DataFrame, text_col: str = "text") -> DataFrame:
    """All rows and columns, with each identifier in the text replaced by its kind in brackets."""
    others = F.struct(*[c for c in df.columns if c != text_col])
    row_type = df.select(others.alias("row")).schema["row"].dataType.simpleString()
    masked = map_records(df, [others, text_col], lambda: lambda rows, texts: zip(rows, map(mask, texts)),
                         f"row {row_type}, `{text_col}` string", max_chars=1_000_000)
    return masked.select("row.*", text_col).select(df.columns)
