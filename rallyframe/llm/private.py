"""Find and mask personal data in texts, plain or disguised, at its exact place in the source.

Disguises are undone by small rewriting steps: look-alike characters, "at" and "dot" written out or in brackets, and
spelled digits. Each step keeps, for every character it writes, the span of the source it came from, so what is found
in the rewritten text maps straight back.
"""

from __future__ import annotations

import re
import string
import unicodedata
from bisect import bisect_right
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame

from rallyframe.llm import blocks

#: What each kind looks like; of an e-mail address, what begins with the "@". A number without three dotted ones after
#: it matches too and is passed over whole, so that a long one is read only once.
KINDS = {
    "email": re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)++"),
    "ip": re.compile(r"[0-9]++(?:\.[0-9]++){3}|[0-9]++"),
    "card": re.compile(r"[0-9]([\x20-]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
}
#: Characters of an e-mail address before the "@".
LOCAL = string.ascii_letters + string.digits + "._%+-"
#: Letters of other scripts that look like the Latin ones below them.
ALIKE = str.maketrans(
    "АВЕКМНОРСТХаеорсухіјѕԁΑΒΕΖΗΙΚΜΝΟΡΤΥΧοι",
    "ABEKMHOPCTXaeopcyxijsdABEZHIKMNOPTYXoi",
)
#: Characters that show nothing.
HIDDEN = "­​‌‍⁠﻿"
DIGITS = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7", "eight": "8", "nine": "9"}
DIGIT = "(?:" + "|".join(DIGITS) + ")"
#: Spelled digits, each run as one number, but not words that are part of an address written with "@".
SPELLED = re.compile(rf"(?i)@[\w.-]+|(?:\bplus[\s-]+)?\b{DIGIT}(?:[\s,-]+{DIGIT})*\b(?![\w.%+-]{{0,64}}@)|\bplus[\s-]+(?=[0-9])")
#: A spelled digit or plus next to a digit, in lower case: no number is written partly in words without one.
BESIDE = [re.compile(r"plus[\s-]+[0-9]"), re.compile(rf"{DIGIT}(?:[\W_]|dot)+(?:{DIGIT}\b|[0-9])"), re.compile(rf"[0-9](?:[\W_]|dot)+{DIGIT}\b")]
#: "at" in brackets, or bare where a "dot" written out follows; the same for "dot".
AT = re.compile(r"(?i)(?:(?<!\s)\s+)?[\[({<]\s*(?:at|@)\s*[\])}>]\s*|(?<=[a-z0-9])\s+at\s+(?=[a-z0-9-]+(?:\s+dot\s+|\s*[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*)[a-z0-9])")
DOT = re.compile(r"(?i)(?:(?<!\s)\s+)?[\[({<]\s*(?:dot|\.)\s*[\])}>]\s*|(?<=[a-z0-9])\s+dot\s+(?=[a-z0-9])")
#: Characters to rewrite; a long dash joins numbers, but between words it is punctuation.
ODD = re.compile(r"[­Ͱ-ϿЀ-ԯ٠-٩۰-۹०-९​-‍‐-–⁠﻿！-～\U0001d400-\U0001d7ff]|(?<![^\W\d_])[—―](?![^\W\d_])")
BRACKET = re.compile(r"(?i)[\[({<]\s*(?:at|dot|@|\.)\s*[\])}>]")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def holds(kind: str, found: str) -> bool:
    if kind == "ip":
        return "." in found and all(len(p) <= 3 and int(p or 0) <= 255 for p in (p.lstrip("0") for p in found.split(".")))
    if kind == "email":
        return True
    digits = re.sub("[^0-9]", "", found)
    return 9 <= len(digits) <= 15 if kind == "phone" else 13 <= len(digits) <= 19 and luhn(digits)


def plain_spans(text: str) -> list[Span]:
    """Identifiers as they are usually written: leftmost matches of each kind that pass its check."""
    has = {"phone": "+" in text, "ip": "." in text, "card": True}
    found = [(kind, m.start(), m.end()) for kind, pattern in KINDS.items() if has.get(kind) for m in pattern.finditer(text) if holds(kind, m[0])]
    return addresses(text) + found


def addresses(text: str) -> list[Span]:
    """E-mail addresses: each "@" with a domain after it takes the name before it, as far as that is free."""
    found, free, at = [], 0, text.find("@")
    while at >= 0:
        name = text[free:at]
        size = len(name) - len(name.rstrip(LOCAL))
        domain = KINDS["email"].match(text, at) if size else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append(("email", at - size, free))
        at = text.find("@", free)
    return found


class Rewritten:
    """A text with the source span of each of its characters."""

    def __init__(self, text: str):
        self.text, self.starts, self.ends = text, list(range(len(text))), list(range(1, len(text) + 1))

    def change(self, pattern: re.Pattern, write: Callable[[str], str]) -> None:
        """Replace each match; every character written stands for the whole match, unless the lengths agree."""
        text, starts, ends, done = [], [], [], 0
        for m in pattern.finditer(self.text):
            new, (a, b) = write(m[0]), m.span()
            text += [self.text[done:a], new]
            starts += self.starts[done:a]
            ends += self.ends[done:a]
            if len(new) == b - a:
                starts += self.starts[a:b]
                ends += self.ends[a:b]
            else:
                starts += [self.starts[a]] * len(new)
                ends += [self.ends[b - 1]] * len(new)
            done = b
        if done:
            self.text = "".join(text) + self.text[done:]
            self.starts, self.ends = starts + self.starts[done:], ends + self.ends[done:]


@lru_cache(10_000)
def usual(char: str) -> str:
    """The ASCII character that an odd one stands for, nothing for a hidden one, else itself."""
    if char in HIDDEN:
        return ""
    if "‐" <= char <= "―":
        return "-"
    if (digit := unicodedata.decimal(char, None)) is not None:
        return str(digit)
    new = unicodedata.normalize("NFKC", char).translate(ALIKE)
    return new if new.isascii() and len(new) == 1 else char


def spell(found: str) -> str:
    if found[0] == "@":
        return found
    words = re.findall("[a-z]+", found.lower())
    return "".join("+" if w == "plus" else DIGITS[w] for w in words)


def disguised_spans(text: str, plain: list[Span]) -> list[Span]:
    """Identifiers that only rewriting reveals: those that no single plain one contains."""
    lower = text.lower()
    odd = not text.isascii() and ODD.search(text)
    written = "dot" in lower and DOT.search(text) or BRACKET.search(text)
    usual_text = ODD.sub(lambda m: usual(m[0]), text).lower() if odd else lower
    spelled = any(p.search(usual_text) for p in BESIDE)
    # Without spelled digits too: a word such as "one" after a whole number would spoil it.
    found = {s for digits, wanted in ((False, odd or written), (True, spelled)) if wanted for s in revealed(text, digits)}
    return not_within(sorted(found), plain)


def revealed(text: str, digits: bool) -> list[Span]:
    """Identifiers of the rewritten text, at their places in the source; ``digits`` says whether to rewrite spelled ones."""
    new = Rewritten(text)
    if not text.isascii():
        new.change(ODD, usual)
    if digits:
        new.change(SPELLED, spell)
    new.change(AT, lambda _: "@")
    new.change(DOT, lambda _: ".")
    return [(kind, new.starts[a], new.ends[b - 1]) for kind, a, b in plain_spans(new.text)]


def not_within(found: list[Span], taken: list[Span]) -> list[Span]:
    """The found spans that no single taken one contains."""
    taken = sorted(taken, key=lambda s: s[1])
    starts, reach = [a for _, a, _ in taken], [0, *accumulate((b for _, _, b in taken), max)]
    return [s for s in found if reach[bisect_right(starts, s[1])] < s[2]]


def spans_of(text: str) -> tuple[list[Span], list[Span]]:
    """Plain and added spans."""
    plain = plain_spans(text)
    return plain, disguised_spans(text, plain)


def find_private(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find e-mail and IP addresses, payment cards and phone numbers in whole texts.

    Returns ``key`` and ``spans``, an array of (``kind``, ``start``, ``end`` in code points, end exclusive,
    ``disguised``), by kind in the order of ``KINDS`` and then by start, one row for each row of ``docs``. A disguised
    identifier can overlap a plain one that is only a part of it. NULL and empty texts have none. Repeated rows stay;
    other columns are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("disguised", pa.bool_())]))
    order = list(KINDS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for t in batch.column(1):
                found = spans_of(t.as_py() or "")
                spans = sorted((order.index(k), a, b, n == 1) for n, some in enumerate(found) for k, a, b in some)
                out.append([{"kind": order[k], "start": a, "end": b, "disguised": d} for k, a, b, d in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, kind)], [key, "spans"])

    schema = f"`{key}` {docs.schema[key].dataType.simpleString()}, spans array<struct<kind: string, start: bigint, end: bigint, disguised: boolean>>"
    return docs.select(key, text).mapInArrow(run, schema)


def mask(text: str) -> str:
    """The text with each identifier replaced by its kind in angle brackets."""
    out, done = [], 0
    for a, b, kind in sorted((a, -b, kind) for some in spans_of(text) for kind, a, b in some):
        if a >= done:
            out += [text[done:a], f"<{kind.upper()}>"]
        done = max(done, -b)
    return "".join(out) + text[done:] if done else text


def mask_private(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows and columns with personal data in ``text`` masked; NULL stays NULL."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            new = pa.array([None if t.as_py() is None else mask(t.as_py()) for t in batch.column(text)], pa.string())
            yield batch.set_column(batch.schema.get_field_index(text), text, new)
        blocks.release()

    return docs.mapInArrow(run, docs.schema)
