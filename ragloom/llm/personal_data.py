"""Personal data found from anchors and delimited by small parsers.

One Aho-Corasick pass over a text finds anchors: at-signs, scheme separators, plus signs before digits, digits, and
words that announce an identifier. From each anchor a parser for its kind walks outwards to the boundaries of the item
and validates it, so only the surroundings of anchors are ever parsed.
"""

from __future__ import annotations

import functools
import itertools
import re
import string

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ragloom.sources.shipping import ship_package
from ragloom.sources.tables import read_table

#: Kinds in the order in which spans with the same start are listed.
KINDS = ("email", "ip", "card", "phone", "login", "iban", "ssn", "account", "secret")
PATTERN_KINDS = KINDS[:4]

#: Words that announce an identifier, in any case, with the kind that follows them.
CUES = {
    "iban": "iban", "ssn": "ssn", "social security": "ssn", "account": "account", "acct": "account",
    "api_key": "secret", "apikey": "secret", "password": "secret", "secret": "secret", "token": "secret",
}

LOCAL_PART = frozenset(string.ascii_letters + string.digits + "._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DIGIT_CHAIN = re.compile(r"[0-9]+(?:\.[0-9]+)*")
DIGIT = re.compile("[0-9]")
DIGIT_RUN = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
USER_INFO = re.compile(r"[^\s/?#@:]+:[^\s/?#@]+(?=@)")
NUMBER = r"(?: (?i:number|no\.?|nr\.?))?[\s:#=]{1,4}"
AFTER_CUE = {
    "iban": re.compile(NUMBER + r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})"),
    "ssn": re.compile(NUMBER + r"([0-9]{3}-[0-9]{2}-[0-9]{4})(?![0-9])"),
    "account": re.compile(NUMBER + r"([0-9]{6,17})(?![0-9])"),
    "secret": re.compile(r"[\"']?\s{0,2}[:=]\s{0,2}[\"']?([A-Za-z0-9+/_.=-]{16,})"),
}

#: Characters of an international bank account number by country.
IBAN_LENGTHS = {country: int(length) for length, countries in (line.split(":") for line in """15:NO 16:BE 18:DK,FI,FK,FO,GL,NL,SD 19:MK,SI
    20:AT,BA,EE,KZ,LT,LU,MN,XK 21:CH,HR,LI,LV 22:BG,BH,CR,DE,GB,GE,IE,ME,RS,VA 23:AE,GI,IL,IQ,OM,SO,TL 24:AD,CZ,ES,MD,PK,RO,SA,SE,SK,TN,VG
    25:LY,PT,ST 26:IS,TR 27:BI,DJ,FR,GR,IT,MC,MR,SM 28:AL,AZ,BY,CY,DO,GT,HN,HU,LB,NI,PL,SV 29:BR,EG,PS,QA,UA 30:JO,KW,MU,YE 31:MT,SC 32:LC
    33:RU""".split()) for country in countries.split(",")}

Span = tuple[int, int, str]


def luhn_valid(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def iban_valid(text: str) -> bool:
    """Whether the check digits of an international bank account number hold (remainder 1 by 97)."""
    compact = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def iban_length(text: str) -> int:
    """Characters of the valid account number that ``text`` starts with, 0 if there is none.

    It ends where its country's numbers do, whatever capitals follow; for other countries, the longest that ends with a word counts.
    """
    ends = [k + 1 for k, c in enumerate(text) if c != " "]
    if own := IBAN_LENGTHS.get(text[:2]):
        tried = ends[own - 1:own]
    else:
        tried = [end for end in reversed(ends[14:]) if text[end:end + 1] in ("", " ")]
    return next((end for end in tried if iban_valid(text[:end])), 0)


@functools.lru_cache(maxsize=1)
def _anchors() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for digit in string.digits:
        found.add_word(digit, ("digit", 1))
        found.add_word("+" + digit, ("phone", 2))
    found.add_word("@", ("email", 1))
    found.add_word("://", ("login", 3))
    for cue, kind in CUES.items():
        for form in itertools.product(*({c, c.upper()} for c in cue)):
            found.add_word("".join(form), (kind, len(form)))
    found.make_automaton()
    return found


def find_spans(text: str) -> list[Span]:
    """All items of a text as ``(start, end, kind)`` in code points, by start and then by kind.

    Items of one kind never overlap: each begins at the first place the one before leaves free. A candidate that fails
    its check (an address part over 255, a wrong check digit, too few digits) is passed over as a whole.
    """
    spans: list[Span] = []
    free = dict.fromkeys((*KINDS, "run"), 0)  # where the next item of a kind may begin
    for last, (kind, length) in _anchors().iter(text):
        at = last - length + 1
        if kind == "email":
            start = at
            while start > free["email"] and text[start - 1] in LOCAL_PART:
                start -= 1
            if start < at and (domain := DOMAIN.match(text, at + 1)):
                spans.append((start, domain.end(), "email"))
                free["email"] = domain.end()
            else:
                free["email"] = max(free["email"], at)
        elif kind == "digit":
            if at >= free["ip"]:
                chain = DIGIT_CHAIN.match(text, at)
                free["ip"] = chain.end()
                parts = chain[0].split(".") if "." in chain[0] else ()
                start = at
                for first in range(0, len(parts) - 3, 4):
                    four = parts[first:first + 4]
                    end = start + sum(map(len, four)) + 3
                    if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in four):
                        spans.append((start, end, "ip"))
                    start = end + 1
            if at >= free["card"]:
                run = DIGIT_RUN.match(text, at)
                free["card"] = run.end() if run else at + 1
                digits = run[0].replace(" ", "").replace("-", "") if run else ""
                if 12 <= len(digits) <= 19 and luhn_valid(digits):
                    spans.append((at, run.end(), "card"))
        elif kind == "phone":
            if at >= free["phone"] and (number := PHONE.match(text, at)):
                free["phone"] = number.end()
                if 9 <= sum(map(str.isdigit, number[0])) <= 15:
                    spans.append((at, number.end(), "phone"))
        elif kind == "login":
            if user := USER_INFO.match(text, last + 1):
                spans.append((*user.span(), "login"))
        elif last + 1 >= free[kind] and (found := AFTER_CUE[kind].match(text, last + 1)):
            start, end = found.span(1)
            if kind == "secret" and not DIGIT.search(found[1]):
                free[kind] = end  # no word within it announces a secret with a digit either
                continue
            if kind == "iban":
                end = start + iban_length(found[1])
            if end > start:
                spans.append((start, end, kind))
                free[kind] = end
    return sorted(spans, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def masked(text: str) -> str:
    """``text`` with each item replaced by its kind in angle brackets; of overlapping items the first names both."""
    parts, done, covered = [], 0, 0
    for start, end, kind in find_spans(text):
        if start >= covered:
            parts += [text[done:start], f"<{kind.upper()}>"]
        covered = done = max(covered, end)
    return "".join(parts) + text[done:]


def _spans(texts: pa.Array) -> pa.Array:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
    return pa.array([[dict(zip(("start", "end", "kind"), s)) for s in find_spans(t.as_py() or "")] for t in texts], kind)


def _masked(texts: pa.Array) -> pa.Array:
    return pa.array([None if (text := t.as_py()) is None else masked(text) for t in texts], pa.string())


def personal_spans(text: Column) -> Column:
    """The personal data of each whole text: ``[{start, end, kind}]``, empty for a null or clean text."""
    return F.arrow_udf(_spans, "array<struct<start: bigint, end: bigint, kind: string>>")(text)


def mask_personal_data(text: Column) -> Column:
    """Each text with its personal data replaced by ``<EMAIL>``, ``<PHONE>`` and so on; null stays null."""
    return F.arrow_udf(_masked, "string")(text)


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data of every row of ``documents``: counts by kind, a digest of the patterned kinds, all spans.

    A null, empty or clean text has zero counts, no spans and the digest of an empty list.
    """
    ship_package(spark)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kinds = lambda *kinds: F.filter("found", lambda s: s["kind"].isin(*kinds))
    docs = read_table(spark, root, "documents").select("doc_id", personal_spans(F.col("text")).alias("found"))
    return docs.select(
        "doc_id", *[F.size(of_kinds(k)).cast("bigint").alias(f"n_{k}") for k in PATTERN_KINDS],
        F.sha2(listed(of_kinds(*PATTERN_KINDS)).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"))
