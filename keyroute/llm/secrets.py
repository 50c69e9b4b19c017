"""Secrets in text: keywords first, patterns only where a keyword was found.

One Aho-Corasick automaton finds every keyword in a single pass.  A pattern is
then matched only at the keyword's place, so its cost doesn't depend on the rest
of the text.  Tokens with a built-in checksum count only if it holds.  Long hex
strings have no keyword; a plain scan for long runs finds them.

Kinds of span, all as ``(kind, start, end)`` in characters, end exclusive:

* ``assign``: a password, secret, token or API key that is assigned a value of six or more characters
* ``access``: a cloud access key id, ``AKIA`` and more, 20 characters at least
* ``hex``: 24 or more lower-case hex digits
* ``github`` and ``npm``: access tokens whose last six characters are the CRC-32 of the rest in base 62
"""

from __future__ import annotations

import re
import string
import zlib
from functools import lru_cache

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyroute.llm.text import whole
from keyroute.session import reach_workers

KINDS = ("assign", "access", "hex", "github", "npm")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.ASCII | re.IGNORECASE)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
LONG_HEX = re.compile(r"[0-9a-f]{24,}")
CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
KEYWORDS = {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"), "access": ("akia",),
            "github": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_"), "npm": ("npm_",)}
BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
SPANS = "array<struct<kind:string,start:int,end:int>>"
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


@lru_cache
def keyword_automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for kind, keywords in KEYWORDS.items():
        for keyword in keywords:
            found.add_word(keyword, (kind, len(keyword)))
    found.make_automaton()
    return found


def checksum(body: str) -> str:
    """CRC-32 of ``body`` as six base-62 digits."""
    left, digits = zlib.crc32(body.encode()), ""
    while left:
        left, digit = divmod(left, 62)
        digits = BASE_62[digit] + digits
    return digits.rjust(6, "0")


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """All spans by start, then kind; spans of one kind don't overlap."""
    lowered = text.lower()
    if len(lowered) != len(text):  # a few capitals become two characters
        lowered = text.translate(ASCII_LOWER)
    hits = sorted((last + 1 - length, kind) for last, (kind, length) in keyword_automaton().iter(lowered))
    spans = [("hex", *m.span()) for m in LONG_HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    for at, kind in hits:
        if at < free[kind]:
            continue
        pattern = ASSIGN if kind == "assign" else ACCESS if kind == "access" else CHECKED
        m = pattern.match(text, at)
        if not m:
            continue
        free[kind] = m.end()
        if (len(m[2]) >= 6 if kind == "assign" else len(m[0]) >= 20 if kind == "access" else checksum(m[1]) == m[2]):
            spans.append((kind, *m.span()))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def redact(text: str, mark: str) -> str:
    """``text`` with every secret, overlapping ones together, replaced by ``mark``."""
    parts, done, covered = [], 0, 0
    for _, start, end in find_secrets(text):
        if start >= covered:
            parts += [text[done:start], mark]
        done = covered = max(covered, end)
    return "".join(parts) + text[done:]


def secret_spans(docs: DataFrame, text_col: str = "text") -> Column:
    """Column of all secrets in each row's text, an empty array without any; a null text has none."""
    reach_workers(docs.sparkSession)

    @F.pandas_udf(SPANS)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [{"kind": k, "start": a, "end": b} for k, a, b in find_secrets(t)])

    return spans(whole(F.col(text_col)))


def without_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in the text replaced by ``mark``; null texts stay null."""
    reach_workers(docs.sparkSession)

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: redact(t, mark), na_action="ignore")

    return docs.withColumn(text_col, clean(F.col(text_col)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: counts of the three unchecked kinds, a digest of their spans, and all spans as text."""
    found = docs.select(F.col(id_col).alias("doc_id"), secret_spans(docs, text_col).alias("found"))
    spans = F.col("found")

    def count(kind: str) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    plain = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"),
                        count("hex").alias("n_hex"), F.sha2(span_list(plain), 256).alias("base_sha256"),
                        span_list(spans).alias("spans"))
