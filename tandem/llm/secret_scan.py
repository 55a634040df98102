"""Secrets in texts: passwords, tokens and keys.

Patterns find secrets by their form, private keys in text form among them. On top
of them, assignments in source code and configuration are read as name-literal
pairs: ``name = "..."``, ``name: value``, ``name: type = "..."``, ``"name": "value"``,
``name := ...``, ``<name>value</name>``, sums of literals, and strings in the
arguments of a call. Strings may have prefixes, escaped or triple quotes, and stand
in brackets or on the next line.
Constants are propagated, so a harmless-looking literal counts as a password once
a variable named for one takes it over. A literal is reported when the name that
it reaches is sensitive and the literal itself looks like a secret.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Kinds of findings, in the order in which findings with equal starts are listed.
KINDS = ("assign", "access", "hex", "private_key", "named")
#: Those of them that a single fixed pattern tells.
PATTERN_KINDS = KINDS[:3]

ASSIGNED = re.compile(r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")

# The patterns are slow beside a search for fixed strings, which rules most texts out.
_SECRET_NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
_HEX_DIGITS = bytes(ord("x") if chr(b) in "0123456789abcdef" else 0 for b in range(256))

#: How much a part of a name says that its value is secret.
NAME_PARTS = {
    "password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "pass": 0.8, "secret": 1.0, "token": 1.0, "apikey": 1.0, "credential": 0.9,
    "credentials": 0.9, "bearer": 0.9, "private": 0.6, "auth": 0.6, "access": 0.5, "signing": 0.5, "encryption": 0.5, "api": 0.4, "key": 0.4, "salt": 0.5,
    "public": -1.0, "id": -0.3, "name": -0.5, "url": -0.5, "path": -0.6, "file": -0.6, "count": -0.8, "length": -0.8, "type": -0.6, "expires": -0.8,
}

#: Values that stand for a secret without being one.
PLACEHOLDER = re.compile(r"(?i)(change_?me|example|your[_-]|placeholder|dummy|redacted|null|none|true|false|undefined)|^(.)\2*$|^[$%<{\[]")

# Neither names nor literals are limited in length. The scan is linear all the same: a name is tried only at its first
# character, nothing is given back once matched, and a line has at most one quote of each kind that is never closed.
_ASSIGNMENT = re.compile(
    r"""(?<![\w$.-])([A-Za-z_$][\w$.-]*+)(?:["'`]\]?+)?+[ \t]*+(:=|=>|(?<![=!<>:+*/-])=(?!=)|(?<!:):(?![:/]))"""
)
#: A type between the name and its value, as in ``name: str | None = "..."``.
_TYPE = re.compile(r"""[ \t]*+[A-Za-z_&*\[][\w.&*<>\[\]?]*+(?:[ \t]*+\|[ \t]*+[\w.<>\[\]?]++)*+(?:[ \t]++=(?![=>])|=(?=[A-Za-z]{0,2}["'`]))""")
#: What may stand before a quoted value: brackets, one line break and the letters of a string prefix.
_OPENING = re.compile(r"""[ \t(\[{]*+(?:\\?\r?\n[ \t(\[{]*+)?+(?:[@$]?[A-Za-z]{1,2})?(?=["'`])""")
_TRIPLE = re.compile(r"""\"{3}|'{3}|`{3}""")
_QUOTED = re.compile(
    r""""([^"\\\n]*+(?:\\.[^"\\\n]*+)*+)"|'([^'\\\n]*+(?:\\.[^'\\\n]*+)*+)'|`([^`\\\n]*+(?:\\.[^`\\\n]*+)*+)`"""
    r"""|"([^"\n]*+)"|'([^'\n]*+)'|`([^`\n]*+)`"""
)
_BARE = re.compile(r"""[ \t]*+([^\s"'`,;(){}\[\]<>+]++)""")
#: The rest of a call's line up to the end of its arguments, and the strings in it.
_ARGUMENTS = re.compile(r"""\((?:[^()"'`\n]++|"(?:[^"\\\n]|\\.)*+"|'(?:[^'\\\n]|\\.)*+'|`(?:[^`\\\n]|\\.)*+`|\([^()\n]*+\))*+""")
_PLUS = re.compile(r"[ \t]*+\)?[ \t]*+\+")
_ELEMENT = re.compile(r"<([A-Za-z_][\w:.-]*+)[^<>]*+>\s*+([^<>\s]++)\s*+</")
_PRIVATE_KEY = re.compile(r"-----BEGIN [A-Z0-9 ]{0,40}PRIVATE KEY(?: BLOCK)?-----(?:[^-]|-(?!----))*+-----END [A-Z0-9 ]{0,60}-----")
#: An argument that names a setting instead of holding its value.
_SETTING = re.compile(r"[A-Z][A-Z0-9]*(?:_[A-Z0-9]+)+|[A-Za-z]+(?:[_.-][A-Za-z]+)*")
_IDENTIFIER = re.compile(r"[A-Za-z_$][\w$.]*\Z")
#: A field of another object, such as ``settings.signing_key``.
_FIELD = re.compile(r"[A-Za-z_]+(?:\.[A-Za-z_]+)+")
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")


def name_score(name: str) -> float:
    """How likely a variable or key of this name holds a secret, from its parts."""
    parts = [p.lower() for p in _PART.findall(name)]
    whole = "".join(parts)
    return sum(NAME_PARTS.get(p, 0.0) for p in parts) if len(parts) > 1 else NAME_PARTS.get(whole, 0.0)


def literal_score(literal: str) -> float:
    """How much a literal looks like a random or chosen secret, from 0 to 1."""
    if len(literal) < 8 or PLACEHOLDER.search(literal) or _FIELD.fullmatch(literal) or any(c.isspace() for c in literal):
        return 0.0
    entropy = -sum(n / len(literal) * math.log2(n / len(literal)) for n in Counter(literal).values())
    classes = sum(bool(re.search(p, literal)) for p in ("[a-z]", "[A-Z]", "[0-9]", "[^A-Za-z0-9]"))
    return min(1.0, entropy / 4) * (0.6 if classes == 1 else 1.0)


def _value(text: str, at: int, unclosed: set[str]) -> tuple[list[tuple[int, int]], str | None, int] | None:
    """``(literal spans, variable taken over, end)`` of the value at ``at``; ``unclosed`` keeps triple quotes that never close."""
    if opening := _OPENING.match(text, at):
        start = opening.end()
        if (triple := _TRIPLE.match(text, start)) and triple[0] not in unclosed:
            if (end := text.find(triple[0], start + 3)) >= 0:
                return [(start + 3, end)], None, end + 3
            unclosed.add(triple[0])
        quoted = _QUOTED.match(text, start)
        return quoted and ([quoted.span(quoted.lastindex)], None, quoted.end())
    if not (bare := _BARE.match(text, at)):
        return None
    if _IDENTIFIER.match(bare[1]) and (call := _ARGUMENTS.match(text, bare.end())):
        # What a call returns is unknown, but a default or a wrapped value stands among its arguments.
        strings = [m.span(m.lastindex) for m in _QUOTED.finditer(text, call.start(), call.end())]
        return [(a, b) for a, b in strings if not _SETTING.fullmatch(text, a, b)], None, call.end()
    return [bare.span(1)], bare[1] if _IDENTIFIER.match(bare[1]) else None, bare.end()


def assignments(text: str) -> list[tuple[str, list[tuple[int, int]], list[str]]]:
    """``(name, literal spans, names taken over)`` for every assignment, in text order."""
    found, done, unclosed = [], 0, set()
    for name in _ASSIGNMENT.finditer(text):
        if name.start(2) < done:
            continue  # inside the value of the assignment before
        literals, taken, at = [], [], name.end()
        if name[2] == ":" and (declared := _TYPE.match(text, at)):
            at = declared.end()
        while value := _value(text, at, unclosed):
            spans, variable, at = value
            literals += spans
            if variable:
                taken.append(variable)
            done = at
            if not (plus := _PLUS.match(text, at)):
                break
            at = plus.end()
        if literals:
            found.append((name[1], literals, taken))
    return found


def named_secrets(text: str, least: float = 0.5) -> set[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other variables."""
    constants: dict[str, set[tuple[int, int]]] = {}
    secret = set()
    for name, literals, taken in assignments(text):
        # A bare word is a variable if it was assigned before, and a literal otherwise.
        known = {text[a:b] for a, b in literals if text[a:b] in taken and text[a:b] in constants}
        reached = {span for span in literals if text[span[0] : span[1]] not in known}.union(*(constants[k] for k in known))
        constants[name] = reached
        if (score := name_score(name)) > 0:
            secret |= {(a, b) for a, b in reached if score * literal_score(text[a:b]) >= least}
    elements = ((m[1], m.span(2)) for m in _ELEMENT.finditer(text))
    return secret | {(a, b) for name, (a, b) in elements if name_score(name) * literal_score(text[a:b]) >= least}


def find_secrets(text: str | None) -> list[tuple[str, int, int, int]]:
    """``(kind, start, end, secret_start)`` of every finding, by start and kind; code points, ends exclusive.

    ``secret_start`` is where the secret itself begins, after its name. Literals
    inside a finding of one of the patterns are not reported again.
    """
    text = text or ""
    data = text.encode("utf-8")
    lower = data.lower().decode("utf-8")  # in bytes, A-Z alone change
    spans = []
    if any(name in lower for name in _SECRET_NAMES):
        spans += [("assign", m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end() - m.start(2) >= 8]
    spans += [("access", m.start(), m.end(), m.start()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= 16]
    if b"x" * 32 in data.translate(_HEX_DIGITS):
        spans += [("hex", m.start(), m.end(), m.start()) for m in HEX.finditer(text)]
    if "PRIVATE KEY" in text:
        spans += [("private_key", m.start(), m.end(), m.start()) for m in _PRIVATE_KEY.finditer(text)]
    spans += [("named", a, b, a) for a, b in named_secrets(text) if not any(s <= a and b <= e for _, s, e, _ in spans)]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def redact(text: str, spans: list[tuple[str, int, int, int]], mark: str = "[SECRET]") -> str:
    """The text with every found secret replaced by ``mark``; names of variables stay."""
    parts, at = [], 0
    for start, end in sorted((s[3], s[2]) for s in spans):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join(parts) + text[at:]


_SPANS = "array<struct<kind:string,start:int,end:int,secret_start:int>>"


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, spans)``: all findings in every row's whole text; null and empty texts have none."""

    @F.pandas_udf(_SPANS)
    def scan(texts: pd.Series) -> pd.Series:
        fields = ("kind", "start", "end", "secret_start")
        return pd.Series([[dict(zip(fields, s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return docs.select(F.col(id_col).alias("doc_id"), scan(F.col(text_col)).alias("spans"))


def redact_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The same rows and columns with all secrets in the texts replaced; null texts stay null."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([t if t is None or not (s := find_secrets(t)) else redact(t, s) for t in texts], dtype=object)

    return docs.withColumn(text_col, clean(F.col(text_col)))
