"""Finding and masking secrets in texts, through an inverted index of trigrams.

Each rule is a regular expression.  From its parsed form follows a Boolean
query of trigrams that every match must hold.  A batch of texts is indexed by
the trigrams that the rules ask for; intersecting and joining their postings
leaves a few candidate texts, which the expression then verifies.  A rule
without mandatory trigrams reads every text.

Null text has no secrets and stays null.  Spans are in characters, with an
exclusive end.  Texts are searched whole, however long, and repeated rows each
on their own.  An empty table gives no rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailsift.llm.arrow import add_columns


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if its group ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Rules in the order in which spans that begin together are listed.
RULES = (
    Rule("assign", r"(?ai)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("repository_token", r"gh[opsru]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

#: More alternatives than this end a stretch of known text.
MOST_STRINGS = 64

Query = tuple[frozenset[str], ...] | None
"""Any of these sets of trigrams, wholly present; None asks for nothing."""


def _query(strings: set[str]) -> Query:
    sets = {frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings}
    return None if frozenset() in sets else tuple(sorted(sets, key=sorted))


def _known(parsed) -> tuple[set[str] | None, list[tuple[frozenset[str], ...]]]:
    """The strings that a parsed expression can match, if few, and the queries that all its matches meet."""
    queries: list[tuple[frozenset[str], ...]] = []
    strings, whole = {""}, True
    for op, value in parsed:
        name, own, inner = str(op), None, []
        if name == "LITERAL":
            own = {chr(value).lower()}
        elif name == "AT":
            own = {""}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in value):
            own = {chr(v).lower() for _, v in value}
        elif name == "SUBPATTERN":
            own, inner = _known(value[-1])
        elif name == "BRANCH":
            parts = [_known(p)[0] for p in value[1]]
            own = set().union(*parts) if None not in parts else None
        elif name == "MAX_REPEAT":
            least, most, repeated = value
            once, inner = _known(repeated)
            own = once | {""} if once is not None and (least, most) == (0, 1) else None
            inner = inner if least else []
        queries += inner
        if own is not None and len(strings) * len(own) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in own}
        else:
            queries += [q] if (q := _query(strings)) else []
            strings, whole = own if own is not None and len(own) <= MOST_STRINGS else {""}, False
    if whole:
        return strings, queries
    return None, queries + ([q] if (q := _query(strings)) else [])


def trigram_queries(pattern: str) -> list[tuple[frozenset[str], ...]]:
    """Queries over lower-cased text that every match meets, all of them; none if nothing is mandatory.

    Trigrams that the index can't hold are not asked for: those beyond ASCII,
    and in expressions that ignore the case of all letters those with i, k or
    s, which other letters than their capitals match.
    """
    parsed = parser.parse(pattern)
    strings, queries = _known(parsed)
    queries = queries + ([q] if strings is not None and (q := _query(strings)) else [])
    folded = parsed.state.flags & re.IGNORECASE and not parsed.state.flags & re.ASCII
    indexed = [tuple(frozenset(t for t in grams if t.isascii() and not (folded and set(t) & set("iks"))) for grams in q) for q in queries]
    return [q for q in indexed if all(q)]


class Scanner:
    """Secrets of a batch of texts."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(i, r, re.compile(r.pattern), trigram_queries(r.pattern)) for i, r in enumerate(rules)]
        wanted = {t for *_, queries in self.rules for q in queries for s in q for t in s}
        self.codes = np.array(sorted(int.from_bytes(t.encode(), "big") for t in wanted), np.int32)
        self.asked = np.zeros(1 << 24, bool)
        self.asked[self.codes] = True
        self.lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def postings(self, texts: list[str]) -> dict[str, set[int]]:
        """The texts that hold each trigram the rules ask for."""
        data = [t.encode() for t in texts]
        starts = np.cumsum([0] + [len(d) for d in data])
        letters = self.lower[np.frombuffer(b"".join(data), np.uint8)].astype(np.int32)
        if len(letters) < 3:
            return {}
        grams = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
        at = np.flatnonzero(self.asked[grams])
        pairs = np.unique(np.stack([grams[at], np.searchsorted(starts, at, "right") - 1]), axis=1)
        found: dict[str, set[int]] = {}
        for gram, text in pairs.T.tolist():
            found.setdefault(gram.to_bytes(3, "big").decode("latin-1"), set()).add(text)
        return found

    def spans(self, texts: list[str]) -> list[list[tuple[str, int, int]]]:
        """(kind, start, end) of the secrets of each text, by start and then in the order of the rules."""
        held = self.postings(texts)
        found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
        for i, rule, expression, queries in self.rules:
            among = set(range(len(texts)))
            for query in queries:
                among &= set().union(*(set.intersection(*(held.get(t, set()) for t in grams)) for grams in query))
            for at in among:
                found[at] += [(m.start(), i, m.end()) for m in expression.finditer(texts[at])
                              if len(m[rule.group]) >= rule.least]
        return [[(self.rules[i][1].kind, start, end) for start, i, end in sorted(own)] for own in found]


def _chunks(texts: list[str], chars: int = 2_000_000) -> Iterator[list[str]]:
    """Consecutive texts of together about so many characters, for bounded memory."""
    chunk, size = [], 0
    for t in texts:
        chunk.append(t)
        size += len(t)
        if size >= chars:
            yield chunk
            chunk, size = [], 0
    yield chunk


def _scanning(rules: tuple[Rule, ...]) -> Callable[[pa.Array], Iterator[tuple[str, list[tuple[str, int, int]]]]]:
    """A function from a batch of texts to each text with its secrets."""
    scanner = Scanner(rules)

    def scan(texts: pa.Array) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
        for chunk in _chunks([t or "" for t in texts.to_pylist()]):
            yield from zip(chunk, scanner.spans(chunk))

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add secrets to ``docs`` (text): an array of kind, start and end; a column of that name is replaced."""

    def start():
        scan = _scanning(rules)
        return lambda texts: [([{"kind": k, "start": a, "end": b} for k, a, b in own],) for _, own in scan(texts)]

    return add_columns(docs, "text", "secrets array<struct<kind:string,start:long,end:long>>", start)


def masked(text: str, secrets: list[tuple[str, int, int]]) -> str:
    """``text`` with the kind of each secret in its place; one that lies inside another is masked with it."""
    parts, at = [], 0
    for kind, start, end in secrets:
        if end > at:
            parts += [text[at:start], f"[{kind}]"]
            at = end
    return "".join(parts) + text[at:]


def mask_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with the kind in brackets, like ``[hex]``, in place of each secret in text; other columns stay."""

    @F.arrow_udf("string")
    def mask(texts: pa.Array) -> pa.Array:
        found = [masked(text, own) for text, own in _scanning(rules)(texts)]
        return pa.array([m if known else None for m, known in zip(found, texts.is_valid().to_pylist())], pa.string())

    return docs.withColumn("text", mask(F.col("text")))
