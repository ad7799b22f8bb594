"""Finding credentials in texts by rules, without running every rule on every text.

A rule is a regular expression. What it can't match without is derived from it once, as a Boolean query over
trigrams: one of these groups of three-byte strings, and one of those. Each batch of texts gets an inverted
index of the trigrams that any rule asks for. Intersected and joined postings name the few texts that a rule
is then run on. A rule without such trigrams, like a run of hexadecimal digits, is run on all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_parser

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from refinery.llm.words import text_slices

#: One of these must be in a text; each is a group of trigrams that must all be there.
Clause = frozenset[frozenset[bytes]]
#: Texts that a part of a rule can stand for, before it counts as anything.
_MOST_TEXTS = 64
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern and the least length of a match, or of its group ``measured``.

    Matches are taken from left to right without overlap; too short ones are then left out.
    """

    kind: str
    pattern: str
    least: int = 0
    measured: int = 0
    any_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))


#: Secrets that are plain from their names or shapes.
BASE_RULES = (
    SecretRule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, any_case=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: Formats that widely used services document for their keys.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN (?:[A-Z]+ )*PRIVATE KEY-----"),
    SecretRule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("payment", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
    SecretRule("address", r"[a-z][a-z0-9+.-]*://[^\s/:@]+:[^\s/:@]+@"),
)


def _trigrams(text: bytes) -> frozenset[bytes]:
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def _clause(texts: set[bytes]) -> list[Clause]:
    """What follows from one of these texts being there: nothing if one is too short for a trigram."""
    groups = {_trigrams(t) for t in texts}
    if frozenset() in groups:
        return []
    return [frozenset(g for g in groups if not any(other < g for other in groups))]


def _letters(members: list) -> set[bytes] | None:
    """The characters of a class, in lower case, or None if they are many or not all plain."""
    found: set[int] = set()
    for op, value in members:
        if op is ops.LITERAL:
            found.add(value)
        elif op is ops.RANGE and value[1] - value[0] < 8:
            found.update(range(value[0], value[1] + 1))
        else:
            return None
    return {bytes([_FOLD[c]]) for c in found} if found and max(found) < 128 and len(found) <= 8 else None


def _derive(parsed) -> tuple[set[bytes] | None, list[Clause]]:
    """All texts that a part of a pattern can match, if they are few, and the clauses it needs otherwise."""
    texts: set[bytes] = {b""}
    clauses: list[Clause] = []
    whole = True
    for op, value in parsed:
        part: set[bytes] | None = None
        inner: list[Clause] = []
        if op is ops.LITERAL:
            part = _letters([(op, value)])
        elif op is ops.IN:
            part = _letters(value)
        elif op is ops.AT:
            part = {b""}
        elif op is ops.SUBPATTERN:
            part, inner = _derive(value[3])
        elif op is ops.BRANCH:
            branches = [_derive(b) for b in value[1]]
            if all(t is not None for t, _ in branches):
                part = set().union(*(t for t, _ in branches))
            else:
                # Each branch gives one clause, if it has any; one of all their groups must be there.
                own = [(_clause(t) if t is not None else c)[:1] for t, c in branches]
                inner = [frozenset().union(*(c[0] for c in own))] if all(own) else []
        elif op in (ops.MAX_REPEAT, ops.MIN_REPEAT):
            least, most, repeated = value
            once, needed = _derive(repeated)
            if once is not None and (least, most) == (0, 1):
                part = once | {b""}
            elif least:
                inner = needed if once is None else _clause(once)
        if part is not None and len(texts) * len(part) <= _MOST_TEXTS:
            texts = {a + b for a in texts for b in part}
            continue
        clauses += _clause(texts) + inner + (_clause(part) if part is not None else [])
        texts, whole = {b""}, False
    return (texts, []) if whole else (None, clauses + _clause(texts))


def trigram_query(pattern: str) -> list[Clause]:
    """Clauses that all hold for a text with a match of the pattern, in lower-cased bytes; none if nothing is sure."""
    texts, clauses = _derive(regex_parser.parse(pattern))
    return clauses if texts is None else _clause(texts)


class TrigramIndex:
    """The rows of some texts that hold each of the wanted trigrams, A-Z counted as a-z."""

    def __init__(self, texts: pa.Array, wanted: np.ndarray):
        """``wanted`` has a place for each number of three bytes: whether any rule asks for it."""
        texts = texts.cast(pa.large_binary())
        self.rows = len(texts)
        _, offsets, data = texts.buffers()
        at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + self.rows + 1] if self.rows else np.zeros(1, np.int64)
        body = _FOLD[np.frombuffer(data, np.uint8)[at[0] : at[-1]]].astype(np.uint32) if at[-1] > at[0] else np.zeros(0, np.uint32)
        codes = body[:-2] << 16 | body[1:-1] << 8 | body[2:]
        hits = np.flatnonzero(wanted[codes])
        first = np.searchsorted(at - at[0], hits, side="right") - 1
        inside = hits + 3 <= (at - at[0])[first + 1]
        both = np.unique(codes[hits[inside]].astype(np.int64) << 32 | first[inside])
        trigrams, begins = np.unique(both >> 32, return_index=True)
        self.postings = {int(t): rows for t, rows in zip(trigrams, np.split(both & 0xFFFFFFFF, begins[1:]), strict=True)} if len(both) else {}

    def _all(self, group: frozenset[bytes]) -> np.ndarray:
        none = np.zeros(0, np.int64)
        lists = sorted((self.postings.get(int.from_bytes(t), none) for t in group), key=len)
        found = lists[0]
        for rows in lists[1:]:
            found = np.intersect1d(found, rows, assume_unique=True)
        return found

    def candidates(self, query: list[Clause]) -> np.ndarray:
        """The rows that a query leaves; all of them for a query without clauses."""
        found = np.arange(self.rows)
        for clause in query:
            found = np.intersect1d(found, np.concatenate([self._all(g) for g in clause]))
        return found


def wanted_trigrams(queries: Sequence[list[Clause]]) -> np.ndarray:
    wanted = np.zeros(1 << 24, bool)
    wanted[[int.from_bytes(t) for query in queries for clause in query for group in clause for t in group]] = True
    return wanted


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + SERVICE_RULES, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's id and ``secrets``: the kind, start and end of every match, in characters.

    They are ordered by start and then as the rules are. Spans of different rules may overlap. A null text is
    empty and has none. One row comes back for each input row, with no other input column.
    """
    rules = tuple(rules)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        patterns = [r.compiled() for r in rules]
        queries = [trigram_query(r.pattern) for r in rules]
        wanted = wanted_trigrams(queries)
        kind = pa.list_(pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}))
        for batch in text_slices(batches):
            texts = pc.fill_null(batch.column("text"), "")
            index = TrigramIndex(texts, wanted)
            chosen = [index.candidates(q) for q in queries]
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(batch))]
            for row in np.unique(np.concatenate(chosen)).tolist() if chosen else []:
                text = texts[row].as_py()
                for place, (rule, pattern, rows) in enumerate(zip(rules, patterns, chosen, strict=True)):
                    if (at := np.searchsorted(rows, row)) < len(rows) and rows[at] == row:
                        for m in pattern.finditer(text):
                            if m.end(rule.measured) - m.start(rule.measured) >= rule.least:
                                found[row].append((m.start(), place, m.end()))
            secrets = [[{"kind": rules[p].kind, "start": a, "end": b} for a, p, b in sorted(spans)] for spans in found]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(secrets, kind)], names=["id", "secrets"])

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(scan, f"id {kind}, secrets array<struct<kind: string, start: long, end: long>>").withColumnRenamed("id", id_column)
