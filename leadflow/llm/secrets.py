"""Finds secrets with regular expressions behind a trigram index.

From each rule's pattern a Boolean query over trigrams is derived: what three-letter sequences any match
must contain. Texts are indexed batch by batch: one pass over the bytes gives the postings of all
trigrams that some rule asks for; intersected and united they leave the candidates, and only those are
searched with the pattern. A rule without mandatory trigrams, like the one for long hexadecimal strings,
searches every text. Nothing is missed: the query is a necessary condition of the pattern.

Spans are in code points, end exclusive. An empty or null text has none.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import product
from re import _constants as op
from re import _parser as parser

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from leadflow.llm.columns import in_chunks, read_documents, with_text_columns


@dataclass(frozen=True)
class Rule:
    """A pattern, and how long one group of a match must be. Matches are sought left to right without
    overlap before the short ones are dropped."""

    kind: str
    pattern: str
    ignore_case: bool = False
    group: int = 0
    least: int = 0  # characters of the group

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
#: What stands between the lines of a key: white space, also escaped, and signs of quotes, comments and patches.
GAP = r"""(?:[\s"'>,#*|+-]|\\+[nrt])"""
#: A key goes on to its END line. Without one, it goes on through header fields and long runs of base64, and one
#: more run right after them, which may be short. Header fields can be read in one way only, so that no text takes long.
KEY_BODY = (r"(?:(?:(?!-----BEGIN\x20)[\s\S])*?-----END\x20[A-Z\x20]*PRIVATE\x20KEY-----"
            rf"|(?:{GAP}++[A-Z][A-Za-z-]*+:\x20?+[^\s\\]++)*+(?:{GAP}*[A-Za-z0-9+/]{{16,}}={{0,2}})+"
            r"""(?:(?:\r?\n|\\n|\x20)[\x20\t"'>,#*|+-]*[A-Za-z0-9+/]+={0,2})?)?""")
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----" + KEY_BODY),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("payment", r"[sr]k_live_[0-9A-Za-z]{16,}"),
    Rule("web_token", r"eyJ[0-9A-Za-z_-]{8,}\.eyJ[0-9A-Za-z_-]{8,}\.[0-9A-Za-z_-]{8,}"),
)
RULES = BASE_RULES + MORE_RULES

#: Any of these sets must be present as a whole; an empty set asks for nothing.
Query = frozenset[frozenset[str]]
ANYTHING: Query = frozenset([frozenset()])
#: Longer lists of alternatives are given up, which only lets more candidates through.
MOST_CHOICES = 64


def _trigrams(strings: Iterable[str]) -> Query:
    return _shortest({frozenset(s[i:i + 3] for i in range(len(s) - 2)) for s in strings})


def _shortest(choices: Iterable[frozenset[str]]) -> Query:
    choices = set(choices)
    return frozenset(c for c in choices if not any(d < c for d in choices))


def _both(a: Query, b: Query) -> Query:
    if len(a) * len(b) > MOST_CHOICES:
        return min(a, b, key=len) if ANYTHING not in (a, b) else a if b == ANYTHING else b
    return _shortest(x | y for x, y in product(a, b))


def _strings(item) -> set[str] | None:
    """All strings that one parsed element can match, if they are few."""
    kind, value = item
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN and all(k is op.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}
    if kind is op.SUBPATTERN:
        return _all_strings(value[-1])
    if kind is op.BRANCH:
        each = [_all_strings(b) for b in value[1]]
        return None if None in each else set().union(*each)
    if kind is op.MAX_REPEAT and value[1] <= 3:
        one = _all_strings(value[2])
        if one is not None and len(one) ** value[1] <= MOST_CHOICES:
            return {"".join(p) for n in range(value[0], value[1] + 1) for p in product(one, repeat=n)}
    return None


def _all_strings(sequence) -> set[str] | None:
    out = {""}
    for item in sequence:
        more = _strings(item)
        if more is None or len(out) * len(more) > MOST_CHOICES:
            return None
        out = {a + b for a, b in product(out, more)}
    return out


def _needs(sequence) -> Query:
    """The query of a sequence of parsed elements: runs of known strings, and what others need inside."""
    query, run = ANYTHING, {""}
    for item in sequence:
        strings = _strings(item)
        if strings is not None and len(run) * len(strings) <= MOST_CHOICES:
            run = {a + b for a, b in product(run, strings)}
            continue
        query, run = _both(query, _trigrams(run)), strings or {""}
        kind, value = item
        if strings is None and kind is op.SUBPATTERN:
            query = _both(query, _needs(value[-1]))
        elif strings is None and kind is op.BRANCH:
            query = _both(query, _shortest(c for b in value[1] for c in _needs(b)))
        elif strings is None and kind is op.MAX_REPEAT and value[0]:
            query = _both(query, _needs(value[2]))
    return _both(query, _trigrams(run))


def trigram_query(rule: Rule) -> Query:
    """In lower case, which the index is in too."""
    return _needs(parser.parse(rule.pattern))


LOWER = np.arange(256, dtype=np.uint32)
LOWER[65:91] += 32


class TrigramIndex:
    """Postings of the wanted trigrams over one batch of texts."""

    def __init__(self, wanted: Iterable[str]):
        self.codes = {int.from_bytes(t.encode("latin-1"), "little"): t for t in wanted}
        self.is_wanted = np.zeros(1 << 24, bool)
        self.is_wanted[list(self.codes)] = True

    def postings(self, texts: list[bytes]) -> dict[str, set[int]]:
        data = LOWER[np.frombuffer(b"\n\n".join(texts) + b"\n\n", np.uint8)]
        codes = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
        at = np.flatnonzero(self.is_wanted[codes])
        ends = np.cumsum([len(t) + 2 for t in texts])
        found = np.unique(np.searchsorted(ends, at, "right") << 24 | codes[at])
        out: dict[str, set[int]] = {t: set() for t in self.codes.values()}
        for x in found.tolist():
            out[self.codes[x & 0xFFFFFF]].add(x >> 24)
        return out


#: kind, start, end
Span = tuple[str, int, int]


def secret_finder(rules: tuple[Rule, ...] = RULES) -> Callable[[list[str]], list[list[Span]]]:
    """Finds the spans of each text of a batch, ordered by start, then by the order of the rules."""
    plans = [(r, r.compiled(), trigram_query(r)) for r in rules]
    index = TrigramIndex({t for _, _, q in plans for c in q for t in c})

    def find(texts: list[str]) -> list[list[Span]]:
        return [spans for chunk in in_chunks(texts) for spans in find_in_chunk(chunk)]

    def find_in_chunk(texts: list[str]) -> list[list[Span]]:
        postings = index.postings([t.encode("utf-8", "surrogatepass") for t in texts])
        found: list[list[tuple[int, int, str, int]]] = [[] for _ in texts]
        for order, (rule, pattern, query) in enumerate(plans):
            candidates = range(len(texts)) if frozenset() in query else set().union(
                *(set.intersection(*(postings[t] for t in c)) for c in query))
            for k in candidates:
                for m in pattern.finditer(texts[k]):
                    if m.end(rule.group) - m.start(rule.group) >= rule.least:
                        found[k].append((m.start(), order, rule.kind, m.end()))
        return [[(kind, start, end) for start, _, kind, end in sorted(f)] for f in found]

    return find


def redacted(text: str, spans: list[Span], mark: str = "[secret]") -> str:
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join([*out, text[done:]])


def redact_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by a mark; a null text becomes empty."""
    def prepare():
        find = secret_finder(rules)
        return lambda texts: [[redacted(t, s) for t, s in zip(texts, find(texts))]]

    return with_text_columns(docs, f"`{text_col}` string", prepare, text_col).select(*docs.columns)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Per document the counts of the base kinds, their digest, and all spans as ``kind:start:end``."""
    base = [r.kind for r in BASE_RULES]

    def prepare():
        find = secret_finder(rules)

        def compute(texts):
            spans = find(texts)
            told = [[",".join(f"{k}:{a}:{b}" for k, a, b in s if only is None or k in only) for s in spans]
                    for only in (base, None)]
            return [*([sum(k == kind for k, _, _ in s) for s in spans] for kind in base),
                    [hashlib.sha256(t.encode()).hexdigest() for t in told[0]], told[1]]
        return compute

    return with_text_columns(docs, "n_assign long, n_access long, n_hex long, base_sha256 string, spans string",
                             prepare, keep=["doc_id"])


def scan_document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the secrets in its text."""
    return scan_secrets(read_documents(spark, data_dir, "doc_id", "text"))
