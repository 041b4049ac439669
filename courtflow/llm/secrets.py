"""Find credentials in texts: regular expressions behind a trigram index.

Every text that a rule's expression matches must hold certain trigrams.  They
are derived from the expression as a Boolean query.  The texts of a partition
are indexed in segments of a few megabytes: an inverted index maps each trigram
that a rule asks for to the texts that hold it.  Intersecting and uniting the
postings gives the candidates, and only these are searched.  Rules without
mandatory trigrams search every text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEGMENT = 4 << 20
STRINGS = 64
SPANS = "array<struct<kind:string,start:long,end:long>>"


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count if the text of ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    ignore_case: bool = False

    def compiled(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))


RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("bearer", r"Bearer\x20+[A-Za-z0-9._~+/-]{20,}"),
)
BASE = ("assign", "access", "hex")


def _all_of(strings: set[str]) -> tuple | None:
    """Query for "one of these strings occurs"; None if one is too short to tell."""
    if any(len(s) < 3 for s in strings):
        return None
    return ("or", [("and", sorted({s[i:i + 3] for i in range(len(s) - 2)})) for s in sorted(strings)])


def _strings(parsed) -> set[str] | None:
    """All strings that a part of an expression can match, if they are few."""
    found = {""}
    for op, value in parsed:
        if op is kinds.LITERAL:
            more = {chr(value)}
        elif op is kinds.IN and all(o is kinds.LITERAL for o, _ in value):
            more = {chr(v) for _, v in value}
        elif op is kinds.SUBPATTERN:
            more = _strings(value[3])
        elif op is kinds.BRANCH:
            parts = [_strings(p) for p in value[1]]
            more = None if None in parts else set().union(*parts)
        elif op is kinds.MAX_REPEAT and value[1] == 1:
            more = _strings(value[2])
            more = more and more | ({""} if value[0] == 0 else set())
        else:
            more = None
        if more is None or len(found) * len(more) > STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(parsed) -> tuple:
    """Boolean query over lower-case trigrams that every text with a match satisfies."""
    needs, so_far = [], {""}
    for item in parsed:
        more = _strings([item])
        if more is not None and len(so_far) * len(more) <= STRINGS:
            so_far = {(a + b).lower() for a in so_far for b in more}
            continue
        needs.append(_all_of(so_far))
        so_far = {""}
        op, value = item
        if op is kinds.SUBPATTERN:
            needs.append(trigram_query(value[3]))
        elif op is kinds.MAX_REPEAT and value[0] > 0:
            needs.append(trigram_query(value[2]))
        elif op is kinds.BRANCH:
            needs.append(("or", [trigram_query(p) for p in value[1]]))
    needs.append(_all_of(so_far))
    return ("and", [n for n in needs if n and n != ("and", [])])


def _trigrams(query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def index(texts: list[bytes], wanted: set[str]) -> dict[str, np.ndarray]:
    """Inverted index of lower-cased texts: for each wanted trigram, which texts hold it."""
    ends = np.cumsum([len(t) + 2 for t in texts])
    data = np.frombuffer(b"\0\0".join([*texts, b""]), np.uint8).astype(np.uint32)
    codes = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    names = {int.from_bytes(t.encode(), "big"): t for t in wanted}
    asked = np.zeros(1 << 24, bool)
    asked[list(names)] = True
    at = np.flatnonzero(asked[codes])
    holds = {t: np.zeros(len(texts), bool) for t in wanted}
    owner = np.searchsorted(ends, at, "right")
    for code in np.unique(codes[at]):
        holds[names[int(code)]][owner[codes[at] == code]] = True
    return holds


def candidates(query, postings: dict[str, np.ndarray], count: int) -> np.ndarray:
    """Which texts satisfy a query; an empty "and" holds for all of them."""
    if isinstance(query, str):
        return postings[query]
    how, parts = query
    start = np.full(count, how == "and")
    return (np.logical_and if how == "and" else np.logical_or).reduce([start, *(candidates(p, postings, count) for p in parts)])


def _segments(texts: list[str]) -> Iterator[list[str]]:
    part, size = [], 0
    for text in texts:
        part.append(text)
        size += len(text)
        if size >= SEGMENT:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, secrets): every match in each whole text as (kind, start, end), in code points.

    Matches of one kind never overlap; they are ordered by start, then as the
    rules are listed.  A null text counts as empty.  Repeated rows stay.
    """
    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for rule in rules:
            query = trigram_query(parser.parse(rule.pattern, re.ASCII))
            if any(not t.isascii() for t in _trigrams(query)):
                query = ("and", [])  # the index holds bytes
            ready.append((rule, rule.compiled(), query))
        wanted = set().union(*(_trigrams(query) for _, _, query in ready))
        for batch in batches:
            found = []
            for texts in _segments([t or "" for t in batch.column("text").to_pylist()]):
                postings = index([t.encode().lower() for t in texts], wanted)
                spans = [[] for _ in texts]
                for order, (rule, pattern, query) in enumerate(ready):
                    for i in np.flatnonzero(candidates(query, postings, len(texts))):
                        spans[i] += [(m.start(), order, rule.kind, m.end()) for m in pattern.finditer(texts[i])
                                     if m.end(rule.group) - m.start(rule.group) >= rule.least]
                found += [[{"kind": k, "start": s, "end": e} for s, _, k, e in sorted(x)] for x in spans]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, kind)], ["doc_id", "secrets"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, f"doc_id long, secrets {SPANS}")


def scan_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the basic kinds, and all spans as text."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*BASE))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"))
