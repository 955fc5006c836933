"""Credentials left in texts: known formats, and strings too random to be words.

Assignments to names such as `password`, cloud access keys and long hexadecimal
strings are found by pattern. Other keys have no format, only randomness. For
these, every unbroken string of 20 or more letters, digits and `+/_=-` is a
candidate:

1. A window of fixed width slides over each stretch of one character class
   (hexadecimal digits, letters and digits, base64 characters). The window's
   counts change by one character in and one out, and the Shannon entropy with
   them, so a string of any length takes one pass.
2. A stretch with a window above its class's limit is a secret. Windows must also
   mix letters with digits, which long words and paths rarely do.
3. An allow-list suppresses strings that look random and are public: UUIDs,
   digests and commits named as such, alphabets, placeholders, parts of URLs. It
   never removes what the patterns found.

Offsets are code points, end exclusive. Null and empty texts have no spans,
repeated rows are each scanned, and texts of any length are scanned whole.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from math import log2

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.workers import with_package

KINDS = ("assign", "access", "hex", "entropy")
Span = tuple[int, int, int]  # number of the kind, start, end

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# Only from the start of a stretch, so that short ones cost one look.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}+")
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")

WINDOW = 20
# For each character class: its stretches in a candidate, and the least entropy of a secret's window, in bits a character.
CLASSES = (
    (re.compile(r"[0-9a-fA-F]{20,}+"), 3.2),
    (re.compile(r"[A-Za-z0-9]{20,}+"), 3.8),
    (re.compile(r"[A-Za-z0-9+/_=-]{20,}+"), 3.9),
)
ALLOWED = (
    r"[0-9a-fA-F]{8}-(?:[0-9a-fA-F]{4}-){3}[0-9a-fA-F]{12}",  # UUID
    r"(?i:.*(?:example|sample|placeholder|changeme|your[_-]?(?:key|token|secret)).*)",
    r"(?i:.*(?:abcdefghij|0123456789|1234567890|qwertyuiop).*)",
)
# Words before a string that say that it is public.
PUBLIC = re.compile(r"(?i)(?:\b(?:sha-?(?:1|224|256|384|512)|md5|commit|checksum|digest|integrity|etag|revision|uuid|doi)\b[\"']?[\s:=#-]*|https?:(?://\S*)?)$")
CONTEXT_CHARS = 200

# The term of a character that occurs c times in a window.
TERMS = [0.0, *(c * log2(c) for c in range(1, WINDOW + 1))]


def base_spans(text: str) -> list[Span]:
    """Matches of the known formats, leftmost and without overlap for each kind."""
    found = [(0, m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    found += [(1, m.start(), m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 20]
    return found + [(2, m.start(), m.end()) for m in HEX.finditer(text)]


def highest_entropy(string: str, window: int = WINDOW) -> float:
    """The greatest Shannon entropy of a window that holds letters and digits, in bits a character; 0 without one."""
    counts: dict[str, int] = {}
    total, digits, best = 0.0, 0, 0.0
    for i, c in enumerate(string):
        n = counts.get(c, 0)
        total += TERMS[n + 1] - TERMS[n]
        counts[c] = n + 1
        digits += c.isdigit()
        if i + 1 < window:
            continue
        if 0 < digits < window:
            best = max(best, log2(window) - total / window)
        gone = string[i + 1 - window]
        n = counts[gone]
        total += TERMS[n - 1] - TERMS[n]
        counts[gone] = n - 1
        digits -= gone.isdigit()
    return best


def random_spans(text: str, base: list[Span], allowed: re.Pattern) -> list[Span]:
    """Candidates with a window of high entropy that no known format covers and nothing allows."""
    found, taken = [], sorted((s, e) for _, s, e in base)
    reach, furthest = [], 0
    for _, e in taken:
        reach.append(furthest := max(furthest, e))
    for m in CANDIDATE.finditer(text):
        i = bisect_left(taken, (m.end(), 0))
        if i and reach[i - 1] > m.start() or allowed.fullmatch(m[0]):
            continue
        if any(highest_entropy(part) >= limit for pattern, limit in CLASSES for part in pattern.findall(m[0])):
            if not PUBLIC.search(text, max(0, m.start() - CONTEXT_CHARS), m.start()):
                found.append((3, m.start(), m.end()))
    return found


SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_secrets(docs: DataFrame, allowed: Iterable[str] = ALLOWED) -> DataFrame:
    """(doc_id, base, added) for each row of `docs` (doc_id, text), spans by start, then kind; `allowed` are patterns of whole strings."""
    suppressed = "|".join(f"(?:{x})" for x in allowed) or "(?!)"

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pattern = re.compile(suppressed)
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in sorted(spans, key=lambda x: (x[1], x[0]))]
        for batch in batches:
            base, added = [], []
            for text in batch.column(1).to_pylist():
                own = base_spans(text or "")
                base.append(named(own))
                added.append(named(random_spans(text or "", own, pattern)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, SPAN_TYPE), pa.array(added, SPAN_TYPE)], ["doc_id", "base", "added"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(with_package).mapInArrow(scan, f"doc_id long, base {SPANS}, added {SPANS}")
