"""Personal data in texts, found by weak supervision.

Spans that match the basic patterns for e-mail addresses, IP addresses, payment
cards and phone numbers (and pass their checks) always count. Those patterns
take the longest stretch they can, so two numbers side by side hide each other,
and they miss unusual spellings. Narrower candidates find such cases, and no one
labels them by hand. Instead:

1. Three labelers vote on every candidate, for, against or not at all: a strict
   format (regular expression), lists of known values (gazetteer: top-level
   domains, card issuers, calling codes, private networks) and the words around
   it (context).
2. Expectation-maximisation estimates from the votes alone how reliable each
   labeler is for each kind, and with that how likely each candidate is real.
3. A logistic classifier is trained on those probabilities, with the votes and
   the shape of the span as features. It decides which candidates are added.

Both steps see every candidate of the corpus, as counts of each combination of
votes and shape, of which there are few. Offsets are code points, end exclusive.
Null and empty texts have no spans; repeated rows are each scanned.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.workers import with_package

KINDS = ("email", "ip", "card", "phone")
NATIONAL_GROUP = len(KINDS)
Span = tuple[int, int, int]  # number of the kind, start, end

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Possessive, and not begun inside a number, so that no text takes quadratic time.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# Candidates: numbers in their usual grouping, and addresses written out.
CANDIDATES = (
    (0, re.compile(r"(?<![\w.%+-])[\w.%+-]{1,64}+ ?[\[({] ?(?:at|AT|@) ?[\])}] ?[\w-]{1,63}+(?: ?(?:[\[({] ?(?:dot|DOT|\.) ?[\])}]|\.) ?[\w-]{2,63}+){1,4}")),
    (1, re.compile(r"(?<![\w.])(?:[0-9]{1,3}\[?\.\]?){3}[0-9]{1,3}(?![\w])")),
    (2, re.compile(r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])")),
    (3, re.compile(r"(?:(?<![\w+])(?:\+[0-9]{1,3}[ .-]?|1[ .-]))?(?:\([0-9]{2,4}\)|(?<![0-9])[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])")),
)
STRICT = (
    re.compile(r"[\w.%+-]+ ?[\[({] ?(?:at|AT|@) ?[\])}] ?[\w-]+(?: ?[\[({] ?(?:dot|DOT|\.) ?[\])}] ?[\w-]+)+"),
    re.compile(r"(?:(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.|$)){4}"),
    re.compile(r"[0-9]{16}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
    re.compile(r"\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?[ .-]?[0-9]{3,4}[ .-][0-9]{4}"),
)
TOP_LEVEL_DOMAINS = frozenset("com org net edu gov io info biz co uk de fr es it nl eu us ca au ch at be pt pl se no dk fi ie in jp cn br mx".split())
# First digits of cards, of networks that no person's device is reached by, and of calls from abroad.
CARD_ISSUERS = ("4", "51", "52", "53", "54", "55", "22", "23", "24", "25", "26", "27", "35", "36", "38", "60", "62", "64", "65")
PRIVATE_NETWORKS = ("0.", "10.", "127.", "169.254.", "192.168.", "224.", "255.")
CALLING_CODES = ("1", "7", "2", "3", "4", "5", "6", "8", "9")
# Phone numbers as written within a country: three, three and four digits, a trunk prefix of 0 and two groups, or three groups of three.
NATIONAL = re.compile(r"(?:1[ .-])?(?:\([0-9]{3}\)|[0-9]{3})[ .-]?[0-9]{3}[ .-][0-9]{4}|(?:\(0[0-9]{1,3}\)|0[0-9]{1,3})[ .-]?[0-9]{3,4}[ .-][0-9]{3,4}|[6-9][0-9]{2}([ .-])[0-9]{3}\1[0-9]{3}")
# Their digits: an area code of North America, or a trunk prefix.
AREA_CODES = re.compile(r"1?[2-9](?!11)[0-9]{9}|0[1-9][0-9]{7,9}")
CUES = (
    re.compile(r"(?i)\b(?:e-?mail|mail|contact|write|correo|courriel|kontakt)\b"),
    re.compile(r"(?i)\b(?:ip|address|host|server|login|client|visitor|adresse)\b"),
    re.compile(r"(?i)\b(?:card|visa|mastercard|credit|debit|payment|karte|carte|tarjeta)\b"),
    re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono|whatsapp|sms)\b"),
)
# A cue that names the number itself: only short words such as "me at" stand between the two.
CALLED = re.compile(r"(?i)\b(?:phone|tel|call|mobile|fax|telefon|téléphone|teléfono|whatsapp|sms)\b(?:\W+\w{1,3}){0,2}\W*$")
# Three groups of four digits are a part of a card number, or years. Amounts are written in groups of three too.
FOURS = re.compile(r"[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}")
AMOUNT = re.compile(r"[1-9][0-9]{0,2}([ .])[0-9]{3}\1[0-9]{3}")
OTHER_NUMBERS = re.compile(r"(?i)\b(?:version|release|isbn|issn|order|invoice|serial|part|section|chapter|doi)\b\W*$")
# What shows that a number goes on before or behind a span.
LONGER_BEFORE, LONGER_AFTER = re.compile(r"(?:[A-Za-z0-9_+]|[0-9][.-])$"), re.compile(r"[.-]?[0-9]")
CONTEXT_CHARS = 40


def luhn(digits: str) -> bool:
    """Whether a card number's check digit fits."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) << (i & 1)
        total += d - 9 if d > 9 else d
    return total % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def base_spans(text: str) -> list[Span]:
    """Matches of the basic patterns that pass their checks, leftmost and without overlap for each kind."""
    found: list[Span] = []
    at, free = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in LOCAL:
            begin -= 1
        if begin < at and (m := DOMAIN.match(text, at + 1)):
            found.append((0, begin, m.end()))
            free = m.end()
        else:
            free = at + 1
        at = text.find("@", free)
    for m in IP.finditer(text):
        if all(len(x) <= 3 and int(x or 0) <= 255 for x in (part.lstrip("0") for part in m[0].split("."))):
            found.append((1, m.start(), m.end()))
    for m in CARD.finditer(text):
        if 16 <= len(digits := _digits(m[0])) <= 19 and luhn(digits):
            found.append((2, m.start(), m.end()))
    if "+" in text:
        for m in PHONE.finditer(text):
            if 8 <= len(_digits(m[0])) <= 15:
                found.append((3, m.start(), m.end()))
    return found


def _vote(yes: bool, no: bool) -> int:
    return int(yes) - int(no and not yes)


def _around(text: str, start: int, end: int) -> tuple[str, str]:
    return text[max(0, start - CONTEXT_CHARS) : start], text[end : end + CONTEXT_CHARS // 2]


def _other_number(text: str, start: int, end: int) -> bool:
    """Whether digits without a + are a piece of something longer, an address, an amount or named as another number."""
    before, after = _around(text, start, end)
    longer = text[start] != "(" and LONGER_BEFORE.search(before) or LONGER_AFTER.match(after)
    own = text[start:end]
    amount = AMOUNT.fullmatch(own) and not CALLED.search(before)
    return bool(longer or amount or FOURS.fullmatch(own) or STRICT[1].fullmatch(own) or OTHER_NUMBERS.search(before))


def _ballot(text: str, span: Span) -> tuple[int, tuple[int, ...]]:
    """(group, votes): phone numbers without a calling code are judged apart, since other formats tell them."""
    return NATIONAL_GROUP if span[0] == 3 and text[span[1]] != "+" else span[0], votes(text, span)


def votes(text: str, span: Span) -> tuple[int, ...]:
    """The votes of format, gazetteer and context, then the shape: many digits, separators."""
    kind, start, end = span
    own = text[start:end]
    digits = _digits(own)
    strict = _vote(bool(STRICT[kind].fullmatch(own)), True)
    if kind == 0:
        known = _vote(re.split(r"[^\w-]+", own.rstrip(")]}"))[-1].lower() in TOP_LEVEL_DOMAINS, True)
    elif kind == 1:
        known = _vote(False, own.startswith(PRIVATE_NETWORKS))
    elif kind == 2:
        known = _vote(own.startswith(CARD_ISSUERS), True)
    else:
        known = _vote(digits.startswith(CALLING_CODES), False)
    before, after = _around(text, start, end)
    context = _vote(bool(CUES[kind].search(before) or CUES[kind].search(after)), bool(OTHER_NUMBERS.search(before)))
    if kind == 3 and own[0] != "+":
        strict = _vote(bool(NATIONAL.fullmatch(own)), True)
        known = _vote(bool(AREA_CODES.fullmatch(digits)), True)
        context = _vote(bool(CALLED.search(before)), True)
    return strict, known, context, int(len(digits) > 10), int(len(own) > len(digits))


def candidates(text: str, base: list[Span]) -> list[tuple[Span, bool]]:
    """(span, whether a basic pattern covers it) for every candidate, leftmost and without overlap for each kind."""
    out = []
    for kind, pattern in CANDIDATES:
        taken = [(s, e) for k, s, e in base if k == kind]
        for m in pattern.finditer(text):
            if kind == 2 and not luhn(_digits(m[0])):
                continue  # no card has such a number
            if kind == 3 and m[0][0] != "+" and _other_number(text, m.start(), m.end()):
                continue
            i = bisect_left(taken, (m.end(), 0))
            out.append(((kind, m.start(), m.end()), i > 0 and taken[i - 1][1] > m.start()))
    return out


def vote_counts(docs: DataFrame) -> DataFrame:
    """(kind, votes, n): how many candidates of the whole corpus have each combination."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for text in filter(None, batch.column(0).to_pylist()):
                seen.update(_ballot(text, span) for span, _ in candidates(text, []))
        kinds, combinations = zip(*seen) if seen else ((), ())
        yield pa.RecordBatch.from_arrays(
            [pa.array(kinds, pa.int32()), pa.array(combinations, pa.list_(pa.int32())), pa.array(seen.values(), pa.int64())], ["kind", "votes", "n"]
        )

    return docs.select("text").transform(with_package).mapInArrow(count, "kind int, votes array<int>, n long").groupBy("kind", "votes").agg(F.sum("n").alias("n"))


def reliabilities(ballots: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over votes of -1, 0 or 1.

    Returns how likely each row of `ballots` is real, and for each labeler how
    likely it votes -1, 0 and 1 on false and on real spans. Starts from the
    majority; one imagined vote of each sort keeps every estimate off 0 and 1.
    """
    real = np.where(ballots.sum(1) > 0, 0.9, 0.1)
    chosen = ballots[:, :, None] == np.array([-1, 0, 1])
    for _ in range(rounds):
        weight = np.stack([(1 - real) * n, real * n])
        rates = np.einsum("cr,rlv->clv", weight, chosen) + np.array([[2, 1, 1], [1, 1, 2]])[:, None, :]
        rates = rates / rates.sum(2, keepdims=True)
        share = (weight.sum(1) + 1) / (weight.sum() + 2)
        logs = np.log(share) + np.einsum("clv,rlv->rc", np.log(rates), chosen)
        real = 1 / (1 + np.exp(np.clip(logs[:, 0] - logs[:, 1], -50, 50)))
    return real, rates


class SpanClassifier:
    """Logistic regression for each kind over votes and shape, from estimated probabilities."""

    def __init__(self, weights: dict[int, np.ndarray]):
        self.weights = weights

    @staticmethod
    def _features(combinations: np.ndarray) -> np.ndarray:
        votes = combinations[:, :3]
        return np.hstack([np.ones((len(combinations), 1)), votes == 1, votes == -1, combinations[:, 3:]]).astype(float)

    @classmethod
    def train(cls, rows: list[tuple[int, list[int], int]]) -> "SpanClassifier":
        weights = {}
        for kind in {k for k, _, _ in rows}:
            own = np.array([v for k, v, _ in rows if k == kind])
            n = np.array([c for k, _, c in rows if k == kind], float)
            real, _ = reliabilities(own[:, :3], n)
            x, w = cls._features(own), np.zeros(9)
            for _ in range(30):  # Newton steps with a small ridge
                p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
                hessian = (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.eye(9)
                w = w + np.clip(np.linalg.solve(hessian, x.T @ (n * (real - p)) - w), -2, 2)
            weights[kind] = w
        return cls(weights)

    def probability(self, kind: int, combination: tuple[int, ...]) -> float:
        if kind not in self.weights:
            return 0.0
        return float(1 / (1 + np.exp(-np.clip(self._features(np.array([combination])) @ self.weights[kind], -30, 30)[0])))


def train(docs: DataFrame) -> SpanClassifier:
    """A classifier from the votes on every candidate of `docs` (text)."""
    return SpanClassifier.train([tuple(r) for r in vote_counts(docs).collect()])  # at most a few hundred combinations


def find(text: str | None, model: SpanClassifier, known: dict, threshold: float = 0.5) -> tuple[list[Span], list[Span]]:
    """(basic spans, added spans) of a text, each ordered by kind and start; `known` keeps decisions."""
    if not text:
        return [], []
    base, added = base_spans(text), []
    for span, covered in candidates(text, base):
        if covered:
            continue
        key = _ballot(text, span)
        if key not in known:
            known[key] = model.probability(*key) >= threshold
        if known[key]:
            added.append(span)
    return base, added


SPANS = "array<struct<kind: string, start: int, end: int>>"
SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def find_spans(docs: DataFrame, model: SpanClassifier | None = None) -> DataFrame:
    """(doc_id, base, added) for each row of `docs` (doc_id, text)."""
    model = model or train(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        named = lambda spans: [{"kind": KINDS[k], "start": s, "end": e} for k, s, e in spans]
        for batch in batches:
            found = [find(x, model, known) for x in batch.column(1).to_pylist()]
            lists = [pa.array([named(x[i]) for x in found], SPAN_TYPE) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["doc_id", "base", "added"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(with_package).mapInArrow(scan, f"doc_id long, base {SPANS}, added {SPANS}")


def redact(docs: DataFrame, model: SpanClassifier | None = None) -> DataFrame:
    """`docs` with every span in `text` replaced by its kind in angle brackets; null texts stay null."""
    model = model or train(docs)

    def hide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            at, texts = batch.schema.get_field_index("text"), []
            for text in batch.column("text").to_pylist():
                parts, free = [], 0
                for start, end, kind in sorted((s, e, k) for spans in find(text, model, known) for k, s, e in spans):
                    if start >= free:
                        parts += [text[free:start], f"<{KINDS[kind].upper()}>"]
                    free = max(free, end)
                texts.append("".join(parts) + text[free:] if parts else text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.transform(with_package).mapInArrow(hide, docs.schema)
