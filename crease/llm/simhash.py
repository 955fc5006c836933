"""SimHash near-duplicates: documents whose fingerprints differ in few bits.

A fingerprint takes the majority of each bit over the hashes of the text's word
shingles, so texts that share most shingles get fingerprints a few bits apart.
Every pair within the radius is found:

1. Equal fingerprints become one node, named by the smallest doc_id.
2. The 64 bits are cut into six bands. Fingerprints at most four bits apart
   agree in two bands at least, so rows meet under each of the 15 pairs of
   bands and in no other place.
3. Where rows meet, they are compared bit-sliced: the k-th plane holds the k-th
   bit of 64 neighbours in one machine word, carry-save counters add up the
   differences of 64 pairs at once, and words whose pairs have all passed the
   radius are abandoned before the remaining planes.
4. Each task keeps a spanning set of the links it found, never all pairs, and
   the links are joined into components by repeated minimum labels.

A meeting place with more rows than `PLACE_ROWS` is cut into parts, and every
two parts are compared in a task of their own.

A text without words, or null, has fingerprint zero and links as any other.
Rows with equal doc_ids fall into one component only if their texts link them.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.llm.shared_files import stored
from crease.llm.workers import with_package

SHINGLE_WORDS = 4
RADIUS = 4
SEED = 42
BANDS = ((0, 11), (11, 11), (22, 11), (33, 11), (44, 10), (54, 10))
AGREEING = 2  # bands that must agree: len(BANDS) - RADIUS
PLACE_ROWS = 1 << 15
PARTS = 1024  # of the neighbours of a node
PLANES_AT_ONCE = 8
ROWS_AT_ONCE = 1 << 15
WORD = np.uint64(64)


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: a bit is set if over half the shingle hashes have it."""
    import xxhash

    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    line = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    k = min(words, len(tokens))
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(line[a:b], SEED) for a, b in zip(starts[: len(tokens) - k + 1].tolist(), ends[k - 1 :].tolist())),
        np.uint64, len(tokens) - k + 1,
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at : at + (1 << 16)].astype("<u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): the 64 bits as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(x, words) for x in batch.column(1).to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(with_package).mapInArrow(scan, "doc_id long, bits long")


def near_pairs(bits: np.ndarray, stops: np.ndarray, radius: int = RADIUS) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (i, j) of rows within `radius` bits, i < j < stops[i], in portions.

    Row i's partners are read 64 at a time from the planes, so one pass over a
    plane compares 64 pairs a row.
    """
    n = len(bits)
    padded = np.zeros(-(-n // 64) * 64 + 128, np.uint8)
    planes = []
    for k in range(64):
        padded[:n] = (bits >> np.uint64(k)) & np.uint64(1)
        planes.append(np.packbits(padded, bitorder="little").view("<u8"))
    first = np.arange(1, n + 1)
    live = np.flatnonzero(first < stops)
    while len(live):
        for at in range(0, len(live), ROWS_AT_ONCE):
            part = live[at : at + ROWS_AT_ONCE]
            yield from _compare(bits, planes, part, first[part], stops[part], radius)
        first += 64
        live = live[first[live] < stops[live]]


def _compare(bits, planes, rows, first, stops, radius) -> list[tuple[np.ndarray, np.ndarray]]:
    """One word of partners for each row: the 64 places from `first` on, cut at `stops`."""
    full = ~np.uint64(0)
    width = np.minimum(stops - first, 64).astype(np.uint64)
    over = np.where(width == WORD, np.uint64(0), full << (width % WORD))  # lanes behind the end count as passed
    # Counters of differences, one bit of the count a word: 1, 2 and 4.
    one, two, four = (np.zeros(len(rows), np.uint64) for _ in range(3))
    word, shift, own = first >> 6, (first & 63).astype(np.uint64), bits[rows]
    for k in range(64):
        plane = planes[k]
        lanes = (plane[word] >> shift) | np.where(shift == 0, np.uint64(0), plane[word + 1] << ((WORD - shift) % WORD))
        carry = lanes ^ (np.uint64(0) - ((own >> np.uint64(k)) & np.uint64(1)))
        one, carry = one ^ carry, one & carry
        two, carry = two ^ carry, two & carry
        four, carry = four ^ carry, four & carry
        over |= carry | _exceeds(one, two, four, radius)
        if k % PLANES_AT_ONCE == PLANES_AT_ONCE - 1:
            keep = over != full
            if not keep.all():
                rows, first, word, shift, own, over, one, two, four = (
                    x[keep] for x in (rows, first, word, shift, own, over, one, two, four)
                )
            if not len(rows):
                return []
    near = np.unpackbits((~over).astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    at, lane = np.nonzero(near)
    return [(rows[at], first[at] + lane)]


def _exceeds(one, two, four, radius: int) -> np.ndarray:
    """Lanes whose count, of 0 to 7, is over `radius`."""
    over = np.zeros_like(one)
    for count in range(radius + 1, 8):
        over |= (one if count & 1 else ~one) & (two if count & 2 else ~two) & (four if count & 4 else ~four)
    return over


class Groups:
    """Rows 0 to n-1 joined into groups, each named by its smallest row."""

    def __init__(self, n: int):
        self.low = np.arange(n)

    def join(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.low[a], self.low[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.low, np.maximum(x, y), np.minimum(x, y))
            while (self.low != (lower := self.low[self.low])).any():
                self.low = lower


def _places(nodes: DataFrame) -> DataFrame:
    """Every node once under each pair of bands, keyed by the pair's number and the bits in it."""
    keys = []
    for number, chosen in enumerate(itertools.combinations(BANDS, AGREEING)):
        key = F.lit(number).cast("long")
        for low, width in chosen:
            part = F.shiftrightunsigned("bits", low).bitwiseAND(F.lit((1 << width) - 1).cast("long"))
            key = F.shiftleft(key, width).bitwiseOR(part)
        keys.append(key)
    return nodes.select(F.explode(F.array(*keys)).alias("place"), "node", "bits")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(node, bits, end of the row's run) for whole runs of one (place, part); input is sorted by both."""
    held = None
    for batch in itertools.chain(batches, [None]):
        if batch is not None and batch.num_rows:
            new = [c.to_numpy() for c in batch.columns]
            held = new if held is None else [np.concatenate(x) for x in zip(held, new)]
        if held is None or not len(held[0]):
            continue
        place, part, node, bits = held
        begins = np.flatnonzero((place[1:] != place[:-1]) | (part[1:] != part[:-1])) + 1
        cut = len(place) if batch is None else begins[-1] if len(begins) else 0
        if cut:
            edges = np.concatenate([[0], begins[begins < cut], [cut]])
            yield node[:cut], bits[:cut], np.repeat(edges[1:], np.diff(edges))
            held = [x[cut:] for x in held]


def links(nodes: DataFrame, radius: int = RADIUS, place_rows: int = PLACE_ROWS) -> DataFrame:
    """Links (node, low) that reach whatever the pairs of `nodes` (node, bits) within `radius`, at most `RADIUS`, reach."""
    if radius > RADIUS:
        raise ValueError(f"the bands find every pair up to {RADIUS} bits apart, not {radius}")
    rows = _places(nodes).groupBy("place").agg(F.count("*").alias("rows"))
    # Stored, so that Spark knows its size: no row unless a place is over the limit.
    large = stored(rows.where(F.col("rows") > place_rows).select("place", F.ceil(F.col("rows") / place_rows).alias("parts")), "large-places")
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    # A part meets every part once: two parts share the task numbered by both.
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda x: F.least(x, own) * F.col("parts") + F.greatest(x, own))
    dealt = _places(nodes).join(large, "place", "left").select(
        "place", F.explode(F.when(F.col("parts").isNull(), F.array(F.lit(0).cast("long"))).otherwise(pairs)).alias("part"), "node", "bits"
    )

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for node, bits, stops in _runs(batches):
            order = np.lexsort((node, stops))  # within a run by node: the smallest names the group
            node, bits = node[order], bits[order].view(np.uint64)
            groups = Groups(len(node))
            for a, b in near_pairs(bits, stops, radius):
                groups.join(a, b)
            moved = groups.low != np.arange(len(node))
            yield pa.RecordBatch.from_arrays([pa.array(node[moved]), pa.array(node[groups.low[moved]])], ["node", "low"])

    return dealt.repartition("place", "part").sortWithinPartitions("place", "part").transform(with_package).mapInArrow(compare, "node long, low long")


def _with_least(pairs: DataFrame) -> DataFrame:
    """`pairs` (node, near) with m, the smallest `near` of each node.

    A node's neighbours are dealt to `PARTS` parts. The minimum goes back to one row
    for each part, and from there to the part's pairs, so no task holds a whole node.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("near"), F.lit(PARTS)))
    parts = dealt.groupBy("node", "part").agg(F.min("near").alias("m"))
    least = parts.groupBy("node").agg(F.min("m").alias("m"))
    return dealt.join(parts.select("node", "part").join(least, "node"), ["node", "part"]).select("node", "near", "m")


def components(edges: DataFrame) -> DataFrame:
    """(node, low): each node of `edges` (node, low < node) with the smallest node that it reaches.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours. A path of n
    nodes collapses in about log n rounds. Both steps only take minimums, and a
    node's neighbours are spread over many tasks.
    """
    edges, seen = stored(edges.distinct(), "links"), None
    while True:
        both = edges.union(edges.select(F.col("low"), F.col("node"))).toDF("node", "near")
        larger = _with_least(both).where("near > node").select(F.col("near").alias("node"), F.least("m", "node").alias("low"))
        larger = stored(larger.distinct(), "links")
        least = larger.groupBy("node").agg(F.min("low").alias("m"))
        smaller = _with_least(larger.toDF("node", "near")).where("near > m").select(F.col("near").alias("node"), F.col("m").alias("low"))
        edges = stored(smaller.union(least.select("node", F.col("m").alias("low"))).distinct(), "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "low"))).first()
        if state == seen:
            return edges
        seen = state


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """(doc_id, bits, component_id) for each row of `docs` (doc_id, text).

    component_id is the smallest doc_id that links reach, the row's own
    included. Null ids stand in a component under their equals' smallest id, or
    alone with a null component_id.
    """
    found = stored(fingerprints(docs, words), "fingerprints")
    nodes = stored(found.groupBy("bits").agg(F.min("doc_id").alias("node")), "nodes")
    known = nodes.where("node is not null")
    low = components(links(known, radius))
    named = nodes.join(low, "node", "left").select("bits", F.coalesce("low", "node").alias("component_id"))
    return found.join(named, "bits").select("doc_id", "bits", "component_id")


def without_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """`docs` with one row of each component: that with the smallest doc_id.

    Rows are told apart by their place in the table, so repeated rows and rows
    without an id are copies like any others. Null ids stay only among themselves.
    """
    # Stored, so that every later read finds the same numbers.
    rows = stored(docs.select(F.struct("*").alias("own"), F.monotonically_increasing_id().alias("row")), "numbered-rows")
    found = near_duplicates(rows.select(F.col("row").alias("doc_id"), F.col("own.text").alias("text")), words, radius)
    members = found.select(F.col("doc_id").alias("row"), "component_id").join(rows.select("row", "own.doc_id"), "row")
    members = stored(members, "members")
    kept = members.groupBy("component_id").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "row"))["row"].alias("row"))
    # By row, not by component, of which one may hold a large part of the table.
    copies = stored(members.join(kept, "row", "left_anti").select("row"), "copies")
    return rows.join(copies, "row", "left_anti").select("own.*")
