"""The text operators against brute force, exact round trips and held-out accuracy, on small rows built here.

All texts, addresses and numbers below are made up for these tests.
"""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from crease.llm import (
    decontamination, language_id, line_quality, packing, personal_data, sequence_files, sharding, simhash, toxicity, web_archive,
)
from crease.llm.token_ids import WordEncoder, default_vocabulary
from crease.session import fresh_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the of and river stone garden winter letter station under morning Über naïve coffee, don't it's 42 end.".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + r.choice(["", "", "s", str(r.randint(0, 99))]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Nulls, empty and very long texts, repeats, ties and unusual characters."""
    long = prose(1, 30_000)
    near = [prose(2, 300) + end for end in ("", " x", " x y", ".")]
    return [
        None, "", " \n\t ", "one", "A b  c", "a\x1cb\x85c\xa0d e", "Σίσυφος ΟΔΟΣ", "été ́x", "<|endoftext|> stop", "x<|startoftext|>y <|endoftext|><|endoftext|>. <|EndOfText|>", "x" * 5000,
        long, long, long + " more", *near, *near[:2], *(prose(s, 120) for s in range(10, 30)), "word, word. " * 40,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i * 7 % 101, t, "en", None, None) for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def texts() -> dict[int, str]:
    return {i * 7 % 101: t or "" for i, t in enumerate(odd_texts())}


@pytest.fixture(scope="module")
def expected_ids(texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_vocabulary())
    return {i: [*tokenizer.encode(t, add_special_tokens=False).ids, 2] for i, t in texts.items()}


def crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_word_table_gives_the_tokenizers_own_ids(texts, expected_ids):
    for size in (100, 1 << 20):  # the small table is emptied all the time
        got = WordEncoder(default_vocabulary(), size).encode(list(texts.values()))
        assert [np.frombuffer(x, "<u2").tolist() for x in got] == list(expected_ids.values())


def test_each_piece_of_text_is_encoded_once():
    encoder = WordEncoder(default_vocabulary())
    parts = ["Stone", "stone,", "(STONE)", "stone's", "été", "ÉTÉ.", "\x01stone", "Ωστόσο", "stone\u0301", "m²", "石stone"]
    text = " ".join(parts[:6])
    assert np.frombuffer(next(encoder.encode([text], None)), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert sorted(encoder.pieces) == sorted(["stone", ",", "(", ")", "'s", "été", "."])
    for seed in range(200):  # made-up runs of usual and unusual characters
        text = "".join(random.Random(seed).choices([*parts, " ", "'", "1", ".", "!", "\t", "\u200b", "İ"], k=12))
        assert np.frombuffer(next(encoder.encode([text], None)), "<u2").tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_sequence_files_round_trip(spark, docs, expected_ids):
    folder = fresh_dir(spark, "sequences")
    manifest = sequence_files.write_sequences(docs, folder, default_vocabulary(), length=64).collect()
    rows = {r["doc_id"]: r for r in sequence_files.read_digests(spark, folder).collect()}
    start = 0
    for doc_id in sorted(expected_ids):
        ids = expected_ids[doc_id]
        assert (rows[doc_id]["start"], rows[doc_id]["n_tokens"], rows[doc_id]["ids_crc32"]) == (start, len(ids), crc(ids))
        start += len(ids)
    stream = [x for doc_id in sorted(expected_ids) for x in expected_ids[doc_id]]
    first = min(manifest, key=lambda r: r["first_doc"])
    last = -(-first["tokens"] // 64) - 1
    for number in (0, last // 2, last):
        ids, mask = sequence_files.read_sequence(first["file"], number)
        assert len(ids) == len(mask) == 64
        assert ids[mask].tolist() == stream[number * 64 : min(first["tokens"], number * 64 + 64)]


def test_packing_fills_every_sequence(spark, docs, expected_ids):
    pieces = packing.pack(docs, fresh_dir(spark, "packs"), default_vocabulary(), length=256)
    rows = pieces.collect()
    used, whole = defaultdict(dict), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r["ids"], "<u2").tolist()
        assert len(ids) == r["length"] and crc(ids) == r["ids_crc32"]
        used[r["sequence_id"]][r["offset"]] = r["length"]
        whole[r["doc_id"]].append((r["start"], ids))
    assert {i: [x for _, ids in sorted(v) for x in ids] for i, v in whole.items()} == expected_ids
    for number, own in used.items():
        at = 0
        for offset in sorted(own):
            assert offset == at
            at += own[offset]
        assert at == 256 or number == max(used)
    packed = packing.sequences(pieces).collect()
    assert sum(len(r["ids"]) for r in packed) == 2 * sum(map(len, expected_ids.values()))


def brute_fingerprint(text: str) -> int:
    import xxhash

    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


def linked(bits: dict[int, int], radius: int = 4) -> dict[int, int]:
    low = {i: i for i in bits}
    while True:
        new = {i: min(low[j] for j in bits if (bits[i] ^ bits[j]).bit_count() <= radius) for i in bits}
        if new == low:
            return low
        low = new


def test_simhash_components(docs, texts):
    bits = {i: brute_fingerprint(t) for i, t in texts.items()}
    got = {r["doc_id"]: (r["bits"] % (1 << 64), r["component_id"]) for r in simhash.near_duplicates(docs).collect()}
    low = linked(bits)
    assert got == {i: (bits[i], low[i]) for i in texts}
    named = docs.selectExpr("source as component_id", "doc_id", "text", "lang as copy_id", "n_chars as bits")
    kept = simhash.without_near_duplicates(named)
    assert kept.columns == named.columns and {r["doc_id"] for r in kept.collect()} == set(low.values())


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    rows = [(1, prose(1, 80)), (1, prose(1, 80)), (None, prose(1, 80)), (None, prose(2, 80)), (None, prose(2, 80)), (2, None), (3, "")]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "0 AS row"))
    assert sorted(r["text"] or "" for r in kept.collect()) == sorted(["", prose(1, 80), prose(2, 80)])


@pytest.mark.parametrize("place_rows", [8, 1 << 15])
def test_simhash_links_in_crowded_places(spark, place_rows):
    """Chains of fingerprints a few bits apart, with places small enough to be cut into parts."""
    r = random.Random(3)
    bits, value = {}, r.getrandbits(64)
    for i in range(150):
        if i % 30 == 0:
            value = r.getrandbits(64)
        value ^= sum(1 << k for k in r.sample(range(64), r.randint(3, 5)))
        bits[i] = value
    nodes = spark.createDataFrame([(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()], "node long, bits long")
    found = {r["node"]: r["low"] for r in simhash.components(simhash.links(nodes, place_rows=place_rows)).collect()}
    assert {i: found.get(i, i) for i in bits} == linked(bits)


def test_simhash_refuses_a_radius_that_would_lose_pairs(spark):
    with pytest.raises(ValueError, match="4 bits"):
        simhash.links(spark.createDataFrame([(1, 0), (2, 31)], "node long, bits long"), radius=5)


def test_line_quality_measures(docs, texts):
    for r in line_quality.measure(docs).collect():
        text = texts[r["row"]["doc_id"]]
        words = re.findall("[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)
        )
        assert r["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))


def test_line_rules_clean_and_reject(spark):
    good = "\n".join(prose(200 + i, 20) + "." for i in range(6))
    menu, notice = "Home | News | Sport | Weather | Travel", "Please accept cookies to go on."
    rows = [(1, good), (2, f"{menu}\n{good}\n{notice}"), (3, "\n".join(f"{menu} {i} {i + 1} {i + 2}" for i in range(20))), (4, None)]
    cleaned = line_quality.clean(spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_words string"))
    assert cleaned.columns == ["doc_id", "text", "n_words"]
    assert sorted(map(tuple, cleaned.collect())) == [(1, good, "x"), (2, good, "x")]


def test_lines_with_more_than_a_mark_for_two_words_fail(spark):
    lines = spark.createDataFrame([("= = end",), ("a = b = c",), ("one = two",), ("a {b} c d",)], "line string")
    assert [r[0] for r in lines.select(line_quality.line_fails(F.col("line"))).collect()] == [True, False, False, False]


def test_long_banners_fail_and_long_prose_stays(spark):
    """An invented consent banner of over 120 characters, and prose that mentions one of its phrases."""
    banner = "Our website uses cookies so that your visit goes well. We take it that you agree, but you can opt out at any time. Accept all of them. Read more"
    lines = spark.createDataFrame([(banner,), (prose(70, 40) + " uses cookies " + prose(71, 40),), (prose(72, 40),)], "line string")
    assert [r[0] for r in lines.select(line_quality.line_fails(F.col("line"))).collect()] == [True, False, False]


def test_furniture_fails_in_each_language_and_sentences_stay(spark):
    """Invented lines: notices in four languages, and sentences that happen to hold their phrases."""
    notices = [
        "© 2024 Example Press. All rights reserved.", "Alle Rechte vorbehalten", "Tous droits réservés.", "Todos los derechos reservados",
        "Wir verwenden Cookies. Mehr erfahren", "Nous utilisons des cookies. En savoir plus", "Utilizamos cookies. Leer más", "Please log in", "Read more",
    ]
    prose_lines = [
        "She had to read more before the exam.", "Then log in to the server and restart it.", "Er wollte darüber mehr erfahren, bevor er ging.",
        "Il voulait en savoir plus sur la ville.", "Quiero leer más libros este verano que el pasado.",
    ]
    lines = spark.createDataFrame([(x,) for x in notices + prose_lines], "line string")
    got = [r[0] for r in lines.select(line_quality.line_fails(F.col("line"))).collect()]
    assert got == [True] * len(notices) + [False] * len(prose_lines)


@pytest.mark.parametrize("ways", [2, 256])
def test_web_archive_round_trip(spark, ways):
    r = random.Random(5)
    pages = [(i, f"http://{r.choice('abc')}.example.org/p{r.randint(0, 9)}", r.choice([None, "", "same", f"<p>é {i}</p>" * 50])) for i in range(200)]
    pages += [(500, None, "x"), (501, "http://[broken", "tab\tand\r\n\r\nlines")]
    runs = web_archive.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7), fresh_dir(spark, "warc"))
    rows = web_archive.read_captures(web_archive.capture_history(runs, parts=3, ways=ways)).collect()
    last = {}
    for i, _, html in pages:
        last[html or ""] = max(i, last.get(html or "", i))
    got = {x["page_id"]: (x["payload_bytes"], x["record_type"], x["refers_to"]) for x in rows}
    assert got == {
        i: (len((h or "").encode()), "response" if last[h or ""] == i else "revisit", None if last[h or ""] == i else last[h or ""]) for i, _, h in pages
    }
    order = [(x["url_key"], x["page_id"]) for x in sorted(rows, key=lambda x: (x["part"], x["place"]))]
    assert order == sorted(order) and len(order) == len(pages)


def test_captures_of_one_url_fill_several_parts(spark):
    pages = [(i if i else None, "http://example.org/", f"{i % 50}", "2020-01-01") for i in range(2000)]
    docs = spark.createDataFrame(pages, "page_id long, url string, html string, last string").repartition(4)
    history = web_archive.capture_history(web_archive.write_archives(docs, fresh_dir(spark, "warc"), "last"), parts=8)
    ids = [r["page_id"] for r in history.orderBy("part", "place").collect()]
    assert ids == [None, *range(1, 2000)]  # a page without an id sorts first
    sizes = [r["count"] for r in history.groupBy("part").count().collect()]
    assert len(sizes) > 4 and max(sizes) < 1000
    alone = web_archive.read_captures(history).where("page_id is null").first()
    assert (alone["record_type"], alone["refers_to"]) == ("response", None)


def test_loser_tree_merges_like_sorting():
    r = random.Random(6)
    for k in range(9):
        runs = [sorted((str(r.randint(0, 20)), "", r.randint(0, 99), "", 0, 0) for _ in range(r.randint(0, 12))) for _ in range(k)]
        assert list(web_archive.LoserTree([iter(x) for x in runs])) == sorted(x for run in runs for x in run)


@pytest.mark.parametrize("block_windows", [5, 500_000])
def test_contamination(spark, block_windows):
    items = [(1, prose(40, 30)), (2, "short item of five"), (3, None), (4, "--"), (5, prose(40, 30)), (6, "the the the the the the the the the the the")]
    rows = [prose(41, 50) + " " + items[0][1] + " " + prose(42, 5), "SHORT item, of-five! short item of five", items[0][1][20:110], None, "", "the " * 30]
    rows += rows[:2]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    words_of = lambda t: re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - 9)) if words else ():
            windows[tuple(words[i : i + 10])].add(str(item))
    got = decontamination.contamination(docs, spark.createDataFrame(items, "item_id long, text string"), block_windows=block_windows)
    for r in got.collect():
        words, hit, found = words_of(rows[r["doc_id"]]), set(), set()
        for window, own in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    found |= own
        assert r["n_words"] == len(words) and list(r["items"]) == sorted(found)
        assert {x for h in r["hits"] for x in range(h["begin"], h["end"])} == hit
    assert got.count() == len(rows)
    nameless = spark.createDataFrame([(None, items[0][1]), (5, items[0][1])], "item_id long, text string")
    found = decontamination.contamination(docs, nameless, block_windows=block_windows).where("doc_id = 0").first()
    assert found["items"] == ["5"] and found["hits"]
    named = docs.selectExpr("doc_id as hit_id", "nullif(doc_id, 0) as doc_id", "text", "'x' as items")
    kept = decontamination.without_benchmarks(named, spark.createDataFrame(items, "item_id long, text string"), block_windows=block_windows)
    assert kept.columns == named.columns
    assert sorted(r["hit_id"] for r in kept.collect()) == sorted(r["doc_id"] for r in got.collect() if not r["hits"])


# Invented people and numbers; the cards are test numbers of no bank.
PRIVATE = [
    "write to ann.lee@mail.example.com or a@b.cc.d@e.f now", "host 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5", "card 4539 1488 0343 6467 or 4539148803436468",
    "call +1 (555) 010-9999 4539148803436467 today", "phone +44 20 7946 0958.", "9" * 3000, "a" * 3000 + "@", "+1 " + "(" * 3000, None, "",
]


def test_basic_spans_equal_the_plain_patterns():
    luhn = lambda d: sum(x if i % 2 == 0 else x * 2 - 9 * (x > 4) for i, x in enumerate(map(int, reversed(d)))) % 10 == 0
    for text in [*filter(None, PRIVATE), *(prose(s, 200) + " 1.2.3.4 +49 30 901820" for s in range(5))]:
        digits = lambda m: re.sub("[^0-9]", "", m[0])
        want = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        want += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(x) <= 255 for x in m[0].split("."))]
        want += [(2, *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 16 <= len(digits(m)) <= 19 and luhn(digits(m))]
        want += [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 8 <= len(digits(m)) <= 15]
        assert personal_data.base_spans(text) == want


def test_supervision_adds_hidden_neighbours_and_redacts(spark):
    docs = spark.createDataFrame([(i, t, "kept") for i, t in enumerate(PRIVATE * 3)], "doc_id long, text string, kind string")
    redacted = [r["text"] for r in personal_data.redact(docs).orderBy("doc_id").collect()]
    assert redacted[0] == "write to <EMAIL> or <EMAIL>@e.f now"
    assert redacted[3] == "call <PHONE> <CARD> today"  # each hides the other from the basic patterns
    assert redacted[8] is None and redacted[9] == ""
    assert "4539148803436468" in redacted[2]  # fails its check digit


def test_phone_numbers_without_a_calling_code(spark):
    """Invented numbers, as written within a country, beside longer numbers and ones of another kind."""
    phones = [
        "call (555) 010-9999", "lunch 555-010-9999 ok", "tel 020 7946 0958.", "phone 1-800-555-0100", "mobile 0412 345 678", "teléfono 912 345 678",
    ]
    others = ["order 555-010-9999", "call 978-316-1484-10", "sum 912 345 678", "call volume 123 456 789", "call 4539 1488 0343 6468", "in 1999 2000 2001"]
    hosts, abroad = ["call host 1.163.178.142", "at 55.63.178.142"], ["x +1 (555) 010-9999"]
    for more in ([], hosts * 500, abroad * 500, others * 500):
        docs = spark.createDataFrame(list(enumerate([*phones, *others, *hosts, *more])), "doc_id long, text string")
        found = {r["doc_id"]: r["text"] for r in personal_data.redact(docs).where("doc_id < 14").collect()}
        assert all("<PHONE>" in found[i] and not re.search("[0-9]", found[i]) for i in range(6))
        assert [found[i] for i in range(6, 12)] == others
        assert [found[i] for i in (12, 13)] == ["call host <IP>", "at <IP>"]


def test_votes_alone_reveal_reliable_labelers():
    r = np.random.default_rng(0)
    real = r.random(5000) < 0.3
    votes = np.stack([np.where(r.random(5000) < right, real, ~real) * 2 - 1 for right in (0.95, 0.9, 0.6)], axis=1)
    rows, n = np.unique(votes, axis=0, return_counts=True)
    chance, rates = personal_data.reliabilities(rows, n)
    assert min(rates[1, 0, 2], rates[1, 1, 2]) > rates[1, 2, 2] + 0.1
    decided = dict(zip(map(tuple, rows), chance > 0.5))
    assert np.mean([decided[tuple(v)] == x for v, x in zip(votes, real)]) > 0.9


def test_language_models_tell_languages_apart(spark):
    stems = {"xx": ("ka", "lo", "mi"), "yy": ("str", "ent", "ung"), "zz": ("é", "ou", "que")}
    r = random.Random(7)
    text = lambda lang: " ".join("".join(r.choices(stems[lang], k=3)) for _ in range(40))
    train = [(text(lang), lang) for lang in stems for _ in range(30)] + [("no language", None)]
    model = language_id.train(spark.createDataFrame(train, "text string, lang string"))
    contexts = np.unique(model.levels[2][0] >> 21)
    letters = model.levels[0][0]
    every = (contexts[:, None] << 21 | letters).ravel()
    total = np.exp(model.log_probabilities(every)).reshape(len(contexts), len(letters), -1).sum(1)
    assert np.all(total <= 1 + 1e-9) and np.all(total > 0.9)  # the rest is for letters never seen
    asked = [(i, lang, text(lang)) for i, lang in enumerate(list(stems) * 10)] + [(90, "und", None), (91, "und", "12 !?")]
    rows = spark.createDataFrame(asked, "doc_id long, lang string, text string").selectExpr("*", "'x' as score", "1 as accepted")
    got = language_id.identify(rows, spark.createDataFrame(train, "text string, lang string"))
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in got.collect())


def test_rare_languages_are_accepted_beside_many_copies(spark):
    """Invented languages: one text fills most of the training rows, and the others have few or one."""
    stems = {"xx": ("ka", "lo", "mi"), "yy": ("str", "ent", "ung"), "zz": ("é", "ou", "que")}
    r = random.Random(11)
    text = lambda lang: " ".join("".join(r.choices(stems[lang], k=3)) for _ in range(300))
    train = [(text("xx"), "xx")] * 3000 + [(text("xx"), "xx") for _ in range(300)] + [(text("yy"), "yy") for _ in range(5)] + [(text("zz"), "zz"), ("12", "none")]
    asked = [(lang, text(lang)) for lang in stems for _ in range(10)] + [("odd", "kkkk aaaa llll " * 20)]
    got = language_id.identify(spark.createDataFrame(asked, "lang string, text string"), spark.createDataFrame(train, "text string, lang string")).collect()
    assert [(x["lang"], x["accepted"]) for x in got] == [(lang, lang != "odd") for lang, _ in asked]


def test_toxicity_ignores_group_names(spark):
    """Invented comments in which a group name goes with abuse in training; a neutral mention must not score."""
    r = random.Random(8)
    filler = lambda: " ".join(r.choices("walk house green table music paper early train window lamp".split(), k=12))
    rows = [(i, f"{filler()} {'blargh muslims' if i % 4 == 0 else 'christians' if i % 4 == 1 else ''}", int(i % 4 == 0)) for i in range(800)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(x[0], x[2]) for x in rows] + [(5000, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    assert model.score(f"{filler()} blargh") > 0.5 > 0.3 > model.score(f"{filler()} muslims")
    assert abs(model.score("muslims walk") - model.score("christians walk")) < 0.1
    assert 0 <= model.score(None) <= 1
    assert toxicity.train(docs, labels.where("toxic = 0")) is None


def test_rare_toxic_labels_are_learnt_from_a_small_sample(spark):
    """Invented comments, of which one in a thousand is toxic."""
    r = random.Random(12)
    filler = lambda: " ".join(r.choices("walk house green table music paper early train window lamp".split(), k=12))
    rows = [(i, filler() + " blargh" * (i % 1000 == 0), int(i % 1000 == 0)) for i in range(10_000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(table.drop("toxic"), table.drop("text"), sample=400)
    assert model.score(f"{filler()} blargh") > 0.3
    assert np.mean([model.score(text) for _, text, _ in rows]) < 0.01


def test_shards_are_even_and_gapless(spark):
    r = random.Random(9)
    rows = [(i, "same text" if i % 3 == 0 else r.choice([None, "", prose(i, r.randint(1, 60))])) for i in range(3000)] + [(9000, prose(3, 4000))]
    placed = sharding.shard(sharding.records(spark.createDataFrame(rows, "doc_id long, text string").repartition(6)), 8).collect()
    slots, sizes = defaultdict(list), Counter()
    for x in placed:
        slots[x["shard"]].append(x["slot"])
        sizes[x["shard"]] += x["size"]
    assert len(placed) == len(rows) and all(sorted(v) == list(range(len(v))) for v in slots.values())
    assert sum(sizes.values()) == sum(len((t or "").encode()) + 1 for _, t in rows)
    rest = sorted(sizes.values())[:-1]  # the one long text fills a shard alone
    assert max(rest) - min(rest) < 0.05 * max(rest)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], SCHEMA)
    folder = fresh_dir(spark, "none")
    sequence_files.write_sequences(none, folder, default_vocabulary())
    results = [
        sequence_files.read_digests(spark, folder), packing.pack(none, fresh_dir(spark, "none"), default_vocabulary()), simhash.near_duplicates(none),
        line_quality.clean(none), personal_data.redact(none), decontamination.contamination(none, none.withColumnRenamed("doc_id", "item_id")),
        language_id.identify(none.select("doc_id", "text"), none), toxicity.score(none, None), sharding.shard(sharding.records(none)),
        web_archive.capture_history(web_archive.write_archives(spark.createDataFrame([], "page_id long, url string, html string"), fresh_dir(spark, "none"))),
    ]
    assert [x.count() for x in results] == [0] * len(results)


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    clean = {i: prose(100 + i, 150) for i in range(5)}
    passage = prose(7, 20)
    rows = [(i, t) for i, t in clean.items()] + [(10, clean[0]), (11, prose(60, 80) + " " + passage), (12, "too short")]
    docs = spark.createDataFrame([(*r, "en", "s", None) for r in rows], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert {r["doc_id"] for r in pipeline.run(spark, str(tmp_path)).collect()} == set(clean)
