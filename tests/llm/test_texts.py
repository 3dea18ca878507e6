"""Operators on whole texts: exact results on odd rows, round trips, accuracy on held-out rows."""

import gc
import itertools
import math
import os
import re
import weakref
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shopspark.llm import (
    decontamination,
    language,
    line_dedup,
    packing,
    personal_data,
    toxicity,
    url_filter,
)

from .helpers import LOWER, held_out, words


def _documents(spark, data_dir):
    return spark.read.parquet(os.path.join(data_dir, "odd", "documents.parquet")).select("doc_id", "text").collect()


def test_urls_follow_the_longest_rule(spark):
    rules = [("allow", r) for r in url_filter.ALLOWED] + [("block", r) for r in url_filter.BLOCKED]

    def judge(url):
        if url is None or "://" not in url:
            return "", "", None, "allow"
        rest = url.split("://", 1)[1]
        host = re.split(r"[/?#]", rest, maxsplit=1)[0]
        path = re.split(r"[?#]", rest[len(host) :], maxsplit=1)[0]
        host = host.translate(LOWER)
        fits = [(len(r), r, v) for v, r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[r.index("/") :])]
        return (host, path, *max(fits)[1:]) if fits else (host, path, None, "allow")

    # Made-up urls, some of them broken.
    urls = [None, "", "x", "http://", "HTTP://A.Org", "http://a.ORG/Z?x=/y#", "http://borg/", "http://a.com/fr", "http://a.com/fr/x://y",
            "a?b://c.org/#/", "http://x.example.org/en/123", "http://example.org/en/2", "http://example.org?x/es/", "http://a.b\n.org/\nq",
            "http://x.com/de/" + "y" * 5000, "http://x.com/de/1", "http://x.com/de/1"]
    pages = spark.createDataFrame([(i, u, "kept") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    got = url_filter.judge_urls(pages, url_filter.ALLOWED, url_filter.BLOCKED).collect()
    assert len(got) == len(urls)
    for r in got:
        assert (r.host, r.path, r.rule, r.verdict) == judge(r.url)


def test_cascade_is_exact_for_its_corpus(spark):
    keys = spark.range(20_000).selectExpr("xxhash64(id) a", "xxhash64(id, 1) b", "id")
    listed = [(r.a, r.b) for r in keys.filter("id % 50 = 0").collect()]
    cascade = url_filter.build_cascade(keys, listed)
    a, b = (np.array(x, np.int64).view(np.uint64) for x in zip(*[(r.a, r.b) for r in keys.orderBy("id").collect()], strict=True))
    assert (url_filter.listed(cascade, a, b) == (np.arange(20_000) % 50 == 0)).all()


def test_repeated_windows_keep_their_first_occurrence(spark):
    rows = [
        (1, "a\nb\nc\nd"), (2, "x\na\nb\nc\nd\ny"), (3, "a\nb"), (4, None), (5, ""), (6, "b\n c\nd \ne"),
        (7, "q\nq\nq\nq\nq"), (8, "a\nb\nx\nc\nd"), (None, "a\nb\nc"), (9, "l\n" * 3000 + "end"),
    ]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, covered int")
    got = {r.id: (r.text, r.lines_removed) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[None] == ("a\nb\nc", 0)  # a row without an id comes first
    assert got[1] == ("d", 3) and got[2] == ("x\ny", 4) and got[6] == ("e", 3)
    assert got[7] == ("q", 4) and got[9] == ("l\nend", 2999)
    assert got[3] == ("a\nb", 0) and got[4] == (None, 0) and got[5] == ("", 0) and got[8] == ("a\nb\nx\nc\nd", 0)


def _without_repeats(rows):
    """The same rule in plain loops: windows of three lines, or fewer with fifty words or a whole text."""
    seen, out = {}, {}
    for i, text in sorted(rows):
        if text.strip(" "):
            lines = [x.strip(" ") for x in text.split("\n")]
            n = [x.count(" ") + 1 for x in lines] + [0, 0]
            for at in range(len(lines)):
                size = 1 if n[at] >= 50 else 2 if n[at] + n[at + 1] >= 50 and at + 1 < len(lines) else min(3, len(lines))
                if at + size <= len(lines) and seen.setdefault(tuple(lines[at : at + size]), (i, at)) != (i, at):
                    out.setdefault(i, set()).update(range(at, at + size))
    return {i: "\n".join(x for k, x in enumerate(text.split("\n")) if k not in out.get(i, ())) for i, text in rows}


def test_line_removal_equals_plain_loops(spark):
    rng = np.random.default_rng(8)
    # Made-up lines: short ones, and some that are a whole passage.
    lines = [" ".join(f"w{int(x)}" for x in rng.integers(0, 900, n)) for n in (4, 9, 30, 28, 55, 70) * 5]
    rows = [(i, "\n".join(lines[int(k)] for k in rng.integers(0, 30, rng.integers(1, 9)))) for i in range(120)]
    rows += [(200, "one short text"), (201, "one short text"), (202, "one short text more"), (203, " "), (204, " ")]
    got = {r.id: r.text for r in line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "id long, text string")).collect()}
    assert got == _without_repeats(rows)
    assert got[201] == "" and got[202] == "one short text more"


def test_packing_is_a_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = ["", None, "one", " lead  two\n \tthree ", "it's\u00a0 odd \u2003 é😀", "word " * 3000, "a\n\n b", "a\n \x0bb \x0b", "a\u2028 b\n c", "same text here", "same text here"]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "id long, text string, start int")
    pieces = packing.pack_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), length=256).collect()
    own, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        own[p.id].append(p)
        sequences[p.sequence_id].append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for p in sorted(own[i], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    for own in sequences.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(sequences) == -(-sum(p.length for p in pieces) // 256)


def test_packing_brings_similar_texts_together(spark, monkeypatch):
    # Made-up texts: eight on each subject, spread over the input, among words that all subjects use.
    rng = np.random.default_rng(3)
    subjects, each = 250, 8
    texts = []
    for i in range(subjects * each):
        subject = i % subjects
        own = [f"s{subject}w{k}" for k in rng.choice(12, 10, replace=False)]
        texts.append(" ".join(rng.permutation([*own, *(f"common{k}" for k in rng.integers(0, 400, 30))])))
    monkeypatch.setattr(packing, "SHARD_BYTES", 60_000)
    docs = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(5)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    sequences = defaultdict(set)
    for p in packing.pack_texts(docs, path, length=800).collect():
        sequences[p.sequence_id].add(p.id % subjects)
    held = defaultdict(int)
    for own in sequences.values():
        for subject in own:
            held[subject] += 1
    # Eight texts scattered at random would lie in nearly eight sequences.
    assert len(sequences) > 100 and np.mean([held[s] for s in range(subjects)]) < 5


def test_packing_holds_one_index_at_a_time(monkeypatch):
    # Made-up texts, four shards of them.
    texts = [f"subject{i % 7} word{i} and more" for i in range(200)]
    monkeypatch.setattr(packing, "SHARD_BYTES", sum(map(len, texts)) // 4 + 50)
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    alive, seen = weakref.WeakSet(), []

    class Watched(packing.Neighbours):
        def __init__(self, *args):
            seen.append(len(alive))
            alive.add(self)
            super().__init__(*args)

    monkeypatch.setattr(packing, "Neighbours", Watched)
    rows = pa.RecordBatch.from_pydict({"id": list(range(200)), "text": texts})
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    counts = SimpleNamespace(value=np.ones(packing.COUNTERS, np.int64))
    packed = pa.Table.from_batches(packing._pack(path, 1, 64, counts, 200, 4.0)([rows])).to_pandas()
    assert seen == [0] * 4 and set(packed["id"]) == set(range(200))
    assert (packed.groupby("sequence_id")["length"].sum() <= 64).all()


def test_packing_nothing(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    assert packing.pack_texts(spark.createDataFrame([], "id long, text string"), path).collect() == []
    (piece,) = packing.pack_texts(spark.createDataFrame([(None, None)], "id long, text string"), path).collect()
    assert (piece.id, piece.start, piece.length, piece.offset) == (None, 0, 1, 0)


def _exact(text):
    found = []
    for rank, pattern in enumerate([
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]",
    ]):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if (True, all(int(x) <= 255 for x in m[0].split(".")) if rank == 1 else 0, 12 <= len(digits) <= 19 and luhn, 9 <= len(digits) <= 15)[rank]:
                found.append((m.start(), rank, m.end()))
    return ",".join(f"{personal_data.KINDS[k]}:{a}:{b}" for a, k, b in sorted(found))


def test_personal_data_spans(spark, data_dir):
    # Numbers, names and credentials are made up for the test.
    texts = ["", None, "a@b.c_x@y.z w a@b.c.d@e.f", "1.2.3.4.5.6.7.8 999.1.1.1 0001.2.3.004", "4539 1488 0343 6467, 4539148803436467",
             "+1 (517) 555-0938+49 30 123456 +1", "é😀 mail me@x.io 😀 1.1.1.1", "7 " * 20_000, "a" * 50_000 + "@b", 'x token = "deadbeefcafe1234" y']
    rows = list(enumerate(texts)) + [(1000 + i, r.text) for i, r in enumerate(_documents(spark, data_dir)[:300])]
    judge = personal_data.fit_judge(personal_data.examples(spark))
    got = {r.id: r for r in personal_data.find_personal_data(spark.createDataFrame(rows, "id long, text string"), *judge).collect()}
    for i, text in rows:
        assert got[i].exact == _exact(text), text
        assert set(got[i].exact.split(",")) - {""} <= set(got[i].spans.split(","))
    assert "credential" in got[9].spans and not got[0].spans


def test_added_spans_cover_private_data_and_leave_the_rest(spark):
    # Numbers, names and passwords are made up for the test.
    private = ["call 212-555-0123", "contact: 212-555-0123", "the 212-555-0123", "password=hunter2000", "login with pwd: sunny4417", "IBAN GB29 NWBK 6016 1331 9268 19",
               "pay to FR1420041010050500013M02606", "my number is 078-05-1120", "host 2001:db8:85a3::8a2e:370:7334", "ring 0171 2345678 now", "tel 01 44 55 66 77",
               "write to jane.doe [at] mail.org", "api_key: a8f3k2m9x7q1z5", "(415) 555-2671 is hers", "secret=Tr0ub4dor99"]
    harmless = ["the key: something else", "in the year 2024 we", "at 12:30:45 sharp", "from 1999-2003 on", "chapter 04 12", "token: beautiful", "room 101, floor 3", "ratio 3:4", "Windows2000 and later"]
    rows = list(enumerate(private + harmless))
    judge = personal_data.fit_judge(personal_data.examples(spark))
    got = {r.id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows, "id long, text string"), *judge).collect()}
    missed = [text for i, text in rows[: len(private)] if not got[i]]
    assert len(missed) <= 0.1 * len(private) and not set(missed) & set(private[:4]), missed
    assert not [text for i, text in rows[len(private) :] if got[i]]


def test_long_secrets_are_covered_whole(spark):
    # Made-up secrets, spelled by a random generator.
    rng = np.random.default_rng(2)
    spell = lambda signs, n: "".join(rng.choice(list(signs), n))
    plain, signed = "abcdefghijkmnpqrstuvwxyzABCDEFGHKLMNPQRSTUVWXYZ0123456789", "abcdefghijkmnpqrstuvwxyz0123456789._-"
    hidden = [(intro, spell(signs, n)) for n in (30, 300, 5000) for intro, signs in (("token=", plain), ("token=", signed), ("", plain))]
    hidden += [("", "k" * 60 + spell(plain, 300)), ("secret: ", "x4539148803436467y" + spell(plain, 300))]
    rows = [(i, f"see {intro}{x} there") for i, (intro, x) in enumerate(hidden)]
    judge = personal_data.fit_judge(personal_data.examples(spark))
    for r in personal_data.find_personal_data(spark.createDataFrame(rows, "id long, text string"), *judge).collect():
        intro, x = hidden[r.id]
        spans = [tuple(map(int, s.split(":")[1:])) for s in r.spans.split(",") if s]
        assert any(a <= 4 + len(intro) and b == 4 + len(intro) + len(x) for a, b in spans), (r.id, r.spans)


def test_suffix_automaton_parses_into_longest_pieces():
    text = "the cat sat on the mat"
    automaton = language.SuffixAutomaton(text)
    for query in ("the mat", "cat on the", "xyz", "thexcat", "", "sat sat"):
        count, at = 0, 0
        while at < len(query):
            size = next((n for n in range(len(query) - at, 0, -1) if query[at : at + n] in text), 1)
            count, at = count + 1, at + size
        assert automaton.phrases(query) == count, query


def test_language_of_held_out_and_odd_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang").collect()}
    rows = [r for r in language.document_languages(spark, folder).collect() if r.held_out]
    assert sum(r.lang_pred == truth[r.doc_id] for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame([(0, None), (1, ""), (2, "123 !!"), (3, "hello")], "id long, text string")
    got = {r.id: r.lang_pred for r in language.identify_languages(odd, {"en": " hello there "}).collect()}
    assert got == {0: "und", 1: "und", 2: "und", 3: "en"}


def test_languages_of_long_texts_are_learned(spark):
    # Made-up books: one sentence again and again, the first after a long table of numbers.
    rows = [(1, "12 " * 10_000 + "the cat sat on the mat " * 2000, "en"), (2, "die Katze liegt auf der Matte " * 2000, "de")]
    samples = language.sample_texts(spark.createDataFrame(rows, "id long, text string, lang string"))
    assert set(samples) == {"en", "de"} and all(len(x) <= language.SAMPLE_CHARACTERS for x in samples.values())
    texts = spark.createDataFrame([(1, "the mat"), (2, "auf der Matte")], "id long, text string")
    assert {r.id: r.lang_pred for r in language.identify_languages(texts, samples).collect()} == {1: "en", 2: "de"}


def test_workers_forget_the_languages_of_earlier_tasks(spark):
    texts = spark.createDataFrame([(i, "the mat") for i in range(64)], "id long, text string").repartition(16)
    assert language.identify_languages(texts, {"en": " the mat "}).filter("lang_pred = 'en'").count() == 64

    def held(batches):
        for _ in batches:
            gc.collect()
            yield pa.RecordBatch.from_pydict({"n": [sum(type(x).__name__ == "SuffixAutomaton" for x in gc.get_objects())]})

    assert texts.mapInArrow(held, "n long").filter("n > 0").isEmpty()


def test_languages_are_learned_from_every_labelled_text(spark):
    # Made-up words, one for each text.
    rows = spark.range(2000).selectExpr("id", "concat('w', id, 'x') as text", "'en' as lang")
    assert set(language.sample_texts(rows)["en"].split()) == {f"w{i}x" for i in range(2000)}


def test_texts_stay_when_no_language_is_labelled(spark):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 !", None), (3, None, None), (4, "é", None)], "doc_id long, text string, lang string")
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 4}


def test_texts_in_unknown_scripts_go(spark):
    rows = [(i, "the cat sat on the mat and looked at the moon", "en") for i in range(5)]
    rows += [(10, "кошка сидела на ковре", None), (11, "the moon 12 99 1234567890123", None), (12, "a cat sat", None), (13, None, "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, docs, "").collect()} == {0, 1, 2, 3, 4, 11, 12}


def test_disguised_words_are_restored():
    # Mild insults, disguised for the test.
    model = toxicity.CharacterModel(Counter({"idiot": 50, "moron": 50, "trash": 40, "thing": 300, "the": 900, "loser": 30}))
    assert [toxicity.restore(x, model) for x in ("1d10t", "m0r0n", "i.d.i.o.t", "idiooot", "tr@sh", "thing", "l0s3r")] == ["idiot", "moron", "idiot", "idiot", "trash", "thing", "loser"]
    texts = pa.array(["you i d i o t !", None, "", "a b"])
    _, extra = toxicity.restored(texts, model)
    assert (0, "idiot") in [(row, word.rstrip("!")) for row, word in extra]


def test_spelled_out_runs_may_hold_several_words():
    # Mild insults, disguised for the test.
    model = toxicity.CharacterModel(Counter({"a": 500, "you": 400, "idiot": 50, "moron": 50, "what": 200, "the": 900, "and": 600}))
    texts = pa.array(["what a m o r o n", "y o u i d i o t", "an i" + "d" * 90 + "iot", "m" + ".-" * 30 + "oron"])
    words, extra = toxicity.restored(texts, model)
    assert {(0, "moron"), (1, "idiot")} <= set(extra)
    assert {"idiot", "moron"} <= set(words.distinct.to_pylist())


def test_toxicity_of_held_out_texts(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    truth = {r.doc_id: r.toxic for r in spark.read.parquet(os.path.join(folder, "labels.parquet")).collect()}
    rows = [r for r in toxicity.document_toxicity(spark, folder).collect() if r.held_out and truth.get(r.doc_id) is not None]
    assert sum(r.predicted == truth[r.doc_id] for r in rows) >= 0.95 * len(rows)


def test_toxicity_is_learned_from_every_labelled_text(spark):
    # Made-up texts; eight of 60,000 hold the second insult.
    rows = spark.range(60_000).selectExpr("id", "if(id % 7500 = 1, 'such a wombler', 'such a grobnik') as text", "1 as toxic")
    rows = rows.unionByName(spark.range(60_000, 120_000).selectExpr("id", "'such a day' as text", "0 as toxic"))
    evidence = toxicity.learn_toxicity(rows.select("id", "toxic"), rows.select("id", "text"))
    assert evidence.whole["grobnik"] > 0 and evidence.of(pa.array(["wombler"]))[0] > 0


def test_benchmark_copies_are_found(spark):
    rng = np.random.default_rng(5)
    # Made-up words; common ones appear everywhere.
    text = lambda n: " ".join(f"v{int(x)}" for x in np.minimum(rng.zipf(1.3, n), 5000))
    items = [(i, text(40)) for i in range(20)] + [(90, None), (91, " ")]
    rows = [(i, text(300)) for i in range(200)]
    rows += [(1000 + i, f"{text(int(n))} {items[i][1].upper()}. {text(100)}") for i, n in enumerate(rng.integers(0, 200, 20))]
    changed = items[3][1].split()
    changed[5], changed[20] = "other", "words"
    rows += [(2000, " ".join(changed)), (2001, None), (2002, ""), (2003, items[4][1])]
    got = decontamination.find_leaks(spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    want = {(1000 + i, i) for i in range(20)} | {(2000, 3), (2003, 4)}
    found = {(r.id, r.item_id) for r in got}
    assert len(found & want) >= 0.9 * len(want) and not found - want


@pytest.mark.parametrize("changed,kept", [(0.15, 4), (0.25, 4), (0.35, 4), (0.35, 8)])
def test_reworded_items_are_found(spark, changed, kept):
    rng = np.random.default_rng(9)
    # Made-up words; common ones appear everywhere.
    words = lambda n: [f"v{int(x)}" for x in np.minimum(rng.zipf(1.3, n), 5000)]
    items = [words(40) for _ in range(40)]
    rows = [(i, " ".join(words(300))) for i in range(300)]
    for i, item in enumerate(items):
        new = list(item)
        for k in rng.choice(40 - kept, round(changed * 40), replace=False):
            new[k] = f"n{int(rng.integers(10**6))}"
        rows.append((1000 + i, " ".join(words(60) + new + words(80))))
    benchmark = spark.createDataFrame([(i, " ".join(x)) for i, x in enumerate(items)], "item_id long, text string")
    found = {(r.id, r.item_id) for r in decontamination.find_leaks(spark.createDataFrame(rows, "id long, text string"), benchmark).collect()}
    want = {(1000 + i, i) for i in range(40)}
    assert len(found & want) >= 36 and not found - want


def test_short_items_must_stand_as_they_are(spark):
    items = [(1, "Who was there?"), (2, "what is the name of it"), (3, "why")]
    rows = [(1, "he asked who was there and left"), (2, "what a day; the old name is of no use, it said"), (3, "it is the name"), (4, "who, was there")]
    got = decontamination.find_leaks(spark.createDataFrame(rows, "id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.id, r.item_id) for r in got} == {(1, 1), (4, 1)}


def test_copies_are_found_in_tiny_tables_and_when_they_fill_the_corpus(spark):
    rng = np.random.default_rng(6)
    # Made-up words.
    text = lambda n: " ".join(f"v{int(x)}" for x in np.minimum(rng.zipf(1.3, n), 5000))
    items = [(i, text(40)) for i in range(20)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    tiny = [(0, text(60)), (1, items[7][1]), (2, text(60))]
    many = [(i, f"{text(10)} {items[3][1]} {text(10)}" if i % 3 == 0 else text(300)) for i in range(300)]
    for rows, want in ((tiny, {(1, 7)}), (many, {(i, 3) for i in range(0, 300, 3)})):
        got = decontamination.find_leaks(spark.createDataFrame(rows, "id long, text string"), benchmark).collect()
        assert {(r.id, r.item_id) for r in got} == want


def test_latent_space_is_fitted_on_every_text(spark, monkeypatch):
    seen, sketch = spark.sparkContext.accumulator(0), decontamination._sketch

    def counted(shared):
        def run(batches):
            def passed():
                for batch in batches:
                    seen.add(batch.num_rows)
                    yield batch

            return sketch(shared)(passed())

        return run

    monkeypatch.setattr(decontamination, "_sketch", counted)
    # Made-up texts and item.
    docs = spark.range(21_000).selectExpr("id", "concat('text number ', id, ' of many') as text")
    decontamination.find_leaks(docs, spark.createDataFrame([(1, "one item of many words that no text has")], "item_id long, text string"))
    assert seen.value == 21_000
