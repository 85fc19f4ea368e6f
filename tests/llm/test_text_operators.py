"""Corpus operators against brute force on small texts that the tests make up."""

from __future__ import annotations

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from conftest import shuffled
from pyspark.sql import functions as F

from ratewise.llm import shingle_join, token_shards
from ratewise.llm.decontamination import decontaminate, find_benchmark_passages, remove_benchmark_spans
from ratewise.llm.line_dedup import remove_repeated_lines
from ratewise.llm.repeated_text import remove_repeated_text
from ratewise.llm.shingle_join import keep_one_of_each_group, near_duplicate_groups
from ratewise.llm.text_arrays import SPACED_WORDS, words_of
from ratewise.llm.token_shards import WordTokenizer, default_tokenizer, read_token_table, token_blocks
from ratewise.llm.word_packing import pack, unpack, unpack_range

DOCS = "doc_id long, text string"
VOCABULARY = "the of and river stone Élan blue été walks over under night x1 7".split()


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.fixture(scope="module")
def odd_texts():
    """Made-up texts with copies, near copies, nulls, empty and long ones, repeated rows and ids."""
    draw = random.Random(11)
    texts: list[str | None] = []
    for _ in range(60):
        words = [draw.choice(VOCABULARY) + str(draw.randint(0, 9)) for _ in range(draw.choice([1, 4, 30, 90]))]
        texts.append(" ".join(words))
        for _ in range(draw.randint(0, 3)):
            copy = list(words)
            for _ in range(draw.randint(0, 4)):
                copy[draw.randrange(len(copy))] = "changed"
            texts.append(draw.choice([" ", "\n", "\t"]).join(copy).upper() if draw.random() < 0.3 else " ".join(copy))
    texts += [None, "", " \n ", None, "word " * 30_000]
    rows = [(i if i != 5 else None, t) for i, t in enumerate(texts)]
    return rows + rows[:3] + [(0, "another text under the first id")]


def test_packing_round_trip():
    draw = np.random.default_rng(1)
    for size in (0, 1, 60, 61, 1023, 1024, 1025, 5000):
        for high in (2, 50_000, 2**33, 2**64 - 1):
            ids = draw.integers(0, high, size, dtype=np.uint64)
            packed = pack(ids)
            assert (unpack(packed, size) == ids).all()
            assert (unpack_range(packed, size, size // 3, size // 2) == ids[size // 3 : size // 2]).all()


@pytest.mark.parametrize("remembered", [40, 900_000])
def test_words_known_by_hash_get_the_ids_of_whole_texts(odd_texts, monkeypatch, remembered):
    monkeypatch.setattr(token_shards, "CACHED_WORDS", remembered)
    with open(default_tokenizer(), encoding="utf-8") as f:
        tokenizer = WordTokenizer(f.read())
    texts = [t for _, t in odd_texts] + ["It's Été, (end). a\x00b x\u00a0y", "###", "<|endoftext|> <|ENDOFTEXT|>", "known words, again"]
    asked = []
    learn = tokenizer._learn
    monkeypatch.setattr(tokenizer, "_learn", lambda words: (asked.append(len(words)), learn(words)))
    for _ in range(2):
        for start in range(0, len(texts), 9):
            part = pa.array(texts[start : start + 9], pa.string())
            words = words_of(part, SPACED_WORDS)
            distinct, which = np.unique(words.hashes.view(np.int64), return_inverse=True)
            ids, lengths = tokenizer.encode_words(part, words, distinct, which)
            whole = [tokenizer.tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts[start : start + 9]]
            assert lengths.tolist() == [len(x) for x in whole] and ids.tolist() == sum(whole, [])
        before, asked[:] = sum(asked), []
    assert before == 0 or remembered == 40  # the second time, all words are known


def test_token_table_holds_the_tokenizers_ids(spark, odd_texts, tmp_path):
    from tokenizers import Tokenizer

    special = [(900, "end.<|endoftext|>Then it's <|ENDOFTEXT|> 3.5 ΣΑΣ é!"), (901, "a b\x1cc")]
    docs = spark.createDataFrame(odd_texts + special, DOCS).withColumn("shard", F.lit("own"))
    token_blocks(docs, default_tokenizer()).write.parquet(str(tmp_path / "tokens"))
    found = read_token_table(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    tokenizer = Tokenizer.from_file(default_tokenizer())
    expected = [(i, [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in odd_texts + special]
    assert sorted((str(r["doc_id"]), r["tokens"]) for r in found) == sorted((str(i), t) for i, t in expected)
    assert [r["start"] for r in found] == np.cumsum([0, *(r["n_tokens"] for r in found)])[:-1].tolist()
    assert [r["doc_id"] for r in found][1:] == sorted(r["doc_id"] for r in found[1:])
    assert all(r["ids_crc32"] == zlib.crc32(np.array(r["tokens"], "<u4").tobytes()) for r in found)


def brute_groups(rows, length, percent):
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        size = min(length, len(words))
        sets.append({tuple(words[i : i + size]) for i in range(len(words) - size + 1)} if words else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            common = len(a & sets[j])
            if common and 100 * common >= percent * len(a | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low: dict[int, int] = {}
    for (doc_id, _), g in zip(rows, group):
        if doc_id is not None:
            low[g] = min(low.get(g, doc_id), doc_id)
    return sorted(((i, len(s), low.get(g)) for (i, _), s, g in zip(rows, sets, group)), key=str)


@pytest.mark.parametrize(("length", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_brute_force(spark, odd_texts, length, percent):
    docs = spark.createDataFrame(odd_texts, DOCS).withColumn("set_id", F.lit("own column"))
    assert rows_of(near_duplicate_groups(docs, length, percent)) == brute_groups(odd_texts, length, percent)


def test_look_alikes_in_many_tiles_equal_brute_force(spark, monkeypatch):
    """Made-up variants of a few texts, most of them just above or below the limit."""
    monkeypatch.setattr(shingle_join, "TILE_SETS", 15)
    draw, rows = random.Random(5), []
    for length in (30, 80, 200):
        base = [f"w{draw.randrange(500)}" for _ in range(length)]
        for _ in range(50):
            words = list(base)
            for _ in range(draw.randrange(length // 30 + 3)):
                words[draw.randrange(length)] = f"v{draw.randrange(900)}"
            rows.append((len(rows), " ".join(words)))
    assert rows_of(near_duplicate_groups(spark.createDataFrame(rows, DOCS), 5, 80)) == brute_groups(rows, 5, 80)


def test_one_row_of_each_group_stays(spark, odd_texts):
    """Rows are judged one by one: clashing and missing ids lose no text of their own."""
    docs = odd_texts + [(1, odd_texts[0][1]), (1, "a text that only its id shares with others"), (None, "no id and no copy")]
    place = list(range(len(docs)))
    groups = brute_groups([(i, t) for i, (_, t) in zip(place, docs)], 5, 80)
    group = {i: low for i, _, low in groups}
    best: dict[int, tuple] = {}
    for i in place:
        best[group[i]] = min(best.get(group[i], (True, 0)), (docs[i][0] is None, docs[i][0] or 0))
    wordless = {i for i, size, _ in groups if not size}
    expected = {(group[i], docs[i][0]) for i in place if i not in wordless and (docs[i][0] is None, docs[i][0] or 0) == best[group[i]]}
    expected |= {(group[i], docs[i][0]) for i in wordless}
    kept = keep_one_of_each_group(spark.createDataFrame(docs, DOCS).withColumn("row_key", F.lit("own")))
    assert kept.columns == ["doc_id", "text", "row_key"]
    first = {}
    for i, (doc_id, text) in reversed(list(enumerate(docs))):
        first[(doc_id, text)] = i
    assert sorted((group[first[tuple(r)[:2]]], r["doc_id"]) for r in kept.where("doc_id is not null").collect()) == sorted(
        x for x in expected if x[1] is not None
    )
    texts = {r["text"] for r in kept.collect()}
    assert {"a text that only its id shares with others", "another text under the first id", "no id and no copy"} <= texts
    assert keep_one_of_each_group(spark.createDataFrame([], DOCS)).count() == 0


def test_unrelated_texts_rarely_share_a_signature():
    """Candidates of unrelated sets must not grow with the square of their number."""
    draw, holders = np.random.default_rng(3), Counter()
    for size in draw.integers(20, 900, 3000):
        holders.update(set(shingle_join.signatures(draw.integers(1, 2**63, size, dtype=np.uint64), 80).tolist()))
    assert sum(n * (n - 1) // 2 for n in holders.values()) < 3000


PLAIN = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_benchmark_passages_equal_brute_force(spark, odd_texts):
    texts = [t for _, t in odd_texts if t]
    items = [("a", texts[0]), ("b", " ".join(texts[3].split()[:12]) + "!"), ("c", "Changed"), ("d", None), (None, texts[1]), ("e", "--")]
    words = {i: PLAIN.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) for i, t in items if i}
    expected = []
    for doc_id, text in odd_texts:
        own, hit, found = PLAIN.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")), set(), set()
        for item, known in words.items():
            size = min(10, len(known))
            windows = {tuple(known[i : i + size]) for i in range(len(known) - size + 1)} if size else set()
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        expected.append((doc_id, len(own), sorted(hit), sorted(found)))
    docs = spark.createDataFrame(odd_texts, DOCS).withColumn("n_words", F.lit("own"))
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    for slice_bytes in (10**6, 200):  # in one piece and in several
        found = find_benchmark_passages(docs, benchmark, slice_bytes=slice_bytes)
        assert rows_of(found.select("doc_id", "n_words", "hit_words", "found_items")) == sorted(expected, key=str)
    clean = decontaminate(docs, benchmark)
    assert clean.columns == docs.columns and {r["n_words"] for r in clean.collect()} == {"own"}
    assert clean.count() == sum(not hit for _, _, hit, _ in expected)
    assert decontaminate(docs, benchmark.limit(0)).count() == len(odd_texts)


def test_only_benchmark_spans_are_cut(spark):
    item = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, f"É before, {item.upper()}. After"), (2, None)], DOCS)
    found = remove_benchmark_spans(docs, spark.createDataFrame([("x", item)], "item_id string, text string"))
    assert rows_of(found) == [(1, "É before, . After"), (2, None)]


@pytest.mark.parametrize("length", [3, 20, 100, 400])
def test_repeated_text_equals_brute_force(spark, length):
    draw = random.Random(length)
    long = max(300, 3 * length)
    base = ["".join(draw.choice("ab") for _ in range(long)) for _ in range(4)]
    texts = [None, "", "a" * 250, "é€" * 90, "é€" * 90]
    texts += [draw.choice(base)[draw.randint(0, long // 3) : draw.randint(long // 3, long)] + str(i) * 30 for i in range(60)]
    rows = [(i, t) for i, t in enumerate(texts)]
    rows += rows[-2:]
    data = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i : i + length] for t in data for i in range(len(t) - length + 1))
    expected = []
    for (doc_id, _), text in zip(rows, data):
        gone = [False] * len(text)
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        kept = bytes(b for b, g in zip(text, gone) if not g)
        expected.append((doc_id, len(text), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    found = remove_repeated_text(spark.createDataFrame(rows, DOCS), length).withColumn("kept", F.sha2("kept", 256))
    assert rows_of(found) == sorted(expected, key=str)


def test_texts_are_shuffled_once_to_find_and_cut_what_repeats(spark):
    draw = random.Random(8)
    passage = "".join(draw.choices("abcdefgh", k=700))
    texts = ["".join(draw.choices("abcdefgh", k=20_000)) + passage[i % 9 :] for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # join as a large corpus is joined
    try:
        written = shuffled(remove_repeated_text(docs), "dataSize")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(map(len, texts)) < written < 1.5 * sum(map(len, texts))


def lines_left(rows):
    """Texts by doc_id without the lines that stand with a neighbour at an earlier place, pair by pair."""
    seen, left = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        lines = (text or "").split("\n")
        filled = [i for i, line in enumerate(lines) if line.strip()]
        gone, above = set(), None
        for start, end in zip(filled, filled[1:]):
            pair = tuple(lines[start : end + 1])
            if pair in seen:
                gone.update(range(start + (pair == above), end + 1))
            seen.add(pair)
            above = pair
        left[doc_id] = text if text is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
    return left


def test_repeated_lines_go_but_for_the_first_copy(spark):
    draw = random.Random(5)
    passage = "\n".join(f"shared line {i}" for i in range(40))
    texts = ["\n".join(f"own {draw.random()}" for _ in range(draw.randint(0, 9))) + "\n" + passage for _ in range(20)]
    texts += [None, "", "\n\n\n\n", "single", "la\nla\nla\nla\nla", "so\nla\nla\nla"]
    texts += ["\n".join(draw.choices(["a", "b", "c", "", " "], k=draw.randint(1, 12))) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, passage)]
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert {doc_id: r["text"] for doc_id, r in found.items()} == lines_left(rows)
    assert [found[i]["text"] for i in (24, 25)] == ["la\nla", "so"]
    # The passage is found whole in every text, whatever stands above it.
    assert all(found[i]["n_removed"] >= 40 for i in [*range(1, 20), None])
    assert remove_repeated_lines(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("length", [2, 3, 5, 10])
def test_short_passages_in_mid_text_are_removed_whole(spark, length):
    rows = []
    for i in range(60):
        own = [[f"own {i} {part} {n}" for n in range(4)] for part in "ab"]
        rows.append((i, "\n".join([*own[0], *(f"passage {i % 30} line {n}" for n in range(length)), *own[1]])))
    found = {r["doc_id"]: r for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i]["n_removed"] for i in range(60)] == [0] * 30 + [length] * 30
    assert all("passage" not in found[i]["text"] and found[i]["text"].count("own") == 8 for i in range(30, 60))


def test_functions_with_equal_endings_stay_whole(spark):
    # Both source files are made up for the test.
    ending = "    }\n    free(line);\n    return 0;\n}\n"
    rows = [(i, f"int {name}(void) {{\n    while (read_{name}()) {{\n{ending}") for i, name in enumerate(["first", "second"])]
    notice = "\n".join(f"this is sentence {i} of a notice that many pages share" for i in range(3))
    rows += [(i, f"own text {i}\n{notice}\nmore text {i}") for i in range(2, 9)] + [(9, f"own text 9\n{notice}\n{ending}")]
    found = {r["doc_id"]: r["text"] for r in remove_repeated_lines(spark.createDataFrame(rows, DOCS), least_words=20).collect()}
    assert [found[i] for i in range(3)] == [text for _, text in rows[:3]]
    assert [found[i] for i in range(3, 9)] == [f"own text {i}\nmore text {i}" for i in range(3, 9)]
    assert found[9] == f"own text 9\n{ending}"
