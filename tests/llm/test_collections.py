"""Near duplicates, archives, chats, URL lists and vector search, against plain versions."""

from __future__ import annotations

import hashlib
import io
import random
import re
import struct
from collections import Counter
from datetime import datetime

import numpy as np
import pytest
import zstandard
from pyspark.sql import functions as F

from assayer.llm import chat_snapshots, components, near_dedup, rotated_codes, store, url_lists, warc_zstd
from llm.conftest import prose, table


def plain_sets(text: str | None, width: int) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def plain_groups(texts: dict, width: int, percent: int) -> dict[int, int]:
    sets, group = {i: plain_sets(t, width) for i, t in texts.items()}, {i: i for i in texts}
    ids = sorted(texts)
    for n, i in enumerate(ids):
        for j in ids[n + 1:]:
            if sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def edited(text: str, changes: int, seed: int) -> str:
    draw, words = random.Random(seed), text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"w{draw.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent", "room"), [(3, 85, 2_000_000), (5, 80, 2_000_000), (3, 85, 4000)])
def test_near_duplicates_equal_all_pairs(spark, odd_texts, width, percent, room):
    """Copies with more and more edits, so that many pairs lie just above and below the limit."""
    base = [prose(120, 1000 + k) for k in range(6)]
    texts = odd_texts | {100 + 40 * k + n: edited(t, n % 9, n) for k, t in enumerate(base) for n in range(40)}
    rows = near_dedup.near_duplicates(table(spark, texts), width, percent, task_shingles=room).collect()
    found = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == len(texts) and found == plain_groups(texts, width, percent)
    for r in rows:
        assert r.n_shingles == len(plain_sets(texts[r.doc_id], width)) and r.kept == (r.doc_id == r.component_id)


@pytest.mark.parametrize("copies", [300, 900])
def test_large_groups_of_near_copies_are_compared_in_proportion(spark, copies):
    """Near copies of one text with different edits, and some texts that are like no other."""
    base = prose(100, 5)
    texts = {i: edited(base, 1, i) if i % 50 else prose(100, i) for i in range(copies)}
    sets = spark.createDataFrame([(i, np.array(sorted({hash(x) for x in plain_sets(t, 3)})).tobytes()) for i, t in texts.items()], "id long, shingles binary")
    links, groups = near_dedup.divided(sets.selectExpr("id", "7L as key", f"{copies // 30} as blocks"), sets, 85)
    assert links.count() >= 0.9 * copies
    assert groups.count() < 2.5 * copies


def test_near_duplicates_of_odd_tables(spark, no_docs):
    assert near_dedup.near_duplicates(no_docs).collect() == []
    docs = table(spark, {1: "a b c d e f", 2: "A B C D E F", 3: None})
    docs = docs.union(docs.where("doc_id = 2")).union(docs.selectExpr("null", "text", *docs.columns[2:]).limit(1))
    rows = near_dedup.near_duplicates(docs).collect()
    assert Counter((r.doc_id, r.component_id, r.kept) for r in rows) == Counter({(1, 1, True): 1, (2, 1, False): 2, (3, 3, True): 1, (None, None, True): 1})
    kept = near_dedup.one_per_group(docs)
    assert kept.columns == docs.columns and Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, None])


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, 1002), (1002, 1001), (5, 5), (None, 3)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(301)} | {1000: 1000, 1001: 1000, 1002: 1000}


def test_links_of_one_node_are_spread_over_tasks(spark):
    links = spark.range(1, 20_001).selectExpr("0L as a", "id as b")
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        found = components.with_lowest(links).groupBy(F.spark_partition_id(), "low").count().collect()
    finally:
        for name in settings:
            spark.conf.unset(name)
    assert {r.low for r in found} == {1} and sum(r["count"] for r in found) == 20_000
    assert max(r["count"] for r in found) < 10_000


def test_archives_round_trip(spark):
    same, odd = "é" * 600, "<p>" * 400
    html = {1: same, 2: same, 3: same, 4: None, 5: "", 6: "short", 7: "short", 8: odd, 9: "x" * 2_000_000} | {i: prose(300, i) for i in range(10, 40)}
    pages = spark.createDataFrame([(i, None if i == 8 else f"http://a.example/{i}\r\nx: y", h, "digest") for i, h in html.items()], "page_id long, url string, html string, digest string")
    for rows, texts in ((pages, html), (pages.limit(0), {})):
        folder = store.new_folder(spark, "test-warc")
        found = {r.page_id: r for r in warc_zstd.read_archives(warc_zstd.write_archives(rows, folder), folder).collect()}
        assert set(found) == set(texts)
        for i, r in found.items():
            raw = (texts[i] or "").encode()
            assert (r.payload_bytes, r.payload_digest) == (len(raw), hashlib.sha1(raw).hexdigest())
            assert (r.record_type, r.refers_to) == (("revisit", 3) if i in (1, 2) else ("response", None))


def test_archive_reader_takes_the_dictionary_and_rejects_damage():
    samples = [warc_zstd.record(i, "http://a.example", hashlib.sha1(b).hexdigest(), len(b), b, None, "2024-01-01T00:00:00Z")
               for i, b in enumerate(prose(50, i).encode() for i in range(300))]
    known = zstandard.train_dictionary(4096, samples)
    frames = [zstandard.ZstdCompressor(dict_data=known).compress(x) for x in samples]
    for raw in (known.as_bytes(), zstandard.compress(known.as_bytes())):
        archive = struct.pack("<II", warc_zstd.DICTIONARY_FRAME, len(raw)) + raw + b"".join(frames)
        assert list(warc_zstd.frames(io.BytesIO(archive))) == samples
    with pytest.raises(ValueError, match="ends within"):
        list(warc_zstd.frames(io.BytesIO(archive[:-3])))
    for damaged in (samples[5][:-5] + b"\r\n\r\n", samples[5].replace(b"sha1:", b"sha1:0")):
        with pytest.raises(ValueError):
            warc_zstd.parsed(damaged)


# The chats below are made up for the tests.
def test_only_the_longest_logs_stay(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", "what <|im_end|> is it"), ("assistant", None), (None, "bye")]
    chats = {1: turns[:2], 2: turns[:4], 3: turns, 4: turns, 5: turns[1:], 6: [("user", "hi"), ("assistant", "no")], 7: turns[:3], 8: [("user", "t")] * 2500}
    rows = [(c, n, role, text, "x") for c, said in chats.items() for n, (role, text) in enumerate(said)]
    rows += [rows[0], (None, 0, "user", "hi", "x")]
    found = chat_snapshots.training_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place string")).collect()
    assert {(r.conv_id, r.part, r.turns, r.logs) for r in found} == {(3, 0, 5, 2), (5, 0, 4, 1), (6, 0, 2, 1), (8, 0, 2500, 1), (8, 1, 2500, 1), (8, 2, 2500, 1)}
    text = {(r.conv_id, r.part): r.text for r in found}
    assert text[6, 0] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nno<|im_end|>\n"
    assert text[3, 0].count("<|im_end|>") == 5 and text[8, 2].count("im_start") == 500
    assert chat_snapshots.training_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []


def test_a_long_chat_is_spread_over_tasks(spark):
    # Made-up chats: a long one, its equal, its beginning, and one that differs in the first turn.
    chats = spark.range(12_000).selectExpr("id % 4 as conv_id", "id div 4 as turn", "'user' as role",
                                           "if(id = 3, 'other', concat('say ', id div 4)) as text").where("conv_id <> 2 or turn < 2000")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = chat_snapshots.ordered_turns(chats.where("conv_id = 0")).groupBy("task").count().collect()
        found = chat_snapshots.training_chats(chats).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 1000
    assert {(r.conv_id, r.part, r.turns, r.logs) for r in found} == {(c, p, 3000, 2 if c == 0 else 1) for c in (0, 3) for p in range(3)}
    for r in found:
        said = re.findall(r"user\n(.*?)<", r.text)
        assert said == ["other" if (r.conv_id, n) == (3, 0) else f"say {n}" for n in range(1000 * r.part, 1000 * r.part + 1000)]


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    day = lambda n: datetime(2024, 1, n)
    events = [("spam", "Example.org", day(5), True), ("spam", "example.org", day(10), False), ("spam", "example.org", day(7), True),
              ("bad", "a.example.org/X/", day(1), True), ("bad", "org", day(20), True), ("bad", "net", day(3), True), ("bad", "net", day(3), False), ("bad", None, day(1), True)]
    urls = {1: ("http://u@A.example.org:80/X/y?q#f", 4), 2: ("http://a.example.org/x", 5), 3: ("https://example.org", 10), 4: ("http://notexample.org/", 9),
            5: (None, 9), 6: ("no url", 9), 7: ("http://example.org./", 21), 8: ("http://b.net/a", 3), 9: ("http://a.example.org/X/y", 6), 10: ("http://example.org/", None)}
    captures = spark.createDataFrame([(i, u, d and day(d), "spam") for i, (u, d) in urls.items()], "page_id long, url string, fetched_at timestamp, list string")
    events = spark.createDataFrame(events, "list string, pattern string, changed_at timestamp, listed boolean")
    found = {r.page_id: r.lists for r in url_lists.judged(captures, events).collect()}
    assert found == {1: ["bad"], 2: ["spam"], 3: [], 4: [], 5: [], 6: [], 7: ["bad"], 8: ["bad"], 9: ["bad", "spam"], 10: []}
    assert url_lists.judged(captures.limit(0), events).collect() == []
    assert {r.blocked for r in url_lists.judged(captures, events.limit(0)).collect()} == {False}


def test_lists_judge_like_a_plain_loop(spark):
    """Random captures and list changes, a third of all on one host; compared with a plain version."""
    draw = random.Random(4)
    day = lambda: datetime(2024, 1, draw.randint(1, 28), draw.randint(0, 3))
    hosts = ["a.com", "x.a.com", "b.com", "c.org", "y.x.a.com"]
    patterns = hosts + ["com", "a.com/p", "a.com/p/q", "b.com/p"]
    events = [(draw.choice(["one", "two"]), draw.choice(patterns), day(), draw.random() < 0.5) for _ in range(60)]
    captures = [(i, f"http://{draw.choice(hosts) if i % 3 else 'a.com'}/{draw.choice(['', 'p', 'p/q', 'p/q/r', 'r/p'])}", day()) for i in range(600)]

    def lists(url: str, at: datetime) -> list[str]:
        host, _, path = url.removeprefix("http://").partition("/")
        found = set()
        for name, pattern in {event[:2] for event in events}:
            owner, _, below = pattern.partition("/")
            covers = (host + "/" + path + "/").startswith(pattern + "/") if below else host == owner or host.endswith("." + owner)
            state = max(((changed, listed) for n, p, changed, listed in events if (n, p) == (name, pattern) and changed <= at), default=(None, False))
            if covers and state[1]:
                found.add(name)
        return sorted(found)

    found = url_lists.judged(spark.createDataFrame(captures, "page_id long, url string, fetched_at timestamp"),
                             spark.createDataFrame(events, "list string, pattern string, changed_at timestamp, listed boolean"))
    assert {r.page_id: r.lists for r in found.collect()} == {i: lists(url, at) for i, url, at in captures}


def test_chats_collapse_like_a_plain_loop(spark):
    """Random short chats, made up for the test, many of which begin others or equal them."""
    draw = random.Random(6)
    chats = {i: [(draw.choice(["user", "assistant"]), draw.choice("ab")) for _ in range(draw.randint(1, 6))] for i in range(250)}
    rows = [(i, n, *turn) for i, turns in chats.items() for n, turn in enumerate(turns)]
    found = chat_snapshots.training_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)).collect()
    kept = {i: sum(other == own for other in chats.values()) for i, own in chats.items()
            if not any(other[:len(own)] == own and (len(other) > len(own) or j < i) for j, other in chats.items())}
    assert {r.conv_id: r.logs for r in found} == kept


@pytest.mark.parametrize("size", [64, 5])
def test_nearest_vectors_reach_brute_force(spark, size):
    draw = np.random.default_rng(2)
    vectors = draw.standard_normal((6000, size)).astype(np.float32)
    vectors[1000:1500] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)]
    odd = [(10_000, None, 0), (10_050, [0.0] * size, 0), (10_100, [1.0, None] + [1.0] * (size - 2), 0), (10_150, [float("nan")] * size, 0), (10_200, [1.0], 0), (10_250, [], 0), rows[7]]
    embeddings = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, id int")
    found = rotated_codes.search(embeddings, "vec_id % 50 = 0").collect()
    exact = vectors.astype(np.float64)
    exact /= np.linalg.norm(exact, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 6000, 50):
        cosine = exact @ exact[query]
        cosine[query] = -2
        best = np.lexsort((np.arange(6000), -np.round(cosine, 12)))[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and all(abs(r.score - cosine[r.vec_id]) < 1e-9 for r in own)
        hits += len({r.vec_id for r in own} & set(best.tolist()))
    assert len(found) == 600 and hits >= 0.95 * 600
    assert rotated_codes.search(embeddings.limit(0), "vec_id % 50 = 0").collect() == []
    assert len(rotated_codes.search(embeddings.where("vec_id < 3"), "vec_id = 0").collect()) == 2
