"""Operators on pages and conversations: exact round trips and held-out accuracy."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from freightsync.llm import chat_tree, main_text, url_filters, warc
from freightsync.llm.html_blocks import blocks_of
from freightsync.llm.recurrent import predict


def test_longest_rule_decides_and_reputation_judges_the_rest(spark):
    urls = {
        1: "https://a.example.net/en/1",
        2: "http://a.example.net/de/1?x=/en/",
        3: "http://EXAMPLE.com/de/",
        4: "http://notexample.com/de/",
        5: None,
        6: "no url",
        7: "http://x.org",
        8: "http://bad.info/p",
        9: "http://good.info/p",
    }
    urls |= {k: f"http://{'bad' if k % 2 else 'good'}.info/{k}" for k in range(100, 180)}
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    labels = spark.createDataFrame([(k, k % 2 == 1) for k in range(100, 180)] + [(1, None), (999, True)], "page_id long, bad boolean")
    found = {r.page_id: r for r in url_filters.judge_urls(pages, labels).collect()}
    assert len(found) == len(urls)
    rules = [found[k].rule for k in range(1, 10)]
    assert rules == ["example.net/en/", "net/", "example.com/de/", None, None, None, None, None, None]
    assert [found[k].verdict for k in (1, 2, 3, 8, 9)] == ["allow", "block", "block", "block", "allow"]
    assert (found[2].host, found[2].path, found[5].host, found[6].path, found[7].path) == ("a.example.net", "/de/1", "", "", "")
    assert url_filters.judge_urls(pages, labels.limit(0)).count() == len(urls)
    assert url_filters.judge_urls(pages.limit(0), labels).count() == 0


def test_archives_give_back_every_capture_in_order(spark, tmp_path):
    payloads = ["<p>one</p>", "two\r\n\r\nWARC/1.1\r\n", "", None, "é" * 50_000, "<p>one</p>", "", "WARC/1.1"]
    rows = [(k, f"http://h{k % 3}.example/{k}\n", p or "") for k, p in enumerate(payloads)] + [(None, None, "no id")]
    pages = spark.createDataFrame(rows, "capture_id long, url string, payload string").selectExpr(
        "*", "timestamp_seconds(coalesce(capture_id, 0)) as captured_at"
    )
    warc.write_archives(pages.repartition(3), str(tmp_path / "archives"))
    found = warc.capture_history(spark, str(tmp_path / "archives")).collect()
    assert [(r.url_key, r.captured_at) for r in found] == sorted((r.url_key, r.captured_at) for r in found)
    first = {}
    for k, _, p in rows:
        first.setdefault(p, k)
    want = {
        None if k is None else str(k): (
            len(p.encode()),
            base64.b32encode(hashlib.sha1(p.encode()).digest()).decode(),
            None if first[p] == k else str(first[p]),
        )
        for k, _, p in rows
    }
    assert {r.capture_id: (r.payload_bytes, r.payload_digest, r.refers_to) for r in found} == want
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in found)


def test_loser_tree_merges_any_number_of_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.choice("abc"), str(rng.randint(0, 9)), str(rng.randint(0, 99))) for _ in range(rng.randint(0, 20))) for _ in range(k)]
        assert list(warc.merge_runs(runs)) == sorted(row for run in runs for row in run)


def test_blocks_are_merged_while_they_arrive():
    rng = random.Random(2)
    width, size, rows = len(warc.CAPTURE), 20, []
    for archive in ("a", "b", "c"):
        # Half of the captures are of one url, some of them repeated.
        keys = sorted((rng.choice(["hot", f"u{k:04}"]), f"{rng.randint(0, 999):03}", str(k % 50)) for k in range(2_000))
        run = [(*key, *[None] * (width - 5), archive, k) for k, key in enumerate(keys)]
        rows += [row + run[k - k % size][:3] for k, row in enumerate(run)]
    rows.sort(key=lambda row: (row[width:], row[width - 2], row[:3]))
    given, merged, most = 0, [], 0

    def arrivals():
        nonlocal given
        for start in range(0, len(rows), 50):
            given += len(rows[start : start + 50])
            yield rows[start : start + 50]

    for part in warc.merge_blocks(arrivals()):
        merged += part
        most = max(most, given - len(merged))
    assert [row[:3] for row in merged] == sorted(row[:3] for row in rows)
    assert len(set(merged)) == len(rows)
    assert most <= 3 * size


def test_history_of_many_small_archives_finds_each_record(spark, tmp_path):
    path = str(tmp_path / "archives")
    rows = [(k, "http://hot.example/" if k % 3 else f"http://h{k}.example/", f"page {k}") for k in range(300)]
    pages = spark.createDataFrame(rows, "capture_id long, url string, payload string").withColumn(
        "captured_at", F.timestamp_seconds(F.lit(1_000) - F.col("capture_id"))
    )
    warc.write_archives(pages, path, records_per_archive=7)
    found = warc.capture_history(spark, path).collect()
    order = [(r.url_key, r.captured_at, r.capture_id) for r in found]
    assert order == sorted(order) and sorted(int(r.capture_id) for r in found) == list(range(300))
    assert len({r.archive for r in found}) >= 300 / 7
    for r in found[::50]:
        with gzip.open(r.archive.removeprefix("file:")) as archive:
            archive.seek(r.position)
            record = archive.read(2_000).split(b"WARC/1.1")[1].decode()
        assert f"<urn:capture:{r.capture_id}>" in record and record.rstrip().endswith(f"page {r.capture_id}")
    warc.write_archives(pages.limit(0), str(tmp_path / "none"))
    assert warc.capture_history(spark, str(tmp_path / "none")).count() == 0


@pytest.fixture(scope="module")
def labeller():
    rng = random.Random(1)
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(400)]
    described = np.array([main_text.text_features(text) for text in texts])
    return main_text.fit(described, described), described


def test_labeller_on_held_out_pages(labeller):
    weights, texts = labeller
    rng = np.random.default_rng(123)
    wrong = total = 0
    for _ in range(200):
        rows, label = main_text._page(texts, texts, rng)
        x, mask = main_text.padded([rows])
        wrong += int(((predict(x, mask, weights)[:, 0] > 0) != (label > 0)).sum())
        total += len(label)
    assert wrong <= 0.005 * total


def test_main_text_of_odd_pages(spark, labeller):
    page = (
        '<html><head><title>t</title></head><body><div class="cookie notice">We use cookies</div><nav><a href=/>Home</a></nav>'
        "<article><h1>A title</h1><p>First &amp; real\n paragraph.<p>Second <b>bold</b>.<script>var p='<p>no</p>'</script></article>"
        '<div class="comments"><p>Nice!</p></div><footer>&copy;</footer></body></html>'
    )
    rows = [(1, page, "x"), (2, None, "x"), (3, "", "x"), (None, "<!-- open", "x")]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, html string, text string"), labeller[0])
    assert [r.text for r in found.collect()] == ["A title\nFirst & real paragraph.\nSecond bold.", "", "", ""]


def test_articles_without_marks_are_told_by_their_words_and_lengths(spark):
    # Invented pages: long paragraphs beside short menu entries and notices.
    rng = random.Random(6)
    say = lambda n: " ".join("".join(rng.choices("aeinorst", k=rng.randint(2, 8))) for _ in range(n))
    pages, articles = [], []
    for k in range(160):
        paragraphs = [say(rng.randint(25, 60)) for _ in range(rng.randint(2, 6))]
        menu, notes = ("".join(f"<li>{say(2)}</li>" for _ in range(5)) for _ in range(2))
        tag = "article" if k < 80 else "div"
        body = f"<nav><ul>{menu}</ul></nav><{tag}>{''.join(f'<p>{p}</p>' for p in paragraphs)}</{tag}><footer><ul>{notes}</ul></footer>"
        pages.append(f'<html class="no-js"><head><title>{say(9)}</title></head><body>{body}</body></html>')
        articles.append("\n".join(paragraphs))
    marked = spark.createDataFrame([(p,) for p in pages[:80]] + [(None,), ("",)], "html string")
    article, other = main_text.sample_blocks(marked, "html", 100, 10_000)
    assert len(article) == sum(a.count("\n") + 1 for a in articles[:80]) and len(other) == 800
    found = main_text.article_texts(pages[80:], main_text.fit(article, other))
    assert sum(f == a for f, a in zip(found, articles[80:], strict=True)) >= 76


def test_a_sample_without_pages_or_marks(spark):
    article, other = main_text.sample_blocks(spark.createDataFrame([], "html string"), "html", 10, 10)
    assert article.shape == other.shape == (1, main_text.WORD_SIZE + 1)
    plain = spark.createDataFrame([("<p>one</p><p>two</p>",)], "html string")
    assert [len(kind) for kind in main_text.sample_blocks(plain, "html", 10, 10)] == [2, 2]


def test_blocks_know_their_path_and_links():
    blocks = blocks_of('<div class="Menu top"><a href="x>y">go</a></div>tail')
    assert blocks == [(("div", ".menu", ".top"), "go", 1.0), ((), "tail", 0.0)]


def test_broken_and_very_long_pages_take_time_in_proportion():
    start = time.perf_counter()
    assert blocks_of("<p>text</p>" + "<div " * 1_000_000) == [(("p",), "text", 0.0)]
    assert len(blocks_of("<p>a" * 50_000)) == 50_000
    assert time.perf_counter() - start < 20


def test_conversations_come_back_and_share_their_beginnings(spark):
    # Invented chat turns, some with control strings of templates.
    odd = ["\\### Assistant: </turn> ok", "<turn user>\n\\\\</turn>\n", "\\", "<|endoftext|>", "", None, "é\n" * 30]
    chats = {k: [("user", "hello"), ("assistant", odd[k % 7]), (None, odd[(k + 3) % 7])] for k in range(21)}
    chats |= {k: chats[0] for k in range(50, 60)} | {99: [("assistant", "long " * 900)], None: [("user", "x")]}
    rows = [(i, n, role, text) for i, turns in chats.items() for n, (role, text) in enumerate(turns)]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    sequences = chat_tree.chat_sequences(table, capacity=600)
    found = {r.conv_id: r for r in chat_tree.read_conversations(sequences).collect()}
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        assert [(t.role, t.text) for t in found[i].turns] == [(r or "", t or "") for r, t in turns]
        assert found[i].learned == [t or "" for r, t in turns if r == "assistant"]
    written = sum(len(r.ids) // 4 for r in sequences.collect())
    assert written < len("".join(r.formatted for r in found.values())) / 2
    for sequence in sequences.collect():
        assert len(sequence.ids) <= 4 * 600 or len(sequence.conversations) == 1
        for turn in sequence.turns:
            assert turn.position == sum(s.stop - s.start for s in turn.attends)
