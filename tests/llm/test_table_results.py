"""What the operators return for whole tables, against plain versions of each column."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from freightsync.llm import chat_tree, packing, quality, secrets, url_filters
from freightsync.llm.tokens import vocabulary_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def stored(spark, folder, rows) -> str:
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def test_known_secrets_by_plain_patterns(spark, tmp_path):
    # Invented credentials.
    pieces = [
        "password", "PassWd", "api_key", "APIKEY", "token", "secret", "ſecret", '"', "'", " ", "  ", "\t", ":", "=", "=>",
        "hunter2", "a1b2c3", "short", "AKIA", "AKIA" + "Q7" * 8, "AKIA" + "Q7" * 7 + "Q", "0123456789abcdef" * 2, "deadbeef" * 3, "é", "😀", "\n", "ABC",
    ]
    rng = random.Random(4)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 30))) for _ in range(400)] + [None, "", "token=abcdef " * 3_000]
    kinds = {
        "assign": (re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([a-z0-9+/_.=-]+)""", re.I | re.A), 6),
        "access": (re.compile(r"(AKIA[A-Z0-9]+)"), 20),
        "hex": (re.compile(r"([0-9a-f]+)"), 24),
    }
    found = secrets.document_secrets(spark, stored(spark, tmp_path, list(enumerate(texts)))).collect()
    assert len(found) == len(texts)
    for row in found:
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, (pattern, least)) in enumerate(kinds.items())
            for m in pattern.finditer(texts[row.doc_id] or "")
            if len(m[1]) >= least
        ]
        listed = [name for _, _, name in sorted(spans)]
        counts = Counter(name.partition(":")[0] for name in listed)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == sha256(",".join(listed).encode()).hexdigest()
        assert [s for s in row.spans.split(",") if s and not s.startswith("random")] == listed


def test_packed_pieces_hold_the_ids_of_the_whole_text(spark, tmp_path):
    rng = random.Random(5)
    texts = [None, "", "one", " two  words\n", "é😀 " * 50, " ".join(str(rng.random()) for _ in range(3_000)), "x" * 20_000]
    folder = stored(spark, tmp_path, list(enumerate(texts)) + [(2, "one")])
    encode = Tokenizer.from_file(vocabulary_path().replace(".tiktoken", ".json")).encode
    want = Counter()
    for i, text in [*enumerate(texts), (2, "one")]:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        first = len(ids) % 2048 or 2048
        starts = [0, *range(first, len(ids), 2048)]
        for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
            want[i, piece, start, stop - start, zlib.crc32(np.array(ids[start:stop], "<u4").tobytes())] += 1
    found = packing.packed_documents(spark, folder)
    assert Counter(map(tuple, found.select("doc_id", "piece", "start", "length", "ids_crc32").collect())) == want


def test_shares_of_repeated_sequences(spark):
    rng = random.Random(6)
    texts = [" ".join(rng.choices(["a", "bb", "é", "dddd"], k=rng.randint(0, 120))) for _ in range(60)]
    texts += [" ".join(f"w{k}" for k in range(60)), "one two\n" * 40]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rules = quality.QualityRules()
    for row in quality.repetition_report(table, rules).collect():
        words = WORD.findall(texts[row.doc_id])
        good = row.dup_line_share <= rules.max_line_share
        for n, most in rules.max_ngram_share.items():
            seen, covered = set(), set()
            for i in range(len(words) - n + 1):
                window = tuple(words[i : i + n])
                if window in seen:
                    covered.update(range(i, i + n))
                seen.add(window)
            share = sum(len(words[i]) for i in covered) / max(1, sum(map(len, words)))
            assert abs(row[f"dup_{n}gram_share"] - share) < 1e-9
            good &= share <= most
        assert row.kept == (good and not row.base_failed)


def test_digests_of_conversations(spark):
    # Invented chats.
    chats = {
        1: [("user", "hi"), ("assistant", "é </turn> ok"), ("user", None), ("assistant", "")],
        2: [("user", "hi"), ("assistant", "é </turn> ok"), ("assistant", "\\### Assistant: again\n")],
        3: [("system", ""), ("user", "x" * 30_000)],
        None: [("assistant", "no id")],
    }
    rows = [(i, k, role, text) for i, turns in chats.items() for k, (role, text) in enumerate(turns)]
    random.Random(7).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    found = {r.conv_id: r for r in chat_tree.conversation_digests(table).collect()}
    assert found.keys() == chats.keys()
    for i, turns in chats.items():
        told = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        learned = "".join(text or "" for role, text in turns if role == "assistant")
        assert (found[i].n_turns, found[i].turns_sha256) == (len(turns), sha256(told.encode()).hexdigest())
        assert (found[i].loss_chars, found[i].loss_sha256) == (len(learned), sha256(learned.encode()).hexdigest())
        assert found[i].formatted_chars > len(told) - 2 * len(turns)
    assert chat_tree.conversation_digests(table.limit(0)).count() == 0


def test_bounds_of_hosts_hold_for_pages_not_labelled(spark):
    """Hosts with known shares of bad pages: the bound lies below the share, and closer with more labels."""
    rng = np.random.default_rng(8)
    pages, labels, share = [], [], {}
    for domain in range(40):
        level = rng.beta(1, 3)
        for host in range(5):
            name = f"h{host}.d{domain}.example"
            share[name] = rng.beta(8 * level + 0.1, 8 * (1 - level) + 0.1)
            for _ in range(int(rng.choice([1, 5, 200]))):
                labels.append((len(pages), bool(rng.random() < share[name])))
                pages.append((len(pages), f"http://{name}/"))
    judged = url_filters.judge_urls(
        spark.createDataFrame(pages, "page_id long, url string"), spark.createDataFrame(labels, "page_id long, bad boolean"), rules=()
    )
    found = {r.host: r for r in judged.groupBy("host").agg(F.count("*").alias("n"), F.first("bound").alias("bound")).collect()}
    assert found.keys() == share.keys()
    assert np.mean([found[h].bound <= share[h] for h in share]) >= 0.9
    gap = {n: np.mean([share[h] - found[h].bound for h in share if found[h].n == n]) for n in (1, 5, 200)}
    assert gap[200] < gap[5] < gap[1] and gap[200] < 0.1
