"""Extract the main text of web pages with a recurrent block labeller.

A page is a sequence of blocks.  Each is described by hashed words of its tag path
(elements, classes and ids), hashed words of its text, its length and its share of
links.  A bidirectional LSTM reads the whole sequence, so a block is judged by its
surroundings too, and marks the blocks of the article.

The labeller is trained before use on pages put together from a bounded sample of
the table: real blocks are placed in layouts whose parts are known to be article or
not.  Blocks that the sampled pages mark as article or as something else, by elements such
as <article> and <nav>, go to parts of their kind, so that words and lengths tell too.
Scoring then covers every block of every page; nothing is cut.

Null and empty pages have an empty text.  Repeated rows, null ids and urls and further
columns of any name are allowed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightsync.llm.html_blocks import blocks_of, words_of
from freightsync.llm.recurrent import Weights, new_weights, predict, train
from freightsync.llm.words import small_batches

PATH_SIZE, WORD_SIZE, HIDDEN = 192, 16, 12
INPUTS = PATH_SIZE + WORD_SIZE + 3
BATCH = 64
#: Places for blocks, padding included, that one batch of pages may take.
MOST_CELLS = 20_000

#: Where articles are found, and what else pages show, as opening tags.
ARTICLES = (
    "<article>", "<main>", '<div class="content">', '<div id="main">', '<div class="post body">', '<section class="entry">',
    '<div class="article text">', '<div class="story">', '<main id="content">', '<article class="post">',
)
OTHERS = (
    "<nav>", "<header>", "<footer>", "<aside>", "<form>", '<div class="ad">', '<div class="sidebar">', '<div class="menu">',
    '<ul class="breadcrumb">', '<div class="advert banner">', '<div class="cookie notice">', '<div class="comments">',
    '<section id="comments">', '<div class="comment reply">', '<div class="newsletter subscribe">', '<div class="related links">',
    '<div class="share social">', '<div class="popup modal">', '<div class="promo sponsored">', '<div id="footer">',
    '<div id="header">', '<div class="navigation">', '<div class="login">', '<div class="widget tags">', '<div role="alert">',
    '<div class="consent gdpr">', '<div class="ads">', '<div class="notice">', '<ol class="commentlist">',
)
#: Elements that tell nothing.
WRAPPERS = (
    "<div>", '<div class="container">', '<div class="wrapper">', '<div id="page">', '<section>', '<div class="row">',
    '<div class="inner col">', '<div class="box">', "<table>",
)
#: Elements that say what they hold, and whether that is the article.
MARKS = {"article": True, "main": True, "nav": False, "header": False, "footer": False, "aside": False, "form": False}
#: Share of training pages whose article stands in elements that tell nothing.
UNMARKED = 0.1
INNER = ((), ("p",), ("p",), ("h1",), ("h2",), ("h3",), ("ul", "li"), ("div",), ("blockquote",), ("pre",), ("tr", "td"))


@lru_cache(maxsize=100_000)
def _code(word: str, size: int) -> int:
    return crc32(word.encode()) % size


def text_features(text: str) -> np.ndarray:
    """Shares of hashed words, and the length."""
    out = np.zeros(WORD_SIZE + 1, np.float32)
    words = text.split()
    for word in words:
        out[crc32(word.lower().encode()) % WORD_SIZE] += 1 / len(words)
    out[-1] = np.log1p(len(text)) / 8
    return out


def block_features(blocks: list[tuple[tuple[str, ...], np.ndarray, float]]) -> np.ndarray:
    """A row per block: path words, what text_features says of its text, and its share of links."""
    out = np.zeros((len(blocks), INPUTS), np.float32)
    for row, (path, text, linked) in zip(out, blocks, strict=True):
        for word in path:
            row[_code(word, PATH_SIZE)] = 1
        row[PATH_SIZE:-2] = text
        row[-2:] = linked, 1
    return out


def padded(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Sequences as (time, batch, input), and where they have items."""
    x = np.zeros((max(map(len, rows)), len(rows), INPUTS), np.float32)
    mask = np.zeros(x.shape[:2], np.float32)
    for k, row in enumerate(rows):
        x[: len(row), k], mask[: len(row), k] = row, 1
    return x, mask


def _page(article: np.ndarray, other: np.ndarray, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a page that shows texts of both kinds, given by their features, in a random layout."""
    pick = lambda options: options[rng.integers(len(options))]
    root = ("html", "body", *(w for _ in range(rng.integers(0, 3)) for w in words_of(pick(WRAPPERS))))
    blocks: list[tuple[tuple[str, ...], np.ndarray, float]] = []
    labels: list[int] = []

    def others(path: tuple[str, ...], most: int) -> None:
        for _ in range(rng.integers(0, most)):
            inside = path + words_of(pick(OTHERS)) + words_of(pick(WRAPPERS)) * int(rng.integers(0, 2))
            linked = float(rng.random() < 0.4)
            for _ in range(rng.integers(1, 7)):
                blocks.append((inside + pick(INNER), pick(other), linked))
                labels.append(0)

    others(root, 5)
    path = root + words_of(pick(WRAPPERS if rng.random() < UNMARKED else ARTICLES))
    for _ in range(rng.integers(1, 14)):
        if rng.random() < 0.08:
            others(path, 2)
        blocks.append((path + pick(INNER), pick(article), float(rng.random() < 0.05)))
        labels.append(1)
    others(path if rng.random() < 0.2 else root, 6)
    return block_features(blocks), np.array(labels, np.float32)


def fit(article: np.ndarray, other: np.ndarray, steps: int = 250, seed: int = 7) -> Weights:
    """Train a labeller on pages made of texts of both kinds, given by their features."""
    rng = np.random.default_rng(seed)

    def batches() -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for _ in range(steps):
            pages = [_page(article, other, rng) for _ in range(32)]
            x, mask = padded([rows for rows, _ in pages])
            label = np.zeros_like(mask)
            for k, (_, y) in enumerate(pages):
                label[: len(y), k] = y
            yield x, mask, label

    return train(batches(), new_weights(INPUTS, HIDDEN, rng))


def sample_blocks(pages: DataFrame, html_col: str, most_pages: int, most_blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Features of the texts in articles and in other parts, from at most so many whole pages and blocks.

    A kind that no page marks takes all blocks; without any blocks there is one invented text.
    """

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1):
            blocks = blocks_of(batch[0][0].as_py())
            kinds = [next((MARKS[word] for word in reversed(path) if word in MARKS), None) for path, _, _ in blocks]
            described = pa.array([text_features(text) for _, text, _ in blocks], pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([pa.array(kinds, pa.bool_()), described], ["article", "features"])

    html = pages.select(F.col(html_col).cast("string")).filter(F.length(html_col) > 0).limit(most_pages)
    rows = html.mapInArrow(describe, "article boolean, features array<float>").limit(most_blocks).collect()
    texts = [r.features for r in rows] or [text_features("text")]
    article, other = ([r.features for r in rows if r.article is kind] or texts for kind in (True, False))
    return np.array(article, np.float32), np.array(other, np.float32)


def _below_body(path: tuple[str, ...]) -> tuple[str, ...]:
    """The path without classes and ids of <html> and <body>, which tell pages apart, not blocks."""
    below = path.index("body") + 1 if "body" in path else int(path[:1] == ("html",))
    while below < len(path) and path[below].startswith("."):
        below += 1
    return ("html", "body", *path[below:])


def article_texts(pages: list[str | None], weights: Weights) -> list[str]:
    """The main text of each page: its article's blocks, one per line."""
    found = [[b for b in blocks_of(html or "") if "head" not in b[0]] for html in pages]
    out = [""] * len(pages)
    order = sorted((k for k, blocks in enumerate(found) if blocks), key=lambda k: len(found[k]))
    while order:
        # Pages of like length go together; all are padded to the longest, so long pages go alone.
        size = next((n for n in range(1, min(BATCH, len(order))) if (n + 1) * len(found[order[n]]) > MOST_CELLS), BATCH)
        group, order = order[:size], order[size:]
        x, mask = padded([block_features([(_below_body(path), text_features(text), linked) for path, text, linked in found[k]]) for k in group])
        keep = predict(x, mask, weights) > 0
        for column, k in enumerate(group):
            out[k] = "\n".join(text for (_, text, _), good in zip(found[k], keep[:, column], strict=False) if good)
    return out


def extract_main_text(
    pages: DataFrame,
    weights: Weights | None = None,
    most_training_pages: int = 300,
    most_training_blocks: int = 20_000,
    html_col: str = "html",
    to: str = "text",
) -> DataFrame:
    """Add the main text of every page, and drop its html.

    Without `weights`, a labeller is trained first on at most `most_training_blocks`
    blocks of at most `most_training_pages` pages.
    """
    if weights is None:
        weights = fit(*sample_blocks(pages, html_col, most_training_pages, most_training_blocks))
    shared = pages.sparkSession.sparkContext.broadcast(weights)
    kept = [c for c in pages.columns if c not in (html_col, to)]

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = article_texts(batch[html_col].to_pylist(), shared.value)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, to])

    fields = "".join(f"`{c}` {pages.schema[c].dataType.simpleString()}, " for c in kept)
    return pages.select(*kept, F.col(html_col).cast("string")).mapInArrow(extract, f"{fields}`{to}` string")


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The main text of every page in `pages`."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
