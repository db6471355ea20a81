"""The main text of web pages, by labelling their blocks in context.

A page is read as the sequence of its text blocks. Each is described by the tags
and class names around it and by its words, and a recurrent network that has seen
the whole page decides whether it belongs to the article.
"""

from __future__ import annotations

import html
import random
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsframe.llm import layouts
from opsframe.llm.recurrent import SequenceLabeller
from opsframe.llm.text import slices

# Comments, elements of raw text (to the end of the page if not closed), closed elements
# without readable text, tags, and the text between them.
TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(script|style|title|textarea|iframe)\b.*?(?:</\1\s*>|\Z)
    |<(?!svg\b(?:"[^"]*"|'[^']*'|[^"'>])*+(?<=/)>)(template|noscript|select|svg|object)\b
     (?:[^<]++|<(?!/?\2\b))*+</\2\s*>
    |<[!?][^>]*(?:>|\Z)|<(/?)([a-z][a-z0-9:-]*)((?:"[^"]*"|'[^']*'|[^"'>])*)(?:>|\Z)|([^<]+|<)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp "
                   "small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CLOSES_ITSELF = frozenset("p li dt dd option tr td th".split())
UNREAD = frozenset("template noscript select svg object".split())
PATH_SIZE, WORD_SIZE = 64, 32


@lru_cache(maxsize=1 << 14)
def path_vector(path: tuple[str, ...]) -> np.ndarray:
    """Tags and names from the block outwards, hashed to signed sums; near ones count more."""
    vector = np.zeros(PATH_SIZE, np.float32)
    for depth, names in enumerate(reversed(path)):
        for name in names.split():
            at = zlib.crc32(name.encode())
            vector[at % PATH_SIZE] += (1 if at >> 16 & 1 else -1) / (1 + 0.2 * depth)
    return vector


def word_vector(text: str, linked: int) -> np.ndarray:
    """Hashed words, and the block's length, share of links and punctuation."""
    words = text.split(" ")
    hashed = np.bincount([zlib.crc32(w.encode()) % WORD_SIZE for w in words], minlength=WORD_SIZE)
    return np.concatenate([hashed / np.sqrt((hashed ** 2).sum()), [
        np.log1p(len(words)) / 3, min(1.0, linked / len(text)), text[-1] in ".!?…:;\"”»", "©" in text]]).astype(np.float32)


def readable(tokens: list[tuple[str, ...]]) -> Iterator[tuple[str, ...]]:
    """Tokens outside of closed elements without readable text, which can hold others of their kind."""
    opened: dict[str, list[int]] = {tag: [] for tag in UNREAD}
    closed = {}
    for i, (_, _, slash, tag, attributes, _) in enumerate(tokens):
        tag = tag.lower()
        if tag not in UNREAD:
            continue
        if not slash:
            if tag != "svg" or not attributes.endswith("/"):
                opened[tag].append(i)
        elif opened[tag]:
            closed[opened[tag].pop()] = i
    at = 0
    while at < len(tokens):
        if at in closed:
            at = closed[at]
        else:
            yield tokens[at]
        at += 1


def blocks(page: str) -> tuple[list[str], np.ndarray]:
    """The text blocks of a page in order, and a row of features for each."""
    texts, rows = [], []
    open_: list[tuple[str, str]] = []
    parts: list[str] = []
    path: tuple[str, ...] = ()
    linked = links = 0

    def close() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        if text:
            texts.append(text)
            rows.append(np.concatenate([path_vector(path), word_vector(text, linked)]))
        parts.clear()
        linked = 0

    for _, _, slash, tag, attributes, text in readable(TOKEN.findall(page)):
        if text:
            if not parts or not path:
                path = tuple(names for _, names in open_)
            parts.append(text)
            linked += len(text) if links else 0
            continue
        tag = tag.lower()
        if not tag or tag in UNREAD:
            continue
        if tag in INLINE:
            links += (-1 if slash else 1) * (tag == "a")
            links = max(links, 0)
            if tag == "br":
                parts.append(" ")
            continue
        close()
        links = 0
        if slash:
            if any(tag == name for name, _ in open_):
                while open_.pop()[0] != tag:
                    pass
        elif tag not in EMPTY:
            if tag in CLOSES_ITSELF and open_ and open_[-1][0] == tag:
                open_.pop()
            names = " ".join(value.strip("\"'") for value in NAMES.findall(attributes)) if attributes else ""
            open_.append((tag, f"{tag} {re.sub(r'[-_]+', ' ', names.lower())}"))
    close()
    return texts, np.array(rows) if rows else np.zeros((0, PATH_SIZE + WORD_SIZE + 4), np.float32)


@lru_cache(maxsize=1)
def labeller(pages: int = 1500, seed: int = 1) -> SequenceLabeller:
    """A network trained on made-up layouts, once in each driver process."""
    rng = random.Random(seed)
    rows, labels = [], []
    for _ in range(pages):
        page, wanted = layouts.page(rng)
        rows.append(blocks(page)[1])
        labels.append(np.array(wanted, np.float32))
    return SequenceLabeller(rows[0].shape[1]).fit(rows, labels)


def main_text(pages: DataFrame, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """``id`` and ``text`` of each page: the blocks of the article, one per line.

    Character references are decoded and white space is one blank. A page
    without such blocks, or a null one, has an empty text. Pages are read whole.
    """
    network = labeller()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1, 4 << 20):
                found = [blocks(page or "") for page in batch.column(1).to_pylist()]
                kept = network.predict([rows for _, rows in found])
                texts = ["\n".join(t for t, p in zip(own, scores) if p > 0.5) for (own, _), scores in zip(found, kept)]
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], ["id", "text"])

    pair = pages.select(F.col(id_col).alias("id"), F.col(html_col).cast("string").alias("html"))
    return pair.mapInArrow(run, f"id {pair.schema['id'].dataType.simpleString()}, text string")
