"""Main text of web pages, by a conditional random field over a page's text blocks.

A page is the sequence of its leaf blocks. Features of each block's ancestors and text
say whether it belongs to the article; a linear chain adds that neighbours tend to
agree, and Viterbi decoding finds the best labels for the page as a whole. The field
learns from pages whose own mark-up tells what the article is. Part of them are shown
to it without that mark-up, so that it also judges pages that have none.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelguard.llm.tables import read

#: Labelled pages that the field learns from, at most.
TRAINING_PAGES = 200
TRAINING_STEPS = 150

#: Every piece matches from its first character on, at worst up to the page's end, so that broken pages take no longer than others.
MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][a-zA-Z0-9:-]*)"
    r"((?:=\s*\"[^\"]*+(?:\"|\Z)|=\s*'[^']*+(?:'|\Z)|[^>])*+)(>|\Z)", re.S)
ATTRIBUTE = re.compile(r"(?:^|\s)(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements without text for readers, elements without an end tag, and elements that don't end a block.
SILENT = frozenset("script style template noscript head title svg math iframe object textarea select canvas audio video".split())
#: Silent elements whose content is no mark-up: only their own end tag ends them.
RAW_ENDS = {name: re.compile(rf"</{name}(?=[\s/>])", re.I) for name in ("script", "style", "title", "textarea", "iframe")}
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())

#: Elements and words of class, id or role that surround an article, and that surround other text.
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article articlebody main post entry story content".split())
OTHER_TAGS = frozenset("nav footer aside form button menu dialog".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer "
    "login menu modal nav navbar navigation newsletter notice notices alert pagination popup promo promoted recommended related replies reply respond search share sharing "
    "sidebar signup social sponsor sponsored subscribe toolbar widget".split())
#: Words for surroundings in which no article begins, like an aside, and words that make a name tell of a page's layout or topic instead.
ASIDE_WORDS = frozenset("comment comments complementary disqus recommended related replies respond".split())
PROPERTY_WORDS = frozenset("category closed disabled enabled has no open tag with without".split())
#: What surrounds a block: the article, other text, or other text in which no article begins.
ARTICLE, OTHER, ASIDE = 1, -1, -2

FEATURES = ("always", "in_article", "in_other", "paragraph", "heading", "item", "linked", "short", "medium", "long", "sentence", "first", "last")


class Block(NamedTuple):
    """A leaf block: its text, its tag, what surrounds it most closely (1 article, -1 other, 0 neither) and its linked share."""

    text: str
    tag: str
    within: int
    linked: float


def _role(tag: str, attributes: str, within: int, nested: bool) -> int:
    """What an element makes of its content, 0 if nothing new; ``nested`` tells whether it lies in an article element."""
    if within == ASIDE or tag == "aside":
        return ASIDE
    if tag in OTHER_TAGS or tag == "header" and within != ARTICLE:
        return OTHER
    if tag in ("body", "html"):
        return 0
    # Class words of an article often name its topic or layout; only one inside another can be a comment or a teaser.
    if tag in ARTICLE_TAGS and not nested:
        return ARTICLE
    names = [set(re.split(r"[^a-z]+", name)) for value in ATTRIBUTE.findall(attributes) for name in "".join(value).lower().split()] if attributes else []
    if any(name & ASIDE_WORDS and not name & PROPERTY_WORDS or name == {"sidebar"} for name in names):
        return ASIDE
    if tag in ARTICLE_TAGS:
        return ARTICLE
    words = set().union(*names)
    if words & OTHER_WORDS:
        return OTHER
    return ARTICLE if words & ARTICLE_WORDS else 0


def page_blocks(page: str) -> list[Block]:
    """The leaf blocks of a page in order; runs of white space are one space and blank blocks are left out."""
    blocks: list[Block] = []
    # Open elements: name, what surrounds their content, and the closest one that is a block.
    stack: list[tuple[str, int, str]] = [("", 0, "")]
    opened: Counter[str] = Counter()
    parts: list[str] = []
    linked, at, after, silent = 0, 0, 0, ""

    def end_block() -> None:
        nonlocal linked
        if parts and (text := " ".join(html.unescape("".join(parts)).split())):
            blocks.append(Block(text, stack[-1][2], max(OTHER, stack[-1][1]), min(1.0, linked / len(text))))
        parts.clear()
        linked = 0

    while match := MARKUP.search(page, after):
        closing, name, attributes, end = match.groups()
        after = match.end()
        if name and not end:
            # A quote is open to the end of the page: the tag ends at its first ">", or else is text.
            after = page.find(">", match.start()) + 1
            if not after:
                break
            attributes = page[match.start(3) : after - 1]
        if name and not closing and name.lower() in RAW_ENDS and not attributes.endswith("/"):
            ended = RAW_ENDS[name.lower()].search(page, after)
            content = ended.start() if ended else len(page)
        else:
            content = after
        if silent:
            if closing and name.lower() == silent:
                silent, at = "", after
            after = content
            continue
        if match.start() > at:
            parts.append(page[at : match.start()])
            if any(t == "a" for t, _, _ in stack[-3:]):
                linked += match.start() - at
        at, after = after, content
        if not name:
            continue
        name = name.lower()
        if name not in INLINE:
            end_block()
        if name == "br":
            parts.append(" ")
        if closing:
            while opened[name]:
                last = stack.pop()[0]
                opened[last] -= 1
                if last == name:
                    break
        elif name in SILENT:
            silent = "" if attributes.endswith("/") or name == "head" else name
        elif name not in VOID:
            if name in ("p", "li", "b", "a") and stack[-1][0] == name:
                opened[stack.pop()[0]] -= 1
            _, within, block = stack[-1]
            role = _role(name, attributes, within, name in ARTICLE_TAGS and opened["article"] > 0)
            stack.append((name, role or within, block if name in INLINE else name))
            opened[name] += 1
    if not silent and at < len(page):
        parts.append(page[at:])
    end_block()
    return blocks


def block_features(blocks: list[Block]) -> np.ndarray:
    """One row of 0/1 features per block, of its surroundings (the first three) and of its own tag and text."""
    rows = [(
        1, b.within == 1, b.within == -1, b.tag == "p", b.tag in ("h1", "h2", "h3", "h4", "h5", "h6"), b.tag in ("li", "td", "dt", "dd"), b.linked > 0.5,
        len(b.text) < 30, 30 <= len(b.text) < 120, len(b.text) >= 120, b.text[-1] in ".!?…\"”»", i == 0, i == len(blocks) - 1) for i, b in enumerate(blocks)]
    return np.array(rows, np.float32).reshape(-1, len(FEATURES))


def judged_features(features: np.ndarray) -> np.ndarray:
    """The features that count: where mark-up tells what surrounds a block, its own tag and text do not.

    A list, table or quotation in an article so stays as surely as a paragraph, and a
    notice in its midst goes however it is worded.
    """
    told = features[:, 1:3].any(1)
    return np.where(told[:, None] & (np.arange(len(FEATURES)) > 2), np.float32(0), features)


class Field(NamedTuple):
    """Weights for "belongs to the article": of features, and of moving from label i to label j."""

    weights: np.ndarray
    moves: np.ndarray


def train_field(pages: list[np.ndarray], labels: list[np.ndarray], steps: int = TRAINING_STEPS) -> Field:
    """Fit the field to labelled pages by gradient ascent on their likelihood.

    Pages are handled side by side: forward and backward sums take one array
    operation per block position. Without pages, only mark-up counts.
    """
    n = len(FEATURES)
    weights, moves = np.zeros(n), np.zeros((2, 2))
    if not pages:
        weights[[1, 2]] = 4, -4
        return Field(weights, moves)
    longest = max(map(len, pages))
    x, y, real = np.zeros((len(pages), longest, n)), np.zeros((len(pages), longest), int), np.zeros((len(pages), longest), bool)
    for i, (page, label) in enumerate(zip(pages, labels)):
        x[i, : len(page)], y[i, : len(page)], real[i, : len(page)] = page, label, True
    pairs = real[:, 1:]
    seen = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & pairs).sum() for b in (0, 1)] for a in (0, 1)])
    speed, total = np.zeros(n + 4), real.sum()
    for _ in range(steps):
        scores = np.stack([np.zeros(real.shape), x @ weights], 2)
        forward, backward = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            step = np.logaddexp(forward[:, t - 1, :1] + moves[0], forward[:, t - 1, 1:] + moves[1]) + scores[:, t]
            forward[:, t] = np.where(real[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            after = scores[:, t + 1] + backward[:, t + 1]
            step = np.logaddexp(after[:, :1] + moves[:, 0], after[:, 1:] + moves[:, 1])
            backward[:, t] = np.where(real[:, t + 1, None], step, 0)
        whole = np.logaddexp(forward[:, -1, 0], forward[:, -1, 1])
        inside = np.exp(forward + backward - whole[:, None, None])[..., 1] * real
        joint = np.exp(forward[:, :-1, :, None] + moves + (scores + backward)[:, 1:, None, :] - whole[:, None, None, None]) * pairs[..., None, None]
        gradient = np.concatenate([np.einsum("pt,ptf->f", y * real - inside, x), (seen - joint.sum((0, 1))).ravel()]) / total
        gradient -= 1e-4 * np.concatenate([weights, moves.ravel()])
        speed = 0.9 * speed + gradient
        weights, moves = weights + speed[:n], moves + speed[n:].reshape(2, 2)
    return Field(weights, moves)


def decode(features: np.ndarray, field: Field) -> np.ndarray:
    """The most likely labels of a page's blocks (Viterbi)."""
    if not len(features):
        return np.zeros(0, bool)
    (stay_out, enter), (leave, stay_in) = field.moves.tolist()
    scores = (features @ field.weights).tolist()
    out, inside, back = 0.0, scores[0], []
    for score in scores[1:]:
        back.append((inside + leave > out + stay_out, inside + stay_in > out + enter))
        out, inside = max(out + stay_out, inside + leave), max(out + enter, inside + stay_in) + score
    labels = [inside > out]
    for choice in reversed(back):
        labels.append(choice[labels[-1]])
    return np.array(labels[::-1])


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        features, labels = [], []
        for page in batch.column(0).to_pylist():
            blocks = page_blocks(page)
            features.append(block_features(blocks).tobytes())
            labels.append(np.array([b.within == 1 for b in blocks], np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(features, pa.binary()), pa.array(labels, pa.binary())], ["features", "labels"])


def learn_field(pages: DataFrame, most: int = TRAINING_PAGES) -> Field:
    """Learn from up to ``most`` pages (html) that mark their article, drawn by a hash of the page.

    Of every four, one is shown with a notice, worded like the article, in its
    midst, one without the article's mark-up, one without that of its
    surroundings and one without either. On pages without the article's mark-up every
    third of its paragraphs is shown as an item of a list or table.
    """
    marked = pages.where(F.lower("html").rlike("<(article|main)[ >]")).select("html")
    drawn = marked.withColumn("draw", F.xxhash64("html")).orderBy("draw").limit(most).select("html")
    rows = drawn.mapInArrow(_examples, "features binary, labels binary").collect()
    features = [np.frombuffer(r.features, np.float32).reshape(-1, len(FEATURES)).copy() for r in rows]
    labels = [np.frombuffer(r.labels, np.uint8) for r in rows]
    for i, (page, label) in enumerate(zip(features, labels)):
        inside = np.flatnonzero(label)
        if i % 4 == 0 and len(inside):
            notice = page[inside[i // 4 % len(inside)]].copy()
            notice[1:3] = 0, 1
            middle = inside[len(inside) // 2]
            features[i], labels[i] = np.insert(page, middle, notice, 0), np.insert(label, middle, 0)
        if i % 2:
            listed = inside[i % 3 :: 3]
            page[listed, 5], page[listed, 3] = np.maximum(page[listed, 3], page[listed, 5]), 0
        page[:, [1] * (i % 4 in (1, 3)) + [2] * (i % 4 in (2, 3))] = 0
    full = [i for i, page in enumerate(features) if len(page)]
    return train_field([judged_features(features[i]) for i in full], [labels[i] for i in full])


def main_texts(pages: DataFrame, field: Field) -> DataFrame:
    """Extract the article of every page (page_id, url, html): its blocks, joined by line ends.

    Returns page_id, url and text. Null and blank pages, and pages without an
    article, have an empty text. Repeated rows are handled each.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(2).to_pylist():
                blocks = page_blocks(page or "")
                texts.append("\n".join(b.text for b, keep in zip(blocks, decode(judged_features(block_features(blocks)), field)) if keep))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())], ["page_id", "url", "text"])

    return pages.select("page_id", "url", "html").mapInArrow(extract, "page_id bigint, url string, text string")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = read(spark, folder, "pages")
    return main_texts(pages, learn_field(pages)).withColumn("n_chars", F.char_length("text").cast("bigint"))
