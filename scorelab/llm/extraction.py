"""Main text of web pages: a linear-chain conditional random field over their leaf blocks.

Each block is content or not. Its features (ancestor tags, names of the elements around it
and traits of its text) and the label of the block before it decide together; the Viterbi
algorithm finds the best labels for the whole page. The field is trained on labelled pages
by maximum likelihood.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from scorelab.llm.labelled_pages import MARK, labelled_pages
from scorelab.llm.page_blocks import Block, page_blocks
from scorelab.llm.staging import values, with_computed


@dataclass(frozen=True)
class ContentField:
    """``weights`` holds each feature's score for content over not content; ``moves[a][b]``
    scores label b after label a (1 is content)."""

    weights: dict[str, float]
    moves: tuple[tuple[float, float], tuple[float, float]]

    def decode(self, blocks: list[Block]) -> list[bool]:
        """The best labels of a page, by the Viterbi algorithm."""
        weight, ((stay, enter), (leave, keep)) = self.weights.get, self.moves
        no, yes = 0.0, 0.0
        came: list[tuple[bool, bool]] = []
        for k, block in enumerate(blocks):
            score = sum(weight(f, 0.0) for f in block.features)
            if k:
                came.append((yes + leave > no + stay, yes + keep >= no + enter))
                no, yes = max(no + stay, yes + leave), max(no + enter, yes + keep)
            yes += score
        labels = [yes >= no] if blocks else []
        for from_yes in reversed(came):
            labels.append(from_yes[labels[-1]])
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        """The content blocks of a page, joined by line breaks."""
        blocks = page_blocks(html)
        return "\n".join(b.text for b, main in zip(blocks, self.decode(blocks)) if main)


def _examples(pages: Iterable[str]) -> list[tuple[list[Block], list[int]]]:
    """Blocks and labels of marked pages; the marks are taken off first."""
    out = []
    for page in pages:
        labels = [int(MARK in b.text) for b in page_blocks(page)]
        blocks = page_blocks(page.replace(MARK, ""))
        if blocks:
            out.append((blocks, labels))
    return out


def train_field(
    pages: Iterable[str] | None = None, penalty: float = 0.3, steps: int = 150
) -> ContentField:
    """Fit the field on marked pages (default: :func:`labelled_pages`) by gradient ascent on
    the penalised log-likelihood, with the forward-backward algorithm run on all pages at
    once."""
    examples = _examples(labelled_pages() if pages is None else pages)
    names = sorted({f for blocks, _ in examples for b in blocks for f in b.features})
    column = {f: k for k, f in enumerate(names)}
    pages_n, longest = len(examples), max(len(b) for b, _ in examples)
    x = np.zeros((pages_n, longest, len(names)), np.float32)
    y = np.zeros((pages_n, longest), np.int64)
    there = np.zeros((pages_n, longest), bool)
    for p, (blocks, labels) in enumerate(examples):
        there[p, : len(blocks)] = True
        y[p, : len(labels)] = labels
        for t, block in enumerate(blocks):
            x[p, t, [column[f] for f in block.features]] = 1
    pair = there[:, 1:]
    seen_moves = np.array(
        [[((y[:, :-1] == a) & (y[:, 1:] == b) & pair).sum() for b in (0, 1)] for a in (0, 1)], float
    )
    seen = np.einsum("ptf,pt->f", x, (y * there).astype(np.float32))
    w, moves = np.zeros(len(names)), np.zeros((2, 2))
    speed = [np.full_like(w, 1e-8), np.full_like(moves, 1e-8)]
    for _ in range(steps):
        score = np.zeros((pages_n, longest, 2))
        score[:, :, 1] = x @ w.astype(np.float32)
        forward, backward = np.zeros_like(score), np.zeros_like(score)
        forward[:, 0] = score[:, 0]
        for t in range(1, longest):
            step = np.logaddexp.reduce(forward[:, t - 1, :, None] + moves, axis=1) + score[:, t]
            forward[:, t] = np.where(there[:, t, None], step, forward[:, t - 1])
        for t in range(longest - 2, -1, -1):
            step = np.logaddexp.reduce(moves + (score[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
            backward[:, t] = np.where(there[:, t + 1, None], step, 0)
        total = np.logaddexp.reduce(forward[:, -1], axis=1)[:, None]
        share = np.exp(forward + backward - total[:, :, None])[:, :, 1] * there
        both = (
            forward[:, :-1, :, None] + moves + (score[:, 1:] + backward[:, 1:])[:, :, None]
        ) - total[:, :, None, None]
        expected_moves = (np.exp(np.where(pair[:, :, None, None], both, -np.inf))).sum(axis=(0, 1))
        slopes = (
            seen - np.einsum("ptf,pt->f", x, share.astype(np.float32)) - penalty * w,
            seen_moves - expected_moves - penalty * moves,
        )
        for value, slope, pace in zip((w, moves), slopes, speed):
            pace += slope * slope
            value += 0.5 * slope / np.sqrt(pace)
    return ContentField(
        dict(zip(names, w.tolist())), tuple(tuple(row) for row in moves.tolist())
    )


def extract_main_text(
    pages: DataFrame, field: ContentField | None = None, html_col: str = "html"
) -> DataFrame:
    """``pages`` without its html, plus ``text`` and ``n_chars`` (code points).

    Every whole page is read. A null or empty page has an empty text. Columns called
    ``text`` and ``n_chars`` are replaced.
    """
    field = field or train_field()

    def texts(batch: pa.RecordBatch) -> list[pa.Array]:
        found = [field.main_text(html) for html in values(batch, html_col)]
        return [pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())]

    kept = [c for c in pages.columns if c not in (html_col, "text", "n_chars")]
    return with_computed(pages, "text string, n_chars long", lambda: texts, kept)
