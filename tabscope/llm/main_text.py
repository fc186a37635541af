"""Main text of web pages by a conditional random field over their leaf blocks.

Each block is content or not.  Its features are the tags and names (class, id,
role) above it and the look of its text; the field also learns how labels follow
each other down a page.  It is trained on labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscope.llm.page_blocks import Block, leaf_blocks

TRAINING_PAGES = 300


def block_features(block: Block, before: Block | None) -> list[str]:
    words = block.text.count(" ") + 1
    found = {f"in {tag}" for tag in block.inside.tags} | {f"named {name}" for name in block.inside.names}
    found |= {f"own {block.inside.tag}", f"words {min(words.bit_length(), 7)}", "always",
              f"linked {4 * block.linked // max(len(block.text), 1)}", f"end {block.text[-1] in '.!?:;' or block.text[-1]  == chr(8230)}"}
    if "\N{COPYRIGHT SIGN}" in block.text:
        found.add("copyright")
    if before is None or before.inside.above is not block.inside.above:
        found.add("new parent")
    return sorted(found)


@dataclass
class BlockModel:
    """Feature weights for "content" against "other", and scores of label pairs, of first labels and of last ones."""
    weights: dict[str, float]
    pairs: np.ndarray

    def scores(self, features: list[list[str]]) -> np.ndarray:
        get = self.weights.get
        own = np.array([sum(get(f, 0.0) for f in row) for row in features])
        return np.column_stack([np.zeros(len(own)), own])

    def decode(self, features: list[list[str]]) -> list[bool]:
        """Most likely labels of a page's blocks (Viterbi)."""
        if not features:
            return []
        scores, (to_other, to_content) = self.scores(features).tolist(), self.pairs.T.tolist()
        (a, b), back = scores[0], []
        for other, content in scores[1:]:
            from_a, from_b = a + to_other[0] >= b + to_other[1], a + to_content[0] >= b + to_content[1]
            back.append((from_a, from_b))
            a, b = ((a + to_other[0] if from_a else b + to_other[1]) + other,
                    (a + to_content[0] if from_b else b + to_content[1]) + content)
        labels = [b > a]
        for from_a, from_b in reversed(back):
            labels.append(not (from_b if labels[-1] else from_a))
        return labels[::-1]

    def main_text(self, html: str | None) -> str:
        blocks = leaf_blocks(html)
        features = [block_features(b, blocks[i - 1] if i else None) for i, b in enumerate(blocks)]
        return " ".join(b.text for b, content in zip(blocks, self.decode(features)) if content)


def _expected(scores: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Chance of each label at each block, and expected label pairs (forward-backward)."""
    n = len(scores)
    ahead, behind = np.zeros((n, 2)), np.zeros((n, 2))
    ahead[0] = scores[0]
    for i in range(1, n):
        ahead[i] = scores[i] + np.logaddexp(*(ahead[i - 1][:, None] + pairs))
        j = n - 1 - i
        behind[j] = np.logaddexp(*(pairs + scores[j + 1] + behind[j + 1]).T)
    total = np.logaddexp(*ahead[-1])
    steps = ahead[:-1, :, None] + pairs + (scores[1:] + behind[1:])[:, None, :] - total
    return np.exp(ahead + behind - total), np.exp(steps).sum(axis=0)


def train_block_model(pages: Sequence[tuple[list[Block], Sequence[bool]]], passes: int = 6, rate: float = 0.3,
                      shrink: float = 1e-3, seed: int = 0) -> BlockModel:
    """Maximise the likelihood of labelled pages by stochastic gradient steps."""
    pages = [([block_features(b, blocks[i - 1] if i else None) for i, b in enumerate(blocks)], np.array(labels, dtype=int))
             for blocks, labels in pages if blocks]
    model, draw = BlockModel({}, np.zeros((2, 2))), np.random.default_rng(seed)
    for step in range(passes):
        pace = rate / (1 + step)
        for i in draw.permutation(len(pages)):
            features, labels = pages[i]
            chances, pairs = _expected(model.scores(features), model.pairs)
            for row, error in zip(features, (labels - chances[:, 1]).tolist()):
                for name in row:
                    old = model.weights.get(name, 0.0)
                    model.weights[name] = old + pace * (error - shrink * old)
            seen = np.zeros((2, 2))
            np.add.at(seen, (labels[:-1], labels[1:]), 1)
            model.pairs += pace * 0.1 * (seen - pairs - shrink * model.pairs)
    return model


def extract_main_text(pages: DataFrame, model: BlockModel, html_col: str = "html", keep: Sequence[str] = ("page_id", "url")) -> DataFrame:
    """The ``keep`` columns and the main ``text`` of every page; an empty string where there is none."""
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [shared.value.main_text(html.as_py()) for html in batch.column(0)]
            yield pa.record_batch([*batch.columns[1:], pa.array([t.encode("utf-8", "replace").decode() for t in texts], pa.string())],
                                  names=[*keep, "text"])
    rows = pages.select(F.col(html_col).alias("_html"), *keep)
    return rows.mapInArrow(run, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema[1:]) + ", text string")
