"""The language model against context trees worked out one by one in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from termsmith.llm.context_trees import DEPTH, score_texts

SCHEMA = "doc_id long, text string, n_tokens string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text: str | None) -> bytes:
    words = WORD.findall((text or "").translate({c: c + 32 for c in range(65, 91)}))
    return "".join(w + " " for w in words).encode() + b"\n"


class PlainTrees:
    """Counts per (context, decisions so far); everything else is recomputed when asked for."""

    def __init__(self, texts: list[bytes]):
        self.counts, self.children, self.memory = Counter(), {}, {}
        for text in texts:
            padded = b"\n" * DEPTH + text
            for i in range(DEPTH, len(padded)):
                bits = f"{padded[i]:08b}"
                for n in range(8):
                    for depth in range(DEPTH + 1):
                        context = padded[i - depth : i]
                        self.counts[context, bits[:n], bits[n]] += 1
                        if depth:
                            self.children.setdefault((context[1:], bits[:n]), set()).add(context)

    def seen(self, context: bytes, path: str) -> tuple[float, float]:
        """(what the node's own estimate gives to all it saw, what the whole tree below gives)."""
        if (context, path) not in self.memory:
            a, b = (self.counts[context, path, bit] for bit in "01")
            own = math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)
            both = own
            if len(context) < DEPTH:
                below = sum(self.seen(c, path)[1] for c in self.children.get((context, path), ()))
                top = max(own, below)
                both = top + math.log((math.exp(own - top) + math.exp(below - top)) / 2)
            self.memory[context, path] = own, both
        return self.memory[context, path]

    def probability(self, context: bytes, path: str, bit: str, depth: int = 0) -> float:
        node = context[DEPTH - depth :]
        a, b = self.counts[node, path, bit], self.counts[node, path, "10"[int(bit)]]
        own = (a + 0.5) / (a + b + 1)
        if depth == DEPTH:
            return own
        mine, both = self.seen(node, path)
        weight = math.exp(mine - both) / 2
        return weight * own + (1 - weight) * self.probability(context, path, bit, depth + 1)

    def score(self, text: bytes) -> float:
        padded, total = b"\n" * DEPTH + text, 0.0
        for i in range(DEPTH, len(padded)):
            bits = f"{padded[i]:08b}"
            total += sum(math.log10(self.probability(padded[i - DEPTH : i], bits[:n], bits[n])) for n in range(8))
        return total


def made_up_texts() -> list[str | None]:
    rng = random.Random(2)
    words = ["The", "a", "tree", "of", "Trees", "é", "naïve", "log", "xyz\x00", "logs."]
    texts = [rng.choice([" ", "\n\t", "  "]).join(rng.choices(words, k=rng.randint(1, 15))) for _ in range(25)]
    return [*texts, texts[0], None, "", " \t", "unseen wörds ONLY here", "tree " * 300]


def test_scores_equal_plain_trees(spark):
    texts = made_up_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, "a tree", ""), (3, texts[3], "")]
    training = [t for i, t, _ in rows if i is not None and i % 4]
    trees = PlainTrees([plain(t) for t in training])
    counts = Counter(w for t in training for w in [*plain(t).split(), b"\n"])
    total, different = counts.total(), len(counts)
    found = score_texts(spark.createDataFrame(rows, SCHEMA).repartition(3), "doc_id % 4 <> 0").collect()
    assert len(found) == len(rows)
    for row in found:
        text = plain(texts[row.doc_id]) if row.doc_id is not None else b"a tree \n"
        tokens = [*text.split(), b"\n"]
        assert (row.n_tokens, row.n_known, row.train_tokens, row.n_bytes) == (len(tokens), sum(counts[w] > 0 for w in tokens), total, len(text))
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in tokens)
        assert row.base_score == pytest.approx(base)
        assert row.score == pytest.approx(trees.score(text))


def test_no_training_texts_and_no_texts(spark):
    (row,) = score_texts(spark.createDataFrame([(1, "ab", "")], SCHEMA), "false").collect()
    assert row.n_known == 0 and row.score == pytest.approx(-8 * 4 * math.log10(2))
    assert score_texts(spark.createDataFrame([], SCHEMA), "true").collect() == []
