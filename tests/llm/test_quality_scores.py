"""Quality scores of single texts, and columns whose names clash with those of the operators."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pricelens.llm import lines, minhash, quality, secret_scan


@pytest.fixture(scope="module")
def network():
    """A network whose filters respond to any bytes, so that foreign ones would show."""
    made = quality.ByteNetwork(quality.Training())
    rng = np.random.default_rng(3)
    made.filters[:] = rng.normal(0, 1, made.filters.shape)
    made.output[:] = rng.normal(0, 1, made.output.shape)
    return made


def plain_score(network, text):
    """Each window, half chunk and chunk in turn, with zeros behind the text."""
    half, width = network.half, quality.WIDTH
    data = (text or "").encode()
    halves = -(-(len(data) + width) // half)
    data = data.ljust(halves * half + width, b"\0")
    respond = lambda p: sum(network.filters[i, data[p + i]].astype(float) for i in range(width))
    best = [np.max([respond(p) for p in range(h * half, (h + 1) * half)], axis=0) for h in range(halves)]
    chunks = [np.maximum(a, b) for a, b in zip(best, best[1:], strict=False)] or best
    pooled = np.r_[np.max(chunks, axis=0), np.mean(chunks, axis=0)]
    return 1 / (1 + np.exp(-(pooled @ network.output + network.bias[0])))


def test_scores_do_not_depend_on_neighbours(network):
    rng = random.Random(1)
    texts = ["".join(rng.choice("abcdef é&7") for _ in range(n)) for n in (1, 7, 240, 247, 248, 249, 256, 500, 505, 900, 3000)] + [None, ""]
    together = network.score(texts)
    assert np.allclose(together, [plain_score(network, t) for t in texts], atol=1e-4)
    order = rng.sample(range(len(texts)), len(texts))
    assert np.array_equal(network.score([texts[i] for i in order]), together[order])
    assert np.array_equal(np.concatenate([network.score([t]) for t in texts]), together)


def test_clashing_columns(spark, network):
    # the credential is made up for the test
    rows = [(i, f"token=abcdef{i}\nshared line\nend", f"s{i}", *["mine"] * 7) for i in range(8)]
    names = "text_id", "_text_id", "removed_lines", "quality", "cut", "secrets", "held_kinds"
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *(f"{c} string" for c in names)]))
    results = {
        "removed_lines": lines.without_boilerplate(docs), "quality": quality.score_quality(docs, network), "secrets": secret_scan.find_secrets(docs),
        None: minhash.without_near_duplicates(docs),
    }
    for own, found in results.items():
        assert sorted(found.columns) == sorted(docs.columns)
        kept = found.collect()
        assert all(r[c] == "mine" for r in kept for c in names if c != own) and len(kept) == 8
