"""Document quality from a convolutional network over bytes, written in numpy.

Learned filters slide over every byte of a text.  Their responses are max-pooled in chunks
that overlap by half; the chunks' maxima, and their mean, feed one logistic output.  So a
stretch of junk shows wherever it stands, and the share of the text that it fills counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.llm.wordarrays import batches

WIDTH = 8  # bytes that a filter sees


@dataclass(frozen=True)
class Training:
    """``sample`` labelled texts of each class at most, of ``max_chars`` at most, fit the filters."""

    sample: int = 1500
    max_chars: int = 20_000
    filters: int = 16
    half_chunk: int = 256
    epochs: int = 8
    batch: int = 16
    rate: float = 0.05


class ByteNetwork:
    def __init__(self, how: Training):
        rng = np.random.default_rng(0)
        self.half = how.half_chunk
        self.filters = rng.normal(0, 0.1, (WIDTH, 256, how.filters)).astype(np.float32)
        self.output = rng.normal(0, 0.1, 2 * how.filters).astype(np.float32)
        self.bias = np.zeros(1, np.float32)

    def respond(self, codes: np.ndarray, tables: np.ndarray, step: int) -> np.ndarray:
        """Responses ``(half chunk, position, filter)`` of all filters at each position.

        ``tables`` hold the weights of ``step`` neighbouring bytes, which ``codes`` name.
        """
        n = len(codes) - WIDTH + step
        total = np.take(tables[0], codes[:n], axis=0, mode="clip")
        part = np.empty_like(total)
        for i in range(1, len(tables)):
            total += np.take(tables[i], codes[i * step : i * step + n], axis=0, mode="clip", out=part)
        return total.reshape(-1, self.half, total.shape[1])

    def layout(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Bytes of all texts, each filled up with zeros to whole half chunks, and each text's first half chunk."""
        raw = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        halves = [-(-(len(r) + WIDTH) // self.half) for r in raw]
        filled = [r.ljust(h * self.half, b"\0") for r, h in zip(raw, halves, strict=True)]
        return np.frombuffer(b"".join([*filled, bytes(WIDTH - 1)]), np.uint8), np.r_[0, np.cumsum(halves)]

    def highest(self, two: np.ndarray, start: int, stop: int, pairs: list[np.ndarray], last: np.ndarray) -> np.ndarray:
        """The filters' highest responses in the half chunks from ``start`` to before ``stop``."""
        responses = self.respond(two[start * self.half : stop * self.half + WIDTH - 2], pairs, 2)
        # The last windows of a text reach into the next one.  With zeros there, they would
        # respond as the window before them, which is all zeros.
        responses[last[(last >= start) & (last < stop)] - start, 1 - WIDTH :] = -np.inf
        return responses.max(axis=1)

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The probability that each text is good, whatever texts stand beside it."""
        # weights are looked up for two neighbouring bytes at a time
        pairs = [(a[:, None] + b[None]).reshape(1 << 16, -1) for a, b in zip(self.filters[::2], self.filters[1::2], strict=True)]
        out = [np.empty(0)]
        for part in batches(texts, 1_000_000):
            codes, first = self.layout(texts[part])
            two = codes[:-1].astype(np.intp) << 8 | codes[1:]
            blocks = range(0, first[-1], 32)  # few enough half chunks to stay in the processor's cache
            last = first[1:] - 1
            halves = np.concatenate([self.highest(two, b, min(b + 32, first[-1]), pairs, last) for b in blocks])
            # a chunk is a half and the one behind it, if the text has one
            following = np.r_[halves[1:], halves[-1:]]
            following[last] = halves[last]
            chunks = np.maximum(halves, following)
            several = np.diff(first) > 1
            chunks[last[several]] = chunks[last[several] - 1]
            count = np.diff(first) - several
            total = np.add.reduceat(chunks, first[:-1]) - np.where(several[:, None], chunks[last], 0)
            pooled = np.hstack([np.maximum.reduceat(chunks, first[:-1]), total / count[:, None]])
            out.append((pooled * self.output).sum(axis=1) + self.bias)
        return 1 / (1 + np.exp(-np.clip(np.concatenate(out).astype(float), -50, 50)))

    def fit(self, texts: list[str], labels: np.ndarray, how: Training) -> None:
        """Minimise the log loss by AdaGrad; through a maximum, only its position learns."""
        rng = np.random.default_rng(1)
        squares = [np.full_like(p, 1e-6) for p in (self.filters, self.output, self.bias)]
        columns = np.arange(how.filters)
        for _ in range(how.epochs):
            for some in np.array_split(rng.permutation(len(texts)), -(-len(texts) // how.batch)):
                steps = [np.zeros_like(p) for p in (self.filters, self.output, self.bias)]
                for i in some:
                    codes, _ = self.layout([texts[i]])
                    responses = self.respond(codes, self.filters, 1)
                    at = responses.argmax(axis=1)
                    halves = np.take_along_axis(responses, at[:, None], axis=1)[:, 0]
                    at += np.arange(len(at))[:, None] * self.half
                    k = max(1, len(at) - 1)
                    later = np.minimum(np.arange(k) + 1, len(at) - 1)
                    earlier = halves[:k] >= halves[later]
                    pick = np.where(earlier, at[:k], at[later])
                    chunks = np.where(earlier, halves[:k], halves[later])
                    top = chunks.argmax(axis=0)
                    pooled = np.r_[chunks[top, columns], chunks.mean(axis=0)]
                    error = 1 / (1 + np.exp(-np.clip(pooled @ self.output + self.bias[0], -50, 50))) - labels[i]
                    steps[1] += error * pooled
                    steps[2] += error
                    weight = np.tile(error * self.output[how.filters :] / k, (k, 1))
                    weight[top, columns] += error * self.output[: how.filters]
                    for j in range(WIDTH):
                        np.add.at(steps[0][j], (codes[pick + j], columns[None, :]), weight)
                for p, g, s in zip((self.filters, self.output, self.bias), steps, squares, strict=True):
                    s += g * g
                    p -= how.rate * g / np.sqrt(s)


def train(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> ByteNetwork:
    """Fit the network to ``docs`` (``doc_id, text``) by ``labels`` (``doc_id, label`` 0 or 1).

    About ``how.sample`` documents of each class, drawn by a hash of their id, go to the
    driver; the bias then takes back the change in the classes' shares.  NULL ids, texts and
    labels are left out.  Without labels of both classes the network is not fitted, and says
    one half or the only label's side.
    """
    known = labels.where("label in (0, 1)").select("doc_id", F.col("label").cast("int").alias("label")).distinct()
    shares = {r.label: r["count"] for r in known.groupBy("label").count().collect()}
    network = ByteNetwork(how)
    if len(shares) < 2:
        network.output[:] = 0
        network.bias[:] = {(): 0, (0,): -5, (1,): 5}[tuple(shares)]
        return network
    ticket = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    drawn = known.where(ticket < F.when(F.col("label") == 0, how.sample / shares[0]).otherwise(how.sample / shares[1]))
    short = docs.where(F.length("text") <= how.max_chars).select("doc_id", "text")
    # the draw is small by its size; the limit holds should one id repeat very often
    rows = sorted(short.join(F.broadcast(drawn), "doc_id").select("text", "label").limit(4 * how.sample).collect())
    classes = np.array([r.label for r in rows], np.float32)
    if rows:
        network.fit([r.text for r in rows], classes, how)
    network.bias += np.log(shares[1] / shares[0]) - np.log(max(1, classes.sum()) / max(1, (1 - classes).sum()))
    return network


def score_quality(docs: DataFrame, network: ByteNetwork, column: str = "quality") -> DataFrame:
    """``docs`` with ``column``, the probability that a text is good; only ``text`` is used.

    All rows and other columns are returned; an input column of that name is replaced.  NULL
    and empty texts get the score of no text.
    """
    score = F.pandas_udf(lambda texts: pd.Series(network.score(texts.tolist())), "double")
    return docs.withColumn(column, score("text"))
