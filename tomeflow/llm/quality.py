"""Quality of texts by a small convolutional network over their bytes.

Filters of a few bytes slide over the whole text.  In overlapping chunks each
filter keeps its strongest answer; the answers are averaged over the chunks and
weighed into one probability.  Training and scoring are numpy: filters are
tables of one weight per place and byte, so a filter's answer is a sum of lookups.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.llm.tables import other_columns

WIDTH = 4     # bytes that a filter sees
STEP = 256    # chunks begin every STEP bytes and are twice as long
PIECE = 1 << 17
ROUNDS = 12


class Network(NamedTuple):
    filters: np.ndarray  # place, byte, filter
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def answers(data: np.ndarray, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Every filter at every position, by two lookups of two bytes each."""
    two = data[:-1].astype(np.int32) * 256 + data[1:]
    return pairs[0][two[:-2]] + pairs[1][two[2:]]


def pair_tables(net: Network) -> tuple[np.ndarray, np.ndarray]:
    f = net.filters.astype(np.float32)
    return tuple((f[k][:, None] + f[k + 1][None]).reshape(65536, -1) for k in (0, 2))


def chunk_answers(text: bytes, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """Strongest answers in each chunk of a text; texts are read in pieces, so their length costs no memory."""
    data = np.frombuffer(text + bytes(max(0, WIDTH - len(text))), np.uint8)
    steps = []
    for lo in range(0, len(data) - WIDTH + 1, PIECE):
        own = answers(data[lo:lo + PIECE + WIDTH - 1], pairs)
        steps.append(np.maximum.reduceat(own, np.arange(0, len(own), STEP), axis=0))
    top = np.concatenate(steps)
    return np.maximum(top[:-1], top[1:]) if len(top) > 1 else top


def probability(net: Network, top: np.ndarray) -> float:
    signal = np.maximum(top + net.bias, 0).mean(axis=0) @ net.weights + net.offset
    return float(1 / (1 + np.exp(-np.clip(signal, -30, 30))))


def train(texts: list[list[bytes]], labels: np.ndarray, filters: int = 16, rounds: int = ROUNDS, rate: float = 0.02) -> Network:
    """Fit the network by gradient steps (Adam); every round takes another of a text's chunks."""
    draw = np.random.default_rng(11)
    size = 2 * STEP
    params = [draw.normal(0, 0.3, (WIDTH, 256, filters)), np.zeros(filters), draw.normal(0, 0.3, filters), np.zeros(1)]
    first, second, step = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params], 0
    for turn in range(rounds):
        chunks = [chunks[turn % len(chunks)] for chunks in texts]
        data = [np.frombuffer(t + bytes(max(0, WIDTH - len(t))), np.uint8) for t in chunks]
        order = draw.permutation(len(data))
        for lo in range(0, len(order), 32):
            some, grads = order[lo:lo + 32], [np.zeros_like(p) for p in params]
            for i in some:
                own_size = size if draw.random() < 0.75 else draw.integers(12, 120)  # short texts count too
                begin = draw.integers(0, max(1, len(data[i]) - own_size + 1))
                chunk = data[i][begin:begin + own_size]
                places = len(chunk) - WIDTH + 1
                own = sum(params[0][k][chunk[k:k + places]] for k in range(WIDTH))
                at = own.argmax(axis=0)
                top = own[at, np.arange(filters)] + params[1]
                live = np.maximum(top, 0)
                error = (1 / (1 + np.exp(-np.clip(live @ params[2] + params[3][0], -30, 30))) - labels[i]) / len(some)
                back = error * params[2] * (top > 0)
                for k in range(WIDTH):
                    grads[0][k, chunk[at + k], np.arange(filters)] += back
                grads[1] += back
                grads[2] += error * live
                grads[3] += error
            step += 1
            for p, g, a, b in zip(params, grads, first, second):
                a += 0.1 * (g - a)
                b += 0.001 * (g * g - b)
                p -= rate * (a / (1 - 0.9 ** step)) / (np.sqrt(b / (1 - 0.999 ** step)) + 1e-8)
    return Network(params[0], params[1], params[2], float(params[3][0]))


def fit_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text: str = "text", label: str = "quality",
                sample_rows: int = 3000) -> Network:
    """Train on at most ``sample_rows`` labelled documents, by chunks drawn from all over their texts.

    Rows with a null id, text or label are left out.  With one label only, or none, the
    network learns that label's share.
    """
    drawn = (labels.select(F.col(id_column).alias("_id"), F.col(label).cast("int").alias("label")).dropna()
             .orderBy(F.xxhash64("_id"), "_id").limit(sample_rows))
    places = F.greatest(F.lit(1), F.length("text") - 2 * STEP + 1)
    chunks = F.transform(F.sequence(F.lit(1), F.lit(ROUNDS)),
                         lambda i: F.substring("text", (F.pmod(F.xxhash64("_id", i), places) + 1).cast("int"), F.lit(2 * STEP)))
    rows = (docs.select(F.col(id_column).alias("_id"), F.col(text).alias("text")).join(F.broadcast(drawn), "_id").dropna()
            .select("_id", chunks.alias("chunks"), "label").toPandas().sort_values("_id"))
    return train([[c.encode() for c in chunks] for chunks in rows["chunks"]], rows["label"].to_numpy())


def score_quality(docs: DataFrame, net: Network, text: str = "text", threshold: float = 0.7) -> DataFrame:
    """Add ``score``, the probability of label 1 for the whole text, and ``predicted`` (1 from ``threshold`` on).

    Null texts are scored as empty ones.  Columns with these two names are replaced; all others stay.
    """

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pairs = pair_tables(net)
        for batch in texts:
            yield pd.Series([probability(net, chunk_answers((t or "").encode(), pairs)) for t in batch], dtype="float64")

    keep = other_columns(docs, "score", "predicted")
    # Spark would run a deterministic function again for a filter on its result.
    scored = docs.select(*keep, F.pandas_udf(judge, "double").asNondeterministic()(F.col(text)).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
