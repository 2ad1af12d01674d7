"""Allow and block rules for urls, run as one bit-parallel automaton.

Each rule is a pattern over the canonical url (a dot, the host, the path):
literal characters and two wildcards, ``*`` for any run of characters but a
slash and ``**`` for any run at all.  The patterns lie one after the other in
machine words, one bit per character, so shifting the state by one bit and
masking it with the bits of the character read moves all patterns on at once
(Shift-And).  The state of every url of a batch advances in the same step.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ANY, IN_NAME = "**", "*"


class Rule(NamedTuple):
    verdict: str
    host: str
    path: str

    @property
    def glob(self) -> str:
        """Fits the host and its subdomains, and paths that begin with the rule's."""
        return f"*.{self.host}{self.path}**"


class Automaton:
    """All patterns at once; ``match`` tells which of them fit each text entirely."""

    def __init__(self, globs: list[str]):
        steps, self.last, begins = [], [], []
        for glob in globs:
            begins.append(len(steps))
            steps.append((None, None))  # stands for what was read before the first character
            text = glob.encode()
            k = 0
            while k < len(text):
                wild = ANY if text[k:k + 2] == b"**" else IN_NAME if text[k:k + 1] == b"*" else None
                if wild:
                    steps[-1] = (steps[-1][0], ANY if ANY in (wild, steps[-1][1]) else wild)
                    k += len(wild)
                else:
                    steps.append((text[k], None))
                    k += 1
            self.last.append(len(steps) - 1)
        width = len(steps) // 64 + 1
        moves, stays = np.zeros((256, width * 64), bool), np.zeros((256, width * 64), bool)
        for bit, (char, wild) in enumerate(steps):
            if char is not None:
                moves[char, bit] = True
            if wild:
                stays[:, bit] = True
                if wild == IN_NAME:
                    stays[ord("/"), bit] = False
        pack = lambda rows: np.packbits(rows, axis=-1, bitorder="little").view(np.uint64)
        self.moves, self.stays = pack(moves), pack(stays)
        first = np.zeros(width * 64, bool)
        first[begins] = True
        self.start = pack(first)

    def match(self, texts: list[bytes]) -> np.ndarray:
        size = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-size, kind="stable")
        data = np.frombuffer(b"".join(texts), np.uint8)
        begin = (np.cumsum(size) - size)[order]
        active = np.searchsorted(-size[order], -np.arange(size.max(initial=0)), "left")
        state = np.tile(self.start, (len(texts), 1))
        for k, n in enumerate(active.tolist()):  # the n longest have a character k
            char, now = data[begin[:n] + k], state[:n]
            shifted = now << np.uint64(1)
            shifted[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:n] = (shifted & self.moves[char]) | (now & self.stays[char])
        bits = np.zeros((len(texts), len(self.last)), bool)
        for i, bit in enumerate(self.last):
            bits[order, i] = (state[:, bit // 64] >> np.uint64(bit % 64)) & np.uint64(1) > 0
        return bits


def host_of(url: Column) -> Column:
    """Between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, with A-Z in lower case."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: list[Rule], id_column: str = "page_id", url: str = "url",
               default: str = "allow") -> DataFrame:
    """Verdict on every url: that of the longest rule that fits, else ``default``.

    Returns the id, ``host``, ``path``, ``rule`` (host and path of the rule, or null)
    and ``verdict``.  Of equally long rules the first counts.  A null url, or one without
    ``://``, has an empty host and path and fits no rule.  Ids may repeat or be null;
    each row is judged for itself.  Other columns are ignored.
    """
    order = sorted(rules, key=lambda r: -len(r.host + r.path))

    def first_fit(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = Automaton([r.glob for r in order])
        for urls in batches:
            fits = automaton.match([u.encode() for u in urls])
            yield pd.Series(np.where(fits.any(axis=1), fits.argmax(axis=1), -1).astype("int32"))

    choose = F.pandas_udf(first_fit, "int")
    parts = pages.select(id_column, host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    known = parts.withColumn("_rule", choose(F.concat(F.lit("."), "host", "path")))
    if not order:
        return parts.select(id_column, "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), F.col("_rule") + 1)
    fits = F.col("_rule") >= 0
    return known.select(id_column, "host", "path", F.when(fits, pick([r.host + r.path for r in order])).alias("rule"),
                        F.when(fits, pick([r.verdict for r in order])).otherwise(default).alias("verdict"))
