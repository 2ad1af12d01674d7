"""Language of a text by hyperdimensional profiles.

Every letter has a random vector of plus and minus ones.  The vectors of three
letters in a row, shifted by their places, are multiplied into one for the
triple, and those of all triples of a text are added up.  A language's profile
is the sum over its texts; a text belongs to the profile with the smallest angle.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.llm.tables import free_name, other_columns

LETTERS = 64      # 0: no letter; 1 to 26: a to z; all other letters share the rest by their code
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_classes() -> np.ndarray:
    return np.fromiter((0 if not chr(c).isalpha() else c - 96 if 97 <= c <= 122 else 27 + c % (LETTERS - 27)
                        for c in range(0x110000)), np.uint8)


@lru_cache(maxsize=1)
def letter_vectors(dimensions: int) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all pairs of letter classes, shifted by their places, and of single ones."""
    letters = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, dimensions))
    pairs = np.roll(letters, 2, axis=1)[:, None] * np.roll(letters, 1, axis=1)[None]
    return pairs.reshape(-1, dimensions), letters


def triples(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct triples of a text's letters and how often each occurs; runs of other characters count as one gap."""
    codes = np.frombuffer(f" {(text or '').lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    found = letter_classes()[codes]
    found = found[np.append(True, (found[1:] > 0) | (found[:-1] > 0))].astype(np.int32)
    if len(found) < 3:
        return np.zeros(0, np.int32), np.zeros(0, np.int64)
    return np.unique((found[:-2] * LETTERS + found[1:-1]) * LETTERS + found[2:], return_counts=True)


def bundled(kinds: np.ndarray, times: np.ndarray, dimensions: int) -> np.ndarray:
    (pairs, letters), total = letter_vectors(dimensions), np.zeros(dimensions)
    for lo in range(0, len(kinds), 4096):
        some = kinds[lo:lo + 4096]
        total += times[lo:lo + 4096].astype(np.float32) @ (pairs[some // LETTERS] * letters[some % LETTERS]).astype(np.float32)
    return total


def language_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", dimensions: int = 512) -> dict[str, np.ndarray]:
    """Profile of each language in all labelled rows; rows with a null text or label are left out.

    Tasks send one vector per language, so what arrives grows with the number of languages only.
    """

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for value, name in zip(batch.column(0), batch.column(1).to_pylist()):
                kinds, times = triples(value.as_py())
                if name not in counts:
                    counts[name] = np.zeros(LETTERS ** 3, np.int64)
                counts[name][kinds] += times
        for name, own in counts.items():
            kinds = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([bundled(kinds, own[kinds], dimensions).tolist()])],
                                             ["lang", "v"])

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).dropna()
    sums = (rows.mapInArrow(add_up, "lang string, v array<double>").select("lang", F.posexplode("v").alias("i", "x"))
            .groupBy("lang", "i").agg(F.sum("x").alias("x")).groupBy("lang")
            .agg(F.transform(F.sort_array(F.collect_list(F.struct("i", "x"))), lambda s: s["x"]).alias("v")).collect())
    return {r["lang"]: np.array(r["v"]) for r in sums if any(r["v"])}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray], text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score``, the cosine with that language's profile (0 to 1), to every row.

    A text that is null or has no letter gets ``und`` and 0, as does every text when there
    are no profiles.  Equal scores go to the first name in the alphabet.  Columns named
    ``lang_pred`` or ``score`` are replaced; all others stay.
    """
    names = sorted(profiles)
    unit = np.array([profiles[n] / np.linalg.norm(profiles[n]) for n in names])

    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            best, score = [], []
            for value in batch:
                kinds, times = triples(value)
                vector = bundled(kinds, times, unit.shape[1]) if len(names) and len(kinds) else np.zeros(1)
                length = np.linalg.norm(vector)
                near = unit @ vector / length if length else np.zeros(1)
                best.append(names[int(near.argmax())] if length else UNKNOWN)
                score.append(float(min(1, max(0, near.max()))))
            yield pd.DataFrame({"lang_pred": best, "score": score})

    # Spark would run a deterministic function again for a filter on its result.
    found = F.pandas_udf(judge, "lang_pred string, score double").asNondeterministic()(F.col(text))
    keep, name = other_columns(docs, "lang_pred", "score"), free_name(docs, "found")
    return docs.select(*keep, found.alias(name)).select(*keep, f"{name}.lang_pred", f"{name}.score")
