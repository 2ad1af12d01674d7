"""Alignment of two tokenizers against whole-text encoding and plain counting.  The texts are made up."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest

from tomeflow.llm import token_links

TEXTS = ["The cat sat.", "The cat  sat\n on the mat; the cat!", None, "", "naïve café — 12,345 cats\r\n\tThe end \n", "▁ no tokens", " The cat sat.",
         "日本語の猫 😀😀", "<|endoftext|> <s> [x];\r\r y", "aaaaaaaaaaaaaaaaaaaaaaaaaaaaa" * 40, "The cat sat.", "x\x1c!\x85 　z\x00", "word " * 3000]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    return [open(os.path.join(folder, name), "rb").read() for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


def plain(texts, files):
    """The same result by encoding each text as a whole and counting all links."""
    from sentencepiece import SentencePieceProcessor
    aligner, whole = token_links.TokenAligner(*files), SentencePieceProcessor(model_proto=files[1])
    found = []
    for text in texts:
        groups, a, b = [], [], []
        if text:
            a, b = aligner.a.encode(" " + text, add_special_tokens=False).ids, whole.encode(text)
            a_bytes, b_bytes = [aligner.a_bytes[i] for i in a], [aligner.b_bytes[i] for i in b]
            if b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
                a_ends, b_ends = list(accumulate(map(len, a_bytes))), list(accumulate(map(len, b_bytes)))
                lo = 0
                for cut in sorted(set(a_ends) & set(b_ends)):
                    groups.append(([i for i, e in zip(a, a_ends) if lo < e <= cut], [i for i, e in zip(b, b_ends) if lo < e <= cut]))
                    lo = cut
            else:
                a = b = []
        found.append((len(a), len(b), groups, Counter((i, j) for x, y in groups for i in x for j in y)))
    counts = Counter(pair for *_, links in found for pair in links)
    best = defaultdict(int)
    for (i, _), n in counts.items():
        best[i] = max(best[i], n)
    rows = []
    for n_a, n_b, groups, links in found:
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        rows.append((n_a, n_b, len(groups), sum(links.values()), sum(n for p, n in links.items() if counts[p] == best[p[0]]),
                     sum(n * counts[p] for p, n in links.items()), hashlib.sha256(text.encode()).hexdigest() if text else ""))
    return rows


@pytest.mark.parametrize("small_runs", [False, True])
def test_equals_plain_counting(spark, files, monkeypatch, small_runs):
    if small_runs:  # several runs and several levels of merging
        monkeypatch.setattr(token_links, "RUN_RECORDS", 10)
        monkeypatch.setattr(token_links, "BATCH_CHARS", 20)
        monkeypatch.setattr(token_links, "FAN_IN", 2)
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_best string").repartition(3)
    got = {r["doc_id"]: tuple(r)[1:] for r in token_links.link_tokens(docs, *files).collect()}
    assert [got[i] for i in range(len(TEXTS))] == plain(TEXTS, files)


def test_empty_table_null_and_repeated_ids(spark, files):
    docs = spark.createDataFrame([(None, "a cat"), (1, "a cat"), (1, "a cat")], "doc_id long, text string")
    rows = token_links.link_tokens(docs, *files, with_groups=True).collect()
    assert sorted(str(r["doc_id"]) for r in rows) == ["1", "1", "None"] and len({tuple(r)[1:] for r in rows}) == 1
    assert hashlib.sha256(rows[0]["groups"].encode()).hexdigest() == rows[0]["groups_sha256"]
    assert token_links.link_tokens(docs.limit(0), *files).count() == 0


def test_heap_merge_adds_counts():
    runs = [(np.array([1, 5, 9]), np.array([2, 1, 1])), (np.array([5, 9]), np.array([4, 1])), (np.array([0]), np.array([3]))]
    pairs, counts = token_links.merged(runs)
    assert pairs.tolist() == [0, 1, 5, 9] and counts.tolist() == [3, 2, 5, 2]
