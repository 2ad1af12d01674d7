"""SentencePiece models run by the tokenizers library.

The model file is read once: its pieces with their scores, its normaliser and
its flags give a tokenizer of the same behaviour that encodes whole batches in
several threads.  Words repeat, and their pieces are looked up instead of
merged again, since no piece reaches over the start of a word.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, compress, count, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.llm.tables import free_name, other_columns

SPACE = "▁"  # stands for a space in the pieces
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6  # types of pieces in a model file
UNIGRAM, BPE = 1, 2
BATCH_CHARS = 1 << 17
KNOWN_WORDS = 250_000  # words remembered before a worker starts anew
JOINED_WORDS = 500  # new words merged as one text, which costs less than one by one


def read_model(model: bytes):
    from sentencepiece import sentencepiece_model_pb2

    return sentencepiece_model_pb2.ModelProto.FromString(model)


def bpe_merges(pieces: list, ids: dict[str, int]) -> list[tuple[str, str]]:
    """Pairs of pieces that make another one, the best-scored result first."""
    found = []
    for piece in pieces:
        if piece.type in (NORMAL, USER_DEFINED):
            for cut in range(1, len(piece.piece)):
                left, right = piece.piece[:cut], piece.piece[cut:]
                if left in ids and right in ids:
                    found.append((-piece.score, ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(proto):
    """The model's pieces and merges as a tokenizer for normalised text."""
    from tokenizers import AddedToken, Tokenizer, decoders, models

    pieces = list(proto.pieces)
    unknown = next(i for i, p in enumerate(pieces) if p.type == UNKNOWN)
    bytes_too = any(p.type == BYTE for p in pieces)
    if proto.trainer_spec.model_type == UNIGRAM:
        # Control pieces and the unknown one must not be found in texts, so their names get a character that no text has.
        core = models.Unigram([("\uffff" * (p.type in (CONTROL, UNKNOWN)) + p.piece, p.score) for p in pieces], unknown, bytes_too)
    elif proto.trainer_spec.model_type == BPE:
        ids = {p.piece: i for i, p in enumerate(pieces)}
        core = models.BPE(ids, bpe_merges(pieces, ids), unk_token=pieces[unknown].piece, fuse_unk=True, byte_fallback=bytes_too)
    else:
        raise ValueError("only unigram and BPE models are supported")
    tokenizer = Tokenizer(core)
    own = [AddedToken(p.piece, normalized=False) for p in pieces if p.type == USER_DEFINED]
    if own:
        tokenizer.add_tokens(own)
    tokenizer.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse()])
    return tokenizer


class SentencePieceCoder:
    """Encodes and decodes as the SentencePiece model does; each word is merged once."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Regex, normalizers

        self.library, proto = SentencePieceProcessor(model_proto=model), read_model(model)
        self.names = [p.piece for p in proto.pieces]
        # Characters that each piece spells; those that stand for something else get more than any text has.
        self.letters = np.array([len(p.piece) if p.type in (NORMAL, USER_DEFINED) else 1 << 32 for p in proto.pieces], np.int64)
        rules, self.tokenizer = proto.normalizer_spec, build_tokenizer(proto)
        plain = read_model(model)  # the library's model for words that are normalised already
        plain.normalizer_spec.precompiled_charsmap = b""
        plain.normalizer_spec.add_dummy_prefix = plain.normalizer_spec.remove_extra_whitespaces = False
        self.by_word = SentencePieceProcessor(model_proto=plain.SerializeToString())
        steps = [normalizers.Precompiled(rules.precompiled_charsmap)] if rules.precompiled_charsmap else []
        if rules.remove_extra_whitespaces:
            steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Replace(Regex("^ | $"), "")]
        self.normalizer = normalizers.Sequence(steps) if steps else None
        self.prefix = " " if rules.add_dummy_prefix else ""
        # Words with the spaces before them; the whole text where a piece reaches over a space.
        whole = any(SPACE in p.piece.lstrip(SPACE) for p in proto.pieces)
        self.words = re.compile(r"(?s).+" if whole else f"[ {SPACE}]*[^ {SPACE}]+|[ {SPACE}]+")
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = defaultdict(count().__next__)  # a new word gets the next number
        self.ids, self.sizes, self.exact = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, bool)

    def merge(self, texts: list[str]) -> list[list[int]]:
        marked = [t.replace(" ", SPACE) for t in texts]
        return [e.ids for e in self.tokenizer.encode_batch_fast(marked, add_special_tokens=False)]

    def learn(self, words: list[str]) -> None:
        """Merge new words, all in one multithreaded batch, and see whether they decode to themselves.

        Each word must have the pieces that the SentencePiece library gives it.
        """
        found = self.by_word.encode(words, num_threads=1)
        starts = range(0, len(words), JOINED_WORDS)
        for k, ids in zip(starts, self.merge(["".join(words[k:k + JOINED_WORDS]) for k in starts])):
            part = slice(k, k + JOINED_WORDS)
            # A word that begins without a space may merge with the one before, so words that differ are looked at one by one.
            if ids != list(chain.from_iterable(found[part])) and self.merge(words[part]) != found[part]:
                raise ValueError("the rebuilt tokenizer differs from the SentencePiece model")
        ids, sizes = np.fromiter(chain.from_iterable(found), np.int32), np.fromiter(map(len, found), np.int64)
        # Most words are their pieces put together; only the others need the decoder.
        ends = np.concatenate([[0], np.cumsum(self.letters[ids])])[np.concatenate([[0], np.cumsum(sizes)])]
        exact = (np.diff(ends) == np.fromiter(map(len, words), np.int64)) & np.array([SPACE not in w for w in words], bool)
        spelt = "".join(map(self.names.__getitem__, ids[np.repeat(exact, sizes)].tolist()))
        exact &= spelt == "".join(compress(words, exact)).replace(" ", SPACE)
        rest = np.flatnonzero(~exact).tolist()
        back = self.tokenizer.decode_batch([found[k] for k in rest], skip_special_tokens=False)
        exact[rest] = [words[k] == text for k, text in zip(rest, back)]
        self.ids, self.sizes = np.concatenate([self.ids, ids]), np.concatenate([self.sizes, sizes])
        self.exact = np.concatenate([self.exact, exact])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids one after the other, how many each text has, and whether they decode to the text."""
        if len(self.known) > KNOWN_WORDS:
            self.forget()
        ready = texts if self.normalizer is None else [self.normalizer.normalize_str(t) for t in texts]
        known, before, codes, counts = self.known, len(self.known), [], []
        for text in ready:
            own = self.words.findall(self.prefix + text) if text else []
            codes += map(known.__getitem__, own)
            counts.append(len(own))
        if len(known) > before:
            self.learn(list(islice(known, before, None)))
        picked = np.array(codes, np.int64)
        sizes, begin = self.sizes[picked], (np.cumsum(self.sizes) - self.sizes)[picked]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(begin - ends[:-1], sizes) + np.arange(ends[-1])]
        edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        wrong = np.concatenate([[0], np.cumsum(~self.exact[picked])])
        same = np.array([a == b for a, b in zip(texts, ready)], bool) if self.normalizer else np.ones(len(texts), bool)
        return ids, np.diff(ends[edges]), same & (np.diff(wrong[edges]) == 0)

    def decode(self, ids: list[list[int]]) -> list[str]:
        return [t[len(self.prefix):] if self.prefix and t.startswith(" ") else t
                for t in self.tokenizer.decode_batch(ids, skip_special_tokens=False)]

    def equals_library(self, texts: list[str]) -> list[bool]:
        """Whether the SentencePiece library itself gives the same ids, text by text."""
        if not texts:
            return []
        ids, counts, _ = self.encode(texts)
        other = self.library.encode(texts, num_threads=1)
        return [a.tolist() == b for a, b in zip(np.split(ids, np.cumsum(counts)[:-1]), other)]


@lru_cache(maxsize=2)
def loaded(model: bytes, threads: int) -> SentencePieceCoder:
    os.environ["TOKENIZERS_PARALLELISM"] = "true" if threads > 1 else "false"
    os.environ["RAYON_NUM_THREADS"] = str(threads)
    return SentencePieceCoder(model)


def runs(texts: list[str], chars: int = BATCH_CHARS) -> Iterator[list[str]]:
    """Texts in order, gathered up to about ``chars`` characters."""
    held, size = [], 0
    for text in texts:
        held.append(text)
        size += len(text)
        if size >= chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def encode_texts(docs: DataFrame, model: bytes, text: str = "text", threads: int = 2, check_every: int = 100) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``restored``, whether decoding gives the text back.

    Null and empty texts have no tokens and count as restored.  Models that rewrite texts
    restore the rewritten one, so ``restored`` can be false.  The SentencePiece library also encodes
    every new word, and one whole text in ``check_every``; a difference stops the job.  Columns
    with the three names are replaced; all others stay.
    """
    keep, found_name = other_columns(docs, "token_ids", "n_tokens", "restored"), free_name(docs, "found")

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder, seen = loaded(model, threads), 0
        for batch in batches:
            out = []
            for run in runs([t or "" for t in batch]):
                if not all(coder.equals_library(run[-seen % check_every::check_every])):
                    raise ValueError("the rebuilt tokenizer differs from the SentencePiece model")
                seen += len(run)
                ids, counts, same = coder.encode(run)
                out.append(pd.DataFrame({"token_ids": np.split(ids, np.cumsum(counts)[:-1]), "n_tokens": counts, "restored": same}))
            yield pd.concat(out) if out else pd.DataFrame({"token_ids": [], "n_tokens": [], "restored": []})

    # Spark would run a deterministic function again for a filter on its result.
    found = F.pandas_udf(encode, "token_ids array<int>, n_tokens int, restored boolean").asNondeterministic()(F.col(text))
    return docs.select(*keep, found.alias(found_name)).select(*keep, f"{found_name}.*")


def decode_tokens(coded: DataFrame, model: bytes, ids: str = "token_ids", text: str = "text", threads: int = 2) -> DataFrame:
    """Add the text of each row's tokens; null ids give a null text, none an empty one."""

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = loaded(model, threads).decode([[] if i is None else i.tolist() for i in batch])
            yield pd.Series([None if i is None else t for i, t in zip(batch, texts)], dtype=object)

    return coded.withColumn(text, F.pandas_udf(decode, "string")(F.col(ids)))
