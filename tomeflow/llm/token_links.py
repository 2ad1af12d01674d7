"""Which tokens of two tokenizers cover the same text, counted over a corpus.

Tokens of both sides that lie between two places where both end a token form a
group, and each token of one side is linked with each of the other.  How many
documents link two tokens tells how well they stand for each other, so the
counts of all documents are needed before any document can be judged:

1. every task writes its links (pair, document) as sorted runs, cut by token of
   the first side into parts and compressed with zstd;
2. a heap merges the runs of each part, a bounded number at a time, which counts
   the documents of each pair; as the pairs of one token follow each other, its
   best count is known as soon as they end;
3. the counts of a part meet its runs again, and what each document gains from
   them goes back to it as one small run.

No step needs all links of a frequent token in one place: the runs hold them, and
what is merged has one entry for each pair and run.
"""

from __future__ import annotations

import hashlib
import heapq
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tomeflow.llm.sentencepiece_tokens import BYTE, SPACE, read_model, runs as text_runs
from tomeflow.session import fresh_work_dir, store

WHITE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # white space in Unicode
KNOWN_CHUNKS = 500_000      # chunks remembered before a worker starts anew
BATCH_CHARS = 1 << 20       # characters aligned at once, about
RUN_RECORDS = 1 << 22       # links in a run, about
PLACE_BITS = 16             # documents in a run, as a power of two
PARTS = 16
FAN_IN = 64                 # runs merged at once


def byte_letters() -> dict[str, int]:
    """The characters that stand for the 256 bytes in a byte-level vocabulary."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class Chunks(dict):
    """Numbers for chunks of text, given as they are first asked for."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


def starts(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes begin."""
    return np.cumsum(sizes) - sizes


def spans(begin: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of runs that begin at ``begin``, one run after the other."""
    return np.repeat(begin - starts(sizes), sizes) + np.arange(sizes.sum())


def added(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct keys with the sums of their values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.add.reduceat(values[order], first) if len(first) else values[:0]


class Side:
    """The tokens that one tokenizer has for a run of chunks."""

    def __init__(self, found: list[list[int]], names: list[bytes], lengths: np.ndarray):
        self.names, self.lengths, self.counts = names, lengths, np.fromiter(map(len, found), np.int64, len(found))
        self.ids = np.fromiter(chain.from_iterable(found), np.int64, int(self.counts.sum()))
        self.chunk = np.repeat(np.arange(len(found)), self.counts)

    def differs(self, data: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the tokens' bytes are others than those of the chunk."""
        wrong = np.bincount(self.chunk, self.lengths[self.ids], len(sizes)).astype(np.int64) != sizes
        owner = np.repeat(np.arange(len(sizes)), sizes)
        own = np.frombuffer(b"".join([self.names[i] for i in self.ids[~wrong[self.chunk]].tolist()]), np.uint8)
        wrong[owner[~wrong[owner]][own != data[~wrong[owner]]]] = True
        return wrong

    def keep(self, chunks: np.ndarray) -> None:
        some = chunks[self.chunk]
        self.ids, self.chunk = self.ids[some], self.chunk[some]
        self.ends = np.cumsum(self.lengths[self.ids])

    def group_by(self, cuts: np.ndarray) -> None:
        self.group = np.searchsorted(cuts, self.ends)
        self.first = np.append(True, self.group[1:] != self.group[:-1])[:len(self.group)]

    def distinct(self, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Different tokens of each group: group, token, how often, and how many each group has."""
        keys, times = added(self.group * len(self.names) + self.ids, np.ones(len(self.ids), np.int64))
        group = keys // len(self.names)
        return group, keys % len(self.names), times, np.bincount(group, minlength=groups)


class TokenAligner:
    """Aligns a byte-level BPE tokenizer with a SentencePiece BPE model.

    Neither joins a word with the white space after it, so texts are cut there
    and each chunk is encoded once, however often it comes.
    """

    def __init__(self, byte_tokenizer: bytes, piece_model: bytes, parts: int = PARTS):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a, proto = Tokenizer.from_buffer(byte_tokenizer), read_model(piece_model)
        self.a.encode_special_tokens = True  # their strings in a text are plain text
        proto.normalizer_spec.add_dummy_prefix = False  # chunks come with their spaces
        self.b = SentencePieceProcessor(model_proto=proto.SerializeToString())
        letters = byte_letters()
        names = {i: name for name, i in self.a.get_vocab(with_added_tokens=True).items()}
        self.a_bytes = [bytes(letters.get(c, 0) for c in names.get(i, "")) for i in range(max(names) + 1)]
        self.b_bytes = [bytes([int(p.piece[3:5], 16)]) if p.type == BYTE else p.piece.replace(SPACE, " ").encode() for p in proto.pieces]
        # White space that some piece has after another character is no place to cut.
        glued = "".join(sorted({m for p in proto.pieces for m in re.findall(f"[^{WHITE}]([{WHITE}])", p.piece.replace(SPACE, " "))}))
        glue = f"(?:[{re.escape(glued)}][{WHITE}]*+)?" if glued else ""
        self.chunks = re.compile(f"[{WHITE}]*+(?:[^{WHITE}]++{glue})++|[{WHITE}]++")
        self.a_lengths, self.b_lengths = (np.array([len(name) for name in names]) for names in (self.a_bytes, self.b_bytes))
        # Pairs are numbered part by part, and within a part token by token of the first side.
        self.parts, self.width, self.others = parts, -(-len(self.a_bytes) // parts), len(self.b_bytes)
        self.top = max(len(self.a_bytes), self.others)
        self.signs = [sign + str(i) for sign in ("", ",", ";", "|") for i in range(self.top)]
        self.forget()

    def forget(self) -> None:
        self.known, self.shown = Chunks(), []
        self.counts = np.zeros((0, 5), np.int64)  # tokens of both sides, groups, links, and whether bytes differ
        self.pairs, self.times, self.sizes = (np.zeros(0, np.int64) for _ in range(3))

    def learn(self, chunks: list[str]) -> None:
        """Encode new chunks on both sides; note their groups and links."""
        a = Side([e.ids for e in self.a.encode_batch_fast(chunks, add_special_tokens=False)], self.a_bytes, self.a_lengths)
        b = Side(self.b.encode(chunks), self.b_bytes, self.b_lengths)
        raw = [c.encode() for c in chunks]
        data, sizes = np.frombuffer(b"".join(raw), np.uint8), np.fromiter(map(len, raw), np.int64, len(raw))
        wrong = a.differs(data, sizes) | b.differs(data, sizes)
        a.keep(~wrong)
        b.keep(~wrong)
        cuts = np.intersect1d(a.ends, b.ends, assume_unique=True)
        a.group_by(cuts)
        b.group_by(cuts)
        owner = a.chunk[a.first]  # of each group

        group, i, m, _ = a.distinct(len(cuts))
        _, j, n, many = b.distinct(len(cuts))
        at = spans(starts(many)[group], many[group])
        pairs = np.repeat((i % self.parts * self.width + i // self.parts) * self.others, many[group]) + j[at]
        times, holder = np.repeat(m, many[group]) * n[at], np.repeat(owner[group], many[group])

        opening = np.append(True, owner[1:] != owner[:-1])[:len(owner)]  # the first group of its chunk has no sign before it
        sign = np.concatenate([np.where(a.first, np.where(opening[a.group], 0, 2), 1), np.where(b.first, 3, 1)])
        order = np.argsort(np.concatenate([2 * a.group, 2 * b.group + 1]), kind="stable")
        signs = [self.signs[k] for k in (sign * self.top + np.concatenate([a.ids, b.ids]))[order].tolist()]
        edges = [0, *np.cumsum(np.bincount(np.concatenate([a.chunk, b.chunk]), minlength=len(chunks))).tolist()]
        self.shown += ["".join(signs[lo:hi]) for lo, hi in zip(edges, edges[1:])]

        links = np.zeros(len(chunks), np.int64)
        np.add.at(links, holder, times)
        self.counts = np.concatenate([self.counts, np.stack([a.counts, b.counts, np.bincount(owner, minlength=len(chunks)), links, wrong], 1)])
        self.pairs, self.times = np.concatenate([self.pairs, pairs]), np.concatenate([self.times, times])
        self.sizes = np.concatenate([self.sizes, np.bincount(holder, minlength=len(chunks))])

    def align(self, texts: list[str]) -> tuple[np.ndarray, list[str], np.ndarray, np.ndarray, np.ndarray]:
        """Counts and groups of each text; then its links: number of the text, pair, and how often."""
        if len(self.known) > KNOWN_CHUNKS:
            self.forget()
        before = len(self.known)
        codes = [list(map(self.known.__getitem__, self.chunks.findall(" " + text))) if text else [] for text in texts]
        if len(self.known) > before:
            self.learn(list(islice(self.known, before, None)))
        picked = np.fromiter(chain.from_iterable(codes), np.int64)
        owner = np.repeat(np.arange(len(texts)), [len(own) for own in codes])
        totals = np.zeros((len(texts), 5), np.int64)
        np.add.at(totals, owner, self.counts[picked])
        lost = totals[:, 4] > 0
        totals[lost] = 0
        shown = ["" if bad else ";".join(map(self.shown.__getitem__, own)) for own, bad in zip(codes, lost.tolist())]
        picked, owner = picked[~lost[owner]], owner[~lost[owner]]
        many = self.sizes[picked]
        at = spans(starts(self.sizes)[picked], many)
        return totals[:, :4], shown, np.repeat(owner, many), self.pairs[at], self.times[at]


@lru_cache(maxsize=1)
def loaded(byte_tokenizer: bytes, piece_model: bytes) -> TokenAligner:
    return TokenAligner(byte_tokenizer, piece_model)


def packed(**columns: np.ndarray) -> bytes:
    """Columns of natural numbers as zstd-compressed Arrow data, each in its narrowest type."""
    table = pa.table({name: c.astype(np.min_scalar_type(int(c.max(initial=0)))) for name, c in columns.items()})
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(data: bytes) -> list[np.ndarray]:
    return [c.to_numpy().astype(np.int64) for c in pa.ipc.open_stream(data).read_all().columns]


def sorted_runs(links: np.ndarray, times: np.ndarray, span: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Cut links (pair and place of the document in one number) into parts of ``span`` pairs each.

    A part is its pairs with their numbers of documents, and those documents one after the other.
    """
    order = np.argsort(links)
    links, times = links[order], times[order]
    pairs = links >> PLACE_BITS
    edges = np.searchsorted(pairs, np.arange(0, (int(pairs[-1]) // span + 2) * span, span)) if len(pairs) else []
    for part, (lo, hi) in enumerate(zip(edges[:-1], edges[1:])):
        if hi > lo:
            own, docs = np.unique(pairs[lo:hi], return_counts=True)
            steps = np.diff(own, prepend=part * span)
            yield part, packed(step=steps, docs=docs), packed(place=links[lo:hi] & ((1 << PLACE_BITS) - 1), times=times[lo:hi])


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One run of several: a heap gives their pairs in order, and counts of equal ones are added up."""
    pairs, counts, last = [], [], -1
    for pair, n in heapq.merge(*(zip(p.tolist(), c.tolist()) for p, c in runs)):
        if pair == last:
            counts[-1] += n
        else:
            pairs.append(last := pair)
            counts.append(n)
    return np.array(pairs, np.int64), np.array(counts, np.int64)


def count_pairs(runs: DataFrame, folder: str) -> DataFrame:
    """``run, part, keys`` to one row per part: all its pairs with their numbers of documents."""

    def merge(key: tuple, table: pa.Table) -> pa.Table:
        read = [unpacked(k) for k in table["keys"].to_pylist()]
        pairs, counts = merged([(np.cumsum(steps), docs) for steps, docs in read])
        keys = packed(step=np.diff(pairs, prepend=0), docs=counts)
        return pa.table({"run": pa.array([key[1].as_py()], pa.int64()), "part": pa.array([key[0].as_py()], pa.int32()), "keys": [keys]})

    left, level = runs.select("run").distinct().count(), 0
    while True:
        left, level = -(-left // FAN_IN), level + 1
        runs = store(runs.groupBy("part", F.pmod(F.xxhash64("run"), F.lit(max(1, left))).alias("heap"))
                     .applyInArrow(merge, "run long, part int, keys binary"), f"{folder}/merged-{level}")
        if left <= 1:
            return runs.select("part", F.col("keys").alias("totals"))


def link_tokens(docs: DataFrame, byte_tokenizer: bytes, piece_model: bytes, id_column: str = "doc_id", text: str = "text",
                with_groups: bool = False) -> DataFrame:
    """Align the tokens of two tokenizers in every text and rate their links by the whole corpus.

    ``byte_tokenizer`` is the JSON file of a byte-level BPE tokenizer, ``piece_model`` a SentencePiece
    BPE model; both encode the text after a space, without special tokens.  Returns for each row
    its id, ``n_a`` and ``n_b`` (tokens), ``n_groups``, ``n_links``, ``groups_sha256`` (of the groups as text,
    ``1,2|7;3|8,9``), ``n_best`` (links that as many documents have as any link of their first token)
    and ``count_sum`` (documents of all links, added up), and with ``with_groups`` also ``groups``, the text itself.
    Null and empty texts, and those that the tokens don't give back byte by byte, have no tokens: zeros
    and an empty hash.  Ids may be null or repeated; other columns are ignored; an empty table gives no rows.
    """
    folder = fresh_work_dir(docs.sparkSession, "token-links")
    kind = docs.schema[id_column].dataType.simpleString()
    fields = {"run": "long", "place": "int", "id": kind, "n_a": "long", "n_b": "long", "n_groups": "long", "n_links": "long",
              "groups_sha256": "string", "groups": "string", "part": "int", "keys": "binary", "records": "binary"}
    schema = ", ".join(f"{name} {t}" for name, t in fields.items())
    arrow = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}.get(t, pa.int64()))
                       for name, t in fields.items()])

    def rows(count: int, **columns) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([columns[f.name] if isinstance(columns.get(f.name), pa.Array)
                                           else pa.array(columns.get(f.name, [None] * count), f.type) for f in arrow], names=arrow.names)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = loaded(byte_tokenizer, piece_model)
        span, run, place, held = aligner.width * aligner.others, TaskContext.get().partitionId() << 32, 0, []

        def close() -> Iterator[pa.RecordBatch]:
            links, times = (np.concatenate(c) for c in zip(*held))
            for part, keys, records in sorted_runs(links, times, span):
                yield rows(1, run=[run], part=[part], keys=[keys], records=[records])

        for batch in batches:
            lo = 0
            for texts in text_runs([t or "" for t in batch.column(1).to_pylist()], BATCH_CHARS):
                if held and (place + len(texts) > 1 << PLACE_BITS or sum(len(h[0]) for h in held) > RUN_RECORDS):
                    yield from close()
                    run, place, held = run + 1, 0, []
                counts, shown, owner, pairs, times = aligner.align(texts)
                held.append(added((pairs << PLACE_BITS) + owner + place, times))
                yield rows(len(texts), run=np.full(len(texts), run), place=np.arange(place, place + len(texts)),
                           id=batch.column(0).slice(lo, len(texts)), n_a=counts[:, 0], n_b=counts[:, 1], n_groups=counts[:, 2],
                           n_links=counts[:, 3], groups_sha256=[hashlib.sha256(s.encode()).hexdigest() if s else "" for s in shown],
                           **({"groups": shown} if with_groups else {}))
                lo, place = lo + len(texts), place + len(texts)
        if held:
            yield from close()

    found = store(docs.select(F.col(id_column).alias("id"), F.col(text).alias("text")).mapInArrow(align, schema), f"{folder}/found")
    runs = found.where("part is not null").select("run", "part", "keys", "records")
    totals, others = count_pairs(runs.select("run", "part", "keys"), folder), len(read_model(piece_model).pieces)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run, keys, records, all_keys in zip(*(c.to_pylist() for c in batch.columns)):
                (steps, docs), (place, times), (all_steps, counts) = unpacked(keys), unpacked(records), unpacked(all_keys)
                pairs = np.cumsum(all_steps)
                token = np.flatnonzero(np.append(True, np.diff(pairs // others) > 0))
                best = counts == np.repeat(np.maximum.reduceat(counts, token), np.diff(np.append(token, len(pairs))))
                at = np.repeat(np.searchsorted(pairs, np.cumsum(steps)), docs)
                gains = np.zeros((2, place.max() + 1), np.int64)
                np.add.at(gains[0], place, times * best[at])
                np.add.at(gains[1], place, times * counts[at])
                yield pa.RecordBatch.from_pydict({"run": [run], "gains": [packed(best=gains[0], total=gains[1])]})

    def add_up(key: tuple, table: pa.Table) -> pa.Table:
        read = [unpacked(g) for g in table["gains"].to_pylist()]
        total = np.zeros((2, max(len(best) for best, _ in read)), np.int64)
        for gains in read:
            total[:, :len(gains[0])] += gains
        return pa.table({"run": pa.array([key[0].as_py()] * total.shape[1], pa.int64()), "place": pa.array(range(total.shape[1]), pa.int32()),
                         "n_best": total[0], "count_sum": total[1]})

    gains = (runs.join(totals, "part").select("run", "keys", "records", "totals").mapInArrow(judge, "run long, gains binary")
             .groupBy("run").applyInArrow(add_up, "run long, place int, n_best long, count_sum long"))
    none = F.lit(0).cast("long")
    return (found.where("part is null").join(gains, ["run", "place"], "left")
            .select(F.col("id").alias(id_column), "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", none).alias("n_best"),
                    F.coalesce("count_sum", none).alias("count_sum"), "groups_sha256", *(["groups"] if with_groups else [])))
