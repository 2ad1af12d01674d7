"""Rebuilt tokenizers against the SentencePiece library, for a BPE and a unigram model."""

import os

import pytest
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from tomeflow.llm.sentencepiece_tokens import SentencePieceCoder, decode_tokens, encode_texts

TEXTS = ["", " ", "a", "Hello  world", " lead and trail ", "tab\tline\n\nend", "Größe, naïve señor 12345", "日本語 and 🙂", "x" * 3000, "▁ mark",
         "the cat sat on the mat. " * 200, "<s> </s> <unk>", "a b"]


def bpe_model():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def unigram_model():
    """A tiny model written by hand: letters, a few words and all bytes."""
    proto = sentencepiece_model_pb2.ModelProto()
    proto.trainer_spec.model_type, proto.trainer_spec.byte_fallback = 1, True
    proto.normalizer_spec.name, proto.normalizer_spec.add_dummy_prefix = "identity", True
    proto.normalizer_spec.remove_extra_whitespaces = False
    for piece, kind in [("<unk>", 2), ("<s>", 3), ("</s>", 3)] + [(f"<0x{b:02X}>", 6) for b in range(256)]:
        proto.pieces.add(piece=piece, score=0, type=kind)
    for k, piece in enumerate(["▁", "▁the", "▁cat", "at", "sat", "▁on", *"abcdefghijklmnopqrstuvwxyz."]):
        proto.pieces.add(piece=piece, score=-2 - k / 7, type=1)
    return proto.SerializeToString()


@pytest.mark.parametrize("model", [bpe_model, unigram_model])
def test_ids_and_texts_equal_the_library(model):
    coder = SentencePieceCoder(model())
    assert [t for t, same in zip(TEXTS, coder.equals_library(TEXTS)) if not same] == []
    ids = SentencePieceProcessor(model_proto=model()).encode(TEXTS)
    assert [t for t, back in zip(TEXTS, coder.decode(ids)) if t.replace("▁", " ") != back] == []


class Watched:
    """A tokenizer that counts the texts it gets and can lose the last piece of each."""

    def __init__(self, inner, lossy=False):
        self.inner, self.lossy, self.texts = inner, lossy, 0

    def __getattr__(self, name):
        return getattr(self.inner, name)

    def encode_batch_fast(self, texts, **options):
        self.texts += len(texts)
        return self.inner.encode_batch_fast([t[:-1] for t in texts] if self.lossy else texts, **options)


def test_new_words_are_merged_together_and_compared():
    coder, text = SentencePieceCoder(bpe_model()), " ".join(f"word{i}" for i in range(2000))
    want = coder.library.encode(text)
    coder.tokenizer = Watched(coder.tokenizer)
    assert coder.encode([text])[0].tolist() == want and coder.tokenizer.texts < 20
    coder.forget()
    coder.tokenizer = Watched(coder.tokenizer.inner, lossy=True)
    with pytest.raises(ValueError, match="differs"):
        coder.encode([text])


def test_columns(spark):
    rows = [(i, t, "x") for i, t in enumerate([None, *TEXTS])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    coded = encode_texts(docs, bpe_model(), check_every=1)
    back = decode_tokens(coded.drop("text"), bpe_model()).collect()
    assert {r["doc_id"]: r["text"] for r in back} == {i: (t or "").replace("▁", " ") for i, t, _ in rows}
    assert {rows[r["doc_id"]][1] for r in back if not r["restored"]} == {"▁ mark"}
    assert encode_texts(docs.limit(0), bpe_model()).count() == 0
