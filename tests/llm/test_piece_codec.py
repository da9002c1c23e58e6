import random

import pyarrow as pa
import pytest
import sentencepiece

from riverbed.llm import piece_codec
from tests.llm.corpus import SCHEMA, prose, rows

ODD = [None, "", " ", "a  b ", "\n", "a\tb\x00", "É x 漢字 あいう 🙂🙂 \U0001F9FF", "    def f(x):\n        return x", "x" * 3000,
       "ab " * 5, "1234567 3.14", "<s> </s> <0x0A>", "the" * 70, "▁a ▁"]


@pytest.fixture(scope="module")
def original():
    return sentencepiece.SentencePieceProcessor(model_file=piece_codec.model_file())


def test_equals_the_original_tokenizer(original):
    rng = random.Random(1)
    mixed = ["".join(rng.choice("aeinrst  -.,'AEÉüß漢1🙂\n") for _ in range(rng.randint(1, 80))) for _ in range(2000)]
    texts = ODD + mixed + [prose(k, 200) for k in range(20)] + [open(piece_codec.__file__).read()]
    vocabulary = piece_codec.load_vocabulary(piece_codec.model_file())
    encoded = piece_codec.encode_texts(vocabulary, pa.array(texts))
    assert encoded.to_pylist() == [original.encode(t or "") for t in texts]
    assert piece_codec.decode_pieces(vocabulary, encoded).to_pylist() == [(t or "").replace("▁", " ") for t in texts]


def test_whole_table(spark, original):
    docs = spark.createDataFrame(rows(), SCHEMA)
    got = {r["doc_id"]: r for r in piece_codec.encode_documents(docs, piece_codec.model_file()).collect()}
    for row in rows():
        assert got[row[0]]["pieces"] == original.encode(row[1] or "") and got[row[0]]["restored"]
    assert piece_codec.encode_documents(docs.limit(0), piece_codec.model_file()).isEmpty()
