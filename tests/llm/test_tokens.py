"""Piecewise token ids equal those of the tokenizers library on whole texts."""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stratus.llm.tokens import PieceEncoder, encoder
from tests.conftest import tables

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
#: Made-up texts with white space, special strings and scripts that are hard to cut.
ODD = ["", None, " ", "  a  b ", "a b", "a  b  c", "x   y", "it's we'll 's", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "tab\t x\n\n y \r\n", "é à ñ ¿ ß", "日本 語 テキスト", "emoji 😀 😀a", "1 22 333", "a" * 3000, " " * 3000, "end ", "　 z", "a \u0085b", "a  b c"]


def test_equal_ids_to_the_library():
    texts = ODD + pq.read_table(f"{tables('0.01')}/documents.parquet", columns=["text"])["text"].to_pylist()
    ours = encoder(PATH)
    assert isinstance(ours, PieceEncoder)
    library = Tokenizer.from_file(PATH)
    for some in (texts[:300], ODD, texts[300:]):
        ids, first = ours.encode(pa.array(some))
        for i, text in enumerate(some):
            assert ids[first[i] : first[i + 1]].tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_tokenizers_encode_text_by_text(name):
    other = encoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
    ids, first = other.encode(pa.array(["two words", None, "three more words"]))
    assert not isinstance(other, PieceEncoder) and len(ids) == first[-1] and np.diff(first)[1] == 0
