import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridecast.llm import encoder

# Made-up texts with odd white space, special tokens, contractions and letters that change when lower-cased.
TEXTS = [
    None, "", "  ", " a  b ", "x\x0by\x0cz\x1cq\x85r s　t", "It's 'S !!'s 'sun 12a3_b--C İx Áb ǅ 1'll'LL'd", "<|endoftext|> a<|endoftext|>B",
    "End. end, END; end! (end) end.. end?! .end", "٣٤ x٣ \xbfqu\xe9? don’t", "word " * 3000,
]


def test_ids_equal_those_of_the_tokenizer(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    wanted = [np.array(plain.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in TEXTS]
    found = encoder.WordEncoder(path)
    assert found.joins
    assert list(found.encode(pa.array(TEXTS))) == wanted
    assert list(found.encode(pa.array(TEXTS))) == wanted  # from remembered words
    monkeypatch.setattr(encoder, "CHUNK", 100)
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], ["text"])
    parts = list(encoder.slices(batch, 0))
    assert len(parts) > 1
    assert [ids for part in parts for ids in found.encode(part.column(0))] == wanted


def test_a_tokenizer_without_word_ends_gets_its_words_one_by_one():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain, found = Tokenizer.from_file(path), encoder.WordEncoder(path)
    assert not found.joins
    wanted = np.array(plain.encode("Hello").ids + plain.encode("world.").ids, "<u4").tobytes()
    assert list(found.encode(pa.array(["Hello world."]))) == [wanted]


def test_words_beyond_those_remembered_are_encoded_again(monkeypatch):
    monkeypatch.setattr(encoder, "REMEMBERED", 2)
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    found, plain = encoder.WordEncoder(path), Tokenizer.from_file(path)
    for text in ("one two", "two three four", "four one five."):
        assert list(found.encode(pa.array([text]))) == [np.array(plain.encode(text).ids, "<u4").tobytes()]
    assert found.words.to_pylist() == ["one", "two"]
