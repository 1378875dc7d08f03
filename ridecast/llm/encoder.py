"""Token ids of whole texts, encoding each distinct word of a slice of texts once."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import cache
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text encoded at once; it bounds the working memory, not what is read.
CHUNK = 1 << 22
#: Words of letters whose ids a worker remembers, some 20 MB in all.
REMEMBERED = 500_000
#: Marks that often follow a word.
MARKS = ".,;:!?"


class WordEncoder:
    """Encodes texts with a tokenizers file that drops white space and never joins words.

    Arrow finds the distinct words and puts their ids in the order of the texts. Words of letters with at most one mark behind them are encoded
    together, without their marks, where the tokenizer ends words with tokens of their own, lower-cases them and keeps marks apart. Other words are encoded
    one by one. The first ``REMEMBERED`` words that are encoded together, among them all frequent ones, are remembered in two Arrow arrays.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        suffix = json.loads(self.tokenizer.to_str())["model"].get("end_of_word_suffix")
        self.ends = np.zeros(self.tokenizer.get_vocab_size(), bool)
        if suffix:
            self.ends[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
        ids = lambda text: self.tokenizer.encode(text, add_special_tokens=False).ids
        letters = " ".join(ascii_letters)
        self.joins = bool(suffix) and ids(letters) == ids(letters.lower()) and all(ids("a" + m) == ids("a") + ids(m) for m in MARKS)
        self.marks = pa.array([b"", *(np.array(ids(m), "<u4").tobytes() for m in MARKS)], pa.large_binary())
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text as little-endian 32-bit numbers; a null text has none."""
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        ids = self._ids(coded.dictionary).take(coded.indices)
        starts = np.concatenate([[0], np.cumsum(_lengths(ids))])
        ends = starts[np.cumsum(pc.list_value_length(words).fill_null(0).to_numpy(zero_copy_only=False))]
        data, first = ids.buffers()[2], 0
        for end in ends.tolist():
            yield data[first:end].to_pybytes() if end > first else b""
            first = end

    def _ids(self, words: pa.Array) -> pa.Array:
        """The ids of each of the distinct ``words``."""
        lower = pc.ascii_lower(words)
        stems = pc.ascii_rtrim(lower, MARKS)
        behind = _lengths(lower) - _lengths(stems)
        plain = pc.utf8_is_alpha(stems).to_numpy(zero_copy_only=False) & (behind <= 1) & self.joins
        coded = stems.filter(pa.array(plain)).dictionary_encode()
        last = pc.binary_slice(words.filter(pa.array(plain)).cast(pa.binary()), -1)
        mark = pc.fill_null(pc.index_in(last, pa.array([m.encode() for m in MARKS])), -1).to_numpy() + 1
        found = self._remembered(coded.dictionary).take(coded.indices)
        found = pc.binary_join_element_wise(found, self.marks.take(pa.array(mark)), pa.scalar(b"", pa.large_binary()))
        rest = pa.array(self._single(words.filter(pa.array(~plain)).to_pylist()), pa.large_binary())
        order = np.where(plain, np.cumsum(plain) - 1, plain.sum() + np.cumsum(~plain) - 1)
        return pa.concat_arrays([found, rest]).take(pa.array(order))

    def _single(self, words: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _remembered(self, words: pa.Array) -> pa.Array:
        at = pc.index_in(words, self.words)
        new = words.filter(at.is_null())
        ids = pa.concat_arrays([self.ids, self._joined(new)])
        is_new = at.is_null().to_numpy(zero_copy_only=False)
        place = np.where(is_new, len(self.ids) + np.cumsum(is_new) - 1, at.fill_null(0).to_numpy())
        if room := REMEMBERED - len(self.words):
            self.words = pa.concat_arrays([self.words, new.slice(0, room)])
            self.ids = pa.concat_arrays([self.ids, ids.slice(len(self.ids), room)])
        return ids.take(pa.array(place))

    def _joined(self, words: pa.Array) -> pa.Array:
        """The ids of words, encoded in groups. Where a group has more word ends than words, its words are encoded one by one."""
        groups = [words.slice(at, 500) for at in range(0, len(words), 500)]
        texts = [" ".join(g.to_pylist()) for g in groups]
        found = [pa.array([], pa.large_binary())]
        for group, e in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(e.ids, "<u4")
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(group):
                offsets = 4 * np.concatenate([[0], ends]).astype(np.int64)
                found.append(pa.Array.from_buffers(pa.large_binary(), len(group), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(ids.tobytes())]))
            else:
                found.append(pa.array(self._single(group.to_pylist()), pa.large_binary()))
        return pa.concat_arrays(found)


@cache
def word_encoder(path: str) -> WordEncoder:
    """The encoder of a tokenizer file, one for each worker."""
    return WordEncoder(path)


def _lengths(values: pa.Array) -> np.ndarray:
    return pc.binary_length(values).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices with about equal bytes in a text column, at most ``CHUNK`` and one text each."""
    size = np.cumsum(_lengths(batch.column(column)))
    if len(size):
        share = size[-1] / (size[-1] // CHUNK + 1) + 1
        cuts = np.flatnonzero(np.diff(size // share)) + 1
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
            yield batch.slice(a, b - a)
