"""Encode full texts as token ids using a tokenizer file from the ``tokenizers`` library.

Ids are stored in a binary column as little-endian unsigned 32-bit integers, the format that trainers read.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from tokenizers import Tokenizer

from hazemill.llm.arrays import (
    binary_array,
    lengths_to_offsets,
    split_words,
    make_text_udf,
)

ID_BYTES = 4

_ID_LISTS = pa.list_(pa.uint32())
_SLICE_BYTES = 8 << 20
# Size limit for each Python worker's cache of words and their token ids.
_CACHE_BYTES = 64 << 20
_WORDS_PER_CALL = 256
_PROBE_TEXT = " It's  one word,\ta second\n\n(or Drei-Wörter) 12\x0b34\x0c.\r\n"


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Tokenize each row of ``docs`` into ``doc_id``, ``ids`` (ending in ``end_id``) and their count, ``doc_tokens``.

    The tokenizer adds no special tokens. A null text is treated as empty, and other columns are ignored.
    The tokenizer file is read on the driver. If the tokenizer encodes words independently and discards
    whitespace, each distinct word is encoded once per worker, which gives the same ids several times faster.
    """
    definition = Path(tokenizer_path).read_text("utf-8")
    # Workers reuse broadcast values across tasks, so an encoder cached in the value is reused too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def encode(texts: pa.Array) -> pa.Array:
        state = broadcast_state.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["definition"])
        ids, offsets = state["encoder"].encode(texts)
        return binary_array(
            np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )

    ids = make_text_udf(encode, "binary", _SLICE_BYTES)(col("text"))
    return docs.select("doc_id", ids.alias("ids")).withColumn(
        "doc_tokens", expr(f"length(ids) div {ID_BYTES}")
    )


class Encoder:
    """A tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str, memo_bytes: int = _CACHE_BYTES) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._memo_bytes = memo_bytes
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _ID_LISTS)
        self.by_word = (
            self._encode_texts([_PROBE_TEXT]).flatten()
            == self._encode_words(_PROBE_TEXT.split()).flatten()
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self.by_word:
            id_lists = self._encode_texts(_decode_utf8(texts))
            return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()
        words, offsets = split_words(texts)
        words = words.dictionary_encode()
        id_lists = self._look_up(words.dictionary).take(words.indices)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[offsets]

    def _look_up(self, distinct_words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > self._memo_bytes:
            # Frequent words tend to be cached early, so evict the newer half.
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        input_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(input_idx >= 0)
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[cache_hits]] = cache_hits

        uncached_words = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(uncached_words))
        self._words, self._ids = (
            pa.concat_arrays([self._words, uncached_words]),
            pa.concat_arrays(
                [self._ids, self._encode_words(_decode_utf8(uncached_words))]
            ),
        )
        return self._ids.take(cache_idx)

    def _encode_texts(self, texts: Sequence[str]) -> pa.ListArray:
        encodings = (
            self._tokenizer.encode(text, add_special_tokens=False) for text in texts
        )
        return pa.array(
            [np.array(encoding.ids, np.uint32) for encoding in encodings], _ID_LISTS
        )

    def _encode_words(self, words: Sequence[str]) -> pa.ListArray:
        ids, lengths = [], [np.empty(0, np.int64)]
        for batch in batched(words, _WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            lengths.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        return pa.ListArray.from_arrays(
            lengths_to_offsets(np.concatenate(lengths)),
            np.fromiter(chain(*ids), np.uint32),
        )


def _decode_utf8(texts: pa.Array) -> list[str]:
    return [
        text.decode("utf-8", "replace")
        for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
    ]
