"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelpulse.llm.batches import to_utf8_bytes, sizes_to_offsets, iter_chunk_slices

SEQUENCE_LENGTH = 2048
ID_TYPE = np.dtype("<u4")
# Maximum number of words in each Python worker's token id cache. Each entry takes about 40 bytes.
REMEMBERED_WORDS = 1_500_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_MAX_CHUNK_BYTES = 8 << 20
_MAX_CHUNK_ROWS = 1 << 16
_WHITESPACE_PROBE_TEXT = "One  word,\tanother\n\nand  12 more. "
# A plain word consists of Latin-1 letters, optionally followed by one of these punctuation marks.
_LETTERS = "".join(letter for letter in map(chr, range(256)) if letter.isalpha())
_PUNCTUATION = ".,;:!?"
_PLAIN_WORD = re.compile(f"([{_LETTERS}]+)([{_PUNCTUATION}]?)")


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_length: int = SEQUENCE_LENGTH,
    word_wise: bool = False,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length``; the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length`` and ``ids``, packed as
    little-endian uint32 values. A null or empty text produces one piece containing only ``end_id``. Every row produces
    its own pieces, including duplicate rows and rows with a null id.

    ``tokenizer_file`` is a ``tokenizers`` library file and is only needed on the driver. Set ``word_wise`` if the
    tokenizer discards whitespace and encodes each word independently. Each distinct word is then encoded only once per
    worker, which produces the same ids several times faster.
    """
    if max_length < 1:
        raise ValueError("a piece needs room for at least one token")
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    if word_wise and not _ignores_whitespace(Tokenizer.from_str(definition)):
        raise ValueError(
            f"{tokenizer_file} encodes white space, so it cannot be used word by word"
        )
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": definition, "word_wise": word_wise}
    )
    tokenize_batches = partial(
        _pieces, shared=shared, end_id=end_id, max_length=max_length
    )
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize_batches, _PIECE_SCHEMA
    )


class _TextEncoder:
    """Encodes each text in full, ignoring any truncation or padding configured in the tokenizer file."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the token count of each text."""
        ids = self._id_lists(texts)
        return ids.flatten().to_numpy(), pc.list_value_length(ids).to_numpy()

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        id_arrays = [pa.array([], pa.list_(pa.uint32()))]
        for chunk in iter_chunk_slices(texts):
            strings = [
                text.decode(errors="replace") for text in to_utf8_bytes(texts[chunk])
            ]
            encodings = self._tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
            id_arrays.append(
                pa.array([encoding.ids for encoding in encodings], id_arrays[0].type)
            )
        return pa.concat_arrays(id_arrays)


class _CachingWordEncoder(_TextEncoder):
    """Caches token ids for the first distinct words seen, which tend to include the most frequent ones.

    Normalisation and pre-tokenization dominate tokenizer run time. If, for plain words, those steps only map each
    letter independently and split off trailing punctuation, a fast path normalises them and calls the model directly.
    """

    def __init__(self, definition: str) -> None:
        super().__init__(definition)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._model = self._tokenizer.model
        self._spellings = {ord(letter): self._spelling(letter) for letter in _LETTERS}
        self._sign_ids = {
            punctuation: self._full_ids(punctuation)
            for punctuation in ("", *_PUNCTUATION)
        }
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        words = _LETTERS, _LETTERS[::-1], "Word", *_LETTERS, *added_tokens
        probes = [
            word + punctuation for word in words for punctuation in self._sign_ids
        ]
        self._has_shortcut = all(
            self._quick_ids(word) == self._full_ids(word) for word in probes
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
        words = word_lists.flatten().dictionary_encode()
        ids = self._looked_up(words.dictionary).take(words.indices)
        return ids.flatten().to_numpy(), np.diff(
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()]
        )

    def _looked_up(self, distinct_words: pa.Array) -> pa.ListArray:
        input_idx = (
            pc.index_in(self._words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        words = pa.concat_arrays([self._words, distinct_words.take(cache_misses)])
        ids = pa.concat_arrays(
            [self._ids, self._id_lists(distinct_words.take(cache_misses))]
        )
        self._words, self._ids = words[:REMEMBERED_WORDS], ids[:REMEMBERED_WORDS]
        return ids.take(cache_idx)

    def _id_lists(self, texts: pa.Array) -> pa.ListArray:
        encode_word = self._quick_ids if self._has_shortcut else self._full_ids
        return pa.array(
            [
                encode_word(word.decode(errors="replace"))
                for word in to_utf8_bytes(texts)
            ],
            self._ids.type,
        )

    def _quick_ids(self, word: str) -> list[int]:
        if not (word_match := _PLAIN_WORD.fullmatch(word)):
            return self._full_ids(word)
        letters, punctuation = word_match.groups()
        return [
            token.id
            for token in self._model.tokenize(letters.translate(self._spellings))
        ] + self._sign_ids[punctuation]

    def _full_ids(self, word: str) -> list[int]:
        return self._tokenizer.encode(word, add_special_tokens=False).ids

    def _spelling(self, letter: str) -> str:
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        letter = normalizer.normalize_str(letter) if normalizer else letter
        return (
            "".join(part for part, _ in pre_tokenizer.pre_tokenize_str(letter))
            if pre_tokenizer
            else letter
        )


def _ignores_whitespace(tokenizer: Tokenizer) -> bool:
    text_ids, *ids_per_word = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in (_WHITESPACE_PROBE_TEXT, *_WHITESPACE_PROBE_TEXT.split())
    ]
    return text_ids == [token_id for word_ids in ids_per_word for token_id in word_ids]


def _get_worker_encoder(shared: dict) -> _TextEncoder:
    """Return the worker's encoder, cached in the broadcast value so that it is reused across tasks."""
    if "encoder" not in shared:
        shared["encoder"] = (
            _CachingWordEncoder if shared["word_wise"] else _TextEncoder
        )(shared["definition"])
    return shared["encoder"]


def _pieces(
    batches: Iterable[pa.RecordBatch], shared: Broadcast, end_id: int, max_length: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(
            batch["text"], _MAX_CHUNK_BYTES, _MAX_CHUNK_ROWS
        ):
            ids, token_counts = _get_worker_encoder(shared.value).encode(
                batch["text"][chunk]
            )
            ids = np.insert(ids, np.cumsum(token_counts), end_id).astype(
                ID_TYPE, copy=False
            )
            piece_counts = token_counts // max_length + 1
            row_idx = np.repeat(np.arange(len(token_counts)), piece_counts)
            piece_idx = (
                np.arange(len(row_idx)) - sizes_to_offsets(piece_counts)[row_idx]
            )
            lengths = np.minimum(
                token_counts[row_idx] + 1 - piece_idx * max_length, max_length
            )
            byte_offsets = (sizes_to_offsets(lengths) * ID_TYPE.itemsize).astype(
                np.int32
            )
            buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk].take(row_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_length,
                    "length": lengths,
                    "ids": pa.Array.from_buffers(pa.binary(), len(row_idx), buffers),
                }
            )
