"""Tokenize documents and split the token ids losslessly into pieces that fit a training sequence."""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from gridmarket.llm.batches import (
    from_byte_buffer,
    expand_counts,
    to_byte_buffer,
    iter_keyed_slices,
    configure_arrow_batch_size,
)
from gridmarket.llm.word_memory import WordCache

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_WORDS_PER_CALL = 200
_TOKENIZER_PROBE_TEXT = (
    "One of the  words, in New York;\n it's 12 345 (été) \t| the end.\n\nAnother. "
)

# Lookup tables indexed by byte value. Word starts exclude any byte that could begin whitespace or a special token.
_IS_SPACE = np.isin(np.arange(256), list(b" \t\r\n"))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"'))
_IS_WORD_START = np.isin(
    np.arange(256), [*range(0x21), *b"<[\xc2\xe1\xe2\xe3"], invert=True
)


def _build_letter_end_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that end a Latin, Greek or Cyrillic letter that lowercases to letters."""
    table = np.zeros((256, 256), bool)
    for *lead, last in (
        letter.encode()
        for letter in map(chr, range(0x500))
        if (letter + letter.lower()).isalpha()
    ):
        table[lead or slice(None), last] = True
    return table


_IS_LETTER_END = _build_letter_end_table()


@dataclass(frozen=True)
class Encoding:
    """Tokenizer configuration: a ``tokenizers`` definition, the end-of-document id and the dtype of stored token ids.

    If ``literal_specials`` is set, special token strings in the input are encoded as ordinary text.
    """

    definition: str
    end_id: int
    dtype: str
    literal_specials: bool

    @classmethod
    def load(
        cls,
        name: str,
        end_id: int,
        folder: str | None = None,
        dtype: str | None = None,
        literal_specials: bool = True,
    ) -> "Encoding":
        """Load a tokenizer file from ``folder`` (default ``$TOKENIZER_DIR``). Executors do not need the file.

        ``dtype`` defaults to the smallest type that fits all token ids. The tokenizer must encode each word
        independently of its context, as byte-level and word-level BPE do. It is rejected if it fails this check on a
        sample text.
        """
        definition = Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(
            encoding="utf-8"
        )
        encoder = _CachedWordEncoder(definition, literal_specials)
        largest_id = max(end_id, encoder.largest_id)
        dtype = dtype or _smallest_token_dtype(largest_id)
        if largest_id > np.iinfo(dtype).max:
            raise ValueError(f"{dtype} cannot hold the id {largest_id}")
        per_word_ids, _ = encoder.encode(pa.array([_TOKENIZER_PROBE_TEXT]))
        if (
            per_word_ids.tolist()
            != encoder.tokenizer.encode(
                _TOKENIZER_PROBE_TEXT, add_special_tokens=False
            ).ids
        ):
            raise ValueError(
                f"{name} does not encode words independently of their neighbours"
            )
        return cls(definition, end_id, dtype, literal_specials)


def tokenize_documents(
    docs: DataFrame, encoding: Encoding, max_length: int
) -> DataFrame:
    """Tokenize each document, append the end-of-document id, and split the result into pieces of ``max_length`` tokens.

    Only a document's last piece may be shorter. ``piece`` is the zero-based piece index, ``start`` is its token offset
    in the document, and ``ids`` holds its token ids in the encoding's dtype. Null or empty text yields only the
    end-of-document id. Every row is encoded, including duplicates and rows with a null id. Other columns are ignored.
    No shuffle is needed, and each worker caches token ids by word.
    """
    if max_length < 1:
        raise ValueError(f"max_length must be positive, got {max_length}")
    configure_arrow_batch_size(docs.sparkSession)
    # Workers reuse their copy of a broadcast value across tasks, so the word cache stored in it persists too.
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": encoding.definition}
    )
    end_id = encoding.end_id
    dtype = np.dtype(encoding.dtype)
    literal_specials = encoding.literal_specials

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = broadcast_state.value
        if "encoder" not in state:
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            state["encoder"] = _CachedWordEncoder(state["definition"], literal_specials)
        for doc_ids, texts in iter_keyed_slices(batches):
            ids, offsets = state["encoder"].encode(texts)
            yield _split_into_pieces(
                doc_ids,
                np.insert(ids.astype(dtype), offsets[1:], end_id),
                np.diff(offsets) + 1,
                max_length,
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        tokenize, PIECE_SCHEMA
    )


class _CachedWordEncoder:
    """Tokenizer wrapper that caches token ids by word and calls the tokenizer only on cache misses."""

    def __init__(self, definition: str, literal_specials: bool) -> None:
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.encode_special_tokens = literal_specials
        self.largest_id = max(self.tokenizer.get_vocab().values())
        self._dtype = np.dtype(_smallest_token_dtype(self.largest_id))
        self._memory = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, text_offsets = to_byte_buffer(texts)
        word_offsets = _find_word_boundaries(data, text_offsets)
        words = from_byte_buffer(data, word_offsets).dictionary_encode()
        ids, id_offsets = to_byte_buffer(
            self._memory.look_up(words.dictionary, self._encode_words).take(
                words.indices
            )
        )
        return (
            ids.view(self._dtype),
            id_offsets[np.searchsorted(word_offsets, text_offsets)]
            // self._dtype.itemsize,
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        id_lists = [
            encoded.ids
            for word_batch in batched(
                words.cast(pa.large_string()).to_numpy(zero_copy_only=False),
                _WORDS_PER_CALL,
            )
            for encoded in self.tokenizer.encode_batch_fast(
                word_batch, add_special_tokens=False
            )
        ]
        ids = pa.array(id_lists, pa.large_list(pa.from_numpy_dtype(self._dtype)))
        return from_byte_buffer(
            ids.values.to_numpy().view(np.uint8),
            ids.offsets.to_numpy() * self._dtype.itemsize,
        )


def _smallest_token_dtype(largest_id: int) -> str:
    return "<u2" if largest_id < 1 << 16 else "<u4"


def _find_word_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return offsets no token spans: before the whitespace preceding a word, and between a letter and punctuation."""
    candidate_offsets = np.flatnonzero(data[:-1] <= ord("?"))
    candidate_bytes = data[candidate_offsets]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidate_offsets] = (
        _IS_SPACE[candidate_bytes] & _IS_WORD_START[data[candidate_offsets + 1]]
    )
    is_boundary[text_offsets - 1] = False
    punctuation_offsets = candidate_offsets[_IS_PUNCTUATION[candidate_bytes]]
    is_boundary[punctuation_offsets] = _IS_LETTER_END[
        data[punctuation_offsets - 2], data[punctuation_offsets - 1]
    ]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _split_into_pieces(
    doc_ids: pa.Array, ids: np.ndarray, token_counts: np.ndarray, max_length: int
) -> pa.RecordBatch:
    doc_index, piece_index = expand_counts(-(-token_counts // max_length))
    lengths = np.minimum(token_counts[doc_index] - piece_index * max_length, max_length)
    byte_offsets = np.concatenate([[0], np.cumsum(lengths)]) * ids.itemsize
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": piece_index * max_length,
            "length": lengths,
            "ids": from_byte_buffer(ids.view(np.uint8), byte_offsets).cast(pa.binary()),
        }
    )
