"""Tokenization with a word-level cache, so repeated words are not re-encoded."""

import os
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from tillbook.llm.batches import slice_by_size

# Token IDs are serialized as bytes, in the format that training jobs read.
TOKEN_ID_DTYPE = np.dtype("<u4")

# Larger slices need fewer lookups per word, but use about 30 times their size in memory.
ENCODER_SLICE_BYTES = 2 * 2**20

_BYTES_PER_CALL = 2**11
_REMEMBERED_BYTES = 40 * 2**20

_WHITE_SPACE = b" \t\n\x0b\x0c\r"
# In UTF-8, every other whitespace character starts with one of these bytes.
_MAYBE_WHITE_SPACE = _WHITE_SPACE + b"\xc2\xe1\xe2\xe3"
_BYTE_CLASSES = bytes(
    (b in _WHITE_SPACE) + (b in _MAYBE_WHITE_SPACE) for b in range(256)
)

# Cannot occur within a word, because its space would start a new word.
_SEPARATOR = "\x00 \x01"
# Cannot occur within serialized token IDs, because the last byte of each ID is zero.
_SEPARATOR_ID = b"\xff" * TOKEN_ID_DTYPE.itemsize


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError("Set TOKENIZER_DIR to the folder with the vocabulary files")
    return os.path.join(directory, name)


class Encoder:
    """A tokenizer for whole texts. Invalid UTF-8 bytes are decoded as U+FFFD."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._tokenizer = tokenizer

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """Return the token IDs of each text as little-endian unsigned 32-bit integers."""
        return [self._ids(text).tobytes() for text in texts]

    def _ids(self, text: bytes) -> np.ndarray:
        texts = [text.decode(errors="replace")]
        (encoding,) = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return np.array(encoding.ids, TOKEN_ID_DTYPE)


class CachedWordEncoder(Encoder):
    """An encoder that caches token IDs per word. It takes ownership of and mutates the tokenizer.

    The tokenizer must encode each word from `split_into_words` independently, as most do.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer)
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self._separator = tokenizer.token_to_id(_SEPARATOR)
        self._known = self._learn(pa.array([], pa.large_binary()))

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        words = split_into_words(texts)
        dict_encoded = words.values.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        ids_by_text = pa.LargeListArray.from_arrays(words.offsets, ids)
        return pc.binary_join(ids_by_text, pa.scalar(b"", ids.type)).to_pylist()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        indices = pc.index_in(self._known["word"], words)
        hit_indices = indices.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        new_entries = self._learn(words.take(miss_indices))
        id_chunks = [
            *self._known["ids"].filter(indices.is_valid()).chunks,
            *new_entries["ids"].chunks,
        ]

        # Frequent words tend to be cached early, so evict the newest entries.
        if self._known.nbytes > _REMEMBERED_BYTES:
            self._known = self._known.take(np.arange(len(self._known) * 3 // 4))
        self._known = pa.concat_tables([self._known, new_entries])
        return pa.concat_arrays(id_chunks).take(
            np.concatenate((hit_indices, miss_indices)).argsort()
        )

    def _learn(self, words: pa.Array) -> pa.Table:
        """Tokenize many words per call; the text between added tokens is encoded independently."""
        encoded_words: list[bytes] = []
        for batch_slice in slice_by_size(pc.binary_length(words), _BYTES_PER_CALL):
            ids = self._ids(_SEPARATOR.encode().join(words[batch_slice].to_pylist()))
            ids[ids == self._separator] = np.iinfo(TOKEN_ID_DTYPE).max
            encoded_words += ids.tobytes().split(_SEPARATOR_ID)
        return pa.table(
            {"word": words, "ids": pa.array(encoded_words, pa.large_binary())}
        )


def split_into_words(texts: Sequence[bytes]) -> pa.LargeListArray:
    """Split each text before every ASCII whitespace byte guaranteed to end a whitespace run."""
    data = b"".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    byte_classes = np.frombuffer(data.translate(_BYTE_CLASSES) + bytes(2), np.uint8)
    is_boundary = (byte_classes[:-1] == _BYTE_CLASSES[0x20]) & (byte_classes[1:] == 0)
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(data)]
    words = pa.Array.from_buffers(pa.large_binary(), len(word_offsets) - 1, buffers)
    return pa.LargeListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets), words
    )
