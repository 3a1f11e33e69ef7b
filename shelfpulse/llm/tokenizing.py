"""Text tokenization from a ``tokenizers`` file, with a word-level cache.

A byte-level BPE tokenizer never merges a word with the following space or period. Texts are split at these boundaries,
each distinct word is encoded once, and the token ids are concatenated. The result is identical to encoding the whole
text. All other tokenizers fall back to encoding whole texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from shelfpulse.llm.batches import run_starts

REMEMBERED_BYTES = 6 << 20

# The tokenizer uses many times its input size in memory, so limit each call to this many bytes plus at most one word.
_CHUNK_BYTES = 2048


def _word_end_mask(text: bytes | pa.Buffer) -> np.ndarray:
    """Return a mask over byte offsets 0 to ``len(text)``, inclusive, marking where a word is guaranteed to end."""
    data = np.frombuffer(text, np.uint8)
    before = data[:-1]
    after = data[1:]
    is_word_end = np.zeros(len(data) + 1, bool)
    # Printable ASCII, U+00C0 to U+07FF, or U+4000 to U+FFFF; these ranges contain no whitespace.
    is_visible = (before > 32) & (before < 127)
    is_visible[1:] |= (before[:-1] >= 0xC3) & (before[:-1] <= 0xDF)
    is_visible[2:] |= (before[:-2] >= 0xE4) & (before[:-2] <= 0xEF)
    is_letter = ((before | 32) >= ord("a")) & ((before | 32) <= ord("z"))
    is_word_end[1:-1] = is_visible & ((after == ord(" ")) | (after == ord("\n")))
    is_word_end[1:-1] |= is_letter & ((after == ord(".")) | (after == ord(",")))
    return is_word_end


def _token_bytes(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return token byte lengths indexed by id, or None if the tokenizer cannot encode words independently."""
    model = tokenizer.model
    splitter = tokenizer.pre_tokenizer
    added = tokenizer.get_added_tokens_decoder()
    vocabulary = tokenizer.get_vocab()
    if (
        tokenizer.normalizer is not None
        or not (
            isinstance(splitter, ByteLevel)
            and splitter.use_regex
            and not splitter.add_prefix_space
        )
        or not (
            isinstance(model, BPE) and vocabulary.keys() >= set(ByteLevel.alphabet())
        )
        or any(
            (model.dropout, model.continuing_subword_prefix, model.end_of_word_suffix)
        )
        or any(
            token.lstrip or token.rstrip or _word_end_mask(token.content.encode()).any()
            for token in added.values()
        )
    ):
        return None
    lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
    lengths[list(vocabulary.values())] = list(map(len, vocabulary))
    lengths[list(added)] = [len(token.content.encode()) for token in added.values()]
    return lengths


def _split_buffer(
    data: bytes | np.ndarray | pa.Buffer, offsets: np.ndarray
) -> pa.Array:
    """Split ``data`` at ``offsets`` into a zero-copy Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _concat_parts(parts: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """Return a binary array's data buffer and zero-based offsets. Inverse of :func:`_split_buffer`."""
    _, offsets_buffer, data = parts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(parts) + 1, 4 * parts.offset)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def vocabulary_size(definition: str) -> int:
    return max(Tokenizer.from_str(definition).get_vocab().values()) + 1


class TextEncoder:
    """Encodes a task's texts using a word cache that is cleared once the cached words exceed ``REMEMBERED_BYTES``."""

    def __init__(self, definition: str, id_type: np.dtype) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._id_type = id_type
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _token_bytes(self._tokenizer)
        self._words = self._ids = pa.array([], pa.binary())

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """Return the packed token ids of each text, without adding special tokens. Texts must be valid UTF-8."""
        if self._token_bytes is None or not any(texts):
            return [self._encode_whole(text).tobytes() for text in texts]
        if self._words.nbytes > REMEMBERED_BYTES:
            self._words = self._ids = pa.array([], pa.binary())
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        is_boundary = _word_end_mask(data)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary).astype(np.int32)

        # Put cached words first so that their dictionary indices stay stable.
        n_cached = len(self._words)
        dict_encoded = pa.concat_arrays(
            [self._words, _split_buffer(data, word_offsets)]
        ).dictionary_encode()
        self._words = dict_encoded.dictionary
        self._ids = pa.concat_arrays(
            [self._ids, self._encode_words(self._words[n_cached:])]
        )
        ids, id_offsets = _concat_parts(self._ids.take(dict_encoded.indices[n_cached:]))
        return _split_buffer(
            ids, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        ).to_pylist()

    def _encode_whole(self, text: bytes) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )
        return np.array(encoding.ids, self._id_type)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode each word, batching adjacent words that cannot merge to amortize the tokenizer's per-call overhead."""
        if not len(words):
            return words
        data, offsets = _concat_parts(words)
        is_split = ~_word_end_mask(data)[offsets]
        is_split[run_starts(offsets // _CHUNK_BYTES)] = True
        ids = np.concatenate(
            [
                self._encode_whole(text)
                for text in _split_buffer(data, offsets[is_split]).to_pylist()
            ]
        )
        return _split_buffer(
            ids,
            np.searchsorted(np.cumsum(self._token_bytes[ids]), offsets, "right")
            * ids.itemsize,
        )
