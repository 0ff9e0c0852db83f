"""Byte-level BPE tokenization that caches token ids per distinct word."""

import json
import os
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from scorelake.llm.arrays import lengths_to_offsets
from scorelake.llm.tasks import MemoCache
from scorelake.llm.texts import SPACE, to_binary_column, from_binary_column, byte_class

ID_TYPE = np.dtype("<u4")

# UTF-8 leading bytes that never start a whitespace character.
_VISIBLE = byte_class([*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)])
_LETTER = byte_class(value for value in range(128) if chr(value).isalpha())
_AFTER_WORD = byte_class(b".,!\n")

_WORDS_PER_CALL = 128


def read_tokenizer(path: str) -> str:
    """Read the JSON definition from a ``tokenizers`` file, validating that it is a plain byte-level tokenizer."""
    definition = Path(path).read_text(encoding="utf-8")
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
    )
    if config["normalizer"] or not is_plain_byte_level:
        raise ValueError(
            f"{path} is not a byte-level tokenizer without normaliser and prefix space"
        )
    return definition


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without adding special tokens.

    A byte-level tokenizer starts a new token at a space before a non-whitespace character, and at
    punctuation after a letter. Texts are split at those boundaries, and each word's ids are cached.
    """

    def __init__(self, definition: str) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
        self._ids_of = MemoCache()

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each text, packed as :data:`ID_TYPE`."""
        data, text_offsets = from_binary_column(texts.fill_null(""), np.uint8)
        candidates = np.flatnonzero(data[:-1] <= ord("."))
        before_word = (data[candidates] == SPACE) & _VISIBLE[data[candidates + 1]]
        after_word = _AFTER_WORD[data[candidates]] & _LETTER[data[candidates - 1]]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates[before_word | after_word]] = is_boundary[
            text_offsets
        ] = True
        boundaries = np.flatnonzero(is_boundary)

        words = to_binary_column(data, boundaries).dictionary_encode()
        encoded_words = pa.array(
            self._ids_of.get(words.dictionary.to_numpy(False), self._encode_words),
            pa.binary(),
        )
        ids, word_offsets = from_binary_column(
            encoded_words.take(words.indices), ID_TYPE
        )
        return to_binary_column(
            ids, word_offsets[np.searchsorted(boundaries, text_offsets)]
        ).to_pylist()

    def _encode_words(self, words: list[bytes]) -> np.ndarray:
        """Encode many words per tokenizer call. A word that always starts a new token can be appended to any other."""
        word_offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        data = np.frombuffer(b"".join(words) + b" ", np.uint8)
        starts = word_offsets[:-1]
        can_append = (
            (data[starts] == SPACE)
            & _VISIBLE[data[starts + 1]]
            & (np.diff(word_offsets) > 1)
        )
        can_append[::_WORDS_PER_CALL] = False
        chunk_bounds = pairwise([*starts[~can_append].tolist(), word_offsets[-1]])
        ids = np.concatenate(
            [
                self._encode_text(data[start:end].tobytes().decode())
                for start, end in chunk_bounds
            ]
        )
        return to_binary_column(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
        ).to_numpy(False)

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            ID_TYPE,
        )
