"""Encode text as token ids using a ``tokenizers`` file and a per-worker word cache."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tallyloom.llm.texts import lengths_to_offsets, make_text_udf, utf8_bytes

TOKEN_ID_DTYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 250_000
MAX_CACHED_WORD_BYTES = 64

# UTF-8 lead bytes of all whitespace characters. Some other characters also match.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
# Punctuation that commonly ends a word, and always starts a new token after a letter.
_IS_PUNCTUATION_BYTE = np.isin(np.arange(256), list(b".,;:!?"))


def tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return str(Path(directory or os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast a tokenizer definition. Each worker reuses its encoder and cache across tasks."""
    return spark.sparkContext.broadcast(
        {"definition": Path(path).read_text(encoding="utf-8")}
    )


def encode(
    encoder_broadcast: Broadcast, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids and per-text offsets, without adding special tokens."""
    state = encoder_broadcast.value
    if "encoder" not in state:
        state["encoder"] = CachingEncoder(state["definition"])
    return state["encoder"].encode(texts)


def token_count(spark: SparkSession, text: Column | str, path: str) -> Column:
    """Return the number of tokens in a text, or 0 for null."""
    encoder_broadcast = broadcast_encoder(spark, path)
    return make_text_udf(
        lambda texts: pa.array(np.diff(encode(encoder_broadcast, texts)[1])), "long"
    )(text)


class CachingEncoder:
    """A caching encoder that produces the same ids as the underlying tokenizer.

    Byte-level BPE never merges across certain boundaries, such as the space before a word. Texts
    are split at these boundaries and the words are looked up in a bounded cache. Other tokenizers
    receive unsplit texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._cuts_words = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added_tokens = [token["content"] for token in config["added_tokens"]]
        self._cache: dict[str, bytes] = {}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit them."""
        data, offsets = utf8_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._cuts_words:
            is_boundary[_find_word_starts(data)] = True
            for token in self._added_tokens:
                for text_idx in pc.indices_nonzero(
                    pc.match_substring(texts, token)
                ).to_pylist():
                    is_boundary[offsets[text_idx] : offsets[text_idx + 1]] = False
            # Trailing whitespace never starts a word, regardless of how the next text begins.
            is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(boundaries) - 1, buffers
        ).dictionary_encode()
        is_repeated = (
            np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary)) > 1
        )
        encoded = self._look_up(
            words.dictionary.to_numpy(zero_copy_only=False), is_repeated
        )
        ids, word_offsets = utf8_bytes(encoded.take(words.indices))
        return (
            ids.view(TOKEN_ID_DTYPE),
            word_offsets[boundaries.searchsorted(offsets)] // TOKEN_ID_DTYPE.itemsize,
        )

    def _look_up(self, words: np.ndarray, is_repeated: np.ndarray) -> pa.Array:
        """Return each word's token ids as bytes, caching only words repeated within the batch."""
        if len(self._cache) > WORD_CACHE_SIZE:
            self._cache.clear()
        cached_ids = pa.array(list(map(self._cache.get, words)), pa.large_binary())
        is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
        new_ids = self._tokenize(words[is_miss].tolist())
        cacheable_ids = new_ids.filter(is_repeated[is_miss]).to_numpy(
            zero_copy_only=False
        )
        for word, ids in zip(words[is_miss & is_repeated], cacheable_ids):
            if len(word) <= MAX_CACHED_WORD_BYTES:
                self._cache[word] = ids
        return pc.replace_with_mask(cached_ids, is_miss, new_ids)

    def _tokenize(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        buffers = lengths_to_offsets(lengths) * TOKEN_ID_DTYPE.itemsize, np.array(
            encoding.ids, TOKEN_ID_DTYPE
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(words), [None, *map(pa.py_buffer, buffers)]
        )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Find token starts: the last space or newline before a word, or punctuation after a letter."""
    space_idx = np.flatnonzero((data[:-1] == 0x20) | (data[:-1] == 0x0A))
    punct_idx = np.flatnonzero(_IS_PUNCTUATION_BYTE[data[1:]]) + 1
    prev_lower = data[punct_idx - 1] | 0x20
    after_letter = (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    return np.concatenate(
        [
            space_idx[~_IS_WHITESPACE_LEAD_BYTE[data[space_idx + 1]]],
            punct_idx[after_letter],
        ]
    )
