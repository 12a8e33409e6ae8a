"""Tokenize text in Spark tasks using a tokenizer file from the ``tokenizers`` library.

Token ids are serialized as 4-byte little-endian integers. Spark treats them as opaque binary data,
and data loaders can read them with ``numpy.frombuffer(ids, ID_TYPE)``.
"""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from tallymill.llm.arrays import to_binary_array, flatten_binary

ID_TYPE = np.dtype("<u4")

# Each Python worker caches the token ids of this many short words, using under 100 MB.
MAX_CACHED_WORDS = 500_000
MAX_CACHED_WORD_BYTES = 48

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class SharedTokenizer:
    """A tokenizer that is read on the driver, broadcast, and loaded once per Python worker."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        definition = Path(path).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        if not 0 <= end_id < self.n_ids:
            raise ValueError(f"end_id must be from 0 to {self.n_ids - 1}, not {end_id}")
        self._end = np.array(end_id, ID_TYPE).tobytes()
        # Workers cache broadcast values across tasks, so the encoder stored in this dict is reused.
        self._shared = spark.sparkContext.broadcast({"definition": definition})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null binary texts, each followed by the end id, into flat ids and offsets."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = CachingWordEncoder(state["definition"])
        ids = state["encoder"].encode(texts).cast(pa.binary())
        data, offsets = flatten_binary(pc.binary_join_element_wise(ids, self._end, b""))
        return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


class CachingWordEncoder:
    """An encoder that matches ``tokenizers`` exactly but calls it only for uncached words.

    Texts are split only where the byte-level pre-tokenizer would split them regardless of context.
    For any other kind of tokenizer, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[bytes, bytes] = {}

        config = json.loads(definition)
        added_tokens = [token["content"].encode() for token in config["added_tokens"]]
        self._opens_word = np.arange(256) > 0x20
        self._opens_word[
            [*_UNICODE_SPACE_LEAD_BYTES, *(token[0] for token in added_tokens)]
        ] = False
        self._may_cut = _is_plain_byte_level(config) and not any(
            byte in b" \n,." for token in added_tokens for byte in token
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each non-null binary text, serialized as bytes."""
        data, text_offsets = flatten_binary(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self._may_cut:
            is_boundary[self._word_starts(data, starts_text=is_boundary)] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary.to_numpy(zero_copy_only=False).tolist())
        id_bytes, id_offsets = flatten_binary(
            pa.array(ids, pa.large_binary()).take(words.indices)
        )
        return to_binary_array(
            id_bytes, id_offsets[np.searchsorted(word_offsets, text_offsets)]
        )

    def _word_starts(self, data: np.ndarray, starts_text: np.ndarray) -> np.ndarray:
        """Return the byte offsets where it is safe to split.

        Splits fall before a space that precedes a word, on both sides of a newline that precedes a
        word, and before a comma or period that follows an ASCII letter.
        """
        whitespace = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        whitespace = whitespace[
            self._opens_word[data[whitespace + 1]] & ~starts_text[whitespace + 1]
        ]
        punctuation = (
            np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
        )
        previous_lower = data[punctuation - 1] | 0x20
        follows_letter = (previous_lower >= ord("a")) & (previous_lower <= ord("z"))
        return np.concatenate(
            [
                whitespace,
                whitespace[data[whitespace] == ord("\n")] + 1,
                punctuation[follows_letter],
            ]
        )

    def _ids_of(self, words: list[bytes]) -> list[bytes]:
        if len(self._known) > MAX_CACHED_WORDS:
            self._known.clear()
        ids = list(map(self._known.get, words))
        cache_misses = [i for i, cached_ids in enumerate(ids) if cached_ids is None]
        texts = [words[i].decode(errors="replace") for i in cache_misses]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for i, encoding in zip(cache_misses, encodings, strict=True):
            ids[i] = np.array(encoding.ids, ID_TYPE).tobytes()
            if len(words[i]) <= MAX_CACHED_WORD_BYTES:
                self._known[words[i]] = ids[i]
        return ids


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    flags = ("lstrip", "rstrip", "single_word")
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )
