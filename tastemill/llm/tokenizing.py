"""Tokenization with a `tokenizers` vocabulary file, caching the token ids of distinct words."""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tastemill.vectors.arrays import lengths_to_offsets

DEFAULT_VOCABULARY = "word_bpe_49k.json"
REMEMBERED_WORDS = 1 << 20
_MAX_REMEMBERED_BYTES = 32
_WORDS_PER_CALL = 1024
_SPACING_PROBE = " It's  42,\tsaid\r\nZoë. \v\f(a b) "


def vocabulary_path(name: str = DEFAULT_VOCABULARY, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class Encoder:
    """A caching tokenizer wrapper that encodes texts without special tokens.

    The tokenizer is serialised with the encoder, so executors don't need the vocabulary file. If
    the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. In that
    case each distinct word in a batch is encoded once, and the most frequent words are cached
    across batches. Otherwise, texts are encoded whole.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.size = max(self._tokenizer.get_vocab().values()) + 1
        self.dtype = np.dtype("<u2" if self.size <= 1 << 16 else "<u4")
        probe_ids, *ids_per_word = self._encode(
            pa.array([_SPACING_PROBE, *_SPACING_PROBE.split()])
        ).tolist()
        self._by_word = probe_ids == [
            token_id for ids in ids_per_word for token_id in ids
        ]
        self._words = pa.array([], pa.string())
        self._ids = self._encode(self._words)
        self._uses = np.zeros(0, np.int32)

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        list_type = pa.list_(pa.from_numpy_dtype(self.dtype))
        chunks = [pa.array([], list_type)]
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL].tolist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(pa.array([encoding.ids for encoding in encodings], list_type))
        return pa.concat_arrays(chunks)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        dict_encoded = words.cast(pa.string()).dictionary_encode()
        batch_idx = pc.index_in(self._words, dict_encoded.dictionary)
        cache_idx = np.full(len(dict_encoded.dictionary), -1, np.int32)
        cache_idx[batch_idx.drop_null()] = pc.indices_nonzero(batch_idx.is_valid())
        new_words = dict_encoded.dictionary.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        self._uses = np.pad(self._uses, (0, len(new_words)))
        self._uses[cache_idx] += 1
        ids = self._ids.take(cache_idx).take(dict_encoded.indices)
        self._forget_rare_words()
        return ids

    def _forget_rare_words(self) -> None:
        is_cacheable = pc.binary_length(self._words).to_numpy() <= _MAX_REMEMBERED_BYTES
        keep_idx = np.flatnonzero(is_cacheable).astype(np.int32)
        if (n_evict := len(keep_idx) - REMEMBERED_WORDS) > 0:
            keep_idx = np.delete(
                keep_idx, np.argsort(self._uses[keep_idx], kind="stable")[:n_evict]
            )
        self._words = self._words.take(keep_idx)
        self._ids, self._uses = self._ids.take(keep_idx), self._uses[keep_idx]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``texts`` and the per-text offsets into them."""
        if not self._by_word:
            ids = self._encode(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy().astype(np.int64)
        words = pc.ascii_split_whitespace(texts)
        ids = self._encode_words(words.flatten())
        word_offsets = lengths_to_offsets(words.value_lengths().to_numpy())
        return ids.flatten().to_numpy(), ids.offsets.to_numpy()[word_offsets].astype(
            np.int64
        )
