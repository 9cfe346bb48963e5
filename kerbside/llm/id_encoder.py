"""Encode texts as serialized token ids using the tokenizers library.

A plain byte-level BPE only merges within words, so each distinct word in a window of text is
tokenized once. This produces the same ids many times faster. Other tokenizer types fall back to
encoding the full texts.
"""

import hashlib
import os
from collections.abc import Iterable, Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers

from kerbside.llm import bpe
from kerbside.llm.flat import Chars, sizes_to_bounds, to_list_array

WINDOW_BYTES = 80 << 20

_WORD_BATCH_SIZE = 1 << 13
_BYTES_PER_TEXT = 64


class _DictionaryEncodedTexts(NamedTuple):
    """A batch of texts stored as distinct ``words``, dictionary indices (``uses``) and text offsets (``bounds``)."""

    words: pa.Array
    uses: np.ndarray
    bounds: np.ndarray


class IdEncoder:
    """A tokenizer file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``, and the id that ends a text."""

    def __init__(self, path: str | None, end_id: int):
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], bpe.DEFAULT_TOKENIZER)
        self.sha256 = hashlib.sha256(Path(path).read_bytes()).hexdigest()
        self._library = tokenizers.Tokenizer.from_file(path)
        self._library.no_truncation()
        self._library.no_padding()
        self.id_bytes = (
            2 if max(end_id, *self._library.get_vocab().values()) < 1 << 16 else 4
        )
        self._id_type, self._end = f"<u{self.id_bytes}", end_id.to_bytes(
            self.id_bytes, "little"
        )
        try:
            self._splitter = bpe.Tokenizer.from_file(path)
        except ValueError:
            self._splitter = None

    def packed(self, chunks: Iterable[list[str]]) -> Iterator[bytes]:
        """Yield each text's token ids and the end-of-text id as little-endian integers of width ``id_bytes``."""
        if self._splitter:
            return (
                ids
                for window in self._windows(chunks)
                for ids in self._word_by_word(window)
            )
        batches = (
            self._library.encode_batch_fast(texts, add_special_tokens=False)
            for texts in chunks
        )
        return (
            np.array(encoding.ids, self._id_type).tobytes() + self._end
            for batch in batches
            for encoding in batch
        )

    def _windows(
        self, chunks: Iterable[list[str]]
    ) -> Iterator[list[_DictionaryEncodedTexts]]:
        window, estimated_bytes = [], 0
        for texts in filter(None, chunks):
            words, bounds = self._splitter.split(texts)
            encoded = words.dictionary_encode()
            indices = encoded.indices.to_numpy().astype(
                np.min_scalar_type(len(encoded.dictionary))
            )
            window.append(
                _DictionaryEncodedTexts(
                    encoded.dictionary.cast(pa.binary()), indices, bounds
                )
            )
            estimated_bytes += sum(map(len, texts)) + _BYTES_PER_TEXT * len(texts)
            if estimated_bytes >= WINDOW_BYTES:
                yield window
                window, estimated_bytes = [], 0
        if window:
            yield window

    def _word_by_word(self, window: list[_DictionaryEncodedTexts]) -> Iterator[bytes]:
        # The system allocator releases the large hash table immediately; Arrow's default pool would retain it.
        words = pa.chunked_array([batch.words for batch in window])
        chunks = pc.dictionary_encode(words, memory_pool=pa.system_memory_pool()).chunks
        words = chunks[0].dictionary if chunks else pa.array([], pa.binary())
        starts = range(0, len(words) + 1, _WORD_BATCH_SIZE)
        ids_by_word = pa.concat_arrays(
            [self._ids_of(words[start : start + _WORD_BATCH_SIZE]) for start in starts]
        )
        word_indices = pa.chunked_array([chunk.indices for chunk in chunks], pa.int32())
        for batch, batch_offset in zip(
            window, sizes_to_bounds([len(batch.words) for batch in window])
        ):
            encoded = ids_by_word.take(
                word_indices.slice(batch_offset, len(batch.words)).to_numpy()
            ).take(batch.uses)
            ids, offsets = (
                encoded.values.to_numpy(),
                encoded.offsets.to_numpy()[batch.bounds],
            )
            yield from (
                ids[start:end].tobytes() + self._end
                for start, end in zip(offsets, offsets[1:])
            )
        window.clear()

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token ids, first mapping each byte to one Unicode character as the model expects."""
        alphabet = np.array(list(map(ord, bpe.bytes_to_unicode())), np.uint32)
        raw = words.to_numpy(zero_copy_only=False)
        chars = Chars(
            alphabet[np.frombuffer(b"".join(raw), np.uint8)],
            sizes_to_bounds(list(map(len, raw))).tolist(),
        )
        special_ids = {
            token.encode(): token_id
            for token, token_id in self._splitter.special_ids.items()
        }
        tokenize = self._library.model.tokenize
        ids = []
        bounds = [0]
        for word, unicode_word in zip(raw, chars.strings()):
            ids += (
                [special_ids[word]]
                if word in special_ids
                else [token.id for token in tokenize(unicode_word)]
            )
            bounds.append(len(ids))
        return to_list_array(bounds, np.array(ids, self._id_type))
