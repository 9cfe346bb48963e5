"""Byte-level BPE encoding and decoding, with merges vectorised across words in NumPy."""

import json
import os
import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce

from kerbside.llm.corpus import Columns, annotate, sanitised_text
from kerbside.llm.flat import (
    SPACE,
    CharMap,
    Chars,
    sizes_to_bounds,
    find,
    to_list_array,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Words are deduplicated per chunk before merging, so chunks larger than the default are more efficient.
_CHUNK_BYTES = 1 << 20

_BLANK, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


def _kind(char: str) -> int:
    # Arrow's Unicode tables are newer than Python's and match those of the tokenizers library.
    if char.isspace() and char not in "\x1c\x1d\x1e\x1f":
        return _BLANK
    if pc.utf8_is_alpha(char).as_py():
        return _LETTER
    return _NUMBER if pc.utf8_is_numeric(char).as_py() else _OTHER


_CHAR_CLASSES = CharMap(_kind)


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer with its vocabulary and merges stored as arrays.

    ``pair_keys`` is a sorted array of mergeable id pairs, each packed into one integer. ``pair_ranks``
    holds their merge ranks, followed by a sentinel rank for pairs that cannot be merged.
    """

    byte_ids: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    special_ids: dict[str, int]

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Read a tokenizers JSON file, by default ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER),
            encoding="utf-8",
        ) as file:
            config = json.load(file)
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
            "use_regex", True
        )
        if (
            model["type"] != "BPE"
            or config["normalizer"]
            or not is_byte_level
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "Only byte-level BPE without a normalizer or prefix space is supported"
            )

        vocab = model["vocab"]
        byte_chars = bytes_to_unicode()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        keys = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(keys)
        special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        byte_decoder = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_ids.items()
        }
        return cls(
            byte_ids=np.array([vocab[char] for char in byte_chars], np.int32),
            pair_keys=keys[ranks],
            pair_ranks=np.append(ranks, len(ranks)).astype(np.int32),
            merged_ids=np.array(
                [vocab[left + right] for left, right in merges], np.int32
            ),
            spellings=pa.array(
                [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 2)],
                pa.large_binary(),
            ),
            special_ids=special_ids,
        )

    def encode(self, texts: list[str]) -> pa.ListArray:
        """Encode each text as token ids. Special tokens that appear in the text map to their own ids."""
        words, word_bounds = self.split(texts)
        word_dict = words.dictionary_encode()
        ids, bounds = self._merge(*self._symbols(word_dict.dictionary))
        encoded = to_list_array(bounds, ids).take(word_dict.indices)
        return to_list_array(encoded.offsets.to_numpy()[word_bounds], encoded.values)

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids to text, skipping unknown ids and replacing invalid UTF-8."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self.spellings) - 1
        token_bytes = self.spellings.take(
            np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
        )
        data, token_bounds = _unpack_binary_array(token_bytes)
        bounds = token_bounds[sizes_to_bounds(ids.value_lengths().to_numpy())]
        return [
            data[start:end].tobytes().decode(errors="replace")
            for start, end in zip(bounds, bounds[1:])
        ]

    def split(self, texts: list[str]) -> tuple[pa.Array, np.ndarray]:
        """Pre-tokenize texts, returning the words as bytes and each text's offsets into the word array."""
        chars = Chars.of(texts, ending="")
        pattern = re.compile(
            "|".join(map(re.escape, sorted(self.special_ids, key=len, reverse=True)))
            or "(?!)"
        )
        spans = [
            np.add(m.span(), offset)
            for text, offset in zip(texts, chars.bounds)
            for m in pattern.finditer(text)
        ]
        starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
        is_word_start = _mark_word_starts(
            chars.points, np.concatenate([chars.bounds, starts, ends])
        )
        is_word_start[concat_ranges(starts + 1, ends - starts - 1)] = False
        splits = np.flatnonzero(is_word_start)

        data = "".join(texts).encode()
        char_offsets = np.flatnonzero(
            np.frombuffer(data + b" ", np.uint8) & 0xC0 != 0x80
        )
        buffers = [None, pa.py_buffer(char_offsets[splits]), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(splits) - 1, buffers
        ), np.searchsorted(splits, chars.bounds)

    def _symbols(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the initial symbol ids, one per byte or special token, and the symbol count of each word."""
        data, bounds = _unpack_binary_array(words)
        symbols = self.byte_ids[data]
        sizes = np.diff(bounds)
        for token, token_id in self.special_ids.items():
            if (word_idx := pc.index(words, token.encode()).as_py()) >= 0:
                symbols[bounds[word_idx]], sizes[word_idx] = token_id, 1
        return symbols[concat_ranges(bounds[:-1], sizes)], sizes

    def _merge(
        self, symbols: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Repeatedly merge the lowest-ranked pair in each word, and return the token ids and word offsets.

        ``ranks`` holds the rank of the pair starting at each symbol. Only pairs adjacent to a merge
        are recomputed, and finished words are dropped from the working arrays.
        """
        no_merge_rank = len(self.merged_ids)
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        output_bounds = sizes_to_bounds(sizes)
        active = np.arange(len(sizes))
        output = symbols.copy()
        output_sizes = sizes.copy()
        while len(active):
            bounds = sizes_to_bounds(sizes)
            ranks[bounds[1:] - 1] = no_merge_rank
            min_ranks = np.minimum.reduceat(ranks, bounds[:-1])
            done = min_ranks == no_merge_rank
            keep_mask = np.repeat(~done, sizes)
            output[concat_ranges(output_bounds[active[done]], sizes[done])] = symbols[
                ~keep_mask
            ]
            output_sizes[active[done]] = sizes[done]

            pair_starts = _drop_overlapping_pairs(
                np.flatnonzero((ranks == np.repeat(min_ranks, sizes)) & keep_mask)
            )
            symbols[pair_starts] = self.merged_ids[ranks[pair_starts]]
            keep_mask[pair_starts + 1], ranks[pair_starts] = False, -1
            active = active[~done]
            sizes = (sizes - np.diff(np.searchsorted(pair_starts, bounds)))[~done]
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            merged = np.flatnonzero(ranks < 0)
            for stale in (merged - 1, merged):
                ranks[stale] = self._ranks(
                    symbols[stale], symbols.take(stale + 1, mode="wrap")
                )
        return output[concat_ranges(output_bounds[:-1], output_sizes)], sizes_to_bounds(
            output_sizes
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            find(self.pair_keys, left.astype(np.int64) << 32 | right)
        ]


def encode_texts(
    docs: DataFrame, tokenizer: Tokenizer, decode_again: bool = False
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus the round-tripped text as ``decoded`` if ``decode_again`` is set.

    Every input row produces one output row, including duplicates and rows with a null ``doc_id``. Null or
    empty text has no tokens. There is no truncation or padding, and no special tokens are added.
    """

    def encode_chunk(texts: pa.Array) -> Columns:
        ids = tokenizer.encode(texts.to_pylist())
        decoded = {"decoded": tokenizer.decode(ids)} if decode_again else {}
        return {
            "token_ids": ids,
            "n_tokens": ids.value_lengths().cast(pa.int64()),
            **decoded,
        }

    schema = "token_ids array<int>, n_tokens bigint" + (
        ", decoded string" if decode_again else ""
    )
    return annotate(docs, sanitised_text(), encode_chunk, schema, _CHUNK_BYTES)


def decode_ids(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into ``decoded``. Null arrays are treated as empty; null and unknown ids are skipped."""
    ids = coalesce("token_ids", array())
    return annotate(
        df, ids, lambda chunk: {"decoded": tokenizer.decode(chunk)}, "decoded string"
    )


def bytes_to_unicode() -> list[str]:
    """Map each byte to its vocabulary character: itself if printable and not a space, else one from U+0100 up."""
    fallback_chars = map(chr, range(256, 512))
    return [
        chr(byte) if chr(byte).isprintable() and byte != SPACE else next(fallback_chars)
        for byte in range(256)
    ]


def _unpack_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and offsets of a binary array. The array must not be sliced."""
    bounds = sizes_to_bounds(pc.binary_length(values).to_numpy())
    return np.frombuffer(values.buffers()[2] or b"", np.uint8, bounds[-1]), bounds


def _mark_word_starts(code_points: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Return a mask of word starts under the byte-level pre-tokenizer pattern, plus the end of the input.

    A word is a contraction or a run of letters, digits, other symbols or whitespace, and never crosses
    ``boundaries``. The last whitespace character before non-whitespace is split from its run, and is
    prepended to the next word if it is a space.
    """
    char_classes = _CHAR_CLASSES(code_points).astype(np.uint8)
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[boundaries] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_whitespace = (
        (char_classes[:-1] == _BLANK)
        & (char_classes[1:] != _BLANK)
        & ~is_boundary[1:-1]
    )
    is_word_start[:-2] |= is_last_whitespace
    is_word_start[1:-1] &= ~(is_last_whitespace & (code_points[:-1] == SPACE))

    apostrophes = np.flatnonzero((code_points == ord("'")) & is_word_start[:-1])
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(contraction[1:], 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(char)]
        is_word_start[matches + 1], is_word_start[matches + len(contraction)] = (
            False,
            True,
        )
    return is_word_start


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs (as in "aaaa"), starting with the first."""
    run_starts = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_starts) & 1 == 0]
