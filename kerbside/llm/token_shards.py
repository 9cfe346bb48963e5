"""Binary shard format of the token store. Each shard holds consecutive documents:

    header   512 bytes of JSON, space-padded and newline-terminated; see ``HEADER_FIELDS``
    index    one ``INDEX_ENTRY`` per document, sorted by ``doc_id`` ascending, nulls last
    frames   one zstandard frame per document: its little-endian token ids, compressed with the dictionary

Offsets are relative to the first frame. Trailing bytes after the last frame are ignored.
"""

import hashlib
import json
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import zstandard

FORMAT_VERSION = 1
HEADER_BYTES = 512
HEADER_FIELDS = (
    "format int, dictionary_sha256 string, shard bigint, n_docs bigint, n_named bigint, n_tokens bigint, "
    "first_doc_id bigint, last_doc_id bigint"
)
INDEX_ENTRY = np.dtype(
    [("doc_id", "<i8"), ("offset", "<u4"), ("n_bytes", "<u4"), ("n_tokens", "<u4")]
)

# A document to write to a shard: (nullable doc_id, token count, compressed frame).
Entry = tuple[int | None, int, bytes]


@dataclass(frozen=True)
class Codec:
    """Compression settings of a store: the shared ``dictionary`` and the byte width of a token id."""

    dictionary: bytes
    id_bytes: int

    @classmethod
    def trained_on(
        cls, samples: Sequence[bytes], id_bytes: int, size: int, level: int
    ) -> "Codec":
        """Train a dictionary of ``size`` bytes, falling back to the raw samples if there are too few to train on."""
        try:
            dictionary = zstandard.train_dictionary(
                size, list(samples), k=200, d=8, level=level
            ).as_bytes()
        except zstandard.ZstdError:
            dictionary = bytes(8) + b"".join(samples)[:size]
        return cls(dictionary, id_bytes)

    @property
    def sha256(self) -> str:
        """The hash that identifies the dictionary in shard headers."""
        return hashlib.sha256(self.dictionary).hexdigest()

    def compressor(self, level: int) -> zstandard.ZstdCompressor:
        """Create a compressor that writes a checksum into each frame."""
        dictionary = zstandard.ZstdCompressionDict(self.dictionary)
        return zstandard.ZstdCompressor(
            level, dictionary, write_checksum=True, write_dict_id=False
        )


class ShardDecoder:
    """Decodes shards written with a given codec."""

    def __init__(self, codec: Codec):
        self._sha256 = codec.sha256
        self._id_type = f"<u{codec.id_bytes}"
        self._frames = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(codec.dictionary)
        )

    def header(self, data: bytes) -> dict:
        """The header of a shard. One in another format, or made with another dictionary, is refused."""
        header = json.loads(bytes(data[:HEADER_BYTES]))
        if (header["format"], header["dictionary_sha256"]) != (
            FORMAT_VERSION,
            self._sha256,
        ):
            raise ValueError(
                f"Shard {header['shard']} needs another dictionary or format than this store has"
            )
        return header

    def ids(self, frame: bytes, n_tokens: int) -> np.ndarray:
        """Decompress a frame into token ids and validate their count against ``n_tokens`` from the index."""
        ids = np.frombuffer(self._frames.decompress(frame), self._id_type)
        if len(ids) != n_tokens:
            raise ValueError(
                f"A frame holds {len(ids)} ids where its index promises {n_tokens}"
            )
        return ids

    def documents(
        self, shard: bytes
    ) -> Iterator[tuple[int, int | None, int, np.ndarray]]:
        """Yield (shard number, doc_id, token offset within the shard, token ids) for each document."""
        header, token_offset = self.header(shard), 0
        index = np.frombuffer(shard, INDEX_ENTRY, header["n_docs"], HEADER_BYTES)
        frames = memoryview(shard)[HEADER_BYTES + index.nbytes :]
        for position, (doc_id, offset, n_bytes, n_tokens) in enumerate(index.tolist()):
            ids = self.ids(frames[offset : offset + n_bytes], n_tokens)
            yield header["shard"], (
                doc_id if position < header["n_named"] else None
            ), token_offset, ids
            token_offset += n_tokens


def pack_shards(
    entries: Iterable[Entry], codec: Codec, first_shard_id: int, shard_bytes: int
) -> Iterator[bytes]:
    """Pack sorted documents into shards, flushing each shard once it reaches or exceeds ``shard_bytes``."""
    buffer = []
    buffered_bytes = 0
    shard_id = first_shard_id
    for entry in entries:
        buffer.append(entry)
        buffered_bytes += INDEX_ENTRY.itemsize + len(entry[-1])
        if buffered_bytes >= shard_bytes:
            yield _shard(buffer, codec, shard_id)
            buffer = []
            buffered_bytes = 0
            shard_id = shard_id + 1
    if buffer:
        yield _shard(buffer, codec, shard_id)


def _shard(entries: Sequence[Entry], codec: Codec, shard_id: int) -> bytes:
    doc_ids, n_tokens, frames = zip(*entries)
    non_null = [doc_id for doc_id in doc_ids if doc_id is not None]
    index = np.zeros(len(entries), INDEX_ENTRY)
    index["doc_id"][: len(non_null)], index["n_tokens"], index["n_bytes"] = (
        non_null,
        n_tokens,
        list(map(len, frames)),
    )
    index["offset"][1:] = np.cumsum(index["n_bytes"][:-1])
    header = {
        "format": FORMAT_VERSION,
        "dictionary_sha256": codec.sha256,
        "shard": shard_id,
        "n_docs": len(entries),
        "n_named": len(non_null),
        "n_tokens": sum(n_tokens),
        "first_doc_id": min(non_null, default=None),
        "last_doc_id": max(non_null, default=None),
    }
    return b"".join(
        [
            json.dumps(header).encode().ljust(HEADER_BYTES - 1),
            b"\n",
            index.tobytes(),
            *frames,
        ]
    )
