"""Compact columns for the shuffle: whole numbers and strings as compressed bytes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa


def pack(values: np.ndarray, width: int = 4) -> bytes:
    """Whole numbers of up to ``width`` bytes: first all low bytes, then the next ones."""
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return len(values).to_bytes(7, "little") + bytes([width]) + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n, width = int.from_bytes(data[:7], "little"), data[7]
    planes = pa.decompress(data[8:], decompressed_size=width * n, codec="zstd", asbytes=True)
    return np.frombuffer(planes, np.uint8).reshape(width, n).T.copy().view(f"<u{width}").ravel().astype(np.int64)


def pack_texts(texts: list[str]) -> bytes:
    """Strings as compressed bytes; they take least room in alphabetical order."""
    lengths, data = pack(np.fromiter(map(len, texts), np.int64, len(texts))), "".join(texts).encode()
    head = len(lengths).to_bytes(8, "little") + len(data).to_bytes(8, "little")
    return head + lengths + pa.compress(data, codec="zstd", asbytes=True)


def unpack_texts(data: bytes) -> list[str]:
    cut, size = 16 + int.from_bytes(data[:8], "little"), int.from_bytes(data[8:16], "little")
    text = pa.decompress(data[cut:], decompressed_size=size, codec="zstd", asbytes=True).decode()
    at = starts(unpack(data[16:cut])).tolist()
    return [text[a:b] for a, b in zip(at, at[1:])]


def starts(lengths: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths begin when laid end to end; one more entry for the end."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def gather(values: np.ndarray, first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The runs ``values[first : first + length]`` end to end."""
    at = np.repeat(first - starts(length)[:-1], length)
    return values[at + np.arange(len(at))]
