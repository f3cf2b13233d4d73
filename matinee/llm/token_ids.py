"""Binary serialisation of token ids as contiguous little-endian unsigned 32-bit integers."""

import struct
from collections.abc import Sequence

TOKEN_ID_DTYPE = "<u4"
TOKEN_ID_BYTES = 4


def pack_token_ids(ids: Sequence[int]) -> bytes:
    """Serialise token ids to bytes."""
    return struct.pack(f"<{len(ids)}I", *ids)


def unpack_token_ids(data: bytes) -> list[int]:
    """Deserialise token ids written by :func:`pack_token_ids`."""
    return list(struct.unpack(f"<{len(data) // TOKEN_ID_BYTES}I", data))
