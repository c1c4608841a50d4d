"""Readers for the vocabulary files of byte-level BPE tokenizers."""

from __future__ import annotations

import base64
import json
import os
from pathlib import Path

# Matches contractions; runs of letters, digits or symbols with an optional leading space; then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_TYPE = "<u4"
"""Token ids are serialized as binary values of little-endian unsigned 32-bit integers."""


def resolve_tokenizer_file(name: str, directory: str | None = None) -> Path:
    """Return the path of a file in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return Path(directory or os.environ["TOKENIZER_DIR"]) / name


def read_ranks(path: Path | str) -> dict[bytes, int]:
    """Read token ranks from a file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def read_tokenizer_json(path: Path | str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Read the ranks and special tokens of a byte-level BPE from a ``tokenizers`` JSON file.

    Raises ``ValueError`` for unsupported pre-tokenization or normalization, or ids not in merge order.
    """
    spec = json.loads(Path(path).read_text(encoding="utf-8"))
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    merge_ids = [
        model["vocab"].get("".join(pair).replace(" ", ""), -1)
        for pair in model.get("merges", [])
    ]
    is_plain_byte_level = (
        pre_tokenizer.get("type") == "ByteLevel"
        and not pre_tokenizer["add_prefix_space"]
    )
    if not is_plain_byte_level or spec["normalizer"] or merge_ids != sorted(merge_ids):
        raise ValueError(
            f"{path} is not a plain byte-level BPE with ids in merge order"
        )
    special_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
    byte_decoder = _build_byte_decoder()
    regular_tokens = (
        (token, rank)
        for token, rank in model["vocab"].items()
        if token not in special_tokens
    )
    return {
        bytes(map(byte_decoder.__getitem__, token)): rank
        for token, rank in regular_tokens
    }, special_tokens


def _build_byte_decoder() -> dict[str, int]:
    """Map characters to bytes. Visible Latin-1 characters map to themselves; other bytes use code points from 256."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and chr(byte) != " "
    ]
    remapped = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + n): byte for n, byte in enumerate(remapped)
    }
