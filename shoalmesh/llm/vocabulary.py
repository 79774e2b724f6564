"""Byte-level BPE vocabulary loaded from a `tokenizers` JSON file."""

import json
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import tiktoken
import tokenizers

from shoalmesh.llm.arrays import RaggedArray
from shoalmesh.llm.text import extract_substrings, to_utf8_bytes

# Byte-level pre-tokenizer patterns: one splits a text into words, the other leaves it unsplit.
_PRETOKENIZE_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_WHOLE_TEXT_PATTERN = r"[\s\S]+"
# The faster tiktoken encoder overflows its stack on about a million consecutive spaces.
_MAX_FAST_BYTES = 100_000


@dataclass(frozen=True)
class Vocabulary:
    """Maps token ids to bytes and encodes individual chunks of text."""

    definition: str
    tokens: list[bytes]
    added_tokens: dict[str, int]
    splits_words: bool

    @classmethod
    def from_file(cls, path: str | Path) -> Self:
        """Load a tokenizer JSON file from the driver's local filesystem.

        Raises ValueError unless it is a plain byte-level BPE with token ids in merge order.
        """
        definition = Path(path).read_text(encoding="utf-8")
        spec = json.loads(definition)
        _check_supported(spec)
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        byte_decoder = _build_byte_decoder()
        tokens_by_id = {
            token_id: (
                name.encode()
                if name in added_tokens
                else name.translate(byte_decoder).encode("latin-1")
            )
            for name, token_id in {**spec["model"]["vocab"], **added_tokens}.items()
        }
        tokens = [
            tokens_by_id.get(token_id, b"") for token_id in range(max(tokens_by_id) + 1)
        ]
        return cls(
            definition,
            tokens,
            added_tokens,
            spec["pre_tokenizer"].get("use_regex", True),
        )

    def encode(self, chunk: bytes) -> np.ndarray:
        """Encode a chunk of UTF-8 text as token ids, mapping added tokens to their own ids."""
        if len(chunk) > _MAX_FAST_BYTES:
            encoding = self._sturdy_encoder.encode(
                chunk.decode(), add_special_tokens=False
            )
            return np.array(encoding.ids, dtype=np.uint32)
        return self._fast_encoder.encode_to_numpy(
            chunk.decode(), allowed_special="all", disallowed_special=()
        )

    def spell(self, ids: RaggedArray) -> list[bytes]:
        """Decode each row of token ids to bytes, skipping null and unknown ids."""
        is_known = (ids.values >= 0) & (ids.values < len(self.tokens))
        ids = ids if is_known.all() else ids.where(is_known)
        decoded = to_utf8_bytes(self._spellings.take(ids.values.astype(np.int32)))
        row_offsets = decoded.offsets[ids.offsets]
        return extract_substrings(decoded.values, row_offsets[:-1], row_offsets[1:])

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each token in bytes."""
        return to_utf8_bytes(self._spellings).sizes()

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array(self.tokens, pa.large_binary())

    @cached_property
    def _fast_encoder(self) -> tiktoken.Encoding:
        added_ids = set(self.added_tokens.values())
        ranks = {
            token: i
            for i, token in enumerate(self.tokens)
            if token and i not in added_ids
        }
        pattern = _PRETOKENIZE_PATTERN if self.splits_words else _WHOLE_TEXT_PATTERN
        return tiktoken.Encoding(
            "vocabulary",
            pat_str=pattern,
            mergeable_ranks=ranks,
            special_tokens=self.added_tokens,
        )

    @cached_property
    def _sturdy_encoder(self) -> tokenizers.Tokenizer:
        encoder = tokenizers.Tokenizer.from_str(self.definition)
        encoder.no_truncation()
        encoder.no_padding()
        return encoder


def _build_byte_decoder() -> dict[int, int]:
    """Map placeholder code points (256 and up) back to the unprintable bytes they represent."""
    unprintable = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return dict(enumerate(unprintable, 256))


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or spec.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or any(map(model.get, unsupported_options))
    ):
        raise ValueError(
            "Only byte-level BPE without normalizer or prefix space is supported."
        )
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    merged_ids = [model["vocab"][left + right] for left, right in merges]
    if merged_ids != sorted(set(merged_ids)):
        raise ValueError("The token ids must follow the order of the merges.")
    for token in spec["added_tokens"]:
        has_space = token["content"].split() != [token["content"]]
        if has_space or any(map(token.get, ("lstrip", "rstrip", "single_word"))):
            raise ValueError(
                f"The added token {token['content']!r} depends on white space."
            )
