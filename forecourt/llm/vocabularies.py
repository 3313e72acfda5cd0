"""Vocabulary files of public tokenizers. They are read on the driver and shipped with the tasks."""

from __future__ import annotations

import os
import re
from pathlib import Path

BYTE_LEVEL_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"


def read_vocabulary(path: str) -> bytes:
    """Read the file at `path`, resolving a relative path against `TOKENIZER_DIR` if that variable is set."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


def is_plain_byte_level(definition: dict) -> bool:
    """Check whether a `tokenizers` definition uses only byte-level pre-tokenization and plain BPE merges."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    return (
        not definition["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model["type"] == "BPE"
        and not any(map(model.get, model_options))
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in definition["added_tokens"]
        )
    )


def compile_added_token_pattern(definition: dict) -> re.Pattern[bytes]:
    """Compile a regex for added tokens, such as the end-of-text marker, which are one token in any context."""
    tokens = sorted(
        (token["content"].encode() for token in definition["added_tokens"]),
        key=len,
        reverse=True,
    )
    return re.compile(b"|".join(map(re.escape, tokens)) or b"(?!)")


def parse_byte_merges(definition: dict) -> list[tuple[bytes, bytes]]:
    """Return the merges of a byte-level vocabulary as pairs of byte strings, highest priority first."""
    # The file encodes printable Latin-1 bytes as themselves and the others, in order, as U+0100 onwards.
    unprintable = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    to_latin1 = dict(enumerate(unprintable, start=256))
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in definition["model"]["merges"]
    )
    return [
        tuple(token.translate(to_latin1).encode("latin-1") for token in pair)
        for pair in pairs
    ]
