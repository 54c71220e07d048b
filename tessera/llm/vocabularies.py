"""Public tokenizers inside tasks, and places in a text where tokens always end.

A tokenizer travels to the tasks as the bytes of its file, so executors need no copy of
it. Most texts can be cut into chunks whose tokens do not depend on what stands around
them; equal chunks are then encoded once. A cut stands before a single space that is
followed by a visible ASCII character. Byte-level tokenizers end a token there because
their word pattern never matches a space after something else, and piece tokenizers
because none of their pieces holds a space after another character. Tokenizers without
that property get whole texts.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from functools import lru_cache
from importlib.metadata import version

os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # one core belongs to each task

import sentencepiece
import tokenizers

SPACE = "▁"
CUT = re.compile(r" (?<!  )(?=[!-~])")
WHOLE = re.compile(r"(?!)")


def token_file(path: str) -> bytes:
    """The tokenizer file, a .json of the tokenizers library or a .model of sentencepiece."""
    with open(path, "rb") as file:
        return file.read()


def version_digest(data: bytes) -> str:
    """Names a tokenizer with everything its token counts depend on: file, library and release."""
    library = "tokenizers" if data[:1] == b"{" else "sentencepiece"
    return hashlib.sha256(data + f"\n{library} {version(library)}".encode()).hexdigest()


@lru_cache(maxsize=4)
def byte_tokenizer(data: bytes, plain: bool) -> tokenizers.Tokenizer:
    """A .json tokenizer; ``plain`` makes special tokens' strings inside texts ordinary text."""
    tokenizer = tokenizers.Tokenizer.from_str(data.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain
    return tokenizer


@lru_cache(maxsize=4)
def piece_tokenizer(data: bytes) -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(model_proto=data)


@lru_cache(maxsize=4)
def cut_pattern(data: bytes) -> re.Pattern:
    """Matches the spaces before which a text may be cut without changing its tokens."""
    if data[:1] == b"{":
        spec = json.loads(data)
        words = spec["pre_tokenizer"] or {}
        free = (
            spec["normalizer"] is None
            and words.get("type") == "ByteLevel"
            and words.get("use_regex", True)
            and not words.get("add_prefix_space")
            and not any(t["lstrip"] or t["rstrip"] or t["single_word"] or " " in t["content"] for t in spec["added_tokens"])
        )
    else:
        model = piece_tokenizer(data)
        free = not any(SPACE in model.id_to_piece(i).lstrip(SPACE) for i in range(model.get_piece_size()))
    return CUT if free else WHOLE


def byte_values(data: bytes) -> list[bytes]:
    """The bytes that each id stands for; empty for ids that stand for no text."""
    if data[:1] == b"{":
        # Byte-level vocabularies write visible Latin-1 characters as themselves and number the other bytes from 256 on.
        visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in visible]
        byte_of = {chr(b): b for b in visible} | {chr(256 + k): b for k, b in enumerate(hidden)}
        tokenizer = byte_tokenizer(data, True)
        special = tokenizer.get_added_tokens_decoder()
        pieces = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
        return [b"" if i in special else bytes(byte_of[c] for c in p) for i, p in enumerate(pieces)]
    model = piece_tokenizer(data)
    return [
        b"" if model.is_control(i) or model.is_unknown(i)
        else bytes([int(model.id_to_piece(i)[3:-1], 16)]) if model.is_byte(i)
        else model.id_to_piece(i).replace(SPACE, " ").encode()
        for i in range(model.get_piece_size())
    ]


def text_batches(texts: list[str], most: int = 2_000_000):
    """(first row, texts) for runs of whole texts of about ``most`` characters."""
    first = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= most:
            yield first, texts[first : i + 1]
            first, held = i + 1, 0
    if first < len(texts):
        yield first, texts[first:]
