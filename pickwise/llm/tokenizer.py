"""Pretrained tokenizers for Spark tasks: read once, broadcast to executors, and cached per word."""

import hashlib
import json
import os
import re
from collections.abc import Callable
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from pickwise.llm.arrays import broadcast_with_worker_cache, to_list_array
from pickwise.llm.ascii_words import extract_ascii_ranks, with_ascii_fast_path
from pickwise.llm.pieces import ID_LISTS, Encoder, PieceCache, split_on_whitespace

# Split pattern of BPE vocabularies with end-of-word markers. Its matches never contain whitespace.
_WORD_END_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_COLLAPSE_SPACE = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
_WORD_LEVEL_NORMALIZERS = [{"type": "NFC"}, {"type": "Lowercase"}, _COLLAPSE_SPACE]


def tokenizer_path(filename: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)


class TokenizerFile:
    """A Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.

    Texts are encoded without truncation or added BOS/EOS tokens. Executors do not need access to the file.
    """

    def __init__(self, path: str) -> None:
        if not path.endswith((".json", ".model")):
            raise ValueError(f"A tokenizer file ends in .json or .model, unlike {path}")
        self._content = Path(path).read_bytes()
        self._config = json.loads(self._content) if path.endswith(".json") else None

    @property
    def version(self) -> str:
        """SHA-256 digest of the file content and the version of the library that loads it."""
        library = "tokenizers" if self._config else "sentencepiece"
        return hashlib.sha256(
            f"{library} {version(library)}\n".encode() + self._content
        ).hexdigest()

    @property
    def is_wordwise(self) -> bool:
        """Whether the config guarantees that no token spans a word and the whitespace after it."""
        if not self._config or self._config["model"].get("dropout"):
            return False
        pre_tokenizers = self._steps("pre_tokenizer", "pretokenizers")
        return (
            all(
                step in _WORD_LEVEL_NORMALIZERS
                for step in self._steps("normalizer", "normalizers")
            )
            and all(
                _is_single_word_token(token) for token in self._config["added_tokens"]
            )
            and any(map(_splits_at_word_ends, pre_tokenizers))
            and all(
                _splits_at_word_ends(step) or _is_byte_level_step(step)
                for step in pre_tokenizers
            )
        )

    @property
    def collapses_space(self) -> bool:
        """Whether any run of whitespace produces the same tokens as a single space."""
        return self.is_wordwise and _COLLAPSE_SPACE in self._steps(
            "normalizer", "normalizers"
        )

    def ship(self, spark: SparkSession) -> Callable[[], Encoder]:
        """Broadcast the file and return a function that tasks call to get the encoder from texts to token ids."""
        load_encoder = _load_tokenizers if self._config else _load_sentencepiece
        is_wordwise = self.is_wordwise
        ranks = extract_ascii_ranks(self._config) if is_wordwise else None
        added_tokens = (
            [token["content"] for token in self._config["added_tokens"]]
            if ranks
            else []
        )

        def build_encoder(vocabulary: tuple[bytes, dict[bytes, int] | None]) -> Encoder:
            content, ranks = vocabulary
            cache = PieceCache(
                with_ascii_fast_path(load_encoder(content), ranks, added_tokens)
                if ranks
                else load_encoder(content)
            )
            return lambda texts: cache.encode(
                split_on_whitespace(texts)
                if is_wordwise
                else to_list_array(texts, [1] * len(texts))
            )

        return broadcast_with_worker_cache(spark, build_encoder, (self._content, ranks))

    def _steps(self, stage: str, sequence_key: str) -> list[dict]:
        step = self._config[stage]
        return step.get(sequence_key, [step]) if step else []


def _is_single_word_token(token: dict) -> bool:
    is_whitespace_sensitive = token["lstrip"] or token["rstrip"] or token["single_word"]
    return not is_whitespace_sensitive and not re.search(r"\s", token["content"])


def _is_byte_level_step(step: dict) -> bool:
    return step["type"] == "ByteLevel" and not step["add_prefix_space"]


def _splits_at_word_ends(step: dict) -> bool:
    word_end_split = {
        "type": "Split",
        "pattern": {"Regex": _WORD_END_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    }
    return step == word_end_split or (
        _is_byte_level_step(step) and step.get("use_regex", True)
    )


def _load_tokenizers(content: bytes) -> Encoder:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(texts: pa.Array) -> pa.ListArray:
        # Pre-tokenized input runs each text through the full pipeline separately, without batch encoding's threads.
        encoded = tokenizer.encode(
            texts.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoded.word_ids, int), minlength=len(texts)
        )
        return to_list_array(np.array(encoded.ids, np.int32), token_counts)

    return encode


def _load_sentencepiece(content: bytes) -> Encoder:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: pa.array(
        processor.encode(texts.to_pylist(), num_threads=1), ID_LISTS
    )
