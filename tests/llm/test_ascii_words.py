"""Tests that the ASCII fast path matches the tokenizers library's IDs and is disabled wherever it might not."""

import json
import random
import string
from pathlib import Path

import pyarrow as pa
import pytest
import tokenizers

from pickwise.llm.ascii_words import extract_ascii_ranks, with_ascii_fast_path
from pickwise.llm.pieces import ID_LISTS
from pickwise.llm.tokenizer import tokenizer_path


def published(name: str = "byte_bpe_50k.json") -> dict:
    return json.loads(Path(tokenizer_path(name)).read_bytes())


def make_tokenizer_json(merges: list, tokens: list[str]) -> dict:
    """Build a synthetic byte-level tokenizer config, assigning IDs to `tokens` in order after the single bytes."""
    config = published()
    alphabet = sorted(tokenizers.pre_tokenizers.ByteLevel.alphabet())
    config["model"] |= {
        "vocab": {token: i for i, token in enumerate([*alphabet, *tokens])},
        "merges": merges,
    }
    return config | {"added_tokens": []}


def test_fast_path_matches_library_and_falls_back_only_for_unsupported_words():
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    fallback_inputs = []

    def encode_fallback(texts: pa.Array) -> pa.Array:
        fallback_inputs.extend(texts.to_pylist())
        return pa.array(
            [tokenizer.encode(text).ids for text in texts.to_pylist()], ID_LISTS
        )

    ranks = extract_ascii_ranks(published())
    rng = random.Random(0)
    tokens = [
        token.decode()
        for token in ranks
        if len(token) <= 20 and token.decode().isprintable()
    ]
    alphabets = [
        (tokens, 3),
        (string.printable.strip() + " \t\r\n", 30),
        ("ab'sl1. \n", 12),
        ("-=", 64),
    ]
    supported = [
        "".join(rng.choices(parts, k=rng.randint(1, max_k)))
        for parts, max_k in alphabets
        for _ in range(5_000)
    ]
    unsupported = ["", " caña", "x" * 65, "a<|endoftext|>b", "nul\x00", "a\x1cb"]
    words = rng.sample(supported + unsupported, len(supported + unsupported))
    encode = with_ascii_fast_path(encode_fallback, ranks, ["<|endoftext|>"])
    assert encode(pa.array(words)).to_pylist() == [
        tokenizer.encode(word).ids for word in words
    ]
    assert sorted(fallback_inputs) == sorted(unsupported)


@pytest.mark.parametrize("merges", [[["a", "b"], ["ab", "c"]], ["a b", "ab c"]])
def test_parses_both_merge_formats(merges):
    assert (
        extract_ascii_ranks(make_tokenizer_json(merges, ["ab", "abc"]))[b"abc"] == 257
    )


def test_rejects_token_unreachable_from_its_own_text():
    assert (
        extract_ascii_ranks(
            make_tokenizer_json(
                [["a", "b"], ["b", "c"], ["a", "bc"]], ["ab", "bc", "abc"]
            )
        )
        is None
    )


def test_rejects_ids_out_of_merge_order():
    assert (
        extract_ascii_ranks(make_tokenizer_json([["a", "b"], ["b", "c"]], ["bc", "ab"]))
        is None
    )


def test_rejects_unsupported_tokenizers():
    assert extract_ascii_ranks(published("word_bpe_49k.json")) is None
    assert (
        extract_ascii_ranks(published() | {"normalizer": {"type": "Lowercase"}}) is None
    )
