"""Fast path for encoding short ASCII words with a byte-level BPE tokenizer, producing identical token IDs.

The tokenizers library spends most of its per-word time computing offsets that we do not use, while tiktoken skips
them. tokenizers merges only pairs in its merge list, whereas tiktoken merges any adjacent pair that forms a token.
If such a pair were missing from the merge list, encoding that token's own text would stop at that pair. The two
libraries therefore agree if every token encodes to itself.
"""

import json
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import tokenizers

from pickwise.llm.pieces import ID_LISTS, SPLIT_PATTERN, Encoder

# Byte-level vocabularies keep visible characters as is and shift code points up to and including space by 256.
_BYTE_LEVEL_TO_ASCII = {
    code + 256 if code <= ord(" ") else code: code for code in range(ord("~") + 1)
}
# Limit the word length because tiktoken's runtime is quadratic in it.
_SHORT_ASCII_PATTERN = r"^[\t\n\r -~]{1,64}$"
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)


def extract_ascii_ranks(config: dict) -> dict[bytes, int] | None:
    """Extract tiktoken merge ranks (token IDs) for the ASCII tokens in a `.json` tokenizer config.

    Returns None unless merging by these ranks is guaranteed to produce the same IDs as the tokenizer.
    """
    if not _is_plain_byte_level(config):
        return None
    vocab = config["model"]["vocab"]
    model = tokenizers.Tokenizer.from_str(json.dumps(config)).model
    # Each merge is a list of two tokens, or a single space-separated string in older files.
    merged_ids = [
        vocab["".join(merge).replace(" ", "")] for merge in config["model"]["merges"]
    ]
    reachable_ids = {
        *merged_ids,
        *(vocab.get(chr(code)) for code in _BYTE_LEVEL_TO_ASCII),
    }
    token_texts = {
        token: token.translate(_BYTE_LEVEL_TO_ASCII)
        for token in vocab
        if vocab[token] in reachable_ids
    }
    token_texts = {token: text for token, text in token_texts.items() if text.isascii()}
    is_equivalent = (
        None not in reachable_ids
        and all(prev_id < next_id for prev_id, next_id in pairwise(merged_ids))
        and all(len(model.tokenize(token)) == 1 for token in token_texts)
    )
    return (
        {text.encode(): vocab[token] for token, text in token_texts.items()}
        if is_equivalent
        else None
    )


def with_ascii_fast_path(
    fallback: Encoder, ranks: dict[bytes, int], special_tokens: list[str]
) -> Encoder:
    """Return an encoder that uses tiktoken for short ASCII texts without special tokens, and `fallback` otherwise."""
    fast_encoder = tiktoken.Encoding(
        "ascii", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        is_eligible = pc.match_substring_regex(texts, _SHORT_ASCII_PATTERN)
        for token in special_tokens:
            is_eligible = pc.and_not(is_eligible, pc.match_substring(texts, token))
        is_eligible = is_eligible.to_numpy(zero_copy_only=False)
        fast_ids = pa.array(
            map(fast_encoder.encode_ordinary, texts.filter(is_eligible).to_pylist()),
            ID_LISTS,
        )
        indices = (
            np.where(
                is_eligible,
                np.cumsum(is_eligible),
                len(fast_ids) + np.cumsum(~is_eligible),
            )
            - 1
        )
        return pa.concat_arrays([fast_ids, fallback(texts.filter(~is_eligible))]).take(
            indices
        )

    return encode


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        not config["normalizer"]
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(model.get(option) for option in _MODEL_OPTIONS)
    )
