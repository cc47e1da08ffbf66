"""Test byte-level BPE, packing and token counts against reference tokenizers run on unsplit texts."""

import base64
import json
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import sentencepiece
import tiktoken
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from pickwise.llm import packing, pieces
from pickwise.llm.byte_bpe import ByteBpe, merge_chunk_boundaries
from pickwise.llm.pieces import SPLIT_PATTERN
from pickwise.llm.splitting import newer_characters
from pickwise.llm.token_counts import TokenCountCache, count_tokens, get_uncached_texts
from pickwise.llm.tokenizer import TokenizerFile, tokenizer_path
from tests.llm.corpus import (
    make_edge_case_rows,
    sort_rows,
    make_documents,
    make_prose,
    with_conflicting_columns,
)

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "'",
    "l",
    "s",
    "re",
    "a",
    "É",
    "1",
    "!",
    "́",
    "<|endoftext|>",
]


def make_random_rows(count: int) -> list[tuple]:
    rng = np.random.default_rng(1)
    return [(1_000 + i, "".join(rng.choice(FRAGMENTS, 40))) for i in range(count)]


def load_reference_encoder(name: str):
    path = tokenizer_path(name)
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(model_file=path).encode
    if name.endswith(".json"):
        tokenizer = tokenizers.Tokenizer.from_file(path)
        return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


class TestByteBpe:
    @pytest.mark.parametrize(
        ("chunk_chars", "overlap", "long_words"),
        [(16_384, 128, 60_000), (9, 6, 300), (5, 0, 50)],
    )
    def test_ids_match_reference_and_decode_to_original_text(
        self, spark, chunk_chars, overlap, long_words
    ):
        rows = make_edge_case_rows(long_words) + make_random_rows(200)
        encode = load_reference_encoder(RANKS_FILE)
        bpe = ByteBpe(spark, tokenizer_path(RANKS_FILE))
        encoded_df = bpe.encode(
            with_conflicting_columns(
                make_documents(spark, rows), "ids", "chunk", "variant"
            ),
            chunk_chars,
            overlap,
        )
        actual = encoded_df.withColumn("decoded", bpe.decode("ids")).collect()
        assert sort_rows(actual) == sort_rows(
            (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
        )

    @pytest.mark.parametrize(("chunk_chars", "overlap"), [(16_384, 128), (5, 0)])
    def test_newer_unicode_characters_match_reference(
        self, spark, chunk_chars, overlap
    ):
        # Synthetic texts containing characters added in recent Unicode versions.
        texts = [
            f"{char}'s a{char}'ll 1{char}... {char}!"
            for char in "\u088f\U00011de0" + newer_characters()[::100]
        ]
        rows = list(enumerate(texts))
        encode = load_reference_encoder(RANKS_FILE)
        bpe = ByteBpe(spark, tokenizer_path(RANKS_FILE))
        actual = bpe.encode(
            make_documents(spark, rows), chunk_chars, overlap, round_trip=True
        ).collect()
        assert sort_rows(actual) == sort_rows(
            (doc_id, encode(text), text.encode()) for doc_id, text in rows
        )

    def test_round_trip_decodes_during_encoding(self, spark):
        rows = make_edge_case_rows(5_000)
        encode = load_reference_encoder(RANKS_FILE)
        actual = (
            ByteBpe(spark, tokenizer_path(RANKS_FILE))
            .encode(make_documents(spark, rows), round_trip=True)
            .collect()
        )
        assert sort_rows(actual) == sort_rows(
            (doc_id, encode(text or ""), (text or "").encode()) for doc_id, text in rows
        )

    @settings(max_examples=500, deadline=None)
    @given(
        st.lists(st.sampled_from(FRAGMENTS), min_size=1).map("".join),
        st.integers(1, 8),
        st.integers(0, 8),
    )
    def test_merged_chunk_boundaries_match_full_scan(self, text, chunk_size, overlap):
        pattern = regex.compile(SPLIT_PATTERN)

        def find_boundaries(start: int, stop: int) -> np.ndarray:
            matches = pattern.findall(text[start:stop])
            return np.cumsum(
                [start, *map(len, matches if stop >= len(text) else matches[:-2])]
            )

        chunk_boundaries = [
            find_boundaries(start, start + chunk_size + overlap)
            for start in range(0, len(text), chunk_size)
        ]
        merged = merge_chunk_boundaries(
            chunk_boundaries, lambda position: pattern.match(text, position).end()
        )
        assert merged.tolist() == find_boundaries(0, len(text)).tolist()

    def test_skips_rescan_when_chunks_share_a_boundary(self):
        assert merge_chunk_boundaries(
            [np.array([0, 4, 9]), np.array([6, 9, 14])], pytest.fail
        ).tolist() == [0, 4, 9, 14]

    def test_unknown_ids_decode_to_null(self, spark):
        ids_df = spark.createDataFrame(
            [([],), (None,), ([0, None],), ([-1],), ([0, 10**6],)], "ids array<int>"
        )
        decoded = (
            ids_df.coalesce(1)
            .select(ByteBpe(spark, tokenizer_path(RANKS_FILE)).decode("ids"))
            .collect()
        )
        assert [value for (value,) in decoded] == [b"", None, None, None, None]

    def test_empty_table(self, spark):
        assert (
            ByteBpe(spark, tokenizer_path(RANKS_FILE))
            .encode(make_documents(spark, []))
            .collect()
            == []
        )


class TestPacking:
    NAME = "byte_bpe_50k.json"

    def pack(self, docs, max_length: int = 2_048):
        tokenizer = TokenizerFile(tokenizer_path(self.NAME))
        return packing.bucket_by_length(
            packing.decompose_documents(docs, tokenizer, 1, max_length)
        )

    def test_piece_lengths_follow_binary_decomposition(self):
        assert list(packing.power_of_two_pieces(23, 8)) == [
            (0, 8),
            (8, 8),
            (16, 4),
            (20, 2),
            (22, 1),
        ]

    def test_each_token_is_in_exactly_one_single_document_sequence(self, spark):
        rows = make_edge_case_rows() + make_random_rows(300)
        encode = load_reference_encoder(self.NAME)
        expected = []
        for doc_id, text in rows:
            ids = np.array([*encode(text or ""), 1], "<u4")
            lengths = [2_048] * (len(ids) // 2_048) + [
                2**bit for bit in range(10, -1, -1) if len(ids) >> bit & 1
            ]
            for stop, length in zip(np.cumsum(lengths).tolist(), lengths):
                expected.append(
                    (
                        doc_id,
                        stop - length,
                        length,
                        len(ids),
                        ids[stop - length : stop].tobytes(),
                    )
                )
        actual = self.pack(
            with_conflicting_columns(
                make_documents(spark, rows), "start", "ids", "sequence_id"
            )
        ).collect()
        assert sort_rows(row[:5] for row in actual) == sort_rows(expected)
        actual.sort(key=lambda row: row.sequence_id)
        assert [(row.sequence_id, row.offset) for row in actual] == [
            (i, 0) for i in range(len(actual))
        ]
        assert [row.length for row in actual] == sorted(
            (row.length for row in actual), reverse=True
        )

    def test_sequences_are_independent_of_partitioning(self, spark, tmp_path):
        single_partition_df, multi_partition_df = (
            self.pack(
                make_documents(spark, make_edge_case_rows(50), num_partitions), 64
            )
            for num_partitions in (1, 5)
        )
        assert sort_rows(single_partition_df.collect()) == sort_rows(
            multi_partition_df.collect()
        )
        packing.write_buckets(single_partition_df, str(tmp_path / "buckets"))
        assert {path.name for path in tmp_path.glob("buckets/length=*")} == {
            f"length={2**bit}" for bit in range(7)
        }

    def test_empty_table_and_invalid_max_length(self, spark):
        assert self.pack(make_documents(spark, [])).collect() == []
        with pytest.raises(ValueError, match="power of two"):
            self.pack(make_documents(spark, []), 1_000)


class TestTokenCounts:
    @pytest.mark.parametrize(
        "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
    )
    def test_counts_match_reference(self, spark, tmp_path, name):
        rows = [
            *make_edge_case_rows(),
            *make_random_rows(300),
            (60, "same  words\r\n"),
            (61, "same words "),
        ]
        docs = with_conflicting_columns(
            make_documents(spark, rows), "n_tokens", "content_digest"
        )
        encode = load_reference_encoder(name)
        actual = count_tokens(
            docs, TokenizerFile(tokenizer_path(name)), str(tmp_path)
        ).collect()
        texts = [(doc_id, text or "") for doc_id, text in rows]
        assert sort_rows(actual) == sort_rows(
            (doc_id, len(text.encode()), len(encode(text)), False)
            for doc_id, text in texts
        )

    @pytest.mark.parametrize("broadcast_rows", [0, 1_000])
    def test_encodes_only_distinct_cache_misses(
        self, spark, tmp_path, monkeypatch, broadcast_rows
    ):
        monkeypatch.setattr("pickwise.operators.joins.BROADCAST_ROWS", broadcast_rows)
        word_tokenizer, byte_tokenizer = (
            TokenizerFile(tokenizer_path(name))
            for name in ("word_bpe_49k.json", "byte_bpe_50k.json")
        )

        def get_cache_hits(
            texts: list, tokenizer: TokenizerFile = word_tokenizer
        ) -> list[bool]:
            counts_df = count_tokens(
                make_documents(spark, list(enumerate(texts))), tokenizer, str(tmp_path)
            )
            return [row.was_cached for row in sorted(counts_df.collect())]

        assert get_cache_hits(["a b", "a \n b", "a b", None]) == [False] * 4
        assert get_cache_hits(["a\tb", "", make_prose(1)]) == [True, True, False]
        assert get_cache_hits([make_prose(1)]) == [True]
        assert get_cache_hits([make_prose(1)], byte_tokenizer) == [False]
        assert TokenCountCache(spark, str(tmp_path), word_tokenizer).read().count() == 3

    def test_filters_cache_hits_before_shuffle_above_broadcast_threshold(
        self, spark, monkeypatch, capsys
    ):
        monkeypatch.setattr("pickwise.operators.joins.BROADCAST_ROWS", 0)
        texts_df = spark.range(60).selectExpr(
            "string(id % 20) AS text", "unhex(sha2(text, 256)) AS content_digest"
        )
        misses_df = spark.createDataFrame(
            texts_df.filter("text = '7'").select("content_digest").distinct().toArrow()
        )
        uncached_df = get_uncached_texts(texts_df, misses_df, any_hits=True)
        uncached_df.explain()
        plan = capsys.readouterr().out
        assert plan.index("Exchange hashpartitioning(content_digest") < plan.index(
            "LeftSemi"
        )
        assert plan.count("sha2(") == 1
        assert [row.text for row in uncached_df.collect()] == ["7"]

    def test_empty_table_does_not_write_to_cache(self, spark, tmp_path):
        tokenizer = TokenizerFile(tokenizer_path("word_bpe_49k.json"))
        assert (
            count_tokens(make_documents(spark, []), tokenizer, str(tmp_path)).collect()
            == []
        )
        assert not list(tmp_path.iterdir())


def test_context_dependent_tokenizer_encodes_unsplit_texts(spark, tmp_path):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_bytes())
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    tokenizer = TokenizerFile(str(path))
    text = "first\nsecond\tthird"
    assert not tokenizer.is_wordwise
    (ids,) = tokenizer.ship(spark)()(pa.array([text])).to_pylist()
    assert ids == tokenizers.Tokenizer.from_file(str(path)).encode(text).ids


def test_piece_cache_avoids_reencoding_and_stays_bounded(monkeypatch):
    monkeypatch.setattr(pieces, "CACHE_PIECES", 4)
    cache_misses, long_piece = [], "x" * 100

    def fake_encode(uncached_pieces: pa.Array) -> pa.Array:
        cache_misses.extend(uncached_pieces.to_pylist())
        return pa.array(
            [[len(piece)] for piece in uncached_pieces.to_pylist()], pieces.ID_LISTS
        )

    cache = pieces.PieceCache(fake_encode)
    for texts in (
        [["a", "bb", "a"], []],
        [["bb", long_piece]],
        [[long_piece], ["ccc", "dddd", "a"]],
        [["bb"]],
    ):
        assert cache.encode(pa.array(texts)).to_pylist() == [
            [*map(len, text)] for text in texts
        ]
        assert len(cache) <= 4
    assert cache_misses == ["a", "bb", long_piece, long_piece, "ccc", "dddd", "bb"]


def test_never_splits_after_unicode_whitespace():
    spaces = regex.findall(r"\p{White_Space}", "".join(map(chr, range(0xD800))))
    split_texts = pieces.split_on_whitespace(
        pa.array([f"one{space} two three" for space in spaces])
    ).to_pylist()
    assert all(
        text[-1] == " three" and not any(piece[-1] in spaces for piece in text)
        for text in split_texts
    )
