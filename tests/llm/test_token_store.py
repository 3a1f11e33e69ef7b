"""Lossless round-trip tests for the entropy coder and the token store."""

from __future__ import annotations

import os
import shutil
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfpulse.llm import tokenizing
from shelfpulse.llm.queries import TOKENIZER_FILE
from shelfpulse.llm.rans import RansCoder, CorruptBlockError, normalize_frequencies
from shelfpulse.llm.token_store import read_tokens, write_tokens
from shelfpulse.llm.tokenizing import TextEncoder
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text

TEXTS = [
    *EDGE_CASE_TEXTS,
    "it's  <|endoftext|> done",
    generate_text(1, 30_000),
    *(generate_text(n, 3 * n) for n in range(60)),
]
ROWS = (
    [(n - 5, text) for n, text in enumerate(TEXTS)]
    + [(2**40, "a copy")] * 3
    + [(None, "no id")]
)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def store(spark, tokenizer_file, tmp_path_factory) -> str:
    store_dir = str(tmp_path_factory.mktemp("tokens") / "a store")
    write_tokens(
        documents(spark, ROWS[::-1]),
        store_dir,
        tokenizer_file,
        end_id=2,
        block_tokens=1000,
        shards=8,
    )
    return store_dir


@pytest.fixture(scope="module")
def expected(tokenizer_file) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file)
    offset = 0
    rows = []
    for doc_id, text in ROWS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, offset, len(ids), ids))
        offset += len(ids)
    return rows


def listed(tokens_df) -> list[tuple]:
    rows = sorted(tokens_df.collect(), key=lambda row: row.start)
    return [(*row[:3], np.frombuffer(row.ids, "<u4").tolist()) for row in rows]


@settings(deadline=None, max_examples=100)
@given(
    st.lists(st.sampled_from([0, 0, 0, 1, 7, 70_000])),
    st.integers(1, 5),
    st.integers(1, 9),
    st.slices(50),
)
def test_any_block_slice_decodes_to_original_ids(values, lanes, interval, token_slice):
    ids = np.array(values * 3, np.uint32)
    coder = RansCoder(normalize_frequencies(np.bincount(ids, minlength=1) ** 4))
    block = coder.encode(ids, lanes, interval)
    start, stop = sorted(max(bound, 0) for bound in token_slice.indices(len(ids))[:2])
    assert coder.decode(block).tolist() == ids.tolist()
    assert coder.decode(block, start, stop).tolist() == ids[start:stop].tolist()


def test_encoded_size_is_near_entropy_and_corruption_is_isolated_to_its_segment():
    ids = np.minimum(np.random.default_rng(1).zipf(1.2, 1_200_000), 50_000)
    counts = np.bincount(ids)
    coder = RansCoder(normalize_frequencies(counts))
    block = bytearray(coder.encode(ids))
    assert len(block) < 1.03 * -np.log2(counts[ids] / len(ids)).sum() / 8
    # Flip one bit to corrupt the last segment.
    block[-5000] ^= 1
    assert (coder.decode(block, 600_000, 700_000) == ids[600_000:700_000]).all()
    with pytest.raises(CorruptBlockError):
        coder.decode(block)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_word_encoding_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 300_000)
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoder = TextEncoder(tokenizer_json, np.dtype("H"))
    symbols = [
        *map(chr, [*range(0x3100), *range(0x3FFF, 0xD800, 257), 0xFEFF, 0x1F600]),
        "<|endoftext|>",
        "'s",
        "\r\n",
    ]
    texts = [
        f"a{symbol}  b {symbol}{symbol}\n\n{symbol} 1{symbol}., c.{symbol}"
        for symbol in symbols
    ]
    for batch in [
        [""],
        *(texts[i::6] for i in range(6)),
        ["un", "", "der"],
        ["un", "der"],
    ]:
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]
        assert [
            np.frombuffer(ids, "H").tolist()
            for ids in encoder.encode([*map(str.encode, batch)])
        ] == expected


def test_long_lines_without_spaces_are_tokenized_in_chunks(tokenizer_file, monkeypatch):
    text = "\n".join(chr(0x4E00 + n) * 1000 for n in range(100))
    encoder = TextEncoder(Path(tokenizer_file).read_text("utf-8"), np.dtype("H"))
    chunk_sizes = []
    encode_whole = encoder._encode_whole
    monkeypatch.setattr(
        encoder,
        "_encode_whole",
        lambda chunk: chunk_sizes.append(len(chunk)) or encode_whole(chunk),
    )
    [ids] = encoder.encode([text.encode()])
    assert (
        np.frombuffer(ids, "H").tolist()
        == Tokenizer.from_file(tokenizer_file).encode(text).ids
    )
    assert max(chunk_sizes) < 10_000


def test_store_returns_every_document_in_id_order(spark, store, expected):
    assert listed(read_tokens(spark, store)) == expected
    assert (
        spark.read.parquet(f"{store}/index").count()
        > len(list(Path(store, "shards").iterdir()))
        > 1
    )


def test_range_read_returns_documents_starting_in_range(spark, store, expected):
    assert (
        listed(read_tokens(spark, store, range(expected[30][1] + 1, expected[50][1])))
        == expected[31:50]
    )


def test_corrupt_shard_raises_checksum_error(spark, store, tmp_path):
    shard = min(Path(shutil.copytree(store, tmp_path / "copy"), "shards").iterdir())
    # Deliberately corrupt the last byte.
    shard.write_bytes(shard.read_bytes()[:-1] + bytes([shard.read_bytes()[-1] ^ 1]))
    with pytest.raises(Exception, match="checksum"):
        read_tokens(spark, str(tmp_path / "copy")).collect()


def test_write_refuses_to_overwrite_existing_store(spark, store, tokenizer_file):
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, []), store, tokenizer_file, end_id=2)


def test_empty_input(spark, output, tokenizer_file):
    write_tokens(documents(spark, []), output, tokenizer_file, end_id=2)
    assert read_tokens(spark, output).count() == 0
