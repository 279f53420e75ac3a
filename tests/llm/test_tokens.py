import os
import zlib
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import queries
from tallyhouse.llm.token_files import StorageLayout, write_tokens
from tallyhouse.llm.tokenizer import DEFAULT_FILE, TOKENIZER_DIR_ENV_VAR, Encoder
from tests.llm.corpora import documents, edge_case_rows, generate_text, sample_rows
from tests.support import assert_rows, sample_data_dir

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "\x85",
    "\u3000",
    "\x1c",
    "\u180e",
    "\u200b",
    "\0",
    "'s",
    "'",
    "a",
    "The",
]
EDGE_CASE_FRAGMENTS += [
    "é",
    "漢",
    "😀",
    "12",
    ".",
    ",",
    "%%",
    "×",
    "ß",
    "í",
    "Жω",
    "<|endoftext|>",
]


def read_tokenizer_definition(filename=DEFAULT_FILE):
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR], filename).read_text()


def reference_token_ids(texts):
    encodings = Tokenizer.from_str(read_tokenizer_definition()).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


@pytest.mark.parametrize("name", [DEFAULT_FILE, "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    encoder = Encoder(read_tokenizer_definition(name))
    reference = Tokenizer.from_str(read_tokenizer_definition(name))

    @settings(deadline=None, database=None, max_examples=300)
    @given(
        st.lists(
            st.lists(
                st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8"),
                max_size=30,
            ).map("".join)
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [ids[start:end].tolist() for start, end in pairwise(offsets)] == expected

    assert_ids_match()


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path, several_shards):
    rows = edge_case_rows()
    stored = (
        write_tokens(documents(spark, rows), str(tmp_path), 2)
        .documents()
        .orderBy("start")
        .collect()
    )
    expected = zip(
        (doc_id for doc_id, _ in rows), reference_token_ids(text for _, text in rows)
    )
    assert sorted(((row.doc_id, row.ids) for row in stored), key=repr) == sorted(
        expected, key=repr
    )
    assert [row.doc_id for row in stored] == [
        None,
        None,
        -(2**62),
        900,
        901,
        902,
        904,
        904,
        905,
        905,
        2**62,
    ]
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(len(row.ids) for row in stored)
    )


@pytest.mark.parametrize(
    ("encoding", "stored_as"),
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_supports_pushdown_and_range_reads(
    spark, tmp_path, several_shards, encoding, stored_as
):
    texts = [generate_text(i, 100) for i in range(400)]
    layout = StorageLayout(encoding, row_group_bytes=2**14, page_bytes=2**12)
    files = write_tokens(
        documents(spark, list(enumerate(texts))), str(tmp_path), 2, layout=layout
    )

    footers = [
        pq.read_metadata(path)
        for path in sorted((tmp_path / "tokens").glob("*.parquet"))
    ]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    assert len(row_groups) > len(footers) > 1
    assert all(
        stored_as in group.column(4).encodings and group.column(4).has_offset_index
        for group in row_groups
    )
    assert all(group.column(0).has_column_index for group in row_groups)
    assert all(
        a.column(0).statistics.max < b.column(0).statistics.min
        for a, b in pairwise(row_groups)
    )

    plan = (
        files.documents()
        .filter("doc_id = 7")
        .drop("ids")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert "EqualTo(doc_id,7)" in plan and "ids:" not in plan
    stream = [token for ids in reference_token_ids(texts) for token in ids]
    for start, end in [
        (0, 1),
        (20_000, 70_001),
        (len(stream) - 5, len(stream) + 5),
        (10**9, 10**10),
    ]:
        chunks = files.stream_range(start, end).orderBy("start").collect()
        assert [token for chunk in chunks for token in chunk.ids] == stream[start:end]


def test_heavily_duplicated_row_is_spread_across_shards(
    spark, tmp_path, several_shards, flood
):
    files = write_tokens(flood, str(tmp_path), 2)
    [ids] = reference_token_ids([flood.first().text])
    assert_rows(
        files.documents().drop("ids"),
        [(min(n, 1), n * len(ids), len(ids)) for n in range(3001)],
    )
    assert (
        max(n_rows for _, n_rows in files.stored().groupBy("shard").count().collect())
        < 1000
    )


def test_handles_empty_input_and_rejects_existing_output(spark, tmp_path):
    assert write_tokens(documents(spark, []), str(tmp_path), 2).checksums().count() == 0
    with pytest.raises(Exception, match="already exists"):
        write_tokens(documents(spark, []), str(tmp_path), 2)


def test_query_on_sample_documents_matches_reference(spark):
    doc_ids, texts = zip(*sorted(sample_rows()))
    token_ids = reference_token_ids(texts)
    checksums = (zlib.crc32(np.array(doc_tokens, "<u4")) for doc_tokens in token_ids)
    expected = zip(
        doc_ids,
        accumulate(map(len, token_ids), initial=0),
        map(len, token_ids),
        checksums,
    )
    assert_rows(queries.token_export(spark, sample_data_dir("sf0.01")), expected)
