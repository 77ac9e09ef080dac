import os
import random
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from chatledger.llm.jobs import token_digests
from chatledger.llm.prefix_table import PrefixTableEncoder
from chatledger.llm.tokenization import (
    DEFAULT_MODEL,
    PieceModel,
    decode_ids,
    encode_texts,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_extra_columns,
    with_extra_columns,
)
from tests.support import rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
    )


@pytest.fixture(scope="module")
def model():
    return PieceModel.load()


def apply_bpe_merges(text, ranks):
    pieces = list(text)
    while candidates := [
        (ranks[a + b], n) for n, (a, b) in enumerate(pairwise(pieces)) if a + b in ranks
    ]:
        _, index = min(candidates)
        pieces[index : index + 2] = [pieces[index] + pieces[index + 1]]
    return pieces


@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=5), st.integers(0, 4)),
    st.text("ab"),
)
@settings(database=None, deadline=None, max_examples=500)
def test_prefix_table_matches_bpe_with_tied_and_out_of_order_ranks(ranks, text):
    pieces = ["a", "b", *ranks]
    encoder = PrefixTableEncoder({piece: n for n, piece in enumerate(pieces)}, ranks)
    assert [pieces[n] for n in encoder.encode(text)] == apply_bpe_merges(text, ranks)


def test_encode_matches_sentencepiece(model, library):
    rng = random.Random(0)
    fragments = [
        *model.ids,
        *[" ", "  ", "\n", "▁", "\U0010fffd", "<s>", "<0x41>", "�"] * 900,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    texts += [
        f"{prefix}{fill * n}{suffix}"
        for n in range(70)
        for fill in " =a"
        for prefix, suffix in ("xy", ("", ""))
    ]
    assert model.encode(pa.array(texts), add_end=False).to_pylist() == library.encode(
        texts
    )


def test_decode_matches_sentencepiece(model, library):
    rng = random.Random(0)
    edge_case_ids = [
        0,
        1,
        2,
        model.ids[" "],
        model.ids["  "],
        model.ids[" a"],
        model.ids["a"],
    ]
    edge_case_ids += [
        model.byte_ids[byte] for byte in b" A\xc3\xa9\xe2\x96\x81\xed\xa0\xf0\x9f\xff"
    ]
    sequences = [rng.choices(edge_case_ids, k=rng.randrange(7)) for _ in range(20_000)]
    sequences.append(list(range(model.size)))
    assert model.decode(pa.array(sequences)).to_pylist() == list(
        map(library.decode, sequences)
    )


def test_decode_handles_nulls_and_unknown_ids(model, library):
    decoded = model.decode(pa.array([None, [None], [-1], [10**6]])).to_pylist()
    assert decoded == ["", *[library.decode([0])] * 3]


def test_rejects_model_with_incompatible_encoding(monkeypatch):
    original_encode = SentencePieceProcessor.encode
    monkeypatch.setattr(
        SentencePieceProcessor,
        "encode",
        lambda self, texts: original_encode(self, [texts[0].strip()]),
    )
    with pytest.raises(ValueError, match="no normalisation"):
        PieceModel.load()


def test_edge_case_texts_round_trip(spark, model, library):
    docs_df = with_extra_columns(
        documents(spark, EDGE_CASE_TEXTS * 2), "piece", "ids", "decoded"
    )
    decoded_df = decode_ids(encode_texts(docs_df, model), model)
    assert preserves_extra_columns(decoded_df, "piece")
    for text, ids, decoded in rows(decoded_df.select("text", "ids", "decoded")):
        assert (list(ids), decoded) == (
            library.encode(text or "", add_eos=True),
            text or "",
        )
    assert rows(encode_texts(documents(spark, []), model)) == []


def test_token_digests_hashes_ids_and_decoded_text(spark, sample_dir, library):
    expected = []
    for doc_id, text, *_ in rows(spark.read.parquet(f"{sample_dir}/documents.parquet")):
        ids = library.encode(text, add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), library.decode(ids))
        expected.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
    assert sorted(rows(token_digests(spark, sample_dir))) == sorted(expected)
