import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from snaptrail.llm import bpe
from snaptrail.llm.settings import TOKENIZER_FILE
from snaptrail.llm.vocabularies import tokenizer_path
from tests.llm.corpora import collect_column, make_documents_df
from tests.support import executed_plan

FRAGMENTS = st.sampled_from(
    "<|endoftext|>,<|,'s,'LL, ,  ,\n,\x85,\x1f,the,aaa,12,…".split(",")
)


@pytest.fixture(scope="module")
def tokenizer(spark):
    return bpe.load_tokenizer(spark, f"file://{tokenizer_path(TOKENIZER_FILE)}")


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(TOKENIZER_FILE))


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.lists(FRAGMENTS | st.text(max_size=4), max_size=12).map("".join), max_size=4
    )
)
def test_encode_matches_reference_tokenizer_and_round_trips(tokenizer, library, texts):
    ids = tokenizer.encode(pa.array(["before", *texts]).slice(1))
    assert ids.to_pylist() == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert tokenizer.decode(ids).to_pylist() == texts


def test_whitespace_splitting_matches_reference_tokenizer(tokenizer, library):
    texts = [
        f"a  {space} b{space}{space} {space}c {space}"
        for space in filter(str.isspace, map(chr, range(0x3001)))
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == [
        library.encode(text).ids for text in texts
    ]


@pytest.mark.parametrize(
    "alphabet", ["a", "ab", "etaoinshr", " ", "=-", "019", "漢字のé"]
)
@pytest.mark.parametrize(
    "size", [bpe.SHORT_WORD_BYTES, bpe.SHORT_WORD_BYTES + 1, 50_001]
)
def test_long_word_merges_match_reference_tokenizer(tokenizer, library, alphabet, size):
    word = "".join(random.Random(size).choices(alphabet, k=size))
    assert tokenizer.encode(pa.array([word])).to_pylist() == [library.encode(word).ids]


@given(st.lists(st.integers(0, 300) | st.integers(50_250, 50_260), max_size=12))
def test_decode_matches_reference_tokenizer_for_invalid_utf8_and_unknown_ids(
    tokenizer, library, ids
):
    decoded = tokenizer.decode(pa.array([[1], ids], pa.list_(pa.int32())).slice(1))
    assert decoded.to_pylist() == [library.decode(ids, skip_special_tokens=False)]


def test_encode_evaluates_udf_once_and_decode_works_standalone(spark, tokenizer):
    texts = ["Hello, wörld", "", None]
    encoded_df = bpe.encode(make_documents_df(spark, texts), tokenizer, round_trip=True)
    assert executed_plan(encoded_df.where("n_tokens > 0")).count("ArrowEvalPython") == 1
    assert collect_column(
        bpe.decode(encoded_df.drop("decoded_text"), tokenizer), "decoded_text"
    ) == ["Hello, wörld", "", ""]
    invalid_ids_df = spark.sql(
        "VALUES (0, NULL), (1, array(64, NULL, -1, 65)) AS odd(doc_id, token_ids)"
    )
    assert collect_column(bpe.decode(invalid_ids_df, tokenizer), "decoded_text") == [
        "",
        "ab",
    ]


def test_load_tokenizer_rejects_unsupported_tokenizer_type(spark):
    with pytest.raises(ValueError, match="not a plain byte-level BPE"):
        bpe.load_tokenizer(spark, tokenizer_path("word_bpe_49k.json"))
