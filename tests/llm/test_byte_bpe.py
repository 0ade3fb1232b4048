import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import byte_bpe

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
PUBLIC = Tokenizer.from_file(PATH)
CODEC = byte_bpe.ByteBPE(byte_bpe.read_definition(PATH))
#: Made-up texts with odd white space, contractions, marks, emoji and a special token.
ODD = ["", " ", "  a  b ", "it's WE'LL 'tis", "naïve – ñandú 日本語 हिन्दी", "a b\u0085c\x1c\x1dd e　", "²½Ⅷ٣ x1y2",
       "<|endoftext|>tail<|endoftext|>", "👩‍👩‍👧‍👦!!!", "\r\n\t \x0b\x0c\n\n x", "aaaa" * 5000, "ab" * 3001 + "zq" * 500,
       "\x00\x7f�", "é" * 40, "x" + " " * 300 + "y", "." * 1000]


def same(text: str) -> None:
    ids = CODEC.encode(text)
    wanted = PUBLIC.encode(text, add_special_tokens=False).ids
    assert ids.tolist() == wanted
    assert CODEC.decode(ids) == PUBLIC.decode(wanted, skip_special_tokens=False) == text


@pytest.mark.parametrize("text", ODD)
def test_equals_the_public_encoder(text):
    same(text)


@settings(max_examples=1500, deadline=None)
@given(st.text(max_size=60) | st.text(st.sampled_from("abehinorstu '!\n"), max_size=80))
def test_equals_the_public_encoder_on_any_text(text):
    same(text)


def test_stray_bytes_decode_as_the_public_decoder_does():
    ids = PUBLIC.encode("é日", add_special_tokens=False).ids
    for part in (ids[:1], ids[1:], ids[::-1]):
        assert CODEC.decode(part) == PUBLIC.decode(part, skip_special_tokens=False)


def test_documents(spark):
    docs = spark.createDataFrame([(1, None, 5), (2, "", 6), (2, "two words", 7), (None, "x" * 50_000, 8)],
                                 "doc_id bigint, text string, token_ids int")
    digests = {(r.doc_id, r.n_tokens): r for r in byte_bpe.round_trip_digests(docs).collect()}
    assert len(digests) == 4 - 0 and digests[1, 0].ids_sha256 == hashlib.sha256(b"").hexdigest()
    assert digests[2, 2].decoded_sha256 == hashlib.sha256(b"two words").hexdigest()
    ids = ",".join(map(str, PUBLIC.encode("two words").ids)).encode()
    assert digests[2, 2].ids_sha256 == hashlib.sha256(ids).hexdigest()
    coded = byte_bpe.encode_documents(docs)
    back = byte_bpe.decode_documents(coded.drop("text")).select("doc_id", "text").collect()
    assert sorted(back, key=str) == sorted([(1, ""), (2, ""), (2, "two words"), (None, "x" * 50_000)], key=str)
    assert byte_bpe.round_trip_digests(docs.limit(0)).collect() == []
