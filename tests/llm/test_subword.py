"""Rebuilt tokenizers against the SentencePiece library, and exact round trips."""

import os
import struct

import pyarrow as pa
import pytest

from taste_engine.llm import subword

TEXTS = ["", " ", " a  b ", "tabs\t\tand\n\nlines ", "▁x ▁", "日本 語 🎉é", "a" * 3000, "<s> hi </s> <0x41>", "\x00\x01", "The end."]
SPACE_RUNS = [f"{before}{' ' * n}{after}" for n in range(1, 200) for before, after in [("", ""), ("", "x"), ("if a:\n", "return"), ("name", "")]]


def model_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_parity_with_the_library():
    with open(model_path(), "rb") as file:
        data = file.read()
    tokenizer = subword.build_tokenizer(subword.parse_model(data))
    assert all(subword.check_parity(tokenizer, data, TEXTS + SPACE_RUNS))


def test_every_text_is_compared_with_the_library():
    with open(model_path(), "rb") as file:
        data = file.read()
    model = subword.parse_model(data)
    texts = [*TEXTS, *SPACE_RUNS, "one two one", "x▁ y", "tab\tand\nline é é", "one  two"]
    expected = subword._library(data).encode(texts)
    assert subword.CheckedEncoder(subword.build_tokenizer(model), data).encode(texts) == expected
    # A tokenizer without the piece for "▁two" must not get past the comparison, wherever the word stands.
    model.pieces = [(text if text != "▁two" else "▁two▁", score, kind) for text, score, kind in model.pieces]
    for late in ["one two", "one  two"]:
        with pytest.raises(ValueError, match="disagree"):
            subword.CheckedEncoder(subword.build_tokenizer(model), data).encode(["The end.", "one", late])


def varint(number):
    return bytes([number]) if number < 128 else bytes([number & 127 | 128]) + varint(number >> 7)


def field(number, value):
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    if isinstance(value, float):
        return varint(number << 3 | 5) + struct.pack("<f", value)
    return varint(number << 3 | 2) + varint(len(value)) + value


def test_a_unigram_model_with_byte_fallback():
    """The model is made up by hand for this test."""
    pieces = [("<unk>", 0.0, 2), ("<s>", 0.0, 3), ("</s>", 0.0, 3)] + [(f"<0x{n:02X}>", 0.0, 6) for n in range(256)]
    pieces += [("▁", -3.0, 1), ("a", -3.5, 1), ("b", -3.6, 1), ("▁a", -2.0, 1), ("ab", -2.5, 1), ("▁ab", -4.9, 1), ("ba", -3.1, 1)]
    data = b"".join(field(1, field(1, text.encode()) + field(2, score) + field(3, kind)) for text, score, kind in pieces)
    data += field(2, field(3, 1) + field(35, 1)) + field(3, field(4, 0))
    tokenizer = subword.build_tokenizer(subword.parse_model(data))
    texts = ["ab", "abab ba a", "aab c", "é b"]
    assert all(subword.check_parity(tokenizer, data, texts))
    assert subword.decode_batch(tokenizer, [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]) == texts


def test_documents_come_back(spark):
    texts = [text for text in TEXTS if not text.startswith("▁")]
    docs = spark.createDataFrame([*enumerate(texts), (98, None), (99, "x"), (99, "x")], "doc_id long, text string")
    encoded = subword.encode(docs, model_path())
    rows = {r.doc_id: r for r in encoded.collect()}
    assert all(rows[n].decoded for n in range(len(texts))) and rows[98].token_ids is None and rows[0].token_ids == []
    back = {r.doc_id: r.text for r in subword.decode(encoded, model_path()).collect()}
    assert back == dict(enumerate(texts)) | {98: None, 99: "x"}


def test_workers_forget_the_words_of_a_finished_task(spark):
    """Spark keeps workers for later steps, and all words of many tasks would fill an executor's memory."""
    docs = spark.range(0, 400, 1, 4).selectExpr("id AS doc_id", "'word' || id AS text")
    assert subword.encode(docs, model_path()).where("decoded").count() == 400
    with open(model_path(), "rb") as file:
        shared = spark.sparkContext.broadcast(file.read())

    def count_known(batches):
        for batch in batches:
            known = len(subword._encoder(shared.value, 2).known)
            yield pa.RecordBatch.from_pydict({"known": [known] * batch.num_rows})

    assert {row.known for row in spark.range(0, 16, 1, 16).mapInArrow(count_known, "known long").collect()} == {0}
