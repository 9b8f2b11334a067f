"""Token ids, decoded texts and token counts against the tokenizers library."""

import os

import pytest
from tokenizers import Tokenizer

from stockmart.llm.bpe import ByteBPE, encode_and_decode, read_tokenizer
from stockmart.llm.token_counts import count_tokens, pieces

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = [
    "", " ", "\n\n\n", "a", "It's  we'll\tDON'T", "word " * 30_000, "x" * 5_000, " \n a\r\n  b 　c d  ",
    "<|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext|>", "naïve façade 東京 🙂🙂🏽 ́x", "\x00\x1c\x1d \x1f\x85 z",
    "1234567 12a ١٢٣ ½ Ⅷ", "the&&& of%%% ,;:!?", "ab" * 3_000 + " \n " * 200,
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_ids_and_decoded_texts_equal_the_library(library):
    bpe = ByteBPE(read_tokenizer(PATH))
    for text in ODD:
        expected = library.encode(text, add_special_tokens=False).ids
        ids = list(memoryview(bpe.encode(text)).cast("i"))
        assert ids == expected, text[:50]
        assert bpe.decode(ids) == library.decode(expected, skip_special_tokens=False)


def test_decoding_part_of_a_character_gives_the_replacement(library):
    bpe = ByteBPE(read_tokenizer(PATH))
    ids = library.encode("🙂東", add_special_tokens=False).ids
    for part in (ids[:1], ids[1:], ids[:-1]):
        assert bpe.decode(part) == library.decode(part, skip_special_tokens=False)


def test_columns_keep_every_row_and_replace_clashing_names(spark, library):
    rows = [(1, t, "x") for t in [*ODD, None, "a"]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, token_ids string")
    found = encode_and_decode(docs, read_tokenizer(PATH)).collect()
    assert [r.text for r in found] == [t for _, t, _ in rows]
    assert all(r.decoded_text == (r.text or "") for r in found)
    assert all(r.token_ids == library.encode(r.text or "", add_special_tokens=False).ids for r in found)
    assert encode_and_decode(docs.limit(0), read_tokenizer(PATH)).count() == 0


def test_one_worker_encodes_and_decodes(spark, capsys):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    encode_and_decode(docs, read_tokenizer(PATH)).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_counts_equal_the_library(spark, library):
    docs = spark.createDataFrame([(t, 7) for t in [*ODD, None]], "text string, n_tokens int")
    found = count_tokens(docs, read_tokenizer(PATH)).collect()
    assert [r.n_tokens for r in found] == [
        len(library.encode(t or "", add_special_tokens=False).ids) for t in [*ODD, None]
    ]
    assert count_tokens(docs.limit(0), read_tokenizer(PATH)).count() == 0


def test_pieces_join_to_the_text_and_their_counts_add_up(library):
    for text in [*ODD, "one two\nthree  four \n five" * 50]:
        parts = list(pieces(text, 40))
        assert "".join(parts) == text
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
        assert sum(map(count, parts)) == count(text)
