import os

import pytest

from catalogframes.llm.tokens import count_long, count_tokens, load


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def whole(name, text):
    if name.endswith("json"):
        from tokenizers import Tokenizer

        return len(Tokenizer.from_file(path(name)).encode(text, add_special_tokens=False))
    from sentencepiece import SentencePieceProcessor

    return len(SentencePieceProcessor(model_file=path(name)).encode(text))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"])
def test_counts_equal_those_of_whole_texts(docs, rows, name):
    for chunk in (32768, 300):
        found = count_tokens(docs, path(name), chunk, 20).select("text", "n_tokens", "n_chunks").collect()
        assert len(found) == len(rows) and max(r.n_chunks for r in found) > 1
        for text, n in {r.text: r.n_tokens for r in found}.items():
            assert n == whole(name, text or "")


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_overlaps_widen_where_nothing_aligns(name):
    text = "ab " * 40 + "xyz" * 200 + " " + "é" * 90 + " cd" * 50
    with open(path(name), "rb") as file:
        tokenizer = load("json", file.read())
    total, chunks = count_long(text, tokenizer, 60, 9)
    assert total == whole(name, text) and chunks > len(text) // 60


def test_no_documents(no_docs):
    assert count_tokens(no_docs, path("word_bpe_49k.json")).count() == 0
