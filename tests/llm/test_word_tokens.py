import numpy as np
import pytest

from presswork.llm import word_tokens
from presswork.llm.vocabularies import tokenizer_file


@pytest.fixture(scope="module")
def tokenizer():
    return word_tokens.WordTokenizer(tokenizer_file("word_bpe_49k.json"))


def test_ids_are_those_of_the_library_for_any_white_space_and_letters(tokenizer):
    # Made-up texts with control characters, special tokens and several scripts.
    texts = ["", " ", "\n\t ", " It's  A\x0btest\x0c,\r\nisn't it? ", "a\x1cb\x1fc d\x85e f\xa0g h i", "\xc9T\xc9 \xbd 42nd",
             "Stra\xdfe İstanbul ΣΑΣ 中文 é", "x\x00y", "THE the The",
             *(f"a{t}b {t} c" for t in tokenizer.special)]
    for some in (texts, texts[:1], texts[:3], texts[::-1]):
        found = [np.frombuffer(ids, "<u4").tolist() for ids in tokenizer.encode_many(some)]
        assert found == [tokenizer.library.encode(text, add_special_tokens=False).ids for text in some]


def test_ids_stay_right_when_remembered_words_are_dropped(tokenizer, monkeypatch):
    monkeypatch.setattr(word_tokens, "REMEMBERED", 2)
    first = tokenizer.encode_many(["one two, three"])
    assert tokenizer.encode_many(["four five", "one two, three"])[1] == first[0]


def test_repeated_words_are_cut_once(tokenizer, monkeypatch):
    cut, pieces = [], word_tokens.LATIN_PIECES
    monkeypatch.setattr(word_tokens, "LATIN_PIECES", lambda text: cut.append(text) or pieces(text))
    tokenizer.encode_many(["harbour, lighthouse " * 1000] * 2)
    assert sum(map(len, cut)) < 100
