from crashlens.llm.common import WordCodes


def test_equal_words_have_equal_codes_anywhere():
    codes = WordCodes()
    text = b" ab\tba\n" * 30_000 + b"x" * 200_000 + b" ab "  # longer than one block, with a word longer than one
    words, found = text.split(), codes.of(text)
    assert len(found) == len(words)
    assert len({*zip(words, found.tolist())}) == len({*found.tolist()}) == len({*words})
    assert found[0] == codes.of(b"ab")[0]
    assert len(codes.of(b"")) == len(codes.of(b" \n")) == 0
