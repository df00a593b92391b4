"""How much the tokenizer is given at once, on words made up here."""

import os
import tracemalloc

import numpy as np

from tidepool.llm import tokens
from tidepool.llm.tokens import LEARNT_TOGETHER, Encoder


class Watched:
    """A tokenizer that notes how many words each call brings."""

    def __init__(self, tokenizer):
        self.tokenizer, self.sizes = tokenizer, []

    def encode_batch_fast(self, words, **more):
        self.sizes.append(len(words))
        return self.tokenizer.encode_batch_fast(words, **more)


def test_new_words_are_encoded_in_bounded_groups():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    plain = encoder.tokenizer
    encoder.tokenizer = watched = Watched(plain)
    texts = [" ".join(f"w{i}x{k}" for i in range(9000)) for k in range(4)]
    ids, bounds = encoder.encode(texts)
    assert sum(watched.sizes) >= 36_000 and max(watched.sizes) <= LEARNT_TOGETHER
    for k, text in enumerate(texts):
        assert np.array_equal(ids[bounds[k]:bounds[k + 1]], plain.encode(text, add_special_tokens=False).ids)


def test_words_of_letters_are_encoded_in_lines():
    encoder = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    plain = encoder.tokenizer
    encoder.tokenizer = watched = Watched(plain)
    letters = [a + b + c for a in "abcdeéß" for b in "xyzuvw" for c in "klmnop"]
    text = "".join(f" {w}" for w in letters) + " 0 00 a0b, c.0"
    want = plain.encode(text, add_special_tokens=False).ids
    assert encoder.encode([text])[0].tolist() == want
    assert sum(watched.sizes) < len(letters) / 10
    careful = Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    careful.digit = want[0]  # as if digits did not stand alone
    assert careful.encode([text])[0].tolist() == want


def test_hashing_words_takes_little_memory(monkeypatch):
    data = np.frombuffer(b" word" * 400_000 + b" " + b"x" * 200_000 + b" end", np.uint8)
    starts = np.flatnonzero(data == ord(" "))
    tracemalloc.start()
    keys = tokens._word_keys(data, starts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 10 * len(data)
    assert len(np.unique(keys)) == 3
    monkeypatch.setattr(tokens, "HASHED_TOGETHER", 1 << 30)
    assert np.array_equal(keys, tokens._word_keys(data, starts))
