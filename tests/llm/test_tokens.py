"""Looking words up in a worker's store: right ids however known and new words mix, in little time."""

from __future__ import annotations

import time

import pyarrow as pa

from tilewatch.llm.tokens import encoder, tokenizer_file


def cpu_seconds(run) -> float:
    """The least of five runs."""
    took = []
    for _ in range(5):
        began = time.process_time()
        run()
        took.append(time.process_time() - began)
    return min(took)


def test_known_and_new_words_keep_their_ids():
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    for first in (0, 500, 250, 0):
        texts = [" ".join(f"word{i} again{i % 7}." for i in range(at, at + 100)) for at in range(first, first + 1000, 100)]
        ids, bounds = encoder(path).encode(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:], strict=True)] == [
            plain.encode(text, add_special_tokens=False).ids for text in texts]


def test_known_words_are_found_faster_than_they_are_listed():
    words = [f"w{i:x}" for i in range(100_000)]
    texts, listed = pa.array([" ".join(words)]), pa.array(words, pa.large_string())
    words_of = encoder(tokenizer_file("word_bpe_49k.json")).words
    words_of(texts)
    assert cpu_seconds(lambda: words_of(texts)) < cpu_seconds(listed.to_pylist)
