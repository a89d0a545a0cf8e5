"""The tokenization automaton against the tokenizers library and against merging by hand."""

import os
import random
import sys

import pytest
from tokenizers import Tokenizer

from txwatch.llm import bpe


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def automaton(path):
    return bpe.from_file(path)


def merged(word, merges):
    """Merges applied one after the other, each from left to right."""
    parts = list(word)
    for a, b in merges:
        i = 0
        while i + 1 < len(parts):
            if (parts[i], parts[i + 1]) == (a, b):
                parts[i:i + 2] = [a + b]
            i += 1
    return parts


def test_automata_of_random_merges():
    rnd = random.Random(1)
    for _ in range(60):
        tokens, merges = list("abc"), []
        while len(merges) < 25:
            pair = (rnd.choice(tokens), rnd.choice(tokens))
            if "".join(pair) not in tokens:
                merges.append(pair)
                tokens.append("".join(pair))
        small = bpe.compile_merges({t: i for i, t in enumerate(tokens)}, merges, {})
        for _ in range(80):
            word = "".join(rnd.choices("abc", k=rnd.randint(0, 30)))
            assert [tokens[i] for i in small.encode_word(word.encode())] == merged(word, merges)


def test_every_character_is_encoded_as_by_the_library(path, automaton):
    library, encoder = Tokenizer.from_file(path), bpe.Encoder(automaton)
    signs = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    for i in range(0, len(signs), 5_000):
        text = "".join(f"a{c}1{c} {c}. " for c in signs[i:i + 5_000])
        assert encoder.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids


def test_whole_texts_come_back(spark, path, automaton):
    rnd = random.Random(4)
    # Invented texts; one names a special token.
    texts = ["it's WE'LL 'S 12.5%", "a<|endoftext|> b", "<|endoftext|>", "  \n\n x \n", None, "", "-" * 5_000, "ab" * 50_000,
             "".join(rnd.choices("aeiou sté中\U0001f600'\t", k=5_000))]
    docs = spark.createDataFrame([(i, t, "own") for i, t in enumerate([*texts, texts[0]])], "doc_id int, text string, ids string")
    tokens = bpe.encoded(docs, automaton).select("doc.doc_id", "out.ids").cache()
    library = Tokenizer.from_file(path)
    want = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate([*texts, texts[0]])}
    assert {r.doc_id: r.ids for r in tokens.collect()} == want
    assert {r.doc_id: r.decoded for r in bpe.decoded(tokens, automaton).collect()} == {
        i: t or "" for i, t in enumerate([*texts, texts[0]])}
    assert bpe.encoded(docs.limit(0), automaton).count() == 0


def test_other_models_are_refused():
    with pytest.raises(ValueError):
        bpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_any_ids_are_spelled_as_by_the_library(spark, path, automaton):
    rnd, library = random.Random(5), Tokenizer.from_file(path)
    rows = [(i, [rnd.randrange(50_257) for _ in range(6)]) for i in range(300)] + [(300, None), (301, [])]
    got = bpe.decoded(spark.createDataFrame(rows, "decoded int, ids array<int>"), automaton).collect()
    assert [r.decoded for r in got] == [library.decode(ids or [], skip_special_tokens=False) for _, ids in rows]
