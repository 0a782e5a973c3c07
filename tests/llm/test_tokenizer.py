import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from roomtide.llm.tokenizer import load_encoder


def encode_texts(encoder, texts) -> list[list[int]]:
    ids, counts = encoder.encode(pa.array(texts, pa.string()))
    return [text_ids.tolist() for text_ids in np.split(ids, np.cumsum(counts)[:-1])]


def test_per_word_encoding_matches_reference_tokenizer(encoder, ids_of):
    parts = [
        *"  \n\t\r\xa0\u2003\x85\x1c\0aA1é…漢😀'.",
        "'s",
        "'ll",
        " the",
        "ing",
        "<|endoftext|>",
        "<|",
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(4000)]
    texts += [None, "", f"a {'ab' * 40_000} b", " " * 70_000 + "a", " " * 60_000 + "a"]
    assert encoder.word_engine is not None
    assert encode_texts(encoder, texts) == [ids_of(text) for text in texts]
    assert encode_texts(encoder, [None, ""]) == [[], []]


def test_encoding_matches_reference_tokenizer_across_unicode_scripts(encoder, ids_of):
    characters = [
        chr(code_point)
        for code_point in range(0, 0x32400, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f" {character}'s" for character in characters)
    assert encode_texts(encoder, [text]) == [ids_of(text)]


def test_other_tokenizers_fall_back_to_library_encoding(spark):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    expected = (
        Tokenizer.from_file(path).encode("Two  Words", add_special_tokens=False).ids
    )
    assert encode_texts(load_encoder(spark, path), ["Two  Words", None]) == [
        expected,
        [],
    ]
