"""The fast tokenizers give the ids that the definition files' own library gives."""

import os
import random

import pytest

from clickcast.llm.tokens import load_tokenizer

#: Letters of several scripts, signs, digits, blanks and invisible characters, for made-up texts.
CHARACTERS = "aAbBsStTdmlLrvEe '''\"\"''  \t\n\x1c\x1f\x85\xa0 　é́ÉİßΣσς0159½²§café€😀‍﻿<|>.-_漢字кИЖ"


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_same_ids_as_the_definitions_own_library(name):
    from tokenizers import Tokenizer

    draw = random.Random(1)
    endings = ["", "", "", "<|endoftext|>", " <|endoftext|>  x", "<|startoftext|>", " it's we'll they'RE 'tis ''s"]
    texts = ["".join(draw.choices(CHARACTERS, k=draw.randrange(40))) + draw.choice(endings) for _ in range(20_000)]
    texts += ["", " ", "\x00", "A", "B" * 5000, "x" * 20_000]
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        found = [ids.tolist() for ids in load_tokenizer(file.read()).encode(texts)]
    plain = Tokenizer.from_file(path)
    assert found == [e.ids for e in plain.encode_batch(texts, add_special_tokens=False)]
