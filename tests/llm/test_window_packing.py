"""Windows hold every token once, without padding, and choices of lengths are the best there are."""

import os
import random
from itertools import product
from zlib import crc32

from clickcast.llm.window_packing import closest_lengths, pack_windows


def test_chosen_lengths_come_closest():
    draw = random.Random(3)
    for _ in range(500):
        capacity = draw.randrange(5, 40)
        left = {draw.randrange(1, capacity + 1): draw.randrange(1, 4) for _ in range(draw.randrange(1, 7))}
        chosen = closest_lengths(left, capacity)
        assert chosen[max(left)] and all(0 < count <= left[n] for n, count in chosen.items())
        sums = [
            sum(n * c for n, c in zip(left, counts, strict=True))
            for counts in product(*(range(n == max(left), count + 1) for n, count in left.items()))
        ]
        assert sum(n * c for n, c in chosen.items()) == max(s for s in sums if s <= capacity)


def test_every_token_has_one_place(spark):
    from tokenizers import Tokenizer

    draw, path = random.Random(4), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", " \n", "word", "word", "x <|endoftext|> é"] + [
        " ".join(str(draw.randrange(999)) for _ in range(draw.choice([5, 30, 90, 600]))) for _ in range(150)
    ]
    rows = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, offset string")
    pieces = pack_windows(rows.repartition(3), path, capacity=128).collect()
    plain, documents, windows = Tokenizer.from_file(path), {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        before = documents.setdefault(p.doc_id, b"")
        assert p.start == len(before) // 4 and p.length == len(p.ids) // 4 and p.ids_crc32 == crc32(p.ids)
        documents[p.doc_id] += p.ids
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for i, text in enumerate(texts):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert documents[i] == b"".join(n.to_bytes(4, "little") for n in ids)
    assert all(p.doc_tokens == len(documents[p.doc_id]) // 4 for p in pieces)
    for parts in windows.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 128 and end & (end - 1) == 0
    assert pack_windows(rows.limit(0), path).collect() == []
