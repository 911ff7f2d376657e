import hashlib
import os
import random

import sentencepiece as library

from daybook.llm import sentencepiece
from tests.llm.conftest import ODD, prose, table


def test_same_ids_and_text_as_the_library(spark, tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own = library.SentencePieceProcessor(model_file=path)
    rng = random.Random(4)
    mixed = ["".join(rng.choices("aabcdeinrst  thé\nß▁世😀'0", k=rng.randrange(50))) for _ in range(300)]
    texts = ODD + [(100 + i, t) for i, t in enumerate(mixed)] + [(900, "▁a▁▁b "), (901, "</s><0x0A> "), (902, "x" * 3000), (903, prose(2, 400))]
    got = sentencepiece.round_trip(table(spark, texts), path).collect()
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for key, text in texts:
        ids = [*own.encode(text or ""), own.eos_id()]
        expected.append((key, len(ids), digest(" ".join(map(str, ids))), digest(own.decode(ids))))
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    assert sorted(map(tuple, got), key=order) == sorted(expected, key=order)
    assert sentencepiece.round_trip(table(spark, []), path).count() == 0


def test_decoding_broken_bytes(tokenizers):
    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own, codec = library.SentencePieceProcessor(model_file=path), sentencepiece.codec(path)
    rng = random.Random(5)
    for _ in range(300):  # ids that no text gives, such as half characters
        ids = [rng.randrange(3, 600) for _ in range(6)]
        assert codec.decode(ids) == own.decode(ids)
