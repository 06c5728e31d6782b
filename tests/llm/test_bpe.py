import random
import struct
from itertools import product

import pyarrow as pa
import pytest
import regex
import tiktoken

from tellerlake.llm import bpe


def make_reference_encoder(ranks, pattern=bpe.SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


def pack_token_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


@pytest.mark.parametrize("seed", range(20))
def test_apply_merges_matches_tiktoken_for_arbitrary_rank_order(seed):
    rng = random.Random(seed)
    candidates = [
        bytes(token) for size in range(2, 6) for token in product(b"ab", repeat=size)
    ]
    tokens = [bytes([byte]) for byte in range(256)] + rng.sample(candidates, 25)
    ranks = {token: rank for rank, token in enumerate(tokens)}
    words = ["".join(rng.choices("ab", k=rng.randrange(16))) for _ in range(300)]

    token_ids = bpe.apply_merges(pa.array(words), ranks)

    assert token_ids.to_pylist() == list(map(make_reference_encoder(ranks), words))


def test_chunked_word_splitting_matches_regex():
    rng = random.Random(0)
    whitespace = [chr(code) for code in range(0x3100) if regex.match(r"\s", chr(code))]
    alphabet = [*whitespace, *" " * 20, *"a1.'s\x1c¡ẞ—あя"]
    texts = ["".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(5000)]

    words, indexes = bpe.split_words(pa.array(["skipped", *texts])[1:])

    actual = [
        [words[index].as_py() for index in text_indexes]
        for text_indexes in indexes.to_pylist()
    ]
    assert actual == [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Vocabulary({b"a": 0})
