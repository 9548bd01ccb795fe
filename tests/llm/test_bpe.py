import os
import random

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.llm.samples import by_id, documents, filler
from tripframe.llm.bpe import Codec, TokenColumns

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
ODD = ["", " \n", "a", "don't  STOP\t'LL", "a" * 3000, "haha" * 1000, "ΑΣΣ İıß é‍ \x1c\x85\xa0x", "漢字🙂 ²½",
       "x<|endoftext|>Y <|startoftext|><|endoftex", "</w> < /w>", filler(5, 300)]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("alphabet", ["ab", "aeinrst", "ab c'ds.!10", "éàüñ ÀÉS", "́aσΣ  ཀ", "<|>endoftx"])
def test_random_texts_get_the_ids_of_the_tokenizers_library(alphabet):
    library = Tokenizer.from_file(path(FILES[0]))
    with open(path(FILES[0]), encoding="utf-8") as file:
        codec = Codec(file.read())
    rng = random.Random(alphabet)
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(1, 50))) for _ in range(500)]
    for text in texts + ODD:
        ids = library.encode(text, add_special_tokens=False).ids
        assert codec.encode(text).tolist() == ids
        assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False)


def test_columns_encode_and_decode_whole_tables(spark):
    columns = TokenColumns(spark, path(FILES[0]))
    library = Tokenizer.from_file(path(FILES[0]))
    texts = [None, *ODD, *ODD]
    coded = documents(spark, texts).withColumn("ids", columns.encode(F.col("text")))
    got = by_id(coded.withColumn("again", columns.decode(F.col("ids"))).withColumn("both", columns.round_trip(F.col("text"))))
    for at, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert (got[at]["ids"], got[at]["again"]) == (ids, library.decode(ids, skip_special_tokens=False)) == tuple(got[at]["both"])
    assert documents(spark, []).select(columns.encode(F.col("text"))).count() == 0


def test_vocabularies_with_other_word_breaks_are_refused():
    with open(path(FILES[1]), encoding="utf-8") as file, pytest.raises(ValueError, match="white space"):
        Codec(file.read())
