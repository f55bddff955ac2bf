"""Token operators against the libraries whose output they must match, on real and made-up odd texts."""

import itertools
import os
import random

import numpy as np
import pytest
import tiktoken
from tokenizers import Tokenizer

from shoplens.llm import bpe, tokenfiles
from shoplens.llm.pieces import PieceTable

FOLDER = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "  ", " a", "a ", "a  b", "a \n b", "a\n b", "a\n\n  b c", "it's we'll  's", "é" * 300, "x" * 3000,
       "<|endoftext|> x", "\x85 x\x1c y", "same words", "same words"]


def odd_texts(n=400):
    draw = random.Random(1)
    made = ["".join(draw.choice(" \n\tab's1é!　\U0001f600") for _ in range(draw.randint(0, 60))) for _ in range(n)]
    return ODD + made


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(f"{FOLDER}/byte_bpe_multi_50k.tiktoken")


def test_merge_replay_equals_tiktoken_and_decodes_back(spark, ranks):
    library = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in bpe.encode_documents(docs, ranks).collect()}
    for i, text in enumerate(texts):
        assert rows[i].ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()


def test_merge_replay_where_a_later_merge_makes_an_earlier_pair():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"abc": 3, b"bc": 4, b"ca": 5}
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    words = ["".join(w) for w in itertools.product("abc", repeat=7)]
    ids = bpe.Merges(ranks).replay([w.encode() for w in words])
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [library.encode_ordinary(w) for w in words]


def test_merge_replay_of_words_about_as_long_as_short_ones_may_be(ranks):
    library = tiktoken.Encoding("own", pat_str=r"\S+", mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(3)
    words = ["".join(draw.choice(alphabet) for _ in range(n)) for n in range(1, bpe.SHORT + 9) for alphabet in ("ab", "etaoin", "=-", "1é語")]
    ids = bpe.Merges(ranks).replay([w.encode() for w in ["", *words]])
    assert ids[0] == b"" and [np.frombuffer(i, "<u4").tolist() for i in ids[1:]] == [library.encode_ordinary(w) for w in words]


def test_piece_table_forgets_without_changing_results():
    table = PieceTable(lambda texts: (t.encode() for t in texts), limit=3)
    texts = [f"a b{i} c  d" if i % 3 else f"a b{i} c" for i in range(20)]
    assert [table.encode([t])[0] for t in texts] == [t.encode() for t in texts]


def test_any_id_is_read_without_its_neighbours():
    ids = np.random.default_rng(1).choice([0, 7, 255, 256, 65535, 65536, 2 ** 31], 9000)
    levels = tokenfiles.pack(ids)
    assert len(levels) == 4
    for start, end in [(0, 9000), (0, 0), (9000, 9000), *((i, i + 1) for i in range(0, 9000, 37)), (511, 513), (4095, 4700)]:
        assert tokenfiles.read(levels, start, end).tolist() == ids[start:end].tolist()


def test_token_files_keep_every_document_in_order(spark, tmp_path):
    texts = odd_texts()
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as f:
        content = f.read()
    library = Tokenizer.from_str(content)
    library.encode_special_tokens = True
    docs = spark.createDataFrame([(7 * i % 417, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    tokenfiles.write_tokens(docs, content, f"{tmp_path}/ids", segment_ids=500, run_chars=90)
    rows = {r.doc_id: r for r in tokenfiles.read_tokens(spark.read.parquet(f"{tmp_path}/ids")).collect()}
    assert len(rows) == len(texts)
    start = 0
    for doc_id, text in sorted((7 * i % 417, t) for i, t in enumerate(texts)):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert (rows[doc_id].start, np.frombuffer(rows[doc_id].ids, "<u4").tolist()) == (start, ids)
        start += len(ids)



def test_few_encodings_exist_at_a_time():
    class Counting:
        most = 0

        def encode_batch_fast(self, texts, add_special_tokens):
            self.most = max(self.most, len(texts))
            return texts

    tokenizer, texts = Counting(), [str(i) for i in range(1000)]
    assert list(tokenfiles._encodings(tokenizer, texts)) == texts
    assert tokenizer.most == tokenfiles.ENCODED_AT_ONCE < 100
