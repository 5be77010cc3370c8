import os
import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from accountpulse.llm.simple8b import FRAME, pack, unpack
from accountpulse.llm.token_files import TOKENIZER_FILE, read_token_files, with_corpus_start, write_token_files

# Made-up strings for these tests: contractions, special tokens, accents, control characters and odd spaces.
PARTS = ["The", " ", "\n", "\t", "it's", "'S", "é", "É", "́", "日本", "🙂", "\x00", "\x1c", "<|endoftext|>", "<|ENDOFTEXT|>", "7", "42", "...", ",", "Σ", "　", "İ"]


def test_packing_gives_back_all_ids():
    rng = np.random.default_rng(1)
    for size in (0, 1, 59, FRAME - 1, FRAME, FRAME + 1, 30_000):
        for high in (1, 2, 9, 300, 50_000, 2**20, 2**20 + 1, 2**32 - 1):
            ids = rng.integers(0, high, size).astype(np.uint32)
            words, frames = pack(ids)
            assert (unpack(words) == ids).all() and len(unpack(words)) == size
            if size > FRAME:
                assert (unpack(words[frames[1] : frames[2]]) == ids[FRAME : 2 * FRAME]).all()
    assert len(pack(np.zeros(6000, dtype=np.uint32))[0]) < 6000 / 50


def test_files_hold_what_the_tokenizer_gives(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    library, rng = Tokenizer.from_file(path), random.Random(5)
    texts = [None, "", " ", "word " * 30_000, *("".join(rng.choices(PARTS, k=rng.randint(0, 12))) for _ in range(1500))]
    ids = list(range(len(texts)))
    rng.shuffle(ids)
    df = spark.createDataFrame([(i, t, 0) for i, t in zip(ids, texts, strict=True)], "doc_id long, text string, file int")
    write_token_files(df.repartition(5), path, str(tmp_path / "files"), end_id=2)
    rows = sorted(with_corpus_start(read_token_files(spark, str(tmp_path / "files"))).collect(), key=lambda r: r.doc_id)
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    start, by_id = 0, dict(zip(ids, texts, strict=True))
    for row in rows:
        expected = [*library.encode(by_id[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert np.frombuffer(row.ids, "<u4").tolist() == expected, repr(by_id[row.doc_id])
        assert (row.start, row.n_tokens) == (start, len(expected))
        start += len(expected)


def test_repeated_and_missing_ids_stay(spark, tokenizer_dir, tmp_path):
    path = os.path.join(tokenizer_dir, TOKENIZER_FILE)
    df = spark.createDataFrame([(None, "a"), (3, "b c"), (3, "b c"), (None, None)], "doc_id long, text string")
    write_token_files(df, path, str(tmp_path / "files"))
    rows = with_corpus_start(read_token_files(spark, str(tmp_path / "files"))).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in rows) == [(-1, 0), (-1, 1), (3, 2), (3, 2)]
    assert len({zlib.crc32(r.ids) for r in rows if r.doc_id == 3}) == 1


def test_empty_table(spark, tokenizer_dir, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    write_token_files(df, os.path.join(tokenizer_dir, TOKENIZER_FILE), str(tmp_path / "files"))
    assert with_corpus_start(read_token_files(spark, str(tmp_path / "files"))).collect() == []
