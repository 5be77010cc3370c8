import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from accountpulse.llm.alignment import BYTE_FILE, PIECE_FILE, _byte_alphabet, align_tokens, count_links, score_links


def expected(texts, folder):
    """Groups and links by walking along each text's bytes."""
    byte_level = Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
    byte_level.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))
    alphabet = _byte_alphabet()
    spell_a = lambda i: bytes(alphabet[c] for c in byte_level.id_to_token(i))
    spell_b = lambda i: bytes([int(pieces.id_to_piece(i)[3:-1], 16)]) if pieces.is_byte(i) else pieces.id_to_piece(i).replace("▁", " ").encode()
    rows, count = [], Counter()
    for text in texts:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = pieces.encode(text) if text else []
        if text and {b"".join(map(spell_a, a)), b"".join(map(spell_b, b))} != {(" " + text).encode()}:
            a = b = []
        groups, links, rest = [], [], list(b)
        left = right = 0
        one, two = [], []
        for i in a:
            left += len(spell_a(i))
            one.append(i)
            while right < left:
                two.append(rest.pop(0))
                right += len(spell_b(two[-1]))
            if left == right:
                groups.append(",".join(map(str, one)) + "|" + ",".join(map(str, two)))
                links.append((one[-1], two[-1]))
                one, two = [], []
        count.update(links)
        rows.append((len(a), len(b), len(groups), ";".join(groups), links))
    best = {}
    for (_, b), n in count.items():
        best[b] = max(n, best.get(b, 0))
    return [(*row[:4], len(row[4]), sum(count[x] == best[x[1]] for x in row[4]), sum(count[x] for x in row[4])) for row in rows]


TEXTS = [
    None, "", " ", "a", "Hello world", "two  spaces and   three", "tab\t and\n  lines \n\n end ", "don't 's <|endoftext|> <s> </s> x",
    "naïve café 你好　世界 \U0001f600", "nbsp    x   y   z", "mark ▁ inside", "ﬁ ½ ① é",
    "12345 3.14 ABC_def", "x" * 50_000, "word " * 20_000, "Hello world", "\x1c \x1d a \x85 b",
]


def test_equals_a_walk_along_the_bytes(spark, tokenizer_dir):
    df = spark.createDataFrame([(i, text, "kept", "old") for i, text in enumerate(TEXTS)], "id long, text string, n_links string, alignment string")
    aligned = align_tokens(df.repartition(3), os.path.join(tokenizer_dir, BYTE_FILE), os.path.join(tokenizer_dir, PIECE_FILE))
    assert aligned.columns == ["id", "n_links", "alignment"]
    found = score_links(aligned.select("id", "n_links", "alignment.*", "alignment"), count_links(aligned)).orderBy("id").collect()
    rows = [(r.n_a, r.n_b, r.n_groups, r.groups, r.n_links, r.n_best, r.count_sum) for r in found]
    assert rows == expected(TEXTS, tokenizer_dir)
    assert rows[0] == rows[1] == (0, 0, 0, "", 0, 0, 0) and rows[10][0] == 0


@pytest.mark.parametrize("columns", ["text string", "text string, more string"])
def test_empty_table(spark, tokenizer_dir, columns):
    df = spark.createDataFrame([], columns)
    aligned = align_tokens(df, os.path.join(tokenizer_dir, BYTE_FILE), os.path.join(tokenizer_dir, PIECE_FILE))
    assert score_links(aligned, count_links(aligned)).collect() == []
