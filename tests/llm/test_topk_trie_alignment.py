"""Top-k search, the conversation trie and tokenizer alignment against brute-force versions.

All vectors, chat turns and texts here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from bidscope.llm import alignment, prefix_trie, topk

VECTORS = "vec_id long, vector array<double>, row string, shard string"


def best_by_hand(rows, k):
    """Every query against every other row; missing components count as 0."""
    usable = [r for r in rows if r[0] is not None and r[1] is not None
              and all(x is not None and x == x and abs(x) != float("inf") for x in r[1])]
    out = []
    for i, (name, query, *_) in enumerate(usable):
        if name % 5 == 0:
            scores = sorted((-sum(int(a) * int(b) for a, b in zip(query, v)), other)
                            for j, (other, v, *_) in enumerate(usable) if j != i)
            out += [(name, rank + 1, other, -score) for rank, (score, other) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard, visitors", [(1 << 16, 1 << 14), (20, 7)])
def test_top_k_is_exact(spark, monkeypatch, shard, visitors):
    monkeypatch.setattr(topk, "SHARD", shard)
    monkeypatch.setattr(topk, "VISITORS", visitors)
    draw = random.Random(4)
    rows = [(i, [float(draw.randint(-9, 9)) for _ in range(8)], "x", "y") for i in range(300)]
    rows += [(300 + i, [3.0, -2.0] * 4, "x", "y") for i in range(150)]  # ties
    rows += [(10, rows[10][1], None, None), (450, [], "", ""), (455, [5.0, 1.0], "", ""), (460, None, "", ""),
             (465, [1.0, None], "", ""), (470, [float("nan")], "", ""), (475, [float("inf")], "", ""), (None, [1.0], "", "")]
    found = topk.top_k(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 5 == 0, 4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_by_hand(rows, 4)


def test_top_k_of_few_empty_and_large(spark):
    every = F.lit(True)
    assert topk.top_k(spark.createDataFrame([], VECTORS), every, 3).count() == 0
    two = [(1, [2.0 ** 40, 1.0], "", ""), (2, [2.0 ** 20, 3.0], "", ""), (3, [2.0 ** 60, 0.0], "", "")]
    found = sorted(map(tuple, topk.top_k(spark.createDataFrame(two, VECTORS), every, 3).collect()))
    top = 2 ** 63 - 1  # the largest long stands for anything beyond
    assert found == [(1, 1, 3, top), (1, 2, 2, 2 ** 60 + 3), (2, 1, 3, top), (2, 2, 1, 2 ** 60 + 3), (3, 1, 1, top), (3, 2, 2, top)]


def trie_by_hand(turns, more=()):
    convs = defaultdict(list)
    for conv, turn, role, text, *_ in turns:
        if conv is not None:
            convs[conv].append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in convs.items()} | {c: () for c in more}
    members, children, leaves, saved = defaultdict(list), defaultdict(set), {}, {}
    for conv, path in paths.items():
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
    for node in members:
        if node:
            children[node[:-1]].add(node)
    for node in sorted(members, key=len, reverse=True):
        words = len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return Counter(
        (min(m), len(n), min(members[n[:-1]]) if n else None, len(m), len(children[n]), leaves[n], saved[n],
         hashlib.sha256(",".join(str(c) for c in sorted(m) if len(paths[c]) == len(n)).encode()).hexdigest())
        for n, m in members.items())


@pytest.mark.parametrize("container", [1, 3, 1024])
def test_trie_of_shared_beginnings(spark, container):
    draw = random.Random(5)
    turns = [(conv, turn, draw.choice(["user", "assistant", None]), draw.choice(["a b", "a  b c", "", None, "中 文"]), "x")
             for conv in range(-3, 80) for turn in range(draw.randint(1, 5))]
    turns += [(100 + conv, turn, "user", "the same words", "x") for conv in range(40) for turn in range(6)]
    turns += [(7, 0, "user", "repeated", "x")] * 2 + [(8, None, "user", "no turn", "x"), (None, 0, "user", "no id", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, nodes string")
    found = prefix_trie.prefix_trie(table, spark.createDataFrame([(900,), (901,)], "conv_id long"), container)
    assert found.columns == prefix_trie.COLUMNS
    assert Counter(map(tuple, found.collect())) == trie_by_hand(turns, (900, 901))
    assert prefix_trie.prefix_trie(table.limit(0)).count() == 0


def test_galloping_finds_every_place():
    import numpy as np

    draw = np.random.default_rng(6)
    for size in (0, 1, 15, 16, 17, 300, 5000):
        ends = np.unique(draw.integers(0, 9000, size))
        targets = np.unique(draw.integers(0, 9100, 400))
        assert (alignment.gallop(targets, ends) == np.searchsorted(ends, targets)).all()


def test_alignment_of_two_tokenizers(spark):
    folder = os.environ["TOKENIZER_DIR"]
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    reader = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    reader.encode_special_tokens = True
    model = os.path.join(folder, "piece_bpe_32k.model")
    pieces, whole = alignment.Pieces(model), SentencePieceProcessor(model_file=model)
    ranks = alignment.BytePairs(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    texts = ["Notwithstanding the über-tokenizer's 1234 quirks.", "中文 и кириллица 🙂🙂", "  two  blanks \n\n", " ", "", None,
             "<|endoftext|></s> is text", "a\x00b", "again again again", "again again again",
             "a\u3000 \n b\x1c.\x1c\xa0c  d\r\n e", "x" + " " * 30_000 + "y" + "\n" * 30_000, "word " * 5000]
    rows = [(i if i != 3 else None, t, "x", 1) for i, t in enumerate(texts)] + [(1, "repeated id", "x", 1)]

    want, links = [], Counter()
    for doc, text, *_ in rows:
        ids_a = reader.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = whole.encode(text) if text else []
        spelled = b"".join(pieces.bytes[b] for b in ids_b)
        if text and (spelled != b" " + text.encode() or b"".join(ranks.bytes[a] for a in ids_a) != spelled):
            ids_a, ids_b = [], []
        groups, left, right, mine = [], list(ids_a), list(ids_b), Counter()
        while left:
            a, b = [left.pop(0)], [right.pop(0)]
            size = lambda ids, t: sum(len(t.bytes[i]) for i in ids)
            while size(a, ranks) != size(b, pieces):
                if size(a, ranks) < size(b, pieces):
                    a.append(left.pop(0))
                else:
                    b.append(right.pop(0))
            groups.append((a, b))
            mine[a[-1], b[-1]] += 1
        links += mine
        said = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((doc, len(ids_a), len(ids_b), len(groups), mine, hashlib.sha256(said.encode()).hexdigest() if said else ""))
    most = defaultdict(int)
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    want = Counter((doc, a, b, groups, sum(mine.values()), sum(n for p, n in mine.items() if links[p] == most[p[1]]),
                    sum(n * links[p] for p, n in mine.items()), digest) for doc, a, b, groups, mine, digest in want)

    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model")]
    table = spark.createDataFrame(rows, "doc_id long, text string, links string, n long")
    assert Counter(map(tuple, alignment.alignment_summary(table, *paths).collect())) == want
    assert alignment.alignment_summary(table.limit(0), *paths).count() == 0
