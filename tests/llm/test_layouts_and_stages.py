"""Chat layouts, and the corpus pipeline from end to end.

All records, chat turns and texts here are made up for the tests.
"""

from __future__ import annotations

import json
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bidscope.llm import chat, decontaminate, suffix_dedup

TURNS = [("user", "Which way?"), ("assistant", "North.")]
MESSAGES = [{"role": r, "content": t} for r, t in TURNS]
SPEAKERS = [{"from": f, "value": t} for f, (_, t) in zip(("human", "gpt"), TURNS)]

RECORDS = {
    "turn": ({"turn": 4, "role": "user", "text": "Which way?"}, TURNS[:1]),
    "prompt": ({"prompt": "Which way?", "response": "North."}, TURNS),
    "instruction": ({"instruction": "Which way?", "output": "North."}, TURNS),
    "input": ({"instruction": "Which way?", "input": "From here", "output": None}, [("user", "Which way?\n\nFrom here"), ("assistant", "")]),
    "messages": ({"messages": MESSAGES}, TURNS),
    "speakers": ({"conversations": SPEAKERS}, TURNS),
}


@pytest.mark.parametrize("extra", [{}, {"id": 7, "source": "x", "meta": {"role": "none", "tags": [{"content": 1}]}}])
def test_every_layout_is_read(spark, extra):
    rows = [(name, json.dumps(record | extra)) for name, (record, _) in RECORDS.items()]
    noted = [m | {"name": "ann", "content2": None} for m in MESSAGES]
    rows += [("noted", json.dumps({"messages": noted})), ("other", json.dumps({"title": "no turns"} | extra))]
    table = spark.createDataFrame(rows, "name string, line string")
    record = F.parse_json("line")
    found: dict[str, list] = {}
    for r in chat.canonical_turns(table, "name", record).orderBy("conv_id", "turn").collect():
        found.setdefault(r.conv_id, []).append((r.role, r.text))
    assert found == {name: turns for name, (_, turns) in RECORDS.items()} | {"noted": TURNS}
    unread = chat.unread_records(table, "name", record).collect()
    assert [(r.conv_id, json.loads(r.record)) for r in unread] == [("other", {"title": "no turns"} | extra)]


def test_columns_of_any_name_stay(spark):
    docs = spark.createDataFrame([(1, "one two three", 5, "a"), (2, "nothing else", 6, "b")], "doc_id long, text string, n_words int, spans string")
    bench = spark.createDataFrame([(1, "two three")], "item_id long, text string")
    assert sorted(map(tuple, decontaminate.decontaminate(docs, bench, spans_only=True).collect())) == [
        (1, "one ", 5, "a"), (2, "nothing else", 6, "b")]
    assert {r.spans for r in suffix_dedup.drop_repeated_passages(docs).collect()} == {"a", "b"}


@pytest.mark.parametrize("labelled", [True, False])
def test_stages_keep_clean_documents(spark, scratch, labelled):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(800)]
    text = lambda n: " ".join(draw.choices(words, k=n))
    passage = text(30)
    texts = [text(60) for _ in range(40)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(50, texts[3]), (51, texts[4] + " end"), (52, f"{text(20)} {passage} {text(20)}"), (53, "12 34"), (54, None)]
    docs = spark.createDataFrame(
        [(i, t, "xx" if labelled else None, "s", 0.5, i, -i, "t", [i]) for i, t in rows],
        "doc_id long, text string, lang string, source string, score double, n_words long, size long, target string, spans array<long>")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")

    same = ["doc_id", "text", "score", "n_words", "size", "target", "spans"]
    given = {str(r) for r in docs.where("doc_id < 40").select(same).collect()}
    kept = docs
    left = [{*range(40), 50, 51, 52}, {*range(40), 52}, {*range(40)}]
    for (name, stage), ids in zip(corpus_pipeline.STAGES, left):
        kept = stage(spark, kept, scratch)
        assert kept.columns == docs.columns, name
        assert {r.doc_id for r in kept.collect()} == ids, name
    assert {str(r) for r in kept.select(same).collect()} == given

    # A mix may repeat or leave out a few documents, but changes none.
    mixed = corpus_pipeline.mixed_sources(spark, kept, scratch)
    taken = [str(r) for r in mixed.select(same).collect()]
    assert mixed.columns == docs.columns and {*taken} <= given and abs(len(taken) - 40) <= 4
    index = corpus_pipeline.run(spark, scratch).orderBy("start").collect()
    assert len(index) == len(taken)
    assert [r.start for r in index] == [sum(r.n_tokens for r in index[:i]) for i in range(len(index))]
