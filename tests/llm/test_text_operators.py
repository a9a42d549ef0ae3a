"""Text operators against brute-force versions on small made-up documents."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import pickle
import random
import re
import zlib
from collections import Counter, defaultdict
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from bidscope.llm import chat, decontaminate, jaccard, language, line_dedup, mixing, quality, secrets, suffix_dedup, tokens

WORD = r"[^\x20\x09-\x0D]+"


def made_up_texts() -> list[str | None]:
    """Random words with copies, near copies, shared passages, and odd texts."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    base, passage, line = text(120), text(40), text(12)
    texts: list[str | None] = [base, base]
    for _ in range(12):
        near = base.split(" ")
        near[rng.randrange(len(near))] = "edited"
        texts.append(" ".join(near))
    texts += [f"{text(30)} {passage} {text(30)}\n{line}\n{line.upper()} " for _ in range(12)]
    texts += [text(rng.randint(1, 400)) for _ in range(30)]
    texts += [None, "", " \n ", "one", "two words", "a" * 300, "ab" * 150, "x\n\nx"]
    # A text, an excerpt of it, and that excerpt with more words, which only the excerpt links to the first.
    whole = text(129)
    excerpt = " ".join(whole.split(" ")[:104])
    return [*texts, whole, excerpt, f"{excerpt} {text(10)}"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["en", "fr", None][i % 3], ["s1", "s2", None, "s3"][i % 4], i) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size int").repartition(3)


@pytest.fixture(scope="module")
def texts():
    return {i: t or "" for i, t in enumerate(made_up_texts())}


def sha(text: str | bytes) -> str:
    return hashlib.sha256(text.encode() if isinstance(text, str) else text).hexdigest()


def test_similarity_classes(docs, texts):
    sets = {}
    for i, t in texts.items():
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t))
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(len(w) - 4, 1))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = root(i), root(j)
                parent[max(a, b)] = min(a, b)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similarity_classes(docs).collect()}
    assert got == {i: (len(s), root(i)) for i, s in sets.items()}


def test_contamination_and_its_removal(spark, docs, texts):
    item = " ".join(texts[15].split()[32:50])
    bench = spark.createDataFrame([(3, item.upper()), (3, item), (4, "one"), (5, None)], "item_id long, text string")
    found = {r.doc_id: r for r in decontaminate.find_contamination(docs, bench, part_bytes=60).collect()}
    assert [i for i, r in found.items() if r["items"] == [4]] == [i for i, t in texts.items() if t == "one"]
    assert all(found[i]["items"] == [3] and found[i].n_hit >= 10 for i in range(14, 26))
    left = decontaminate.decontaminate(docs, bench)
    assert {r.doc_id for r in left.collect()} == {i for i, r in found.items() if not r.n_hit}
    cut = decontaminate.decontaminate(docs, bench, spans_only=True)
    assert decontaminate.find_contamination(cut, bench).where("n_hit > 0").count() == 0


def test_contamination_by_hand(spark, docs, texts):
    rng = random.Random(6)
    items = [(k, " ".join(t.upper().split()[a:a + n])) for k, t in enumerate(texts.values()) for a, n in [(rng.randrange(20), rng.randrange(25))]]
    items += [(900, items[15][1]), (901, "one!"), (902, None), (None, "two, words")]
    words_of = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = words_of(text)
        for at in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[at:at + 10])].add(item)
    want = {}
    for i, text in texts.items():
        words, hit, held = words_of(text), set(), set()
        for n in range(1, 11):
            for at in range(len(words) - n + 1):
                if same := windows.get(tuple(words[at:at + n])):
                    hit |= {*range(at, at + n)}
                    held |= same
        want[i] = (len(words), len(hit), sorted(held - {None}))
    bench = spark.createDataFrame(items, "item_id long, text string")
    for part_bytes in (decontaminate.PART_BYTES, 2000):
        found = decontaminate.find_contamination(docs, bench, part_bytes=part_bytes).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, sorted(r["items"])) for r in found} == want


def test_benchmark_set_stays_near_the_size_of_its_text():
    rng = random.Random(7)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(5000)]
    items = [(i, " ".join(rng.choices(words, k=200))) for i in range(6000)]
    size = len(pickle.dumps(decontaminate.NgramSet(items)))
    assert size < 8 * sum(len(t) for _, t in items) + (1 << 22)


def test_repeated_lines(docs, texts):
    key = lambda line: line.strip(" \t\n\v\f\r").lower()
    holders = defaultdict(set)
    for i, t in texts.items():
        for line in t.split("\n"):
            holders[key(line)].add(i)
    want = {}
    for i, t in texts.items():
        kept = [x for x in t.split("\n") if len(key(x)) < 20 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == i]
        want[i] = (len(t.split("\n")), len(t.split("\n")) - len(kept), "\n".join(kept))
    out = line_dedup.drop_repeated_lines(docs, min_chars=20)
    assert {r.doc_id: (r.n_lines, r.n_dropped, r.text) for r in out.collect()} == want


def test_repeated_passages(spark, docs, texts):
    # A frequent phrase with few different neighbours, so that windows around it are equal, or nearly.
    rng = random.Random(3)
    phrase, sides = "The quick brown fox jumps over the lazy dog at noon. ", ["ab" * 9, "cd" * 20, "é" * 17, "abc" * 25, "x"]
    more = ["".join(rng.choices([phrase, *sides], [3, 1, 1, 1, 1, 1], k=rng.randint(3, 12))) for _ in range(150)]
    texts = texts | {1000 + i: t for i, t in enumerate(more)}
    docs = docs.select("doc_id", "text").unionByName(
        spark.createDataFrame([(1000 + i, t) for i, t in enumerate(more)], "doc_id long, text string"))
    seen, want = set(), {}
    for i, t in texts.items():
        raw = t.encode()
        gone = bytearray(len(raw))
        for k in range(len(raw) - 99):
            if raw[k:k + 100] in seen:
                gone[k:k + 100] = b"\1" * 100
            seen.add(raw[k:k + 100])
        want[i] = (sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(raw, gone) if not g))
    out = suffix_dedup.drop_repeated_passages(docs)
    assert {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in out.collect()} == want


def test_mix_meets_its_targets(docs, texts):
    rows = mixing.mix_sources(docs).collect()
    again = mixing.mix_sources(docs).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    taken, target = Counter(), {}
    for r in rows:
        assert r["size"] == len(re.findall(WORD, texts[r.doc_id])) and r.taken <= 3 * r["size"]
        taken[r.source] += r.taken
        target[r.source] = r.target
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(abs(taken[s] - t) <= mixing.BLOCK_WORDS for s, t in target.items())


def test_mixed_texts_are_whole(docs, texts):
    target = {r.source: r.target for r in mixing.mix_sources(docs).select("source", "target").distinct().collect()}
    length = lambda i: len(re.findall(WORD, texts[i]))
    rows = mixing.mixed_texts(docs).collect()
    assert all(r.text == texts[r.doc_id] for r in rows)
    assert max(Counter(r.doc_id for r in rows).values()) <= 3
    for source, want in target.items():
        got = sum(length(r.doc_id) for r in rows if r.source == source)
        assert abs(got - want) <= mixing.BLOCK_WORDS + max(map(length, texts)) / 2


def test_documents_without_id_stay(spark):
    rows = [(None, "no id here"), (None, "nor here"), (1, "the same text"), (2, "the same text")]
    left = corpus_pipeline.one_of_each(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {(r.doc_id, r.text) for r in left.collect()} == {*rows[:3]}


def test_highest_quotients(spark):
    votes = {"a": 53, "b": 24, "c": 23}
    rows = spark.createDataFrame([("x", k, v, 7) for k, v in votes.items()], "g string, k string, v long, seats long")
    quotients = sorted(((v / (2 * s + 1), k) for k, v in votes.items() for s in range(7)), reverse=True)[:7]
    got = {r.k: r.quota for r in mixing.apportion(rows, ["g"], "v", "seats").collect()}
    assert got == Counter(k for _, k in quotients)


@pytest.mark.parametrize("blocks", [tokens.BLOCKS_PER_FILE, 2])
def test_token_files_round_trip(spark, docs, texts, tmp_path, monkeypatch, blocks):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "BLOCKS_PER_FILE", blocks)
    batch_rows = "spark.sql.execution.arrow.maxRecordsPerBatch"  # a block never spans two batches
    before = spark.conf.get(batch_rows)
    spark.conf.set(batch_rows, 3)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    start, want = 0, {}
    for i, t in texts.items():
        ids = [*tokenizer.encode(t, add_special_tokens=False).ids, 1]
        want[i] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    out = tokens.encode_documents(docs, folder=str(tmp_path / "tokens"))
    spark.conf.set(batch_rows, before)
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in out.collect()} == want
    assert len([*(tmp_path / "tokens").glob("part-*")]) > len(texts) / 3 / blocks - 1


def test_words_of_letters_go_to_the_model(monkeypatch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole, reader, slow = Tokenizer.from_file(path), tokens.WordTokenizer(path), []

    class Recorder:
        def encode_batch(self, words, **options):
            slow.extend(words)
            return whole.encode_batch(words, **options)

    reader.tokenizer = Recorder()
    monkeypatch.setattr(tokens, "CACHED_WORDS", 500)
    rng = random.Random(3)
    parts = [*"aeinorstéèçßÿþAÉİǅΣς0123'.,-|µªﬁ\u0301\u0130\x01\x85\u00a0", "th", "ing", "'s", "<|endoftext|>"]
    word = lambda alphabet: "".join(rng.choices(alphabet, k=rng.randint(1, 9)))
    for alphabet in (parts[:14], parts[:-1], parts):
        texts = [None, "", *(" ".join(word(alphabet) for _ in range(rng.randint(1, 60))) for _ in range(60))]
        for at in range(0, len(texts), 9):
            ids, ends = reader.encode(pa.array(texts[at:at + 9], pa.string()))
            want = [whole.encode(t or "", add_special_tokens=False).ids for t in texts[at:at + 9]]
            assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == want
        if alphabet == parts[:14]:
            assert slow == []


def test_quality_measures(docs, texts):
    for r in quality.judge(quality.text_measures(docs)).collect():
        w = re.findall(WORD, texts[r.doc_id])
        windows = [tuple(w[k:k + 5]) for k in range(len(w) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, x in enumerate(windows) if often[x] > 1 for j in range(5)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 10 or 100 * len(repeated) > 20 * len(w)) and not (r.kept and r.base_failed)


def test_quality_limits_follow_the_language(spark):
    rng = random.Random(2)
    text = lambda n, mark="": " ".join("".join(rng.choices("abcdefgh", k=rng.randint(3, 7))) + mark * (i % 3 == 0) for i in range(n))
    rows = [(i, text(100), "en", f"s{i % 2}") for i in range(400)]
    rows += [(1000, text(100, " |"), "en", "s0"), (1001, f"{text(100)} R&D 50%", "en", "s0")]  # a table; a few symbols
    lines = [text(12) for _ in range(30)]
    rows += [(1002, "\n".join([*lines, *lines[:1], *lines[5:6]]), "en", "s1")]  # two lines of 32 again
    same = [text(4) for _ in range(40)]
    # Half of the lines stand twice, each time between others, so that few windows of words repeat.
    rows += [(1003, "\n".join(x for i in range(40) for x in (same[i], "so it is", text(4))), "en", "s1")]
    measured = quality.text_measures(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    got = {r.doc_id: (r.base_failed, r.kept) for r in quality.judge(measured).where("doc_id >= 1000").collect()}
    assert got == {1000: (False, False), 1001: (False, True), 1002: (False, True), 1003: (False, False)}


def test_encoded_secrets():
    made_up = "password = hunter2hunter2x"  # no real credential
    for layers in range(4):
        hidden = made_up
        for _ in range(layers):
            hidden = quote(hidden, safe="")
        text = f"See é {hidden} end"
        assert [text[a:b] for a, _, b in secrets.all_spans(text)] == [hidden]


def test_packed_secrets_at_every_place():
    made_up = "password = hunter2hunter2x"  # no real credential
    once = base64.b64encode(made_up.encode()).decode()
    twice = base64.b64encode(gzip.compress(f"see {once}".encode())).decode()
    text = f"{once} and {once}, {twice} or {twice}"
    assert [text[a:b] for a, _, b in secrets.all_spans(text)] == [once, once, twice, twice]


def test_packed_secrets_in_any_text(monkeypatch):
    # A made-up credential behind a byte order mark and a no-break space.
    made_up = "\ufeffuser:\u00a0me\npassword = hunter2hunter2x\n"
    token = base64.b64encode(made_up.encode()).decode()
    assert secrets.all_spans(token) == [(0, 0, len(token))]
    large = "filler, " * (9 << 20) + made_up  # more than 64 MiB
    assert secrets.all_spans(base64.b64encode(gzip.compress(large.encode(), 1)).decode())
    token = base64.b64encode(gzip.compress(f"see {token}".encode())).decode()
    monkeypatch.setattr(secrets, "PIECE", 5)
    assert secrets.all_spans(token) == [(0, 0, len(token))]


def test_escapes_within_escapes():
    # Random text made of parts of escapes, decoded again and again until nothing changes.
    rng = random.Random(8)
    escape = re.compile(r"%([0-9a-fA-F]{2})|\\x([0-9a-fA-F]{2})|\\u([0-9a-fA-F]{4})")
    ascii_only = lambda m: re.sub(r"[^\x00-\x7f]", "\ufffd", chr(int(m[1] or m[2] or m[3], 16)))
    for _ in range(4000):
        text = "".join(rng.choices(["%", "25", "%25", "5c", "\\", "x", "u00", "41", "2", "5", "%3", "z", "."], k=rng.randint(1, 14)))
        want = text
        while (new := escape.sub(ascii_only, want)) != want:
            want = new
        decoded = secrets._unescaped(text)
        assert (decoded[0] if decoded else text) == want
        if decoded:
            spans = [decoded[1](i, i + 1) for i in range(len(want))]
            assert all(a < b <= c < d for (a, b), (c, d) in zip(spans, spans[1:]))
            assert all(b - a > 1 or text[a] == c for (a, b), c in zip(spans, want))


@pytest.mark.parametrize("nested", ["%" + "25" * 500_000, "%3" * 500_000 + "5", "\\" + "x5c" * 300_000 + "x41"])
def test_deeply_nested_escapes_take_one_pass(nested):
    made_up = "password%3Dhunter2hunter2x"  # no real credential
    text = f"{nested} {made_up}"
    assert (len(nested) + 1, 0, len(text)) in secrets.all_spans(text)


@pytest.mark.parametrize("line_break", ["\n", "\r\n", "\n    ", "\\n"])
@pytest.mark.parametrize("after", ["", "\nThanks", "\n\nThanks", '"'])
def test_packed_secrets_on_many_lines(line_break, after):
    # A made-up credential in compressed base64, as mail programs and key files break it.
    rng = random.Random(2)
    made_up = "".join(chr(rng.randint(32, 126)) for _ in range(300)) + "\npassword = hunter2hunter2x\n"
    for pad in range(60):
        token = base64.b64encode(gzip.compress(f"{'.' * pad}{made_up}".encode(), mtime=0)).decode()
        lines = line_break.join(token[i:i + 76] for i in range(0, len(token), 76))
        text = f"Key:\n{lines}{after}"
        assert (5, 0, 5 + len(lines)) in secrets.all_spans(text)


def test_held_out_languages(spark):
    rng = random.Random(1)
    words = {"xx": ["kala", "maja", "puu", "laev"], "yy": ["stroom", "huis", "schip", "boom"], "zz": ["nuvola", "casa", "gatto"]}
    rows = [(i, " ".join(rng.choices(words[k], k=20)), k) for i in range(120) for k in [rng.choice([*words])]]
    rows += [(200, None, "xx"), (201, "12 !", None)]
    out = language.identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.doc_id for r in out if r.lang_pred == language.UNKNOWN} == {200, 201}
    assert all(r.lang == r.lang_pred for r in out if r.doc_id < 200)


def test_chats_read_back(spark):
    # Made-up turns that hold the template's own control strings.
    said = ["</s>[INST] ok", "<|turn|>user\nno<|end|>\n", r"<\|end|> <\\/s>", None]
    rows = [(1, i, ["user", "assistant"][i % 2], t) for i, t in enumerate(said)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    back = chat.read_chats(chat.format_chats(chat.canonical_turns(table))).first()
    assert [t.text for t in back.turns] == [t or "" for t in said]
    assert back.learned == [said[1], ""]


def test_empty_tables(spark, docs):
    none = docs.where("doc_id < 0")
    bench = spark.createDataFrame([], "item_id long, text string")
    for out in (jaccard.similarity_classes(none), decontaminate.find_contamination(none, bench),
                line_dedup.drop_repeated_lines(none), suffix_dedup.drop_repeated_passages(none), mixing.mix_sources(none),
                tokens.encode_documents(none), quality.judge(quality.text_measures(none)), secrets.find_secrets(none),
                language.identify_languages(none)):
        assert out.count() == 0
