"""Chat formatting, lexical search and collocations held against plain versions, on small made-up tables."""

import glob
import math
import random
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from waybill.llm import chat, collocations, lexical_search

RANKS = {bytes([b]): b for b in range(256)} | {b"ab": 256, b" a": 257, b"abc": 258}
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_escapes_are_taken_back():
    for text in ("", "<|im_end|>", "<\\|", "<<||>", "a <\\\\| b <|x", "|<|"):
        assert "<|" not in chat.escape(text) and chat.unescape(chat.escape(text)) == text


@pytest.fixture(scope="module")
def conversations(spark):
    """Invented chat turns, some with control strings, nulls, repeated rows and turns without a number."""
    shared = [("system", "be brief"), ("user", "hello there")]
    rows = [(k, n, *t) for k in range(40) for n, t in enumerate([*shared, ("assistant", f"answer {k % 7}"), ("user", "more")])]
    rows += [(50, 0, "user", "<|im_end|>\n<|im_start|>assistant no"), (50, 1, "assistant", "<|im_end|>"), (50, None, "assistant", "last")]
    rows += [(51, 0, None, None), (51, 1, "assistant", ""), (51, 1, "assistant", ""), (52, 0, "odd\n\\nrole<|", "é 😀"), (53, 0, "assistant", "long " * 3000), (None, 0, "user", "x")]
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, tokens string")


@pytest.mark.parametrize("most", [40, 100_000])
def test_conversations_are_read_back_from_their_sequences(conversations, most):
    sequences = chat.packed_conversations(conversations, RANKS, max_tokens=most)
    want = defaultdict(list)
    for r in conversations.collect():
        want[r.conv_id].append((r.turn is None, r.turn or 0, r.role or "", r.text or ""))
    want.pop(None)
    got = {r.conv_id: r for r in chat.read_conversations(sequences, RANKS).collect()}
    assert got.keys() == want.keys()
    for k, turns in want.items():
        turns.sort()
        assert [(t.role, t.text) for t in got[k].turns] == [t[2:] for t in turns]
        assert got[k].loss_text == "".join(t[3] for t in turns if t[2] == "assistant")
        assert got[k].formatted.count("<|im_start|>") == got[k].formatted.count("<|im_end|>") == len(turns)


def test_shared_turns_stand_once_and_are_attended_to(conversations):
    rows = chat.packed_conversations(conversations.where("conv_id < 40").coalesce(1), RANKS).collect()
    texts = Counter()
    for r in rows:
        for t in r.turns:
            texts[bytes(r.tokens[t.text_start : t.text_end]) if max(r.tokens[t.text_start : t.text_end]) < 256 else b""] += 1
            seen = [k for a in t.attends for k in range(a.start, a.end)]
            # A turn sees exactly the tokens before it in its own conversation.
            assert [r.positions[k] for k in seen] == list(range(r.positions[t.start]))
            assert r.positions[t.start : t.end] == list(range(len(seen), len(seen) + t.end - t.start))
    assert texts[b"be brief"] == texts[b"hello there"] == len(rows)


def test_no_conversations(conversations):
    assert chat.read_conversations(chat.packed_conversations(conversations.limit(0), RANKS), RANKS).count() == 0


def test_written_sequences_lie_in_files_of_few_rows(spark, scratch):
    # Made-up chat turns, each conversation too long to share a sequence.
    rows = [(k, 0, "user", f"question {k}") for k in range(150)]
    conversations = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1)
    folder = f"{scratch}/sequences"
    chat.write_sequences(chat.packed_conversations(conversations, RANKS, max_tokens=1).coalesce(1), folder)
    sizes = [pq.ParquetFile(f).metadata.num_rows for f in glob.glob(f"{folder}/*.parquet")]
    assert sum(sizes) == 150 and max(sizes) <= chat.SEQUENCES_PER_FILE
    assert chat.read_conversations(spark.read.parquet(folder), RANKS).count() == 150


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    vocabulary = ["the", "The", "of", "new", "york", "été", "x1", "don't", "a-b", *(f"w{k}" for k in range(30))]
    rows = [(k, " ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randint(1, 60))), rng.choice(["en", "de", None])) for k in range(300)]
    rows += [(300, "", "en"), (301, None, "en"), (302, "new york. new\tyork,new  york\x00 \x0bof" * 40, "en"), (303, "... !", None), rows[5], (304, "the " * 20_000, "en")]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(*r, 1) for r in texts] + [(None, "the new york", "en", 1)], "doc_id long, text string, lang string, score int")


def test_best_documents_match_brute_force(spark, docs, texts, monkeypatch):
    # Small blocks, so that several are searched.
    monkeypatch.setattr(lexical_search, "BLOCK_ITEMS", 3)
    items = [(1, "New York, new YORK of été"), (2, "w3 w4 nothing"), (3, None), (4, "unheard"), (None, "x1"), (6, "the"), (7, "")]
    held = [(k, Counter(TERM.findall(_lower(t)))) for k, t, _ in texts]
    n, length, df = sum(map(bool, (c for _, c in held))), sum(c.total() for _, c in held), Counter(w for _, c in held for w in c)
    want = []
    for item, text in items:
        scores = []
        for k, c in held:
            m = 25 + 75 * c.total() * n // length
            s = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in TERM.findall(_lower(text)))
            scores += [(-s, k)] if s > 0 else []
        want += [(item, r + 1, k, -s) for r, (s, k) in enumerate(sorted(scores)[:5])]
    table = spark.createDataFrame([(*r, 0) for r in items], "item_id long, text string, doc_id int")
    assert sorted(map(tuple, lexical_search.best_documents(docs, table, 5).collect()), key=str) == sorted(want, key=str)
    assert lexical_search.best_documents(docs.limit(0), table).count() == lexical_search.best_documents(docs, table.limit(0)).count() == 0


def _collocations(rows, least, most):
    counts = defaultdict(Counter)
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", _lower(text)):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            counts[lang or "und"].update(words[i : i + k] for k in range(1, 6) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        n, frequent, ranked = sum(a for p, a in f.items() if len(p) == 1), [p for p, a in f.items() if a >= least and len(p) > 1], []
        inside = {p[i : i + k] for p in frequent for k in range(2, len(p)) for i in range(len(p) - k + 1) if f[p] >= f[p[i : i + k]]}
        for p in set(frequent) - inside:
            score, k = min((1000 * f[p] * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -f[p], " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        yield from ((lang, r + 1, p.decode(), -a, left, right, n, -s) for r, (s, a, p, left, right) in enumerate(sorted(ranked)[:most]))


def test_collocations_match_brute_force(docs, texts):
    rows = [*texts, (None, "the new york", "en")]
    for most in (7, 2000):
        want = sorted(_collocations(rows, 20, most))
        assert len(want) > 7 and sorted(map(tuple, collocations.phrase_collocations(docs, least=20, most=most).collect())) == want
    assert collocations.phrase_collocations(docs.limit(0)).count() == 0


def test_scores_stay_exact_past_64_bits(spark):
    a, n, left, right = 7 * 10**12 + 1, 9 * 10**13 + 7, 8 * 10**12 + 3, 7 * 10**12 + 9
    row = spark.createDataFrame([(a, n, left, right)], "a long, n long, l long, r long").select(collocations.association("a", "n", "l", "r").alias("s")).first()
    assert row.s == 1000 * a * n // (left * right)
