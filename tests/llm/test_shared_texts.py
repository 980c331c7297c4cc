"""Token alignment, near copies, shared openings and toxicity on small made-up rows, odd ones included, against brute force."""

import hashlib
import itertools
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from settlekit.llm import conversation_trie, near_duplicates, token_alignment, toxicity

SCHEMA = "doc_id long, text string, groups string"
TEXTS = [None, "", " ", "  two  spaces ", "The house is small.", "THE HOUSE", "naïve café 東京 🙂 x", "already ▁ marked", "tab\tand\nline\x00end",
         "<|endoftext|> <s> </s> <unk>", "unbroken" * 3000, "The house is small. " * 400, "don't we'll 12345 ___"]


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


# Token alignment -----------------------------------------------------------------------

def spans(pieces):
    ends = list(itertools.accumulate(map(len, pieces)))
    return list(zip([0, *ends], ends))


def expected_alignment(a, b, text):
    """Groups and links of one text, by comparing the byte ranges of all tokens."""
    of = token_alignment._byte_characters()
    ids_a, ids_b = a.encode(f" {text}", add_special_tokens=False).ids if text else [], b.encode(text) if text else []
    bytes_a = [bytes(of[c] for c in a.id_to_token(n)) for n in ids_a]
    bytes_b = [bytes([int(b.id_to_piece(n)[3:-1], 16)]) if b.is_byte(n) else b.id_to_piece(n).replace("▁", " ").encode() for n in ids_b]
    if not text or b"".join(bytes_b) != f" {text}".encode() or b"".join(bytes_a) != f" {text}".encode():
        return 0, 0, "", []
    spans_a, spans_b, links, low = spans(bytes_a), spans(bytes_b), [], 0
    for x, (start, stop) in zip(ids_a, spans_a):
        while spans_b[low][1] <= start:
            low += 1
        links += [(x, y) for y, (other, _) in itertools.takewhile(lambda o: o[1][0] < stop, zip(ids_b[low:], spans_b[low:]))]
    groups, done = [], 0
    for end in sorted({stop for _, stop in spans_a} & {stop for _, stop in spans_b}):
        groups.append("|".join(",".join(str(n) for n, (_, stop) in zip(ids, own) if done < stop <= end)
                               for ids, own in ((ids_a, spans_a), (ids_b, spans_b))) if len(text) < 2000 else "")
        done = end
    return len(ids_a), len(ids_b), groups, links


@pytest.mark.parametrize("head", [1, 500_000])
def test_token_alignment(spark, none, head):
    folder = os.environ["TOKENIZER_DIR"]
    paths = [os.path.join(folder, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    expected = [expected_alignment(a, b, text) for text in TEXTS]
    docs = spark.createDataFrame([(n, text, "clash") for n, text in enumerate(TEXTS)], SCHEMA)
    found = token_alignment.align_tokens(docs, *paths).collect()
    assert len(found) == len(TEXTS)
    for row in found:
        n_a, n_b, groups, links = expected[row.doc_id]
        assert (row.n_a, row.n_b, row.n_groups) == (n_a, n_b, len(groups))
        assert sorted(row.links) == sorted((x << 32) | y for x, y in links)
        if len(TEXTS[row.doc_id] or "") < 2000:
            assert row.groups == ";".join(groups)

    counts = Counter(link for *_, links in expected for link in links)
    most = defaultdict(int)
    for (_, y), count in counts.items():
        most[y] = max(most[y], count)
    rows = token_alignment.align_tokens(docs, *paths).withColumnRenamed("doc_id", "row_id")
    scores = token_alignment.score_links(rows, token_alignment.link_counts(rows), head).collect()
    assert {(r.row_id, r.n_best, r.count_sum) for r in scores} == {
        (n, sum(counts[link] == most[link[1]] for link in links), sum(counts[link] for link in links))
        for n, (*_, links) in enumerate(expected)}

    assert token_alignment.align_tokens(none, *paths).count() == 0
    rows = token_alignment.align_tokens(none, *paths).withColumnRenamed("doc_id", "row_id")
    assert token_alignment.score_links(rows, token_alignment.link_counts(rows)).count() == 0


def test_galloping_finds_the_first_place_that_reaches_each_value():
    rng = np.random.default_rng(3)
    for size in (1, 2, 63, 64, 65, 1000):
        longer = np.unique(rng.integers(0, 50 * size, 3 * size))
        shorter = np.unique(np.append(rng.choice(np.arange(longer[-1] + 1), min(size, longer[-1])), longer[-1]))
        assert (token_alignment.gallop(shorter, longer) == np.searchsorted(longer, shorter)).all()


# Near copies ---------------------------------------------------------------------------

def edited(words, edits, rng):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def expected_groups(texts):
    sets = {}
    for n, text in texts.items():
        own = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))
        sets[n] = {tuple(own[at:at + 5]) for at in range(max(1, len(own) - 4))} if own else set()
    parent = {n: n for n in sets}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    return {(n, len(own), root(n), root(n) == n) for n, own in sets.items()}


def test_near_copies(spark, none, monkeypatch):
    rng = random.Random(5)
    bases = [[f"w{b}x{rng.randrange(400)}" for _ in range(200)] for b in range(6)]
    texts = dict(enumerate([None, "", " \n", "One two", "ONE TWO", "a b c d e", "unbroken" * 3000, "long " * 9000]))
    for base in bases:
        for edits in (0, 0, 1, 3, 3, 4, 6, 12):
            texts[len(texts)] = edited(base, edits, rng)
    for _ in range(60):  # one large group, whose members are alike to the original more than to each other
        texts[len(texts)] = edited(bases[0], 3, rng)
    rows = [(n, text, "clash") for n, text in texts.items()]
    docs = spark.createDataFrame(rows + rows[-1:], SCHEMA)
    found = near_duplicates.near_duplicates(docs).collect()
    assert len(found) == len(texts) + 1
    assert {tuple(row) for row in found} == expected_groups(texts)
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 16)
    monkeypatch.setattr(near_duplicates, "HUBS", 1)
    assert {tuple(row) for row in near_duplicates.near_duplicates(docs).collect()} == expected_groups(texts)
    assert near_duplicates.near_duplicates(none).count() == 0


# Shared openings -----------------------------------------------------------------------

# Made-up chat turns: (conv_id, turn, role, text).
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (1, 2, "user", "bye"),
         (2, 5, "user", "hi"), (2, 9000, "assistant", "hello"),
         (3, None, "user", "hi"), (3, 0, "assistant", "héllo"),
         (4, 0, None, None), (5, 0, "", ""), (5, 0, "", ""),
         (6, 0, "user", "hi"), (6, 1, "assistant", "hello"), (6, 2, "user", "bye")]


def expected_trie(turns, without_turns=()):
    conversations = {c: [] for c in without_turns}
    for conv, turn, role, text in turns:
        conversations.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    conversations = {c: [entry[2:] for entry in sorted(own)] for c, own in conversations.items()}
    members, children, totals = defaultdict(list), defaultdict(list), {}
    for c, own in sorted(conversations.items()):
        for depth in range(len(own) + 1):
            members[tuple(own[:depth])].append(c)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(node[-1][1].encode()) if node else 0
        totals[node] = (sum(totals[c][0] for c in children[node]) or 1, own + sum(totals[c][1] for c in children[node]))
    return Counter((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *totals[node],
                    hashlib.sha256(",".join(str(c) for c in m if len(conversations[c]) == len(node)).encode()).hexdigest())
                   for node, m in members.items())


def test_conversation_trie(spark, monkeypatch):
    schema = "conv_id long, turn long, role string, text string, depth string"
    turns = spark.createDataFrame([(*turn, "clash") for turn in TURNS], schema)
    ids = spark.createDataFrame([(1,), (7,)], "conv_id long")
    assert Counter(map(tuple, conversation_trie.conversation_trie(turns, ids).collect())) == expected_trie(TURNS, [7])
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0

    # Shards of a few nodes, and a conversation in several blocks.
    for name, size in (("SPREAD", 2), ("BAND", 3), ("BLOCK", 4)):
        monkeypatch.setattr(conversation_trie, name, size)
    long = TURNS + [(c, turn, "user", f"t{turn if turn < 12 + c else -c}") for c in range(8, 14) for turn in range(20)]
    rows = spark.createDataFrame([(*turn, "clash") for turn in long], schema)
    assert Counter(map(tuple, conversation_trie.conversation_trie(rows).collect())) == expected_trie(long)


# Toxicity ------------------------------------------------------------------------------

def test_disguised_insults_count_and_long_clean_texts_do_not(spark):
    rng = random.Random(8)
    syllables = ["la", "ro", "mi", "ten", "sol", "ka", "ver", "du", "pen", "iri"]
    plain = ["".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(500)]
    insults = ["grumblefig", "snotwick", "blatherhog", "fungwit"]  # made up for this test

    def text(n_insults, disguised=False):
        words = rng.choices(plain, k=rng.randrange(60, 250))
        for _ in range(n_insults):
            word = rng.choice(insults)
            at = rng.randrange(1, len(word))
            words.insert(rng.randrange(len(words)), word[:at] + rng.choice("aeioxtz") + word[at:] if disguised else word)
        return " ".join(words)

    rows = [(n, text(rng.randrange(3, 7) if n % 4 == 0 else 0), int(n % 4 == 0)) for n in range(600)]
    model = toxicity.train_toxicity(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    disguised, clean = [[model.score(text(count, True)) >= toxicity.THRESHOLD for _ in range(100)] for count in (5, 0)]
    assert sum(disguised) >= 90 and sum(clean) <= 2
    assert all(model.score(" ".join(text(0) for _ in range(80))) < toxicity.THRESHOLD for _ in range(5))
