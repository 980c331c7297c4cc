"""Corpus operators on small made-up rows, odd ones included, against brute force."""

import itertools
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from settlekit.llm import (exact_dedup, language_id, likelihood, packing, piece_tokens, quality, secrets,
                           similar_documents, toxicity, vector_search)

SCHEMA = "doc_id long, text string, lang string, digest string"
BASE = " ".join(f"word{n}" for n in range(60))
TEXTS = [None, "", "   \n", "One two", "ONE TWO", "a b c d e", BASE, BASE.upper(), BASE + " tail", "x " + BASE.replace("word30", "other"),
         "é́ ▁ <|endoftext|> don't \t tab\x1cmark 12", "long " * 3000, "unbroken" * 2000]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(n, text, None, "clash") for n, text in enumerate(TEXTS)], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def test_exact_duplicates(docs, none):
    groups = defaultdict(list)
    for n, text in enumerate(TEXTS):
        groups[re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")].append(n)
    expected = {(n, max(own), len(own), n == max(own)) for own in groups.values() for n in own}
    assert {tuple(row)[:4] for row in exact_dedup.exact_duplicates(docs).collect()} == expected
    assert exact_dedup.exact_duplicates(none).count() == 0


def test_different_texts_of_one_id_are_told_apart(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "two"), (2, "ONE")], "doc_id long, text string")
    found = exact_dedup.exact_duplicates(docs).select("doc_id", "keep_id", "group_size", "kept").collect()
    assert sorted(map(tuple, found)) == [(1, 1, 1, True), (1, 2, 2, False), (2, 2, 2, True)]


def test_repeated_shingle_hashes(spark, monkeypatch):
    monkeypatch.setattr(similar_documents, "CHUNK_KEYS", 50)
    draw = random.Random(3)
    pool = [draw.randrange(-2**63, 2**63) for _ in range(300)]
    sets = [(row, draw.sample(pool, row % 40) + [pool[0]] * (row % 40 > 0)) for row in range(200)]
    table = spark.createDataFrame(sets, "doc_id long, tokens array<long>").repartition(3)
    low = 2**40 - 1
    expected = Counter(key & low for _, keys in sets for key in keys)
    found = similar_documents._repeated(table, "tokens", lambda batch: batch).collect()
    assert Counter({row["key"] & low: row["count"] for row in found}) == Counter({k: n for k, n in expected.items() if n > 1})
    assert similar_documents._repeated(table.where("doc_id < 0"), "tokens", lambda batch: batch).count() == 0


def test_similar_documents(docs, none):
    sets = {}
    for n, text in enumerate(TEXTS):
        own = words(text)
        sets[n] = {tuple(own[at:at + 5]) for at in range(max(1, len(own) - 4))} if own else set()
    smallest = {n: n for n in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and sets[b]:
                smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    found = similar_documents.similar_documents(docs).collect()
    assert {tuple(row) for row in found} == {(n, len(own), smallest[n]) for n, own in sets.items()}
    assert similar_documents.similar_documents(none).count() == 0


def test_signature_tree_finds_every_link():
    rng = np.random.default_rng(1)
    bases = [rng.integers(0, 2**63, 40, dtype=np.uint64) for _ in range(12)]
    sets = [np.unique(np.where(rng.random(40) < 0.08, rng.integers(0, 2**63, 40, dtype=np.uint64), bases[n % 12])) for n in range(200)]
    parent = list(range(200))

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in itertools.combinations(range(200), 2):
        shared = len(np.intersect1d(sets[a], sets[b]))
        if 100 * shared >= 75 * (len(sets[a]) + len(sets[b]) - shared):
            parent[root(a)] = root(b)
    expected = {frozenset(n for n in range(200) if root(n) == r) for r in map(root, range(200))}
    parent = list(range(200))
    for a, b in similar_documents.SignatureTree(sets).links():
        parent[root(a)] = root(b)
    assert {frozenset(n for n in range(200) if root(n) == r) for r in map(root, range(200))} == expected


def test_packing_keeps_every_id_and_pads_nothing(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    pieces = packing.pack(docs, path, capacity=256).collect()
    for n, text in enumerate(TEXTS):
        own = sorted((row.start, bytes(row.ids)) for row in pieces if row.doc_id == n)
        ids = np.frombuffer(b"".join(part for _, part in own), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [packing.END_ID]
    sequences = defaultdict(list)
    for row in pieces:
        sequences[row.sequence_id].append((row.offset, row.length))
    for own in sequences.values():
        ends = list(itertools.accumulate(length for _, length in sorted(own)))
        assert [offset for offset, _ in sorted(own)] == [0, *ends[:-1]]
        assert ends[-1] <= 256 and ends[-1] & (ends[-1] - 1) == 0
    assert packing.pack(none, path).count() == 0


def test_word_tokens_equal_the_tokenizer():
    """Random texts, made up for the test, of signs that case, accents and splits treat differently."""
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    signs = [*"aBcdIKst\'.,!?*#&;:<|>=\n\t éÉßΣςİı日本é1２🙂\u0307\u0301\u0338\u00a0\x85", "'LL", "<|endoftext|>", "<|ENDOFTEXT|>"]
    draw = random.Random(3)
    texts = ["", " ", *("".join(draw.choices(signs, k=draw.randint(1, 30))) for _ in range(20_000))]
    found = packing.WordTokens(tokenizer.to_str()).encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == [
        own.ids for own in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_pieces_round_trip_and_best_path(docs, none):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = piece_tokens.decode_pieces(piece_tokens.encode_pieces(docs, path), path).collect()
    assert {row.doc_id: row.text for row in decoded} == dict(enumerate(TEXTS))
    assert piece_tokens.encode_pieces(none, path).count() == 0
    with open(path, "rb") as file:
        codec = piece_tokens.PieceCodec(file.read())
    score = {piece: value for piece, value in codec.automaton.items()}

    def best(text):
        return max((score[text[:n]][2] + best(text[n:]) for n in range(1, len(text) + 1) if text[:n] in score), default=-1e30) if text else 0.0

    by_id = {value[1]: value[2] for value in score.values()}
    for unit in (" settle", " theses", " abacus"):
        assert math.isclose(sum(by_id[n] for n in codec.segment(unit)), best(unit))


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(n, rng.normal(0, 0.2, 40).tolist()) for n in range(300)]
    rows += [(300, None), (301, [1.0, None]), (302, [float("nan")] * 40), (303, rows[5][1]), (304, [0.5])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {n: np.pad(np.floor(np.array(v) * 1024), (0, 40 - len(v))) for n, v in rows if n not in (300, 301, 302)}
    expected = set()
    for query in range(0, 305, 50):
        if query in whole:
            order = sorted((-int(whole[query] @ v), n) for n, v in whole.items() if n != query)[:7]
            expected |= {(query, rank, n, -score) for rank, (score, n) in enumerate(order, 1)}
    found = vector_search.top_k(vectors, vectors.where("vec_id % 50 = 0"), 7)
    assert {tuple(row) for row in found.collect()} == expected
    assert vector_search.top_k(vectors.limit(0), vectors, 7).count() == 0


def test_likelihood_baseline_and_normalisation(docs, none):
    counts = Counter(token for text in TEXTS for token in [*words(text), None])
    total, different = sum(counts.values()), len(counts)
    for row in likelihood.score_likelihood(docs, docs).collect():
        own = [*words(TEXTS[row.doc_id]), None]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), len(own), total)
        assert math.isclose(row.base_score, sum(math.log10((counts[t] + 1) / (total + different + 1)) for t in own), rel_tol=1e-5)
        assert row.score < 0
    assert likelihood.score_likelihood(none, docs).count() == 0
    assert {row.n_known for row in likelihood.score_likelihood(docs, none).collect()} == {0}


def test_token_counts_are_whole_when_written_in_parts(monkeypatch):
    monkeypatch.setattr(likelihood, "CHUNK_BYTES", 50)
    draw = random.Random(4)
    texts = ["".join(draw.choices("abc de", k=draw.randint(1, 40))) for _ in range(300)]
    expected, found = Counter(), Counter()
    for text in texts:
        expected.update(("gram", int(key)) for key in likelihood.grams(text))
        expected.update(("word", int(key)) for key in np.append(likelihood.word_hashes(text), likelihood.END_TOKEN).view(np.int64))
    for part in likelihood.token_counts(pd.DataFrame({"text": texts[at:at + 7]}) for at in range(0, 300, 7)):
        for kind, key, n in part.itertuples(index=False):
            found[kind, key] += n
    assert found == expected


def random_text(seed, size):
    return "".join(random.Random(seed).choices("abcdefghijklmnopqrst ", k=size))


def test_short_contexts_stay_as_the_corpus_grows(spark):
    """More copies of a text add no context, so bytes in contexts of under five bytes keep their likelihood."""
    text = random_text(5, 10_000)
    known = {text[at:at + 5] for at in range(len(text))}
    new = [own for own in (random_text(seed, 60) for seed in range(100))
           if not any(own[at:at + 5] in known for at in range(56))][:2]
    docs = spark.createDataFrame([(n, "#" + own) for n, own in enumerate(new)], "doc_id long, text string")

    def difference(copies):
        scores = {row.doc_id: row.score for row in likelihood.score_likelihood(
            docs, spark.range(copies).select(F.lit(text).alias("text"))).collect()}
        return scores[0] - scores[1]

    assert math.isclose(difference(1), difference(500), abs_tol=1e-3)


@pytest.mark.parametrize("head", [likelihood.HEAD_GRAMS, 100])
def test_likelihood_holds_every_gram_of_a_large_corpus(spark, monkeypatch, head):
    monkeypatch.setattr(likelihood, "HEAD_GRAMS", head)
    common, single = random_text(6, 10_000), random_text(7, 3000)
    counts = Counter()
    for text, copies in ((common, 500), (single, 1)):
        for key in likelihood.grams(text):
            counts[int(key).to_bytes(6)] += copies
    orders = [counts]
    while len(next(iter(orders[0]))) > 1:
        orders.insert(0, Counter(gram[1:] for gram in orders[0]))
    contexts = [defaultdict(dict) for _ in orders]
    for order, own in enumerate(orders):
        for gram, n in own.items():
            contexts[order][gram[:-1]][gram] = n

    def probability(gram):
        if not gram:
            return 1 / 257
        own = contexts[len(gram) - 1].get(gram[:-1])
        if own is None:
            return probability(gram[1:])
        if gram in own:
            return (own[gram] - likelihood.DISCOUNT) / sum(own.values())
        escape = likelihood.DISCOUNT * len(own) / sum(own.values())
        return escape / max(1 - sum(probability(other[1:]) for other in own), escape) * probability(gram[1:])

    texts = [single, common[:500], random_text(8, 500), "Zebra é", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    corpus = spark.range(500).select(F.lit(common).alias("text")).unionAll(spark.createDataFrame([(single,)], "text string"))
    for row in likelihood.score_likelihood(docs, corpus).collect():
        expected = sum(math.log10(probability(int(key).to_bytes(6))) for key in likelihood.grams(texts[row.doc_id]))
        assert math.isclose(row.score, expected, rel_tol=1e-5)


def test_secrets_are_found_and_masked(spark, none):
    # The credentials are made up for this test.
    hexes = [f"{n * 7919:08x}{n * 104729:08x}a1b2c3d4e5f60718" for n in range(1, 40)]
    rows = [(n, f'some text token = "{value}" more, order 4485{n:012d} paid') for n, value in enumerate(hexes)] + [(99, None), (98, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secrets.find_secrets(docs)
    assert {(row.doc_id, row.finding) for row in found.where("is_secret").collect()} == set(enumerate(hexes))
    assert all(dict(rows)[row.doc_id][row.start:].startswith(row.finding) for row in found.collect())
    masked = {row.doc_id: row.text for row in secrets.mask_secrets(docs, found).collect()}
    assert masked[3] == rows[3][1].replace(hexes[3], secrets.MASK) and masked[99] is None and len(masked) == len(rows)
    assert secrets.find_secrets(none).count() == 0


def test_common_words_are_counted_in_all_texts(spark):
    # 1000 made-up words occur three times and as many others once, each in a text of its own.
    number = F.when(F.col("id") < 3000, F.col("id") % 1000).otherwise(F.col("id") - 2000)
    word = F.translate(F.format_string("%04d", number), "0123456789", "abcdefghij")
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), word.alias("text"))
    expected = {"".join("abcdefghij"[int(digit)] for digit in f"{n:04d}") for n in range(1000)}
    assert set(secrets.common_words(docs)) == expected


def test_unquoted_short_and_digit_free_secrets_are_masked(spark):
    # The credentials are made up for this test.
    values = {0: ("API_KEY={} set", "a1b2c3d4e5f6a7b8c9d0"), 1: ("see /page?token={}&page=2", "f9e8d7c6b5a4f3e2d1c0"),
              2: ("password: {} and more", "hunter2"), 3: ("DB_PASSWORD={}", "xkqvzjwpl"), 4: ("MY_SERVICE_2_API_KEY={}", "Zq81!x")}
    rows = [(n, form.format(value)) for n, (form, value) in values.items()]
    rows += [(n, f"token={n * 7919:08x}{n * 104729:08x}a1b2c3 but order 4485{n:012d} paid") for n in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    masked = {row.doc_id: row.text for row in secrets.mask_secrets(docs, secrets.find_secrets(docs)).collect()}
    assert {n: masked[n] for n in values} == {n: form.format(secrets.MASK) for n, (form, _) in values.items()}


def test_languages_are_learnt_from_long_texts_alone(spark):
    own = {"en": "the house and the garden with water ", "de": "das haus und der garten mit wasser "}
    rows = [(n, own[lang] * (150 + n), lang) for n, lang in enumerate(["en", "de"] * 10)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = language_id.identify_languages(docs, language_id.train_languages(docs)).collect()
    assert {row.doc_id: row.lang_pred for row in found} == {n: lang for n, _, lang in rows}


def test_repeated_rows_are_copies_and_rows_with_one_id_are_not(spark, scratch):
    import corpus_pipeline

    other, near = random_text(9, 400), BASE + " tail"
    rows = [(1, BASE), (1, BASE), (2, near), (2, other), (3, near), (4, other.upper())]
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).withColumn("row_id", F.monotonically_increasing_id())
    for place, (stage, left) in enumerate([
            (corpus_pipeline.remove_copies, [(1, BASE), (3, near), (4, other.upper())]),
            (corpus_pipeline.remove_similar, [(1, BASE), (4, other.upper())])]):
        docs.write.parquet(f"{scratch}/{place}")
        docs = stage(spark, spark.read.parquet(f"{scratch}/{place}"), "")
        assert sorted((row.doc_id, row.text) for row in docs.collect()) == left
    repeated = spark.createDataFrame([(7, BASE), (7, BASE)], "doc_id long, text string").withColumn("row_id", F.monotonically_increasing_id())
    repeated.write.parquet(f"{scratch}/repeated")
    assert corpus_pipeline.remove_similar(spark, spark.read.parquet(f"{scratch}/repeated"), "").count() == 1


@pytest.mark.parametrize("module,job,column,least", [
    (language_id, "document_languages", "lang", 0.97), (quality, "document_quality", "quality", 0.93),
    (toxicity, "document_toxicity", "toxic", 0.93)])
def test_held_out_accuracy(spark, data_root, module, job, column, least):
    data_dir = os.path.join(data_root, "sf0.01")
    table, guess = ("documents", "lang_pred") if column == "lang" else ("labels", "predicted")
    truth = spark.read.parquet(f"{data_dir}/{table}.parquet").select("doc_id", column).where(F.col(column).isNotNull())
    found = getattr(module, job)(spark, data_dir).where("held_out").join(truth, "doc_id")
    assert found.agg(F.avg((F.col(guess) == F.col(column)).cast("double"))).first()[0] >= least


def test_classifiers_take_odd_rows_and_no_training(docs, none):
    labelled = none.select("doc_id", "text", F.lit(1).alias("label"))
    assert {row.lang_pred for row in language_id.identify_languages(docs, language_id.train_languages(none)).collect()} == {"und"}
    for scored in (quality.score_quality(docs, quality.train_quality(labelled)),
                   toxicity.score_toxicity(docs, toxicity.train_toxicity(labelled))):
        assert all(0 <= row.score <= 1 for row in scored.collect()) and scored.count() == len(TEXTS)


def test_inserted_signs_and_letters_leave_an_insult_alike():
    # The insults are made up for this test.
    weights = toxicity.fit_machine(["grumblefig", "snotwick"], ["meadow", "window", "figure", "candle", "number", "wicket"])

    def score(text):
        return float(toxicity.word_sums(*toxicity.letters(toxicity.text_bytes(text)), weights).max() + weights[-1])

    assert min(map(score, ("grumblefig", "grum.ble-fig", "g r u m b l e f i g", "grumxblefig"))) > 0 > score("meadow candle")
