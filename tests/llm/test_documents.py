"""Operators on documents against brute-force versions, over small made-up texts."""

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from scoreledger.llm import language, mixing, pieces, quality, sharding, shingle_join, token_counts
from scoreledger.llm.tables import saved, words

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def made_up_documents():
    """Random words with copies, near copies, a shared passage and odd texts, all made up for the tests."""
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(rnd.randint(2, 7)))
    passage = [word() for _ in range(40)]
    base = [word() for _ in range(120)]
    texts = [" ".join([*passage, *(word() for _ in range(rnd.randint(20, 200)))]) for _ in range(40)]
    for _ in range(60):  # near copies: one to eight words of the same text replaced
        near = list(base)
        for _ in range(rnd.randint(1, 8)):
            near[rnd.randrange(len(near))] = word()
        texts.append(" ".join(near))
    texts += [" ".join(base)] * 5 + [" ".join(passage)] * 3
    texts += [None, "", " \n\t", "one", "one", "ONE", "a b c d", "a b  c\nd", "a b c d e", "x " * 5000, "é" * 10, "漢字 🙂 text", " lead and trail ", "line\nline\nline\n\nother line", "#$% |a| & <b>", "a\x00b a\x1cb"]
    return [(i, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up_documents()


@pytest.fixture(scope="module")
def docs(spark, rows):
    # Columns with names that operators might use themselves must do no harm.
    df = spark.createDataFrame(rows, DOCS).repartition(3)
    return saved(df.withColumn("node", F.lit(1)).withColumn("size", F.lit("x")).withColumn("_words", F.lit(2)), "made-up")


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("doc_id < 0")


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def components(links, ids):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_near_duplicates_match_all_pairs(docs, rows, empty):
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    sets = {}
    for i, text, *_ in rows:
        w = split((text or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = components(links, sets)
    assert len(links) > 200
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {i: (len(s), low[i]) for i, s in sets.items()}
    assert shingle_join.near_duplicates(empty).count() == 0


def test_frequent_shingles_only_change_the_order(docs, monkeypatch):
    expected = sorted(shingle_join.near_duplicates(docs).collect())
    monkeypatch.setattr(shingle_join, "MOST_FREQUENT", 3)
    assert sorted(shingle_join.near_duplicates(docs).collect()) == expected


def test_near_copies_that_miss_the_hub_are_still_compared(spark):
    """Made-up copies of one text with up to a third of the words changed: many pairs lie close to the threshold."""
    rnd = random.Random(11)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(5))
    base, texts = [word() for _ in range(150)], []
    for i in range(160):
        near = list(base)
        for at in rnd.sample(range(0, 150, 6), i % 9):
            near[at] = word()
        texts.append(near)
    sets = {i: {tuple(t[k : k + 5]) for k in range(len(t) - 4)} for i, t in enumerate(texts)}
    links = [(a, b) for a in sets for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = components(links, sets)
    assert 1 < len(set(low.values())) < len(texts)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()} == low


def test_changed_copies_do_not_meet_their_whole_group(spark, monkeypatch):
    """Made-up copies of one text. Two fifths have so many changes that hardly any other copy is similar to them."""
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdefgh") for _ in range(6))
    base, texts, compared = [word() for _ in range(400)], [], []
    for _ in range(400):
        near = list(base)
        for at in rnd.sample(range(0, 400, 5), rnd.choice((2, 4, 6, 11, 11))):
            near[at] = word()
        texts.append(near)
    links = shingle_join._links
    monkeypatch.setattr(shingle_join, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()}
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    similar = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert found == components(similar, range(len(texts)))
    assert len(compared) == 2 and max(compared) < 4 * len(texts)


def test_texts_with_half_in_common_are_told_apart_by_their_bitmaps(spark, monkeypatch):
    """Made-up pairs that share two thirds of their words, next to a few real copies: only the copies are read again."""
    rnd = random.Random(3)
    text = lambda n: [f"w{rnd.randrange(10**9)}" for _ in range(n)]
    texts, compared = [], []
    for _ in range(60):
        common = text(140)
        texts += [common + text(70), common + text(70)]
    copied = [text(200) for _ in range(5)]
    texts += copied + [[*t[:-1], "changed"] for t in copied]
    links = shingle_join._links
    monkeypatch.setattr(shingle_join, "_links", lambda pairs, *rest: compared.append(pairs.count()) or links(pairs, *rest))
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    found = {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()}
    assert found == {i: i - 5 if i >= 125 else i for i in range(130)}
    assert sum(compared) == 5


def test_texts_with_added_passages_are_linked(spark):
    """Made-up pairs in which one text is the other plus 20 to 33 % more words, half of them with a passage that many share."""
    rnd = random.Random(23)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(6))
    passage, texts = [word() for _ in range(12)], []
    for i in range(300):
        short = [*(passage if i % 2 else []), *(word() for _ in range(rnd.randint(12, 60)))]
        at, more = rnd.choice((0, len(short))), [word() for _ in range(int(len(short) * rnd.uniform(0.2, 0.33)))]
        texts += [short, short[:at] + more + short[at:]]
    sets = [{tuple(t[k : k + 5]) for k in range(len(t) - 4)} for t in texts]
    links = [(a, b) for a in range(len(sets)) for b in range(a) if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    assert 50 < len(links) < 300
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    assert {r["doc_id"]: r["component_id"] for r in shingle_join.near_duplicates(docs).collect()} == components(links, range(len(texts)))


def test_one_row_of_each_group_stays(spark):
    """Made-up rows: repeated rows, null ids and one id with two texts, next to ordinary copies."""
    a, b, c, d, e = (" ".join(f"{x}{i}" for i in range(30)) for x in "abcde")
    rows = [(1, a), (2, a), (2, b), (3, c), (3, c), (None, d), (None, d), (None, e), (4, e), (5, e + " more"), (6, ""), (7, None)]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (2, b), (3, c), (None, d), (4, e), (6, ""), (7, None)])


def test_statistics_match_plain_python(docs, rows):
    stats = {r["doc_id"]: r for r in quality.with_statistics(docs).collect()}
    for i, text, *_ in rows:
        w, r = split(text), stats[i]
        lines = [x for x in (text or "").split("\n") if split(x)]
        windows = Counter(tuple(w[k : k + 3]) for k in range(len(w) - 2))
        inside = {k + j for k in range(len(w) - 2) if windows[tuple(w[k : k + 3])] > 1 for j in range(3)}
        expected = (len(w), sum(map(len, w)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(inside))
        assert tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) == expected, text


def test_rules_find_the_planted_fault(spark):
    rnd = random.Random(3)
    plain = [(i, " ".join("".join(rnd.choice("abcd") for _ in range(5)) for _ in range(60))) for i in range(400)]
    docs = spark.createDataFrame([(i, t.replace(" ", "% ") if i % 4 == 0 else t) for i, t in plain], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i, _ in plain[:300]] + [(0, None)], "doc_id bigint, quality int")
    stats = quality.with_statistics(docs)
    rules = quality.learn_rules(quality.labelled_statistics(stats, labels))
    assert [str(c) for c in rules[0]] and len(rules) == 1
    kept = {r["doc_id"] for r in stats.where(quality.verdict(rules)).collect()}
    assert kept == {i for i, _ in plain if i % 4}
    assert quality.learn_rules(quality.labelled_statistics(stats, labels.where("false"))) == []


def test_shards_are_even_and_numbered(docs, rows, tmp_path):
    sized = sharding.with_slot(sharding.document_sizes(docs), "doc_id", "text_crc32")
    sizes = sharding.slot_sizes(sized, "size")
    first = sharding.store_map(sharding.place_slots(sizes, 4), str(tmp_path), 1)
    out = sharding.assign(sized, first, ["doc_id"]).collect()
    held, places = Counter(), defaultdict(list)
    for r in out:
        text = rows[r["doc_id"]][1]
        assert (r["size"], r["text_crc32"]) == (len((text or "").encode()) + 1, zlib.crc32((text or "").encode()))
        held[r["shard"]] += r["size"]
        places[r["shard"]].append(r["position"])
    assert len(out) == len(rows) and set(held) == {0, 1, 2, 3}
    assert max(held.values()) - min(held.values()) <= max(r["size"] for r in out)
    assert all(sorted(p) == list(range(len(p))) for p in places.values())
    # A fifth shard: the new version moves about a fifth of the bytes, and only into the new shard.
    second = {r["virtual_slot"]: r for r in sharding.store_map(sharding.place_slots(sizes, 5, current=first), str(tmp_path), 2).collect()}
    moved = [r for r in first.collect() if second[r["virtual_slot"]]["shard"] != r["shard"]]
    assert moved and sum(r["slot_bytes"] for r in moved) < 0.5 * sum(held.values())
    assert sharding.read_map(docs.sparkSession, str(tmp_path), 1).count() == len(second)


def test_mix_meets_targets(spark, docs, rows):
    sized = docs.select("doc_id", "source", F.size(words(F.col("text"))).cast("bigint").alias("size"), F.lit(None).cast("double").alias("weight"))
    out = sorted(mixing.mix(sized).collect())
    assert out == sorted(mixing.mix(sized).collect()) and len(out) == len(rows)
    own, target, taken, longest = Counter(), {}, Counter(), Counter()
    for r in out:
        assert r["size"] == len(split(rows[r["doc_id"]][1])) and r["taken"] <= 3 * r["size"]
        own[r["source"]] += r["size"]
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        longest[r["source"]] = max(longest[r["source"]], r["size"])
    total, weights = sum(own.values()), dict(zip(sorted(s for s in own if s) + [None], (5, 2, 1, 5)))
    full: set = set()
    while True:  # hand out by weight, cap, and hand out the rest again
        left = total - sum(3 * own[s] for s in full)
        level = left / sum(w for s, w in weights.items() if s not in full)
        over = {s for s, w in weights.items() if s not in full and level * w > 3 * own[s]}
        if not over:
            break
        full |= over
    for s, w in weights.items():
        assert target[s] == pytest.approx(3 * own[s] if s in full else level * w)
        assert abs(taken[s] - target[s]) <= longest[s] / 2 + 1
    assert mixing.mix(sized.where("false")).count() == 0


def test_heavier_documents_are_drawn_first(spark):
    sized = spark.range(4000).selectExpr("id as doc_id", "if(id % 2 = 0, 'a', 'b') as source", "cast(if(id % 2 = 0, 10, 1) as bigint) as size", "if(id % 4 = 0, 4.0D, 1.0D) as weight")
    once = mixing.mix(sized).where("source = 'a'").groupBy("weight").agg(F.avg("copies").alias("c")).collect()
    by = {r["weight"]: r["c"] for r in once}
    assert by[4.0] > by[1.0]


@pytest.mark.parametrize("weight", [0.01, 0.2, 1.0, 50.0])
def test_keys_of_any_weight_spread_over_many_bins(spark, weight):
    drawn = spark.range(200_000).select(F.col("id").alias("doc_id"), F.lit(10).alias("size"), F.lit(weight).alias("weight"))
    bins = drawn.select(mixing._draw("doc_id", "weight", 7).alias("draw")).groupBy(mixing._bin("draw").alias("bin")).count()
    # The fullest bin holds 50 documents on average.
    assert bins.agg(F.max("count")).first()[0] < 100


def test_token_tables_keep_no_long_words():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    model = pieces.read_model(f"{folder}/piece_bpe_32k.model")
    table, counter = pieces.PieceTable(model), token_counts.TokenCounter(token_counts.read_tokenizer(f"{folder}/word_bpe_49k.json"))
    library = Tokenizer.from_file(f"{folder}/word_bpe_49k.json")
    for n in range(3):
        text = f"short {'語言' * 500}{n} words {'語言' * 500}{n} {'x' * 41}  {'y' * 300}"
        assert table(text).tolist() == [table.model.bos_id(), *table.model.encode(text), table.model.eos_id()]
        assert counter(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert max(map(len, [*table.table, *counter.table, *counter.parts])) <= 40


def test_encoding_copies_few_texts_at_a_time():
    table = pieces.PieceTable(pieces.read_model())
    batch = pa.array([f"a few made up words {i} " * 100 for i in range(5000)])
    tracemalloc.start()
    try:
        assert sum(map(len, pieces.encoded(iter([batch]), table))) == len(batch)
        assert tracemalloc.get_traced_memory()[1] < batch.nbytes / 2
    finally:
        tracemalloc.stop()


def test_pieces_equal_the_library(docs, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = pieces.read_model(path)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    out = docs.select("doc_id", pieces.encode("text", model).alias("ids")).withColumn("back", pieces.decode("ids", model)).collect()
    for r in out:
        ids = library.encode(rows[r["doc_id"]][1] or "", add_bos=True, add_eos=True)
        assert r["ids"] == ids and r["back"] == library.decode(ids)
    small = pieces.PieceTable(model, most=2)
    assert all(small(t).tolist() == library.encode(t, add_bos=True, add_eos=True) for t in ("a b c d", "  a ▁ b ", "</s> <s>", "b a"))


def test_token_counts_equal_the_library(docs, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, spec = Tokenizer.from_file(path), token_counts.read_tokenizer(path)
    count = lambda t: len(library.encode(t or "", add_special_tokens=False).ids)
    assert all(r["n"] == count(rows[r["doc_id"]][1]) for r in docs.select("doc_id", token_counts.token_count("text", spec).alias("n")).collect())
    small = token_counts.TokenCounter(spec, most=3)
    for t in ("I'll don't", "<|endoftext|>x<|startoftext|>y", "ΑΣ İI", "x\x85y　z", "½²Ⅷ 3rd", "á ABC's"):
        assert small(t) == count(t), t


def test_languages_are_told_apart(spark):
    rnd = random.Random(1)
    kinds = {"aa": "the of and ing ion er".split(), "bb": "der und sch ein ung ü".split(), "cc": "que ción los ñ ra mente".split()}
    text = lambda k, n: " ".join("".join(rnd.choice(kinds[k]) for _ in range(2)) for _ in range(n))
    train = [(i, text(k, 40), k) for i, k in enumerate(list(kinds) * 60)] + [(900, None, "aa"), (901, "123", "bb"), (902, "zzz", None)]
    model = language.fit(spark.createDataFrame(train, "doc_id bigint, text string, lang string"))
    assert set(model.languages) == set(kinds)
    test = [(i, text(k, 30), k) for i, k in enumerate(list(kinds) * 30)] + [(1000, None, "und"), (1001, "", "und"), (1002, "12 % 3", "und")]
    test.append((1003, text("cc", 400_000), "cc"))
    out = spark.createDataFrame(test, "id bigint, text string, lang string").withColumn("f", language.identify("text", model)).collect()
    assert all(r["f"]["language"] == r["lang"] and 0 <= r["f"]["score"] <= 1 and r["f"]["rejected"] == (r["lang"] == "und") for r in out)
    odd = spark.createDataFrame([("漢字漢字漢字 仮名仮名 文字文字",)], "text string").select(language.identify("text", model).alias("f")).first()["f"]
    assert odd["rejected"]
