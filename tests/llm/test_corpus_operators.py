"""Corpus operators against plain Python, on small rows made up here.

All texts are invented for the tests, odd ones included: nulls, empty and very long texts,
repeated rows, letters beyond ASCII, and columns whose names the operators use themselves.
"""

from __future__ import annotations

import collections
import glob
import os
import pickle
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import bpe, decontamination, langid, linedup, lm, quality, quotes, sharding, simhash, toxicity
from touchline.llm.components import connected_components
from touchline.sources.tables import ship_package

SCHEMA = "doc_id bigint, text string, lang string, source string, hash string, key int, counts string"
#: Made-up words without meaning.
WORDS = [a + b for a in "ba ke li mo nu pra sti".split() for b in "dan fel gor hix jup ".split(" ")]


def made_up_text(seed: int, n: int) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(WORDS[i] + str(draw.integers(50)) for i in draw.integers(0, len(WORDS), n))


def odd_texts() -> list[str | None]:
    base = made_up_text(1, 120)
    return [base, base, base + " end", made_up_text(2, 200), None, "", " \n\t ", "É É\x0bé x", "a" * 3000, "one two",
            made_up_text(3, 60) + "\n" + made_up_text(4, 60), "b\n" + made_up_text(4, 60) + "\nlast line", "!!! ###"]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    rows = [(i, t, None if i % 5 == 4 else "xx", None if i % 7 == 6 else "s", "h", i, "c") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(docs):
    return docs.where("false")


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoding_equals_merging_by_rank(spark, docs, empty, vocabulary):
    from tokenizers import Tokenizer

    judge = Tokenizer.from_file(vocabulary)
    got = by_id(bpe.decode_ids(bpe.encode_text(docs, vocabulary), vocabulary))
    for i, text in enumerate(odd_texts()):
        ids = judge.encode(text or "", add_special_tokens=False).ids
        assert got[i].token_ids == ids and got[i].decoded == judge.decode(ids, skip_special_tokens=False)
    assert bpe.decode_ids(bpe.encode_text(empty, vocabulary), vocabulary).count() == 0
    codec, draw = bpe.BytePairCodec(open(vocabulary, encoding="utf-8").read()), np.random.default_rng(5)
    for _ in range(3000):
        text = "".join(draw.choice(list("abehtnoi srleé0\n'<|endoftext|>"), draw.integers(0, 50)))
        assert np.frombuffer(codec.encode(text), np.int32).tolist() == judge.encode(text, add_special_tokens=False).ids


def test_decoding_workers_hold_no_encoder(spark, vocabulary):
    text = open(vocabulary, encoding="utf-8").read()
    codec = bpe._codec(spark.sparkContext.broadcast(text))
    ids = np.frombuffer(codec.encode("two words"), np.int32)
    decoder = bpe._token_bytes_only(spark.sparkContext.broadcast(bpe.TokenBytes(text)))
    assert decoder.decode(ids) == "two words" and not bpe._codecs
    assert len(pickle.dumps(decoder)) < 1 << 20


def slow_fingerprint(text: str | None) -> int:
    import xxhash

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))


def test_near_duplicate_groups_equal_all_pairs(spark, docs, empty):
    got = by_id(simhash.near_duplicate_groups(docs))
    prints = {i: slow_fingerprint(t) for i, t in enumerate(odd_texts())}
    assert {i: got[i].fingerprint % 2**64 for i in prints} == prints
    groups = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    groups[a] = groups[b] = min(groups[a], groups[b])
    assert {i: got[i].component_id for i in prints} == groups
    kept = simhash.drop_near_duplicates(docs)
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(groups.values()))
    assert kept.columns == docs.columns and simhash.drop_near_duplicates(empty).count() == 0


def test_links_find_every_pair_within_three_bits(spark):
    draw = np.random.default_rng(3)
    base = draw.integers(-(2**63), 2**63, 40)
    near = [int(b) ^ sum(1 << int(i) for i in draw.choice(63, k, replace=False)) for b in base for k in (1, 2, 3, 4)]
    prints = sorted({*base.tolist(), *near})
    want = {frozenset((a, b)) for a in prints for b in prints if a != b and ((a ^ b) % 2**64).bit_count() <= 3}
    got = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")).collect()
    assert {frozenset(r) for r in got} == want


def test_links_are_found_without_a_broadcast(spark, tmp_path):
    """A stored table counts as small, but each of its values has dozens of variants."""
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    links = simhash.fingerprint_links(spark.read.parquet(f"{tmp_path}/prints"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()


def test_long_chain_is_one_component(spark):
    chain = spark.range(1, 200).selectExpr("id * 7919 % 200 AS a", "(id + 1) * 7919 % 200 AS b")
    assert {r.component for r in connected_components(chain).collect()} == {0}


def test_text_counts(docs):
    got = by_id(quality.with_text_counts(docs))
    for i, text in enumerate(odd_texts()):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
        often = collections.Counter(windows)
        again = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if x.split()]
        assert tuple(got[i].counts) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(lines), len(lines) - len(set(lines)), len(again))


def test_quality_limits_follow_the_source(spark, empty):
    """Symbols are usual in one source and unusual in the other."""
    rows = [(i, made_up_text(i, 80) + (" $" * 40 if i % 2 else ""), "xx", "prices" if i % 2 else "prose", "h", i, "c") for i in range(600)]
    rows += [(1000, made_up_text(1000, 80) + " $" * 40, "xx", "prose", "h", 1, "c"), (1001, "too short", None, None, "h", 1, "c")]
    docs = spark.createDataFrame([*rows, rows[0]], SCHEMA)
    kept = quality.filter_quality(docs)
    assert sorted(r.doc_id for r in kept.collect()) == [0, *range(600)] and kept.columns == docs.columns
    assert quality.filter_quality(empty).count() == 0


def test_contamination_equals_window_search(spark, docs, empty):
    base = made_up_text(1, 120).split()
    items = [("a", " ".join(base[10:40])), ("b", "ONE, two"), ("c", None), ("d", "  "), (None, " ".join(base[50:70])), ("a", "b last line")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    plain = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for block in (500_000, 5):
        got = by_id(decontamination.judge_contamination(docs, bench, block_windows=block))
        for i, text in enumerate(odd_texts()):
            words, hit, found = plain(text), set(), set()
            for item, passage in items:
                p = plain(passage)
                n = min(13, len(p))
                for a in range(len(p) - n + 1 if p else 0):
                    for k in range(len(words) - n + 1):
                        if words[k : k + n] == p[a : a + n]:
                            hit |= set(range(k, k + n))
                            found |= {item} - {None}
            assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(words), len(hit), sorted(found)), i
    clean = decontamination.drop_contaminated(docs, bench)
    assert {0, 1, 2, 9} & {r.doc_id for r in clean.collect()} == set() and clean.columns == docs.columns
    assert decontamination.drop_contaminated(docs, bench.where("false")).count() == docs.count()
    assert decontamination.judge_contamination(empty, bench).count() == 0


def test_hilbert_curve_visits_neighbours():
    for dims, bits in ((2, 3), (3, 3), (4, 2)):
        at = {p: c for c, p in enumerate(sharding.hilbert_order(dims, bits))}
        assert len(at) == 1 << dims * bits
        corners = [[at[p] >> d * bits & (1 << bits) - 1 for d in range(dims)] for p in range(len(at))]
        assert all(sum(abs(x - y) for x, y in zip(a, b)) == 1 for a, b in zip(corners, corners[1:]))


def test_shards_are_even_and_gapless(docs, empty):
    rows = sharding.shard_documents(docs, 4).collect()
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert len(rows) == docs.count() and max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.shard_documents(empty).count() == 0


def test_written_shards_hold_every_row_once(spark, docs, empty, tmp_path):
    clashing = docs.withColumn("slot", F.lit("old")).withColumn("curve", F.lit("kept"))
    sharding.write_shards(clashing, f"{tmp_path}/odd", 3)
    got, names = spark.read.parquet(f"{tmp_path}/odd"), [*docs.columns, "curve"]
    assert sorted(map(repr, got.select(names).collect())) == sorted(map(repr, clashing.select(names).collect()))
    slots = collections.defaultdict(list)
    for r in got.collect():
        slots[r.shard].append(r.slot)
    assert len(slots) == 3 and all(sorted(s) == list(range(len(s))) for s in slots.values())
    sharding.write_shards(empty, f"{tmp_path}/empty")


def test_filters_on_any_metadata_skip_most_shards(spark, tmp_path):
    """Rows made up here: each language, source and length goes with each other one."""
    from pyarrow import parquet

    rows = [(i, "x" * (1 + i // 64 % 64), f"l{i % 8}", f"s{i // 8 % 8}") for i in range(4096)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string").write.parquet(f"{tmp_path}/docs")
    sharding.write_shards(spark.read.parquet(f"{tmp_path}/docs"), f"{tmp_path}/shards", 64)
    boxes = collections.defaultdict(lambda: collections.defaultdict(set))
    for path in glob.glob(f"{tmp_path}/shards/*/*.parquet"):
        about, shard = parquet.ParquetFile(path).metadata, path.split(os.sep)[-2]
        for group in range(about.num_row_groups):
            for i in range(about.num_columns):
                column = about.row_group(group).column(i)
                boxes[column.path_in_schema][shard] |= {column.statistics.min, column.statistics.max}
    for name, value in (("lang", "l3"), ("source", "s6"), ("text", "x" * 20)):
        read = [s for s, ends in boxes[name].items() if min(ends) <= value <= max(ends)]
        assert len(boxes[name]) == 64 and 0 < len(read) <= 32, (name, len(read))


def test_repeated_passages_stay_once(docs, empty):
    got = by_id(linedup.drop_repeated_lines(docs))
    assert got[0].text == odd_texts()[0] and got[1].text == "" and got[4].text is None
    assert got[11].text == "b\nlast line" and got[11].removed_lines == 1
    assert [got[i].text for i in (2, 3, 5, 6, 7, 8, 9, 10, 12)] == [odd_texts()[i] for i in (2, 3, 5, 6, 7, 8, 9, 10, 12)]
    assert linedup.drop_repeated_lines(empty).count() == 0


def test_repeated_passages_of_short_lines_are_found(spark):
    """Lists and verse, made up here, between lines that only one document has."""
    shapes = [[5] * 12, [2, 18, 18, 18, 3], [1, 0, 1, 2] * 15, [29, 1]]
    passages = ["\n".join(made_up_text(1000 * k + i, n) for i, n in enumerate(shapes[k % 4])) for k in range(40)]
    around = lambda k, of: (f"start {of} {k}", f"end {of} {k}")
    rows = [(100 * of + k, f"\n{p}\n".join(around(k, of))) for k, p in enumerate(passages) for of in (0, 1)]
    got = by_id(linedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    assert [got[k].text for k in range(40)] == [t for i, t in rows if i < 100]
    assert [got[100 + k].text for k in range(40)] == ["\n".join(around(k, 1)) for k in range(40)]


def test_chunks_are_cut_alike_wherever_a_passage_stands():
    """Every run of lines with 30 words or more holds a whole chunk that only its own lines decide."""
    draw = np.random.default_rng(8)
    for _ in range(60):
        lines = [made_up_text(int(draw.integers(9999)), int(draw.choice([0, 1, 2, 5, 14, 15, 16, 29, 40]))) for _ in range(draw.integers(1, 30))]
        chunks = linedup._outline("\n".join(lines))[2]
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                if lines[a] and lines[b - 1] and sum(len(x.split()) for x in lines[a:b]) >= 30:
                    alone = {(i + a, j + a, h) for i, j, h in linedup._outline("\n".join(lines[a:b]))[2]}
                    assert alone & set(chunks)


def test_repeated_passages_equal_a_search_of_all_runs(spark):
    """Texts put together at random from few made-up lines, Chinese ones too, so that much repeats."""
    draw = np.random.default_rng(9)
    han = "天地玄黄宇宙洪荒日月盈昃辰宿列张寒来暑往秋收冬藏闰余成岁律吕调阳云腾致雨露结为霜"
    pool = ["", *[made_up_text(i, int(draw.choice([1, 4, 9, 14, 20, 35]))) for i in range(30)],
            *["".join(draw.choice(list(han), int(draw.choice([8, 20, 70])))) for _ in range(20)]]
    rows, own = [], 0
    for i in range(80):
        lines = []
        while len(lines) < draw.integers(1, 25):
            at = int(draw.integers(len(pool)))
            lines += pool[at : at + int(draw.integers(1, 7))] if draw.random() < 0.7 else [f"own {(own := own + 1)}"]
        rows.append((i, "\n".join(lines)))
    # Earlier runs of lines with 30 words or more, each tried at every later place.
    seen, want = set(), {}
    for i, text in rows:
        lines, gone = text.split("\n"), set()
        sizes = [linedup.line_size(x) for x in lines]
        for b in range(1, len(lines) + 1):
            runs = [a for a in range(b) if sizes[a] and sizes[b - 1] and (sum(sizes[a:b]) >= 30)]
            for a in runs:
                if tuple(lines[a:b]) in seen:
                    gone |= set(range(a, b))
            seen |= {tuple(lines[a:b]) for a in runs}
        want[i] = gone
    assert sum(map(len, want.values())) > 100
    got = by_id(linedup.drop_repeated_lines(spark.createDataFrame(rows, "doc_id bigint, text string")))
    for i, text in rows:
        left = collections.Counter(line for k, line in enumerate(text.split("\n")) if k not in want[i])
        # Lines repeated alone may go as well, where several in a row have 30 words.
        assert collections.Counter(got[i].text.split("\n")) - collections.Counter([""]) <= left
        assert got[i].removed_lines >= len(want[i])
        assert {x for x in text.split("\n") if x.startswith("own")} <= set(got[i].text.split("\n"))


def test_marks_keep_every_wanted_row(spark):
    rows = spark.range(5000).selectExpr("nullif(id, 7) AS doc_id", "id * 31 AS key", "'t' AS text")
    wanted = rows.where("key % 310 = 217 OR key % 93 = 0").selectExpr("doc_id AS a", "key AS b")
    kept = linedup.marked_rows(rows, wanted, [rows.doc_id, rows.key], [wanted.a, wanted.b])
    assert {r.b for r in wanted.collect()} <= {r.key for r in kept.collect()} and kept.count() < 2500
    assert kept.columns == rows.columns and linedup.marked_rows(rows, wanted.limit(0), [rows.doc_id, rows.key], [wanted.a, wanted.b]).count() == 0


def test_scores_count_all_words_and_beat_counts(spark, empty):
    """Words here follow each other in a fixed order, which counts alone cannot know."""
    texts = [" ".join(WORDS[(i + k) % len(WORDS)] for k in range(40)) + f" rare{i}" for i in range(400)]
    docs = spark.createDataFrame([*enumerate([*texts, None, "", "Unseen words"])], "doc_id bigint, text string")
    got, seen = by_id(lm.score_texts(docs, docs.where("doc_id % 2 = 0"))), collections.Counter()
    for i in range(0, 403, 2):
        seen.update([*lm.words_of(([*texts, None, "", "Unseen words"])[i]), None])
    total, distinct = sum(seen.values()), len(seen)
    for i, text in enumerate([*texts, None, "", "Unseen words"]):
        tokens = [*lm.words_of(text), None]
        assert got[i].base_score == pytest.approx(sum(np.log10((seen[t] + 1) / (total + distinct + 1)) for t in tokens))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(tokens), sum(seen[t] > 0 for t in tokens), total)
    assert sum(got[i].score - got[i].base_score for i in range(1, 400, 2)) > 0
    assert lm.score_texts(empty, empty).count() == 0


def test_language_of_unseen_texts(spark, docs, empty):
    draw = np.random.default_rng(1)
    sounds = {"aa": "ba ke li mo".split(), "bb": "tsch ung ver ß".split(), "cc": "ção nha lhe".split()}
    rows = [(n, " ".join("".join(draw.choice(s, 3)) for _ in range(30))) for n, s in sounds.items() for _ in range(20)]
    model = langid.learn_languages(spark.createDataFrame(rows[::2], "lang string, text string"))
    tried = spark.createDataFrame([*rows[1::2], ("und", None), ("und", "12 !")], "lang string, text string")
    assert all(r.lang == r.p.lang and 0 <= r.p.score <= 1 for r in tried.withColumn("p", langid.predict_language(model, tried)).collect())
    nothing = langid.learn_languages(empty)
    assert {r[0].lang for r in docs.select(langid.predict_language(nothing, docs)).collect()} == {"und"}


def test_language_with_very_many_trigrams_takes_no_other_texts(spark):
    # Texts made up for the test: one language with 600,000 trigrams, and one of which half is known.
    draw = np.random.default_rng(2)
    signs = "".join(map(chr, draw.integers(0x4E00, 0x9E00, 600_000)))
    known, new = " ".join(WORDS), " ".join(w[::-1] for w in WORDS)
    model = langid.learn_languages(spark.createDataFrame([*[("many", signs), ("few", known)] * 3], "lang string, text string"))
    assert max(model.by_chance) <= langid.CHANCE
    assert model.predict([f"{known} {new}", signs[:500]])[0] == ["few", "many"]


def test_clause_grammar_tells_who_is_meant():
    grammar = toxicity.ClauseGrammar(["grobn"])  # a made-up insult
    I, T, N, R = toxicity.INSULT, toxicity.TARGET, toxicity.NEGATED, toxicity.REPORTED
    assert grammar.clauses("You grobnik! Nothing here.") == [I | T]
    assert grammar.clauses("you are not a grobnik") == [I | T | N] and grammar.clauses("a grobnik, not more") == [I]
    assert grammar.clauses("he said: you grobnik") == grammar.clauses("he said you grobnik") == [I | T | R]
    assert grammar.clauses("he said so. You grobnik") == [I | T] and grammar.clauses("you aren't a grobnik") == [I | T | N]
    assert grammar.clauses(None) == [] == grammar.clauses("they left")


@pytest.mark.parametrize("threat", ["I will kill you", "he kills you", "I am killing you", "ich töte dich", "je vais te tuer", "I'll have them beaten"])
def test_threats_are_found_in_all_their_forms(threat):
    grammar = toxicity.ClauseGrammar([])
    assert grammar.clauses(threat) == [toxicity.THREAT | toxicity.TARGET]
    assert grammar.clauses("not " + threat) == [toxicity.THREAT | toxicity.TARGET | toxicity.NEGATED]
    assert grammar.clauses("killing time. You left") == []


def test_clause_kinds_weigh_what_the_labels_say(spark):
    """Made-up texts in which reported insults are harmless."""
    said = lambda i: f"{made_up_text(i, 9)}. {'He said: you' if i % 2 else 'You'} grobnik."
    rows = [(said(i), int(i % 2 == 0)) for i in range(60)] + [(made_up_text(i, 9) + " grobnik", 1) for i in range(200)] + [(made_up_text(i, 9), 0) for i in range(200)]
    model = toxicity.learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
    assert model.score(said(100)) > 0.5 > model.score(said(101))


def test_labelled_sample_has_its_size(spark):
    docs = spark.range(5000).selectExpr("id AS doc_id", "'x' AS text")
    labels = docs.selectExpr("doc_id", "1 AS toxic")
    assert toxicity.labelled_sample(docs, labels, "doc_id").count() == 5000
    assert 350 < toxicity.labelled_sample(docs, labels, "doc_id", most=500).count() < 650


def test_toxicity_is_learned_from_labels(spark, empty):
    rows = [(made_up_text(i, 30) + (". you grobnik." if i % 4 == 0 else "."), int(i % 4 == 0)) for i in range(100)]
    model = toxicity.learn_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"))
    tried = spark.createDataFrame([("all is well", 0), ("what a grobnik", 1), (None, 0), ("", 0)], "text string, toxic int")
    assert all((r.s >= 0.5) == bool(r.toxic) for r in tried.withColumn("s", toxicity.toxicity_score(model, tried)).collect())
    none = toxicity.learn_toxicity(empty.selectExpr("text", "key AS toxic"))
    assert all(r[0] < 0.5 for r in tried.select(toxicity.toxicity_score(none, tried)).collect())


def test_replies_are_put_in_order(spark):
    """A made-up exchange of mails."""
    mails = [(3, "Fine.\n> Shall we  meet?\n> > Hello"), (1, "Hello"), (2, "Shall we meet?\n> hello"), (4, "Bye\n> never said"),
             (5, None), (1, "Hello"), (None, "lost"), (6, "Other\n> Hello")]
    got = {r.message_id: tuple(r)[1:] for r in quotes.link_replies(spark.createDataFrame(mails, "message_id bigint, text string")).collect()}
    assert got == {1: (None, 1, 0, "Hello"), 2: (1, 1, 1, "Shall we meet?"), 3: (2, 1, 2, "Fine."), 4: (None, 4, 0, "Bye"),
                   5: (None, 5, 0, ""), 6: (1, 1, 1, "Other")}
    assert quotes.link_replies(spark.createDataFrame([], "message_id bigint, text string")).count() == 0


def test_long_and_short_conversations_are_followed_to_their_start(spark):
    # Mails made up for the test: each repeats the words of the one before it.
    mails = [(100 * c + i, f"mail {c} {i}" + (f"\n> mail {c} {i - 1}" if i else "")) for c, n in ((1, 21), (2, 1), (3, 2), (4, 6)) for i in range(n)]
    got = quotes.link_replies(spark.createDataFrame(mails, "message_id bigint, text string")).collect()
    assert {(r.message_id, r.conversation_id, r.position) for r in got} == {(m, m // 100 * 100, m % 100) for m, _ in mails}
    assert len(got) == len(mails)


def test_parts_of_messages_are_traced_to_who_said_them(spark):
    """Mails made up for the test, whose replies quote a paragraph, two places, two mails, or a frequent answer."""
    mails = [
        (1, "Hi all,\n\nthe pump in hall two is leaking again.\n\nWho can look at it on Monday?"),
        (2, "I can, after lunch.\n> Who can look at it on Monday?"),
        (3, "Since when?\n> the pump in hall two\n> is leaking again.\n\nNot me.\n> Who can look at it on Monday?"),
        (4, "Both fine.\n> the pump in hall two is leaking again.\nand\n> I can, after lunch."),
        (10, "Lunch at noon?"), (11, "Thanks.\n> Lunch at noon?"), (12, "Sure.\n> Thanks.\n> > Lunch at noon?"),
        (20, "The report is done."), (21, "Thanks.\n> The report is done."), (22, "Sure.\n> Thanks.\n> > The report is done."),
        (23, "Bye.\n> Sure.\n> > Thanks.\n> > > The report is done."), (24, "See you.\n> Bye.\n> > Sure.\n> > > Thanks."),
        (25, "And the annex?\n> See you."), (30, "Who?\n> Hi all,\n> something nobody here wrote"),
    ]
    got = {r.message_id: r.parent_id for r in quotes.link_replies(spark.createDataFrame(mails, "message_id bigint, text string")).collect()}
    assert got == {1: None, 2: 1, 3: 1, 4: 2, 10: None, 11: 10, 12: 11, 20: None, 21: 20, 22: 21, 23: 22, 24: 23, 25: 24, 30: None}


def test_messages_that_quote_each_other_still_have_a_start(spark):
    # Made up for the test: 1 and 2 each say what the other quotes.
    mails = [(1, "Ping\n> Pong\n> > earlier"), (2, "Pong\n> Ping"), (3, "Well\n> Pong\n> > Ping")]
    got = quotes.link_replies(spark.createDataFrame(mails, "message_id bigint, text string")).collect()
    assert {r.message_id: (r.parent_id, r.conversation_id, r.position) for r in got} == {1: (2, 2, 1), 2: (None, 2, 0), 3: (2, 2, 1)}
