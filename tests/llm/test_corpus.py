"""Corpus operators against plain Python on small made-up texts, with odd rows among them."""

import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from dunlin.llm.decontamination import find_benchmark_text
from dunlin.llm.language_id import fit_languages, identify_languages
from dunlin.llm.line_quality import clean_lines
from dunlin.llm.mixing import mix_sources
from dunlin.llm.personal_data import find_personal_data, fit_field
from dunlin.llm.quality_votes import fit_votes, vote_quality
from dunlin.llm.repeated_passages import remove_repeats
from dunlin.llm.shingle_join import similar_groups
from dunlin.llm.token_counts import count_tokens
from dunlin.llm.token_planes import pack, read_token_planes, unpack, write_token_planes
from dunlin.operators.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, N_WORDS string, n_bytes string"
WORDS = [a + b for a in ("lo", "mi", "ra", "te", "su", "vé") for b in ("", "na", "ko", "ri", "pel")]


def sentence(seed, n):
    return " ".join(random.Random(seed).choices(WORDS, k=n))


TEXTS = [
    sentence(1, 120),
    sentence(1, 120),
    sentence(1, 118) + " end here",
    "Start. " + sentence(1, 60) + " " + sentence(2, 80),
    sentence(3, 3000),
    sentence(2, 80).upper(),
    "two words",
    "Two Words",
    "",
    " \n\t ",
    None,
    "日本語 " * 60,
    "same same same " * 40,
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ["aa", "bb"][i % 2], [None, "s1", "s2"][i % 3], "x", "y") for i, t in enumerate(TEXTS)]
    rows += [(None, TEXTS[0], None, None, None, None), rows[3], rows[3]]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def plain(docs):
    return [(r.doc_id, r.text or "") for r in docs.collect()]


@pytest.mark.parametrize("crowd", [1 << 14, 2])
def test_repeated_passages_match_brute_force(docs, crowd):
    rows = [(d, t.encode()) for d, t in plain(docs)]
    least = {}
    for d, t in sorted(rows, key=lambda r: (r[0] is None, r[0])):
        for i in range(len(t) - 49):
            least.setdefault(t[i : i + 50], d)
    want = []
    for d, t in rows:
        gone = [False] * len(t)
        for i in range(len(t) - 49):
            first = least[t[i : i + 50]]
            if first is not None and (d is None or first < d):
                gone[i : i + 50] = [True] * 50
        kept = bytes(b for b, g in zip(t, gone) if not g)
        want.append((str(d), len(t), sum(gone), hashlib.sha256(kept).hexdigest(), kept))
    found = [(str(r.doc_id), r.n_bytes, r.n_removed, r.kept_sha256, bytes(r.kept)) for r in remove_repeats(docs, crowd=crowd).collect()]
    assert sorted(found) == sorted(want)


@pytest.mark.parametrize("width, percent", [(3, 90), (5, 80), (2, 40)])
def test_similar_groups_match_brute_force(docs, width, percent):
    rows, sets = plain(docs), []
    for _, t in rows:
        w = "".join(c.lower() if c.isascii() else c for c in t).split()
        sets.append({tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = [min((rows[j][0] for j, r in enumerate(root) if r == root[i] and rows[j][0] is not None), default=None) for i in range(len(rows))]
    want = sorted(map(str, ((d, len(s), k) for (d, _), s, k in zip(rows, sets, least))))
    assert sorted(str(tuple(r)) for r in similar_groups(docs, width, percent).collect()) == want


def test_components_follow_long_chains(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 99), (100, 99), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {99: 99, 100: 99}


def test_lines_that_fail_are_removed(spark):
    good = "\n".join(sentence(i, 40) + "." for i in range(3))
    rows = [(1, good + "\nhome | news | about | help\nAll rights reserved."), (2, "buy!! now!! " * 40), (3, None), (4, good)]
    found = {r.doc_id: r for r in clean_lines(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [found[i].kept for i in (1, 2, 3, 4)] == [True, False, False, True]
    assert found[1].cleaned_text == good + "\n" and found[1].n_lines_removed == 2 and found[4].cleaned_text == good


@pytest.mark.parametrize("block", [1 << 20, 1])
def test_benchmark_text_is_found_in_place(spark, block):
    item = sentence(9, 14).replace("é", "e")
    text = "Before, " + item.upper().replace(" ", " - ", 3) + "! After"
    rows = [(1, text), (2, sentence(8, 50)), (3, None), (4, "only Short-Item here")]
    items = spark.createDataFrame([(7, item), (8, "short item"), (9, None), (7, item)], "item_id int, text string")
    found = {r.doc_id: r for r in find_benchmark_text(spark.createDataFrame(rows, "doc_id int, text string"), items, block_words=block).collect()}
    assert [found[i].n_hit for i in (2, 3, 4)] == [0, 0, 2] and found[4]["items"] == ["8"]
    assert found[1]["items"] == ["7"] and text[found[1].hits[0].start : found[1].hits[0].end].lower().replace(" - ", " ") == item.lower()


def test_short_answers_alone_remove_no_document(spark, tmp_path):
    question, item = "which town lies north of the lake", sentence(9, 14)
    items = [(1, "Yes"), (2, question), (3, "the old harbour"), (4, item), (5, "lake")]
    spark.createDataFrame(items, "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    texts = ["Yes, we sail today", "yes " * 12, f"See {item}.", f"{question}? The old harbour!", f"{question}, they asked", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    kept = corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in kept) == [0, 1, 4, 5]


def test_mix_comes_near_its_targets(spark):
    rows = [(i, sentence(i, 5 + i % 90), ["a", "b", "c", None][min(i % 7, 3)]) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mix_sources(docs).cache()
    total = mixed.agg(F.sum("size")).first()[0]
    by = mixed.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n"), F.sum("size").alias("s")).collect()
    assert abs(sum(r.t for r in by) - 1.5 * total) < 1 and all(r.t <= 2 * r.s + 1e-6 and abs(r.n - r.t) < 0.03 * r.t for r in by)
    again = mix_sources(docs.repartition(5))
    assert again.select("doc_id", "copies").exceptAll(mixed.select("doc_id", "copies")).count() == 0
    assert mixed.agg(F.min("copies"), F.max("copies")).first()[:] >= (0, 1) and mixed.where("copies > 2 or copies < 0").count() == 0


def test_planes_and_counts_match_the_tokenizer(spark, docs, tokenizer, tmp_path):
    from tokenizers import Tokenizer

    ids = np.random.default_rng(1).integers(0, 1 << 32, 5000, dtype=np.uint32)
    assert (unpack(*pack(ids, block=999)) == ids).all() and (unpack(*pack(ids, block=999), 2, 3) == ids[1998:2997]).all()
    encode = Tokenizer.from_file(tokenizer).encode
    want = sorted((str(d), encode(t, add_special_tokens=False).ids + [2]) for d, t in plain(docs))
    write_token_planes(docs, str(tmp_path / "planes"), tokenizer)
    found = read_token_planes(spark, str(tmp_path / "planes")).orderBy("start").collect()
    assert sorted((str(r.doc_id), r.ids) for r in found) == want
    assert [r.start for r in found] == [sum(x.n_tokens for x in found[:i]) for i in range(len(found))]
    assert all(r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes()) for r in found)
    for _ in range(2):
        counted = count_tokens(docs, tokenizer, cache=str(tmp_path / "cache")).collect()
        assert sorted((str(r.doc_id), r.n_tokens + 1) for r in counted) == [(d, len(i)) for d, i in want]
    assert spark.read.parquet(str(tmp_path / "cache")).count() == len({" ".join(t.split()) for _, t in plain(docs)})


def test_languages_and_votes_learn(spark):
    def word(r, letters):
        return "".join(r.choices(letters, k=r.randint(2, 7)))

    rows = []
    for i in range(300):
        r = random.Random(i)
        text = " ".join(word(r, ["abcde", "defgh"][i % 2]) for _ in range(40))
        rows.append((i, text if i % 3 else text.replace(" ", "%% "), ["xx", "yy"][i % 2], int(i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, label int")
    odd = spark.createDataFrame([(900, None, None, None), (901, "12 %", None, None)], docs.schema)
    model = fit_languages(docs.where("doc_id < 200").union(odd))
    found = {r.doc_id: r for r in identify_languages(docs.union(odd), model).collect()}
    assert np.mean([found[i].lang_pred == rows[i][2] for i in range(200, 300)]) > 0.95
    assert found[900].lang_pred == found[901].lang_pred == "und"
    votes = {r.doc_id: r for r in vote_quality(docs.union(odd), fit_votes(docs.where("doc_id < 200"))).collect()}
    assert np.mean([votes[i].predicted == rows[i][3] for i in range(200, 300)]) > 0.95 and 0 <= votes[900].score <= 1


def test_copies_take_no_place_in_the_language_sample(spark):
    few = [(f"wort{chr(97 + i % 26)}{chr(97 + i // 26)}", "xx") for i in range(60)]
    docs = spark.createDataFrame(few + [("kopie", "xx")] * 5000 + [("other text", "yy")], "text string, lang string")
    model = fit_languages(docs, documents=100)
    assert len(model.words.keys) == 63


def test_votes_tell_texts_apart_by_a_word(spark):
    # Made-up texts of one form: only the word in the middle says which are poor.
    rows = []
    for i in range(400):
        word = random.Random(i).choice([["nasty", "vile", "awful"], ["kindly", "fair", "lovely"]][i % 2])
        rows.append((i, f"{sentence(i, 20)} {word} {sentence(-i - 1, 20)}", i % 2))
    docs = spark.createDataFrame(rows, "doc_id long, text string, label int")
    votes = vote_quality(docs.where("doc_id >= 300"), fit_votes(docs.where("doc_id < 300")), threshold=0.5).collect()
    assert np.mean([v.predicted == v.label for v in votes]) > 0.95


def test_personal_data_and_its_repeats(spark):
    # All contact data here is made up for the test.
    text = "Call +1 (555) 010-9999 or mail jo.doe7@mail.example.com. Again: (555) 010-9999, ask for jo.doe7 at 10.0.0.300 or 10.0.0.3"
    docs = spark.createDataFrame([(i, text) for i in range(3)] + [(3, None), (4, "No data 12345678901 here")], "doc_id int, text string")
    found = {r.doc_id: r for r in find_personal_data(docs, fit_field(docs)).collect()}
    spans = [s.split(":") for s in found[0].spans.split(",")]
    assert {text[int(a) : int(b)] for _, a, b in spans} >= {"jo.doe7@mail.example.com", "+1 (555) 010-9999", "10.0.0.3", "(555) 010-9999", "jo.doe7"}
    assert (found[0].n_email, found[0].n_ip, found[0].n_card, found[0].n_phone) == (1, 1, 0, 1)
    assert found[3].spans == found[4].spans == ""


def test_names_of_letters_are_found_again_but_common_words_are_not(spark):
    # All contact data here is made up for the test.
    texts = ["Mail johnsmith@mail.example.com, then ask johnsmith.", "Mail support@mail.example.com for support."]
    texts += [f"We support number {i} with all we have" for i in range(8)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc_id: r.spans for r in find_personal_data(docs, fit_field(docs)).collect()}
    assert found[0] == "email:5:31,email:42:51" and found[1] == "email:5:29" and found[2] == ""


def test_the_field_is_fitted_to_all_texts(spark):
    # All contact data here is made up for the test.
    texts = [f"{i} mail user@mail.example.com" for i in range(11_990)] + [f"{i} ask the staff" for i in range(8)]
    texts += ["staff@mail.example.com is our staff", "johnsmith@mail.example.com is johnsmith"] + [f"{i} saw johnsmith" for i in range(7)]
    weights = fit_field(spark.createDataFrame([(t,) for t in texts], "text string"))
    # Without digits: 11,992 addresses and two names that stand alone, each count one higher.
    assert np.exp(weights.alone[0, 0]) == pytest.approx(11_993 / 11_999, rel=1e-9)
    # Three of every 5,000 different texts are 7.2 of 12,007.
    assert weights.common == {"staff"}


def test_empty_tables_give_empty_results(spark, docs, tokenizer, tmp_path):
    none = docs.where("false")
    benchmark = spark.createDataFrame([(1, "some item")], "item_id int, text string")
    write_token_planes(none, str(tmp_path / "none"), tokenizer)
    results = [
        clean_lines(none), find_benchmark_text(none, benchmark), mix_sources(none), count_tokens(none, tokenizer), similar_groups(none), remove_repeats(none),
        read_token_planes(spark, str(tmp_path / "none")), identify_languages(none, fit_languages(none)), find_personal_data(none, fit_field(none)),
        vote_quality(none, fit_votes(none.withColumn("label", F.lit(1)))),
    ]
    assert [r.count() for r in results] == [0] * len(results)
