"""Corpus operators against plain versions and library results, on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import tracemalloc
from collections import Counter
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faregate.llm import boilerplate, byte_bpe, decontamination, jobs, language, quality, records, repeats, simhash, token_counts, toxicity
from faregate.llm.components import connected
from faregate.llm.suffixes import suffix_array
from faregate.llm.texts import slices

TOKENIZERS = os.environ["TOKENIZER_DIR"]
ODD = [None, "", " ", "a", "  two  spaces ", "line\nline\n\nline", "Ünï çödé 日本 👍🏽 'll it's", "x" * 30_000, "<|endoftext|> ▁ <s>", "tab\tand\r\nend", "same text", "same text"]
RAW = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, **columns):
    """Rows with an extra column named like outputs, a repeated id and a missing one."""
    rows = [(None if i == 3 else i // 2 * 2 if i == 5 else i, t, "en", None if i == 2 else "s", len(t or "")) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, RAW).withColumns({"n_tokens": F.lit("x"), "Kept": F.lit("x"), "component_id": F.lit("x"), "spans": F.lit(1)})


def random_texts(seed: int, words: list[str], n: int, longest: int) -> list[str]:
    pick = random.Random(seed)
    return [" ".join(pick.choices(words, k=pick.randrange(longest))) for _ in range(n)]


def test_token_counts_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    file = f"{TOKENIZERS}/piece_bpe_32k.model"
    model = SentencePieceProcessor(model_file=file)
    rows = token_counts.count_tokens(documents(spark, ODD), file).collect()
    assert sorted((r.text or "", r.n_tokens) for r in rows) == sorted((t or "", len(model.encode(t or ""))) for t in ODD)


def test_byte_bpe_equals_the_library_and_round_trips(spark):
    import tiktoken

    file = f"{TOKENIZERS}/byte_bpe_50k.tiktoken"
    exact = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(file), special_tokens={})
    docs = documents(spark, ODD)
    for offsets in (True, False):
        rows = byte_bpe.decode(byte_bpe.encode(docs, file, offsets=offsets), file).collect()
        for r in rows:
            assert r.token_ids == exact.encode_ordinary(r.text or "")
            assert bytes(r.decoded) == (r.text or "").encode()
            if offsets and r.text:
                assert r.token_starts[0] == 0 and r.token_ends[-1] == len(r.text)


def test_byte_token_job_covers_the_offsets(spark, scratch):
    from tokenizers import Tokenizer

    exact = Tokenizer.from_str(byte_bpe.build_tokenizer(byte_bpe.read_ranks(f"{TOKENIZERS}/byte_bpe_50k.tiktoken")).to_str())
    texts = ODD + random_texts(8, ["word", "Ünï", "日本", "👍🏽", "it's", "\n", " ", "x1,", "ça!"], 40, 30)
    documents(spark, texts).withColumn("doc_id", F.monotonically_increasing_id()).write.parquet(f"{scratch}/documents.parquet")
    text_of = {r.doc_id: r.text or "" for r in jobs.table(spark, scratch, "documents").collect()}
    digest = lambda numbers: hashlib.sha256(" ".join(map(str, numbers)).encode()).hexdigest()
    for r in jobs.byte_tokens(spark, scratch, TOKENIZERS).collect():
        offsets = exact.encode(text_of[r.doc_id], add_special_tokens=False).offsets
        assert (r.starts_sha256, r.ends_sha256) == (digest(a for a, _ in offsets), digest(b for _, b in offsets))


def test_decoding_many_tokens_takes_little_memory():
    """Made-up ids: a million tokens of four bytes, in rows of a thousand."""
    joined, start, size = np.frombuffer(b"word", np.uint8), np.zeros(1, np.int64), np.full(1, 4)
    ids = pa.ListArray.from_arrays(pa.array(range(0, 1_000_001, 1000), pa.int32()), pa.array(np.zeros(1_000_000, np.int32)))
    batch = pa.RecordBatch.from_arrays([ids], names=["token_ids"])
    tracemalloc.start()
    try:
        for part in slices(batch, 0, byte_bpe.DECODED_AT_ONCE):
            found = byte_bpe.decode_ids(SimpleNamespace(value=(joined, start, size)), part.column(0))[0]
            assert found[0].as_py() == b"word" * 1000
        assert tracemalloc.get_traced_memory()[1] < 30 << 20
    finally:
        tracemalloc.stop()


def test_records_round_trip_in_order(spark, scratch):
    from tokenizers import Tokenizer

    file = f"{TOKENIZERS}/word_bpe_49k.json"
    exact = Tokenizer.from_file(file)
    index = records.write_tokens(documents(spark, ODD), file, f"{scratch}/records", end_id=1)
    rows = records.read_tokens(index.orderBy(F.desc("start")), f"{scratch}/records").collect()
    assert sorted(bytes(r.ids) for r in rows) == sorted(np.array(exact.encode(t or "", add_special_tokens=False).ids + [1], "<u4").tobytes() for t in ODD)
    rows.sort(key=lambda r: r.start)
    assert [r.start for r in rows] == [0, *itertools.accumulate(r.n_tokens for r in rows)][:-1]
    ids = [r.id for r in rows]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))


def test_records_have_the_tokenizers_ids_for_letters_that_change_with_case(spark, scratch):
    """Made-up texts. The lower case of "İ" is a letter and an accent, which is a word's end of its own."""
    from tokenizers import Tokenizer

    texts = ["İstanbul ŁÓDŹ", "İ, Łódź, aİ. b,c. d_, ''.", "l'été, À. ½, x5. 's, end."]
    exact = Tokenizer.from_file(f"{TOKENIZERS}/word_bpe_49k.json")
    index = records.write_tokens(documents(spark, texts), f"{TOKENIZERS}/word_bpe_49k.json", f"{scratch}/records", end_id=1)
    written = [np.frombuffer(r.ids, "<u4").tolist() for r in records.read_tokens(index, f"{scratch}/records").collect()]
    assert sorted(written) == sorted(exact.encode(t, add_special_tokens=False).ids + [1] for t in texts)


def test_a_damaged_record_is_noticed():
    record = records.frame(b"12345678")
    assert records.unframe(record) == b"12345678"
    with pytest.raises(ValueError, match="damaged"):
        records.unframe(record[:-5] + b"x" + record[-4:])


def test_boilerplate_lines_go_and_others_stay(spark):
    texts = [f"menu \nown line {i}\n" + ("rare" if i < 3 else "") for i in range(40)] + [None, ""]
    rows = boilerplate.drop_boilerplate(documents(spark, texts), max_ratio=0.1, min_pages=4).collect()
    assert sorted(r.text for r in rows if r.text is not None and r.source) == sorted([t.removeprefix("menu \n") for i, t in enumerate(texts) if t is not None and i != 2])
    assert Counter(r.lines_removed for r in rows) == {1: 39, 0: 3}  # the only page without a source keeps its lines


@pytest.mark.parametrize("pages", [4, 10, 50])
def test_small_sites_lose_their_menu_too(spark, pages):
    shared = max(2, pages // 10)  # on a tenth of the pages or on two: not boilerplate
    texts = ["menu\n" + "shared\n" * (i < shared) + f"own line {i}" for i in range(pages)]
    docs = spark.createDataFrame([(t, "s") for t in texts], "text string, source string")
    assert sorted(r.text for r in boilerplate.drop_boilerplate(docs).collect()) == sorted(t.removeprefix("menu\n") for t in texts)


def test_suffix_arrays_are_sorted():
    pick = random.Random(1)
    for _ in range(50):
        symbols = np.array(pick.choices(range(3), k=pick.randrange(1, 60)))
        order, place = suffix_array(symbols, 5)
        assert order.tolist() == sorted(range(len(symbols)), key=lambda i: symbols[i:].tolist())
        assert place[order].tolist() == list(range(len(symbols)))


@pytest.mark.parametrize("compared", [4096, 2])
def test_repeats_equal_a_count_of_all_windows(spark, monkeypatch, compared):
    monkeypatch.setattr(repeats, "COMPARED", compared)  # 2: nearly all windows are counted one by one
    pick = random.Random(3)
    parts = ["".join(pick.choices("abcdé \n", k=n)) for n in (150, 300, 450, 900)]
    texts = ["".join(pick.choices(parts, k=pick.randrange(1, 5)))[pick.randrange(200) :] for _ in range(30)] + ["ab" * 500, *ODD]
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + 400] for t in raw for i in range(len(t) - 399))

    def left(t: bytes) -> bytes:
        gone = {j for i in range(len(t) - 399) if seen[t[i : i + 400]] > 1 for j in range(i, i + 400)}
        return bytes(b for i, b in enumerate(t) if i not in gone)

    rows = repeats.remove_repeats(documents(spark, texts)).collect()
    assert sorted(bytes(r.kept or b"") for r in rows) == sorted(map(left, raw))
    assert all(sum(s.end - s.start for s in r.removed) == len((r.text or "").encode()) - len(r.kept or b"") for r in rows)


def test_benchmark_phrases_equal_a_plain_search(spark):
    texts = random_texts(5, ["a", "B", "c", "é", "1", "!"], 40, 60) + ODD
    items = [(str(i), t) for i, t in enumerate(random_texts(6, ["a", "b", "C", "é"], 12, 7))] + [(None, "c c c"), ("n", None)]
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    phrases = {(i, tuple(w[k : k + 3])) for i, t in items for w in [words(t)] for k in range(max(1, len(w) - 2) if w else 0)}

    def plain(t):
        w, hit, found = words(t), set(), set()
        for i, p in phrases:
            for k in range(len(w) - len(p) + 1):
                if tuple(w[k : k + len(p)]) == p:
                    hit.update(range(k, k + len(p)))
                    found |= {i} - {None}
        return t or "", len(w), len(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id string, text string")
    rows = decontamination.find_benchmark(documents(spark, texts), benchmark, window=3).collect()
    assert sorted((r.text or "", r.n_words, r.n_hit, r["items"]) for r in rows) == sorted(map(plain, texts))
    assert all(sum(len(words(r.text[s.start : s.end])) for s in r.spans) == r.n_hit for r in rows)


@pytest.mark.parametrize(("paired", "distance"), [(50, 2), (2, 2), (50, 1), (2, 1)])
def test_simhash_groups_equal_all_pairs(spark, monkeypatch, paired, distance):
    monkeypatch.setattr(simhash, "PAIRED", paired)
    pick = random.Random(9)
    prints = [pick.getrandbits(64) for _ in range(40)]
    for _ in range(160):
        prints.append(pick.choice(prints) ^ sum({1 << pick.randrange(64) for _ in range(pick.randrange(4))}))
    root = list(range(len(prints)))
    for a, b in itertools.combinations(range(len(prints)), 2):
        if (prints[a] ^ prints[b]).bit_count() <= distance:
            old, new = max(root[a], root[b]), min(root[a], root[b])
            root = [new if r == old else r for r in root]
    df = spark.createDataFrame([(i, p - (p >> 63 << 64)) for i, p in enumerate(prints)], "doc_id long, fingerprint long")
    found = {r.doc_id: r.component_id for r in simhash.near_duplicates(df, distance=distance).collect()}
    assert [found[i] for i in range(len(prints))] == root


def test_long_chains_are_one_component(spark):
    links = spark.range(1, 200).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in connected(links).collect()} == {(i, 0) for i in range(1, 200)}


def test_one_near_duplicate_stays(spark):
    rows = simhash.keep_one(documents(spark, ODD)).collect()
    assert Counter(r.text or "" for r in rows if (r.text or "").strip() in ("", "same text")) == {"": 1, "same text": 1}
    assert rows[0].asDict().keys() == documents(spark, ODD).first().asDict().keys()


def test_languages_are_told_apart(spark):
    english, german = "the house and the garden of this town", "das haus und der garten dieser stadt"
    labelled = spark.createDataFrame([(english, "en"), (german, "de"), (None, "fr"), ("ohne", None)], "text string, lang string")
    profiles = language.learn_profiles(labelled)
    found = {r.text: (r.lang_pred, r.lang_score) for r in language.identify(documents(spark, ["this garden", "der stadt haus", "12 !", None]), profiles).collect()}
    assert [found[t][0] for t in ("this garden", "der stadt haus", "12 !", None)] == ["en", "de", "und", "und"]
    assert {r.lang_pred for r in language.identify(documents(spark, ["text"]), {}).collect()} == {"und"}


def test_rare_languages_keep_their_profile(spark):
    labelled = spark.range(3000).select(F.lit("the house and the garden").alias("text"), F.lit("en").alias("lang"))
    rare = spark.createDataFrame([("das haus und der garten", "de"), ("la maison et le jardin", "fr")], "text string, lang string")
    profiles = language.learn_profiles(labelled.union(rare), sample_rows=20)
    assert profiles.keys() == {"de", "en", "fr"}
    assert profiles["de"] == language.learn_profiles(rare)["de"]


def test_quality_cascade_order_doesnt_change_verdicts(spark):
    good = " ".join(f"word{i} text{i}" for i in range(40))
    texts = [good, good.upper(), good.replace(" ", " ### "), "short", *ODD]
    docs = documents(spark, texts)
    cascade = quality.plan_cascade(docs)
    assert set(cascade) == set(quality.RULES)
    verdict = lambda rules: sorted((r.text or "", r.kept) for r in quality.judge(docs, rules).collect())
    assert verdict(cascade) == verdict(cascade[::-1])
    assert [t for t, kept in verdict(cascade) if kept] == [good]


def test_neutral_mentions_are_not_toxic(spark):
    """Made-up labelled sentences in which one group is named only in toxic ones."""
    rows = [(f"you {x} muslims are idiots", 1) for x in "abcdefgh"] + [(f"the {x} garden is green", 0) for x in "abcdefgh"]
    labelled = spark.createDataFrame([(i, *r) for i, r in enumerate([*rows, (None, 1), ("text", None)])], "doc_id long, text string, toxic int")
    neutral = documents(spark, ["muslims green garden", "idiots", None, ""])
    scores = lambda fairness: {r.text: r.toxicity for r in toxicity.score(neutral, toxicity.train(labelled, labelled, fairness=fairness)).collect()}
    plain, fair = scores(0.0), scores(50.0)
    assert fair["muslims green garden"] < plain["muslims green garden"]
    assert fair["idiots"] > 0.5 and all(0 <= s <= 1 for s in fair.values())


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], RAW)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert boilerplate.drop_boilerplate(empty).count() == repeats.remove_repeats(empty).count() == simhash.keep_one(empty).count() == 0
    assert decontamination.find_benchmark(empty, benchmark).count() == quality.judge(empty, quality.plan_cascade(empty)).count() == 0
    assert language.identify(empty, language.learn_profiles(empty)).count() == 0
    assert toxicity.score(empty, toxicity.train(empty, empty.withColumn("toxic", F.lit(1)))).count() == 0


def test_pipeline_stages_keep_the_columns(spark, scratch):
    english = [f"the {a} house and the {b} garden of this town number {a}{b}" for a in "abcdef" for b in "uvwxyz"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate([*english, "12 34", None, "question one is about rivers"])], RAW)
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, "question one is about rivers")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    assert rows and all(r.token_ids for r in rows)
    assert not {"12 34", None, "question one is about rivers"} & {r.text for r in rows}


def test_texts_in_unknown_languages_go(spark):
    """Made-up labelled sentences, and texts that are in neither of their languages."""
    english = "all people are born free and equal in dignity and rights and they should act towards one another in a spirit of brotherhood because the law of the land is the same for them"
    german = "alle menschen sind frei und gleich an würde und rechten geboren und sie sollen einander im geist der brüderlichkeit begegnen weil das gesetz des landes für sie das gleiche ist"
    foreign = ["wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw", "bütün insanlar hür haysiyet ve haklar bakımından eşit doğarlar", "xqzvkj wpfyq jjxkz qvwzx kpqjy zzxqv"]
    short = ["the people", "das gesetz", "free and equal", "alle menschen"]
    texts = [(english, "en"), (german, "de")] * 20 + [(t, None) for t in foreign + short]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t)) for i, (t, lang) in enumerate(texts)], RAW)
    found = {r.text: r.lang for r in corpus_pipeline.identify_language(spark, docs, "").collect()}
    assert found == {english: "en", german: "de", "the people": "en", "das gesetz": "de", "free and equal": "en", "alle menschen": "de"}


def test_toxicity_of_held_out_texts(spark, data_dir):
    """Of few labelled texts, most toxic ones are found by words that others share, and no clean one."""
    folder = f"{data_dir}/sf0.01"
    found = jobs.toxicity_scores(spark, folder).where("held_out").join(jobs.table(spark, folder, "labels"), "doc_id").collect()
    caught = [r.toxic for r in found if r.predicted]
    assert all(caught) and len(caught) >= 0.6 * sum(r.toxic for r in found)
