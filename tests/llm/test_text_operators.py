"""Text operators against brute force, exact round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from hirelens.llm import byte_bpe, decontamination, exact_dedup, frames, language_id, language_model, ngram_join, pii
from hirelens.llm import substring_dedup, token_counts, toxicity, word_hashes

RANDOM = random.Random(7)
WORDS = ["".join(RANDOM.choice("abcdefghij") for _ in range(RANDOM.randint(2, 8))) for _ in range(900)]


def prose(n: int) -> str:
    return " ".join(RANDOM.choice(WORDS) + ("." if i % 9 == 8 else "") for i in range(n))


LONG, BASE, PASSAGE = prose(3000), prose(120), ". " + prose(63) + ". "
ROWS = [(1, None), (2, ""), (3, "  \n\t"), (4, "Short text"), (5, LONG), (6, LONG), (7, LONG[:-1] + "x"),
        (8, BASE), (9, BASE.replace(BASE.split()[60], "changed")), (10, BASE.upper()), (11, "naïve  café 漢字\r\n\x1c'll"),
        (12, prose(50) + PASSAGE + prose(40)), (13, prose(30) + PASSAGE + prose(60)), (14, "Short text"),
        (14, "Short text"), (None, "no id")]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd rows with further columns whose names the operators use themselves."""
    frame = spark.createDataFrame(ROWS, "doc_id long, text string")
    return frame.withColumn("n", F.lit("x")).withColumn("kept", F.lit(None).cast("string")).withColumn("lang", F.lit("en"))


def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def words_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("digest", [F.xxhash64, F.length])
def test_exact_duplicates_even_when_digests_clash(docs, digest):
    texts = [(i, t or "") for i, t in ROWS]
    want = {(i, max((j for j, u in texts if u == t and j is not None), default=None), sum(u == t for _, u in texts),
             hashlib.sha256(t.encode()).hexdigest()) for i, t in texts}
    own = (lambda c: digest(c).cast("long"))
    got = exact_dedup.exact_duplicates(docs, own).collect()
    assert len(got) == len(ROWS)
    assert {(r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got} == want
    assert all(r.kept == (r.doc_id == r.keep_id) for r in got)


def test_encoding_equals_the_library_and_decodes_to_the_text(docs):
    table = byte_bpe.read_ranks(ranks())
    got = byte_bpe.decode(byte_bpe.encode(docs, ranks()), ranks()).collect()
    want = sorted((str(i), tuple(byte_bpe._encoder(table)(t or "")), (t or "").encode()) for i, t in ROWS)
    assert sorted((str(r.doc_id), tuple(np.frombuffer(r.token_ids, "<u4").tolist()), bytes(r.decoded)) for r in got) == want


def test_words_are_cut_without_python_strings_where_no_token_crosses():
    encode = byte_bpe._encoder(byte_bpe.read_ranks(ranks()))
    signs = [" ", " ", "  ", "\n", "\x1c", "\u00a0", "\u3000", "\u2014", "a", "'s", "7", "!", "é", "漢", ""]
    texts = ["".join(RANDOM.choices(signs, k=9)) for _ in range(2000)] + ["two  words", " ", ""]
    words, begins = byte_bpe.split_words(pa.array(["left out", *texts])[1:])
    for text, a, b in zip(texts, begins, begins[1:]):
        own = [word.decode() for word in words[a:b].to_pylist()]
        assert "".join(own) == text
        assert [i for word in own for i in encode(word)] == encode(text)
    assert words[begins[-4]:begins[-3]].to_pylist() == [b"two ", b" words"]


def test_token_counts_of_texts_and_of_every_prefix(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(words_file())
    size = lambda text: len(tokenizer.encode(text, add_special_tokens=False))
    for row in token_counts.token_counts(docs.where("doc_id is not null"), words_file(), limit=100).collect():
        text = dict(ROWS)[row.doc_id] or ""
        assert (row.n_tokens, row.n_bytes) == (size(text), len(text.encode()))
        assert size(text[:row.fit_chars]) <= 100 and (row.over_limit or row.fit_chars == len(text))
    for row in token_counts.prefix_counts(docs.where("doc_id in (4, 8, 11)"), words_file()).collect():
        text = dict(ROWS)[row.doc_id]
        assert row.counts == [size(text[:i]) for i in range(len(text) + 1)]


def test_prefixes_of_a_long_word_are_counted_in_bounded_memory():
    with open(words_file(), encoding="utf-8") as f:
        counter = token_counts.WordCounter(f.read())
    size = lambda text: len(counter.tokenizer.encode(text, add_special_tokens=False))
    # Made-up pieces: contractions, combining marks, a marker of the tokenizer, other scripts.
    parts = [*WORDS[:20], "'ll", "'", "e\u0301", "\u0323", "漢字", "हिन्दी", "<|endoftext|>", "==", "7", "İ"]
    for _ in range(20):
        word = "".join(RANDOM.choice(parts) for _ in range(25))
        assert counter.inside(word).tolist() == [size(word[:i]) for i in range(len(word) + 1)]
    tracemalloc.start()
    counts = counter.inside("".join(RANDOM.choice(WORDS) for _ in range(5000)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) > 20_000 and peak < 50_000_000


def test_word_sequences_are_made_for_few_texts_at_a_time():
    texts = [prose(20_000) for _ in range(4)] * 10 + ["", "short"]
    batch = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], ["doc_id", "text"])
    parts = list(ngram_join._parts([batch, batch[:0]]))
    assert [i for part in parts for i in part["doc_id"].to_pylist()] == list(range(len(texts)))
    assert max(sum(map(len, part["text"].to_pylist())) for part in parts) < 1_000_000 + len(max(texts, key=len))


def test_words_are_hashed_in_little_memory_whatever_the_cuts(monkeypatch):
    text = " ".join(f"{w} {i} km, then Anna {w}." for i, w in enumerate(WORDS * 40))
    found, peaks = [], []
    for size in (word_hashes.HASHED, 1 << 12):
        for module in (word_hashes, decontamination):
            monkeypatch.setattr(module, "HASHED", size)
        tracemalloc.start()
        words, template = word_hashes.hash_words([text])[0], decontamination.templates([text])
        peaks.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        found.append((words.tolist(), template.words.tolist(), template.values.tolist()))
    assert found[0] == found[1] and len(text) > 900_000 and peaks[0] < 40_000_000


def test_similar_documents_equal_brute_force(spark, docs):
    copies = []
    for i in range(40):
        words = BASE.split()
        for _ in range(i % 9):
            words[RANDOM.randrange(len(words))] = RANDOM.choice(WORDS)
        copies.append((100 + i, " ".join(words)))
    rows = [(i, t) for i, t in {*ROWS, *copies} if i is not None]
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        sets[i] = {tuple(w[k:k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    label = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) > 0:
                    label[a] = label[b] = min(label[a], label[b])
    got = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}


def test_repeated_passages_are_found_and_cut(docs):
    found = substring_dedup.repeated_passages(docs.where("doc_id in (12, 13)"))
    row, = found.collect()
    text = dict(ROWS)[13]
    assert (row.doc_id, row.kept_doc_id) == (13, 12) and text[row.start:row.end].strip() in PASSAGE
    cut = {r.doc_id: r.text for r in substring_dedup.without_passages(docs.where("doc_id in (12, 13)"), found).collect()}
    assert cut == {12: dict(ROWS)[12], 13: text[:row.start] + text[row.end:]}


def test_benchmark_items_with_other_numbers_and_names(spark):
    item = "A train leaves at 30 km per hour and then Mary walks 30 km to meet the train before noon today."
    other = item.replace("30", "45").replace("Mary", "Tom")
    torn = other.replace("walks 45", "walks 7")
    rows = [(1, "Before. " + item), (2, prose(30) + ". " + other), (3, torn), (4, prose(80)), (5, None)]
    got = decontamination.contaminated_documents(
        spark.createDataFrame(rows, "doc_id long, text string"),
        spark.createDataFrame([(1, item), (2, None), (3, "too short")], "item_id long, text string"), share=0.95)
    assert {(r.doc_id, r.item_id, r.changed) for r in got.collect()} == {(1, 1, False), (2, 1, True)}


def test_personal_data_and_revealing_terms(spark):
    # Made-up addresses and numbers; the card number is a public test number.
    rows = [(i, f"{prose(12)} falconer {RANDOM.choice(WORDS)} jo@mail.example {prose(12)}") for i in range(6)]
    rows += [(i, prose(40)) for i in range(10, 40)]
    rows += [(50, "é 10.0.0.255 and 1.2.3.256, 4111 1111 1111 1111; +1 (555) 010-9999!"), (51, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = pii.find_personal_data(docs, pii.disclosing_terms(docs)).collect()
    by_id = {r.doc_id: r for r in found}
    assert all([t.value for t in by_id[i].term] == ["falconer"] for i in range(6))
    odd = by_id[50]
    assert [[s.value for s in odd[k]] for k in pii.KINDS] == [
        [], ["10.0.0.255"], ["4111 1111 1111 1111"], ["+1 (555) 010-9999"]]
    assert all(odd.text[s.start:s.end] == s.value for k in pii.KINDS for s in odd[k])
    clean = {r.doc_id: r.text for r in pii.sanitised(pii.find_personal_data(docs, pii.disclosing_terms(docs))).collect()}
    assert "[email]" in clean[0] and "falconer" not in clean[0] and clean[50].startswith("é [ip] and 1.2.3.256, [card]")


def test_terms_that_reveal_are_found_in_few_texts_and_among_copies(spark):
    # Made-up addresses.
    texts = [f"{prose(12)} falconer jo@mail.example {prose(12)}" for _ in range(3)] * 20
    texts += [f"{prose(12)} kestrel al@mail.example {prose(12)}" for _ in range(2)] + [prose(40) for _ in range(200)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {(r.entity, r.term) for r in pii.disclosing_terms(docs).collect()}
    assert got == {("jo@mail.example", "falconer"), ("al@mail.example", "kestrel")}


def test_languages_of_mixed_text(spark):
    english, german = "the cat and the other thing with that ", "der hund und die andere sache nicht auch "
    rows = [(i, text * 5, lang) for i in range(6) for text, lang in ((english, "en"), (german, "de"))]
    model = language_id.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = spark.createDataFrame([(1, english), (2, german * 2 + english), (3, None), (4, "123 !"),
                                   (5, "“7” — 8… 😀")], "doc_id long, text string")
    got = {r.doc_id: r for r in language_id.identify_languages(texts, model).collect()}
    assert [got[i].lang_pred for i in (1, 2, 3, 4, 5)] == ["en", "de", "und", "und", "und"]
    assert [s.split(":")[0] for s in got[2].spans] == ["de", "en"]


def test_language_model_prefers_what_it_has_seen(docs):
    model = language_model.learn_language_model(docs, head_size=50)
    got = {r.doc_id: r for r in language_model.score_texts(docs, model).collect()}
    counts: dict[bytes, int] = {}
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in ROWS}
    for i, t in ROWS:
        for token in [*(t or "").encode().lower().split(), b"\n"]:
            counts[token] = counts.get(token, 0) + 1
    size = sum(counts.values()) + len(counts) + 1
    for i, own in tokens.items():
        assert got[i].n_known == got[i].n_tokens == len(own)
        assert got[i].base_score == pytest.approx(sum(np.log10((counts[t] + 1) / size) for t in own))
    assert got[5].score > got[5].base_score


def test_count_filter_grows_with_its_entries(spark):
    seen = spark.createDataFrame([(i, " ".join(f"w{i}x{j}" for j in range(2000)) + " twice twice") for i in range(60)],
                                 "doc_id long, text string")
    model = language_model.learn_language_model(seen, head_size=1, most_bits=1 << 19)
    tokens = lambda name: language_model._tokens([" ".join(f"{name}{i}x{j}" for i in range(10) for j in range(2000))])[0][:-1]
    known, unseen = model.filter.levels([tokens("w"), tokens("unseen")])
    assert (known >= 1).all()
    assert (unseen > 0).mean() < 0.02


def test_each_block_of_the_count_filter_is_read_once(docs):
    class Block:
        """Stands for a broadcast bitmap and counts how often it is read."""
        reads = 0

        def __init__(self, bits):
            self.bits = bits

        @property
        def value(self):
            self.reads += 1
            return self.bits

    small = language_model.learn_language_model(docs, head_size=50, bits_per_entry=900, most_bits=1 << 20)
    whole = language_model.learn_language_model(docs, head_size=50, bits_per_entry=900)
    assert len(small.filter.blocks) > 2 and len(whole.filter.blocks) == 1
    blocks = [Block(b.value) for b in small.filter.blocks]
    grams = [language_model._pairs(*language_model._tokens([t or ""])) for _, t in ROWS]
    levels = language_model.CountFilter(blocks, small.filter.block_segments, small.filter.segments).levels(grams)
    assert all((found >= 1).all() for found in levels)
    assert [b.reads for b in blocks] == [1] * len(blocks)
    scores = [sorted((str(r.doc_id), r.n_tokens, r.base_score, r.score)
                     for r in language_model.score_texts(docs, model, size).collect())
              for model, size in ((small, 1), (small, 1 << 23), (whole, 1 << 23))]
    assert scores[0] == scores[1] == scores[2]


def test_language_model_knows_pairs_seen_once(spark):
    words = WORDS[:60]
    rows = [(1, " ".join(words)), (2, " ".join(words[::-1][::2] + words[::2]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = language_model.learn_language_model(docs.where("doc_id = 1"))
    tokens, begins = language_model._tokens([rows[0][1]])
    assert (model.filter.levels([language_model._pairs(tokens, begins)])[0] >= 1).all()
    got = {r.doc_id: r.score for r in language_model.score_texts(docs, model).collect()}
    assert got[1] > got[2]


def test_toxicity_grammar_and_learned_stems(spark):
    # "grobnik" is a made-up insult.
    rows = [(i, f"{prose(20)} you grobnik {prose(20)}" if i % 4 == 0 else prose(40)) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 4 == 0).cast("int").alias("toxic"))
    model = toxicity.learn_toxicity(docs, labels)
    plain, denied, told = (model.weight(t) for t in ("you grobnik", "you are not a grobnik", "they said grobnik"))
    assert plain > denied > 0 and plain > told > 0 and model.weight("a calm text") == 0
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, model).where("doc_id >= 150").collect()}
    assert got == {i: int(i % 4 == 0) for i in got}


def test_cleaning_keeps_other_texts_with_the_same_or_no_id(spark, tmp_path):
    item, first, second, third = prose(30), prose(120), prose(120), prose(120)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    near = " ".join([*first.split()[:60], "changed", *first.split()[61:]])
    rows = [(1, first), (None, first), (None, near), (None, second), (None, second), (2, third), (2, prose(90)),
            (2, f"{prose(20)}. {item}"), (None, item), (3, None), (None, "alone")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("more", F.lit(1))
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.drop_contaminated):
        docs = frames.stored(stage(spark, docs, str(tmp_path)), "cleaned")
    want = [rows[i] for i in (0, 3, 5, 6, 9, 10)]
    assert sorted(map(str, want)) == sorted(str((r.doc_id, r.text)) for r in docs.collect())


def test_tokens_need_one_python_worker_a_task(spark, docs):
    tokens = corpus_pipeline.tokenize(spark, docs, "")
    assert tokens._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert dict(tokens.select("doc_id", "text").collect()) == {r.doc_id: r.text or "" for r in docs.collect()}


def test_stems_leave_in_frames_of_few_texts():
    texts = [" ".join(WORDS[i:i + 500]) for i in range(300)]
    whole = pd.DataFrame({"text": texts, "toxic": [i % 2 for i in range(300)]})
    found = list(toxicity.stems_of([whole]))
    assert len(found) > 1 and pd.concat(found)["toxic"].tolist() == whole["toxic"].tolist()
    assert all(set(text.split()) <= set(stems) for text, stems in zip(texts, pd.concat(found)["stems"]))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels, items = (spark.createDataFrame([], s) for s in ("doc_id long, toxic int", "item_id long, text string"))
    model = language_model.learn_language_model(none)
    for result in (exact_dedup.exact_duplicates(none), byte_bpe.encode(none, ranks()), ngram_join.similar_documents(none),
                   substring_dedup.repeated_passages(none), pii.find_personal_data(none, pii.disclosing_terms(none)),
                   language_id.identify_languages(none, language_id.learn_languages(none)),
                   language_model.score_texts(none, model), token_counts.token_counts(none, words_file()),
                   toxicity.toxicity_scores(none, toxicity.learn_toxicity(none, labels)),
                   decontamination.contaminated_documents(none, items)):
        assert result.count() == 0


def test_a_threat_counts_whoever_is_named_first():
    """Made-up threats: somebody must be threatened, and a negated or reported threat weighs less."""
    weight = toxicity.ToxicityModel({}).weight
    for text in ("i will kill you", "i am going to hurt him", "we will strangle you all", "you deserve it and i punish you"):
        assert weight(text) >= 1.5
    assert 0 < weight("i will not kill you") < weight("he said i will kill you") < 1.5
    assert weight("kill the process that hangs") == weight("shoot. you") == weight("") == 0


def test_more_languages_than_a_byte_can_number(spark):
    """Made-up languages of two words each."""
    words = {f"l{i:03}": f"{WORDS[2 * i]}{i} {WORDS[2 * i + 1]}q " for i in range(140)}
    docs = spark.createDataFrame([(i, text * 10, lang) for i, (lang, text) in enumerate(words.items())],
                                 "doc_id long, text string, lang string")
    got = language_id.identify_languages(docs, language_id.learn_languages(docs))
    assert {r.doc_id: r.lang_pred for r in got.collect()} == dict(enumerate(words))


def test_parts_of_a_benchmark_item_count_only_at_one_place(spark):
    item = prose(40)
    words = item.split()
    first, second = " ".join(words[:20]), " ".join(words[20:])
    rows = [(1, f"{second} {prose(5000)} {first}"), (2, f"{second} {first}"), (3, f"{prose(50)} {first} {prose(8)} {second}"),
            (4, f"{first} {prose(300)} {item} {prose(300)} {second}")]
    got = decontamination.contaminated_documents(spark.createDataFrame(rows, "doc_id long, text string"),
                                                 spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert {r.doc_id: r.covered for r in got.collect()} == {3: 1.0, 4: 1.0}


@pytest.mark.parametrize("item, names", [
    ("Поезд выходит утром и потом Мария идёт на станцию а вечером Мария едет домой на поезде.", ("Мария", "Сергей")),
    ("Το τρένο φεύγει το πρωί και μετά Μαρία πηγαίνει στο σταθμό ενώ το βράδυ Μαρία γυρίζει στο σπίτι.", ("Μαρία", "Ρένα"))])
def test_names_in_other_scripts_are_placeholders(spark, item, names):
    docs = spark.createDataFrame([(1, item.replace(*names)), (2, item.replace(names[0], names[1], 1)), (3, item.upper())],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    got = decontamination.contaminated_documents(docs, items, share=0.95)
    assert {(r.doc_id, r.changed) for r in got.collect()} == {(1, True)}


def test_passages_without_spaces_are_found(spark):
    """Made-up sentences of random characters."""
    sentences = lambda n: "".join("".join(RANDOM.choice("天地人日月山水火木金土大小中上下") for _ in range(9)) + "。" for _ in range(n))
    passage = sentences(12)
    rows = [(1, sentences(30) + passage + sentences(5)), (2, sentences(10) + passage + sentences(20)), (3, sentences(60))]
    row, = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert (row.doc_id, row.kept_doc_id, rows[1][1][row.start:row.end]) == (2, 1, passage)


def test_a_line_that_most_texts_share_and_rare_repeats(spark):
    line, rare = " ".join(WORDS[:25]) + ".", " ".join(WORDS[30:55]) + "."
    rows = [(i, f"{line}\n{prose(32)}.\n{rare if i in (70, 900) else prose(25)}") for i in range(1200)]
    got = substring_dedup.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    want = {(i, 0, len(line), 0) for i in range(1, 1200)} | {(900, rows[900][1].index(rare) - 1, len(rows[900][1]), 70)}
    assert {(r.doc_id, r.start, r.end, r.kept_doc_id) for r in got} == want


@pytest.mark.parametrize("size", [20, 4000])
def test_one_text_or_one_copied_passage_is_no_evidence(spark, size):
    # Made-up addresses.
    passage = f"{prose(8)} osprey ed@mail.example {prose(20)}"
    texts = [f"{prose(12)} kestrel{i} jo{i}@mail.example {prose(12)}" for i in range(5)]
    texts += [f"{prose(9)} falconer al@mail.example {prose(12)}" for _ in range(3)]
    texts += [f"{prose(30)}. {' '.join(WORDS[:20])} {passage} {prose(9)}" for _ in range(4)]
    texts += [prose(40) for _ in range(size)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.entity, r.term) for r in pii.disclosing_terms(docs, threshold=0.6 if size < 100 else 0.65).collect()}
    assert ("al@mail.example", "falconer") in found and not [t for _, t in found if t.startswith(("kestrel", "osprey"))]


def test_places_in_a_text_with_very_many_matches(spark):
    # Made-up addresses.
    text = " ".join(f"{RANDOM.choice(WORDS)} é{i}@{RANDOM.choice(WORDS)}.example" for i in range(20_000))
    docs = spark.createDataFrame([(1, text)], "doc_id long, text string")
    spans, = docs.select(pii.pattern_spans(F.col("text"))["email"].alias("email")).collect()
    assert [(s.start, s.end) for s in spans.email] == [m.span() for m in re.finditer(r"[0-9]+@[a-j]+\.example", text)]
