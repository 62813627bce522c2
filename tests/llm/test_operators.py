"""Small worked cases of the document operators.  All texts are made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tessera.llm import (archives, chat, common, decontamination, language, mixing, neighbours, passages, quality,
                         rans, token_files, toxicity)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _id string, n long"
SYLLABLES = "ka lo mi ru te sa no vi pe du".split()


def prose(seed: int, n_words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES, k=draw.randint(1, 4))) for _ in range(n_words))


def docs(spark, texts, ids=None):
    """Documents with clashing extra columns and nulls in all others."""
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, None, None, None, "x", 7) for i, t in zip(ids, texts)], DOCS)


ODD = [None, "", " \n\t ", "one", "…", prose(1, 9000), prose(1, 9000), "a\x00b   c"]


def test_quality_ledger_matches_brute_force(spark):
    texts = ODD + ["a b c d e f a b c d e f", "x x x x x x x x", "same line\nsame line\nother # line\n\n\n", "é" * 40]
    got = {r.doc_id: r for r in quality.quality_ledger(docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (got[i].n_words, got[i].word_chars, got[i].n_repeat_words, got[i].n_dup_lines) == (
            len(words), sum(map(len, words)), len(covered), len(lines) - len(set(lines)))


def test_ablations_agree_with_the_ledger(spark):
    ledger = quality.quality_ledger(docs(spark, ["few", prose(2, 50), "# " * 30, None]))
    for row in quality.ablations(ledger).collect():
        assert row.kept == quality.apply_policy(ledger, row.policy).where("kept").count()


def highest_quotients(votes: dict, seats: int) -> Counter:
    won = Counter()
    for _ in range(seats):
        won[min(votes, key=lambda k: (-votes[k] / (2 * won[k] + 1), k))] += 1
    return won


@pytest.mark.parametrize("seats", [0, 1, 7, 100, 1001])
def test_apportionment_matches_seat_by_seat_award(spark, seats):
    votes = {f"s{i:02d}": float(v) for i, v in enumerate([1, 1, 1, 5, 13, 13, 0, 400, 2.5, 77])}
    table = spark.createDataFrame([(1, k, v, seats) for k, v in votes.items()], "g int, k string, v double, s long")
    got = {r.k: r.quota for r in mixing.apportion(table, ["g"], "k", "v", "s").collect()}
    assert got == {k: highest_quotients(votes, seats)[k] for k in votes}


def test_mix_meets_targets_and_limits(spark):
    rows = [(i, prose(i, 40), None if i % 7 == 0 else f"s{i % 3}") for i in range(300)] + [(900, None, "s0")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix_sources(table).toPandas()
    assert len(mixed) == 301 and (mixed.taken <= 3 * mixed["size"]).all()
    for target, group in mixed.groupby("target"):
        assert abs(group.taken.sum() - target * group.source_size.nunique()) <= mixing.BLOCK_WORDS * 2
    again = mixing.mix_sources(table.repartition(5)).toPandas()
    assert dict(zip(mixed.doc_id, mixed.taken)) == dict(zip(again.doc_id, again.taken))


@pytest.mark.parametrize("n", [0, 1, 64, 65, rans.BLOCK_IDS, rans.BLOCK_IDS * 2 + 3])
def test_coded_ids_come_back(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 5000).astype(np.uint16)
    table = rans.FrequencyTable.from_counts(np.bincount(ids, minlength=5000))
    blocks = rans.encode_blocks(ids, table)
    assert (rans.decode_blocks(blocks, table) == ids).all()
    if n > 64:
        assert (rans.decode_blocks(blocks[-1:], table) == ids[(len(blocks) - 1) * rans.BLOCK_IDS:]).all()


def test_token_files_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer
    path = token_files.default_tokenizer()
    whole = Tokenizer.from_file(path)
    got = {}
    texts = ODD + ["Don't stop. WORD, word; Ends… 3rd. e.g.. naïve! A's? IT'S. ÉTÉ."]
    folder = token_files.write_token_files(docs(spark, texts), path)
    for row in token_files.read_token_files(spark.newSession(), folder).collect():
        got[row.doc_id] = row
    start = 0
    for i, text in enumerate(texts):
        ids = whole.encode(text or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert got[i].ids == ids and got[i].start == start
        assert got[i].ids_crc32 == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)


def test_stored_tables_leave_no_shuffle_files(spark):
    folders = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()

    def shuffled():
        return {path for folder in folders for path in Path(folder).rglob("shuffle_*.data")}

    before = shuffled()
    path = common.write_stored(spark.range(1000).repartition(3, "id"), "spread")
    until = time.monotonic() + 10
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and spark.read.parquet(path).count() == 1000


def test_plain_ids_are_packed_until_they_are_coded(spark, monkeypatch):
    folders = []
    monkeypatch.setattr(token_files, "remove_written", lambda spark, folder: folders.append(folder))
    written = token_files.write_token_files(docs(spark, [prose(5, 20_000)]), token_files.default_tokenizer())
    n_ids = token_files.read_token_files(spark, written).first().n_tokens
    assert 0 < sum(path.stat().st_size for path in Path(folders[0]).glob("*.ids")) < 0.9 * 2 * n_ids


def test_vocabulary_that_keeps_white_space_is_refused(spark):
    path = token_files.default_tokenizer().replace("word_bpe_49k", "byte_bpe_50k")
    with pytest.raises(ValueError, match="white space"):
        token_files.write_token_files(docs(spark, ["a b"]), path)


@pytest.mark.parametrize("limit", [common.LOOKUP_BROADCAST_BYTES, 0])
def test_archives_keep_payloads_in_chunks(spark, monkeypatch, limit):
    monkeypatch.setattr(common, "LOOKUP_BROADCAST_BYTES", limit)
    big = "é" * archives.CHUNK_BYTES
    rows = [(1, "u", big), (2, None, big), (3, "http://x/a b\n", ""), (4, "u", None), (5, "u", "WARC/1.1\r\n\r\n")]
    chunks = archives.read_archives(archives.write_archives(
        spark.createDataFrame(rows, "page_id long, url string, html string"))).toPandas().sort_values("chunk_no")
    payloads = chunks.groupby("page_id").chunk.apply(lambda c: b"".join(map(bytes, c)))
    last = chunks[chunks.is_last].set_index("page_id")
    assert payloads[2] == big.encode() and payloads[5] == b"WARC/1.1\r\n\r\n" and (chunks.page_id == 2).sum() == 2
    assert last.refers_to.dropna().to_dict() == {1: 2, 3: 4}
    for page, _, html in rows:
        digest = base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        assert last.payload_digest[page] == digest and last.payload_bytes[page] == len((html or "").encode())


def test_language_of_unseen_words(spark):
    rows = [(i, " ".join(random.Random(i).choices(words, k=30)), name) for i in range(40)
            for name, words in [("aa", ["kato", "kamo", "kalo"]), ("bb", ["zurich", "zubrin", "zuxin"])]]
    model = language.fit_language_model(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    got = language.predict_language(docs(spark, [None, "12 …", "kaluto kamino", "zubrixin ZURI"]), model).collect()
    assert [r.lang_pred for r in sorted(got)] == ["und", "und", "aa", "bb"]
    assert all(0 <= r.score <= 1 for r in got)


def test_toxicity_learns_and_shares_subwords():
    texts = [prose(i, 60) + (" grobnik zlorfish" if i % 4 == 0 else "") for i in range(300)]
    model = toxicity.train(texts, np.array([float(i % 4 == 0) for i in range(300)]))

    def score(text):
        words = toxicity.WordScores(model.score_word, 1)
        total, n = words.total(text)
        return model.probability(float(total[0]), n)
    assert score(prose(999, 60) + " grobnik zlorfish") > 0.7 > 0.5 > score(prose(999, 60))
    assert model.score_word("grobnikk")[0] > 0 and score("") < 0.7 and score(None) < 0.7
    assert toxicity.train([], np.zeros(0)).probability(0.0, 0) < 0.7


def test_bucket_weights_of_texts_match_brute_force():
    texts = ["ab ab cde", "", None, "123 !", "é ab", "cde"]
    doc, bucket, weight = toxicity._bucket_shares(texts)
    expected = {}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\W\d_]+", text or "")
        for word in words:
            whole, *pieces = toxicity.subwords(word)
            for b, part in [(whole, 0.5), *((p, 0.5 / len(pieces)) for p in pieces)]:
                expected[i, b] = expected.get((i, b), 0) + part / (len(words) + toxicity.NEUTRAL_WORDS)
    assert dict(zip(zip(doc.tolist(), bucket.tolist()), weight.tolist())) == pytest.approx(expected, rel=1e-6)
    # The weights of many words come in one call.
    assert toxicity.shares(np.array([3, 2])).tolist() == [0.5, 0.25, 0.25, 0.5, 0.5]


def test_rare_toxic_texts_are_drawn_for_training(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "TRAINING_TEXTS", 80)
    seen = {}
    monkeypatch.setattr(toxicity, "train", lambda texts, toxic, stands_for: seen.update(toxic=toxic, part=stands_for))
    table = docs(spark, [prose(i, 5) for i in range(400)])
    toxicity.fit_toxicity_model(table, table.selectExpr("doc_id", "int(doc_id % 20 = 0) toxic"))
    assert len(seen["toxic"]) == 80 and seen["toxic"].sum() == 20
    assert seen["toxic"] @ seen["part"] / seen["part"].sum() == pytest.approx(0.05)


def word_grams(text: str) -> set[tuple[str, ...]]:
    words = text.lower().encode().split()
    size = min(neighbours.NGRAM, len(words))
    return set(zip(*(words[k:] for k in range(size))))


def brute_force_classes(texts: list) -> list[int]:
    grams = [word_grams(t) if t and t.split() else set() for t in texts]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if grams[a] and len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("limit", [common.LOOKUP_BROADCAST_BYTES, 0])
def test_near_duplicate_classes_match_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(common, "LOOKUP_BROADCAST_BYTES", limit)
    base = prose(3, 200).split()
    near = [" ".join(base[:5 * i] + [f"new{i}"] + base[5 * i + 1:]) for i in range(30)]
    texts = ODD[:7] + near + [" ".join(base), " ".join(base)] + [prose(50 + i, 80) for i in range(10)] + ["one"]
    got = neighbours.near_duplicates(docs(spark, texts)).toPandas().sort_values("doc_id")
    assert got.class_id.tolist() == brute_force_classes(texts)
    assert (got.n_links > 0).tolist() == [got.class_id.tolist().count(c) > 1 for c in got.class_id]


def brute_force_links(texts: list) -> list[int]:
    """Exact copies, and different texts that reach the threshold."""
    grams = [frozenset(word_grams(t)) if t and t.split() else None for t in texts]
    copies = Counter(g for g in grams if g)
    links = {g: sum(len(g & h) >= 0.8 * len(g | h) for h in copies) - 1 for g in copies}
    return [copies[g] - 1 + links[g] if g else 0 for g in grams]


def copies_apart(n: int) -> list[str]:
    """A text and copies that each reach 0.8 with it, but mostly not with each other."""
    base = prose(5, 400).split()
    draw = random.Random(8)
    texts = [" ".join(base)]
    for i in range(n):
        words = list(base)
        for k, at in enumerate(draw.sample(range(0, 396, 6), 7)):
            words[at] = f"new{i}x{k}"
        texts.append(" ".join(words))
    return texts


@pytest.mark.parametrize("block", [neighbours.BLOCK_GRAMS, 20_000])
def test_near_copies_far_from_each_other_stay_in_one_class(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_GRAMS", block)
    texts = copies_apart(250)
    got = neighbours.near_duplicates(docs(spark, texts)).toPandas().sort_values("doc_id")
    assert got.class_id.tolist() == brute_force_classes(texts)


@pytest.mark.parametrize("block", [neighbours.BLOCK_GRAMS, 5000])
def test_link_counts_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(neighbours, "BLOCK_GRAMS", block)
    base = prose(3, 200).split()
    near = [" ".join(base[:2 * i] + [f"new{i}"] + base[2 * i + 1:190 + i % 40]) for i in range(80)]
    texts = ODD[:7] + near + near[:3] + [prose(50 + i, 80) for i in range(5)]
    got = neighbours.near_duplicates(docs(spark, texts)).toPandas().sort_values("doc_id")
    assert got.n_links.tolist() == brute_force_links(texts) and got.n_links.max() > 70


def test_copies_without_an_id_keep_their_group_together(spark):
    texts = [prose(3, 60)] * 4 + [prose(4, 60)] * 2
    got = neighbours.near_duplicates(docs(spark, texts, [None, 5, 3, 8, None, None])).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_links) for r in got) == [
        (0, 0, 1), (0, 0, 1), (0, 3, 3), (3, 3, 3), (5, 3, 3), (8, 3, 3)]


def test_repeated_passages_go_and_offsets_fit(spark):
    passage = ". ".join(prose(70 + i, 9) for i in range(7)) + "."
    texts = [None, "", prose(4, 30) + ". " + passage, "Start here. " + passage + " The end.", "Short one. Short one."]
    rows = passages.repeated_passages(docs(spark, texts)).collect()
    assert [r.doc_id for r in rows] == [3]
    cut = texts[3]
    for span in reversed(rows[0].removed):
        cut = cut[:span.start] + cut[span.end:]
    assert cut == rows[0].text and "Start here." in cut and "The end." in cut and len(cut) < 40


@pytest.mark.parametrize("n_words", [50, 55, 60])
def test_passages_cut_in_mid_sentence_lose_their_whole_sentences(spark, n_words):
    sentences = [prose(80 + i, n) + "." for i, n in enumerate((30, 12, 8, 30))]
    whole = " ".join(sentences)
    cut = " ".join(whole.split()[15:15 + n_words])
    rows = passages.repeated_passages(docs(spark, [whole, prose(90, 12) + " " + cut + " " + prose(91, 12)])).collect()
    assert [r.doc_id for r in rows] == [1]
    assert sentences[1] not in rows[0].text and sentences[2] not in rows[0].text and prose(91, 12) in rows[0].text


def test_edited_benchmark_passages_are_found(spark):
    items = [prose(200 + i, 20 + i) for i in range(30)] + [None, "too short"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    texts = []
    for i, item in enumerate(items[:30]):
        words = item.split()
        words[i % len(words)] = "changed"
        del words[(i * 7) % len(words)]
        texts.append(prose(300 + i, 10 + i) + " " + " ".join(words) + " " + prose(400 + i, 25))
    found = decontamination.find_benchmark(docs(spark, texts + ODD + [prose(500, 300)]), benchmark).collect()
    pairs = {(r.doc_id, r.item_id) for r in found}
    assert all(a == b for a, b in pairs) and len(pairs) >= 27


@pytest.mark.parametrize("n_words", [1, 2, 3, 4, 5])
def test_short_benchmark_items_are_found_where_they_stand_unchanged(spark, n_words):
    item = " ".join(f"Rare{k}" for k in range(n_words))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    texts = [f"{prose(600 + k, k)} {item.lower()} {prose(700, 9)}" for k in range(5)] + [prose(800, 50), item, "rare0x"]
    found = decontamination.find_benchmark(docs(spark, texts), benchmark).collect()
    assert sorted((r.doc_id, r.edits) for r in found) == [(k, 0) for k in (0, 1, 2, 3, 4, 6)]


# The chat lines below are made up for the tests.
@pytest.mark.parametrize("line", ["[a] first choice", "<a>link</a>", "[user> odd", "A: 42 is right", "**user: x"])
def test_text_that_looks_like_a_marker_stays(spark, line):
    rows = spark.createDataFrame([(1, 0, line)], "conv_id long, turn long, text string")
    assert [r.text for r in chat.parse_transcripts(rows).collect()] == [line]


def test_single_letters_mark_speakers_where_they_take_turns(spark):
    rows = spark.createDataFrame([(1, 0, "Q: why?\nA: so\nQ: sure?\nA: yes")], "conv_id long, turn long, text string")
    got = [(r.role, r.text) for r in chat.parse_transcripts(rows).orderBy("part").collect()]
    assert got == [("user", "why?"), ("assistant", "so"), ("user", "sure?"), ("assistant", "yes")]


def test_best_roles_match_all_paths():
    draw = np.random.default_rng(3)
    for _ in range(40):
        steps = [chat.line_scores(draw.choice([None, *chat.ROLES]), draw.choice(["so", "so?"]), bool(draw.integers(2)),
                                  bool(draw.integers(2))) for _ in range(5)]
        scores = {path: steps[0][chat.START, path[0]] + sum(s[a, b] for s, a, b in zip(steps[1:], path, path[1:]))
                  for path in itertools.product(range(3), repeat=5)}
        found = tuple(chat.ROLES.index(r) for r in chat.best_roles(steps, *chat.ALONE))
        assert scores[found] == pytest.approx(max(scores.values()))


def test_transcripts_split_over_tasks_give_the_same_path(spark):
    lines = [chat.line_scores(m, t, o) for m, t, o in [
        ("user", "hi", True), (None, "ok?", True), (None, "more", False), ("assistant", "x", False), (None, "y", True)]]
    whole = chat.best_roles(lines, *chat.ALONE)
    pieces = [{"conversation": 1, "part": p, "place": 0, "best": chat.summarise(own).ravel().tolist()}
              for p, own in enumerate([lines[:2], lines[2:3], lines[3:]])]
    around = chat._surroundings(pieces)
    assert whole == [r for p, own in enumerate([lines[:2], lines[2:3], lines[3:]])
                     for r in chat.best_roles(own, *around[p, 0])]


def test_transcript_turns(spark):
    rows = [(1, 0, "System: be kind"), (1, 1, "how are you?"), (1, 2, "Bot: fine\nthanks\nHuman: good"), (None, None, None)]
    got = chat.parse_transcripts(spark.createDataFrame(rows, "conv_id long, turn long, text string")).collect()
    assert [(r.turn, r.part, r.role, r.text) for r in got if r.conv_id == 1] == [
        (0, 0, "system", "be kind"), (1, 0, "user", "how are you?"), (2, 0, "assistant", "fine\nthanks"),
        (2, 1, "user", "good")]
    assert len(got) == 5


def test_empty_tables(spark):
    none = docs(spark, [])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    for result in (quality.quality_ledger(none), mixing.mix_sources(none), neighbours.near_duplicates(none),
                   passages.repeated_passages(none), decontamination.find_benchmark(none, benchmark),
                   language.predict_language(none, language.fit_language_model(none)),
                   token_files.tokenize_to_files(none, token_files.default_tokenizer()),
                   chat.parse_transcripts(none, "doc_id", "n_chars")):
        assert result.count() == 0
