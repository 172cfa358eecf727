"""The corpus operators on small invented rows, against brute force, round trips and held-out labels."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskroll.llm import credentials, decontamination, near_duplicates, nearest, packing
from riskroll.llm import personal_data, perspectives, token_counts, toxicity

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, lang string, source string"


def words(text):
    return WORDS.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 4)) for _ in range(n))


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "en", None) for i, t in enumerate(texts)], DOCS)


ODD = [None, "", "...", "One two", prose(1, 30), prose(1, 30), "É " * 40, prose(2, 9_000)]


def tokenizer(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def test_benchmark_overlap_matches_brute_force(spark):
    long_item, short_item = prose(3, 25), "Alpha beta, gamma"
    texts = [*ODD, prose(4, 20) + " " + long_item + " " + prose(5, 7), "x ALPHA beta gamma alpha beta gamma", long_item[:40]]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 8")).withColumn("start", F.lit("clashing name"))
    items = spark.createDataFrame([(7, long_item), (10, short_item), (11, None), (12, "?"), (None, prose(1, 30)), (8, long_item)], "item_id long, text string")
    got = decontamination.benchmark_overlap(docs, items).collect()
    assert sorted(r.doc_id for r in got) == sorted([*range(len(texts)), 8])
    for row in got:
        w, hit, found = words(texts[row.doc_id]), set(), set()
        for item, text in ((7, long_item), (8, long_item), (10, short_item)):
            own = words(text)
            size = min(10, len(own))
            windows = {tuple(own[i : i + size]) for i in range(len(own) - size + 1)}
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found.add(str(item))
        assert (row.n_words, row.n_hit, row["items"]) == (len(w), len(hit), sorted(found))
    kept = decontamination.without_benchmark_text(docs, items)
    assert {r.doc_id for r in kept.collect()} == {*range(8), 10} and kept.columns == docs.columns


def test_documents_stay_in_place_when_few_hold_benchmark_text(spark):
    docs = documents(spark, [prose(4, 20), prose(3, 25)])
    kept = decontamination.without_benchmark_text(docs, spark.createDataFrame([(7, prose(3, 25))], "item_id long, text string"))
    joins = [line for line in kept._jdf.queryExecution().executedPlan().toString().splitlines() if "LeftAnti" in line]
    assert len(joins) == 1 and "BroadcastHashJoin" in joins[0]
    assert [r.doc_id for r in kept.collect()] == [0]


def test_benchmark_overlap_covers_repeated_phrases(spark):
    rng = np.random.default_rng(8)
    phrases = [[f"w{i}" for i in rng.integers(0, 9, 1 + n % 6)] for n in range(60)]
    texts = ["ha " * 40, *(" ".join([*prose(n, 3).split(), *p * 12, *prose(-n % 97, 12).split()]) for n, p in enumerate(phrases))]
    # Every item begins inside a text's repeated phrase, and every other one runs on beyond it.
    items = ["ha " * 10, *(" ".join(words(t)[(at := 3 + len(p) * 12 - 7 * (n % 2 + 1)) : at + 10]) for n, (t, p) in enumerate(zip(texts[1:], phrases, strict=True)))]
    windows = {tuple(words(i)) for i in items}
    frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    for row in decontamination.benchmark_overlap(documents(spark, texts), frame).collect():
        w = words(texts[row.doc_id])
        hit = {j for i in range(len(w) - 9) if tuple(w[i : i + 10]) in windows for j in range(i, i + 10)}
        assert row.n_hit == len(hit) and str(row.doc_id) in row["items"]


def test_near_duplicates_match_brute_force(spark):
    base = prose(6, 80).split()
    near = [" ".join([*base[:i], "changed", *base[i + 1 :]]) for i in range(0, 80, 9)]
    texts = [*ODD, " ".join(base), " ".join(base).upper(), *near, prose(7, 80)]
    shingled = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := words(t)) else set() for t in texts]
    different = {frozenset(s) for s in shingled if s}
    similar = lambda a, b: len(a & b) >= 0.8 * len(a | b)
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(documents(spark, texts)).collect()}
    for i, own in enumerate(shingled):
        assert got[i].n_links == sum(similar(own, s) for s in different if s != own and own)
        group, grown = {i}, True
        while own and grown:
            more = {j for j, s in enumerate(shingled) if s and any(similar(s, shingled[g]) for g in group)}
            grown, group = more > group, group | more
        assert got[i].class_id == min(group)
    assert near_duplicates.near_duplicate_classes(documents(spark, [])).count() == 0
    kept = near_duplicates.without_near_duplicates(documents(spark, texts))
    assert {r.doc_id for r in kept.collect()} == {r.class_id for r in got.values()}


def test_prefixes_are_no_longer_than_the_recall_allows():
    depth = near_duplicates.prefix_depth(0.8, 0.995)
    found = lambda d: 1 - (1 - 0.8**d) ** near_duplicates.TREES
    assert found(depth) >= 0.995 > found(depth + 1)


def test_packing_restores_every_text(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, "İstanbul ΣΑΣ it's", "<|endoftext|> a\x1cb", "für große Äpfel", "½² x_y"]
    source = tokenizer("word_bpe_49k.json").read_text()
    rows = packing.pack_documents(documents(spark, texts), source, capacity=256).collect()
    exact = Tokenizer.from_str(source)
    for i, text in enumerate(texts):
        ids = np.array([*exact.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [r.start for r in pieces] == list(range(0, len(ids), 256))
        assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in pieces)
        assert sum(r.length for r in pieces) == len(ids)
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256
    assert packing.pack_documents(documents(spark, []), source).count() == 0


@pytest.mark.parametrize(("lengths", "best"), [([5, 4, 4, 3, 2, 2], 2), ([10, 10, 1], 3), ([6, 6, 4, 4, 3, 3, 3, 1], 3), ([], 0)])
def test_packing_finds_the_fewest_sequences(lengths, best):
    counts = np.bincount(np.array(lengths, int), minlength=11)
    plan = packing.pack_lengths(counts, 10)
    assert sum(times for _, times in plan) == best
    placed = Counter()
    for filling, times in plan:
        assert sum(x * n for x, n in filling) <= 10
        placed.update({x: n * times for x, n in filling})
    assert placed == Counter(lengths)


def fewest(lengths, capacity):
    """By trying every place for every piece."""
    best = len(lengths)

    def place(i, rooms):
        nonlocal best
        if i == len(lengths):
            best = min(best, len(rooms))
        elif len(rooms) < best:
            for room in {r for r in rooms if r >= lengths[i]}:
                left = list(rooms)
                left.remove(room)
                place(i + 1, [*left, room - lengths[i]])
            place(i + 1, [*rooms, capacity - lengths[i]])

    place(0, [])
    return best


def test_packing_is_as_tight_as_brute_force():
    rng = np.random.default_rng(5)
    cases = [(100, [48, 47, 38, 34, 33, 32, 29, 20, 19]), *((20, rng.integers(1, 21, rng.integers(1, 9)).tolist()) for _ in range(200))]
    for capacity, lengths in cases:
        counts = np.bincount(lengths, minlength=capacity + 1)
        best = fewest(sorted(lengths, reverse=True), capacity)
        assert sum(times for _, times in packing.pack_lengths(counts, capacity)) == best >= packing.fewest_possible(counts, capacity)


def test_fillings_come_by_waste_and_the_undominated_ones_suffice():
    counts = np.bincount([2, 3, 3, 5, 7], minlength=11)
    listed = list(packing.fillings(counts, 10))
    assert [w for _, w in listed] == sorted(w for _, w in listed)
    assert {f for f, w in listed if not w} == {((7, 1), (3, 1)), ((5, 1), (3, 1), (2, 1))}
    kept = [f for f, w in listed if not packing.is_dominated(f, w, counts)]
    assert kept == [((7, 1), (3, 1))]  # 5 and 2 could give way to 7


def test_token_ids_match_the_tokenizer_on_any_characters():
    from tokenizers import Tokenizer

    source = tokenizer("word_bpe_49k.json").read_text()
    exact, own = Tokenizer.from_str(source), packing.TextEncoder(source)
    rng = np.random.default_rng(6)
    alphabet = [*map(chr, range(256)), *"abc 12'\n" * 9, "'re", "İ", "日", "\u200b"]
    for text in ["a\x01b", "\x7f", *("".join(rng.choice(alphabet, 12)) for _ in range(3000))]:
        assert np.frombuffer(own.encode(text), "<u4").tolist() == exact.encode(text, add_special_tokens=False).ids, repr(text)


def test_personal_data_in_the_clear_and_disguised(spark):
    # Invented addresses and numbers.
    cases = {
        "mail a.b@c-d.org, a@b.c@d.e": ["email:5:16", "email:18:23"],
        "host 10.0.0.256 or 10.0.0.25.1": ["ip:19:28"],
        "card 4111 1111 1111 1111": ["card:5:24"],
        "ring +1 (555) 010-9999!": ["phone:5:22"],
        "jo at site dot org": ["email:0:18"],
        "see јo [at] site (dot) org": ["email:4:26"],
        "we met at noon": [],
    }
    texts = [*cases, None, ""]
    found = personal_data.with_personal_spans(documents(spark, texts)).collect()
    for row in found:
        spans = [f"{s.kind}:{s.start}:{s.end}" for s in row.personal_spans]
        assert spans == cases.get(row.text, []), row.text
    masked = {r.doc_id: r.text for r in personal_data.mask_personal_data(documents(spark, texts)).collect()}
    assert masked[0] == "mail <email>, <email>@d.e" and masked[6] == texts[6] and masked[7] is None


def test_masking_keeps_one_python_worker_busy_for_each_task(spark):
    plan = personal_data.mask_personal_data(documents(spark, ["mail a@b.org"]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1


def test_credentials_need_the_right_checksum(spark):
    # Invented credentials.
    body = "abcDEF0123456789abcDEF01234567"
    good, bad = f"ghp_{body}{credentials.checksum(body)}", f"ghp_{body}000000"
    texts = [f"x {good} y", bad, 'Password: "hunter22"', "token = abc", "AKIA" + "A" * 16, "0f" * 12, None, "İ secret=abcdef"]
    found = {r.doc_id: [(s.kind, s.start, s.end) for s in r.secret_spans] for r in credentials.with_secret_spans(documents(spark, texts)).collect()}
    assert found[0] == [("github", 2, 42)] and found[1] == [] and found[2] == [("assign", 0, 19)] and found[3] == []
    assert found[4] == [("access", 0, 20)] and found[5] == [("hex", 0, 24)] and found[6] == [] and found[7] == [("assign", 2, 15)]


def test_token_counts_match_a_plain_search(spark):
    model = tokenizer("piece_bpe_32k.model").read_bytes()
    scores = token_counts.piece_scores(model)
    unknown = min(scores.values()) - 10

    def count(word):
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            options = [(best[end - 1][0] + unknown, best[end - 1][1] - len(word[end - 1].encode()))]
            options += [(best[i][0] + scores[p], best[i][1] - 1) for i in range(end) if (p := word[i:end]) in scores]
            best.append(max(options))
        return -best[-1][1]

    texts = [None, "", "The cat, the catalogue and the category", "naïve 日本 " + "x" * 300, prose(1, 50)]
    for row in token_counts.token_counts(documents(spark, texts), model).collect():
        own = (texts[row.doc_id] or "").split()
        assert (row.n_words, row.n_tokens) == (len(own), sum(count("▁" + w) for w in own))


def test_neighbours_are_mostly_the_nearest(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [math.nan] * 16), (1150, [1.0]), (None, [1.0] * 16), (1200, [None] * 16)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    got = nearest.nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for query in range(0, 600, 50):
        scores = unit @ unit[query]
        scores[query] = -2
        found = sorted((r for r in got if r.query_id == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in found] == [1, 2, 3, 4, 5]
        assert all(r.score == pytest.approx(scores[r.vec_id]) for r in found)
        hits += len({r.vec_id for r in found} & set(np.argsort(-scores)[:5].tolist()))
    assert len(got) == 60 and hits >= 54
    assert nearest.nearest_neighbours(frame.where("vec_id >= 1000"), F.lit(True)).count() == 0


def test_odd_vectors_and_repeated_rows_change_no_neighbours(spark):
    vectors = np.random.default_rng(9).normal(size=(200, 8)).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    asked = F.col("vec_id") % 50 == 0
    plain = sorted(map(tuple, nearest.nearest_neighbours(frame, asked, recall=1.0).collect()))
    odd = spark.createDataFrame([(900, [math.nan] * 9), (950, [1.0] * 9), (901, None)], frame.schema)
    more = frame.union(odd).union(frame.where("vec_id < 60"))
    assert len(plain) == 20 and sorted(map(tuple, nearest.nearest_neighbours(more, asked, recall=1.0).collect())) == plain


def test_queries_meet_only_the_cells_that_they_pass():
    entries = [{"vec_id": i, "cell": i % 8, "vector": [1.0, i]} for i in range(80)]
    asking = [{"vec_id": 100 + c, "vector": [1.0, 1.0], "passed": np.packbits(np.arange(8) == c).tobytes()} for c in range(3)]
    found = nearest._best(asking, entries, 100)
    assert len(found) == 30 and (found["vec_id"] % 8 == found["query_id"] - 100).all()


def test_structured_vectors_need_fewer_visits():
    rng = np.random.default_rng(10)
    scattered = rng.normal(size=(2000, 16))
    grouped = rng.normal(size=(40, 16))[rng.integers(0, 40, 2000)] + 0.05 * scattered
    shares = [nearest.share_to_visit(v, [nearest._codebook(h, 16, rng) for h in nearest._halves(v)], 5, 0.95) for v in (grouped, scattered)]
    assert shares[0] < 0.2 < shares[1]


def test_every_participant_gets_a_perspective(spark):
    # Invented turns.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi"), (1, 2, "bob", "Yo"), (1, 2, "bob", "Yo"), (1, 3, None, None), (2, 0, "system", "x")]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.speaker: r for r in perspectives.perspectives(frame).collect()}
    assert set(got) == {"ann", "bob", "unknown"}
    ann = got["ann"]
    assert ann.text.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nHi<|im_end|>\n<|im_start|>user name=bob\n")
    assert {s: [r.text[m.start : m.end] for m in r.mask] for s, r in got.items()} == {
        "ann": ["Hi<|im_end|>"], "bob": ["Yo<|im_end|>"], "unknown": ["<|im_end|>"]
    }


def test_dialogues_are_rendered_whole(spark):
    # Invented turns: many, with gaps between their numbers, and some without numbers that say the same.
    rng = np.random.default_rng(4)
    many = [(1, i, "system" if not i else ["ann", "bob", "cy"][rng.integers(3)], f"turn {i}" * (i % 3)) for i in range(300)]
    sparse = [(2, i * 300, ["ann", "bob"][i % 2], "É" * i) for i in range(6)]
    unnumbered = [(None, None, "ann", "yes"), (None, None, "ann", "yes"), (None, None, "bob", "sure?"), (None, 4, "bob", None)]
    turns = [*many, *sparse, *unnumbered]
    frame = spark.createDataFrame([*turns, turns[5]], "conv_id long, turn long, role string, text string")
    got = {(r.conv_id, r.speaker): r for r in perspectives.perspectives(frame.withColumn("at", F.lit("clash"))).collect()}
    assert len(got) == 7
    for (conv, speaker), row in got.items():
        text, mask = "", []
        for _, _, role, said in (t for t in turns if t[0] == conv):
            text += f"<|im_start|>{'assistant' if role == speaker else role if role == 'system' else 'user name=' + role}\n"
            if role == speaker:
                mask.append((len(text), len(text) + len(f"{said or ''}<|im_end|>")))
            text += f"{said or ''}<|im_end|>\n"
        assert (row.text, [tuple(m) for m in row.mask]) == (text, mask)
    assert perspectives.perspectives(frame.limit(0)).count() == 0


def test_toxicity_on_held_out_texts(spark):
    # Invented insults stand for toxic words.
    rows = [(prose(i, 60) + (f" you {['zorgwit', 'blunkhead'][i % 4 // 2]}s " if i % 2 else " ") + prose(-i % 997, 20), i % 2) for i in range(400)]
    frame = spark.createDataFrame([*rows, (None, 0), ("", None)], "text string, toxic int")
    model = toxicity.fit_toxicity(frame.limit(300))
    scored = toxicity.with_toxicity(frame, model).collect()
    wrong = sum((r.toxicity >= 0.5) != r.toxic for r in scored[300:400])
    assert wrong <= 3 and all(0 <= r.toxicity <= 1 for r in scored) and scored[400].toxicity < 0.5
    assert toxicity.fit_toxicity(frame.where("toxic = 0")).score("anything") < 0.01
