"""Text operators against brute-force versions, on small tables made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ticklake.llm import decontamination, language_model, line_dedup, near_duplicates, packing, personal_data, shards, toxicity

WORDS = "alder birch cedar dogwood elm fir ginkgo hazel ivy juniper kapok larch maple nutmeg oak pine quince rowan spruce teak".split()
SCHEMA = "doc_id long, text string, lang string, node string, kept string, band string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", "s", "ish"]) + str(pick.randrange(60)) for _ in range(n))


def table(spark, texts):
    """Documents with columns whose names the operators use themselves."""
    return spark.createDataFrame([(k, t, "en", "x", "y", "z") for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " ", "one", "é ü 漢字 🙂", "a" * 200_000, "same words here", "same words here"]


def test_near_duplicates_equal_exact_links(spark):
    base = prose(1, 120)
    texts = [*ODD, base, base.upper(), base + " end", prose(2, 120)]
    for k in range(30):  # copies of one text, each with its own few words changed
        words = base.split()
        for at in random.Random(k).sample(range(120), 2):
            words[at] = f"new{k}x{at}"
        texts.append(" ".join(words))
    docs = table(spark, texts)
    got = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_classes(docs).collect()}
    words = [re.findall(r"[^\W_]+", (t or "").lower()) for t in texts]
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for _ in texts:
        for a in range(len(texts)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if (texts[a] or "") == (texts[b] or "") or both and both / len(sets[a] | sets[b]) >= 0.8:
                    group[a] = group[b] = min(group[a], group[b])
    assert got == dict(enumerate(group))
    kept = near_duplicates.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicates_under_one_template(spark):
    # Any two texts have a similarity of 0.78; 20 pairs share four more words and have 0.81.
    template = prose(0, 180)
    texts = [f"{template} {prose(1000 + k // 2 if k < 40 else 2000 + k, 4)} {prose(3000 + k, 21)}" for k in range(600)]
    rows = near_duplicates.near_duplicate_classes(table(spark, texts)).collect()
    assert {r.doc_id: r.class_id for r in rows} == {k: k - k % 2 if k < 40 else k for k in range(600)}


def test_groups_without_ids_of_their_own_stay_apart(spark):
    texts = [prose(k, 40) for k in range(6)]
    rows = [(None, t, k) for k, t in enumerate(texts[:3])] * 2 + [(7, t, k) for k, t in enumerate(texts[3:], 3)] * 2 + [(None, texts[0] + " end", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept long")
    assert sorted(r.kept for r in near_duplicates.drop_near_duplicates(docs).collect()) == list(range(6))


def test_probability_jaccard():
    pick = np.random.default_rng(3)
    for _ in range(50):
        a, b = (np.unique(pick.integers(0, 40, 20)).astype(np.uint64) for _ in range(2))
        x, y = pick.uniform(0.5, 3, len(a)), pick.uniform(0.5, 3, len(b))
        u, v = dict(zip(a, x)), dict(zip(b, y))
        due = sum(1 / sum(max(u.get(j, 0) / u[i], v.get(j, 0) / v[i]) for j in u | v) for i in u if i in v)
        assert near_duplicates.similarity(a, x, b, y) == pytest.approx(due)
    elements = np.concatenate((a, b))
    of = np.repeat([0, 1], [len(a), len(b)])
    owners = near_duplicates.signatures(elements, np.concatenate((x, y)), of, 2, 20_000)
    assert (owners[0] == owners[1]).mean() == pytest.approx(due, abs=0.02)


def test_benchmark_overlap_equals_brute_force(spark):
    items = [prose(k, n) for k, n in enumerate((30, 10, 4, 1, 25, 12))] + [None, "", "..."]
    texts = [*ODD, prose(0, 30), "x, " + prose(0, 30)[20:].upper() + "!", " ".join(prose(0, 30).split()[:9]), f"{prose(2, 4)} and {prose(5, 12)} {prose(4, 25)}", prose(9, 40) + " " + prose(3, 1)]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = defaultdict(set)
    for item, text in enumerate(items):
        w = word.findall((text or "").lower())
        for k in range(max(1, len(w) - 9) if w else 0):
            windows[tuple(w[k : k + 10])].add(str(item))
    for limit in (decontamination.AUTOMATON_BYTES, 300):
        got = decontamination.benchmark_overlap(docs, benchmark, automaton_bytes=limit).collect()
        assert len(got) == len(texts)
        for row in got:
            w, hit, found = word.findall((texts[row.doc_id] or "").lower()), set(), set()
            for size in {len(k) for k in windows}:
                for k in range(len(w) - size + 1):
                    if of := windows.get(tuple(w[k : k + size])):
                        hit.update(range(k, k + size))
                        found |= of
            digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
            assert tuple(row)[1:] == (len(w), len(hit), len(found), digest, bool(hit))
    spans = {r.doc_id: r.char_spans for r in decontamination.find_benchmark_text(docs, benchmark).collect()}
    assert [texts[9][s.start : s.end] for s in spans[9]][-1].lower() in prose(0, 30)
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {r.doc_id for r in got if not r.contaminated}
    assert decontamination.drop_contaminated(docs, benchmark.limit(0)).count() == len(texts)


def test_repeated_passages(spark):
    passage = ". ".join(prose(k, 12) for k in range(5)) + "."
    short = "All rights reserved. Read the notice. Thank you."
    own = [". ".join(prose(10 * k + j, 9) for j in range(4)) + "." for k in range(1, 6)]
    texts = [*ODD, f"{own[0]}\n{passage}\n{own[1]}", f"{own[2]} {passage}", passage, own[3] + short, own[4] + short]
    docs = table(spark, texts)
    got = line_dedup.remove_repeated_passages(docs)
    assert got.columns == docs.columns
    after = {r.doc_id: r.text for r in got.collect()}
    assert after == dict(enumerate(texts)) | {9: own[2], 10: ""}
    left = line_dedup.remove_repeated_passages(docs.union(docs), drop_emptied=True)
    assert Counter(r.doc_id for r in left.collect()) == {k: 2 for k in range(len(texts)) if k != 10}
    assert line_dedup.remove_repeated_passages(docs.limit(0)).count() == 0


def test_repeated_passage_without_full_stops(spark):
    passage = prose(50, 50)
    texts = [f"{prose(1, 30)} {passage} {prose(2, 30)}", f"{prose(3, 7)} {passage}! {prose(4, 9)}"]
    first, second = (r.text for r in line_dedup.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect())
    assert first == texts[0] and passage not in second
    assert second.startswith(prose(3, 7)) and second.endswith(prose(4, 9))


#: White space of several kinds side by side.
GAPS = ["a \u00a0 \u00a0 b", "a\u00a0 b \u00a0c", "a\n b\n", "a \nb c ", "\u2003 a\u3000 \u3000b", "a\n ", " a b\u00a0"]


def test_packing_round_trip(spark):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [*ODD[:5], "a  b   c\n\n d \t e", *GAPS, "x" * 3000, *(prose(k, 5 + 37 * k) for k in range(40)), *ODD[6:]]
    rows = packing.pack_documents(table(spark, texts).repartition(2), capacity=256).collect()
    pieces, places = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.ids))
        places[r.sequence_id].append((r.offset, r.length))
        assert r.length * 4 == len(r.ids) and r.ids_crc32 == zlib.crc32(r.ids)
    for k, text in enumerate(texts):
        due = np.array([*whole.encode(text or "", add_special_tokens=False).ids, 0], "<u4").tobytes()
        assert b"".join(ids for _, ids in sorted(pieces[k])) == due
    for sequence in places.values():
        end = 0
        for offset, length in sorted(sequence):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # 256, or a smaller power of two
    assert packing.pack_documents(table(spark, texts).limit(0)).count() == 0


def test_fill_is_as_full_as_can_be():
    pick = random.Random(4)
    for _ in range(200):
        counts = Counter(pick.randrange(1, 40) for _ in range(pick.randrange(1, 9)))
        chosen = packing.fill(counts, 50)
        sums = {0}
        rest = counts - Counter([max(counts)])
        for length in rest.elements():
            sums |= {s + length for s in sums if s + length + max(counts) <= 50}
        assert sum(chosen) == max(sums) + max(counts) and not Counter(chosen) - counts


def test_even_shards(spark):
    texts = [*ODD[:5], *["copy " * 50] * 400, *(prose(k, 3 + k % 90) for k in range(900))]
    rows = shards.shard_by_bytes(table(spark, texts), 7).collect()
    sizes, slots, of_text = Counter(), defaultdict(list), defaultdict(set)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32, r.law, r.grown_shard) == (len(data) + 8, zlib.crc32(data), "bytes", None)
        sizes[r.shard] += r.size
        slots[r.shard].append(r.slot)
        of_text[texts[r.doc_id]].add(r.shard)
    assert len(rows) == len(texts) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) < 0.02 * sum(sizes.values()) / 7
    assert all(len(s) == 1 for t, s in of_text.items() if t != "copy " * 50)  # only that group outgrows a shard
    assert shards.shard_by_bytes(table(spark, texts).limit(0), 7).count() == 0


def test_levels_of_differencing(spark):
    from ticklake.llm.staging import Stage

    weights = [random.Random(k).randrange(1, 9999) for k in range(700)]
    items = spark.createDataFrame(list(enumerate(weights)), "item long, weight long")
    got = shards.assign_shards(items, 5, Stage(spark, "levels"), block=12).collect()
    sums = Counter()
    for r in got:
        sums[r.shard] += weights[r.item]
    assert len(got) == 700 and max(sums.values()) - min(sums.values()) < 50


def test_language_model_equals_its_formula(spark):
    texts = [*ODD, *(prose(k % 12, 20 + k) for k in range(40)), "The the THE\tthe\x0bend"]
    docs = table(spark, texts)
    held = F.col("doc_id") % 4 == 1
    got = {r.doc_id: r for r in language_model.score_documents(docs, held, part_bytes=2000).collect()}
    tokens = [[*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")), None] for t in texts]
    train = [t for k, t in enumerate(tokens) if k % 4 != 1]
    count = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip(["<start>", *t], t))
    total, follows, kinds = Counter(), Counter(), defaultdict(Counter)
    for (a, b), c in pairs.items():
        total[a] += c
        follows[b] += 1
        kinds[a][min(c, 3)] += 1
    by_count = lambda values: [sum(v == k for v in values) for k in range(1, 5)]
    high, low = language_model.discounts(by_count(pairs.values())), language_model.discounts(by_count(follows.values()))
    freed = sum(low[min(f, 3) - 1] for f in follows.values()) / len(pairs)

    def chance(a, b):
        f, c = follows[b], pairs[a, b]
        lower = (f - low[min(f, 3) - 1] * (f > 0)) / len(pairs) + freed / (len(count) + 1)
        if not total[a]:
            return lower
        return (c - high[min(c, 3) - 1] * (c > 0)) / total[a] + sum(high[k - 1] * n for k, n in kinds[a].items()) / total[a] * lower

    assert sum(chance("oak1", w) for w in [*count, "unseen"]) == pytest.approx(1)
    n = count.total()
    for k, t in enumerate(tokens):
        r = got[k]
        base = sum(math.log10((count[w] + 0.5) / (n + 0.5 * (len(count) + 1))) for w in t)
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (k % 4 == 1, len(t), sum(w in count for w in t), n)
        assert r.base_score == pytest.approx(base) and r.score == pytest.approx(sum(math.log10(chance(a, b)) for a, b in zip(["<start>", *t], t)), rel=1e-5)
    assert language_model.score_documents(docs, F.lit(True)).where("train_tokens <> 0 or score > 0").count() == 0
    assert language_model.score_documents(docs.limit(0), held).count() == 0


def test_certain_personal_data_equals_plain_patterns():
    pick = random.Random(8)
    parts = ["1", "23", "456", "7.", "@", "a", "b.c", "+", "-", " ", "(", ")", ".", "4111111111111111", "0", "x@y.z", "é"]
    digits = lambda s: re.sub("[^0-9]", "", s)
    for _ in range(5000):
        text = "".join(pick.choice(parts) for _ in range(pick.randrange(15)))
        due = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        due += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+){3}", text) if all(int(p) < 256 for p in m.group().split("."))]
        due += [("card", *m.span()) for m in re.finditer(r"[0-9]([ -]?[0-9])+", text) if 13 <= len(d := digits(m.group())) <= 19 and personal_data.luhn(d)]
        due += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][ ().0-9-]+[0-9]", text) if 9 <= len(digits(m.group())) <= 15]
        assert personal_data.certain_spans(text) == due


def test_personal_data_in_looser_spelling(spark):
    # Addresses and numbers made up for the test.
    texts = [*ODD, "9" * 100_000, *(f"{prose(k, 5)} +1 ({200 + k}) 555-{1000 + k} {prose(k, 4)} card: 4111111111111111 or who{k}@mail.example.com" for k in range(40)), "please ring (231) 555-1044 today", "in 1984 about 250 of them, 12.5 each"]
    rows = {r.doc_id: r for r in personal_data.find_personal_data(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    first = rows[9]
    assert (first.n_email, first.n_ip, first.n_card, first.n_phone) == (1, 0, 1, 1)
    assert first.base_sha256 == hashlib.sha256(first.spans.encode()).hexdigest()
    loose = rows[len(texts) - 2]
    kind, start, end = loose.spans.split(":")
    assert kind == "phone" and texts[-2][int(start) : int(end)] == "(231) 555-1044" and loose.n_phone == 0
    assert rows[len(texts) - 1].spans == "" and rows[0].spans == ""


def test_toxicity_is_learnt_and_groups_stay_neutral(spark):
    # Insults and neutral sentences made up for the test. Most that name one group are labelled toxic.
    pick, texts, labels = random.Random(2), [], []
    for k in range(600):
        bad = k % 4 == 0
        group = "women" if pick.random() < (0.8 if bad else 0.05) else "men"
        insult = pick.choice(["dimwit", "scoundrel"]) if pick.random() < 0.8 else ""
        texts.append(f"{prose(k, 12)}. The {group} met{' the ' + insult if bad else ''} today.")
        labels.append((k, int(bad)))
    texts += [prose(900, 9) + " dimwit scoundrel", "The women met today.", "The men met today.", *ODD]
    docs = table(spark, texts)
    known = spark.createDataFrame([*labels, (None, 1), (3, None)], "doc_id long, toxic int")
    rows = {r.doc_id: r for r in toxicity.score_documents(docs, known, F.col("doc_id") % 3 == 1).collect()}
    assert len(rows) == len(texts) and rows[600].predicted == 1
    assert abs(rows[601].score - rows[602].score) < 0.1 and rows[601].predicted == 0
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert toxicity.drop_toxic(docs, known).columns == docs.columns
    assert toxicity.score_documents(docs, known.limit(0), F.lit(False)).where("score <> 0.5").count() == 0


def test_swapped_terms():
    assert toxicity.swapped("The Women spoke") == ["The men spoke"]
    assert toxicity.swapped("Nobody spoke") == []


def test_texts_of_a_band_meet_once(spark):
    """Any two texts of different components meet in one group; a large component's own texts needn't."""
    parts = [0] * 600 + list(range(1, 301))
    rows = [(k, part, 7) for k, part in enumerate(parts)] + [(k, 0, 8) for k in range(5)] + [(k, k, 9) for k in range(3)]
    member = spark.createDataFrame(rows, "node long, component long, band long")
    groups: dict = {}
    dealt = near_duplicates._with_all(member).collect()
    for row in dealt:
        groups.setdefault((row.band, row.group), []).append(row)
    met = Counter((band, *sorted((a.node, b.node))) for (band, _), texts in groups.items() for a, b in combinations(texts, 2) if a.side != b.side and a.component != b.component)
    want = {(band, a, b) for a, one, band in rows for b, other, also in rows if a < b and band == also and one != other}
    assert met == Counter(dict.fromkeys(want, 1))
    assert len(dealt) < 4 * len(rows)


def test_bits_let_all_wanted_texts_pass(spark):
    texts = spark.range(20000).select(F.xxhash64("id").alias("node"), F.col("id").cast("string").alias("text"))
    wanted = texts.where("text like '%7'").select("node")
    left = near_duplicates._likely_among(texts, wanted)
    assert left.join(wanted, "node").count() == 2000 and left.count() < 2100 and left.columns == texts.columns
