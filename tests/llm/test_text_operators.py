import collections
import random
import re

import numpy as np
import pandas as pd

from quarry.llm import decontamination, licenses, near_duplicates, personal_data, quality, toxicity

DOCS = "doc_id long, text string"


def test_statistics_equal_a_plain_count():
    rng = random.Random(1)
    texts = [None, "", "a b c a b c", "é é é é"] + [
        "".join(rng.choice(["a ", "b ", "É\t", "a\n", "#", "$x ", " "]) for _ in range(rng.randrange(80))) for _ in range(300)]
    import pyarrow as pa
    got = quality.text_statistics(pa.array(texts, pa.string()))
    for i, text in enumerate(t or "" for t in texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {j + k for j in range(len(words) - 2) if windows[tuple(words[j:j + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [got[k][i] for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == [
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)]


def test_trees_learn_and_stay_monotonic():
    rng = np.random.default_rng(0)
    x = rng.random((3000, 3))
    y = (x[:, 0] + 0.3 * np.sin(9 * x[:, 1]) + 0.1 * rng.standard_normal(3000)) > 0.6
    trees = quality.fit_quality_trees(x[:2000], y[:2000], (1, 0, -1))
    assert ((trees.probability(x[2000:]) > 0.5) == y[2000:]).mean() > 0.85
    line = np.tile(rng.random((50, 1, 3)), (1, 40, 1))
    line[:, :, 0] = np.linspace(0, 1, 40)
    assert (np.diff(trees.log_odds(line.reshape(-1, 3)).reshape(50, 40)) >= -1e-9).all()


def _similar_texts(rng):
    texts = []
    for _ in range(25):
        base = [rng.choice("abcdefghijklmnopqrst") * 2 for _ in range(rng.choice([3, 30, 60]))]
        for _ in range(rng.randrange(1, 9)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice("uvwxyz")
            texts.append(" ".join(copy))
    return texts


def test_near_duplicates_equal_all_pairs(spark, words):
    texts = [None, "", "..."] + _similar_texts(random.Random(2))
    sets = []
    for t in texts:
        w = words(t)
        sets.append({tuple(w[i:i + min(5, len(w))]) for i in range(max(1, len(w) - 4))} if w else set())
    links, label = [0] * len(sets), list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and sets[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]):
                links[i], links[j] = links[i] + 1, links[j] + 1
                a, b = sorted((label[i], label[j]))
                label = [a if x == b else x for x in label]
    docs = spark.createDataFrame(list(enumerate(texts)), DOCS)
    for block in (400, 2):  # with two documents per block, groups spread over many tasks
        got = {r.doc_id: r for r in near_duplicates.near_duplicate_classes(docs, block=block, recall=0.999999).collect()}
        assert [got[i].class_id for i in range(len(texts))] == label
        assert [got[i].n_links for i in range(len(texts))] == links


def test_one_row_per_class_is_kept(spark, odd_docs):
    kept = near_duplicates.keep_one_per_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "4", "5", "6", "7", "8"]


def test_rows_are_judged_by_their_own_text(spark):
    def text(name):
        return " ".join(f"{name}{i}" for i in range(40))

    # One id on two texts, rows without an id, and a whole row twice.
    rows = [(0, text("a")), (5, text("a") + " end"), (5, text("b")), (7, text("c")), (None, text("d")), (None, text("c")),
            (9, text("e")), (9, text("e")), (None, None)]
    docs = spark.createDataFrame(rows, DOCS)
    kept = [(r.doc_id, r.text) for r in near_duplicates.keep_one_per_class(docs).collect()]
    assert sorted(kept, key=str) == sorted([rows[i] for i in (0, 2, 3, 4, 6, 8)], key=str)
    got = near_duplicates.near_duplicate_classes(docs).collect()
    assert sorted(map(str, (tuple(r) for r in got))) == sorted(map(str, [
        (0, 0, 1, 0), (5, 0, 1, 0), (5, 5, 0, 0), (7, 7, 1, 1), (None, None, 0, 0), (None, 7, 1, 1), (9, 9, 1, 1), (9, 9, 1, 1),
        (None, None, 0, 0)]))

    items = spark.createDataFrame([(1, text("b")), (2, text("d"))], "item_id long, text string")
    hits = sorted(str((r.doc_id, r.n_hit)) for r in decontamination.benchmark_overlaps(docs, items).collect())
    assert hits == sorted(map(str, [(0, 0), (5, 0), (5, 40), (7, 0), (None, 40), (None, 0), (9, 0), (9, 0), (None, 0)]))
    clean = [(r.doc_id, r.text) for r in decontamination.drop_contaminated(docs, items).collect()]
    assert sorted(clean, key=str) == sorted([r for i, r in enumerate(rows) if i not in (2, 4)], key=str)


def test_winnowing_equals_a_window_search(spark, words):
    rng = random.Random(3)

    def text(n):
        return " ".join(rng.choice(["a", "B", "c", "é", "d"]) for _ in range(n))

    items = [(i, None if i % 7 == 0 else text(rng.choice([0, 4, 7, 9, 10, 11, 15]))) for i in range(30)]
    docs = [(i, text(rng.choice([0, 5, 10, 12, 40])) + (" " + (items[i % 30][1] or "") + " " + text(6)) * (i % 3 == 0))
            for i in range(200)] + [(200, None)]
    windows = {}
    for i, t in items:
        w = words(t)
        for j in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[j:j + 10]), set()).add(str(i))
    got = decontamination.benchmark_overlaps(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string"))
    found = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in got.collect()}
    for i, t in docs:
        w, hit, own = words(t), set(), set()
        for n in {len(k) for k in windows}:
            for j in range(len(w) - n + 1):
                if tuple(w[j:j + n]) in windows:
                    own |= windows[tuple(w[j:j + n])]
                    hit |= set(range(j, j + n))
        assert found[i] == (len(w), len(hit), sorted(own))


def test_license_phrases_equal_a_plain_search(spark, words):
    rng = random.Random(4)
    pool = "Under the MIT License apache license version 2 0 cc by nc , . é".split()
    texts = [None, ""] + [" ".join(rng.choice(pool) for _ in range(rng.randrange(60))) + " under THE mit-license" * (i % 5 == 0)
                          for i in range(300)]
    texts.append("Permission is hereby granted, free of charge, to any person obtaining a copy of this software")
    got = {r.doc_id: r for r in licenses.find_notices(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    for i, t in enumerate(texts):
        w = words(t)
        places = sorted((j, n.label) for n in licenses.BASE_NOTICES for j in range(len(w))
                        if w[j:j + len(n.key.split())] == n.key.split())
        assert sorted((p.start, p.label) for p in got[i].places if p.base) == places
        assert got[i].n_words == len(w) and all(0 < p.share <= 1 for p in got[i].places)
    assert [(p.label, p.base) for p in got[len(texts) - 1].places] == [("mit", False)]


def _plain_spans(text):
    digits = lambda s: re.sub(r"[^0-9]", "", s)
    found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
              if all(int(p) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text)
              if 13 <= len(digits(m[0])) <= 19 and personal_data.luhn(digits(m[0]))]
    return found + [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(digits(m[0])) <= 15]


def test_patterns_equal_plain_expressions():
    rng = random.Random(5)
    for _ in range(20_000):
        text = "".join(rng.choice("a@b.c+1 23-(4).0 5_x é") for _ in range(rng.randrange(45)))
        assert [tuple(s) for s in personal_data.pattern_spans(text)] == _plain_spans(text)


def test_field_finds_looser_forms():
    rng = random.Random(6)  # all names and numbers are made up
    texts = []
    for i in range(300):
        texts.append(f"some words near ann{i}@mail{i % 9}.example.com and more words")
        texts.append(f"some words near +1 ({rng.randrange(200, 999)}) {rng.randrange(200, 999)}-{rng.randrange(1000, 9999)} and more")
        texts.append(f"some words near {rng.randrange(255)}.{rng.randrange(255)}.{rng.randrange(255)}.7 and more words")
    weights = personal_data.fit_field(texts)
    text = "write to bob [at] site.example or call (555) 210-4477 today, not on 2024-05-17 or for version 2.0.1"
    found = personal_data.personal_spans(text, weights)[1]
    assert [(s.kind, text[s.start:s.end]) for s in found] == [("email", "bob [at] site.example"), ("phone", "(555) 210-4477")]
    assert personal_data.redact("a 1.2.3.4 b", personal_data.pattern_spans("a 1.2.3.4 b")) == "a <IP> b"


def test_field_finds_every_span_of_long_lists():
    rng = random.Random(9)  # all names and numbers are made up
    weights = personal_data.fit_field([f"some words near ann{i}@mail{i % 9}.example.com and more words" for i in range(300)])
    for filler in ("item 7 costs", "or 12 of"):
        text = want = ""
        for i in range(700):
            text += filler + " " * rng.randrange(1, 3)
            want += f"{len(text)} "
            text += f"bob{i} [at] site.example, "
        found = personal_data.personal_spans(text, weights)[1]
        assert "".join(f"{s.start} " for s in found) == want
        assert all(text[s.start:s.end].endswith("[at] site.example") for s in found)


def test_field_learns_from_rare_and_copied_texts(spark, monkeypatch):
    # All addresses and numbers are made up.
    rows = [f"page {i} of 9{i}" for i in range(3000)] + ["copied copy@mail.example.com"] * 500
    rows += [f"write to ann{i}@mail.example.com" for i in range(6)] + [f"host 10.0.0.{i}" for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(rows)), DOCS)
    monkeypatch.setattr(personal_data, "fit_field", lambda texts: texts)
    assert personal_data.fit_from_corpus(docs, texts=40) == sorted(set(rows[3000:]))
    few = personal_data.fit_from_corpus(docs, texts=8)
    assert len(few) == len(set(few)) == 4 and sum("host" in t for t in few) == 2


def test_disguised_words_are_restored_and_scored(spark):
    rng = random.Random(7)  # invented words; "grobnik" and "vilzor" play the insults
    plain = ["the", "river", "stone", "walks", "under", "green", "hill", "and", "sings", "quiet", "morning", "paper"]
    rows = []
    for i in range(600):
        text = [rng.choice(plain) for _ in range(60)]
        if i % 4 == 0:
            text[rng.randrange(60)] = rng.choice(["grobnik", "vilzor"])
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, DOCS + ", toxic int")
    letters = toxicity.letter_model(toxicity.letter_counts(table))
    for word, want in {"gr0bn1k": "grobnik", "v i l z o r": "vilzor", "v.i.l.z.o.r": "vilzor", "grooobnik": "grobnik", "river!": "river!"}.items():
        assert toxicity.restore_text(word, lambda w: toxicity.decode(w, letters)) == want
    for word, want in {"river-grobnik": "river-grobnik", "river-gr0bn1k": "river-grobnik", "v-i-l-z-o-r": "vilzor",
                       "river19": "river19"}.items():
        assert toxicity.restore_text(word, lambda w: toxicity.decode(w, letters)) == want
    model = toxicity.fit_word_model(table.where("doc_id % 5 != 0"), table.where("doc_id % 5 != 0"), letters)
    held = {r.doc_id: r.score for r in toxicity.toxicity_scores(table.where("doc_id % 5 = 0"), model, letters).collect()}
    assert all((held[i] >= 0.5) == (i % 4 == 0) for i in held)
    hidden = spark.createDataFrame([(1, "the gr0bn1k sings"), (2, "the r1ver sings"), (3, None), (4, ""),
                                    (5, "the river-grobnik sings"), (6, "the river grobnik sings")], DOCS)
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(hidden, model, letters).collect()}
    assert scores[1] >= 0.5 > max(scores[2], scores[3], scores[4])
    assert scores[5] == scores[6] >= 0.5


def test_every_text_with_a_disguise_is_restored():
    import pyarrow as pa
    rng = random.Random(8)  # made-up signs and invented insults
    texts = ["".join(rng.choice("aabBs s 1$!+*|-_.@\u00e9,") for _ in range(rng.randrange(12))) for _ in range(20_000)]
    texts += ["the !diot", "+rash", "Mmmoron", "Ssscum", "idi07", "a$$", "5h17", "v ! l z", "idi07!", "plain", "plain!"]
    model = np.log(np.full((27, 27, 27), 1 / 27))
    want = [toxicity.restore_text(t, lambda w: toxicity.decode(w, model)) for t in texts]
    for size in (1, len(texts)):
        got = [x for i in range(len(texts) - 300 if size == 1 else 0, len(texts), size)
               for x in toxicity.restore_column(pa.array(texts[i:i + size]), model).to_pylist()]
        assert got == want[-len(got):]
    assert want[-4:] != texts[-4:] and want[-2:] == ["plain", "plain!"]
    assert want[-6] == "ass" and all(w.strip("!").replace(" ", "").isalpha() for w in want[-11:])


def test_odd_and_empty_tables(spark, odd_docs):
    labels = spark.createDataFrame([(1, 1, 0), (7, 0, 1), (2, None, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    items = spark.createDataFrame([(1, None), (None, "word1 runs over"), (1, "")], "item_id long, text string")
    for docs in (odd_docs, odd_docs.limit(0)):
        n = docs.count()
        for known, bench in ((labels, items), (labels.limit(0), items.limit(0))):
            trees = quality.fit_from_labels(docs, known)
            assert quality.judge_quality(docs, trees).count() == n
            assert quality.keep_good(docs, trees).columns == docs.columns
            assert decontamination.benchmark_overlaps(docs, bench).count() == n
            assert decontamination.drop_contaminated(docs, bench).columns == docs.columns
            letters = toxicity.letter_model(toxicity.letter_counts(docs))
            assert toxicity.toxicity_scores(docs, toxicity.fit_word_model(docs, known, letters), letters).count() == n
        assert licenses.find_notices(docs).count() == n
        assert near_duplicates.near_duplicate_classes(docs).count() == n
        weights = personal_data.fit_from_corpus(docs)
        assert personal_data.find_personal_data(docs, weights).count() == n
        assert personal_data.redact_personal_data(docs, weights).count() == n


def test_toxicity_of_held_out_documents(spark, data_root):
    scores = toxicity.document_toxicity(spark, f"{data_root}/sf0.01").toPandas()
    known = pd.merge(scores[scores.held_out], spark.read.parquet(f"{data_root}/sf0.01/labels.parquet").toPandas(), on="doc_id")
    rank, bad = known.score.rank(), known.toxic == 1
    area = (rank[bad].sum() - bad.sum() * (bad.sum() + 1) / 2) / (bad.sum() * (~bad).sum())
    assert area > 0.8
