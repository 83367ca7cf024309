"""Near copies, benchmark items, quality and toxicity on small made-up texts, odd rows included."""

import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import decontamination, jaccard_join, quality, toxicity
from ledgerloom.llm.frames import small_batches

DOCS = "doc_id long, text string, source string, n long, component_id string"  # the last two only clash with result names


def sentence(rng: random.Random, n: int, words: int = 4000) -> list[str]:
    return [f"w{rng.randrange(words)}x" for _ in range(n)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, "s", 1, "x") for i, t in texts], DOCS)


def brute_components(texts):
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    sets = {}
    for i, text in texts:
        w = re.findall("[^\x20\x09-\x0d]+", (text or "").translate(lower))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {i: (len(s), root(i)) for i, s in sets.items()}


def test_near_copies_match_brute_force(spark):
    rng = random.Random(4)
    texts = [(0, None), (1, ""), (2, " \n\t"), (3, "One two"), (4, "one TWO"), (5, "one two three"), (6, "same " * 400), (7, "same " * 90)]
    phrase = sentence(rng, 12)
    for base in range(12):  # groups of edited copies, and a phrase that all texts share
        words = phrase + sentence(rng, rng.randrange(5, 300))
        for _ in range(rng.randrange(1, 9)):
            copy = list(words)
            for _ in range(rng.randrange(0, 1 + len(words) // 30)):
                copy[rng.randrange(len(copy))] = "edited"
            texts.append((len(texts), " ".join(copy)))
    texts.append((len(texts), " ".join(sentence(rng, 30_000))))
    rows = jaccard_join.near_copies(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts)
    kept = {r.doc_id for r in jaccard_join.one_of_each(docs_of(spark, texts)).collect()}
    assert kept == {c for _, c in brute_components(texts).values()}


def test_a_large_group_of_edited_copies_needs_few_comparisons(spark, monkeypatch):
    """Made-up copies of one text, most of them so much edited that they link with the original but not with each other."""
    rng, compared, bound = random.Random(5), [], jaccard_join._near_enough

    def counted(pairs, groups, percent):
        compared.append(pairs.count())
        return bound(pairs, groups, percent)

    monkeypatch.setattr(jaccard_join, "_near_enough", counted)
    original = sentence(rng, 150)
    texts = [(0, " ".join(original))]
    for i in range(1, 301):
        copy = list(original)
        for at in rng.sample(range(150), rng.randrange(1, 5)):
            copy[at] = f"edit{i}"
        texts.append((i, " ".join(copy)))
    rows = jaccard_join.near_copies(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == brute_components(texts)
    assert sum(compared) < 3 * len(texts)


def test_near_copies_of_nothing(spark):
    assert jaccard_join.near_copies(docs_of(spark, [])).collect() == []
    assert jaccard_join.near_copies(docs_of(spark, [(1, None)])).collect() == [(1, 0, 1)]


def test_benchmark_items_are_found_exact_edited_and_in_other_case(spark):
    rng = random.Random(5)
    items = [(i, " ".join(sentence(rng, 30))) for i in range(5)] + [(5, None), (6, ""), (None, "x y z a b")]
    item = items[0][1].split()
    edited = item[:10] + ["new"] + item[11:20] + ["more", "words"] + item[20:]
    noise = lambda n: " ".join(sentence(rng, n))
    texts = [
        (1, f"{noise(200)} {items[1][1]} {noise(90)}"), (2, " ".join(edited)), (3, noise(400)), (4, None), (5, ""),
        (6, items[2][1].upper().replace(" ", ", ")), (7, " ".join(item[:6]) + " " + noise(50)), (8, f"{noise(20_000)} {items[3][1]}"),
    ]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.contaminated(docs_of(spark, texts), benchmark).collect()}
    assert set(found) == {(1, 1), (2, 0), (6, 2), (8, 3)}
    assert (found[1, 1].first_word, found[1, 1].last_word, found[1, 1].similarity) == (200, 230, 1.0)
    assert found[2, 0].similarity < 1
    left = decontamination.without_benchmark(docs_of(spark, texts), benchmark)
    assert sorted(r.doc_id for r in left.collect()) == [3, 4, 5, 7] and left.columns == docs_of(spark, []).columns
    assert decontamination.contaminated(docs_of(spark, texts), benchmark.limit(0)).count() == 0


def test_alignment_skips_and_replaces():
    import numpy as np

    text, item = np.array([9, 9, 1, 2, 8, 3, 4, 9]), np.array([1, 2, 3, 4])
    assert decontamination.align(text, item) == (7, 2, 7)
    assert decontamination.align(text[:2], item) == (0, 0, 0)


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up texts: every third is labelled toxic and holds made-up insults, every fifth is junk of signs."""
    rng, rows, labels = random.Random(6), [], []
    for i in range(900):
        words = sentence(rng, rng.randrange(8, 120), 300)
        if i % 3 == 0:
            for _ in range(1 + len(words) // 25):
                words.insert(rng.randrange(len(words)), rng.choice(["blorg", "Zwark!", "snuvel"]))
        if i % 5 == 0:
            words = [w + "###" for w in words]
        rows.append((i, " ".join(words)))
        if i < 600:
            labels.append((i, int(i % 5 != 0), int(i % 3 == 0)))
    rows += [(900, None), (901, ""), (902, "word " * 50_000)]
    return docs_of(spark, rows), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxic_texts_are_flagged_held_out_ones_too(labelled):
    docs, labels = labelled
    rows = {r.doc_id: r for r in toxicity.toxicity(docs, labels).collect()}
    assert len(rows) == 903 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows.values())
    unseen = range(600, 900)
    assert sum(rows[i].predicted == (i % 3 == 0) for i in unseen) >= 0.97 * len(unseen)
    assert not any(rows[i].predicted for i in (900, 901, 902))


def test_without_labels_nothing_is_flagged_or_rejected(labelled):
    docs, labels = labelled
    assert toxicity.toxicity(docs, labels.limit(0)).agg(F.sum("predicted")).first()[0] == 0
    assert quality.resample(docs, labels.limit(0)).filter("NOT kept").count() == 0
    assert toxicity.toxicity(docs.limit(0), labels).count() == 0
    assert quality.resample(docs.limit(0), labels).count() == 0


def test_junk_is_rejected_and_good_text_kept(labelled):
    docs, labels = labelled
    rows = {r.doc_id: r.kept for r in quality.resample(docs, labels).collect()}
    unseen = range(600, 900)
    assert sum(rows[i] == (i % 5 != 0) for i in unseen) >= 0.97 * len(unseen)
    good = quality.good_documents(docs, labels)
    assert good.columns == docs.columns and good.count() == sum(rows.values())


@pytest.mark.parametrize("k", [1, 2, 5, 400, 1000])
def test_kth_largest(spark, k):
    values = [float(i * i % 97) for i in range(1000)]
    df = spark.createDataFrame([(v,) for v in values], "v double")
    assert quality.kth_largest(df, "v", k) == sorted(values, reverse=True)[k - 1]


def test_items_with_common_phrases_are_found_in_edited_copies_too(spark):
    """Equal to aligning every text with every item, for texts that share a run of words with one."""
    from ledgerloom.llm.tokens import WordHasher
    import pyarrow as pa

    rng = random.Random(7)
    opening = sentence(rng, 8)
    items = [opening + sentence(rng, 7), opening + sentence(rng, 20), sentence(rng, 12)]
    texts = [opening + sentence(rng, 30) for _ in range(300)] + items
    edited = items[0][:9] + ["new"] + items[0][10:12] + ["other"] + items[0][13:]
    texts += [edited, sentence(rng, 40) + edited, opening + sentence(rng, 2) + items[0][8:10], list(reversed(items[0])), items[2][:6] + ["x"] + items[2][7:]]
    docs = docs_of(spark, [(i, " ".join(t)) for i, t in enumerate(texts)])
    found = decontamination.contaminated(docs, spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id int, text string"))
    hashed = [WordHasher().words(pa.array([" ".join(t)]))[0] for t in items + texts]
    runs = [{" ".join(t[i : i + 4]) for i in range(len(t) - 3)} for t in items + texts]
    expected = {}
    for i in range(len(texts)):
        for j in range(3):
            score = decontamination.align(hashed[3 + i], hashed[j])[0] / (2 * len(items[j]))
            if runs[3 + i] & runs[j] and score >= 0.6:
                expected[i, j] = pytest.approx(score)
    assert (303, 0) in expected and (304, 0) in expected
    assert {(r.doc_id, r.item_id): r.similarity for r in found.collect()} == expected


def test_alignment_of_a_very_long_text_needs_little_memory():
    import tracemalloc

    import numpy as np

    text = np.random.default_rng(1).integers(1000, 1 << 40, 500_000)
    text[400_000:400_100] = np.arange(100)
    tracemalloc.start()
    assert decontamination.align(text, np.arange(100)) == (200, 400_000, 400_100)
    assert tracemalloc.get_traced_memory()[1] < 60 << 20
    tracemalloc.stop()


def test_toxic_expressions_of_ordinary_words_are_flagged(spark):
    """The made-up insult is a pair of words that ordinary texts hold as often, but never side by side."""
    rng, rows, labels = random.Random(8), [], []
    for i in range(900):
        words = sentence(rng, 40, 300)
        for _ in range(3):
            at = rng.randrange(len(words))
            words[at:at] = ["empty", "bucket"] if i % 3 == 0 else ["bucket", words[at], "empty"]
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 3 == 0)))
    found = toxicity.toxicity(docs_of(spark, rows), spark.createDataFrame(labels[:600], "doc_id long, toxic int"))
    assert sum(r.predicted == (r.doc_id % 3 == 0) for r in found.filter("doc_id >= 600").collect()) >= 285


def test_long_texts_reach_workers_in_small_batches(spark):
    texts = spark.range(200, numPartitions=1).select(F.repeat(F.lit("word "), 20_000).alias("text"))  # 20 MB
    small_batches(spark)
    try:
        sizes = texts.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"rows": [b.num_rows], "size": [b.nbytes]}) for b in batches), "rows long, size long").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    assert sum(r.rows for r in sizes) == 200 and max(r.size for r in sizes) < 4 << 20
