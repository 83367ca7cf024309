"""Sharding, mixing, vector search, web archives, page text and token files on small rows, odd ones included."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import encoding, html_text, huffman, mixing, sharding, token_files, vector_search, warc
from ledgerloom.llm.tokens import WordHasher


def test_shards_fit_and_split_only_where_needed(spark):
    df = spark.range(3000).select(F.col("id").alias("k"), (F.col("id") % 90).alias("size"), F.lit("x").alias("shard"))
    df = df.union(spark.createDataFrame([(None, 5, "y"), (7000, None, "y"), (7001, 50_000, "y")], "k long, size long, shard string"))
    rows = sharding.assign_shards(df, ["k"], F.col("size"), 9000).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += r["size"] or 0
    assert len(rows) == 3003 and all(r.shard_bytes == sizes[r.shard] for r in rows)
    big = next(r.shard for r in rows if r.k == 7001)
    assert all(s <= 9000 for k, s in sizes.items() if k != big)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    assert len({len(s) for s in sizes}) > 1  # only the overflowing part of the directory is deeper
    assert sharding.assign_shards(df.limit(0), ["k"], F.col("size")).collect() == []
    assert {r.shard for r in sharding.assign_shards(df, ["k"], F.col("size")).collect()} == {""}


def test_rows_stay_where_they_are_to_learn_their_shard(spark):
    df = spark.range(3000).select(F.col("id").alias("k"), F.lit(10).alias("size"))
    plan = sharding.assign_shards(df, ["k"], F.col("size"), 9000)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_rows_that_cannot_be_parted_share_a_shard(spark):
    df = spark.createDataFrame([(1, 100)] * 50 + [(2, 1)], "k long, size long")
    rows = sharding.assign_shards(df, ["k"], F.col("size"), 1000).collect()
    assert len({r.shard for r in rows if r.k == 1}) == 1 and len(rows) == 51


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(i, "ab"[i % 2] if i % 10 else None, "word " * (1 + i % 40)) for i in range(1, 2000)] + [(5000, "c", "only"), (5001, "a", None), (5002, "d", "")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    first, again = (sorted(map(tuple, mixing.mix(d).collect())) for d in (docs, docs.repartition(7)))
    assert [r[:1] + r[2:] for r in first] == [r[:1] + r[2:] for r in again]
    size, taken, target = Counter(), Counter(), {}
    for _, source, words, source_size, goal, copies in map(tuple, mixing.mix(docs).collect()):
        assert 0 <= copies <= 3
        size[source] += words
        taken[source] += words * copies
        target[source] = (source_size, goal)
    assert all(target[s][0] == size[s] for s in size)
    assert sum(t for _, t in target.values()) == pytest.approx(sum(size.values()))
    assert all(t <= 3 * n + 1e-6 for n, t in target.values()) and target["c"][1] == pytest.approx(3)
    assert all(abs(taken[s] - target[s][1]) <= 40 for s in size)
    copies = {r.doc_id: r.copies for r in mixing.mix(docs).collect()}
    assert Counter(r.doc_id for r in mixing.mixed_documents(docs).collect()) == Counter({i: n for i, n in copies.items() if n})
    assert mixing.mix(docs.limit(0)).collect() == []


def test_vector_search_recall_and_odd_vectors(spark):
    x = np.random.default_rng(2).normal(size=(1500, 24)).astype(np.float32)
    x[700:760] = x[0]
    bad = [None, [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [1.0] * 3, [float("inf")] * 24]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(3000 + i, v) for i, v in enumerate(bad)] + [(None, x[1].tolist())]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = vector_search.nearest(df, F.col("vec_id") % 20 == 0, 20).orderBy("query_id", "rank").collect()
    exact, hits = x.astype(float) @ x.astype(float).T, 0
    for q in range(0, 1500, 20):
        mine = [r for r in found if r.query_id == q]
        order = [i for i in np.lexsort((np.arange(1500), -exact[q])) if i != q][:20]
        hits += len({r.vec_id for r in mine} & set(order))
        assert [r["rank"] for r in mine] == list(range(1, 21))
        assert all(r.score == pytest.approx(exact[q, r.vec_id], abs=1e-12) for r in mine)
    assert hits >= 0.9 * 75 * 20 and {r.query_id for r in found} == set(range(0, 1500, 20))
    assert [r.vec_id for r in found if r.query_id == 0] == list(range(700, 720))
    few = vector_search.nearest(df.filter("vec_id < 4"), F.lit(True), 20)
    assert few.groupBy("query_id").count().select("count").distinct().collect() == [(3,)]
    assert vector_search.nearest(df.limit(0), F.lit(True)).collect() == []


def test_pigeonhole_lookup_finds_every_code_within_the_radius():
    codes = np.random.default_rng(3).integers(0, 256, (4000, 4), dtype=np.uint8)
    index = vector_search.SubstringIndex(codes)
    distance = np.unpackbits(codes ^ codes[7], axis=1).sum(1)
    for radius in range(0, 14):
        assert index.within(codes[7], radius).tolist() == np.flatnonzero(distance <= radius).tolist()


def test_archives_round_trip(spark, scratch):
    long = "é<p>" * 60_000
    pages = [(1, "http://a/", "x"), (2, None, "x"), (3, "http://a/ b\r\nc", None), (4, "", ""), (5, "u", long), (6, "u", long), (None, "u", "x")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    files = warc.write_archives(df, scratch, segment_bytes=50_000)
    found = warc.reassemble(warc.read_segments(files)).collect()
    assert len(found) == len({r.record_id for r in found}) == 7 and files.agg(F.sum("records")).first()[0] == 7
    records, page = {r.page_id: r for r in found}, {r.record_id: r.page_id for r in found}
    assert {k: (r.type, r.refers_to and page[r.refers_to]) for k, r in records.items()} == {
        "1": ("response", None), "2": ("revisit", "1"), "3": ("response", None), "4": ("revisit", "3"), "5": ("response", None), "6": ("revisit", "5"),
        None: ("response", None),
    }
    assert records["5"].payload == long.encode() and records["3"].payload == b""
    assert all(r.digest == f"sha1:{warc.digest(bytes(r.payload))}" for r in found if r.payload is not None)
    damaged = warc.reassemble(warc.read_segments(files).filter("number IS NULL OR number != 2"))
    assert damaged.filter("page_id = '5'").first().payload is None
    assert warc.write_archives(df.limit(0), scratch).count() == 0


def test_archived_pages_keep_rows_with_null_and_repeated_ids(spark, scratch):
    long, other = "é<p>" * 60_000, "b<p>" * 60_000
    pages = [(None, "x"), (None, long), (1, long), (1, long), (1, other), (2, long), (3, "x"), (4, "x")]
    spark.createDataFrame(pages, "page_id long, html string").withColumn("url", F.lit("u")).write.parquet(f"{scratch}/pages.parquet")
    rows = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in warc.archived_pages(spark, scratch).collect())
    assert rows == {
        (None, 1, "response", None): 1, (None, 300_000, "response", None): 1, (1, 300_000, "response", None): 2, (1, 240_000, "response", None): 1,
        (2, 300_000, "revisit", 1): 1, (3, 1, "response", None): 1, (4, 1, "revisit", 3): 1,
    }


def test_chunked_framing():
    assert warc.unchunked(warc.chunked(b"ab" * 20_000)) == b"ab" * 20_000
    assert warc.unchunked(b"3;x=1\r\nabc\r\n0\r\n\r\n") == b"abc"
    assert warc.unchunked(b"5\r\nabc") is None and warc.unchunked(b"zz\r\n") is None


# Made-up pages.
ARTICLE = "<h1>Title &amp; more</h1><p>First <b>bo</b>ld\n text.<br>Line<p>Second &eacute; part with some more words in it.</p>"
PAGE = (
    "<html><head><title>T</title><script>var a='<p>no</p>'</script></head><body><nav><a href=/>Menu</a></nav><div class='cookie-notice'>Accept</div>"
    "<div class='post-{n} wide'><article>{article}</article></div><div id=comments><p>A reader says a lot</p></div><aside>Side</aside>"
    "<form>Name <input></form><footer>&copy; x</footer></body></html>"
)


def test_main_text(spark):
    text = "Title & more First bold text. Line Second é part with some more words in it."
    pages = [(i, "http://h.example/1", PAGE.format(n=i, article=ARTICLE)) for i in range(4)]
    pages += [(4, "http://h.example/2", PAGE.format(n=5, article="<p>Short.</p>")), (5, None, None), (6, "x", ""), (7, "x", "plain  words"), (8, "x", "<p>cut <a hre")]
    rows = html_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in rows} == {0: text, 1: text, 2: text, 3: text, 4: "Short.", 5: "", 6: "", 7: "plain words", 8: "cut"}


# Made-up articles whose title and lead stand outside the body.
BODY = "<div class='entry-content'><p>" + "The body has many words. " * 9 + "</p></div>"
HEAD = "<h1>Title</h1><p>The lead.</p>"
WHOLE = "Title The lead. " + ("The body has many words. " * 9).strip()


@pytest.mark.parametrize(
    "page",
    [
        f"<article>{HEAD}{BODY}</article>",
        f"<article><header class='entry-header'>{HEAD}</header>{BODY}</article>",
        f"<main>{HEAD}<article>{BODY}</article></main>",
        f"<div class='post'>{HEAD}{BODY}</div>",
        f"<div class='post'><div class='top'>{HEAD}</div>{BODY}</div>",
        f"{HEAD}{BODY}",
    ],
)
def test_title_and_lead_outside_the_body_are_kept(page):
    html = f"<body><nav>Menu</nav>{page}<div class='site-footer'>Imprint</div></body>"
    path, size = html_text.own_choice(html)
    assert html_text.main_text(html) == html_text.main_text(html, path) == WHOLE and size == len(WHOLE) - 2


@pytest.mark.parametrize(
    "page",
    [
        "<div class='site no-sidebar'>{}</div>",
        "<article class='post tag-social category-promo'>{}</article>",
        "<article class='promo'>{}</article>",
        "<div class='widget'>{}</div>",
        "<div class='comments'><article>{}</article></div>",
    ],
)
def test_articles_are_kept_whatever_their_names(page):
    aside = "<div class='post-comments'><p>A reader says a lot</p></div><div class='sidebar'>Side</div><div id='cookie-notice'>Accept</div>"
    assert html_text.main_text(f"<body>{page.format(HEAD + BODY)}{aside}</body>") == WHOLE


def test_comments_longer_than_the_article_are_left_out():
    comments = "<div id='comments'>" + "<p>A reader says a lot</p>" * 50 + "</div>"
    assert html_text.main_text(f"<body><div class='post'>{HEAD}</div>{comments}</body>") == "Title The lead."


@pytest.mark.parametrize("counts", [[0, 0], [0, 5], [1, 1], [2**i for i in range(30)], list(range(1, 2000)), [7] * 1500])
def test_huffman_round_trip(counts):
    counts = np.array(counts, np.int64)
    lengths = huffman.code_lengths(counts)
    assert lengths.max() <= huffman.LONGEST and ((lengths > 0) == (counts > 0)).all()
    assert sum(2.0 ** -int(x) for x in lengths if x) <= 1
    codec, used = huffman.Codec(lengths), np.flatnonzero(counts)
    ids = np.random.default_rng(1).choice(used, 5000) if len(used) else np.zeros(0, int)
    assert (codec.decode(*codec.encode(ids), len(ids)) == ids).all()


def test_token_files_equal_plain_encoding(spark, scratch):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    texts = [None, "", " ", "a  b\n\n c", "it's, don't!  x'll", "é ü  漢字  b \u0085 c", "<|endoftext|> x", "a<|endoftext|>b, <|endoftext|><|endoftext", "|>", "word, " * 30_000, "1,2 3.4-5\tq "]
    docs = spark.createDataFrame([(i * 7 % 13, t) for i, t in enumerate(texts)], "doc_id long, text string")
    with open(path, encoding="utf-8") as file:
        files = token_files.write_tokens(docs, scratch, file.read())
    rows = token_files.read_tokens(files).orderBy("doc_id").collect()
    start = 0
    for row, (i, text) in zip(rows, sorted((i * 7 % 13, t) for i, t in enumerate(texts)), strict=True):
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert (row.doc_id, row.start, row.n_tokens, zlib.crc32(row.ids)) == (i, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    with open(path, encoding="utf-8") as file:
        assert token_files.write_tokens(docs.limit(0), scratch, file.read()).count() == 0


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><meta charset=utf-8><title>T</title><body>{}</body>",
        "<html><head><title>T</title>{}",
        "<body><form action=/page><input type=hidden>{}</form></body>",
        "<body><!-->{}<!-- a --!></body>",
        "<body><a title=it's href=/>{}</a></body>",
        "<body><p title = \"a > b\">{}</body>",
    ],
)
def test_ordinary_but_untidy_markup(page):
    assert html_text.main_text(page.format(HEAD + BODY)) == WHOLE


def test_encoders_start_no_threads_beside_those_of_spark(monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "true")  # put back after the test
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoding.text_encoder.__wrapped__(file.read())
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"


def test_words_are_encoded_once_whatever_stands_before_them():
    """Equal to encoding whole texts, also with white space beyond ASCII; only new words cost time."""
    import random

    import pyarrow as pa

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = encoding.TextEncoder(file.read())
    rng = random.Random(5)

    def check(texts):
        ids, offsets = encoder(pa.array(texts))
        for i, text in enumerate(texts):
            assert ids[offsets[i] : offsets[i + 1]].tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids, text

    # All texts are made up for the test.
    words = ["été", "niño", "größe", "menú", "слово", "house", "tree"]
    check([" ".join(rng.choices(words, k=400)) + ".\n" + " ".join(rng.choices(words, k=400)) for _ in range(20)])
    assert len(encoder.known) < 5 * len(words)
    signs = ["\n", "\r\n", " ", "  ", "\t", "\x1c", "\u0085", "\u00a0", "\u2003", "\u2028", "\u3000", "à", "中", "€", "\u0301", "a", "Be", "'s", "12", ".", ",", "<|endoftext|>"]
    check(["".join(rng.choices(signs, k=rng.randrange(12))) for _ in range(5000)])


def test_hashing_words_needs_little_memory():
    import tracemalloc

    import pyarrow as pa

    text = pa.array(["x" * 49 + " "] * 20_000)
    tracemalloc.start()
    assert len(WordHasher().words(text)[0]) == 20_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20 << 20


def test_many_files_are_read_by_many_tasks(spark):
    from ledgerloom.llm.files import one_task_each

    files = spark.range(200).select(F.format_string("part-%05d", "id").alias("path"))
    tasks = one_task_each(files).select("path", F.spark_partition_id().alias("task")).groupBy("task").count().collect()
    assert len(tasks) > 150 and max(r["count"] for r in tasks) <= 3


@pytest.mark.parametrize("partitions", [3, 40])
def test_counts_and_filters_take_few_jobs_however_many_partitions(spark, partitions):
    from ledgerloom.llm import decontamination, frames

    changed = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {key: spark.conf.get(key) for key in changed}
    rows = spark.range(200_000).select((F.col("id") * F.col("id") % 70_001).alias("cell"), F.xxhash64("id").alias("seed")).repartition(5)
    expected = np.bincount(np.arange(200_000) ** 2 % 70_001, minlength=1 << 17)
    seeds = np.array([r.seed for r in rows.select("seed").limit(300).collect()], np.int64)
    spark.sparkContext.setJobGroup(f"counts-{partitions}", "counts and filters")
    try:
        for key, value in changed.items():
            spark.conf.set(key, value)
        counts = frames.cell_counts(rows.select("cell"), lambda batches: (b["cell"].to_numpy() for b in batches), 1 << 17)
        bits = decontamination._filter_of(spark.createDataFrame([(int(s),) for s in seeds], "seed long"))
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert (counts == expected).all()
    assert set(np.flatnonzero(np.unpackbits(bits, bitorder="little"))) == set((seeds.view(np.uint64) >> np.uint64(40)).tolist())
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"counts-{partitions}")) < 12


def test_written_shards_hold_every_row_once_under_the_limit(spark, scratch):
    df = spark.range(2000).select(F.col("id").alias("k"), F.repeat(F.lit("x"), (F.col("id") % 50).cast("int")).alias("text"), F.lit(1).alias("_hash"))
    rows = sharding.write_shards(df, f"{scratch}/shards", ["k"], F.octet_length("text"), 6000).collect()
    sizes = Counter()
    for r in rows:
        sizes[r.shard] += len(r.text)
    assert sorted((r.k, len(r.text), r["_hash"]) for r in rows) == [(k, k % 50, 1) for k in range(2000)]
    assert len(sizes) > 8 and max(sizes.values()) <= 6000 and all(r.shard_bytes == sizes[r.shard] for r in rows)
    assert {r.shard for r in sharding.write_shards(df, f"{scratch}/one", ["k"], F.octet_length("text")).collect()} == {""}
    assert sharding.write_shards(df.limit(0), f"{scratch}/none", ["k"], F.octet_length("text")).collect() == []
