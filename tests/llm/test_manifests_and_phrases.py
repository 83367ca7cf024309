"""Merkle proofs, frequent phrases and fingerprints against plain Python versions, on small rows that the tests make up."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import fingerprints, merkle, phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, run string, tree string, words int, _block int"


def documents(spark, rows):
    """Rows (doc_id, source, lang, text) as a table with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, s, g, None if t is None else len(t), t, "x", "y", 1, 2) for i, s, g, t in rows], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(items):
    """The root over ``items`` and, for each, the (run, place) pairs from itself to the root."""
    paths, at, level = [[] for _ in items], list(range(len(items))), items
    while len(level) > 1:
        for path, i in zip(paths, range(len(items))):
            first = at[i] // 8 * 8
            path.append((level[first : first + 8], at[i] - first))
            at[i] //= 8
        level = [sha("".join(level[k : k + 8])) for k in range(0, len(level), 8)]
    return level[0], paths


def expected_proofs(rows):
    groups, out = defaultdict(list), []
    for row in rows:
        groups[row[2]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {}
    for name in names:
        leaves = sorted((i is not None, i or 0, sha("".join(map(field, (i, s, g, None if t is None else len(t), t)))), s, t) for i, s, g, t in groups[name])
        trees[name] = (leaves, *climb([leaf[2] for leaf in leaves]))
    root, top_paths = climb([trees[name][1] for name in names])
    for name, top_path in zip(names, top_paths):
        leaves, subroot, paths = trees[name]
        for (filled, i, leaf, s, t), path in zip(leaves, paths):
            i = i if filled else None
            found = t.translate(LOWER) if t is not None and i is not None and zlib.crc32(str(i).encode()) % 3 == 0 else t
            folded, siblings = sha("".join(map(field, (i, s, name, None if t is None else len(t), found)))), ""
            for run, place in path + top_path:
                siblings += "".join(run[:place] + run[place + 1 :])
                folded = sha("".join(run[:place] + [folded] + run[place + 1 :]))
            out.append((i, leaf, subroot, root, sha(siblings), folded, folded == root))
    return Counter(out)


def proofs(docs):
    lower = F.when(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0, F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).otherwise(F.col("text"))
    return Counter(map(tuple, merkle.prove(docs, ["doc_id", "source", "lang", "n_chars", "text"], "doc_id", "lang", {"text": lower}).collect()))


def test_proofs_equal_a_plain_climb(spark, monkeypatch):
    rows = [(i * 3, None if i % 7 == 0 else "web", ["en", "de", "é", None][min(i % 9, 3)], f"Text Nº {i}") for i in range(300)]
    rows += [(901, "s", "lone", "A"), (902, None, "", None), (903, "s", "", ""), (None, "s", "en", "No id"), (0, "s", "en", "Same id"), (904, "s", "de", "Long " * 200_000)]
    rows += [(1000 + g, "s", f"group {g}", "One") for g in range(12)]
    monkeypatch.setattr(merkle, "LEAVES_PER_TASK", 50)  # a group then spans several tasks
    assert proofs(documents(spark, rows)) == expected_proofs(rows)


@pytest.mark.parametrize("rows", [[], [(1, "s", "en", "Only")], [(1, "s", None, "a"), (2, "s", None, "B")], [(5, "s", "en", "Twice")] * 9])
def test_proofs_of_few_rows(spark, rows):
    assert proofs(documents(spark, rows)) == (expected_proofs(rows) if rows else Counter())


def expected_phrases(rows, least, most, share):
    counts, total, out = defaultdict(Counter), Counter(), set()
    for _, _, lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        candidates, ranked = {p: a for p, a in f.items() if len(p) > 1 and a >= least}, []
        for p, a in candidates.items():
            if any(100 * n >= share * a for q, n in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out |= {(lang, i, p.decode(), -a, left, right, total[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:most], 1)}
    return out


@pytest.mark.parametrize("bits", [phrases.BITS, 1 << 10])  # with few bits most phrases share one
def test_phrases_equal_a_plain_count(spark, bits):
    rng = random.Random(4)
    common = ["New York City", "ab ab ab ab", "Über\xa0uns\tdort", "x, y x", "one\ntwo", "la la"]
    rows = [(i, "s", rng.choice(["en", "en", "de", None, "und"]), " ".join(rng.choice(common + [f"w{rng.randrange(60)}"] * 8) for _ in range(rng.randrange(60)))) for i in range(400)]
    rows += [(500, "s", "en", None), (501, "s", "en", ""), (502, "s", "fr", " \t. "), (503, None, "de", "tok " * 300_000), (503, None, "de", "New York City")]
    found = [tuple(r) for r in phrases.collocations(documents(spark, rows), least=10, most=60, bits=bits).collect()]
    assert len(found) == len(set(found)) and set(found) == expected_phrases(rows, 10, 60, 50)


def test_phrases_of_an_empty_table(spark):
    assert phrases.collocations(documents(spark, [])).collect() == []


def test_fingerprints_tell_edits_from_other_texts(spark):
    rng = random.Random(9)
    vocabulary = [f"term{i}" for i in range(3000)]
    texts = {i: " ".join(rng.choice(vocabulary) for _ in range(rng.randrange(20, 400))) for i in range(0, 600, 2)}
    texts |= {601: "", 602: None, 603: "?!", 604: "\U0001f600 Ünï 12", 605: "\U0001f600 Ünï 12", 700: texts[0], 701: "word " * 100_000}
    found = {r.doc_id: r for r in fingerprints.edited_fingerprints(documents(spark, [(i, "s", "en", t) for i, t in texts.items()])).collect()}
    ids = sorted(texts, reverse=True)
    assert found.keys() == texts.keys()
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, cut = texts[i] or "", len(texts[i] or "") // 3
        edited = text[: len(text) - cut] + (texts[after] or "")[:cut]
        assert (found[i].n_chars, found[i].edited_sha256) == (len(text), sha(edited))
        assert 0 <= found[i].near_next <= 1 and 0 <= found[i].near_edited <= 1
        if edited == text:
            assert found[i].near_edited == 1 and found[i].fingerprint == found[i].edited_fingerprint
    assert found[0].fingerprint == found[700].fingerprint and found[604].fingerprint == found[605].fingerprint
    assert found[601].fingerprint == found[602].fingerprint != found[603].fingerprint
    plain = [found[i] for i in range(0, 598, 2)]
    assert sum(r.near_edited > r.near_next for r in plain) > 0.95 * len(plain)
    assert sum(r.near_next for r in plain) < 0.05 * len(plain)


def test_neighbours_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK_BYTES", 64)
    rows = [(i * i, "s", "en", f"text {i}") for i in range(100)] + [(4, "s", "en", "text 2b"), (None, "s", "en", "none")]
    got = fingerprints.with_next(documents(spark, rows).select("doc_id", "text"), "doc_id", ["text"]).collect()
    order = sorted(rows, key=lambda r: (r[0] is None, -(r[0] or 0), r[3]))
    following = {r[3]: n[3] for r, n in zip(order, order[1:] + order[:1])}
    assert {r.text: r.next_text for r in got} == following


def test_fingerprints_of_few_rows(spark):
    assert fingerprints.edited_fingerprints(documents(spark, [])).collect() == []
    only = fingerprints.edited_fingerprints(documents(spark, [(None, None, None, "abcdef")])).first()
    assert only.edited_sha256 == sha("abcdab") and only.n_chars == 6
