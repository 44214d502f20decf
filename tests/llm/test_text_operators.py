"""The text operators against brute force, on small tables made up for the tests."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from atmos.llm import components, fingerprints, frames, line_dedup, mixing, packing, quality_classifier, quality_rules, repeated_strings, secret_scan, simhash, token_rollup

SCHEMA = "doc_id long, text string, lang string, source string, row string, hash int, n int"
WORDS = "oak elm ash fir yew box bay fig nut pod sap bud leaf root bark twig seed stem vine moss".split()


def prose(seed, n=80):
    rnd = random.Random(seed)
    return " ".join(rnd.choice(WORDS) + rnd.choice("aeiou") for _ in range(n))


def table(spark, rows):
    """(doc_id, text[, source]) rows with further columns whose names the operators use themselves."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "s", "kept", 5, None) for r in rows]
    return spark.createDataFrame(full, SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    """Empty and NULL texts, a missing id, a repeated row, a copy and a very long text."""
    return [
        (1, prose(1)), (2, prose(2)), (3, prose(1)), (4, ""), (5, None), (None, prose(3)), (2, prose(2)),
        (6, "one"), (7, "word " * 50_000), (8, prose(8) + "\n" + prose(1)), (9, "x" * 3000),
    ]


def test_line_runs_lose_only_later_copies(spark, odd):
    a, b, c = prose(10, 20), prose(11, 20), prose(12, 20)
    rows = odd + [(20, f"first\n{a}\n{b}\n\n{c}\nlast"), (21, f"other\n{a}\n{b}\n\n{c}\nend"), (22, f"{a[:30]}\nshort"), (23, f"{a[:30]}\nshort too")]
    out = {(r["row"]["doc_id"], r["row"]["text"]): r for r in line_dedup.remove_repeated_lines(table(spark, rows)).collect()}
    assert out[21, rows[-3][1]]["text"] == "other\nend" and out[21, rows[-3][1]]["removed_lines"] == 4
    assert out[20, rows[-4][1]]["removed_lines"] == 0 and out[23, rows[-1][1]]["removed_lines"] == 0
    assert out[3, prose(1)]["text"] == "" and out[8, odd[9][1]]["text"] == prose(8)
    assert out[5, None]["text"] is None and out[2, prose(2)]["removed_lines"] == 0
    kept = line_dedup.without_repeated_lines(table(spark, rows))
    assert kept.schema == table(spark, rows).schema and kept.count() == len(rows) - 1
    before = {line for _, t in rows for line in (t or "").split("\n")}
    assert {line for r in kept.collect() for line in (r.text or "").split("\n")} >= before - {""}


def test_every_repeated_run_of_lines_is_found(spark):
    """Short common lines stand in many surroundings, and runs share some of them."""
    rnd = random.Random(14)
    common, runs = ["a", "bb", "end", " "], [[prose(100 + 9 * i + j, rnd.randint(1, 3)) for j in range(9)] for i in range(6)]
    for run in runs:
        run[rnd.randrange(9)] = rnd.choice(common)
    texts = []
    for i in range(60):
        lines = []
        for _ in range(rnd.randint(1, 4)):
            at = rnd.randint(0, 6)
            lines += [*rnd.choices(common, k=rnd.randint(0, 3)), *rnd.choice(runs)[at : at + rnd.randint(1, 9)], prose(1000 + 10 * i + len(lines), 2)]
        texts.append(lines)
    seen, expected = set(), {}
    for doc, lines in enumerate(texts):
        solid, gone = [i for i, x in enumerate(lines) if x.strip()], set()
        for a in range(len(solid)):
            for b in range(a, len(solid)):
                run = tuple(lines[i] for i in solid[a : b + 1])
                if sum(map(len, run)) >= 40:
                    if run in seen:
                        gone.update(solid[a : b + 1])
                    seen.add(run)
        expected[doc] = [lines[i] for i in solid if i not in gone]
    got = line_dedup.remove_repeated_lines(table(spark, [(i, "\n".join(x)) for i, x in enumerate(texts)]), 40).collect()
    assert {r["row"]["doc_id"]: [x for x in r["text"].split("\n") if x.strip()] for r in got} == expected


def test_simhash_groups_equal_brute_force(spark, odd):
    rows = odd + [(100 + i, prose(30 + i % 7, 60 + i // 7)) for i in range(40)]
    found = simhash.near_duplicate_groups(table(spark, rows)).collect()
    assert len(found) == len(rows)
    bits = [r.bits & (2**64 - 1) for r in found]
    group = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            group[i] = min(group[j] for j in range(len(rows)) if (bits[i] ^ bits[j]).bit_count() <= 4)
    for i, r in enumerate(found):
        members = [found[j].doc_id for j in range(len(rows)) if group[j] == group[i]]
        named = [m for m in members if m is not None]
        assert r["first"]["doc_id"] == (min(named) if named else None)
    kept = simhash.keep_one_of_each_group(table(spark, rows))
    assert kept.count() == len(set(group)) and kept.columns == table(spark, rows).columns


def test_covering_masks_leave_no_pair_out():
    masks = [m & (2**64 - 1) for m in simhash.covering_masks(4)]
    rnd = random.Random(5)
    for _ in range(3000):
        difference = sum(1 << i for i in rnd.sample(range(64), 4))
        assert any(difference & m == 0 for m in masks)


def test_table_entries_are_not_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    prints = frames.written(spark.range(1000).select(F.xxhash64("id").alias("bits")), "fingerprints")
    plan = simhash.fingerprint_links(prints)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_near_duplicates_are_joined_without_broadcasts(spark, odd):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10MB")
    docs = table(spark, odd)
    pairs = spark.createDataFrame([(2, 1), (3, 2)], "a long, b long")
    for found in simhash.near_duplicate_groups(docs), simhash.keep_one_of_each_group(docs), components._star(pairs)[1]:
        assert found.collect()
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(components.components(links).collect())
    assert got == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_quality_rules_equal_brute_force(spark, odd):
    repeated = " ".join(WORDS[:9]) + " " + " ".join(WORDS[:9]) + " end"
    rows = odd + [(30, repeated), (31, "a\n a\na\n\n\na")]
    got = {(r.doc_id, r.n_words): r for r in quality_rules.judge(table(spark, rows)).collect()}
    assert got[30, 19].n_repeat_words == 18 and got[31, 4].n_dup_lines == 2
    assert got[1, 80].kept and not got[7, 50_000].kept and not got[5, 0].kept and got[5, 0].base_failed
    noise = "".join(random.Random(1).choices("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789+/", k=6000))
    spaced = " ".join(noise[i : i + 9] for i in range(0, 6000, 9))
    assert not quality_rules.judge(table(spark, [(1, spaced)])).first().kept


def test_mix_reaches_targets(spark, odd):
    rows = [(i, prose(i, 40 + i % 50), "abcd"[min(i % 7, 3)]) for i in range(400)] + [(None, "", None), (900, None, "e"), (901, prose(3), None)]
    sizes, chosen, _ = mixing.plan_mix(table(spark, rows))
    got = mixing.with_taken(sizes, chosen)
    assert got.count() == len(rows) and got.where("taken > 2 * size or taken < 0").count() == 0
    by = {r.source: r for r in got.groupBy("source").agg(F.sum("size").alias("size"), F.sum("taken").alias("taken"), F.first("target").alias("target")).collect()}
    total = sum(r["size"] for r in by.values())
    assert sum(r.target for r in by.values()) == pytest.approx(1.5 * total)
    assert all(abs(r.taken - r.target) <= 0.02 * r.target + mixing.BLOCK_WORDS for r in by.values())
    assert all(r.target <= 2 * r["size"] for r in by.values())
    mixed = mixing.mixed_documents(table(spark, rows))
    assert mixed.columns == table(spark, rows).columns and mixed.count() > len(rows)
    assert mixing.mixed_documents(table(spark, odd).limit(0)).count() == 0


def test_sketch_difference_is_exact():
    rnd = random.Random(2)
    ones, twos, expected = [], [], []
    for _ in range(60):
        a, b = ([rnd.randrange(2**64) for _ in range(rnd.choice([0, 1, 60, 3000]))] for _ in range(2))
        common = [rnd.randrange(2**64) for _ in range(rnd.randint(0, 60))]
        ones.append(np.array(a + common, np.uint64))
        twos.append(np.array(b + common, np.uint64))
        expected.append(len(common) / len(a + b + common) if a + b + common else 1.0)
    assert fingerprints.likeness(ones, twos) == pytest.approx(expected)
    one, two, other = fingerprints.as_text([fingerprints.digests(x) for x in ("a\nb", "b\na", "a\nc")])
    assert one == two != other and fingerprints.as_text([]) == []


def test_fingerprints_of_odd_texts(spark, odd):
    got = table(spark, odd).select("doc_id", "text", fingerprints.compare("text", "text", "lang").alias("c")).collect()
    assert all(r.c.likeness_1 == 1.0 and r.c.fingerprint == r.c.fingerprint_1 for r in got) and len(got) == len(odd)


def test_secrets_are_found_and_prose_is_left(spark, odd):
    # Keys and passwords made up for the test.
    rnd = random.Random(4)
    key = "".join(rnd.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", k=64))
    text = f'é api_key = "hunter2x" and token: abc AKIA{"Q7" * 10} {"0a" * 14} {key} end'
    plain = " ".join(f"{prose(i, 3).replace(' ', '-')}-chapter-{i}-of-the-long-tree-book" for i in range(300))
    rows = odd + [(40, text), (41, plain)]
    got = {r.doc_id: [(text[s.start : s.end], s.kind) for s in r.spans] for r in secret_scan.scan(table(spark, rows)).collect() if r.spans or r.doc_id == 41}
    assert got == {40: [('api_key = "hunter2x', 0), ("AKIA" + "Q7" * 10, 1), ("0a" * 14, 2), (key, 3)], 41: []}


def test_keys_without_a_digit_are_found(spark):
    # Keys made up for the test.
    keys = ["qZvKpRtXwBnJdLmYhGcS", "MZXWKYTBOJUHGQVRCLPA", "TkQ/hWzbXyNe+RoUvJaLpDgs"]
    plain = " ".join(f"{prose(i, 4).replace(' ', '-')}-Chapter-of-the-Tree-Book" for i in range(300))
    rows = [(i, f"see {key} here") for i, key in enumerate(keys)] + [(9, plain)]
    got = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in secret_scan.scan(table(spark, rows)).collect()}
    assert got == {**{i: [(4, 4 + len(key))] for i, key in enumerate(keys)}, 9: []}


def test_classifier_learns_what_labels_mark(spark):
    rows = [(i, prose(i) if i % 3 else prose(i).upper().replace(" ", "!! ")) for i in range(300)] + [(999, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, quality int")
    docs = table(spark, rows)
    model = quality_classifier.train(docs, labels)
    got = {r.doc_id: r.s for r in docs.select("doc_id", quality_classifier.score(model).alias("s")).collect()}
    assert all((got[i] >= 0.7) == (i % 3 > 0) for i in range(200, 300)) and 0 <= got[999] <= 1
    untrained = quality_classifier.train(docs, labels.limit(0))
    assert docs.select(quality_classifier.score(untrained).alias("s")).first().s == pytest.approx(0.5)


def test_token_totals_follow_changes(spark, odd, scratch_dir):
    folder = os.environ["TOKENIZER_DIR"]
    old = token_rollup.token_counts(table(spark, odd), folder=folder)
    new = token_rollup.token_counts(table(spark, [(1, prose(50, 10))]), folder=folder)
    path = os.path.join(scratch_dir, "totals")
    for batch, changes in (
        ("a", token_rollup.inserted(old)), ("b", token_rollup.revised(old.where("doc_id = 1"), new)), ("a", token_rollup.inserted(old)), ("c", token_rollup.deleted(old.where("doc_id = 7"))),
    ):
        token_rollup.commit(changes, path, batch)
    expected = old.where("doc_id not in (1, 7) or doc_id is null").union(new).agg(F.count("*"), F.sum("tokens")).first()
    total = token_rollup.totals(spark, path).collect()
    assert [(r.documents, r.tokens) for r in total] == [tuple(expected)]


def test_packing_places_every_token_once(spark, odd):
    rows = odd + [(200 + i, prose(i, i * 7)) for i in range(60)]
    placed = packing.packed(table(spark, rows)).collect()
    bins = {}
    for r in placed:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in bins.values():
        pieces.sort()
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))] and sum(n for _, n in pieces) <= 1024
    total = sum(r.length for r in placed)
    assert len(bins) <= -(-total // 1024) + 2
    tokens = packing.encoding(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY))
    ids = [*tokens.encode_ordinary(prose(1)), packing.END_TOKEN]
    assert [(r.start, r.length, r.ids) for r in placed if r.doc_id == 1] == [(0, len(ids), ids)]
    long = sorted((r.start, r.ids) for r in placed if r.doc_id == 7)
    assert [i for _, piece in long for i in piece] == [*tokens.encode_ordinary("word " * 50_000), packing.END_TOKEN]
    crc = table(spark, [(1, "")]).select(packing.checksum(F.array(*map(F.lit, ids))).alias("c")).first().c
    assert crc == zlib.crc32(np.array(ids, "<u4").tobytes())
    assert [r.length for r in placed if r.doc_id == 5] == [1]
    assert packing.packed(table(spark, odd).limit(0)).count() == 0


def test_token_ids_equal_the_vocabulary_file():
    """Marks of added tokens, long blank runs and odd characters, made up for the test."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY)
    reference = Tokenizer.from_file(os.path.splitext(path)[0] + ".json")
    rnd = random.Random(12)
    noise = ["".join(chr(rnd.choice([rnd.randrange(1, 0x250), rnd.randrange(0x2000, 0xD800), rnd.randrange(0xE000, 0x20000)])) for _ in range(40)) for _ in range(300)]
    for text in ["one<|endoftext|>two <|endoftext|>", "a" + " " * 1_000_000 + "b", "\n" * 1_200_000, "", "<|endoftext", prose(1), *noise]:
        assert packing.token_ids(text, path).tolist() == reference.encode(text, add_special_tokens=False).ids
    assert packing.token_ids("<|endoftext|>", path).tolist() == [50256] and len(packing.token_ids(None, path)) == 0


def test_fullest_combination_is_the_best():
    rnd = random.Random(9)
    for _ in range(200):
        counts = {rnd.randint(1, 20): rnd.randint(1, 3) for _ in range(rnd.randint(1, 5))}
        sums = {max(counts)}
        for length, n in counts.items():
            n -= length == max(counts)
            sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= 30}
        chosen = packing.fullest(counts, 30)
        assert sum(k * n for k, n in chosen.items()) == max(sums) and all(n <= counts[k] for k, n in chosen.items())


@pytest.mark.parametrize("crowded_bytes", [repeated_strings.CROWDED_BYTES, 150])
def test_repeated_strings_equal_brute_force(spark, odd, crowded_bytes):
    rnd = random.Random(6)
    shared = [prose(60 + i, 15) for i in range(4)]
    rows = odd + [(300 + i, prose(i, 9) + rnd.choice(shared)[: rnd.randint(20, 90)] + prose(90 + i, 9)) for i in range(40)]
    got = repeated_strings.remove_repeats(table(spark, rows), crowded_bytes).collect()
    texts = [(r[0], (r[1] or "").encode()) for r in rows]
    holders = {}
    for doc, t in texts:
        for i in range(len(t) - 49):
            holders[t[i : i + 50]] = min(holders.get(t[i : i + 50], 2**63 - 1), 2**63 - 1 if doc is None else doc)
    expected = []
    for doc, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 49):
            if holders[t[i : i + 50]] < (2**63 - 1 if doc is None else doc):
                gone[i : i + 50] = True
        expected.append((str(doc), hashlib.sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest(), int(gone.sum())))
    assert sorted((str(r.doc_id), hashlib.sha256(r.kept).hexdigest(), r.n_removed) for r in got) == sorted(expected)


def test_text_around_a_crowded_anchor_is_not_held(monkeypatch):
    """One phrase in 40,000 different sentences: a task passes them on instead of gathering them."""
    sizes, settle = [], repeated_strings.smallest_owners
    monkeypatch.setattr(repeated_strings, "smallest_owners", lambda pieces, owners: sizes.append(sum(map(len, pieces))) or settle(pieces, owners))
    pieces = [b"%09d" % i + b"a phrase that everybody uses" * 2 for i in range(40_000)] + [b"x" * 60, b"y" * 60]
    anchor, zero = [1] * 40_000 + [2, 2], [0] * len(pieces)
    whole = pa.RecordBatch.from_pydict({"anchor": anchor, "piece": pieces, "owner": range(len(pieces)), "version": zero, "start": zero})
    out = pa.Table.from_batches(repeated_strings._find_repeats(whole.slice(i, 5000) for i in range(0, len(pieces), 5000)))
    assert max(sizes) <= 2 * repeated_strings.CROWDED_BYTES
    assert out["piece"].null_count == 0 and sorted(out["owner"].to_pylist()) == list(range(40_000))


@pytest.mark.parametrize("shard_bytes", [20, 50, 10_000])
def test_shards_merge_to_the_smallest_owner(shard_bytes):
    rnd = random.Random(3)
    for _ in range(60):
        pieces = [bytes(rnd.choice(b"ab") for _ in range(rnd.randint(6, 40))) for _ in range(rnd.randint(1, 9))]
        owners = np.array([rnd.randint(0, 5) for _ in pieces])
        want = []
        for p in pieces:
            want += [min(o for q, o in zip(pieces, owners) if p[i : i + 6] in q) for i in range(len(p) - 5)] + [repeated_strings.LAST] * 5
        assert repeated_strings.smallest_owners(pieces, owners, 6, shard_bytes).tolist() == want


def test_empty_tables_give_empty_results(spark):
    none = table(spark, [(1, "x")]).limit(0)
    results = [
        line_dedup.without_repeated_lines(none), simhash.near_duplicate_groups(none), simhash.keep_one_of_each_group(none), quality_rules.judge(none),
        none.select(fingerprints.compare("text", "text", "lang").alias("c")), secret_scan.scan(none), repeated_strings.remove_repeats(none),
        quality_classifier.keep_good(none, spark.createDataFrame([(1, 1)], "doc_id long, quality int")),
        token_rollup.token_counts(none, folder=os.environ["TOKENIZER_DIR"]),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_long_strings_of_copies_go_whole(spark):
    """Copies of a text lose all of it, short ones nothing, and rows that share an id keep theirs."""
    long, short = prose(5), "short text"
    rows = [(3, long), (1, long), (1, long), (1, short), (2, short), (4, long[:49]), (4, long[:50]), (None, long)]
    got = repeated_strings.remove_repeats(table(spark, rows)).collect()
    kept = sorted((str(r.doc_id), r.kept.decode(), r.n_spans) for r in got)
    assert kept == sorted([("3", "", 1), ("1", long, 0), ("1", long, 0), ("1", short, 0), ("2", short, 0), ("4", long[:49], 0), ("4", "", 1), ("None", "", 1)])
