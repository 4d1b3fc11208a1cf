"""Jobs on documents against brute-force versions, on made-up texts with odd rows."""

import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cohortlens.llm import arrays, decontamination, graph, near_duplicates, repeated_passages
from cohortlens.llm.decontamination import benchmark_overlaps, without_benchmark
from cohortlens.llm.membership import filter_bits, likely_among
from cohortlens.llm.packing import LENGTHS, best_fit, pack
from cohortlens.llm.quality import fit_grades, grade_documents

SCHEMA = "doc_id long, text string, id string, n_words string"


def phrase(rng, n):
    return " ".join(f"w{rng.randrange(3000)}" for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: copies, near copies, shared passages, odd white space, null, blank and long ones."""
    rng = random.Random(7)
    shared, base = phrase(rng, 60), phrase(rng, 200)
    rows = [phrase(rng, rng.randrange(1, 150)) for _ in range(30)]
    rows += [f"{phrase(rng, 20)}\n{shared}\t{phrase(rng, 9)} " for _ in range(8)]
    for changes in range(12):
        words = base.split()
        for _ in range(changes):
            words[rng.randrange(len(words))] = f"new{rng.random()}"
        rows.append("  ".join(words))
    rows += [base, base.upper(), None, "", " \n\t", "one two", "One  two", "é   \U0001f642 x", shared + " " + shared, phrase(rng, 30_000)]
    rng.shuffle(rows)
    return list(enumerate(rows))


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, "a", "b") for i, t in texts], SCHEMA).repartition(3)


def test_repeated_passages_equal_brute_force(documents, texts):
    seen, expected = set(), {}
    for doc_id, text in texts:
        words = (text or "").encode().split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            if window in seen:
                gone.update(range(at, at + 20))
            seen.add(window)
        expected[doc_id] = (len(words), len(gone), [w for i, w in enumerate(words) if i not in gone])
    rows = repeated_passages.remove_repeats(documents).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, (r.text or "").encode().split()) for r in rows} == expected
    assert sum(removed for _, removed, _ in expected.values()) > 500
    assert {r.text for r in rows if r.doc_id in [i for i, t in texts if t is None]} == {None}


def test_windows_with_half_a_hash_in_common_are_no_repeats(spark):
    """Made-up passages of 20 words: each pair differs in the last word, and the first half of its hashes is equal."""
    line = " ".join(f"w{i}" for i in range(19))
    pairs = [(43289, 276170), (140646, 204141), (160804, 225623), (162828, 200769)]
    for pair in pairs:
        a, b = (int(arrays.window_hashes(arrays.words([f"{line} n{n}"]).hashes, 20)[0]) for n in pair)
        assert a != b and a >> 32 == b >> 32
    parts = [[(pair[k], f"{line} n{pair[k]}") for pair in pairs] for k in (0, 1)]
    documents = spark.createDataFrame(parts[0], "doc_id long, text string").union(spark.createDataFrame(parts[1], "doc_id long, text string"))
    assert {r.n_removed for r in repeated_passages.remove_repeats(documents).collect()} == {0}


def test_a_line_in_every_text_is_spread_over_the_index(spark, monkeypatch):
    """Made-up texts with one line in common; the last ones repeat 30 words around it."""
    rng = random.Random(9)
    line = phrase(rng, 8)
    texts = [f"{phrase(rng, 20)} {line} {phrase(rng, 20)}" for _ in range(2000)]
    texts += [f"{phrase(rng, 10)} {' '.join(text.split()[9:39])} {phrase(rng, 10)}" for text in texts[:20]]
    documents = spark.createDataFrame(list(enumerate(texts)), "id long, text string").repartition(4)

    def most_rows():
        index = repeated_passages.posted_windows(documents, 20).where("windows is not null")
        return index.groupBy("key").count().agg({"count": "max"}).first()[0]

    assert most_rows() < repeated_passages.COMMON
    with monkeypatch.context() as patched:
        patched.setattr(repeated_passages, "MOST_SPREAD", 0)
        assert most_rows() > repeated_passages.COMMON
    removed = {r.id: r.n_removed for r in repeated_passages.remove_repeats(documents, "id").collect()}
    assert removed == {i: 30 * (i >= 2000) for i in range(2020)}


def test_factors_name_an_earlier_place_with_the_same_words(documents, texts):
    words = {i: (t or "").split() for i, t in texts}
    factors = repeated_passages.copied_factors(documents).collect()
    assert factors
    for f in factors:
        assert f.length >= 20 and (f.source_id, f.source_start) < (f.id, f.start)
        assert words[f.id][f.start : f.start + f.length] == words[f.source_id][f.source_start : f.source_start + f.length]


@pytest.mark.parametrize("percent", [80, 95])
@pytest.mark.parametrize("block", [512, 4])
def test_near_duplicates_equal_brute_force(documents, texts, percent, block, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    sets = {}
    for doc_id, text in texts:
        words = (text or "").lower().encode().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    rows = near_duplicates.near_duplicates(documents, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in sets}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(30)] + [(7, 7), (None, 3)]
    found = graph.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(30)}


def test_benchmark_passages_with_changed_words_are_found(spark):
    rng = random.Random(3)
    passages = [phrase(rng, 25) for _ in range(5)]
    changed = passages[1].split()
    changed[5] = changed[12] = changed[20] = "other"
    texts = [
        f"{phrase(rng, 30)} {passages[0].upper()} {phrase(rng, 30)}",
        f"{phrase(rng, 5)} {' '.join(changed)}",
        f"{phrase(rng, 40)} {' '.join(passages[2].split()[:6])} {phrase(rng, 40)}",
        None,
        "",
        phrase(rng, 400),
    ]
    documents = spark.createDataFrame([(i, t, "a", "b") for i, t in enumerate(texts)], SCHEMA)
    benchmark = spark.createDataFrame([*enumerate(passages), (9, None), (8, " "), (7, passages[0])], "item_id long, text string")
    found = benchmark_overlaps(documents, benchmark).collect()
    assert {(r.doc_id, r.item_id, r.equal_words, r.start, r.end) for r in found} == {(0, 0, 25, 30, 55), (1, 1, 22, 5, 30)}
    assert {r.doc_id for r in without_benchmark(documents, benchmark).collect()} == {2, 3, 4, 5}
    assert benchmark_overlaps(documents, benchmark.limit(0)).count() == 0


def test_every_token_has_one_place_in_a_sequence(spark):
    rng = random.Random(5)
    sizes = [rng.choice((3, 200, 700, 1500, 9000)) + rng.randrange(50) for _ in range(400)] + [0, None, 4096, 4097]
    rows = pack(spark.createDataFrame(list(enumerate(sizes)), "doc_id long, n_tokens long")).collect()
    pieces, bins = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append((r.start, r.start + r.n_tokens))
        bins[r.bin_id, r.bin_length].append((r.bin_offset, r.bin_offset + r.n_tokens))
    for spans, length in [(pieces[i], n) for i, n in enumerate(sizes) if n] + [(b, None) for b in bins.values()]:
        spans.sort()
        assert spans[0][0] == 0 and all(a[1] == b[0] for a, b in zip(spans, spans[1:]))
        assert length is None or spans[-1][1] == length
    assert len(pieces) == len([n for n in sizes if n]) and len(bins) == len({b for b, _ in bins})
    for (_, length), spans in bins.items():
        assert length == min(n for n in LENGTHS if n >= spans[-1][1])
    assert sum(n or 0 for n in sizes) / sum(length for _, length in bins) > 0.97


def test_a_small_rest_opens_a_small_bin():
    assert best_fit([100, 20]) == ([0, 0], [0, 100], [512])


def test_grades_on_held_out_texts(spark):
    """Texts made up for the test: bad words mark grade 0, loud ones grade 1."""
    rng = random.Random(11)
    rows = []
    for i in range(1800):
        words, grade = phrase(rng, rng.randrange(20, 80)).split(), (0, 1, 2, 2, 2, 2)[i % 6]
        for _ in range(4 if grade < 2 else 0):
            words[rng.randrange(len(words))] = rng.choice(("zilch", "naff") if grade == 0 else ("wow!!!", "buy!!!"))
        rows.append((i, " ".join(words), grade))
    documents = spark.createDataFrame(rows, "doc_id long, text string, grade int")
    model = fit_grades(documents.drop("grade"), documents.where("doc_id < 1500").select("doc_id", "grade"), 3)
    scored = grade_documents(documents.withColumnRenamed("grade", "expected_grade").withColumnRenamed("expected_grade", "g"), model)
    held_out = [r for r in scored.collect() if r.doc_id >= 1500]
    right = sum((r.grade_chances[1] >= 0.5) == (r.g == 2) for r in held_out)
    assert right / len(held_out) > 0.95
    means = [np.mean([r.expected_grade for r in held_out if r.g == grade]) for grade in range(3)]
    assert means == sorted(means)
    odd = grade_documents(spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string"), model).collect()
    assert odd[0].grade_chances == odd[1].grade_chances and 0 < odd[0].expected_grade < 2


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert near_duplicates.near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
    assert pack(none.selectExpr("doc_id", "doc_id as n_tokens")).count() == 0
    model = fit_grades(none, spark.createDataFrame([], "doc_id long, grade int"), 3)
    assert grade_documents(none, model).count() == 0


def test_repeated_and_null_ids(spark):
    text = " ".join(f"v{i}" for i in range(40))
    rows = [(None, text, "a", "b"), (1, text, "a", "b"), (1, text, "a", "b"), (2, text, "a", "b")]
    documents = spark.createDataFrame(rows, SCHEMA)
    removed = sorted((r.doc_id or 0, r.n_removed) for r in repeated_passages.remove_repeats(documents).collect())
    assert removed == [(0, 0), (1, 40), (1, 40), (2, 40)]
    groups = near_duplicates.near_duplicates(documents).collect()
    assert sorted((r.doc_id or 0, r.component_id) for r in groups) == [(0, 1), (1, 1), (1, 1), (2, 1)]


def test_large_groups_connect_as_if_all_pairs_were_compared(spark):
    """Numbers are linked if they differ by 1; the groups have far more members than a block."""
    from cohortlens.llm import graph

    def near(batches):
        for table in arrays.whole_keys(batches, "meeting"):
            frame = table.to_pandas()
            for _, own in frame.groupby("meeting"):
                own = own.sort_values("value")
                close = np.flatnonzero(np.diff(own["value"]) <= 1)
                ids = own["id"].to_numpy()
                yield pa.RecordBatch.from_arrays([pa.array(ids[close]), pa.array(ids[close + 1])], ["a", "b"])

    random = np.random.default_rng(8)
    values = {i: int(v) for i, v in enumerate(np.concatenate([np.zeros(150), random.choice(400, 150, replace=False) * 1.0]))}
    members = spark.createDataFrame([(i % 2, i) for i in values], "g long, id long")
    table = spark.createDataFrame(list(values.items()), "id long, value long")
    got = {r.node: r.component for r in graph.connected(members, "g", table, near, 10).collect()}
    for group in (0, 1):
        own = sorted((v, i) for i, v in values.items() if i % 2 == group)
        runs, last = [], None
        for value, i in own:
            if last is None or value - last > 1:
                runs.append([])
            runs[-1].append(i)
            last = value
        for run in runs:
            assert {got.get(i, i) for i in run} == {min(run)}


def test_a_new_bin_takes_the_length_that_the_rest_fills_best():
    bins, offsets, lengths = best_fit([2040, *[1500] * 10])
    assert lengths[bins[0]] == 2048 and bins.count(bins[0]) == 1
    assert all(offset + size <= lengths[bin_] for bin_, offset, size in zip(bins, offsets, [2040, *[1500] * 10]))
    mixed = sorted((int(x) for x in np.random.default_rng(1).integers(1, 4097, 3000)), reverse=True)
    _, _, lengths = best_fit(mixed)
    assert len(set(lengths)) > 1 and sum(mixed) / sum(lengths) > 0.95


def test_passages_with_one_opener_cost_little():
    """Made-up passages that all begin with the same six words."""
    import time

    passages = [f"what is the right answer to q{i} a{i} b{i} c{i} d{i} e{i} f{i} g{i}" for i in range(8000)]
    index = decontamination.PassageIndex(list(range(8000)), passages, 10, 13)
    found = arrays.words([f"{i} what is the right answer to all of this" for i in range(50)] + [passages[77]], lower=True)
    began = time.monotonic()
    assert set(index.overlaps(found.hashes, found.bounds)) == {(50, 77)}
    assert time.monotonic() - began < 50 * 0.1


def test_membership_filter_never_leaves_out_a_member(spark):
    members = spark.range(0, 50_000, 7).withColumnRenamed("id", "node")
    passed = spark.range(50_000).where(likely_among(F.col("id"), members, "node"))
    ids = {r.id for r in passed.collect()}
    assert set(range(0, 50_000, 7)) <= ids and len(ids) < 7143 + 100
    assert spark.range(9).where(likely_among(F.col("id"), members.limit(0), "node")).count() == 0


def test_membership_filter_is_small_for_few_members():
    assert [filter_bits(n) // 8 for n in (0, 500, 100_000, 10**9)] == [4096, 4096, 1 << 20, 1 << 23]
