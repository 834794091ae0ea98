"""Operations on documents against plain restatements of what they promise. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from roadledger.llm import benchmark_leaks, importance, near_duplicates, packing, personal_data, repeated_lines

SCHEMA = "doc_id long, text string, batch int, part string, leaks int"


@pytest.fixture(scope="module")
def odd(spark):
    """Repeated rows, missing ids and texts, a long text and columns with clashing names."""
    rows = [
        (1, "one two three\nfour five\n\nsix seven\neight", 1, "a", 1),
        (1, "one two three\nfour five\n\nsix seven\neight", 1, "a", 1),
        (2, "zero\none two three\nfour five\nsix seven\nnine", 2, None, 2),
        (3, None, 3, "c", 3),
        (4, "", None, "d", 4),
        (None, "four five\nsix seven\neight", 5, "e", None),
        (6, "word " * 60_000, 6, "f", 6),
    ]
    return spark.createDataFrame(rows, SCHEMA).cache()


def test_repeated_lines_against_search(spark):
    rng = random.Random(4)
    lines = ["a", "b", "c", "d e", " ".join(["long"] * 25), " ".join(["half"] * 12), " ".join(["rest"] * 9)]
    texts = {i: "\n".join(rng.choice(lines[: 4 if i < 40 else 7]) for _ in range(rng.randint(0, 12))) for i in range(120)}
    seen, expected = {}, {}
    for i, text in texts.items():
        lines, gone = [line for line in text.split("\n") if line], set()
        for at in range(len(lines)):
            sizes = [n for n in (1, 2, 3) if at + n <= len(lines) and (n == 3 or len(" ".join(lines[at : at + n]).split()) >= 20)]
            if sizes:
                first = seen.setdefault(tuple(lines[at : at + sizes[0]]), (i, at))
                if first[0] < i or at >= first[1] + sizes[0]:
                    gone |= set(range(at, at + sizes[0]))
        expected[i] = "\n".join(line for at, line in enumerate(lines) if at not in gone)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    assert {r.doc_id: r.text for r in repeated_lines.without_repeated_lines(docs).collect()} == expected


def test_repeated_lines_of_odd_rows(odd):
    got = repeated_lines.without_repeated_lines(odd)
    assert got.columns == [*odd.columns, "lines_removed"]
    texts = {(r.doc_id, r.part): r.text for r in got.collect()}
    assert got.count() == odd.count()
    assert texts[2, None] == "zero\nnine" and texts[None, "e"] == "" and texts[3, "c"] is None


def test_signatures_estimate_weighted_similarity():
    rng = random.Random(1)
    base = [f"w{rng.randint(0, 400)}" for _ in range(400)]
    edited = [*base[:150], "new", *base[151:300], *["a b c d e f"] * 30]
    pair = [" ".join(base), " ".join(edited)]
    exact = near_duplicates.overlap(*pair)
    signs = near_duplicates.signatures(pair)
    assert abs((signs[0] == signs[1]).mean() - exact) < 0.15


def test_near_duplicates_against_all_pairs(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(12):
        words = [f"w{rng.randint(0, 999)}" for _ in range(120)]
        for _ in range(rng.randint(1, 6)):  # chains of edited copies
            texts.append(" ".join(words))
            words[rng.randrange(120)] = "x"
    rng.shuffle(texts)
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if texts[i] == texts[j] or near_duplicates.overlap(texts[i], texts[j]) >= 0.8:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.group_id for r in near_duplicates.with_group(docs).collect()} == dict(enumerate(group))


def test_large_family_in_parts(spark):
    """A family of texts from one template around the threshold, compared in parts of a few texts each."""
    rng = random.Random(5)
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(["new" + str(rng.random()) if i in changed else w for i, w in enumerate(base)]) for n in range(250) for changed in [set(rng.sample(range(100), rng.choice([1, 2, 3, 4])))]]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if group[i] != group[j] and near_duplicates.overlap(texts[i], texts[j]) >= 0.8:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    assert len(set(group)) > 5
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for part in (near_duplicates.PART, 6000):
        rows = near_duplicates.text_groups(docs, part).collect()
        assert sorted(r.first_order for r in rows) == sorted(group)


def test_near_duplicates_of_odd_rows(odd):
    kept = near_duplicates.without_near_duplicates(odd)
    assert kept.columns == odd.columns
    # Doc 1 stays once; the missing and the empty text are copies.
    assert sorted((r.doc_id or 99) for r in kept.collect()) == [1, 2, 3, 6, 99]


def test_leaks_are_found_and_clean_texts_left_alone(spark, odd):
    rng = random.Random(3)

    def words(n):
        return " ".join(f"v{rng.randint(0, 300)}" for _ in range(n))

    items = [(i, f"{words(n)}? {words(6)}.") for i, n in enumerate([12, 30, 70, 200])] + [(9, None), (None, "x"), (0, None)]
    docs = [(i, f"{words(150)}\n{t.upper().replace(' ', ' , ')} {words(90)}") for i, t in items[:4]] + [(5, words(900)), (6, None)]
    found = benchmark_leaks.with_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found.collect()} == {0: [0], 1: [1], 2: [2], 3: [3], 5: [], 6: []}
    none = spark.createDataFrame([], "item_id long, text string")
    assert benchmark_leaks.without_leaks(odd, none).count() == odd.count()


def test_leaks_without_their_rarest_words():
    """An item is found by 0.8 of its runs even if all its telling words are in the rest."""
    rng = random.Random(8)
    common = [f"c{i}" for i in range(20)]
    items = [(i, " ".join([*rng.sample(common, 20), *(f"rare{i}x{j}" for j in range(4))])) for i in range(50)]
    index = benchmark_leaks.ItemIndex(items)
    for i, text in items:
        assert [x[0] for x in index.search("before it " + text.split(" rare")[0] + " after it")] == [i]


def test_packed_sequences_are_the_whole_text_within_budget(odd):
    rows = packing.packed(odd, longest=1000, budget=5000).orderBy("doc_id", "part", "sequence").collect()
    assert "".join(r.text for r in rows if r.doc_id == 6) == "word " * 60_000
    sizes = {}
    for r in rows:
        if r.bucket:
            assert r.n_tokens <= r.bucket
            sizes[r.batch_] = sizes.get(r.batch_, 0) + r.bucket
    assert max(sizes.values()) <= 5000
    assert [r.batch_ for r in rows if r.doc_id in (3, 4)] == [None, None]


def test_personal_data_forms_and_contexts(spark):
    texts = [
        "x@y@z.com a@b.c.@d.e 1.2.3.4.5 300.1.2.3.4 001.002.0003.255",
        "é😀 4111 1111 1111 1111 and +1 (706) 555-3138; 4111111111111112",
        None,
        "",
        "9" * 100_000 + "a" * 100_000,
        *[f"please call me at +1 (70{i}) 555-31{i}8 now" for i in range(8)],
        "please call me at 706-555-3138 now",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end], s.form) for s in r.personal_data] for r in personal_data.with_personal_data(docs).collect()}
    assert got[0] == [("email", "y@z.com", True), ("email", "a@b.c", True), ("email", ".@d.e", True), ("ip", "1.2.3.4", True), ("ip", "001.002.0003.255", True)]
    assert got[1] == [("card", "4111 1111 1111 1111", True), ("phone", "+1 (706) 555-3138", True)]
    assert got[2] == got[3] == got[4] == []
    assert got[13] == [("phone", "706-555-3138", False)]


PLAIN_FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, value):
    digits = [int(c) for c in value if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in value.split("."))
    if kind == "card":
        doubled = [sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(reversed(digits))]
        return 16 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 8 <= len(digits) <= 15


def test_personal_data_against_plain_search(spark, data_root):
    rng = random.Random(6)
    made_up = ["10.0.0.1 127.0.0.1 0.0.0.0 000.00.0.0256 256.0.0.1 00.255.255.255", "a@b.c, 192.168.0.0.1"]
    pieces = ["10.0.0.1", "0.0.0.0", "+1 0", "4111111111111111", "5500-0000-0000-0004", "@x.y", "a", ".", " ", "-", "0", "+", "(", "255", "é"]
    made_up += ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 12))) for _ in range(300)]
    odd = [r.text for r in spark.read.parquet(str(data_root / "odd" / "documents.parquet")).collect()]
    docs = spark.createDataFrame(list(enumerate([*made_up, *odd])), "doc_id long, text string")
    for r in personal_data.with_personal_data(docs).collect():
        expected = [(k, m.start(), m.end()) for k, form in PLAIN_FORMS.items() for m in re.finditer(form, r.text or "") if _valid(k, m[0])]
        assert [(s.kind, s.start, s.end) for s in r.personal_data if s.form] == expected, r.text


def test_personal_data_digest(spark, data_root):
    folder = str(data_root / "sf0.001")
    for r in personal_data.find_personal_data(spark, folder).collect():
        spans = r.spans.split(",") if r.spans else []
        if len(spans) == r.n_email + r.n_ip + r.n_card + r.n_phone:  # nothing found by context
            assert r.base_sha256 == hashlib.sha256(r.spans.encode()).hexdigest()


def test_selection_keeps_good_documents(spark, odd, data_root):
    folder = str(data_root / "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    # Trained on one half of the labels, judged on the other.
    chosen = importance.with_selection(docs, labels.where("doc_id % 2 = 0")).join(labels.where("doc_id % 2 = 1"), "doc_id")
    shares = chosen.groupBy("quality", "toxic").agg(F.avg(F.col("selected").cast("int")).alias("share")).collect()
    share = {(r.quality, r.toxic): r.share for r in shares}
    assert share[1, 0] > 0.97 and share[1, 1] < 0.25 and share[0, 0] < 0.4, share
    none = labels.limit(0)
    kept = importance.select_quality_documents(odd, none)
    assert kept.columns == odd.columns and {r.doc_id for r in kept.collect()} == {1, 2, 6, None}


def test_kth_largest(spark):
    values = spark.createDataFrame([(float(x * x % 101),) for x in range(200)] + [(None,)], "v double")
    ordered = sorted((x * x % 101 for x in range(200)), reverse=True)
    assert [importance.kth_largest(values, "v", k) for k in (1, 50, 200)] == [ordered[0], ordered[49], ordered[199]]


@pytest.mark.parametrize(
    "job",
    [
        repeated_lines.without_repeated_lines,
        near_duplicates.without_near_duplicates,
        packing.packed,
        personal_data.with_personal_data,
    ],
)
def test_empty_tables(odd, job):
    assert job(odd.limit(0)).count() == 0
