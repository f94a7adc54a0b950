import random
import re

from pyspark.sql import functions as F

from farebook.llm.components import components
from farebook.llm import near_dedup
from farebook.llm.near_dedup import fewest_matches, near_duplicate_groups

SCHEMA = "doc_id long, text string, component_id string"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows):
    """Compare all pairs."""
    sets = sorted((doc, shingles(text)) for doc, text in rows)
    label = {doc: doc for doc, _ in sets}
    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= 75 * len(x | y) and label[a] != label[b]:
                low, high = sorted((label[a], label[b]))
                label = {doc: low if of == high else of for doc, of in label.items()}
    return {doc: (len(s), label[doc], label[doc] == doc) for doc, s in sets}


def invented_rows():
    """Made-up texts: near-copies with few or many edits, exact copies, odd values."""
    rng = random.Random(5)
    prose = lambda n: [rng.choice("river stone light maré 的 x1 sea".split()) + str(rng.randrange(50)) for _ in range(n)]
    rows = []
    for group in range(12):
        base = prose(rng.randrange(30, 200))
        for _ in range(14):
            copy = list(base)
            for _ in range(rng.randrange(1 + len(base) // 20)):
                copy[rng.randrange(len(copy))] = "edit"
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    rows += [(2000, None), (2001, ""), (2002, " \n"), (2003, ""), (2004, "one two"), (2005, "One  TWO"), (2006, "É a b"), (2007, "é a b"), (-3, rows[5][1].upper())]
    return rows


def test_equals_a_comparison_of_all_pairs(spark):
    rows = invented_rows()
    documents = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    for block in (2_000, 5):
        got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicate_groups(documents, block=block).collect()}
        assert got == expected(rows)


def test_rows_sent_for_near_copies_grow_in_proportion(spark):
    """A group of near-copies apart from a few strangers: each row is sent about once or twice, however many blocks there are."""
    sent = []

    def links(rows):
        sent.append(rows.count())
        friends = rows.where("doc_id >= 10")
        return friends.groupBy("group").agg(F.min("doc_id").alias("b")).join(friends, "group").select("doc_id", "b")

    members = spark.range(4_000).selectExpr("id as doc_id", "0L as key")
    found = near_dedup._connected(members, "key", 50, links)
    assert found.where("component_id != 10").isEmpty() and found.count() == 3_989
    assert sent[0] < 2 * 4_000 + 80 * near_dedup.PIVOTS and sent[1] < 1.3 * 4_000


def test_repeated_and_null_ids_and_no_rows(spark):
    text = "a line of text that has more than five words"
    rows = [(None, text, "x"), (3, text, "x"), (3, text, "x"), (4, text, None)]
    got = {r.doc_id: (r.component_id, r.kept) for r in near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: (None, True), 3: (3, True), 4: (3, False)}
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 200 + i) for i in range(30)] + [(300, 300)]
    got = {r.doc_id: r.component_id for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 51)}, **{200 + i: 100 for i in range(30)}}


def test_pruning_bound():
    assert fewest_matches(128, 0.75, 1e-4) < 96
    assert fewest_matches(128, 0.75, 1e-4) > fewest_matches(128, 0.75, 1e-9) > fewest_matches(32, 0.75, 1e-4)
