import hashlib
import random

from farebook.llm.anchored import resolve_runs, window_runs
from farebook.llm.sequences import byte_items
from farebook.llm.suffix_dedup import _suffix_pieces, remove_repeated_spans, repeated_spans

SCHEMA = "doc_id long, text string, lang string"


def expected(rows, width):
    """Compare every window with all earlier ones."""
    seen, result = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for i in range(len(raw) - width + 1):
            if (window := raw[i : i + width]) in seen:
                gone[i : i + width] = b"\1" * width
            seen.add(window)
        result[doc] = bytes(b for b, g in zip(raw, gone, strict=True) if not g)
    return result


def invented_rows(seed):
    """Made-up texts with shared passages, copies, loops, accents and odd values."""
    rng = random.Random(seed)
    words = ["mar", "été", "river", "a", "stone", "的", "light", "x1"]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(30)) for _ in range(n))
    passage, other = prose(60), prose(40)
    rows = [(i, f"{prose(rng.randrange(40))} {passage[rng.randrange(50):]} {prose(9)}") for i in range(40)]
    rows += [(100 + i, passage + prose(i) + other) for i in range(30)]
    rows += [(200, "ab" * 300), (201, "ab" * 200), (202, None), (203, ""), (204, "\0" * 250), (205, passage * 3), (206, "short"), (-5, other)]
    return rows


def test_equals_a_comparison_of_all_windows(spark):
    rows = invented_rows(1)
    got = {r.doc_id: r for r in remove_repeated_spans(spark.createDataFrame([(*r, "en") for r in rows], SCHEMA).repartition(5)).collect()}
    assert {k: bytes(r.kept) for k, r in got.items()} == expected(rows, 100)
    for doc, text in rows:
        raw = (text or "").encode()
        assert got[doc].n_bytes == len(raw)
        gone = b"".join(raw[s.start : s.end] for s in got[doc].removed)
        assert len(gone) + len(got[doc].kept) == len(raw)
        assert hashlib.sha256(got[doc].kept).digest()


def test_windows_between_rule_lines_are_told_apart(spark):
    rng = random.Random(3)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    rows = []
    for i in range(0, 120, 3):
        # made-up boxed passages: rule lines whose starts lie 92 bytes apart
        box = "=" * 12 + letters(80) + "=" * 12
        rows += [(i, letters(50) + box + letters(50)), (i + 1, letters(50) + box + letters(50)), (i + 2, letters(9) + box[2:] + letters(50))]
    got = remove_repeated_spans(spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)).collect()
    assert {r.doc_id: bytes(r.kept) for r in got} == expected(rows, 100)


def test_common_anchors_are_split_without_a_change(spark):
    rows = invented_rows(2)
    documents = spark.createDataFrame([(*r, "en") for r in rows], SCHEMA)

    def marks(split_above):
        found = {}
        for r in repeated_spans(documents, split_above=split_above).collect():
            found[r.doc_id] = {i for s in r.spans for i in range(s.start, s.end)}
        return found

    assert marks(1) == marks(7) == marks(10_000)


def test_no_bucket_holds_all_copies_of_a_common_window(spark):
    rng = random.Random(5)
    letters = lambda n: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(n))
    passage = letters(150)
    # made-up texts that share one passage in differing surroundings
    documents = spark.createDataFrame([(i, letters(90) + passage + letters(90), "en") for i in range(600)], SCHEMA)
    runs = resolve_runs(window_runs(documents, byte_items, 100, 32, within=True), within=True)
    pieces = _suffix_pieces(documents, runs, 100, 64, split_above=20)
    assert pieces.count() >= 600
    assert pieces.groupBy("bucket").count().agg({"count": "max"}).first()[0] < 300


def test_repeated_and_null_ids_and_no_rows(spark):
    text = "one line that is long enough to count as a repeat, since it has over a hundred bytes in all, as this one has"
    rows = [(None, text, "en"), (3, text, "en"), (3, text, "en")]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeated_spans(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: text.encode(), 3: b""}
    assert remove_repeated_spans(spark.createDataFrame([], SCHEMA)).count() == 0
