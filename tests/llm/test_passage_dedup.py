import random
import re

from farebook.llm.passage_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string, lang string"


def expected(rows, width):
    """Compare every window with those of all documents before."""
    seen, result = set(), {}
    for doc, text in sorted(rows, key=lambda r: r[0]):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone, own = [False] * len(words), set()
        for i in range(len(words) - width + 1):
            window = tuple(words[i : i + width])
            own.add(window)
            if window in seen:
                gone[i : i + width] = [True] * width
        seen |= own
        result[doc] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone, strict=True) if not g))
    return result


def test_equals_a_comparison_of_all_windows(spark):
    rng = random.Random(3)
    words = ["mar", "été", "river", "a", "stone", "的 b", "light", "x1"]
    prose = lambda n: "".join(rng.choice(words) + str(rng.randrange(30)) + rng.choice([" ", "\n", "\t  "]) for _ in range(n))
    passage, other = prose(130), prose(70)
    # made-up texts: shared passages with different surroundings, copies, loops and odd values
    rows = [(i, prose(rng.randrange(60)) + " ".join(passage.split(" ")[rng.randrange(40) :]) + prose(20)) for i in range(40)]
    rows += [(100 + i, passage + prose(i) + other) for i in range(30)]
    rows += [(200, "ab " * 300), (201, "ab " * 200), (202, None), (203, " \n"), (204, passage * 3), (205, "short"), (-5, other), (206, "x" * 3000)]
    got = remove_repeated_passages(spark.createDataFrame([(*r, "en") for r in rows], SCHEMA).repartition(5)).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.text) for r in got} == expected(rows, 50)


def test_repeats_inside_one_document_stay(spark):
    text = " ".join(f"w{i}" for i in range(60))
    got = remove_repeated_passages(spark.createDataFrame([(1, f"{text} {text}", None)], SCHEMA)).collect()
    assert [(r.n_words, r.n_removed) for r in got] == [(120, 0)]


def test_repeated_and_null_ids_and_no_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(None, text, "en"), (3, text, "en"), (3, text, "en")]
    got = {r.doc_id: r.n_removed for r in remove_repeated_passages(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {None: 0, 3: 60}
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
