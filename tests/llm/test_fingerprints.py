import hashlib
import random

import numpy as np

from farebook.llm.fingerprints import INNER, LENGTH, fingerprint, fingerprint_with_edits, likeness, syncmers
from farebook.llm.sequences import Names, byte_items

SCHEMA = "doc_id long, text string, stretch string"


def prose(seed, words):
    """Made-up text."""
    rng = random.Random(seed)
    return " ".join(rng.choice(["sea", "été", "stone", "的", "light"]) + str(rng.randrange(999)) for _ in range(words))


def test_anchors_are_closed_syncmers():
    text = np.frombuffer(prose(1, 80).encode(), np.uint8)
    inner = Names(byte_items(text)).windows(INNER).tolist()
    last = LENGTH - INNER
    expected = [i for i in range(len(text) - LENGTH + 1) if min(inner[i : i + last + 1]) in (inner[i], inner[i + last])]
    assert syncmers(text)[0].tolist() == expected


def test_edited_texts_follow_the_order_of_ids(spark):
    texts = {-7: prose(2, 300), 3: "", 5: prose(3, 200), 8: "é", 100: prose(4, 500), 2**40: prose(5, 100), 2**41: None} | {k: prose(k, 50) for k in range(200, 260)}
    documents = spark.createDataFrame([(k, t, "x") for k, t in texts.items()], SCHEMA).repartition(5)
    got = {r.doc_id: r for r in fingerprint_with_edits(documents).collect()}
    ids = sorted(texts)
    assert sorted(got) == ids
    for doc, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, following, row = texts[doc] or "", texts[after] or "", got[doc]
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (row.n_chars, row.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert (row.fingerprint, row.edited_fingerprint) == (fingerprint(text)[0], fingerprint(edited)[0])
        assert row.near_next == likeness(fingerprint(text)[0], fingerprint(following)[0])
        if len(text) > 400 and len(following) > 400:
            assert row.near_next < 0.1 < row.near_edited < 0.7


def test_odd_rows(spark):
    rows = [(None, "abc", "x"), (1, "same", "x"), (1, "same", "x"), (2, "long text " * 200_000, None)]
    got = fingerprint_with_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 0, r.n_chars) for r in got) == [(0, 3), (1, 4), (1, 4), (2, 2_000_000)]
    assert [r.near_edited for r in fingerprint_with_edits(spark.createDataFrame(rows[:1], SCHEMA)).collect()] != []
    assert fingerprint_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0
