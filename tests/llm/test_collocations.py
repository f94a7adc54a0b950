import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from farebook.llm import collocations
from farebook.llm.collocations import mine_collocations

SCHEMA = "doc_id long, text string, lang string, phrase string"


def expected(rows, fewest, top):
    """Count every phrase of up to five words, then score each cut."""
    found, total = {}, Counter()
    for _, text, lang, _ in rows:
        count = found.setdefault(lang or "und", Counter())
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            for size in range(1, 6):
                count.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, count in found.items():
        frequent = {p: a for p, a in count.items() if a >= fewest and len(p) > 1}
        inside = {p[i:j] for p, a in frequent.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and a >= count[p[i:j]]}
        rows = []
        for p, a in frequent.items():
            if p not in inside:
                cuts = [(1000 * a * total[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                rows.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def invented_rows():
    """Made-up texts with set phrases, odd white space and odd marks."""
    rng = random.Random(3)
    rows = []
    for number in range(300):
        words = [rng.choice(["a", "b", "É", "ç", "de la mer", "New York City", "to be or not", "x y x y x", "\x00", "\xa0", "…"]) for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice([" ", " ", "\t ", ". ", "\n", "!?", " \r\n"]) for w in words)
        rows.append((number % 50, text, rng.choice(["pt", "en", "en", None]), "x"))
    return rows + [(None, None, None, None), (7, "", "pt", None), (7, "...", "de", None)]


def test_equals_counting_every_phrase(spark):
    rows = invented_rows()
    documents = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = mine_collocations(spark, documents, fewest=8, top=40)
    assert sorted(map(tuple, got.collect())) == expected(rows, 8, 40)


@pytest.mark.parametrize("part", [1, 500, 1 << 20])
def test_parts_hold_every_phrase_once(monkeypatch, part):
    monkeypatch.setattr(collocations, "PART", part)
    rows = [(text or "", lang or "und") for _, text, lang, _ in invented_rows()]
    batch = pa.record_batch([pa.array(column) for column in zip(*rows)], ["text", "lang"])
    found = Counter()
    for lang, words in collocations.occurrences([batch]):
        _, number, texts = collocations.phrases(words.flatten(), 2)
        found.update((lang, texts[i].as_py()) for i in number)
    pieces = [(lang, re.findall(r"[^ \t]+", piece)) for text, lang in rows for piece in re.split("[.,;:!?\n-\r]", text.replace("N", "n").replace("Y", "y").replace("C", "c"))]
    assert found == Counter((lang, f"{a} {b}") for lang, words in pieces for a, b in zip(words, words[1:]))


def test_no_rows_and_one_long_text(spark):
    assert mine_collocations(spark, spark.createDataFrame([], SCHEMA)).count() == 0
    long_text = spark.range(1).select(F.lit(1).alias("doc_id"), F.repeat(F.lit("one two three "), 200_000).alias("text"), F.lit("en").alias("lang"))
    got = {r.phrase: r.a for r in mine_collocations(spark, long_text).collect()}
    assert got == {"one two three one two": 200_000 - 1, "two three one two three": 200_000 - 1, "three one two three one": 200_000 - 2, "one two three": 200_000}
