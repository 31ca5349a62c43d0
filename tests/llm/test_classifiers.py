import random
import zlib

import pyarrow as pa

from rafline.llm import labelled, quality, toxicity


def corpus():
    """Invented texts; the insults and the layout junk are made up for the test."""
    rng = random.Random(6)
    rows = []
    for i in range(900):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.randint(5, 120))]
        toxic, junk = rng.random() < 0.3, rng.random() < 0.3
        for _ in range(2 * toxic):
            words.insert(rng.randrange(len(words)), rng.choice(["zounderkite", "Fopdoodling!", "fopdoodlers"]))
        if junk:
            words = [f"{w.upper()}!!" for w in words]
        rows.append((i, " ".join(words), int(not junk), int(toxic)))
    return rows


def test_held_out_texts_are_told_apart(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, 0.0) for i, t, _, _ in rows] + [(None, "w1 w2", 0.0), (5000, None, 0.0), (5001, "", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, q, t) for i, _, q, t in rows] + [(9999, 1, 1), (None, 0, 0), (5000, None, None)], "doc_id long, quality int, toxic int")
    for score, column in ((quality.score_quality, 2), (toxicity.score_toxicity, 3)):
        got = {r["doc_id"]: r for r in score(docs, labels).collect()}
        assert len(got) == len(rows) + 3
        assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in got.items() if i is not None)
        right = [got[r[0]]["predicted"] == r[column] for r in rows if got[r[0]]["held_out"]]
        assert sum(right) > 0.95 * len(right)
        assert got[5000]["score"] == got[5001]["score"]


def test_good_rows_keep_their_columns(spark):
    rows = corpus()
    docs = spark.createDataFrame([(i, t, None, 1) for i, t, _, _ in rows], "doc_id long, text string, score double, row int")
    labels = spark.createDataFrame([(i, q) for i, _, q, _ in rows], "doc_id long, quality int")
    kept = quality.keep_good(docs, labels)
    assert kept.columns == docs.columns
    ids = {r["doc_id"] for r in kept.collect()}
    good = {i for i, _, q, _ in rows if q}
    assert len(ids ^ good) < 0.05 * len(rows)


def test_no_labels_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (quality.score_quality, toxicity.score_toxicity):
        assert [r["score"] for r in score(docs, labels).collect()] == [0.5, 0.5]
        assert score(docs.limit(0), labels).count() == 0


def test_features_stay_inside_their_text():
    """Texts are scored alike alone, together and in another order, whatever their neighbours."""
    texts = ["bad idea", "", "idea", "x", "\x01", "\x01 a", "thing", "s and more", "THE END", "end", None, "  end", "end  ", "fop", "doodling is bad"]
    for features in (quality.features, toxicity.features):
        alone = {t: [f.tolist() for f in labelled.text_features(pa.array([t], pa.string()), features)] for t in texts}
        for order in (texts, texts[::-1], sorted(texts, key=str)):
            together = labelled.text_features(pa.array(order, pa.string()), features)
            assert [[f.tolist()] for f in together] == [alone[t] for t in order]
