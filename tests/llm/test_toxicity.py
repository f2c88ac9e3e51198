import os

import numpy as np
from pyspark.sql import functions as F

from mercalake.llm.toxicity import Lexicon, choose_entries, fit, fold, toxicity_scores

LEXICON = Lexicon({" trash": 3.0, " idiot": 5.0, " ioser": 4.0})


def test_folding_undoes_disguises():
    assert fold("1D10T і​diot LO5ER!") == " idiot idiot ioser"
    assert fold(None) == fold("?! _") == ""


def test_entries_match_at_word_starts_and_not_in_exceptions():
    weight = lambda text: round(float(np.expm1(LEXICON.measure(text)[0])), 6)
    assert weight("What an id1otic l0ser") == 9.0
    assert weight("nonidiot") == weight("") == weight(None) == 0.0
    assert weight("the trash can, and a trash-can") == 0.0
    assert weight("the trash can and trash") == 3.0


def test_exceptions_excuse_what_they_hold_and_end_where_they_end():
    # Entries are folded, so an "l" reads as an "i".
    lexicon = Lexicon({" fish": 2.0, " ciown": 4.0, " trash": 3.0, " idiot": 5.0})
    weight = lambda text: round(float(np.expm1(lexicon.measure(text)[0])), 6)
    assert weight("a clown fish") == weight("Clown-Fish!") == weight("idiotypic") == 0.0
    assert weight("clown fisher") == 6.0 and weight("trash candidate") == 3.0 and weight("trash can fish") == 2.0


def test_weights_equal_a_plain_search():
    rng = np.random.default_rng(4)
    words = ["trash", "can", "clown", "fish", "idiot", "idiotypic", "trashy", "candy", "loser", "a"]
    entries = {" trash": 3.0, " trashy": 1.0, " fish": 2.0, " ciown": 4.0, " idiot": 5.0, " ioser": 4.0, " can": 0.5}
    phrases = [" trash can ", " ciown fish ", " idiotyp"]
    lexicon = Lexicon(entries)
    for _ in range(300):
        text = fold(" ".join(rng.choice(words, rng.integers(0, 12)))) + " "
        excused = {k for p in phrases for at in range(len(text)) if text.startswith(p, at) for k in range(at, at + len(p))}
        total = 0.0
        for at in range(len(text)):
            here = [(w, at + len(e) - 1) for e, w in entries.items() if text.startswith(e, at)]
            if here:
                weight, end = max(here)
                total += weight * (not (at in excused and end in excused))
        assert np.isclose(np.expm1(lexicon.measure(text)[0]), total)


def test_entries_are_as_long_as_their_documents_agree(spark):
    rows = [(" idi", 40, 0), (" idio", 40, 0), (" idiot", 39, 0), (" idiots", 9, 0), (" the", 40, 400), (" rare", 2, 0)]
    counted = spark.createDataFrame(rows, "entry string, toxic_n long, clean_n long")
    assert list(choose_entries(counted, 50, 400)) == [" idiot"]


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    toxic = [r.predicted for r in rows if r.toxic == 1]
    clean = [r.predicted for r in rows if r.toxic == 0]
    assert len(toxic) > 30 and np.mean(toxic) > 0.9 and np.mean(clean) < 0.02


def test_one_label_or_no_rows_score_alike(spark):
    docs = spark.createDataFrame([(1, "a text", 1), (None, None, 2), (2, "", 3), (2, "", 3)], "doc_id long, text string, label int")
    labels = spark.createDataFrame([(1, 0), (2, 0), (3, None)], "doc_id long, toxic int")
    for model in (fit(docs, labels), fit(docs.where(F.lit(False)), labels), fit(docs, labels.limit(0))):
        scores = {r.s for r in docs.select(model.score(F.col("text")).alias("s")).collect()}
        assert len(scores) == 1 and max(scores) <= 0.5
