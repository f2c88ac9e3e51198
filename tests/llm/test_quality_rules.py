import os
import re
from collections import Counter

from mercalake.llm.quality_rules import RULES, Rule, counted, keep_by_rules, rule_verdicts

BLANKS = " \t\n\x0b\f\r"
TEXTS = [
    None, "", " ", "\n \n\n", "one", "two words", "a b a b a b a b", "a b c a b c d", "x x x", "x x x x",
    "same line\nsame line\n same line\n\nsame line\r\nsame line\r", "héé 😀😀 \x00 #*$%&|<>     end",
    "- point\n* point\n  • point\nand so on...\nor so… \nno", "The THE the of, of is", "\x0b\x0ca\x0bb\x0c", "tail ",
    "again and " * 3000, "".join(f"w{i} " for i in range(40_000)), "long" * 100_000,
]


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    repeated = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [line for line in (text or "").split("\n") if line.strip(BLANKS)]
    return (
        len(words), sum(map(len, words)), sum((text or "").count(s) for s in "#*$%&|<>"),
        len(lines), len(lines) - len(set(lines)), len(repeated),
    )


def test_counts_equal_a_plain_count(spark):
    rows = spark.createDataFrame(list(enumerate(TEXTS)), "`n words` int, text string")
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    found = {r[0]: tuple(r[1:]) for r in counted(rows).select("row.`n words`", *names).collect()}
    assert found == {i: plain_counts(text) for i, text in enumerate(TEXTS)}


def test_stop_words_bullets_and_broken_lines(spark):
    rows = spark.createDataFrame([("- point\n* point\n  • point\nThe THE the of, of is\nand so on...\nor so… ",)], "text string")
    assert tuple(counted(rows).select("n_stop_words", "n_bullet_lines", "n_broken_lines").first()) == (5, 3, 2)


def test_rules_hold_at_their_limits_and_keep_other_columns(spark):
    rows = [("a b c d", 1, None), ("a b c", 2, None), ("a b c", 2, None), (None, None, None), ("a b c d e", 4, None)]
    docs = spark.createDataFrame(rows, "text string, n_words int, row string")
    kept = keep_by_rules(docs, (Rule("words", "n_words", least=3, most=4), Rule("size", "word_chars", "n_words", most=1)))
    assert kept.columns == docs.columns
    assert sorted(tuple(r) for r in kept.collect()) == [("a b c", 2, None), ("a b c", 2, None), ("a b c d", 1, None)]
    assert keep_by_rules(docs.limit(0)).collect() == []


def test_verdicts_follow_the_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = dict(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect())
    rows = rule_verdicts(spark, folder).collect()
    assert len(rows) == len(texts)
    for r in rows:
        n_words, word_chars, n_symbols, _, n_dup_lines, n_repeat_words = plain_counts(texts[r.doc_id])
        assert tuple(r)[1:6] == (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)
        assert r.base_failed == (n_words < 50 or 100 * n_repeat_words > 50 * n_words)
        assert r.kept == (not r.broken_rules) and set(r.broken_rules) <= {rule.name for rule in RULES}
        assert not (r.kept and r.base_failed)


def test_no_python_runs_on_the_executors(spark):
    plan = rule_verdicts(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Exchange" not in plan
