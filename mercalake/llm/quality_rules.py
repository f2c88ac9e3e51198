"""Quality rules: a table of thresholds, compiled into one projection over counts of a text.

``text_counts`` works the counts out with Spark's own functions; ``RULES`` says which ratio of
two of them must lie in which range. No Python runs on the executors and nothing is shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mercalake.llm.documents import read_documents


@dataclass(frozen=True)
class Rule:
    """``count`` over ``per`` must lie from ``least`` to ``most``; nothing over nothing always does."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def holds(self) -> Column:
        """Both sides are multiplied out, so that whole numbers are compared and never divided."""
        per = F.col(self.per) if self.per else F.lit(1)
        tests = [F.lit(True)]
        if self.least is not None:
            tests.append(F.col(self.count) >= F.lit(self.least) * per)
        if self.most is not None:
            tests.append(F.col(self.count) <= F.lit(self.most) * per)
        return reduce(and_, tests)


#: Texts that break one of these are too short or say the same thing over and over.
BASE_RULES = (
    Rule("words", "n_words", least=50),
    Rule("repeated_words", "n_repeat_words", "n_words", most=0.5),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", "n_words", least=2.5, most=12),
    Rule("symbols", "n_symbols", "n_words", most=0.1),
    Rule("stop_words", "n_stop_words", "n_words", least=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", most=0.3),
    Rule("bullet_lines", "n_bullet_lines", "n_lines", most=0.9),
    Rule("broken_lines", "n_broken_lines", "n_lines", most=0.3),
)
#: Very common words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to a in is that it for was on as with be der die und den von zu das sich mit auf "
    "de la le et les des en un du une que el y los las se por con no"
).split()


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, though ``use`` may name it in inner functions."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three that occurs twice or more.

    Runs are sorted as 32 bits of hash with 32 bits of place, and runs beside their like are
    candidates. Those are sorted again by their words, which settles them. So the work stays
    near-linear however long a text is or however often it repeats itself.
    """

    def run_at(at: Column, combine: Callable[..., Column]) -> Column:
        return combine(F.get(words, at), F.get(words, at + 1), F.get(words, at + 2))

    starts = F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0)))
    hashed = F.transform(starts, lambda _, at: F.shiftleft(run_at(at, F.hash).cast("long"), 32) + at)

    def same_hash(a: Column, b: Column) -> Column:
        return F.shiftright(a.bitwiseXOR(b), 32) == 0

    candidates = _let(
        F.sort_array(hashed),
        lambda runs: F.filter(runs, lambda x, i: same_hash(x, F.get(runs, i - 1)) | same_hash(x, F.get(runs, i + 1))),
    )
    spelled = F.transform(
        candidates,
        lambda x: _let(
            x.bitwiseAND(F.lit(2**32 - 1)).cast("int"),
            lambda at: F.struct(run_at(at, lambda *run: F.concat_ws(" ", *run)).alias("run"), at.alias("at")),
        ),
    )
    repeats = _let(
        F.sort_array(spelled),
        lambda runs: F.filter(
            runs, lambda x, i: (x["run"] == F.get(runs, i - 1)["run"]) | (x["run"] == F.get(runs, i + 1)["run"])
        ),
    )
    covered = F.flatten(F.transform(repeats, lambda x: F.array(x["at"], x["at"] + 1, x["at"] + 2)))
    return F.size(F.array_distinct(covered))


def text_counts(text: Column) -> Column:
    """A struct of the counts that rules refer to, for a whole text; null counts as empty.

    Words are separated by ASCII blanks, lines by line feeds; lines without a word don't count.
    Stop words count as listed or capitalised, without marks around them.
    """
    whole = F.coalesce(text, F.lit(""))

    def counts(words: Column, lines: Column) -> Column:
        found = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(whole, F.lit(r"[#*$%&|<>]")),
            "n_stop_words": F.size(F.filter(words, lambda word: word.isin([*STOP_WORDS, *map(str.capitalize, STOP_WORDS)]))),
            "n_repeat_words": _repeated_words(words),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_bullet_lines": F.size(F.filter(lines, lambda line: line.rlike(r"^\s*[-*•]"))),
            "n_broken_lines": F.size(F.filter(lines, lambda line: line.rlike(r"(\.\.\.|…)\s*$"))),
        }
        return F.struct(*[count.cast("long").alias(name) for name, count in found.items()])

    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda word: word != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _let(words, lambda w: _let(lines, lambda ls: counts(w, ls)))


def counted(docs: DataFrame) -> DataFrame:
    """Each document as a struct ``row``, beside its counts; so no column name can clash."""
    row = F.struct(*[F.col(f"`{name}`") for name in docs.columns])
    return docs.select(row.alias("row"), text_counts(F.col("text")).alias("counts")).select("row", "counts.*")


def broken(rules: tuple[Rule, ...]) -> Column:
    """The names of the rules that a row of counts breaks, in the order of the table."""
    return F.filter(F.array(*[F.when(~rule.holds(), F.lit(rule.name)) for rule in rules]), lambda name: name.isNotNull())


def keep_by_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents that break no rule, with their columns unchanged. Equal texts share a fate."""
    return counted(docs).where(F.size(broken(rules)) == 0).select("row.*")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The counts of every document, whether it fails the base rules, is kept, and which rules it breaks."""
    return counted(read_documents(spark, data_dir).select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (F.size(broken(BASE_RULES)) > 0).alias("base_failed"), (F.size(broken(RULES)) == 0).alias("kept"),
        broken(RULES).alias("broken_rules"),
    )
