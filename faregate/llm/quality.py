"""Quality rules as a short-circuit cascade.

Each rule looks at one text and rejects it or not; a text is kept if no rule
rejects it. The order doesn't change the verdict, only the work: on a sample
each rule's time and share of rejections are measured, and the rules then run
by rejections per second, so that most bad texts meet few rules.
"""

from __future__ import annotations

import time
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregate.llm.texts import add_columns, col

SYMBOLS = "#*$%&|<>"
ASCII_SPACES = " \t\n\r\x0b\x0c"
#: The order is measured on about so many texts.
SAMPLE_ROWS = 2_000


class Measures:
    """A text with the counts that most rules share."""

    def __init__(self, text: str):
        raw = text.encode("utf-8", "surrogatepass")
        self.text, self.words = text, raw.split()  # bytes split at ASCII white space only
        self.n_words = len(self.words)
        self.word_chars = len(text) - sum(map(text.count, ASCII_SPACES))
        self.n_symbols = sum(map(text.count, SYMBOLS))
        lines = [line for line in raw.split(b"\n") if line.strip()]
        self.n_lines, self.n_dup_lines = len(lines), len(lines) - len(set(lines))

    def n_repeat_words(self) -> int:
        """Words inside a window of three words that occurs at least twice."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        twice = {w for w, n in Counter(windows).items() if n > 1}
        if not twice:
            return 0
        hit = bytearray(self.n_words)
        for i, window in enumerate(windows):
            if window in twice:
                hit[i : i + 3] = b"\1\1\1"
        return sum(hit)


def odd_word_length(m: Measures) -> bool:
    """Words of under 2 or over 15 characters on average."""
    return not 2 * m.n_words <= m.word_chars <= 15 * m.n_words


def many_symbols(m: Measures) -> bool:
    """More than one symbol for ten words."""
    return 10 * m.n_symbols > m.n_words


def repeated_lines(m: Measures) -> bool:
    """Over half of the lines repeat an earlier one."""
    return 2 * m.n_dup_lines > m.n_lines


def few_letters(m: Measures) -> bool:
    """Under 80 % of the words hold a letter (of any script)."""
    return 5 * sum(any(map(str.isalpha, w.decode("utf-8", "replace"))) for w in m.words) < 4 * m.n_words


def shouting(m: Measures) -> bool:
    """Over half of the letters that have a case are capitals."""
    upper = sum(map(str.isupper, m.text))
    return 2 * upper > upper + sum(map(str.islower, m.text))


RULES: tuple[Callable[[Measures], bool], ...] = (odd_word_length, many_symbols, repeated_lines, few_letters, shouting)


def plan_cascade(df: DataFrame, text: str = "text", rules=RULES, sample_rows: int = SAMPLE_ROWS, seed: int = 7) -> list[Callable[[Measures], bool]]:
    """The rules by rejections per second of work, as measured on a random sample of about ``sample_rows`` rows.

    Rules that reject nothing there come last, the cheapest first.
    """
    rows = df.select(col(text).cast("string").alias("text")).dropna()
    total = df.count()
    if total > sample_rows:
        rows = rows.sample(sample_rows / total, seed)

    def measure(batches):
        seconds, rejected = defaultdict(float), Counter()
        for batch in batches:
            for value in batch.column(0).to_pylist():
                measures = Measures(value)
                for i, rule in enumerate(rules):
                    began = time.perf_counter()
                    rejected[i] += rule(measures)
                    seconds[i] += time.perf_counter() - began
        yield pa.RecordBatch.from_arrays([pa.array(list(seconds), pa.int32()), pa.array(list(seconds.values()), pa.float64()), pa.array([rejected[i] for i in seconds], pa.int64())], names=["rule", "seconds", "rejected"])

    sums = rows.mapInArrow(measure, "rule int, seconds double, rejected long").groupBy("rule").agg(F.sum("seconds"), F.sum("rejected"))
    cost = {rule: (-rejected / max(seconds, 1e-9), seconds) for rule, seconds, rejected in sums.collect()}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: cost.get(i, (0, 0)))]


def verdicts(cascade, min_words: int, texts: list[str | None]) -> list[pa.Array]:
    rows = []
    for text in texts:
        m = Measures(text or "")
        repeats = m.n_repeat_words()
        failed = m.n_words < min_words or 2 * repeats > m.n_words
        rows.append((m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, repeats, failed, not (failed or any(rule(m) for rule in cascade))))
    columns = list(zip(*rows, strict=True))
    return [pa.array(c, pa.int64()) for c in columns[:5]] + [pa.array(c, pa.bool_()) for c in columns[5:]]


def judge(df: DataFrame, cascade=RULES, text: str = "text", min_words: int = 50) -> DataFrame:
    """``df`` with the counts of each whole text, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts of under ``min_words`` words and those where
    over half of the words lie in repeated three-word windows; they don't
    enter the cascade. Words end at ASCII white space. A missing text has no
    words, so it isn't kept. All rows and other columns are kept; existing
    columns of the new names are replaced.
    """
    outputs = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return add_columns(df, text, outputs, partial(verdicts, tuple(cascade), min_words))
