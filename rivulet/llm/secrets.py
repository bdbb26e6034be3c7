"""Secret scans: known credential forms, and strings that look randomly drawn.

Known forms are found by patterns. Other long strings over a mixed alphabet go through
a battery of tests for the encoding they seem to use: how evenly the alphabet is used (chi-squared),
runs above and below its middle, and serial correlation. Ordinary identifiers repeat
characters more often than random ones and change less often between cases and digits; the chance of so few repeats
and so many changes gives each string a p-value, and a Benjamini-Hochberg step, weighted by length, bounds the share of false
finds over all documents together.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNED = (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: An equals sign is padding only where the string ends; else a value follows.
MIXED = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}+(?:={1,2}+(?![A-Za-z0-9+/_-]))?"
KINDS = ["assign", "access", "hex", "random"]
FALSE_SHARE = 0.05
#: P-values are counted in this many steps per factor of e, down to exp(-SMALLEST_STEP / P_STEPS).
P_STEPS = 10
SMALLEST_STEP = 400
#: Strings beyond this length weigh no more.
LONGEST = 64
_SPANS = "array<struct<start:int,rank:int,end:int,value:string>>"


def _matches(text: str, kind: str, pattern: str, group: int = 0, least: int = 0) -> str:
    """SQL for the spans of a pattern, leftmost first, whose group has ``least`` characters or more.

    The lengths of the matches and of the text between them give the positions.
    """
    quoted = "r'" + pattern.replace("'", r"\x27") + "'"
    values = f"regexp_extract_all({text}, {quoted}, {group})"
    whole = f"regexp_extract_all({text}, {quoted}, 0)" if group else "v"
    found = f"""aggregate(sequence(0, size(v) - 1), named_struct('at', 0, 'spans', cast(array() as {_SPANS})),
        (acc, i) -> named_struct('at', acc.at + length(x.gaps[i]) + length(x.whole[i]), 'spans',
            if(length(v[i]) < {least}, acc.spans, concat(acc.spans, array(named_struct(
                'start', acc.at + length(x.gaps[i]), 'rank', {KINDS.index(kind)},
                'end', acc.at + length(x.gaps[i]) + length(x.whole[i]), 'value', x.whole[i]))))),
        acc -> acc.spans)"""
    bound = f"transform(array(named_struct('gaps', split({text}, {quoted}, -1), 'whole', {whole})), x -> {found})[0]"
    return f"transform(array({values}), v -> if(size(v) = 0, cast(array() as {_SPANS}), {bound}))[0]"


def _normal_tail(z: str) -> str:
    """The chance of a standard normal value below z, to about three digits."""
    return f"1 / (1 + exp(-(1.5976 * ({z}) + 0.07056 * pow({z}, 3))))"


def _battery(span: str) -> str:
    """SQL for the p-value of a string under "ordinary identifier"; null if it doesn't look random.

    Lower-case words alone are no encoding: base64 needs both cases and a digit, the others a letter and a digit.
    """
    code = f"rtrim('=', {span}.value)"
    alphabet = f"""case when {code} rlike '^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$' then '0123456789abcdef'
        when {code} rlike '^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$' then '0123456789ABCDEF'
        when {code} rlike '^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$' then 'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'
        when {code} rlike '^(?=.*[0-9])(?=.*[a-z])[a-z0-9]+$' then 'abcdefghijklmnopqrstuvwxyz0123456789'
        when {code} rlike '^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$' then 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789'
        when {code} rlike '^(?=.*[0-9])(?=.*[A-Z])(?=.*[a-z]).+$'
        then 'ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/' end"""
    # Places in the alphabet; the URL-safe forms of + and / are the same digits.
    places = "transform(split(translate(c.code, '-_', '+/'), ''), s -> instr(c.alphabet, s) - 1)"
    squares = ("aggregate(array_distinct(split(c.code, '')), 0D,"
               " (a, s) -> a + pow(length(c.code) - length(replace(c.code, s, '')), 2))")
    steps = "sequence(1, size(d) - 1)"
    runs = f"aggregate({steps}, 1D, (a, i) -> a + if((d[i] < c.k / 2) = (d[i - 1] < c.k / 2), 0, 1))"
    serial = (f"aggregate({steps}, 0D, (a, i) -> a + (d[i] - (c.k - 1) / 2D) * (d[i - 1] - (c.k - 1) / 2D))"
              " / ((c.k * c.k - 1) / 12D) / sqrt(c.n - 1)")
    # Pairs of equal characters in ordinary strings: one in 15 as in prose, or twice what even use would give.
    alike = "greatest(0.065, 2D / c.k)"
    mean = f"(c.n * (c.n - 1) / 2 * {alike})"
    spread = f"sqrt({mean} * (1 - {alike}) + pow(c.n, 3) * 0.3 * pow({alike}, 2))"
    repeats = f"((c.squares - c.n) / 2 - {mean}) / {spread}"
    # Runs of lower-case, upper-case and other characters: words hold few, two in five characters start one in camel case.
    change = "if(c.k = 64, 0.4D, 0.2D)"
    classes = "(size(regexp_extract_all(c.code, '[a-z]+|[A-Z]+|[^a-zA-Z]+', 0)) - 1)"
    steady = f"({change} * (c.n - 1) - {classes}) / sqrt({change} * (1 - {change}) * (c.n - 1))"
    ordinary = _normal_tail(f"(({repeats} + {steady}) / sqrt(2D))")
    uneven = "((c.k / c.n * c.squares - c.n) - (c.k - 1)) / sqrt(2D * (c.k - 1))"
    random = (f"{uneven} < 4 and abs({runs} - (c.n + 1) / 2) / sqrt((c.n - 1) / 4) < 3.5 and abs({serial}) < 3.5")
    first = f"named_struct('code', {code}, 'alphabet', {alphabet})"
    second = (f"named_struct('code', c.code, 'alphabet', c.alphabet, 'k', double(length(c.alphabet)),"
              f" 'n', double(length(c.code)), 'squares', {squares})")
    tested = f"transform(array({second}), c -> transform(array({places}), d -> if({random}, {ordinary}, null))[0])[0]"
    return f"transform(array({first}), c -> if(c.alphabet is null, null, {tested}))[0]"


def _tested_spans(text: str, known: str) -> str:
    """SQL for the strings outside the known spans that look random: array of (s: the span, p)."""
    free = f"filter({_matches(text, 'random', MIXED)}, s -> not exists({known}, b -> b.start < s.end and s.start < b.end))"
    return f"filter(transform({free}, s -> named_struct('s', s, 'p', {_battery('s')})), y -> y.p is not null)"


def _known_spans(text: str) -> str:
    return (f"concat({_matches(text, 'assign', ASSIGNED, 2, 8)}, {_matches(text, 'access', ACCESS_KEY)},"
            f" {_matches(text, 'hex', HEX)})")


def largest_p_per_character(counts: list[tuple[int, int, int]], false_share: float = FALSE_SHARE) -> float:
    """The Benjamini-Hochberg cutoff for (length, step, strings) counts: a string counts as random if its p-value is at
    most this times its length.

    A p-value in ``step`` is exp(-step / P_STEPS) at most. A longer string tells more, so
    its p-value counts by its share of the mean length. Negative if nothing passes.
    """
    total = sum(n for *_, n in counts)
    mean = sum(length * n for length, _, n in counts) / max(total, 1)
    below, cutoff = 0, -1.0
    for weighed, n in sorted((math.exp(-step / P_STEPS) * mean / length, n) for length, step, n in counts):
        below += n
        if weighed <= false_share * below / total:
            cutoff = weighed / mean
    return cutoff


def random_cutoff(documents: DataFrame, text_col: str = "text") -> float:
    """The cutoff that bounds the share of false finds among the random strings of all documents together.

    The p-values are counted by length and size, a few thousand counts at most, however many documents there are.
    """
    text = _text(text_col)
    tested = documents.select(F.explode(F.expr(f"transform(array({_known_spans(text)}), k -> {_tested_spans(text, 'k')})[0]")).alias("t"))
    length = F.least(F.col("t.s.end") - F.col("t.s.start"), F.lit(LONGEST)).alias("length")
    step = F.least(F.floor(-F.ln(F.greatest("t.p", F.lit(1e-300))) * P_STEPS), F.lit(SMALLEST_STEP)).alias("step")
    return largest_p_per_character([tuple(r) for r in tested.groupBy(length, step).count().collect()])


def _text(text_col: str) -> str:
    return f"coalesce(cast(`{text_col}` as string), '')"


def find_secrets(documents: DataFrame, text_col: str = "text", out: str = "secrets", cutoff: float | None = None) -> DataFrame:
    """Add ``out``: array of (start, rank, end, value) by start, then kind (``KINDS[rank]``).

    Positions count code points from 0, ends excluded. The array is empty for null and
    empty texts. Other columns stay; one named ``out`` is replaced. ``cutoff`` is what ``random_cutoff`` gave for a
    corpus, by default for these documents.
    """
    cutoff = random_cutoff(documents, text_col) if cutoff is None else cutoff
    text = _text(text_col)
    passed = f"y.p <= {cutoff!r}D * least(y.s.end - y.s.start, {LONGEST})"
    random = f"transform(filter({_tested_spans(text, 'k')}, y -> {passed}), y -> y.s)"
    return documents.withColumn(out, F.expr(f"transform(array({_known_spans(text)}), k -> array_sort(concat(k, {random})))[0]"))


def span_list(secrets: Column) -> Column:
    """kind:start:end of every span, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(
        ":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1), s["start"], s["end"])), ",")


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with each stretch of secrets replaced by a mark."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(acc: Column, s: Column) -> Column:
        before = F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0)))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] < acc["at"], acc["done"]).otherwise(F.concat(acc["done"], before, F.lit(mark)))
                        .alias("done"))

    return F.when(F.size(secrets) == 0, text).otherwise(F.aggregate(
        secrets, start, step, lambda acc: F.concat(acc["done"], F.substring(text, acc["at"] + 1, F.length(text)))))
