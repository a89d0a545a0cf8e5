"""Personal data in documents: strict patterns, and boosted trees over wider candidates.

Spans that pass a strict pattern and its check always count. Wider patterns
propose more candidates. Boosted trees judge those that no strict span overlaps
by their format and the signs next to them. They learn, over all documents,
from words before a candidate that name it, such as "phone" or "mail". Many
personal data have no such word; how many do is known from the strict spans,
and the counts are raised by that share. Counts per feature combination are all
that the fitting needs, so it takes few rows however large the corpus is.
Everything else runs as SQL expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: Kinds in the order in which spans are listed. Each pattern finds the leftmost longest runs without
#: backtracking over long texts: a match starts where no earlier sign could start it.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?+[0-9]){12,18}+(?![\x20-]?[0-9])",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Texts without one of these signs hold no match of the kind.
NEEDS = {"email": ("@",), "ip": (".",), "phone": ("+",)}
#: Candidates for the trees: runs of digits and separators, and names joined to hosts by "@", "(at)" or "[at]".
WIDE_NUMBER = r"(?<![0-9A-Za-z])[+(]?[0-9](?:[\x20()./-]{0,3}+[0-9]){6,18}+(?![0-9A-Za-z])"
WIDE_ADDRESS = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?(?:@|\(at\)|\[at\])\x20?[A-Za-z0-9-]{1,63}+\.[A-Za-z]{2,12}(?![A-Za-z0-9])"
#: Words that name a phone number or an address, among the signs before it.
NAMING_REACH = 24
NUMBER_NAMES = r"(?i)phone|(?<!\p{L})t[e\u00e9]l(?!l)|(?<!\p{L})(?:call|dial|fax|mobil|cell|handy|sms|whatsapp|appele|ruf|llam)"
ADDRESS_NAMES = r"(?i)mail|correo|(?<!\p{L})(?:contact|kontakt|write to|reach)"
#: Where a smaller share of strict spans is named, it says too little to raise counts by.
LEAST_NAMED = 0.1

#: Stands in for each sign of a strict span while the wide patterns search; it belongs to no pattern.
BLANK = "\x7f"

SPAN = "array<struct<start: int, end: int, found: string, before: string, after: string>>"


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def blocks(items: Column) -> Column:
    """An array in parts of about the square root of its length.

    A fold that copies its growing result at every step takes time with the
    square of the steps; part by part, long arrays stay cheap.
    """
    size = F.greatest(F.ceil(F.sqrt(F.size(items))).cast("int"), F.lit(1))
    return F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), size), lambda i: F.slice(items, i, size))


def located(gaps: Column, found: Column, reach: int = 1) -> Column:
    """Matches with their places in code points; ``gaps`` are the texts around them, of which ``reach`` signs before stay."""
    steps = F.filter(F.arrays_zip(gaps.alias("gap"), F.slice(gaps, 2, 1 << 30).alias("next"), found.alias("found")),
                     lambda s: s["found"].isNotNull())

    def place(state, step):
        begin = state["at"] + F.char_length(step["gap"])
        end = begin + F.char_length(step["found"])
        span = F.struct(begin.alias("start"), end.alias("end"), step["found"].alias("found"),
                        F.right(step["gap"], F.lit(reach)).alias("before"), F.left(step["next"], F.lit(1)).alias("after"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    def move(state, part):
        spans = F.transform(part["spans"], lambda s: F.struct(
            (s["start"] + state["at"]).alias("start"), (s["end"] + state["at"]).alias("end"), s["found"], s["before"], s["after"]))
        return F.struct((state["at"] + part["at"]).alias("at"), F.concat(state["parts"], F.array(spans)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    parts = bound(steps, lambda s: F.transform(blocks(s), lambda block: F.aggregate(block, start, place)))
    whole = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("parts"))
    return F.aggregate(parts, whole, move, lambda s: F.flatten(s["parts"]))


def replaced(text: Column, spans: Column, by: Callable[[Column, Column, Column], Column]) -> Column:
    """``text`` with its ``spans``, ascending by start, replaced.

    ``by`` gets a span, whether an earlier one covers its start, and how many
    code points it covers that no earlier one does.
    """
    def block(state, own):
        reach = F.greatest(state["at"], F.array_max(F.transform(own, lambda s: s["end"])))

        def fill(piece):
            def step(inner, span):
                start, end = span["start"] - state["at"], span["end"] - state["at"]
                gap = F.substring(piece, inner["at"] + 1, F.greatest(start - inner["at"], F.lit(0)))
                fresh = F.greatest(end - F.greatest(start, inner["at"]), F.lit(0))
                return F.struct(F.greatest(inner["at"], end).alias("at"),
                                F.concat(inner["out"], F.array(gap, by(span, start < inner["at"], fresh))).alias("out"))
            return F.aggregate(own, nothing, step, lambda s: F.array_join(s["out"], ""))

        piece = F.substring(text, state["at"] + 1, reach - state["at"])
        return F.struct(reach.alias("at"), F.concat(state["out"], F.array(bound(piece, fill))).alias("out"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out"))
    return F.when(F.size(spans) > 0, F.aggregate(bound(spans, blocks), nothing, block, lambda s: F.concat(
        F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.lit(2147483647))))).otherwise(text)


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit fits: doubled every second digit from the right, digits summed."""
    pairs = F.split(F.reverse(digits), "")
    total = F.aggregate(
        F.transform(pairs, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            F.floor(d.cast("int") * 2 / 10).cast("int") + d.cast("int") * 2 % 10)),
        F.lit(0), lambda a, x: a + F.coalesce(x, F.lit(0)))
    return total % 10 == 0


CHECKS = {
    "email": lambda s: F.lit(True),
    "ip": lambda s: F.forall(F.split(s, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike(
        "^([0-9]{0,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])$")),
    "card": lambda s: _luhn(_digits(s)),
    "phone": lambda s: F.char_length(_digits(s)).between(9, 15),
}


def matches(text: Column, pattern: str, needs: tuple[str, ...] = (), reach: int = 1) -> Column:
    """The located matches of a pattern in a text; none in a null text."""
    possible = reduce(or_, [F.contains(text, F.lit(sign)) for sign in needs]) if needs else F.lit(True)
    found = F.when(possible, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    return bound(found, lambda f: F.when(F.size(f) > 0, bound(F.split(text, pattern, -1), lambda gaps: located(gaps, f, reach)))
                 .otherwise(F.array().cast(SPAN)))


def with_strict_spans(docs: DataFrame, reach: int = 1) -> DataFrame:
    """Adds one array of confirmed spans per kind to a table with a ``text`` column (null: none)."""
    for kind, pattern in PATTERNS.items():
        found = matches(F.col("text"), pattern, NEEDS.get(kind, ()), reach)
        docs = docs.withColumn(kind, F.filter(found, lambda s: CHECKS[kind](s["found"])))
    return docs


def ordered(kinds: Iterable[str]) -> Column:
    """The spans of several kinds by their start."""
    return F.array_sort(F.concat(*[F.transform(k, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(k).alias("kind"))) for k in kinds]))


def with_candidates(docs: DataFrame) -> DataFrame:
    """Adds ``candidates``: spans of both wide patterns outside the strict spans, with the text before them.

    They may overlap each other. Strict spans are blanked out before the search.
    """
    blank = replaced(F.col("text"), ordered(PATTERNS), lambda span, covered, fresh: F.repeat(F.lit(BLANK), fresh))
    found = bound(blank, lambda text: F.concat(matches(text, WIDE_NUMBER, (), NAMING_REACH),
                                               matches(text, WIDE_ADDRESS, ("@", "(at)", "[at]"), NAMING_REACH)))
    return docs.withColumn("candidates", found)


def _around(sign: Column) -> Column:
    return (F.when(sign == "", 0).when(sign.rlike(r"\s"), 1).when(sign.rlike("[A-Za-z]"), 2)
            .when(sign.rlike("[0-9]"), 3).otherwise(4))


#: Small whole numbers that describe a candidate and the signs next to it.
FEATURES = {
    "digits": lambda s: F.least(F.char_length(_digits(s["found"])), F.lit(20)),
    "letters": lambda s: F.least(F.char_length(F.regexp_replace(s["found"], "[^A-Za-z]", "")), F.lit(12)),
    "separators": lambda s: F.least(F.char_length(F.regexp_replace(s["found"], "[A-Za-z0-9]", "")), F.lit(8)),
    "plus": lambda s: F.startswith(s["found"], F.lit("+")).cast("int"),
    "at": lambda s: F.contains(s["found"], F.lit("@")).cast("int"),
    "dots": lambda s: F.least(F.size(F.split(s["found"], r"\.")) - 1, F.lit(4)),
    "before": lambda s: _around(F.right(s["before"], F.lit(1))),
    "after": lambda s: _around(s["after"]),
}


def named_counts(docs: DataFrame) -> list[tuple[tuple[int, ...], float, float]]:
    """Per feature combination: candidates outside strict spans in all documents, and how many of them are personal data.

    The second number is that of named candidates, divided by the share of
    strict phone numbers or e-mail addresses that are named. It may exceed the first.
    """
    def described(c, strict):
        address = c["found"].rlike("[A-Za-z]")
        named = F.when(address, c["before"].rlike(ADDRESS_NAMES)).otherwise(c["before"].rlike(NUMBER_NAMES))
        return F.struct(*[F.coalesce(f(c), F.lit(0)).alias(n) for n, f in FEATURES.items()], address.alias("address"),
                        F.lit(strict).alias("strict"), named.cast("int").alias("named"))

    wanted = F.concat(F.transform(F.concat("email", "phone"), lambda c: described(c, True)),
                      F.transform("candidates", lambda c: described(c, False)))
    rows = (with_candidates(with_strict_spans(docs.select("text"), NAMING_REACH))
            .select(F.explode(wanted).alias("c")).select("c.*")
            .groupBy(*FEATURES, "address", "strict").agg(F.count("*").alias("n"), F.sum("named").alias("named")).collect())
    share = {}
    for address in (False, True):
        known = [r for r in rows if r.strict and r.address == address]
        usual = (sum(r.named for r in known) + 1) / (sum(r.n for r in known) + 1)
        share[address] = usual if usual >= LEAST_NAMED else 1.0
    return [(tuple(r[:len(FEATURES)]), float(r.n), r.named / share[r.address]) for r in rows if not r.strict]


def boost(counts: list[tuple[tuple[int, ...], float, float]], trees: int = 24, rate: float = 0.5) -> list[tuple]:
    """Gradient-boosted trees of two levels for the log-odds of being personal data.

    A tree is (feature, cut, left, right); left and right are (feature, cut,
    value, value). A value applies to feature < cut first, then to the rest.
    """
    x = np.array([c[0] for c in counts]).reshape(-1, len(FEATURES))
    n, sure = (np.array([c[i] for c in counts]) for i in (1, 2))
    scores, out = np.zeros(len(counts)), []

    def split(rows):
        """The best cut of some rows: feature, cut, and for each side its rows and value."""
        best = (-1.0,)
        for f in range(len(FEATURES)):
            for cut in np.unique(x[rows, f])[1:] if np.ptp(x[rows, f]) else x[rows[:1], f]:
                sides = rows[x[rows, f] < cut], rows[x[rows, f] >= cut]
                sums = [(gradient[r].sum(), curve[r].sum() + 1) for r in sides]
                gain = sum(g * g / h for g, h in sums)
                if gain > best[0]:
                    best = (gain, f, int(cut), sides, [float(rate * g / h) for g, h in sums])
        return best[1:]

    for _ in range(trees if counts else 0):
        chance = 1 / (1 + np.exp(-scores))
        gradient, curve = sure - n * chance, n * chance * (1 - chance)
        f, cut, halves, _ = split(np.arange(len(counts)))
        tree = [f, cut]
        for half in halves:
            if not len(half):
                tree.append((0, 0, 0.0, 0.0))
                continue
            g, c, sides, values = split(half)
            tree.append((g, c, *values))
            for side, value in zip(sides, values):
                scores[side] += value
        out.append(tuple(tree))
    return out


def threshold(counts: list[tuple[tuple[int, ...], float, float]], trees: list[tuple], precision: float) -> float:
    """The least score above which at least ``precision`` of the candidates are personal data."""
    by_score: dict[float, list[float]] = {}
    for x, n, sure in counts:
        own = by_score.setdefault(sum(_value(t, x) for t in trees), [0.0, 0.0])
        own[0], own[1] = own[0] + n, own[1] + sure
    ranked = sorted(((score, n, min(n, sure)) for score, (n, sure) in by_score.items()), reverse=True)
    lowest, n, sure = float("inf"), 0.0, 0.0
    for score, more, good in ranked:
        n, sure = n + more, sure + good
        if sure >= precision * n:
            lowest = score
    return lowest


def _value(tree: tuple, x: tuple[int, ...]) -> float:
    side = tree[2] if x[tree[0]] < tree[1] else tree[3]
    return side[2] if x[side[0]] < side[1] else side[3]


def _score(trees: list[tuple], features: Column) -> Column:
    """The trees as one SQL expression over a struct of features."""
    names = list(FEATURES)

    def branch(side):
        f, cut, low, high = side
        return F.when(features[names[f]] < cut, F.lit(low)).otherwise(F.lit(high))

    total = F.lit(0.0)
    for f, cut, low, high in trees:
        total = total + F.when(features[names[f]] < cut, branch(low)).otherwise(branch(high))
    return total


def _searched(docs: DataFrame, precision: float) -> DataFrame:
    """(doc, text, one array of spans per kind, likely): ``doc`` holds all columns of ``docs``."""
    counts = named_counts(docs)
    trees = boost(counts)
    least = threshold(counts, trees, precision)
    rows = with_strict_spans(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text"))
    if not trees or least == float("inf"):
        return rows.withColumn("likely", F.array().cast(SPAN))
    judged = with_candidates(rows).withColumn(
        "judged", F.transform("candidates", lambda c: F.struct(*[f(c).alias(n) for n, f in FEATURES.items()])))
    likely = F.filter("candidates", lambda c, i: _score(trees, F.get("judged", i)) >= least)
    likely = F.transform(likely, lambda c: c.withField("before", F.right(c["before"], F.lit(1))))
    return judged.withColumn("likely", F.when(F.size("candidates") > 0, likely).otherwise(
        F.array().cast(SPAN))).drop("candidates", "judged")


def find_personal_data(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Adds ``email``, ``ip``, ``card``, ``phone`` and ``likely`` spans to ``docs`` (which has ``text``).

    The first four hold what the strict rules confirm. ``likely`` holds
    candidates of the trees that no strict span overlaps and whose score
    reaches ``precision`` on the corpus. Spans are in code points, ends
    exclusive. Null and empty texts have none; columns of ``docs`` with one
    of these names are replaced.
    """
    kinds = [*PATTERNS, "likely"]
    return _searched(docs, precision).select(*[f"doc.`{c}`" for c in docs.columns if c not in kinds], *kinds)


def redacted(docs: DataFrame, precision: float = 0.95) -> DataFrame:
    """Rows of ``docs`` with every span in ``text`` replaced by its kind in brackets; overlaps become one."""
    clean = replaced(F.col("text"), ordered([*PATTERNS, "likely"]), lambda span, covered, fresh: F.when(
        covered, F.lit("")).otherwise(F.concat(F.lit("["), span["kind"], F.lit("]"))))
    return _searched(docs, precision).withColumn("doc", F.col("doc").withField("text", clean)).select("doc.*")
