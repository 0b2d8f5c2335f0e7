"""Secret scans: regular expressions behind a trigram filter, in Spark expressions only.

Every rule's expression implies a Boolean query over trigrams: alternatives, each
a set of trigrams that a match must contain.  Each text is tested for the trigrams
of all rules, and only the texts that satisfy a rule's query are searched with the
expression itself.  Rules without mandatory trigrams search all texts.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from re import _constants as kinds
from re import _parser as patterns

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: ``pattern``, and the fewest characters that its group ``group`` must have."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


ASSIGNED = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    group=2,
    min_length=8,
)
ACCESS_KEY = SecretRule("access", r"AKIA[A-Z0-9]+", min_length=16)
HEX_STRING = SecretRule("hex", r"[0-9a-f]{32,}")

#: Credentials with a form of their own.
KNOWN_FORMS = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

_GAP = "\0"
_MOST_ALTERNATIVES = 64
#: Character classes up to this size are spelled out.
_SMALL_CLASS = 8


def _spellings(parts) -> set[str]:
    """Texts that a parsed expression can match, lower-cased, with a gap for anything not literal."""
    found = {""}
    for kind, value in parts:
        if kind is kinds.LITERAL:
            following = {chr(value).lower()}
        elif kind is kinds.IN and len(value) <= _SMALL_CLASS and all(one is kinds.LITERAL for one, _ in value):
            following = {chr(character).lower() for _, character in value}
        elif kind is kinds.SUBPATTERN:
            following = _spellings(value[3])
        elif kind is kinds.BRANCH:
            following = set().union(*map(_spellings, value[1]))
        elif kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT, kinds.POSSESSIVE_REPEAT):
            least, most, repeated = value
            inner = _spellings(repeated)
            following = {once + _GAP for once in inner} if least else {_GAP}
            if (least, most) == (0, 1) and all(one is kinds.LITERAL for one, _ in repeated):
                following = {"", *inner}
        else:
            following = {_GAP}
        found = {start + end for start in found for end in following}
        if len(found) > _MOST_ALTERNATIVES:
            found = {_GAP}
    return found


def trigram_query(pattern: str) -> frozenset[frozenset[str]]:
    """Alternatives, each a set of lower-cased trigrams, of which every match contains one in full.

    Empty if the expression can match without a fixed trigram.
    """
    alternatives = set()
    for spelling in _spellings(patterns.parse(pattern)):
        alternatives.add(
            frozenset(run[i : i + 3] for run in spelling.split(_GAP) for i in range(len(run) - 2))
        )
    if frozenset() in alternatives:
        return frozenset()
    return frozenset(one for one in alternatives if not any(other < one for other in alternatives))


def trigram_bitmaps(text: Column, trigrams: list[str]) -> Column:
    """For each trigram, whether a lower-cased text contains it."""
    return F.struct(*[F.contains(text, F.lit(trigram)).alias(f"t{number}") for number, trigram in enumerate(trigrams)])


def _spans(text: Column, rule: SecretRule) -> Column:
    """Start and end, in characters, of the rule's matches, from the left and without overlap."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)) if rule.group else whole
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.transform(measured, F.length).alias("measured"),
    )

    def placed(steps: Column) -> Column:
        """Sums over all steps so far, by doubling: each round adds the sums twice as many steps back."""
        lengths = F.transform(steps, lambda step: F.coalesce(step["gap"] + F.coalesce(step["size"], F.lit(0)), F.lit(0)))
        rounds = F.sequence(F.lit(0), F.ceil(F.log2(F.size(steps))).cast("int"))

        def doubled(sums: Column, number: Column) -> Column:
            back = F.call_function("shiftleft", F.lit(1), number)
            return F.transform(sums, lambda own, i: own + F.coalesce(F.get(sums, i - back), F.lit(0)))

        return F.zip_with(
            steps,
            F.aggregate(rounds, lengths, doubled),
            lambda step, end: F.struct((end - step["size"]).alias("start"), end.alias("end"), step["measured"].alias("measured")),
        )

    # Going through a one-element array lets the steps be used several times but found once.
    walked = F.transform(F.array(steps), placed)[0]
    return F.filter(walked, lambda span: span["measured"] >= rule.min_length)


def _ranked(spans: Column, rank: int, kind: str) -> Column:
    return F.transform(
        spans,
        lambda span: F.struct(span["start"], F.lit(rank).alias("rank"), span["end"], F.lit(kind).alias("kind")),
    )


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...], text_col: str = "text", result_col: str = "secrets") -> DataFrame:
    """Add (or replace) ``result_col``, the secrets in each text: an array of ``start``, ``rank``, ``end`` and ``kind``.

    Spans are in characters, the end exclusive, ordered by start and then by the
    rule's ``rank`` in ``rules``.  Spans of different rules may overlap.  Null and
    empty texts have none.
    """
    queries = {rule: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({trigram for query in queries.values() for one in query for trigram in one})
    held = {trigram: F.col(f"trigrams.t{number}") for number, trigram in enumerate(trigrams)}
    nothing = F.array().cast("array<struct<start:int,end:int,measured:int>>")
    found = []
    for rank, rule in enumerate(rules):
        candidate = reduce(
            Column.__or__,
            [reduce(Column.__and__, [held[trigram] for trigram in sorted(one)]) for one in queries[rule]],
            F.lit(not queries[rule]),
        )
        spans = F.when(candidate, _spans(F.col("document")[text_col], rule)).otherwise(nothing)
        found.append(_ranked(F.coalesce(spans, nothing), rank, rule.kind))
    lowered = docs.select(F.struct("*").alias("document"), F.lower(text_col).alias("lowered"))
    indexed = lowered.select("document", trigram_bitmaps(F.col("lowered"), trigrams).alias("trigrams"))
    return indexed.select(
        F.col("document").withField(result_col, F.array_sort(F.concat(*found))).alias("document")
    ).select("document.*")
