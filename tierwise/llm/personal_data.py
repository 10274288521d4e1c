"""Personal data in texts, found by patterns and by votes of weak labelers.

Mail addresses, network addresses, card and phone numbers have a form that can be
checked; they are found by pattern. Other numbers may be personal or not. For those,
three labelers vote: one on the form, one on cue words before the number, one on how
it is introduced. Expectation-maximisation over the counts of vote patterns estimates
how far each labeler can be trusted, without labelled text. The resulting odds are the
soft labels of a naive Bayes classifier over features of the span, which decides.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.llm.storage import stored
from tierwise.llm.text_sql import let
from tierwise.sources.tables import read_table

# A match can only start where a run of its first characters does, or right after the last match.
MAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"(?<![\w.+-])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,14}(?![\w-]|\.[0-9])"
_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = ("email", "ip", "card", "phone", "number")
#: Words that announce a personal number in English, German, French and Spanish.
CUES = ("phone|call|fax|mobile|account|passport|licen[cs]e no|ssn|telefon|handy|konto|ausweis|"
        "téléphone|compte|passeport|teléfono|cuenta|pasaporte|iban|tel")
CONTEXT_CHARS = 30
LEAST_ODDS = 0.9
SPAN = "struct<start:int,end:int,value:string,before:string>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _mail_ok(value: Column) -> Column:
    return F.lit(True)


def _address_ok(value: Column) -> Column:
    return value.rlike(rf"^{_PART}(?:\.{_PART}){{3}}$")


def _card_ok(value: Column) -> Column:
    return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))


def _phone_ok(value: Column) -> Column:
    return F.length(_digits(value)).between(8, 15)


BASE = {"email": (MAIL, "@", _mail_ok), "ip": (ADDRESS, ".", _address_ok),
        "card": (CARD, None, _card_ok), "phone": (PHONE, "+", _phone_ok)}


def spans_of(text: Column, pattern: str, valid) -> Column:
    """Places of a pattern's valid matches in code points, with the text before each."""
    both = F.zip_with(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.split(text, pattern, -1),
                      lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def step(state: Column, x: Column) -> Column:
        first = state["at"] + F.length(x["gap"])
        end = first + F.length(x["value"])
        span = F.struct(first.alias("start"), end.alias("end"), x["value"].alias("value"),
                        F.substring(x["gap"], -CONTEXT_CHARS, CONTEXT_CHARS).alias("before"))
        return F.struct(F.coalesce(end, first).alias("at"),
                        F.when(x["value"].isNotNull() & valid(x["value"]),
                               F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    return F.aggregate(both, start, step, lambda state: state["found"])


def base_spans(docs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One column of spans for each kind with a checked form, and of other numbers.

    The columns to keep go along as one struct, ``kept``.
    """
    text, none = F.col("text"), F.array().cast(f"array<{SPAN}>")
    has_digit = text.rlike("[0-9]")
    found = {kind: F.when(has_digit if not sign else F.contains(text, F.lit(sign)) & (has_digit | (kind == "email")),
                          spans_of(text, pattern, valid)).otherwise(none)
             for kind, (pattern, sign, valid) in BASE.items()}
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"),
                       F.struct(F.lit(0).alias("_"), *keep).alias("kept"))
    docs = docs.withColumns(found | {"number": F.when(
        text.rlike("[0-9][0-9 ().-]{5,}[0-9]"), spans_of(text, NUMBER, _mail_ok)).otherwise(none)})
    taken = F.concat(*[F.col(k) for k in BASE])
    free = let(taken, lambda t: F.filter("number", lambda n: ~F.exists(
        t, lambda b: (b["start"] < n["end"]) & (n["start"] < b["end"]))))
    return docs.withColumn("number", free)


def _votes(span: Column) -> Column:
    before = F.lower(span["before"])
    return F.struct(
        span["value"].rlike(r"^\(?[0-9]{2,4}\)?[ .-][0-9]{2,4}[ .-][0-9]{2,5}$").cast("int").alias("form"),
        before.rlike(rf"(?<!\p{{L}})(?:{CUES})(?!\p{{L}})").cast("int").alias("cue"),
        before.rlike(r"[:#=№]\s*$").cast("int").alias("lead"))


def _features(span: Column) -> Column:
    marks = F.length(F.regexp_replace(span["value"], "[0-9]", ""))
    return F.concat_ws("/", F.length(_digits(span["value"])), F.least(marks, F.lit(4)),
                       *[_votes(span)[v] for v in ("form", "cue", "lead")])


def estimate_reliability(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Odds of being personal for each pattern of votes, by expectation-maximisation.

    Starts from a form that most personal numbers have and few others, and from cues
    that are rare but telling. These guesses stay in the estimates with the weight of a
    few numbers, so none becomes certain.
    """
    share, hit, false = 0.3, [0.9, 0.4, 0.2], [0.02, 0.05, 0.05]
    first_hit, first_false = list(hit), list(false)
    odds: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in product((0, 1), repeat=3):
            yes, no = share, 1 - share
            for v, h, f in zip(votes, hit, false):
                yes, no = yes * (h if v else 1 - h), no * (f if v else 1 - f)
            odds[votes] = yes / (yes + no)
        personal = sum(n * odds[v] for v, n in counts.items())
        total = sum(counts.values())
        share = (personal + 3) / (total + 10)
        hit = [(sum(n * odds[v] for v, n in counts.items() if v[k]) + 10 * first_hit[k]) / (personal + 10) for k in range(3)]
        false = [(sum(n * (1 - odds[v]) for v, n in counts.items() if v[k]) + 10 * first_false[k])
                 / (total - personal + 10) for k in range(3)]
    return odds


def train_span_classifier(found: DataFrame) -> dict[str, float]:
    """Odds of being personal for each combination of span features.

    The driver gets one row for each combination of votes and features; there are
    at most 9 lengths, 5 counts of marks and 8 votes.
    """
    numbers = found.select(F.explode("number").alias("span")).select(
        _votes(F.col("span")).alias("votes"), _features(F.col("span")).alias("features"))
    rows = numbers.groupBy("votes", "features").count().collect()
    counts: dict[tuple[int, ...], int] = {}
    for row in rows:
        counts[tuple(row["votes"])] = counts.get(tuple(row["votes"]), 0) + row["count"]
    odds = estimate_reliability(counts)
    total = sum(counts.values())
    personal = sum(n * odds[v] for v, n in counts.items())
    table: dict[tuple[int, str], list[float]] = {}
    for row in rows:
        for place, value in enumerate(row["features"].split("/")):
            cell = table.setdefault((place, value), [0.5, 0.5])
            cell[0] += row["count"] * odds[tuple(row["votes"])]
            cell[1] += row["count"] * (1 - odds[tuple(row["votes"])])
    out = {}
    for row in rows:
        yes, no = (personal + 1) / (total + 2), (total - personal + 1) / (total + 2)
        for place, value in enumerate(row["features"].split("/")):
            a, b = table[place, value]
            yes, no = yes * a / (personal + 1), no * b / (total - personal + 1)
        out[row["features"]] = yes / (yes + no)
    return out


def _named(spans: Column, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def find_personal_data(docs: DataFrame, least_odds: float = LEAST_ODDS, keep: Sequence[str] = ()) -> DataFrame:
    """Spans of personal data in each document: ``doc_id, text, spans``.

    ``docs`` needs ``doc_id, text``; of its other columns those in ``keep`` follow. ``spans`` is an array of
    ``kind, start, end`` (code points, end exclusive) in order of kind and start. Null
    texts become empty and have none; repeated rows get equal spans; an empty table
    gives an empty one.
    """
    found = stored(base_spans(docs, keep), "number-spans")
    odds = train_span_classifier(found)
    personal = [k for k, v in sorted(odds.items()) if v >= least_odds]
    spans = [_named(F.col(kind), kind) for kind in BASE]
    spans.append(_named(F.filter("number", lambda s: _features(s).isin(personal)), "number"))
    return found.select("doc_id", "text", F.concat(*spans).alias("spans"),
                        *[F.col("kept")[name].alias(name) for name in keep])


def masked(text: Column, spans: Column) -> Column:
    """The text with a label such as ``<EMAIL>`` in place of each span."""
    by_place = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                  s["kind"].alias("kind"))))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("text"))

    def step(state: Column, s: Column) -> Column:
        kept = F.substring(text, state["at"] + 1, F.greatest(F.lit(0), s["start"] - state["at"]))
        label = F.when(s["start"] >= state["at"], F.concat(F.lit("<"), F.upper(s["kind"]), F.lit(">"))).otherwise("")
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"),
                        F.concat(state["text"], kept, label).alias("text"))

    return F.when(F.size(spans) == 0, text).otherwise(F.aggregate(
        by_place, start, step,
        lambda state: F.concat(state["text"], F.substring(text, state["at"] + 1, F.length(text)))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers and places of personal data in each document, without the data itself."""
    out = find_personal_data(read_table(spark, data_dir, "documents"))
    base = F.filter("spans", lambda s: s["kind"] != "number")
    return out.select("doc_id", *[F.size(_of_kind(F.col("spans"), k)).cast("long").alias(f"n_{k}") for k in BASE],
                      F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
