"""Find personal data: strict patterns, and further candidates chosen by boosted trees.

Strict patterns with checks (digit counts, the Luhn sum, byte ranges) give the
certain spans.  Looser generators propose more, such as phone numbers without
a country code; one number may be proposed as several kinds.  Gradient-boosted
trees judge those by their format and the text around them.  The trees learn
from the corpus itself: certain spans, rewritten into the looser forms, are the
right examples, and candidates that are certainly something else the wrong
ones.  Candidates that may be either teach nothing.  Each kind's threshold is
calibrated on examples kept aside, from all documents.  All of it is column
expressions, so each text is searched where it is read and nothing is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicalflow.llm.tables import read, stored

KINDS = ("email", "ip", "card", "phone")

_BYTE = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"
_DIGITS = "length(regexp_replace(x.match, '[^0-9]', ''))"

# Possessive quantifiers and the conditions in front leave the matches as they
# are; they spare the search from trying every suffix of a long run.
STRICT = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "true", "contains(text, '@')"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", rf"x.match rlike r'^{_BYTE}(?:\.{_BYTE}){{3}}$'", "text rlike '[0-9][.][0-9]'"),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", f"{_DIGITS} between 16 and 19 and luhn_check(regexp_replace(x.match, '[^0-9]', ''))",
             "text rlike '[0-9][ -]?[0-9]'"),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", f"{_DIGITS} between 8 and 15", "contains(text, '+')"),
}

# Generators of further candidates, with the kinds that each proposes.  There are
# none for IP addresses: four numbers that fail the strict check are no address.
LOOSE = {
    r"[A-Za-z0-9._%+-]++\x20?[(\[](?:at|AT)[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[](?:dot|DOT)[)\]]\x20?)[A-Za-z0-9-]++)++":
        ({"email": "true"}, "text rlike r'[(\\[](?:at|AT)[)\\]]'"),
    r"(?<![A-Za-z0-9])\(?[0-9](?:[\x20().-]{0,2}[0-9]){6,18}+(?![A-Za-z0-9])":
        ({"card": f"{_DIGITS} between 13 and 19", "phone": f"{_DIGITS} between 7 and 15"},
         "text rlike '[0-9][ ().-]{0,2}[0-9]'"),
}

# How a strict span x of each kind looks in the looser forms.
REWRITTEN = {
    "email": ("replace(x.match, '@', ' (at) ')", "replace(x.match, '@', '[at]')", "replace(replace(x.match, '@', ' (at) '), '.', ' (dot) ')"),
    "card": ("regexp_replace(x.match, r'[ -]?[0-9]$', '')", "regexp_replace(x.match, r'(?:[ -]?[0-9]){2}$', '')"),
    "phone": ("substr(x.match, 2)", r"regexp_replace(x.match, r'^[+](?:[0-9]{1,3}(?=[ (.-])[ .-]*)?', '')"),
}

# Candidates x that are certainly not of their kind: a wrong check sum, a date, or a number introduced as another one.
WRONG = {
    "email": "false",
    "card": "not luhn_check(regexp_replace(x.match, '[^0-9]', ''))",
    "phone": r"""x.before rlike '(?i)(?<![a-z])(?:version|order|isbn|id)(?: no)?[ .:#]*$'
        or x.match rlike '^(?:19|20)[0-9]{2}([-. ]?)(?:0[1-9]|1[0-2])\\1(?:0[1-9]|[12][0-9]|3[01])(?![0-9])'
        or x.match rlike '^(?:0?[1-9]|[12][0-9]|3[01])([-.])(?:0?[1-9]|1[0-2])\\1(?:19|20)[0-9]{2}(?![0-9])'""",
}

# What the trees see of a candidate x; nothing that tells the examples apart by itself.
FEATURES = {
    "kind": "x.kind",
    "digits": _DIGITS,
    "characters": "length(x.match)",
    "letters": "length(regexp_replace(x.match, '[^A-Za-z]', ''))",
    "dots": "length(regexp_replace(x.match, '[^.]', ''))",
    "dashes": "length(regexp_replace(x.match, '[^-]', ''))",
    "spaces": "length(regexp_replace(x.match, '[^ ]', ''))",
    "brackets": "length(regexp_replace(x.match, '[^()]', ''))",
    "zero_first": "cast(x.match like '0%' as int)",
    "phone_word": "cast(x.before rlike '(?i)(?:tel|phone|call|fax|mobil)' as int)",
    "card_word": "cast(x.before rlike '(?i)(?:card|visa|credit|iban|account)' as int)",
    "quoted": "cast(x.before rlike '[\"=:]\\\\s*$' as int)",
    "line_start": "cast(x.before = '' or x.before rlike '\\\\n$' as int)",
    "sentence_goes_on": "cast(x.after rlike '^ [a-z]' as int)",
}


_SPANS = "array<struct<match: string, start: int, stop: int, before: string, after: string>>"


def _search(docs: DataFrame, pattern: str, present: str, name: str) -> DataFrame:
    """Add all matches of ``pattern`` in ``text``: match, start, stop, and the text just before and after.

    The lengths of the pieces between matches give their places, in code points.
    """
    docs = docs.withColumn("_found", F.expr(f"case when {present} then regexp_extract_all(text, r'{pattern}', 0) else array() end"))
    docs = docs.withColumn("_pieces", F.expr(f"case when size(_found) > 0 then split(text, r'{pattern}', -1) end"))
    return docs.withColumn(name, F.expr(f"""aggregate(
        transform(_found, (m, i) -> struct(m, i)),
        struct(0 as at, cast(array() as {_SPANS}) as spans),
        (a, x) -> struct(
            a.at + length(_pieces[x.i]) + length(x.m) as at,
            array_append(a.spans, struct(
                x.m as match, a.at + length(_pieces[x.i]) as start, a.at + length(_pieces[x.i]) + length(x.m) as stop,
                right(_pieces[x.i], 24) as before, left(_pieces[x.i + 1], 4) as after)) as spans),
        a -> a.spans)""")).drop("_found", "_pieces")


def _of_kind(spans: str, kind: str, check: str) -> Column:
    """The spans that pass ``check``, with their kind's number in front."""
    return F.expr(f"""transform(filter({spans}, x -> {check}), x -> struct(
        {KINDS.index(kind)} as kind, x.start, x.stop, x.match, x.before, x.after))""")


def _with_candidates(docs: DataFrame) -> DataFrame:
    """Add the arrays ``strict``, of spans that pass their kind's check, and ``loose``, of further candidates."""
    docs = docs.withColumn("text", F.coalesce("text", F.lit("")))
    strict, loose = [], []
    for kind, (pattern, check, present) in STRICT.items():
        docs = _search(docs, pattern, present, f"_{kind}")
        strict.append(_of_kind(f"_{kind}", kind, check))
    for i, (pattern, (kinds, present)) in enumerate(LOOSE.items()):
        docs = _search(docs, pattern, present, f"_loose{i}")
        loose += [_of_kind(f"_loose{i}", kind, check) for kind, check in kinds.items()]
    return docs.select("doc_id", "text", F.concat(*strict).alias("strict"), F.concat(*loose).alias("loose"))


def _tree_sql(node) -> str:
    """A fitted regression tree as nested SQL conditions on the features."""
    if node.subtreeDepth() == 0:
        return repr(float(node.prediction()))
    split, names = node.split(), list(FEATURES.values())
    return (f"case when {names[split.featureIndex()]} <= {float(split.threshold())!r}"
            f" then {_tree_sql(node.leftChild())} else {_tree_sql(node.rightChild())} end")


@dataclass
class SpanModel:
    """The trees' summed score as SQL on a candidate x, and the least score for each kind."""

    score: str = "0.0"
    least: dict[str, float] = field(default_factory=dict)


def _wrong() -> str:
    """Whether a candidate x is certainly not of its kind by itself."""
    return "case x.kind " + " ".join(f"when {KINDS.index(k)} then {sql}" for k, sql in WRONG.items()) + " else false end"


def _examples(docs: DataFrame) -> DataFrame:
    """Right and wrong candidates of all documents: of_kind, label (1 or 0), part (0 to 999, by document) and the features."""
    forms = " ".join(f"when {KINDS.index(k)} then array({', '.join(sqls)})" for k, sqls in REWRITTEN.items())
    right = f"""flatten(transform(strict, x -> transform(case x.kind {forms} else cast(array() as array<string>) end,
        m -> struct(x.kind as kind, x.start as start, x.stop as stop, m as match, x.before as before, x.after as after))))"""
    # A span of another kind in the same place makes a candidate wrong, one of its own kind makes it nothing new.
    wrong = f"""filter(loose, x -> not exists(strict, s -> s.kind = x.kind and s.start < x.stop and x.start < s.stop)
        and ({_wrong()} or exists(strict, s -> s.start < x.stop and x.start < s.stop)))"""
    found = _with_candidates(docs.select("doc_id", "text")).select("doc_id", F.explode(F.expr(
        f"concat(transform({right}, x -> struct(1D as label, x as x)), transform({wrong}, x -> struct(0D as label, x as x)))")).alias("e"))
    found = found.select(F.expr("pmod(xxhash64(doc_id), 1000)").alias("part"), "e.label", "e.x")
    return found.select(F.col("x.kind").alias("of_kind"), "label", "part",
                        *[F.expr(f"cast({sql} as double)").alias(name) for name, sql in FEATURES.items()])


def learn(docs: DataFrame, fit_examples: int = 20_000, precision: float = 0.95, trees: int = 10) -> SpanModel:
    """Fit the trees on half of the examples, or about ``fit_examples`` of each kind and label if that is less.

    All other examples are kept aside.  Each kind's threshold is the lowest
    score above which at least ``precision`` of those, and 20 at least, are
    right; a kind without such a score adds nothing.
    """
    rows = stored(_examples(docs), "spans")
    sizes = {(r["of_kind"], r["label"]): r["count"] for r in rows.groupBy("of_kind", "label").count().collect()}
    if not any(label for _, label in sizes):
        return SpanModel()
    if all(label for _, label in sizes):
        # Nothing to tell apart; only the form of e-mail addresses is telling by itself.
        return SpanModel(least={"email": 0.0} if sizes.get((0, 1.0), 0) >= 20 else {})
    parts = " ".join(f"when of_kind = {k} and label = {label} then {max(1, int(1000 * min(0.5, fit_examples / n)))}"
                     for (k, label), n in sizes.items())
    rows = rows.withColumn("aside", F.expr(f"part >= case {parts} end"))
    fit = rows.where("not aside")
    if fit.select("label").distinct().count() < 2:
        return SpanModel()
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1).fit(vectors.transform(fit))
    score = " + ".join(f"{w!r} * {_tree_sql(t._call_java('rootNode'))}" for t, w in zip(model.trees, model.treeWeights))
    scored = model.transform(vectors.transform(rows.where("aside")))
    # The score in steps of 0.05: at most a few hundred counts.
    step = F.floor(vector_to_array("rawPrediction")[1] * 20)
    counts = scored.groupBy("of_kind", step.alias("step")).agg(F.sum("label").alias("right"), F.count("*").alias("all"))
    least, right, total = {}, {}, {}
    for r in counts.orderBy(F.desc("step")).collect():
        kind = KINDS[r["of_kind"]]
        right[kind], total[kind] = right.get(kind, 0) + r["right"], total.get(kind, 0) + r["all"]
        if total[kind] >= 20 and right[kind] >= precision * total[kind]:
            least[kind] = r["step"] / 20
    return SpanModel(score, least)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, text, and arrays of spans ``strict`` and ``added``.

    A span has kind (a number in KINDS), start and stop (exclusive, in code
    points) and match.  Strict spans of one kind never overlap.  Added spans
    overlap no strict one; of overlapping candidates the best score stays.
    Null texts are empty.
    """
    spans = lambda name: F.expr(f"transform({name}, x -> struct(x.kind, x.start, x.stop, x.match))")
    found = _with_candidates(docs.select("doc_id", "text"))
    if not model.least:
        return found.select("doc_id", "text", spans("strict").alias("strict"), spans("slice(loose, 1, 0)").alias("added"))
    least = " ".join(f"when {KINDS.index(k)} then {v!r}" for k, v in model.least.items())
    free = f"not exists(strict, s -> s.start < x.stop and x.start < s.stop) and not ({_wrong()})"
    chosen = f"""filter(transform(filter(loose, x -> {free}), x -> struct(-({model.score}) as rank, x.kind as kind,
        x.start as start, x.stop as stop, x.match as match)), x -> -x.rank >= case x.kind {least} else double('infinity') end)"""
    found = found.withColumn("_chosen", F.array_sort(F.expr(chosen)))
    apart = """aggregate(_chosen, slice(_chosen, 1, 0), (a, x) -> case when exists(a, s -> s.start < x.stop and x.start < s.stop)
        then a else array_append(a, x) end)"""
    return found.select("doc_id", "text", spans("strict").alias("strict"), spans(apart).alias("added"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:end, by kind and start, with commas between."""
    names = F.array(*[F.lit(k) for k in KINDS])
    text = F.transform(F.array_sort(spans), lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["stop"]))
    return F.array_join(text, ",")


def redact(found: DataFrame) -> DataFrame:
    """Replace every span of ``found`` by its kind in brackets: (doc_id, text)."""
    names = ", ".join(f"'[{k}]'" for k in KINDS)
    # Spans of different kinds may overlap; the text goes on after the furthest end so far.
    text = f"""aggregate(array_sort(transform(concat(strict, added), x -> struct(x.start as start, x.stop as stop, x.kind as kind))),
        struct(0 as at, '' as done), (a, x) -> struct(greatest(a.at, x.stop) as at, case when x.start < a.at then a.done
            else a.done || substr(text, a.at + 1, x.start - a.at) || array({names})[x.kind] end as done),
        a -> a.done || substr(text, a.at + 1))"""
    return found.select("doc_id", F.expr(text).alias("text"))


def personal_data_in_documents(spark: SparkSession, root: str) -> DataFrame:
    """Personal data per document: counts of the strict spans, their digest, and all spans."""
    docs = read(spark, root, "documents")
    found = find_personal_data(docs, learn(docs))
    counts = [F.expr(f"cast(size(filter(strict, x -> x.kind = {i})) as long)").alias(f"n_{k}") for i, k in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(span_list(F.col("strict")), 256).alias("base_sha256"),
                        span_list(F.concat("strict", "added")).alias("spans"))
